"""Check layer alignment by counting feature intersections. An incorrect SRID shows up as very few matches."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, get, lit, monotonically_increasing_id

from fallreach.functions.grid import cell_size_for
from fallreach.operators.coordinate_systems import try_reproject, infer_srid
from fallreach.operators.shapes import distinct_geometries
from fallreach.operators.spatial_join import JoinSide, intersecting_attributes
from fallreach.session import checkpoint, run_concurrently

# Use larger cells than usual: the join mixes zones with buildings, and each geometry is replicated to all its cells.
_CELL_FACTOR = 2


def _distinct_shapes_join_side(
    layers: Sequence[DataFrame], indices: range, srid: int
) -> JoinSide:
    """Build a join side from the distinct geometries of the selected layers, with the layer index in `number`."""
    layer_dfs = (
        try_reproject(distinct_geometries(layers[index]), srid).withColumn(
            "number", lit(index)
        )
        for index in indices
    )
    combined = reduce(DataFrame.unionByName, layer_dfs).withColumn(
        "outline", monotonically_increasing_id()
    )
    return JoinSide(combined, srid, _CELL_FACTOR * cell_size_for(srid))


def _counts(
    base_layers: Mapping[str, DataFrame],
    other_layers: Mapping[str, DataFrame],
    srid: int,
) -> DataFrame:
    """Count intersections between each of `base_layers` and every other layer, using a single join in `srid`.

    Each layer is tested only against later ones, and each pair is counted in both directions. The largest
    base layer is ordered first so that, like `other_layers`, it appears on only one side of the join.
    """
    spark = next(iter(base_layers.values())).sparkSession
    row_counts = {name: layer.count() for name, layer in base_layers.items()}
    names = [*sorted(base_layers, key=row_counts.get, reverse=True), *other_layers]
    layers = [{**base_layers, **other_layers}[name] for name in names]
    left = _distinct_shapes_join_side(layers, range(len(base_layers)), srid)
    right = _distinct_shapes_join_side(layers, range(1, len(layers)), srid)
    run_concurrently(spark, left.prepare, right.prepare)
    both_directions = """inline(array(
        struct(number, other_number, outline, copies, other_copies),
        struct(other_number AS number, number AS other_number, other_outline AS outline,
            other_copies AS copies, copies AS other_copies)))"""
    matches = (
        intersecting_attributes(
            left, right.with_prefix("other_"), rising=("number", "other_number")
        )
        .selectExpr(both_directions)
        .filter(col("number") < len(base_layers))
        .groupBy("number", "other_number", "outline", "copies")
        .agg(expr("sum(other_copies) AS partners"))
        .drop("outline")
    )
    zero_counts = spark.range(
        len(base_layers) * len(names), numPartitions=1
    ).selectExpr(
        f"int(id DIV {len(names)}) AS number",
        f"int(id % {len(names)}) AS other_number",
        "0L",
        "0L",
    )
    by_layer_pair = matches.union(zero_counts.filter("number != other_number")).groupBy(
        "number", "other_number"
    )
    return by_layer_pair.agg(
        expr("sum(copies * partners) AS pair_count"), expr("sum(copies) AS matched")
    ).select(
        get(lit(names), "number").alias("layer"),
        get(lit(names), "other_number").alias("other_layer"),
        lit(srid).alias("srid"),
        "pair_count",
        "matched",
        (
            get(lit([row_counts.get(name) for name in names]), "number")
            - col("matched")
        ).alias("unmatched"),
    )


def layer_overlap(layer: DataFrame, other: DataFrame) -> DataFrame:
    """Return a one-row intersection summary of two SRID-tagged layers, computed in the first layer's `srid`.

    `pair_count` counts intersecting row pairs, `matched` the rows of `layer` with at least one match, and
    `unmatched` its remaining rows. Duplicate geometries are tested once but counted once per occurrence.
    """
    return _counts({"layer": layer}, {"other": other}, infer_srid(layer)).drop(
        "layer", "other_layer"
    )


def overlap_matrix(layers: Mapping[str, DataFrame]) -> DataFrame:
    """Compute `layer_overlap` for every (`layer`, `other_layer`) pair, using one join per SRID."""
    srids = {name: infer_srid(layer) for name, layer in layers.items()}

    def count_overlaps(srid: int) -> DataFrame:
        base_layers = {
            name: layer for name, layer in layers.items() if srids[name] == srid
        }
        return checkpoint(
            _counts(
                base_layers,
                {
                    name: layer
                    for name, layer in layers.items()
                    if name not in base_layers
                },
                srid,
            )
        )

    spark = next(iter(layers.values())).sparkSession
    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, *(partial(count_overlaps, srid) for srid in set(srids.values()))
        ),
    )
