"""Estimate the probability that random building collapses block each street or isolate it from facilities."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from fallreach.functions.trials import Trials
from fallreach.operators.blocks import ENDPOINT_COLUMNS
from fallreach.operators.reachability import with_reachability
from fallreach.operators.shapes import line_edges
from fallreach.plans.network import nearest_facility_vertices
from fallreach.plans.roads import drivable_roads
from fallreach.session import checkpoint

FALL_CHANCE = 0.05


def isolation_risk(
    roads: DataFrame,
    road_points: DataFrame,
    facilities: DataFrame,
    fall_chance: float = FALL_CHANCE,
    trials: Trials = Trials(),
) -> DataFrame:
    """Compute `threat_count`, `blocked_chance` and `isolated_chance` for each drivable segment.

    Buildings collapse independently, and a collapse blocks every segment on which the building has `road_points`.
    `blocked_chance` is exact. `isolated_chance` is the fraction of Monte Carlo trials with no unblocked route
    from any vertex of the segment to a facility. Whether a building collapses in a trial depends only on the
    seed and the building id, so results are deterministic for a given seed.
    """
    segments = checkpoint(drivable_roads(roads).select("id", "geom"))
    collapses = road_points.select(
        expr("road_id AS id"), trials.drawn("building_id", fall_chance).alias("falls")
    )
    threats = collapses.groupBy("id").agg(
        expr("count(*) AS threat_count"), trials.union("falls").alias("closed")
    )
    segment_threats = segments.join(threats, "id", "left").fillna({"threat_count": 0})
    passthrough_cols = ("id", "threat_count", "closed")
    links = line_edges(segment_threats, *passthrough_cols).select(
        *passthrough_cols, *ENDPOINT_COLUMNS
    )
    return (
        with_reachability(
            links, nearest_facility_vertices(facilities, segments), trials
        )
        .groupBy(expr("id AS road_id"), "threat_count")
        .agg(trials.union("reached").alias("reached"))
        .select(
            "road_id",
            "threat_count",
            (1 - F.pow(1.0 - fall_chance, "threat_count")).alias("blocked_chance"),
            (1 - trials.share("reached")).alias("isolated_chance"),
        )
    )
