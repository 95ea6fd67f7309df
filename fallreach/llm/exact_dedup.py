"""Find exact duplicates using a cuckoo-filter index of the corpus.

Texts are duplicates if they are identical after removing all ASCII whitespace. Only their digests pass
through the filter. A miss guarantees that a text is new, so most documents need no further checks. A hit
is only a candidate duplicate, which is verified by comparing content among rows with the same digest.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, regexp_replace, sha2, struct, unhex

from fallreach.llm.columns import ASCII_SPACE, doc_id, whole_text
from fallreach.llm.cuckoo import DIGESTS_PER_SHARD, DigestFilter
from fallreach.operators.skew import join_lookup, join_salted
from fallreach.session import checkpoint

_TEXT_KEYS = ["digest", "content"]


def _to_singleton_groups(documents: DataFrame) -> DataFrame:
    """Map each document to a group of size 1. The minimum `keeper` has the longest text, then the smallest id."""
    content = regexp_replace(whole_text(), f"[{ASCII_SPACE}]+", "").alias("content")
    sort_key = struct(
        (-length(whole_text())).alias("shortness"),
        doc_id().isNull().alias("unnamed"),
        doc_id(),
    )
    return documents.select(content, sort_key.alias("keeper")).select(
        unhex(sha2("content", 256)).alias("digest"),
        "content",
        "keeper",
        lit(1).cast("long").alias("group_size"),
    )


def _select_dedup_results(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "own.doc_id",
        "keeper.doc_id AS keep_id",
        "group_size",
        "own = keeper AS kept",
        "lower(hex(digest)) AS text_sha256",
    )


@dataclass(frozen=True)
class DuplicateIndex:
    """An incremental deduplication index that supports inserts and deletes. Updates return a new index.

    `texts` has one row per distinct text: `digest`, `content`, `keeper` and `group_size`. It is
    evaluated lazily, so `save` the index between batches.
    """

    digests: DigestFilter
    texts: DataFrame

    @classmethod
    def empty(
        cls, spark: SparkSession, digests_per_shard: int = DIGESTS_PER_SHARD
    ) -> "DuplicateIndex":
        empty_documents = (
            spark.range(1).selectExpr("id AS doc_id", "'' AS text").limit(0)
        )
        return cls(
            DigestFilter.empty(spark, digests_per_shard),
            _to_singleton_groups(empty_documents),
        )

    def insert(self, documents: DataFrame) -> tuple["DuplicateIndex", DataFrame]:
        """Insert documents. Also return their `exact_duplicates` results, counting previously indexed documents."""
        records = _to_singleton_groups(documents)
        incoming = checkpoint(records.drop("content"))
        updated_filter, hits = self.digests.insert(incoming)
        candidates = checkpoint(join_lookup(records, hits, ["digest"]))
        groups = checkpoint(
            candidates.unionByName(
                self.texts.join(hits.hint("merge"), "digest", "semi")
            )
            .groupBy(*_TEXT_KEYS)
            .agg(
                F.min("keeper").alias("keeper"), F.sum("group_size").alias("group_size")
            )
        )
        verified = join_salted(
            candidates.selectExpr(*_TEXT_KEYS, "keeper AS own"), groups, _TEXT_KEYS
        )
        misses = join_salted(incoming, hits, ["digest"], "anti").withColumn(
            "own", col("keeper")
        )

        # `keeper` contains the document id, so including it in the join key avoids skew from heavily duplicated texts.
        new_texts = records.join(misses.hint("merge"), ["digest", "keeper"], "semi")
        texts = (
            self.texts.join(hits.hint("merge"), "digest", "anti")
            .unionByName(new_texts)
            .unionByName(groups)
        )
        return DuplicateIndex(updated_filter, texts), _select_dedup_results(
            misses
        ).unionByName(_select_dedup_results(verified))

    def delete(self, documents: DataFrame) -> "DuplicateIndex":
        """Remove these documents' texts and all their duplicates from the index, so they count as new again."""
        to_delete = checkpoint(
            _to_singleton_groups(documents).select("digest").distinct()
        )
        return DuplicateIndex(
            self.digests.delete(to_delete),
            self.texts.join(to_delete.hint("merge"), "digest", "anti"),
        )

    def matches(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id` and `keep_id` for documents whose text is already indexed, without inserting any."""
        records = _to_singleton_groups(documents).selectExpr(
            *_TEXT_KEYS, "keeper.doc_id"
        )
        candidates = checkpoint(
            join_lookup(records, self.digests.probe(records), ["digest"])
        )
        joined = join_salted(
            candidates, self.texts.withColumnRenamed("content", "live"), ["digest"]
        )
        return joined.filter("content = live").selectExpr(
            "doc_id", "keeper.doc_id AS keep_id"
        )

    def save(self, table_prefix: str) -> None:
        """Write the index to new tables `<table_prefix>_filter` and `<table_prefix>_texts` (bucketed by digest)."""
        metadata = {
            field: lit(getattr(self.digests, field))
            for field in ("shard_count", "size", "digests_per_shard")
        }
        spark = self.texts.sparkSession
        num_buckets = min(
            self.digests.shard_count,
            int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
        )
        writer = (
            self.texts.repartition(num_buckets, "digest")
            .write.bucketBy(num_buckets, "digest")
            .sortBy("digest")
        )
        writer.saveAsTable(f"{table_prefix}_texts")
        self.digests.shards.withColumns(metadata).write.saveAsTable(
            f"{table_prefix}_filter"
        )

    @classmethod
    def load(cls, spark: SparkSession, table_prefix: str) -> "DuplicateIndex":
        """Load an index written by `save`."""
        filter_table = spark.table(f"{table_prefix}_filter")
        metadata = filter_table.select(
            "shard_count", "size", "digests_per_shard"
        ).first()
        if metadata is None:
            return cls.empty(spark)
        return cls(
            DigestFilter(filter_table.select("shard", "slots", "keys"), *metadata),
            spark.table(f"{table_prefix}_texts"),
        )


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """Map each document to the duplicate to keep: the one with the longest original text, then the smallest id.

    Returns one row per document: `doc_id`, `keep_id`, `group_size`, `kept`, and `text_sha256` of the
    text with whitespace removed.

    Null, empty and blank texts are all equal, and texts are compared in full regardless of length. A null
    id ranks last in ties. Fully identical rows each count towards `group_size` and all get the same
    result. Empty input returns no rows.
    """
    return DuplicateIndex.empty(documents.sparkSession).insert(documents)[1]
