"""Small test corpora. All text is synthetic."""

import random
from collections import Counter

import pyarrow as pa
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = "ka lo mi nu pe ra sto thi vu wen zé ül".split()

# Names that the operators use for their intermediate and output columns.
INTERNAL_COLUMN_NAMES = """
    block bucket chunk cluster content copies copy count digest dropped end family high keeper kept key label length
    line low n_lines n_links name node offset order part place position rank row row_key scope score sections shard
    signature size slot start statistics tokens vector votes within _key _range
""".split()

# Texts and IDs that are null, empty, blank, duplicated or hard to encode.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b"),
    (9004, "one"),
    (9005, "İstanbul 😀 naïve 日本語 \x00 <|endoftext|>"),
    (9006, "a row that is stored twice, word for word"),
    (9006, "a row that is stored twice, word for word"),
    (9007, "an id that two texts share"),
    (9007, "although the texts have nothing else in common"),
    (None, "a text that has lost its id"),
    (None, None),
    (-5, "a negative id"),
]


def words(rng, count):
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def random_prose(rng, num_words):
    """Generate about `num_words` words of random sentences with occasional line breaks."""
    sentences = (
        " ".join(words(rng, rng.randint(6, 14))).capitalize() + "."
        for _ in range(max(num_words // 10, 1))
    )
    return "".join(sentence + rng.choice("   \n") for sentence in sentences).strip()


def make_prose_rows(num_docs, seed=0, longest=60_000):
    """Generate `num_docs` (doc_id, text) rows of prose. The first has about `longest` words."""
    rng = random.Random(seed)
    return [
        (doc_id, random_prose(rng, rng.randint(5, 300) if doc_id else longest))
        for doc_id in range(num_docs)
    ]


def with_clashing_columns(df):
    return df.withColumns(
        {name: lit("extra") for name in INTERNAL_COLUMN_NAMES if name not in df.columns}
    )


def table(spark, rows, schema):
    """Create a DataFrame from tuples, with at most three partitions."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema)).coalesce(
        3
    )


def documents(spark, rows, schema="doc_id long, text string"):
    """Create a DataFrame with an extra column for each internal column name, to expose name collisions."""
    return with_clashing_columns(table(spark, rows, schema))


def assert_rows_equal(actual, expected):
    """Assert that two collections contain the same rows, including duplicates, in any order."""
    assert Counter(map(tuple, actual)) == Counter(map(tuple, expected))


def nulls_last(value):
    return value is None, value
