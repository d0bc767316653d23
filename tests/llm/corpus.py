"""Small test corpora. All text is synthetic, generated from random syllables."""

import random

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SYLLABLES = "ka lo mi nu pe ra si to vu xe ñá çé üb ßo".split()
# Column names that the operators use internally.
CLASHING_COLUMN_NAMES = (
    "id tag row key data packed origin group count size draw score matches words start band "
    "block fingerprint component_id cut n_bytes host path lines rank copy digest vector node"
).split()


def generate_text(seed, n_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def table(spark, rows, schema="doc_id long, text string", n_partitions=2):
    """Create a DataFrame from ``rows``, adding a column for each name in ``CLASHING_COLUMN_NAMES``."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    df = spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
    )
    return df.repartition(n_partitions).withColumns(
        {name: F.lit("extra") for name in CLASHING_COLUMN_NAMES}
    )


def edge_case_documents():
    """Return rows with null, empty, blank and very long texts, a duplicate row, and null and duplicate IDs."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c"),
        (903, "one"),
        (904, generate_text("long", 40_000)),
        (905, generate_text("twice", 60)),
        (905, generate_text("twice", 60)),
        (906, generate_text("first under this id", 60)),
        (906, generate_text("second under this id", 60)),
        (None, generate_text("no id", 60)),
        (None, None),
        (-907, "NUL\0 and no-break 😀 ÄÖ Mixed CASE"),
    ]


def components(edges):
    """Map each node in ``edges`` to the smallest node in its connected component, using union-find."""
    parent = {}

    def find(node):
        while parent.setdefault(node, node) != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parent[high] = low
    return {node: find(node) for node in parent}
