"""Feature selection on text, with one feature per distinct word in the corpus."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roughselect.operators.sparse import select_sparse
from roughselect.plans.parallelism import spread
from roughselect.sources.filesystem import resolve_output_folder
from roughselect.sources.tables import read_table
from roughselect.sources.versions import publish


def select_vocabulary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    width: int = 4,
    n_iterations: int = 10,
) -> DataFrame:
    """Select the words whose presence determines a document's language.

    Words are case-sensitive sequences of letters. Writes all words to ``votes`` and the selected
    words to ``words``, and appends a run summary to ``report``.
    """
    start_time = time.perf_counter()
    output_path = resolve_output_folder(spark, output_dir, "select_vocabulary")
    docs = spread(read_table(spark, data_dir, "documents").select("text", "lang"))
    words = F.regexp_extract_all("text", F.lit(r"\p{L}+"), 0).alias("features")
    votes = select_sparse(
        docs.select(words, F.col("lang").alias("label")), width, n_iterations
    )
    votes = publish(
        votes.toDF("word", "n_docs", "votes", "selected"), f"{output_path}/votes"
    )
    publish(votes.where("selected").select("word", "n_docs"), f"{output_path}/words")
    report = votes.agg(
        F.expr(f"count(*) div {width}").alias("n_blocks"),
        F.lit(n_iterations).alias("n_iterations"),
        F.lit(time.perf_counter() - start_time).alias("seconds"),
        F.count_if("selected").alias("n_selected"),
        F.current_timestamp().alias("reported_at"),
    )
    publish(report, f"{output_path}/report")
    return votes
