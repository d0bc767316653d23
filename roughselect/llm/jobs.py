"""Jobs that run each corpus operator on a full input table, called as ``(spark, data_dir)``."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roughselect.llm import (
    decontamination,
    embedding_dedup,
    html_extraction,
    language_model,
    licenses,
    mixing,
    simhash,
    suffix_dedup,
    warc_reader,
    warc_writer,
)
from roughselect.llm.columns import shuffle_join
from roughselect.llm.quality import QualityClassifier
from roughselect.plans.reuse import checkpoint
from roughselect.sources.filesystem import resolve_output_folder
from roughselect.sources.tables import read_table


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the one-third split held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def quality_classifier(spark: SparkSession, data_dir: str) -> QualityClassifier:
    """Train a classifier on the labelled documents that are not held out."""
    labels = read_table(spark, data_dir, "labels").where(~is_held_out())
    return QualityClassifier.fit(read_table(spark, data_dir, "documents"), labels)


def repeating_weights(sources: Sequence[mixing.Source]) -> dict[mixing.Source, float]:
    """Assign weights to the sources in order, cycling through 5, 2 and 1."""
    return dict(zip(sources, cycle([5, 2, 1])))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, regardless of passage order."""
    contamination = decontamination.find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        F.coalesce(F.array_max("matches.coverage"), F.lit(0.0)).alias("coverage"),
        F.size("matches").alias("n_items"),
        "matches",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in a corpus-sized mix of at most three epochs."""
    mix = mixing.mix_sources(
        read_table(spark, data_dir, "documents"), repeating_weights
    )
    columns = ["doc_id", "size", "source_size", "target", "taken", "source", "copies"]
    return mix.allotment().select(*columns)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, and flag those held out from training."""
    scores = quality_classifier(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licenses whose notice or text appears in each document."""
    docs = read_table(spark, data_dir, "documents")
    matches = licenses.scan_licenses(docs).groupBy(F.col("doc_id").alias("found_id"))
    matches = matches.agg(
        F.sort_array(F.collect_list("license")).alias("names"),
        F.max("containment").alias("best"),
    )
    join_condition = F.col("doc_id").eqNullSafe(F.col("found_id"))
    joined = docs.select("doc_id").join(matches.hint("merge"), join_condition, "left")
    return joined.select(
        "doc_id",
        F.coalesce("names", F.array()).alias("licenses"),
        F.coalesce("best", F.lit(0.0)).alias("containment"),
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages as WARC transactions, then read them back and return the captures."""
    warc_dir = resolve_output_folder(spark, output_dir, "warc")
    warc_writer.write_warc(read_table(spark, data_dir, "pages"), warc_dir)
    page_id_fields = F.filter(
        F.flatten("metadata.fields"), lambda field: field["name"] == "page-id"
    )
    captures = checkpoint(
        warc_reader.read_captures(spark, warc_dir, payloads=False).select(
            "record_id",
            F.col("content.record_id").alias("content_id"),
            F.get(page_id_fields, 0)["value"].cast("long").alias("page_id"),
            "content.payload_bytes",
            "content.payload_digest",
            F.col("response.type").alias("record_type"),
        )
    )
    originals = captures.selectExpr("record_id AS content_id", "page_id AS original")
    refers_to = F.when(F.col("record_type") == "revisit", F.col("original")).alias(
        "refers_to"
    )
    return shuffle_join(captures, originals, "content_id", "left").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", refers_to
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 200-byte substrings, and report removed and retained text per document."""
    deduplicated = suffix_dedup.remove_repeats(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints of 3-word shingles differ in at most two bits."""
    components = simhash.find_near_duplicates(read_table(spark, data_dir, "documents"))
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    texts = html_extraction.extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return texts.select("page_id", "url", "text", n_chars, "n_shared_lines")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document using leave-one-out trigram counts."""
    return language_model.score_documents(read_table(spark, data_dir, "documents"))


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vectors linked by cosine similarity >= 0.95, marking each group's lowest id as kept."""
    components = embedding_dedup.near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings")
    )
    is_representative = F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept")
    return components.select(
        "vec_id", "n_links", "component_id", is_representative, "audited_recall"
    )
