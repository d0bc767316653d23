import re
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from roughselect import SettingsError
from roughselect.llm import jobs
from roughselect.llm.mixing import mix_sources, allocate_budget
from tests.llm.corpus import edge_case_documents, generate_text, table
from tests.support import to_multiset, read_rows

DOCS_SCHEMA = "doc_id long, text string, source string"


def size(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def compute_expected_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)
    }, {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_budget = sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            s: 3 * sizes[s] for s, target in targets.items() if target > 3 * sizes[s]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def assert_meets_targets(allocations, rows):
    sizes, by_source = Counter(), defaultdict(list)
    for _, text, source in rows:
        sizes[source] += size(text)
    for row in allocations:
        by_source[row.source].append(row)
    assert to_multiset((r.doc_id, r.size) for r in allocations) == to_multiset(
        (i, size(t)) for i, t, _ in rows
    )
    for source, target in compute_expected_targets(sizes).items():
        source_rows, epochs = by_source[source], target // (sizes[source] or 1)
        assert all(r.source_size == sizes[source] for r in source_rows)
        assert all(r.target == pytest.approx(target) for r in source_rows)
        assert all(
            r.copies in (epochs, epochs + 1) and r.taken <= 3 * r.size
            for r in source_rows
        )
        assert (
            abs(sum(r.taken for r in source_rows) - target)
            <= max(r.size for r in source_rows) / 2
        )


def test_redistributes_excess_budget_until_no_source_exceeds_cap():
    sizes = {"a": 1, "b": 10, "c": 89, "d": 5}
    weights = {"a": 5, "b": 2, "c": 1}
    assert allocate_budget(sizes, weights, Fraction(100), 3) == {
        "a": 3,
        "b": 30,
        "c": 67,
        "d": 0,
    }
    with pytest.raises(SettingsError):
        allocate_budget(sizes, {"a": -1}, Fraction(100), 3)


def test_meets_targets_on_edge_cases_regardless_of_partitioning(spark):
    sources = ["hot", "hot", "hot", None, "", "null", "Z", "￿", "😀"]
    rows = [(i, generate_text(i, 5 + i % 40), sources[i % 9]) for i in range(400)]
    rows += [(*row, "odd") for row in edge_case_documents()] + [
        (1000, None, "wordless")
    ]
    mix = mix_sources(table(spark, rows, DOCS_SCHEMA), jobs.repeating_weights)
    allocations = mix.allotment().collect()
    assert_meets_targets(allocations, rows)

    expected_copies = [
        (row.doc_id, epoch) for row in allocations for epoch in range(row.copies)
    ]
    assert mix.documents().columns == [*mix.docs.columns, "epoch"]
    assert to_multiset(mix.documents()[["doc_id", "epoch"]].collect()) == to_multiset(
        expected_copies
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        repartitioned_mix = mix_sources(
            table(spark, rows[::-1], DOCS_SCHEMA, 5), jobs.repeating_weights
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert to_multiset(repartitioned_mix.allotment().collect()) == to_multiset(
        allocations
    )


def test_samples_documents_in_proportion_to_quality(spark):
    docs_df = spark.range(9000).selectExpr(
        "id AS doc_id", "'word' AS text", "'a' AS source"
    )
    quality = F.get(F.array(F.lit(1.0), F.lit(4.0), F.lit(None)), F.col("doc_id") % 3)
    sampled_rows = (
        mix_sources(docs_df, {"a": 1}, quality, budget_share=0.05).documents().collect()
    )
    counts = Counter(row.doc_id % 3 for row in sampled_rows)
    assert len(sampled_rows) == 450 and counts[2] == 0
    assert 3 < counts[1] / counts[0] < 5


def test_empty_table_and_too_many_sources(spark):
    assert mix_sources(table(spark, [], DOCS_SCHEMA), {}).allotment().collect() == []
    with pytest.raises(SettingsError):
        mix_sources(
            table(spark, [(1, "x", "a"), (2, "x", "b")], DOCS_SCHEMA), {}, max_sources=1
        )


def test_job_meets_targets(spark, small_data):
    rows = [
        (r["doc_id"], r["text"], r["source"])
        for r in read_rows(small_data, "documents")
    ]
    assert_meets_targets(jobs.source_mix(spark, small_data).collect(), rows)
