import shutil
from pathlib import Path

import pytest

import corpus_pipeline
from roughselect import VersionedTable
from tests.llm.corpus import edge_case_documents, table
from tests.support import read_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_data_dir(spark, tmp_path, source_dir, rows):
    for name in ("labels", "benchmark"):
        shutil.copyfile(
            Path(source_dir) / f"{name}.parquet", tmp_path / f"{name}.parquet"
        )
    table(spark, rows, DOCUMENTS_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, small_data, tmp_path, out):
    rows = [tuple(row.values()) for row in read_rows(small_data, "documents")]
    labels = {row["doc_id"]: row["quality"] for row in read_rows(small_data, "labels")}
    words = " ".join(row[1] for row in rows if labels.get(row[0]) == 1).split()[::-7]
    clean_text, duplicated_text, passage, a, b, c = (
        " ".join(words[n : n + 300]) for n in range(0, 1800, 300)
    )
    benchmark_text = read_rows(small_data, "benchmark")[0]["text"]
    injected_texts = [
        clean_text,
        duplicated_text,
        duplicated_text.replace(" ", "  ", 3),
    ]
    injected_texts += [f"{a} {passage}", f"{b} {passage}", f"{c} {benchmark_text}"]
    rows += [
        (500 + n, text, "en", "src0", len(text))
        for n, text in enumerate(injected_texts)
    ]
    rows += [(doc_id, text, None, None, None) for doc_id, text in edge_case_documents()]

    mixed_df = corpus_pipeline.run(
        spark, write_data_dir(spark, tmp_path, small_data, rows), out
    )
    stage_dfs = [
        VersionedTable(spark, f"{out}/{name}").latest()
        for name, _ in corpus_pipeline.STAGES
    ]
    assert all(
        df.columns == table(spark, [], DOCUMENTS_SCHEMA).columns
        for df in stage_dfs[:-1]
    )
    filtered, deduplicated, stripped, decontaminated, _ = (
        {r.doc_id: r for r in df.collect()} for df in stage_dfs
    )

    assert all(doc_id in filtered for doc_id, label in labels.items() if label)
    assert sum(doc_id in filtered for doc_id, label in labels.items() if not label) <= 3
    assert set(range(500, 506)) <= set(filtered) and set(range(500, 506)) - set(
        deduplicated
    ) == {502}
    assert stripped[503].text.strip() == a and stripped[503].n_chars == len(
        stripped[503].text
    )
    assert 505 in stripped and 505 not in decontaminated
    assert (decontaminated[500].text, decontaminated[501].text) == (
        clean_text,
        duplicated_text,
    )

    assert all(
        row.doc_id in decontaminated and row.epoch < 3 for row in mixed_df.collect()
    )
    sizes_before, sizes_after = (
        [len((r.text or "").split()) for r in df.collect()] for df in stage_dfs[3:]
    )
    assert sum(sizes_after) == pytest.approx(sum(sizes_before), abs=max(sizes_before))


def test_empty_corpus(spark, small_data, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_data_dir(spark, tmp_path, small_data, [])
        ).collect()
        == []
    )
