import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roughselect.llm import jobs
from roughselect.llm.decontamination import (
    MatchSettings,
    decontaminate,
    find_contamination,
)
from roughselect.llm.seed_join import candidate_pairs
from roughselect.llm.tiling import find_greedy_tiles
from tests.llm.corpus import edge_case_documents, generate_text, table
from tests.support import get_physical_plan, read_rows

ITEMS_SCHEMA = "item_id long, text string"
TOKEN_LISTS = st.lists(st.integers(0, 3), max_size=25)


def brute_force_tiles(pattern, text, min_length):
    pattern, text = list(pattern), list(text)
    for length in range(len(pattern), min_length - 1, -1):
        for i in range(len(pattern) - length + 1):
            for j in range(len(text) - length + 1):
                if (
                    all(pattern[i : i + length])
                    and pattern[i : i + length] == text[j : j + length]
                ):
                    pattern[i : i + length] = text[j : j + length] = [0] * length
                    yield i, j, length


@settings(deadline=None, max_examples=300)
@given(TOKEN_LISTS, TOKEN_LISTS, st.integers(1, 4))
def test_tiling_matches_brute_force(pattern, text, min_length):
    assert find_greedy_tiles(pattern, text, min_length) == list(
        brute_force_tiles(pattern, text, min_length)
    )


@pytest.mark.parametrize("index_bytes", [1 << 20, 200])
def test_detects_verbatim_reordered_and_reformatted_items(spark, index_bytes):
    words = [f"wörd{n}" for n in range(40)]
    a, b, c, d = (" ".join(words[n : n + 10]) for n in range(0, 40, 10))
    item = (7, " ".join(words))
    items_df = table(
        spark,
        [item, item, (8, None), (9, ""), (10, "one"), (None, generate_text(5, 20))],
        ITEMS_SCHEMA,
    )
    rows = [
        (1, f"{generate_text(1, 30)} {a} {b} {c} {d} {generate_text(2, 30)}"),
        (2, f"{d} gap {b}\n{a} gap {c}"),
        (3, ",\n".join(words).upper()),
        (4, f"{generate_text(3, 30_000)} {c} gap {a}"),
        (5, f"{a} {a} {a} {a}"),
        (6, " ".join(reversed(words))),
        (7, generate_text(5, 20)),
    ]
    docs_df = table(spark, rows + edge_case_documents())
    actual = find_contamination(
        docs_df, items_df, MatchSettings(index_bytes=index_bytes)
    ).collect()
    assert len(actual) == len(rows + edge_case_documents())
    assert {row.doc_id: row.matches for row in actual if row.matches} == {
        1: [(7, 1.0, [(0, 30, 40)])],
        2: [(7, 1.0, [(0, 21, 10), (10, 11, 10), (20, 32, 10), (30, 0, 10)])],
        3: [(7, 1.0, [(0, 0, 40)])],
        4: [(7, 0.5, [(0, 30_011, 10), (20, 30_000, 10)])],
        7: [(None, 1.0, [(0, 0, 20)])],
    }
    clean_df = decontaminate(docs_df, items_df, MatchSettings(index_bytes=index_bytes))
    assert clean_df.columns == docs_df.columns
    assert clean_df.count() == len(actual) - 5


def test_empty_tables(spark):
    docs_df = table(spark, [(1, "a b c d")])
    items_df = table(spark, [(1, "a b c d")], ITEMS_SCHEMA)
    assert find_contamination(docs_df, table(spark, [], ITEMS_SCHEMA)).collect() == [
        (1, [])
    ]
    assert find_contamination(table(spark, []), items_df).collect() == []


def test_empty_tables_when_benchmark_is_not_broadcast(spark):
    docs_df = table(spark, [(1, "a b c d")])
    shuffle_settings = MatchSettings(index_bytes=1)
    assert find_contamination(
        docs_df, table(spark, [(1, None)], ITEMS_SCHEMA), shuffle_settings
    ).collect() == [(1, [])]
    assert decontaminate(
        table(spark, []), table(spark, [(1, "a b c d")], ITEMS_SCHEMA), shuffle_settings
    ).isEmpty()


@pytest.mark.parametrize("min_match, min_coverage", [(2, 0.7), (3, 0.5), (1, 1.0)])
def test_shuffle_seed_join_finds_all_matches(
    spark, nothing_broadcast, min_match, min_coverage
):
    rng = random.Random(min_match)
    items, texts = (
        [
            rng.choices(range(1, 7), [8, 4, 2, 1, 1, 1], k=rng.randint(1, 14))
            for _ in range(60)
        ]
        for _ in range(2)
    )
    expected = {
        (doc_id, item_id): coverage
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (
            coverage := sum(n for *_, n in brute_force_tiles(item, text, min_match))
            / len(item)
        )
        >= min_coverage
    }
    item_rows, doc_rows = (
        [
            (row_id, " ".join(map(str, tokens)))
            for row_id, tokens in enumerate(sequences)
        ]
        for sequences in (items, texts)
    )
    match_settings = MatchSettings(min_match, min_coverage, index_bytes=64)
    result_df = find_contamination(
        table(spark, doc_rows), table(spark, item_rows, ITEMS_SCHEMA), match_settings
    )
    matches = {
        (row.doc_id, m.item_id): m.coverage
        for row in result_df.collect()
        for m in row.matches
    }
    assert matches == expected and 0 < len(expected) < len(items) * len(texts) / 2


def test_phrase_common_to_all_items_and_documents_adds_no_candidate_pairs(spark):
    phrase = generate_text("instruction", 8)
    questions = [
        f"{phrase} " + " ".join(f"q{n}w{k}" for k in range(12)) for n in range(200)
    ]
    texts = [
        questions[17],
        *(f"{generate_text(n, 20)} {phrase}" for n in range(1, 200)),
    ]
    items_df = table(spark, enumerate(questions), ITEMS_SCHEMA)
    docs_df = table(spark, enumerate(texts))
    pairs_df = candidate_pairs(
        docs_df.selectExpr("doc_id AS id", "0 AS tag", "binary(text) AS data"),
        items_df.selectExpr("item_id AS item", "binary(text) AS data"),
        min_match=4,
        min_coverage=0.5,
        filter_bytes=1024,
    )
    assert pairs_df.collect() == [(0, 0, 17)]


def test_job_matches_tiling_without_seed_index(spark, small_data):
    vocabulary = {}

    def tokenize(row):
        words = re.findall(r"\w+", row["text"].casefold())
        token_ids = [vocabulary.setdefault(word, len(vocabulary) + 1) for word in words]
        return token_ids, set(zip(token_ids, token_ids[1:], token_ids[2:]))

    items = {
        row["item_id"]: tokenize(row) for row in read_rows(small_data, "benchmark")
    }
    docs = {row["doc_id"]: tokenize(row) for row in read_rows(small_data, "documents")}
    expected = {
        (doc_id, item_id)
        for doc_id, (text, doc_trigrams) in docs.items()
        for item_id, (item, item_trigrams) in items.items()
        if doc_trigrams & item_trigrams
        and 2 * sum(t.length for t in find_greedy_tiles(item, text, 4)) >= len(item)
    }
    result_df = jobs.benchmark_contamination(spark, small_data)
    assert {
        (row.doc_id, m.item_id) for row in result_df.collect() for m in row.matches
    } == expected
    assert expected and "Join" not in get_physical_plan(result_df)
