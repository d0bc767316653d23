import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roughselect.llm import jobs
from roughselect.llm.anchors import TILE_BYTES, AnchorFinder
from roughselect.llm.suffix_dedup import remove_repeats, strip_repeats
from roughselect.llm.suffix_sort import MERSENNE_31, SuffixComparer, sort_suffixes
from tests.llm.corpus import edge_case_documents, generate_text, table
from tests.support import to_multiset, read_rows


def brute_force_suffix_dedup(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    windows = [
        [text[i : i + length] for i in range(len(text) - length + 1)] for text in texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for (doc_id, _), text, doc_windows in zip(rows, texts, windows):
        removal_mask = bytearray(len(text))
        for start, window in enumerate(doc_windows):
            if counts[window] > 1:
                removal_mask[start : start + length] = b"x" * length
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        yield doc_id, len(text), spans, bytes(
            b for b, is_removed in zip(text, removal_mask) if not is_removed
        )


@settings(deadline=None, max_examples=60)
@given(
    st.text("abc", min_size=8, max_size=60),
    st.integers(1, 8),
    st.sampled_from([251, MERSENNE_31]),
)
def test_suffix_sort_is_exact_despite_hash_collisions(letters, depth, modulus):
    text = letters.encode()
    starts = np.arange(len(text) - depth + 1)
    suffixes, lcp_lengths = sort_suffixes(text, starts, starts % 2, depth, modulus)
    assert list(suffixes) == sorted(
        starts, key=lambda pos: (pos % 2, text[pos : pos + depth])
    )
    for previous, current, length in zip(suffixes, suffixes[1:], lcp_lengths[1:]):
        common_prefix = os.path.commonprefix([text[previous:], text[current:]])[:depth]
        assert length == (len(common_prefix) if previous % 2 == current % 2 else 0)


def test_hash_collision_fails_verification():
    comparer = SuffixComparer(
        np.array([1, 2, 8, 2], np.uint8), depth=2, base=3, modulus=7
    )
    left, right = np.array([0]), np.array([2])
    assert comparer.common_extension(left, right) == 2
    assert not comparer.confirms(left, right, np.array([2]))


def test_runs_cover_each_suffix_once_and_equal_windows_share_an_anchor():
    texts = [
        generate_text(1, 1500).encode(),
        b"short",
        b"x" + generate_text(1, 1500).encode(),
        b"ab" * TILE_BYTES,
    ]
    anchors, coverage = {}, Counter()
    for text_index, start, end, anchor_pos, key in (
        AnchorFinder(40, 20).runs(texts).tolist()
    ):
        for suffix in range(start, end):
            coverage[text_index, suffix] += 1
            window = texts[text_index][suffix : suffix + 40]
            assert anchors.setdefault(window, (key, anchor_pos - suffix)) == (
                key,
                anchor_pos - suffix,
            )
    assert coverage == {
        (i, pos): 1 for i, text in enumerate(texts) for pos in range(len(text) - 39)
    }


@pytest.mark.parametrize("length, max_bucket", [(200, 1024), (200, 6), (9, 24)])
def test_matches_brute_force(spark, length, max_bucket):
    passage = generate_text("passage", 70)
    digits = "".join(f"{n:04d}" for n in range(100))
    rows = [
        (i, f"{generate_text(i, 5 + i)} {passage} {generate_text(-i, 30)}")
        for i in range(1, 25)
    ]
    rows += [
        (30, "a" * 200),
        (31, "b" * 201),
        (32, "cd" * 5000),
        (33, f"<{digits[:199]}>"),
        (34, f"[{digits[:199]}]"),
        (35, f"<{digits[200:]}>"),
        (36, f"[{digits[200:]}]"),
        (37, passage[:150]),
        (38, passage[150:300]),
        (39, f"{generate_text('self', 50)} | {generate_text('self', 50)}"),
    ]
    rows += edge_case_documents() if length > 9 else []
    result_df = remove_repeats(table(spark, rows), length, max_bucket)
    assert to_multiset(result_df.collect()) == to_multiset(
        brute_force_suffix_dedup(rows, length)
    )


def test_strip_preserves_columns_and_utf8_boundaries_and_drops_emptied_rows(spark):
    passage = generate_text("shared", 60)
    rows = [(1, f"xé{passage}é"), (2, f"yũ{passage}ñ z"), (3, passage)]
    rows += [(4, None), (5, " "), (6, "é")]
    docs_df = table(spark, rows)
    stripped_df = strip_repeats(docs_df)
    assert stripped_df.columns == docs_df.columns
    texts = dict(stripped_df[["doc_id", "text"]].collect())
    assert texts == {1: "x", 2: "y z", 4: None, 5: " ", 6: "é"}


def test_empty_table(spark):
    assert remove_repeats(table(spark, [])).collect() == []


def test_job_matches_brute_force(spark, small_data):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(small_data, "documents")]
    expected = [
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, size, spans, retained in brute_force_suffix_dedup(rows, 200)
    ]
    assert to_multiset(
        jobs.repeated_substrings(spark, small_data).collect()
    ) == to_multiset(expected)
