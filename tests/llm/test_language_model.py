import math
from collections import Counter

import pytest

from roughselect.llm import jobs
from roughselect.llm.language_model import score_documents
from tests.llm.corpus import edge_case_documents, generate_text, table
from tests.support import read_rows


def tokens(text):
    return [None, *(text or "").encode().lower().split()]


def ngram_counts(texts, order):
    counts = Counter()
    for words in map(tokens, texts):
        counts[()] += len(words) - 1
        for n in range(1, order + 1):
            counts.update(zip(*(words[shift:] for shift in range(n))))
    return counts


def brute_force_scores(rows, order, training=None):
    counts = ngram_counts(
        [text for _, text in (rows if training is None else training)], order
    )
    for doc_id, text in rows:
        held_out_counts = ngram_counts([text] if training is None else [], order)
        words = tokens(text)
        log_score = 0.0
        n_backoffs = 0
        for end in range(2, len(words) + 1):
            ngram = tuple(words[max(0, end - order) : end])
            while len(ngram) > 1 and counts[ngram] == held_out_counts[ngram]:
                ngram, n_backoffs = ngram[1:], n_backoffs + 1
            smoothing = len(ngram) == 1
            context_count = counts[ngram[:-1]] - held_out_counts[ngram[:-1]] + smoothing
            log_score += math.log10(
                (counts[ngram] - held_out_counts[ngram] + smoothing) / context_count
            )
        yield doc_id, len(words) - 1, n_backoffs, log_score + n_backoffs * math.log10(
            0.4
        )


def assert_scores(result_df, expected):
    def sort_rows(rows):
        return sorted(rows, key=lambda row: (str(row[0]), *row[1:4]))

    actual, expected = sort_rows(result_df.collect()), sort_rows(expected)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row.log10_score for row in actual] == pytest.approx(
        [row[3] for row in expected]
    )
    perplexities = [10 ** (-score / n) if n else None for _, n, _, score in expected]
    assert [row.perplexity for row in actual] == pytest.approx(perplexities)


ROWS = [
    (i, f"{generate_text(i % 7, 12)} {generate_text(i, 20)} The END") for i in range(40)
]


@pytest.mark.parametrize(
    "order, block_bytes", [(1, 1 << 22), (3, 20_000), (5, 1 << 22)]
)
def test_leave_one_out_matches_brute_force(spark, order, block_bytes):
    rows = ROWS + edge_case_documents()
    scores_df = score_documents(
        table(spark, rows), order=order, block_bytes=block_bytes
    )
    assert_scores(scores_df, brute_force_scores(rows, order))


@pytest.mark.parametrize("training", [ROWS[:20], []])
def test_scores_with_separate_training_corpus(spark, training):
    scores_df = score_documents(table(spark, ROWS[15:]), table(spark, training))
    assert_scores(scores_df, brute_force_scores(ROWS[15:], 3, training))


def test_empty_table(spark):
    assert score_documents(table(spark, [])).collect() == []


def test_job_matches_brute_force(spark, small_data):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(small_data, "documents")]
    assert_scores(
        jobs.language_model_scores(spark, small_data), brute_force_scores(rows, 3)
    )
