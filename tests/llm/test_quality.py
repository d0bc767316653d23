import zlib

import numpy as np
import pytest

from roughselect.llm import byte_cnn, jobs
from roughselect.llm.quality import QualityClassifier
from tests.llm.corpus import edge_case_documents, generate_text, table
from tests.support import read_rows

LABELS_SCHEMA = "doc_id long, quality int"


def random_network():
    rng = np.random.default_rng(0)
    network = byte_cnn.ByteCnn.untrained(rng, 0.5)
    network = network._replace(output=rng.normal(size=len(network.output)))
    return byte_cnn.ByteCnn(*(weights.astype(np.float64) for weights in network))


def test_gradients_match_finite_differences():
    network = random_network()
    labels = np.array([0, 1, 1])
    texts = [
        generate_text(seed, 40).encode()[: byte_cnn.CHUNK_BYTES] for seed in range(3)
    ]
    chunks = np.frombuffer(b"".join(texts), np.uint8).reshape(3, 1, -1)

    def compute_loss():
        scores = network.probabilities(texts)
        return -np.log(np.where(labels, scores, 1 - scores)).sum()

    for weights, gradient in zip(
        network, network.gradients(chunks, labels, np.ones(3))
    ):
        max_index = np.abs(gradient).argmax()
        base_loss = compute_loss()
        weights.flat[max_index] += 1e-7
        assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
            gradient.flat[max_index], rel=1e-3
        )


@pytest.mark.parametrize("place", [0, 25_000, 49_990])
def test_edit_anywhere_in_long_text_changes_score(place):
    text = bytearray(b"ab" * 25_000)
    original_text = bytes(text)
    text[place : place + 10] = b"#!%&$*Q7_?"
    original_score, edited_score = random_network().probabilities(
        [original_text, bytes(text)]
    )
    assert original_score != edited_score


def test_edge_case_rows_are_scored_by_text_only(spark):
    # The low-quality text is synthetic test data.
    rows = [
        (
            i,
            (
                generate_text(i, 80)
                if i % 2
                else generate_text(i, 80).replace(" ", "### ")
            ),
        )
        for i in range(40)
    ]
    labels = [(i, i % 2) for i in range(30)] + [
        (904, 1),
        (900, None),
        (None, 1),
        (777, 0),
        (1, 1),
    ]
    docs_df = table(spark, rows + edge_case_documents())
    classifier = QualityClassifier.fit(
        docs_df, table(spark, labels, LABELS_SCHEMA), 24, n_steps=40
    )
    scored_rows = classifier.score(docs_df).collect()
    scores = dict(scored_rows)
    assert len(scored_rows) == len(rows + edge_case_documents())
    assert all(0 <= row.score <= 1 for row in scored_rows)
    assert scores[900] == pytest.approx(scores[901])
    assert [scores[i] >= 0.5 for i in range(30, 40)] == [False, True] * 5

    filtered_df = classifier.keep(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert filtered_df.count() == sum(row.score >= 0.5 for row in scored_rows)
    reversed_labels_df = table(spark, labels[::-1], LABELS_SCHEMA)
    retrained = QualityClassifier.fit(
        docs_df.repartition(3), reversed_labels_df, 24, n_steps=40
    )
    assert all(map(np.array_equal, retrained.network, classifier.network))


def test_score_defaults_to_one_half_without_labels(spark):
    classifier = QualityClassifier.fit(
        table(spark, []), table(spark, [], LABELS_SCHEMA)
    )
    assert classifier.score(table(spark, [])).collect() == []
    assert classifier.score(table(spark, [(1, "text")])).collect() == [(1, 0.5)]


def test_job_is_accurate_on_held_out_documents(spark, medium_data):
    labels = {row["doc_id"]: row["quality"] for row in read_rows(medium_data, "labels")}
    rows = jobs.quality_scores(spark, medium_data).collect()
    assert len(rows) == len(read_rows(medium_data, "documents"))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    for label, min_recall in ((0, 0.85), (1, 0.98)):
        held_out_rows = [
            row for row in rows if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= min_recall
