"""Document quality scoring with a byte-level convolutional network."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roughselect.llm import byte_cnn
from roughselect.llm.batches import batch_by_size, values
from roughselect.llm.columns import utf8_bytes, shuffle_join
from roughselect.plans.parallelism import spread

_BYTES_PER_BATCH = 1 << 20
_N_EXCERPTS = 8


@dataclass(frozen=True)
class QualityClassifier:
    """Trained classifier that scores full texts on the executors.

    Scores depend only on the text, so duplicate rows get the same score. Null text is scored as an
    empty string.
    """

    network: byte_cnn.ByteCnn

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_documents: int = 4096,
        max_bytes: int = 4096,
        n_steps: int = 600,
        seed: int = 42,
    ) -> QualityClassifier:
        """Train on ``docs`` to predict ``labels.quality``. Labels other than 0 or 1 are ignored.

        Training uses a deterministic sample of at most ``max_documents`` labelled documents. Texts
        longer than ``max_bytes`` are reduced to that size by taking evenly spaced excerpts. Unless
        both classes are present, the model predicts the smoothed class prior for every text, which
        is 0.5 when there are no labels.
        """
        sampling_key = F.xxhash64("doc_id", F.lit(seed))
        valid_labels = labels.where(F.col("quality").isin(0, 1)).select(
            "doc_id", "quality"
        )
        matched_labels = shuffle_join(
            valid_labels, docs.select("doc_id"), "doc_id", "left_semi"
        )
        sampled_labels = matched_labels.orderBy(sampling_key, "quality").limit(
            max_documents
        )
        examples = docs.select("doc_id", "text").join(
            F.broadcast(sampled_labels), "doc_id"
        )
        sample = (
            examples.select(
                sampling_key.alias("draw"),
                "quality",
                _sample_excerpts(max_bytes).alias("data"),
            )
            .orderBy("draw", "quality", "data")
            .limit(max_documents)
            # Merge on an executor so that only the final sample is collected to the driver.
            .repartition(1)
            .collect()
        )
        sample.sort()
        texts = [bytes(row.data) for row in sample]
        targets = [row.quality for row in sample]
        return cls(byte_cnn.train(texts, targets, n_steps, seed))

    def probability(self, text_bytes: Column) -> Column:
        """Return the probability (0 to 1) that the UTF-8 encoded text is high quality."""
        network = self.network

        def predict_proba(texts: pa.Array) -> pa.Array:
            batch_scores = map(
                network.probabilities,
                batch_by_size(values(texts), len, _BYTES_PER_BATCH),
            )
            return pa.array(np.concatenate([np.empty(0), *batch_scores]))

        return F.arrow_udf(predict_proba, "double")(text_bytes)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score`` for every row. Other columns are ignored."""
        texts = spread(docs.select("doc_id", "text"))
        return texts.select("doc_id", self.probability(utf8_bytes()).alias("score"))

    def keep(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Filter to rows that score at least ``min_score``, preserving all columns."""
        return docs.where(self.probability(utf8_bytes()) >= min_score)


def _sample_excerpts(max_bytes: int) -> Column:
    data = utf8_bytes()
    excerpt_len = max_bytes // _N_EXCERPTS
    stride = ((F.length(data) - excerpt_len) / (_N_EXCERPTS - 1)).cast("int")
    excerpts = [
        F.substring(data, stride * i + 1, excerpt_len) for i in range(_N_EXCERPTS)
    ]
    return F.when(F.length(data) <= max_bytes, data).otherwise(F.concat(*excerpts))
