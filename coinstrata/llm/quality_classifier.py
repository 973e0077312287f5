"""Quality classifier: logistic regression on hashed word n-grams, trained with FTRL.

The features are relative unigram and bigram frequencies (punctuation counts as words), word shape
bigrams, and a length bucket. Shape bigrams capture all-caps text and repeated words even when the
words were not seen in training. Scoring a text takes a single sparse dot product.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinstrata.llm.batches import Batches, map_batches
from coinstrata.llm.ftrl import (
    Instances,
    TrainingSettings,
    feature_indices,
    fit,
    sigmoid,
)
from coinstrata.llm.words import SPLIT_KEEP_PUNCTUATION, Words, mix64, window_hashes

QUALITY_TRAINING = TrainingSettings(alpha=1.0, beta=0.1, l1=0.02)

_CHAR_SHAPE_TABLE = np.frombuffer(
    bytes.maketrans(
        (string.ascii_uppercase + string.ascii_lowercase + string.digits).encode()
        + bytes(range(128, 256)),
        b"A" * 26 + b"a" * 26 + b"0" * 10 + b"a" * 128,
    ),
    np.uint8,
).astype(np.uint64)


@dataclass(frozen=True)
class QualityClassifier:
    """A trained model with one weight per hashed feature."""

    weights: np.ndarray

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        settings: TrainingSettings = QUALITY_TRAINING,
        rounds: int = 3,
    ) -> "QualityClassifier":
        """Train on ``labels`` (``doc_id``, ``label``). With no labels, every score is 0.5."""
        return cls(
            fit(documents, labels, _featurize, [_log_loss_gradients] * rounds, settings)
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the probability of label 1, for every row.

        The score depends only on the full text, so duplicate rows get the same score. Null or
        empty text is scored on its length alone.
        """
        broadcast_weights = documents.sparkSession.sparkContext.broadcast(self.weights)
        feature_bits = len(self.weights).bit_length() - 1

        def score_batches(batches: Batches) -> Batches:
            for batch in batches:
                margins = _featurize(batch["text"], feature_bits).dot(
                    broadcast_weights.value
                )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "score": sigmoid(margins)}
                )

        rows = documents.select(F.col("doc_id").cast("long"), "text")
        return map_batches(rows, score_batches, "doc_id long, score double")


def _featurize(texts: pa.Array, feature_bits: int) -> Instances:
    words = Words.split(texts, SPLIT_KEEP_PUNCTUATION)
    hashes = words.hashes()
    counts = words.counts()
    has_next = words.fits(2)
    word_to_text = words.owners().astype(np.int32)
    text_indices = np.arange(len(texts), dtype=np.int32)
    term_weights = (1 / counts[word_to_text]).astype(np.float32)
    ones = np.ones(len(texts), np.float32)
    length_buckets = (2 * np.log2(counts + 1)).astype(np.uint64)
    feature_groups = [
        (word_to_text, hashes, term_weights),
        (
            word_to_text[has_next],
            window_hashes(hashes, 2)[has_next],
            term_weights[has_next],
        ),
        (
            word_to_text[has_next],
            _hash_shape_bigrams(words, hashes)[has_next],
            term_weights[has_next],
        ),
        (text_indices, mix64(length_buckets + np.uint64(1)), ones),
        (text_indices, np.zeros(len(texts), np.uint64), ones),
    ]
    rows, features, values = map(np.concatenate, zip(*feature_groups))
    return Instances(
        rows, feature_indices(features, feature_bits), values, text_indices
    )


def _hash_shape_bigrams(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Hash each bigram by its words' first and last character classes and their equality."""
    byte_values = np.frombuffer(words.data, np.uint8)
    shapes = (
        _CHAR_SHAPE_TABLE[byte_values[words.starts]] << np.uint64(8)
        | _CHAR_SHAPE_TABLE[byte_values[words.ends - 1]]
    )
    bigrams = shapes << np.uint64(16) | np.roll(shapes, -1)
    return mix64(bigrams << np.uint64(1) | (hashes == np.roll(hashes, -1)))


def _log_loss_gradients(
    instances: Instances, margins: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    return sigmoid(margins) - labels[instances.texts]
