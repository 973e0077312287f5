"""Toxicity classification using multiple-instance learning.

A logistic model over hashed words and word prefixes assigns each sentence a probability, and these
are pooled into a document score with noisy-OR: ``1 - prod(1 - p)``. Training uses only document
labels but attributes them to individual sentences, so the model can also locate toxic spans.
Weights are non-negative, so padding a toxic sentence with benign words cannot lower its score.
Words are deduplicated per sentence, so repeating a benign word cannot raise the score.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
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
from coinstrata.llm.words import (
    SPLIT_ON_NON_ALPHANUMERIC,
    Words,
    counts_to_offsets,
    normalize_text,
    build_list_array,
    text_bytes,
)

TOXICITY_TRAINING = TrainingSettings(
    alpha=1.0, beta=1.0, l1=2.0, lowest_weight=0.0, feature_bits=20
)

_STEM_BYTES = (4, 5, 6, 7)
# Use a very low prior per sentence, or long documents would score as toxic from length alone.
_PRIOR_MARGIN = -9.0
# Assumed fraction of toxic sentences that an annotator detects, per training round. Starting at 1
# would let the first toxic sentence explain away the label, leaving no gradient for the others.
_DETECTION_RATES = (0.3, 1.0, 1.0)
_ALMOST_ONE = np.nextafter(1, 0)
_SCORED_SCHEMA = "doc_id long, score double, offending array<struct<start: long, end: long, score: double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """A trained toxicity classifier with one weight per hashed sentence feature."""

    weights: np.ndarray

    @classmethod
    def train(
        cls,
        documents_df: DataFrame,
        labels: DataFrame,
        settings: TrainingSettings = TOXICITY_TRAINING,
    ) -> "ToxicityModel":
        """Train on ``labels`` (``doc_id``, ``label``). If empty, all sentences score the same."""
        gradient_fns = [partial(_noisy_or_gradients, rate) for rate in _DETECTION_RATES]
        return cls(fit(documents_df, labels, _featurize, gradient_fns, settings))

    def score(
        self, documents_df: DataFrame, sentence_threshold: float = 0.5
    ) -> DataFrame:
        """Return ``doc_id``, ``score`` and the ``offending`` sentences for each row.

        Sentences scoring at least ``sentence_threshold`` are reported with their score and their
        zero-based, end-exclusive code point span. Results depend only on the full text, so
        duplicate rows score the same. Null or empty text has no sentences and scores 0.
        """
        weights_bc = documents_df.sparkSession.sparkContext.broadcast(self.weights)

        def score_batches(batches: Batches) -> Batches:
            return (
                _score_batch(batch, weights_bc.value, sentence_threshold)
                for batch in batches
            )

        return map_batches(
            documents_df.select(F.col("doc_id").cast("long"), "text"),
            score_batches,
            _SCORED_SCHEMA,
        )


def _score_batch(
    batch: pa.RecordBatch, weights: np.ndarray, threshold: float
) -> pa.RecordBatch:
    sentences, doc_bounds = _split_sentences(batch["text"])
    instances = _build_instances(sentences, doc_bounds, len(weights).bit_length() - 1)
    probs = sigmoid(instances.dot(weights) + _PRIOR_MARGIN)
    toxic_idx = np.flatnonzero(probs >= threshold)
    offsets = counts_to_offsets(pc.utf8_length(sentences).to_numpy())
    doc_starts = offsets[doc_bounds[instances.texts[toxic_idx]]]
    toxic_spans = pa.StructArray.from_arrays(
        [
            offsets[toxic_idx] - doc_starts,
            offsets[toxic_idx + 1] - doc_starts,
            probs[toxic_idx],
        ],
        ["start", "end", "score"],
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "score": _noisy_or(probs, instances.texts, len(batch)),
            "offending": build_list_array(
                np.searchsorted(toxic_idx, doc_bounds), toxic_spans
            ),
        }
    )


def _split_sentences(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of sentences and the offsets that delimit each text's sentences.

    A sentence ends at a newline, or at a space following ``.``, ``?`` or ``!``.
    """
    data, offsets = text_bytes(texts)
    byte_values = np.frombuffer(data.translate(bytes.maketrans(b"?!", b"..")), np.uint8)
    punct_idx = np.flatnonzero(byte_values[:-1] == ord("."))
    punct_idx = punct_idx[
        (byte_values[punct_idx + 1] == ord(" ")) & ~np.isin(punct_idx + 1, offsets)
    ]
    bounds = np.unique(
        np.concatenate(
            [offsets, punct_idx + 2, np.flatnonzero(byte_values == ord("\n")) + 1]
        )
    )
    buffers = pa.py_buffer(bounds), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(bounds) - 1, *buffers), np.searchsorted(
        bounds, offsets
    )


def _featurize(texts: pa.Array, feature_bits: int) -> Instances:
    return _build_instances(*_split_sentences(texts), feature_bits)


def _build_instances(
    sentences: pa.Array, doc_bounds: np.ndarray, feature_bits: int
) -> Instances:
    words = Words.split(normalize_text(sentences), SPLIT_ON_NON_ALPHANUMERIC).distinct()
    sentence_idx = words.owners()
    word_lengths = words.ends - words.starts
    feature_groups = [(sentence_idx, words.hashes())]
    for stem_len in _STEM_BYTES:
        has_stem = word_lengths >= stem_len
        feature_groups.append(
            (
                sentence_idx[has_stem],
                words.hashes(seed=stem_len, first_bytes=stem_len)[has_stem],
            )
        )
    row_idx, feature_hashes = map(np.concatenate, zip(*feature_groups))
    doc_idx = np.repeat(np.arange(len(doc_bounds) - 1), np.diff(doc_bounds))
    col_idx = feature_indices(feature_hashes, feature_bits)
    return Instances(
        row_idx.astype(np.int32), col_idx, np.ones(len(row_idx), np.float32), doc_idx
    )


def _noisy_or(probs: np.ndarray, doc_idx: np.ndarray, n_docs: int) -> np.ndarray:
    log_nontoxic_probs = np.log1p(-np.minimum(probs, _ALMOST_ONE))
    return 0.0 - np.expm1(np.bincount(doc_idx, log_nontoxic_probs, n_docs))


def _noisy_or_gradients(
    detection_rate: float, instances: Instances, margins: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return the gradient of each document's log loss with respect to its sentence margins."""
    probs = np.minimum(sigmoid(margins + _PRIOR_MARGIN), _ALMOST_ONE)
    detection_probs = detection_rate * probs
    scores = np.maximum(
        _noisy_or(detection_probs, instances.texts, len(labels)), np.finfo(float).tiny
    )
    return (
        detection_probs
        * (1 - probs)
        / (1 - detection_probs)
        * (1 - labels / scores)[instances.texts]
    )
