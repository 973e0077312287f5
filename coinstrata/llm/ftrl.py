"""Sparse linear models trained with FTRL-Proximal (McMahan et al., 2013).

Each part of the training data is trained from the same initial state, and the states are averaged
after every round (iterative parameter mixing). The state has a fixed size, so it can be broadcast,
and a failed task only repeats its current round.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinstrata.llm.fitting import dealt_into_parts


@dataclass(frozen=True)
class Instances:
    """Sparse feature vectors in coordinate (COO) format.

    Entry ``i`` adds ``values[i]`` to feature ``features[i]`` of vector ``rows[i]``. Vector ``r``
    represents all or part of the text ``texts[r]``.
    """

    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray
    texts: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each vector with ``weights``."""
        return np.bincount(
            self.rows, weights[self.features] * self.values, len(self.texts)
        )


@dataclass(frozen=True)
class TrainingSettings:
    """FTRL training hyperparameters.

    Features are hashed into ``2 ** feature_bits`` weights. ``alpha`` and ``beta`` set the learning
    rates, ``l1`` and ``l2`` the regularisation, and ``lowest_weight`` the lower bound on weights.
    In each round, every part of about ``part_bytes`` is processed in mini-batches of
    ``batch_size``. Small parts run extra passes until they reach ``min_steps`` updates.
    """

    alpha: float
    beta: float
    l1: float
    l2: float = 0.0
    lowest_weight: float = -math.inf
    feature_bits: int = 18
    batch_size: int = 16
    min_steps: int = 300
    part_bytes: int = 8 * 2**20


Featurize = Callable[[pa.Array, int], Instances]
GradientFn = Callable[[Instances, np.ndarray, np.ndarray], np.ndarray]


def fit(
    documents: DataFrame,
    labels: DataFrame,
    featurize: Featurize,
    grad_fns: Sequence[GradientFn],
    settings: TrainingSettings,
) -> np.ndarray:
    """Fit model weights to ``labels``, which has the columns ``doc_id`` and ``label`` (0 or 1).

    Runs one round per function in ``grad_fns``. Each takes instances, margins and labels, and
    returns the gradient of the loss with respect to the margins. Labels other than 0 or 1,
    including null, are ignored, and multiple labels for a document are averaged. Every round uses
    all labelled documents; if there are none, all weights are 0.
    """
    valid_labels = labels.filter(
        F.col("label").isin(0, 1) & F.col("doc_id").isNotNull()
    )
    state = np.zeros((2, 2**settings.feature_bits))
    with dealt_into_parts(documents, valid_labels, settings.part_bytes) as parts:
        for grad_fn in grad_fns:
            state += (
                parts.sum(partial(_train_part, featurize, grad_fn, settings), state)
                / parts.count
            )
    return _compute_weights(*state, settings).astype(np.float32)


def feature_indices(hashes: np.ndarray, feature_bits: int) -> np.ndarray:
    """Map each 64-bit hash to a feature index using its top ``feature_bits`` bits."""
    return (hashes >> np.uint64(64 - feature_bits)).astype(np.int32)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -margins))


def _compute_weights(
    z: np.ndarray, n: np.ndarray, settings: TrainingSettings
) -> np.ndarray:
    """Compute FTRL weights from the sums of adjusted (``z``) and squared (``n``) gradients."""
    shrunk = np.sign(z) * np.maximum(np.abs(z) - settings.l1, 0)
    return np.maximum(
        -shrunk / ((settings.beta + np.sqrt(n)) / settings.alpha + settings.l2),
        settings.lowest_weight,
    )


def _train_part(
    featurize: Featurize,
    grad_fn: GradientFn,
    settings: TrainingSettings,
    part: pa.Table,
    start: np.ndarray,
) -> np.ndarray:
    """Train on ``part`` for one round from the state ``start`` and return the state delta."""
    batches = []
    for batch in part.combine_chunks().to_batches(settings.batch_size):
        instances = featurize(batch["text"], settings.feature_bits)
        dict_encoded = pa.array(instances.features).dictionary_encode()
        reindexed = replace(instances, features=dict_encoded.indices.to_numpy())
        batches.append(
            (dict_encoded.dictionary.to_numpy(), reindexed, batch["label"].to_numpy())
        )
    z, n = state = start.astype(float)
    for active, instances, labels in batches * math.ceil(
        settings.min_steps / len(batches)
    ):
        weights = _compute_weights(z[active], n[active], settings)
        margin_grads = grad_fn(instances, instances.dot(weights), labels)
        gradient = np.bincount(
            instances.features,
            margin_grads[instances.rows] * instances.values,
            len(active),
        )
        new_n = n[active] + gradient**2
        z[active] += (
            gradient - (np.sqrt(new_n) - np.sqrt(n[active])) / settings.alpha * weights
        )
        n[active] = new_n
    return state - start
