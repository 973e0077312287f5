"""A latent semantic space of passages: hashed TF-IDF reduced by a distributed randomised SVD.

The SVD uses the subspace iteration of Halko, Martinsson and Tropp (2011). The matrix ``A`` of all
passages never leaves the executors: the first pass sums ``A.T @ R`` over its partitions for a
random sign matrix ``R``, and each later pass sums ``A.T @ (A @ Q)``. Only that product, whose size
is fixed by the settings, is collected to the driver.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinstrata.llm.batches import BATCH_BYTES, Batches, map_batches, text_sizes
from coinstrata.llm.fitting import SLICES_SCHEMA, collect_sum, slice_vector
from coinstrata.llm.words import (
    SPLIT_ON_NON_ALPHANUMERIC,
    Words,
    counts_to_offsets,
    normalize_text,
    mix64,
    concat_ranges,
)
from coinstrata.operators.reuse import workspace

_OVERSAMPLING = 16
_ROWS_IN_CACHE = 256
_SIGNS_PER_PASSAGE = 4
_MIN_PARTIAL_SUMS = 3
_TERMS_SCHEMA = "terms binary, is_query boolean"
_TERM_BATCH_BYTES = BATCH_BYTES // 2


@dataclass(frozen=True)
class LatentSettings:
    """Settings for embedding passages in a latent space of ``rank`` dimensions.

    Passages have ``passage_words`` words and overlap by half. Words are hashed into
    ``2 ** term_bits`` terms, whose frequencies are counted over the whole corpus. The SVD makes
    ``passes`` passes over the queries and all documents; the documents' total weight is
    ``corpus_weight`` times that of the queries. A task processes ``part_bytes`` of terms or more.
    """

    passage_words: int = 32
    term_bits: int = 15
    rank: int = 256
    passes: int = 2
    corpus_weight: float = 0.25
    part_bytes: int = 8 * 2**20
    seed: int = 0

    @property
    def term_type(self) -> np.dtype:
        """The smallest dtype that fits every term ID, including the padding term."""
        return np.min_scalar_type(2**self.term_bits)

    def terms_of(self, hashes: np.ndarray) -> np.ndarray:
        """Map each word hash to its term ID."""
        return hashes >> np.uint64(64 - self.term_bits)


@dataclass(frozen=True)
class PassageTerms:
    """The term IDs of the passages in a batch of texts. The passages cover every word.

    Row ``h`` of ``halves`` holds the terms of half a passage, padded with a reserved term. Passage
    ``p`` spans row ``firsts[p]`` and the next, and starts at word ``starts[p]`` of text
    ``owners[p]``. Text ``t`` spans rows ``half_bounds[t]:half_bounds[t + 1]``.
    """

    halves: np.ndarray
    half_bounds: np.ndarray
    firsts: np.ndarray
    owners: np.ndarray
    starts: np.ndarray

    @staticmethod
    def unpack(packed: pa.Array, settings: LatentSettings) -> "PassageTerms":
        """Deserialise the passages of texts serialised by ``pack``."""
        stride = settings.passage_words // 2
        dtype = settings.term_type
        halves = np.frombuffer(b"".join(packed.to_pylist()), dtype).reshape(-1, stride)
        n_halves = text_sizes(packed) // (stride * dtype.itemsize)
        return PassageTerms(halves.astype(np.int32), *_layout(n_halves, stride))

    def pack(self, settings: LatentSettings) -> pa.Array:
        """Serialise the terms of each text as one binary value."""
        texts = np.split(self.halves.astype(settings.term_type), self.half_bounds[1:-1])
        return pa.array([text.tobytes() for text in texts], pa.binary())

    def terms(self, selection: np.ndarray | slice) -> np.ndarray:
        """Return the terms of the selected passages, one row per passage."""
        first_rows = self.firsts[selection]
        return np.hstack([self.halves[first_rows], self.halves[first_rows + 1]])

    def energies(self, idf: np.ndarray) -> np.ndarray:
        """Return the squared L2 norm of each passage's TF-IDF vector."""
        terms = np.sort(self.terms(slice(None)), axis=1).T.copy()
        # A term's occurrences get weights 1, 3, 5, ..., which sum to the square of its count.
        weights = np.ones(terms.shape, np.float32)
        for i in range(1, len(terms)):
            weights[i] += (terms[i] == terms[i - 1]) * (weights[i - 1] + 1)
        return (weights * (idf**2)[terms]).sum(axis=0)

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply the passages' term counts by a matrix with one row per term."""
        product = np.empty((len(self.firsts), matrix.shape[1]), np.float32)
        for selection, block in self._blocks_times(matrix):
            product[selection] = block
        return product

    def add_gram_product(
        self, total: np.ndarray, weights: np.ndarray, matrix: np.ndarray
    ) -> None:
        """Add ``C.T @ diag(weights) @ C @ matrix`` to ``total``, for the term counts ``C``."""
        by_half = np.zeros((len(self.halves), matrix.shape[1]), np.float32)
        for selection, block in self._blocks_times(matrix):
            block *= weights[selection, None].astype(np.float32)
            by_half[self.firsts[selection] + 1] = block
            by_half[self.firsts[selection]] += block

        terms = self.halves.ravel().astype(np.min_scalar_type(len(total)))
        postings = np.argsort(terms, kind="stable") // self.halves.shape[1]
        counts = np.bincount(terms, minlength=len(total))[:-1]
        offsets = counts_to_offsets(counts)
        order = np.argsort(counts, kind="stable")
        # Postings of equally frequent terms form a 2D array. Skip the first split (absent terms).
        for group in np.split(order, np.flatnonzero(np.diff(counts[order], prepend=0)))[
            1:
        ]:
            for chunk in np.split(
                group, range(_ROWS_IN_CACHE, len(group), _ROWS_IN_CACHE)
            ):
                rows = postings[offsets[chunk, None] + np.arange(counts[chunk[0]])]
                total[chunk] += _row_sums(by_half, rows)

    def _blocks_times(self, matrix: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield the rows of ``times`` in cache-sized blocks, each with its passage slice."""
        for start in range(0, len(self.firsts), _ROWS_IN_CACHE):
            selection = slice(start, start + _ROWS_IN_CACHE)
            first_rows = self.firsts[selection]
            sums = _row_sums(matrix, self.halves[first_rows[0] : first_rows[-1] + 2])
            yield selection, (sums[:-1] + sums[1:])[first_rows - first_rows[0]]


@dataclass(frozen=True)
class Passages(PassageTerms):
    """Passage terms together with the word ``hashes`` of their source texts."""

    hashes: np.ndarray
    word_bounds: np.ndarray

    @classmethod
    def cut(cls, texts: pa.Array, settings: LatentSettings) -> "Passages":
        """Split ``texts`` into passages, ignoring case and punctuation."""
        stride = settings.passage_words // 2
        words = Words.split(normalize_text(texts), SPLIT_ON_NON_ALPHANUMERIC)
        hashes, counts = words.hashes(), words.counts()
        n_halves = np.where(counts > 0, np.maximum(-(-counts // stride), 2), 0)
        half_bounds, *passage_layout = _layout(n_halves, stride)
        halves = np.full((half_bounds[-1], stride), 2**settings.term_bits, np.int32)
        halves.ravel()[concat_ranges(half_bounds[:-1] * stride, counts)] = (
            settings.terms_of(hashes)
        )
        return cls(halves, half_bounds, *passage_layout, hashes, words.bounds)

    def words_of(self, text: int) -> np.ndarray:
        """Return the word hashes of the text at index ``text``."""
        return self.hashes[self.word_bounds[text] : self.word_bounds[text + 1]]


@dataclass(frozen=True)
class LatentSpace:
    """Each term's ``idf`` and vector (the right singular vectors scaled by ``idf``)."""

    settings: LatentSettings
    idf: np.ndarray
    term_vectors: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        queries: DataFrame,
        settings: LatentSettings = LatentSettings(),
    ) -> "LatentSpace":
        """Fit a latent space for searching ``documents`` for the texts of ``queries``.

        Uses every row of both inputs. Texts are tokenised once, and their terms are materialised
        for reuse across passes.
        """
        spark = documents.sparkSession
        texts = documents.select("text", F.lit(False).alias("is_query")).union(
            queries.select("text", F.lit(True))
        )
        n_terms = 2**settings.term_bits + 1
        basis = np.empty(
            (n_terms, min(settings.rank + _OVERSAMPLING, n_terms)), np.float32
        )
        with workspace(spark) as store:
            terms = store(
                map_batches(texts, partial(_pack_terms, settings), _TERMS_SCHEMA)
            )
            weighted_terms = _partition_weighted_terms(terms, settings, basis.nbytes)
            map_partitions = partial(
                map_batches,
                weighted_terms,
                schema=SLICES_SCHEMA,
                text="terms",
                batch_bytes=_TERM_BATCH_BYTES,
            )
            idf = _compute_idf(
                map_partitions(partial(_count_document_frequencies, settings)), n_terms
            )
            collect_sum(
                map_partitions(partial(_random_product, settings, idf, basis.shape[1])),
                basis,
            )
            _orthonormalise(basis)
            for _ in range(settings.passes - 1):
                basis *= idf[:, None]
                broadcast_basis = spark.sparkContext.broadcast(basis)
                try:
                    collect_sum(
                        map_partitions(
                            partial(_gram_product, settings, idf, broadcast_basis)
                        ),
                        basis,
                    )
                finally:
                    broadcast_basis.destroy()
                _orthonormalise(basis)
        basis *= idf[:, None]
        return cls(settings, idf, basis)

    def embed(self, passages: Passages) -> np.ndarray:
        """Project each passage's TF-IDF vector, dividing by its norm before projection.

        Components outside the latent space therefore still lower a passage's score, so a single
        shared rare word does not make it look like a match.
        """
        norms = np.maximum(np.sqrt(passages.energies(self.idf)), 1e-12)
        return (
            passages.times(self.term_vectors)[:, : self.settings.rank] / norms[:, None]
        )

    def embed_queries(self, passages: Passages) -> np.ndarray:
        """Return query vectors whose dot products with embedded passages estimate cosines.

        An exact copy scores 1.
        """
        vectors = self.embed(passages)
        return (
            vectors
            / np.maximum(np.einsum("ij,ij->i", vectors, vectors), 1e-12)[:, None]
        )


def _layout(n_halves: np.ndarray, stride: int) -> tuple[np.ndarray, ...]:
    """Compute ``half_bounds``, ``firsts``, ``owners`` and ``starts`` from half-passage counts."""
    half_bounds = counts_to_offsets(n_halves)
    n_passages = np.maximum(n_halves - 1, 0)
    first_rows = concat_ranges(half_bounds[:-1], n_passages)
    text_indices = np.repeat(np.arange(len(n_halves)), n_passages)
    return (
        half_bounds,
        first_rows,
        text_indices,
        (first_rows - half_bounds[text_indices]) * stride,
    )


def _row_sums(matrix: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Sum the rows ``rows[i]`` of ``matrix`` for each ``i``, reading them in cache-sized chunks."""
    if rows.shape[1] > _ROWS_IN_CACHE:
        chunks = np.hsplit(rows, range(_ROWS_IN_CACHE, rows.shape[1], _ROWS_IN_CACHE))
        return sum(_row_sums(matrix, chunk) for chunk in chunks)
    if rows.shape[1] == 1:
        return matrix.take(rows[:, 0], axis=0)
    sums = np.empty((len(rows), matrix.shape[1]), matrix.dtype)
    ones = np.ones(rows.shape[1], matrix.dtype)
    step = _ROWS_IN_CACHE // rows.shape[1]
    for start in range(0, len(rows), step):
        selection = slice(start, start + step)
        np.matmul(ones, matrix.take(rows[selection], axis=0), out=sums[selection])
    return sums


def _pack_terms(settings: LatentSettings, batches: Batches) -> Batches:
    for batch in batches:
        terms = Passages.cut(batch["text"], settings).pack(settings)
        yield pa.record_batch({"terms": terms, "is_query": batch["is_query"]})


def _partition_weighted_terms(
    terms: DataFrame, settings: LatentSettings, sum_bytes: int
) -> DataFrame:
    """Return the ``terms`` and ``weight`` of every text, coalesced for the fitting passes.

    Each partition emits a partial sum of ``sum_bytes``. Partitions grow with the corpus until they
    are twice that size.
    """
    is_query = F.col("is_query")
    n_queries, n_documents, total_bytes = terms.agg(
        F.count_if(is_query), F.count_if(~is_query), F.sum(F.octet_length("terms"))
    ).first()
    size = total_bytes or 1
    n_partitions = min(
        math.ceil(size / settings.part_bytes),
        _MIN_PARTIAL_SUMS + size // (2 * sum_bytes),
    )
    document_weight = settings.corpus_weight * n_queries / max(n_documents, 1)
    weight = F.when(is_query, 1.0).otherwise(document_weight).alias("weight")
    return terms.select("terms", weight).coalesce(n_partitions)


def _count_document_frequencies(settings: LatentSettings, batches: Batches) -> Batches:
    """Count the half passages containing each term, storing their total under the padding term."""
    padding_term = 2**settings.term_bits
    frequencies = np.zeros(padding_term + 1)
    for batch in batches:
        halves = np.sort(PassageTerms.unpack(batch["terms"], settings).halves, axis=1)
        distinct_terms = halves[np.diff(halves, axis=1, append=padding_term) > 0]
        frequencies[:padding_term] += np.bincount(
            distinct_terms, minlength=padding_term
        )
        frequencies[padding_term] += len(halves)
    yield slice_vector(frequencies)


def _compute_idf(counts: DataFrame, n_terms: int) -> np.ndarray:
    """Compute each term's smoothed IDF over all half passages, with 0 for the padding term."""
    frequencies = collect_sum(counts, np.empty(n_terms, np.float32))
    idf = np.log((frequencies[-1] + 2) / (frequencies + 1))
    idf[-1] = 0
    return idf


def _weighted_passages(
    settings: LatentSettings, idf: np.ndarray, batches: Batches
) -> Iterator[tuple[PassageTerms, np.ndarray]]:
    """Yield each batch's passages with their squared scale factors.

    After scaling, the squared norms of a text's passages sum to the text's weight.
    """
    for batch in batches:
        passages = PassageTerms.unpack(batch["terms"], settings)
        squared_norms = np.maximum(
            np.bincount(passages.owners, passages.energies(idf)), 1e-12
        )
        yield passages, batch["weight"].to_numpy()[passages.owners] / squared_norms[
            passages.owners
        ]


def _random_product(
    settings: LatentSettings, idf: np.ndarray, width: int, batches: Batches
) -> Batches:
    """Compute ``A.T @ R`` for a partition, for a sparse sign matrix ``R`` of ``width`` columns.

    A passage's signs and columns are hashed from its terms, so they do not depend on partitioning.
    """
    product = np.zeros((width, len(idf)), np.float32)
    shape = _SIGNS_PER_PASSAGE, settings.passage_words // 2 * 2
    keys = np.random.default_rng(settings.seed).integers(
        2**64, size=shape, dtype=np.uint64
    )
    for passages, weights in _weighted_passages(settings, idf, batches):
        terms = passages.terms(slice(None))
        scales = np.sqrt(weights).astype(np.float32)
        for hashes in mix64(keys @ terms.T.astype(np.uint64)):
            columns, is_negative = np.divmod((hashes % (2 * width)).astype(np.intp), 2)
            # Sort by column so that each column stays in the CPU cache while it is updated.
            order = np.argsort(columns)
            flat_indices = columns[order, None] * len(idf) + terms[order]
            values = np.where(is_negative, -scales, scales)[order]
            np.add.at(
                product.ravel(), flat_indices.ravel(), np.repeat(values, terms.shape[1])
            )
    product *= idf
    yield slice_vector(product.T)


def _gram_product(
    settings: LatentSettings, idf: np.ndarray, scaled_basis: Broadcast, batches: Batches
) -> Batches:
    """Compute ``A.T @ A @ Q`` for a partition, where ``scaled_basis`` is ``diag(idf) @ Q``."""
    product = np.zeros_like(scaled_basis.value)
    for passages, weights in _weighted_passages(settings, idf, batches):
        passages.add_gram_product(product, weights, scaled_basis.value)
    product *= idf[:, None]
    yield slice_vector(product)


def _orthonormalise(matrix: np.ndarray) -> None:
    """Replace the columns in place with the left singular vectors, by descending singular value.

    Rows are processed in blocks. Linearly dependent columns become zero.
    """
    blocks = np.split(matrix, range(_ROWS_IN_CACHE, len(matrix), _ROWS_IN_CACHE))
    gram = sum(block.T.astype(float) @ block for block in blocks)
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    is_nonzero = eigenvalues > max(eigenvalues[-1], 0) * 1e-12
    scales = np.where(is_nonzero, 1 / np.sqrt(np.where(is_nonzero, eigenvalues, 1)), 0)
    transform = (eigenvectors * scales)[:, ::-1].copy()
    for block in blocks:
        block[:] = block @ transform
