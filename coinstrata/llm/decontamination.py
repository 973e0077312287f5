"""Benchmark decontamination by latent semantic retrieval.

Document passages are embedded in a latent space and compared with benchmark passages by cosine
similarity. Retrieval only generates candidates: a document is contaminated if the region around a
candidate has a long enough word-level longest common subsequence (LCS) with the item. A lower
threshold applies to paraphrases that also contain the item's answer. The corpus is scanned and
never shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from coinstrata.llm.batches import Batches, map_batches
from coinstrata.llm.columns import text_or_empty
from coinstrata.llm.latent import LatentSettings, LatentSpace, Passages
from coinstrata.llm.subsequence import lcs_length, lcs_positions, has_common_substring
from coinstrata.operators.reuse import materialize
from coinstrata.operators.skew import salt

_COSINE_BATCH_SIZE = 2**20
_PAIR_BATCH_SIZE = 2**12
_LEAKS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "item_id": pa.int64(),
        "kind": pa.string(),
        "overlap": pa.float64(),
        "answer_found": pa.bool_(),
        "cosine": pa.float64(),
        "start_word": pa.int64(),
    }
)


@dataclass(frozen=True)
class LeakSettings:
    """Thresholds for leak detection.

    Passage pairs with a cosine similarity of at least ``min_cosine`` are candidates. A match is a
    ``copy`` if the document contains the fraction ``copy_overlap`` of the item's words in order, a
    ``paraphrase`` if it contains ``paraphrase_overlap`` of them plus the answer, and an ``excerpt``
    if it contains ``copy_overlap`` of one full passage of a longer item or quotes ``quote_words``
    consecutive words.

    If an item has no answer, its last ``answer_words`` words are used instead. Because these may be
    reworded too, such an item also counts as paraphrased when at least ``min_item_words`` aligned
    words account for the fraction ``paraphrase_weight`` of its IDF weight, which common words alone
    cannot reach. Items shorter than ``min_item_words`` words can occur by chance and never match.

    The benchmark is broadcast in blocks of about ``block_bytes``, with one corpus scan per block.
    """

    min_cosine: float = 0.25
    copy_overlap: float = 0.8
    paraphrase_overlap: float = 0.5
    paraphrase_weight: float = 0.6
    quote_words: int = 13
    answer_words: int = 4
    min_item_words: int = 8
    block_bytes: int = 8 * 2**20
    space: LatentSettings = LatentSettings()


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: LeakSettings = LeakSettings(),
    answer: str | None = None,
) -> DataFrame:
    """Find the benchmark items that appear in each document.

    ``benchmark`` has the columns ``item_id``, ``text`` and optionally the one named by ``answer``.

    Returns one row per matching document and item: ``doc_id``, ``text_hash``, ``item_id``, the
    ``kind`` of leak, ``overlap`` as a fraction of the item's words, ``answer_found``, ``cosine``
    and the approximate ``start_word``. Matching ignores case and punctuation. Null texts, empty
    texts and empty tables on either side produce no matches. Duplicate document rows produce
    duplicate leaks.
    """
    sc = documents.sparkSession.sparkContext
    hashed_docs = _select_with_text_hash(documents)
    answer_col = F.col(answer) if answer else F.lit(None)
    items = benchmark.select(
        F.col("item_id").cast("long"), "text", answer_col.cast("string").alias("answer")
    ).distinct()
    space = sc.broadcast(LatentSpace.fit(hashed_docs, items, settings.space))
    total_bytes = (
        items.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 1
    )
    num_blocks = math.ceil(total_bytes / settings.block_bytes)
    block_leaks = []
    for block_id in range(num_blocks):
        block = sc.broadcast(
            items.where(salt(items.columns, num_blocks) == block_id).toArrow()
        )
        block_leaks.append(
            materialize(_find_block_leaks(hashed_docs, space, block, settings))
        )
        block.destroy()
    space.destroy()
    return reduce(DataFrame.union, block_leaks)


def flag_contaminated(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the largest leak, if any, per row."""
    largest_leak = F.max(F.struct("overlap", "item_id", "kind"))
    summary = leaks.groupBy("doc_id", "text_hash").agg(
        F.count_distinct(F.struct("item_id")).alias("n_items"),
        largest_leak.alias("largest"),
    )
    summary = summary.withColumnsRenamed(
        {"doc_id": "leaking_id", "text_hash": "leaking_hash"}
    )
    join_condition = _leak_join_condition(F.col("doc_id"), F.col("text_hash"))
    return (
        _select_with_text_hash(documents)
        .join(summary, join_condition, "left")
        .select(
            "doc_id",
            F.col("n_items").isNotNull().alias("contaminated"),
            F.coalesce("n_items", F.lit(0)).alias("n_items"),
            "largest.item_id",
            "largest.kind",
            "largest.overlap",
        )
    )


def drop_contaminated(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return the rows of ``documents`` with no match in ``leaks``, preserving all columns."""
    leak_keys = leaks.select("doc_id", "text_hash").toDF("leaking_id", "leaking_hash")
    hashed_docs = documents.select(
        F.struct("*").alias("document"),
        "doc_id",
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )
    join_condition = _leak_join_condition(F.col("doc_id"), F.col("text_hash"))
    return hashed_docs.join(leak_keys, join_condition, "left_anti").select("document.*")


def _select_with_text_hash(documents: DataFrame) -> DataFrame:
    text_hash = F.xxhash64(text_or_empty()).alias("text_hash")
    return documents.select(F.col("doc_id").cast("long"), "text", text_hash)


def _leak_join_condition(doc_id: Column, text_hash: Column) -> Column:
    return doc_id.eqNullSafe(F.col("leaking_id")) & (text_hash == F.col("leaking_hash"))


def _find_block_leaks(
    documents: DataFrame, space: Broadcast, block: Broadcast, settings: LeakSettings
) -> DataFrame:
    def search_batches(batches: Batches) -> Batches:
        searcher = _LeakSearcher(space.value, block.value, settings)
        for batch in batches:
            yield pa.RecordBatch.from_pylist(searcher.leaks(batch), _LEAKS_SCHEMA)

    return map_batches(documents, search_batches, from_arrow_schema(_LEAKS_SCHEMA))


class _LeakSearcher:
    """Embeds one benchmark block and searches document batches for its items."""

    def __init__(self, space: LatentSpace, items: pa.Table, settings: LeakSettings):
        self._space = space
        self._settings = settings
        self._item_ids = items["item_id"].to_pylist()
        self._items = Passages.cut(items["text"], space.settings)
        self._answers = Passages.cut(items["answer"], space.settings)
        self._vectors = space.embed_queries(self._items)

    def leaks(self, batch: pa.RecordBatch) -> list[dict]:
        """Return the leak with the highest overlap for each document and item in the batch."""
        passages = Passages.cut(batch["text"], self._space.settings)
        best: dict[tuple[int, int], dict] = {}
        for passage, query, cosine in self._candidates(passages):
            row = passages.owners[passage]
            item = self._items.owners[query]
            leak = self._verify(passages.words_of(row), passages.starts[passage], query)
            if (
                leak
                and leak["overlap"] > best.get((row, item), {"overlap": 0})["overlap"]
            ):
                best[row, item] = leak | {
                    "doc_id": batch["doc_id"][row].as_py(),
                    "text_hash": batch["text_hash"][row].as_py(),
                    "item_id": self._item_ids[item],
                    "cosine": cosine,
                }
        return list(best.values())

    def _candidates(self, passages: Passages) -> Iterator[tuple[int, int, float]]:
        """Yield (document passage, benchmark passage, cosine) for sufficiently similar pairs."""
        vectors = self._space.embed(passages)
        step = max(_COSINE_BATCH_SIZE // max(len(self._vectors), 1), 1)
        for start in range(0, len(vectors), step):
            cosines = (vectors[start : start + step] @ self._vectors.T).ravel()
            hits = np.flatnonzero(cosines >= self._settings.min_cosine)
            for pairs in np.split(
                hits, range(_PAIR_BATCH_SIZE, len(hits), _PAIR_BATCH_SIZE)
            ):
                rows, queries = np.divmod(pairs, len(self._vectors))
                is_match = self._share_words(passages.terms(start + rows), queries)
                columns = (
                    start + rows[is_match],
                    queries[is_match],
                    cosines[pairs[is_match]],
                )
                yield from zip(*(column.tolist() for column in columns))

    def _share_words(self, terms: np.ndarray, queries: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs with enough IDF-weighted term overlap to be worth aligning.

        The threshold is half the paraphrase threshold, to allow for leaks that span two passages.
        """
        query_terms = self._items.terms(queries)
        weights = self._space.idf[query_terms]
        is_present = np.logical_or.reduce(
            [query_terms == column[:, None] for column in terms.T]
        )
        threshold = self._settings.paraphrase_overlap / 2
        return (weights * is_present).sum(axis=1) >= threshold * weights.sum(axis=1)

    def _verify(self, document: np.ndarray, start: int, query: int) -> dict | None:
        """Align an item with the region around a candidate passage and return the leak, if any."""
        settings = self._settings
        passage_words = self._space.settings.passage_words
        item = self._items.owners[query]
        offset = self._items.starts[query]
        words = self._items.words_of(item).tolist()
        if len(words) < settings.min_item_words:
            return None
        item_start = start - offset
        margin = passage_words + len(words) // 4
        region = document[
            max(item_start - margin, 0) : item_start + len(words) + margin
        ]
        lcs_len = lcs_length(region.tolist(), words)
        overlap = lcs_len / len(words)
        answer = self._answers.words_of(item)
        has_answer = len(answer) > 0
        if not has_answer:
            answer = self._items.words_of(item)[-settings.answer_words :]
        answer_found = answer.tobytes() in region.tobytes()
        if overlap >= settings.copy_overlap:
            kind = "copy"
        elif overlap >= settings.paraphrase_overlap and answer_found:
            kind = "paraphrase"
        elif self._is_excerpt(
            document, start, words[offset : offset + passage_words], lcs_len
        ):
            kind = "excerpt"
        elif not has_answer and self._is_reworded(region, item, lcs_len):
            kind = "paraphrase"
        else:
            return None
        return {
            "kind": kind,
            "overlap": overlap,
            "answer_found": answer_found,
            "start_word": max(int(item_start), 0),
        }

    def _is_excerpt(
        self, document: np.ndarray, start: int, passage: list, lcs_len: int
    ) -> bool:
        size = self._space.settings.passage_words
        quote_words = self._settings.quote_words
        min_lcs = self._settings.copy_overlap * size
        if lcs_len < min(min_lcs, quote_words):
            return False
        region = document[max(start - size, 0) : start + 2 * size].tolist()
        return (
            has_common_substring(region, passage, quote_words)
            or lcs_length(region, passage) >= min_lcs
        )

    def _is_reworded(self, region: np.ndarray, item: int, lcs_len: int) -> bool:
        settings = self._settings
        words = self._items.words_of(item)
        if lcs_len < max(
            settings.paraphrase_overlap * len(words), settings.min_item_words
        ):
            return False
        weights = self._space.idf[self._space.settings.terms_of(words)]
        aligned = lcs_positions(words.tolist(), region.tolist())
        return weights[aligned].sum() >= settings.paraphrase_weight * weights.sum()
