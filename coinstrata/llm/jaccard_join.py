"""An exact Jaccard self-join on word shingles, using T-occurrence search.

1. Exact duplicates are reduced to one text, and the shingles of all texts are counted.
2. Prefix filtering: with shingles ordered rarest first, two similar sets share a prefix shingle. A
   text whose prefix shingles occur in no other text has no match, which prunes most of a corpus.
3. The remaining texts are split into blocks of bounded size, co-locating similar texts. Each block
   probes every larger block with which it shares a prefix shingle.
4. A task builds the inverted lists of one block and searches them with DivideSkip for its own texts
   and a bounded share of its probe texts. It returns link counts and a spanning forest, not pairs.

Counting every link takes a number of comparisons quadratic in the distinct near duplicates of a
text, spread evenly over tasks. Deduplication needs only the connected components: a first pass
connects such a cluster with two block pairs per block, and the second skips the pairs within it.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinstrata.llm import jaccard_blocks
from coinstrata.llm.columns import fingerprint, text_or_empty
from coinstrata.llm.divide_skip import InvertedLists
from coinstrata.llm.shards import (
    COUNTS_SCHEMA,
    SHARD_BYTES,
    Shards,
    count_keys,
    lookup_frequencies,
    find_repeated_keys,
)
from coinstrata.llm.words import (
    Words,
    counts_to_offsets,
    is_run_start,
    build_list_array,
    window_hashes,
)
from coinstrata.operators.components import connected_components
from coinstrata.operators.reuse import Materializer, materialize, workspace
from coinstrata.operators.skew import (
    join_salted,
    get_shuffle_partitions,
    with_group_aggregate,
)

_FINGERPRINT_COLUMNS = ["hash_high", "hash_low"]
_SHINGLE_SETS_SCHEMA = (
    "original long, n_shingles long, size long, shared array<long>, prefix_size int"
)
_LINKS_SCHEMA = "original long, links long, neighbours array<long>"


@dataclass(frozen=True)
class JaccardSettings:
    """Settings for the Jaccard self-join.

    Documents are linked if their ``shingle_words``-grams are at least ``threshold_pct`` percent
    similar. ``block_shingles`` and ``shard_bytes`` control task size and never change the result.
    """

    shingle_words: int = 5
    threshold_pct: int = 75
    block_shingles: int = 2**17
    shard_bytes: int = SHARD_BYTES

    def least_overlap(self, n_shingles: np.ndarray) -> np.ndarray:
        """Return the minimum number of shingles a set must share with another to be linked."""
        return -(-self.threshold_pct * n_shingles // 100)


def jaccard_groups(
    documents: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Group documents into connected components, linking those with similar shingle sets.

    Words are split on ASCII whitespace with A-Z lowercased, and a text shorter than a shingle is
    one shingle. For every row, returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    ``doc_id`` in its group) and ``n_links`` (the number of other rows it links to directly).

    Null or blank texts have no links. Duplicate rows link like any other identical texts. A null
    ``doc_id`` sorts last.
    """
    shards = _shard_documents(documents.select("doc_id", "text"), settings)
    groups = _build_groups(shards, settings, _SimilaritySearch.every_link)
    return groups.select("doc_id", "n_shingles", "component_id", "n_links")


def drop_near_duplicates(
    documents: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Deduplicate documents, keeping one row per group: the one with the smallest ``doc_id``.

    The groups are identical to those of ``jaccard_groups``, but texts already known to be connected
    are not compared.
    """
    shards = _shard_documents(documents, settings)
    duplicates_by_shard = (
        _build_groups(shards, settings, _SimilaritySearch.connecting_links)
        .filter(~F.col("is_first"))
        .groupBy("shard")
        .agg(F.collect_list("row").alias("dropped"))
    )
    is_duplicate = F.array_contains("dropped", F.col("row")).eqNullSafe(True)
    deduplicated = shards.rows.join(duplicates_by_shard, "shard", "left").filter(
        ~is_duplicate
    )
    columns = [
        "text" if name == "text" else f"input_{i}"
        for i, name in enumerate(documents.columns)
    ]
    return deduplicated.select(*columns).toDF(*documents.columns)


def _shard_documents(documents: DataFrame, settings: JaccardSettings) -> Shards:
    """Store the documents in shards, aliasing all columns but ``text`` to avoid name collisions."""
    aliases = [
        name if name == "text" else f"input_{i}"
        for i, name in enumerate(documents.columns)
    ]
    doc_id = (
        F.col(aliases[documents.columns.index("doc_id")]).cast("long").alias("doc_id")
    )
    rows = documents.toDF(*aliases).select("*", doc_id, *fingerprint(text_or_empty()))
    return Shards(rows, settings.shard_bytes)


class _SimilaritySearch:
    """Similarity searches over the candidate texts. Results follow ``_LINKS_SCHEMA``."""

    def __init__(
        self, candidates: DataFrame, settings: JaccardSettings, store: Materializer
    ):
        prefix = F.slice("shared", 1, F.col("prefix_size")).alias("prefix")
        self._prefixes = store(candidates.select("original", "size", prefix))
        self._sets = candidates.drop("size", "prefix_size")
        self._settings = settings
        self._store = store

    def every_link(self) -> DataFrame:
        """Find each link exactly once, so that links can be counted."""
        assignments = self._homes(jaccard_blocks.assign_anchors(self._prefixes))
        return self._run(assignments, jaccard_blocks.all_visits)

    def connecting_links(self) -> DataFrame:
        """Find enough links to recover the connected components. Link counts are not meaningful."""
        assignments = self._homes(jaccard_blocks.assign_anchors(self._prefixes))
        first_pass_links = self._run(assignments, jaccard_blocks.scouting_visits)
        if assignments.filter(F.col("piece") > 0).isEmpty():
            return first_pass_links
        components = _find_components(first_pass_links)
        regrouped = jaccard_blocks.regroup_by_components(
            assignments, components, self._settings.block_shingles
        )
        second_pass_links = self._run(
            self._homes(regrouped), jaccard_blocks.visits_across_parties
        )
        return second_pass_links.union(
            components.select("node", F.lit(0), F.array("component"))
        )

    def _homes(self, grouped: DataFrame) -> DataFrame:
        assignments = jaccard_blocks.assign_blocks(
            self._store(grouped), self._settings.block_shingles
        )
        return self._store(assignments)

    def _run(
        self, assignments: DataFrame, pair_blocks: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        settings = self._settings
        blocks = self._store(
            jaccard_blocks.aggregate_blocks(self._prefixes, assignments)
        )
        tiles = jaccard_blocks.seat(pair_blocks(blocks), settings.block_shingles)
        return self._store(
            self._sets.join(
                assignments.select("original", "block").join(tiles, "block"), "original"
            )
            .repartitionByRange(
                get_shuffle_partitions(assignments.sparkSession), "host", "tile"
            )
            .groupBy("host", "tile")
            .applyInArrow(lambda tile: _search_tile(settings, tile), _LINKS_SCHEMA)
        )


def _find_components(links: DataFrame) -> DataFrame:
    return connected_components(links.select("original", F.explode("neighbours")))


def _build_groups(
    shards: Shards,
    settings: JaccardSettings,
    find_links: Callable[[_SimilaritySearch], DataFrame],
) -> DataFrame:
    doc_id = F.col("doc_id")
    sort_key = F.struct(doc_id.isNull().alias("is_null"), "doc_id", "row")
    with workspace(shards.rows.sparkSession) as store:
        distinct_texts = store(
            shards.rows.groupBy(*_FINGERPRINT_COLUMNS).agg(
                F.min("row").alias("original"),
                F.min_by("shard", "row").alias("shard"),
                F.count("*").alias("copies"),
                F.min(sort_key).alias("first_copy"),
            )
        )
        shingle_sets = store(_build_shingle_sets(shards, distinct_texts, settings))
        candidates = shingle_sets.filter(F.col("size") > 0).join(
            distinct_texts.select("original", "copies"), "original"
        )
        links = find_links(_SimilaritySearch(candidates, settings, store))
        components = _find_components(links)
        link_counts = links.groupBy("original").agg(F.sum("links").alias("links"))
        labelled = store(
            distinct_texts.drop("shard")
            .join(shingle_sets.select("original", "n_shingles"), "original")
            .join(link_counts, "original", "left")
            .join(components.withColumnRenamed("node", "original"), "original", "left")
            .withColumn("component", F.coalesce("component", "original"))
        )
        grouped = materialize(
            with_group_aggregate(
                labelled,
                ["component"],
                "first",
                F.min,
                F.col("first_copy"),
                spread_by=["original"],
            )
        )
    rows = shards.rows.select("shard", "row", "doc_id", *_FINGERPRINT_COLUMNS)
    is_blank = F.col("n_shingles") == 0
    n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    return join_salted(rows, grouped, _FINGERPRINT_COLUMNS, spread_by=["row"]).select(
        "shard",
        "row",
        "doc_id",
        "n_shingles",
        F.when(is_blank, doc_id).otherwise(F.col("first.doc_id")).alias("component_id"),
        F.when(is_blank, 0).otherwise(n_links).alias("n_links"),
        (is_blank | (F.col("row") == F.col("first.row"))).alias("is_first"),
    )


def _build_shingle_sets(
    shards: Shards, distinct_texts: DataFrame, settings: JaccardSettings
) -> DataFrame:
    count_fn = partial(_count_shingles, settings, shards.key_shift)
    counts = shards.apply_with(
        distinct_texts.select("shard", "original"), count_fn, COUNTS_SCHEMA
    )
    order_fn = partial(_order_shingles, settings, shards.key_shift)
    return shards.apply_with(find_repeated_keys(counts), order_fn, _SHINGLE_SETS_SCHEMA)


def _hash_shingles(
    texts: pa.ChunkedArray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, and their text indices."""
    words = Words.split(pc.ascii_lower(texts))
    hashes, counts = words.hashes(), words.counts()
    shingles = window_hashes(hashes, length)
    is_shingle = words.fits(length)
    for short_index in np.flatnonzero((counts > 0) & (counts < length)):
        start, end = words.bounds[short_index : short_index + 2]
        shingles[start], is_shingle[start] = (
            window_hashes(hashes[start:end], end - start)[0],
            True,
        )
    offsets = counts_to_offsets(is_shingle)[words.bounds].tolist()
    shingles = shingles[is_shingle]
    text_indices = words.owners()[is_shingle]
    for start, end in zip(offsets, offsets[1:]):
        shingles[start:end].sort()
    is_first = is_run_start(text_indices, shingles)
    return shingles[is_first], text_indices[is_first]


def _count_shingles(
    settings: JaccardSettings, shift: int, shard: pa.Table, originals: pa.Table
) -> pa.Table:
    texts = shard["text"].filter(pc.is_in(shard["row"], originals["original"]))
    return count_keys(shard, _hash_shingles(texts, settings.shingle_words)[0] >> shift)


def _order_shingles(
    settings: JaccardSettings, shift: int, shard: pa.Table, repeated_keys: pa.Table
) -> pa.Table:
    """Return each text's ``shared`` shingles, rarest first, or none if too few for a link.

    Shingles unique to one text would sort first, so they shorten its prefix.
    """
    shingles, text_indices = _hash_shingles(shard["text"], settings.shingle_words)
    frequencies = lookup_frequencies(shingles >> shift, repeated_keys)
    n_shingles = np.bincount(text_indices, minlength=len(shard))
    sizes = np.bincount(text_indices[frequencies > 0], minlength=len(shard))
    prefix_sizes = np.clip(sizes - settings.least_overlap(n_shingles) + 1, 0, sizes)
    sizes[prefix_sizes == 0] = 0
    selected = np.flatnonzero((frequencies > 0) & (sizes > 0)[text_indices])
    selected = selected[np.lexsort((frequencies[selected], text_indices[selected]))]
    return pa.table(
        {
            "original": shard["row"],
            "n_shingles": n_shingles,
            "size": sizes,
            "shared": build_list_array(
                counts_to_offsets(sizes), shingles[selected].view(np.int64)
            ),
            "prefix_size": prefix_sizes.astype(np.int32),
        }
    )


def _search_tile(settings: JaccardSettings, tile: pa.Table) -> pa.Table:
    """Query the host block's inverted index with each probe text and, in tile 0, its own texts.

    A text's ``neighbours`` contain only one representative of each matching component found so far.
    """
    is_host = pc.equal(tile["block"], tile["host"])
    host_texts = tile.filter(is_host)
    texts = pa.concat_tables([host_texts, tile.filter(pc.invert(is_host))])
    text_ids, sizes, copies = (
        texts[name].to_numpy() for name in ("original", "n_shingles", "copies")
    )
    tokens = pc.list_flatten(texts["shared"]).to_numpy()
    offsets = counts_to_offsets(pc.list_value_length(texts["shared"]).to_numpy())
    index = InvertedLists(
        tokens[: offsets[len(host_texts)]], offsets[: len(host_texts) + 1]
    )
    thresholds = settings.least_overlap(sizes)
    link_counts = np.zeros(len(texts), np.int64)
    components = np.arange(len(texts))
    neighbours = [[] for _ in range(len(texts))]
    for query in range(
        1 if tile["tile"][0].as_py() == 0 else len(host_texts), len(texts)
    ):
        query_tokens = tokens[offsets[query] : offsets[query + 1]]
        candidates, overlaps = index.search(
            query_tokens, thresholds[query], min(query, len(host_texts))
        )
        union_sizes = sizes[query] + sizes[candidates] - overlaps
        matches = candidates[100 * overlaps >= settings.threshold_pct * union_sizes]
        if len(matches):
            link_counts[query] += copies[matches].sum()
            link_counts[matches] += copies[query]
            is_merged = np.zeros(len(texts), bool)
            is_merged[components[matches]] = True
            neighbours[query] = text_ids[is_merged].tolist()
            components[is_merged[components]] = query
    spanning_forest = pa.array(neighbours, pa.list_(pa.int64()))
    return pa.table(
        {"original": text_ids, "links": link_counts, "neighbours": spanning_forest}
    ).filter(link_counts > 0)
