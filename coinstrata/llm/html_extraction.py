"""Main-text extraction by diffing each page against the page with the nearest URL on its host.

Neighbouring pages share a template, so the lines they have in common, in order, are boilerplate.
Markup handles two cases that diffing cannot: marked boilerplate is removed even if it varies
between pages, and paragraphs in a marked article are kept even if the neighbour quotes them.

Pages are parsed once and range-partitioned by URL in a single shuffle of their lines. A large host
spans many ranges, so boundary pages are replicated to the adjacent range to keep the pairing exact.
"""

from bisect import bisect_right
from collections.abc import Iterable
from functools import partial
from itertools import chain
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from coinstrata.llm.batches import Batches, rows_to_batch, map_batches
from coinstrata.llm.html_lines import Role, extract_visible_lines
from coinstrata.llm.subsequence import lcs_positions
from coinstrata.operators.skew import get_shuffle_partitions

_URL_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#]*)([^#]*)"
_SEPARATOR = "\x01"
_PARSED_SCHEMA = pa.schema(
    {
        "range": pa.int32(),
        "is_lent": pa.bool_(),
        "place": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "lines": pa.list_(pa.string()),
        "roles": pa.list_(pa.int8()),
    }
)
_EXTRACTED_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "text": pa.string(),
        "partner_id": pa.int64(),
        "n_shared_lines": pa.int64(),
    }
)


class _Page(NamedTuple):
    range: int
    is_lent: bool
    place: str
    page_id: int | None
    url: str | None
    lines: list[str]
    roles: list[Role]

    def host(self) -> str:
        return self.place.partition(_SEPARATOR)[0]

    def content(self) -> list[int]:
        """Return the indices of the article lines, or of the unmarked lines if there are none."""
        min_role = (
            Role.ARTICLE
            if max(self.roles, default=0) >= Role.ARTICLE
            else Role.UNMARKED
        )
        return [i for i, role in enumerate(self.roles) if role >= min_role]


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the main text from rows of ``page_id``, ``url`` and ``html``, one line per block.

    Returns ``page_id``, ``url``, ``text``, ``partner_id`` (the page it was diffed against) and
    ``n_shared_lines`` (the number of aligned lines). The partner is the adjacent page in URL order
    with the longer common path prefix; ties go to the earlier page. A neighbour that contains all
    of the page's content is treated as a duplicate and skipped.

    Null or empty HTML produces empty text. A page with no URL, or the only page on its host, has no
    partner and is extracted using markup alone. Duplicate rows each produce a result.
    """
    keyed = pages.select(
        F.col("page_id").cast("long"), "url", "html", _page_sort_key().alias("place")
    )
    bounds = pages.sparkSession.sparkContext.broadcast(_get_range_bounds(keyed))
    parsed = map_batches(
        keyed,
        partial(_parse_pages, bounds),
        from_arrow_schema(_PARSED_SCHEMA),
        text="html",
    )
    partitioned = parsed.repartitionById(
        get_shuffle_partitions(pages.sparkSession), "range"
    )
    sorted_pages = partitioned.sortWithinPartitions("range", "place")
    return sorted_pages.mapInArrow(
        _diff_adjacent_pages, from_arrow_schema(_EXTRACTED_SCHEMA)
    )


def _page_sort_key() -> Column:
    """Build a string key that sorts pages by host, then path and query, then ID."""
    url = F.translate(F.coalesce("url", F.lit("")), _SEPARATOR + "\x00", "")
    host = F.regexp_replace(
        F.lower(F.regexp_extract(url, _URL_PATTERN, 1)), r"^www\.|:\d*$", ""
    )
    return F.concat_ws(
        _SEPARATOR, host, F.regexp_extract(url, _URL_PATTERN, 2), "page_id"
    )


def _get_range_bounds(keyed_pages: DataFrame) -> tuple[list[str], list[str]]:
    """Return each range's minimum and maximum sort key, with one range per shuffle partition."""
    num_ranges = get_shuffle_partitions(keyed_pages.sparkSession)
    bounds = sorted(
        keyed_pages.select("place")
        .repartitionByRange(num_ranges, "place")
        .groupBy(F.spark_partition_id())
        .agg(F.min("place").alias("first"), F.max("place").alias("last"))
        .select("first", "last")
        .collect()
    )
    return [lower for lower, _ in bounds], [upper for _, upper in bounds]


def _parse_pages(bounds: Broadcast, batches: Batches) -> Batches:
    lower_bounds, upper_bounds = bounds.value
    for batch in batches:
        parsed = []
        for row in batch.to_pylist():
            sort_key = row["place"]
            range_id = bisect_right(lower_bounds, sort_key) - 1
            page = _Page(
                range_id,
                False,
                sort_key,
                row["page_id"],
                row["url"],
                *extract_visible_lines(row["html"])
            )
            parsed.append(page)
            if sort_key == lower_bounds[range_id]:
                parsed.append(page._replace(range=range_id - 1, is_lent=True))
            if sort_key == upper_bounds[range_id]:
                parsed.append(page._replace(range=range_id + 1, is_lent=True))
        yield rows_to_batch(parsed, _PARSED_SCHEMA)


def _diff_adjacent_pages(batches: Batches) -> Batches:
    """Diff sorted pages in a sliding window, carrying only the last two over between batches."""
    page_batches = ([_Page(**row) for row in batch.to_pylist()] for batch in batches)
    pages: list[_Page | None] = [None]
    for page_batch in chain(page_batches, [[None]]):
        pages = pages[-2:] + page_batch
        texts = [
            _extract_page_text(page, (prev_page, next_page))
            for prev_page, page, next_page in zip(pages, pages[1:], pages[2:])
            if not page.is_lent
        ]
        yield rows_to_batch(texts, _EXTRACTED_SCHEMA)


def _extract_page_text(page: _Page, neighbours: Iterable[_Page | None]) -> tuple:
    content, shared, partner_id = page.content(), set(), None
    for neighbour in _rank_neighbours(page, neighbours):
        aligned = set(lcs_positions(page.lines, neighbour.lines))
        if not aligned.issuperset(content):
            shared, partner_id = aligned, neighbour.page_id
            break
    main_lines = [
        page.lines[i] for i in content if i not in shared or page.roles[i] == Role.PROSE
    ]
    return page.page_id, page.url, "\n".join(main_lines), partner_id, len(shared)


def _rank_neighbours(page: _Page, neighbours: Iterable[_Page | None]) -> list[_Page]:
    same_host_pages = [
        other
        for other in neighbours
        if other
        and page.host()
        and (other.range, other.host()) == (page.range, page.host())
    ]
    return sorted(
        same_host_pages, key=lambda other: -len(commonprefix([page.place, other.place]))
    )
