"""Incremental load helpers for finding missing dates and reporting load results."""

import datetime as dt
import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from coinstrata.sources.tables import DatedTable

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Metrics for a single table load.

    ``rows_read`` counts the input before any filtering. ``rows_written`` counts the rows left after
    skipping and deduplication, minus the ``rows_unlisted`` excluded by a top-N limit. It is
    measured during the write itself.
    """

    table: str
    rows_read: int = 0
    rows_written: int = 0
    dates_written: list[dt.date] = field(default_factory=list)
    dates_skipped: list[dt.date] = field(default_factory=list)
    rejected_responses: Mapping[str, int] = field(default_factory=dict)
    rows_unlisted: int = 0

    @property
    def status(self) -> str:
        """``WRITTEN``, or ``UP_TO_DATE`` if there was nothing to write."""
        return "WRITTEN" if self.rows_written else "UP_TO_DATE"

    @property
    def rows_dropped(self) -> int:
        """The number of rows skipped or superseded by a newer duplicate."""
        return self.rows_read - self.rows_unlisted - self.rows_written

    def __str__(self) -> str:
        parts = [f"{self.table} {self.status}: {self.rows_written} rows written"]
        if self.rows_read > self.rows_written:
            remaining_text = f"{self.rows_read - self.rows_dropped} left after skipping and deduplication"
            parts.append(f"{self.rows_read} read, {remaining_text}")
        if self.dates_written:
            parts.append(
                f"{len(self.dates_written)} dates up to {self.dates_written[-1]}"
            )
        if self.dates_skipped:
            parts.append(f"skipped {_format_list(self.dates_skipped)}")
        if self.rejected_responses:
            rejections = (
                f"{count} {reason}" for reason, count in self.rejected_responses.items()
            )
            parts.append(f"rejected responses: {_format_list(rejections)}")
        return "; ".join(parts)


def log_load_report(report: LoadReport) -> LoadReport:
    """Log and return a report. Call right after the write, so a later failure doesn't lose it."""
    logger.info("%s", report)
    return report


def find_missing_dates(source: DatedTable, target: DatedTable) -> list[dt.date]:
    """Return the dates in ``source`` that are missing from ``target``, regardless of age."""
    return sorted(source.dates() - target.dates())


def _format_list(items: Iterable[object]) -> str:
    return ", ".join(map(str, items))
