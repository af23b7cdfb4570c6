"""The dashboard's shared filter and the ingest windows, compiled to Columns.

Every part of the dashboard filter is optional: an empty borough or status
selection, or a date range with a missing end, drops that condition (Spark's
`isin([])` would instead match nothing). The date range ends at midnight of
its last day unless `whole_end_day` is set, as SQL's `BETWEEN DATE` does on a
timestamp.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicdesk.functions.clock import ntz
from civicdesk.schema import DASHBOARD_BOROUGHS, OPEN_STATUSES


def all_of(conditions: list[Column]) -> Column:
    """AND of the conditions; true when there are none."""
    result = F.lit(True)
    for condition in conditions:
        result = result & condition
    return result


@dataclass(frozen=True)
class DashboardFilter:
    """Borough and status selections and a creation-date range."""

    boroughs: tuple[str, ...] = DASHBOARD_BOROUGHS
    statuses: tuple[str, ...] = OPEN_STATUSES
    date_from: dt.date | None = None
    date_to: dt.date | None = None
    whole_end_day: bool = False

    @classmethod
    def default(cls, as_of: dt.date, lookback_days: int = 365) -> DashboardFilter:
        """The dashboard's opening state: five boroughs, open statuses, last year."""
        return cls(date_from=as_of - dt.timedelta(days=lookback_days), date_to=as_of)

    @property
    def has_date_range(self) -> bool:
        return self.date_from is not None and self.date_to is not None

    def condition(self, created: str = "created_date", borough: str = "borough", status: str = "status") -> Column:
        """One Column that is true for the rows the filter keeps."""
        parts = []
        if self.boroughs:
            parts.append(F.col(borough).isin(list(self.boroughs)))
        if self.statuses:
            parts.append(F.col(status).isin(list(self.statuses)))
        if self.has_date_range:
            parts.append(F.col(created) >= ntz(self.date_from))
            if self.whole_end_day:
                parts.append(F.col(created) < ntz(self.date_to + dt.timedelta(days=1)))
            else:
                parts.append(F.col(created) <= ntz(self.date_to))
        return all_of(parts)

    def partition_condition(self, year: str = "year", month: str = "month") -> Column:
        """Predicate on the year/month partition columns implied by the date range.

        Partition values are read as integers so that a stored month `2` and
        `02` are treated alike. It is only valid on a table whose partitions
        are derived from `created_date`, as the partitioned writer lays them
        out; there it lets the scan skip whole months.
        """
        if not self.has_date_range:
            return F.lit(True)
        last = self.date_to if not self.whole_end_day else self.date_to + dt.timedelta(days=1)
        month_index = F.col(year).try_cast("int") * 100 + F.col(month).try_cast("int")
        return month_index.between(
            self.date_from.year * 100 + self.date_from.month, last.year * 100 + last.month
        )


def open_status(status: str = "status", statuses: tuple[str, ...] = OPEN_STATUSES) -> Column:
    """Status exactly one of the open statuses (case-sensitive, untrimmed)."""
    return F.col(status).isin(list(statuses))


def pair_greater(created: Column, key: Column, cursor_ts: Column, cursor_key: Column) -> Column:
    """(created, key) > (cursor_ts, cursor_key), compared in that order."""
    return (created > cursor_ts) | ((created == cursor_ts) & (key > cursor_key))
