"""Reporting date ranges derived from an as-of date."""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import date, timedelta

# Used when the caller passes no date. Jobs never read the system clock, so reruns are deterministic.
DEFAULT_AS_OF = date(2024, 3, 15)

RUN_RATE_DAYS = 30
ONE_DAY = timedelta(days=1)


def month_start(day: date) -> date:
    return day.replace(day=1)


def month_end(day: date) -> date:
    return day.replace(day=calendar.monthrange(day.year, day.month)[1])


def month_number(day: date) -> int:
    """Return the month of ``day`` as a YYYYMM integer."""
    return day.year * 100 + day.month


def parse_month_start(year_month: int) -> date:
    """Return the first day of a month given as a YYYYMM integer."""
    return date(year_month // 100, year_month % 100, 1)


def add_months(day: date, months: int) -> date:
    """Shift ``day`` by ``months``, clamping to the last day of the target month."""
    year, month_index = divmod(day.year * 12 + day.month - 1 + months, 12)
    target_month_end = month_end(date(year, month_index + 1, 1))
    return target_month_end.replace(day=min(day.day, target_month_end.day))


def dates_between(start_date: date, end_date: date) -> list[date]:
    """Return all dates from ``start_date`` to ``end_date``, inclusive."""
    return [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]


@dataclass(frozen=True)
class Period:
    """The open month at ``as_of`` and its comparison date ranges. All ranges are inclusive."""

    as_of: date

    @property
    def month_start(self) -> date:
        return month_start(self.as_of)

    @property
    def month_end(self) -> date:
        return month_end(self.as_of)

    @property
    def remaining_days(self) -> int:
        """Number of days in the open month after the as-of date."""
        return (self.month_end - self.as_of).days

    @property
    def prior_start(self) -> date:
        return add_months(self.month_start, -1)

    @property
    def prior_end(self) -> date:
        return self.month_start - ONE_DAY

    @property
    def run_rate_start(self) -> date:
        """Start of the 30-day window ending on the as-of date."""
        return self.as_of - timedelta(days=RUN_RATE_DAYS - 1)

    @property
    def trailing_month_start(self) -> date:
        """Start of the trailing month: the as-of date minus one month, plus one day."""
        return add_months(self.as_of, -1) + ONE_DAY

    @property
    def rolling_prior(self) -> tuple[date, date]:
        """The date range strictly between two months and one month before the as-of date."""
        return (
            add_months(self.as_of, -2) + ONE_DAY,
            add_months(self.as_of, -1) - ONE_DAY,
        )

    @property
    def billing_start(self) -> date:
        """Earliest start date across the billed spend ranges."""
        return min(self.rolling_prior[0], self.prior_start, self.run_rate_start)
