from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st

from meterline.periods import ONE_DAY, Period, add_months, dates_between

DATES = st.dates(date(1990, 1, 1), date(2100, 12, 31))


@pytest.mark.parametrize(
    ("as_of", "prior_start", "prior_end", "remaining_days"),
    [
        (date(2024, 1, 31), date(2023, 12, 1), date(2023, 12, 31), 0),
        (date(2023, 3, 1), date(2023, 2, 1), date(2023, 2, 28), 30),
        (date(2024, 3, 15), date(2024, 2, 1), date(2024, 2, 29), 16),
    ],
)
def test_prior_month_is_previous_calendar_month(
    as_of, prior_start, prior_end, remaining_days
):
    period = Period(as_of)
    assert (period.prior_start, period.prior_end, period.remaining_days) == (
        prior_start,
        prior_end,
        remaining_days,
    )


def test_add_months_clamps_to_end_of_shorter_month():
    assert add_months(date(2024, 3, 31), -1) == date(2024, 2, 29)
    assert add_months(date(2023, 12, 31), 14) == date(2025, 2, 28)


@given(DATES)
def test_period_boundaries_are_consistent(as_of):
    period = Period(as_of)
    assert period.prior_end + ONE_DAY == period.month_start <= as_of <= period.month_end
    assert len(dates_between(period.run_rate_start, as_of)) == 30
    assert (
        period.billing_start
        <= period.rolling_prior[0]
        <= period.rolling_prior[1]
        < period.trailing_month_start
    )
