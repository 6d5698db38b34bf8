"""Default values for job parameters."""

from datetime import date, timedelta

# The reporting date and the previous scoring date.
CUTOFF_DATE = date(2023, 1, 30)
PREVIOUS_CUTOFF_DATE = date(2022, 12, 31)

# The last day of the month with pending requests to apply.
MONTH_END = date(2023, 4, 30)

# The first and last day of the reporting period.
PERIOD_START = date(2021, 4, 1)
PERIOD_END = date(2023, 3, 31)

# Month-end cutoff dates for backtesting model maintenance.
BACKTEST_CUTOFF_DATES = tuple(
    date(2022 + month // 12, month % 12 + 1, 1) - timedelta(1) for month in range(1, 13)
)

SEED = 42
