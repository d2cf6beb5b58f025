"""Default dates for the predefined queries."""

from datetime import UTC, date, datetime

TODAY = date(2025, 4, 1)

# The last date that the store should cover.
STORE_HORIZON = date(2025, 4, 13)

# The UTC date range in which a daily fetch is expected.
FIRST_FETCH_DAY = date(2025, 4, 1)
LAST_FETCH_DAY = date(2025, 4, 21)

# The cutoff timestamp that splits the feed when it is loaded in two runs.
SECOND_RUN_FROM = datetime(2025, 4, 11, tzinfo=UTC)

# Models are trained on the days before this date and evaluated on the rest.
HOLDOUT_START_DATE = date(2025, 4, 14)
