"""Reference dates for the January 2024 close, in UTC."""

from datetime import datetime

RUN_TIME = datetime(2024, 2, 1)
NEW_YEAR = datetime(2024, 1, 1)
LAST_DAY = datetime(2024, 1, 31)
LAST_WEEK = datetime(2024, 1, 25)
LOG_START = datetime(2023, 11, 2)
HISTORY_START = datetime(2023, 1, 1)

# Time range of the profile uploads to load: start exclusive, end inclusive.
PROFILES_DUE = ("2024-01-10T00:00:00+00:00", "2024-01-20T00:00:00+00:00")
