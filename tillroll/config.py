"""Business dates shared by all jobs."""

from datetime import date

# Inclusive bounds of the reporting calendar. Purchases outside it have no reporting month.
CALENDAR_START = date(2024, 1, 1)
CALENDAR_END = date(2030, 12, 31)

# Default as-of date. Jobs never read the system clock, so runs are reproducible.
DEFAULT_AS_OF = date(2026, 3, 31)

# Number of months in a monthly history, up to and including the as-of month.
HISTORY_MONTHS = 15

# A panelist with no purchase in this many days is considered lapsed.
ACTIVE_DAYS = 60
