"""Reporting dates for the predefined queries. The underlying transformations take them as arguments."""

from datetime import date

FIRST_DAY = date(2022, 1, 1)
LAST_DAY = date(2024, 12, 31)
AS_OF = date(2025, 1, 1)

# Baseline date for value tier comparisons.
LAST_YEAR_START = date(2024, 1, 1)

# Models are trained on data before this date and evaluated on the six months starting on it.
HOLDOUT_START = date(2024, 7, 1)
HOLDOUT_MONTHS = 6

# A stored log is replayed as three incremental loads, split at these load dates.
LOAD_CUTS = (date(2024, 1, 1), date(2024, 7, 1))

# Patients with no activity on or after this date are past the retention period.
RETENTION_CUTOFF = date(2023, 1, 1)
