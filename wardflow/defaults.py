"""Default date parameters for jobs.

Results never depend on the system clock: "now" and "today" are passed as arguments, so runs are reproducible and can be
replayed. The defaults match the standard extract; a scheduler passes its own values.
"""

from datetime import date, datetime

EXTRACT_TIME = datetime(2025, 4, 1, 12)
EXTRACT_DATE = EXTRACT_TIME.date()

# Start date for daily reports.
DEFAULT_START_DATE = date(2025, 1, 1)

# Models train on data before this date and predict from this date onward.
TRAINING_CUTOFF = date(2025, 3, 1)
