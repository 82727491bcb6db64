"""Logical run date and time for jobs.

The run time is always a parameter, so reruns and backfills reproduce the original results. The CLI and
``daily_report_run`` default to ``now``. When called from Python, other jobs default to the fixed dates below.
"""

from datetime import date, datetime

RUN_TIME = datetime(2018, 8, 1, 10)
RUN_DATE = RUN_TIME.date()

# Portfolio reports cover customers and loans up to this date.
CUTOFF = date(2018, 7, 15)


def now() -> datetime:
    """Return the current local time, truncated to seconds."""
    return datetime.now().replace(microsecond=0)
