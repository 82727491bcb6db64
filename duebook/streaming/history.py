"""History lookups for streams that combine rows close in event time, however far apart they arrive.

Such a stream stores its rows in a ``MergedTable`` with a time column, and for each micro-batch reads the periods
returned by ``get_covering_periods``. It adds the batch to the history table last, after writing its results, so that
a retried batch is never combined with its own rows.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.functions.dates import truncate_to_month
from duebook.sources.merged import Period


def get_covering_periods(
    df: DataFrame, time_column: str, reach: timedelta
) -> list[Period]:
    """Return sorted periods covering every timestamp within ``reach`` of a row, clamped to the ``datetime`` range.

    There is one period per month with data, so that a single outlier timestamp does not force a scan of everything
    between it and the other rows.
    """
    monthly_bounds = (
        df.groupBy(truncate_to_month(time_column))
        .agg(F.min(time_column), F.max(time_column))
        .collect()
    )
    return sorted(
        (
            min_ts - min(reach, min_ts - datetime.min),
            max_ts + min(reach, datetime.max - max_ts),
        )
        for _, min_ts, max_ts in monthly_bounds
    )
