"""Export format for the reporting system."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from duebook.functions.dates import timestamp_ntz_literal


def with_export_metadata(df: DataFrame, run_time: datetime) -> DataFrame:
    """Prepend metadata columns: an empty row index for the reporting system to fill, the run time and a version."""
    return df.select(
        lit("").alias("row_index"),
        timestamp_ntz_literal(run_time).alias("modified_at"),
        lit(1).alias("version"),
        "*",
    )
