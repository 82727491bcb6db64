"""Cutoff analysis: rejection and bad capture rates at each threshold of a risk measure."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duebook.functions.numbers import safe_divide


def with_rejection_shares(band_stats: DataFrame, risk_order: Column) -> DataFrame:
    """Add ``bad_rate`` and the cumulative shares of all borrowers and of bad borrowers rejected at each band's cutoff.

    ``risk_order`` must sort the riskiest band first. ``band_stats`` has only one row per band, with its ``borrowers``
    and ``bad_borrowers`` counts, so unpartitioned windows are safe.
    """

    def cumulative_share(col_name: str) -> Column:
        return safe_divide(
            F.sum(col_name).over(Window.orderBy(risk_order)),
            F.sum(col_name).over(Window.partitionBy()),
        )

    return band_stats.withColumns(
        {
            "bad_rate": safe_divide("bad_borrowers", "borrowers"),
            "refused_share": cumulative_share("borrowers"),
            "caught_share": cumulative_share("bad_borrowers"),
        }
    )
