"""Organization name checks. Reports match names exactly, so whitespace or case differences split a unit in two."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import btrim, col, desc, first, isnotnull, lit, lower

from duebook.operators.joins import count_duplicates, union_by_name
from duebook.sources.schemas import ORG_LEVELS, REGION_LEVELS
from duebook.sources.warehouse import Source, Warehouse

# Leading and trailing whitespace characters that occur in names.
_WHITESPACE_CHARS = " \t\r\n\N{NO-BREAK SPACE}\N{IDEOGRAPHIC SPACE}"


def organization_name_variants(spark: SparkSession, source: Source) -> DataFrame:
    """Return organization names that differ from the most common spelling only in padding or case, with row counts."""
    tables = Warehouse(spark, source)
    names_df = union_by_name(
        tables[table_name].unpivot([], list(levels), "level", "name")
        for table_name, levels in {
            "users": ORG_LEVELS,
            "user_orgs": REGION_LEVELS,
        }.items()
    )
    name_counts_df = count_duplicates(names_df.filter(isnotnull("name")), "name_rows")
    normalized_name_window = Window.partitionBy(
        "level", lower(btrim("name", lit(_WHITESPACE_CHARS)))
    )
    frequency_window = normalized_name_window.orderBy(desc("name_rows"), "name")
    canonical_cols = {
        f"usual_{column}": first(column).over(frequency_window)
        for column in ("name", "name_rows")
    }
    return name_counts_df.withColumns(canonical_cols).filter(
        col("name") != col("usual_name")
    )
