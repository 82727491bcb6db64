"""Key uniqueness and referential integrity audits. Duplicate keys inflate report sums and missing keys drop rows."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    least,
    lit,
    zeroifnull,
)

from duebook.functions.numbers import sum_of_products, sum_where
from duebook.operators.joins import (
    any_null,
    find_hot_keys_from_counts,
    join_skewed,
    union_by_name,
)
from duebook.sources.schemas import ASSUMED_KEYS
from duebook.sources.scratch import materialize
from duebook.sources.warehouse import Source, Warehouse


class ForeignKey(NamedTuple):
    """A reference from ``column`` in the ``child`` table to ``parent_column`` in the ``parent`` table."""

    child: str
    column: str
    parent: str
    parent_column: str


FOREIGN_KEYS = (
    ForeignKey("credit_applications", "user_id", "users", "user_id"),
    ForeignKey("credit_applications", "user_id", "credit_limits", "user_id"),
    ForeignKey("loan_snapshots", "user_id", "credit_applications", "user_id"),
    ForeignKey("credit_grants", "user_id", "user_managers", "user_id"),
    ForeignKey("loan_orders", "user_id", "user_orgs", "org_user_id"),
    ForeignKey("repayments", "order_id", "loan_orders", "order_id"),
    ForeignKey("users", "manager_id", "managers", "manager_id"),
    ForeignKey("user_managers", "manager_id", "managers", "manager_id"),
)


def source_key_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count null, duplicate and conflicting values of each source table's assumed key.

    A conflicting key is a duplicate whose rows differ. The job fails if a table does not match its declared schema.
    """
    tables = Warehouse(spark, source)
    return union_by_name(
        _audit_key(table_name, tables[table_name]) for table_name in ASSUMED_KEYS
    )


def source_link_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows that a join on each foreign key would drop or duplicate.

    Both sides are only counted per key, so the audit stays cheap even where the join itself would explode.
    """
    tables = Warehouse(spark, source)
    return union_by_name(
        _audit_foreign_key(foreign_key, tables) for foreign_key in FOREIGN_KEYS
    )


def _audit_key(table_name: str, df: DataFrame) -> DataFrame:
    """Audit one table's key. Duplicates are found from the key columns, and only their rows are compared in full."""
    key_cols = list(ASSUMED_KEYS[table_name])
    non_null_df = df.dropna(subset=key_cols)
    duplicate_keys_df = materialize(
        non_null_df.groupBy(*key_cols)
        .agg(count("*").alias("rows"))
        .filter(col("rows") > 1)
    )
    versions_df = join_skewed(
        non_null_df,
        duplicate_keys_df,
        key_cols,
        "left_semi",
        find_hot_keys_from_counts(duplicate_keys_df, key_cols, "rows"),
    ).distinct()
    conflicts_df = (
        versions_df.groupBy(*key_cols)
        .count()
        .filter(col("count") > 1)
        .select(lit(1).alias("conflict"))
    )
    totals_df = df.agg(
        count("*").alias("all_rows"), count_if(~any_null(key_cols)).alias("keyed_rows")
    )
    total_count = F.sum("all_rows")
    non_null_count = F.sum("keyed_rows")
    return union_by_name(
        [totals_df, duplicate_keys_df.select("rows"), conflicts_df]
    ).agg(
        lit(table_name).alias("table_name"),
        total_count.alias("row_count"),
        (total_count - non_null_count).alias("null_key_rows"),
        (non_null_count - zeroifnull(F.sum(col("rows") - 1))).alias("distinct_keys"),
        count("rows").alias("repeated_keys"),
        count("conflict").alias("conflicting_keys"),
        coalesce(F.max("rows"), least(non_null_count, lit(1))).alias(
            "max_rows_per_key"
        ),
    )


def _audit_foreign_key(foreign_key: ForeignKey, tables: Warehouse) -> DataFrame:
    child_df = tables[foreign_key.child].select(
        col(foreign_key.column).alias("id"), lit(True).alias("is_child")
    )
    parent_df = tables[foreign_key.parent].select(
        col(foreign_key.parent_column).alias("id"), lit(False).alias("is_child")
    )
    key_counts_df = (
        child_df.unionByName(parent_df.filter(isnotnull("id")))
        .groupBy("id")
        .agg(
            count_if("is_child").alias("rows"),
            count_if(~col("is_child")).alias("parents"),
        )
    )
    return key_counts_df.agg(
        lit(foreign_key.child).alias("child_table"),
        lit(foreign_key.parent).alias("parent_table"),
        _count_rows_where(lit(True)).alias("child_rows"),
        _count_rows_where(isnull("id")).alias("null_key_rows"),
        _count_rows_where(isnotnull("id") & (col("parents") == 0)).alias("orphan_rows"),
        _count_rows_where(col("parents") > 1).alias("multiplied_rows"),
        sum_of_products("rows", "parents").alias("joined_rows"),
    )


def _count_rows_where(condition: Column) -> Column:
    return zeroifnull(sum_where(condition, "rows"))
