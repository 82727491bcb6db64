"""Reassignment of customers whose account managers have all left."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    row_number,
    sequence,
    struct,
    zeroifnull,
)

from duebook import codes
from duebook.functions.numbers import floor_div
from duebook.functions.rules import has_manager
from duebook.operators.customers import get_manager_assignments
from duebook.operators.joins import find_hot_keys, join_skewed
from duebook.operators.ranking import rank_within_groups
from duebook.sources.scratch import materialize
from duebook.sources.tables import output_folder, replace_table
from duebook.sources.warehouse import Source, Warehouse

_DISTRICT_COLUMN = "manager_district"
# Bin size for the range join of customer ranks to managers' rank ranges, so that no district becomes a hot key.
_BLOCK_RANKS = 1_024


def manager_book_handover(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Write ``manager_book_handover``, reassigning customers with only departed or unknown managers to active ones.

    Customers stay in the district of their highest manager id and are assigned to its least loaded managers, so no
    receiving manager ends up more than one customer above any peer. Customers with no district, or no active manager
    in it, are assigned to the central pool (manager 0). ``new_load`` is the new manager's resulting customer count.
    """
    tables = Warehouse(spark, source)
    managers = materialize(
        tables["managers"]
        .filter(has_manager())
        .groupBy("manager_id")
        .agg(
            F.max(_DISTRICT_COLUMN).alias(_DISTRICT_COLUMN),
            (count_if(col("employed") == 1) > 0).alias("on_staff"),
        )
    )
    assignments = get_manager_assignments(tables["user_managers"])
    hot_manager_ids = find_hot_keys(tables["user_managers"], ["manager_id"])
    orphaned_customers = materialize(
        join_skewed(assignments, managers, ["manager_id"], "left", hot_manager_ids)
        .groupBy("user_id")
        .agg(
            F.max(struct("manager_id", _DISTRICT_COLUMN)).alias("old"),
            count_if("on_staff").alias("staff"),
        )
        .filter(col("staff") == 0)
        .select(
            "user_id",
            col("old.manager_id").alias("old_manager_id"),
            f"old.{_DISTRICT_COLUMN}",
        )
    )
    customer_counts = managers.filter("on_staff").join(
        assignments.groupBy("manager_id").count(), "manager_id", "left"
    )
    active_managers = customer_counts.select(
        "manager_id", _DISTRICT_COLUMN, zeroifnull("count").alias("load")
    )
    allocations = _compute_allocations(
        active_managers.join(
            orphaned_customers.groupBy(_DISTRICT_COLUMN).agg(
                count("*").alias("waiting")
            ),
            _DISTRICT_COLUMN,
        )
    )

    ranked_customers = rank_within_groups(
        orphaned_customers.filter(isnotnull(_DISTRICT_COLUMN)),
        [_DISTRICT_COLUMN],
        [col("user_id")],
    )
    blocks = sequence(
        floor_div("first_rank", _BLOCK_RANKS), floor_div("last_rank", _BLOCK_RANKS)
    )
    matched_customers = (
        ranked_customers.withColumn("block", floor_div("rank", _BLOCK_RANKS))
        .join(
            allocations.withColumn("block", explode(blocks)),
            [_DISTRICT_COLUMN, "block"],
        )
        .filter(col("rank").between(col("first_rank"), col("last_rank")))
        .select("user_id", "manager_id", "new_load")
    )
    new_manager_id = coalesce("manager_id", lit(codes.UNASSIGNED_MANAGER)).alias(
        "new_manager_id"
    )
    reassignments = orphaned_customers.join(
        matched_customers, "user_id", "left"
    ).select(*orphaned_customers.columns, new_manager_id, "new_load")
    return replace_table(
        reassignments, output_folder(spark, output), "manager_book_handover", database
    )


def _compute_allocations(active_managers: DataFrame) -> DataFrame:
    """Allocate each district's ``waiting`` customers to its least loaded managers using the water-filling algorithm.

    Returns each receiving manager's ``new_load`` and range of customer ranks. Each window partition holds only one
    district's active managers.
    """
    district_window = Window.partitionBy(_DISTRICT_COLUMN)
    load_window = district_window.orderBy("load", "manager_id")
    load_rank = row_number().over(load_window)
    load = col("load")
    needed_to_equalize = load_rank * load - F.sum(load).over(load_window)
    eligible_managers = active_managers.withColumn(
        "is_reached", needed_to_equalize <= col("waiting")
    ).filter("is_reached")

    total_customers = col("waiting") + F.sum(load).over(district_window)
    manager_count = count("*").over(district_window)
    remainder_share = (load_rank <= total_customers % manager_count).cast("int")
    balanced = eligible_managers.withColumn(
        "new_load", floor_div(total_customers, manager_count) + remainder_share
    )
    allocated_count = col("new_load") - load
    last_rank = F.sum(allocated_count).over(load_window)
    rank_bounds = [
        (last_rank - allocated_count + 1).alias("first_rank"),
        last_rank.alias("last_rank"),
    ]
    return balanced.filter(allocated_count > 0).select(
        _DISTRICT_COLUMN, "manager_id", "new_load", *rank_bounds
    )
