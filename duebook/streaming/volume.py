"""Streaming aggregation of one product's lending volume."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from duebook import codes
from duebook.operators.joins import join_skewed
from duebook.operators.orders import get_customer_regions, filter_product_orders
from duebook.sources.merged import MergedTable, make_sum_merger
from duebook.sources.scratch import materialize, scratch_scope
from duebook.sources.tables import output_folder
from duebook.sources.warehouse import Source, Warehouse
from duebook.streaming.dedupe import deduplicate_stream
from duebook.streaming.feeds import DEFAULT_BATCHES, open_source_stream
from duebook.streaming.runner import StreamingTable, start, get_state_folder

TABLE_NAME = "order_volume"

_KEY_COLUMNS = ("order_date", "district")


def open_order_volume_table(spark: SparkSession, folder: str) -> MergedTable:
    schema = "order_date date, district string, orders long, amount_cents long"
    return MergedTable(
        spark, f"{folder}/{TABLE_NAME}", schema, make_sum_merger(*_KEY_COLUMNS)
    )


def start_order_volume_stream(
    orders: DataFrame,
    user_orgs: DataFrame,
    folder: str,
    trigger_interval: str | None = None,
    product_line: int = codes.TRACKED_PRODUCT_LINE,
    since: date = codes.TRACKED_PRODUCT_SINCE,
) -> StreamingTable:
    """Start the query that updates ``order_volume`` from a stream of orders and the static organizations table.

    Each micro-batch's new orders are pre-aggregated by customer and day before the district lookup, so a high-volume
    merchant account contributes only one row per day to the join.
    """
    dedup_columns = ("order_id", "user_id", "created_at", "order_date", "amount_cents")
    product_orders = filter_product_orders(orders, product_line, since).select(
        *dedup_columns
    )
    new_orders = deduplicate_stream(product_orders).withColumn("orders", lit(1))
    table = open_order_volume_table(orders.sparkSession, folder)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            # A join may skip an input or read it twice, but a stateful batch must be read exactly once.
            daily_totals = materialize(
                make_sum_merger("user_id", "order_date")(
                    batch_df.drop("order_id", "created_at")
                )
            )
            table.merge(
                daily_totals.join(
                    get_customer_districts(daily_totals, user_orgs), "user_id"
                ),
                batch_id,
            )

    return StreamingTable(
        start(new_orders, process_batch, folder, TABLE_NAME, trigger_interval),
        table.read,
    )


def get_customer_districts(customers: DataFrame, user_orgs: DataFrame) -> DataFrame:
    """Return the distinct districts of the given customers, filtering out other customers before deduplicating."""
    regions = get_customer_regions(user_orgs).select("user_id", "district")
    return join_skewed(
        regions, customers.select("user_id"), ["user_id"], "left_semi"
    ).distinct()


def stream_order_volume(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
    product_line: int = codes.TRACKED_PRODUCT_LINE,
    since: date = codes.TRACKED_PRODUCT_SINCE,
) -> DataFrame:
    """Incrementally compute a product's deduplicated order count and amount lent per day and district."""
    folder = output_folder(spark, output)
    orders = open_source_stream(
        spark, source, "loan_orders", get_state_folder(folder, TABLE_NAME), batches
    )
    user_orgs = Warehouse(spark, source)["user_orgs"]
    return start_order_volume_stream(
        orders, user_orgs, folder, product_line=product_line, since=since
    ).caught_up()
