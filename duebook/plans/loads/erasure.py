"""Customer data erasure from a working copy of the tables.

The copy is partitioned by a hash of the customer id, so a request rewrites only the buckets that contain its rows.
"""

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from duebook import codes
from duebook.operators.joins import join_skewed, union_by_name
from duebook.sources.files import Location
from duebook.sources.schemas import SCHEMAS
from duebook.sources.scratch import materialize
from duebook.sources.tables import (
    resolve_load_folder,
    create_empty_df,
    overwrite_partitions,
    read_or_empty,
)
from duebook.sources.warehouse import Source, Warehouse, table_path

CustomerPredicate = Callable[[Column], Column]
"""Tells from a customer id whether that customer is to be erased."""

CUSTOMER_COLUMNS = {
    table: column
    for table in SCHEMAS
    for column in ("user_id", "org_user_id")
    if column in SCHEMAS[table].names
}
LOAN_TABLES = tuple(table for table in SCHEMAS if "order_id" in SCHEMAS[table].names)

_BUCKET_COLUMN = "customer_bucket"
_MAX_CONCURRENT_TABLES = 6


def customer_erasure(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    user_ids: Sequence[int] | None = None,
    id_range: Sequence[int] = codes.TEST_ACCOUNTS,
    buckets: int = 16,
) -> DataFrame:
    """Erase customers from the working copy in ``output`` and return per-table audit counts of the deleted rows.

    Erases ``user_ids`` or, if omitted, all ids in the inclusive ``id_range``. Loan rows with a null customer id are
    also deleted if an erased row references their order. Tables missing from the working copy are first copied from
    the source, which is never modified. An interrupted run can be resumed by rerunning it.

    ``rows_after`` and ``users_after`` are computed from the working copy, and the other metrics from the source.
    """

    def is_chosen(customer_id: Column) -> Column:
        return (
            customer_id.between(*id_range)
            if user_ids is None
            else customer_id.isin(list(user_ids))
        )

    tables = Warehouse(spark, source)
    source_dfs = {name: tables[name] for name in CUSTOMER_COLUMNS}
    folder = resolve_load_folder(spark, output, source)
    working_tables = {name: WorkingTable(spark, folder, name) for name in source_dfs}
    _run_per_table(lambda name: working_tables[name].create(source_dfs[name], buckets))
    erase_customers(spark, folder, is_chosen)

    order_ids = materialize(_get_customer_order_ids(source_dfs, is_chosen))
    audit = union_by_name(
        _build_erasure_audit(
            name, source_dfs[name], working_tables[name].read(), is_chosen, order_ids
        )
        for name in source_dfs
    )
    metric_columns = (
        "rows_before",
        "erased_direct",
        "erased_linked",
        "rows_after",
        "users_after",
    )
    return audit.groupBy("table_name").agg(
        *[F.sum(name).alias(name) for name in metric_columns]
    )


def erase_customers(
    spark: SparkSession, folder: str, is_chosen: CustomerPredicate
) -> None:
    """Erase customers matching ``is_chosen`` from an existing working copy, without reading the source.

    Their order ids are checkpointed before any table is modified, and the checkpoint is cleared only at the end. A
    restart can therefore still find linked rows after the rows that referenced those orders have been deleted.
    """
    working_tables = {
        name: WorkingTable(spark, folder, name) for name in CUSTOMER_COLUMNS
    }
    _run_per_table(lambda name: working_tables[name].finish_rewrite())
    checkpoint_path = f"{folder}/_erasure/orders"
    new_order_ids = _get_customer_order_ids(
        {name: working_tables[name].read() for name in LOAN_TABLES}, is_chosen
    )
    new_order_ids.write.mode("append").parquet(checkpoint_path)
    order_ids = (
        spark.read.schema(new_order_ids.schema).parquet(checkpoint_path).distinct()
    )
    _run_per_table(
        lambda name: working_tables[name].erase(
            _flag_rows_to_erase(name, working_tables[name].read(), is_chosen, order_ids)
        )
    )
    create_empty_df(spark, new_order_ids.schema).write.mode("overwrite").parquet(
        checkpoint_path
    )


class WorkingTable:
    """One table of the working copy. Rewrites are staged first so that an interruption cannot lose retained rows."""

    def __init__(self, spark: SparkSession, folder: str, name: str):
        self._spark = spark
        self._name = name
        self._path = table_path(folder, name)
        self._copied = Location(spark, f"{folder}/_erasure/{name}/copied")
        self._staged = f"{folder}/_erasure/{name}/staged"
        self._pending = f"{folder}/_erasure/{name}/pending"
        self._reader = spark.read.schema(
            f"{SCHEMAS[name].toDDL()}, {_BUCKET_COLUMN} int"
        )

    def create(self, rows: DataFrame, buckets: int) -> None:
        """Copy the table unless it has already been copied, since a second copy would restore erased customers."""
        if not self._copied.exists():
            bucket = pmod(xxhash64(CUSTOMER_COLUMNS[self._name]), lit(buckets)).cast(
                "int"
            )
            bucketed = rows.withColumn(_BUCKET_COLUMN, bucket).hint(
                "rebalance", _BUCKET_COLUMN
            )
            bucketed.write.mode("overwrite").partitionBy(_BUCKET_COLUMN).parquet(
                self._path
            )
            self._copied.touch()

    def read(self) -> DataFrame:
        return self._reader.parquet(self._path)

    def erase(self, flagged: DataFrame) -> None:
        """Delete the rows marked for erasure in ``flagged``, rewriting only the affected buckets."""
        should_erase = col("is_direct") | col("is_linked")
        buckets = _collect_buckets(flagged.filter(should_erase))
        if buckets:
            retained = flagged.filter(
                col(_BUCKET_COLUMN).isin(buckets) & ~should_erase
            ).select(*SCHEMAS[self._name].names, _BUCKET_COLUMN)
            retained.write.mode("overwrite").parquet(self._staged)
            self._set_pending(buckets)
            self.finish_rewrite()

    def finish_rewrite(self) -> None:
        """Commit any staged buckets to the table, then clear the staging folder."""
        pending_buckets = _collect_buckets(
            read_or_empty(
                self._spark, self._pending, StructType().add(_BUCKET_COLUMN, "integer")
            )
        )
        if not pending_buckets:
            return
        staged_df = self._reader.parquet(self._staged)
        empty_df = create_empty_df(self._spark, SCHEMAS[self._name])
        overwrite_partitions(staged_df, self._path, _BUCKET_COLUMN)
        for bucket in set(pending_buckets) - set(_collect_buckets(staged_df)):
            empty_df.write.mode("overwrite").parquet(
                f"{self._path}/{_BUCKET_COLUMN}={bucket}"
            )
        self._set_pending([])
        empty_df.write.mode("overwrite").parquet(self._staged)

    def _set_pending(self, buckets: list[int]) -> None:
        buckets_df = self._spark.range(1, numPartitions=1).select(
            explode(lit(buckets).cast("array<int>"))
        )
        buckets_df.toDF(_BUCKET_COLUMN).write.mode("overwrite").parquet(self._pending)


def _run_per_table(func: Callable[[str], None]) -> None:
    """Run ``func`` on the tables concurrently, as they are independent and most are too small to saturate a cluster."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_TABLES) as pool:
        list(pool.map(func, CUSTOMER_COLUMNS))


def _collect_buckets(rows: DataFrame) -> list[int]:
    return [
        row[_BUCKET_COLUMN] for row in rows.select(_BUCKET_COLUMN).distinct().collect()
    ]


def _get_customer_order_ids(
    tables: Mapping[str, DataFrame], is_chosen: CustomerPredicate
) -> DataFrame:
    return union_by_name(
        tables[name].filter(is_chosen(col("user_id"))).select("order_id")
        for name in LOAN_TABLES
    ).distinct()


def _flag_rows_to_erase(
    name: str, rows: DataFrame, is_chosen: CustomerPredicate, order_ids: DataFrame
) -> DataFrame:
    """Add ``is_direct`` and ``is_linked`` flags. Only rows with a null customer id are joined to ``order_ids``."""
    customer_id = col(CUSTOMER_COLUMNS[name])
    flagged = rows.withColumn("is_direct", is_chosen(customer_id).eqNullSafe(True))
    if name not in LOAN_TABLES:
        return flagged.withColumn("is_linked", lit(False))
    linked_orders = order_ids.withColumn("is_linked", lit(True))
    null_customer_rows = join_skewed(
        flagged.filter(customer_id.isNull()), linked_orders, ["order_id"], "left"
    )
    return union_by_name(
        [flagged.filter(customer_id.isNotNull()), null_customer_rows]
    ).fillna(False, ["is_linked"])


def _build_erasure_audit(
    name: str,
    source_df: DataFrame,
    working_df: DataFrame,
    is_chosen: CustomerPredicate,
    order_ids: DataFrame,
) -> DataFrame:
    before = _flag_rows_to_erase(name, source_df, is_chosen, order_ids).agg(
        count("*").alias("rows_before"),
        count_if("is_direct").alias("erased_direct"),
        count_if("is_linked").alias("erased_linked"),
    )
    after = working_df.agg(
        count("*").alias("rows_after"),
        count_distinct(CUSTOMER_COLUMNS[name]).alias("users_after"),
    )
    return union_by_name([before, after]).withColumn("table_name", lit(name))
