"""First-payment default and time-to-default reports per product line."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    isnotnull,
    isnull,
    lit,
    product,
    when,
)

from duebook import codes
from duebook.clock import RUN_DATE
from duebook.functions.dates import truncate_to_month
from duebook.functions.delinquency import lateness
from duebook.functions.numbers import safe_divide
from duebook.operators.balances import filter_seasoned_instalments
from duebook.operators.orders import with_product_line
from duebook.sources.warehouse import Source, Warehouse


def first_payment_default(
    spark: SparkSession, source: Source, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the share of loans whose first instalment was 1+, 7+ and 30+ days late, per due month and product line.

    A loan is included in a tier only once that many days have passed since its first due date, so rates for recent
    months are not understated.
    """
    tables = Warehouse(spark, source)
    first_instalments = (
        tables["repayments"]
        .filter((col("instalment_no") == 1) & isnotnull("due_on"))
        .groupBy("order_id")
        .agg(F.min("due_on").alias("due_on"), F.max(lateness()).alias("days_late"))
    )
    return (
        with_product_line(first_instalments, tables["loan_orders"])
        .withColumn("tier", explode(lit(list(codes.OVERDUE_TIERS))))
        .filter(datediff(lit(run_date), "due_on") >= col("tier"))
        .groupBy(truncate_to_month("due_on").alias("due_month"), "product_line", "tier")
        .agg(
            count("*").alias("matured_orders"),
            count_if(col("days_late") >= col("tier")).alias("late_orders"),
        )
        .withColumn("late_rate", safe_divide("late_orders", "matured_orders"))
    )


def time_to_default(
    spark: SparkSession, source: Source, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return Kaplan-Meier curves per product line: the probability of no default through each instalment.

    A loan that has not defaulted is right-censored at its last instalment old enough for a default to be observed.
    """
    tables = Warehouse(spark, source)
    instalment_no = col("instalment_no")
    loans = (
        filter_seasoned_instalments(tables["repayments"], run_date)
        .filter(instalment_no >= 1)
        .groupBy("order_id")
        .agg(
            F.min(when(lateness() >= codes.DEFAULT_DPD, instalment_no)).alias(
                "default_no"
            ),
            F.max(instalment_no).alias("last_no"),
        )
    )
    event_counts = (
        with_product_line(loans, tables["loan_orders"])
        .groupBy(
            "product_line", coalesce("default_no", "last_no").alias("instalment_no")
        )
        .agg(
            count("default_no").alias("defaults"),
            count_if(isnull("default_no")).alias("censored"),
        )
    )
    product_window = Window.partitionBy("product_line")
    at_risk = F.sum(col("defaults") + col("censored")).over(
        product_window.orderBy(instalment_no.desc())
    )
    survival = product(1 - safe_divide("defaults", "at_risk")).over(
        product_window.orderBy(instalment_no)
    )
    return event_counts.select(
        "product_line", instalment_no, at_risk.alias("at_risk"), "defaults", "censored"
    ).withColumn("survival", survival)
