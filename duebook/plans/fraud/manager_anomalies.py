"""Anomaly detection for account managers whose portfolios deviate from their peers'."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    log,
    percentile,
    signum,
    sqrt,
    struct,
    when,
)

from duebook.clock import RUN_DATE
from duebook.functions.numbers import safe_divide
from duebook.functions.rules import is_credit_request, is_approved, is_real_customer
from duebook.operators.balances import label_borrower_outcomes
from duebook.operators.customers import get_manager_assignments, get_manager_districts
from duebook.operators.decisions import extract_device_links
from duebook.operators.graph import filter_shared_links
from duebook.sources.scratch import materialize
from duebook.sources.warehouse import Source, Warehouse

# Maps each risk indicator to the customer population used as its denominator.
INDICATOR_POPULATIONS = {
    "approval": "applicants",
    "shared_device": "device_users",
    "early_default": "borrowers",
}

# Prior weight, in customers, used to smooth a district's rate towards the company-wide rate.
_PRIOR_CUSTOMERS = 50

# Variance of a standard normal distribution winsorized at the 10th and 90th percentiles.
_WINSORIZED_VARIANCE = 0.68


def manager_anomaly_scores(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = RUN_DATE,
    early_instalments: int = 3,
    threshold: float = 3.0,
) -> DataFrame:
    """Score each manager's portfolio on approvals, shared devices and early defaults to find fraud leads.

    For each indicator, the manager's rate is compared with that of the other managers in the district.
    ``<indicator>_z`` is the z-score of the difference, adjusted for both sampling noise in small portfolios and normal
    between-manager variation. ``anomaly_score`` combines the positive z-scores, and ``flagged`` marks scores at or
    above ``threshold``. An early default is a default within the first ``early_instalments`` of any loan.
    """
    tables = Warehouse(spark, source)
    counts = (
        get_manager_assignments(tables["user_managers"].filter(is_real_customer()))
        .transform(_with_risk_indicators, tables, run_date, early_instalments)
        .groupBy("manager_id")
        .agg(
            count("*").alias("customers"),
            *[
                count(indicator).alias(population)
                for indicator, population in INDICATOR_POPULATIONS.items()
            ],
            *[
                count_if(indicator).alias(indicator)
                for indicator in INDICATOR_POPULATIONS
            ],
        )
        .join(get_manager_districts(tables["managers"]), "manager_id", "left")
    )
    scored = (
        counts.withColumns(
            {
                f"{indicator}_rate": safe_divide(indicator, population)
                for indicator, population in INDICATOR_POPULATIONS.items()
            }
        )
        .withColumns(
            {
                f"{indicator}_peer_rate": _peer_rate(indicator)
                for indicator in INDICATOR_POPULATIONS
            }
        )
        .withColumns(
            {
                f"{indicator}_z": _signed_root_likelihood_ratio(indicator)
                for indicator in INDICATOR_POPULATIONS
            }
        )
        .withColumns(
            {
                f"{indicator}_clipped_z": _winsorize(f"{indicator}_z")
                for indicator in INDICATOR_POPULATIONS
            }
        )
        .withColumns(
            {
                f"{indicator}_z": col(f"{indicator}_z")
                / sqrt(_overdispersion(indicator))
                for indicator in INDICATOR_POPULATIONS
            }
        )
    )
    metric_columns = [
        *INDICATOR_POPULATIONS.values(),
        *[
            f"{indicator}_{metric}"
            for indicator in INDICATOR_POPULATIONS
            for metric in ("rate", "peer_rate", "z")
        ],
    ]
    positive_z = {
        indicator: greatest(col(f"{indicator}_z"), lit(0.0))
        for indicator in INDICATOR_POPULATIONS
    }
    top_indicator = greatest(
        *[
            struct(z.alias("z"), lit(indicator).alias("sign"))
            for indicator, z in positive_z.items()
        ]
    )
    return (
        scored.select("manager_id", "manager_district", "customers", *metric_columns)
        .withColumn("anomaly_score", sqrt(sum(z * z for z in positive_z.values())))
        .withColumn("flagged", col("anomaly_score") >= threshold)
        .withColumn("main_sign", when(col("flagged"), top_indicator["sign"]))
    )


def _with_risk_indicators(
    customers: DataFrame, tables: Warehouse, run_date: date, early_instalments: int
) -> DataFrame:
    """Add one boolean column per risk indicator, null for customers outside its population."""
    requests = tables["credit_applications"].filter(is_credit_request())
    approvals = requests.groupBy("user_id").agg(
        bool_or(is_approved()).alias("approval")
    )

    links = materialize(extract_device_links(tables["decision_log"]))
    shared_links = filter_shared_links(links, "device_key").withColumn(
        "is_shared", lit(True)
    )
    flagged_links = links.withColumn("is_shared", lit(False)).unionByName(shared_links)
    device_sharing = flagged_links.groupBy("user_id").agg(
        bool_or("is_shared").alias("shared_device")
    )

    early_repayments = tables["repayments"].filter(
        col("instalment_no").between(1, early_instalments)
    )
    defaults = label_borrower_outcomes(early_repayments, run_date).withColumnRenamed(
        "is_bad", "early_default"
    )
    for indicator_df in (approvals, device_sharing, defaults):
        customers = customers.join(indicator_df, "user_id", "left")
    return customers


def _peer_rate(indicator: str) -> Column:
    """Return the smoothed rate among the district's other managers, strictly between 0 and 1.

    The windows hold only one row per manager.
    """
    company_window = Window.partitionBy()
    district_window = Window.partitionBy("manager_district")
    hits = col(indicator)
    population = col(INDICATOR_POPULATIONS[indicator])
    company_rate = (F.sum(hits).over(company_window) - hits + 0.5) / (
        F.sum(population).over(company_window) - population + 1
    )
    peer_hits = F.sum(hits).over(district_window) - hits
    peer_population = F.sum(population).over(district_window) - population
    return (peer_hits + _PRIOR_CUSTOMERS * company_rate) / (
        peer_population + _PRIOR_CUSTOMERS
    )


def _signed_root_likelihood_ratio(indicator: str) -> Column:
    """Return the signed root of the binomial deviance, a z-score that does not overweight one case in a small sample."""
    hits = col(indicator)
    population = col(INDICATOR_POPULATIONS[indicator])
    rate = col(f"{indicator}_peer_rate")

    def deviance_term(observed: Column, expected: Column) -> Column:
        return when(
            observed > 0, observed * log(safe_divide(observed, expected))
        ).otherwise(0.0)

    deviance = 2 * (
        deviance_term(hits, population * rate)
        + deviance_term(population - hits, population * (1 - rate))
    )
    return signum(hits - population * rate) * sqrt(greatest(deviance, lit(0.0)))


def _winsorize(column: str) -> Column:
    """Clip values to the 10th and 90th percentiles so that outliers do not distort the baseline."""
    bounds = percentile(column, [0.1, 0.9]).over(Window.partitionBy())
    return least(greatest(column, bounds[0]), bounds[1])


def _overdispersion(indicator: str) -> Column:
    """Return the factor by which between-manager variation inflates the binomial variance at this portfolio size.

    Without it, every large portfolio would be flagged for a negligible difference. This is the additive random-effects
    estimate of Spiegelhalter, "Funnel plots for comparing institutional performance" (2005).
    """

    def global_sum(value: Column) -> Column:
        return F.sum(value).over(Window.partitionBy())

    rate = col(f"{indicator}_peer_rate")
    precision = col(INDICATOR_POPULATIONS[indicator]) / (rate * (1 - rate))
    q_statistic = global_sum(col(f"{indicator}_clipped_z") ** 2) / _WINSORIZED_VARIANCE
    excess_dispersion = q_statistic - (global_sum(signum(precision)) - 1)
    between_variance = safe_divide(
        excess_dispersion,
        global_sum(precision)
        - safe_divide(global_sum(precision**2), global_sum(precision)),
    )
    return 1 + precision * greatest(between_variance, lit(0.0))
