"""Jobs about buyers and what they buy: activity, value, repurchase and bundles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll import settings
from tillroll.jobs.quality import reporting_day
from tillroll.plans import baskets
from tillroll.plans import buyers as plans
from tillroll.plans import markets
from tillroll.sinks.files import snapshot
from tillroll.sources.tables import scan_calendar, scan_customers, scan_sales_lines


def rolling_active_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per calendar day, distinct buyers of the day and of the last 7 and 30 days."""
    return plans.rolling_active_buyers(scan_sales_lines(spark, tables_dir), scan_calendar(spark, tables_dir))


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product pairs found in the same order, with counts and lift."""
    return baskets.products_bought_together(scan_sales_lines(spark, tables_dir))


def repurchase_likelihood(
    spark: SparkSession, tables_dir: str, as_of: str | None = None, horizon_days: int = 30
) -> DataFrame:
    """Each buyer's chance to order within 30 days after the reporting day."""
    as_of = as_of or reporting_day(spark, tables_dir)
    return plans.repurchase_likelihood(
        scan_sales_lines(spark, tables_dir), scan_calendar(spark, tables_dir), as_of, horizon_days
    )


def buyer_value_scores(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    """Every buyer scored 1 to 5 on recency, number of orders and revenue.

    The totals per buyer are written to the shared folder once, since each
    score ranks them anew.
    """
    as_of = as_of or reporting_day(spark, tables_dir)
    totals = plans.buyer_totals(scan_sales_lines(spark, tables_dir), scan_calendar(spark, tables_dir), as_of)
    stored = snapshot(totals, f"{settings.run_folder(spark, 'buyer_value_scores')}/totals")
    return plans.buyer_value_scores(stored)


def purchase_interval_by_territory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per territory, days between buyers' consecutive order days, in five bands."""
    return markets.purchase_interval_by_territory(scan_sales_lines(spark, tables_dir), scan_customers(spark, tables_dir))
