"""Jobs over sales lines at day grain: each reads the tables under ``tables_dir``.

Every job takes ``(spark, tables_dir)`` plus keyword parameters and returns a
lazy DataFrame; jobs that write say so and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll import settings
from tillroll.functions.columns import DEFAULT_SEED, format_day
from tillroll.jobs.quality import reporting_day
from tillroll.operators import daily as daily_ops
from tillroll.plans import daily as plans
from tillroll.plans.buyers import new_and_returning_buyers as new_and_returning_buyers_plan
from tillroll.plans.forecast import forecast_goals
from tillroll.schemas import DAILY_REPORT, DAILY_REPORT_COLUMNS
from tillroll.sinks.files import append_table, export_csv, read_csv_export, snapshot
from tillroll.sources.tables import scan_calendar, scan_sales_lines


def daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, distinct buyers and revenue per buyer for every day with lines."""
    return plans.daily_sales(scan_sales_lines(spark, tables_dir))


def new_and_returning_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per calendar day, first-time and returning buyers and the first-timers' revenue."""
    return new_and_returning_buyers_plan(scan_sales_lines(spark, tables_dir), scan_calendar(spark, tables_dir))


def daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact line revenue per order day."""
    return daily_ops.daily_revenue(scan_sales_lines(spark, tables_dir))


def daily_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct buyers per order day."""
    return daily_ops.daily_buyers(scan_sales_lines(spark, tables_dir))


def approx_daily_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact daily revenue with an approximate count of distinct buyers."""
    return plans.approx_daily_buyers(scan_sales_lines(spark, tables_dir))


def daily_goals(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Daily sales with reproducible revenue and buyer goals."""
    return plans.daily_goals(scan_sales_lines(spark, tables_dir), seed)


def goal_factors(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """The goal multiplier of every calendar day and measure."""
    return plans.goal_factors(scan_calendar(spark, tables_dir), seed)


def daily_sales_with_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sales of calendar days with the six period flags."""
    return plans.daily_sales_with_flags(scan_sales_lines(spark, tables_dir), scan_calendar(spark, tables_dir))


def daily_revenue_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue of each calendar day with sales and its change on the previous sales day."""
    return plans.daily_revenue_change(scan_sales_lines(spark, tables_dir), scan_calendar(spark, tables_dir))


def build_daily_report(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """The 13-column daily report, without writing it."""
    return plans.daily_report(scan_sales_lines(spark, tables_dir), scan_calendar(spark, tables_dir), seed)


def as_stored_rows(report: DataFrame) -> DataFrame:
    """Report rows as the reporting table stores them: the day as yyyy-MM-dd text."""
    return report.select(
        format_day("create_date").alias("create_date"), *[c for c in DAILY_REPORT_COLUMNS if c != "create_date"]
    )


def daily_report(
    spark: SparkSession,
    tables_dir: str,
    seed: int = DEFAULT_SEED,
    reporting_dir: str | None = None,
    export_dir: str | None = None,
) -> DataFrame:
    """Build the daily report, append it to the reporting table and export it as CSV.

    The report is computed once and kept as a run snapshot in the shared
    folder; the append, the export and the returned DataFrame all read it.
    """
    run = settings.run_folder(spark, "daily_report")
    reporting_dir = reporting_dir or f"{run}/reporting"
    export_dir = export_dir or f"{run}/export/daily_report"
    report = snapshot(build_daily_report(spark, tables_dir, seed), f"{run}/snapshot")
    append_table(as_stored_rows(report), f"{reporting_dir}/dw_order_by_day")
    export_csv(report, export_dir)
    return report


def export_daily_report_csv(
    spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED, export_dir: str | None = None
) -> DataFrame:
    """Export the daily report as one CSV with a header, replacing the last export; returns it read back."""
    export_dir = export_dir or f"{settings.run_folder(spark, 'export_daily_report')}/daily_report"
    export_csv(build_daily_report(spark, tables_dir, seed), export_dir)
    return read_csv_export(spark, export_dir, DAILY_REPORT)


def sales_day_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each calendar day with sales, the previous sales day and the days between."""
    return plans.sales_day_gaps(scan_sales_lines(spark, tables_dir), scan_calendar(spark, tables_dir))


def daily_report_page(spark: SparkSession, tables_dir: str, first: int = 31, last: int = 60) -> DataFrame:
    """Positions ``first`` to ``last`` of the daily sales of calendar days in date order."""
    return plans.report_page(scan_sales_lines(spark, tables_dir), scan_calendar(spark, tables_dir), first, last)


def daily_year_over_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each report day's revenue next to the day exactly 365 days earlier."""
    return plans.daily_year_over_year(scan_sales_lines(spark, tables_dir), scan_calendar(spark, tables_dir))


def monthly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, summed daily buyers and spend per buyer per calendar month."""
    return plans.monthly_totals(scan_sales_lines(spark, tables_dir), scan_calendar(spark, tables_dir))


def weekly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, summed daily buyers and spend per buyer per Monday-to-Sunday week."""
    return plans.weekly_totals(scan_sales_lines(spark, tables_dir), scan_calendar(spark, tables_dir))


# The reporting day, the day before, and both shifted back 365 days, plus an
# outage day of the previous year.
LOOKUP_DAYS = ["2021-06-15", "2021-06-14", "2020-06-15", "2020-06-14", "2020-06-10"]


def revenue_on_day(spark: SparkSession, tables_dir: str, days: list[str] | None = None) -> DataFrame:
    """Revenue of a few given days; NULL for a day without lines."""
    return plans.revenue_on_days(scan_sales_lines(spark, tables_dir), days or LOOKUP_DAYS)


def forecast_daily_goals(
    spark: SparkSession, tables_dir: str, origin: str | None = None, horizon_days: int = 30
) -> DataFrame:
    """Revenue and buyer goals for the days after the reporting day, learned from sales history."""
    origin = origin or reporting_day(spark, tables_dir)
    return forecast_goals(scan_sales_lines(spark, tables_dir), scan_calendar(spark, tables_dir), origin, horizon_days)
