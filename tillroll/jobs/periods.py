"""Jobs comparing reporting periods, from the stored report or from sales lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tillroll import settings
from tillroll.functions.columns import DEFAULT_SEED
from tillroll.plans import periods as plans
from tillroll.plans import summary as summary_plans
from tillroll.schemas import GROWTH_COLUMNS
from tillroll.sinks.files import append_table, export_csv, read_csv_export, snapshot
from tillroll.sources.tables import (
    scan_calendar,
    scan_customers,
    scan_sales_lines,
    scan_stored_report,
    stored_report_by_day,
)

MATRIX = StructType(
    [StructField(c, DoubleType(), True) for c in GROWTH_COLUMNS] + [StructField("flag", StringType(), True)]
)


def stored_report_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored report with its text dates read as days, every stored copy kept."""
    return stored_report_by_day(scan_stored_report(spark, tables_dir))


def year_over_year_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The growth matrix of the stored report, without writing it."""
    return plans.year_over_year(stored_report_days(spark, tables_dir))


def year_over_year(
    spark: SparkSession,
    tables_dir: str,
    reporting_dir: str | None = None,
    export_dir: str | None = None,
) -> DataFrame:
    """Compare periods with the days 365 days earlier from the stored report;
    append the matrix to the dw_amount_diff reporting table and export it as CSV.
    """
    run = settings.run_folder(spark, "year_over_year")
    reporting_dir = reporting_dir or f"{run}/reporting"
    export_dir = export_dir or f"{run}/export/year_over_year"
    matrix = snapshot(year_over_year_matrix(spark, tables_dir), f"{run}/snapshot")
    append_table(matrix, f"{reporting_dir}/dw_amount_diff")
    export_csv(matrix, export_dir)
    return matrix


def export_year_over_year_csv(spark: SparkSession, tables_dir: str, export_dir: str | None = None) -> DataFrame:
    """Export the stored report's growth matrix as one CSV with a header; returns it read back."""
    export_dir = export_dir or f"{settings.run_folder(spark, 'export_year_over_year')}/year_over_year"
    export_csv(year_over_year_matrix(spark, tables_dir), export_dir)
    return read_csv_export(spark, export_dir, MATRIX)


def year_over_year_from_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The growth matrix with the daily report built from sales lines in the same plan."""
    return plans.year_over_year_from_lines(scan_sales_lines(spark, tables_dir), scan_calendar(spark, tables_dir))


def year_over_year_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The growth matrix per product category."""
    return plans.year_over_year_by_category(scan_sales_lines(spark, tables_dir), scan_calendar(spark, tables_dir))


def year_over_year_by_territory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The growth matrix per sales territory."""
    return summary_plans.year_over_year_by_territory(
        scan_sales_lines(spark, tables_dir), scan_customers(spark, tables_dir), scan_calendar(spark, tables_dir)
    )


def period_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and summed daily buyers of the stored report per period."""
    return plans.period_totals(stored_report_days(spark, tables_dir))


def period_vs_prior_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per period, stored revenue and buyers next to the same days a year earlier."""
    return plans.period_vs_prior_totals(stored_report_days(spark, tables_dir))


def goal_attainment_by_period(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Actual revenue and buyers against their goals per period."""
    return plans.goal_attainment_by_period(
        scan_sales_lines(spark, tables_dir), scan_calendar(spark, tables_dir), seed
    )
