"""Data-quality jobs: validating, profiling and explaining what the reports drop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import settings
from tillroll.plans import calendar as calendar_plans
from tillroll.plans import quality as plans
from tillroll.plans import register, unusual
from tillroll.schemas import SALES
from tillroll.sinks.files import snapshot
from tillroll.sources.tables import (
    scan_calendar,
    scan_calendar_text,
    scan_customers,
    scan_sales_lines,
    scan_sales_orders,
    scan_stored_report,
)

LOAD_WATERMARK = "2021-06-01 00:00:00"
CALENDAR_START = "2019-01-01"
REPORTING_DAY = "2021-06-15"


def quarantine_unreportable_sales(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the sales lines into accepted and quarantined ones; returns the quarantine.

    One pass over the lines writes both outputs as partitions of one table
    (``outcome=accepted`` and ``outcome=quarantined``), so every line lands in
    exactly one of them; a rerun replaces both. Quarantined rows carry
    ``reason``: 'null_date' or 'outside_calendar'.
    """
    output_dir = output_dir or f"{settings.run_folder(spark, 'quarantine')}/sales"
    tagged = plans.tag_unreportable(scan_sales_orders(spark, tables_dir), scan_calendar(spark, tables_dir))
    outcome = F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("quarantined"))
    # Static: an outcome without lines must not keep those of an earlier run.
    (
        tagged.withColumn("outcome", outcome)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("outcome")
        .parquet(output_dir)
    )
    return read_outcome(spark, output_dir, "quarantined")


def read_outcome(spark: SparkSession, output_dir: str, outcome: str) -> DataFrame:
    """The accepted or quarantined lines of a validation run, with their reason."""
    stored = spark.read.parquet(output_dir).where(F.col("outcome") == outcome)
    return stored.select(*[F.col(f.name).cast(f.dataType) for f in SALES.fields], "reason")


def sales_without_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose buyer is missing or not in the customer register."""
    return plans.sales_without_customer(scan_sales_orders(spark, tables_dir), scan_customers(spark, tables_dir))


def clean_customer_register(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the register with places in one spelling to ``output_dir``, replacing an
    earlier copy there, and return it; the register itself is only read."""
    output_dir = output_dir or f"{settings.run_folder(spark, 'clean_customer_register')}/customers"
    return snapshot(register.clean_customer_register(scan_customers(spark, tables_dir)), output_dir)


def duplicate_customer_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register keys listed more than once, their places and the lines they multiply."""
    return plans.duplicate_customer_keys(scan_customers(spark, tables_dir), scan_sales_lines(spark, tables_dir))


def days_touched_by_late_rows(spark: SparkSession, tables_dir: str, watermark: str = LOAD_WATERMARK) -> DataFrame:
    """Order days before the watermark's day that received lines after it."""
    return plans.days_touched_by_late_rows(scan_sales_orders(spark, tables_dir), watermark)


def load_delay_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order day, lines that arrived the same day, the next day, within a week,
    within two months and later, to size how far back a late load must restate."""
    return plans.load_delay_profile(scan_sales_orders(spark, tables_dir))


def profile_input_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type, row count and non-null count of every column of the four input tables, as read."""
    tables = {
        "ods_sales_orders": scan_sales_orders(spark, tables_dir),
        "ods_customer": scan_customers(spark, tables_dir),
        "dim_date_df": scan_calendar_text(spark, tables_dir),
        "dw_order_by_day": scan_stored_report(spark, tables_dir),
    }
    profiles = [plans.profile_table(name, df) for name, df in tables.items()]
    out = profiles[0]
    for p in profiles[1:]:
        out = out.unionByName(p)
    return out


def calendar_flag_check(
    spark: SparkSession, tables_dir: str, start: str = CALENDAR_START, as_of: str = REPORTING_DAY
) -> DataFrame:
    """Findings of the stored calendar against its rules for the reporting day.

    The calendar under test never says itself what ``as_of`` is.
    """
    stored = scan_calendar_text(spark, tables_dir)
    return calendar_plans.calendar_flag_check(stored, start, as_of)


def reporting_day(spark: SparkSession, tables_dir: str) -> str:
    """The calendar's reporting day: its day flagged is_today (the latest if several)."""
    row = scan_calendar(spark, tables_dir).where(F.col("is_today") == 1).agg(F.max("create_date")).first()
    if row is None or row[0] is None:
        raise ValueError("the calendar flags no day as today")
    return row[0].isoformat()


def unusual_sales_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a territory or a category sold implausibly little or much.

    The totals per day are written to the shared folder once, since each day is
    also compared with the year before.
    """
    days = unusual.series_days(
        scan_sales_lines(spark, tables_dir), scan_customers(spark, tables_dir), scan_calendar(spark, tables_dir)
    )
    stored = snapshot(days, f"{settings.run_folder(spark, 'unusual_sales_days')}/days")
    return unusual.unusual_sales_days(stored)
