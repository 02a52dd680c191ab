"""Readers of the source tables, each checked against its declared schema.

Tables are Parquet folders or files named after the table under one base
location. Every reader returns a lazy DataFrame, so filters and column choices
made downstream still reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.functions.columns import day_of_text, parse_day_or_day_time, parse_day_strict


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, schema) -> DataFrame:
    """Read a stored table and conform it to its declared schema."""
    return schemas.conform(spark.read.parquet(table_path(tables_dir, name)), schema, name)


def scan_sales_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All sales lines with the declared schema; fails on a missing or retyped column."""
    return read_table(spark, tables_dir, "ods_sales_orders", schemas.SALES)


def scan_sales_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven report columns of every sales line."""
    return scan_sales_orders(spark, tables_dir).select(*schemas.SALES_REPORT_COLUMNS)


def sales_in_date_range(spark: SparkSession, tables_dir: str, start: str, end: str) -> DataFrame:
    """Report columns of the lines with start <= create_date < end.

    The bounds are typed date literals, so the range reaches the Parquet scan
    as pushed filters and row groups outside it are skipped.
    """
    lines = scan_sales_lines(spark, tables_dir)
    return lines.where(
        (F.col("create_date") >= F.lit(start).cast("date")) & (F.col("create_date") < F.lit(end).cast("date"))
    )


def scan_line_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All numbered changes to order lines, those sent again included."""
    return read_table(spark, tables_dir, "ods_sales_line_changes", schemas.LINE_CHANGES)


def scan_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ods_customer", schemas.CUSTOMERS)


def scan_customer_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer key and its territory, province and city, every stored row kept."""
    return scan_customers(spark, tables_dir).select("customer_key", *schemas.PLACE_COLUMNS)


def scan_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The calendar with dates for days; a day text that does not parse fails the read."""
    stored = read_table(spark, tables_dir, "dim_date_df", schemas.CALENDAR_STORED)
    return stored.select(parse_day_strict("create_date", "calendar day").alias("create_date"), *schemas.FLAG_COLUMNS)


def scan_calendar_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The calendar exactly as stored, its days still text."""
    return read_table(spark, tables_dir, "dim_date_df", schemas.CALENDAR_STORED)


def scan_stored_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored daily report as text-dated rows, every appended copy kept."""
    return read_table(spark, tables_dir, "dw_order_by_day", schemas.DAILY_REPORT_STORED)


def stored_report_by_day(stored: DataFrame) -> DataFrame:
    """Stored report rows with the day written in the first ten characters as a date."""
    return stored.select(
        day_of_text("create_date").alias("create_date"),
        *[c for c in schemas.DAILY_REPORT_COLUMNS if c != "create_date"],
    )


def split_stored_report_dates(stored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split stored report rows into accepted rows with dates and rejected rows.

    A date text is accepted when it is a valid yyyy-MM-dd day, alone or
    followed by one space and a valid hh:mm:ss time. Rejected rows keep their
    original text so they can be set aside and inspected.
    """
    parsed = stored.withColumn("_day", parse_day_or_day_time("create_date"))
    accepted = parsed.where(F.col("_day").isNotNull()).select(
        F.col("_day").alias("create_date"),
        *[c for c in schemas.DAILY_REPORT_COLUMNS if c != "create_date"],
    )
    rejected = parsed.where(F.col("_day").isNull()).drop("_day")
    return accepted, rejected
