"""Jobs that read the source tables as the reports see them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources import tables as sources

SALES_RANGE = ("2021-06-01", "2021-06-16")


def scan_sales_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored sales line with the declared schema."""
    return sources.scan_sales_orders(spark, tables_dir)


def scan_customer_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer key, territory, province and city of every register row."""
    return sources.scan_customer_places(spark, tables_dir)


def scan_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The calendar with its days as dates and the six period flags."""
    return sources.scan_calendar(spark, tables_dir)


def sales_in_date_range(
    spark: SparkSession, tables_dir: str, start: str = SALES_RANGE[0], end: str = SALES_RANGE[1]
) -> DataFrame:
    """The seven report columns of the lines with start <= create_date < end."""
    return sources.sales_in_date_range(spark, tables_dir, start, end)
