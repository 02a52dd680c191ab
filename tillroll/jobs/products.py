"""Jobs about products: their table, and which to offer to whom."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll import settings
from tillroll.jobs.quality import reporting_day
from tillroll.plans import products as plans
from tillroll.sinks.files import snapshot
from tillroll.sources.tables import scan_calendar, scan_sales_lines


def build_product_dimension(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the product table, and beside it the product of every stored spelling; returns the former.

    They go to ``products`` and ``spellings`` in ``output_dir``; a rerun replaces both.
    """
    output_dir = output_dir or settings.run_folder(spark, "build_product_dimension")
    lines = scan_sales_lines(spark, tables_dir)
    products = snapshot(plans.product_dimension(lines), f"{output_dir}/products")
    snapshot(plans.product_spellings(lines, products), f"{output_dir}/spellings")
    return products


def recommend_products(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    """For every buyer the ten products not yet bought that they are likeliest to buy next."""
    as_of = as_of or reporting_day(spark, tables_dir)
    run = settings.run_folder(spark, "recommend_products")
    bought = plans.purchased_products(scan_sales_lines(spark, tables_dir), scan_calendar(spark, tables_dir), as_of)
    return plans.recommend_products(snapshot(bought, f"{run}/bought"), f"{run}/ranked")
