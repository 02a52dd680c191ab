"""Jobs producing and maintaining the product and place summary.

The stored summary is a Parquet table partitioned by day (``create_date``),
so a refresh replaces whole days and readers prune by day.
"""

from __future__ import annotations

import datetime
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType, LongType, StringType, StructField, StructType

from tillroll import settings
from tillroll.jobs.quality import LOAD_WATERMARK, reporting_day
from tillroll.plans import markets as market_plans
from tillroll.plans import quality as quality_plans
from tillroll.plans import summary as plans
from tillroll.schemas import CUSTOMER_PLACES, FLAG_COLUMNS, SUMMARY_COLUMNS
from tillroll.sinks.files import list_markers, overwrite_days, path_exists, replace_days, snapshot, write_marker
from tillroll.sources.tables import (
    read_table,
    sales_in_date_range,
    scan_calendar,
    scan_customer_places,
    scan_customers,
    scan_sales_lines,
    scan_sales_orders,
)

def enriched_sales_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sales line with the territory, province and city of each register row of its buyer."""
    return plans.enriched_sales_lines(scan_sales_lines(spark, tables_dir), scan_customer_places(spark, tables_dir))


def product_place_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, buyers and revenue per day, product and place over all calendar days."""
    return plans.product_place_summary(
        scan_sales_lines(spark, tables_dir), scan_customers(spark, tables_dir), scan_calendar(spark, tables_dir)
    )


def approx_product_place_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary with sketch-estimated distinct orders and buyers."""
    return plans.approx_product_place_summary(
        scan_sales_lines(spark, tables_dir), scan_customers(spark, tables_dir), scan_calendar(spark, tables_dir)
    )


def summary_rollup_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary at every level of the day-to-city hierarchy."""
    return plans.summary_rollup_levels(
        scan_sales_lines(spark, tables_dir), scan_customers(spark, tables_dir), scan_calendar(spark, tables_dir)
    )


def category_share_by_territory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each category's share of territory revenue this month and a year earlier."""
    return market_plans.category_share_by_territory(
        scan_sales_lines(spark, tables_dir), scan_customers(spark, tables_dir), scan_calendar(spark, tables_dir)
    )


def buyer_retention_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month and territory, buyers and those who bought again the next month."""
    return market_plans.buyer_retention_by_month(
        scan_sales_lines(spark, tables_dir), scan_customers(spark, tables_dir), scan_calendar(spark, tables_dir)
    )


def product_year_over_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product, this month's revenue against the days 365 days earlier, with ranks."""
    return market_plans.product_year_over_year(scan_sales_lines(spark, tables_dir), scan_calendar(spark, tables_dir))


def reconcile_daily_and_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per calendar day, daily revenue against the summary's revenue."""
    return plans.reconcile_daily_and_summary(
        scan_sales_lines(spark, tables_dir), scan_customers(spark, tables_dir), scan_calendar(spark, tables_dir)
    )


def top_products_by_revenue(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The best-selling products of each category over the current month."""
    return plans.top_products_by_revenue(scan_sales_lines(spark, tables_dir), scan_calendar(spark, tables_dir), top)


def summary_for_range(
    spark: SparkSession, tables_dir: str, start: str, end: str, calendar: DataFrame | None = None
) -> DataFrame:
    """The summary rows of days in [start, end), reading only lines of that range."""
    lines = sales_in_date_range(spark, tables_dir, start, end)
    if calendar is None:
        calendar = scan_calendar(spark, tables_dir)
    calendar = plans.in_day_range(calendar, start, end)
    return plans.product_place_summary(lines, scan_customers(spark, tables_dir), calendar)


def read_summary(spark: SparkSession, path: str) -> DataFrame:
    """The stored day-partitioned summary, in report column order."""
    schema = StructType(
        [f for f in _summary_schema().fields if f.name != "create_date"] + [StructField("create_date", DateType())]
    )
    return spark.read.schema(schema).parquet(path).select(*SUMMARY_COLUMNS)


def _summary_schema() -> StructType:
    types = {"create_date": DateType(), "order_num": LongType(), "customer_num": LongType(), "sum_amount": DoubleType()}
    types.update({c: IntegerType() for c in FLAG_COLUMNS})
    return StructType([StructField(c, types.get(c, StringType()), True) for c in SUMMARY_COLUMNS])


def refresh_summary(
    spark: SparkSession,
    tables_dir: str,
    start: str = "2021-06-01",
    end: str = "2021-06-16",
    summary_path: str | None = None,
    calendar: DataFrame | None = None,
) -> DataFrame:
    """Recompute the summary for [start, end) and replace exactly those days in the
    stored summary, clearing days left without rows; safe to rerun.

    ``calendar`` overrides the stored calendar (for a run on another
    reporting day). Returns the refreshed days' rows as written.
    """
    run = settings.run_folder(spark, "refresh_summary")
    summary_path = summary_path or f"{run}/summary"
    rows = summary_for_range(spark, tables_dir, start, end, calendar)
    replace_days(rows, summary_path, start, end, staging_path=f"{run}/staging")
    return plans.in_day_range(read_summary(spark, summary_path), start, end)


def summary_for_today(
    spark: SparkSession,
    tables_dir: str,
    day: str | None = None,
    summary_path: str | None = None,
    calendar: DataFrame | None = None,
) -> DataFrame:
    """The scheduled daily load: the summary of one reporting day, replacing that day.

    Without ``day``, the reporting day is the calendar's day flagged today.
    """
    if day is None:
        day = reporting_day(spark, tables_dir)
    return refresh_summary(spark, tables_dir, day, _next_day(day), summary_path, calendar)


def _next_day(day: str) -> str:
    return (datetime.date.fromisoformat(day) + datetime.timedelta(days=1)).isoformat()


def incremental_summary_refresh(
    spark: SparkSession,
    tables_dir: str,
    watermark: str = LOAD_WATERMARK,
    summary_path: str | None = None,
    state_path: str | None = None,
) -> DataFrame:
    """Refresh the stored summary only for the days that received lines loaded after
    the last run's watermark, recomputing those days over all their lines; store
    the new watermark (the largest loaded_at read). ``watermark`` counts for the
    first run. Touched days without rows are cleared. The state lies beside the
    summary unless ``state_path`` says otherwise. Returns the refreshed days' rows.
    """
    run = settings.run_folder(spark, "incremental_summary_refresh")
    summary_path = summary_path or f"{run}/summary"
    state_path = state_path or f"{summary_path.rstrip('/')}-watermark"
    if path_exists(spark, state_path):
        last = spark.read.parquet(state_path).agg(F.max("watermark").cast("string")).first()[0]
        watermark = last or watermark
    orders = scan_sales_orders(spark, tables_dir)
    calendar = scan_calendar(spark, tables_dir)
    touched = quality_plans.touched_days(orders, calendar, watermark)
    # The touched days are calendar days, so they are bounded by the calendar.
    days = [row["create_date"] for row in touched.select("create_date").distinct().collect()]
    touched = F.broadcast(touched)
    lines = orders.select(*[c for c in orders.columns if c != "loaded_at"]).join(touched, "create_date", "left_semi")
    rows = plans.product_place_summary_by_day(lines, scan_customers(spark, tables_dir), calendar)
    columns = [*[c for c in SUMMARY_COLUMNS if c != "create_date"], "create_date"]
    staged = snapshot(rows.select(columns), f"{run}/staging")
    overwrite_days(staged, summary_path, F.col("create_date").isin(days))
    orders.agg(F.max("loaded_at").alias("watermark")).write.mode("append").parquet(state_path)
    return staged.select(*SUMMARY_COLUMNS)


def summary_backfill_resume(
    spark: SparkSession,
    tables_dir: str,
    summary_path: str | None = None,
    progress_path: str | None = None,
    parallel_passes: int = 32,
) -> DataFrame:
    """Backfill the stored summary for every calendar day, one day per pass.

    The lines of the days to do are joined to the register once and stored by
    day. Each pass reads only its day's part, overwrites its own day partition
    (so an interrupted pass is simply redone) and then records the day as an
    empty marker file in ``progress_path``. On restart, recorded days are
    skipped. Passes are independent Spark jobs, several in flight at once,
    so the cluster stays busy while the driver plans the next ones.
    Without ``progress_path``, the record lies beside the summary. Returns the stored summary.
    """
    run = settings.run_folder(spark, "summary_backfill")
    summary_path = summary_path or f"{run}/summary"
    progress_path = progress_path or f"{summary_path.rstrip('/')}-progress"
    calendar = scan_calendar(spark, tables_dir)
    done = list_markers(spark, progress_path)
    # One row per calendar day: bounded by the reporting span.
    flags: dict[datetime.date, list[Row]] = {}
    for row in calendar.orderBy("create_date").collect():
        flags.setdefault(row["create_date"], []).append(row)
    todo = [day for day in flags if day.isoformat() not in done]
    if not todo:
        return read_summary(spark, summary_path)
    lines = scan_sales_lines(spark, tables_dir).where(F.col("create_date").isin(todo))
    by_day = plans.store_pairs_by_day(lines, scan_customers(spark, tables_dir), calendar, f"{run}/pairs")

    def one_pass(day: datetime.date) -> None:
        rows = plans.summary_of_day(by_day.where(F.col("create_date") == F.lit(day)), flags[day])
        rows.drop("create_date").write.mode("overwrite").parquet(f"{summary_path}/create_date={day}")
        write_marker(spark, progress_path, day.isoformat())

    with ThreadPoolExecutor(max_workers=max(1, parallel_passes)) as pool:
        list(pool.map(one_pass, todo))
    return read_summary(spark, summary_path)


def province_daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and distinct buyers per calendar day and province."""
    return market_plans.province_daily_sales(
        scan_sales_lines(spark, tables_dir), scan_customers(spark, tables_dir), scan_calendar(spark, tables_dir)
    )


def sales_by_place_at_order_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, buyers and revenue per day and place, each line where its buyer lived then."""
    return market_plans.sales_by_place_at_order_day(
        scan_sales_lines(spark, tables_dir),
        read_table(spark, tables_dir, "ods_customer_places", CUSTOMER_PLACES),
        scan_calendar(spark, tables_dir),
    )
