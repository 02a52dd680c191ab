"""Maintained tables: reruns change nothing, ranges equal the union of their
days, emptied days are cleared, and stopped backfills resume without gaps or
doubles."""

from __future__ import annotations

import datetime
import glob
import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_dir
from tillroll.jobs import summary
from tillroll.schemas import CALENDAR_STORED, CUSTOMERS, SALES
from tillroll.sinks.files import write_marker


def stored_rows(spark, path):
    return spark_rows(summary.read_summary(spark, path))


def test_refresh_twice_equals_once(spark, scratch_dir):
    tables_dir = data_dir("odd")
    path = os.path.join(scratch_dir, "summary")
    summary.refresh_summary(spark, tables_dir, "2021-06-01", "2021-06-16", summary_path=path)
    once = stored_rows(spark, path)
    summary.refresh_summary(spark, tables_dir, "2021-06-01", "2021-06-16", summary_path=path)
    assert_same_rows(stored_rows(spark, path), once)


def test_range_refresh_equals_its_days_one_by_one(spark, scratch_dir):
    tables_dir = data_dir("sf0.001")
    whole = os.path.join(scratch_dir, "whole")
    by_day = os.path.join(scratch_dir, "by_day")
    summary.refresh_summary(spark, tables_dir, "2021-06-10", "2021-06-14", summary_path=whole)
    for day in ["2021-06-10", "2021-06-11", "2021-06-12", "2021-06-13"]:
        summary.summary_for_today(spark, tables_dir, day, summary_path=by_day)
    assert_same_rows(stored_rows(spark, by_day), stored_rows(spark, whole))


def test_refresh_clears_days_left_without_rows_and_keeps_other_days(spark, scratch_dir):
    tables_dir = data_dir("sf0.001")
    path = os.path.join(scratch_dir, "summary")
    summary.refresh_summary(spark, tables_dir, "2021-06-01", "2021-06-16", summary_path=path)
    before = summary.read_summary(spark, path)
    kept = spark_rows(before.where(F.col("create_date") != F.lit("2021-06-05").cast("date")))
    before = spark_rows(before)
    # Days outside a refreshed range stay as they are.
    summary.refresh_summary(spark, tables_dir, "2021-06-05", "2021-06-06", summary_path=path)
    assert_same_rows(stored_rows(spark, path), before)
    # Refreshing the day from a calendar that no longer holds it empties it.
    calendar = spark.read.parquet(f"{tables_dir}/dim_date_df.parquet").where(F.col("create_date") != "2021-06-05")
    summary.refresh_summary(
        spark,
        tables_dir,
        "2021-06-05",
        "2021-06-06",
        summary_path=path,
        calendar=calendar.select(F.col("create_date").cast("date").alias("create_date"), *calendar.columns[1:]),
    )
    assert_same_rows(stored_rows(spark, path), kept)


def test_incremental_refresh_stores_the_new_watermark(spark, scratch_dir):
    tables_dir = data_dir("odd")
    state = os.path.join(scratch_dir, "watermark")
    summary.incremental_summary_refresh(
        spark, tables_dir, summary_path=os.path.join(scratch_dir, "summary"), state_path=state
    )
    stored_mark = spark.read.parquet(state).first()["watermark"]
    latest = spark.read.parquet(f"{tables_dir}/ods_sales_orders.parquet").agg(F.max("loaded_at")).first()[0]
    assert stored_mark == latest


def test_a_day_without_sales_refreshes_a_new_table(spark, scratch_dir):
    path = os.path.join(scratch_dir, "summary")
    rows = summary.refresh_summary(spark, data_dir("odd"), "2021-03-14", "2021-03-15", summary_path=path)
    assert rows.count() == 0


def test_a_second_incremental_run_starts_from_the_stored_watermark(spark, scratch_dir):
    path = os.path.join(scratch_dir, "summary")
    first = summary.incremental_summary_refresh(spark, data_dir("odd"), summary_path=path).count()
    assert first > 0
    assert summary.incremental_summary_refresh(spark, data_dir("odd"), summary_path=path).count() == 0
    assert summary.read_summary(spark, path).count() == first


@pytest.mark.parametrize("part", [1_000_000, 20])
def test_incremental_refresh_keeps_the_rows_of_a_day_together(spark, scratch_dir, monkeypatch, part):
    days = [datetime.date(2021, 6, day) for day in (1, 2)]
    loaded = datetime.datetime(2021, 6, 9)
    # Made-up lines, buyers and calendar.
    lines = [(n // 3, days[n % 2], n % 5, f"Bike {n % 40}", "s", "c", None, loaded) for n in range(200)]
    customers = [(key, None, "t", "p", f"city {key}") for key in range(5)]
    spark.createDataFrame(lines, SALES).write.parquet(f"{scratch_dir}/ods_sales_orders.parquet")
    spark.createDataFrame(customers, CUSTOMERS).write.parquet(f"{scratch_dir}/ods_customer.parquet")
    calendar = spark.createDataFrame([(str(day), *[0] * 6) for day in days], CALENDAR_STORED)
    calendar.write.parquet(f"{scratch_dir}/dim_date_df.parquet")
    monkeypatch.setattr(summary.plans, "PAIRS_PER_PART", part, raising=False)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = summary.incremental_summary_refresh(spark, scratch_dir, summary_path=f"{scratch_dir}/summary")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert_same_rows(spark_rows(rows), spark_rows(summary.product_place_summary(spark, scratch_dir)))
    for day in days:
        files = glob.glob(f"{scratch_dir}/summary/create_date={day}/*.parquet")
        assert 1 <= len(files) <= -(-100 // part)


def test_a_backfill_reads_the_lines_once(spark, scratch_dir, monkeypatch):
    days = [datetime.date(2021, 6, day) for day in range(1, 5)]
    loaded = datetime.datetime(2021, 6, 9)
    # Made-up lines, buyers and calendar; the third day has no lines.
    lines = [(n, days[n % 4], n % 3, "Bike", "s", "c", None, loaded) for n in range(40) if n % 4 != 2]
    lines = spark.createDataFrame(lines, SALES)
    customers = spark.createDataFrame([(key, None, "t", "p", f"city {key}") for key in range(3)], CUSTOMERS)
    calendar = spark.createDataFrame([(str(day), *[0] * 6) for day in days], CALENDAR_STORED)
    lines.write.parquet(f"{scratch_dir}/ods_sales_orders.parquet")
    customers.write.parquet(f"{scratch_dir}/ods_customer.parquet")
    calendar.write.parquet(f"{scratch_dir}/dim_date_df.parquet")
    want = spark_rows(summary.product_place_summary(spark, scratch_dir))

    def spoil(session, folder, day):
        # Corrupted on purpose: whatever reads the lines again fails.
        for name in glob.glob(f"{scratch_dir}/ods_sales_orders.parquet/*.parquet"):
            with open(name, "wb") as file:
                file.write(b"no table")
        write_marker(session, folder, day)

    monkeypatch.setattr(summary, "write_marker", spoil)
    path = f"{scratch_dir}/summary"
    df = summary.summary_backfill_resume(spark, scratch_dir, summary_path=path, parallel_passes=1)
    assert_same_rows(spark_rows(df), want)
    assert len(want) == 9
