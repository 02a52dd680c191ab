"""Physical plans: day filters reach the Parquet scan, only needed columns are
read, no Python runs per row, windows sit above the daily aggregates, and
joins to the customer register see lines already reduced per buyer."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillroll.jobs import daily, periods, summary, tables
from tillroll.plans.daily import daily_sales as daily_sales_plan
from tillroll.sinks.files import snapshot
from tillroll.sources.tables import scan_sales_lines


def plan_text(df) -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_day_range_reaches_the_scan(spark):
    plan = plan_text(tables.sales_in_date_range(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(create_date), GreaterThanOrEqual(create_date,2021-06-01)" in plan
    assert "LessThan(create_date,2021-06-16)" in plan


def test_daily_sales_reads_only_three_columns(spark):
    plan = plan_text(daily.daily_sales(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<create_date:date,customer_key:bigint,unit_price:decimal(18,4)>" in plan


def test_no_python_in_the_headline_plans(spark):
    tables_dir = data_dir("sf0.001")
    for df in [
        daily.build_daily_report(spark, tables_dir),
        periods.year_over_year_from_sales(spark, tables_dir),
        summary.product_place_summary(spark, tables_dir),
        summary.summary_rollup_levels(spark, tables_dir),
    ]:
        plan = plan_text(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan
        assert "WholeStageCodegen" in plan or "HashAggregate" in plan


def test_calendar_is_broadcast_and_window_follows_the_aggregate(spark):
    plan = plan_text(daily.build_daily_report(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan
    window_at = plan.index("Window")
    aggregate_at = plan.index("HashAggregate")
    # The formatted plan lists parents first: the window is above the aggregate.
    assert window_at < aggregate_at


def test_year_over_year_is_one_plan_with_a_single_result_aggregate(spark):
    df = periods.year_over_year_matrix(spark, data_dir("sf0.001"))
    assert df.count() == 3
    assert sorted(r.flag for r in df.select("flag").collect()) == ["amount", "avg", "order"]


def test_results_do_not_depend_on_partitioning(spark):
    tables_dir = data_dir("odd")
    base = daily.daily_sales(spark, tables_dir)
    shuffled = daily_sales_plan(scan_sales_lines(spark, tables_dir).repartition(7, F.rand(3)))
    assert sorted(base.collect()) == sorted(shuffled.collect())


def test_register_joins_see_lines_reduced_per_buyer(spark):
    tables_dir = data_dir("sf0.001")
    per_buyer_day = re.compile(r"Keys \[2\]: \[customer_key#\d+L, create_date#\d+\]")
    for df in [
        periods.year_over_year_by_territory(spark, tables_dir),
        summary.reconcile_daily_and_summary(spark, tables_dir),
        daily.new_and_returning_buyers(spark, tables_dir),
    ]:
        assert per_buyer_day.search(plan_text(df))
    share_plan = plan_text(summary.category_share_by_territory(spark, tables_dir))
    assert re.search(r"Keys \[2\]: \[customer_key#\d+L, cplb_zw#\d+\]", share_plan)


def texts_shuffled_with_orders(df) -> list[str]:
    """Product and place names in exchanges that carry order keys."""
    carried = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan_text(df))
    assert any("sales_order_key#" in columns for columns in carried)
    return [
        name
        for columns in carried
        if "sales_order_key#" in columns
        for name in re.findall(r"\w*(?:product_name|zw|chinese_\w+)#", columns)
    ]


def test_the_summary_shuffles_numbers_instead_of_names(spark):
    assert texts_shuffled_with_orders(summary.product_place_summary(spark, data_dir("sf0.001"))) == []


def test_sales_by_place_shuffle_numbers_instead_of_names(spark):
    assert texts_shuffled_with_orders(summary.sales_by_place_at_order_day(spark, data_dir("sf0.001"))) == []


def test_the_rollup_shuffles_numbers_instead_of_names(spark):
    assert texts_shuffled_with_orders(summary.summary_rollup_levels(spark, data_dir("sf0.001"))) == []


def test_the_rollup_completes_the_levels_below_the_product_without_a_shuffle(spark):
    plan = plan_text(summary.summary_rollup_levels(spark, data_dir("sf0.001")))
    dealt_by = re.findall(r"hashpartitioning\((.*), \d+\)", plan)
    by_level = [re.findall(r"([a-z_]+)#", keys) for keys in dealt_by if "rollup_level#" in keys]
    assert by_level == [["rollup_level", "create_date", "product"]]


def test_the_incremental_refresh_shuffles_numbers_instead_of_names(spark, scratch_dir, monkeypatch):
    found = []

    def looked_at(df, path):
        found.append(texts_shuffled_with_orders(df))
        return snapshot(df, path)

    monkeypatch.setattr(summary, "snapshot", looked_at)
    summary.incremental_summary_refresh(spark, data_dir("sf0.001"), summary_path=f"{scratch_dir}/summary")
    assert found == [[]]
