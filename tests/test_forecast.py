"""Learned goals: the arithmetic against a brute-force pandas version, and
held-out accuracy against the days that followed the forecast origin."""

from __future__ import annotations

import datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillroll.jobs import daily
from tillroll.plans.forecast import forecast_goals
from tillroll.sources.tables import scan_calendar, scan_sales_lines


def brute_force(days: pd.DataFrame, origin: datetime.date, horizon: int) -> dict:
    """The same model, written out over a pandas frame of report days."""
    days = days[days.create_date <= origin]
    window = days[days.create_date > origin - datetime.timedelta(days=56)]
    recent = window[window.create_date > origin - datetime.timedelta(days=28)]
    weekday = window.create_date.map(lambda d: (d.isoweekday() % 7) + 1)
    out = {}
    for i in range(1, horizon + 1):
        day = origin + datetime.timedelta(days=i)
        same = window[weekday == (day.isoweekday() % 7) + 1]
        factor = same.amount.mean() / window.amount.mean() if len(same) else 1.0
        out[day] = recent.amount.mean() * factor
    return out


def test_goals_match_brute_force(spark):
    tables_dir = data_dir("sf0.01")
    origin = datetime.date(2021, 5, 15)
    lines, calendar = scan_sales_lines(spark, tables_dir), scan_calendar(spark, tables_dir)
    days = daily.daily_sales_with_flags(spark, tables_dir).select(
        "create_date", F.col("sum_amount").alias("amount")
    ).toPandas()
    want = brute_force(days, origin, 30)
    got = {r.create_date: r.sum_amount_goal for r in forecast_goals(lines, calendar, origin.isoformat(), 30).collect()}
    assert set(got) == set(want)
    for day, value in want.items():
        assert got[day] == pytest.approx(value, rel=1e-9)


@pytest.mark.parametrize("origin", ["2020-10-15", "2021-04-15", "2021-05-15"])
def test_held_out_accuracy_beats_a_flat_goal(spark, origin):
    tables_dir = data_dir("sf0.1")
    lines, calendar = scan_sales_lines(spark, tables_dir), scan_calendar(spark, tables_dir)
    actual = daily.daily_sales(spark, tables_dir).select("create_date", F.col("sum_amount").alias("actual"))
    scored = forecast_goals(lines, calendar, origin, 30).join(actual, "create_date").toPandas()
    flat = scored.sum_amount_goal.mean()
    model_error = (scored.sum_amount_goal / scored.actual - 1).abs().mean()
    flat_error = (flat / scored.actual - 1).abs().mean()
    assert model_error < 0.15
    assert model_error <= flat_error


def test_job_forecasts_the_days_after_the_reporting_day(spark):
    df = daily.forecast_daily_goals(spark, data_dir("sf0.01"))
    days = [r.create_date for r in df.orderBy("create_date").collect()]
    assert days[0] == datetime.date(2021, 6, 16) and len(days) == 30
    assert df.where(F.col("sum_amount_goal").isNull() | F.col("sum_order_goal").isNull()).count() == 0
