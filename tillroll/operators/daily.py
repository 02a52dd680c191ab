"""Day-grain operators: totals per day, goals, calendar flags and day-over-day change."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import (
    DEFAULT_SEED,
    change_on_previous,
    goal_factor,
    money,
    revenue_total,
    safe_ratio,
)
from tillroll.schemas import FLAG_COLUMNS


def daily_totals(lines: DataFrame, keys: Sequence[str] = ("create_date",)) -> DataFrame:
    """Exact revenue and distinct buyers per key combination.

    Rows with a null key count nowhere. ``amount`` is the exact decimal total
    of unit_price (nulls ignored, 0 when all are null) and ``buyers`` the
    number of distinct non-null customer_key. The distinct count is planned
    as a partial aggregate on (keys, customer) before the shuffle, so a buyer
    with millions of lines a day reaches the exchange once per task.
    """
    keyed = lines
    for key in keys:
        keyed = keyed.where(F.col(key).isNotNull())
    return keyed.groupBy(*keys).agg(
        revenue_total("unit_price").alias("amount"),
        F.count_distinct("customer_key").alias("buyers"),
    )


def as_daily_sales(totals: DataFrame, keys: Sequence[str] = ("create_date",)) -> DataFrame:
    """Report names and types: sum_amount, sum_order (buyers) and spend per buyer."""
    return totals.select(
        *keys,
        money(F.col("amount")).alias("sum_amount"),
        F.col("buyers").alias("sum_order"),
        safe_ratio(money(F.col("amount")), "buyers").alias("amount_div_order"),
    )


def daily_revenue(lines: DataFrame) -> DataFrame:
    """Exact revenue per order day, without the distinct count."""
    return (
        lines.where(F.col("create_date").isNotNull())
        .groupBy("create_date")
        .agg(money(revenue_total("unit_price")).alias("sum_amount"))
    )


def daily_buyers(lines: DataFrame) -> DataFrame:
    """Distinct non-null buyers per order day."""
    return (
        lines.where(F.col("create_date").isNotNull())
        .groupBy("create_date")
        .agg(F.count_distinct("customer_key").alias("sum_order"))
    )


def with_goals(daily: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add revenue and buyer goals: each actual times its own reproducible factor."""
    return daily.withColumns(
        {
            "sum_amount_goal": F.col("sum_amount") * goal_factor("create_date", "amount", seed),
            "sum_order_goal": F.col("sum_order").cast("double") * goal_factor("create_date", "order", seed),
        }
    )


def with_calendar(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Inner join on the day: adds the six flags and drops days outside the calendar.

    The calendar holds one row per reporting day, so its size is bounded by
    the reporting span and it is always broadcast.
    """
    return df.join(F.broadcast(calendar.select("create_date", *FLAG_COLUMNS)), "create_date", "inner")


def with_change_on_previous(df: DataFrame, value: str = "sum_amount", out: str = "amount_diff") -> DataFrame:
    """Change of ``value`` on the previous row in date order, however many days back.

    Runs on one row per day, which the calendar bounds, so the unpartitioned
    window stays small whatever the line volume.
    """
    previous = F.lag(value).over(Window.orderBy("create_date"))
    return df.withColumn(out, change_on_previous(F.col(value), previous))
