"""Goals learned from sales history instead of random placeholders.

For each day after the forecast origin, the goal is the recent level times
the day of week's share: revenue (and buyers) averaged over the last
``level_days`` report days, scaled by how the same weekday compared with the
average over the last ``profile_weeks`` weeks. Weekend peaks therefore carry
into the goals, while promotion days and outages in the history are damped
by the averaging. Everything is computed on report days (one row per day,
bounded by the calendar), so the model costs one pass over the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.plans.daily import report_days


def weekday_profile(history: DataFrame, origin: str, level_days: int = 28, profile_weeks: int = 8) -> DataFrame:
    """Per day of week (1 = Sunday), the goal multiplier inputs learned up to ``origin``.

    ``history`` holds create_date, amount and buyers (doubles), one row per day.
    """
    origin_col = F.lit(origin).cast("date")
    window = history.where(
        (F.col("create_date") <= origin_col) & (F.col("create_date") > F.date_sub(origin_col, 7 * profile_weeks))
    )
    recent = F.col("create_date") > F.date_sub(origin_col, level_days)
    per_weekday = window.groupBy(F.dayofweek("create_date").alias("weekday")).agg(
        F.avg("amount").alias("weekday_amount"),
        F.avg("buyers").alias("weekday_buyers"),
        F.sum(F.when(recent, F.col("amount"))).alias("recent_amount"),
        F.sum(F.when(recent, F.col("buyers"))).alias("recent_buyers"),
        F.count(F.when(recent, F.lit(1))).alias("recent_days"),
        F.sum("amount").alias("all_amount"),
        F.sum("buyers").alias("all_buyers"),
        F.count(F.lit(1)).alias("all_days"),
    )
    # Seven rows at most: the unpartitioned window is trivially small.
    every = Window.partitionBy()
    recent_days = F.sum("recent_days").over(every).cast("double")
    all_days = F.sum("all_days").over(every).cast("double")

    def multiplier(measure: str) -> F.Column:
        overall = F.sum(f"all_{measure}").over(every) / all_days
        level = F.sum(f"recent_{measure}").over(every) / recent_days
        return level * F.coalesce(F.try_divide(F.col(f"weekday_{measure}"), overall), F.lit(1.0))

    return per_weekday.select(
        "weekday",
        multiplier("amount").alias("amount_goal"),
        multiplier("buyers").alias("buyers_goal"),
        F.col("all_days").alias("basis_days"),
    )


def forecast_goals(
    lines: DataFrame,
    calendar: DataFrame,
    origin: str,
    horizon_days: int = 30,
    level_days: int = 28,
    profile_weeks: int = 8,
) -> DataFrame:
    """Revenue and buyer goals for each of the ``horizon_days`` days after ``origin``,
    learned from the report days up to and including ``origin``.
    """
    days = report_days(lines, calendar).select(
        "create_date", F.col("amount").cast("double").alias("amount"), F.col("buyers").cast("double").alias("buyers")
    )
    profile = weekday_profile(days, origin, level_days, profile_weeks)
    origin_col = F.lit(origin).cast("date")
    future = (
        days.sparkSession.range(1)
        .select(F.explode(F.sequence(F.date_add(origin_col, 1), F.date_add(origin_col, horizon_days))).alias("create_date"))
        .withColumn("weekday", F.dayofweek("create_date"))
    )
    goals = future.join(F.broadcast(profile), "weekday", "left")
    return goals.select(
        "create_date",
        "weekday",
        F.col("amount_goal").alias("sum_amount_goal"),
        F.col("buyers_goal").alias("sum_order_goal"),
        F.coalesce(F.col("basis_days"), F.lit(0).cast("bigint")).alias("basis_days"),
    )
