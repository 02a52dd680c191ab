"""The daily report and the day-grain views built from sales lines.

Each function takes DataFrames and returns a lazy DataFrame; reading and
writing happen in ``tillroll.jobs``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import DEFAULT_SEED, goal_factor, money, revenue_total
from tillroll.operators.daily import (
    as_daily_sales,
    daily_totals,
    with_calendar,
    with_change_on_previous,
    with_goals,
)
from tillroll.schemas import DAILY_REPORT_COLUMNS, FLAG_COLUMNS


def daily_sales(lines: DataFrame) -> DataFrame:
    """Revenue, distinct buyers and revenue per buyer for every day with lines."""
    return as_daily_sales(daily_totals(lines))


def daily_goals(lines: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Daily sales with revenue and buyer goals drawn per day and measure."""
    return with_goals(daily_sales(lines), seed)


def daily_sales_with_flags(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Daily sales of calendar days only, with the six period flags."""
    return with_calendar(daily_sales(lines), calendar).select(
        "create_date", "sum_amount", "sum_order", "amount_div_order", *FLAG_COLUMNS
    )


def daily_report(lines: DataFrame, calendar: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """The 13-column daily report.

    Aggregate first (one row per day leaves the shuffle), then attach goals
    and calendar flags, then compute the change on the previous report row,
    so a day outside the calendar never serves as anyone's previous day.
    """
    report = with_calendar(with_goals(daily_sales(lines), seed), calendar)
    return with_change_on_previous(report).select(*DAILY_REPORT_COLUMNS)


def daily_revenue_change(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Revenue of each calendar day with lines and its change on the previous such day."""
    days = lines.where(F.col("create_date").isNotNull()).groupBy("create_date").agg(
        money(revenue_total("unit_price")).alias("sum_amount")
    )
    days = days.join(F.broadcast(calendar.select("create_date")), "create_date", "left_semi")
    return with_change_on_previous(days).select("create_date", "sum_amount", "amount_diff")


def report_days(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Calendar days with lines: exact amount (decimal), buyers and the six flags."""
    return with_calendar(daily_totals(lines), calendar)


def goal_factors(calendar: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """The goal multiplier of every calendar day for measures 'amount' and 'order'."""
    measures = F.explode(F.array(F.lit("amount"), F.lit("order"))).alias("measure")
    return (
        calendar.select("create_date", measures)
        .withColumn("factor", goal_factor("create_date", F.col("measure"), seed))
    )


def sales_day_gaps(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each calendar day with sales, the previous day with sales and the days between."""
    days = lines.select("create_date").where(F.col("create_date").isNotNull()).distinct()
    days = days.join(F.broadcast(calendar.select("create_date")), "create_date", "left_semi")
    previous = F.lag("create_date").over(Window.orderBy("create_date"))
    return days.select(
        "create_date",
        previous.alias("previous_date"),
    ).withColumn("days_since_previous", F.datediff("create_date", "previous_date").cast("int"))


def report_page(lines: DataFrame, calendar: DataFrame, first: int = 31, last: int = 60) -> DataFrame:
    """Rows ``first`` to ``last`` of the daily sales of calendar days, in date order."""
    days = daily_sales_with_flags(lines, calendar).select(
        "create_date", "sum_amount", "sum_order", "amount_div_order"
    )
    numbered = days.withColumn("page_position", F.row_number().over(Window.orderBy("create_date")))
    return numbered.where(F.col("page_position").between(first, last)).select(
        "page_position", "create_date", "sum_amount", "sum_order", "amount_div_order"
    )


def daily_year_over_year(lines: DataFrame, calendar: DataFrame, offset_days: int = 365) -> DataFrame:
    """Each report day's revenue next to the revenue of the day ``offset_days`` earlier."""
    days = lines.where(F.col("create_date").isNotNull()).groupBy("create_date").agg(
        money(revenue_total("unit_price")).alias("sum_amount")
    )
    days = days.join(F.broadcast(calendar.select("create_date")), "create_date", "left_semi")
    prior = days.select(F.col("create_date").alias("prior_date"), F.col("sum_amount").alias("prior_amount"))
    current = days.withColumn("prior_date", F.date_sub("create_date", offset_days))
    return current.join(prior, "prior_date", "left").select(
        "create_date",
        "sum_amount",
        "prior_date",
        "prior_amount",
        (F.try_divide(F.col("sum_amount"), F.col("prior_amount")) - F.lit(1.0)).alias("growth"),
    )


def monthly_totals(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Revenue, summed daily buyers and spend per buyer per calendar month with sales."""
    return _totals_by(report_days(lines, calendar), "sales_month", F.date_format("create_date", "yyyy-MM"))


def weekly_totals(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Revenue, summed daily buyers and spend per buyer per week (Monday to Sunday)
    with sales, keyed by the week's Monday."""
    return _totals_by(report_days(lines, calendar), "week_start", F.date_trunc("week", "create_date").cast("date"))


def _totals_by(days: DataFrame, name: str, period: Column) -> DataFrame:
    """Day totals summed per period ``name`` of each day: one row per day goes in."""
    return (
        days.groupBy(period.alias(name))
        .agg(
            F.sum("amount").alias("amount"),
            F.sum("buyers").alias("sum_order"),
            F.count("*").alias("days_with_sales"),
        )
        .select(
            name,
            money(F.col("amount")).alias("sum_amount"),
            "sum_order",
            F.try_divide(money(F.col("amount")), F.col("sum_order").cast("double")).alias("amount_div_order"),
            "days_with_sales",
        )
    )


def revenue_on_days(lines: DataFrame, days: list[str]) -> DataFrame:
    """Revenue of the requested days: 0 when all prices are null, NULL without lines."""
    spark = lines.sparkSession
    wanted = spark.createDataFrame([(d,) for d in days], "day string").select(
        F.col("day").cast("date").alias("create_date")
    )
    found = (
        lines.where(F.col("create_date").isin([F.lit(d).cast("date") for d in days]))
        .groupBy("create_date")
        .agg(money(revenue_total("unit_price")).alias("sum_amount"))
    )
    return wanted.join(F.broadcast(found), "create_date", "left")



def approx_daily_buyers(lines: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Exact daily revenue with a sketch estimate of the distinct buyers.

    Each task keeps one HyperLogLog sketch per day (2^lg_config_k buckets,
    about 0.8% standard error at 14) instead of the exact set of buyers, so
    the distinct count needs no second shuffle on (day, buyer) and the state
    per day is bounded whatever the volume. Below a few hundred buyers the
    sketch holds the hashes themselves and the count is exact.
    """
    return (
        lines.where(F.col("create_date").isNotNull())
        .groupBy("create_date")
        .agg(
            money(revenue_total("unit_price")).alias("sum_amount"),
            F.hll_sketch_estimate(F.hll_sketch_agg("customer_key", lg_config_k)).alias("approx_buyers"),
        )
    )
