"""Data-quality views of the source tables: what cannot be reported and why."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import money, revenue_total
from tillroll.schemas import PLACE_COLUMNS


def tag_unreportable(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Every line with ``reason``: 'null_date', 'outside_calendar' or NULL when it can be reported.

    The calendar is one row per reporting day, so the lookup is a broadcast
    join and the lines are never shuffled.
    """
    days = F.broadcast(calendar.select("create_date", F.lit(True).alias("_in_calendar")))
    tagged = lines.join(days, "create_date", "left")
    reason = (
        F.when(F.col("create_date").isNull(), F.lit("null_date"))
        .when(F.col("_in_calendar").isNull(), F.lit("outside_calendar"))
    )
    return tagged.select(*lines.columns, reason.alias("reason"))


def sales_without_customer(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Lines whose buyer is NULL or equals no non-null key of the register.

    An anti join on the key: NULL keys never match, so those lines stay.
    """
    keys = customers.select("customer_key").where(F.col("customer_key").isNotNull()).distinct()
    return lines.join(keys, "customer_key", "left_anti").select(*lines.columns)


def duplicate_customer_keys(customers: DataFrame, lines: DataFrame) -> DataFrame:
    """Register keys listed more than once, their distinct places and the lines they multiply.

    Lines are counted per key before the join (partial aggregation), so the
    wholesale account's lines collapse into one count per task.
    """
    listed = (
        customers.where(F.col("customer_key").isNotNull())
        .groupBy("customer_key")
        .agg(
            F.count("*").alias("listings"),
            F.count_distinct(F.struct(*PLACE_COLUMNS)).alias("distinct_places"),
        )
        .where(F.col("listings") > 1)
    )
    line_counts = lines.where(F.col("customer_key").isNotNull()).groupBy("customer_key").agg(
        F.count("*").alias("affected_lines")
    )
    return listed.join(line_counts, "customer_key", "left").select(
        "customer_key",
        "listings",
        "distinct_places",
        F.coalesce(F.col("affected_lines"), F.lit(0).cast("bigint")).alias("affected_lines"),
    )


def days_touched_by_late_rows(lines: DataFrame, watermark: str) -> DataFrame:
    """Order days before the watermark's day that received lines loaded after it."""
    bound = F.lit(watermark).cast("timestamp_ntz")
    late = lines.where(
        (F.col("loaded_at") > bound)
        & F.col("create_date").isNotNull()
        & (F.col("create_date") < F.to_date(bound))
    )
    return late.groupBy("create_date").agg(
        F.count("*").alias("late_lines"),
        money(revenue_total("unit_price")).alias("late_amount"),
    )


def touched_days(lines: DataFrame, calendar: DataFrame, watermark: str) -> DataFrame:
    """Calendar days of the lines loaded after the watermark."""
    bound = F.lit(watermark).cast("timestamp_ntz")
    return (
        lines.where((F.col("loaded_at") > bound) & F.col("create_date").isNotNull())
        .select("create_date")
        .distinct()
        .join(F.broadcast(calendar.select("create_date")), "create_date", "left_semi")
    )


def profile_table(name: str, df: DataFrame) -> DataFrame:
    """One row per column: its position, Spark SQL type, the row count and its non-null count.

    One aggregate pass over the table counts every column at once.
    """
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(f"`{c}`")).alias(f"_nn_{i}") for i, c in enumerate(df.columns)],
    )
    columns = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(i + 1).alias("column_position"),
                F.lit(field.dataType.simpleString()).alias("data_type"),
                F.col(f"_nn_{i}").alias("non_null_count"),
            )
            for i, (c, field) in enumerate(zip(df.columns, df.schema.fields))
        ]
    )
    return counts.select(F.lit(name).alias("table_name"), F.col("_rows").alias("row_count"), F.inline(columns)).select(
        "table_name", "column_name", "column_position", "data_type", "row_count", "non_null_count"
    )


# Upper ends, in days after the order day, of the arrival bands of a line:
# same day, next day, within a week, within two months; later lines fall past the last.
DELAY_BANDS = [("same_day", 0), ("next_day", 1), ("within_week", 7), ("within_two_months", 60)]


def load_delay_profile(lines: DataFrame) -> DataFrame:
    """Per order day, how many lines arrived in each band of days after it.

    The delay is the number of days from the order day to the day of
    ``loaded_at``. Lines loaded before their order day are counted apart as
    ``early``. One grouping by day with conditional counts: Spark combines the
    counts in each task before the shuffle, so even a day holding a third of
    all lines moves one row per task.
    """
    delay = F.datediff(F.to_date("loaded_at"), F.col("create_date"))
    dated = lines.where(F.col("create_date").isNotNull()).select("create_date", delay.alias("_delay"))
    counts = [F.count_if(F.col("_delay") < 0).alias("early")]
    low = 0
    for name, high in DELAY_BANDS:
        counts.append(F.count_if(F.col("_delay").between(low, high)).alias(name))
        low = high + 1
    counts.append(F.count_if(F.col("_delay") >= low).alias("later"))
    return dated.groupBy("create_date").agg(
        F.count("*").alias("lines"), *counts, F.max("_delay").alias("max_delay_days")
    )
