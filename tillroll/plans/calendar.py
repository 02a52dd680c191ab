"""Building and checking the reporting calendar.

The calendar holds one row per day from a start day to the reporting day
``as_of`` with six period flags. The rules, relative to ``as_of``:

- is_current_year: in the year of as_of
- is_last_year: in the year before
- is_yesterday: the day before as_of
- is_today: as_of itself
- is_current_month: in the same year and month as as_of
- is_current_quarter: in the same year and quarter as as_of
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.columns import parse_day
from tillroll.schemas import FLAG_COLUMNS


def flag_rules(day: Column, as_of: Column) -> dict[str, Column]:
    """The six flags of ``day`` for reporting day ``as_of``, as 0/1 integers."""

    def flag(condition: Column) -> Column:
        return F.when(condition, 1).otherwise(0)

    same_year = F.year(day) == F.year(as_of)
    return {
        "is_current_year": flag(same_year),
        "is_last_year": flag(F.year(day) == F.year(as_of) - 1),
        "is_yesterday": flag(day == F.date_sub(as_of, 1)),
        "is_today": flag(day == as_of),
        "is_current_month": flag(same_year & (F.month(day) == F.month(as_of))),
        "is_current_quarter": flag(same_year & (F.quarter(day) == F.quarter(as_of))),
    }


def calendar_for(calendar: DataFrame, as_of: str) -> DataFrame:
    """The stored calendar's days up to ``as_of`` with flags re-derived for that reporting day."""
    as_of_col = F.lit(as_of).cast("date")
    rules = flag_rules(F.col("create_date"), as_of_col)
    return calendar.where(F.col("create_date") <= as_of_col).select(
        "create_date", *[rules[name].alias(name) for name in FLAG_COLUMNS]
    )


def calendar_flags(spark: SparkSession, start: str, as_of: str) -> DataFrame:
    """One row per day from ``start`` to ``as_of`` inclusive, with the six flags."""
    as_of_col = F.lit(as_of).cast("date")
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), as_of_col)).alias("create_date")
    )
    rules = flag_rules(F.col("create_date"), as_of_col)
    return days.select("create_date", *[rules[name].alias(name) for name in FLAG_COLUMNS])


def calendar_flag_check(stored: DataFrame, start: str, as_of: str) -> DataFrame:
    """Findings of the stored calendar against the rules: missing, extra, duplicate,
    unparseable days, and one row per stored row and wrong flag (named by its column).
    """
    spark = stored.sparkSession
    expected = calendar_flags(spark, start, as_of)
    parsed = stored.withColumn("_day", parse_day("create_date"))

    unparseable = parsed.where(F.col("_day").isNull()).select(
        F.lit(None).cast("date").alias("create_date"), F.lit("unparseable").alias("problem")
    )
    valid = parsed.where(F.col("_day").isNotNull())
    days = valid.groupBy(F.col("_day").alias("create_date")).count()
    duplicate = days.where(F.col("count") > 1).select("create_date", F.lit("duplicate").alias("problem"))
    extra = days.join(expected, "create_date", "left_anti").select("create_date", F.lit("extra").alias("problem"))
    missing = expected.join(days, "create_date", "left_anti").select(
        "create_date", F.lit("missing").alias("problem")
    )
    rules = expected.select(
        F.col("create_date").alias("_day"), *[F.col(name).alias(f"_expected_{name}") for name in FLAG_COLUMNS]
    )
    paired = valid.join(F.broadcast(rules), "_day", "inner")
    wrong_flags = F.array(
        *[F.when(~F.col(name).eqNullSafe(F.col(f"_expected_{name}")), F.lit(name)) for name in FLAG_COLUMNS]
    )
    wrong = paired.select(
        F.col("_day").alias("create_date"),
        F.explode(F.filter(wrong_flags, lambda x: x.isNotNull())).alias("problem"),
    )
    return unparseable.unionByName(duplicate).unionByName(extra).unionByName(missing).unionByName(wrong)
