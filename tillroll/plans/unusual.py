"""Days on which a territory or a category sold implausibly little or much."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import money, revenue_total, safe_ratio

# Same weekdays before a day that say what to expect of it.
WEEKS = 8
# Days whose deviations say how much a series usually varies.
USUAL_DAYS = 182
# Fewer of them say too little.
ENOUGH_DAYS = 28
# A day a year ago that sold this many times the expected is taken as a yearly event.
YEARLY_EVENT = 1.5


def series_days(lines: DataFrame, customers: DataFrame, calendar: DataFrame) -> DataFrame:
    """(level, name, create_date, line_num, amount) of each territory and category.

    Every calendar day is there from a series' first day on, with zeros where
    nothing was sold. A buyer listed in two territories counts in both. Lines
    are added up per buyer and day before they meet the register.
    """
    dated = lines.join(F.broadcast(calendar.select("create_date").distinct()), "create_date", "left_semi")
    totals = [F.count("*").alias("line_num"), revenue_total("unit_price").alias("amount")]
    again = [F.sum("line_num").alias("line_num"), F.sum("amount").alias("amount")]
    places = customers.where("chinese_territory IS NOT NULL").select("customer_key", "chinese_territory").distinct()
    territories = (
        dated.groupBy("customer_key", "create_date")
        .agg(*totals)
        .join(places, "customer_key")
        .groupBy(F.lit("territory").alias("level"), F.col("chinese_territory").alias("name"), "create_date")
        .agg(*again)
    )
    categories = (
        dated.where("cplb_zw IS NOT NULL")
        .groupBy(F.lit("category").alias("level"), F.col("cplb_zw").alias("name"), "create_date")
        .agg(*totals)
    )
    sold = territories.unionByName(categories)
    last = calendar.select(F.max("create_date")).scalar()
    days = (
        sold.groupBy("level", "name")
        .agg(F.min("create_date").alias("first"))
        .select("level", "name", F.explode(F.sequence("first", last)).alias("create_date"))
        .join(F.broadcast(calendar.select("create_date").distinct()), "create_date", "left_semi")
    )
    return days.join(sold, ["level", "name", "create_date"], "left").select(
        "level",
        "name",
        "create_date",
        F.coalesce("line_num", F.lit(0)).cast("double").alias("line_num"),
        F.coalesce(money(F.col("amount")), F.lit(0.0)).alias("amount"),
    )


def unusual_sales_days(days: DataFrame, least: float = 5.0) -> DataFrame:
    """The days, as ``series_days`` gives them, that deviate by ``least`` or more.

    A day is expected to sell what the same weekday sold over the last eight weeks
    (the median), times the rise of the same date a year ago if that was a
    yearly event. ``deviation`` is the log of actual to expected, in units of
    the series' usual deviation over the last half year. Only earlier days
    are used, so a day is judged the same on its own morning and later.
    """
    measures = F.array(
        *[F.struct(F.lit(m).alias("measure"), F.greatest(m, F.lit(0.0)).alias("actual")) for m in ("line_num", "amount")]
    )
    series = ["level", "name", "measure"]
    rows = days.select("level", "name", "create_date", F.inline(measures))
    weekday = Window.partitionBy(*series, F.weekday("create_date")).orderBy("create_date").rowsBetween(-WEEKS, -1)
    rows = rows.withColumn("usual", F.when(F.count("*").over(weekday) == WEEKS, F.percentile("actual", 0.5).over(weekday)))
    year_ago = rows.select(
        *series,
        F.add_months("create_date", 12).alias("create_date"),
        safe_ratio("actual", "usual").alias("rise"),
    ).where(F.col("rise") >= YEARLY_EVENT)
    # 29 February and the day before it share a date a year later.
    year_ago = year_ago.groupBy(*series, "create_date").agg(F.max("rise").alias("rise"))
    rows = rows.join(year_ago, [*series, "create_date"], "left")
    rows = rows.withColumn("expected", F.col("usual") * F.coalesce("rise", F.lit(1.0)))

    def log_of(value: str) -> Column:
        return F.log(F.col(value) + 1)

    rows = rows.withColumn("off", log_of("actual") - log_of("expected"))
    before = Window.partitionBy(*series).orderBy("create_date").rowsBetween(-USUAL_DAYS, -1)
    spread = F.greatest(1.4826 * F.percentile(F.abs("off"), 0.5).over(before), F.lit(0.05))
    spread = F.when(F.count("off").over(before) >= ENOUGH_DAYS, spread)
    rows = rows.withColumn("deviation", F.col("off") / spread).where(F.abs("deviation") >= least)
    direction = F.when(F.col("deviation") < 0, "low").otherwise("high")
    return rows.select(*series, "create_date", "actual", "expected", "deviation", direction.alias("direction"))
