"""Buyers: who is new, who is active, who is worth most and who will come back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import money, revenue_total


def new_and_returning_buyers(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per calendar day with sales: revenue, distinct buyers, buyers whose first
    order day it is, returning buyers, and the revenue of the first-time buyers.

    A buyer's first order day is their earliest order day over all lines with
    a day, including days before the calendar starts, so a buyer seen earlier
    is never counted as new again. Lines without a buyer add to revenue only.

    The lines are first reduced to one row per buyer and day (a partial
    aggregation, so a buyer with a third of all lines moves one row per day
    and task); the first day is a window over each buyer's days, at most one
    row per day of the buyer's history. Only then are days grouped.
    """
    zero = F.lit(0).cast("decimal(38,4)")
    buyer_days = (
        lines.where(F.col("create_date").isNotNull())
        .groupBy("customer_key", "create_date")
        .agg(F.coalesce(F.sum("unit_price"), zero).alias("_amount"))
    )
    first_day = F.min("create_date").over(Window.partitionBy("customer_key"))
    is_new = F.col("customer_key").isNotNull() & (F.col("create_date") == F.col("_first_day"))
    marked = buyer_days.withColumn("_first_day", first_day).withColumn("_new", is_new)
    days = marked.groupBy("create_date").agg(
        F.sum("_amount").alias("_amount"),
        F.count("customer_key").alias("buyers"),
        F.count_if("_new").alias("new_buyers"),
        F.coalesce(F.sum(F.when(F.col("_new"), F.col("_amount"))), zero).alias("_new_amount"),
    )
    return days.join(F.broadcast(calendar.select("create_date")), "create_date", "left_semi").select(
        "create_date",
        money(F.col("_amount")).alias("sum_amount"),
        "buyers",
        "new_buyers",
        (F.col("buyers") - F.col("new_buyers")).alias("returning_buyers"),
        money(F.col("_new_amount")).alias("new_buyer_amount"),
    )


def rolling_active_buyers(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per calendar day, the distinct buyers of that day and of the 7 and 30 days
    ending with it; 0 on days without any.

    A buyer who bought on a day stays active for the window's length or until
    they buy again, whichever comes first, so their days never overlap and no
    line is copied into the windows it belongs to. How long each buyer-day
    lasts is counted per day, at most 30 rows for each day of the calendar;
    running totals of arrivals and departures over those give exact counts.
    """
    days = F.broadcast(calendar.select("create_date").distinct())
    buyer_days = (
        lines.where(F.col("customer_key").isNotNull())
        .join(days, "create_date", "left_semi")
        .select("customer_key", "create_date")
        .distinct()
    )
    following = F.lead("create_date").over(Window.partitionBy("customer_key").orderBy("create_date"))
    lasting = F.least(F.coalesce(F.date_diff(following, "create_date"), F.lit(30)), F.lit(30))
    lengths = buyer_days.select("create_date", lasting.alias("lasting")).groupBy("create_date", "lasting").count()

    n, none = F.col("count"), F.lit(0).cast("long")

    def event(day, on_day=none, week=none, month=none):
        return F.struct(day.alias("create_date"), on_day.alias("d1"), week.alias("d7"), month.alias("d30"))

    start = F.col("create_date")
    events = lengths.select(
        F.inline(
            F.array(
                event(start, on_day=n, week=n, month=n),
                event(F.date_add(start, F.least("lasting", F.lit(7))), week=-n),
                event(F.date_add(start, F.col("lasting")), month=-n),
            )
        )
    )
    changes = events.groupBy("create_date").agg(*[F.sum(c).alias(c) for c in ("d1", "d7", "d30")])
    so_far = Window.orderBy("create_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shown = calendar.select("create_date").distinct().withColumn("_shown", F.lit(True))
    return (
        changes.join(shown, "create_date", "full")
        .select(
            "create_date",
            "_shown",
            F.coalesce("d1", none).alias("buyers_1d"),
            F.coalesce(F.sum("d7").over(so_far), none).alias("buyers_7d"),
            F.coalesce(F.sum("d30").over(so_far), none).alias("buyers_30d"),
        )
        .where("_shown")
        .drop("_shown")
    )


def buyer_totals(lines: DataFrame, calendar: DataFrame, as_of: str) -> DataFrame:
    """Per known buyer with lines on calendar days: days since their last order day,
    distinct orders and exact revenue."""
    return (
        lines.where(F.col("customer_key").isNotNull())
        .join(F.broadcast(calendar.select("create_date").distinct()), "create_date", "left_semi")
        .groupBy("customer_key")
        .agg(
            F.date_diff(F.lit(as_of).cast("date"), F.max("create_date")).alias("days_since_order"),
            F.count_distinct("sales_order_key").alias("order_num"),
            revenue_total("unit_price").alias("amount"),
        )
    )


# Into how many pieces the distinct values of a measure are cut for ranking.
RANKED_PIECES = 256


def fifth_bounds(rows: DataFrame, measure: Column) -> DataFrame:
    """One row with an array of four values: at least k fifths of all rows are
    strictly below a row exactly when its measure is above the k-th value.

    The k-th value is the one at place ceil(k * N / 5) in ascending order. Equal
    values are counted first; approximate quantiles cut the distinct values
    into pieces of about equal size, and running totals within each piece,
    on top of those of all pieces below, give exact places. No task sorts
    more than one piece.
    """
    values = rows.select(measure.alias("value"))
    counted = values.groupBy("value").agg(F.count("*").alias("n"))
    steps = [i / RANKED_PIECES for i in range(1, RANKED_PIECES)]
    cuts = counted.select(F.percentile_approx("value", steps, 10_000)).scalar()
    placed = counted.withColumn("cuts", cuts).select(
        "value", "n", F.expr("size(filter(cuts, c -> c < value))").alias("piece")
    )
    up_to = Window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = placed.groupBy("piece").agg(F.sum("n").alias("own"))
    # At most RANKED_PIECES rows meet in this window.
    before = before.select("piece", (F.sum("own").over(up_to.orderBy("piece")) - F.col("own")).alias("before"))
    within = F.sum("n").over(up_to.partitionBy("piece").orderBy("value"))
    ranked = placed.join(F.broadcast(before), "piece").select("value", (F.col("before") + within).alias("place"))
    total = values.select(F.count("*")).scalar()
    bounds = [
        F.min(F.when(5 * F.col("place") >= k * F.col("total"), F.col("value"))) for k in range(1, 5)
    ]
    return ranked.withColumn("total", total).agg(F.array(*bounds).alias("bounds"))


def buyer_value_scores(totals: DataFrame) -> DataFrame:
    """Buyers scored 1 to 5 on recency, number of orders and revenue.

    A score is 1 + floor(5 * worse / all), ``worse`` being the buyers strictly
    worse in that measure, so equal values share a score. ``totals`` is read
    several times: pass a stored table, as ``buyer_totals`` gives it.
    """

    measures = {
        "recency_score": -F.col("days_since_order"),
        "frequency_score": F.col("order_num"),
        "amount_score": F.col("amount"),
    }
    bounded = totals.withColumns(
        {f"_{name}": fifth_bounds(totals, measure).scalar() for name, measure in measures.items()}
    )

    def score(name: str) -> Column:
        return F.size(F.filter(f"_{name}", lambda bound: bound < measures[name])) + 1

    return bounded.select(
        "customer_key",
        "days_since_order",
        "order_num",
        money(F.col("amount")).alias("sum_amount"),
        *[score(name).cast("int").alias(name) for name in measures],
    )


# Upper ends, in days, of the bands of time since a buyer's last order day.
RECENCY_BANDS = [7, 14, 30, 60, 90, 120, 180, 270, 365]
# From this many order days in a year on, buyers share a band.
FREQUENT_DAYS = 8
# A cell of the model weighs as much as this many buyers of average behaviour.
PRIOR_BUYERS = 20


def repurchase_likelihood(
    lines: DataFrame, calendar: DataFrame, as_of: str, horizon_days: int = 30, past_cutoffs: int = 6
) -> DataFrame:
    """How likely each known buyer is to order within ``horizon_days`` after ``as_of``.

    Learned from the same question asked at ``past_cutoffs`` earlier days, each
    ``horizon_days`` apart, whose answers the history up to ``as_of`` holds: the
    share of buyers who ordered again, by time since their last order day and
    by order days in the year before, drawn towards the overall share where
    buyers are few. Lines after ``as_of`` are never read.

    The lines are reduced to one row per buyer and day, then to one row per
    buyer that holds all cut-off days side by side; the model has at most 90 rows.
    """
    end = F.lit(as_of).cast("date")
    buyer_days = (
        lines.where(F.col("customer_key").isNotNull() & (F.col("create_date") <= end))
        .join(F.broadcast(calendar.select("create_date").distinct()), "create_date", "left_semi")
        .select("customer_key", "create_date")
        .distinct()
    )
    day = F.col("create_date")

    def at(back: int) -> list[Column]:
        cutoff = F.date_sub(end, back)
        return [
            F.date_diff(cutoff, F.max(F.when(day <= cutoff, day))).alias(f"since_{back}"),
            F.count_if((day <= cutoff) & (day > F.date_sub(cutoff, 365))).alias(f"days_{back}"),
            F.coalesce(
                F.bool_or((day > cutoff) & (day <= F.date_add(cutoff, horizon_days))), F.lit(False)
            ).alias(f"again_{back}"),
        ]

    def bands(back: int) -> list[Column]:
        since = F.col(f"since_{back}")
        recency = sum(((since > upper).cast("int") for upper in RECENCY_BANDS), F.lit(0))
        frequency = F.least(F.col(f"days_{back}"), F.lit(FREQUENT_DAYS)).cast("int")
        return [recency.alias("recency"), frequency.alias("frequency")]

    backs = [horizon_days * i for i in range(1, past_cutoffs + 1)]
    buyers = buyer_days.groupBy("customer_key").agg(*[c for back in [0, *backs] for c in at(back)])
    past = buyers.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.col(f"since_{back}").alias("since"), *bands(back), F.col(f"again_{back}").alias("again"))
                    for back in backs
                ]
            )
        )
    ).where(F.col("since").isNotNull())
    cells = past.groupBy("recency", "frequency").agg(F.count("*").alias("n"), F.count_if("again").alias("again"))
    everyone = Window.partitionBy()
    # Without any history the chance is even.
    overall = (F.sum("again").over(everyone) + 1) / (F.sum("n").over(everyone) + 2)
    model = cells.select(
        "recency",
        "frequency",
        overall.alias("overall"),
        ((F.col("again") + PRIOR_BUYERS * overall) / (F.col("n") + PRIOR_BUYERS)).alias("chance"),
    )
    average = F.coalesce(model.select(F.max("overall")).scalar(), F.lit(0.5))
    return (
        buyers.select("customer_key", *bands(0))
        .join(F.broadcast(model), ["recency", "frequency"], "left")
        .select("customer_key", F.coalesce("chance", average).alias("buy_probability"))
    )
