"""Territory and product views of the sales: what each territory and product
sells against a year earlier, and whether buyers return.

The territory plans first reduce the sales lines per buyer (one row per
buyer and category, or per buyer and month) and only then join the customer
register on the buyer's key. The reduction is a partial aggregation,
combined in each task before any shuffle, so the wholesale account's lines
shrink to a handful of rows and the key join is never skewed by it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import money, revenue_total, safe_ratio
from tillroll.operators.places import numbered_texts
from tillroll.schemas import PLACE_COLUMNS

PRIOR_YEAR_DAYS = 365


def _territory_listings(customers: DataFrame) -> DataFrame:
    """Per customer key (NULL included) and territory, how many register rows list it."""
    return (
        customers.where(F.col("chinese_territory").isNotNull())
        .groupBy(F.col("customer_key").alias("_ckey"), "chinese_territory")
        .agg(F.count("*").alias("listings"))
    )


def category_share_by_territory(lines: DataFrame, customers: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each category's share of a territory's revenue over the current month, next to
    the same share over the days exactly 365 days earlier.

    Revenue is taken over pairs of a line and a register row of equal customer
    key (NULL matching NULL), as in the product and place summary, so a buyer
    listed twice in a territory counts twice there. Pairs without a category or
    territory are left out. A share is NULL when its territory has no revenue in
    that period. The period days come from the calendar, one row per day, and
    are broadcast.
    """
    month = calendar.where(F.col("is_current_month") == 1).select("create_date")
    period_days = month.select("create_date", F.lit(True).alias("_current")).unionByName(
        month.select(F.date_sub("create_date", PRIOR_YEAR_DAYS).alias("create_date"), F.lit(False).alias("_current"))
    )
    dated = lines.where(F.col("cplb_zw").isNotNull()).join(F.broadcast(period_days), "create_date", "inner")
    price = F.col("unit_price")
    per_buyer = dated.groupBy("customer_key", "cplb_zw").agg(
        F.sum(F.when(F.col("_current"), price)).alias("_amount"),
        F.sum(F.when(~F.col("_current"), price)).alias("_prior"),
    )
    places = _territory_listings(customers)
    pairs = per_buyer.join(places, per_buyer["customer_key"].eqNullSafe(places["_ckey"]), "inner")
    zero = F.lit(0).cast("decimal(38,4)")
    totals = pairs.groupBy("chinese_territory", "cplb_zw").agg(
        F.coalesce(F.sum(F.col("_amount") * F.col("listings")), zero).alias("amount"),
        F.coalesce(F.sum(F.col("_prior") * F.col("listings")), zero).alias("prior"),
    )
    territory = Window.partitionBy("chinese_territory")
    share = safe_ratio(F.col("amount"), F.sum("amount").over(territory))
    prior_share = safe_ratio(F.col("prior"), F.sum("prior").over(territory))
    return totals.select(
        "chinese_territory",
        "cplb_zw",
        money(F.col("amount")).alias("sum_amount"),
        share.alias("revenue_share"),
        money(F.col("prior")).alias("prior_sum_amount"),
        prior_share.alias("prior_revenue_share"),
        (share - prior_share).alias("share_change"),
    )


def buyer_retention_by_month(lines: DataFrame, customers: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per month and territory, the buyers of that month and how many bought again
    in the following calendar month.

    Only lines on calendar days with a known buyer count. A buyer belongs to
    every territory the register lists them in. The buyer-month pairs are
    deduplicated before the shuffle, so each buyer adds at most one row per
    month however many lines they have; whether they came back is the next
    of their own active months, read in one scan of the lines. Where the
    calendar does not hold the whole following month, nobody can tell yet who
    came back, and both retention columns are NULL.
    """
    active = (
        lines.where(F.col("customer_key").isNotNull())
        .join(F.broadcast(calendar.select("create_date")), "create_date", "left_semi")
        .select("customer_key", F.trunc("create_date", "month").alias("sales_month"))
        .distinct()
    )
    next_active = F.lead("sales_month").over(Window.partitionBy("customer_key").orderBy("sales_month"))
    marked = active.select(
        "customer_key",
        "sales_month",
        F.when(next_active == F.add_months("sales_month", 1), F.lit(True)).alias("_returned"),
    )
    places = (
        customers.where(F.col("customer_key").isNotNull() & F.col("chinese_territory").isNotNull())
        .select(F.col("customer_key").alias("_ckey"), "chinese_territory")
        .distinct()
    )
    placed = marked.join(places, marked["customer_key"] == places["_ckey"], "inner")
    counts = placed.groupBy("sales_month", "chinese_territory").agg(
        F.count("*").alias("buyers"),
        F.count("_returned").alias("retained_buyers"),
    )
    last_day = calendar.select(F.max("create_date")).scalar()
    is_over = F.last_day(F.add_months("sales_month", 1)) <= last_day
    return counts.select(
        "sales_month",
        "chinese_territory",
        "buyers",
        F.when(is_over, F.col("retained_buyers")).alias("retained_buyers"),
        F.when(is_over, safe_ratio(F.col("retained_buyers"), F.col("buyers"))).alias("retention_rate"),
    )


def product_year_over_year(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per product, revenue over the current month next to its revenue over the
    days exactly 365 days earlier, the growth, and the product's revenue rank
    within its category in each period.

    Lines without a product or category are left out; a product with lines in
    only one period gets 0 in the other, and growth is NULL when the earlier
    revenue is 0. Ties in revenue rank by product name. The period days come
    from the calendar, one row per day, and are broadcast; the lines are
    grouped once with both periods' totals side by side, and the rank windows
    run over one row per product.
    """
    month = calendar.where(F.col("is_current_month") == 1).select("create_date")
    period_days = month.select("create_date", F.lit(True).alias("_current")).unionByName(
        month.select(F.date_sub("create_date", PRIOR_YEAR_DAYS).alias("create_date"), F.lit(False).alias("_current"))
    )
    kept = lines.where(F.col("english_product_name").isNotNull() & F.col("cplb_zw").isNotNull())
    dated = kept.join(F.broadcast(period_days), "create_date", "inner")
    price = F.col("unit_price")
    zero = F.lit(0).cast("decimal(28,4)")
    totals = dated.groupBy("cplb_zw", F.col("english_product_name").alias("product_name")).agg(
        F.coalesce(F.sum(F.when(F.col("_current"), price)), zero).alias("amount"),
        F.coalesce(F.sum(F.when(~F.col("_current"), price)), zero).alias("prior"),
    )

    def rank(measure: str):
        order = Window.partitionBy("cplb_zw").orderBy(F.col(measure).desc(), F.col("product_name").asc())
        return F.row_number().over(order).cast("int")

    return totals.select(
        "cplb_zw",
        "product_name",
        money(F.col("amount")).alias("sum_amount"),
        money(F.col("prior")).alias("prior_sum_amount"),
        (safe_ratio(F.col("amount"), F.col("prior")) - F.lit(1.0)).alias("growth"),
        rank("amount").alias("product_rank"),
        rank("prior").alias("prior_product_rank"),
    )


# Longest interval, in days, of each band but the last.
INTERVAL_BANDS = {"days_1": 1, "days_2_to_7": 7, "days_8_to_30": 30, "days_31_to_90": 90}


def purchase_interval_by_territory(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Per territory, how many of its buyers' intervals between consecutive order days
    last 1, 2 to 7, 8 to 30, 31 to 90 and more than 90 days.

    A buyer's intervals count once in each territory that the register lists
    them in. Buyers are reduced to their distinct days, then to one row of
    band counts, before they meet the register.
    """
    buyer_days = (
        lines.where(F.col("customer_key").isNotNull() & F.col("create_date").isNotNull())
        .select("customer_key", "create_date")
        .distinct()
    )
    previous = F.lag("create_date").over(Window.partitionBy("customer_key").orderBy("create_date"))
    intervals = buyer_days.select("customer_key", F.date_diff("create_date", previous).alias("days"))
    bands, longest = [], 0
    for name, upper in INTERVAL_BANDS.items():
        bands.append(F.count_if((F.col("days") > longest) & (F.col("days") <= upper)).alias(name))
        longest = upper
    bands.append(F.count_if(F.col("days") > longest).alias("days_over_90"))
    per_buyer = intervals.where(F.col("days").isNotNull()).groupBy("customer_key").agg(*bands)
    places = (
        customers.where(F.col("customer_key").isNotNull() & F.col("chinese_territory").isNotNull())
        .select("customer_key", "chinese_territory")
        .distinct()
    )
    totals = [F.sum(name).alias(name) for name in (*INTERVAL_BANDS, "days_over_90")]
    return per_buyer.join(places, "customer_key").groupBy("chinese_territory").agg(*totals)


def province_daily_sales(lines: DataFrame, customers: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per calendar day and province, revenue and distinct buyers over pairs of a line
    and a register row of equal customer key (NULL matching NULL).

    A line counts once per register row, as in the product and place summary.
    Lines are first reduced to one row per buyer and day, so the wholesale
    account brings at most one row per day to the join.
    """
    buyer_days = (
        lines.join(F.broadcast(calendar.select("create_date").distinct()), "create_date", "left_semi")
        .groupBy("customer_key", "create_date")
        .agg(F.sum("unit_price").alias("_amount"))
    )
    places = (
        customers.where(F.col("chinese_province").isNotNull())
        .groupBy(F.col("customer_key").alias("_ckey"), "chinese_province")
        .agg(F.count("*").alias("listings"))
    )
    pairs = buyer_days.join(places, buyer_days["customer_key"].eqNullSafe(places["_ckey"]), "inner")
    amount = F.coalesce(F.sum(F.col("_amount") * F.col("listings")), F.lit(0).cast("decimal(38,4)"))
    return pairs.groupBy("create_date", "chinese_province").agg(
        money(amount).alias("sum_amount"), F.count("customer_key").alias("sum_order")
    )


def sales_by_place_at_order_day(lines: DataFrame, places: DataFrame, calendar: DataFrame) -> DataFrame:
    """Orders, buyers and revenue per calendar day and place, each line counted once,
    where its buyer lived on the order day.

    Of a customer's places the one with the latest ``valid_from`` on or before
    the order day holds, then the greatest ``listing_id``; a missing
    ``valid_from`` comes before every day. Lines without such a place, or
    without a buyer, have NULL places, so a day's revenue adds up to the daily
    report's.

    The place is looked up once per buyer and day, among the periods between the
    dates of a customer's places, of which one at most holds a day. Lines meet it
    by buyer and day, so the wholesale account's lines spread over its order days.
    As a buyer has one place a day, they count at their first order of the day,
    and buyers add up over orders. Numbers stand for the names of places until
    all is summed.
    """
    dated = lines.join(F.broadcast(calendar.select("create_date").distinct()), "create_date", "left_semi")
    order_lines = dated.groupBy("create_date", "customer_key", "sales_order_key").agg(
        F.sum("unit_price").alias("_amount")
    )
    buyer_days = (
        dated.where(F.col("customer_key").isNotNull())
        .groupBy("customer_key", "create_date")
        .agg(F.min("sales_order_key").alias("_first_order"))
    )
    listed = places.where(F.col("customer_key").isNotNull()).select(
        F.col("customer_key").alias("_ckey"),
        F.coalesce("valid_from", F.lit("0001-01-01").cast("date")).alias("_from"),
        "listing_id",
        F.coalesce(*PLACE_COLUMNS).isNotNull().alias("_has_name"),
        F.struct(*PLACE_COLUMNS).alias("_names"),
    )
    listed, names = numbered_texts(listed, ["_names"], "place")
    until = F.lead("_from").over(Window.partitionBy("_ckey").orderBy("_from", "listing_id"))
    # A place without any name counts as none.
    place = F.when(F.col("_has_name"), F.col("place")).alias("place")
    periods = listed.select("_ckey", "_from", until.alias("_until"), place)
    lived_there = (
        (F.col("customer_key") == F.col("_ckey"))
        & (F.col("_from") <= F.col("create_date"))
        & (F.col("_until").isNull() | (F.col("create_date") < F.col("_until")))
    )
    held = buyer_days.join(periods, lived_there, "left").select("customer_key", "create_date", "_first_order", "place")
    new_buyer = F.col("customer_key").isNotNull() & F.col("sales_order_key").eqNullSafe(F.col("_first_order"))
    return (
        order_lines.join(held, ["customer_key", "create_date"], "left")
        .groupBy("create_date", "place", "sales_order_key")
        .agg(F.count_if(new_buyer).alias("_buyers"), revenue_total("_amount").alias("_amount"))
        .groupBy("create_date", "place")
        .agg(
            F.count("sales_order_key").alias("order_num"),
            F.sum("_buyers").alias("customer_num"),
            money(F.sum("_amount")).alias("sum_amount"),
        )
        .join(names, "place", "left")
        .select("create_date", "_names.*", "order_num", "customer_num", "sum_amount")
    )
