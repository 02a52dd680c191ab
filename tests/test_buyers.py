"""Buyer reports on small rows built here against recounts in Python, learned
chances on the days that followed the reporting day, and plans at scale."""

from __future__ import annotations

import datetime
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_dir
from tillroll.jobs import buyers as jobs
from tillroll.plans import baskets, buyers
from tillroll.schemas import CALENDAR, SALES
from tillroll.sources.tables import scan_calendar, scan_sales_lines

D = datetime.date
DAYS = [D(2021, 1, 1) + datetime.timedelta(days=i) for i in range(90) if i != 40]  # one day is missing


def calendar(spark):
    return spark.createDataFrame([(day, 0, 0, 0, 0, 0, 0) for day in DAYS], CALENDAR)


def made_up_lines(spark, number: int = 600):
    draw = random.Random(8)
    loaded = datetime.datetime(2021, 5, 1)
    rows = []
    for i in range(number):
        day = draw.choice([None, D(2020, 12, 30), D(2021, 2, 10), D(2021, 4, 9)] + DAYS * 2)
        buyer = draw.choice([None, 1, 1, 1] + list(range(2, 40)))
        price = draw.choice([None, Decimal("0"), Decimal("-3.5"), Decimal("12.25"), Decimal(i)])
        rows.append((i // 2, day, buyer, f"p{draw.randrange(5)}", "s", "c", price, loaded))
    return spark.createDataFrame(rows + rows[:50], SALES)  # some lines are stored twice


def test_active_buyers_equal_a_recount_of_every_window(spark):
    lines = made_up_lines(spark)
    bought = {(r.create_date, r.customer_key) for r in lines.collect() if r.customer_key and r.create_date in DAYS}

    def active(day, length):
        start = day - datetime.timedelta(days=length)
        return len({buyer for d, buyer in bought if start < d <= day})

    got = buyers.rolling_active_buyers(lines, calendar(spark))
    assert_same_rows(spark_rows(got), [(d, active(d, 1), active(d, 7), active(d, 30)) for d in DAYS])


def test_active_buyers_are_zero_without_lines(spark):
    got = buyers.rolling_active_buyers(spark.createDataFrame([], SALES), calendar(spark))
    assert_same_rows(spark_rows(got), [(d, 0, 0, 0) for d in DAYS])


def test_equal_values_share_a_score(spark):
    rows = [(i, 10, 1 if i < 30 else i, Decimal(i % 4)) for i in range(50)]
    totals = spark.createDataFrame(
        rows, "customer_key long, days_since_order int, order_num long, amount decimal(28,4)"
    )

    def score(values, own):
        return 1 + 5 * sum(v < own for v in values) // len(values)

    want = [
        (k, days, n, float(a), 1, score([r[2] for r in rows], n), score([r[3] for r in rows], a))
        for k, days, n, a in rows
    ]
    assert_same_rows(spark_rows(buyers.buyer_value_scores(totals)), want)


def test_scores_never_sort_all_buyers_in_one_task(spark):
    plan = jobs.buyer_value_scores(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    unpartitioned = [line for line in plan.splitlines() if "Window [" in line and "], [" not in line]
    # What is ranked without a partition is one row per piece.
    assert all("piece" in line and "value" not in line for line in unpartitioned)


def test_one_very_large_order_is_paired_in_blocks(spark):
    products = [f"p{i:03}" for i in range(50)]
    held = spark.createDataFrame([(1, products), (2, products[:3]), (None, products[:1])],
                                 "sales_order_key long, products array<string>")
    got = baskets.product_pairs(held, block=7).groupBy("product_a", "product_b").count()
    want = [(a, b, 1 + (b < "p003")) for a in products for b in products if a < b]
    assert_same_rows(spark_rows(got), want)


AS_OF = "2021-06-15"


@pytest.fixture(scope="module")
def chances(spark):
    """Each buyer's chance next to whether they bought in the 30 days that followed."""
    tables_dir = data_dir("sf0.1")
    after = (
        scan_sales_lines(spark, tables_dir)
        .where((F.col("create_date") > AS_OF) & (F.col("create_date") <= "2021-07-15"))
        .select("customer_key", F.lit(1).alias("bought"))
        .distinct()
    )
    scored = jobs.repurchase_likelihood(spark, tables_dir).join(after, "customer_key", "left")
    return scored.fillna(0, ["bought"]).toPandas()


def test_chances_order_buyers_better_than_luck(chances):
    assert chances.buy_probability.between(0, 1).all() and chances.customer_key.is_unique
    rank = chances.buy_probability.rank()
    yes, no = (chances.bought == 1).sum(), (chances.bought == 0).sum()
    assert (rank[chances.bought == 1].sum() - yes * (yes + 1) / 2) / (yes * no) > 0.7


def test_chances_are_closer_than_the_true_share(chances):
    error = ((chances.buy_probability - chances.bought) ** 2).mean()
    assert error < 0.95 * ((chances.bought.mean() - chances.bought) ** 2).mean()


def test_later_lines_change_no_chance(spark):
    tables_dir = data_dir("sf0.01")
    lines, days = scan_sales_lines(spark, tables_dir), scan_calendar(spark, tables_dir)
    as_of = "2021-03-15"  # the calendar goes on after it
    whole = buyers.repurchase_likelihood(lines, days, as_of)
    known = buyers.repurchase_likelihood(lines.where(F.col("create_date") <= as_of), days, as_of)
    assert_same_rows(spark_rows(whole), spark_rows(known))
    assert whole.count() > 1000


def test_chances_without_any_past_are_even(spark):
    line = [(1, D(2021, 3, 1), 5, "p", "s", "c", None, None)]
    got = buyers.repurchase_likelihood(spark.createDataFrame(line, SALES), calendar(spark), "2021-03-01")
    assert spark_rows(got) == [(5, 0.5)]
