"""The core reports on a few rows, made up here, whose results were worked out by hand."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, spark_rows
from tillroll.plans import calendar as calendar_plans
from tillroll.plans import daily, markets, quality, register, stored
from tillroll.schemas import CUSTOMER_PLACES, CUSTOMERS, DAILY_REPORT_STORED, SALES

D = datetime.date
START, AS_OF = "2019-01-01", "2020-05-15"
TOURER, VISOR = ("Tourer", "Road", "Bikes"), ("Visor", "Helmets", "Accessories")

# Order, day, buyer, product, price.
LINES = [
    (1, "2019-03-01", 1, TOURER, 100), (2, "2019-04-11", 2, TOURER, 50), (3, "2019-05-03", 1, TOURER, 200),
    (4, "2019-05-10", 2, TOURER, 400), (5, "2019-05-15", 1, TOURER, 80), (6, "2019-05-16", 2, TOURER, 100),
    (7, "2020-02-29", 1, TOURER, 150), (8, "2020-04-10", 2, TOURER, None), (9, "2020-04-11", 2, TOURER, 0),
    (10, "2020-05-02", 1, TOURER, 100), (11, "2020-05-14", 2, TOURER, 120), (12, "2020-05-15", 1, TOURER, 60),
    (12, "2020-05-15", 1, TOURER, 40), (13, "2020-05-15", 1, TOURER, 50), (14, "2020-05-15", 9, TOURER, 30),
    (15, "2020-05-15", 3, VISOR, 20), (16, "2020-05-15", 2, VISOR, 40), (17, "2020-05-16", 1, TOURER, 70),
    (18, None, 1, TOURER, 10),
]
PLACES = [(1, "华东", "浙江", "杭州"), (2, "华南", "广东", "深圳"), (3, "华北", "河北", None)]


def sales(spark, lines=LINES):
    rows = [
        (order, D.fromisoformat(day) if day else None, buyer, *product, None if price is None else Decimal(price), None)
        for order, day, buyer, product, price in lines
    ]
    return spark.createDataFrame(rows, SALES)


def customers(spark, places=PLACES):
    return spark.createDataFrame([(key, None, *place) for key, *place in places], CUSTOMERS)


def calendar(spark):
    return calendar_plans.calendar_flags(spark, START, AS_OF)


def test_daily_report(spark):
    got = daily.daily_report(sales(spark), calendar(spark))
    want = [
        ("2019-03-01", 100, 1, 100, 0), ("2019-04-11", 50, 1, 50, -0.5), ("2019-05-03", 200, 1, 200, 3),
        ("2019-05-10", 400, 1, 400, 1), ("2019-05-15", 80, 1, 80, -0.8), ("2019-05-16", 100, 1, 100, 0.25),
        ("2020-02-29", 150, 1, 150, 0.5), ("2020-04-10", 0, 1, 0, -1), ("2020-04-11", 0, 1, 0, 0),
        ("2020-05-02", 100, 1, 100, None), ("2020-05-14", 120, 1, 120, 0.2), ("2020-05-15", 240, 4, 60, 1),
    ]
    columns = ["create_date", "sum_amount", "sum_order", "amount_div_order", "amount_diff"]
    assert_same_rows(spark_rows(got.select(*columns)), [(D.fromisoformat(d), *rest) for d, *rest in want])


MATRIX = [
    (1.4, 0.5, 0.210526, 0.069767, 0.150943, "amount"),
    (3, 0, 1, 1, 0.8, "order"),
    (-0.4, 0.5, -0.394737, -0.465116, -0.360587, "avg"),
]


def test_sales_by_place_follow_moves_and_keep_lines_without_a_place(spark):
    hangzhou, unnamed = ("华东", "浙江", "杭州"), (None, None, None)
    places = [
        (1, 1, None, *hangzhou), (2, 1, D(2020, 5, 10), "华南", "广东", "深圳"), (3, 1, D(2020, 5, 10), "华北", "河北", None),
        (4, 2, D(2020, 5, 15), *unnamed), (5, 2, D(2020, 1, 1), *hangzhou), (6, None, None, *hangzhou),
        (7, 3, D(2020, 5, 16), *hangzhou),
    ]
    lines = [
        (1, "2020-05-09", 1, TOURER, 5), (2, "2020-05-09", 2, TOURER, 6), (3, AS_OF, 1, TOURER, 1),
        (3, AS_OF, 1, TOURER, 1), (4, AS_OF, 1, VISOR, None), (5, AS_OF, 2, TOURER, 7), (5, AS_OF, 3, TOURER, 8),
        (5, AS_OF, None, TOURER, 9), (6, "2020-05-16", 1, TOURER, 1), (7, None, 1, TOURER, 1),
    ]
    listed = spark.createDataFrame(places, CUSTOMER_PLACES)
    got = markets.sales_by_place_at_order_day(sales(spark, lines), listed, calendar(spark))
    today = D.fromisoformat(AS_OF)
    want = [(D(2020, 5, 9), *hangzhou, 2, 2, 11), (today, "华北", "河北", None, 2, 1, 2), (today, *unnamed, 1, 2, 24)]
    assert_same_rows(spark_rows(got), want)
    nowhere = markets.sales_by_place_at_order_day(sales(spark, lines[:2]), listed.limit(0), calendar(spark))
    assert_same_rows(spark_rows(nowhere), [(D(2020, 5, 9), *unnamed, 2, 2, 11)])


def test_calendar_check_finds_each_kind_of_fault(spark):
    days = calendar_plans.calendar_flags(spark, "2020-05-10", AS_OF).withColumn("create_date", F.col("create_date").cast("string"))
    faulty = (
        days.where("create_date <> '2020-05-11'")
        .unionAll(days.where("create_date = '2020-05-12'"))
        .withColumn("is_today", F.when(F.col("create_date") == "2020-05-13", 1).otherwise(F.col("is_today")))
        .unionAll(days.limit(1).withColumn("create_date", F.lit("2020-05-32")))
        .unionAll(days.limit(1).withColumn("create_date", F.lit("2021-01-01")))
    )
    found = calendar_plans.calendar_flag_check(faulty, "2020-05-10", AS_OF).collect()
    kinds = {(r["create_date"] and r["create_date"].isoformat(), r["problem"]) for r in found}
    assert kinds >= {
        ("2020-05-11", "missing"), ("2020-05-12", "duplicate"), ("2020-05-13", "is_today"),
        (None, "unparseable"), ("2021-01-01", "extra"),
    }
    assert calendar_plans.calendar_flag_check(days, "2020-05-10", AS_OF).count() == 0


def test_profile_counts_what_is_not_null(spark):
    frame = spark.createDataFrame([(1, None), (2, "x"), (None, None)], "a int, b string")
    got = {tuple(r) for r in quality.profile_table("t", frame).collect()}
    assert got == {("t", "a", 1, "int", 3, 2), ("t", "b", 2, "string", 3, 1)}


def report_rows(spark, rows):
    """Stored rows given as day, revenue and buyers; the rest is empty."""
    empty = (None,) * (len(DAILY_REPORT_STORED.fields) - 3)
    return spark.createDataFrame([(*row, *empty) for row in rows], DAILY_REPORT_STORED)


def test_audit_finds_changed_repeated_and_absent_days(spark):
    lines = [(1, "2020-05-01", 1, TOURER, 10), (2, "2020-05-02", 2, TOURER, 20), (3, "2020-05-03", None, TOURER, 5)]
    kept = report_rows(spark, [
        ("2020-05-01 00:00:00", 10.0, 1), ("2020-05-02", 15.0, 2), ("2020-05-02", 15.0, 2),
        ("2020-05-04", 7.0, 1), ("unknown", 1.0, 1),
    ])
    day = [D(2020, 5, i) for i in range(1, 5)]
    assert_same_rows(spark_rows(stored.audit_stored_report(kept, sales(spark, lines), calendar(spark))), [
        (day[0], 10, 10, 0, 1, 1, 0), (day[1], 15, 20, -5, 2, 1, 1), (day[1], 15, 20, -5, 2, 1, 1),
        (day[2], None, 5, None, None, 0, None), (day[3], 7, None, None, 1, None, None),
        (None, 1, None, None, 1, None, None),
    ])


def test_restated_versions_are_compared_with_the_day_before(spark):
    kept = report_rows(spark, [
        ("2020-05-12", 100.0, 1), ("2020-05-12", 200.0, 1), ("2020-05-14", 100.0, 1), ("2020-05-14", 300.0, 1),
        ("2020-05-14", 300.0, 1), ("2020-05-20", 1.0, 1),
    ])
    got = stored.restate_stored_report(kept, calendar(spark))
    assert_same_rows(spark_rows(got.select("create_date", "sum_amount", "amount_diff", "is_yesterday", "versions")), [
        (D(2020, 5, 12), 100, 0, 0, 2), (D(2020, 5, 12), 200, 0, 0, 2),
        (D(2020, 5, 14), 100, -0.5, 1, 2), (D(2020, 5, 14), 300, 0.5, 1, 2),
    ])


WHITE_SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


def test_any_white_space_around_places_goes(spark):
    rows = [(1, None, f"{chr(c)}华东", f"{chr(c)}浙江省{chr(c)}", f"杭 州{chr(c)}{chr(c)}") for c in WHITE_SPACE]
    rows += [(1, None, "华东", "浙江", "杭 州"), (None, None, "", " 省", "​"), (2, None, None, "省省", "X市")]
    got = register.clean_customer_register(spark.createDataFrame(rows, CUSTOMERS))
    assert_same_rows(spark_rows(got), [
        (1, None, "华东", "浙江", "杭 州", len(WHITE_SPACE) + 1),
        (None, None, None, None, "​", 1),
        (2, None, None, "省", "X市", 1),
    ])
