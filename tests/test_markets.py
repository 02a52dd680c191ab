"""Territory views, buyer acquisition and the load-delay profile on small rows built here, with
odd rows (NULL buyers and days, a buyer listed twice, a gap month, a line
loaded before its order day), checked against a brute-force count in Python."""

from __future__ import annotations

import datetime
from collections import defaultdict
from decimal import Decimal

from tests.compare import assert_same_rows, spark_rows
from tillroll.plans.buyers import new_and_returning_buyers
from tillroll.plans.markets import buyer_retention_by_month, category_share_by_territory, product_year_over_year
from tillroll.plans.quality import load_delay_profile
from tillroll.schemas import CALENDAR, CUSTOMERS, SALES

D = datetime.date
T = datetime.datetime


def _line(key, day, customer, category, price, loaded=None):
    loaded = loaded or (T.combine(day, datetime.time(3)) if day else T(2021, 6, 15, 3))
    return (key, day, customer, "p", "sub", category, Decimal(price) if price is not None else None, loaded)


def _calendar(spark, days, month_days):
    rows = [(d, 0, 0, 0, 0, 1 if d in month_days else 0, 0) for d in days]
    return spark.createDataFrame(rows, CALENDAR)


def test_buyer_retention_counts_buyers_who_return_the_next_month(spark):
    days = [D(2021, m, 1) + datetime.timedelta(days=i) for m in (1, 2, 3, 4) for i in range(3)]
    lines = spark.createDataFrame(
        [
            _line(1, D(2021, 1, 1), 10, "a", "5"),
            _line(2, D(2021, 1, 2), 10, "a", "5"),  # same buyer twice in January
            _line(3, D(2021, 2, 1), 10, "a", "5"),
            _line(4, D(2021, 1, 1), 20, "a", "5"),
            _line(5, D(2021, 3, 1), 20, "a", "5"),  # skips February: not retained
            _line(6, D(2021, 1, 3), None, "a", "5"),  # unknown buyer
            _line(7, None, 30, "a", "5"),  # no order day
            _line(8, D(2021, 2, 2), 30, "a", "5"),
            _line(9, D(2021, 3, 2), 30, "a", "5"),
            _line(10, D(2021, 5, 20), 30, "a", "5"),  # outside the calendar
            _line(11, D(2021, 1, 1), 40, "a", "5"),  # buyer not in the register
        ],
        SALES,
    )
    customers = spark.createDataFrame(
        [
            (10, None, "north", "p1", "c1"),
            (20, None, "north", "p1", "c1"),
            (20, None, "south", "p2", "c2"),  # listed in two territories
            (30, None, "south", "p2", "c2"),
            (30, None, "south", "p2", "c3"),  # same territory twice
            (None, None, "north", "p1", "c1"),
        ],
        CUSTOMERS,
    )
    got = buyer_retention_by_month(lines, customers, _calendar(spark, days, []))

    calendar_days = set(days)
    active = {(c, d.replace(day=1)) for (_, d, c, *_rest) in lines.collect() if c is not None and d in calendar_days}
    territories = defaultdict(set)
    for key, _, territory, _, _ in customers.collect():
        if key is not None:
            territories[key].add(territory)
    want = defaultdict(lambda: [0, 0])
    for customer, month in active:
        following = (month.replace(day=28) + datetime.timedelta(days=4)).replace(day=1)
        for territory in territories.get(customer, ()):
            want[(month, territory)][0] += 1
            want[(month, territory)][1] += (customer, following) in active
    # April is not over in this calendar, so nobody can tell yet who came back in it.
    expected = [(m, t, b, *((r, r / b) if m < D(2021, 3, 1) else (None, None))) for (m, t), (b, r) in want.items()]
    assert_same_rows(spark_rows(got), expected)


def test_category_share_compares_this_month_with_a_year_earlier(spark):
    month = [D(2021, 6, 1), D(2021, 6, 2)]
    prior = [d - datetime.timedelta(days=365) for d in month]
    lines = spark.createDataFrame(
        [
            _line(1, month[0], 10, "bikes", "30"),
            _line(2, month[1], 10, "helmets", "10"),
            _line(3, month[0], 20, "bikes", "60"),
            _line(4, prior[0], 10, "bikes", "20"),
            _line(5, prior[1], None, "helmets", "5"),  # NULL buyer matches the NULL register row
            _line(6, month[0], 10, None, "99"),  # no category
            _line(7, month[0], 10, "helmets", None),  # no price
            _line(8, D(2021, 5, 1), 10, "bikes", "1000"),  # in neither period
        ],
        SALES,
    )
    customers = spark.createDataFrame(
        [
            (10, None, "north", "p", "c"),
            (20, None, "north", "p", "c"),
            (20, None, "north", "p", "d"),  # listed twice: its revenue counts twice
            (None, None, "south", "p", "c"),
        ],
        CUSTOMERS,
    )
    got = category_share_by_territory(lines, customers, _calendar(spark, month + prior, month))
    north_now = 30 + 10 + 2 * 60
    expected = [
        ("north", "bikes", 150.0, 150 / north_now, 20.0, 1.0, 150 / north_now - 1.0),
        ("north", "helmets", 10.0, 10 / north_now, 0.0, 0.0, 10 / north_now),
        ("south", "helmets", 0.0, None, 5.0, 1.0, None),
    ]
    assert_same_rows(spark_rows(got), expected)


def test_load_delay_profile_bands(spark):
    day = D(2021, 6, 1)

    def loaded(days):
        return T.combine(day + datetime.timedelta(days=days), datetime.time(23, 59))

    lines = spark.createDataFrame(
        [
            _line(1, day, 1, "a", "1", loaded(0)),
            _line(2, day, 1, "a", "1", loaded(1)),
            _line(3, day, 1, "a", "1", loaded(2)),
            _line(4, day, 1, "a", "1", loaded(7)),
            _line(5, day, 1, "a", "1", loaded(8)),
            _line(6, day, 1, "a", "1", loaded(60)),
            _line(7, day, 1, "a", "1", loaded(61)),
            _line(8, day, 1, "a", "1", loaded(-1)),  # loaded before its order day
            _line(8, day, 1, "a", "1", loaded(-1)),  # the same line stored twice
            _line(9, None, 1, "a", "1", loaded(0)),  # no order day
        ],
        SALES,
    )
    got = load_delay_profile(lines)
    assert_same_rows(spark_rows(got), [(day, 9, 2, 1, 1, 2, 2, 1, 61)])


def test_new_buyers_are_counted_on_their_first_order_day_only(spark):
    days = [D(2021, 6, 1), D(2021, 6, 2), D(2021, 6, 3)]
    lines = spark.createDataFrame(
        [
            _line(1, D(2021, 5, 1), 10, "a", "1"),  # first seen before the calendar starts
            _line(2, days[0], 10, "a", "2"),
            _line(3, days[0], 20, "a", "3"),
            _line(4, days[0], 20, "a", "4"),  # a second line on the first day
            _line(5, days[1], 20, "a", "5"),
            _line(6, days[1], 30, "a", None),  # first day with no price
            _line(7, days[1], None, "a", "7"),  # no buyer: revenue only
            _line(8, None, 40, "a", "8"),  # no order day
            _line(9, days[2], 40, "a", "9"),
        ],
        SALES,
    )
    got = new_and_returning_buyers(lines, _calendar(spark, days, []))
    expected = [
        (days[0], 9.0, 2, 1, 1, 7.0),
        (days[1], 12.0, 2, 1, 1, 0.0),
        (days[2], 9.0, 1, 1, 0, 9.0),
    ]
    assert_same_rows(spark_rows(got), expected)


def test_product_year_over_year_ranks_within_each_category(spark):
    month = [D(2021, 6, 1)]
    prior = [D(2020, 6, 1)]
    rows = [
        ("bikes", "road", month[0], "50"),
        ("bikes", "road", prior[0], "25"),
        ("bikes", "city", month[0], "50"),  # ties with road: ranked by name
        ("bikes", "kids", prior[0], "40"),  # sold only a year earlier
        ("bikes", None, month[0], "99"),  # no product
        ("helmets", "open", month[0], None),  # no price
        ("helmets", "open", D(2021, 5, 1), "7"),  # in neither period
    ]
    lines = spark.createDataFrame(
        [(i, day, 1, product, "sub", category, Decimal(p) if p else None, T(2021, 6, 2))
         for i, (category, product, day, p) in enumerate(rows)],
        SALES,
    )
    got = product_year_over_year(lines, _calendar(spark, month + prior, month))
    expected = [
        ("bikes", "city", 50.0, 0.0, None, 1, 3),
        ("bikes", "road", 50.0, 25.0, 1.0, 2, 2),
        ("bikes", "kids", 0.0, 40.0, -1.0, 3, 1),
        ("helmets", "open", 0.0, 0.0, None, 1, 1),
    ]
    assert_same_rows(spark_rows(got), expected)
