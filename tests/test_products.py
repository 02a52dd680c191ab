"""Stored lines under changes in any order, the product table, offers judged by
later purchases, and planted broken loads. All rows built here are made up."""

from __future__ import annotations

import datetime
import random
import re

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_dir
from tests.test_plans import plan_text
from tillroll.jobs import lines, products
from tillroll.plans import products as plans
from tillroll.plans import unusual
from tillroll.schemas import LINE_CHANGES, SALES
from tillroll.sources.tables import scan_calendar, scan_sales_lines

LOADED = datetime.datetime(2021, 5, 1)


def test_stored_lines_end_the_same_whatever_the_order_of_changes(spark, scratch_dir):
    draw = random.Random(3)
    rows = []
    for change_id in range(300):
        order = draw.choice([1, 2, 3, 5_000_000])  # the last one is alone in its range
        name = draw.choice([None, " a ", "B"])
        cancelled = int(draw.random() < 0.4)
        rows.append((change_id, order, draw.randrange(4), draw.randrange(5), cancelled, None, 7, name, "s", "c", None, LOADED))
    rows.append((900, 5_000_000, 0, 9, 1, None, 7, "x", "s", "c", None, LOADED))
    rows += [(901 + n, 5_000_000, n, 9, 1, None, 7, "x", "s", "c", None, LOADED) for n in range(1, 4)]
    newest = {}
    for row in sorted(rows, key=lambda r: (r[3], r[0])):
        newest[row[1], row[2]] = row
    want = [(*key, *row[5:11]) for key, row in newest.items() if not row[4]]
    for turn in range(2):
        draw.shuffle(rows)
        path = f"{scratch_dir}/lines-{turn}"
        for at, portion in enumerate([rows[:150], rows[150:], rows[:40]]):
            changes = spark.createDataFrame(portion, LINE_CHANGES)
            lines.apply_line_changes(changes, path, f"{scratch_dir}/staging-{turn}-{at}")
        assert_same_rows(spark_rows(lines.read_current_lines(spark, path)), want)


def test_every_spelling_leads_to_its_product(spark, scratch_dir):
    names = ["Red  Bike", "red bike ", "Red Bike|with a note", "Red Bike", "RED BIKE", None, " |x", "Cap"]
    rows = [(i, None, 1, name, "s　", " ", None, LOADED) for i, name in enumerate(names)]
    frame = spark.createDataFrame(rows, SALES)
    found = plans.product_dimension(frame)
    assert_same_rows(
        spark_rows(found), [("Red Bike", "s", None, 5, 5, None, None), ("Cap", "s", None, 1, 1, None, None)]
    )
    spelled = dict(spark_rows(plans.product_spellings(frame, found)))
    assert spelled == {name: "Red Bike" for name in names[:5]} | {"Cap": "Cap"}


def test_offers_equal_a_ranking_of_all_products(spark, scratch_dir):
    draw = random.Random(4)
    pairs = {(b, f"p{int(draw.random() ** 2 * 40):02d}") for b in range(60) for _ in range(draw.randrange(1, 30))}
    pairs |= {(99, f"p{i:02d}") for i in range(36)}  # hardly anything is left to offer
    bought = [(b, p, f"k{int(p[1:]) % 3}", 1) for b, p in sorted(pairs)]
    frame = spark.createDataFrame(bought, "customer_key long, english_product_name string, kind string, n long")
    own, every = {}, sorted({p for _, p in pairs})
    for buyer, product in pairs:
        own.setdefault(buyer, set()).add(product)
    kinds = [f"k{i}" for i in range(3)]
    taste = {b: max(kinds, key=lambda k: (sum(f"k{int(p[1:]) % 3}" == k for p in ps), k)) for b, ps in own.items()}
    want = []
    for buyer in own:
        def score(product, group=taste[buyer]):
            fans = [b for b in own if product in own[b]]
            return sum(taste[b] == group for b in fans) + plans.PRIOR_BUYERS * len(fans) / len(own)

        ranked = sorted((p for p in every if p not in own[buyer]), key=lambda p: (-round(score(p), 9), p))
        want += [(buyer, p, rank) for rank, p in enumerate(ranked[:10], 1)]
    assert_same_rows(spark_rows(plans.recommend_products(frame, f"{scratch_dir}/ranked")), want)


def test_offers_are_chosen_where_the_buyer_is(spark, scratch_dir):
    bought = [(buyer, f"p{buyer * n % 7}", "k", 1) for buyer in range(9) for n in range(1, 3)]
    frame = spark.createDataFrame(bought, "customer_key long, english_product_name string, kind string, n long")
    plan = plan_text(plans.recommend_products(frame.distinct(), f"{scratch_dir}/ranked"))
    carried = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    assert any("own#" in columns for columns in carried)
    assert not any("customer_key#" in columns and "score#" in columns for columns in carried)


def test_offers_hit_later_purchases_about_as_often_as_best_sellers(spark):
    folder, as_of = data_dir("sf0.1"), "2021-06-15"
    sold = scan_sales_lines(spark, folder).where("customer_key IS NOT NULL AND english_product_name IS NOT NULL")
    later = sold.where("create_date BETWEEN '2021-06-16' AND '2021-07-15'")
    pair = ["customer_key", "english_product_name"]
    later = later.select(*pair).distinct().cache()
    offers = products.recommend_products(spark, folder, as_of).cache()
    bought = plans.purchased_products(sold, scan_calendar(spark, folder), as_of).cache()
    assert offers.join(bought, pair, "left_semi").count() == 0
    assert offers.select("customer_key").distinct().count() == bought.select("customer_key").distinct().count()
    best = bought.groupBy("english_product_name").count().orderBy(F.desc("count"), "english_product_name").limit(400)
    # The test's own check: every buyer with every best-seller, at a small size.
    chosen = later.select("customer_key").distinct().join(bought, "customer_key", "left_semi").crossJoin(best)
    rank = F.row_number().over(Window.partitionBy("customer_key").orderBy(F.desc("count"), "english_product_name"))
    simple = chosen.join(bought, pair, "left_anti").withColumn("rank", rank).where("rank <= 10")
    hits, simple_hits = (frame.join(later, pair, "left_semi").count() for frame in (offers, simple))
    assert hits >= 0.9 * simple_hits > 0


def test_broken_loads_stand_out_and_yearly_events_do_not(spark):
    draw = random.Random(5)
    first, rows = datetime.date(2019, 1, 1), []
    for i in range(800):
        day = first + datetime.timedelta(days=i)
        sold = (100 + i / 8) * (1.5 if day.weekday() > 4 else 1) * draw.uniform(0.9, 1.1)
        sold *= 4 if (day.month, day.day) == (11, 11) else 1
        sold *= {600: 0.3, 640: 0.0, 660: 3}.get(i, 1)
        rows.append(("category", "bikes", day, float(int(sold)), sold * 10))
    days = spark.createDataFrame(rows, "level string, name string, create_date date, line_num double, amount double")
    found = {(r.create_date, r.measure, r.direction) for r in unusual.unusual_sales_days(days).collect()}
    planted = {600: "low", 640: "low", 660: "high"}
    want = {(first + datetime.timedelta(days=i), m, d) for i, d in planted.items() for m in ("line_num", "amount")}
    # The first such event cannot be known as a yearly one.
    want |= {(datetime.date(2019, 11, 11), m, "high") for m in ("line_num", "amount")}
    assert found == want


def test_names_are_cleaned_once_per_spelling(spark):
    lines = scan_sales_lines(spark, data_dir("sf0.001"))
    known = spark.createDataFrame([("Bike",)], "product_name string")
    for df in [plans.product_dimension(lines), plans.product_spellings(lines, known)]:
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        # What is done to single lines stands last before their table.
        lines_only = plan[: plan.index("Relation [sales_order_key")].rpartition("Project [")[2]
        assert "english_product_name" in lines_only
        assert "regexp_replace" not in lines_only
