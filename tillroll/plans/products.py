"""The product table that the sales lines imply, and offers of products to buyers."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.places import copied_if_few
from tillroll.plans.register import WHITE_SPACE, trimmed
from tillroll.sinks.files import snapshot


def clean_product_name(name: Column | str) -> Column:
    """The name without its note, which follows the first '|', and with single spaces only."""
    return F.btrim(F.regexp_replace(F.substring_index(name, "|", 1), f"[{WHITE_SPACE}]+", " "))


def _product(name: str) -> Column:
    """What all spellings of a product share: its clean name, A to Z in lower case."""
    return F.translate(name, ascii_uppercase, ascii_lowercase)


def product_dimension(lines: DataFrame) -> DataFrame:
    """Each product once, under its most frequent name, subcategory and category.

    Ties go to the first value in code-point order. Lines are counted as they
    are stored before any text is cleaned, so a best-seller is a few rows by then.
    """
    stored = lines.groupBy("english_product_name", "cpzl_zw", "cplb_zw").agg(
        F.count("*").alias("n"), F.min("create_date").alias("first"), F.max("create_date").alias("last")
    )
    cleaned = stored.select(
        "n",
        "first",
        "last",
        F.col("english_product_name").alias("spelling"),
        clean_product_name("english_product_name").alias("name"),
        trimmed("cpzl_zw").alias("subcategory"),
        trimmed("cplb_zw").alias("category"),
    )
    kinds = ["spelling", "name", "subcategory", "category"]
    values = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("value")) for kind in kinds])
    counted = (
        cleaned.select("n", "first", "last", _product("name").alias("product"), F.inline(values))
        .where("value <> ''")
        .groupBy("product", "kind", "value")
        .agg(F.sum("n").alias("n"), F.min("first").alias("first"), F.max("last").alias("last"))
    )

    def usual(kind: str) -> Column:
        return F.min_by("value", F.when(F.col("kind") == kind, F.struct(-F.col("n"), "value")))

    return (
        counted.groupBy("product")
        .agg(
            usual("name").alias("product_name"),
            usual("subcategory").alias("cpzl_zw"),
            usual("category").alias("cplb_zw"),
            F.count_if(F.col("kind") == "spelling").alias("spellings"),
            F.sum(F.when(F.col("kind") == "spelling", F.col("n"))).alias("line_num"),
            F.min("first").alias("first_day"),
            F.max("last").alias("last_day"),
        )
        # Dropped only here, since Spark would move an earlier filter, with its
        # cleaning of names, to the single lines.
        .where("product_name IS NOT NULL")
        .drop("product")
    )


def product_spellings(lines: DataFrame, products: DataFrame) -> DataFrame:
    """(english_product_name, product_name): the product of every stored spelling."""
    spellings = lines.select("english_product_name").distinct()
    named = products.select(_product("product_name").alias("_product"), "product_name")
    return (
        # Never NULL, so that Spark has no reason to clean the single lines' names.
        spellings.withColumn("_product", F.coalesce(_product(clean_product_name("english_product_name")), F.lit("")))
        .join(named, "_product")
        .select("english_product_name", "product_name")
    )


def numbered(rows: DataFrame, order: list[Column], path: str) -> DataFrame:
    """The rows with their place in ``order``, from 1, as ``number``.

    They are cut into ranges and stored at ``path``, so that no task sorts all
    of them. ``order`` must leave no ties.
    """
    cut = snapshot(rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), path)
    so_far = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # One row per range, that is per task.
    sizes = cut.groupBy("_range").agg(F.count("*").alias("_n"))
    sizes = sizes.select("_range", (F.sum("_n").over(so_far) - F.col("_n")).alias("_before"))
    within = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return (
        cut.join(F.broadcast(sizes), "_range")
        .withColumn("number", F.col("_before") + within)
        .drop("_range", "_before")
    )


# Places looked up per task, so that a task's memory doesn't grow with the table.
PLACES_PER_TASK = 1_000_000
# The taste of all buyers weighs as much as this many buyers of the same group.
PRIOR_BUYERS = 50


def purchased_products(lines: DataFrame, calendar: DataFrame, as_of: str) -> DataFrame:
    """(customer_key, english_product_name, kind, n): what each known buyer bought on
    calendar days up to ``as_of``, with its subcategory and number of lines."""
    return (
        lines.where("customer_key IS NOT NULL AND english_product_name IS NOT NULL")
        .where(F.col("create_date") <= F.lit(as_of).cast("date"))
        .join(F.broadcast(calendar.select("create_date").distinct()), "create_date", "left_semi")
        .groupBy("customer_key", "english_product_name")
        .agg(F.coalesce(F.max("cpzl_zw"), F.lit("")).alias("kind"), F.count("*").alias("n"))
    )


def recommend_products(bought: DataFrame, path: str, offers: int = 10) -> DataFrame:
    """For every buyer the ``offers`` likeliest of the products not yet bought, ranked.

    Buyers form groups by the subcategory they buy most. A product scores by its
    buyers within the group, drawn towards its share of all buyers. Both the
    group's products and all products stand in ranked lists; a buyer of k
    products needs only the first k + ``offers`` places of either, so the work
    grows with the purchases, not with buyers times products.

    ``bought`` is read several times: pass a stored table, as
    ``purchased_products`` gives it. Ranked lists are stored at ``path``. Products
    have numbers in the order of their names until the offers are chosen, so
    that what is kept per buyer is small.
    """
    names = numbered(bought.select("english_product_name").distinct(), [F.asc("english_product_name")], f"{path}-names")
    names = copied_if_few(names.withColumnRenamed("number", "product"))
    bought = bought.join(names, "english_product_name").drop("english_product_name")
    tastes = bought.groupBy("customer_key", "kind").agg(F.sum("n").alias("n"), F.collect_list("product").alias("own"))
    buyers = tastes.groupBy("customer_key").agg(
        F.max_by("kind", F.struct("n", "kind")).alias("taste"), F.flatten(F.collect_list("own")).alias("own")
    )
    total, products = buyers.select(F.count("*"), F.sum(F.size("own"))).first()
    overall = bought.groupBy("product").agg((PRIOR_BUYERS * F.count("*") / total).alias("prior"))
    groups = (
        buyers.select("taste", F.explode("own").alias("product"))
        .groupBy("taste", "product")
        .agg(F.count("*").alias("own"))
        .join(overall, "product")
        .select("taste", "product", (F.col("own") + F.col("prior")).alias("score"))
    )
    everyone = overall.select(F.lit(None).cast("string").alias("taste"), "product", F.col("prior"))
    lists = groups.unionAll(everyone)
    order = [F.asc("taste"), F.desc("score"), F.asc("product")]
    lists = numbered(lists, order, path)
    # Every buyer looks up the same first places, so they go to the buyers' tasks.
    lists = copied_if_few(lists)
    starts = lists.groupBy("taste").agg(F.min("number").alias("start"))

    # A buyer stays in one task from here on.
    tasks = 1 + 2 * ((products or 0) + offers * total) // PLACES_PER_TASK
    wanted = buyers.repartition(tasks, "customer_key").select(
        "customer_key", "own", F.explode(F.array("taste", F.lit(None).cast("string"))).alias("taste")
    )
    wanted = wanted.join(F.broadcast(starts), wanted["taste"].eqNullSafe(starts["taste"])).select(
        "customer_key",
        "own",
        wanted["taste"],
        F.explode(F.sequence("start", F.col("start") + F.size("own") + (offers - 1))).alias("number"),
    )
    places = lists.select("number", F.col("taste").alias("_taste"), "product", "score")
    chances = (
        wanted.join(places, "number")
        .where(F.col("taste").eqNullSafe(F.col("_taste")))  # a short list ends before
        .where(~F.array_contains("own", F.col("product")))
        .groupBy("customer_key", "product")
        .agg(F.max("score").alias("score"))
    )
    best = Window.partitionBy("customer_key").orderBy(F.desc("score"), "product")
    return (
        chances.withColumn("product_rank", F.row_number().over(best))
        .where(F.col("product_rank") <= offers)
        .join(names, "product")
        .select("customer_key", "english_product_name", "product_rank")
    )
