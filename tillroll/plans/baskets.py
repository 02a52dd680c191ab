"""Products bought together in one order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Products of an order that are paired in one go; larger orders are cut into
# blocks of this size, and their pairs of blocks go to different tasks.
PAIRED_PRODUCTS = 256


def product_pairs(baskets: DataFrame, block: int = PAIRED_PRODUCTS) -> DataFrame:
    """Every pair of different products in each basket, once, as (product_a, product_b).

    ``baskets`` has sales_order_key and ``products``, a sorted array without
    repeats. What one row yields is bounded by ``block`` squared.
    """
    blocks = F.ceil(F.size("products") / F.lit(block)).cast("int")
    cells = (
        baskets.withColumn("i", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumn("j", F.explode(F.sequence(F.col("i"), blocks - 1)))
        .select(
            "sales_order_key",
            "i",
            "j",
            (blocks > 1).alias("large"),
            F.slice("products", F.col("i") * block + 1, F.lit(block)).alias("first"),
            F.slice("products", F.col("j") * block + 1, F.lit(block)).alias("second"),
        )
    )
    spread = cells.where("large").repartition("sales_order_key", "i", "j")
    return (
        cells.where("NOT large")
        .unionAll(spread)
        .select(F.explode("first").alias("product_a"), "second")
        .select("product_a", F.explode(F.expr("filter(second, p -> p > product_a)")).alias("product_b"))
    )


def products_bought_together(lines: DataFrame) -> DataFrame:
    """Each pair of products that some order holds together: in how many orders, in
    how many each, and the lift, how many times more often than by chance.

    An order holds a product once however many lines name it, and product
    names are compared exactly. Rare pairs are included. The lines are reduced
    to one array of products per order, bounded by the product range; pairs
    are counted in each task before they are shuffled.
    """
    baskets = (
        lines.where(F.col("english_product_name").isNotNull())
        .groupBy("sales_order_key")
        .agg(F.sort_array(F.collect_set("english_product_name")).alias("products"))
    )
    pairs = product_pairs(baskets).groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together"))
    orders = baskets.select(F.explode("products").alias("product")).groupBy("product").count()
    total = baskets.select(F.count("*")).scalar()

    def orders_with(side: str) -> DataFrame:
        return orders.select(F.col("product").alias(f"product_{side}"), F.col("count").alias(f"orders_{side}"))

    lift = F.col("orders_together").cast("double") * total / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return (
        pairs.join(orders_with("a"), "product_a")
        .join(orders_with("b"), "product_b")
        .select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))
    )
