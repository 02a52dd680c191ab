"""Keeping stored order lines current from the shop system's numbered changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import settings
from tillroll.jobs.quality import LOAD_WATERMARK
from tillroll.schemas import LINE_CHANGES
from tillroll.sinks.files import overwrite_partitions, path_exists, snapshot
from tillroll.sources.tables import scan_line_changes

LINE_KEYS = ["sales_order_key", "line_number"]
LINE_COLUMNS = [*LINE_KEYS, "create_date", "customer_key", "english_product_name", "cpzl_zw", "cplb_zw", "unit_price"]
# Order numbers that share a partition of the stored lines.
ORDERS_PER_PART = 1_000_000
PARTS = ["is_cancelled", "order_part"]


def newest_changes(changes: DataFrame) -> DataFrame:
    """The change of each line that holds: the greatest version, then the greatest change_id."""
    newest = F.max_by(F.struct(*LINE_CHANGES.names), F.struct("version", "change_id"))
    return changes.groupBy(*LINE_KEYS).agg(newest.alias("newest")).select("newest.*")


def apply_line_changes(changes: DataFrame, lines_path: str, staging_path: str) -> None:
    """Bring the lines stored at ``lines_path`` up to date with ``changes``.

    The table is partitioned by is_cancelled and by ranges of order numbers.
    A cancelled line moves to the cancelled side, where it keeps older versions
    that arrive late from bringing it back. Only the ranges that the changes
    touch are read and replaced. Changes may come in any order and again, also
    after a run that stopped half-way. One run at a time may write the table.
    """
    spark = changes.sparkSession
    part = F.expr(f"sales_order_key div {ORDERS_PER_PART}")
    arrived = snapshot(newest_changes(changes).withColumn("order_part", part), f"{staging_path}/arrived")
    # One number per touched range.
    touched = F.col("order_part").isin([r[0] for r in arrived.select("order_part").distinct().collect()])
    known = arrived
    if path_exists(spark, lines_path):
        known = known.unionByName(spark.read.schema(arrived.schema).parquet(lines_path).where(touched))
    merged = newest_changes(known).withColumn("order_part", part).hint("rebalance", *map(F.col, PARTS))
    overwrite_partitions(snapshot(merged, f"{staging_path}/merged"), lines_path, PARTS, touched)


def read_current_lines(spark: SparkSession, lines_path: str) -> DataFrame:
    """The stored lines that are not cancelled; no other partition is read."""
    stored = spark.read.schema(LINE_CHANGES).parquet(lines_path)
    return stored.where("is_cancelled = 0").select(*LINE_COLUMNS)


def current_sales_lines(
    spark: SparkSession, tables_dir: str, lines_path: str | None = None, watermark: str = LOAD_WATERMARK
) -> DataFrame:
    """Order lines as they stand now: resent lines once, corrected, without cancelled ones.

    Changes received before ``watermark`` are applied to the stored lines first,
    the later ones on top, as nightly runs would.
    """
    run = settings.run_folder(spark, "current_sales_lines")
    lines_path = lines_path or f"{run}/lines"
    changes = scan_line_changes(spark, tables_dir)
    late = F.col("loaded_at") >= F.lit(watermark).cast("timestamp_ntz")
    apply_line_changes(changes.where(~late), lines_path, f"{run}/before")
    apply_line_changes(changes.where(late), lines_path, f"{run}/after")
    return read_current_lines(spark, lines_path)
