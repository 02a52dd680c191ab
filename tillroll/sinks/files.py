"""Writers for reporting tables and exports.

All removal of old data is done by Spark's own overwrite modes, scoped to the
partitions a refresh owns; nothing here deletes files directly.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def append_table(df: DataFrame, path: str, partition_by: Iterable[str] = ()) -> None:
    """Append rows to a Parquet table, creating it when missing."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def snapshot(df: DataFrame, path: str) -> DataFrame:
    """Write a result once to the shared folder and return it read back.

    Cuts the lineage, so a job that appends, exports and returns the same
    result computes it once, and a lost executor never forces the whole plan
    to rerun.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def export_csv(df: DataFrame, path: str) -> None:
    """Replace an export with one UTF-8 CSV file with a header; NULL is an empty field.

    Only used for report-sized results (one row per day or per period), so
    gathering them into one file is bounded.
    """
    (
        df.coalesce(1)
        .write.mode("overwrite")
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )


def read_csv_export(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read an export back with its header and declared types."""
    return (
        spark.read.option("header", True)
        .option("encoding", "UTF-8")
        .option("dateFormat", "yyyy-MM-dd")
        .option("enforceSchema", False)
        .schema(schema)
        .csv(path)
    )


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    hadoop_path, fs = _filesystem(spark, path)
    return bool(fs.exists(hadoop_path))


def write_marker(spark: SparkSession, folder: str, name: str) -> None:
    """Durably record ``name`` as an empty file in ``folder`` (created when missing)."""
    hadoop_path, fs = _filesystem(spark, f"{folder.rstrip('/')}/{name}")
    fs.create(hadoop_path, True).close()


def list_markers(spark: SparkSession, folder: str) -> set[str]:
    """Names recorded with write_marker in ``folder``; empty when the folder is missing."""
    hadoop_path, fs = _filesystem(spark, folder)
    if not fs.exists(hadoop_path):
        return set()
    return {status.getPath().getName() for status in fs.listStatus(hadoop_path) if status.isFile()}


def replace_days(
    df: DataFrame,
    path: str,
    start: str,
    end: str,
    staging_path: str,
) -> DataFrame:
    """Make the day-partitioned table at ``path`` hold exactly ``df``'s rows for
    days in [start, end), leaving other days untouched; returns ``df`` as written.

    The new rows are first written to ``staging_path`` so they are computed
    once. Days receiving rows are replaced with a dynamic partition overwrite.
    Stored days of the range that no longer have rows are overwritten with
    an empty file of the table's schema. Rerunning gives the same table.
    """
    staged = snapshot(df, staging_path)
    in_range = (F.col("create_date") >= F.lit(start).cast("date")) & (F.col("create_date") < F.lit(end).cast("date"))
    return overwrite_days(staged.where(in_range), path, in_range)


def overwrite_days(staged: DataFrame, path: str, chosen: Column) -> DataFrame:
    """Make the stored days for which ``chosen`` holds equal to ``staged``, whose
    rows are all of such days; returns ``staged``."""
    return overwrite_partitions(staged, path, ["create_date"], chosen)


def overwrite_partitions(staged: DataFrame, path: str, keys: list[str], chosen: Column) -> DataFrame:
    """Make the partitions by ``keys`` for which ``chosen`` holds equal to ``staged``,
    whose rows are all of such partitions; returns ``staged``.

    Partitions left without rows get an empty file of the table's schema.
    """
    spark = staged.sparkSession
    data_columns = [c for c in staged.columns if c not in keys]

    (
        staged.select(*data_columns, *keys)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*keys)
        .parquet(path)
    )

    stored = spark.read.schema(staged.schema).parquet(path).where(chosen).select(*keys).distinct()
    emptied = stored.join(staged.select(*keys).distinct(), keys, "left_anti")
    empty = staged.select(*data_columns).limit(0)
    for row in emptied.collect():
        # Bounded by the number of partitions chosen.
        folder = "/".join(f"{key}={row[key]}" for key in keys)
        empty.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{folder}")
    return staged
