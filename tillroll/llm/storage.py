"""Intermediate results written once to the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillroll import settings

# Whether Spark removes a query's shuffle files when the query ends.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Folders written by this process, the only ones that it may remove.
_made: set[str] = set()


def written(frame: DataFrame, name: str) -> DataFrame:
    """The frame as a table of its own: computed once, whatever reads it.

    Also cuts the lineage, so a lost executor costs a read, not a recount, and
    the shuffle files behind the table can go at once. The table stays after
    the run, since the result may be read later, unless it is ``dropped``.
    """
    spark = frame.sparkSession
    path = settings.run_folder(spark, name)
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        frame.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    _made.add(path.rsplit("/", 1)[1])
    return spark.read.schema(frame.schema).parquet(path)


def dropped(*tables: DataFrame) -> None:
    """Remove tables that ``written`` gave and that no later step reads."""
    for table in tables:
        context = table.sparkSession.sparkContext
        for folder in {file.rsplit("/", 1)[0] for file in table.inputFiles()}:
            run = folder.rsplit("/", 1)[1]
            if run in _made:
                path = context._jvm.org.apache.hadoop.fs.Path(folder)
                path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
                _made.remove(run)
