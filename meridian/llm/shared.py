"""What the corpus operators share: reading a table, cutting lineage, and batch sizes for Arrow."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meridian.session import run_folder

#: Texts may hold megabytes each, so tasks hand them to Python in batches of this many rows.
ROWS_PER_BATCH = 1000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a folder that holds one Parquet file or folder per table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def small_batches(spark: SparkSession) -> None:
    """Bound the rows per Arrow batch for the session, unless it is set lower already."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= ROWS_PER_BATCH:
        spark.conf.set(key, str(ROWS_PER_BATCH))


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later steps then start from files that every executor can read, so a lost executor costs only
    its own tasks, and a step that is used several times is computed once.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
