"""Tables that are written, resumed and replaced month by month.

Every month lies in a folder named after a digest of its rows. A month whose rows are the same as before
has its folder already, so a rerun writes only the months that changed, and a build that stopped goes on
with the first month it had not finished. Folders are never changed once finished: readers see a month's new
rows when a new list of digests is published.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.sources.versioned import HadoopFS

#: Months that one job writes; a stop costs at most the work of one job.
MONTHS_PER_JOB = 12


def month_digests(rows: DataFrame, month: str) -> dict[str, str]:
    """For each month its number of rows and the sum of their hashes, as one word."""
    total = F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))
    found = rows.groupBy(month).agg(F.concat_ws("x", F.count("*"), total.cast("string")).alias("digest"))
    return {r[0].isoformat(): r[1] for r in found.collect()}  # one row per month


class MonthlyTable:
    """A folder of months; ``month`` is the date column that rows are divided by."""

    def __init__(self, spark: SparkSession, path: str, month: str):
        self.spark, self.path, self.month = spark, path.rstrip("/"), month
        self.fs = HadoopFS(spark)

    def finished(self) -> dict[str, list[str]]:
        """The digests with which each month has been written completely."""
        return json.loads(self.fs.read_pointer(f"{self.path}/_finished") or "{}")

    def add(self, rows: DataFrame, wanted: Mapping[str, str], months_per_job: int = MONTHS_PER_JOB) -> list[str]:
        """Write the months of ``wanted`` (month: digest) that are not there yet, oldest first; returns them."""
        done = self.finished()
        missing = [m for m in sorted(wanted) if wanted[m] not in done.get(m, [])]
        for at in range(0, len(missing), months_per_job):
            months = missing[at : at + months_per_job]
            digests = F.create_map(*[F.lit(x) for m in months for x in (dt.date.fromisoformat(m), wanted[m])])
            (
                rows.filter(F.col(self.month).isin([dt.date.fromisoformat(m) for m in months]))
                .withColumn("digest", digests[F.col(self.month)])
                .hint("rebalance", self.month)  # few files for small months, several tasks for large ones
                .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                .partitionBy(self.month, "digest").parquet(self.path)
            )
            for m in months:
                done.setdefault(m, []).append(wanted[m])
            self.fs.add_pointer(f"{self.path}/_finished", json.dumps(done))
        return missing

    def read(self, wanted: Mapping[str, str], like: DataFrame) -> DataFrame:
        """The rows of the given months, with the columns of ``like``."""
        folders = [f"{self.path}/{self.month}={m}/digest={digest}" for m, digest in sorted(wanted.items())]
        if not folders:
            return like.limit(0)
        return self.spark.read.schema(like.schema).option("basePath", self.path).parquet(*folders).select(*like.columns)
