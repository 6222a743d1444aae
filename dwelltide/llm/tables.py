"""Intermediate tables of multi-step jobs, written to the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dwelltide.session import run_folder


class Workspace:
    """A new folder under ``spark.checkpoint.dir`` that holds one run's tables.

    Reading a written table back cuts the plan, so a lost executor costs no more
    than the step at hand.
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark, self.folder, self.written = spark, run_folder(spark, name), 0

    def keep(self, df: DataFrame, name: str = "table") -> DataFrame:
        self.written += 1
        path = f"{self.folder}/{self.written:02d}-{name}"
        df.write.option("compression", "zstd").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
