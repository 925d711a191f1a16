"""A table kept as whole versions, of which readers see the latest committed one."""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

COMMIT = "v long, at long, folder string, schema string"


class Versions:
    """Versions under ``table_dir``, each in a new folder of its own.

    A version counts once a commit row names its folder; rows are only ever added.  A commit
    that is repeated after a stop writes another folder and leaves the first one whole, so it
    may read the version that it replaces.
    """

    def __init__(self, spark: SparkSession, table_dir: str):
        self.spark = spark
        self.table_dir = table_dir

    def latest(self) -> DataFrame | None:
        """The committed version of greatest number, the last commit of it; None if there is none."""
        try:
            commits = self.spark.read.schema(COMMIT).parquet(f"{self.table_dir}/_commits")
            last = commits.agg(F.max_by(F.struct("folder", "schema"), F.struct("v", "at"))).first()[0]
        except AnalysisException:
            return None
        if last is None:
            return None
        # An empty version may have no file to take the schema from.
        read = self.spark.read.schema(StructType.fromJson(json.loads(last.schema))) if last.schema else self.spark.read
        return read.parquet(f"{self.table_dir}/{last.folder}")

    def commit(self, table: DataFrame, version: int, partition_by: list[str] | None = None) -> None:
        folder = f"version-{uuid.uuid4().hex}"
        table.write.parquet(f"{self.table_dir}/{folder}", partitionBy=partition_by)
        row = self.spark.createDataFrame([(version, time.time_ns(), folder, table.schema.json())], COMMIT)
        row.coalesce(1).write.mode("append").parquet(f"{self.table_dir}/_commits")
