"""Journal of the calls processed by a ledger stream, partitioned by call date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rosterfeed.sources.files import FileSystemClient


class CallJournal:
    """An append-only Parquet dataset. Like upstream senders, batch retries can duplicate calls."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def record(self, calls_df: DataFrame) -> None:
        dated_df = calls_df.withColumn("call_day", F.to_date("called_at"))
        dated_df.write.parquet(self.path, mode="append", partitionBy="call_day")

    def since(self, start_date: date, schema: StructType) -> DataFrame:
        """Read calls made on or after `start_date`, without listing files in earlier partitions."""
        partitions = [
            name
            for name in FileSystemClient(self.spark).names(self.path)
            if name >= f"call_day={start_date}"
        ]
        reader = self.spark.read.schema(
            StructType(list(schema)).add("call_day", "date")
        )
        calls_df = reader.option("basePath", self.path).parquet(
            *(f"{self.path}/{p}" for p in partitions)
        )
        return calls_df.filter(F.col("call_day") >= str(start_date)).drop("call_day")
