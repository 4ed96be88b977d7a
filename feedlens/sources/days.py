"""Tables that grow by days, in which a day can be written again.

Every run writes its days into folders of its own and enters them in a log when all
its tables are complete. Readers take each day from the run that entered it last, so
they never see half a run, and a repeated day replaces its earlier rows.
"""

from __future__ import annotations

import datetime
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG = "day date, run string, entered timestamp, messages long"


class DayTables:
    """The tables under ``root`` as the log names them; ``messages`` counts what each day was made from."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        # An empty entry makes sure that there is a log to read.
        spark.createDataFrame([], LOG).write.mode("append").parquet(f"{root}/log")
        latest = F.max_by(F.struct("run", "messages"), F.struct("entered", "run")).alias("last")
        rows = spark.read.schema(LOG).parquet(f"{root}/log").groupBy("day").agg(latest).collect()
        self.runs = {r.day: r["last"].run for r in rows}
        self.messages = {r.day: r["last"].messages for r in rows}
        self.run = uuid.uuid4().hex

    def write(self, name: str, rows: DataFrame, day: str = "day") -> None:
        """Store the rows of this run's days, a folder for each day."""
        rows.hint("rebalance", F.col(day)).write.partitionBy(day).parquet(f"{self.root}/{name}/run={self.run}")

    def write_all(self, tables: dict[str, DataFrame]) -> None:
        """Store several tables at once, so that their tasks share the cluster."""
        with ThreadPoolExecutor(max_workers=len(tables)) as pool:
            list(pool.map(lambda name: self.write(name, tables[name]), tables))

    def enter(self, messages: dict[datetime.date, int]) -> None:
        """Make this run's days the ones that count."""
        rows = self.spark.createDataFrame([(day, self.run, None, n) for day, n in messages.items()], LOG)
        rows.withColumn("entered", F.current_timestamp()).coalesce(1).write.mode("append").parquet(f"{self.root}/log")
        self.runs |= dict.fromkeys(messages, self.run)
        self.messages |= messages

    def read(self, name: str, schema: str, days, own: bool = False, day: str = "day") -> DataFrame:
        """The rows of ``days``, as this run wrote them (``own``) or as the log has them."""
        wanted = [f"{self.run if own else self.runs[d]}/{d}" for d in days]
        columns = T.StructType.fromDDL(schema)
        if not wanted:
            return self.spark.createDataFrame([], columns)
        stored = self.spark.read.schema(T.StructType([*columns, T.StructField("run", T.StringType())])).parquet(f"{self.root}/{name}")
        return stored.filter(F.concat_ws("/", "run", F.col(day).cast("string")).isin(wanted)).select(*columns.names)
