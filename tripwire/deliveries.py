"""Tables that grow or change run by run, and survive a stop at any moment."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F


class Deliveries:
    """Numbered deliveries of one or more tables below a shared folder.

    Each delivery writes its tables to a folder of its own and is then entered
    in a log with a ``mark`` that says how far the input was read. What a
    stopped run left unlogged is never read, nothing is overwritten, and whoever
    opens the folder later goes on from the last entry. One writer at a time.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def entries(self) -> DataFrame | None:
        """The log (``number``, ``mark``, ``path``), or None before the first delivery."""
        try:
            return self.spark.read.parquet(f"{self.folder}/log")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def last(self) -> Row | None:
        log = self.entries()
        return None if log is None else log.orderBy(F.desc("number")).first()

    def add(self, number: int, mark: int, **tables: DataFrame) -> None:
        """Write ``tables`` as delivery ``number``; it counts once the log has it."""
        path = f"data/{uuid.uuid4().hex}"
        for name, rows in tables.items():
            rows.write.parquet(f"{self.folder}/{path}/{name}")
        (self.spark.createDataFrame([(number, mark, path)], "number bigint, mark bigint, path string")
         .coalesce(1).write.mode("append").parquet(f"{self.folder}/log"))

    def table(self, name: str, delivery: Row | None = None) -> DataFrame:
        """Table ``name`` of one delivery, or of all together."""
        chosen = [delivery] if delivery else self.entries().select("path").collect()
        return self.spark.read.parquet(*[f"{self.folder}/{d.path}/{name}" for d in chosen])
