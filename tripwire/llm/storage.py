"""Written intermediate results that outlive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripwire.session import run_folder


def saved(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once below the shared checkpoint folder and read back.

    Work before this point is never repeated: neither for a second use of the
    result nor when an executor is lost.
    """
    folder = run_folder(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
