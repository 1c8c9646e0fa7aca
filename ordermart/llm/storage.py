"""Intermediate tables in the shared folder, so that a lost executor never costs more than one stage."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame

from ordermart.session import shared_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a Parquet table in a new folder under ``spark.checkpoint.dir``: read many times, computed once.

    The folder stays until the owner of the shared folder clears it, as later reads may need it.
    """
    path = f"{shared_dir(df.sparkSession)}/corpus/{name}-{uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
