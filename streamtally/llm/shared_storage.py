"""Intermediate results in the folder that the cluster shares."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from streamtally.streaming.workspace import shared_root


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Path of a folder that does not exist yet, below the shared checkpoint folder."""
    return f"{shared_root(spark)}/streamtally/{purpose}/{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a result as Parquet and read it back: computed once, and safe from lost executors."""
    path = new_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
