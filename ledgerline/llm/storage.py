"""Intermediate tables: written to the cluster's shared folder and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerline.config import shared_work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet and reread, so that later steps neither
    recompute it nor depend on the executors that made it."""
    path = f"{shared_work_dir(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
