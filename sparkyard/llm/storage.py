"""Intermediate tables in the folder that the whole cluster shares.

A stored table cuts lineage: when an executor is lost, later steps read the
files again instead of repeating the work before them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from sparkyard.session import fresh_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet below the shared scratch folder and read back."""
    path = fresh_folder(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
