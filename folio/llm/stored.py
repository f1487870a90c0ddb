"""Intermediate tables of the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from folio.session import new_work_dir


def stored(table: DataFrame, name: str = "stage") -> DataFrame:
    """Write a table once to the shared work folder as Parquet and continue from the written copy.

    Later steps survive the loss of an executor without computing the table again.  Unlike a
    checkpoint, the copy has a known size, so Spark itself broadcasts it in joins while it is small,
    and columns that a step doesn't need are not read.
    """
    path = new_work_dir(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
