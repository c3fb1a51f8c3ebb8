"""Carry all columns of a table through a step that adds columns of its own."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def packed(df: DataFrame, *used: str) -> DataFrame:
    """The columns ``used``, and ``packed`` with all columns; select ``packed.*`` to get the rows back."""
    return df.select(*used, F.struct("*").alias("packed"))
