"""Default parameters of the ranking jobs, drawn from the tables themselves.

A ranking needs a hero list.  When the caller gives none, the jobs use the
smallest distinct names of the relevant column in code-point order, which makes a
run reproducible on any copy of the tables.  Only ``k`` values reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def smallest_values(df: DataFrame, col: str, k: int) -> list[str]:
    """The ``k`` smallest distinct non-null values of ``col`` (code-point order)."""
    rows = df.where(F.col(col).isNotNull()).select(col).distinct().orderBy(F.col(col).asc()).limit(k).collect()
    return sorted(r[0] for r in rows)
