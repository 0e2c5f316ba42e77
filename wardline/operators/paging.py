"""Pages of an ordered result with the unpaged total.

A page is a top-(offset + limit) query, planned as TakeOrderedAndProject:
each task keeps only its best rows, so no full sort of the input happens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_LIMIT = 500


def check_page(limit: int, offset: int) -> None:
    if not 1 <= int(limit) <= MAX_LIMIT:
        raise ValueError(f"limit must be between 1 and {MAX_LIMIT}, got {limit}")
    if int(offset) < 0:
        raise ValueError(f"offset must be 0 or more, got {offset}")


def page(df: DataFrame, order: list[Column], limit: int = 50, offset: int = 0,
         total_name: str = "total") -> DataFrame:
    """Rows offset+1 .. offset+limit in ``order``, with the count of all rows."""
    check_page(limit, offset)
    total = df.agg(F.count(F.lit(1))).scalar()
    ordered = df.orderBy(*order)
    if offset:
        ordered = ordered.offset(int(offset))
    return ordered.limit(int(limit)).withColumn(total_name, total)
