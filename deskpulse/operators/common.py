"""Small DataFrame helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row aggregate (a maximum, a mark, a base rate) to every row of ``df``.

    ``one_row`` must be a global aggregate or otherwise hold exactly one row, so
    the join never pairs rows of two large sides: it is a broadcast of a single
    row, the DataFrame form of using a scalar subquery's value.
    """
    return df.crossJoin(F.broadcast(one_row))
