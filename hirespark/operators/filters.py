"""Filtering on columns that are expensive to compute.

A plain ``where`` on a computed column is pushed below the projection that
computes it, and the optimizer substitutes the column's full expression into
the predicate.  For a JSON parse or a hire-time parse that means evaluating
it again for every reference in the predicate.  ``keep_where`` expresses the
filter as a generator (a row yields one copy when the condition holds, none
otherwise), which stays above the projection, so the expensive column is
computed once per row and the predicate reads it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_where(df: DataFrame, condition: Column) -> DataFrame:
    """Rows of ``df`` for which ``condition`` is true, evaluated after the columns it reads."""
    keep = F.explode(F.when(condition, F.array(F.lit(True)))).alias("__keep")
    return df.select("*", keep).drop("__keep")
