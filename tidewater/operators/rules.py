"""Rule validation: name every rule a row fails, without losing rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def failed_rules(rules: Sequence[tuple[str, Column]]) -> Column:
    """Names of the rules whose condition is false or NULL, in rule order."""
    return F.array_compact(F.array(*[F.when(~F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]))


def validate(df: DataFrame, rules: Sequence[tuple[str, Column]], failed: str = "failed_rules",
             valid: str = "valid") -> DataFrame:
    """Every row of ``df`` with the names of its failed rules and a ``valid`` flag."""
    return df.withColumn(failed, failed_rules(rules)).withColumn(valid, F.size(failed) == 0)
