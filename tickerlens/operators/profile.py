"""Column profiles: missing values and placeholder cells per column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _unpivot_counts(agg_row: DataFrame, names: list[str], value_name: str) -> DataFrame:
    return agg_row.select(
        F.explode(
            F.array(
                *[F.struct(F.lit(n).alias("column_name"), F.col(f"c{i}").cast("bigint").alias(value_name)) for i, n in enumerate(names)]
            )
        ).alias("r")
    ).select("r.column_name", f"r.{value_name}")


def null_profile(df: DataFrame) -> DataFrame:
    """Number of NULL cells per column, in one pass over the table."""
    names = df.columns
    agg = df.agg(*[F.count_if(F.col(n).isNull()).alias(f"c{i}") for i, n in enumerate(names)])
    return _unpivot_counts(agg, names, "null_count")


def placeholder_profile(df: DataFrame, token: str = '""') -> DataFrame:
    """Cells exactly equal to ``token`` per column (no trimming); non-text columns give 0."""
    names = df.columns
    text = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    agg = df.agg(
        *[
            (F.count_if(F.col(n) == F.lit(token)) if n in text else F.lit(0)).alias(f"c{i}")
            for i, n in enumerate(names)
        ]
    )
    return _unpivot_counts(agg, names, "empty_count")
