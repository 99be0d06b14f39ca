"""Making typed rows safe for text exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .time import format_timestamp


def sanitize_for_export(df: DataFrame) -> DataFrame:
    """Schema-driven cleanup for text sinks.

    Timestamps become ``yyyy-MM-dd HH:mm:ss`` text (empty when null), null text becomes
    empty text, non-finite or null doubles become null (an empty field once written),
    every other value is unchanged.
    """
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType)):
            ts = c if isinstance(f.dataType, T.TimestampNTZType) else c.cast("timestamp_ntz")
            cols.append(F.coalesce(format_timestamp(ts), F.lit("")).alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            cols.append(F.coalesce(c, F.lit("")).alias(f.name))
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            finite = ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
            cols.append(F.when(finite, c).alias(f.name))
        else:
            cols.append(c.alias(f.name))
    return df.select(cols)
