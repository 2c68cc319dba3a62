"""Price messages shaped for message topics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlens.sources.schemas import RATE_MESSAGE_FIELDS


def rate_messages(ticks: DataFrame) -> DataFrame:
    """One keyless JSON message per price row, fields in wire order.

    Text fields stay text and ``timestamp`` stays a number; NULL fields are
    left out of the object.
    """
    value = F.to_json(F.struct(*[F.col(c) for c in RATE_MESSAGE_FIELDS]))
    return ticks.select("msg_id", F.lit(None).cast("string").alias("key"), value.alias("value"))
