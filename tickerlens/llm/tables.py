"""Reading the text tables, and telling their rows apart."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tickerlens.session import materialize

ROW_FILE, ROW_AT = "_row_file", "_row_at"
ROW = [ROW_FILE, ROW_AT]
#: Up to so many row keys are broadcast, at about 150 bytes each; beyond it both
#: sides are shuffled.
BROADCAST_KEYS = 300_000


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add two columns that name each stored row: its file and its place there.

    ``doc_id`` can repeat or be NULL; the stored place cannot, and it is the
    same in every scan, also after an executor is lost.  A DataFrame that does
    not come straight from files is written to the shared folder first.
    """
    try:
        meta = docs.metadataColumn("_metadata")
        return docs.withColumns({ROW_FILE: F.xxhash64(meta["file_path"]), ROW_AT: meta["row_index"]})
    except AnalysisException:
        return with_row_key(materialize(docs, "documents"))


def without_rows(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` (with row keys) less the rows whose keys are in ``dropped``.

    The keys are written first and counted.  Stored they take some 5 bytes each,
    by which Spark would broadcast far more of them than its driver can hold.
    """
    keys = materialize(dropped.select(*ROW), "dropped-rows")
    keys = F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys.hint("merge")
    return docs.join(keys, ROW, "left_anti").drop(*ROW)


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and leave every other letter as it is."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, upper, lower))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once per row, also when
    ``body`` uses it for every element of an array."""
    return F.get(F.transform(F.array(value), lambda v: body(v)), F.lit(0))
