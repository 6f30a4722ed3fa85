"""Dense surrogate keys 1..N without a single-task global window.

The rows are first staged as Parquet in the shared checkpoint folder. A row's
place is then its file and its index in that file, which stay the same however
a later read cuts the files into partitions. To number rows in an order, they are
range-partitioned (by sampled borders) and sorted before they are written; files
carry the number of the task that wrote them. Each file is counted (one row per
file, as many as the write had tasks), the counts become running offsets, and a
row gets ``offset(file) + index in file + start``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunestar.operators.staging import Stage

_FILE = "__file"
_OFFSET = "__offset"


def dense_ids(
    df: DataFrame,
    id_col: str,
    start: int | F.Column = 1,
    order: Sequence[str] = (),
    stage: Stage | None = None,
) -> DataFrame:
    """Add ``id_col`` numbering the rows ``start, start+1, ...`` densely.

    Rows are numbered in ``order``, nulls first; the numbers then do not depend on
    how the rows are partitioned, except among rows equal in all of it. Without an
    order, rows are numbered as they lie: by partition, then by place in it. Every read of the result
    gives a row the same number. ``start`` may be a literal or a column
    evaluated once (for example the stored maximum plus one).
    """
    stage = stage or Stage(df.sparkSession, "ids")
    if order:
        df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    staged = stage.put(df, f"rows-{id_col}")
    file = F.col("_metadata.file_name").alias(_FILE)
    writer = F.regexp_extract(_FILE, r"^part-(\d+)", 1).cast("long")
    before = Window.orderBy(writer, _FILE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = staged.groupBy(file).count().select(
        _FILE, F.coalesce(F.sum("count").over(before), F.lit(0)).alias(_OFFSET)
    )
    first = start if isinstance(start, F.Column) else F.lit(start)
    placed = staged.select("*", file, F.col("_metadata.row_index").alias("__index"))
    number = F.col(_OFFSET) + F.col("__index") + first.cast("long")
    return placed.join(F.broadcast(offsets), _FILE).select(number.cast("long").alias(id_col), *df.columns)
