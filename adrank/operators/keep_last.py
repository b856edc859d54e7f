"""Keep the last row per key in file order.

Implemented as a grouped ``max_by`` over a struct of the wanted columns, ordered by the
file-order key. The aggregate is partial: repeated keys collapse on the map side before the
shuffle, so a key holding a large share of the rows costs no more than one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_last(df: DataFrame, keys: list[str], order: list[str], columns: list[str] | None = None,
              first: bool = False) -> DataFrame:
    """One row per ``keys``: the row with the greatest (``first``: smallest) ``order``.

    Null key values form one group each, as in a pandas drop-duplicates.
    """
    columns = columns or [c for c in df.columns if c not in keys]
    payload = F.struct(*[F.col(c) for c in columns])
    ordering = F.struct(*[F.col(c) for c in order])
    agg = F.min_by(payload, ordering) if first else F.max_by(payload, ordering)
    return df.groupBy(*keys).agg(agg.alias("_row")).select(*keys, *[F.col("_row")[c].alias(c) for c in columns])


def last_rows(df: DataFrame, keys: list[str], order: list[str], row_id: list[str]) -> DataFrame:
    """The row with the greatest ``order`` of each ``keys``, with all its columns; of equal ones that with the greatest id.

    ``row_id`` names each row of ``df`` alone. Only keys, order and ids are compared and sorted; texts join
    the winning ids afterwards, by hash.
    """
    last = df.groupBy(*keys).agg(F.max(F.struct(*order, *row_id)).alias("_last")).select(*[F.col(f"_last.{c}").alias(c) for c in row_id])
    return df.join(last.hint("shuffle_hash"), row_id, "left_semi")
