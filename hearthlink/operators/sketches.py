"""A small sketch of a set of keys, to drop rows before a join shuffles them.

Each key sets one of ``BITS`` bits by its hash.  A row whose bit is not set has none of the keys for certain; one whose bit is set
nearly always has.  The sketch takes ``BITS / 8`` bytes (16 MB) at most, whatever the number of keys, so it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 27
PIECE = 1 << 15  # bits that one row of the sketch holds


def _bit(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BITS))


def with_possible(rows: DataFrame, keys: DataFrame, column: str, out: str = "possible") -> DataFrame:
    """``out``: false only for rows whose ``column`` is not in that column of ``keys``.  NULL counts as a key like any other.

    ``keys`` may repeat.
    """
    bit = _bit(column)
    sketch = (keys.select(F.floor(bit / PIECE).alias("_piece"), (bit % PIECE).alias("_place"))
              .groupBy("_piece").agg(F.bitmap_construct_agg("_place").alias("_bits")))
    byte = F.conv(F.hex(F.substr("_bits", (F.col("_place") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (rows.withColumns({"_piece": F.floor(bit / PIECE), "_place": bit % PIECE})
            .join(F.broadcast(sketch), "_piece", "left")
            .select(*rows.columns, F.coalesce(F.getbit(byte, (F.col("_place") % 8).cast("int")) == 1, F.lit(False)).alias(out)))


def possible_matches(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """``rows`` without nearly all of those whose ``column`` is not in ``keys``; a join with the keys settles the rest."""
    return with_possible(rows, keys, column, "_possible").filter("_possible").drop("_possible")
