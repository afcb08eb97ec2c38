"""Leaving rows out of a join by a bitmap of fixed size, so that most texts need not move."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the bitmap as a power of two: 2 MB, whatever the number of ids.
BITS = 24


def probably_in(value: Column, ids: DataFrame) -> Column:
    """True wherever `value` is among the first column of `ids`, and for few others; false for null.

    Every id sets one bit by its hash. The bitmap is an uncorrelated subquery that Spark runs once.
    """
    slot = lambda x: F.pmod(F.xxhash64(x), F.lit(1 << BITS).cast("long"))
    ids = ids.select(F.col(ids.columns[0]).alias("id")).where("id is not null").select(slot(F.col("id")).alias("s"))
    packed = ids.groupBy(F.shiftright("s", 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(s & 63 as int))")).alias("bits"))
    words = ids.sparkSession.range(1 << BITS - 6).withColumnRenamed("id", "word").join(packed, "word", "left")
    table = words.agg(F.sort_array(F.collect_list(F.struct("word", F.coalesce("bits", F.lit(0)).alias("bits"))))["bits"]).scalar()
    s = slot(value)
    return value.isNotNull() & (F.getbit(F.get(table, F.shiftright(s, 6).cast("int")), s.bitwiseAND(F.lit(63)).cast("int")) == 1)


def rows_without(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """The rows whose key is not in `ids` (a stored table with that one column); those with a null key stay."""
    maybe = probably_in(F.col(key), ids)
    return rows.where(~maybe).union(rows.where(maybe).join(ids, key, "left_anti").select(*rows.columns))
