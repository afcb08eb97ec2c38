"""Match positions of regular expressions as Column expressions.

Spark's regular-expression functions return matched texts without their places. A text cut at
every match gives the lengths between the matches, so adding lengths up gives each start.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Matches gathered before they join the outer list: keeps appending cheap for texts with very many.
CHUNK = 256

_SPAN = "array<struct<start:int,end:int,value:string>>"


def gap_lengths(text: Column, pattern: str) -> Column:
    """Lengths of the stretches before, between and after the matches: one entry more than matches."""
    return F.transform(F.split(text, pattern, -1), F.length)


def matches(text: Column, pattern: str, gaps: Column, group: int = 0) -> Column:
    """Leftmost non-overlapping matches as structs (start, end, value), in code points, end exclusive.

    `gaps` is the stored column of `gap_lengths` for the same pattern. `value` is the text of
    `group`. The pattern must not match the empty text.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = whole if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    parts = F.transform(F.arrays_zip(F.slice(gaps, 1, F.size(gaps) - 1).alias("gap"), whole.alias("hit"),
                                     values.alias("value")),
                        lambda x: F.struct(x["gap"].alias("gap"), F.length(x["hit"]).alias("width"),
                                           x["value"].alias("value")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("full"),
                     F.array().cast(_SPAN).alias("open"))

    def step(acc, x):
        begin = acc["at"] + x["gap"]
        span = F.struct(begin.alias("start"), (begin + x["width"]).alias("end"), x["value"].alias("value"))
        full = F.size(acc["open"]) >= CHUNK
        return F.struct(
            (begin + x["width"]).alias("at"),
            F.when(full, F.concat(acc["full"], F.array(acc["open"]))).otherwise(acc["full"]).alias("full"),
            F.when(full, F.array(span)).otherwise(F.concat(acc["open"], F.array(span))).alias("open"))

    found = F.aggregate(parts, start, step, lambda acc: F.flatten(F.concat(acc["full"], F.array(acc["open"]))))
    return F.when(F.size(gaps) > 1, found).otherwise(F.array().cast(_SPAN))


def labelled(spans: Column, kind: str, rank: int) -> Column:
    """The spans as structs (start, rank, end, kind, value), which sort by start, then kind."""
    return F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"),
        F.lit(kind).alias("kind"), s["value"].alias("value")))


def joined_text(spans: Column) -> Column:
    """kind:start:end of every span, in the order given, separated by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
