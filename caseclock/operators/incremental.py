"""A case mart kept current over successive full extracts: only cases whose task lines changed are computed again."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseclock.config import DEFAULT_AS_OF
from caseclock.operators import cases, worktime

#: What tells a case's task lines from those of another extract, whatever their order.
DIGEST = ("lineas", "suma_1", "suma_2")


def case_digests(staged: DataFrame) -> DataFrame:
    """Per case the number of its task lines and two sums of their hashes; repeated lines and nulls count."""
    columns = [F.col(c) for c in staged.columns]
    absent = F.concat(*(c.isNull().cast("int").cast("string") for c in columns))  # hashes pass over nulls
    total = lambda seed: F.sum(F.xxhash64(F.lit(seed), absent, *columns).cast("decimal(20,0)"))
    return (staged.where("tramite_id is not null").groupBy("tramite_id")
            .agg(F.count("*").alias("lineas"), total(1).alias("suma_1"), total(2).alias("suma_2")))


def apply_extract(mart: DataFrame | None, staged: DataFrame, day: date, index: worktime.HolidayIndex, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The mart after a further full extract.

    `mart` is the result for the extract before, None for the first one. Rows carry the case mart's columns,
    `recalculado` (the day on which the case last changed) and the digest of its lines. Cases that the extract
    lacks are dropped; cases whose digest stays are taken over as they are.
    """
    now = case_digests(staged)
    if mart is None:
        changed, kept = now, None
    else:
        before = mart.select("tramite_id", *DIGEST)
        changed = now.join(before, ["tramite_id", *DIGEST], "left_anti")
        kept = mart.join(now, ["tramite_id", *DIGEST], "left_semi")
    lines = staged.join(changed.select("tramite_id"), "tramite_id", "left_semi")
    fresh = cases.case_mart(cases.task_mart(worktime.task_hours(lines, index, as_of)))
    fresh = fresh.join(changed, "tramite_id").withColumn("recalculado", F.lit(day))
    return fresh if kept is None else kept.select(*fresh.columns).union(fresh)


def extract_report(before: DataFrame | None, after: DataFrame, day: date) -> DataFrame:
    """One row: cases that the day's extract changed, left unchanged and withdrew."""
    new = F.col("recalculado") == F.lit(day)
    counts = after.agg(F.lit(day).alias("fecha"), F.count(F.when(new, 1)).alias("cambiados"), F.count(F.when(~new, 1)).alias("sin_cambio"))
    gone = F.lit(0).cast("long") if before is None else before.join(after, "tramite_id", "left_anti").agg(F.count("*")).scalar()
    return counts.withColumn("retirados", gone)
