"""Repeated task lines of a stream: whole rows are selected in place, not shuffled."""

from __future__ import annotations

from pyspark.sql import functions as F

from caseclock.session import fresh_folder
from caseclock.streaming import jobs
from caseclock.tables import TASK_LOG


def test_first_copies_stay_even_where_places_repeat(spark):
    landing, out = fresh_folder(spark, "copies"), fresh_folder(spark, "copies-out")
    # Made-up lines: (file, row, case); lines of one case are copies, and two cases share a file's row.
    first, later = [("b", 2, 1), ("a", 5, 1), ("a", 5, 1), ("a", 5, 2), ("c", 1, None)], [("a", 1, 2), ("d", 1, 3), ("d", 2, None)]
    ran = []
    for lines in (first, later):
        rows = spark.createDataFrame(lines, "source_file string, source_row bigint, CODTRAMITE bigint")
        full = rows.select(*(F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in TASK_LOG))
        full.coalesce(1).write.mode("append").parquet(landing)
        kept = jobs.stream_dedup(spark, landing, out, f"{out}/_checkpoint")
        ran.append({(r["source_file"], r["source_row"], r["CODTRAMITE"]) for r in kept.collect()})
        assert kept.count() == len(ran[-1])
    assert ran == [{("a", 5, 1), ("a", 5, 2), ("c", 1, None)}, {("a", 5, 1), ("a", 5, 2), ("c", 1, None), ("d", 1, 3)}]


def test_marked_rows_are_found_without_a_shuffle_of_the_rows(spark):
    rows = spark.range(100_000).select(F.concat(F.lit("f"), F.col("id") % 2).alias("file"), F.floor(F.col("id") / 2).alias("row"))
    chosen = rows.where("file = 'f1' and row % 7 = 0")
    found = jobs.marked_rows(rows, chosen)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, chosen.collect()))
    assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
