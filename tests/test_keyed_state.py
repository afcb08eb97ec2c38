"""State that a stream keeps in buckets: what is read, merged and written again."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from caseclock.session import fresh_folder
from caseclock.streaming.ledger import KeyedState, case_bucket, touched_buckets

SCHEMA = "tramite_id long, n long, bucket int"


def batch(spark, b):
    """Batch b counts three neighbouring cases; every case comes in several batches."""
    rows = spark.createDataFrame([(1000 * (b % 4) + i, 1) for i in range(3)] + [(None, 1)], "tramite_id long, n long")
    return rows.withColumn("bucket", case_bucket(F.col("tramite_id")))


def total(rows):
    return {r[0]: r[1] for r in rows.groupBy("tramite_id").agg(F.sum("n")).collect()}


def test_state_holds_every_batch_before(spark):
    merge = lambda rows: rows.groupBy("tramite_id", "bucket").agg(F.sum("n").alias("n"))
    state = KeyedState(spark, fresh_folder(spark, "state"), "counts", spark.createDataFrame([], SCHEMA).schema, merge, every=3)
    for b in range(8):
        expected = {}
        for earlier in range(b):
            for case in [1000 * (earlier % 4) + i for i in range(3)] + [None]:
                expected[case] = expected.get(case, 0) + 1
        assert total(state.before(b)) == expected
        state.add(batch(spark, b), b)
        if b in (2, 5, 7):  # the batch is replayed after a failure, also where it merges
            assert total(state.before(b)) == expected
            assert total(state.add(batch(spark, b), b)) == total(batch(spark, b))
    assert len(state.before(8).inputFiles()) < 8 * 4


def test_a_batch_reads_its_own_buckets(spark):
    state = KeyedState(spark, fresh_folder(spark, "state"), "counts", spark.createDataFrame([], SCHEMA).schema, lambda rows: rows)
    for b in range(3):
        state.add(batch(spark, b), b)
    near = state.before(3).where(touched_buckets(batch(spark, 2).where("tramite_id is not null")))
    assert total(near) == {2000: 1, 2001: 1, 2002: 1}
    plan = near._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*bucket", plan)
