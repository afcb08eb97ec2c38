"""The decision curve against a plain count over made-up cases."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import numpy as np
import pytest

from caseclock.operators.summaries import decision_curve
from caseclock.plans import inputs

AS_OF = datetime(2025, 6, 2, 7, 30)


def test_undecided_cases_count_while_they_wait(spark, small_folder):
    r = random.Random(3)
    holidays = [d["D_DIA"].date() for d in spark.read.parquet(f"{small_folder}/nonworking_days.parquet").select("D_DIA").collect()]
    rows, cases = [], []
    for _ in range(300):
        start = datetime(2025, 3, 3, 7, 30) + timedelta(days=r.randint(0, 60))
        later = lambda: r.choice((None, start + timedelta(days=r.randint(-3, 90))))
        end, decision, group = later(), later(), r.choice((None, "", "a"))
        rows.append((group, start, end, decision))
        decided = decision is not None and decision <= AS_OF
        until = decision if decided else min(end or AS_OF, AS_OF)
        cases.append((group, max(0, int(np.busday_count(start.date(), until.date(), holidays=holidays))), decided))
    rows.append(("a", None, None, AS_OF))
    want = {}
    for group in (None, "", "a"):
        left = 1.0
        for days in sorted({d for g, d, done in cases if g == group and done}):
            risk = sum(g == group and d >= days for g, d, _ in cases)
            done = sum(g == group and d == days and x for g, d, x in cases)
            left *= 1 - done / risk
            want[group, days] = (risk, done, pytest.approx(left, abs=1e-12))
    df = spark.createDataFrame(rows, "clasificacion_permiso string, fecha_inicio_tramite timestamp_ntz, fecha_fin_tramite timestamp_ntz, fecha_decide timestamp_ntz")
    got = {(x[0], x[1]): tuple(x[2:]) for x in decision_curve(df, inputs.holidays(spark, small_folder), AS_OF).collect()}
    assert got == want
