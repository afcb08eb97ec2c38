"""Peaks and rolling years per group against plain counts."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

import pytest

from caseclock.operators import peaks, rolling
from caseclock.session import fresh_folder

FIRST, LAST = date(2020, 1, 1), date(2021, 6, 1)
SCHEMA = "grupo_lbl string, tramite_id long, fecha_inicia_tarea timestamp_ntz, fecha_finaliza_tarea timestamp_ntz"
MONTHS = [datetime(2020 + k // 12, k % 12 + 1, 1) for k in range(19)]


@pytest.fixture(scope="module")
def rows():
    r, out = random.Random(4), []
    for i in range(700):
        start = datetime(2019, 6, 1) + timedelta(seconds=r.uniform(0, 800 * 86_400))
        if i % 9 == 0:
            start = r.choice(MONTHS)
        end = r.choice([None, start, start - timedelta(days=2), start + timedelta(milliseconds=300), start + timedelta(days=r.uniform(0, 90)), r.choice(MONTHS)])
        out.append((r.choice("abb"), r.randint(1, 150), start, end))
    return out + out[:50] + [("idle", 5, None, MONTHS[3]), ("b", None, MONTHS[2], None)]


def test_peaks_equal_a_walk_over_all_moments(spark, rows):
    found = {(r["grupo"], r["anio"], r["mes"]): (r["pico"], r["momento"]) for r in
             peaks.group_peak_load(spark.createDataFrame(rows, SCHEMA), FIRST, LAST).collect()}
    assert len(found) == 3 * 18
    cut = lambda t: t and t.replace(microsecond=0)
    for group in ("a", "b", "idle"):
        spans = [(cut(s), cut(e) or datetime.max) for g, _, s, e in rows if g == group and s and (e is None or cut(e) > cut(s))]
        for begin, end in zip(MONTHS, MONTHS[1:]):
            moments = sorted({begin} | {s for s, _ in spans if begin <= s < end})
            at = [(sum(s <= m < e for s, e in spans), m) for m in moments]
            top = max(n for n, _ in at)
            assert found[group, begin.year, begin.month] == (top, min(m for n, m in at if n == top))


def test_rolling_years_from_summaries_added_in_parts(spark, rows):
    path = fresh_folder(spark, "summaries")
    for part in (rows[:300], rows[300:], rows[:40]):  # the last rows come a second time
        rolling.add_summaries(spark.createDataFrame(part, SCHEMA), path)
    found = {(r["grupo"], r["anio"], r["mes"]): r["casos_aprox"] for r in rolling.rolling_cases(spark, path, first=FIRST, last=LAST).collect()}
    exact = {}
    for group, case, start, _ in rows:
        if start and case is not None:
            for k, m in enumerate(MONTHS[:18]):
                if 0 <= (m.year - start.year) * 12 + m.month - start.month < 12:
                    exact.setdefault((group, m.year, m.month), set()).add(case)
    assert set(found) == set(exact)
    assert all(found[k] == pytest.approx(len(v), rel=0.05) for k, v in exact.items())
