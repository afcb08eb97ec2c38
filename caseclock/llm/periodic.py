"""Periodic run detection: stretches of words that repeat themselves at least three times.

Window minima repeat at the distance of the period inside a run. For each scale of periods, n-grams at
least as long as the period are hashed and the minima of small windows are sampled; neighbouring samples
of the same n-gram then lie exactly one period apart, and each such pair is extended to a whole run.
Periods too short for that are found by comparing the words with themselves at every lag.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from caseclock.llm import words

MIN_REPEATS = 3
MIN_WORDS = 24
#: Periods up to this one need as many words as a run must have anyway; every lag is compared.
SHORT_PERIOD = MIN_WORDS // MIN_REPEATS
#: Texts are searched together up to so many words; a longer text is searched alone.
BLOCK_WORDS = 1 << 17

RUNS = T.ArrayType(T.StructType([T.StructField(n, T.LongType()) for n in ("start", "length", "period")]))


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every window of `width` values."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[:len(values) - (width - reach)], values[width - reach:]) if width > reach else values


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Places of all values that are the minimum of some window of `width` values."""
    if len(values) < width:
        return np.zeros(0, np.int64)
    edge = np.full(width - 1, np.iinfo(np.uint64).max)
    windows = ~_least(values, width)  # inverted, so that the greatest minimum over a place is again a minimum
    return np.flatnonzero(_least(np.concatenate([edge, windows, edge]), width) == ~values)


def _repeat_end(x: np.ndarray, at: int, period: int) -> int:
    """The first place from `at` on whose value does not recur a period later."""
    step = 64
    while True:
        later = x[at + period:at + period + step]
        other = np.flatnonzero(x[at:at + len(later)] != later)
        if len(other):
            return at + int(other[0])
        at, step = at + len(later), 2 * step


def _repeat_start(x: np.ndarray, at: int, period: int) -> int:
    """The first place of the stretch before `at` whose values all recur a period later."""
    step = 64
    while True:
        begin = max(0, at - step)
        other = np.flatnonzero(x[begin:at] != x[begin + period:at + period])
        if len(other):
            return begin + int(other[-1]) + 1
        at, step = begin, 2 * step


def _short_runs(x: np.ndarray) -> Iterator[tuple[int, int, int]]:
    for period in range(1, SHORT_PERIOD + 1):
        breaks = np.flatnonzero(x[period:] != x[:-period])
        for k in np.flatnonzero(np.diff(breaks) - 1 >= MIN_WORDS - period):
            yield int(breaks[k]) + 1, int(breaks[k + 1]) + period, period


def _long_runs(x: np.ndarray, low: int, high: int, window: int) -> Iterator[tuple[int, int, int]]:
    """Runs with a period from `low` to `high`."""
    grams = words.wide_runs(x, high)
    places = _window_minima(grams, window)
    order = places[np.argsort(grams[places], kind="stable")]
    period = np.diff(order)
    pairs = np.flatnonzero((grams[order[1:]] == grams[order[:-1]]) & (period >= low) & (period <= high))
    done, last = -1, 0
    for p, at in sorted(zip(period[pairs].tolist(), order[pairs].tolist())):
        if p == last and at < done:
            continue
        last, done = p, _repeat_end(x, at, p)
        begin = _repeat_start(x, at, p) if done > at else at
        if done + p - begin >= max(MIN_WORDS, MIN_REPEATS * p):
            yield begin, done + p, p


def runs_of(texts: list[np.ndarray]) -> list[list[tuple[int, int, int]]]:
    """Per text (an array of word hashes) all its runs as (start, length, period), sorted by start, then period.

    A run is a longest stretch with its smallest period, of at least three periods and 24 words.
    """
    found: list[dict[tuple[int, int], int]] = [{} for _ in texts]
    low, least = 1, MIN_WORDS
    while chosen := [i for i, t in enumerate(texts) if len(t) >= least]:
        # Values that occur once separate the texts, so no run reaches into a neighbour.
        marks = words.mix(np.arange(1, len(chosen) + 2, dtype=np.uint64)).reshape(-1, 1)
        x = np.concatenate([marks[0], *(part for i, m in zip(chosen, marks[1:]) for part in (texts[i], m))])
        starts = np.cumsum([1, *(len(texts[i]) + 1 for i in chosen)])
        if low == 1:
            high, runs = SHORT_PERIOD, _short_runs(x)
        else:
            high = low * 3 // 2
            runs = _long_runs(x, low, high, 2 * low + 1 - high)
        for begin, end, period in runs:
            k = int(np.searchsorted(starts, begin, "right")) - 1
            own = found[chosen[k]]
            place = begin - int(starts[k]), end - begin
            own[place] = min(period, own.get(place, period))  # multiples of a period span the same stretch
        low, least = high + 1, MIN_REPEATS * (high + 1)
    return [sorted((s, n, p) for (s, n), p in own.items()) for own in found]


def _without_repeats(tokens: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by spaces, each run cut to its first period."""
    if runs:
        keep = np.ones(len(tokens), bool)
        for start, length, period in runs:
            keep[start + period:start + length] = False
        tokens = compress(tokens, keep.tolist())
    return b" ".join(tokens)


def collapse_runs(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per row of `docs`: key, `runs` (array of start, length, period) and the `collapsed` text.

    Words are separated by spaces, tabs and line breaks and compared exactly; places are word numbers from
    0. Overlapping runs of different periods are all listed. The collapsed text holds the words that no run
    repeats, joined by single spaces. Null and empty texts have no runs and an empty collapsed text;
    repeated rows are treated alike, and other columns are ignored.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.large_binary())
            begin = 0
            while begin < len(texts):
                tokens, hashes, size = [], [], 0
                while begin + len(tokens) < len(texts) and size < BLOCK_WORDS:
                    own = (texts[begin + len(tokens)].as_py() or b"").split()
                    tokens.append(own)
                    hashes.append(np.fromiter(map(hash, own), np.int64, len(own)).view(np.uint64))
                    size += len(own)
                runs = runs_of(hashes)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(begin, len(tokens)),
                     pa.array([[{"start": s, "length": n, "period": p} for s, n, p in r] for r in runs], schema),
                     pa.array([_without_repeats(t, r) for t, r in zip(tokens, runs)], pa.binary()).cast(pa.string())], [key, "runs", "collapsed"])
                begin += len(tokens)

    schema = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))
    return docs.select(key, text).mapInArrow(search, T.StructType([docs.schema[key], T.StructField("runs", RUNS), T.StructField("collapsed", T.StringType())]))
