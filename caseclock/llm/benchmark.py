"""Benchmark decontamination: rare n-gram seeds, then Smith-Waterman alignment of whole test items.

A pass over the corpus counts in how many documents each test item's n-grams occur. N-grams far more
frequent than the item's median one are no seeds, so phrases of everyday language start no alignment
while a passage that very many documents copied keeps its seeds. Each place where a seed occurs is aligned
with the whole item, which also scores edited copies.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseclock.llm import words
from caseclock.llm.membership import rows_without
from caseclock.llm.storage import stored


@dataclass(frozen=True)
class LeakParameters:
    #: Words of a seed. Shorter than in exact matching, since an edit breaks every seed it touches.
    width: int = 3
    #: An n-gram is a seed unless it is so many times as frequent as the item's median one.
    rare_factor: int = 4
    #: Lowest alignment score, as a share of the item's words, that counts as a copy.
    min_score: float = 0.6
    #: Words an alignment may reach beyond the item's length on either side.
    slack: float = 0.3
    #: Test items matched in one pass over the documents; more items take more passes.
    items_per_pass: int = 20_000


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """Best local alignment: its score and the place after its last passage word.

    An equal word scores 1; another word in its place, one left out or one put in costs 1.
    """
    steps = np.arange(1, len(passage) + 1)
    above = np.zeros(len(passage) + 1, np.int64)
    best, end = 0, 0
    for w in item:
        here = np.maximum(above[:-1] + np.where(passage == w, 1, -1), np.maximum(above[1:] - 1, 0))
        above[1:] = np.maximum.accumulate(here + steps) - steps
        top = int(above.argmax())
        if above[top] > best:
            best, end = int(above[top]), top
    return best, end


class Seeds:
    """The n-grams of test items in one sorted hash array, with each one's item and place."""

    def __init__(self, ids: list[int], texts: list[str | None], width: int):
        self.ids, self.items, self.width, rows = ids, [], width, []
        for k, t in enumerate(texts):
            data = np.frombuffer((t or "").encode(), np.uint8)
            hashes = words.word_hashes(data, np.array([0, len(data)]), words.MARKS)[0]
            self.items.append(hashes)
            rows += [(g, k, i) for i, g in enumerate(words.runs(hashes, width))]
        rows.sort()
        self.keys = np.array([r[0] for r in rows], np.uint64)
        self.item = np.array([r[1] for r in rows], np.int64)
        self.place = np.array([r[2] for r in rows], np.int64)

    def rare(self, documents: dict[int, int], factor: int) -> Seeds:
        """Leaves out each item's n-grams that far more documents hold than its median one."""
        n = np.array([documents.get(int(k), 0) for k in self.keys.view(np.int64)], np.int64)
        keep = np.zeros(len(n), bool)
        for own in np.split(order := np.argsort(self.item, kind="stable"), np.flatnonzero(np.diff(self.item[order])) + 1):
            if len(own):
                keep[own] = n[own] <= factor * (np.sort(n[own])[(len(own) - 1) // 2] + 1)
        out = object.__new__(Seeds)
        out.__dict__.update(self.__dict__, keys=self.keys[keep], item=self.item[keep], place=self.place[keep])
        return out


def _grams(column: pa.Array, width: int, index: words.HashIndex):
    """Per text with hits: its row, word hashes, and the word places and key places of the hits."""
    for row, data, starts in words.text_blocks(column):
        hashes, _, at = words.word_hashes(data, starts, words.MARKS)
        where, key = index.find(words.runs(hashes, width))
        text = np.searchsorted(at, where, "right") - 1
        inside = where + width <= at[text + 1]
        where, key, text = where[inside], key[inside], text[inside]
        cuts = np.flatnonzero(np.diff(text)) + 1
        for w, k, t in zip(np.split(where, cuts), np.split(key, cuts), np.split(text, cuts)):
            if len(w):
                yield row + int(t[0]), hashes[at[t[0]]:at[t[0] + 1]], w - at[t[0]], k


def _document_counts(docs: DataFrame, seeds: Seeds, p: LeakParameters) -> dict[int, int]:
    known = docs.sparkSession.sparkContext.broadcast(np.unique(seeds.keys))

    def count(batches):
        index = words.HashIndex(known.value)
        total = np.zeros(len(known.value), np.int64)
        for batch in batches:
            for _, _, _, key in _grams(batch.column(0), p.width, index):
                total[np.unique(key)] += 1
        some = total > 0
        yield pa.RecordBatch.from_arrays([pa.array(known.value[some].view(np.int64)), pa.array(total[some])], ["gram", "n"])

    return {r["gram"]: r["n"] for r in docs.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).collect()}


def _aligned(seeds: Seeds, hashes: np.ndarray, where: np.ndarray, key: np.ndarray, p: LeakParameters):
    """The best alignment of each item that has a seed in the text: (item, score, first word, end word)."""
    keys = seeds.keys
    found: dict[int, tuple[float, int, int]] = {}
    done: dict[int, int] = {}
    for w, k in zip(where, key):
        gram = keys[k]
        while k < len(keys) and keys[k] == gram:  # items may share an n-gram
            item = int(seeds.item[k])
            words_in = seeds.items[item]
            reach = int(len(words_in) * p.slack) + 1
            if w >= done.get(item, -1):  # places inside the last aligned stretch are covered
                begin = max(0, int(w) - int(seeds.place[k]) - reach)
                end = int(w) - int(seeds.place[k]) + len(words_in) + reach
                score, last = align(words_in, hashes[begin:end])
                if score / len(words_in) > found.get(item, (0.0, 0, 0))[0]:
                    found[item] = (score / len(words_in), begin, begin + last)
                done[item] = int(w) - int(seeds.place[k]) + len(words_in)
            k += 1
    return [(i, *v) for i, v in found.items() if v[0] >= p.min_score]


def find_leaks(docs: DataFrame, items: DataFrame, p: LeakParameters = LeakParameters(), text: str = "text",
               key: str = "doc_id", item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row per document and test item that it copies: key, item key, score, first_word, end_word.

    Both keys are integers. Words are runs of letters, digits and non-ASCII characters, compared
    without ASCII case. Items of fewer words than a seed, and null texts, match nothing; a repeated
    document gives repeated rows. Items are taken in passes of bounded size.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    tests = items.select(F.col(item_key).cast("long").alias("id"), F.col(item_text).alias("text")).where("text is not null")
    passes = max(1, -(-tests.count() // p.items_per_pass) * 2 - 1)
    schema = f"{key} long, {item_key} long, score double, first_word int, end_word int"

    def one_pass(part: DataFrame) -> DataFrame:
        block = part.collect()
        seeds = Seeds([r["id"] for r in block], [r["text"] for r in block], p.width)
        known = spark.sparkContext.broadcast(seeds.rare(_document_counts(rows, seeds, p), p.rare_factor))

        def search(batches):
            s = known.value
            index = words.HashIndex(s.keys)
            for batch in batches:
                out = [(batch.column(0)[row].as_py(), s.ids[i], score, first, end)
                       for row, hashes, where, k in _grams(batch.column(1), p.width, index)
                       for i, score, first, end in _aligned(s, hashes, where, k, p)]
                columns = list(zip(*out)) or [[]] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64(), pa.int32(), pa.int32()))],
                                                 [key, item_key, "score", "first_word", "end_word"])
        return rows.mapInArrow(search, schema)

    return reduce(DataFrame.union, (one_pass(tests.where(F.pmod(F.xxhash64("id", "text"), F.lit(passes)) == i)) for i in range(passes)))


def without_leaks(docs: DataFrame, items: DataFrame, p: LeakParameters = LeakParameters(), key: str = "doc_id") -> DataFrame:
    """The documents that copy no test item."""
    return rows_without(docs, stored(find_leaks(docs, items, p, key=key).select(key).distinct(), "leaking-documents"), key)
