"""Language identification with interpolated Kneser-Ney character models.

Spark counts the four-character sequences of every training text, and from them the shorter ones and
the totals of all contexts; the model holds each language's smoothed probabilities of the frequent
ones. A text goes to the language that encodes it in the fewest nats per character.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseclock.llm.storage import stored

ORDER = 4
_SHIFT = np.uint64(16)
#: Letters scored together; bounds the memory of very long texts.
BLOCK = 1 << 19


@dataclass(frozen=True)
class LanguageParameters:
    discount: float = 0.75
    #: About how many sequences of each length a model keeps for every language, the most frequent
    #: first. Others are scored through shorter contexts.
    max_sequences: int = 400_000
    #: Share of training texts whose score may fall below the acceptance bound of their language.
    rejected_share: float = 0.001


def characters(text: str) -> np.ndarray:
    """Lower-case letters as 16-bit numbers; every run of other characters is one 0, also at both ends."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = _LETTER[np.minimum(codes, len(_LETTER) - 1)]
    out = np.zeros(len(codes) + 2, np.uint64)
    out[1:-1] = np.where(letters, codes % np.uint32(65535) + np.uint32(1), 0)
    keep = np.ones(len(out), bool)
    keep[1:] = (out[1:] != 0) | (out[:-1] != 0)
    return out[keep]


_LETTER = np.array([chr(c).isalpha() for c in range(0x323B0)] + [False])


def sequences(codes: np.ndarray) -> np.ndarray:
    """All runs of ORDER characters, each packed into one number; missing ones before the start are 0."""
    padded = np.concatenate([np.zeros(ORDER - 2, np.uint64), codes])
    out = padded[:len(padded) - ORDER + 1].copy()
    for k in range(1, ORDER):
        out = (out << _SHIFT) | padded[k:len(padded) - ORDER + 1 + k]
    return out


def count_sequences(train: DataFrame) -> DataFrame:
    """How often each sequence occurs in each language's texts; input columns lang and text."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[np.ndarray]] = {}
        def report(lang):
            values, counts = np.unique(np.concatenate(held.pop(lang)), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array([lang] * len(values)), pa.array(values.view(np.int64)), pa.array(counts)], ["lang", "code", "n"])
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                held.setdefault(lang, []).append(sequences(characters(text.as_py())))
                if len(held[lang]) % 256 == 0 and sum(map(len, held[lang])) > 4_000_000:
                    yield report(lang)
        for lang in list(held):
            yield report(lang)

    return (train.where("lang is not null and text is not null").select("lang", "text")
            .mapInArrow(count, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n")))


class LanguageModel:
    """Kneser-Ney log probabilities of all kept sequences, one column per language.

    `keys[k]` holds the sorted sequences of k+1 characters, `logs[k]` their log probabilities and
    `back[k]` the log weight that each context of k+1 characters gives to the next shorter one.
    """

    def __init__(self, langs: list[str], tables: list[dict[str, tuple[np.ndarray, ...]]], discount: float):
        """`tables[k]` holds each language's sequences of k+1 characters, their counts and their contexts' totals."""
        self.langs, self.bounds = langs, {}
        none = np.zeros(0, np.uint64), np.zeros(0), np.zeros(0)
        self.keys = [np.unique(np.concatenate([x[0] for x in t.values()])) for t in tables]
        self.logs, self.back = [], [None] * ORDER
        letters = len(self.keys[0]) + 1
        for k, keys in enumerate(self.keys):
            prob = np.zeros((len(keys), len(langs)))
            contexts = np.unique(keys >> _SHIFT)
            weight = np.ones((len(contexts), len(langs)))
            for j, lang in enumerate(langs):
                codes, counts, totals = tables[k].get(lang, none)
                share = (counts - discount) / totals
                weight[:, j] -= np.bincount(np.searchsorted(contexts, codes >> _SHIFT), share, len(contexts))
                prob[np.searchsorted(keys, codes), j] = share
            weight = np.maximum(weight, 1e-12)  # what the kept sequences leave for all others
            if k:
                lower = np.exp(self._log(keys & np.uint64((1 << (16 * k)) - 1), k - 1))
                self.back[k - 1] = contexts, np.log(weight).astype(np.float32)
            else:
                lower = 1.0 / letters
                self.unseen = np.log(weight[0] / letters).astype(np.float32)
            self.logs.append(np.log(prob + weight[np.searchsorted(contexts, keys >> _SHIFT)] * lower).astype(np.float32))
        self._index()

    def _index(self):
        self.slots = 1 << 21
        self.table = np.full(self.slots, -1, np.int32)  # where a sequence probably stands in the sorted array
        self.table[self._slot(self.keys[-1])] = np.arange(len(self.keys[-1]), dtype=np.int32)

    def _slot(self, codes: np.ndarray) -> np.ndarray:
        return ((codes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(43)).astype(np.int64)

    def _log(self, codes: np.ndarray, k: int) -> np.ndarray:
        """Log probabilities of sequences of k+1 characters, through shorter contexts where they are unseen."""
        keys = self.keys[k]
        at = np.minimum(np.searchsorted(keys, codes), len(keys) - 1)
        out, lost = self.logs[k][at], np.flatnonzero(keys[at] != codes)
        if len(lost):
            if k == 0:
                out[lost] = self.unseen
            else:
                contexts, weight = self.back[k - 1]
                before = codes[lost] >> _SHIFT
                c = np.minimum(np.searchsorted(contexts, before), len(contexts) - 1)
                step = np.where((contexts[c] == before)[:, None], weight[c], np.float32(0))
                out[lost] = step + self._log(codes[lost] & np.uint64((1 << (16 * k)) - 1), k - 1)
        return out

    def total_log(self, codes: np.ndarray) -> np.ndarray:
        """Summed log probability of the sequences in every language."""
        at = self.table[self._slot(codes)]
        known = (at >= 0) & (self.keys[-1][at] == codes)
        counts = np.bincount(at[known], minlength=len(self.keys[-1]))
        used = np.flatnonzero(counts)
        rest = codes[~known]
        return counts[used] @ self.logs[-1][used] + (self._log(rest, ORDER - 1).sum(axis=0, dtype=np.float64) if len(rest) else 0.0)

    def entropies(self, text: str | None) -> np.ndarray | None:
        """Nats per character in every language; None for a text without a letter."""
        codes = characters(text or "")
        if len(codes) < 2 or not codes.any():
            return None
        runs = sequences(codes)
        return -sum(self.total_log(runs[i:i + BLOCK]) for i in range(0, len(runs), BLOCK)) / len(runs)


def _frequent(level: DataFrame, most: int) -> DataFrame:
    """The rows of all sequences that are among about `most` most frequent ones of any language.

    The limits come from the number of sequences per count; equally frequent ones are chosen by hash.
    """
    limits, held = {}, {}
    for r in sorted(level.groupBy("lang", "n").agg(F.count("*").alias("c")).collect(), key=lambda r: -r["n"]):
        before = held.get(r["lang"], 0)
        held[r["lang"]] = before + r["c"]
        if before < most:
            limits[r["lang"]] = r["lang"], r["n"], min(1.0, (most - before) / r["c"])
    if all(n <= most for n in held.values()):
        return level
    bounds = level.sparkSession.createDataFrame(list(limits.values()), "lang string, least long, share double")
    chance = F.pmod(F.xxhash64("code"), F.lit(1 << 20)) / (1 << 20)
    kept = level.join(bounds, "lang").where((F.col("n") > F.col("least")) | ((F.col("n") == F.col("least")) & (chance < F.col("share"))))
    return level.join(kept.select("code").distinct(), "code", "left_semi")


def _fit(counts: DataFrame, p: LanguageParameters) -> LanguageModel | None:
    """The model of a stored table from `count_sequences`. Only its own tables come to the driver."""
    tables, level = [], counts
    context = Window.partitionBy("lang", F.shiftrightunsigned("code", 16))  # at most 65,536 rows
    for k in range(ORDER - 1, -1, -1):
        rows = _frequent(level.withColumn("total", F.sum("n").over(context)), p.max_sequences).select("lang", "code", "n", "total").toPandas().sort_values("code")
        tables.insert(0, {lang: (g["code"].to_numpy(np.int64).view(np.uint64), g["n"].to_numpy(np.float64), g["total"].to_numpy(np.float64))
                          for lang, g in rows.groupby("lang")})
        if k:  # kinds of characters before each shorter sequence
            level = level.groupBy("lang", F.col("code").bitwiseAND(F.lit((1 << (16 * k)) - 1)).alias("code")).agg(F.count("*").alias("n"))
    langs = sorted(tables[0])
    return LanguageModel(langs, tables, p.discount) if langs else None


def train_languages(train: DataFrame, p: LanguageParameters = LanguageParameters()) -> LanguageModel | None:
    """Learns from all rows (lang, text) with both values; None if there are none.

    The bounds of accepted texts come from every sixteenth text by hash, scored by a model of the
    others. A language without such texts gets the loosest bound of the others.
    """
    apart = F.pmod(F.xxhash64("text"), F.lit(16)) == 0
    most, some = (stored(count_sequences(train.where(x)), "language-sequences") for x in (~apart, apart))
    model = _fit(stored(most.union(some).groupBy("lang", "code").agg(F.sum("n").alias("n")), "language-sequences"), p)
    trial = _fit(most, p)
    if trial:
        bounds = calibrate(trial, train.where(apart), p).bounds
        model.bounds = {lang: bounds.get(lang, max(bounds.values(), default=np.inf)) for lang in model.langs}
    return model


def calibrate(model: LanguageModel, sample: DataFrame, p: LanguageParameters = LanguageParameters()) -> LanguageModel:
    """Sets each language's highest accepted entropy from labelled texts, so that `rejected_share` of them fail.

    A small sample hardly holds such texts, so the bound is at least that of a normal distribution.
    """
    usual = F.avg("nats") + NormalDist().inv_cdf(1 - p.rejected_share) * F.stddev("nats")
    scored = identify(sample, model).where("lang_pred = lang").groupBy("lang_pred").agg(
        F.greatest(F.percentile_approx("nats", 1 - p.rejected_share, 10_000), usual).alias("most"))
    model.bounds = {r["lang_pred"]: r["most"] for r in scored.collect()}
    return model


def identify(docs: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """Adds lang_pred, score (0 to 1), nats per character and `accepted` to every row.

    lang_pred is `und`, with score 0, for null texts, texts without a letter, or without a model.
    The score is the best language's share when entropies compete over 20 characters. `accepted` is
    false for texts that even their best language encodes worse than its calibrated bound. Columns
    of the same names are replaced.
    """
    new = ("lang_pred", "score", "nats", "accepted")
    kept = docs.drop(*new)
    known = docs.sparkSession.sparkContext.broadcast(model)
    names = kept.columns
    at = names.index(text)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = known.value
        for batch in batches:
            rows = []
            for value in batch.column(at):
                h = m.entropies(value.as_py()) if m else None
                if h is None:
                    rows.append(("und", 0.0, None, False))
                    continue
                best = int(h.argmin())
                lang = m.langs[best]
                rows.append((lang, float(1 / np.exp(np.maximum(-700.0, -20 * (h - h[best]))).sum()), float(h[best]), bool(h[best] <= m.bounds.get(lang, np.inf))))
            columns = list(zip(*rows)) or [()] * 4
            arrays = [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.float64(), pa.float64(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *arrays], [*names, *new])

    schema = T.StructType([*kept.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
                           T.StructField("nats", T.DoubleType()), T.StructField("accepted", T.BooleanType())])
    return kept.mapInArrow(predict, schema)
