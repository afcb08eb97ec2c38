"""Personal data: candidate spans scored by boosted trees over format and context.

Strict patterns (email, ip, card, phone) always count. Looser generators propose every longer
number and every spelled-out address. Boosted trees learn from all candidates what phone numbers
and addresses look like without the marks that make them strict, and a threshold that held-out strict
ones pass selects what is added. The fitted trees become one Column expression, so redaction is a
plain projection without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseclock.llm import spans as S

_LOCAL = r"[A-Za-z0-9._%+-]"
#: A start inside a run of address characters is tried only where the last match ended.
EMAIL = rf"(?:\G|(?<!{_LOCAL})){_LOCAL}+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++"
IP = r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+"
CARD = r"[0-9](?:[\x20-]?[0-9]){15,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
NUMBER = r"[0-9(][\x20().0-9-]{5,}[0-9]"
#: What joins the parts of an address: the sign itself or its name.
_AT, _DOT = r"(?:@|(?i:at))", r"(?:\.|(?i:dot))"
ADDRESS = (rf"(?<!{_LOCAL}){_LOCAL}{{2,64}}\x20?[\[(]?{_AT}[\])]?\x20?[A-Za-z0-9-]+\x20?[\[(]?{_DOT}[\])]?\x20?[A-Za-z]{{2,}}"
           rf"(?:(?:\.|\x20(?i:dot)\x20|\x20?[\[(]{_DOT}[\])]\x20?)[A-Za-z]{{2,}})*+")
#: Signs of an address in any spelling, with the spaces and brackets around them.
MARK = r"\x20?[\[(]?(?:@|\.|\b(?i:at|dot)\b)[\])]?\x20?"
#: Signs with equal space on both sides, unlike those of a sentence that ends after "at noon".
EVEN = (rf"^{_LOCAL}+(?:@|\x20{_AT}\x20|\x20?[\[(]{_AT}[\])]\x20?)[A-Za-z0-9-]+"
        rf"(?:\.|\x20{_DOT}\x20|\x20?[\[(]{_DOT}[\])]\x20?)[A-Za-z]")

KINDS = ("email", "ip", "card", "phone")
LOOSE = ("number", "address")
#: The strict kind that each loose one resembles.
MODELS = {"number": "phone", "address": "email"}
#: None of them tells a plus sign or how an address spells its signs.
FEATURES = ("length", "digits", "separators", "groups", "address", "even", "luhn", "near")
#: Words that announce personal data when they stand shortly before it.
CUE = r"(?i)\b(?:phone|tel|call|fax|mobile|card|visa|account|mail|contact|address|ip)\b"


@dataclass(frozen=True)
class PrivacyParameters:
    #: Greatest weight of all candidates of one sort together, so that frequent sorts don't drown the others.
    weight: int = 5_000
    trees: int = 8
    depth: int = 3
    #: Share of held-out phone numbers and addresses that the threshold must select without their marks.
    found: float = 0.95
    context: int = 24


def digits_of(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether the digit string's check digit is right."""
    def add(acc, i):
        d = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
        return acc + F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def _strict(kind: str, value: Column) -> Column:
    n = F.length(digits_of(value))
    if kind == "ip":
        return F.forall(F.split(value, r"\.", -1), lambda x: x.cast("double") <= 255)
    if kind == "card":
        return F.when((n >= 16) & (n <= 19), passes_luhn(digits_of(value))).otherwise(False)
    return (n >= 8) & (n <= 15) if kind == "phone" else F.lit(True)


def add_candidates(docs: DataFrame, p: PrivacyParameters = PrivacyParameters(), text: str = "text") -> DataFrame:
    """Adds `strict` (spans that always count) and `loose` (candidates with their features)."""
    patterns = dict(zip(KINDS + LOOSE, (EMAIL, IP, CARD, PHONE, NUMBER, ADDRESS)))
    body = F.coalesce(F.col(text), F.lit(""))
    cut = docs.withColumns({f"_p_{k}": S.gap_lengths(body, x) for k, x in patterns.items()})
    found = {k: S.matches(body, x, F.col(f"_p_{k}")) for k, x in patterns.items()}
    valid = lambda kind: F.filter(found[kind], lambda s: _strict(kind, s["value"]))
    strict = F.concat(*(S.labelled(valid(k), k, i) for i, k in enumerate(KINDS)))

    def described(kind, rank):
        def one(s):
            v, begin = s["value"], F.greatest(s["start"] - p.context, F.lit(0))
            d = digits_of(v)
            plain = F.regexp_replace(v, MARK, ".") if kind == "address" else v
            luhn = F.when(F.length(d).between(12, 19), passes_luhn(d)).otherwise(False)
            numbers = (F.length(plain), F.length(d), F.length(plain) - F.length(d), F.regexp_count(v, F.lit("[0-9]+")),
                       F.lit(kind == "address"), v.rlike(EVEN), luhn,
                       F.substring(body, begin + 1, s["start"] - begin).rlike(CUE))
            return F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind"),
                            *(x.cast("double").alias(n) for n, x in zip(FEATURES, numbers)))
        return F.transform(found[kind], one)

    return (cut.withColumns({"strict": F.transform(strict, lambda s: s.dropFields("value")),
                             "loose": F.concat(*(described(k, 4 + i) for i, k in enumerate(LOOSE)))})
            .drop(*(f"_p_{k}" for k in patterns)))


def _overlaps(span: Column, others: Column) -> Column:
    return F.exists(others, lambda o: (o["start"] < span["end"]) & (span["start"] < o["end"]))


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees as (weight, tree) pairs; a tree is a number or (feature, threshold, low, high)."""

    trees: tuple
    #: Lowest selected score by loose kind; kinds that are missing select nothing.
    thresholds: dict[str, float]

    def score(self, span: Column) -> Column:
        def value(tree):
            if isinstance(tree, float):
                return F.lit(tree)
            feature, limit, low, high = tree
            return F.when(span[feature] <= limit, value(low)).otherwise(value(high))
        out = F.lit(0.0)
        for weight, tree in self.trees:
            out = out + weight * value(tree)
        return out

    def selects(self, span: Column) -> Column:
        least = F.lit(float("inf"))
        for kind, threshold in self.thresholds.items():
            least = F.when(span["kind"] == kind, threshold).otherwise(least)
        return self.score(span) >= least


def _tree(node) -> tuple | float:
    if node.getClass().getSimpleName() == "LeafNode":
        return float(node.prediction())
    cut = node.split()
    return FEATURES[cut.featureIndex()], float(cut.threshold()), _tree(node.leftChild()), _tree(node.rightChild())


def fit_spans(candidates: DataFrame, p: PrivacyParameters = PrivacyParameters()) -> SpanModel | None:
    """Fits the trees on all candidates of a table from `add_candidates`.

    Strict phone numbers and addresses are the positive examples. Candidates that no strict span
    overlaps are unlabelled: they may be personal data too, so they only shape the trees, and the
    threshold of each kind comes from positive examples alone. Every fifth of those is kept for it.
    Candidates with equal features count as one example with their number as its weight.
    Without both sorts of examples there is no model and nothing is added.
    """
    c, strict = F.col("c"), F.col("strict")
    resembled = F.when(c["kind"] == "address", MODELS["address"]).otherwise(MODELS["number"])
    like = _overlaps(c, F.filter(strict, lambda s: s["kind"] == resembled))
    others = [x for x in candidates.columns if x not in ("loose", "strict")]  # equal spans of different rows are dealt apart
    each = (candidates.select(F.explode("loose").alias("c"), "strict", *others)
            .select(F.col("c.kind").alias("kind"), *(F.col(f"c.{f}").alias(f) for f in FEATURES),
                    F.when(like, 1.0).when(~_overlaps(c, strict), 0.0).alias("label"),
                    (F.pmod(F.xxhash64("c", *others), F.lit(5)) == 0).alias("fifth")))
    keys = ["kind", "label", "fifth", *FEATURES]
    # A fixed layout, so that reruns fit the same trees.
    examples = each.where("label is not null").groupBy(*keys).agg(F.count("*").alias("n")).repartition(8, *keys).sortWithinPartitions(*keys).cache()
    try:
        sorts = {(r["kind"], r["label"]): r["n"] for r in examples.groupBy("kind", "label").agg(F.sum("n").alias("n")).collect()}
        if len({label for _, label in sorts}) < 2:
            return None
        share = F.lit(1.0)
        for (kind, label), n in sorts.items():
            share = F.when((F.col("kind") == kind) & (F.col("label") == label), min(1.0, p.weight / n)).otherwise(share)
        held = (F.col("label") == 1) & F.col("fifth")
        vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        trainer = GBTClassifier(maxIter=p.trees, maxDepth=p.depth, seed=7, weightCol="weight")
        fitted = trainer.fit(vectors.transform(examples.where(~held).withColumn("weight", F.col("n") * share)))
        trees = tuple((float(w), _tree(t._call_java("rootNode"))) for w, t in zip(fitted.treeWeights, fitted.trees))
        scored = (examples.where(held).groupBy("kind", SpanModel(trees, {}).score(F.struct(*FEATURES)).alias("s")).agg(F.sum("n").alias("n")))
        kind = Window.partitionBy("kind")
        reached = F.sum("n").over(kind.orderBy("s")) >= (1 - p.found) * F.sum("n").over(kind)
        least = scored.withColumn("reached", reached).where("reached").groupBy("kind").agg(F.min("s").alias("least")).collect()
        return SpanModel(trees, {r["kind"]: r["least"] - 1e-9 for r in least})
    finally:
        examples.unpersist()


def private_spans(model: SpanModel | None) -> Column:
    """All spans of a row from `add_candidates`, sorted by kind, then start: strict ones and selected others."""
    strict = F.col("strict")
    if model is None or not model.thresholds:
        chosen = strict
    else:
        more = F.filter("loose", lambda c: model.selects(c) & ~_overlaps(c, strict))
        chosen = F.concat(strict, F.transform(more, lambda c: c.dropFields(*FEATURES)))
    return F.transform(F.array_sort(F.transform(chosen, lambda s: F.struct(
        s["rank"].alias("rank"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))), lambda s: s)


def redact(docs: DataFrame, model: SpanModel | None, p: PrivacyParameters = PrivacyParameters(), text: str = "text") -> DataFrame:
    """Replaces every private span of the text by its kind in square brackets; other columns stay.

    Where spans overlap, the first one names the whole stretch. Null texts stay null.
    """
    t = F.col(text)
    found = add_candidates(docs, p, text).withColumn("_p_spans", private_spans(model))
    start = F.struct(F.array().cast("array<struct<start:int,end:int,kind:string>>").alias("done"),
                     F.lit(0).alias("start"), F.lit(0).alias("end"), F.lit("").alias("kind"))
    own = lambda acc: F.array(F.struct(acc["start"].alias("start"), acc["end"].alias("end"), acc["kind"].alias("kind")))

    def merge(acc, s):
        joins = s["start"] < acc["end"]
        return F.struct(F.when(joins, acc["done"]).otherwise(F.concat(acc["done"], own(acc))).alias("done"),
                        F.when(joins, acc["start"]).otherwise(s["start"]).alias("start"),
                        F.greatest(acc["end"], s["end"]).alias("end"),
                        F.when(joins, acc["kind"]).otherwise(s["kind"]).alias("kind"))

    by_place = F.array_sort(F.transform("_p_spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    m = F.col("_p_merged")
    parts = F.transform(m, lambda s, i: F.concat(
        F.when(s["kind"] == "", "").otherwise(F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))),
        F.substring(t, s["end"] + 1, F.coalesce(F.get(m, i + 1)["start"], F.length(t)) - s["end"])))
    return (found.withColumn("_p_merged", F.aggregate(by_place, start, merge, lambda acc: F.concat(acc["done"], own(acc))))
            .withColumn(text, F.when(F.size("_p_spans") > 0, F.array_join(parts, "")).otherwise(t))
            .select(*docs.columns))
