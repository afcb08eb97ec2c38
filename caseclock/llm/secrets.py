"""Secret scans: credential patterns, then how widely each found value is shared in the corpus.

A value that several owners or very many repositories carry is an example that people copy; one that
a single owner carries in a few places looks live. Three patterns always count. Other opaque tokens
are reported only if their corpus-wide frequency says that they are live.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseclock.llm import spans as S
from caseclock.llm.storage import stored

ASSIGN = (r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?"
          r"([A-Za-z0-9+/_.=-]+)")
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
OPAQUE = r"[A-Za-z0-9+/_=-]{20,}"

KINDS = ("assign", "access", "hex", "opaque")


@dataclass(frozen=True)
class SecretParameters:
    min_assigned: int = 12
    #: A value seen with at least so many owners is a copied example.
    copied_owners: int = 2
    #: A value in at least so many repositories is a copied example too, even with one owner.
    copied_repositories: int = 20


def _mixed(value: Column) -> Column:
    """Has lower-case and upper-case letters and digits, as random keys do and words do not."""
    return value.rlike("[0-9]") & value.rlike("[a-z]") & value.rlike("[A-Z]")


def secret_candidates(docs: DataFrame, p: SecretParameters = SecretParameters(), text: str = "text") -> DataFrame:
    """Replaces the text by `found`: spans (start, rank, end, kind, value), the value as a hash only."""
    patterns = dict(zip(KINDS, (ASSIGN, ACCESS, HEX, OPAQUE)))
    body = F.coalesce(F.col(text), F.lit(""))
    cut = docs.withColumns({f"_s_{k}": S.gap_lengths(body, x) for k, x in patterns.items()})
    found = {k: S.matches(body, x, F.col(f"_s_{k}"), 2 if k == "assign" else 0) for k, x in patterns.items()}
    found["assign"] = F.filter(found["assign"], lambda s: F.length(s["value"]) >= p.min_assigned)
    base = F.concat(*(S.labelled(found[k], k, i) for i, k in enumerate(KINDS[:3])))
    other = F.filter(S.labelled(found["opaque"], "opaque", 3), lambda s: _mixed(s["value"]))
    hidden = lambda spans: F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), s["rank"].alias("rank"), s["end"].alias("end"), s["kind"].alias("kind"),
        F.xxhash64(s["value"]).alias("value")))
    b = F.col("_s_base")
    free = F.filter(F.col("_s_other"), lambda o: ~F.exists(b, lambda s: (s["start"] < o["end"]) & (o["start"] < s["end"])))
    return (cut.withColumns({"_s_base": F.sort_array(hidden(base)), "_s_other": hidden(other)})
            .withColumn("found", F.concat(b, free))
            .drop(text, "_s_base", "_s_other", *(f"_s_{k}" for k in KINDS)))


def value_reach(found: DataFrame, owner: str, repository: str) -> DataFrame:
    """Per value: distinct owners and repositories that carry it; a missing owner counts as one owner."""
    return (found.groupBy("value", F.coalesce(F.col(owner), F.lit("")).alias("_o"), F.col(repository).alias("_r")).count()
            .groupBy("value", "_o").agg(F.count("*").alias("_n"))
            .groupBy("value").agg(F.count("*").alias("owners"), F.sum("_n").alias("repositories")))


def find_secrets(docs: DataFrame, p: SecretParameters = SecretParameters(), text: str = "text",
                 key: str = "doc_id", owner: str = "source", repository: str | None = None) -> DataFrame:
    """One row per document: key and `secrets`, its spans sorted by start and kind.

    Each span holds start, rank, end, kind and `copied`, whether its value is a copied example. The
    three pattern kinds are always reported, opaque tokens only when they are not copied. A null
    text has no spans; repeated rows are scanned alone but count as one repository.
    """
    rows = stored(secret_candidates(docs.select(F.col(key).alias("key"), F.col(owner).cast("string").alias("owner"),
                                                F.col(repository or key).alias("repository"), F.col(text).alias("text")), p)
                  .withColumn("row", F.monotonically_increasing_id()), "secret-spans")
    each = rows.select("row", "owner", "repository", F.explode("found").alias("s")).withColumn("value", F.col("s.value"))
    reach = stored(value_reach(each, "owner", "repository")
                   .where((F.col("owners") >= p.copied_owners) | (F.col("repositories") >= p.copied_repositories)).select("value", F.lit(True).alias("copied")),
                   "copied-secrets")  # a stored side lets adaptive joins split values that very many documents share
    copied = F.coalesce("copied", F.lit(False))
    kept = (each.join(reach, "value", "left").where((F.col("s.kind") != "opaque") | ~copied)
            .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("s.start", "s.rank", "s.end", "s.kind", copied.alias("copied")))).alias("secrets")))
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,copied:boolean>>")
    return rows.join(kept, "row", "left").select(F.col("key").alias(key), F.coalesce("secrets", none).alias("secrets"))
