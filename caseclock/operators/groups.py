"""Rule-based work-group classification, the stored group map and its join back.

Rules and rosters are input tables, not code. Exact-match rule kinds become
joins on folded keys, which Spark plans by the tables' file sizes; substring
rules are evaluated as Column expressions built from the rule rows, in rule_id
order.
"""

from __future__ import annotations

import json
import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseclock.config import NO_GROUP
from caseclock.functions.text import fold, key_of_fold, tidy_unit, unit_key

log = logging.getLogger(__name__)

# Distinct task, unit and signer texts are broadcast back to the rows up to this count.
MAX_BROADCAST_TEXTS = 1_000_000

SIGNING_TASK = "firmas"


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only when its row count is within ``max_rows``.

    For lookups over distinct texts: Spark cannot estimate their size, and shuffling
    all rows by a few common texts to find out costs more than counting the lookup.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def _first_substring_group(text: Column, rules: list[tuple[list[str], str]]) -> Column:
    """Group of the first rule whose parts all occur in ``text``; the rules are one constant array."""
    table = F.from_json(F.lit(json.dumps([{"parts": p, "group": g} for p, g in rules])), "array<struct<parts:array<string>,group:string>>")
    fits = F.filter(table, lambda r: F.forall(r["parts"], lambda p: text.contains(p)))
    return F.get(fits, F.lit(0))["group"]


@dataclass
class RuleSet:
    """Rule and roster tables prepared once: exact-match lookups and substring rules.

    The substring rules, being evaluated as expressions, are read in rule_id order.
    """

    override: DataFrame
    fallback: DataFrame
    alias: DataFrame
    signers: DataFrame | None
    unit_contains: list[tuple[list[str], str]]
    task_contains: list[tuple[list[str], str]]


def _exact(rules: DataFrame, kind: str, key: Column, name: str) -> DataFrame:
    """One row per folded key of a rule kind; the lowest rule_id wins."""
    return (rules.where(F.col("rule_kind") == kind)
            .select(key.alias(f"{name}_key"), F.struct("rule_id", "group_name").alias("r"))
            .groupBy(f"{name}_key").agg(F.min("r").alias("r"))
            .select(f"{name}_key", F.col("r.group_name").alias(name)))


def signer_lookup(roster: DataFrame) -> DataFrame:
    """Folded upper-case signer name -> group of the lowest roster_id."""
    return (roster.select(F.upper(fold(F.col("signer_name"))).alias("signer_key"),
                          F.struct("roster_id", "group_name").alias("r"))
            .groupBy("signer_key").agg(F.min("r").alias("r"))
            .select("signer_key", F.col("r.group_name").alias("g_signer")))


def prepare_rules(rules: DataFrame, roster: DataFrame | None) -> RuleSet:
    rows = (rules.where(F.col("rule_kind").isin("unit_contains", "task_contains"))
            .select("rule_id", "rule_kind", "group_name", F.transform(
                F.split("match_text", r"\|", -1),
                lambda p: F.when(F.col("rule_kind") == "unit_contains", unit_key(p)).otherwise(fold(p))).alias("parts"))
            .orderBy("rule_id").collect())
    subs = {k: [(r["parts"], r["group_name"]) for r in rows if r["rule_kind"] == k]
            for k in ("unit_contains", "task_contains")}
    return RuleSet(
        override=_exact(rules, "override", fold(F.col("match_text")), "g_override"),
        fallback=_exact(rules, "fallback", fold(F.col("match_text")), "g_fallback"),
        alias=_exact(rules, "alias", unit_key(F.col("match_text")), "g_alias"),
        signers=None if roster is None else signer_lookup(roster), unit_contains=subs["unit_contains"], task_contains=subs["task_contains"])


def classify(df: DataFrame, rules: RuleSet, with_signers: bool = True, task: str = "TAREA",
             unit: str = "ESTADOSGC", signer: str = "FUNCIONARIO", out: str = "grupo_sgc",
             folded_task: str | None = None, out_without_signer: str | None = None) -> DataFrame:
    """Add the work group of every row, first rule found.

    Order: override on the folded task; for the signing task, the roster group
    of the signer (when ``with_signers``); the unit group from the native unit;
    fallback on the folded task; task substring rules; else 'Sin grupo'. The
    unit group is none for an empty unit fold, else the first unit substring
    rule whose parts all occur in the unit key, else an alias equal to the unit
    key, else the unit text tidied.

    The rules are evaluated once per distinct task, unit and signer text, each in
    a lookup of its own: single texts repeat from row to row, while their
    combinations grow with the log. The lookups are joined back with NULL equal
    to NULL. ``folded_task`` also returns the folded task name under that column,
    ``out_without_signer`` the group the rules give when the signer rule is skipped.
    """
    names = df.select(F.col(task).alias("__task")).distinct().withColumn("__t", fold(F.col("__task")))
    names = (names.join(rules.override, F.col("__t") == F.col("g_override_key"), "left")
             .join(rules.fallback, F.col("__t") == F.col("g_fallback_key"), "left")
             .select("__task", "__t", "g_override",
                     F.coalesce(F.col("g_fallback"), _first_substring_group(F.col("__t"), rules.task_contains),
                                F.lit(NO_GROUP)).alias("__g_task")))
    names = bounded_broadcast(names, MAX_BROADCAST_TEXTS)
    rows = unit_group(df.join(names, df[task].eqNullSafe(names["__task"]), "left"), rules, unit, "__g_unit", df)
    by_signer = F.lit(None).cast("string")
    if with_signers and rules.signers is not None:
        people = df.select(F.col(signer).alias("__signer")).distinct().withColumn("__s", F.upper(fold(F.col("__signer"))))
        people = bounded_broadcast(people.join(rules.signers, F.col("__s") == F.col("signer_key")).select("__signer", "g_signer"),
                                   MAX_BROADCAST_TEXTS)
        rows = rows.join(people, df[signer].eqNullSafe(people["__signer"]), "left")
        by_signer = F.when(F.col("__t") == SIGNING_TASK, F.col("g_signer"))
    groups = {out: F.coalesce("g_override", by_signer, "__g_unit", "__g_task")}
    if folded_task:
        groups[folded_task] = F.col("__t")
    if out_without_signer:
        groups[out_without_signer] = F.coalesce("g_override", "__g_unit", "__g_task")
    return rows.select(*(df[c] for c in df.columns), *(g.alias(name) for name, g in groups.items()))


def unit_group(df: DataFrame, rules: RuleSet, unit: str, out: str, source: DataFrame | None = None) -> DataFrame:
    """Add the unit group alone: none for an empty unit fold, else the first unit
    substring rule, else an alias, else the unit text tidied (per distinct unit).

    ``source`` may name a cheaper place to read the distinct units from.
    """
    units = (df if source is None else source).select(F.col(unit).alias("__u")).distinct()
    tmp = units.withColumn("__ufold", fold(F.col("__u"))).withColumn("__uk", key_of_fold(F.col("__ufold")))
    tmp = tmp.join(rules.alias, F.col("__uk") == F.col("g_alias_key"), "left")
    value = (F.when(F.col("__ufold") == "", F.lit(None).cast("string"))
             .otherwise(F.coalesce(_first_substring_group(F.col("__uk"), rules.unit_contains),
                                   F.col("g_alias"), tidy_unit(F.col("__u")))))
    lookup = bounded_broadcast(tmp.select("__u", value.alias(out)), MAX_BROADCAST_TEXTS)
    return df.join(lookup, df[unit].eqNullSafe(lookup["__u"]), "left").drop("__u")


def group_map(raw: DataFrame, rules: RuleSet) -> DataFrame:
    """Deduplicated (case, order, folded task) -> group, first row in file order.

    Keeps only non-personal columns. The first row per key is the minimum of
    (source_file, source_row, group), a partial aggregate, so no group of rows
    is ever collected in one task.
    """
    classified = classify(raw, rules, folded_task="__norm")
    keyed = classified.select(
        F.col("CODTRAMITE").alias("tramite_id"), F.col("ORDEN").alias("tarea_orden"),
        F.col("__norm").alias("tarea_norm"),
        F.struct("source_file", "source_row", "grupo_sgc").alias("r"))
    return (keyed.groupBy("tramite_id", "tarea_orden", "tarea_norm").agg(F.min("r").alias("r"))
            .select("tramite_id", "tarea_orden", "tarea_norm", F.col("r.grupo_sgc").alias("grupo_sgc")))


def group_coverage(gmap: DataFrame) -> DataFrame:
    """Map rows per work group."""
    return gmap.groupBy("grupo_sgc").agg(F.count(F.lit(1)).alias("filas"))


def coverage_totals(gmap: DataFrame) -> DataFrame:
    """Classified (not 'Sin grupo') and unclassified map-row totals, one row."""
    return gmap.agg(F.count(F.when(F.col("grupo_sgc") != NO_GROUP, 1)).alias("clasificadas"),
                    F.count(F.when(F.col("grupo_sgc") == NO_GROUP, 1)).alias("sin_grupo"),
                    F.count(F.lit(1)).alias("filas"))


def store_group_map(gmap: DataFrame, path: str) -> DataFrame:
    """Write the map as Parquet (replacing what is there) and read it back."""
    spark = gmap.sparkSession
    gmap.write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    totals = coverage_totals(stored).first()
    log.info("group map at %s: %d rows, %d classified, %d without group",
             path, totals["filas"], totals["clasificadas"], totals["sin_grupo"])
    return stored


def attach_groups(tasks: DataFrame, gmap: DataFrame | None, rules: RuleSet) -> DataFrame:
    """Add grupo_lbl to task rows from the stored map, falling back to the rules without signers.

    The match is on (case, order, folded task name) with NULL equal to NULL;
    the map holds one row per key, so the row count cannot grow.
    """
    fallback = classify(tasks, rules, with_signers=False, task="tarea_nombre", unit="estado_sgc",
                        out="__rule_group", folded_task="__norm")
    if gmap is None:
        return fallback.withColumnRenamed("__rule_group", "grupo_lbl").drop("__norm")
    m = gmap.select(F.col("tramite_id").alias("__m_case"), F.col("tarea_orden").alias("__m_order"),
                    F.col("tarea_norm").alias("__m_norm"), F.col("grupo_sgc").alias("__m_group"))
    keyed = fallback
    cond = (keyed["tramite_id"].eqNullSafe(m["__m_case"]) & keyed["tarea_orden"].eqNullSafe(m["__m_order"])
            & keyed["__norm"].eqNullSafe(m["__m_norm"]))
    joined = keyed.join(m, cond, "left")
    mapped = F.when(F.trim(F.col("__m_group")) != "", F.col("__m_group"))
    return (joined.withColumn("grupo_lbl", F.coalesce(mapped, F.col("__rule_group")))
            .drop("__m_case", "__m_order", "__m_norm", "__m_group", "__norm", "__rule_group"))


def check_row_counts(before: DataFrame, after: DataFrame, what: str) -> int:
    """Raise when two DataFrames differ in row count; return the count."""
    a, b = before.count(), after.count()
    if a != b:
        raise RuntimeError(f"{what}: {a} rows in, {b} rows out")
    return b
