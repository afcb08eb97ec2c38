"""Jobs of the classification, label, KPI and feed layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseclock.config import NO_SIGNER
from caseclock.functions.text import fold, unit_key
from caseclock.operators import cases, feeds, groups, kpis, labels
from caseclock.plans.context import CaseLayers
from caseclock.session import fresh_folder, warehouse_path


def build_group_map(spark: SparkSession, folder: str) -> DataFrame:
    """Classify every raw task, store the deduplicated group map and read it back."""
    return groups.store_group_map(CaseLayers(spark, folder).group_map, fresh_folder(spark, "group_map"))


def group_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return groups.group_coverage(CaseLayers(spark, folder).group_map)


def tasks_with_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Task rows with their work group; fails when the join changes the row count."""
    from caseclock.plans.context import materialize
    p = CaseLayers(spark, folder)
    gmap = groups.store_group_map(p.group_map, fresh_folder(spark, "group_map"))
    out = materialize(groups.attach_groups(p.task_mart, gmap, p.rules).select(
        "tramite_id", "tarea_id", "tarea_orden", "tarea_nombre", "contar_dias_habiles", "grupo_lbl"),
        "tasks_with_groups")
    groups.check_row_counts(p.task_mart, out, "group map join")
    return out


def unit_group_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    p = CaseLayers(spark, folder)
    c = groups.classify(p.raw, p.rules)
    return (c.groupBy(unit_key(F.col("ESTADOSGC")).alias("unidad_clave"), F.col("grupo_sgc").alias("grupo"))
            .agg(F.count(F.lit(1)).alias("filas")))


def signing_load_per_group(spark: SparkSession, folder: str) -> DataFrame:
    """Signing tasks per roster group and year; no staff name or code leaves this job."""
    p = CaseLayers(spark, folder)
    signing = p.raw.where((fold(F.col("TAREA")) == groups.SIGNING_TASK) & F.col("INICIATAREA").isNotNull())
    keyed = signing.select("CODTRAMITE", "INICIATAREA", F.upper(fold(F.col("FUNCIONARIO"))).alias("__skey"))
    matched = keyed.join(p.rules.signers, F.col("__skey") == F.col("signer_key"), "left")
    return (matched.groupBy(F.coalesce(F.col("g_signer"), F.lit(NO_SIGNER)).alias("grupo"),
                            F.year("INICIATAREA").alias("anio"))
            .agg(F.count(F.lit(1)).alias("firmas"), F.count_distinct("CODTRAMITE").alias("casos")))


def display_labels(spark: SparkSession, folder: str) -> DataFrame:
    return labels.display_labels(CaseLayers(spark, folder).staged)


def municipality_labels(spark: SparkSession, folder: str) -> DataFrame:
    p = CaseLayers(spark, folder)
    return labels.municipality_labels(p.raw, p.spellings)


def group_family_labels(spark: SparkSession, folder: str) -> DataFrame:
    return labels.group_family_labels(CaseLayers(spark, folder).raw)


def dominant_group_per_case(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.dominant_group(CaseLayers(spark, folder, store=False).grouped_rows)


def modal_unit_per_case(spark: SparkSession, folder: str) -> DataFrame:
    p = CaseLayers(spark, folder, store=False)
    return kpis.modal_unit(p.unit_labels, p.case_mart)


def group_kpis(spark: SparkSession, folder: str) -> DataFrame:
    rows = CaseLayers(spark, folder).grouped_rows
    return kpis.group_kpis(rows, cases.case_mart(rows))


def headline_kpis(spark: SparkSession, folder: str) -> DataFrame:
    p = CaseLayers(spark, folder)
    return kpis.headline_kpis(p.labelled_cases, p.history, p.group_kpis)


def municipality_case_kpis(spark: SparkSession, folder: str) -> DataFrame:
    p = CaseLayers(spark, folder, store=False)
    return kpis.municipality_case_kpis(labels.with_municipality_label(p.case_mart, "municipio", p.spellings))


def open_case_aging_by_municipality(spark: SparkSession, folder: str) -> DataFrame:
    """Open cases per clean municipality label with their business days since case start."""
    p = CaseLayers(spark, folder, store=False)
    labelled = labels.with_municipality_label(p.case_mart, "municipio", p.spellings)
    return kpis.open_case_aging(labelled, p.holidays, p.as_of)


def permit_class_cycle_time(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.permit_class_cycle_time(CaseLayers(spark, folder, store=False).case_mart)


def group_monthly_workload(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.group_monthly_workload(CaseLayers(spark, folder, store=False).grouped_rows)


def open_task_aging(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.open_task_aging(CaseLayers(spark, folder, store=False).grouped_rows)


def task_name_hours(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.task_name_hours(CaseLayers(spark, folder, store=False).task_mart)


def task_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per case, its ordered task list; written as JSON Lines with explicit nulls."""
    out = feeds.task_history(CaseLayers(spark, folder, store=False).history)
    path = warehouse_path(spark, "task_history")
    out.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
    return spark.read.schema(out.schema).json(path)


def label_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    p = CaseLayers(spark, folder, store=False)
    labelled = labels.with_municipality_label(p.case_mart, "municipio", p.spellings)
    return feeds.dictionary(labelled, F.col("label"), F.col("tramite_id"))


def case_feed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Coded case rows; written with their six dictionaries as compact JSON Lines."""
    lab = feeds.case_label_columns(CaseLayers(spark, folder).labelled_cases)
    dicts = feeds.case_feed_dictionaries(lab)
    rows = feeds.case_feed_rows(lab, dicts)
    records = feeds.records(rows, "t", F.col("id"))
    for k, d in dicts.items():
        records = records.unionByName(feeds.dictionary_records(k, d))
    path = warehouse_path(spark, "case_feed_rows")
    feeds.write_feed(records, path)
    t = spark.read.text(f"{path}/section=t")
    return t.select(F.from_json("value", rows.schema).alias("r")).select("r.*")


def case_feed_dictionaries(spark: SparkSession, folder: str) -> DataFrame:
    """The six label dictionaries of the case feed as (dictionary, label, code) rows."""
    return CaseLayers(spark, folder).dictionary_table


def _written(feed: DataFrame, path: str) -> DataFrame:
    """Writes feed records as JSON Lines per section and reads back what was written."""
    feeds.write_feed(feed, path)
    return feed.sparkSession.read.schema("value string, section string").text(path).select("section", F.col("value").alias("record"))


def case_feed(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Case feed records, written as JSON Lines per section under ``path`` (a fresh folder if None)."""
    return _written(CaseLayers(spark, folder).case_feed, path or fresh_folder(spark, "case_feed"))


def task_feed(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Task feed records sharing the group and grouping dictionaries with the case feed."""
    p = CaseLayers(spark, folder)
    return _written(feeds.task_feed(p.task_feed_rows, p.task_dictionaries), path or fresh_folder(spark, "task_feed"))


def task_feed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The coded task rows, read back from the written task feed."""
    p = CaseLayers(spark, folder)
    path = warehouse_path(spark, "task_feed_rows")
    feeds.write_feed(feeds.task_feed(p.task_feed_rows, p.task_dictionaries), path)
    return (spark.read.text(f"{path}/section=x").select(F.from_json("value", p.task_feed_rows.schema).alias("r")).select("r.*"))
