"""A per-job view of the inputs and derived tables, each built at most once.

Tables that several outputs read (the grouped, labelled task rows and the
labelled case table) are written once under the shared checkpoint folder and
read back: later stages scan Parquet instead of replaying the whole lineage,
and a lost executor costs a re-read rather than a recomputation.
"""

from __future__ import annotations

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseclock.config import DEFAULT_AS_OF, NO_GROUPING, NO_UNIT
from caseclock.operators import cases, feeds, groups, kpis, labels, staging, worktime
from caseclock.session import fresh_folder
from caseclock.tables import read_table


# Keys of task rows whose groups differ are broadcast back to the rows up to this count.
MAX_MIXED_KEYS = 1_000_000


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the checkpoint root and read it back."""
    path = fresh_folder(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


class CaseLayers:
    """Inputs under ``folder`` and the marts derived from them, as of ``as_of``."""

    def __init__(self, spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF,
                 store: bool = True, **tables: DataFrame):
        """``tables`` may supply already built layers (task_mart, case_mart, calendar, ...)."""
        self.spark, self.folder, self.as_of, self.store = spark, folder, as_of, store
        for name, df in tables.items():
            self.__dict__[name] = df

    def _keep(self, df: DataFrame, name: str) -> DataFrame:
        return materialize(df, name) if self.store else df

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def raw(self) -> DataFrame:
        return self.table("task_log")

    @cached_property
    def staged(self) -> DataFrame:
        return staging.stage_tasks(self.raw)

    @cached_property
    def calendar(self) -> DataFrame:
        return staging.stage_calendar(self.table("nonworking_days"))

    @cached_property
    def holidays(self) -> worktime.HolidayIndex:
        return worktime.holiday_index(self.calendar)

    @cached_property
    def rules(self) -> groups.RuleSet:
        return groups.prepare_rules(self.table("group_rules"), self.table("signer_roster"))

    @cached_property
    def spellings(self) -> DataFrame:
        return self.table("label_spellings")

    @cached_property
    def task_hours(self) -> DataFrame:
        return worktime.task_hours(self.staged, self.holidays, self.as_of)

    @cached_property
    def task_mart(self) -> DataFrame:
        return cases.task_mart(self.task_hours)

    @cached_property
    def group_map(self) -> DataFrame:
        return groups.group_map(self.raw, self.rules)

    @cached_property
    def grouped_mart(self) -> DataFrame:
        """Task mart rows with grupo_lbl, the group the stored map gives their row.

        The map is built from these same raw rows: each row gets the group of the
        first row (file order) sharing its (case, order, folded task). Mostly these
        rows agree, and a row's own group is the map's. Only the keys whose rows
        differ are stored and joined back, so task rows are not shuffled for them.
        """
        c = groups.classify(self.raw, self.rules, folded_task="__norm", out="__g",
                            out_without_signer="__g_nosigner")
        mixed = (c.groupBy(F.col("CODTRAMITE").alias("__mc"), F.col("ORDEN").alias("__mo"),
                           F.col("__norm").alias("__mn"))
                 .agg(F.min(F.struct("source_file", "source_row", "__g")).alias("__r"),
                      F.min("__g").alias("__lo"), F.max("__g").alias("__hi"))
                 .where("__lo != __hi").select("__mc", "__mo", "__mn", F.col("__r.__g").alias("__m")))
        gmap = groups.bounded_broadcast(materialize(mixed, "mixed_groups"), MAX_MIXED_KEYS)
        cond = (c["CODTRAMITE"].eqNullSafe(gmap["__mc"]) & c["ORDEN"].eqNullSafe(gmap["__mo"])
                & c["__norm"].eqNullSafe(gmap["__mn"]))
        first = F.coalesce("__m", "__g")
        j = c.join(gmap, cond, "left").withColumn(
            "grupo_lbl", F.when(F.trim(first) != "", first).otherwise(F.col("__g_nosigner")))
        staged = staging.stage_tasks(j, keep=("grupo_lbl",))
        anchors = cases.anchor_orders(self.staged)
        return cases.task_mart(worktime.task_hours(staged, self.holidays, self.as_of), anchors)

    @cached_property
    def grouped_rows(self) -> DataFrame:
        """The grouped task mart without display labels, for jobs that need none (stored)."""
        return self._keep(self.grouped_mart, "grouped_tasks")

    @cached_property
    def unit_labels(self) -> DataFrame:
        """Task rows with their native unit's display label; reads no group rules."""
        t = labels.with_titles(self.task_mart, {"__sgc": "estado_sgc"}, F.array("ESTADOSGC"), self.raw)
        return t.withColumn("sgc_lbl", F.coalesce("__sgc", F.lit(NO_UNIT))).drop("__sgc")

    @cached_property
    def history(self) -> DataFrame:
        """Task mart rows with grupo_lbl and display labels, row for row (stored)."""
        vocab = F.array(*[F.col(c) for c in ("TAREA", "AGRUPACION", "ESTADOSGC", "PROCESOTRAMITE", "ESTADOTAREA")])
        t = labels.with_titles(self.grouped_mart, {
            "nombre_lbl": "tarea_nombre", "__agr": "agrupacion_sgc", "__sgc": "estado_sgc",
            "proceso_lbl": "proceso", "estado_lbl": "estado_tarea"}, vocab, self.raw)
        t = t.withColumns({"agr_lbl": F.coalesce(F.col("__agr"), F.lit(NO_GROUPING)),
                           "sgc_lbl": F.coalesce(F.col("__sgc"), F.lit(NO_UNIT))}).drop("__agr", "__sgc")
        return self._keep(t, "task_history_rows")

    @cached_property
    def case_mart(self) -> DataFrame:
        return cases.case_mart(self.history if self.store else self.task_mart)

    @cached_property
    def labelled_cases(self) -> DataFrame:
        """Case mart with municipality label, dominant group and modal unit (stored)."""
        lab = labels.with_municipality_label(self.case_mart, "municipio", self.spellings)
        dom = kpis.dominant_group(self.history)
        unit = kpis.modal_unit(self.history, self.case_mart)
        joined = lab.join(dom, "tramite_id", "left").join(unit, "tramite_id", "left")
        return self._keep(joined, "labelled_cases")

    @cached_property
    def group_kpis(self) -> DataFrame:
        return kpis.group_kpis(self.history, self.case_mart)

    @cached_property
    def dictionary_table(self) -> DataFrame:
        """The case feed's label dictionaries as one table (stored)."""
        dicts = feeds.shared_dictionaries(feeds.case_label_columns(self.labelled_cases), self.group_kpis, self.history)
        return self._keep(feeds.dictionary_table(dicts), "case_dictionaries")

    @cached_property
    def dictionaries(self) -> dict[str, DataFrame]:
        return feeds.split_table(self.dictionary_table, feeds.CASE_LABELS)

    @cached_property
    def task_dictionaries(self) -> dict[str, DataFrame]:
        """The task feed's dictionaries: three of its own, two shared with the case feed (stored)."""
        own = self._keep(feeds.dictionary_table(feeds.task_dictionaries(self.history)), "task_dictionaries")
        return feeds.split_table(own, "npe") | {k: self.dictionaries[k] for k in "ga"}

    @cached_property
    def case_feed(self) -> DataFrame:
        head = kpis.headline_kpis(self.labelled_cases, self.history, self.group_kpis)
        return feeds.case_feed(feeds.case_label_columns(self.labelled_cases), self.group_kpis, head, self.dictionaries,
                               F.current_timestamp())

    @cached_property
    def task_feed_rows(self) -> DataFrame:
        return feeds.task_feed_rows(self.history, self.task_dictionaries)
