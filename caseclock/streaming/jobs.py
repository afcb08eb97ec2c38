"""Streaming jobs: hours, case totals, quarantine, reconciliation, group counts, dedup, snapshot refresh.

Every job reads extract files from a landing folder, keeps its progress in a
checkpoint folder and writes batch-keyed outputs under an output root; the
final table of each job is a read over those outputs.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from caseclock.config import DEFAULT_AS_OF, FALLBACK_ANCHOR, PRIMARY_ANCHOR
from caseclock.functions.text import anchor_key
from caseclock.functions.timeparse import coerce_timestamp
from caseclock.operators import cases, groups, staging, worktime
from caseclock.sources.extract import drop_pii
from caseclock.streaming.ledger import (KeyedState, case_bucket, extract_stream, read_all, run_batches, touched_buckets, with_row_key,
                                        write_batch)
from caseclock.tables import TASK_LOG

SOURCE = ["source_file", "source_row"]


def staging_columns(raw: DataFrame) -> list:
    """The staged columns as expressions over raw columns (same as stage_tasks)."""
    from caseclock.functions.timeparse import serial_to_timestamp
    return [F.col(src).alias(dst) for src, dst in staging.TASK_RENAMES] + [
        coerce_timestamp(F.col("FECHADECIDE")).alias("fecha_decide"),
        serial_to_timestamp(F.col("FECHAAUTOINICIO").cast("double")).alias("fecha_auto_inicio"),
        F.col("ANIODECIDE").alias("anio_decide"), F.col("NUMERODECIDE").alias("numero_decide"),
        staging.safe_double(F.col("LONGITUD")).alias("longitud"),
        staging.safe_double(F.col("LATITUD")).alias("latitud"),
        staging.decimal_text(F.col("LONGITUDVISITA")).alias("longitud_visita"),
        staging.decimal_text(F.col("LATITUDVISITA")).alias("latitud_visita"),
    ]


def staged_rows(raw: DataFrame) -> DataFrame:
    return raw.select(*SOURCE, *staging_columns(raw))


# --- task hours --------------------------------------------------------------------------------


def stream_task_hours(spark: SparkSession, landing: str, calendar: DataFrame, out_root: str,
                      checkpoint: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Append the five duration columns of every arriving line to the task hours table once."""
    index = worktime.holiday_index(calendar)

    def handle(batch: DataFrame, batch_id: int) -> None:
        hours = worktime.task_hours(staged_rows(batch), index, as_of)
        write_batch(hours.select(*SOURCE, "tramite_id", "tarea_orden", *worktime.DURATION_COLUMNS),
                    out_root, "task_hours", batch_id)

    run_batches(extract_stream(spark, landing), handle, checkpoint)
    done = read_all(spark, out_root, "task_hours")
    if done is None:
        empty = spark.createDataFrame([], TASK_LOG)
        return worktime.task_hours(staged_rows(empty), index, as_of).select(
            *SOURCE, "tramite_id", "tarea_orden", *worktime.DURATION_COLUMNS)
    return done.drop("batch")


# --- case totals ---------------------------------------------------------------------------------

PARTIAL_COLUMNS = ("n", "n_c", "sh_c", "nh_c", "sd_c", "nd_c", "sh", "nh")
TOTALS_SCHEMA = ("tramite_id bigint, n_tareas bigint, n_tareas_sgc bigint, horas_habiles_sgc decimal(28,4), "
                 "dias_habiles_sgc decimal(28,4), horas_habiles_todas decimal(28,4)")


def case_order_partials(hours: DataFrame) -> DataFrame:
    """Per (case, order): the sums that case totals need, whatever the case's anchor turns out to be.

    A row counts when the case has an anchor, its order is not below it, and
    its own decision-date condition holds; only the last part is known per
    row, so sums are kept per order and the anchor is applied at read time.
    """
    d = F.to_date("fecha_decide")
    cond = (F.col("fecha_decide").isNull()
            | (F.col("fecha_inicia_tarea").isNotNull() & F.col("fecha_finaliza_tarea").isNotNull()
               & (F.to_date("fecha_inicia_tarea") <= d) & (F.to_date("fecha_finaliza_tarea") <= d)))
    key = anchor_key(F.col("tarea_nombre"))
    h, dd = F.col("horas_habiles"), F.col("dias_habiles")
    return (hours.where(F.col("tramite_id").isNotNull()).groupBy("tramite_id", "tarea_orden").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(cond, 1)).alias("n_c"),
        F.sum(F.when(cond, h)).alias("sh_c"), F.count(F.when(cond, h)).alias("nh_c"),
        F.sum(F.when(cond, dd)).alias("sd_c"), F.count(F.when(cond, dd)).alias("nd_c"),
        F.sum(h).alias("sh"), F.count(h).alias("nh"),
        F.max((key == PRIMARY_ANCHOR).cast("int")).alias("p"),
        F.max((key == FALLBACK_ANCHOR).cast("int")).alias("f")))


def merged_partials(partials: DataFrame, *more: str) -> DataFrame:
    """One row per case and order; `more` names columns that depend on the case alone."""
    return partials.groupBy("tramite_id", "tarea_orden", *more).agg(
        *[F.sum(c).alias(c) for c in PARTIAL_COLUMNS], F.max("p").alias("p"), F.max("f").alias("f"))


def totals_from_partials(partials: DataFrame) -> DataFrame:
    """Case totals (as in the case mart) from per-(case, order) partial sums."""
    per_order = merged_partials(partials)
    anchors = per_order.groupBy("tramite_id").agg(
        F.coalesce(F.min(F.when(F.col("p") == 1, F.col("tarea_orden"))),
                   F.min(F.when(F.col("f") == 1, F.col("tarea_orden")))).alias("anchor"))
    j = per_order.join(anchors, "tramite_id")
    counted = F.col("anchor").isNotNull() & (F.col("tarea_orden").isNull() | (F.col("tarea_orden") >= F.col("anchor")))
    agg = j.groupBy("tramite_id").agg(
        F.sum("n").alias("n_tareas"),
        F.sum(F.when(counted, F.col("n_c")).otherwise(0)).alias("n_tareas_sgc"),
        F.sum(F.when(counted, F.col("sh_c"))).alias("sh_c"), F.sum(F.when(counted, F.col("nh_c"))).alias("nh_c"),
        F.sum(F.when(counted, F.col("sd_c"))).alias("sd_c"), F.sum(F.when(counted, F.col("nd_c"))).alias("nd_c"),
        F.sum("sh").alias("sh"), F.sum("nh").alias("nh"))
    return agg.select(
        "tramite_id", F.col("n_tareas").cast("long"), F.col("n_tareas_sgc").cast("long"),
        F.when(F.col("nh_c") > 0, F.col("sh_c")).cast("decimal(28,4)").alias("horas_habiles_sgc"),
        F.when(F.col("nd_c") > 0, F.col("sd_c")).cast("decimal(28,4)").alias("dias_habiles_sgc"),
        F.when(F.col("nh") > 0, F.col("sh")).cast("decimal(28,4)").alias("horas_habiles_todas"))


def stream_case_totals(spark: SparkSession, landing: str, calendar: DataFrame, out_root: str,
                       checkpoint: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Keep per-case totals current as lines arrive; late lines may move a case's anchor.

    Each batch adds its per-(case, order) partials to a keyed state, recomputes
    the totals of the cases it touched from their buckets, and appends only
    those. A case's newest totals replace its earlier ones when the table is read.
    """
    index = worktime.holiday_index(calendar)
    partials_of = lambda rows: case_order_partials(worktime.task_hours(staged_rows(rows), index, as_of)).withColumn("bucket", case_bucket(F.col("tramite_id")))
    state = KeyedState(spark, out_root, "partials", partials_of(spark.createDataFrame([], TASK_LOG)).schema, lambda rows: merged_partials(rows, "bucket"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = state.add(partials_of(batch), batch_id)
        earlier = state.before(batch_id).where(touched_buckets(new)).join(new.select("tramite_id").distinct(), "tramite_id", "left_semi")
        write_batch(totals_from_partials(new.unionByName(earlier)), out_root, "totals", batch_id)

    run_batches(extract_stream(spark, landing), handle, checkpoint)
    totals = read_all(spark, out_root, "totals")
    if totals is None:
        return spark.createDataFrame([], TOTALS_SCHEMA)
    values = [c for c in totals.columns if c not in ("tramite_id", "batch")]
    return (totals.groupBy("tramite_id").agg(F.max_by(F.struct(*values), "batch").alias("t"))
            .select("tramite_id", "t.*"))


# --- quarantine ----------------------------------------------------------------------------------


def quarantine_reason() -> F.Column:
    """First failed validation rule of a raw task line, NULL when it passes."""
    lat, lon = F.col("LATITUD"), F.col("LONGITUD")
    return (F.when(F.col("CODTRAMITE").isNull(), "sin_tramite")
            .when(F.col("ORDEN").isNull(), "sin_orden")
            .when(F.col("INICIATAREA").isNull(), "sin_inicio")
            .when(F.col("FECHADECIDE").isNotNull() & coerce_timestamp(F.col("FECHADECIDE")).isNull(),
                  "fecha_decide_invalida")
            .when(F.isnan(lat) | F.isnan(lon), "punto_invalido"))


def stream_quarantine(spark: SparkSession, landing: str, out_root: str, checkpoint: str) -> DataFrame:
    """Pass good lines on to staging and quarantine bad ones with the first failed rule."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        from pyspark.sql import Observation
        batch = batch.persist()
        labelled = batch.withColumn("motivo", quarantine_reason())
        obs_ok, obs_bad = Observation(f"ok{batch_id}"), Observation(f"bad{batch_id}")
        good = labelled.where(F.col("motivo").isNull()).observe(obs_ok, F.count(F.lit(1)).alias("n"))
        bad = labelled.where(F.col("motivo").isNotNull()).observe(obs_bad, F.count(F.lit(1)).alias("n"))
        write_batch(staged_rows(good), out_root, "staged", batch_id)
        write_batch(bad.select(*SOURCE, "CODTRAMITE", "motivo"), out_root, "quarantine", batch_id)
        read = batch.count()
        if read != obs_ok.get["n"] + obs_bad.get["n"]:
            raise RuntimeError(f"batch {batch_id}: {read} read, {obs_ok.get['n']} passed, "
                               f"{obs_bad.get['n']} quarantined")
        batch.unpersist()

    run_batches(extract_stream(spark, landing), handle, checkpoint)
    done = read_all(spark, out_root, "quarantine")
    if done is None:
        return spark.createDataFrame([], "source_file string, source_row bigint, CODTRAMITE bigint, motivo string")
    return done.drop("batch")


# --- per-file reconciliation ------------------------------------------------------------------------


def stream_file_reconciliation(spark: SparkSession, landing: str, out_root: str, checkpoint: str) -> DataFrame:
    """Per arriving file: rows read and loaded, distinct cases and row-number range."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        loaded_path = write_batch(drop_pii(batch), out_root, "loaded", batch_id)
        loaded = (spark.read.parquet(loaded_path).groupBy("source_file")
                  .agg(F.count(F.lit(1)).alias("cargadas")))
        read = batch.groupBy("source_file").agg(
            F.count(F.lit(1)).alias("filas"), F.count_distinct("CODTRAMITE").alias("casos"),
            F.min("source_row").alias("fila_min"), F.max("source_row").alias("fila_max"))
        report = read.join(loaded, "source_file", "full").select(
            "source_file", F.coalesce("filas", F.lit(0)).alias("filas"),
            F.coalesce("cargadas", F.lit(0)).alias("cargadas"), "casos", "fila_min", "fila_max")
        path = write_batch(report, out_root, "reconciliation", batch_id)
        if spark.read.parquet(path).where(F.col("filas") != F.col("cargadas")).limit(1).count():
            raise RuntimeError(f"batch {batch_id}: loaded and read row counts differ")

    run_batches(extract_stream(spark, landing), handle, checkpoint)
    done = read_all(spark, out_root, "reconciliation")
    if done is None:
        return spark.createDataFrame([], "source_file string, filas bigint, cargadas bigint, casos bigint, "
                                         "fila_min bigint, fila_max bigint")
    return done.drop("batch")


# --- running group counts ------------------------------------------------------------------------------


def stream_group_counts(spark: SparkSession, landing: str, rules: groups.RuleSet, out_root: str,
                        checkpoint: str) -> DataFrame:
    """Running rows and distinct cases per work group as lines arrive."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        c = groups.classify(batch, rules)
        partial = c.groupBy(F.col("grupo_sgc").alias("grupo"), "CODTRAMITE").agg(F.count(F.lit(1)).alias("n"))
        write_batch(partial, out_root, "partials", batch_id)

    run_batches(extract_stream(spark, landing), handle, checkpoint)
    partials = read_all(spark, out_root, "partials")
    if partials is None:
        return spark.createDataFrame([], "grupo string, filas bigint, casos bigint")
    return partials.groupBy("grupo").agg(F.sum("n").cast("long").alias("filas"),
                                         F.count_distinct("CODTRAMITE").alias("casos"))


# --- de-duplication ------------------------------------------------------------------------------------


#: Rows of a file whose marks are one bitmap, as numbered by bitmap_bucket_number.
MARKS = 8 * 4096


def marked_rows(rows: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows whose place (columns file and row) is in ``chosen``, found without a shuffle of ``rows``.

    Chosen places are a bit each, in a bitmap per stretch of a file, so that even very many fit in a broadcast.
    """
    number = F.col("row") + 1
    bitmaps = chosen.groupBy(F.col("file").alias("__file"), F.bitmap_bucket_number(number).alias("__stretch")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("__bits"))
    at = (F.col("row") % MARKS).cast("int")
    byte = F.conv(F.hex(F.substring("__bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    here = (F.col("file") == F.col("__file")) & (F.bitmap_bucket_number(number) == F.col("__stretch"))
    return rows.join(F.broadcast(bitmaps), here).where(F.getbit(byte, at % 8) == 1).drop("__file", "__stretch", "__bits")


def stream_dedup(spark: SparkSession, landing: str, out_root: str, checkpoint: str) -> DataFrame:
    """Drop repeated task lines as they arrive, keeping the first copy in file order.

    Seen lines are remembered by a 256-bit digest of their content in a keyed
    state; copies have the same case, so only the buckets of a batch's cases
    are read. Within a batch the least (source_file, source_row) of each line wins.
    Only digests are shuffled: the winners' places in the landing files select the whole rows.
    """
    state = KeyedState(spark, out_root, "seen", StructType().add("__line", "string"), lambda rows: rows)
    bucket = case_bucket(F.col("CODTRAMITE")).alias("bucket")

    def handle(batch: DataFrame, batch_id: int) -> None:
        place = F.struct(*SOURCE, "file", "row")
        keyed = with_row_key(batch, but=("file", "row")).select(F.unhex("__line").alias("__line"), place.alias("__place"))
        seen = state.before(batch_id).where(touched_buckets(batch.select(bucket))).select(F.unhex("__line").alias("__line"))
        first = keyed.groupBy("__line").agg(F.min("__place").alias("p")).join(seen, "__line", "left_anti")
        path = write_batch(marked_rows(batch, first.select("p.file", "p.row")).select(*TASK_LOG.names), out_root, "kept", batch_id)
        kept = spark.read.schema(TASK_LOG).parquet(path)
        state.add(with_row_key(kept).select("__line", bucket), batch_id)

    arriving = extract_stream(spark, landing).select("*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    run_batches(arriving, handle, checkpoint)
    kept = read_all(spark, out_root, "kept")
    return spark.createDataFrame([], TASK_LOG) if kept is None else kept.select(*TASK_LOG.names)


# --- snapshot refresh ----------------------------------------------------------------------------------

EXTRACT_DATE = r"extract_(\d{8})"

MART_COLUMNS = ("tramite_id", "n_tareas", "n_tareas_sgc", "horas_habiles_sgc", "dias_habiles_sgc",
                "horas_habiles_todas", "latitud", "longitud", "origen_coordenada")


def refresh_on_arrival(spark: SparkSession, landing: str, calendar: DataFrame, out_root: str,
                       checkpoint: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Rebuild and publish the case mart after each batch from the newest full extract.

    A file's extract date is the eight digits after 'extract_' in its name;
    rows of older dates than the newest seen are ignored from then on. Rows lie
    in a folder per date, so a rebuild reads the newest snapshot alone, and each
    rebuild is a new version of the mart: the one before stays readable meanwhile.
    """
    index = worktime.holiday_index(calendar)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        dated = drop_pii(batch).withColumn("extract_date", F.regexp_extract("source_file", EXTRACT_DATE, 1))
        write_batch(dated, out_root, "rows", batch_id, by="extract_date")
        rows = read_all(spark, out_root, "rows").where(F.col("batch") <= batch_id)
        date = F.coalesce(F.col("extract_date").cast("string"), F.lit(""))
        newest = rows.agg(F.max(date)).first()[0]
        snapshot = rows.where(date == newest).drop("extract_date", "batch")
        mart = cases.case_mart(cases.task_mart(worktime.task_hours(staging.stage_tasks(snapshot), index, as_of)))
        write_batch(mart.select(*MART_COLUMNS), out_root, "case_mart", batch_id)

    run_batches(extract_stream(spark, landing), handle, checkpoint)
    marts = read_all(spark, out_root, "case_mart")
    if marts is None:
        return spark.createDataFrame([], "tramite_id bigint, n_tareas bigint, n_tareas_sgc bigint, "
                                         "horas_habiles_sgc decimal(28,4), dias_habiles_sgc decimal(28,4), "
                                         "horas_habiles_todas decimal(28,4), latitud double, longitud double, "
                                         "origen_coordenada string")
    return marts.where(F.col("batch") == marts.agg(F.max("batch")).first()[0]).select(*MART_COLUMNS)
