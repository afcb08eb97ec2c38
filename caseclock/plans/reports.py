"""Jobs of the audit, time-series, map, quality, ingest and approximate layers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseclock.config import BOGOTA_GRID, NATIONAL_GRID
from caseclock.functions.geo import tile_xy, to_web_mercator
from caseclock.operators import approx, audits, coverage, geometry, incremental, nearest, peaks, places, process, quality, rolling, sites, staging, timeline, versions, watersheds
from caseclock.plans import inputs
from caseclock.plans.context import CaseLayers
from caseclock.session import fresh_folder, warehouse_path
from caseclock.sources import extract
from caseclock.sources.tables import publish
from caseclock.tables import read_table


def anchor_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return audits.anchor_coverage(inputs.staged_tasks(spark, folder))


def calendar_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return audits.calendar_gaps(read_table(spark, folder, "nonworking_days"))


def duplicate_task_lines(spark: SparkSession, folder: str) -> DataFrame:
    return audits.duplicate_task_lines(inputs.raw_tasks(spark, folder))


def reversed_task_intervals(spark: SparkSession, folder: str) -> DataFrame:
    return audits.reversed_task_intervals(inputs.staged_tasks(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return audits.late_arrivals(inputs.raw_tasks(spark, folder))


def point_quality(spark: SparkSession, folder: str) -> DataFrame:
    return audits.point_quality(inputs.staged_tasks(spark, folder))


def decision_date_forms(spark: SparkSession, folder: str) -> DataFrame:
    return audits.decision_date_forms(inputs.raw_tasks(spark, folder))


def case_backlog_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return timeline.case_backlog_by_month(inputs.case_mart(spark, folder))


def as_of_open_hours_series(spark: SparkSession, folder: str) -> DataFrame:
    return timeline.as_of_open_hours_series(inputs.staged_tasks(spark, folder), inputs.holidays(spark, folder))


def task_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Process map: which task follows which, how often, in how many cases, and the hours waited."""
    steps = process.task_steps(inputs.staged_tasks(spark, folder), inputs.holidays(spark, folder), fresh_folder(spark, "ordered_tasks"))
    return process.task_transitions(steps)


def case_active_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Per case, business hours with a task running and hours nobody worked on it."""
    return process.active_hours(inputs.staged_tasks(spark, folder), inputs.holidays(spark, folder))


def task_hours_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """The parts that make up each task's business hours."""
    return process.hours_breakdown(inputs.staged_tasks(spark, folder), inputs.holidays(spark, folder))


def case_mart_history(spark: SparkSession, folder: str) -> DataFrame:
    """Case versions over all full extracts; published as a table."""
    extracts = read_table(spark, folder, "task_extracts")
    marts = versions.snapshot_marts(extracts, inputs.holidays(spark, folder))
    dates = extracts.select(versions.extract_date(F.col("source_file")).alias("fecha"))
    return publish(versions.case_versions(marts, dates), warehouse_path(spark, "case_mart_history"))


def incremental_case_mart(spark: SparkSession, folder: str) -> DataFrame:
    """The case mart of the newest full extract, brought forward one extract date after the other.

    Each date's mart is stored before the next is applied; changed, unchanged and withdrawn cases per date go to a report table.
    """
    dated = (staging.stage_tasks(read_table(spark, folder, "task_extracts"), keep=("source_file",))
             .withColumn("fecha", versions.extract_date(F.col("source_file"))).drop("source_file"))
    days = [r[0] for r in dated.where("fecha is not null").select("fecha").distinct().orderBy("fecha").collect()]  # one per extract
    index, report, mart = inputs.holidays(spark, folder), warehouse_path(spark, "incremental_case_mart_report"), None
    for day in days:
        staged = dated.where(F.col("fecha") == F.lit(day)).drop("fecha")
        after = publish(incremental.apply_extract(mart, staged, day, index), warehouse_path(spark, "incremental_case_mart"))
        incremental.extract_report(mart, after, day).write.mode("append").parquet(report)
        mart = after
    if mart is None:
        mart = incremental.apply_extract(None, dated.drop("fecha").limit(0), date(1970, 1, 1), index)
    return mart.select("tramite_id", "n_tareas", "n_tareas_sgc", "horas_habiles_sgc", "dias_habiles_sgc", "horas_habiles_todas",
                       "fecha_inicio_tramite", "fecha_fin_tramite", "fecha_decide", "recalculado")


def case_municipality_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """The municipality polygon around each located case against its recorded municipality."""
    return places.municipality_by_location(inputs.case_mart(spark, folder), read_table(spark, folder, "boundary_shapes"),
                                           read_table(spark, folder, "label_spellings"), NATIONAL_GRID)


def case_nearest_river(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest river or stream to each located case, for water and riverbed permits."""
    return nearest.case_nearest_river(inputs.case_mart(spark, folder), read_table(spark, folder, "river_segments"), BOGOTA_GRID)


def subbasin_water_report(spark: SparkSession, folder: str) -> DataFrame:
    """Area, rivers, streams and permit cases of each sub-basin, to judge the pressure on its water."""
    return watersheds.subbasin_water_report(read_table(spark, folder, "subbasin_shapes"), read_table(spark, folder, "river_segments"),
                                            inputs.case_mart(spark, folder), BOGOTA_GRID)


def permit_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Chains of located cases at most 100 m apart, to see where permits pile up."""
    return sites.permit_sites(inputs.case_mart(spark, folder), BOGOTA_GRID)


def case_tile_density(spark: SparkSession, folder: str, zoom: int = 14) -> DataFrame:
    cases = inputs.case_mart(spark, folder).where(F.col("latitud").isNotNull() & F.col("longitud").isNotNull())
    x, y = tile_xy(F.col("longitud"), F.col("latitud"), zoom)
    return cases.groupBy(x.alias("x"), y.alias("y")).agg(
        F.count(F.lit(1)).alias("casos"),
        F.count(F.when(F.col("origen_coordenada") == "TRAMITE", 1)).alias("tramite_ciudad"),
        F.count(F.when(F.col("origen_coordenada") == "VISITA", 1)).alias("visita"))


def case_points_web_mercator(spark: SparkSession, folder: str) -> DataFrame:
    cases = inputs.case_mart(spark, folder).where(F.col("latitud").isNotNull() & F.col("longitud").isNotNull())
    x, y = to_web_mercator(F.col("longitud"), F.col("latitud"))
    return cases.select("tramite_id", x.alias("x"), y.alias("y"))


def grid_vertices_to_lonlat(spark: SparkSession, folder: str) -> DataFrame:
    return geometry.vertices_lonlat(read_table(spark, folder, "boundary_shapes"), NATIONAL_GRID)


def _stored(df: DataFrame, name: str) -> DataFrame:
    """Keep a layer as Parquet (it is written twice: as features and as rows)."""
    path = warehouse_path(df.sparkSession, f"{name}_rows")
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def municipality_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Municipality polygons; written as GeoJSON features with a 0-based id and the layer name."""
    layer = _stored(geometry.polygon_layer(read_table(spark, folder, "boundary_shapes"), "municipio",
                                           ["MpNombre", "MpCodigo"], NATIONAL_GRID), "municipality_layer")
    geometry.write_features(geometry.geojson_lines(layer, "shape_id", ["MpNombre", "MpCodigo"], "municipio", True),
                            warehouse_path(spark, "layers/municipios"))
    return layer


def urban_perimeter_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Urban perimeter polygons; written as GeoJSON features."""
    layer = _stored(geometry.polygon_layer(read_table(spark, folder, "boundary_shapes"), "perimetro_urbano",
                                           ["MUNICIPIO"], NATIONAL_GRID), "urban_perimeter_layer")
    geometry.write_features(geometry.geojson_lines(layer, "shape_id", ["MUNICIPIO"]),
                            warehouse_path(spark, "layers/perimetro_urbano"))
    return layer


def _river_rows(spark: SparkSession, folder: str) -> DataFrame:
    return geometry.river_layer(read_table(spark, folder, "river_segments"), BOGOTA_GRID)


def river_layer(spark: SparkSession, folder: str) -> DataFrame:
    """River lines; written as GeoJSON features."""
    layer = _stored(_river_rows(spark, folder), "river_layer")
    geometry.write_features(geometry.geojson_lines(layer, "segment_id", ["RIO", "N_QUEBRADA"]),
                            warehouse_path(spark, "layers/red_hidrica"))
    return layer


def river_label_points(spark: SparkSession, folder: str) -> DataFrame:
    """Label points of named main rivers; written as GeoJSON point features."""
    labels = _stored(geometry.label_points(_river_rows(spark, folder)), "river_labels")
    lines = geometry.geojson_lines(labels, "segment_id", ["N_QUEBRADA"],
                                   geom=geometry.point_json(F.col("lon"), F.col("lat")))
    geometry.write_features(lines, warehouse_path(spark, "layers/red_hidrica_labels"))
    return labels


def subbasin_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Sub-basin polygons without gaps between neighbours; written as GeoJSON features, the labels as point features."""
    shapes = read_table(spark, folder, "subbasin_shapes")
    thin = coverage.seamless_layer(shapes, BOGOTA_GRID, "subbasin_id").join(shapes.select("subbasin_id", "N_SUBCUENC"), "subbasin_id")
    layer = _stored(thin.select("subbasin_id", "N_SUBCUENC", "coords", "label_lon", "label_lat"), "subbasin_layer")
    kind = F.when(F.size("coords") > 1, "MultiPolygon").otherwise("Polygon")
    geometry.write_features(geometry.geojson_lines(layer, "subbasin_id", ["N_SUBCUENC"], geom=geometry.geometry_json(kind, F.col("coords"))),
                            warehouse_path(spark, "layers/subcuencas"))
    geometry.write_features(geometry.geojson_lines(layer, "subbasin_id", ["N_SUBCUENC"], geom=geometry.point_json(F.col("label_lon"), F.col("label_lat"))),
                            warehouse_path(spark, "layers/subcuencas_labels"))
    return layer


def simplify_lines_iterative(spark: SparkSession, folder: str) -> DataFrame:
    return geometry.simplify_lines(read_table(spark, folder, "river_segments"), BOGOTA_GRID)


def quality_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The five checked tables; staged and hours rows are the task mart's rows (persisted,
    since the summary and each failed check's rows read it)."""
    from pyspark import StorageLevel

    from caseclock.operators import cases
    mart = inputs.task_mart(spark, folder).persist(StorageLevel.MEMORY_AND_DISK)
    return {"calendar": inputs.calendar(spark, folder), "staged": mart, "task_hours": mart,
            "task_mart": mart, "case_mart": cases.case_mart(mart)}


def quality_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Violations per check; the violating rows of failed checks are kept for review."""
    tables = quality_tables(spark, folder)
    summary = quality.run_checks(tables)
    rows = summary.collect()
    quality.write_violations(tables, rows, warehouse_path(spark, "violations"))
    tables["task_mart"].unpersist()
    return spark.createDataFrame(rows, summary.schema)


def ingest_task_extract(spark: SparkSession, folder: str) -> DataFrame:
    return extract.ingest_task_extract(inputs.raw_tasks(spark, folder), fresh_folder(spark, "bronze_tasks"))


def approx_cases_per_group(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_cases_per_group(CaseLayers(spark, folder, store=False).grouped_rows)


def rolling_year_cases_per_group(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct cases per group over the twelve months up to each month, from stored monthly summaries."""
    path = warehouse_path(spark, "monthly_cases")
    rolling.add_summaries(CaseLayers(spark, folder, store=False).grouped_rows, path)
    return rolling.rolling_cases(spark, path)


def group_peak_load(spark: SparkSession, folder: str) -> DataFrame:
    """The most tasks each group had open at one moment of every month, for planning staff."""
    return peaks.group_peak_load(CaseLayers(spark, folder, store=False).grouped_rows)


def approx_case_days_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_case_days_quantiles(inputs.case_mart(spark, folder))


def approx_frequent_task_names(spark: SparkSession, folder: str) -> DataFrame:
    return approx.frequent_task_names(inputs.raw_tasks(spark, folder))
