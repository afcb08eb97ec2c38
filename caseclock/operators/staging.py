"""Silver layer: typed, renamed task rows and the typed calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseclock.functions.timeparse import NUMBER_PATTERN, coerce_timestamp, serial_to_timestamp

# Raw header -> staged name for columns that pass through unchanged.
TASK_RENAMES = (
    ("CODTRAMITE", "tramite_id"),
    ("CODTAREA", "tarea_id"),
    ("ORDEN", "tarea_orden"),
    ("TAREA", "tarea_nombre"),
    ("PROCESOTRAMITE", "proceso"),
    ("PROCESOTAREA", "proceso_tarea"),
    ("CLASIFICACIONPERMISO", "clasificacion_permiso"),
    ("TIPOTRAMITE", "tipo_tramite"),
    ("ESTADOTRAMITE", "estado_tramite"),
    ("ESTADOTAREA", "estado_tarea"),
    ("ESTADOSGC", "estado_sgc"),
    ("AGRUPACION", "agrupacion_sgc"),
    ("GRUPO", "grupo"),
    ("DECISION", "decision"),
    ("MUNICIPIO", "municipio"),
    ("CM", "codigo_municipio"),
    ("INICIOTRAMITE", "fecha_inicio_tramite"),
    ("TERMINATRAMITE", "fecha_fin_tramite"),
    ("INICIATAREA", "fecha_inicia_tarea"),
    ("FINALIZATAREA", "fecha_finaliza_tarea"),
)

STAGED_COLUMNS = (
    "tramite_id", "tarea_id", "tarea_orden", "tarea_nombre", "proceso", "proceso_tarea",
    "clasificacion_permiso", "tipo_tramite", "estado_tramite", "estado_tarea", "estado_sgc",
    "agrupacion_sgc", "grupo", "decision", "municipio", "codigo_municipio",
    "fecha_inicio_tramite", "fecha_fin_tramite", "fecha_inicia_tarea", "fecha_finaliza_tarea",
    "fecha_decide", "fecha_auto_inicio", "anio_decide", "numero_decide",
    "longitud", "latitud", "longitud_visita", "latitud_visita",
)


def safe_double(c) -> F.Column:
    """Double with NaN mapped to NULL."""
    d = c.cast("double")
    return F.when(~F.isnan(d), d)


def decimal_text(c) -> F.Column:
    """Text read as a '.'-separated decimal number, else NULL ('6,25', 'N/D', '' give NULL)."""
    return F.when(c.rlike(NUMBER_PATTERN), F.trim(c).try_cast("double"))


def safe_key(c) -> F.Column:
    """Key to bigint through decimal, so '12.0' gives 12; malformed input gives NULL."""
    return c.cast("string").try_cast("decimal(38,6)").try_cast("long")


def whole_second(ts) -> F.Column:
    """A timestamp rounded half-up to whole seconds."""
    shifted = F.timestamp_add("MICROSECOND", F.lit(500000), ts.cast("timestamp_ntz"))
    return F.make_timestamp_ntz(F.year(shifted), F.month(shifted), F.dayofmonth(shifted), F.hour(shifted),
                                F.minute(shifted), F.second(shifted))


def stage_tasks(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Select and type the 28 staged task columns; one row per raw row, repeats kept.

    ``keep`` names extra raw columns carried along unchanged after the staged ones.
    """
    cols = [F.col(src).alias(dst) for src, dst in TASK_RENAMES]
    auto = F.col("FECHAAUTOINICIO")
    # Bronze tables already carry it as a timestamp; raw extracts as a day serial.
    typed = raw.schema["FECHAAUTOINICIO"].dataType.typeName().startswith("timestamp")
    return raw.select(
        *cols,
        coerce_timestamp(F.col("FECHADECIDE")).alias("fecha_decide"),
        (whole_second(auto) if typed else serial_to_timestamp(auto.cast("double"))).alias("fecha_auto_inicio"),
        F.col("ANIODECIDE").alias("anio_decide"),
        F.col("NUMERODECIDE").alias("numero_decide"),
        safe_double(F.col("LONGITUD")).alias("longitud"),
        safe_double(F.col("LATITUD")).alias("latitud"),
        decimal_text(F.col("LONGITUDVISITA")).alias("longitud_visita"),
        decimal_text(F.col("LATITUDVISITA")).alias("latitud_visita"),
        *[F.col(k) for k in keep],
    ).select(*STAGED_COLUMNS, *keep)


def _by_upper_name(df: DataFrame, name: str) -> F.Column:
    for c in df.columns:
        if c.upper() == name:
            return F.col(f"`{c}`")
    return F.lit(None)


def stage_calendar(raw: DataFrame) -> DataFrame:
    """Typed calendar of non-working dates; headers matched without regard to case.

    One row per input row: repeated dates are kept here and reported by the
    quality checks. The date drops any time of day.
    """
    return raw.select(
        _by_upper_name(raw, "ID_NOLABORAL").cast("long").alias("id_nolaboral"),
        F.to_date(_by_upper_name(raw, "D_DIA")).alias("fecha_no_laborable"),
        _by_upper_name(raw, "YEAR").cast("int").alias("anio"),
        _by_upper_name(raw, "MONTH").cast("int").alias("mes"),
        _by_upper_name(raw, "DAY").cast("int").alias("dia"),
        _by_upper_name(raw, "WEEKDAY_NUM").cast("int").alias("dia_semana"),
    )
