"""Explicit schemas of the raw inputs and a reader that applies them.

Reading with a declared schema skips inference and lets Catalyst prune columns
and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_COORD = T.ArrayType(T.ArrayType(T.ArrayType(T.StructType([
    T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
    T.StructField("z", T.DoubleType()),
]))))

TASK_LOG = T.StructType([
    T.StructField("CODTRAMITE", T.LongType()),
    T.StructField("CODTAREA", T.LongType()),
    T.StructField("ORDEN", T.LongType()),
    T.StructField("TAREA", T.StringType()),
    T.StructField("PROCESOTRAMITE", T.StringType()),
    T.StructField("PROCESOTAREA", T.StringType()),
    T.StructField("CLASIFICACIONPERMISO", T.StringType()),
    T.StructField("TIPOTRAMITE", T.StringType()),
    T.StructField("ESTADOTRAMITE", T.StringType()),
    T.StructField("ESTADOTAREA", T.StringType()),
    T.StructField("ESTADOSGC", T.StringType()),
    T.StructField("AGRUPACION", T.StringType()),
    T.StructField("GRUPO", T.StringType()),
    T.StructField("DECISION", T.StringType()),
    T.StructField("MUNICIPIO", T.StringType()),
    T.StructField("CM", T.StringType()),
    T.StructField("INICIOTRAMITE", T.TimestampNTZType()),
    T.StructField("TERMINATRAMITE", T.TimestampNTZType()),
    T.StructField("INICIATAREA", T.TimestampNTZType()),
    T.StructField("FINALIZATAREA", T.TimestampNTZType()),
    T.StructField("FECHADECIDE", T.StringType()),
    T.StructField("FECHAAUTOINICIO", T.DoubleType()),
    T.StructField("ANIODECIDE", T.LongType()),
    T.StructField("NUMERODECIDE", T.StringType()),
    T.StructField("LONGITUD", T.DoubleType()),
    T.StructField("LATITUD", T.DoubleType()),
    T.StructField("LONGITUDVISITA", T.StringType()),
    T.StructField("LATITUDVISITA", T.StringType()),
    T.StructField("FECHARADICADOSINA", T.LongType()),
    T.StructField("CODFUNCIONARIO", T.LongType()),
    T.StructField("FUNCIONARIO", T.StringType()),
    T.StructField("TERCERO", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("source_row", T.LongType()),
])

NONWORKING_DAYS = T.StructType([
    T.StructField("ID_NOLABORAL", T.LongType()),
    T.StructField("D_DIA", T.TimestampNTZType()),
    T.StructField("YEAR", T.LongType()),
    T.StructField("MONTH", T.LongType()),
    T.StructField("DAY", T.LongType()),
    T.StructField("WEEKDAY_NUM", T.LongType()),
])

GROUP_RULES = T.StructType([
    T.StructField("rule_id", T.LongType()),
    T.StructField("rule_kind", T.StringType()),
    T.StructField("match_text", T.StringType()),
    T.StructField("group_name", T.StringType()),
])

SIGNER_ROSTER = T.StructType([
    T.StructField("roster_id", T.LongType()),
    T.StructField("signer_name", T.StringType()),
    T.StructField("group_name", T.StringType()),
])

LABEL_SPELLINGS = T.StructType([
    T.StructField("label_text", T.StringType()),
    T.StructField("display_label", T.StringType()),
])

BOUNDARY_SHAPES = T.StructType([
    T.StructField("shape_id", T.LongType()),
    T.StructField("layer", T.StringType()),
    T.StructField("MpNombre", T.StringType()),
    T.StructField("MpCodigo", T.StringType()),
    T.StructField("MUNICIPIO", T.StringType()),
    T.StructField("AREA_HA", T.DoubleType()),
    T.StructField("geom_type", T.StringType()),
    T.StructField("coords", _COORD),
])

RIVER_SEGMENTS = T.StructType([
    T.StructField("segment_id", T.LongType()),
    T.StructField("RIO", T.LongType()),
    T.StructField("N_QUEBRADA", T.StringType()),
    T.StructField("SHAPE_LEN", T.DoubleType()),
    T.StructField("geom_type", T.StringType()),
    T.StructField("coords", _COORD),
])

SUBBASIN_SHAPES = T.StructType([
    T.StructField("subbasin_id", T.LongType()),
    T.StructField("N_SUBCUENC", T.StringType()),
    T.StructField("geom_type", T.StringType()),
    T.StructField("coords", _COORD),
])

EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("props", T.StringType()),
])

ORDERS = T.StructType([
    T.StructField("o_orderkey", T.LongType()),
    T.StructField("o_custkey", T.LongType()),
    T.StructField("o_orderstatus", T.StringType()),
    T.StructField("o_totalprice", T.DoubleType()),
    T.StructField("o_orderdate", T.TimestampNTZType()),
    T.StructField("o_orderpriority", T.StringType()),
])

LINEITEM = T.StructType([
    T.StructField("l_orderkey", T.LongType()),
    T.StructField("l_partkey", T.LongType()),
    T.StructField("l_suppkey", T.LongType()),
    T.StructField("l_linenumber", T.IntegerType()),
    T.StructField("l_quantity", T.DoubleType()),
    T.StructField("l_extendedprice", T.DoubleType()),
    T.StructField("l_discount", T.DoubleType()),
    T.StructField("l_tax", T.DoubleType()),
    T.StructField("l_returnflag", T.StringType()),
    T.StructField("l_linestatus", T.StringType()),
    T.StructField("l_shipdate", T.TimestampNTZType()),
])

SCHEMAS = {
    "task_log": TASK_LOG,
    "task_extracts": TASK_LOG,
    "nonworking_days": NONWORKING_DAYS,
    "group_rules": GROUP_RULES,
    "signer_roster": SIGNER_ROSTER,
    "label_spellings": LABEL_SPELLINGS,
    "boundary_shapes": BOUNDARY_SHAPES,
    "river_segments": RIVER_SEGMENTS,
    "subbasin_shapes": SUBBASIN_SHAPES,
    "events": EVENTS,
    "orders": ORDERS,
    "lineitem": LINEITEM,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan ``{folder}/{name}.parquet`` with the table's declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")
