"""Bronze ingest of the raw task extract: personal columns out, headers upper-cased, dates typed."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseclock.functions.timeparse import infer_timestamps

log = logging.getLogger(__name__)

PERSONAL_COLUMNS = ("CODFUNCIONARIO", "FUNCIONARIO", "TERCERO")
NUMERIC_DATE_COLUMNS = ("FECHARADICADOSINA", "FECHAAUTOINICIO")


def read_extract(spark: SparkSession, path: str, schema, columns: list[str] | None = None,
                 fmt: str = "parquet", limit: int | None = None) -> DataFrame:
    """Scan an extract with an explicit schema, optionally a column subset and a row cap."""
    reader = spark.read.schema(schema)
    df = reader.option("header", "true").csv(path) if fmt == "csv" else reader.format(fmt).load(path)
    if columns:
        df = df.select(*columns)
    return df.limit(limit) if limit else df


def drop_pii(df: DataFrame, personal: tuple[str, ...] = PERSONAL_COLUMNS) -> DataFrame:
    """Drop personal columns, matched without regard to case."""
    banned = {p.upper() for p in personal}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.upper() not in banned])


def normalize_headers(df: DataFrame, upper: bool = True) -> DataFrame:
    """Upper-case (or lower-case) every column name."""
    return df.toDF(*[c.upper() if upper else c.lower() for c in df.columns])


def bronze_tasks(raw: DataFrame) -> DataFrame:
    """The bronze task table: no personal column, upper-case headers, numeric dates typed."""
    clean = normalize_headers(drop_pii(raw))
    return infer_timestamps(clean, list(NUMERIC_DATE_COLUMNS))


def write_bronze(df: DataFrame, path: str) -> int:
    """Replace the bronze table at ``path``; return the number of rows written.

    The count comes from a metric observed while writing, so the data is
    scanned once.
    """
    from pyspark.sql import Observation
    obs = Observation("bronze")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    return int(obs.get["rows"])


def ingest_task_extract(raw: DataFrame, path: str) -> DataFrame:
    """Load the extract into bronze at ``path``, reconcile the row counts and read it back."""
    bronze = bronze_tasks(raw)
    read_rows = raw.count()
    written = write_bronze(bronze, path)
    log.info("bronze tasks: %d rows read, %d rows written", read_rows, written)
    if read_rows != written:
        raise RuntimeError(f"bronze load wrote {written} rows for {read_rows} read")
    stored = raw.sparkSession.read.parquet(path)
    leaked = [c for c in stored.columns if c.upper() in PERSONAL_COLUMNS]
    if leaked:
        raise RuntimeError(f"personal columns reached the bronze table: {leaked}")
    return stored
