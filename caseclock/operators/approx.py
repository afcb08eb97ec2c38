"""Approximate aggregates for dashboards over very large task logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseclock.functions.text import fold


def approx_cases_per_group(tasks: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct cases per group (NULL id counted as one value)."""
    return tasks.groupBy(F.col("grupo_lbl").alias("g")).agg(
        (F.approx_count_distinct("tramite_id", rsd) + F.max(F.col("tramite_id").isNull().cast("int")))
        .cast("double").alias("ntr_aprox"))


def approx_case_days_quantiles(case_mart: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of counted business days per permit class.

    percentile_approx keeps a bounded sketch per group (rank error about
    1 / accuracy) and returns values taken from the data.
    """
    rows = case_mart.where(F.col("dias_habiles_sgc").isNotNull())
    q = F.percentile_approx("dias_habiles_sgc", [0.5, 0.9], accuracy)
    return (rows.groupBy("clasificacion_permiso").agg(F.count(F.lit(1)).alias("casos"), q.alias("q"))
            .select("clasificacion_permiso", "casos",
                    F.col("q")[0].cast("decimal(28,4)").alias("p50"),
                    F.col("q")[1].cast("decimal(28,4)").alias("p90")))


def frequent_task_names(raw: DataFrame, share: float = 0.01) -> DataFrame:
    """Folded task names on at least ``share`` of all rows, with their counts.

    A grouped count with map-side combining is already a one-pass, bounded
    summary of the log (one row per distinct name), so counts are exact, which
    satisfies any error bound; the total N is a scalar subquery.
    """
    counts = raw.groupBy(fold(F.col("TAREA")).alias("tarea_norm")).agg(F.count(F.lit(1)).alias("filas_aprox"))
    total = raw.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col("filas_aprox") >= F.lit(share) * total)
