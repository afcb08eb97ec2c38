"""Data-quality checks. Each check is a predicate; violations are the rows that fail it.

All checks over one table are evaluated in a single aggregate pass, and the
violating rows of a failed check can be written out for review.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseclock.operators.worktime import DURATION_COLUMNS


@dataclass(frozen=True)
class Check:
    """A named check on one table: rows where ``violates`` holds, or repeated values of ``unique``."""

    name: str
    table: str
    violates: Column | None = None
    unique: str | None = None


def check_not_null(c: str, where: Column | None = None) -> Column:
    cond = F.col(c).isNull()
    return cond if where is None else (where & cond)


def check_accepted_values(c: str, values: tuple[str, ...]) -> Column:
    return F.col(c).isNotNull() & ~F.col(c).isin(*values)


def check_non_negative(cols: tuple[str, ...]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.coalesce(F.col(c) < 0, F.lit(False))
    return cond


def hours_when_ends() -> Column:
    """Closed hours missing although both task timestamps exist."""
    return (F.col("fecha_inicia_tarea").isNotNull() & F.col("fecha_finaliza_tarea").isNotNull()
            & F.col("horas_habiles").isNull())


def project_checks() -> list[Check]:
    """The project's eighteen checks over calendar, staged tasks, hours, task mart and case mart."""
    return [
        Check("cal_id_not_null", "calendar", check_not_null("id_nolaboral")),
        Check("cal_id_unique", "calendar", unique="id_nolaboral"),
        Check("cal_date_not_null", "calendar", check_not_null("fecha_no_laborable")),
        Check("cal_date_unique", "calendar", unique="fecha_no_laborable"),
        Check("stg_case_not_null", "staged", check_not_null("tramite_id")),
        Check("stg_order_not_null", "staged", check_not_null("tarea_orden")),
        Check("hours_case_not_null", "task_hours", check_not_null("tramite_id")),
        Check("hours_order_not_null", "task_hours", check_not_null("tarea_orden")),
        Check("hours_when_ends", "task_hours", hours_when_ends()),
        Check("mart_case_not_null", "task_mart", check_not_null("tramite_id")),
        Check("mart_order_not_null", "task_mart", check_not_null("tarea_orden")),
        Check("mart_flag_accepted", "task_mart", check_accepted_values("contar_dias_habiles", ("SI", "NO"))),
        Check("case_id_not_null", "case_mart", check_not_null("tramite_id")),
        Check("case_id_unique", "case_mart", unique="tramite_id"),
        Check("case_n_tareas_not_null", "case_mart", check_not_null("n_tareas")),
        Check("case_n_tareas_sgc_not_null", "case_mart", check_not_null("n_tareas_sgc")),
        Check("durations_non_negative", "task_hours", check_non_negative(DURATION_COLUMNS)),
        Check("hours_present", "task_hours", hours_when_ends()),
    ]


def run_checks(tables: dict[str, DataFrame], checks: list[Check] | None = None) -> DataFrame:
    """(check_name, violations) for every check.

    Row checks on one table share one aggregate; a unique check counts values
    occurring more than once (NULL ignored) with a grouped count.
    """
    checks = checks or project_checks()
    parts = []
    # Tables that are the same DataFrame share one aggregate pass.
    by_frame: dict[int, list[str]] = {}
    for table in dict.fromkeys(c.table for c in checks):
        by_frame.setdefault(id(tables[table]), []).append(table)
    for names in by_frame.values():
        df = tables[names[0]]
        row_checks = [c for c in checks if c.table in names and c.violates is not None]
        if row_checks:
            agg = df.agg(*[F.count(F.when(c.violates, 1)).alias(c.name) for c in row_checks])
            stack = F.explode(F.array(*[F.struct(F.lit(c.name).alias("check_name"),
                                                 F.col(c.name).cast("long").alias("violations"))
                                        for c in row_checks]))
            parts.append(agg.select(stack.alias("r")).select("r.*"))
        for c in checks:
            if c.table in names and c.unique is not None:
                dup = (df.where(F.col(c.unique).isNotNull()).groupBy(c.unique).count()
                       .where(F.col("count") > 1).agg(F.count(F.lit(1)).cast("long").alias("violations")))
                parts.append(dup.select(F.lit(c.name).alias("check_name"), "violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def violating_rows(tables: dict[str, DataFrame], check: Check) -> DataFrame:
    """The rows that make ``check`` fail (for unique checks, all rows of repeated values)."""
    df = tables[check.table]
    if check.violates is not None:
        return df.where(check.violates)
    dups = (df.where(F.col(check.unique).isNotNull()).groupBy(check.unique).count()
            .where(F.col("count") > 1).select(check.unique))
    return df.join(dups, check.unique, "left_semi")


def write_violations(tables: dict[str, DataFrame], summary_rows: list, folder: str,
                     checks: list[Check] | None = None) -> list[str]:
    """Write the violating rows of each failed check under ``folder/<check_name>``."""
    checks = {c.name: c for c in (checks or project_checks())}
    written = []
    for r in summary_rows:
        if r["violations"]:
            path = f"{folder.rstrip('/')}/{r['check_name']}"
            violating_rows(tables, checks[r["check_name"]]).write.mode("overwrite").parquet(path)
            written.append(path)
    return written
