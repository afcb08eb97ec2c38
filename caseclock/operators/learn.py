"""Learned fills and forecasts, trained and applied as Spark jobs.

learn_units: the native work unit of a task, learned from task name, processes
and permit class with a back-off frequency model -- the most frequent label of
the finest feature combination seen often enough, then coarser ones. Counting
is a grouped aggregate and prediction a join, so training scales with the log.

predict_case_duration: gradient-boosted trees (Spark ML) on decided cases'
attributes and early-task effort, applied to open cases.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseclock.functions.text import fold
from caseclock.operators import groups

log = logging.getLogger(__name__)

UNIT_FEATURES = ("f_task", "f_task_process", "f_process", "f_class")
# Back-off levels, finest first; a level is used when its combination has this many rows.
LEVELS = (UNIT_FEATURES, UNIT_FEATURES[:3], UNIT_FEATURES[:2], UNIT_FEATURES[:1])
MIN_SUPPORT = 5


def unit_examples(raw: DataFrame, rules: groups.RuleSet, group_names: DataFrame) -> DataFrame:
    """Raw rows with features, their unit fold and (when it is a known group) their label."""
    c = groups.unit_group(raw, rules, "ESTADOSGC", "__unit_group")
    ufold = fold(F.col("ESTADOSGC"))
    names = group_names.select(F.col("group_name").alias("__known")).distinct()
    out = c.withColumns({
        "f_task": fold(F.col("TAREA")), "f_task_process": fold(F.col("PROCESOTAREA")),
        "f_process": fold(F.col("PROCESOTRAMITE")), "f_class": fold(F.col("CLASIFICACIONPERMISO")),
        "__ufold": ufold})
    out = out.join(names, F.col("__unit_group") == F.col("__known"), "left")
    return out.select("source_file", "source_row", *UNIT_FEATURES, "__ufold",
                      F.col("__known").alias("label"))


def _best(train: DataFrame, keys: tuple[str, ...], min_support: int, name: str) -> DataFrame:
    counts = train.groupBy(*keys, "label").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy(*keys).agg(F.sum("n").alias("support"),
                                     F.max(F.struct("n", F.col("label"))).alias("b"))
    return (best.where(F.col("support") >= min_support)
            .select(*[F.col(k).alias(f"{name}_{k}") for k in keys], F.col("b.label").alias(name)))


def _apply(rows: DataFrame, tables: list[tuple[str, tuple[str, ...], DataFrame]], default: Column) -> Column:
    out = rows
    for name, keys, table in tables:
        cond = None
        for k in keys:
            c = out[k].eqNullSafe(table[f"{name}_{k}"])
            cond = c if cond is None else cond & c
        out = out.join(table, cond, "left").drop(*[f"{name}_{k}" for k in keys])
    return out.withColumn("pred", F.coalesce(*[F.col(n) for n, _, _ in tables], default))


def learn_units(examples: DataFrame, holdout_mod: int = 5) -> tuple[DataFrame, dict]:
    """Fit on labelled rows outside the hold-out; predict rows with an empty unit fold.

    A part of the training rows decides between the back-off model and the
    per-task baseline: the model must beat the baseline there by more than
    chance would explain. The held-out rows only report both accuracies.
    Returns the predictions (source_file, source_row, grupo_predicho) and the report.
    """
    labelled = examples.where(F.col("label").isNotNull())
    held = (F.col("source_row") % holdout_mod) == 0
    train, test = labelled.where(~held), labelled.where(held)
    most = train.groupBy("label").count().orderBy(F.desc("count"), "label").first()
    default = F.lit(most["label"] if most else None).cast("string")

    def fit(rows: DataFrame) -> tuple[list, list]:
        levels = [(f"m{i}", keys, _best(rows, keys, MIN_SUPPORT if i < len(LEVELS) - 1 else 1, f"m{i}"))
                  for i, keys in enumerate(LEVELS)]
        return levels, [("b0", UNIT_FEATURES[:1], _best(rows, UNIT_FEATURES[:1], 1, "b0"))]

    def accuracy(rows: DataFrame, tables: list) -> tuple[float, int]:
        r = _apply(rows, tables, default).agg(F.avg((F.col("pred") == F.col("label")).cast("double")), F.count("*")).first()
        return r[0] or 0.0, r[1]

    deciding = F.pmod(F.xxhash64("source_file", "source_row"), F.lit(5)) == 0
    trial_model, trial_baseline = fit(train.where(~deciding))
    (trial_m, n), (trial_b, _) = (accuracy(train.where(deciding), t) for t in (trial_model, trial_baseline))
    model, baseline = fit(train)
    chosen = model if n and trial_m - trial_b > 2 * (0.5 / n) ** 0.5 else baseline
    report = {"holdout_accuracy": accuracy(test, model)[0], "baseline_accuracy": accuracy(test, baseline)[0],
              "used": "back-off model" if chosen is model else "per-task baseline"}
    log.info("unit learning: %s", report)
    blank = examples.where(F.col("__ufold") == "")
    preds = _apply(blank, chosen, default).select("source_file", "source_row",
                                                  F.col("pred").alias("grupo_predicho"))
    return preds, report


def case_features(case_mart: DataFrame, task_mart: DataFrame, early: int = 3) -> DataFrame:
    """Per case: attributes plus effort in its first ``early`` tasks (order ascending)."""
    first = (task_mart.where(F.col("tramite_id").isNotNull() & (F.col("tarea_orden") <= early))
             .groupBy("tramite_id").agg(F.coalesce(F.sum("horas_habiles_hasta_hoy"), F.lit(0)).cast("double")
                                        .alias("early_hours"),
                                        F.count(F.lit(1)).cast("double").alias("early_tasks")))
    return (case_mart.join(first, "tramite_id", "left")
            .select("tramite_id", F.coalesce("clasificacion_permiso", F.lit("")).alias("clase"),
                    F.coalesce("tipo_tramite", F.lit("")).alias("tipo"),
                    F.coalesce("estado_sgc", F.lit("")).alias("unidad"),
                    F.coalesce("early_hours", F.lit(0.0)).alias("early_hours"),
                    F.coalesce("early_tasks", F.lit(0.0)).alias("early_tasks"),
                    F.coalesce(F.col("anio_inicio"), F.lit(0)).cast("double").alias("anio"),
                    "fecha_decide", F.col("dias_habiles_sgc").cast("double").alias("dias")))


def _segment_means(train: DataFrame, rows: DataFrame) -> DataFrame:
    """Mean days of the case's (class, type) segment, else its class, else all cases."""
    by_both = train.groupBy("clase", "tipo").agg(F.avg("dias").alias("__m2"))
    by_class = train.groupBy("clase").agg(F.avg("dias").alias("__m1"))
    overall = train.agg(F.avg("dias")).scalar()
    out = rows.join(by_both, ["clase", "tipo"], "left").join(by_class, ["clase"], "left")
    return out.withColumn("prediction", F.coalesce("__m2", "__m1", overall)).drop("__m2", "__m1")


ATTRIBUTES = ("clase", "tipo", "unidad")


def _with_target_means(train: DataFrame, rows: DataFrame, weight: float = 10.0) -> DataFrame:
    """Adds each attribute's mean days over the training rows, drawn towards the overall mean for rare values."""
    mean = train.agg(F.coalesce(F.avg("dias"), F.lit(0.0))).scalar()
    for c in ATTRIBUTES:
        known = train.groupBy(c).agg(F.sum("dias").alias("__s"), F.count("dias").alias("__n"))
        rows = (rows.join(known, c, "left")
                .withColumn(f"{c}_i", (F.coalesce("__s", F.lit(0.0)) + weight * mean) / (F.coalesce("__n", F.lit(0)) + weight))
                .drop("__s", "__n"))
    return rows


def predict_case_duration(features: DataFrame, seed: int = 7) -> tuple[DataFrame, dict]:
    """Train on decided cases with counted days; predict the open (undecided) cases.

    Gradient-boosted trees compete with segment means on a held-out fifth of
    the decided cases; the one with the lower RMSE makes the predictions.
    """
    from pyspark.ml.evaluation import RegressionEvaluator
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import GBTRegressor

    decided = features.where(F.col("fecha_decide").isNotNull() & F.col("dias").isNotNull())
    open_cases = features.where(F.col("fecha_decide").isNull())
    vec = VectorAssembler(inputCols=["clase_i", "tipo_i", "unidad_i", "early_hours", "early_tasks", "anio"],
                          outputCol="x")
    gbt = GBTRegressor(featuresCol="x", labelCol="dias", maxIter=20, maxDepth=3, seed=seed)
    train, test = decided.randomSplit([0.8, 0.2], seed=seed)
    prepared = lambda rows: vec.transform(_with_target_means(train, rows))
    model = gbt.fit(prepared(train))
    rmse = RegressionEvaluator(labelCol="dias", predictionCol="prediction", metricName="rmse")
    has_test = test.limit(1).count() > 0
    gbt_rmse = rmse.evaluate(model.transform(prepared(test))) if has_test else None
    seg_rmse = rmse.evaluate(_segment_means(train, test)) if has_test else None
    use_trees = gbt_rmse is not None and seg_rmse is not None and gbt_rmse < seg_rmse
    report = {"gbt_rmse": gbt_rmse, "segment_mean_rmse": seg_rmse,
              "used": "gradient-boosted trees" if use_trees else "segment means"}
    log.info("case duration model: %s", report)
    scored = model.transform(prepared(open_cases)) if use_trees else _segment_means(decided, open_cases)
    preds = scored.select("tramite_id",
                          F.round(F.greatest(F.col("prediction"), F.lit(0.0)), 4).alias("dias_predichos"))
    return preds, report
