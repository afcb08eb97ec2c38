"""Jobs that learn from the task log: unit fill for blank units and case-duration forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caseclock.operators import learn
from caseclock.plans.context import CaseLayers, materialize


def learn_unit_for_blank_tasks(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted work unit for every task line whose native unit is blank."""
    p = CaseLayers(spark, folder, store=False)
    preds, _ = learn.learn_units(learn.unit_examples(p.raw, p.rules, p.table("group_rules")))
    return preds


def predict_case_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast counted business days of open cases."""
    p = CaseLayers(spark, folder, store=False)
    features = materialize(learn.case_features(p.case_mart, p.task_mart), "case_features")  # training reads them many times
    preds, _ = learn.predict_case_duration(features)
    return preds
