"""Fatality-risk model for motor-vehicle units.

Examples are the current versions of motor-vehicle units. The label is
``DEATH_CNT > 0``; units with a NULL death count are scored but never used as
labels. Units whose ``CRASH_ID`` is divisible by 5 are held out: they never
reach the fitted pipeline and measure its ROC area. Training is Spark ML's
distributed logistic regression on labels hashed to a fixed number of features
plus numeric attributes, so the model's size does not depend on how many
different labels the data holds.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions import labels as L
from crashlens.operators import latest_per_key
from crashlens.schema import UNIT_KEY

CATEGORICAL_FEATURES = [
    "VEH_PARKED_FL",
    "VEH_HNR_FL",
    "VEH_LIC_STATE_ID",
    "VEH_COLOR_ID",
    "VEH_MAKE_ID",
    "VEH_BODY_STYL_ID",
    "FIN_RESP_TYPE_ID",
    "VEH_DMAG_SCL_1_ID",
    "VEH_DMAG_SCL_2_ID",
    "CONTRIB_FACTR_1_ID",
    "CONTRIB_FACTR_2_ID",
]
NUMERIC_FEATURES = ["TOT_INJRY_CNT", "VEH_MOD_YEAR"]
HASHED_FEATURES = 4096
HOLD_OUT_MODULUS = 5


@dataclass
class RiskModelResult:
    """Scores for every current motor-vehicle unit, the fitted pipeline and the held-out ROC area.

    The examples stay persisted while the scores are used; call ``release``
    once they are written.
    """

    scores: DataFrame
    model: PipelineModel
    held_out_auc: float
    examples: DataFrame

    def release(self) -> None:
        self.examples.unpersist()


def model_examples(units: DataFrame) -> DataFrame:
    """Current motor-vehicle units with features, label and hold-out flag."""
    key = list(UNIT_KEY)
    needed = units.select(*key, "REPORTED_AT", "UNIT_DESC_ID", "DEATH_CNT", *CATEGORICAL_FEATURES, *NUMERIC_FEATURES)
    current = latest_per_key(needed, key, "REPORTED_AT").where(F.col("UNIT_DESC_ID") == L.MOTOR_VEHICLE)
    features = [F.coalesce(F.col(c), F.lit("<null>")).alias(f"{c}_label") for c in CATEGORICAL_FEATURES]
    numerics = []
    for c in NUMERIC_FEATURES:
        numerics.append(F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(f"{c}_value"))
        numerics.append(F.col(c).isNull().cast("double").alias(f"{c}_missing"))
    label = F.when(F.col("DEATH_CNT").isNull(), F.lit(None)).otherwise((F.col("DEATH_CNT") > 0).cast("double"))
    held_out = F.pmod(F.col("CRASH_ID"), F.lit(HOLD_OUT_MODULUS)) == 0
    return current.select(*key, *features, *numerics, label.alias("label"), held_out.alias("held_out"))


def build_pipeline(max_iter: int = 50, reg_param: float = 0.01, hashed_features: int = HASHED_FEATURES) -> Pipeline:
    label_cols = [f"{c}_label" for c in CATEGORICAL_FEATURES]
    numeric_cols = [f"{c}_{s}" for c in NUMERIC_FEATURES for s in ("value", "missing")]
    hasher = FeatureHasher(inputCols=label_cols + numeric_cols, outputCol="features", numFeatures=hashed_features)
    classifier = LogisticRegression(
        featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg_param, elasticNetParam=0.0,
        standardization=True,
    )
    return Pipeline(stages=[hasher, classifier])


def fatality_risk_model(units: DataFrame, max_iter: int = 50, reg_param: float = 0.01) -> RiskModelResult:
    """Fit on labelled, non-held-out units; score every current motor-vehicle unit.

    The examples (one deduplicated row per current unit) are persisted
    because fitting passes over them once per optimiser iteration.
    """
    examples = model_examples(units).persist(StorageLevel.MEMORY_AND_DISK)
    training = examples.where(~F.col("held_out") & F.col("label").isNotNull())
    model = build_pipeline(max_iter, reg_param).fit(training)
    scored = model.transform(examples)
    scores = scored.select(*UNIT_KEY, vector_to_array("probability")[1].alias("fatality_score"), "label", "held_out")
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="fatality_score", labelCol="label", metricName="areaUnderROC")
    held_out = scores.where(F.col("held_out") & F.col("label").isNotNull())
    auc = float(evaluator.evaluate(held_out)) if held_out.limit(1).count() else float("nan")
    return RiskModelResult(scores.select(*UNIT_KEY, "fatality_score"), model, auc, examples)
