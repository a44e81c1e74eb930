"""A learned churn probability: logistic regression on the five risk signals.

Training and scoring both run on Spark ML, so the fit is distributed
(gradient steps aggregate over partitions) and nothing leaves the cluster
but the fitted coefficients.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.functions import norm_id

SIGNALS = (
    "inactivity_days", "support_ticket_count", "failed_payments", "avg_monthly_spend",
    "avg_session_duration",
)


def _as_doubles(df: DataFrame) -> DataFrame:
    return df.withColumns({s: F.col(s).cast("double") for s in SIGNALS})


def training_set(summary: DataFrame, labels: DataFrame) -> DataFrame:
    """Signals of labelled customers with ``label`` = churned (0/1)."""
    return _as_doubles(summary).join(
        labels.select(norm_id("customer_id").alias("customer_id"), F.col("churned").cast("double").alias("label")),
        "customer_id",
    )


def fit_churn_model(train: DataFrame, reg_param: float = 0.0, max_iter: int = 100) -> PipelineModel:
    """Fit a standardized logistic regression of ``label`` on the five signals."""
    assembler = VectorAssembler(inputCols=list(SIGNALS), outputCol="features", handleInvalid="keep")
    lr = LogisticRegression(
        featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg_param,
        standardization=True,
    )
    return Pipeline(stages=[assembler, lr]).fit(train)


def churn_probability(model: PipelineModel, summary: DataFrame) -> DataFrame:
    """``customer_id, churn_probability`` for every summarized customer."""
    scored = model.transform(_as_doubles(summary))
    return scored.select(
        "customer_id", vector_to_array("probability")[1].alias("churn_probability")
    )


def auc(scored: DataFrame, score_col: str, label_col: str = "label") -> float:
    """Area under the ROC curve of ``score_col`` against a 0/1 label."""
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=score_col, labelCol=label_col, metricName="areaUnderROC"
    )
    return evaluator.evaluate(scored.withColumn(score_col, F.col(score_col).cast("double")))


def calibration(scored: DataFrame, bands: int = 10, score_col: str = "churn_probability") -> DataFrame:
    """Observed churn per fixed-width probability band: ``band`` (0 covers
    [0, 1/bands)), customers, mean predicted probability and observed churn
    rate. Fixed bands need no global ranking, so this is one grouped
    aggregate however many customers are scored."""
    band = F.least(F.floor(F.col(score_col) * bands), F.lit(bands - 1)).cast("int")
    return scored.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg(F.col(score_col).cast("double")).alias("mean_probability"),
        F.avg(F.col("label").cast("double")).alias("observed_churn_rate"),
    )
