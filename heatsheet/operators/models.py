"""Distributed model fitting with Spark ML: linear and logistic regression on feature columns.

Training is a tree aggregation over the executors; scoring is a projection.
Only the fitted coefficients (a few numbers) reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _stages(numeric: Sequence[str], categorical: Sequence[str]) -> list:
    stages = []
    encoded = []
    for c in categorical:
        stages.append(StringIndexer(inputCol=c, outputCol=f"_{c}_idx", handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCol=f"_{c}_idx", outputCol=f"_{c}_vec", handleInvalid="keep"))
        encoded.append(f"_{c}_vec")
    stages.append(VectorAssembler(inputCols=[*numeric, *encoded], outputCol="_features", handleInvalid="keep"))
    return stages


def fit_regression(
    train: DataFrame, label: str, numeric: Sequence[str], categorical: Sequence[str] = (), reg: float = 0.0
):
    """A fitted pipeline predicting ``label`` (column ``prediction``)."""
    model = LinearRegression(featuresCol="_features", labelCol=label, regParam=reg, predictionCol="prediction")
    return Pipeline(stages=[*_stages(numeric, categorical), model]).fit(train)


def fit_classifier(
    train: DataFrame, label: str, numeric: Sequence[str], categorical: Sequence[str] = (), reg: float = 0.0
):
    """A fitted pipeline giving the probability of ``label`` = 1 (column ``probability_1``)."""
    model = LogisticRegression(
        featuresCol="_features", labelCol=label, regParam=reg, probabilityCol="_probability", rawPredictionCol="_raw"
    )
    return Pipeline(stages=[*_stages(numeric, categorical), model]).fit(train)


def predict(model, df: DataFrame) -> DataFrame:
    out = model.transform(df)
    if "_probability" in out.columns:
        out = out.withColumn("probability_1", vector_to_array("_probability")[1])
    return out.drop(*[c for c in out.columns if c.startswith("_") and c not in df.columns])


def roc_auc(scored: DataFrame, label: str, score: str) -> float:
    """Area under the ROC curve of ``score`` against a 0/1 ``label``, computed distributed."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    data = scored.select(F.col(score).cast("double").alias("_s"), F.col(label).cast("double").alias("_y"))
    ev = BinaryClassificationEvaluator(rawPredictionCol="_s", labelCol="_y", metricName="areaUnderROC", numBins=0)
    return ev.evaluate(data)
