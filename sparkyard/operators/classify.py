"""Out-of-fold probability scores with Spark MLlib logistic regression.

Every row is scored by a model trained on the other folds only, so no score
has seen its own label. Folds come from a hash of the id, so they are stable
across runs and need no shuffle to assign. Numeric columns are imputed with
their mean, dates become day numbers, and text values are hashed to a fixed
number of slots (NULL counts as a value); this preparation reads no labels.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkyard.session import checkpointed

TEXT_SLOTS = 1 << 14
_NUMERIC = (T.DoubleType, T.FloatType, T.LongType, T.IntegerType, T.ShortType, T.DecimalType)


def feature_frame(df: DataFrame, id_col: str, label_col: str,
                  exclude: Sequence[str] = ()) -> tuple[DataFrame, list[str], list[str]]:
    """Numeric (dates as day numbers) and text feature columns of ``df``."""
    skip = {id_col, label_col, *exclude}
    numeric, text, cols = [], [], [F.col(id_col), F.col(label_col).cast("double").alias("label")]
    for f in df.schema.fields:
        if f.name in skip:
            continue
        if isinstance(f.dataType, _NUMERIC):
            numeric.append(f"n_{f.name}")
            cols.append(F.col(f.name).cast("double").alias(f"n_{f.name}"))
        elif isinstance(f.dataType, T.DateType):
            numeric.append(f"n_{f.name}")
            cols.append(F.unix_date(f.name).cast("double").alias(f"n_{f.name}"))
        elif isinstance(f.dataType, T.StringType):
            text.append(f"t_{f.name}")
            cols.append(F.coalesce(F.concat(F.lit("="), f.name), F.lit("")).alias(f"t_{f.name}"))
    return df.select(*cols), numeric, text


def feature_pipeline(numeric: list[str], text: list[str]) -> Pipeline:
    """Label-free preparation: mean imputation, hashed text, scaling."""
    imputed = [f"{c}_i" for c in numeric]
    stages = [Imputer(inputCols=numeric, outputCols=imputed, strategy="mean")] if numeric else []
    if text:
        stages.append(FeatureHasher(inputCols=text, outputCol="hashed", numFeatures=TEXT_SLOTS))
    stages += [VectorAssembler(inputCols=imputed + ["hashed"] * bool(text), outputCol="raw",
                               handleInvalid="keep"),
               StandardScaler(inputCol="raw", outputCol="features", withMean=False)]
    return Pipeline(stages=stages)


def out_of_fold_scores(df: DataFrame, id_col: str, label_col: str, exclude: Sequence[str] = (),
                       folds: int = 3, reg: float = 0.01) -> DataFrame:
    """``id_col, score``: P(label = 1) for every row from the model of the
    other ``folds - 1`` folds.

    The feature preparation never reads labels, so it is fitted once on all
    rows and its output checkpointed; only the classifier is fitted per fold.
    """
    frame, numeric, text = feature_frame(df, id_col, label_col, exclude)
    prepared = feature_pipeline(numeric, text).fit(frame).transform(frame).select(
        id_col, "label", "features", F.pmod(F.xxhash64(F.col(id_col)), F.lit(folds)).alias("_fold"))
    prepared = checkpointed(prepared)
    scored = None
    for k in range(folds):
        model = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg,
                                   elasticNetParam=0.0, maxIter=100).fit(prepared.where(F.col("_fold") != k))
        part = model.transform(prepared.where(F.col("_fold") == k)).select(
            id_col, vector_to_array("probability")[1].alias("score"))
        scored = part if scored is None else scored.unionByName(part)
    return scored
