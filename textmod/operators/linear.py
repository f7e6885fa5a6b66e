"""A linear text classifier, for corpora too large for the forest.

Its features are the forest's: hashed words weighted by how rare they are.  They
stay sparse while it is fitted, so a training row takes a few hundred bytes and
all rows can be used.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmod.operators.features import hashing_tf, stop_words_remover, tokenizer

#: Strength of the pull of all coefficients towards zero.
REGULARISATION = 0.05
PASSES = 60


def _hashing() -> list[Transformer]:
    return [tokenizer("text", "words"), stop_words_remover("words", "filtered_words"), hashing_tf("filtered_words", "raw_features")]


def hashed_words(df: DataFrame, text: str, out: str = "hashed_words") -> DataFrame:
    """Add the hashed words of each text.

    Nothing is learned for them, so models fitted on different rows can share them.
    """
    hashed = PipelineModel(_hashing()).transform(df.select(F.struct("*").alias("_row"), F.col(text).alias("text")))
    return hashed.select("_row.*", F.col("raw_features").alias(out))


def fit_linear(train: DataFrame, text: str, label: str, hashed: bool = False) -> PipelineModel:
    """Fit every stage on ``train``; labels are 0 and 1.  With ``hashed``, ``text`` names a column of ``hashed_words``."""
    rows = train.select(F.col(text).alias("raw_features" if hashed else "text"), F.col(label).cast("double").alias("label"))
    return Pipeline(stages=[
        *([] if hashed else _hashing()),
        IDF(inputCol="raw_features", outputCol="features"),
        LogisticRegression(regParam=REGULARISATION, maxIter=PASSES, family="binomial"),
    ]).fit(rows)


def score_linear(model: PipelineModel, df: DataFrame, text: str, hashed: bool = False) -> DataFrame:
    """Add ``log_odds`` and ``hate_probability`` of label 1 to every row; ``text`` is as in the fit."""
    scored = model.transform(df.select(F.struct("*").alias("_row"), F.col(text).alias("raw_features" if hashed else "text")))
    return (scored.select("_row.*", vector_to_array("rawPrediction")[1].alias("log_odds"))
            .withColumn("hate_probability", 1 / (1 + F.exp(-F.col("log_odds")))))
