"""Learn the need code from a message's free text, with Spark ML.

Tokens of the lower-cased message are hashed into a sparse term-count vector
and a multinomial naive Bayes model is fitted: training is a single
distributed aggregation of counts per label (no iteration), and scoring is a
map-side projection, so both scale with the number of executors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Hashed feature space: large enough that distinct message words rarely collide.
NUM_FEATURES = 1 << 18


def has_text(col: str = "message"):
    return F.col(col).isNotNull() & (F.col(col) != "")


def fit_need_model(training: DataFrame, text_col: str = "message", label_col: str = "necessity",
                   smoothing: float = 1.0) -> PipelineModel:
    """Fit tokeniser -> hashed term counts -> naive Bayes on ``(text, label)`` rows."""
    indexer = StringIndexer(inputCol=label_col, outputCol="__label", handleInvalid="skip")
    stages = [
        RegexTokenizer(inputCol=text_col, outputCol="__tokens", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
        HashingTF(inputCol="__tokens", outputCol="__features", numFeatures=NUM_FEATURES),
        indexer,
        NaiveBayes(featuresCol="__features", labelCol="__label", predictionCol="__pred",
                   probabilityCol="__prob", rawPredictionCol="__raw", smoothing=smoothing,
                   modelType="multinomial"),
    ]
    return Pipeline(stages=stages).fit(training)


def predict_need(model: PipelineModel, rows: DataFrame, out_col: str = "predicted_necessity") -> DataFrame:
    """Add ``out_col``, a label seen in training, to every row of ``rows``, whatever label it carries itself."""
    tokens, counts, indexer, bayes = model.stages
    labels = indexer.labels
    # The label indexer is left out: it would drop rows whose own label training never saw.
    scored = bayes.transform(counts.transform(tokens.transform(rows)))
    decoded = IndexToString(inputCol="__pred", outputCol=out_col, labels=labels).transform(scored)
    return decoded.drop("__tokens", "__features", "__raw", "__prob", "__pred")


def consistent_per_id(df: DataFrame, id_col: str, value_col: str) -> DataFrame:
    """Give every row of one id the same value (the least), so copies of a message agree."""
    return df.withColumn(value_col, F.min(value_col).over(Window.partitionBy(id_col)))
