"""Learn from rated reviews how their words tell the stars."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.text import tokens_of

#: Words share so many weights, whatever the number of texts.
WEIGHTS = 1 << 16


def _with_words(texts: DataFrame) -> DataFrame:
    words = F.coalesce(tokens_of("text"), F.array().cast("array<string>"))
    counted = HashingTF(numFeatures=WEIGHTS, binary=True, inputCol="_words", outputCol="_counts").transform(texts.withColumn("_words", words))
    return Normalizer(inputCol="_counts", outputCol="_features").transform(counted)


def stars_from_text(learned: DataFrame, asked: DataFrame, low: float = 1.0, high: float = 5.0) -> DataFrame:
    """``asked`` (``text``, ...) with the ``prediction`` that ``learned`` (``text, stars``) gives for its text.

    A ridge regression on the words in a text.  Null and empty texts get its
    constant; no prediction leaves ``low`` to ``high``.  Without anything to
    learn from there are no rows.
    """
    if learned.isEmpty():
        return asked.withColumn("prediction", F.lit(low)).limit(0)
    ridge = LinearRegression(featuresCol="_features", labelCol="stars", predictionCol="_prediction", regParam=0.01, standardization=False, maxIter=50)
    model = ridge.fit(_with_words(learned.select("text", F.col("stars").cast("double").alias("stars"))))
    estimate = F.greatest(F.lit(low), F.least(F.lit(high), F.col("_prediction")))
    return model.transform(_with_words(asked)).select(*asked.columns, estimate.alias("prediction"))
