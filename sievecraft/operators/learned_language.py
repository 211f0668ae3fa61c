"""A language identifier learned from pages that declare their language.

The label is the ``lang`` attribute of the ``<html>`` element (primary subtag, lower-case);
it is sometimes wrong, so the model is a smoothed multinomial naive Bayes over hashed word
counts, which tolerates label noise and trains in one distributed aggregation pass.  Unlike
the profile detector it learns every declared language, including ones without a profile.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HTML_LANG_RE = r"""(?is)<html(?=[\t\n\f\r />])[^>]*?[\t\n\f\r /]lang[\t\n\f\r ]*=[\t\n\f\r ]*["']?([A-Za-z]{1,8})"""
NUM_FEATURES = 1 << 18


def declared_lang(visible: Column) -> Column:
    """Primary language subtag of ``<html lang>``, lower-case; NULL when absent."""
    tag = F.lower(F.regexp_extract(visible, HTML_LANG_RE, 1))
    return F.when(tag != "", tag)


def fit(labelled: DataFrame, *, text_col: str = "content", label_col: str = "label") -> PipelineModel:
    """Train on rows with a label and non-empty text."""
    train = labelled.where(F.col(label_col).isNotNull() & (F.length(text_col) > 0))
    indexer = StringIndexer(inputCol=label_col, outputCol="_y", handleInvalid="skip")
    stages = [
        RegexTokenizer(inputCol=text_col, outputCol="_words", pattern=" +", toLowercase=False),
        HashingTF(inputCol="_words", outputCol="_tf", numFeatures=NUM_FEATURES),
        indexer,
        NaiveBayes(featuresCol="_tf", labelCol="_y", predictionCol="_pred", modelType="multinomial", smoothing=0.5),
    ]
    model = Pipeline(stages=stages).fit(train)
    labels = model.stages[2].labels
    back = IndexToString(inputCol="_pred", outputCol="_lang", labels=labels)
    return PipelineModel(stages=[model.stages[0], model.stages[1], model.stages[3], back])


def predict(model: PipelineModel, rows: DataFrame, *, text_col: str = "content", out_col: str = "lang") -> DataFrame:
    """Predicted language per row; NULL for empty text."""
    scored = model.transform(rows)
    keep = [c for c in rows.columns]
    return scored.select(*keep, F.when(F.length(text_col) > 0, F.col("_lang")).alias(out_col))
