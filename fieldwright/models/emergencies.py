"""Classify emergency requisitions from technician comments."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    lit,
    lower,
    regexp_extract_all,
    when,
)

from fieldwright.functions.times import timestamp_ntz_lit
from fieldwright.models.quantities import TRAINING_END
from fieldwright.scratch import materialize
from fieldwright.sources.erp import get_extended_requisitions
from fieldwright.sources.store import Store

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Feature hashing keeps the model size fixed regardless of vocabulary size.
NUM_WORD_FEATURES = 1 << 15


def classify_emergencies(
    spark: SparkSession, data_dir: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Score requisitions for urgency to detect emergencies that were not flagged.

    Trains a bag-of-words logistic regression on the comments of labelled requisitions created
    before `training_end`, and returns a probability for each remaining requisition.
    """
    emergency_flag = col("is_emergency")
    comment_text = lower(coalesce("comments", lit("")))
    requisitions = get_extended_requisitions(Store(spark, data_dir)).select(
        "document_id",
        "created_on",
        when(emergency_flag.isin(0, 1), emergency_flag).alias("label"),
        array_distinct(regexp_extract_all(comment_text, lit(WORD_PATTERN), 0)).alias(
            "words"
        ),
    )
    is_training = col("label").isNotNull() & (
        col("created_on") < timestamp_ntz_lit(training_end)
    )
    # Boilerplate comments are common, so deduplicate examples and use the count as a sample weight.
    training_df = materialize(
        requisitions.filter(is_training).groupBy("words", "label").count()
    )
    scoring_df = requisitions.filter(~is_training)

    min_label, max_label = training_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return scoring_df.select(
            "document_id", "label", lit(float(min_label or 0)).alias("score")
        )
    stages = [
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=NUM_WORD_FEATURES,
            binary=True,
        ),
        LogisticRegression(
            weightCol="count", regParam=0.02, maxIter=20, family="binomial"
        ),
    ]
    predictions = Pipeline(stages=stages).fit(training_df).transform(scoring_df)
    return predictions.select(
        "document_id", "label", vector_to_array("probability")[1].alias("score")
    )
