"""Classify samples as sales-team send-outs or free samples from manually labelled descriptions."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekbook.functions.charges import is_sample, is_sendout
from weekbook.rules import CURRENT_RULES, PERIOD_KEYS, Rules

# Labelled samples from every fifth week are held out as the test set.
HOLDOUT_MODULUS = 5

NUM_HASH_FEATURES = 2**16
THRESHOLD = 0.5

# Three synthetic examples with empty descriptions, one of them a send-out. They ensure both classes
# are present in training, and that the model predicts "free sample" when there are no labels.
_PRIOR_SQL = "VALUES ('', 0D, 2L), ('', 1D, 1L) AS prior(description, label, count)"


def build_labelled_samples(
    charges_df: DataFrame, verdicts_df: DataFrame, rules: Rules = CURRENT_RULES
) -> DataFrame:
    """Return deduplicated samples with their majority ``verdict``, ``role`` and keyword flag."""
    vote_margin = F.count_if("is_sendout") - F.count_if(~F.col("is_sendout"))
    majority_df = verdicts_df.groupBy("charge_id").agg(
        F.when(vote_margin != 0, vote_margin > 0).alias("verdict")
    )
    split = (
        F.when(F.col("verdict").isNull(), "unreviewed")
        .when(F.col("period_no") % HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
    )
    return (
        charges_df.where(is_sample())
        .select(
            "charge_id",
            *PERIOD_KEYS,
            "description",
            is_sendout(rules).alias("keyword_flag")
        )
        .dropDuplicates(["charge_id"])
        .fillna({"description": ""})
        .join(majority_df, "charge_id", "left")
        .withColumn("role", split)
    )


def train_classifier(train_df: DataFrame) -> PipelineModel:
    """Fit logistic regression on a binary bag of words, collapsing duplicates into weights."""
    examples_df = (
        train_df.groupBy("description", F.col("verdict").cast("double").alias("label"))
        .count()
        .unionByName(train_df.sparkSession.sql(_PRIOR_SQL))
    )
    stages = [
        RegexTokenizer(
            inputCol="description", outputCol="words", pattern=r"[^\p{L}\p{N}]+"
        ),
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=NUM_HASH_FEATURES,
            binary=True,
        ),
        LogisticRegression(
            weightCol="count",
            regParam=0.001,
            standardization=False,
            maxIter=15,
            tol=1e-3,
        ),
    ]
    return Pipeline(stages=stages).fit(examples_df)


def score_samples(samples_df: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``score``, the send-out probability, and ``predicted``, the thresholded prediction."""
    score = F.get(vector_to_array(F.col("probability")), 1)
    return model.transform(samples_df).select(
        *samples_df.columns,
        score.alias("score"),
        (score >= THRESHOLD).alias("predicted")
    )
