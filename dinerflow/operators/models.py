"""Learned estimates over restaurants: a rating for unrated restaurants and a rating text for
listings whose text is missing or inconsistent.  Both train and score with Spark ML, whose
learners aggregate statistics across partitions instead of collecting the data."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinerflow.functions.classify import expected_rating_text
from dinerflow.functions.text import nonneg_int_or_null, to_number_or_null

WS = r"(?U)\s"
RATED_MIN, RATED_MAX = 1.8, 5.0
NUMERIC_FEATURES = ["cost", "price", "has_table_booking", "has_online_delivery", "is_delivering_now",
                    "switch_to_order_menu", "log_votes", "country_idx"]


def restaurant_features(rows: DataFrame) -> DataFrame:
    """Model inputs of listing rows: numeric attributes and a bag of categorical tokens
    (country, city, currency and each trimmed, lower-cased cuisine)."""
    cuisines = F.transform(F.split(F.coalesce("cuisines", F.lit("")), ","),
                           lambda t: F.concat(F.lit("cuisine="), F.lower(F.regexp_replace(t, rf"^{WS}+|{WS}+$", ""))))
    tokens = F.concat(
        F.array(F.concat(F.lit("country="), F.coalesce(F.col("country_code").cast("string"), F.lit("?"))),
                F.concat(F.lit("city="), F.coalesce(F.lower("city"), F.lit("?"))),
                F.concat(F.lit("currency="), F.coalesce("currency", F.lit("?")))),
        F.filter(cuisines, lambda t: t != "cuisine="))
    votes = nonneg_int_or_null("votes")
    return rows.select(
        "*",
        to_number_or_null("aggregate_rating").alias("r"),
        tokens.alias("tokens"),
        F.coalesce(F.col("average_cost_for_two"), F.lit(-1)).cast("double").alias("cost"),
        F.coalesce(F.col("price_range"), F.lit(-1)).cast("double").alias("price"),
        F.coalesce(F.log1p(votes.cast("double")), F.lit(-1.0)).alias("log_votes"),
        F.coalesce(F.col("country_code"), F.lit(-1)).cast("double").alias("country_idx"),
    ).fillna(-1, subset=["has_table_booking", "has_online_delivery", "is_delivering_now", "switch_to_order_menu"])


def rating_pipeline(seed: int = 7) -> Pipeline:
    """Hashed categorical tokens plus numeric attributes into gradient-boosted trees."""
    hashed = HashingTF(inputCol="tokens", outputCol="token_vec", numFeatures=512)
    assembled = VectorAssembler(inputCols=[*NUMERIC_FEATURES, "token_vec"], outputCol="features",
                                handleInvalid="keep")
    gbt = GBTRegressor(featuresCol="features", labelCol="r", maxIter=80, maxDepth=3, stepSize=0.05,
                       subsamplingRate=0.8, seed=seed)
    return Pipeline(stages=[hashed, assembled, gbt])


def labelled_ratings(features: DataFrame) -> DataFrame:
    return features.where(F.col("r").between(RATED_MIN, RATED_MAX))


def unrated(features: DataFrame) -> DataFrame:
    return features.where(F.col("r").isNull() | (F.col("r") == 0))


def fit_rating_model(features: DataFrame, seed: int = 7) -> PipelineModel:
    return rating_pipeline(seed).fit(labelled_ratings(features))


def clipped_estimate(scored: DataFrame) -> DataFrame:
    return scored.withColumn("estimate", F.least(F.greatest(F.col("prediction"), F.lit(RATED_MIN)),
                                                 F.lit(RATED_MAX)))


def rating_holdout_mae(features: DataFrame, seed: int = 7, test_share: float = 0.2) -> tuple[float, float]:
    """Mean absolute error on a held-out share of labelled restaurants, for the model and
    for predicting each country's labelled mean (the baseline it has to beat)."""
    labelled = labelled_ratings(features)
    train, test = labelled.randomSplit([1 - test_share, test_share], seed=seed)
    model = rating_pipeline(seed).fit(train)
    scored = clipped_estimate(model.transform(test))
    country_mean = train.groupBy("country_code").agg(F.avg("r").alias("cm"))
    overall = train.agg(F.avg("r")).first()[0]
    base = test.join(country_mean, "country_code", "left").select(
        F.abs(F.col("r") - F.coalesce("cm", F.lit(overall))).alias("e"))
    mae_model = scored.agg(F.avg(F.abs(F.col("r") - F.col("estimate")))).first()[0]
    mae_base = base.agg(F.avg("e")).first()[0]
    return float(mae_model), float(mae_base)


# ---------------------------------------------------------------- rating text


def text_features(rows: DataFrame) -> DataFrame:
    f = restaurant_features(rows)
    return f.withColumn("r_or_missing", F.coalesce(F.col("r"), F.lit(-1.0))).withColumn(
        "expected", expected_rating_text("aggregate_rating"))


def consistent_text(features: DataFrame) -> DataFrame:
    """Rows whose text is exactly what their numeric rating implies: the training labels."""
    return features.where(F.col("rating_text").isNotNull() & (F.col("rating_text") == F.col("expected")))


def inconsistent_text(features: DataFrame) -> DataFrame:
    return features.where(F.col("rating_text").isNull() | F.col("expected").isNull()
                          | (F.col("rating_text") != F.col("expected")))


def text_pipeline(seed: int = 7) -> Pipeline:
    label = StringIndexer(inputCol="rating_text", outputCol="label", handleInvalid="skip")
    assembled = VectorAssembler(inputCols=["r_or_missing", "price", "log_votes", "cost"], outputCol="features",
                                handleInvalid="keep")
    tree = DecisionTreeClassifier(featuresCol="features", labelCol="label", maxDepth=6, seed=seed)
    return Pipeline(stages=[label, assembled, tree])


def rating_hidden(features: DataFrame) -> DataFrame:
    """The same rows as if their rating were missing."""
    return features.withColumn("r_or_missing", F.lit(-1.0))


def fit_text_model(features: DataFrame, seed: int = 7) -> PipelineModel:
    """Train on the consistent rows, once with and once without their rating, so that rows
    without a rating are judged by their other attributes."""
    labelled = consistent_text(features)
    return text_pipeline(seed).fit(labelled.unionByName(rating_hidden(labelled)))


def predicted_text(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Score rows with the fitted tree; the label indexer is only for training, so rows whose
    current text is unseen or NULL are scored too, never dropped."""
    labels = model.stages[0].labels
    scored = PipelineModel(stages=model.stages[1:]).transform(rows)
    return IndexToString(inputCol="prediction", outputCol="predicted_text", labels=labels).transform(scored)


def text_holdout_accuracy(features: DataFrame, seed: int = 7, test_share: float = 0.2) -> tuple[float, float]:
    """Share of held-out consistent rows that get their text: with and without their rating."""
    test = F.pmod(F.xxhash64("restaurant_id", F.lit(seed)), F.lit(1000)) < test_share * 1000
    labelled = consistent_text(features)
    model = fit_text_model(labelled.where(~test), seed)
    right = F.avg((F.col("predicted_text") == F.col("rating_text")).cast("double"))
    return tuple(float(predicted_text(model, rows).agg(right).first()[0])
                 for rows in (labelled.where(test), rating_hidden(labelled.where(test))))
