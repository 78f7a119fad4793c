"""Jobs that learn from the listings: entity links, delivery zones and rating estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dinerflow.operators import geo
from dinerflow.operators import models as M
from dinerflow.operators.entities import link_edges, linked_entities
from dinerflow.operators.history import latest_snapshot
from dinerflow.plans.tables import shared_dir
from dinerflow.tables import read_table


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_listings")


def restaurant_link_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entities of restaurant ids linked by a shared normalized name or address per country."""
    shared_dir(spark)
    ids, edges = link_edges(_raw(spark, tables_dir))
    return linked_entities(ids, edges)


def geo_kmeans_clusters(spark: SparkSession, tables_dir: str, k: int = 8, seed: int = 42) -> DataFrame:
    """k delivery zones per country from each restaurant's current location: zone centers
    and the number of restaurants in each."""
    shared_dir(spark)
    points = geo.locations(latest_snapshot(_raw(spark, tables_dir)))
    centers, assignment = geo.kmeans(points, k=k, seed=seed)
    return geo.cluster_summary(centers, assignment)


def unrated_rating_estimate(spark: SparkSession, tables_dir: str, seed: int = 7) -> DataFrame:
    """A rating estimate in [1.8, 5.0] for every restaurant whose current rating is 0 or
    not a number, from a model trained on the attributes of all rated restaurants."""
    listings = _raw(spark, tables_dir).unionByName(read_table(spark, tables_dir, "rated_listings"))
    features = M.restaurant_features(latest_snapshot(listings))
    model = M.fit_rating_model(features, seed)
    scored = M.clipped_estimate(model.transform(M.unrated(features)))
    return scored.select("restaurant_id", "estimate")


def rating_text_classifier(spark: SparkSession, tables_dir: str, seed: int = 7) -> DataFrame:
    """For listing rows whose rating text is missing or disagrees with the rating, the text
    a classifier trained on consistent rows assigns."""
    features = M.text_features(_raw(spark, tables_dir))
    model = M.fit_text_model(features, seed)
    scored = M.predicted_text(model, M.inconsistent_text(features))
    return scored.select("restaurant_id", "filedate", "aggregate_rating", "rating_text", "predicted_text")
