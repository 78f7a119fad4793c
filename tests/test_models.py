import math

import pytest

from dinerflow.operators import models as M
from dinerflow.operators.history import latest_snapshot
from dinerflow.plans import models as P
from dinerflow.tables import read_table
from tests.compare import duckdb_rows


def _union_find_components(folder):
    """Brute force: link ids through shared normalized names and addresses per country."""
    import re

    _, rows = duckdb_rows(folder, "SELECT restaurant_id, country_code, restaurant_name, address FROM raw_listings "
                                  "WHERE restaurant_id IS NOT NULL AND country_code IS NOT NULL")
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    first_by_key = {}
    for rid, cc, name, addr in rows:
        parent.setdefault(rid, rid)
        for kind, text in (("n", name), ("a", addr)):
            if text is None:
                continue
            norm = re.sub(r"\s+", " ", text.lower()).strip()
            if norm in ("", "na"):
                continue
            key = (cc, kind, norm)
            if key in first_by_key:
                union(rid, first_by_key[key])
            else:
                first_by_key[key] = rid
    comp = {rid: find(rid) for rid in parent}
    sizes = {}
    for c in comp.values():
        sizes[c] = sizes.get(c, 0) + 1
    return {rid: (c, sizes[c]) for rid, c in comp.items()}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_link_components_match_union_find(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {r.restaurant_id: (r.component_id, r.size) for r in P.restaurant_link_components(spark, folder).collect()}
    assert got == _union_find_components(folder)


def test_kmeans_assigns_every_point_to_its_nearest_center(spark, sf001):
    from dinerflow.operators import geo

    points = geo.locations(latest_snapshot(read_table(spark, sf001, "raw_listings")))
    centers, assignment = geo.kmeans(points, k=5, seed=3)
    cs = {}
    for r in centers.collect():
        cs.setdefault(r.country_code, {})[r.cluster] = (r.c_lat, r.c_lon)
    pts = assignment.collect()
    assert len(pts) == points.count()

    def d(lat, lon, c):
        dx = (lon - c[1]) * math.cos(math.radians((lat + c[0]) / 2))
        return dx * dx + (lat - c[0]) ** 2

    for p in pts:
        best = min(d(p.lat, p.lon, c) for c in cs[p.country_code].values())
        assert d(p.lat, p.lon, cs[p.country_code][p.cluster]) <= best + 1e-9
    assert all(len(v) <= 5 for v in cs.values())
    summary = P.geo_kmeans_clusters(spark, sf001, k=5, seed=3).collect()
    assert sum(r.restaurants for r in summary) == len(pts)


def test_rating_estimate_beats_country_mean_on_held_out_restaurants(spark, sf001):
    listings = read_table(spark, sf001, "raw_listings").unionByName(read_table(spark, sf001, "rated_listings"))
    features = M.restaurant_features(latest_snapshot(listings))
    mae_model, mae_base = M.rating_holdout_mae(features, seed=7)
    assert mae_model <= 0.95 * mae_base, (mae_model, mae_base)


def test_rating_estimates_cover_unrated_restaurants_in_range(spark, sf001):
    got = P.unrated_rating_estimate(spark, sf001).collect()
    from dinerflow.plans.history import RESTAURANT_LATEST_SNAPSHOT_SQL

    both = RESTAURANT_LATEST_SNAPSHOT_SQL.replace(
        "raw_listings", "(SELECT * FROM raw_listings UNION ALL BY NAME SELECT * FROM rated_listings)")
    _, unrated = duckdb_rows(sf001, f"""
        SELECT count(*) FROM ({both})
        WHERE coalesce(TRY_CAST(aggregate_rating AS DOUBLE), 0) = 0""")
    assert len(got) == unrated[0][0] == len({r.restaurant_id for r in got})
    assert all(1.8 <= r.estimate <= 5.0 for r in got)


def test_rating_text_classifier_is_accurate_on_held_out_rows(spark, sf001):
    features = M.text_features(read_table(spark, sf001, "raw_listings"))
    with_rating, without_rating = M.text_holdout_accuracy(features, seed=7)
    assert with_rating >= 0.95
    assert without_rating > 0.2  # six texts; the other attributes say little about them
    out = P.rating_text_classifier(spark, sf001)
    _, n = duckdb_rows(sf001, """
        WITH x AS (SELECT rating_text, TRY_CAST(aggregate_rating AS DOUBLE) AS r FROM raw_listings),
        e AS (SELECT *, CASE WHEN r BETWEEN 1.9 AND 2.4 THEN 'Poor' WHEN r BETWEEN 2.5 AND 3.4 THEN 'Average'
              WHEN r BETWEEN 3.5 AND 3.9 THEN 'Good' WHEN r BETWEEN 4.0 AND 4.4 THEN 'Very Good'
              WHEN r BETWEEN 4.5 AND 5.0 THEN 'Excellent' WHEN r = 0 THEN 'Not rated' END AS t FROM x)
        SELECT count(*) FROM e WHERE rating_text IS NULL OR t IS NULL OR rating_text <> t""")
    rows = out.collect()
    assert len(rows) == n[0][0]
    assert len({r.predicted_text for r in rows if r.aggregate_rating is None}) >= 1
    assert {r.predicted_text for r in rows} <= {"Poor", "Average", "Good", "Very Good", "Excellent", "Not rated"}


def test_a_long_chain_of_links_is_one_component_after_few_rounds(spark, monkeypatch):
    from dinerflow.operators import components

    written = []
    monkeypatch.setattr(components, "durable", lambda _, df: written.append(1) or df.checkpoint())
    chain = spark.range(999).selectExpr("id AS a", "id + 1 AS b")
    got = components.connected_components(chain).collect()
    assert len(got) == 1000 and {r.component for r in got} == {0}
    assert len(written) <= 25
