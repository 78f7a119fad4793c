"""Locations, medians and nearest places against independent queries and brute force."""

import math
import random
import statistics

import pytest

from dinerflow.operators.medians import exact_medians
from dinerflow.operators.nearest_place import nearest_places
from dinerflow.operators.places import fill_locations
from dinerflow.plans import history, places
from tests.compare import assert_same_rows

CASES = [
    (places.missing_geocode_fill, places.MISSING_GEOCODE_FILL_SQL),
    (places.country_from_location, places.COUNTRY_FROM_LOCATION_SQL),
    (history.listing_retention_by_cohort, history.LISTING_RETENTION_BY_COHORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), folder, sql)


def test_medians_of_a_group_that_holds_most_rows(spark):
    draw = random.Random(4)
    rows = [("large" if i % 10 else f"g{i % 7}", draw.choice([draw.random(), 0.5])) for i in range(20_000)] + [("one", 3.0), ("two", None)]
    groups = {}
    for k, v in rows:
        groups.setdefault(k, []).append(v)
    got = {r.k: r.median for r in exact_medians(spark.createDataFrame(rows, "k string, v double"), ["k"], "v").collect()}
    assert got == {k: statistics.median(v) for k, v in groups.items() if v != [None]}


def test_places_fall_back_from_locality_to_city(spark):
    rows = [(1, 5, "a", "x", "10", "20"), (2, 5, "a", "x", "12", "26"), (3, 5, "a", "y", "50", "60"), (4, 5, "a", "x", "0", "0.0"),
            (5, 5, "a", "z", None, "1"), (6, 5, "NA", "x", "", ""), (7, None, "a", "x", "NaN", "3"), (8, 5, "a", None, "91", "3")]
    columns = "restaurant_id long, country_code int, city string, locality string, latitude string, longitude string"
    got = {r.restaurant_id: tuple(r)[1:] for r in fill_locations(spark.createDataFrame(rows, columns)).collect()}
    assert got[4] == (11.0, 23.0, "locality") and got[5] == got[8] == (12.0, 26.0, "city")
    assert got[6] == got[7] == (None, None, "none") and got[1] == (10.0, 20.0, "own")


def test_the_nearest_place_is_found_also_across_the_meridian_and_far_away(spark):
    draw = random.Random(9)
    dense = [(28.6 + draw.random() / 10, 77.2 + draw.random() / 10, i) for i in range(500)]
    known = [*dense, (0.0, 179.9, 900), (-89.0, 10.0, 901), *[(draw.uniform(-60, 60), draw.uniform(-180, 180), 1000 + i) for i in range(30)]]
    asked = [(0.0, -179.9), (-89.5, -170.0), (90.0, 0.0), (28.65, 77.25), *[(draw.uniform(-90, 90), draw.uniform(-180, 180)) for _ in range(60)]]

    def km(a, b):
        (p, q), (r, s) = [map(math.radians, x[:2]) for x in (a, b)]
        h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
        return 2 * 6371 * math.asin(min(1, math.sqrt(h)))

    found = nearest_places(spark.createDataFrame(asked, "lat double, lon double"),
                           spark.createDataFrame(known, "lat double, lon double, label int")).collect()
    assert len(found) == len(asked)
    for r in found:
        best = min(known, key=lambda k: km((r.lat, r.lon), k))
        assert r.label == best[2] and r.km == pytest.approx(km((r.lat, r.lon), best), abs=1e-6)
