import math

import pytest

from dinerflow.plans import listings as L
from tests.compare import assert_same_rows, duckdb_rows

EXACT = [
    (L.listings_on_date, L.LISTINGS_ON_DATE_SQL),
    (L.load_row_counts, L.LOAD_ROW_COUNTS_SQL),
    (L.first_listing_per_date, L.FIRST_LISTING_PER_DATE_SQL),
    (L.top_listed_restaurants, L.TOP_LISTED_RESTAURANTS_SQL),
    (L.country_rating_average, L.COUNTRY_RATING_AVERAGE_SQL),
    (L.price_range_by_country, L.PRICE_RANGE_BY_COUNTRY_SQL),
    (L.delivery_share_by_city_date, L.DELIVERY_SHARE_BY_CITY_DATE_SQL),
    (L.locality_cost_stats, L.LOCALITY_COST_STATS_SQL),
    (L.currency_by_country_check, L.CURRENCY_BY_COUNTRY_CHECK_SQL),
    (L.rating_text_mismatch_report, L.RATING_TEXT_MISMATCH_REPORT_SQL),
    (L.top_restaurants_by_votes_per_city, L.TOP_RESTAURANTS_BY_VOTES_PER_CITY_SQL),
    (L.top_localities_per_city, L.TOP_LOCALITIES_PER_CITY_SQL),
    (L.geo_grid_density, L.GEO_GRID_DENSITY_SQL),
    (L.cuisine_token_counts, L.CUISINE_TOKEN_COUNTS_SQL),
    (L.duplicate_name_candidates, L.DUPLICATE_NAME_CANDIDATES_SQL),
    (L.unmatched_country_codes, L.UNMATCHED_COUNTRY_CODES_SQL),
    (L.new_restaurants_per_date, L.NEW_RESTAURANTS_PER_DATE_SQL),
    (L.raw_quality_profile, L.RAW_QUALITY_PROFILE_SQL),
    (L.listing_duplicate_report, L.LISTING_DUPLICATE_REPORT_SQL),
    (L.listing_quarantine_split, L.LISTING_QUARANTINE_SPLIT_SQL),
]


@pytest.mark.parametrize("job,sql", EXACT, ids=[c[0].__name__ for c in EXACT])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), folder, sql)


def _by_key(rows, n_key):
    return {tuple(r[:n_key]): r for r in rows}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_distinct_within_error(spark, request, which):
    folder = request.getfixturevalue(which)
    _, exact = duckdb_rows(folder, L.APPROX_DISTINCT_RESTAURANTS_BY_COUNTRY_DATE_SQL)
    got = _by_key([tuple(r) for r in L.approx_distinct_restaurants_by_country_date(spark, folder).collect()], 2)
    assert len(got) == len(exact)
    for fd, cc, n, rows in exact:
        est = got[(fd, cc)]
        assert est[3] == rows
        tol = 2 if n < 40 else 0.05 * n
        assert abs(est[2] - n) <= tol, (fd, cc, n, est)


def _ranks_ok(values, v, q, n):
    exact_rank = math.ceil(q * n)
    tol = max(1, 0.01 * n)
    lo = sum(1 for x in values if x < v) + 1
    hi = sum(1 for x in values if x <= v)
    return v in values and lo - tol <= exact_rank <= hi + tol


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_quantiles_within_rank_error(spark, request, which):
    folder = request.getfixturevalue(which)
    _, vals = duckdb_rows(folder, "SELECT country_code, TRY_CAST(aggregate_rating AS DOUBLE) FROM raw_listings")
    groups = {}
    for cc, r in vals:
        if r is not None and r != 0:
            groups.setdefault(cc, []).append(r)
    got = L.approx_rating_quantiles_by_country(spark, folder).collect()
    assert len(got) == len(groups)
    for cc, n, p50, p90 in got:
        vs = groups[cc]
        assert n == len(vs)
        assert _ranks_ok(vs, p50, 0.5, n) and _ranks_ok(vs, p90, 0.9, n)

    _, costs = duckdb_rows(folder, "SELECT country_code, city, currency, average_cost_for_two FROM raw_listings "
                                   "WHERE average_cost_for_two IS NOT NULL AND average_cost_for_two <> 0")
    cg = {}
    for cc, city, cur, c in costs:
        cg.setdefault((cc, city, cur), []).append(c)
    got = L.approx_cost_percentiles_by_city(spark, folder).collect()
    assert len(got) == len(cg)
    for cc, city, cur, n, q25, q50, q75 in got:
        vs = cg[(cc, city, cur)]
        assert n == len(vs)
        for q, v in ((0.25, q25), (0.5, q50), (0.75, q75)):
            assert _ranks_ok(vs, v, q, n), (cc, city, cur, q, v)


def test_sample_is_reproducible_and_within_bounds(spark, sf001):
    a = L.sampled_listing_audit(spark, sf001)
    b = L.sampled_listing_audit(spark, sf001)
    ra, rb = sorted(map(repr, a.collect())), sorted(map(repr, b.collect()))
    assert ra == rb
    _, total = duckdb_rows(sf001, "SELECT count(*) FROM raw_listings")
    n = total[0][0]
    mean, sd = 0.01 * n, math.sqrt(n * 0.01 * 0.99)
    assert abs(len(ra) - mean) <= 4 * sd
    _, all_rows = duckdb_rows(sf001, "SELECT * FROM raw_listings")
    from collections import Counter
    from tests.compare import _norm
    pool = Counter(tuple(_norm(v) for v in r) for r in all_rows)
    got = Counter(tuple(_norm(v) for v in r) for r in a.collect())
    assert not (got - pool)
