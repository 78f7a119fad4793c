import pytest

from dinerflow.plans import summary as S
from tests.compare import assert_same_rows

CASES = [
    (S.listing_summary, S.LISTING_SUMMARY_SQL),
    (S.summary_partition_counts, S.SUMMARY_PARTITION_COUNTS_SQL),
    (S.rating_colour_distribution, S.RATING_COLOUR_DISTRIBUTION_SQL),
    (S.cuisine_mix_by_city, S.CUISINE_MIX_BY_CITY_SQL),
    (S.cuisine_keyword_hits, S.CUISINE_KEYWORD_HITS_SQL),
    (S.summary_load_funnel, S.SUMMARY_LOAD_FUNNEL_SQL),
    (S.summary_country_as_of, S.SUMMARY_COUNTRY_AS_OF_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), folder, sql)
