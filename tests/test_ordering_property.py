"""Property: the skew-safe pick agrees with a brute-force sort for any text, in both directions."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dinerflow.operators.ordering import first_per_key

TEXT = st.one_of(st.none(), st.text(alphabet=st.characters(min_codepoint=32, max_codepoint=0x2FFF), max_size=6))
ROWS = st.lists(st.tuples(st.integers(0, 3), TEXT, st.integers(-3, 3) | st.none()), min_size=1, max_size=30)


def _expected(rows, desc):
    out = {}
    for k in {r[0] for r in rows}:
        group = [r for r in rows if r[0] == k]
        present = [r for r in group if r[1] is not None]
        if not present:
            out[k] = None
            continue
        best = sorted({r[1] for r in present}, key=lambda s: s.encode("utf-8"), reverse=desc)[0]
        out[k] = best
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, desc=st.booleans())
def test_pick_matches_brute_force(spark, rows, desc):
    df = spark.createDataFrame(rows, "k int, s string, v int")
    got = {r.k: r.s for r in first_per_key(df, ["k"], [(F.col("s"), desc, True)]).collect()}
    assert got == _expected(rows, desc)
