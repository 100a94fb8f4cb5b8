"""Property tests: generated inputs, including odd text and hot groups, against plain
Python references."""

from __future__ import annotations

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tabforge.functions import int_from_text
from tabforge.operators.quantiles import exact_lower_quantile

NUMBER = re.compile(r"^[ \t\n\r\f\x0B]*([+-]?[0-9]+(\.[0-9]+)?)[ \t\n\r\f\x0B]*$")


def _reference_int(text):
    if text is None:
        return None
    m = NUMBER.fullmatch(text)
    if not m:
        return None
    value = math.trunc(float(m.group(1)))
    return value if -2**31 <= value < 2**31 else None


texts = st.one_of(
    st.none(),
    st.from_regex(r"\s{0,2}[+-]?[0-9]{1,6}(\.[0-9]{1,3})?\s{0,2}", fullmatch=True),
    st.sampled_from(["NA", "", " ", "1e3", "Infinity", "NaN", "--1", "1.", ".5", "1,000",
                     "\x0b7\t", "\x857", "\u00a07", "7\n", "0\x85", "7\u2028"]),
    st.text(max_size=6),
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.too_slow,
                                                                 HealthCheck.function_scoped_fixture])
@given(values=st.lists(texts, min_size=1, max_size=30))
def test_int_from_text_matches_reference(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(int_from_text("t")).collect()]
    assert got == [_reference_int(v) for v in values]


groups = st.lists(st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b", None]),
                            st.one_of(st.none(), st.integers(0, 20).map(float))),
                  min_size=1, max_size=60)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.too_slow,
                                                                 HealthCheck.function_scoped_fixture])
@given(rows=groups, q=st.sampled_from([0.25, 0.5, 0.75, 1.0]))
def test_exact_lower_quantile_matches_reference(spark, rows, q):
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r.k: r.quantile for r in exact_lower_quantile(df, ["k"], "v", q).collect()}
    values = {}
    for k, v in rows:
        if v is not None:
            values.setdefault(k, []).append(v)
    want = {k: sorted(vs)[max(math.ceil(q * len(vs)), 1) - 1] for k, vs in values.items()}
    assert got == want
