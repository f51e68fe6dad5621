import math

import numpy as np
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tablelens.operators import aggregate as A

rows = st.lists(
    st.tuples(
        st.one_of(st.none(), st.sampled_from(["a", "b", "c"])),
        st.one_of(st.none(), st.integers(0, 1)),
        st.one_of(st.none(), st.just(float("nan")), st.floats(-5, 100, allow_nan=False, allow_infinity=False)),
    ),
    min_size=0,
    max_size=40,
)
SCHEMA = "g string, y long, x double"
RUN = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


@RUN
@given(rows)
def test_outcome_rate_matches_pandas(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    got = {r.g: (r.survived, r.total) for r in A.outcome_rate(df, "g", "y", count_rows=True).collect()}
    pdf = pd.DataFrame(data, columns=["g", "y", "x"])
    expected = {}
    for g, part in pdf.dropna(subset=["g"]).groupby("g"):
        expected[g] = (int(part["y"].fillna(0).sum()), len(part))
    assert got == expected
