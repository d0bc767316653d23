"""Hypothesis strategies for small decision tables with many ties, duplicates and label conflicts."""

from hypothesis import HealthCheck, Phase, settings
from hypothesis import strategies as st

# Every example runs Spark jobs, so limit the number of examples and disable shrinking.
few_examples = settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)


def tables(n_features, min_rows=8):
    features = st.lists(st.integers(-1, 1), min_size=n_features, max_size=n_features)
    return st.lists(
        st.tuples(features, st.integers(0, 2)), min_size=min_rows, max_size=40
    )
