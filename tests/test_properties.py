"""Randomized properties (hypothesis) of the link and merge operators, each
checked against a brute-force version on small generated inputs."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from curata.operators.links import follow_links

from .test_operators import brute_walk

FEW = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

links_st = st.integers(min_value=1, max_value=25).flatmap(
    lambda n: st.dictionaries(st.integers(0, n - 1), st.integers(0, n - 1), max_size=n).map(lambda d: (n, d))
)


@FEW
@given(links_st)
def test_follow_links_on_random_graphs(spark, graph):
    n, links = graph
    rows = [(i, links.get(i), "end", i, 0) for i in range(n)]
    df = spark.createDataFrame(rows, "node bigint, next bigint, t_status string, t_value bigint, t_hops bigint")
    got = {r["node"]: (r["status"], r["value"], r["hops"]) for r in follow_links(df).collect()}
    assert got == {i: brute_walk(links, i) for i in range(n)}


state = st.one_of(st.none(), st.tuples(st.sampled_from([None, "a", "b"]), st.sampled_from([None, 1, 2])))
versions_st = st.lists(st.tuples(state, state, state), min_size=1, max_size=12)


leaf_value = st.one_of(st.none(), st.integers(-3, 3))
nested_row = st.tuples(
    leaf_value,
    st.one_of(st.none(), st.tuples(leaf_value, st.one_of(st.none(), st.tuples(leaf_value, leaf_value)))),
)
