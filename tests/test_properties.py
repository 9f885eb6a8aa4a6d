"""Property tests on random inputs built by Hypothesis."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tally.operators.aggregate import value_histogram
from tally.plans.citations import citation_chain_rows, count_value_token_rows, invert_edges
from tests.helpers import numbered, rows_of

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

field_text = st.text(alphabet=st.sampled_from(list('ab ,"x1')), max_size=6)


def quote(value: str) -> str:
    return '"' + value.replace('"', '""') + '"'


ids = st.sampled_from(["1", "2", "10", "007", "3"])


@SETTINGS
@given(st.lists(st.tuples(ids, ids), min_size=1, max_size=12))
def test_chain_equals_staged_jobs(spark, edges):
    lines = [f"{a}\t{b}" for a, b in edges]
    table = spark.createDataFrame(numbered("/d/x.tsv", lines), "file string, line_no bigint, line string")
    chain = sorted(rows_of(citation_chain_rows(table)))
    kv = spark.createDataFrame(edges, "key string, value string")
    inverted = invert_edges(kv)
    out_degree = count_value_token_rows(inverted, "srcs")
    staged = sorted(rows_of(value_histogram(out_degree, "n")))
    assert chain == staged
    assert sum(n * f for n, f in chain) == len(edges)


@SETTINGS
@given(st.lists(st.tuples(ids, ids), min_size=1, max_size=12))
def test_exploded_inversion_restores_edges(spark, edges):
    kv = spark.createDataFrame(edges, "key string, value string")
    inverted = invert_edges(kv)
    back = inverted.select("dst", F.explode(F.split("srcs", ",")).alias("src"))
    assert sorted((s, d) for d, s in rows_of(back)) == sorted(edges)
