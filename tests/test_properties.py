"""Property tests on random small graphs."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from linkrank.operators import steps
from linkrank.plans import ranking as rk
from tests import bruteforce as bf

titles = st.sampled_from(["A", "B", "C", "D", "", "é", 'q"x', "a&b"])
graphs = st.dictionaries(titles, st.lists(titles, max_size=6), min_size=1, max_size=6)


def _rows(spark, graph):
    return spark.createDataFrame([(t, l) for t, l in graph.items()], "title STRING, links ARRAY<STRING>")


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(graph=graphs)
def test_loop_matches_rule_and_laws(spark, graph):
    run = rk.rank_rows(_rows(spark, graph), 8)
    history = bf.pagerank({t: tuple(l) for t, l in graph.items()}, 8)
    n = len(graph)
    for it in (1, 8):
        got = {r.title: r.rank for r in run.at(it).collect()}
        assert set(got) == set(history[it])
        for t, v in history[it].items():
            assert got[t] == pytest.approx(v, rel=1e-12, abs=1e-300)
            assert got[t] >= 0.15 / n * (1 - 1e-12)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(graph=graphs)
def test_state_steps_equal_the_loop(spark, graph):
    n = len(graph)
    state = steps.init_ranks(_rows(spark, graph), n)
    for _ in range(3):
        state = steps.pagerank_step(state, n).checkpoint(eager=True)
    loop = {r.title: r.rank for r in rk.rank_rows(_rows(spark, graph), 3).at(3).collect()}
    got = {r.title: r.rank for r in state.collect()}
    assert got.keys() == loop.keys()
    for t in got:
        assert got[t] == pytest.approx(loop[t], rel=1e-12)


def test_cycle_stays_uniform(spark):
    graph = {"A": ["B"], "B": ["C"], "C": ["A"]}
    ranks = {r.title: r.rank for r in rk.pagerank(_rows(spark, graph)).collect()}
    assert all(v == pytest.approx(1 / 3, rel=1e-12) for v in ranks.values())


def test_positions_without_one_task_per_group(spark):
    """Positions from range slices equal a plain sort, with ties broken by title."""
    import random

    from pyspark.sql import functions as F

    from linkrank.operators.ordering import positions

    rnd = random.Random(5)
    rows = [(f"r{rnd.randint(0, 2)}", f"t{i:04d}", float(rnd.randint(0, 40))) for i in range(700)]
    df = spark.createDataFrame(rows, "run STRING, title STRING, rank DOUBLE")
    got = {(r.run, r.title): r.position for r in positions(df, ["run"], [F.desc("rank"), F.asc("title")], partitions=7).collect()}
    expected = {}
    for run in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == run), key=lambda r: (-r[2], r[1]))
        expected.update({(run, r[1]): i + 1 for i, r in enumerate(ordered)})
    assert got == expected


field = st.text(alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters="\t\n\r"), max_size=8)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    rows=st.lists(
        st.tuples(field, st.floats(min_value=1e-12, max_value=1e6, allow_nan=False), st.lists(field, max_size=4)),
        min_size=1,
        max_size=20,
    )
)
def test_text_forms_round_trip(spark, rows):
    from linkrank.sources import sinks
    from linkrank.sources.text import parse_adjacency, parse_rank_state

    state = spark.createDataFrame(rows, "title STRING, rank DOUBLE, links ARRAY<STRING>")
    back = parse_rank_state(sinks.rank_state_lines(state)).collect()
    for (title, rank, links), r in zip(rows, back):
        trimmed = list(links)
        while trimmed and trimmed[-1] == "":
            trimmed.pop()
        expected_links = trimmed
        if not links or all(x == "" for x in links):
            expected_links = []
        assert (r.title, r.rank, r.links) == (title, rank, expected_links)
    adj = parse_adjacency(sinks.adjacency_lines(state.select("title", "links"))).collect()
    for (title, _, links), r in zip(rows, adj):
        trimmed = list(links)
        while trimmed and trimmed[-1] == "":
            trimmed.pop()
        assert (r.title, r.links) == (title, trimmed)


markup = st.lists(
    st.sampled_from(["[[", "]]", "|", "A", "b c", "#s", "\n", " ", "[", "]", "<!--", "-->", "{{", "}}", "é"]),
    max_size=30,
).map("".join)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=st.lists(markup, min_size=1, max_size=15))
def test_link_matching_equals_python_regex(spark, texts):
    from linkrank.operators.extraction import wikilink_occurrences

    pages = spark.createDataFrame([(f"T {i}", t) for i, t in enumerate(texts)], "title STRING, text STRING")
    got = sorted((r.src, r.dst) for r in wikilink_occurrences(pages).collect())
    expected = sorted(
        (f"T_{i}", x.replace(" ", "_")) for i, t in enumerate(texts) if t for x in bf.link_targets(t)
    )
    assert got == expected
