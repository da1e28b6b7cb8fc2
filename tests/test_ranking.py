import pytest
from pyspark.sql import functions as F

from linkrank.operators import state
from linkrank.operators.ranking import prepare_graph, run_ranking
from linkrank.plans import ranking as rk
from tests import bruteforce as bf

GRAPHS = {
    "basic": ({"A": ["B", "C"], "B": ["C"], "C": ["A"], "D": ["C"], "E": []},
              {"A": 0.2, "B": 0.115, "C": 0.455, "D": 0.03, "E": 0.03},
              {"A": 0.29635211076, "B": 0.160292464816, "C": 0.313355424424, "D": 0.03, "E": 0.03}),
    "sink": ({"A": ["B"], "B": []}, {"A": 0.075, "B": 0.5}, {"A": 0.075, "B": 0.13875}),
    "ghost": ({"A": ["B", "X"], "B": ["A"]}, {"A": 0.5, "B": 0.2875, "X": 0.2875},
              {"A": 0.222037045116, "B": 0.17298475896, "X": 0.17298475896}),
    "multi": ({"A": ["B", "B", "C"], "B": [], "C": []}, {"A": 0.05, "B": 0.238888888889, "C": 0.144444444444},
              {"A": 0.05, "B": 0.078333333333, "C": 0.064166666667}),
    "loop": ({"A": ["A"], "B": []}, {"A": 0.5, "B": 0.075}, {"A": 0.5, "B": 0.075}),
}


def _rows(spark, graph):
    return spark.createDataFrame(list(graph.items()), "title STRING, links ARRAY<STRING>")


@pytest.mark.parametrize("name", list(GRAPHS))
def test_small_graphs(spark, name):
    graph, it1, it8 = GRAPHS[name]
    snaps = rk.rank_snapshots(_rows(spark, graph)).collect()
    got = {(r.iteration, r.title): r.rank for r in snaps}
    for it, expected in ((1, it1), (8, it8)):
        for title, value in expected.items():
            assert got[(it, title)] == pytest.approx(value, abs=1e-11)


def test_star_report(spark):
    graph = {"H": ["L1"], **{f"L{i}": ["H"] for i in range(1, 20)}}
    report = rk.rank_report(_rows(spark, graph)).collect()
    by_it = {}
    for r in report:
        by_it.setdefault(r.iteration, []).append((r.rank, r.title))
    assert [t for _, t in sorted(by_it[1], reverse=True)] == ["H"]
    assert [t for _, t in sorted(by_it[8], reverse=True)] == ["L1", "H"]
    assert all(r.num_nodes == 20 for r in report)


def test_threshold_is_inclusive_and_small_graphs_report_nothing(spark):
    from linkrank.operators.ranking import filter_important

    df = spark.createDataFrame([("P", 0.25, 20), ("Q", 0.2499999, 20)], "title STRING, rank DOUBLE, num_nodes BIGINT")
    assert [r.title for r in filter_important(df).collect()] == ["P"]
    assert rk.rank_report(_rows(spark, GRAPHS["basic"][0])).count() == 0


def test_matches_python_rules_on_tables(spark, data_root):
    from linkrank.sources.tables import read_table

    for folder in (f"{data_root}/sf0.01", f"{data_root}/odd"):
        lines = read_table(spark, folder, "adjacency_lines")
        py_rows = bf.clean([bf.parse_adjacency_line(r.line) for r in lines.select("line").collect()])
        history = bf.pagerank(py_rows, 8)
        kept = rk.kept_adjacency(lines)
        run = rk.rank_rows(kept, 8)
        assert run.num_nodes == len(py_rows)
        for it in (1, 4, 8):
            got = {r.title: r.rank for r in run.at(it).collect()}
            assert set(got) == set(history[it])
            for t, v in history[it].items():
                assert got[t] == pytest.approx(v, rel=1e-12, abs=1e-300)


def test_laws(spark, data_root):
    """Every rank >= (1-d)/N; mass law; result does not depend on partitioning."""
    from linkrank.sources.tables import read_table

    lines = read_table(spark, f"{data_root}/sf0.01", "adjacency_lines")
    kept = rk.kept_adjacency(lines)
    n = kept.count()
    ranks = rk.pagerank(kept)
    assert ranks.where(F.col("rank") < 0.15 / n * (1 - 1e-12)).count() == 0
    mass = {r.iteration: r for r in rk.rank_mass_by_iteration(kept).collect()}
    vertices = ranks.count()
    assert mass[0].total == pytest.approx(1.0)
    for k in range(8):
        law = vertices * 0.15 / n + 0.85 * (mass[k].total - mass[k].dangling)
        assert mass[k + 1].total == pytest.approx(law, rel=1e-12)
    other = rk.pagerank(kept.repartition(3))
    a = {r.title: r.rank for r in ranks.collect()}
    b = {r.title: r.rank for r in other.collect()}
    assert a.keys() == b.keys() and all(a[t] == pytest.approx(b[t], rel=1e-12) for t in a)


def test_long_lists_are_split_without_changing_ranks(spark):
    graph = {"hub": [f"p{i}" for i in range(50)] + ["p1"] * 7, **{f"p{i}": ["hub"] for i in range(50)}}
    rows = _rows(spark, graph)
    small = prepare_graph(rows, len(graph), chunk=4)
    plain = prepare_graph(rows, len(graph))
    a = {r.title: r.rank for r in run_ranking(small, 8)[8].collect()}
    b = {r.title: r.rank for r in run_ranking(plain, 8)[8].collect()}
    assert a.keys() == b.keys() and all(a[t] == pytest.approx(b[t], rel=1e-12) for t in a)
    assert small.edges.select("salt").distinct().count() > 1


def test_plan_has_no_python_and_does_not_grow(spark):
    graph, _, _ = GRAPHS["basic"]
    g = prepare_graph(_rows(spark, graph), 5)
    ranks = run_ranking(g, 8)
    plans = [r._jdf.queryExecution().optimizedPlan().toString() for r in (ranks[2], ranks[8])]
    assert len(plans[0]) == len(plans[1])
    assert all("Python" not in p and "BatchEvalPython" not in p for p in plans)


def test_restart_equivalence(spark):
    graph, _, _ = GRAPHS["ghost"]
    rows = rk.restart_equivalence(_rows(spark, graph)).collect()
    assert len(rows) == 8 and all(r.same for r in rows)


def test_resumed_runs_share_one_layout_of_the_links(spark, monkeypatch):
    sizes = []

    def counted(*args, **options):
        graph = prepare_graph(*args, **options)
        sizes.append(graph.edges.count())
        return graph

    monkeypatch.setattr(state, "prepare_graph", counted)
    graph, _, _ = GRAPHS["ghost"]
    rows = rk.restart_equivalence(_rows(spark, graph), iterations=4).collect()
    assert [(r.stopped_after, r.vertices, r.same) for r in rows] == [(k, 3, True) for k in range(4)]
    assert sizes == [3]


def test_runs_resumed_side_by_side_end_like_runs_resumed_apart(spark):
    """Made-up states, whose ranks differ from run to run."""
    graph, _, _ = GRAPHS["ghost"]
    lines = [(str(k), t, (k + 1) / (i + 2), links) for k in (1, 3) for i, (t, links) in enumerate(graph.items())]
    kept = spark.createDataFrame(lines, "run STRING, title STRING, rank DOUBLE, links ARRAY<STRING>")
    runs = spark.createDataFrame([("1", 2, 1), ("3", 2, 3)], "run STRING, num_nodes BIGINT, iteration INT")
    apart = {(r.run, r.title): r.rank for r in state.resume_runs(kept, runs, 5).collect()}
    together = state.resume_shared(state.shared_states(kept, {"1": 1, "3": 3}), 2, [1, 3], 5).collect()
    assert {(str(k), r.title): r[f"from_{k}"] for r in together for k in (1, 3)} == pytest.approx(apart, rel=1e-12)


def test_restart_equivalence_of_titles_that_text_cannot_hold(spark, monkeypatch):
    """Made-up title with a tab: its saved lines read back as another page, with
    its rank as a link, so that each run has a graph of its own."""
    monkeypatch.setattr(state, "resume_shared", lambda *a: 1 / 0)
    rows = rk.restart_equivalence(_rows(spark, {"a\tb": ["c"], "c": []}), iterations=2).collect()
    assert [r.stopped_after for r in rows if r.stopped_after is not None] == [0, 1]
    assert not all(r.same for r in rows)


def test_report_job_and_resume(spark, out_dir, data_root):
    """A job stopped after iteration 3 and resumed writes the same reports."""
    import glob
    import shutil

    from linkrank.sources.tables import read_table

    lines = read_table(spark, f"{data_root}/sf0.01", "adjacency_lines")
    src = f"{out_dir}/input"
    lines.select("line").write.text(src)
    full = f"{out_dir}/full"
    expected = rk.rank_report_job(spark, src, full)
    exp_rows = sorted((r.iteration, r.title, r.rank) for r in expected.collect())
    assert spark.read.text(f"{full}/num_nodes").first()[0] == str(rk.kept_adjacency(lines).count())

    stopped = f"{out_dir}/stopped"
    shutil.copytree(full, stopped)
    # the copy stops after iteration 3: later run records are gone, while the
    # state folders of iterations 4 to 8 stay behind as a stopped run leaves them
    import pyarrow.parquet as pq

    for folder in glob.glob(f"{stopped}/runs/record=*"):
        if pq.read_table(folder).column("iteration")[0].as_py() >= 4:
            shutil.rmtree(folder)
    for name in ("iter1.out", "iter8.out"):
        shutil.rmtree(f"{stopped}/{name}")
    resumed = rk.resume_rank_job(spark, stopped)
    got = sorted((r.iteration, r.title, r.rank) for r in resumed.collect())
    assert [g[:2] for g in got] == [e[:2] for e in exp_rows]
    assert all(g[2] == pytest.approx(e[2], rel=1e-12) for g, e in zip(got, exp_rows))
    for name in ("iter1.out", "iter8.out"):
        a = [p for p in glob.glob(f"{full}/{name}/part-*")]
        b = [p for p in glob.glob(f"{stopped}/{name}/part-*")]
        assert len(a) == len(b) == 1
        la = [x.split("\t")[0] for x in open(a[0], encoding="utf-8").read().splitlines()]
        lb = [x.split("\t")[0] for x in open(b[0], encoding="utf-8").read().splitlines()]
        assert la == lb


def test_report_job_sets_aside_titles_with_conflicting_rows(spark, out_dir):
    lines = ["A\tB", "A\tC", "B\tA", "B\tA", "C\t", ""]
    spark.createDataFrame([(x,) for x in lines], "value STRING").coalesce(1).write.text(f"{out_dir}/in")
    report = rk.rank_report_job(spark, f"{out_dir}/in", f"{out_dir}/out")
    aside = sorted(r.value for r in spark.read.text(f"{out_dir}/out/set_aside").collect())
    assert aside == ["A\tB", "A\tC"]
    assert spark.read.text(f"{out_dir}/out/num_nodes").first()[0] == "3"
    assert report.count() == 0


def test_layout_grows_with_the_graph(spark):
    from linkrank.session import ENTRIES_PER_PARTITION, layout_partitions

    assert layout_partitions(spark, 0) == spark.sparkContext.defaultParallelism
    assert layout_partitions(spark, 1000 * ENTRIES_PER_PARTITION + 1) == 1001


def test_hub_target_with_a_third_of_all_entries(spark):
    """A hub named by a third of all list entries, spread over many partitions."""
    graph = {f"p{i}": (["hub"] if i % 3 == 0 else [f"p{(i * 7) % 300}", f"p{(i + 1) % 300}"]) for i in range(300)}
    graph["hub"] = ["p1", "p2"]
    rows = _rows(spark, graph).repartition(11)
    got = {r.title: r.rank for r in rk.rank_rows(rows, 8).at(8).collect()}
    expected = bf.pagerank({t: tuple(l) for t, l in graph.items()}, 8)[8]
    assert got.keys() == expected.keys()
    assert all(got[t] == pytest.approx(v, rel=1e-12) for t, v in expected.items())
