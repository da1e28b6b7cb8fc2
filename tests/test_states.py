import pytest

from linkrank.operators import state
from linkrank.sources.tables import read_table
from linkrank.sources.text import parse_rank_state


def _py_states(spark, folder):
    lines = read_table(spark, folder, "rank_states").collect()
    runs = {r.run: (r.num_nodes, r.iteration) for r in read_table(spark, folder, "rank_runs").collect()}
    by_run = {}
    for r in lines:
        f = r.line.rstrip("\t").split("\t")
        try:
            rank = float(f[1]) if len(f) > 1 else None
        except ValueError:
            rank = None
        by_run.setdefault(r.run, {}).setdefault(f[0], set()).add((rank, tuple(f[2:])))
    kept = {run: {t: next(iter(v)) for t, v in rows.items() if len(v) == 1} for run, rows in by_run.items()}
    return kept, runs


def _py_resume(kept, n, start, target=8, d=0.85):
    ranks = {t: r for t, (r, _) in kept.items()}
    links = {t: l for t, (_, l) in kept.items()}
    vertices = set(links) | {x for l in links.values() for x in l}
    for _ in range(max(0, target - start)):
        inc = {}
        for u, l in links.items():
            if l and ranks.get(u) is not None:
                for v in l:
                    inc[v] = inc.get(v, 0.0) + ranks[u] / len(l)
        ranks = {v: (1 - d) / n + d * inc.get(v, 0.0) for v in vertices}
    return ranks


def test_resume_matches_python(spark, data_root):
    for folder in (f"{data_root}/sf0.01", f"{data_root}/odd"):
        kept, runs = _py_states(spark, folder)
        parsed = parse_rank_state(read_table(spark, folder, "rank_states"))
        final = state.resume_runs(state.clean_states(parsed), read_table(spark, folder, "rank_runs"))
        got = {(r.run, r.title): r.rank for r in final.collect() if r.rank is not None}
        expected = {}
        for run, (n, it) in runs.items():
            for t, v in _py_resume(kept.get(run, {}), n, it).items():
                if v is not None:
                    expected[(run, t)] = v
        assert got.keys() == expected.keys()
        for k, v in expected.items():
            assert got[k] == pytest.approx(v, rel=1e-12)


def test_step_and_contributions(spark, data_root):
    folder = f"{data_root}/odd"
    kept, runs = _py_states(spark, folder)
    parsed = parse_rank_state(read_table(spark, folder, "rank_states"))
    step = state.step_states(state.clean_states(parsed), read_table(spark, folder, "rank_runs"))
    got = {(r.run, r.title): (r.iteration, r.rank) for r in step.collect()}
    for run, (n, it) in runs.items():
        one = _py_resume(kept.get(run, {}), n, 0, target=1)
        for t, v in one.items():
            assert got[(run, t)][0] == it + 1
            assert got[(run, t)][1] == pytest.approx(v, rel=1e-12)
