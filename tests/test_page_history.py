"""Queries that follow pages over time or along links, against plain Python."""

import re
from collections import defaultdict, deque

import pytest
from pyspark.sql import functions as F

from linkrank.operators.redirects import follow_redirects
from linkrank.plans import queries as q
from linkrank.plans import ranking, states
from linkrank.operators import ranking as rank_operators
from linkrank.sources.tables import read_table

FOLDERS = ["odd", "sf0.001"]
LINK = re.compile(r"\[\[(.*?)(?:\||\]\])", re.S)


def _order(r):
    return r.rev_ts, r.rev_id, r.exported_at


def _current(rows):
    """Current row of each page, and how often a merge replaced it."""
    table, replaced = {}, defaultdict(int)
    for at in sorted({r.exported_at for r in rows}):
        export = {}
        for r in rows:
            if r.exported_at == at and (r.page_id not in export or _order(r) > _order(export[r.page_id])):
                export[r.page_id] = r
        for page, r in export.items():
            if page in table and _order(r) > _order(table[page]):
                replaced[page] += 1
            if page not in table or _order(r) > _order(table[page]):
                table[page] = r
        yield at, table, replaced


def _links(pages):
    found = defaultdict(list)
    for r in pages:
        if r.title:
            found[r.title.replace(" ", "_")] += [t.replace(" ", "_") for t in LINK.findall(r.text or "")]
    return found


@pytest.mark.parametrize("folder", FOLDERS)
def test_upserted_exports(spark, data_root, folder):
    rows = read_table(spark, f"{data_root}/{folder}", "wiki_pages").collect()
    *_, (_, table, replaced) = _current(rows)
    got = q.upsert_exports(spark, f"{data_root}/{folder}").collect()
    assert {r.page_id: tuple(r) for r in got} == {p: (*r, replaced[p]) for p, r in table.items()}
    assert len(got) == len(table)


@pytest.mark.parametrize("folder", FOLDERS)
def test_link_graph_changes(spark, data_root, folder):
    rows = read_table(spark, f"{data_root}/{folder}", "wiki_pages").collect()
    before, want = set(), set()
    for at, table, _ in _current(rows):
        links = _links(table.values())
        after = {(s, d) for s, targets in links.items() for d in targets if d != s and d in links}
        want |= {(at, *pair, "added") for pair in after - before} | {(at, *pair, "removed") for pair in before - after}
        before = after
    got = [tuple(r) for r in q.link_graph_changes(spark, f"{data_root}/{folder}").collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_refreshed_ranks(spark, data_root):
    folder = f"{data_root}/odd"
    want = {}
    for at, table, _ in _current(read_table(spark, folder, "wiki_pages").collect()):
        links = _links(table.values())
        links = {s: {d for d in targets if d != s and d in links} for s, targets in links.items()}
        rank = dict.fromkeys(links, 1 / len(links))
        for _ in range(200):
            new = dict.fromkeys(links, 0.15 / len(links))
            for src, targets in links.items():
                for dst in targets:
                    new[dst] += 0.85 * rank[src] / len(targets)
            rank = new
        want |= {(at, title): r for title, r in rank.items()}
    got = q.refresh_ranks(spark, folder).collect()
    assert len(got) == len(want) and {(r.exported_at, r.title): r.rank for r in got} == pytest.approx(want, rel=1e-3)


def test_start_page_reports(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = {r.title: r.links for r in ranking.kept_adjacency(read_table(spark, folder, "adjacency_lines")).collect()}
    want = {}
    for start in [r.title for r in q.top_pages_by_in_degree(spark, folder).collect()]:
        rank = {start: 1.0}
        for _ in range(8):
            new = defaultdict(float, {start: 0.15})
            for src, r in rank.items():
                for dst in rows.get(src, []):
                    new[dst] += 0.85 * r / len(rows[src])
            rank = new
        want |= {(start, title): r for title, r in rank.items() if r >= 5 / len(rows)}
    got = q.start_page_reports(spark, folder).collect()
    assert len(got) == len(want) and {(r.start, r.title): r.rank for r in got} == pytest.approx(want, rel=1e-9)


@pytest.mark.parametrize("folder", FOLDERS)
def test_click_distances(spark, data_root, folder):
    rows = {r.title: r.links for r in ranking.kept_adjacency(read_table(spark, f"{data_root}/{folder}", "adjacency_lines")).collect()}
    sources = defaultdict(set, {t: set() for t in rows})
    for src, links in rows.items():
        for dst in links:
            sources[dst] |= {src} - {dst}
    start = min(sources, key=lambda t: (-len(sources[t]), t))
    clicks, queue = {start: 0}, deque([start])
    while queue:
        page = queue.popleft()
        for dst in rows.get(page, []):
            if dst not in clicks:
                clicks[dst] = clicks[page] + 1
                queue.append(dst)
    got = q.click_distances(spark, f"{data_root}/{folder}").collect()
    assert len(got) == len(sources)
    assert {r.title: r.clicks for r in got} == {t: clicks.get(t) for t in sources}


@pytest.mark.parametrize("folder", FOLDERS)
def test_redirect_resolved_ranks(spark, data_root, folder):
    rows = read_table(spark, f"{data_root}/{folder}", "wiki_pages").collect()
    *_, (_, table, _) = _current(rows)
    named = defaultdict(set)
    for r in table.values():
        if r.title:
            named[r.title.replace(" ", "_")].add((r.redirect_title or "").replace(" ", "_"))
    alias = {t: min(to) for t, to in named.items() if len(to) == 1 and to != {""}}

    def lead(title):
        seen = set()
        while title in alias and title not in seen:
            seen.add(title)
            title = alias[title]
        return title if title in named and title not in alias else None

    texts = _links(table.values())
    links = {t: sorted({lead(d) for d in texts[t]} - {None, t}) for t in named if t not in alias}
    n = len(links)
    rank = dict.fromkeys(links, 1 / n)
    for _ in range(8):
        new = dict.fromkeys(links, 0.15 / n)
        for src, targets in links.items():
            for dst in targets:
                new[dst] += 0.85 * rank[src] / len(targets)
        rank = new
    got = q.redirect_resolved_ranks(spark, f"{data_root}/{folder}").collect()
    assert len(got) == n and {r.title: r.links for r in got} == links
    assert {r.title: r.rank for r in got} == pytest.approx(rank, rel=1e-9)


def test_redirect_chains_and_circles(spark):
    """Made-up titles: a chain, a circle of three, one that leads to nothing."""
    hops = [("a", "b"), ("b", "c"), ("c", "d"), ("d", None), ("x", "y"), ("y", "z"), ("z", "x"), ("w", "gone")]
    got = follow_redirects(spark.createDataFrame(hops, "title STRING, target STRING")).collect()
    assert {r.title: r.target for r in got} == {
        "a": "d", "b": "d", "c": "d", "x": None, "y": None, "z": None, "w": None,
    }


def test_jobs_stopped_after_any_iteration_publish_the_same_reports(spark, data_root):
    folder = f"{data_root}/sf0.001"
    want = {(r.iteration, r.title): r for r in q.rank_report(spark, folder).collect()}
    got = q.resume_rank_job(spark, folder).collect()
    assert len(got) == 9 * len(want) > 0
    assert {r.stopped_after for r in got} == set(range(9))
    for r in got:
        one = want[r.iteration, r.title]
        assert r.num_nodes == one.num_nodes and r.rank == pytest.approx(one.rank, rel=1e-12)


def test_ranking_jobs_without_pages(spark, out_dir):
    none = spark.createDataFrame([], "title STRING, links ARRAY<STRING>")
    assert ranking.stopped_and_resumed_reports(spark, none, out_dir, iterations=1).count() == 0


def test_continued_runs_can_be_stopped(spark, data_root, out_dir, monkeypatch):
    folder = f"{data_root}/sf0.001"
    runs = read_table(spark, folder, "rank_runs")
    states.save_run_folder(read_table(spark, folder, "rank_states"), runs, f"{out_dir}/runs")
    step, first = rank_operators.pagerank_step, runs.agg(F.min("iteration")).first()[0]
    calls = []

    def stop_at_second(*args):
        calls.append(args)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        return step(*args)

    with monkeypatch.context() as m:
        m.setattr(rank_operators, "pagerank_step", stop_at_second)
        with pytest.raises(RuntimeError):
            states.resume_runs_job(spark, f"{out_dir}/runs", f"{out_dir}/out")
    saved = spark.read.parquet(f"{out_dir}/out/progress")
    assert [r.iteration for r in saved.collect()] == [first + 1]
    got = {(r.run, r.title): r.rank for r in states.resume_runs_job(spark, f"{out_dir}/runs", f"{out_dir}/out").collect()}
    assert got == pytest.approx({(r.run, r.title): r.rank for r in q.resume_rank_report(spark, folder).collect()}, rel=1e-12)
