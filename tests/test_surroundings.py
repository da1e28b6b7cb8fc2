"""Queries about the surroundings of pages, against plain Python."""

import os
import random
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from linkrank.operators import similar, surroundings
from linkrank.operators.extraction import page_vertices
from linkrank.plans import queries as q
from linkrank.plans import ranking
from linkrank.session import checkpoint_dir, shuffling_into
from linkrank.sources.tables import read_table

FOLDERS = ["odd", "sf0.001"]


def _rows(spark, folder):
    return {r.title: r.links for r in ranking.kept_adjacency(read_table(spark, folder, "adjacency_lines")).collect()}


def _neighbours(rows):
    found = {t: set() for t in [*rows, *(d for links in rows.values() for d in links)]}
    for src, links in rows.items():
        for dst in links:
            if src != dst:
                found[src].add(dst)
                found[dst].add(src)
    return found


@pytest.mark.parametrize("folder", FOLDERS)
def test_triangles_and_cores(spark, data_root, folder):
    near = _neighbours(_rows(spark, f"{data_root}/{folder}"))
    want = {}
    for title, around in near.items():
        n, t = len(around), sum(b in near[a] for a, b in combinations(around, 2))
        want[title] = (n, t, t / (n * (n - 1) / 2) if n > 1 else None)
    got = q.page_triangles(spark, f"{data_root}/{folder}").collect()
    assert len(got) == len(near) and {r.title: tuple(r)[1:] for r in got} == want
    core, left, k = {}, {t: set(a) for t, a in near.items()}, 0
    while left:
        low = [t for t, a in left.items() if len(a) <= k]
        k += not low
        for t in low:
            core[t] = k
            for other in left.pop(t):
                left[other].discard(t)
    got = q.core_pages(spark, f"{data_root}/{folder}").collect()
    assert len(got) == len(near) and {r.title: (r.neighbours, r.core) for r in got} == {t: (len(a), core[t]) for t, a in near.items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_pages_within_three_clicks(spark, data_root, folder):
    rows = _rows(spark, f"{data_root}/{folder}")
    off, got = 0, q.pages_within_clicks(spark, f"{data_root}/{folder}").collect()
    assert {r.title for r in got} == set(_neighbours(rows))
    for r in got:
        reached = newest = {r.title}
        for _ in range(3):
            newest = {d for t in newest for d in rows.get(t, [])} - reached
            reached = reached | newest
        error = max(abs(r.pages - len(reached)) - 0.5, 0) / len(reached)
        off += error > 0.1
        assert error <= 0.5 and (rows.get(r.title) or r.pages == 1)
    assert off <= 0.05 * len(got)


@pytest.mark.parametrize("folder", FOLDERS)
def test_hubs_and_authorities(spark, data_root, folder):
    rows = _rows(spark, f"{data_root}/{folder}")
    hub = dict.fromkeys(_neighbours(rows), 1.0)
    for _ in range(8):
        authority = dict.fromkeys(hub, 0.0)
        for src, links in rows.items():
            for dst in links:
                authority[dst] += hub[src]
        size = sum(x * x for x in authority.values()) ** 0.5
        authority = {t: x / size for t, x in authority.items()}
        hub = {t: sum(authority[d] for d in rows.get(t, [])) for t in hub}
        size = sum(x * x for x in hub.values()) ** 0.5
        hub = {t: x / size for t, x in hub.items()}
    got = q.hubs_and_authorities(spark, f"{data_root}/{folder}").collect()
    assert len(got) == len(hub)
    assert {r.title: r.hub for r in got} == pytest.approx(hub, rel=1e-9, abs=1e-15)
    assert {r.title: r.authority for r in got} == pytest.approx(authority, rel=1e-9, abs=1e-15)


def _related(rows):
    linkers = defaultdict(set)
    for src, links in rows.items():
        for dst in links:
            linkers[dst] |= {src} - {dst}
    found = {}
    for a, b in combinations(sorted(t for t, s in linkers.items() if len(s) > 1), 2):
        shared = len(linkers[a] & linkers[b])
        if shared and shared / len(linkers[a] | linkers[b]) >= 0.5:
            found[a, b] = (shared, shared / len(linkers[a] | linkers[b]))
    return found


@pytest.mark.parametrize("folder", FOLDERS)
def test_related_pages(spark, data_root, folder):
    want = _related(_rows(spark, f"{data_root}/{folder}"))
    got = q.related_pages(spark, f"{data_root}/{folder}").collect()
    found = {(r.title_a, r.title_b): (r.shared, r.similarity) for r in got}
    assert len(found) == len(got) >= 0.9 * len(want) and found.items() <= want.items()


def _slip(a, b):
    if len(a) == len(b):
        apart = [i for i in range(len(a)) if a[i] != b[i]]
        return len(apart) == 1 or len(apart) == 2 and apart[1] == apart[0] + 1 and a[apart[0]] == b[apart[1]] and a[apart[1]] == b[apart[0]]
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("folder", FOLDERS)
def test_near_miss_links(spark, data_root, folder):
    folder = f"{data_root}/{folder}"
    titles = [r.title for r in page_vertices(read_table(spark, folder, "wiki_pages")).collect()]
    red = {r.target: r.sources for r in q.red_link_targets(spark, folder).collect()}
    want = sorted((t, p, n) for t, n in red.items() for p in titles if abs(len(t) - len(p)) < 2 and _slip(t, p))
    assert sorted(map(tuple, q.near_miss_links(spark, folder).collect())) == want


def test_slips_of_made_up_titles(spark):
    names = spark.createDataFrame([(x,) for x in ["", "a", "ab", "ba", "gamma", "Gamma_", "Gmama", "äb", "😀b"]], "name STRING")
    others = spark.createDataFrame([(x,) for x in ["Gamma", "b", "ab", "", "x😀b"]], "other STRING")
    got = sorted(map(tuple, similar.one_edit_apart(names, others, "name", "other").collect()))
    assert got == sorted((r.name, o.other) for r in names.collect() for o in others.collect() if _slip(r.name, o.other))


def test_a_page_that_all_link_to(spark):
    """Made-up graph: a hub with 3,000 neighbours in a ring has as many triangles."""
    n = 3000
    rows = spark.createDataFrame([(str(i), ["hub", str((i + 1) % n)]) for i in range(n)], "title STRING, links ARRAY<STRING>")
    got = {r.title: (r.neighbours, r.triangles) for r in surroundings.page_triangles(rows).collect()}
    assert got.pop("hub") == (n, n) and set(got.values()) == {(3, 2)}


def test_graph_without_rows(spark):
    none = spark.createDataFrame([], "title STRING, links ARRAY<STRING>")
    alone = spark.createDataFrame([("a", []), ("b", ["b"])], none.schema)
    for job in (surroundings.page_triangles, surroundings.core_pages, surroundings.pages_within_clicks, surroundings.hubs_and_authorities):
        assert job(none).count() == 0 and job(alone).count() == 2
    assert similar.related_pages(none).count() == 0


def _mutual_groups(rows):
    """Groups by following all links from every page."""
    reach = {}
    for start in _neighbours(rows):
        seen, todo = {start}, [start]
        while todo:
            new = set(rows.get(todo.pop(), [])) - seen
            seen |= new
            todo += new
        reach[start] = seen
    groups = {t: [o for o in seen if t in reach[o]] for t, seen in reach.items()}
    return {t: (min(g), len(g)) for t, g in groups.items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_groups_that_reach_each_other(spark, data_root, folder):
    got = q.mutual_reach_groups(spark, f"{data_root}/{folder}").collect()
    want = _mutual_groups(_rows(spark, f"{data_root}/{folder}"))
    assert len(got) == len(want) and {r.title: (r.group_title, r.pages) for r in got} == want


def test_groups_in_rings_chains_and_sparse_graphs(spark):
    rng = random.Random(3)
    rows = {f"ring{i:02d}": [f"ring{(i * 7 + 7) % 20:02d}" if i % 5 else f"ring{(i + 1) % 20:02d}"] for i in range(20)}
    names = [f"chain{i:02d}" for i in range(20)]
    rng.shuffle(names)
    rows |= {a: [b] for a, b in zip(names, names[1:])}
    rows |= {f"p{i}": [f"p{rng.randrange(40)}" for _ in range(rng.choice([0, 1, 1, 2]))] for i in range(35)}
    rows |= {"": ["self", ""], "self": ["self"], "alone": []}
    frame = spark.createDataFrame(list(rows.items()), "title STRING, links ARRAY<STRING>")
    got = {r.title: (r.group_title, r.pages) for r in surroundings.mutual_reach_groups(frame).collect()}
    assert got == _mutual_groups(rows)
    assert surroundings.mutual_reach_groups(frame.limit(0)).count() == 0


def test_pages_that_share_only_a_long_list(spark):
    """Made-up graph: 30,000 pages on one list, each with one more linker. Two of them share that one too."""
    n = 30_000
    pages = spark.range(n).selectExpr("concat('own', greatest(id, 1)) AS src", "concat('page', id) AS dst")
    rows = pages.selectExpr("'list' AS src", "dst").union(pages).groupBy("src").agg(F.collect_list("dst")).toDF("title", "links")
    assert [tuple(r) for r in similar.related_pages(rows).collect()] == [("page0", "page1", 2, 1.0)]


def test_related_pages_of_all_sizes(spark):
    """Made-up graph: groups of pages with 2 to 20 linkers, of which each pair shares some."""
    rng = random.Random(5)
    links = defaultdict(set)
    for group in range(120):
        around = [f"g{group}-{i}" for i in range(rng.randint(2, 20))]
        for page in range(4):
            for linker in rng.sample(around, rng.randint(max(2, len(around) * 2 // 3), len(around))):
                links[linker].add(f"page{group}-{page}")
    rows = {t: sorted(found) for t, found in links.items()}
    got = similar.related_pages(spark.createDataFrame(list(rows.items()), "title STRING, links ARRAY<STRING>")).collect()
    want, found = _related(rows), {(r.title_a, r.title_b): (r.shared, r.similarity) for r in got}
    assert len(found) == len(got) >= 0.98 * len(want) and found.items() <= want.items()
    few = {p for p in want if min(sum(t in links[s] for s in links) for t in p) <= similar.FEW}
    assert few and few <= found.keys()


def test_shortened_titles_are_not_broadcast(spark):
    names, others = (spark.range(9).selectExpr(f"CAST(id AS STRING) AS {c}") for c in ("name", "other"))
    plan = similar.one_edit_apart(names, others, "name", "other")._jdf.queryExecution().executedPlan().toString()
    assert "Join" in plan and "Broadcast" not in plan


def test_joins_of_many_steps_are_not_broadcast(spark):
    def plan():
        return spark.range(9).join(spark.range(9), "id")._jdf.queryExecution().executedPlan().toString()

    with shuffling_into(spark, 4):
        assert "Broadcast" not in plan()
    assert "Broadcast" in plan()


@pytest.mark.parametrize("job", [surroundings.core_pages, surroundings.mutual_reach_groups, surroundings.hubs_and_authorities])
def test_steps_do_not_write_titles_again(spark, job):
    """Made-up graph with long titles: whatever the number of steps, they are saved at most twice."""
    rng = random.Random(7)
    titles = [rng.randbytes(5000).hex() for _ in range(300)]
    rows = [(t, [titles[i // 2], titles[i * 7 % 300]]) for i, t in enumerate(titles)]

    def size():
        root = checkpoint_dir(spark).removeprefix("file:")
        return sum(os.path.getsize(f"{at}/{name}") for at, _, names in os.walk(root) for name in names)

    before = size()
    assert job(spark.createDataFrame(rows, "title STRING, links ARRAY<STRING>")).count() == 300
    assert size() - before < 3 * sum(map(len, titles))
