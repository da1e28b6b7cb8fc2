from collections import Counter

import pytest

from linkrank.plans import queries
from linkrank.sources.tables import read_table
from tests import bruteforce as bf


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_targets_within_bound(spark, data_root, scale):
    pages = read_table(spark, f"{data_root}/{scale}", "wiki_pages").collect()
    targets = [t.replace(" ", "_") for r in pages if r.title and r.text for t in bf.link_targets(r.text)]
    row = queries.approx_distinct_targets(spark, f"{data_root}/{scale}").first()
    assert row.occurrences == len(targets)
    assert abs(row.targets - len(set(targets))) <= 0.05 * len(set(targets))


def test_hub_targets_meet_their_bounds(spark, data_root):
    folder = f"{data_root}/sf0.01"
    lines = read_table(spark, folder, "link_lines").collect()
    dsts = []
    for r in lines:
        f = r.line.split("\t")
        if len(f) > 1 and f[1] != "":
            dsts.append(f[1])
    exact, total = Counter(dsts), len(dsts)
    got = {r.target: r.lines for r in queries.approx_hub_targets(spark, folder).collect()}
    for t, c in exact.items():
        if c >= 0.01 * total:
            assert t in got
        if c < 0.005 * total:
            assert t not in got
    for t, c in got.items():
        assert abs(c - exact[t]) <= 0.001 * total


def test_hub_targets_under_skew(spark):
    """One target named by a third of all rows, spread over many partitions."""
    from linkrank.operators.sketches import heavy_hitters

    rows = [("s%d" % i, "hub" if i % 3 == 0 else "t%d" % (i % 997)) for i in range(30000)]
    df = spark.createDataFrame(rows, "src STRING, dst STRING").repartition(16)
    got = {r.dst: r.lines for r in heavy_hitters(df).collect()}
    assert got == {"hub": 10000}


def test_in_degree_quantiles_within_rank_bound(spark, data_root):
    folder = f"{data_root}/sf0.01"
    graph = queries.build_link_graph(spark, folder).collect()
    indeg = Counter(d for r in graph for d in r.links)
    values = sorted(indeg.get(r.title, 0) for r in graph)
    v = len(values)
    for row in queries.approx_in_degree_quantiles(spark, folder).collect():
        lo = values[max(0, int((row.q - 0.005) * v) - 1)]
        hi = values[min(v - 1, int((row.q + 0.005) * v))]
        assert lo <= row.in_degree <= hi


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_case_variant_titles(spark, data_root, scale):
    pages = read_table(spark, f"{data_root}/{scale}", "wiki_pages").collect()
    titles = {r.title.replace(" ", "_") for r in pages if r.title}
    groups = {}
    for t in titles:
        groups.setdefault(t.lower(), []).append(t)
    expected = {k: sorted(v) for k, v in groups.items() if len(v) > 1}
    got = {r.folded: r.titles for r in queries.case_variant_titles(spark, f"{data_root}/{scale}").collect()}
    assert got == expected


def test_case_folding_is_full_and_locale_free(spark):
    from linkrank.operators.validation import fold_case

    words = ["İstanbul", "ΟΔΟΣ", "Straße", "ǅemal", "TITLE_ß"]
    df = spark.createDataFrame([(w,) for w in words], "w STRING")
    got = [r.f for r in df.select(fold_case("w").alias("f")).collect()]
    assert got == [w.lower() for w in words]


def _py_check(xml):
    import xml.etree.ElementTree as ET

    try:
        root = ET.fromstring(xml)
    except ET.ParseError:
        return "not_xml", None, None, None
    title = root.find("title")
    if title is None:
        return "no_title", None, None, None
    revs = root.findall("revision")
    if not revs:
        return "no_revision", None, None, None
    text = revs[0].find("text")
    if text is None:
        return "no_text", None, None, None
    return None, title.text or "", text.text or "", len(revs)
