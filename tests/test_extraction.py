import pytest
from pyspark.sql import functions as F

from linkrank.functions.links import link_targets, normalize_title
from linkrank.operators import extraction as ex

MARKUP = [
    ("[[A]]", ["A"]),
    ("[[A b|label]]", ["A_b"]),
    ("[[A  b]]", ["A__b"]),
    ("[[ A ]]", ["_A_"]),
    ("[[a]]", ["a"]),
    ("[[A#Sec]]", ["A#Sec"]),
    ("[[:Category:X]]", [":Category:X"]),
    ("[[]]", [""]),
    ("[[|x]]", [""]),
    ("[[File:x.png|thumb|see [[B]]]]", ["File:x.png", "B"]),
    ("[[A [[B]]", ["A_[[B"]),
    ("[[[A]]]", ["[A"]),
    ("[[A", []),
    ("[[A\nB]]", ["A\nB"]),
    ("#REDIRECT [[A]]", ["A"]),
    ("{{t|[[A]]}}", ["A"]),
    ("<nowiki>[[A]]</nowiki><!-- [[B]] -->", ["A", "B"]),
]


def test_link_markup(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(MARKUP)], "i INT, text STRING")
    got = df.select("i", F.transform(link_targets("text"), lambda x: normalize_title(x)).alias("t")).orderBy("i")
    assert [r.t for r in got.collect()] == [e for _, e in MARKUP]


SMALL_DUMP = [
    '<page><title>Alpha one</title><revision><text xml:space="preserve">[[Beta &amp; Co|b]] [[Gamma]]\n'
    "[[Gamma]] [[Alpha one]] [[Nowhere]]</text></revision></page>",
    "<page><title>Beta &amp; Co</title><revision><text>[[File:x.png|see [[Gamma]]]] [[delta]] [[Delta#Top]]</text></revision></page>",
    "<page><title>Gamma</title><revision><text>[[Alpha_one]]</text></revision><revision><text>[[Delta]]</text></revision></page>",
    '<page><title>Delta</title><redirect title="Gamma"/><revision><text>#REDIRECT [[Gamma]]</text></revision></page>',
    '<page><title>Épsilon</title><revision><text xml:space="preserve"/></revision></page>',
    "<page><title></title><revision><text>[[Delta]]</text></revision></page>",
]

EXPECTED_GRAPH = {
    "Alpha_one": ["Beta_&_Co", "Gamma"],
    "Beta_&_Co": ["Gamma"],
    "Delta": ["Gamma"],
    "Gamma": ["Alpha_one"],
    "Épsilon": [],
}

MALFORMED = {
    "<page><title>Bad & Co</title><revision><text>x</text></revision></page>": "not_xml",
    "<page><revision><text>[[Gamma]]</text></revision></page>": "no_title",
    "<page><title>Lonely</title></page>": "no_revision",
    "<page><title>Mute</title><revision><id>3</id></revision></page>": "no_text",
    "<page><title>Cut</title><revision><text>[[Gamma]]": "not_xml",
}


def _records(spark, xmls):
    return spark.createDataFrame([(i, x) for i, x in enumerate(xmls)], "record_id BIGINT, xml STRING")


def test_extraction_matches_python_rules(spark, data_root):
    """Whole staged-pages extraction against a plain-Python run of the rules."""
    from tests.bruteforce import link_targets as py_targets
    from linkrank.sources.tables import read_table

    for folder in (f"{data_root}/sf0.01", f"{data_root}/odd"):
        pages = read_table(spark, folder, "wiki_pages")
        rows = pages.select("title", "text").collect()
        vertices = {r.title.replace(" ", "_") for r in rows if r.title}
        links = {}
        for r in rows:
            if r.title and r.text:
                src = r.title.replace(" ", "_")
                links.setdefault(src, set())
                for t in py_targets(r.text):
                    d = t.replace(" ", "_")
                    if d != src and d in vertices:
                        links[src].add(d)
        expected = {v: sorted(links.get(v, ())) for v in vertices}
        got = {r.title: r.links for r in ex.build_link_graph(pages).collect()}
        assert got == expected
