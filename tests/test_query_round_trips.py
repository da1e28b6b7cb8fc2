"""Queries without reference SQL: round trips and plain-Python versions."""

import pytest
from linkrank.plans import queries
from linkrank.sources.tables import read_table
from linkrank.sources.text import parse_adjacency, parse_link_records, parse_rank_state


def _lines(spark, rows):
    return spark.createDataFrame([(r.line,) for r in rows], "line STRING")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_write_rank_state_reads_back_bit_for_bit(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    written = queries.write_rank_state(spark, folder).collect()
    original = sorted(
        (r.title, r.rank if r.rank is not None else -1.0, tuple(r.links)) for r in queries.read_rank_state(spark, folder).collect()
    )
    back = sorted(
        (r.title, r.rank if r.rank is not None else -1.0, tuple(r.links))
        for r in parse_rank_state(_lines(spark, written)).collect()
    )
    assert back == original
    assert not any(r.line.endswith("\t") for r in written if "\t" in r.line and r.line.count("\t") > 1)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_write_link_records_and_adjacency_round_trip(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    recs = sorted((r.src, r.dst or "\0") for r in queries.read_link_records(spark, folder).collect())
    back = sorted((r.src, r.dst or "\0") for r in parse_link_records(_lines(spark, queries.write_link_records(spark, folder).collect())).collect())
    assert back == recs
    adj = sorted((r.title, tuple(r.links)) for r in queries.read_adjacency(spark, folder).collect())
    back = sorted((r.title, tuple(r.links)) for r in parse_adjacency(_lines(spark, queries.write_adjacency(spark, folder).collect())).collect())

    def trim(links):  # a trailing '' link cannot survive the reader
        links = list(links)
        while links and links[-1] == "":
            links.pop()
        return tuple(links)

    assert back == sorted((t, trim(l)) for t, l in adj)


def test_write_ranking_lines_follow_the_sorted_state(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = queries.write_ranking(spark, folder).collect()
    order = queries.sort_rank_state(spark, folder).collect()
    by_run = {}
    for r in order:
        by_run.setdefault(r.run, []).append((r.position, f"{r.title}\t{r.rank!r}"))
    expected = sorted((run, pos, line) for run, rows in by_run.items() for pos, line in rows)
    assert sorted((r.run, r.line_no, r.line) for r in got) == expected
    for rows in by_run.values():
        ranks = [float(line.split("\t")[1]) for _, line in sorted(rows)]
        assert ranks == sorted(ranks, reverse=True)
