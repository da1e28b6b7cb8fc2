from linkrank.sources.text import parse_adjacency, parse_link_records, parse_rank_state
from linkrank.sources import sinks


def _lines(spark, lines):
    return spark.createDataFrame([(x,) for x in lines], "line STRING")


def test_link_records(spark):
    cases = {"A": ("A", None), "A\t": ("A", None), "A\tB\t": ("A", "B"), "A\tB\tC": ("A", "B"), "": ("", None)}
    rows = parse_link_records(_lines(spark, list(cases))).collect()
    assert [(r.src, r.dst) for r in rows] == list(cases.values())


def test_adjacency(spark):
    cases = {
        "A": ("A", []),
        "A\t": ("A", []),
        "A\t\tB\t\t": ("A", ["", "B"]),
        "": ("", []),
        "\t\t": ("", []),
        'x_"y"\tB': ('x_"y"', ["B"]),
        "A\tB\tB\tA": ("A", ["B", "B", "A"]),
    }
    rows = parse_adjacency(_lines(spark, list(cases))).collect()
    assert [(r.title, r.links) for r in rows] == list(cases.values())


def test_rank_state(spark):
    cases = {
        "A\t0.5\t": ("A", 0.5, []),
        "A\t0.5": ("A", 0.5, []),
        "A\t2.5E-4\tB\tC": ("A", 0.00025, ["B", "C"]),
        "A\tabc\tB": ("A", None, ["B"]),
        "A": ("A", None, []),
    }
    rows = parse_rank_state(_lines(spark, list(cases))).collect()
    assert [(r.title, r.rank, r.links) for r in rows] == list(cases.values())


def test_sinks_write_expected_lines(spark):
    recs = spark.createDataFrame([("A", None), ("A", "B")], "src STRING, dst STRING")
    assert [r.line for r in sinks.link_record_lines(recs).collect()] == ["A", "A\tB\t"]
    adj = spark.createDataFrame([("A", []), ("B", ["", "C"])], "title STRING, links ARRAY<STRING>")
    assert [r.line for r in sinks.adjacency_lines(adj).collect()] == ["A", "B\t\tC"]
    st = spark.createDataFrame(
        [("A", 0.00025, []), ("B", 0.5, ["A", "A"]), ("C", 1e-3, [])], "title STRING, rank DOUBLE, links ARRAY<STRING>"
    )
    assert [r.line for r in sinks.rank_state_lines(st).collect()] == ["A\t2.5E-4", "B\t0.5\tA\tA", "C\t0.001"]


def test_rank_state_round_trip_is_bit_exact(spark, out_dir):
    import random

    random.seed(7)
    values = [random.random() * 10 ** random.uniform(-9, 0) for _ in range(2000)]
    st = spark.createDataFrame([(f"t{i}", v, ["x"] * (i % 3)) for i, v in enumerate(values)], "title STRING, rank DOUBLE, links ARRAY<STRING>")
    path = f"{out_dir}/state"
    sinks.write_rank_state(st, path)
    from linkrank.sources.text import read_rank_state

    back = {r.title: (r.rank, r.links) for r in read_rank_state(spark, path).collect()}
    for i, v in enumerate(values):
        assert back[f"t{i}"] == (v, ["x"] * (i % 3))


def test_ranking_file_is_one_ordered_file(spark, out_dir):
    import glob

    ranking = spark.createDataFrame(
        [(f"p{i:03d}", float(i % 7)) for i in range(300)] + [('q"x', 3.0)], "title STRING, rank DOUBLE"
    ).repartition(5)
    sinks.write_ranking(ranking, f"{out_dir}/r")
    parts = [p for p in glob.glob(f"{out_dir}/r/part-*") if not p.endswith(".crc")]
    assert len(parts) == 1
    lines = open(parts[0], encoding="utf-8").read().splitlines()
    expected = sorted([(f"p{i:03d}", float(i % 7)) for i in range(300)] + [('q"x', 3.0)], key=lambda t: (-t[1], t[0]))
    assert lines == [f"{t}\t{r}" for t, r in expected]


def test_local_session_gets_a_checkpoint_folder_when_none_is_set(spark):
    from linkrank.session import checkpoint_dir

    assert checkpoint_dir(spark)
