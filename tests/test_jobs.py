"""Whole jobs: files in, files out."""

import bz2
import datetime as dt
import glob
import gzip
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from linkrank.operators import ranking as rank_operators
from linkrank.operators.versions import latest_page_versions
from linkrank.plans import extraction, ranking, states, upsert
from linkrank.plans.upsert import upsert_exports
from linkrank.sources.tables import SCHEMAS, read_table
from linkrank.sources.text import read_adjacency


def _dump_files(spark, records, path):
    """Stage table records as dump files: root element around ordered pages."""
    rows = records.orderBy("dump_file", "byte_offset", "record_id").collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r.dump_file, []).append(r.xml)
    import os

    os.makedirs(path, exist_ok=True)
    for name, xmls in by_file.items():
        with open(f"{path}/{name}", "w", encoding="utf-8") as f:
            f.write("<mediawiki>\n" + "".join(x + "\n" for x in xmls) + "</mediawiki>\n")
    return by_file


def _py_scan(text):
    """Plain-Python page scan of one file: records end at each </page>."""
    out, pos = [], 0
    while True:
        end = text.find("</page>", pos)
        if end < 0:
            return out
        start = text.find("<page>", pos, end)
        if start >= 0:
            out.append(text[start : end + len("</page>")])
        pos = end + len("</page>")


def test_upsert_in_export_order_equals_one_pass(spark, data_root, out_dir):
    import os

    pages = read_table(spark, f"{data_root}/odd", "wiki_pages")
    times = [r[0] for r in pages.select("exported_at").distinct().orderBy("exported_at").collect()]
    table = f"{out_dir}/current"
    # the job stops after three exports, leaving a half-written next version behind
    upsert.upsert_exports(spark, pages.where(F.col("exported_at") <= F.lit(times[2])), table)
    os.makedirs(f"{table}/version=3/attempt=stopped/_temporary")
    final = upsert.upsert_exports(spark, pages, table)
    one = latest_page_versions(pages)
    key = lambda r: tuple(r)
    assert sorted(map(key, final.drop("replaced").collect())) == sorted(map(key, one.collect()))
    assert spark.read.parquet(f"{table}/log").count() == len(times)


def test_new_run_saved_then_resumed_equals_unbroken_report(spark, data_root, out_dir):
    lines = read_table(spark, f"{data_root}/sf0.01", "adjacency_lines")
    lines.select("line").write.text(f"{out_dir}/adj")
    ranking.initial_state_job(spark, f"{out_dir}/adj", f"{out_dir}/run0", "r")
    report = states.resume_runs_job(spark, f"{out_dir}/run0", f"{out_dir}/resumed")
    expected = ranking.rank_report(ranking.kept_adjacency(lines)).where(F.col("iteration") == 8).collect()
    got = {r.title: r.rank for r in report.collect()}
    assert got.keys() == {r.title for r in expected}
    for r in expected:
        assert got[r.title] == pytest.approx(r.rank, rel=1e-12)
    files = glob.glob(f"{out_dir}/resumed/reports/attempt=*/run=r/part-*")
    assert len(files) == 1
    ranks = [float(l.split("\t")[1]) for l in open(files[0], encoding="utf-8").read().splitlines()]
    assert ranks == sorted(ranks, reverse=True)


def test_step_job_writes_a_resumable_folder(spark, data_root, out_dir):
    folder = f"{data_root}/odd"
    states.save_run_folder(read_table(spark, folder, "rank_states"), read_table(spark, folder, "rank_runs"), f"{out_dir}/runs")
    stepped = states.step_runs_job(spark, f"{out_dir}/runs", f"{out_dir}/step")
    lines, runs = states.read_run_folder(spark, f"{out_dir}/step")
    old = {r.run: r.iteration for r in read_table(spark, folder, "rank_runs").collect()}
    assert {r.run: r.iteration for r in runs.collect()} == {k: v + 1 for k, v in old.items()}
    assert lines.count() == stepped.count()


def test_command_line_runs_a_job(spark, data_root, out_dir):
    from linkrank.__main__ import main

    lines = read_table(spark, f"{data_root}/sf0.001", "adjacency_lines")
    lines.select("line").write.text(f"{out_dir}/adj")
    assert main(["rank", f"{out_dir}/adj", f"{out_dir}/out"]) == 0
    assert len(glob.glob(f"{out_dir}/out/iter8.out/part-*")) == 1
    assert main(["initial", f"{out_dir}/adj", f"{out_dir}/run0", "r"]) == 0
    assert main(["continue", f"{out_dir}/run0", f"{out_dir}/cont"]) == 0
    assert len(glob.glob(f"{out_dir}/cont/reports/attempt=*/run=r/part-*")) == 1
    # at iteration 0 every rank is 1/N, below 5/N: the run's report is empty
    assert main(["report", f"{out_dir}/run0", f"{out_dir}/rep"]) == 0
    reports = glob.glob(f"{out_dir}/rep/reports/run=r/part-*")
    assert [Path(p).read_text() for p in reports] == [""]


def test_command_line_upsert(spark, data_root, out_dir):
    from linkrank.__main__ import main

    assert main(["upsert", f"{data_root}/odd/wiki_pages.parquet", f"{out_dir}/current"]) == 0
    pages = read_table(spark, f"{data_root}/odd", "wiki_pages")
    assert spark.read.parquet(f"{out_dir}/current/log").count() == pages.select("exported_at").distinct().count()


def test_end_to_end_job_keeps_titles_with_tabs_apart(spark, out_dir):
    """Made-up pages: a title with a tab is one page, not a page and a link."""
    page = "<page><title>{}</title><revision><text>{}</text></revision></page>\n"
    (Path(out_dir) / "dump.xml").write_text("<mediawiki>" + page.format("a&#9;b", "[[c]]") + page.format("c", ""))
    extraction.dump_rank_report_job(spark, f"{out_dir}/dump.xml", f"{out_dir}/out")
    assert spark.read.text(f"{out_dir}/out/rank/num_nodes").first()[0] == "2"


def test_rows_that_arrive_late_for_a_merged_export_are_merged(spark, out_dir):
    at, old, new = (dt.datetime(2024, 1, d) for d in (3, 1, 2))
    first = [(1, 0, "A", None, 1, old, at, "x")]
    schema = SCHEMAS["wiki_pages"]
    upsert_exports(spark, spark.createDataFrame(first, schema), f"{out_dir}/t")
    late = first + [(1, 0, "A", None, 2, new, at, "y"), (2, 0, "B", None, 3, old, at, "z")]
    got = upsert_exports(spark, spark.createDataFrame(late, schema), f"{out_dir}/t")
    assert sorted((r.page_id, r.text) for r in got.collect()) == [(1, "y"), (2, "z")]


def test_a_job_stopped_between_its_reports_resumes(spark, out_dir, monkeypatch):
    rows = spark.createDataFrame([("A", ["B"]), ("B", ["A"]), ("C", [])], "title STRING, links ARRAY<STRING>")
    write, calls = ranking.write_ranking, []

    def stop_at_second(*args):
        calls.append(args)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        write(*args)

    monkeypatch.setattr(ranking, "write_ranking", stop_at_second)
    with pytest.raises(RuntimeError):
        ranking.rank_graph_job(spark, rows, f"{out_dir}/r", factor=0.5)
    monkeypatch.setattr(ranking, "write_ranking", write)
    resumed = ranking.resume_rank_job(spark, f"{out_dir}/r", factor=0.5)
    for i in (1, 8):
        lines = [r.value for r in spark.read.text(f"{out_dir}/r/iter{i}.out").collect()]
        want = resumed.where(f"iteration = {i}").orderBy("rank", ascending=False).collect()
        assert len(lines) == len(want) > 0


def test_a_job_stopped_before_its_first_step_resumes(spark, out_dir, monkeypatch):
    rows = spark.createDataFrame([("A", ["B"]), ("B", ["A"]), ("C", [])], "title STRING, links ARRAY<STRING>")
    whole = ranking.rank_graph_job(spark, rows, f"{out_dir}/whole", factor=0.5)
    with monkeypatch.context() as m:
        m.setattr(rank_operators, "pagerank_step", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            ranking.rank_graph_job(spark, rows, f"{out_dir}/r", factor=0.5)
    resumed = ranking.resume_rank_job(spark, f"{out_dir}/r", factor=0.5)
    assert sorted(map(tuple, resumed.collect())) == sorted(map(tuple, whole.collect()))


def test_a_job_stopped_after_its_last_iteration_only_publishes(spark, out_dir, monkeypatch):
    rows = spark.createDataFrame([("A", ["B"]), ("B", ["A"]), ("C", [])], "title STRING, links ARRAY<STRING>")
    whole = ranking.rank_graph_job(spark, rows, f"{out_dir}/whole", factor=0.5)
    with monkeypatch.context() as m:
        m.setattr(ranking, "write_ranking", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            ranking.rank_graph_job(spark, rows, f"{out_dir}/r", factor=0.5)
    monkeypatch.setattr(ranking, "run_ranking", lambda *a, **k: 1 / 0)
    resumed = ranking.resume_rank_job(spark, f"{out_dir}/r", factor=0.5)
    assert sorted(map(tuple, resumed.collect())) == sorted(map(tuple, whole.collect()))
    assert ranking.published_reports(spark, f"{out_dir}/r").count() == whole.count() > 0


def test_stopped_jobs_share_one_reading_of_their_rows(spark, out_dir):
    read = spark.sparkContext.accumulator(0)

    def seen(title):
        read.add(1)
        return title

    titles = spark.createDataFrame([("A",), ("B",), ("C",)], "title STRING")
    rows = titles.select(F.udf(seen)("title").alias("title"), F.array(F.lit("A")).alias("links"))
    ranking.stopped_and_resumed_reports(spark, rows, out_dir, iterations=1)
    assert read.value == 3


def test_saved_ranks_lay_out_the_graph_again(spark):
    """With chunks of another length, a hub, repeated links and a target without a row."""
    pages = [("A", ["B", "C", "B", "gone", "A"]), ("B", ["A"]), ("C", ["A", "B", "A"]), ("D", [])]
    rows = spark.createDataFrame(pages, "title STRING, links ARRAY<STRING>")
    want = rank_operators.run_ranking(rank_operators.prepare_graph(rows, 4), 3)
    graph, start = rank_operators.continue_graph(rows, want[1], chunk=2)
    got = rank_operators.run_ranking(graph, 3, start=start, start_iteration=1)[3]
    graph.release()
    assert {r.title: r.rank for r in got.collect()} == pytest.approx({r.title: r.rank for r in want[3].collect()}, rel=1e-12)
    assert got.count() == 5
