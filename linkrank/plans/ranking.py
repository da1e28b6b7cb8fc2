"""Ranking pipelines: kept adjacency rows to ranks, reports and profiles.

Every function here runs the iteration (Spark actions) and returns a
DataFrame over saved rank tables, so callers get a short plan back. The jobs
at the end read paths, write every result as files and save each iteration
so that a stopped run can resume.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank import DAMPING, ITERATIONS, REPORT_FACTOR, REPORT_ITERATIONS
from linkrank.operators.adjacency import clean_rows, set_aside_lines, set_aside_titles, top_by
from linkrank.operators.ranking import (
    LINKS_PER_CHUNK,
    FolderStore,
    RankGraph,
    RankStore,
    continue_graph,
    initial_ranks,
    pagerank_step,
    prepare_graph,
    ranks_from,
    report_rows,
    run_ranking,
    snapshots,
)
from linkrank.operators.saving import saved
from linkrank.session import layout_partitions, shuffling_into
from linkrank.sources.sinks import write_node_count, write_ranking
from linkrank.sources.text import parse_adjacency


GRAPH_SCHEMA = "title STRING, links ARRAY<STRING>"


@dataclass
class RankRun:
    """One ranking run: ``N``, the laid-out graph and saved ranks per iteration."""

    num_nodes: int
    graph: RankGraph
    ranks: dict[int, DataFrame]

    def at(self, iteration: int) -> DataFrame:
        """``(title, rank)`` of every vertex after ``iteration``."""
        return self.ranks[iteration].select("title", "rank")


def rank_rows(
    rows: DataFrame,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
    store: RankStore | None = None,
    chunk: int = LINKS_PER_CHUNK,
) -> RankRun:
    """Rank kept rows ``(title, links)`` (titles unique) from ``1/N``."""
    rows = rows.select("title", "links").persist(StorageLevel.MEMORY_AND_DISK)
    n, entries = _size(rows)
    graph = prepare_graph(rows, n, chunk=chunk, partitions=layout_partitions(rows.sparkSession, entries))
    if n == 0:
        empty = graph.vertices.select("title", F.lit(0.0).alias("rank"), "deg", "nsalts", "num_nodes")
        return RankRun(0, graph, {i: empty for i in range(iterations + 1)})
    try:
        ranks = run_ranking(graph, iterations, damping, store)
    finally:
        graph.release()
        rows.unpersist()
    return RankRun(n, graph, ranks)


def _size(rows: DataFrame) -> tuple[int, int]:
    """Row count ``N`` and total list entries, in one pass."""
    r = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.size("links")), F.lit(0))).first()
    return int(r[0]), int(r[1])


def kept_adjacency(lines: DataFrame) -> DataFrame:
    """Adjacency text lines to the rows ranking uses (see ``clean_rows``)."""
    return clean_rows(parse_adjacency(lines))


def pagerank(rows: DataFrame, iterations: int = ITERATIONS, damping: float = DAMPING) -> DataFrame:
    """``(title, rank)`` of every vertex after ``iterations`` steps."""
    return rank_rows(rows, iterations, damping).at(iterations)


# Steps that one plan holds before their ranks are saved and compared.
STEPS_AT_ONCE = 5


def settled_ranks(
    rows: DataFrame, start: DataFrame | None = None, tolerance: float = 1e-3, damping: float = DAMPING
) -> DataFrame:
    """``(title, rank)`` within ``tolerance`` (relative) of the ranks that
    endless iteration gives, from ``start`` (title, rank) or ``1/N``.

    The ranks sought add up what each page gets from itself, ``(1 - d)/N``, along
    all paths. So if no rank moves by more than ``tolerance`` times that in a
    number of steps, none is further than ``tolerance`` times itself from its end.
    """
    spark = rows.sparkSession
    n, entries = _size(rows)
    if n == 0:
        return rows.select("title", F.lit(0.0).alias("rank"))
    graph = prepare_graph(rows, n, partitions=layout_partitions(spark, entries))
    store, least = FolderStore.scratch(spark), (1 - damping) / n
    try:
        with shuffling_into(spark, graph.partitions):
            ranks = initial_ranks(graph) if start is None else ranks_from(graph, start).fillna(least, ["rank"])
            ranks, steps, moved = store.save(ranks, 0), 0, True
            while moved:
                after = ranks
                for _ in range(STEPS_AT_ONCE):
                    after = pagerank_step(graph, after, damping)
                steps += STEPS_AT_ONCE
                after = store.save(after, steps)
                change = F.abs(F.col("rank") - F.col("before"))
                both = after.join(ranks.select("title", F.col("rank").alias("before")), "title")
                moved = not both.where(change > tolerance * least).isEmpty()
                ranks = after
    finally:
        graph.release()
    return ranks.select("title", "rank")


def start_page_ranks(rows: DataFrame, starts: DataFrame, iterations: int = ITERATIONS, damping: float = DAMPING) -> DataFrame:
    """``(start, title, rank)``: one ranking for each of ``starts`` (title), whose
    random surfer sets out there and returns there. Pages without rank are left
    out, so each ranking only holds what its start has reached so far."""
    links = saved(rows.select(F.col("title").alias("src"), F.size("links").alias("deg"), F.explode("links").alias("dst")), "links")
    begin = saved(starts.select(F.col("title").alias("start"), "title", F.lit(1.0).alias("rank")), "starts")
    ranks = begin
    for _ in range(iterations):
        sent = links.join(ranks.withColumnRenamed("title", "src"), "src")
        arrived = sent.select("start", F.col("dst").alias("title"), (F.lit(damping) * F.col("rank") / F.col("deg")).alias("rank"))
        back = begin.withColumn("rank", F.lit(1 - damping))
        ranks = saved(arrived.union(back).groupBy("start", "title").agg(F.sum("rank").alias("rank")), "start-ranks")
    return ranks


def start_page_reports(spark: SparkSession, rows: DataFrame, starts: DataFrame, output_dir: str, factor: float = REPORT_FACTOR) -> DataFrame:
    """Write one report per start page under ``output_dir``, pages with rank at
    least ``factor / N`` and the highest first, and return all their rows."""
    important = start_page_ranks(rows, starts).where(F.col("rank") >= F.lit(factor) / F.lit(max(rows.count(), 1)))
    reports = important.withColumn("report", F.sha2("start", 256)).repartition("report")
    reports.sortWithinPartitions("report", F.desc("rank"), "title").write.partitionBy("report").parquet(output_dir)
    return spark.read.schema("start STRING, title STRING, rank DOUBLE, report STRING").parquet(output_dir).drop("report")


def rank_snapshots(
    rows: DataFrame, at: Sequence[int] = REPORT_ITERATIONS, damping: float = DAMPING
) -> DataFrame:
    """``(iteration, title, rank)`` of every vertex at the chosen iterations,
    all from one run."""
    run = rank_rows(rows, max(at), damping)
    return snapshots(run.ranks, at)


def rank_history(rows: DataFrame, iterations: int = ITERATIONS, damping: float = DAMPING) -> DataFrame:
    """Ranks after each iteration 1..``iterations`` of one run."""
    return rank_snapshots(rows, range(1, iterations + 1), damping)


def rank_mass_by_iteration(rows: DataFrame, iterations: int = ITERATIONS, damping: float = DAMPING) -> DataFrame:
    """Per iteration 0..k: total rank and rank held by vertices without entries."""
    run = rank_rows(rows, iterations, damping)
    frames = [
        run.ranks[i].agg(
            F.lit(i).cast("int").alias("iteration"),
            F.coalesce(F.sum("rank"), F.lit(0.0)).alias("total"),
            F.coalesce(F.sum(F.when(F.col("deg") == 0, F.col("rank"))), F.lit(0.0)).alias("dangling"),
        )
        for i in range(iterations + 1)
    ]
    return _union(frames)


def rank_convergence(rows: DataFrame, iterations: int = ITERATIONS, damping: float = DAMPING) -> DataFrame:
    """Per iteration k >= 1: L1 and largest change of ranks from k - 1."""
    run = rank_rows(rows, iterations, damping)
    frames = []
    for i in range(1, iterations + 1):
        prev = run.ranks[i - 1].select("title", F.col("rank").alias("prev"))
        diff = run.ranks[i].join(prev, "title", "left").select(
            F.abs(F.col("rank") - F.coalesce("prev", F.lit(0.0))).alias("d")
        )
        frames.append(
            diff.agg(
                F.lit(i).cast("int").alias("iteration"),
                F.coalesce(F.sum("d"), F.lit(0.0)).alias("l1"),
                F.coalesce(F.max("d"), F.lit(0.0)).alias("max_change"),
            )
        )
    return _union(frames)


def rank_report(
    rows: DataFrame,
    at: Sequence[int] = REPORT_ITERATIONS,
    factor: float = REPORT_FACTOR,
    damping: float = DAMPING,
    store: RankStore | None = None,
) -> DataFrame:
    """Important pages per snapshot: ``(iteration, title, rank, num_nodes)``
    with rank at least ``factor / N``."""
    run = rank_rows(rows, max(at), damping, store)
    return report_rows(run.ranks, at, factor)


def report_changes(rows: DataFrame, at: Sequence[int] = REPORT_ITERATIONS, factor: float = REPORT_FACTOR) -> DataFrame:
    """Pages that enter or leave the report between the two snapshots."""
    first, last = at[0], at[-1]
    run = rank_rows(rows, last)
    a = run.ranks[first].select("title", F.col("rank").alias("rank_1"), "num_nodes")
    b = run.ranks[last].select("title", F.col("rank").alias("rank_8"))
    bound = F.lit(factor) / F.col("num_nodes")
    both = a.join(b, "title").select(
        "title", "rank_1", "rank_8", (F.col("rank_1") >= bound).alias("in_1"), (F.col("rank_8") >= bound).alias("in_8")
    )
    return both.where(F.col("in_1") != F.col("in_8")).select(
        "title", F.when(F.col("in_8"), F.lit("entered")).otherwise(F.lit("left")).alias("change"), "rank_1", "rank_8"
    )


def top_ranked_pages(rows: DataFrame, k: int = 20, iterations: int = ITERATIONS) -> DataFrame:
    """The ``k`` highest-ranked vertices after ``iterations``."""
    return top_by(rank_rows(rows, iterations).at(iterations), "rank", k)


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# ---------------------------------------------------------------- jobs


def _run_record(spark: SparkSession, name: str, num_nodes: int, iteration: int) -> DataFrame:
    now = _dt.datetime.now(_dt.timezone.utc)
    return spark.createDataFrame(
        [(name, num_nodes, iteration, now)], "run STRING, num_nodes BIGINT, iteration INT, saved_at TIMESTAMP"
    )


def _job_record(spark: SparkSession, out: str, name: str, num_nodes: int, iteration: int, state_path: str) -> None:
    """Append a run record naming the saved state of ``iteration``; written
    only after that state is complete, each record in its own folder."""
    now = _dt.datetime.now(_dt.timezone.utc)
    spark.createDataFrame(
        [(name, num_nodes, iteration, now, state_path)],
        "run STRING, num_nodes BIGINT, iteration INT, saved_at TIMESTAMP, state_path STRING",
    ).coalesce(1).write.mode("errorifexists").parquet(f"{out}/runs/record={uuid.uuid4().hex}")


def rank_graph_job(
    spark: SparkSession,
    rows: DataFrame,
    output_dir: str,
    at: Sequence[int] = REPORT_ITERATIONS,
    factor: float = REPORT_FACTOR,
    damping: float = DAMPING,
    run_name: str = "run",
    stop_after: int | None = None,
) -> DataFrame:
    """Rank kept rows and publish everything under ``output_dir``:

    * ``graph/`` - the kept rows (parquet), read again by a resumed run;
    * ``num_nodes/`` - ``N`` as one integer line;
    * ``state/iteration=<k>/attempt=<id>/`` - every iteration's ranks
      (parquet), one attempt folder per run or resumed run;
    * ``runs/record=<id>/`` - a run record written after each state, naming
      it, so a resumed run knows the last complete iteration and ``N``;
    * ``iter<k>.out/`` - one report file per snapshot, ``title<TAB>rank``,
      rank descending then title.

    With ``stop_after`` the job ends once that iteration is saved and the
    reports up to it are published; :func:`resume_rank_job` does the rest.
    Returns the rows of the published reports.
    """
    out = output_dir.rstrip("/")
    rows.select("title", "links").write.mode("errorifexists").option("compression", "zstd").parquet(f"{out}/graph")
    graph_rows = spark.read.schema(GRAPH_SCHEMA).parquet(f"{out}/graph")
    n, entries = _size(graph_rows)
    write_node_count(spark.createDataFrame([(n,)], "num_nodes BIGINT"), f"{out}/num_nodes")
    store = FolderStore(spark, f"{out}/state", attempt=uuid.uuid4().hex)

    def record(iteration: int, _ranks: DataFrame) -> None:
        _job_record(spark, out, run_name, n, iteration, store.location(iteration))

    last = max(at) if stop_after is None else min(stop_after, max(at))
    if n == 0:
        _job_record(spark, out, run_name, 0, last, "")
        return _publish_reports(spark, out, {}, at, factor, 0)
    graph = prepare_graph(graph_rows, n, partitions=layout_partitions(spark, entries))
    try:
        ranks = run_ranking(graph, last, damping, store, on_saved=record)
    finally:
        graph.release()
    return _publish_reports(spark, out, ranks, [i for i in at if i <= last], factor, n)


def _publish_reports(spark, out, ranks, at, factor, n) -> DataFrame:
    schema = "iteration INT, title STRING, rank DOUBLE, num_nodes BIGINT"
    report = report_rows(ranks, at, factor) if n and at else spark.createDataFrame([], schema)
    for i in at:
        path = f"{out}/iter{i}.out"
        found = _files(spark, path)
        if not found:
            # beside what a stopped write left behind, if there is such a folder
            path = path if found is None else f"{path}/attempt={uuid.uuid4().hex}"
            write_ranking(report.where(F.col("iteration") == i).select("title", "rank"), path)
    return report


def _files(spark: SparkSession, path: str) -> list[str] | None:
    """The finished text files under ``path``; None if there is no such folder."""
    try:
        return spark.read.text(path).inputFiles()
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def published_reports(spark: SparkSession, output_dir: str, at: Sequence[int] = REPORT_ITERATIONS) -> DataFrame:
    """The report files of a ranking job, read back with its count file:
    ``(iteration, title, rank, num_nodes)``."""
    out = output_dir.rstrip("/")
    count = spark.read.text(f"{out}/num_nodes").select(F.col("value").cast("bigint").alias("num_nodes"))
    field = F.split("value", "\t")
    reports = [
        spark.read.text(f"{out}/iter{i}.out").select(
            F.lit(i).alias("iteration"), field[0].alias("title"), field[1].cast("double").alias("rank")
        )
        for i in at
    ]
    return _union(reports).join(count)


def stopped_and_resumed_reports(spark: SparkSession, rows: DataFrame, output_dir: str, iterations: int = ITERATIONS) -> DataFrame:
    """Run the ranking job once per iteration ``0..iterations``, each in its
    own folder, stop it there and resume it from what it saved. Returns what
    stands published then, with ``stopped_after``."""
    rows, reports = saved(rows.select("title", "links"), "kept-rows"), []
    for k in range(iterations + 1):
        out = f"{output_dir.rstrip('/')}/stopped_after={k}"
        rank_graph_job(spark, rows, out, stop_after=k)
        resume_rank_job(spark, out)
        reports.append(published_reports(spark, out).select(F.lit(k).alias("stopped_after"), "*"))
    return _union(reports)


def rank_report_job(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    at: Sequence[int] = REPORT_ITERATIONS,
    factor: float = REPORT_FACTOR,
    damping: float = DAMPING,
) -> DataFrame:
    """The whole ranking program: adjacency text files under ``input_path``
    (all shards of one graph) to the count, saved states and reports.

    Lines of titles with more than one distinct row are written apart to
    ``set_aside/`` and not ranked.
    """
    out = output_dir.rstrip("/")
    lines = spark.read.text(input_path).select(F.col("value").alias("line"), F.col("value").alias("raw"))
    parsed = parse_adjacency(lines)
    aside = set_aside_titles(parsed.select("title", "links"))
    set_aside_lines(parsed, aside).select(F.col("raw").alias("value")).write.mode("errorifexists").text(
        f"{out}/set_aside"
    )
    return rank_graph_job(spark, clean_rows(parsed), out, at, factor, damping)


def resume_rank_job(
    spark: SparkSession,
    output_dir: str,
    at: Sequence[int] = REPORT_ITERATIONS,
    factor: float = REPORT_FACTOR,
    damping: float = DAMPING,
) -> DataFrame:
    """Continue a stopped :func:`rank_graph_job` from its last saved
    iteration (taken, with ``N``, from the run records, not recounted) and
    publish the reports it had not written yet. A report that is complete
    stays as it is."""
    out = output_dir.rstrip("/")
    # one record per saved iteration (a few rows): the latest names the state to resume from
    records = spark.read.parquet(f"{out}/runs").orderBy("iteration", "saved_at").collect()
    if not records:
        raise ValueError(f"no saved iteration under {out}/runs")
    saved_at = {r["iteration"]: r["state_path"] for r in records}
    last = records[-1]
    n, done_at, name = int(last["num_nodes"]), int(last["iteration"]), last["run"]
    if n == 0:
        return _publish_reports(spark, out, {}, at, factor, 0)
    ranks = {i: spark.read.parquet(saved_at[i]) for i in range(done_at + 1)}
    if done_at < max(at):
        graph_rows = spark.read.schema(GRAPH_SCHEMA).parquet(f"{out}/graph")
        store = FolderStore(spark, f"{out}/state", attempt=uuid.uuid4().hex)

        def record(iteration: int, _ranks: DataFrame) -> None:
            _job_record(spark, out, name, n, iteration, store.location(iteration))

        parts = layout_partitions(spark, _size(graph_rows)[1])
        graph, start = continue_graph(graph_rows, ranks[done_at], partitions=parts)
        try:
            ranks |= run_ranking(graph, max(at), damping, store, start=start, start_iteration=done_at, on_saved=record)
        finally:
            graph.release()
    return _publish_reports(spark, out, ranks, at, factor, n)


def state_of(ranks: DataFrame, rows: DataFrame) -> DataFrame:
    """A rank table joined back to its link lists: the saved-state rows."""
    return ranks.select("title", "rank").join(rows.select("title", "links"), "title", "left").select(
        "title", "rank", F.coalesce("links", F.array().cast("array<string>")).alias("links")
    )


def restart_equivalence(
    rows: DataFrame, iterations: int = ITERATIONS, damping: float = DAMPING, tolerance: float = 1e-12
) -> DataFrame:
    """Stop a run after each iteration ``k < iterations``, save its state in
    the text form, read it back and resume it to ``iterations``; compare with
    the unbroken run. All stopped runs resume together, side by side on one
    layout of the graph, in one loop of at most ``iterations`` steps. One row per
    stop: vertices compared, largest absolute and relative difference, and
    whether all ranks agree within ``tolerance``."""
    from linkrank.functions.lines import rank_state_line
    from linkrank.operators import state
    from linkrank.sources.text import parse_rank_state

    spark, stops = rows.sparkSession, range(iterations)
    kept = saved(rows.select("title", "links"), "kept-rows")
    run = rank_rows(kept, iterations, damping)
    full = run.at(iterations)
    # what a run stopped after iteration k has saved: its row titles only
    ranks = _union([run.ranks[k].select("title", F.lit(str(k)).alias("run"), "rank") for k in stops])
    ranks = ranks.groupBy("title").agg(F.collect_list(F.struct("run", "rank")).alias("stops"))
    lines = kept.join(ranks, "title").select("title", "links", F.inline("stops"))
    lines = lines.select("run", rank_state_line("title", "rank", "links").alias("line"))
    # all states of a page meet in one place, to be cleaned and compared there
    states = state.clean_states(parse_rank_state(lines).repartition("title"))
    shared = saved(state.shared_states(states, {str(k): k for k in stops}), "shared-states")
    if shared.where(F.col("saved_runs") < iterations).isEmpty():
        resumed = state.resume_shared(shared, run.num_nodes, stops, iterations, damping)
        each = [F.struct(F.lit(k).alias("stopped_after"), F.col(f"from_{k}").alias("resumed")) for k in stops]
        resumed = resumed.select("title", F.array(*each).alias("each"))
        cmp = resumed.join(full, "title", "full").select("title", "rank", F.inline_outer("each"))
    else:
        # titles that the text form cannot hold read back differently per run
        runs = spark.createDataFrame([(str(k), run.num_nodes, k) for k in stops], "run STRING, num_nodes BIGINT, iteration INT")
        resumed = state.resume_runs(states, runs, iterations, damping)
        resumed = resumed.select(F.col("run").cast("int").alias("stopped_after"), "title", F.col("rank").alias("resumed"))
        cmp = resumed.join(full, "title", "full")
    diff = F.abs(F.col("rank") - F.col("resumed"))
    return (
        cmp.groupBy("stopped_after")
        .agg(
            F.count(F.lit(1)).alias("vertices"),
            F.coalesce(F.max(diff), F.lit(0.0)).alias("max_abs_diff"),
            F.coalesce(F.max(diff / F.greatest(F.abs("rank"), F.lit(1e-300))), F.lit(0.0)).alias("max_rel_diff"),
        )
        .withColumn("same", F.col("max_rel_diff") <= F.lit(tolerance))
        .orderBy("stopped_after")
    )


def initial_state_job(spark: SparkSession, input_path: str, output_dir: str, run_name: str = "run") -> DataFrame:
    """Adjacency text files to the iteration-0 state of a new run, saved as a
    run folder (``runs/`` record with ``N`` and iteration 0, ``states/``
    text lines ``title<TAB>1/N<TAB>links``) that a resume job continues."""
    from linkrank.functions.lines import rank_state_line
    from linkrank.plans.states import save_run_folder

    kept = clean_rows(parse_adjacency(spark.read.text(input_path).withColumnRenamed("value", "line")))
    kept = kept.persist(StorageLevel.MEMORY_AND_DISK)
    n = kept.count()
    rank = F.lit(1.0) / F.lit(n) if n else F.lit(None).cast("double")
    state = kept.select("title", rank.alias("rank"), "links")
    save_run_folder(
        state.select(F.lit(run_name).alias("run"), rank_state_line("title", "rank", "links").alias("line")),
        _run_record(spark, run_name, n, 0),
        output_dir,
    )
    kept.unpersist()
    return state
