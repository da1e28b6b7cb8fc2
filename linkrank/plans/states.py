"""Jobs over saved ranking runs.

A saved run folder holds ``runs/`` (parquet run records: ``run``,
``num_nodes``, ``iteration``, ``saved_at``) and ``states/run=<name>/`` (the
state text lines of each run). ``N`` and the saved iteration always come from
the run records.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank import DAMPING, ITERATIONS, REPORT_FACTOR
from linkrank.operators import state
from linkrank.operators.ranking import FolderStore
from linkrank.functions.lines import rank_state_line
from linkrank.sources.sinks import write_rankings_per_run
from linkrank.sources.tables import SCHEMAS
from linkrank.sources.text import parse_rank_state


def save_run_folder(state_lines: DataFrame, runs: DataFrame, folder: str) -> None:
    """Write ``(run, line)`` state lines and run records as a run folder."""
    folder = folder.rstrip("/")
    runs.select("run", "num_nodes", "iteration", "saved_at").write.mode("errorifexists").parquet(f"{folder}/runs")
    state_lines.select("run", F.col("line").alias("value")).write.mode("errorifexists").partitionBy("run").text(
        f"{folder}/states"
    )


def read_run_folder(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """``(state lines (run, line), run records)`` of a run folder."""
    folder = folder.rstrip("/")
    runs = spark.read.schema(SCHEMAS["rank_runs"]).parquet(f"{folder}/runs")
    lines = (
        spark.read.schema("value STRING, run STRING")
        .option("basePath", f"{folder}/states")
        .text(f"{folder}/states")
        .select("run", F.col("value").alias("line"))
    )
    return lines, runs


def resume_runs_job(
    spark: SparkSession,
    run_folder: str,
    output_dir: str,
    target: int = ITERATIONS,
    factor: float = REPORT_FACTOR,
    damping: float = DAMPING,
) -> DataFrame:
    """Continue every saved run to iteration ``target``.

    The ranks after iteration ``k`` are saved under ``state/iteration=<k>/``
    (all runs, keyed by ``run``; one that was saved later still has its own
    ranks), and then a record naming them under ``progress/``. Run again after
    a stop, the job continues from the last record. The report of each run
    goes to ``reports/attempt=<id>/run=<name>/`` as one ``title<TAB>rank``
    file, rank descending, empty if no page is important; a last record names
    the finished reports. Returns ``(run, title, rank)`` of the reported pages.
    """
    out = output_dir.rstrip("/")
    lines, runs = read_run_folder(spark, run_folder)
    kept = state.clean_states(parse_rank_state(lines))
    store = FolderStore(spark, f"{out}/state", attempt=uuid.uuid4().hex)
    # one short record per saved iteration
    done = _progress(spark, out).where(F.col("state_path").isNotNull()).orderBy(F.desc("iteration")).head(1)
    reached = (done[0]["iteration"], spark.read.parquet(done[0]["state_path"])) if done else None
    final = state.resume_runs(
        kept, runs, target, damping, store=store, reached=reached,
        on_saved=lambda i, _: _record(spark, out, i, store.location(i), None),
    )
    report = final.where(F.col("rank") >= F.lit(factor) / F.col("num_nodes")).select("run", "title", "rank")
    if _progress(spark, out).where(F.col("report_path").isNotNull()).isEmpty():
        path = f"{out}/reports/attempt={store.attempt}"
        write_rankings_per_run(report, path, names=runs)
        _record(spark, out, target, None, path)
    return report


_PROGRESS = "iteration INT, state_path STRING, report_path STRING"


def _progress(spark: SparkSession, out: str) -> DataFrame:
    """What a job over saved runs has finished so far."""
    try:
        return spark.read.schema(_PROGRESS).parquet(f"{out}/progress")
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], _PROGRESS)
        raise


def _record(spark: SparkSession, out: str, iteration: int, state_path: str | None, report_path: str | None) -> None:
    spark.createDataFrame([(iteration, state_path, report_path)], _PROGRESS).coalesce(1).write.parquet(
        f"{out}/progress/record={uuid.uuid4().hex}"
    )


def sort_runs_job(spark: SparkSession, run_folder: str, output_dir: str, factor: float = REPORT_FACTOR) -> DataFrame:
    """Report each saved state as it is: rows at or above ``factor / N``,
    one ordered ``title<TAB>rank`` file per run under ``reports/``."""
    lines, runs = read_run_folder(spark, run_folder)
    kept = state.clean_states(parse_rank_state(lines)).join(runs.select("run", "num_nodes"), "run")
    report = kept.where(F.col("rank") >= F.lit(factor) / F.col("num_nodes")).select("run", "title", "rank")
    write_rankings_per_run(report, f"{output_dir.rstrip('/')}/reports", names=runs)
    return report


def step_runs_job(spark: SparkSession, run_folder: str, output_dir: str, damping: float = DAMPING) -> DataFrame:
    """Apply one step to every saved run and save the result as a new run
    folder under ``output_dir`` (state text lines and updated run records)."""
    lines, runs = read_run_folder(spark, run_folder)
    stepped = state.step_states(state.clean_states(parse_rank_state(lines)), runs, damping)
    new_runs = runs.select(
        "run", "num_nodes", (F.col("iteration") + 1).cast("int").alias("iteration"),
        F.current_timestamp().alias("saved_at"),
    )
    state_lines = stepped.select("run", rank_state_line("title", "rank", "links").alias("line"))
    save_run_folder(state_lines, new_runs, output_dir)
    return stepped
