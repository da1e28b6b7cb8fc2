"""Saved ranking states: cleaning, contributions, one step and resuming.

A saved state holds, per run, lines ``title<TAB>rank<TAB>links``; a run
record gives the run's ``N`` (``num_nodes``) and the iteration it was saved
at. Within a run, rows equal in title, rank and links count once, and every
row of a title left with more than one row is set aside. ``N`` and the
iteration always come from the run record, never from recounting lines.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank import DAMPING, ITERATIONS
from linkrank.operators import steps
from linkrank.operators.adjacency import clean_rows, set_aside_titles
from linkrank.session import layout_partitions, shuffling_into
from linkrank.operators.ranking import (
    LINKS_PER_CHUNK,
    FolderStore,
    RankStore,
    damped_rank,
    prepare_graph,
    ranks_from,
    run_ranking,
    senders,
)

RUN = ("run",)
STATE_VALUES = ("rank", "links")


def clean_states(parsed: DataFrame) -> DataFrame:
    """Kept state rows ``(run, title, rank, links)``."""
    return clean_rows(parsed, keys=RUN, values=STATE_VALUES)


def set_aside_states(parsed: DataFrame) -> DataFrame:
    """Titles set aside per run, with their line and distinct-row counts."""
    return set_aside_titles(parsed, keys=RUN, values=STATE_VALUES)


def state_contributions(kept: DataFrame) -> DataFrame:
    """One row per list entry of each row with links: ``rank / len(links)``."""
    return steps.rank_contributions(kept, RUN)


def state_incoming(kept: DataFrame) -> DataFrame:
    """Total contribution arriving at each target, per run."""
    return steps.sum_contributions(state_contributions(kept), RUN)


def step_states(kept: DataFrame, runs: DataFrame, damping: float = DAMPING) -> DataFrame:
    """One synchronous step of every run: ``(run, iteration, title, rank,
    links)`` for state titles and all targets; a target without a row gets
    ``[]``; a page nobody links to gets exactly ``(1 - d)/N``."""
    with_run = kept.join(runs.select("run", "num_nodes", "iteration"), "run")
    stepped = steps.attach_incoming(with_run, state_incoming(kept), RUN).join(
        runs.select("run", "num_nodes", "iteration"), "run"
    )
    return steps.apply_damping(stepped, "num_nodes", damping).select(
        "run", (F.col("iteration") + 1).cast("int").alias("iteration"), "title", "rank", "links"
    )


def resume_runs(
    kept: DataFrame,
    runs: DataFrame,
    target: int = ITERATIONS,
    damping: float = DAMPING,
    store: RankStore | None = None,
    chunk: int = LINKS_PER_CHUNK,
    on_saved: Callable[[int, DataFrame], None] | None = None,
    reached: tuple[int, DataFrame] | None = None,
) -> DataFrame:
    """Continue every run from its saved state to iteration ``target``.

    All runs step together in one plan keyed by run. The table saved for
    iteration ``i`` holds each run at ``i``, or at the later iteration it came
    with: a run joins in once the others have caught up with it. ``reached``,
    an iteration and its saved table, continues a loop that was stopped.
    Returns ``(run, title, rank, num_nodes)`` at ``target``; a target without a
    saved line and no steps left has a null rank.
    """
    rows = kept.join(runs.select("run", "num_nodes", F.col("iteration").alias("saved_at")), "run").persist(
        StorageLevel.MEMORY_AND_DISK
    )
    first, entries = rows.agg(F.min("saved_at"), F.sum(F.size("links"))).first()
    first = target if first is None else min(first, target)
    parts = layout_partitions(kept.sparkSession, entries or 0)
    graph = prepare_graph(rows, "num_nodes", keys=RUN, chunk=chunk, extra=("saved_at",), partitions=parts)
    try:
        first, ranks = reached or (first, rows)
        done = run_ranking(
            graph,
            target,
            damping,
            store,
            start=ranks_from(graph, ranks.select("run", "title", "rank")),
            start_iteration=first,
            active=lambda i: F.col("saved_at") < F.lit(i),
            on_saved=on_saved,
        )
        return done[target].select("run", "title", "rank", "num_nodes")
    finally:
        graph.release()
        rows.unpersist()


def shared_states(kept: DataFrame, saved_at: Mapping[str, int]) -> DataFrame:
    """States of the runs ``saved_at`` (run, iteration) side by side: ``(title,
    links, saved_runs)`` and each run's rank in a column ``from_<iteration>``.
    Where all runs saved the same graph, ``saved_runs`` is their number in every row."""
    ranks = [F.max(F.when(F.col("run") == run, F.col("rank"))).alias(f"from_{i}") for run, i in saved_at.items()]
    return kept.groupBy("title", "links").agg(F.count(F.lit(1)).alias("saved_runs"), *ranks)


def resume_shared(
    states: DataFrame, num_nodes: int, stops: Sequence[int], target: int = ITERATIONS, damping: float = DAMPING
) -> DataFrame:
    """Continue runs of one graph, saved after each of the iterations ``stops``,
    to iteration ``target``.

    ``states`` are their :func:`shared_states`. Pages and links are laid out once
    for all runs and each run has a rank column of its own, so titles and links
    move once per step, however many runs there are. A run joins in once the
    others have caught up with it. Returns ``(title, from_<stop>, ...)``.
    """
    spark, names = states.sparkSession, {i: f"from_{i}" for i in stops}
    entries = states.agg(F.sum(F.size("links"))).first()[0]
    graph = prepare_graph(states, num_nodes, extra=list(names.values()), partitions=layout_partitions(spark, entries or 0))
    store, first = FolderStore.scratch(spark), min(stops)
    carried = ["title", "nsalts"]
    try:
        with shuffling_into(spark, graph.partitions):
            ranks = graph.vertices.select(*carried, *[name for i, name in names.items() if i == first])
            for it in range(first + 1, target + 1):
                going = [name for i, name in names.items() if i < it]
                sent = graph.edges.join(senders(ranks, going), ["src", "salt"])
                incoming = sent.groupBy(F.col("dst").alias("title")).agg(*[F.sum(F.col(c) / F.col("deg")).alias(f"to_{c}") for c in going])
                stepped = [damped_rank(F.col(f"to_{c}"), F.col("num_nodes"), damping).alias(c) for c in going]
                joining = [name for i, name in names.items() if i == it]
                ranks = store.save(graph.vertices.join(incoming, "title", "left").select(*carried, *stepped, *joining), it)
    finally:
        graph.release()
    return ranks.select("title", *names.values())


def state_summary(lines: DataFrame, parsed: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run of the run table: lines, kept rows, set-aside titles, rank
    mass and range over kept rows, and targets without a kept row."""
    kept = clean_states(parsed)
    n_lines = lines.groupBy("run").agg(F.count(F.lit(1)).alias("lines"))
    kept_stats = kept.groupBy("run").agg(
        F.count(F.lit(1)).alias("kept"),
        F.sum("rank").alias("total_rank"),
        F.min("rank").alias("min_rank"),
        F.max("rank").alias("max_rank"),
    )
    aside = set_aside_states(parsed).groupBy("run").agg(F.count(F.lit(1)).alias("set_aside"))
    unknown = (
        kept.select("run", F.explode("links").alias("title"))
        .distinct()
        .join(kept.select("run", "title"), ["run", "title"], "left_anti")
        .groupBy("run")
        .agg(F.count(F.lit(1)).alias("unknown_targets"))
    )
    zero = F.lit(0).cast("bigint")
    return (
        runs.select("run")
        .join(n_lines, "run", "left")
        .join(kept_stats, "run", "left")
        .join(aside, "run", "left")
        .join(unknown, "run", "left")
        .select(
            "run",
            F.coalesce("lines", zero).alias("lines"),
            F.coalesce("kept", zero).alias("kept"),
            F.coalesce("set_aside", zero).alias("set_aside"),
            "total_rank",
            "min_rank",
            "max_rank",
            F.coalesce("unknown_targets", zero).alias("unknown_targets"),
        )
    )
