"""Damped random-surfer ranking over a link graph.

Rule, with damping ``d`` and ``N`` the number of kept rows::

    r0(v)     = 1/N for every row title (targets without a row hold 0)
    r[k+1](v) = (1 - d)/N + d * sum over list entries u->v of r[k](u)/len(links(u))

Repeated entries and self-links count every time. A page without links (a row
with an empty list, or a target without a row) passes nothing on, and ranks
are never renormalised, so their sum need not be 1.

Physical layout, chosen once per graph:

* ``edges`` (one row per list entry) is hash-partitioned by ``(src, salt)``,
  sorted within partitions and persisted, so it is never shuffled or sorted
  again. ``salt`` splits a very long link
  list into chunks of ``chunk`` entries, so one huge page cannot load one task.
* ``vertices`` is hash-partitioned and sorted by title and persisted.
* Each step shuffles only the ranks of pages with links (replicated once per
  chunk) to meet the edges, and the contributions, summed map-side first, by
  target; the join with ``vertices`` is then narrow.
* Each new rank table is written as a parquet table through a
  :class:`RankStore` (by default a fresh folder under the session's shared
  checkpoint folder) and read back. That cuts the lineage, so the plan does
  not grow with the iteration count, computes each iteration exactly once,
  and keeps every iteration durable if executors are lost.

Runs can be keyed (``keys=('run',)``): many independent graphs are ranked in
one plan, each with its own ``N`` (column ``num_nodes`` on the vertices).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank import DAMPING
from linkrank.session import scratch_path, shuffling_into

# Link-list entries handled together by one task; longer lists are split.
LINKS_PER_CHUNK = 8192


@dataclass
class RankGraph:
    """A graph laid out for iteration (see module docstring)."""

    rows: DataFrame
    edges: DataFrame
    vertices: DataFrame
    keys: tuple[str, ...] = ()
    partitions: int = 1
    _cached: list[DataFrame] = field(default_factory=list)

    def release(self) -> None:
        """Drop the persisted layout once every needed rank table is saved."""
        for df in self._cached:
            df.unpersist()
        self._cached.clear()


def _chunks(chunk: int) -> Column:
    """How many chunks the links of a page with ``deg`` entries make."""
    return F.ceil(F.col("deg") / F.lit(chunk)).cast("int")


def _edges(base: DataFrame, keys: Sequence[str], chunk: int, parts: int) -> DataFrame:
    """The persisted list entries of ``base`` (*keys, title, links, deg)."""
    return (
        base.where(F.col("deg") > 0)
        .select(*keys, F.col("title").alias("src"), "deg", F.posexplode("links").alias("pos", "dst"))
        .select(*keys, "src", (F.col("pos") / F.lit(chunk)).cast("int").alias("salt"), "dst", "deg")
        .repartition(parts, *keys, "src", "salt")
        .sortWithinPartitions(*keys, "src", "salt")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )


def prepare_graph(
    rows: DataFrame,
    num_nodes: int | str,
    keys: Sequence[str] = (),
    chunk: int = LINKS_PER_CHUNK,
    partitions: int | None = None,
    extra: Sequence[str] = (),
) -> RankGraph:
    """Lay out kept rows ``(*keys, title, links, *extra)`` for iteration.

    ``num_nodes`` is ``N`` as a number, or the name of a column of ``rows``
    holding each run's ``N``. ``extra`` columns of ``rows`` are constant per
    key (for example a run's step count) and are carried onto the vertices.
    """
    spark = rows.sparkSession
    parts = partitions or spark.sparkContext.defaultParallelism
    keys = tuple(keys)
    n_col = F.col(num_nodes) if isinstance(num_nodes, str) else F.lit(num_nodes).cast("bigint")
    base = rows.select(
        *keys,
        "title",
        "links",
        n_col.alias("num_nodes"),
        *[c for c in extra],
        F.size("links").alias("deg"),
    ).withColumn("nsalts", _chunks(chunk))
    edges = _edges(base, keys, chunk, parts)

    carried = ["num_nodes", *extra]
    own = base.select(*keys, "title", F.lit(True).alias("has_row"), "deg", "nsalts", *carried)
    targets = edges.select(*keys, F.col("dst").alias("title")).distinct()
    if keys:
        per_run = base.select(*keys, *carried).distinct()
        targets = targets.join(per_run, list(keys))
    else:
        targets = targets.select("title", *[F.lit(None).alias(c) for c in carried])
    targets = targets.select(
        *keys, "title", F.lit(False).alias("has_row"), F.lit(0).alias("deg"), F.lit(0).alias("nsalts"), *carried
    )
    # one shuffle: rows are laid out by title first, so the aggregation that
    # merges a row title with the same title as a target needs no exchange
    vertices = (
        own.unionByName(targets)
        .repartition(parts, *keys, "title")
        .groupBy(*keys, "title")
        .agg(
            F.max("has_row").alias("has_row"),
            F.max("deg").alias("deg"),
            F.max("nsalts").alias("nsalts"),
            *[F.max(c).alias(c) for c in carried],
        )
    )
    if not keys:
        vertices = vertices.withColumn("num_nodes", n_col)
    vertices = vertices.sortWithinPartitions(*keys, "title").persist(StorageLevel.MEMORY_AND_DISK)
    return RankGraph(rows=rows, edges=edges, vertices=vertices, keys=keys, partitions=parts, _cached=[edges, vertices])


def continue_graph(
    rows: DataFrame, ranks: DataFrame, chunk: int = LINKS_PER_CHUNK, partitions: int | None = None
) -> tuple[RankGraph, DataFrame]:
    """Lay out kept rows ``(title, links)`` again for a run that saved ``ranks``,
    one of the tables of :func:`run_ranking`. That table names every vertex, so
    link targets are not gathered again. Returns the graph and the ranks to go on from.
    """
    parts = partitions or rows.sparkSession.sparkContext.defaultParallelism
    edges = _edges(rows.select("title", "links", F.size("links").alias("deg")), (), chunk, parts)
    # the run may have been saved with chunks of another length
    ranks = ranks.withColumn("nsalts", _chunks(chunk))
    vertices = ranks.drop("rank").repartition(parts, "title").sortWithinPartitions("title")
    vertices = vertices.persist(StorageLevel.MEMORY_AND_DISK)
    return RankGraph(rows=rows, edges=edges, vertices=vertices, partitions=parts, _cached=[edges, vertices]), ranks


def _carried(graph: RankGraph) -> list[str]:
    fixed = {*graph.keys, "title", "has_row", "deg", "nsalts"}
    return [c for c in graph.vertices.columns if c not in fixed]


def initial_ranks(graph: RankGraph) -> DataFrame:
    """Iteration 0: ``1/N`` for row titles, 0 for targets without a row."""
    rank = F.when(F.col("has_row"), F.lit(1.0) / F.col("num_nodes")).otherwise(F.lit(0.0))
    return graph.vertices.select(*graph.keys, "title", rank.alias("rank"), "deg", "nsalts", *_carried(graph))


def ranks_from(graph: RankGraph, saved: DataFrame) -> DataFrame:
    """Start from saved ranks ``(*keys, title, rank)``. A vertex without a
    saved rank gets null; it has no links, so it passes nothing on."""
    k = [*graph.keys, "title"]
    return graph.vertices.join(saved.select(*k, "rank"), k, "left").select(
        *k, "rank", "deg", "nsalts", *_carried(graph)
    )


def senders(ranks: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pages with links and their ``columns``, once per chunk of their links."""
    chunks = F.explode(F.sequence(F.lit(0), F.col("nsalts") - 1)).alias("salt")
    return ranks.where(F.col("nsalts") > 0).select(F.col("title").alias("src"), *columns, chunks)


def rank_contributions(graph: RankGraph, ranks: DataFrame) -> DataFrame:
    """One contribution ``rank(src) / len(links(src))`` per list entry."""
    k = graph.keys
    return graph.edges.join(senders(ranks, [*k, "rank"]), [*k, "src", "salt"]).select(
        *k, "src", "dst", (F.col("rank") / F.col("deg")).alias("contribution")
    )


def incoming_rank(graph: RankGraph, ranks: DataFrame) -> DataFrame:
    """Total rank arriving at each target, summed map-side before the
    shuffle by target (a hub target is combined before it moves)."""
    return (
        rank_contributions(graph, ranks)
        .groupBy(*graph.keys, F.col("dst").alias("title"))
        .agg(F.sum("contribution").alias("incoming"))
    )


def damped_rank(incoming: Column, num_nodes: Column, damping: float = DAMPING) -> Column:
    """``(1 - d)/N + d * incoming``; a page with no in-links gets ``(1-d)/N``."""
    return F.lit(1.0 - damping) / num_nodes + F.lit(damping) * F.coalesce(incoming, F.lit(0.0))


def pagerank_step(
    graph: RankGraph, ranks: DataFrame, damping: float = DAMPING, active: Column | None = None
) -> DataFrame:
    """One synchronous iteration over every vertex of the graph.

    With ``active`` (a predicate over carried columns, for keyed runs that
    need different step counts) only matching vertices step; the others keep
    their rank.
    """
    k = [*graph.keys, "title"]
    vertices, giving = graph.vertices, ranks
    if active is not None:
        vertices, giving = vertices.where(active), ranks.where(active)
    inc = incoming_rank(graph, giving)
    stepped = vertices.join(inc, k, "left").select(
        *k,
        damped_rank(F.col("incoming"), F.col("num_nodes"), damping).alias("rank"),
        "deg",
        "nsalts",
        *_carried(graph),
    )
    if active is not None:
        stepped = stepped.unionByName(ranks.where(~active))
    return stepped


class RankStore:
    """Where each iteration's ranks are saved; saving cuts the lineage."""

    def save(self, ranks: DataFrame, iteration: int) -> DataFrame:
        raise NotImplementedError


class FolderStore(RankStore):
    """Parquet tables ``{path}/iteration=<k>``, readable by a later run.

    With ``attempt``, each iteration goes to ``iteration=<k>/attempt=<id>``,
    so a run that resumes after a stop never collides with a folder that the
    stopped run left half written; nothing has to be deleted.
    """

    def __init__(self, spark: SparkSession, path: str, attempt: str | None = None):
        self.spark, self.path, self.attempt = spark, path.rstrip("/"), attempt

    @classmethod
    def scratch(cls, spark: SparkSession) -> "FolderStore":
        """A fresh folder under the session's shared checkpoint folder."""
        return cls(spark, scratch_path(spark, "ranks"))

    def location(self, iteration: int) -> str:
        folder = f"{self.path}/iteration={iteration}"
        return f"{folder}/attempt={self.attempt}" if self.attempt else folder

    def save(self, ranks: DataFrame, iteration: int) -> DataFrame:
        ranks.write.mode("errorifexists").option("compression", "zstd").parquet(self.location(iteration))
        # the schema is known: reading it back needs no footer-reading job
        return self.spark.read.schema(ranks.schema).parquet(self.location(iteration))


def run_ranking(
    graph: RankGraph,
    iterations: int,
    damping: float = DAMPING,
    store: RankStore | None = None,
    start: DataFrame | None = None,
    start_iteration: int = 0,
    active: Callable[[int], Column] | None = None,
    on_saved: Callable[[int, DataFrame], None] | None = None,
) -> dict[int, DataFrame]:
    """Iterate from ``start`` (default: the uniform start) up to ``iterations``.

    Returns the saved rank table of every iteration, keyed by iteration
    number (the start included; a uniform start is saved as iteration 0, so a
    run can resume from any stop). Each table has ``*keys, title, rank, deg,
    nsalts, num_nodes`` and any carried columns.
    """
    spark = graph.vertices.sparkSession
    store = store or FolderStore.scratch(spark)
    out = {}

    def save(ranks: DataFrame, iteration: int) -> None:
        out[iteration] = store.save(ranks, iteration)
        if on_saved is not None:
            on_saved(iteration, out[iteration])

    with shuffling_into(spark, graph.partitions):
        if start is None:
            save(initial_ranks(graph), start_iteration)
        else:
            out[start_iteration] = start
        for it in range(start_iteration + 1, iterations + 1):
            pred = active(it) if active is not None else None
            save(pagerank_step(graph, out[it - 1], damping, pred), it)
    return out


def snapshots(ranks_by_iteration: dict[int, DataFrame], at: Sequence[int], keys: Sequence[str] = ()) -> DataFrame:
    """``(iteration, *keys, title, rank)`` for the chosen iterations of one run."""
    frames = [
        ranks_by_iteration[i].select(F.lit(i).cast("int").alias("iteration"), *keys, "title", "rank") for i in at
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def filter_important(ranking: DataFrame, factor: float = 5.0) -> DataFrame:
    """Keep ranks at or above ``factor / N`` (bound included)."""
    return ranking.where(F.col("rank") >= F.lit(factor) / F.col("num_nodes"))


def report_rows(
    ranks_by_iteration: dict[int, DataFrame], at: Sequence[int], factor: float = 5.0, keys: Sequence[str] = ()
) -> DataFrame:
    """Important pages per snapshot: ``(iteration, *keys, title, rank, num_nodes)``."""
    frames = [
        filter_important(ranks_by_iteration[i], factor).select(
            F.lit(i).cast("int").alias("iteration"), *keys, "title", "rank", F.col("num_nodes").cast("bigint")
        )
        for i in at
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
