"""Named queries over a folder of the graph's parquet tables.

Each function takes a session and the folder holding ``dump_records``,
``wiki_pages``, ``link_lines``, ``adjacency_lines``, ``rank_runs`` and
``rank_states`` (``<name>.parquet``) and returns a DataFrame. Queries that
must write files (sinks, jobs) write into a fresh folder under the session's
checkpoint folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank import ITERATIONS, REPORT_FACTOR
from linkrank.operators import adjacency as adj
from linkrank.operators import extraction as ex
from linkrank.operators import redirects, similar, sketches, state, surroundings, validation, versions
from linkrank.operators.distances import click_distances as distances_from
from linkrank.operators.ordering import positions
from linkrank.operators.saving import saved
from linkrank.plans import ranking as rk
from linkrank.plans import upsert
from linkrank.session import scratch_path
from linkrank.sources import sinks
from linkrank.sources.tables import read_table
from linkrank.sources.text import parse_adjacency, parse_link_records, parse_rank_state

# ------------------------------------------------------------ staged pages


def _pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "wiki_pages")


def extract_wikilinks(spark: SparkSession, folder: str) -> DataFrame:
    """Every wikilink occurrence with normalised source title and target."""
    return ex.wikilink_occurrences(_pages(spark, folder), keep=("page_id", "rev_id"))


def page_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct normalised titles: the pages of the graph."""
    return ex.page_vertices(_pages(spark, folder))


def clean_links(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct links between existing pages, without self-links."""
    return ex.clean_links(_pages(spark, folder))


def build_link_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Clean adjacency list of the staged pages, one row per vertex."""
    return ex.build_link_graph(_pages(spark, folder))


def red_link_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Link targets that are not pages, with linking pages and occurrences."""
    pages = _pages(spark, folder)
    return ex.red_link_targets_of(ex.wikilink_occurrences(pages), ex.page_titles(pages))


def near_miss_links(spark: SparkSession, folder: str) -> DataFrame:
    """Link targets that miss a page's title by one typing slip, with that page."""
    pages = _pages(spark, folder)
    wanted = saved(ex.red_link_targets_of(ex.wikilink_occurrences(pages), ex.page_titles(pages)), "red-links")
    found = similar.one_edit_apart(wanted.select("target", "sources"), saved(ex.page_vertices(pages), "titles"), "target", "title")
    return found.select("target", "title", "sources")


def backlinks(spark: SparkSession, folder: str) -> DataFrame:
    """For each linked page, the sorted distinct pages linking to it."""
    return ex.backlinks_of(ex.clean_links(_pages(spark, folder)))


def duplicate_page_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised titles held by more than one page row."""
    return validation.duplicate_page_titles(_pages(spark, folder))


def case_variant_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of distinct titles equal when case is ignored."""
    return validation.case_variant_titles(ex.page_vertices(_pages(spark, folder)))


def latest_page_versions(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per page id, whatever order exports arrive in."""
    return versions.latest_page_versions(_pages(spark, folder))


def current_link_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Link graph built from the latest version of each page only."""
    return ex.build_link_graph(versions.latest_page_versions(_pages(spark, folder)))


def upsert_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the exports one at a time into a current table and return it."""
    return upsert.upsert_exports(spark, _pages(spark, folder), scratch_path(spark, "current-pages"))


def link_graph_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Links that each export adds to the current link graph or removes."""
    return upsert.link_graph_changes(spark, _pages(spark, folder), scratch_path(spark, "link-changes"))


def refresh_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Ranks of all pages after each export, continued from those before."""
    return upsert.refresh_ranks(spark, _pages(spark, folder), scratch_path(spark, "refreshed-ranks"))


def redirect_resolved_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Links and ranks of the current pages, with redirects followed."""
    graph = redirects.redirected_link_graph(versions.latest_page_versions(_pages(spark, folder)))
    path = scratch_path(spark, "redirected-graph")
    graph.write.parquet(path)
    rows = spark.read.schema(rk.GRAPH_SCHEMA).parquet(path)
    return rk.state_of(rk.pagerank(rows), rows).select("title", "links", "rank")


def approx_distinct_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct link targets and exact occurrence count."""
    return sketches.approx_distinct(ex.wikilink_occurrences(_pages(spark, folder)))


def approx_in_degree_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of in-degree in the clean link graph."""
    pages = _pages(spark, folder)
    vertices = ex.page_vertices(pages)
    links = ex.clean_links(pages)
    indeg = links.groupBy(F.col("dst").alias("title")).agg(F.count(F.lit(1)).alias("in_degree"))
    every = vertices.join(indeg, "title", "left").select(F.coalesce("in_degree", F.lit(0)).alias("in_degree"))
    return sketches.approx_quantiles(every, "in_degree")


def rank_report_from_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Staged pages to link graph to important pages at iterations 1 and 8."""
    return rk.rank_report(ex.build_link_graph(_pages(spark, folder)))


# ------------------------------------------------------------ link records


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return parse_link_records(read_table(spark, folder, "link_lines"))


def read_link_records(spark: SparkSession, folder: str) -> DataFrame:
    """Link-record lines as ``(shard, src, dst)``."""
    return _records(spark, folder)


def adjacency_from_records(spark: SparkSession, folder: str) -> DataFrame:
    """One adjacency row per source of the link records."""
    return ex.build_adjacency(_records(spark, folder))


def records_rank_report(spark: SparkSession, folder: str) -> DataFrame:
    """Link records to adjacency to the important pages at iterations 1 and 8."""
    return rk.rank_report(ex.build_adjacency(_records(spark, folder)))


def approx_hub_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Targets named by at least 1% of the link lines, with estimated counts."""
    hubs = sketches.heavy_hitters(_records(spark, folder), "dst")
    return hubs.select(F.col("dst").alias("target"), "lines")


def write_link_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write the link records as text and return the written lines."""
    path = scratch_path(spark, "link-records")
    sinks.write_link_records(_records(spark, folder), path)
    return spark.read.text(path).select(F.col("value").alias("line"))


# ------------------------------------------------------------ adjacency


def _adjacency_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "adjacency_lines")


def _kept(spark: SparkSession, folder: str) -> DataFrame:
    return rk.kept_adjacency(_adjacency_lines(spark, folder))


def _degrees(spark: SparkSession, folder: str) -> DataFrame:
    return adj.degree_table(_kept(spark, folder))


def read_adjacency(spark: SparkSession, folder: str) -> DataFrame:
    """Adjacency lines as ``(shard, title, links)``."""
    return parse_adjacency(_adjacency_lines(spark, folder))


def count_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Number of adjacency lines and the page count ``N`` ranking uses."""
    lines = _adjacency_lines(spark, folder)
    kept = rk.kept_adjacency(lines)
    tagged = lines.select(F.lit(1).alias("_line"), F.lit(0).alias("_node")).unionByName(
        kept.select(F.lit(0).alias("_line"), F.lit(1).alias("_node"))
    )
    return tagged.agg(
        F.coalesce(F.sum("_line"), F.lit(0)).cast("bigint").alias("num_lines"),
        F.coalesce(F.sum("_node"), F.lit(0)).cast("bigint").alias("num_nodes"),
    )


def out_degree(spark: SparkSession, folder: str) -> DataFrame:
    """Entries and distinct entries per adjacency row."""
    return adj.out_degree(_kept(spark, folder))


def in_degree(spark: SparkSession, folder: str) -> DataFrame:
    """Entries and distinct other rows naming each vertex."""
    return adj.in_degree(_degrees(spark, folder))


def dangling_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Vertices without list entries of their own."""
    return adj.dangling_pages(_degrees(spark, folder))


def orphan_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Rows no other row links to."""
    return adj.orphan_pages(_degrees(spark, folder))


def undeclared_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Targets without a kept row."""
    return adj.undeclared_targets(_degrees(spark, folder))


def graph_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One-row profile of the graph."""
    return adj.graph_summary(_degrees(spark, folder))


def in_degree_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Vertices per in-degree value."""
    return adj.in_degree_histogram(_degrees(spark, folder))


def top_pages_by_in_degree(spark: SparkSession, folder: str) -> DataFrame:
    """The 25 vertices with the most distinct linking rows."""
    return adj.top_by(_degrees(spark, folder).select("title", "in_sources"), "in_sources", 25)


def repeated_adjacency_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Titles with more than one distinct adjacency row (set aside)."""
    return adj.set_aside_titles(read_adjacency(spark, folder)).select("title", "n_lines", "n_distinct")


def initial_rank_state(spark: SparkSession, folder: str) -> DataFrame:
    """Iteration-0 state: every row at ``1/N`` with its links."""
    kept = _kept(spark, folder)
    n = kept.count()
    rank = F.lit(1.0) / F.lit(n) if n else F.lit(None).cast("double")
    return kept.select("title", rank.alias("rank"), "links")


def page_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Rank of every vertex after 8 iterations."""
    return rk.pagerank(_kept(spark, folder))


def page_ranks_30_iterations(spark: SparkSession, folder: str) -> DataFrame:
    """Rank of every vertex after 30 iterations."""
    return rk.pagerank(_kept(spark, folder), iterations=30)


def union_adjacency_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Ranks of the graph formed by all shards' lines together."""
    return rk.pagerank(_kept(spark, folder))


def rank_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Ranks of every vertex after iterations 1 and 8 of one run."""
    return rk.rank_snapshots(_kept(spark, folder))


def rank_history(spark: SparkSession, folder: str) -> DataFrame:
    """Ranks of every vertex after each iteration 1 to 8."""
    return rk.rank_history(_kept(spark, folder))


def rank_mass_by_iteration(spark: SparkSession, folder: str) -> DataFrame:
    """Total rank and rank of vertices without entries, iterations 0 to 8."""
    return rk.rank_mass_by_iteration(_kept(spark, folder))


def rank_convergence(spark: SparkSession, folder: str) -> DataFrame:
    """L1 and largest change between consecutive iterations."""
    return rk.rank_convergence(_kept(spark, folder))


def rank_report(spark: SparkSession, folder: str) -> DataFrame:
    """Important pages after iterations 1 and 8, with ``N``."""
    return rk.rank_report(_kept(spark, folder))


def report_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Pages entering or leaving the report between iterations 1 and 8."""
    return rk.report_changes(_kept(spark, folder))


def top_ranked_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest-ranked vertices after iteration 8."""
    return rk.top_ranked_pages(_kept(spark, folder))


def click_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks from the most linked page to every vertex; null if out of reach."""
    rows = _kept(spark, folder)
    vertices = adj.degree_table(rows)
    found = distances_from(rows, top_pages_by_in_degree(spark, folder).where("position = 1").select("title"))
    return vertices.select("title").join(found, "title", "left")


def _kept_once(spark: SparkSession, folder: str) -> DataFrame:
    """Kept rows, cleaned once for jobs that read them many times."""
    return saved(_kept(spark, folder), "kept-rows")


def page_triangles(spark: SparkSession, folder: str) -> DataFrame:
    """How closely the neighbours of each page are linked among themselves."""
    return surroundings.page_triangles(_kept_once(spark, folder))


def core_pages(spark: SparkSession, folder: str) -> DataFrame:
    """How deep each page lies in the densely linked core."""
    return surroundings.core_pages(_kept_once(spark, folder))


def pages_within_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """About how many pages can be reached from each page in three clicks."""
    return surroundings.pages_within_clicks(_kept_once(spark, folder), clicks=3)


def mutual_reach_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of pages that can all reach each other by following links."""
    return surroundings.mutual_reach_groups(_kept_once(spark, folder))


def hubs_and_authorities(spark: SparkSession, folder: str) -> DataFrame:
    """Hub and authority score of each page after 8 rounds."""
    return surroundings.hubs_and_authorities(_kept_once(spark, folder), rounds=8)


def related_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of pages that mostly the same pages link to."""
    return similar.related_pages(_kept_once(spark, folder))


def start_page_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages matter most as seen from each of the 25 most linked pages."""
    rows = _kept_once(spark, folder)
    starts = adj.top_by(adj.degree_table(rows).select("title", "in_sources"), "in_sources", 25)
    return rk.start_page_reports(spark, rows, starts, scratch_path(spark, "start-page-reports"))


def resume_rank_job(spark: SparkSession, folder: str) -> DataFrame:
    """Reports of ranking jobs stopped after each iteration and resumed."""
    return rk.stopped_and_resumed_reports(spark, _kept(spark, folder), scratch_path(spark, "resumed-jobs"))


def rank_restart_equivalence(spark: SparkSession, folder: str) -> DataFrame:
    """Stop after each iteration, resume from the saved text state, compare."""
    return rk.restart_equivalence(_kept(spark, folder))


def write_adjacency(spark: SparkSession, folder: str) -> DataFrame:
    """Write adjacency rows as text and return the written lines."""
    path = scratch_path(spark, "adjacency")
    sinks.write_adjacency(read_adjacency(spark, folder), path)
    return spark.read.text(path).select(F.col("value").alias("line"))


# ------------------------------------------------------------ saved states


def _state_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "rank_states")


def _runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "rank_runs")


def _kept_states(spark: SparkSession, folder: str) -> DataFrame:
    return state.clean_states(parse_rank_state(_state_lines(spark, folder)))


def read_rank_state(spark: SparkSession, folder: str) -> DataFrame:
    """Saved state lines as ``(run, title, rank, links)``."""
    return parse_rank_state(_state_lines(spark, folder))


def rank_contributions(spark: SparkSession, folder: str) -> DataFrame:
    """One contribution per list entry of each saved row with links."""
    return state.state_contributions(_kept_states(spark, folder))


def incoming_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Total contribution arriving at each target, per run."""
    return state.state_incoming(_kept_states(spark, folder))


def rank_step(spark: SparkSession, folder: str) -> DataFrame:
    """One iteration applied to each saved run."""
    return state.step_states(_kept_states(spark, folder), _runs(spark, folder))


def resume_rank_report(spark: SparkSession, folder: str) -> DataFrame:
    """Finish every saved run to iteration 8 and report its important pages."""
    final = state.resume_runs(_kept_states(spark, folder), _runs(spark, folder), ITERATIONS)
    return final.where(F.col("rank") >= F.lit(REPORT_FACTOR) / F.col("num_nodes")).select("run", "title", "rank")


def _important_states(spark: SparkSession, folder: str) -> DataFrame:
    kept = _kept_states(spark, folder).join(_runs(spark, folder).select("run", "num_nodes"), "run")
    return kept.where(F.col("rank") >= F.lit(REPORT_FACTOR) / F.col("num_nodes")).select("run", "title", "rank")


def sort_rank_state(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, saved rows at or above ``5/N`` with their place in rank order."""
    return positions(_important_states(spark, folder), ["run"], [F.desc("rank"), F.asc("title")])


def write_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Write each run's ranking as one ordered file and return its lines."""
    path = scratch_path(spark, "rankings")
    sinks.write_rankings_per_run(_important_states(spark, folder), path, names=_runs(spark, folder))
    # pieces of a file are ordered by their start, and lines come in order
    lines = spark.read.schema("value STRING, run STRING").text(path).select(
        "run",
        F.col("value").alias("line"),
        F.col("_metadata.file_block_start").alias("piece"),
        F.monotonically_increasing_id().alias("place"),
    )
    return positions(lines, ["run"], [F.asc("piece"), F.asc("place")], "line_no").select("run", "line_no", "line")


def rank_state_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: lines, kept rows, set-aside titles, rank mass and range."""
    lines = _state_lines(spark, folder)
    return state.state_summary(lines, parse_rank_state(lines), _runs(spark, folder))


def write_rank_state(spark: SparkSession, folder: str) -> DataFrame:
    """Write every saved row in the state text form and return the lines."""
    path = scratch_path(spark, "rank-state")
    sinks.write_rank_state(read_rank_state(spark, folder), path)
    return spark.read.text(path).select(F.col("value").alias("line"))


# ------------------------------------------------------------ dump records


def _dump(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "dump_records")


# ------------------------------------------------------------ streams


def _run_stream(spark: SparkSession, name: str, start, source: DataFrame) -> str:
    from linkrank.streaming.files import SinkSpec

    base = scratch_path(spark, name)
    spec = SinkSpec(f"{base}/out", f"{base}/checkpoint")
    query = start(source, spec)
    query.awaitTermination()
    return spec.path


def stream_link_records(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the dump records through extraction; final link records."""
    from linkrank.sources.tables import SCHEMAS
    from linkrank.streaming import pages
    from linkrank.streaming.files import table_stream

    source = table_stream(spark, folder, "dump_records", SCHEMAS["dump_records"])
    return pages.current_link_records(spark, _run_stream(spark, "stream-link-records", pages.start_link_records, source))


def stream_page_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the dump records through validation; the quarantined records."""
    from linkrank.sources.tables import SCHEMAS
    from linkrank.streaming import pages
    from linkrank.streaming.files import table_stream

    source = table_stream(spark, folder, "dump_records", SCHEMAS["dump_records"])
    path = _run_stream(spark, "stream-page-validation", pages.start_page_validation, source)
    return pages.quarantined(spark, path).select("record_id", "dump_file", "reason")


def stream_target_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the link lines; lines and distinct sources per target."""
    from linkrank.sources.tables import SCHEMAS
    from linkrank.streaming import targets
    from linkrank.streaming.files import table_stream

    source = table_stream(spark, folder, "link_lines", SCHEMAS["link_lines"])
    return targets.target_counts(spark, _run_stream(spark, "stream-target-counts", targets.start_target_counts, source))
