"""Reference SQL (DuckDB) for the named queries whose result SQL states exactly.

Each constant is one query over the tables registered as views under their
own names (``wiki_pages``, ``link_lines``, ``adjacency_lines``,
``rank_states``, ``rank_runs``). The ranking constants unroll the iteration
into one common table expression per step, so they are written by
:func:`_ranking_sql` rather than by hand.
"""

from __future__ import annotations

TAB = "chr(9)"

# ---------------------------------------------------------------- staged pages

_OCCURRENCES = r"""
occ AS (
  SELECT page_id, rev_id, replace(title, ' ', '_') AS src, replace(t, ' ', '_') AS dst
  FROM (SELECT page_id, rev_id, title,
               unnest(regexp_extract_all(text, '(?s)\[\[(.*?)(\||\]\])', 1)) AS t
        FROM pages
        WHERE title IS NOT NULL AND title <> '' AND text IS NOT NULL AND text <> '')
),
v AS (SELECT DISTINCT replace(title, ' ', '_') AS title FROM pages WHERE title IS NOT NULL AND title <> ''),
clean AS (SELECT DISTINCT src, dst FROM occ WHERE src <> dst AND dst IN (SELECT title FROM v)),
graph AS (
  SELECT v.title, coalesce(list_sort(l.links), []::VARCHAR[]) AS links
  FROM v LEFT JOIN (SELECT src, list(dst) AS links FROM clean GROUP BY src) l ON l.src = v.title
)"""

_ALL_PAGES = "pages AS (SELECT * FROM wiki_pages)"
_LATEST_PAGES = """pages AS (
  SELECT page_id, ns, title, redirect_title, rev_id, rev_ts, exported_at, text FROM (
    SELECT *, row_number() OVER (PARTITION BY page_id ORDER BY rev_ts DESC, rev_id DESC, exported_at DESC) AS rn
    FROM wiki_pages) WHERE rn = 1
)"""


def _pages_sql(select: str, pages: str = _ALL_PAGES) -> str:
    return f"WITH {pages},{_OCCURRENCES}\n{select}"


EXTRACT_WIKILINKS_SQL = _pages_sql("SELECT page_id, rev_id, src, dst FROM occ")
PAGE_VERTICES_SQL = _pages_sql("SELECT title FROM v")
CLEAN_LINKS_SQL = _pages_sql("SELECT src, dst FROM clean")
BUILD_LINK_GRAPH_SQL = _pages_sql("SELECT title, links FROM graph")
CURRENT_LINK_GRAPH_SQL = _pages_sql("SELECT title, links FROM graph", _LATEST_PAGES)
LATEST_PAGE_VERSIONS_SQL = _pages_sql("SELECT * FROM pages", _LATEST_PAGES)
RED_LINK_TARGETS_SQL = _pages_sql(
    "SELECT dst AS target, count(DISTINCT src) AS sources, count(*) AS occurrences "
    "FROM occ WHERE dst NOT IN (SELECT title FROM v) GROUP BY dst"
)
BACKLINKS_SQL = _pages_sql(
    "SELECT dst AS title, list_sort(list(src)) AS sources, count(*) AS n_sources FROM clean GROUP BY dst"
)
DUPLICATE_PAGE_TITLES_SQL = """
SELECT replace(title, ' ', '_') AS title, count(*) AS n_rows, count(DISTINCT page_id) AS n_pages,
       count(DISTINCT text) AS n_texts
FROM wiki_pages WHERE title IS NOT NULL AND title <> ''
GROUP BY 1 HAVING count(*) > 1
"""

# ---------------------------------------------------------------- link records

_RECORDS = f"""
rec AS (
  SELECT shard, f[1] AS src, nullif(f[2], '') AS dst
  FROM (SELECT shard, string_split(line, {TAB}) AS f FROM link_lines)
),
radj AS (
  SELECT src AS title, coalesce(list_sort(list(dst) FILTER (WHERE dst IS NOT NULL)), []::VARCHAR[]) AS links
  FROM rec GROUP BY src
)"""

READ_LINK_RECORDS_SQL = f"WITH {_RECORDS}\nSELECT shard, src, dst FROM rec"
ADJACENCY_FROM_RECORDS_SQL = f"WITH {_RECORDS}\nSELECT title, links FROM radj"
WRITE_LINK_RECORDS_SQL = (
    f"WITH {_RECORDS}\nSELECT CASE WHEN dst IS NULL THEN src ELSE src || {TAB} || dst || {TAB} END AS line FROM rec"
)

# ---------------------------------------------------------------- adjacency

_ADJACENCY = f"""
p AS (
  SELECT shard, f[1] AS title, f[2:] AS links
  FROM (SELECT shard, string_split(rtrim(line, {TAB}), {TAB}) AS f FROM adjacency_lines)
),
k AS MATERIALIZED (
  SELECT title, any_value(links) AS links
  FROM (SELECT DISTINCT title, links FROM p) GROUP BY title HAVING count(*) = 1
),
e AS MATERIALIZED (SELECT title AS src, unnest(links) AS dst, len(links) AS deg FROM k),
verts AS MATERIALIZED (SELECT title FROM k UNION SELECT dst FROM e),
deg AS (
  SELECT vt.title, k.title IS NOT NULL AS has_row, coalesce(len(k.links), 0) AS out_degree,
         coalesce(i.n, 0) AS in_entries, coalesce(i.s, 0) AS in_sources
  FROM verts vt
  LEFT JOIN k ON k.title = vt.title
  LEFT JOIN (SELECT dst, count(*) AS n, count(DISTINCT src) FILTER (WHERE src <> dst) AS s FROM e GROUP BY dst) i
    ON i.dst = vt.title
)"""


def _adjacency_sql(select: str, source: str = _ADJACENCY) -> str:
    return f"WITH {source}\n{select}"


READ_ADJACENCY_SQL = _adjacency_sql("SELECT shard, title, links FROM p")
COUNT_NODES_SQL = _adjacency_sql(
    "SELECT (SELECT count(*) FROM adjacency_lines) AS num_lines, (SELECT count(*) FROM k) AS num_nodes"
)
OUT_DEGREE_SQL = _adjacency_sql(
    "SELECT title, len(links) AS out_degree, len(list_distinct(links)) AS distinct_targets FROM k"
)
IN_DEGREE_SQL = _adjacency_sql("SELECT title, in_entries, in_sources FROM deg")
DANGLING_PAGES_SQL = _adjacency_sql("SELECT title, has_row, in_entries FROM deg WHERE out_degree = 0")
ORPHAN_PAGES_SQL = _adjacency_sql("SELECT title, out_degree FROM deg WHERE has_row AND in_sources = 0")
UNDECLARED_TARGETS_SQL = _adjacency_sql("SELECT title, in_entries, in_sources FROM deg WHERE NOT has_row")
IN_DEGREE_HISTOGRAM_SQL = _adjacency_sql("SELECT in_sources, count(*) AS pages FROM deg GROUP BY in_sources")
GRAPH_SUMMARY_SQL = _adjacency_sql(
    """SELECT count(*) FILTER (WHERE has_row) AS rows, count(*) AS vertices,
       coalesce(sum(out_degree), 0) AS entries, count(*) FILTER (WHERE out_degree = 0) AS dangling,
       count(*) FILTER (WHERE in_sources = 0) AS no_in,
       count(*) FILTER (WHERE has_row AND out_degree = 0 AND in_sources = 0) AS isolated,
       max(in_sources) AS max_in, max(out_degree) FILTER (WHERE has_row) AS max_out
FROM deg"""
)
TOP_PAGES_BY_IN_DEGREE_SQL = _adjacency_sql(
    """SELECT * FROM (
  SELECT row_number() OVER (ORDER BY in_sources DESC, title) AS position, title, in_sources FROM deg
) WHERE position <= 25"""
)
REPEATED_ADJACENCY_TITLES_SQL = _adjacency_sql(
    "SELECT title, count(*) AS n_lines, count(DISTINCT links) AS n_distinct FROM p "
    "GROUP BY title HAVING count(DISTINCT links) > 1"
)
INITIAL_RANK_STATE_SQL = _adjacency_sql("SELECT title, 1.0::DOUBLE / (SELECT count(*) FROM k) AS rank, links FROM k")
WRITE_ADJACENCY_SQL = _adjacency_sql(
    f"SELECT CASE WHEN len(links) = 0 THEN title ELSE title || {TAB} || array_to_string(links, {TAB}) END AS line FROM p"
)


def _ranking_sql(source: str, iterations: int, select: str) -> str:
    """Unrolled ranking: ``r0`` .. ``r<iterations>`` over the kept rows ``k``
    and their entries ``e`` (``src``, ``dst``, ``deg``)."""
    steps = [
        "nn AS (SELECT count(*)::DOUBLE AS n FROM k)",
        "r0 AS MATERIALIZED (SELECT vt.title, CASE WHEN vt.title IN (SELECT title FROM k) "
        "THEN 1.0::DOUBLE / n ELSE 0.0::DOUBLE END AS rank FROM verts vt, nn)",
    ]
    for i in range(1, iterations + 1):
        steps.append(
            f"r{i} AS MATERIALIZED (SELECT vt.title, (1.0::DOUBLE - 0.85::DOUBLE) / n + 0.85::DOUBLE * coalesce(s, 0.0) AS rank "
            f"FROM verts vt CROSS JOIN nn LEFT JOIN (SELECT e.dst, sum(q.rank / e.deg) AS s FROM e JOIN r{i - 1} q "
            f"ON q.title = e.src GROUP BY e.dst) c ON c.dst = vt.title)"
        )
    return f"WITH {source},\n" + ",\n".join(steps) + f"\n{select}"


def _report(iterations=(1, 8)) -> str:
    parts = [
        f"SELECT {i} AS iteration, title, rank, (SELECT count(*) FROM k) AS num_nodes FROM r{i} "
        f"WHERE rank >= 5.0::DOUBLE / (SELECT count(*) FROM k)"
        for i in iterations
    ]
    return "\nUNION ALL\n".join(parts)


PAGE_RANKS_SQL = _ranking_sql(_ADJACENCY, 8, "SELECT title, rank FROM r8")
UNION_ADJACENCY_SHARDS_SQL = PAGE_RANKS_SQL
PAGE_RANKS_30_ITERATIONS_SQL = _ranking_sql(_ADJACENCY, 30, "SELECT title, rank FROM r30")
RANK_SNAPSHOTS_SQL = _ranking_sql(
    _ADJACENCY, 8, "SELECT 1 AS iteration, title, rank FROM r1 UNION ALL SELECT 8, title, rank FROM r8"
)
RANK_HISTORY_SQL = _ranking_sql(
    _ADJACENCY, 8, "\nUNION ALL\n".join(f"SELECT {i} AS iteration, title, rank FROM r{i}" for i in range(1, 9))
)
RANK_MASS_BY_ITERATION_SQL = _ranking_sql(
    _ADJACENCY,
    8,
    "\nUNION ALL\n".join(
        f"SELECT {i} AS iteration, coalesce(sum(r.rank), 0.0) AS total, "
        f"coalesce(sum(r.rank) FILTER (WHERE d.out_degree = 0), 0.0) AS dangling "
        f"FROM r{i} r JOIN deg d ON d.title = r.title"
        for i in range(0, 9)
    ),
)
RANK_CONVERGENCE_SQL = _ranking_sql(
    _ADJACENCY,
    8,
    "\nUNION ALL\n".join(
        f"SELECT {i} AS iteration, coalesce(sum(abs(a.rank - b.rank)), 0.0) AS l1, "
        f"coalesce(max(abs(a.rank - b.rank)), 0.0) AS max_change FROM r{i} a JOIN r{i - 1} b ON a.title = b.title"
        for i in range(1, 9)
    ),
)
RANK_REPORT_SQL = _ranking_sql(_ADJACENCY, 8, _report())
TOP_RANKED_PAGES_SQL = _ranking_sql(
    _ADJACENCY,
    8,
    "SELECT * FROM (SELECT row_number() OVER (ORDER BY rank DESC, title) AS position, title, rank FROM r8) "
    "WHERE position <= 20",
)
REPORT_CHANGES_SQL = _ranking_sql(
    _ADJACENCY,
    8,
    """SELECT a.title, CASE WHEN b.rank >= 5.0::DOUBLE / n THEN 'entered' ELSE 'left' END AS change,
       a.rank AS rank_1, b.rank AS rank_8
FROM r1 a JOIN r8 b ON a.title = b.title CROSS JOIN nn
WHERE (a.rank >= 5.0::DOUBLE / n) <> (b.rank >= 5.0::DOUBLE / n)""",
)

_RECORDS_AS_ROWS = f"""{_RECORDS},
k AS MATERIALIZED (SELECT title, links FROM radj),
e AS MATERIALIZED (SELECT title AS src, unnest(links) AS dst, len(links) AS deg FROM k),
verts AS MATERIALIZED (SELECT title FROM k UNION SELECT dst FROM e)"""
RECORDS_RANK_REPORT_SQL = _ranking_sql(_RECORDS_AS_ROWS, 8, _report())

_PAGES_AS_ROWS = f"""{_ALL_PAGES},{_OCCURRENCES},
k AS MATERIALIZED (SELECT title, links FROM graph),
e AS MATERIALIZED (SELECT title AS src, unnest(links) AS dst, len(links) AS deg FROM k),
verts AS MATERIALIZED (SELECT title FROM k UNION SELECT dst FROM e)"""
RANK_REPORT_FROM_PAGES_SQL = _ranking_sql(_PAGES_AS_ROWS, 8, _report())

# ---------------------------------------------------------------- saved states

_STATES = f"""
sp AS (
  SELECT run, f[1] AS title, TRY_CAST(f[2] AS DOUBLE) AS rank, f[3:] AS links
  FROM (SELECT run, string_split(rtrim(line, {TAB}), {TAB}) AS f FROM rank_states)
),
sk AS MATERIALIZED (
  SELECT run, title, any_value(rank) AS rank, any_value(links) AS links
  FROM (SELECT DISTINCT run, title, rank, links FROM sp) GROUP BY run, title HAVING count(*) = 1
),
contrib AS (
  SELECT run, title AS src, unnest(links) AS dst, rank / len(links) AS contribution FROM sk WHERE len(links) > 0
),
incoming AS (SELECT run, dst AS title, sum(contribution) AS incoming FROM contrib GROUP BY run, dst)"""


def _states_sql(select: str) -> str:
    return f"WITH {_STATES}\n{select}"


READ_RANK_STATE_SQL = _states_sql("SELECT run, title, rank, links FROM sp")
RANK_CONTRIBUTIONS_SQL = _states_sql("SELECT run, src, dst, contribution FROM contrib")
INCOMING_RANK_SQL = _states_sql("SELECT run, title, incoming FROM incoming")
RANK_STEP_SQL = _states_sql(
    """SELECT vt.run, r.iteration + 1 AS iteration, vt.title,
       (1.0::DOUBLE - 0.85::DOUBLE) / r.num_nodes + 0.85::DOUBLE * coalesce(i.incoming, 0.0) AS rank,
       coalesce(sk.links, []::VARCHAR[]) AS links
FROM (SELECT run, title FROM sk UNION SELECT run, dst FROM contrib) vt
JOIN rank_runs r ON r.run = vt.run
LEFT JOIN sk ON sk.run = vt.run AND sk.title = vt.title
LEFT JOIN incoming i ON i.run = vt.run AND i.title = vt.title"""
)
SORT_RANK_STATE_SQL = _states_sql(
    """SELECT sk.run, sk.title, sk.rank,
       row_number() OVER (PARTITION BY sk.run ORDER BY sk.rank DESC, sk.title) AS position
FROM sk JOIN rank_runs r ON r.run = sk.run
WHERE sk.rank >= 5.0::DOUBLE / r.num_nodes"""
)
RANK_STATE_SUMMARY_SQL = _states_sql(
    """SELECT r.run,
       (SELECT count(*) FROM rank_states s WHERE s.run = r.run) AS lines,
       (SELECT count(*) FROM sk WHERE sk.run = r.run) AS kept,
       (SELECT count(*) FROM (SELECT title FROM (SELECT DISTINCT run, title, rank, links FROM sp) d
                              WHERE d.run = r.run GROUP BY title HAVING count(*) > 1)) AS set_aside,
       (SELECT sum(rank) FROM sk WHERE sk.run = r.run) AS total_rank,
       (SELECT min(rank) FROM sk WHERE sk.run = r.run) AS min_rank,
       (SELECT max(rank) FROM sk WHERE sk.run = r.run) AS max_rank,
       (SELECT count(*) FROM (SELECT DISTINCT dst FROM (SELECT unnest(links) AS dst FROM sk WHERE sk.run = r.run)) t
         WHERE t.dst NOT IN (SELECT title FROM sk WHERE sk.run = r.run)) AS unknown_targets
FROM rank_runs r"""
)

# Reference SQL by query name.
QUERIES = {
    "extract_wikilinks": EXTRACT_WIKILINKS_SQL,
    "page_vertices": PAGE_VERTICES_SQL,
    "clean_links": CLEAN_LINKS_SQL,
    "build_link_graph": BUILD_LINK_GRAPH_SQL,
    "current_link_graph": CURRENT_LINK_GRAPH_SQL,
    "latest_page_versions": LATEST_PAGE_VERSIONS_SQL,
    "red_link_targets": RED_LINK_TARGETS_SQL,
    "backlinks": BACKLINKS_SQL,
    "duplicate_page_titles": DUPLICATE_PAGE_TITLES_SQL,
    "read_link_records": READ_LINK_RECORDS_SQL,
    "adjacency_from_records": ADJACENCY_FROM_RECORDS_SQL,
    "write_link_records": WRITE_LINK_RECORDS_SQL,
    "read_adjacency": READ_ADJACENCY_SQL,
    "count_nodes": COUNT_NODES_SQL,
    "out_degree": OUT_DEGREE_SQL,
    "in_degree": IN_DEGREE_SQL,
    "dangling_pages": DANGLING_PAGES_SQL,
    "orphan_pages": ORPHAN_PAGES_SQL,
    "undeclared_targets": UNDECLARED_TARGETS_SQL,
    "in_degree_histogram": IN_DEGREE_HISTOGRAM_SQL,
    "graph_summary": GRAPH_SUMMARY_SQL,
    "top_pages_by_in_degree": TOP_PAGES_BY_IN_DEGREE_SQL,
    "repeated_adjacency_titles": REPEATED_ADJACENCY_TITLES_SQL,
    "initial_rank_state": INITIAL_RANK_STATE_SQL,
    "write_adjacency": WRITE_ADJACENCY_SQL,
    "page_ranks": PAGE_RANKS_SQL,
    "union_adjacency_shards": UNION_ADJACENCY_SHARDS_SQL,
    "page_ranks_30_iterations": PAGE_RANKS_30_ITERATIONS_SQL,
    "rank_snapshots": RANK_SNAPSHOTS_SQL,
    "rank_history": RANK_HISTORY_SQL,
    "rank_mass_by_iteration": RANK_MASS_BY_ITERATION_SQL,
    "rank_convergence": RANK_CONVERGENCE_SQL,
    "rank_report": RANK_REPORT_SQL,
    "top_ranked_pages": TOP_RANKED_PAGES_SQL,
    "report_changes": REPORT_CHANGES_SQL,
    "records_rank_report": RECORDS_RANK_REPORT_SQL,
    "rank_report_from_pages": RANK_REPORT_FROM_PAGES_SQL,
    "read_rank_state": READ_RANK_STATE_SQL,
    "rank_contributions": RANK_CONTRIBUTIONS_SQL,
    "incoming_rank": INCOMING_RANK_SQL,
    "rank_step": RANK_STEP_SQL,
    "sort_rank_state": SORT_RANK_STATE_SQL,
    "rank_state_summary": RANK_STATE_SUMMARY_SQL,
}
