"""Command line: run the extraction and ranking jobs.

    spark-submit -m linkrank extract   DUMP_PATH OUT_DIR
    spark-submit -m linkrank records   DUMP_PATH OUT_DIR
    spark-submit -m linkrank adjacency RECORDS_PATH OUT_DIR
    spark-submit -m linkrank rank      ADJACENCY_PATH OUT_DIR
    spark-submit -m linkrank resume    OUT_DIR
    spark-submit -m linkrank end-to-end DUMP_PATH OUT_DIR
    spark-submit -m linkrank initial   ADJACENCY_PATH RUN_FOLDER [RUN_NAME]
    spark-submit -m linkrank continue  RUN_FOLDER OUT_DIR
    spark-submit -m linkrank report    RUN_FOLDER OUT_DIR
    spark-submit -m linkrank upsert    PAGES_PARQUET TABLE_DIR

(or ``python -m linkrank ...`` with PySpark installed). Iterative jobs save
their state under the session's ``spark.checkpoint.dir`` or the output folder.
"""

from __future__ import annotations

import argparse
import sys


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="linkrank", description="Link-graph extraction and ranking on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    for name, args in (
        ("extract", ("dump_path", "out_dir")),
        ("records", ("dump_path", "out_dir")),
        ("adjacency", ("records_path", "out_dir")),
        ("rank", ("adjacency_path", "out_dir")),
        ("resume", ("out_dir",)),
        ("end-to-end", ("dump_path", "out_dir")),
        ("initial", ("adjacency_path", "run_folder")),
        ("continue", ("run_folder", "out_dir")),
        ("report", ("run_folder", "out_dir")),
        ("upsert", ("pages_path", "table_dir")),
    ):
        p = sub.add_parser(name)
        for a in args:
            p.add_argument(a)
        if name == "initial":
            p.add_argument("run_name", nargs="?", default="run")
    ns = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    from linkrank.plans import extraction, ranking, states, upsert
    from linkrank.sources.tables import SCHEMAS

    spark = SparkSession.builder.appName(f"linkrank-{ns.command}").getOrCreate()
    jobs = {
        "extract": lambda: extraction.extract_link_graph_job(spark, ns.dump_path, ns.out_dir),
        "records": lambda: extraction.extract_link_records_job(spark, ns.dump_path, ns.out_dir),
        "adjacency": lambda: extraction.adjacency_from_records_job(spark, ns.records_path, ns.out_dir),
        "rank": lambda: ranking.rank_report_job(spark, ns.adjacency_path, ns.out_dir),
        "resume": lambda: ranking.resume_rank_job(spark, ns.out_dir),
        "end-to-end": lambda: extraction.dump_rank_report_job(spark, ns.dump_path, ns.out_dir),
        "initial": lambda: ranking.initial_state_job(spark, ns.adjacency_path, ns.run_folder, ns.run_name),
        "continue": lambda: states.resume_runs_job(spark, ns.run_folder, ns.out_dir),
        "report": lambda: states.sort_runs_job(spark, ns.run_folder, ns.out_dir),
        "upsert": lambda: upsert.upsert_exports(
            spark, spark.read.schema(SCHEMAS["wiki_pages"]).parquet(ns.pages_path), ns.table_dir
        ),
    }
    jobs[ns.command]()
    return 0


if __name__ == "__main__":
    sys.exit(main())
