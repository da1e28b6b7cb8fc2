"""Validation reports: merged titles, case variants and dump health."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.functions.links import normalize_title
from linkrank.operators.extraction import drop_untitled


def duplicate_page_titles(pages: DataFrame) -> DataFrame:
    """Normalised titles carried by more than one page row: row count (exact
    repeats included), distinct page ids and distinct non-null texts."""
    return (
        drop_untitled(pages)
        .groupBy(normalize_title("title").alias("title"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("page_id").alias("n_pages"),
            F.count_distinct(F.sha2("text", 256)).alias("n_texts"),
        )
        .where(F.col("n_rows") > 1)
    )


def fold_case(c: Column | str) -> Column:
    """Lower-case by full Unicode rules, independent of the JVM locale.

    The ICU root-locale collation does the folding; the result is turned back
    into a binary-compared string so that grouping compares code points.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.collate(F.lower(F.collate(col, "UNICODE")), "UTF8_BINARY")


def case_variant_titles(vertices: DataFrame) -> DataFrame:
    """Groups of distinct titles that are equal once case is folded."""
    return (
        vertices.select("title")
        .distinct()
        .groupBy(fold_case("title").alias("folded"))
        .agg(F.sort_array(F.collect_list("title")).alias("titles"))
        .where(F.size("titles") > 1)
    )


def dump_validation_summary(checked: DataFrame) -> DataFrame:
    """Per dump file, from records checked by ``check_pages``: record count,
    malformed records by reason, untitled and empty pages, pages with several
    revisions and the UTF-8 size of the records."""
    good = F.col("reason").isNull()

    def reason(r: str) -> Column:
        return F.count_if(F.col("reason") == r).alias(r)

    return checked.groupBy("dump_file").agg(
        F.count(F.lit(1)).alias("records"),
        reason("not_xml"),
        reason("no_title"),
        reason("no_revision"),
        reason("no_text"),
        F.count_if(good & (F.col("title") == "")).alias("untitled"),
        F.count_if(good & (F.col("text") == "")).alias("empty_text"),
        F.count_if(good & (F.col("n_revisions") > 1)).alias("multi_revision"),
        F.coalesce(F.sum(F.octet_length("xml")), F.lit(0)).cast("bigint").alias("bytes"),
    )
