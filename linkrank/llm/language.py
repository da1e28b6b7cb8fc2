"""Language identification by compression.

For each language a dictionary of raw text is cut from labelled documents. A
text is compressed once per dictionary, and the language whose dictionary
makes it smallest wins; if the runner-up comes close, the answer is marked as
rejected. Case, digits and symbols say little about a language, so texts and
dictionaries are reduced to lower-case letters and single spaces. Long texts are compressed in blocks, so that every part of the text
meets the dictionary and the whole text counts.

A null text, or one without a letter, is ``und`` with score 0. Repeated rows
are answered each; other columns are ignored. Without labelled text every
answer is ``und``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.llm.common import LETTER, fold_of

UNDETERMINED = "und"
BLOCK = 8192
# Places of a long text from which a dictionary learns.
STRETCHES = 5
NO_LETTER = re.compile(r"[\W\d_]+")


def letters(text: str) -> bytes:
    """The words of a text in lower case, between single spaces."""
    return NO_LETTER.sub(" ", text.lower()).encode()


def language_dictionaries(
    labelled: DataFrame, documents_per_language: int = 32, letters_per_document: int = 1000
) -> dict[str, bytes]:
    """Raw-content dictionary of each ``lang``, from a bounded sample: the
    documents with the smallest hashed ids. Of a longer text, ``STRETCHES``
    stretches spread from its start to its end are taken."""
    length = letters_per_document // STRETCHES
    stretches = f"transform(sequence(0, {STRETCHES - 1}), i -> substring(text, 1 + CAST(i * (char_length(text) - {length}) DIV {STRETCHES - 1} AS INT), {length}))"
    sample = F.when(F.length("text") <= letters_per_document, F.col("text")).otherwise(F.array_join(F.expr(stretches), " "))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    rows = (
        labelled.where(F.col("lang").isNotNull() & (F.length("text") > 0))
        .select("doc_id", "lang", sample.alias("text"))
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= documents_per_language)
        .orderBy("lang", "place")
        .collect()
    )
    found: dict[str, list[str]] = {}
    for r in rows:
        found.setdefault(r["lang"], []).append(r["text"])
    return {lang: letters(" ".join(texts)) for lang, texts in found.items()}


class Sizer:
    """Compressed size of a text under each language's dictionary."""

    def __init__(self, dictionaries: dict[str, bytes], level: int = 9):
        import zstandard as zstd

        self.compress = {}
        for lang, content in sorted(dictionaries.items()):
            made = zstd.ZstdCompressionDict(content, dict_type=zstd.DICT_TYPE_RAWCONTENT)
            made.precompute_compress(level=level)
            bare = zstd.ZstdCompressor(level=level, dict_data=made, write_content_size=False, write_dict_id=False)
            self.compress[lang] = bare.compress

    def best(self, text: str | None) -> tuple[str, float]:
        """The best language and its margin: how much smaller than the
        runner-up it makes the text, from 0 (a tie) to 1."""
        if not text or not self.compress or not LETTER.search(text):
            return UNDETERMINED, 0.0
        raw = letters(text)
        blocks = [raw[i : i + BLOCK] for i in range(0, len(raw), BLOCK)]
        sizes = sorted((sum(len(f(b)) for b in blocks), lang) for lang, f in self.compress.items())
        if len(sizes) == 1:
            return sizes[0][1], 1.0
        return sizes[0][1], 1 - sizes[0][0] / sizes[1][0]


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes], narrow: float = 0.01) -> DataFrame:
    """Per document ``lang_pred``, ``score`` (the margin) and ``rejected``
    (true if the margin is below ``narrow``)."""
    out = pa.schema(
        [("doc_id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64()), ("rejected", pa.bool_())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Sizer(dictionaries).best
        for batch in batches:
            langs, scores = zip(*[best(t.as_py()) for t in batch.column(1)]) if batch.num_rows else ((), ())
            columns = [pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array([s < narrow for s in scores], pa.bool_())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], schema=out)

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id BIGINT, lang_pred STRING, score DOUBLE, rejected BOOLEAN"
    )


def identify_held_out(docs: DataFrame) -> DataFrame:
    """Learn from the documents outside fold 2 and answer for all of them;
    ``held_out`` marks those that nothing was learned from."""
    learned = language_dictionaries(docs.where(fold_of() != 2))
    found = identify_languages(docs, learned)
    return found.select(
        "doc_id", F.coalesce(fold_of() == 2, F.lit(False)).alias("held_out"), "lang_pred", "score", "rejected"
    )
