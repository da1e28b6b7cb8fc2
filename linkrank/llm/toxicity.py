"""Toxicity scores from a weighted lexicon.

Texts are folded first: lower case, compatibility forms, look-alike letters of
other scripts and digits that stand for letters all become one plain letter.
The lexicon holds words and word beginnings that labelled toxic documents use
far more often than the others, weighted by their log-odds. An Aho-Corasick
automaton finds them all in one pass over a text; hits inside an exception
phrase do not count. These phrases are learned too: pairs of words around a
lexicon word that only harmless documents use, too often for chance. The weights found, divided by the text's length, are
turned into a probability by a logistic curve fitted to the labels.

Null and empty texts have no hits and get the probability of a text without
any. Repeated rows are scored each; other columns are ignored. Without both
kinds of label the lexicon is empty and every document gets the same score.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.llm.common import fold_of, labelled_ids
from linkrank.llm.components import saved

# Letters of other scripts that look like Latin ones.
HOMOGLYPHS = {
    "а": "a", "в": "b", "с": "c", "ԁ": "d", "е": "e", "һ": "h", "і": "i", "ј": "j", "к": "k", "м": "m",
    "о": "o", "р": "p", "ѕ": "s", "т": "t", "у": "y", "х": "x", "α": "a", "ε": "e", "ι": "i", "κ": "k",
    "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "ı": "i",
}
# Digits written for letters. 1 stands for i or l, so these three are one.
DIGITS = {"0": "o", "1": "i", "l": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b"}
FOLD = str.maketrans(HOMOGLYPHS | DIGITS)
NO_WORD = re.compile(r"[\W_]+")

PREFIXES = (4, 5)
# Added to a text's number of words, so that one hit in a line is no certainty.
EXTRA_WORDS = 50


def fold(text: str | None) -> str:
    """A text's folded words, each between single spaces."""
    text = text or ""
    if not text.isascii():
        text = unicodedata.normalize("NFKC", text)
    return f" {NO_WORD.sub(' ', text.lower().translate(FOLD)).strip()} "


def terms(folded: str) -> set[str]:
    """Lexicon candidates of a text: its words, and their beginnings."""
    words = set(folded.split())
    return {f" {w} " for w in words} | {f" {w[:n]}" for w in words for n in PREFIXES if len(w) > n}


def term_counts(docs: DataFrame, ids: np.ndarray, toxic: np.ndarray, terms: Callable[[str], set[str]] = terms) -> DataFrame:
    """``(term, pos, neg)``: toxic and other documents that have each of the
    ``terms`` of a folded text, over the labelled ``ids`` (sorted)."""
    out = pa.schema([("term", pa.string()), ("pos", pa.int64()), ("neg", pa.int64())])

    def flush(pos: Counter, neg: Counter) -> pa.RecordBatch:
        found = list(pos.keys() | neg.keys())
        return pa.RecordBatch.from_arrays(
            [pa.array(found, pa.string()), pa.array([pos[t] for t in found], pa.int64()), pa.array([neg[t] for t in found], pa.int64())],
            schema=out,
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        label = dict(zip(ids.tolist(), toxic.tolist()))
        counts = Counter(), Counter()
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if doc_id in label:
                    counts[1 - label[doc_id]].update(terms(fold(text.as_py())))
            if len(counts[0]) + len(counts[1]) > 500_000:
                yield flush(*counts)
                counts = Counter(), Counter()
        yield flush(*counts)

    return (
        docs.select("doc_id", "text")
        .mapInArrow(run, "term STRING, pos BIGINT, neg BIGINT")
        .groupBy("term")
        .agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    )


def learn_lexicon(docs: DataFrame, ids: np.ndarray, toxic: np.ndarray) -> dict[str, float]:
    """Terms whose link with toxicity is beyond chance, with their log-odds.

    The test is a likelihood ratio, corrected for the number of terms tried
    (words and each length of beginnings apart, as there are far fewer short
    beginnings); the sample of labels bounds both the terms and the lexicon.
    """
    n_pos, n_neg = float(toxic.sum()), float((1 - toxic).sum())
    if not n_pos or not n_neg:
        return {}
    counts = saved(term_counts(docs, ids, toxic), "toxic-terms")
    kind = F.when(F.col("term").endswith(" "), 0).otherwise(F.length("term"))
    tried = {r["kind"]: r["count"] for r in counts.where("pos + neg >= 3").groupBy(kind.alias("kind")).count().collect()}
    bar = F.create_map(*[F.lit(x) for k, n in {-1: 1, **tried}.items() for x in (k, math.log(1 + n))])
    share = n_pos / (n_pos + n_neg)
    seen = F.col("pos") + F.col("neg")

    def part(n: Column, rate: float) -> Column:
        return F.when(n > 0, n * F.log(n / (seen * rate))).otherwise(0.0)

    surprise = part(F.col("pos"), share) + part(F.col("neg"), 1 - share)
    odds = F.log((F.col("pos") + 0.5) / (n_pos + 1)) - F.log((F.col("neg") + 0.5) / (n_neg + 1))
    rows = counts.select("term", odds.alias("odds"), surprise.alias("surprise"), F.try_element_at(bar, kind).alias("bar"))
    found = rows.where((F.col("odds") > 2) & (F.col("surprise") > F.col("bar"))).collect()
    return {r["term"]: r["odds"] for r in found}


def learn_exceptions(docs: DataFrame, ids: np.ndarray, toxic: np.ndarray, lexicon: dict[str, float]) -> list[str]:
    """Pairs of words, one of them in the lexicon, that no toxic document has.

    A pair counts if so many harmless documents have it that, at the rate of
    toxic documents among those with the word, missing them all is beyond
    chance, corrected for the number of pairs tried.
    """
    if not lexicon:
        return []

    def phrases(folded: str) -> set[str]:
        words = folded.split()
        known = {w for w in set(words) if not lexicon.keys().isdisjoint(terms(w))}
        return known | {f"{a} {b}" for a, b in zip(words, words[1:]) if a in known or b in known}

    counts = saved(term_counts(docs, ids, toxic, phrases), "lexicon-phrases")
    pair = F.contains("term", F.lit(" "))
    often = pair & (F.col("pos") + F.col("neg") >= 3)
    tried = counts.where(often).count()
    calm = counts.where(~pair).select(F.col("term").alias("word"), F.log(F.col("neg") / (F.col("pos") + F.col("neg"))).alias("calm"))
    harmless = counts.where(often & (F.col("pos") == 0)).select("term", "neg", F.explode(F.split("term", " ")).alias("word"))
    found = harmless.join(calm, "word").where(F.col("neg") * F.col("calm") < -math.log(1 + tried))
    return [r["term"] for r in found.select("term").distinct().orderBy("term").collect()]


class Matcher:
    """Finds lexicon terms outside exception phrases."""

    def __init__(self, lexicon: dict[str, float], exceptions: Iterable[str] = ()):
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        for phrase in exceptions:
            self.automaton.add_word(fold(phrase), (len(fold(phrase)), None))
        for term, weight in lexicon.items():
            self.automaton.add_word(term, (len(term), weight))
        if len(self.automaton):
            self.automaton.make_automaton()

    def density(self, text: str | None) -> float:
        """Weight of the words that match (each by its heaviest term), per word."""
        folded = fold(text)
        hits, excused = {}, []
        if len(self.automaton):
            for end, (length, weight) in self.automaton.iter(folded):
                start = end - length + 1
                if weight is None:
                    excused.append((start, end))
                elif weight > hits.get(start, 0):
                    hits[start] = weight
        for start, end in excused:
            for at in [h for h in hits if start <= h < end]:
                del hits[at]
        return sum(hits.values()) / (folded.count(" ") - 1 + EXTRA_WORDS)


def densities(docs: DataFrame, lexicon: dict[str, float], exceptions: Iterable[str] = ()) -> DataFrame:
    """``(doc_id, density)`` of every document."""
    out = pa.schema([("doc_id", pa.int64()), ("density", pa.float64())])
    phrases = tuple(exceptions)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        density = Matcher(lexicon, phrases).density
        for batch in batches:
            found = pa.array([density(t.as_py()) for t in batch.column(1)], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), found], schema=out)

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id BIGINT, density DOUBLE")


def fit_curve(density: np.ndarray, toxic: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Intercept and slope of a logistic curve, by Newton steps with a small
    penalty that keeps them finite when the labels part cleanly."""
    x = np.column_stack([np.ones(len(density)), density * 10])
    w = np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (toxic - p) - 0.01 * w
        w = w + np.clip(np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + 0.01 * np.eye(2), slope), -2, 2)
    return float(w[0]), float(w[1] * 10)


def score_toxicity(docs: DataFrame, labels: DataFrame, label_limit: int = 40_000, threshold: float = 0.3) -> DataFrame:
    """Learn from labelled documents outside fold 2 (at most ``label_limit``)
    and score all documents: ``held_out``, ``score`` from 0 to 1 and
    ``predicted``, which is 1 from ``threshold`` on."""
    ids, toxic = labelled_ids(labels, "toxic", label_limit, fold_of() != 2)
    lexicon = learn_lexicon(docs, ids, toxic)
    found = saved(densities(docs, lexicon, learn_exceptions(docs, ids, toxic, lexicon)), "densities")
    known = {}
    if len(ids):
        wanted = docs.sparkSession.createDataFrame([(i,) for i in ids.tolist()], "doc_id BIGINT")
        rows = found.join(wanted, "doc_id").groupBy("doc_id").agg(F.max("density").alias("density")).collect()
        known = {r["doc_id"]: r["density"] for r in rows}
    sample = [(known[i], t) for i, t in zip(ids.tolist(), toxic.tolist()) if i in known]
    a, b = fit_curve(*np.array(sample, dtype=float).reshape(-1, 2).T)
    score = 1 / (1 + F.exp(-(F.lit(a) + F.lit(b) * F.col("density"))))
    return found.select(
        "doc_id",
        F.coalesce(fold_of() == 2, F.lit(False)).alias("held_out"),
        score.alias("score"),
        (score >= threshold).cast("int").alias("predicted"),
    )
