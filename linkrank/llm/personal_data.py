"""Personal data and secrets in texts, by patterns and weak supervision.

Four kinds are defined exactly by their patterns: e-mail and IP addresses,
payment cards and phone numbers. Secrets such as passwords and access keys
have no such definition, and the patterns miss numbers that run into each
other. So outside those spans every longer word with a digit is a candidate,
and so is whatever is assigned to a name like ``password``. Several labelers
vote on each: known shapes (regular expressions), a gazetteer of words that
announce a secret, its surroundings, its mix of characters, the shapes of
harmless numbers, and names that stand for nothing but secrets. No labeler is
trusted in advance: expectation-maximisation over the votes estimates how
reliable each is and how likely each candidate is a secret, and these
likelihoods train the final classifier, which looks at the votes, the form of
the span and the word before it.

Only counts of equal vote and form patterns reach the driver; there are a few
thousand of them whatever the size of the corpus. Null texts count as empty.
Repeated rows are searched each. An empty table trains a classifier that
accepts nothing.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "secret")

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
NO_DIGIT = re.compile(r"[^0-9]+")


class Span(NamedTuple):
    start: int
    end: int
    kind: str


def luhn(digits: str) -> bool:
    """The check sum of payment card numbers."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def emails(text: str) -> Iterator[Span]:
    """From each @ outwards, so that long words without one cost nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        local = text[free:at]
        start = free + len(local.rstrip(LOCAL))
        found = DOMAIN.match(text, at) if start < at else None
        free = found.end() if found else at + 1
        if found:
            yield Span(start, free, "email")
        at = text.find("@", free)


def pattern_spans(text: str) -> list[Span]:
    """E-mail, IP, card and phone spans by start, then kind."""
    found = list(emails(text))
    if DIGIT.search(text):
        for m in IP.finditer(text):
            if all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in m[0].split(".")):
                found.append(Span(*m.span(), "ip"))
        for m in CARD.finditer(text):
            if m.end() - m.start() >= 12:
                digits = NO_DIGIT.sub("", m[0])
                if 12 <= len(digits) <= 19 and luhn(digits):
                    found.append(Span(*m.span(), "card"))
        for m in PHONE.finditer(text):
            if 9 <= len(NO_DIGIT.sub("", m[0])) <= 15:
                found.append(Span(*m.span(), "phone"))
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))


NUMBER = r"\+[0-9]{1,3}[ -]?\([0-9]{2,4}\)[ -]?[0-9]{3,4}-[0-9]{3,4}"
TOKEN = re.compile(NUMBER + r"|[^\s\"'`<>()\[\]{},;|=:]+")
SHAPES = re.compile(r"(AKIA|ASIA)[0-9A-Z]{16}|(?=[0-9]*[a-f])[0-9a-f]{16,}|gh[a-z]_[0-9A-Za-z]{20,}|sk[_-][0-9A-Za-z_-]{16,}")
HARMLESS = re.compile(r"v?[0-9]+([.,/-][0-9]+)*[%.!?]*|https?|.*(www\.|\.(com|org|net|html?)).*", re.I)
# Words that announce a secret when they stand shortly before it.
GAZETTEER = ("password", "passwd", "pwd", "secret", "token", "apikey", "api_key", "key", "credential", "passphrase")
ANNOUNCED = re.compile("|".join(GAZETTEER), re.I)
# The end of a name that announces a secret ("key" also ends other words), and
# names among them that stand for nothing else.
NAME = re.compile(
    r"(?:(?i:" + "|".join(w for w in GAZETTEER if w != "key") + r")|(?<![^\W\d_])(?i:key)|Key)"
    r"(?:[sS]|[0-9_-][\w-]*)?[\s\"'`\]\\]*$"
)
ONLY_SECRETS = re.compile(r"passw|pwd|secret|api_?key|credential|passphrase", re.I)
ASSIGN = re.compile(r"[=:]+>?")
# What is assigned: all between quotes, or up to a space, a quote, a tag or the
# next assignment.
VALUE = re.compile(
    r"[^\S\n]*\n?[^\S\n]*(?:\\?([\"'`])(?P<quoted>[^\n]{1,200}?)\\?\1"
    r"|[\"'`]?(?P<bare>(?:[^\s\"'`<>,;&|]|[,;&|](?=[^\s\"'`<>])(?![\w-]{1,40}[=:]))+))"
)
CLASSES = re.compile(r"[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+")
LABELERS = 6
# Expected shares of a labeler's votes on true secrets; mirrored for the rest.
PRIOR = {1: 0.3, 0: 0.65, -1: 0.05}
# Before any vote, a candidate's odds of being a secret are never taken to be
# lower: missing a secret costs more than replacing a harmless word.
LEAST_ODDS = 0.1


class Candidate(NamedTuple):
    start: int
    end: int
    kind: str
    votes: tuple[int, ...]
    form: tuple[str, ...]


def assigned_values(text: str) -> Iterator[tuple[int, int, str]]:
    """Start, end and name of what is assigned to a name that announces a
    secret, whatever its length and characters."""
    free = 0
    for m in ASSIGN.finditer(text):
        name = NAME.search(text, max(free, m.start() - 40), m.start()) if m.start() >= free else None
        value = VALUE.match(text, m.end()) if name else None
        if value:
            group = "quoted" if value["quoted"] else "bare"
            start, word = value.start(group), value[group]
            if group == "bare":
                word = word.rstrip(".!?,;:()[]{}")
            if word.strip():
                free = start + len(word)
                yield start, free, name[0]


def words(text: str) -> Iterator[tuple[int, int, str]]:
    """Start, end and announcing name (or ``""``) of all words to vote on."""
    values = [*assigned_values(text), (len(text) + 1, len(text) + 1, "")]
    at = 0
    for m in TOKEN.finditer(text) if DIGIT.search(text) else ():
        start, end = m.span()
        if end - start < 8 or not DIGIT.search(text, start, end):
            continue
        while values[at][1] <= start:
            yield values[at]
            at += 1
        if end <= values[at][0]:
            yield start, start + len(m[0].rstrip(".!?")), ""
    yield from values[at:-1]


def candidates(text: str, taken: list[Span]) -> Iterator[Candidate]:
    """Words of 8 letters or more with a digit that touch no ``taken`` span,
    and values of announcing names that are not inside one, with each labeler's
    vote (1 secret, -1 harmless, 0 none) and their form."""
    last, at = 0, 0
    for start, end, name in words(text):
        while at < len(taken) and taken[at].end <= start:
            at += 1
        if at < len(taken) and taken[at].start < end and (not name or taken[at].start <= start and end <= taken[at].end):
            continue
        word, before = text[start:end], text[max(0 if name else last, start - 24) : start]
        kind = "phone" if word[0] == "+" and "(" in word else "secret"
        if word.isascii() and word.isdigit() and 12 <= len(word) <= 19 and luhn(word):
            kind = "card"
        changes = len(CLASSES.findall(word))
        assigned = name or before.rstrip(" \"'")[-1:] in ("=", ":") and before != ""
        votes = (
            1 if kind != "secret" or SHAPES.fullmatch(word) else 0,
            1 if name or ANNOUNCED.search(before) else 0,
            1 if assigned else 0,
            1 if changes >= 5 else -1 if changes <= 2 and len(word) < 12 else 0,
            -1 if HARMLESS.fullmatch(word) else 0,
            1 if ONLY_SECRETS.search(name) else 0,
        )
        cue = re.findall(r"[^\W\d_]+", before.lower())[-1:] or [""]
        form = (
            f"kind {kind}",
            f"length {min(len(word) // 4, 12)}",
            f"changes {min(changes, 8)}",
            f"upper {word != word.lower()} letters {not word.isdigit()}",
            f"joined {before[-1:] if not before[-1:].isalnum() else ''}",
            f"cue {xxhash.xxh32_intdigest(cue[0].encode()) % 64}",
        )
        yield Candidate(start, end, kind, votes, form)
        last = end


def vote_counts(docs: DataFrame) -> list[tuple[tuple[int, ...], tuple[str, ...], int]]:
    """How often each pattern of votes and form occurs, over all texts."""
    out = pa.schema([("votes", pa.list_(pa.int32())), ("form", pa.list_(pa.string())), ("n", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text in batch.column(0):
                text = text.as_py() or ""
                counts.update((c.votes, c.form) for c in candidates(text, pattern_spans(text)))
        yield pa.RecordBatch.from_arrays(
            [pa.array([k[0] for k in counts], out[0].type), pa.array([k[1] for k in counts], out[1].type), pa.array(counts.values(), pa.int64())],
            schema=out,
        )

    found = docs.select("text").mapInArrow(run, "votes ARRAY<INT>, form ARRAY<STRING>, n BIGINT")
    rows = found.groupBy("votes", "form").agg(F.sum("n").alias("n")).orderBy("votes", "form").collect()
    return [(tuple(r["votes"]), tuple(r["form"]), r["n"]) for r in rows]


def estimate(votes: dict[tuple[int, ...], int], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """How likely each vote pattern means a secret, by expectation-maximisation
    over the labelers' unknown reliabilities. It starts from the majority, and single votes are a tie.

    ``PRIOR`` says that votes are right more often than wrong. On secrets it
    weighs as much as all the data, which keeps the two sides from trading
    places. On harmless words it weighs little: where they are many, a vote
    that they hardly ever get is strong evidence, however rare secrets are.
    Known shapes, the first labeler, are exact enough to stay rare on them.
    A labeler that does not vote says nothing either way."""
    weights = max(10.0, float(sum(votes.values()))), 10.0
    belief = {v: 1 / (1 + math.exp(-2.0 * (sum(v) - 1))) for v in votes}
    for _ in range(rounds):
        sides = []
        for side, prior in zip((1, 0), weights):
            weight = {v: n * (belief[v] if side else 1 - belief[v]) for v, n in votes.items()}
            total = sum(weight.values())
            rate = [Counter() for _ in range(LABELERS)]
            for v, w in weight.items():
                for i, vote in enumerate(v):
                    rate[i][vote] += w
            expected = {vote: PRIOR[vote if side else -vote] for vote in PRIOR}
            sides.append((total, [{vote: math.log((r[vote] + prior * e) / (total + prior)) for vote, e in expected.items()} for r in rate]))
        sides[1][1][0][1] = min(sides[1][1][0][1], math.log(PRIOR[-1]))
        share = max(math.log((sides[0][0] + 1) / (sides[1][0] + 1)), math.log(LEAST_ODDS))
        for v in votes:
            odds = share + sum(sides[0][1][i][vote] - sides[1][1][i][vote] for i, vote in enumerate(v) if vote)
            belief[v] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return belief


def features(votes: tuple[int, ...], form: tuple[str, ...]) -> tuple[str, ...]:
    """What the classifier sees of a candidate; ``""`` is the intercept."""
    return ("", *form, *(f"vote {i} {vote}" for i, vote in enumerate(votes)))


def train(counts: list[tuple[tuple[int, ...], tuple[str, ...], int]], ridge: float = 0.01) -> dict[str, float]:
    """Logistic span classifier on votes and forms, fitted to the estimated
    likelihoods by Newton steps until it no longer improves. Its weights by
    feature; ``ridge`` keeps them finite where a feature decides alone."""
    if not counts:
        return {"": -1.0}
    votes = Counter()
    for v, _, n in counts:
        votes[v] += n
    belief = estimate(votes)
    places: dict[str, int] = {}
    at = np.array([[places.setdefault(f, len(places)) for f in features(v, form)] for v, form, _ in counts])
    n = np.array([n for *_, n in counts], float)
    positive = n * np.array([belief[v] for v, *_ in counts])

    def loss(weights: np.ndarray) -> float:
        score = weights[at].sum(axis=1)
        return float((n * np.logaddexp(0, score) - positive * score).sum() + ridge / 2 * (weights @ weights))

    size = len(places)
    weights = np.zeros(size)
    now = loss(weights)
    for _ in range(200):
        p = 1 / (1 + np.exp(-weights[at].sum(axis=1)))
        slope = np.bincount(at.ravel(), np.repeat(positive - n * p, at.shape[1]), size) - ridge * weights
        curve = ridge * np.eye(size)
        for i in range(at.shape[1]):
            for j in range(at.shape[1]):
                np.add.at(curve, (at[:, i], at[:, j]), n * p * (1 - p))
        step = np.linalg.solve(curve, slope)
        while (then := loss(weights + step)) > now and np.abs(step).max() > 1e-9:
            step /= 2
        if now - then <= 1e-9 * (1 + now):
            break
        weights, now = weights + step, then
    return dict(zip(places, weights.tolist()))


def find_spans(text: str, weights: dict[str, float]) -> tuple[list[Span], list[Span]]:
    """The pattern spans of a text, and those with the accepted candidates added."""
    base = pattern_spans(text)
    more = [
        Span(c.start, c.end, c.kind)
        for c in candidates(text, base)
        if sum(weights.get(f, 0.0) for f in features(c.votes, c.form)) > 0
    ]
    return base, sorted([*base, *more], key=lambda s: (s.start, KINDS.index(s.kind))) if more else base


def joined(spans: list[Span]) -> str:
    """``kind:start:end`` of each span, comma-joined; offsets in code points."""
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in spans)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per document the number of spans of each pattern kind, the SHA-256 of
    the joined pattern spans, and all ``spans`` with the secrets, joined."""
    weights = train(vote_counts(docs))
    out = pa.schema(
        [("doc_id", pa.int64()), *((f"n_{k}", pa.int64()) for k in KINDS[:4])]
        + [("base_sha256", pa.string()), ("spans", pa.string())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                base, spans = find_spans(text.as_py() or "", weights)
                kinds = [s.kind for s in base]
                rows.append((*map(kinds.count, KINDS[:4]), hashlib.sha256(joined(base).encode()).hexdigest(), joined(spans)))
            columns = [pa.array([r[i] for r in rows], f.type) for i, f in enumerate(list(out)[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], schema=out)

    ddl = ", ".join(["doc_id BIGINT", *(f"n_{k} BIGINT" for k in KINDS[:4]), "base_sha256 STRING, spans STRING"])
    return docs.select("doc_id", "text").mapInArrow(run, ddl)


def redact(text: str | None, weights: dict[str, float]) -> str | None:
    """The text with every span replaced by its kind, as in ``[EMAIL]``;
    overlapping spans are replaced together, under the first one's kind."""
    spans = find_spans(text, weights)[1] if text else []
    if not spans:
        return text
    parts, at = [], 0
    for s in spans:
        if s.start >= at:
            parts += [text[at : s.start], f"[{s.kind.upper()}]"]
        at = max(at, s.end)
    return "".join([*parts, text[at:]])


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with all its columns, personal data in ``text`` replaced."""
    weights = train(vote_counts(docs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = pa.array([redact(t.as_py(), weights) for t in batch.column(at)], batch.schema.field(at).type)
            yield batch.set_column(at, batch.schema.field(at), texts)

    return docs.mapInArrow(run, docs.schema)
