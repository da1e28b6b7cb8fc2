"""Periodic runs of words against a search of every place and period."""

import random

from linkrank.llm import queries
from linkrank.llm.repetition import _search, collapse_runs


def every_run(words, shortest, times):
    """Runs by start and period, each with its smallest period."""
    found = {}
    for q in range(1, len(words) // times + 1):
        i = 0
        while i + q < len(words):
            end = i + q
            while end < len(words) and words[end] == words[end - q]:
                end += 1
            if end - i >= max(shortest, times * q):
                found.setdefault((i, end - i), q)
            i = end - q + 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def cut(words, runs):
    dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
    return b" ".join(w for i, w in enumerate(words) if i not in dropped)


def test_runs_of_random_words():
    rng = random.Random(7)
    for _ in range(1500):
        texts = []
        for _ in range(rng.randint(1, 4)):
            kinds = rng.choice([1, 2, 3, 6])
            words = [b"%d" % rng.randrange(kinds) for _ in range(rng.randint(0, 40))]
            if words and rng.random() < 0.5:
                words += words[-rng.randint(1, len(words)) :] * rng.randint(1, 5)
            texts.append(words)
        shortest, times = rng.choice([(1, 2), (4, 2), (6, 3), (24, 3)])
        for words, (runs, left) in zip(texts, _search(texts, shortest, times), strict=True):
            want = every_run(words, shortest, times)
            assert [tuple(r.values()) for r in runs] == want
            assert left == cut(words, want)
