"""Wikilink matching and title normalisation.

A link target runs from ``[[`` to the first ``|`` or ``]]``; it may be empty
and may span lines. Matching resumes right after the pipe or closing brackets,
so a link inside an image caption is found and an unclosed ``[[`` swallows the
text up to the next pipe or ``]]``. Comments, ``nowiki`` and templates are not
special: links inside them count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wikilink pattern: group 1 is the target, ended by a pipe or by "]]".
LINK_PATTERN = r"(?s)\[\[(.*?)(\||\]\])"


def normalize_title(c: Column | str) -> Column:
    """Replace every space (U+0020) with ``_``; nothing else changes.

    No trimming, case folding or section stripping, so ``Gamma``, ``gamma``
    and ``Gamma#x`` stay three different titles.
    """
    return F.translate(F.col(c) if isinstance(c, str) else c, " ", "_")


def link_targets(text: Column | str) -> Column:
    """Array of raw link targets in ``text``, in order of occurrence."""
    col = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(col, F.lit(LINK_PATTERN), 1)
