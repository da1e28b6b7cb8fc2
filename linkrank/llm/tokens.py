"""Exact, cached tokenization with public tokenizer files.

Byte-pair encoding works on one pre-token (about a word) at a time, so a text
can be cut wherever its pre-tokenizer cuts and each distinct piece encoded
once. Corpora repeat their words, which makes this several times faster than
encoding every text anew, with the same ids.
"""

from __future__ import annotations

import json
import re
import struct
import unicodedata
from itertools import islice

import numpy as np
import regex

# The split patterns of the two kinds of tokenizer files.
BYTE_LEVEL = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
WORD_LEVEL = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Characters that the regular expression engines class differently; a text
# that has one is encoded in one go.
CONTROL = re.compile(r"[\0\x1c-\x1f\x85]")
# Letters whose lower case has a mark of its own or depends on their place.
ODD_CASE = re.compile("[İΣ]")
# Cached pieces (at most about 300 bytes each) before the cache is cut back to
# those met first, which are the frequent ones. Longer pieces are not cached.
MAX_PIECES, KEPT_PIECES, MAX_LETTERS = 500_000, 150_000, 40

_open: dict[str, CachedTokenizer] = {}


def tokenizer(path: str) -> CachedTokenizer:
    """The tokenizer of ``path``, kept with its cache while the worker lives."""
    if path not in _open:
        _open[path] = CachedTokenizer(path)
    return _open[path]


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in the vocabulary:
    itself if it is printable, else the next free one from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


# Characters met so far that ``long_known`` finds so.
_known: set[str] = set()


def long_known(text: str) -> bool:
    """Whether Unicode has classed all characters as it does now since version
    3.2; the tables of tokenizers and of Python differ in newer ones."""
    if not _known.issuperset(text):
        _known.update(c for c in text if unicodedata.category(c) == unicodedata.ucd_3_2_0.category(c) != "Cn")
        return _known.issuperset(text)
    return True


class CachedTokenizer:
    """Encodes texts to little-endian unsigned 32-bit ids."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as f:
            spec = f.read()
        self._tokenizer = Tokenizer.from_str(spec)
        self._tokenizer.encode_special_tokens = True
        self._model = self._tokenizer.model
        self._lower = json.loads(spec).get("normalizer") is not None
        self._split = regex.compile(WORD_LEVEL if self._lower else BYTE_LEVEL).findall
        self._letters = byte_letters()
        self._pack = [struct.Struct(f"<{n}I").pack for n in range(32)]
        self._ids: dict[str, bytes] = {}

    def _whole(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _chunk(self, chunk: str) -> bytes | None:
        """Ids of a chunk, put together from those of its pre-tokens; None if
        they depend on what stands around it."""
        if not chunk:
            return b""
        if CONTROL.search(chunk) or not self._lower and (chunk == " " or chunk[0] == " " and chunk[1].isspace()):
            return None
        if not chunk.isascii() and not long_known(chunk):
            return self._whole(chunk)
        text = chunk
        if self._lower:
            if ODD_CASE.search(chunk):
                return self._whole(chunk)
            text = unicodedata.normalize("NFC", chunk).lower()
        if text[1:].isalpha() and (text[0].isalpha() or text[0] == " "):
            return self._ids.get(text) or self._piece(text)
        found = []
        for piece in self._split(text):
            ids = self._ids.get(piece)
            if ids is None:
                ids = self._piece(piece)
                if len(piece) <= MAX_LETTERS:
                    self._ids[piece] = ids
            found.append(ids)
        return b"".join(found)

    def _piece(self, piece: str) -> bytes:
        if piece.isascii() and piece[1:].isalpha():
            letters = piece.replace(" ", self._letters[32])
        else:
            letters = piece.encode().decode("latin-1").translate(self._letters)
        tokens = self._model.tokenize(letters)
        return self._pack[len(tokens)](*[t.id for t in tokens]) if len(tokens) < 32 else np.array([t.id for t in tokens], "<u4").tobytes()

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a whole text; a null text counts as empty."""
        if not text:
            return np.empty(0, "<u4")
        if len(self._ids) > MAX_PIECES:
            self._ids = dict(islice(self._ids.items(), KEPT_PIECES))
        ids = self._ids
        # each space starts a pre-token together with the word after it
        if "\0" in text:
            return np.frombuffer(self._whole(text), "<u4")
        chunks = text.split(" ") if self._lower else text.replace(" ", "\0 ").split("\0")
        found = list(map(ids.get, chunks))
        if None in found:
            for i, known in enumerate(found):
                if known is None:
                    chunk = chunks[i]
                    known = ids.get(chunk)
                    if known is None:
                        known = self._chunk(chunk)
                        if known is None:
                            return np.frombuffer(self._whole(text), "<u4")
                        if len(chunk) <= MAX_LETTERS:
                            ids[chunk] = known
                    found[i] = known
        return np.frombuffer(b"".join(found), "<u4")
