"""A wavelet matrix over token ids, in numpy.

The ids are stored as bit-planes, highest bit first. After each plane the
sequence is split stably into the ids with bit 0 and those with bit 1, so one
token's occurrences end up side by side. Each plane keeps its number of zeros
and a directory of how many ones lie before every block of 512 bits, which
makes rank and select a look-up plus a count inside one block.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BLOCK = 512


@dataclass
class Plane:
    """One bit-plane: packed bits, ones before each block, number of zeros."""

    bits: np.ndarray
    ones_before: np.ndarray
    zeros: int

    @classmethod
    def of(cls, bits: np.ndarray) -> Plane:
        packed = np.packbits(bits, bitorder="little")
        packed = np.concatenate([packed, np.zeros(-len(packed) % (BLOCK // 8), np.uint8)])
        ones = np.bitwise_count(packed.reshape(-1, BLOCK // 8)).sum(axis=1, dtype=np.uint32)
        before = np.concatenate([[0], np.cumsum(ones)]).astype(np.uint32)
        return cls(packed, before, int(len(bits) - before[-1]))

    def bit(self, i: int) -> int:
        return int(self.bits[i >> 3] >> (i & 7)) & 1

    def rank(self, bit: int, i: int) -> int:
        """How many of the first ``i`` bits equal ``bit``."""
        block = i // BLOCK
        inside = self.bits[block * BLOCK // 8 : (i + 7) // 8]
        ones = int(self.ones_before[block]) + int(
            np.unpackbits(inside, bitorder="little", count=i - block * BLOCK).sum()
        )
        return ones if bit else i - ones

    def select(self, bit: int, nth: np.ndarray) -> np.ndarray:
        """Positions of the ``nth`` (from 0) bits that equal ``bit``."""
        blocks = np.arange(len(self.ones_before), dtype=np.int64)
        before = self.ones_before if bit else blocks * BLOCK - self.ones_before
        at = np.searchsorted(before, nth, side="right") - 1
        inside = np.unpackbits(self.bits.reshape(-1, BLOCK // 8)[at], axis=1, bitorder="little") == bit
        wanted = (nth - before[at] + 1)[:, None]
        return at * BLOCK + np.argmax(np.cumsum(inside, axis=1) == wanted, axis=1)


class WaveletMatrix:
    """Access, counting and occurrence look-up over one shard's token ids."""

    def __init__(self, size: int, planes: list[Plane]):
        self.size, self.planes = size, planes

    @classmethod
    def of(cls, ids: np.ndarray, levels: int) -> WaveletMatrix:
        planes, rest = [], np.asarray(ids).astype(np.uint16 if levels <= 16 else np.uint32)
        for level in range(levels - 1, -1, -1):
            ones = (rest & rest.dtype.type(1 << level)).astype(bool)
            planes.append(Plane.of(ones))
            rest = np.concatenate([np.compress(~ones, rest), np.compress(ones, rest)])
        return cls(len(ids), planes)

    def decode(self) -> np.ndarray:
        """All ids, by undoing the stable splits from the last plane up."""
        ids = np.zeros(self.size, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for level, plane in enumerate(reversed(self.planes)):
            ones = np.unpackbits(plane.bits, bitorder="little", count=self.size).view(bool)
            up = np.empty_like(ids)
            up[np.flatnonzero(~ones)] = ids[: plane.zeros]
            up[np.flatnonzero(ones)] = ids[plane.zeros :] | ids.dtype.type(1 << level)
            ids = up
        return ids.astype("<u4")

    def access(self, i: int) -> int:
        """The id at position ``i``."""
        found = 0
        for plane in self.planes:
            bit = plane.bit(i)
            i = plane.rank(bit, i) + bit * plane.zeros
            found = found * 2 + bit
        return found

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the token's occurrences before ``end`` lie after the last plane."""
        if token < 0 or token >> len(self.planes):
            return 0, 0
        first = 0
        for level, plane in enumerate(self.planes):
            bit = token >> (len(self.planes) - 1 - level) & 1
            first = plane.rank(bit, first) + bit * plane.zeros
            end = plane.rank(bit, end) + bit * plane.zeros
        return first, end

    def rank(self, token: int, end: int | None = None) -> int:
        """How often ``token`` occurs before position ``end`` (default: in all)."""
        first, last = self._range(token, self.size if end is None else end)
        return last - first

    def occurrences(self, token: int) -> np.ndarray:
        """Every position that holds ``token``, ascending."""
        at = np.arange(*self._range(token, self.size), dtype=np.int64)
        for level, plane in enumerate(reversed(self.planes)):
            if not len(at):
                break
            bit = token >> level & 1
            at = plane.select(bit, at - bit * plane.zeros)
        return at
