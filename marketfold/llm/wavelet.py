"""A wavelet matrix: a sequence of token ids as bit-planes that can be searched in place.

The top plane holds the highest bit of every id; each further plane holds the next bit, after the ids
with a 0 in the plane above were moved, in order, before those with a 1.
"""

from __future__ import annotations

import json
import struct

import numpy as np
import zstandard

MAGIC = b"WVM1"


def write_shard(doc_ids: np.ndarray, ends: np.ndarray, ids: np.ndarray) -> bytes:
    """File of one shard: a header, then the documents and the planes, each a Zstandard frame.

    ``doc_ids`` and ``ends`` give the documents in order and where each ends among ``ids``.
    """
    levels = max(1, int(ids.max(initial=0)).bit_length())
    values = ids.astype(np.uint16 if levels <= 16 else np.uint32)
    pack = zstandard.ZstdCompressor(level=1).compress
    frames, zeros = [pack(doc_ids.astype("<i8").tobytes()), pack(ends.astype("<i8").tobytes())], []
    for level in reversed(range(levels)):
        ones = (values >> level & 1).astype(bool)
        low = values[~ones]
        zeros.append(len(low))
        frames.append(pack(np.packbits(ones).tobytes()))
        values = np.concatenate([low, values[ones]])
    header = json.dumps({"tokens": len(ids), "zeros": zeros, "frames": [len(f) for f in frames]}).encode()
    return b"".join([MAGIC, struct.pack("<I", len(header)), header, *frames])


class TokenShard:
    """Reads a shard file; planes are unpacked when they are first needed."""

    def __init__(self, data: bytes):
        if data[:4] != MAGIC:
            raise ValueError("not a token shard")
        size = struct.unpack("<I", data[4:8])[0]
        header = json.loads(data[8: 8 + size])
        bounds = np.cumsum([8 + size, *header["frames"]])
        if bounds[-1] != len(data):
            raise ValueError(f"token shard has {len(data)} bytes, not {bounds[-1]}")
        self._frames = [data[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
        self.tokens, self.zeros = header["tokens"], header["zeros"]
        self.levels = len(self.zeros)
        self.doc_ids, self.ends = (np.frombuffer(self._frame(i), "<i8") for i in (0, 1))
        self._ones: dict[int, np.ndarray] = {}

    def _frame(self, i: int) -> bytes:
        return zstandard.ZstdDecompressor().decompress(self._frames[i])

    def plane(self, level: int) -> np.ndarray:
        """Bits of one plane, the top one first, as booleans."""
        return np.unpackbits(np.frombuffer(self._frame(2 + level), np.uint8), count=self.tokens).view(bool)

    def ones_before(self, level: int) -> np.ndarray:
        """Rank directory of a plane: the ones before each position."""
        if level not in self._ones:
            self._ones[level] = np.concatenate([[0], np.cumsum(self.plane(level), dtype=np.int64)])
        return self._ones[level]

    def access(self, position: int) -> int:
        """The token id at a position."""
        token = 0
        for level in range(self.levels):
            ones = self.ones_before(level)
            bit = int(ones[position + 1] - ones[position])
            token = token * 2 + bit
            position = int(self.zeros[level] + ones[position] if bit else position - ones[position])
        return token

    def _span(self, token: int, before: int) -> tuple[int, int]:
        """Where the copies of a token before a position lie in the last order."""
        if token >> self.levels:
            return 0, 0
        first, last = 0, before
        for level in range(self.levels):
            ones = self.ones_before(level)
            if token >> self.levels - 1 - level & 1:
                first, last = self.zeros[level] + int(ones[first]), self.zeros[level] + int(ones[last])
            else:
                first, last = first - int(ones[first]), last - int(ones[last])
        return first, last

    def count(self, token: int, before: int | None = None) -> int:
        """How often a token occurs before a position, or at all."""
        first, last = self._span(token, self.tokens if before is None else before)
        return last - first

    def occurrences(self, token: int) -> np.ndarray:
        """All positions of a token, in order: selected upwards, plane by plane."""
        first, last = self._span(token, self.tokens)
        found = np.arange(first, last)
        for level in reversed(range(self.levels)):
            if len(found) and token >> self.levels - 1 - level & 1:
                found = np.flatnonzero(self.plane(level))[found - self.zeros[level]]
            elif len(found):
                found = np.flatnonzero(~self.plane(level))[found]
        return found

    def decode(self) -> np.ndarray:
        """All token ids in order."""
        values = np.zeros(self.tokens, np.uint16 if self.levels <= 16 else np.uint32)
        for level in reversed(range(self.levels)):
            ones, above = self.plane(level), np.empty_like(values)
            above[~ones] = values[: self.zeros[level]]
            above[ones] = values[self.zeros[level]:] | values.dtype.type(1 << self.levels - 1 - level)
            values = above
        return values.astype("<u4")
