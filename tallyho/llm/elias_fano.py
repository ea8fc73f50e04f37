"""Non-decreasing numbers in near-minimal space with direct access to each.

Every number's low bits are stored as they are and its high part as the
distance to the one before, in unary. ``n`` numbers up to ``u`` take about
n * (2 + log2(u / n)) bits. Places of every 256th number lead to the others.
"""

from __future__ import annotations

import struct

import numpy as np

HEAD = struct.Struct("<qqi")
STEP = 256


def encode(values: np.ndarray) -> bytes:
    """Encode non-decreasing integers; the first is kept apart, so they may begin anywhere."""
    values = np.asarray(values, np.int64)
    first = int(values[0]) if len(values) else 0
    rest = (values - first).astype(np.uint64) if len(values) else values.astype(np.uint64)
    width = max(0, (int(rest[-1]) // len(rest)).bit_length() - 1) if len(rest) else 0
    low = (rest[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)
    ones = (rest >> np.uint64(width)).astype(np.int64) + np.arange(len(rest))
    high = np.zeros(int(ones[-1]) + 1 if len(ones) else 0, np.uint8)
    high[ones] = 1
    return HEAD.pack(len(values), first, width) + ones[::STEP].astype("<u4").tobytes() + np.packbits(low.astype(np.uint8)).tobytes() + np.packbits(high).tobytes()


class EliasFano:
    """Reads encoded numbers in place: one with [], all with ``values``."""

    def __init__(self, data: bytes) -> None:
        self.size, self.first, self.width = HEAD.unpack_from(data)
        leads = -(-self.size // STEP)
        self.leads = np.frombuffer(data, "<u4", leads, HEAD.size)
        start = HEAD.size + 4 * leads
        lows = -(-self.size * self.width // 8)
        self.low = np.frombuffer(data, np.uint8, lows, start)
        self.high = np.frombuffer(data, np.uint8, -1, start + lows)

    def __len__(self) -> int:
        return self.size

    def __getitem__(self, k: int) -> int:
        if not 0 <= k < self.size:
            raise IndexError(k)
        lead = int(self.leads[k // STEP])
        stop = int(self.leads[k // STEP + 1]) if k // STEP + 1 < len(self.leads) else 8 * len(self.high)
        bits = np.unpackbits(self.high[lead // 8 : -(-(stop + 1) // 8)])
        place = lead + int(np.flatnonzero(bits[lead % 8 :])[k % STEP])
        begin, end = k * self.width, (k + 1) * self.width
        low = np.unpackbits(self.low[begin // 8 : -(-end // 8)])[begin % 8 : begin % 8 + self.width]
        return self.first + ((place - k) << self.width) + sum(int(bit) << i for i, bit in enumerate(low))

    def values(self) -> np.ndarray:
        places = np.flatnonzero(np.unpackbits(self.high))[: self.size] - np.arange(self.size)
        low = np.unpackbits(self.low)[: self.size * self.width].reshape(self.size, self.width).astype(np.int64)
        return self.first + (places << self.width) + low @ (np.int64(1) << np.arange(self.width, dtype=np.int64))
