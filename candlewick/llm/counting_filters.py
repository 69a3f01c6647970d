"""Lossless counters of packed word-id sequences: counting quotient filters.

A sequence of up to four word ids is packed into two halves of equal width. An
invertible permutation of the packed value spreads the sequences evenly. Its
top bits are the quotient, all other bits the remainder; since the whole
remainder is kept, nothing is lost and two sequences never share a counter. A
filter stores its entries sorted, so it needs no quotients: one bit string says
how many entries each quotient has. Filters over the same range merge like
sorted lists.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Odd 64-bit multipliers of the permutation's three steps.
MIXERS = tuple(np.uint64(m) for m in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))


@dataclass(frozen=True)
class Packing:
    """Word ids of ``bits`` bits, packed two to a half and permuted."""

    bits: int

    def __post_init__(self):
        if not 1 <= self.bits <= 32:
            raise ValueError("word ids must have 1 to 32 bits")

    @property
    def half(self) -> int:
        return 2 * self.bits

    def _mix(self, values: np.ndarray, mixer: np.uint64) -> np.ndarray:
        mixed = (values + np.uint64(1)) * mixer
        mixed ^= mixed >> np.uint64(32)
        return (mixed * mixer) >> np.uint64(64 - self.half)

    def permute(self, ids: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Both halves of the permuted sequences; ``ids`` has four arrays, with 0
        where a sequence is shorter."""
        a, b, c, d = (part.astype(np.uint64) for part in ids)
        high, low = a << np.uint64(self.bits) | b, c << np.uint64(self.bits) | d
        high ^= self._mix(low, MIXERS[0])
        low ^= self._mix(high, MIXERS[1])
        high ^= self._mix(low, MIXERS[2])
        return high, low

    def restore(self, high: np.ndarray, low: np.ndarray) -> list[np.ndarray]:
        """The four arrays of ids that ``permute`` got."""
        high = high ^ self._mix(low, MIXERS[2])
        low = low ^ self._mix(high, MIXERS[1])
        high = high ^ self._mix(low, MIXERS[0])
        mask, bits = np.uint64((1 << self.bits) - 1), np.uint64(self.bits)
        return [part.astype(np.int64) for part in (high >> bits, high & mask, low >> bits, low & mask)]


def _sorted_order(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Order of the rows by ``high``, then ``low``.

    Plain numbers sort many times faster than rows. The leading bits of ``high``
    are therefore sorted with the row number behind them, and the few runs that
    need the other bits are put right afterwards."""
    n = len(high)
    place = np.uint64(max(1, n.bit_length()))
    cut = np.uint64(max(0, int(high.max(initial=0)).bit_length() + int(place) - 64))
    both = np.sort((high >> cut) << place | np.arange(n, dtype=np.uint64))
    order, lead = (both & np.uint64((1 << int(place)) - 1)).astype(np.int64), both >> place
    high, low = high[order], low[order]
    same = lead[1:] == lead[:-1]
    wrong = same & ((high[1:] < high[:-1]) | ((high[1:] == high[:-1]) & (low[1:] < low[:-1])))
    if wrong.any():
        run = np.concatenate([[0], np.cumsum(~same)])
        again = np.zeros(run[-1] + 1, bool)
        again[run[1:][wrong]] = True
        rows = np.flatnonzero(again[run])
        order[rows] = order[rows][np.lexsort((low[rows], high[rows]))]
    return order


def count_sorted(high: np.ndarray, low: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Distinct permuted sequences in ascending order and their total counts."""
    order = _sorted_order(high, low)
    high, low = high[order], low[order]
    new = np.ones(len(high), bool)
    new[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
    first = np.flatnonzero(new)
    totals = (np.diff(first, append=len(high)) if counts is None
              else np.add.reduceat(counts[order], first) if len(first) else counts)
    return high[first], low[first], totals.astype(np.int64)


def _as_bytes(values: np.ndarray, bits: int) -> bytes:
    """The lowest ``bits`` bits of each value, in whole bytes."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :-(-bits // 8)].tobytes()


def _from_bytes(data: bytes, n: int, bits: int) -> np.ndarray:
    wide = np.zeros((n, 8), np.uint8)
    width = -(-bits // 8)
    wide[:, :width] = np.frombuffer(data, np.uint8).reshape(n, width)
    return wide.view("<u8").ravel()


@dataclass(frozen=True)
class CountingFilter:
    """Counters of the sequences whose permuted value starts with the
    ``range_bits`` bits of ``number``."""

    n: int
    quotient_bits: int
    slots: bytes
    remainders: bytes
    counts: bytes
    large_counts: list[int]

    @classmethod
    def build(cls, packing: Packing, range_bits: int, high: np.ndarray, low: np.ndarray,
              counts: np.ndarray) -> CountingFilter:
        """From distinct sorted sequences of one range and their counts."""
        n = len(high)
        free = packing.half - range_bits
        quotient_bits = min(free, max(0, n.bit_length() - 1))
        rest = free - quotient_bits
        inside = high & np.uint64((1 << free) - 1)
        quotients = (inside >> np.uint64(rest)).astype(np.int64) if rest < 64 else np.zeros(n, np.int64)
        # A one for each entry and a zero after each quotient's last.
        slots = np.zeros(n + (1 << quotient_bits), np.uint8)
        slots[np.arange(n) + quotients] = 1
        remainders = _as_bytes(inside & np.uint64((1 << rest) - 1), rest) + _as_bytes(low, packing.half)
        # Counts below 255 take a byte, the others are listed.
        return cls(n, quotient_bits, np.packbits(slots).tobytes(), remainders,
                   np.minimum(counts, 255).astype(np.uint8).tobytes(), counts[counts >= 255].tolist())

    def entries(self, packing: Packing, range_bits: int, number: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The permuted sequences, sorted, and their counts."""
        rest = packing.half - range_bits - self.quotient_bits
        slots = np.unpackbits(np.frombuffer(self.slots, np.uint8), count=self.n + (1 << self.quotient_bits))
        quotients = (np.flatnonzero(slots) - np.arange(self.n)).astype(np.uint64)
        split = self.n * -(-rest // 8)
        high = _from_bytes(self.remainders[:split], self.n, rest)
        if rest < 64:
            high |= quotients << np.uint64(rest)
        if range_bits:
            high |= np.uint64(number) << np.uint64(packing.half - range_bits)
        counts = np.frombuffer(self.counts, np.uint8).astype(np.int64)
        counts[counts == 255] = self.large_counts
        return high, _from_bytes(self.remainders[split:], self.n, packing.half), counts


def merge_filters(filters: list[CountingFilter], packing: Packing, range_bits: int,
                  number: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The entries of filters over the same range as one sorted list, counts added."""
    parts = [f.entries(packing, range_bits, number) for f in filters]
    return count_sorted(*(np.concatenate(column) for column in zip(*parts)))
