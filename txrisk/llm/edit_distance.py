"""Approximate sequence matching using the bit-parallel algorithm of Myers (1999)."""

from collections.abc import Hashable, Iterable, Sequence


class Pattern:
    """A non-empty search pattern. Bitmasks are Python integers, so its length is unbounded."""

    def __init__(self, symbols: Sequence[Hashable]):
        self.length = len(symbols)
        self._places: dict[Hashable, int] = {}
        for position, symbol in enumerate(symbols):
            self._places[symbol] = self._places.get(symbol, 0) | 1 << position

    def closest(self, text: Iterable[Hashable]) -> tuple[int, int]:
        """Return the edit distance and end offset of the first best-matching substring of `text`.

        Each column of the dynamic programming table is stored as two bit vectors: its positive
        and negative vertical deltas.
        """
        mask = (1 << self.length) - 1
        high_bit = 1 << (self.length - 1)
        vert_pos, vert_neg = mask, 0
        distance, best = self.length, (self.length, 0)
        for end, symbol in enumerate(text, start=1):
            matches = self._places.get(symbol, 0)
            diag_zero = (
                (((matches & vert_pos) + vert_pos) ^ vert_pos) | matches | vert_neg
            )
            horiz_pos = vert_neg | ~(diag_zero | vert_pos)
            horiz_neg = diag_zero & vert_pos
            if horiz_pos & high_bit:
                distance += 1
            elif horiz_neg & high_bit:
                distance -= 1
                best = min(best, (distance, end))
            vert_neg = diag_zero & (horiz_pos << 1) & mask
            vert_pos = ((horiz_neg << 1) | ~(diag_zero | (horiz_pos << 1))) & mask
        return best
