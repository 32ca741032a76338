"""Fixed-point encoding of doubles, so running sums can be subtracted without rounding error.

A floating-point running sum would carry rounding error from a key's entire history into every
window, and one very large amount would absorb all later ones. Instead, each double is split into
integer digits (groups of bits) that are summed separately. Each digit is as wide as possible
without overflowing a 64-bit sum over the table. Monetary amounts need two digits, or four in a
table of a trillion rows; only extreme values need more.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# A double has 53 significant bits, with place values in the range [2**-1074, 2**1024).
_PRECISION = 53
_LOWEST_BIT = -1074
_BIT_LIMIT = 1024


@dataclass(frozen=True)
class Digits:
    """Digit layout covering all values in a column. `places` holds each digit's lowest bit."""

    column: str
    places: tuple[int, ...]
    has_infinity: bool

    @staticmethod
    def exponent(column: str) -> Column:
        return F.floor(F.log2(F.abs(column)))

    @classmethod
    def of(cls, column: str, counts_by_exponent: Mapping[int | None, int]) -> "Digits":
        """Build the layout from row counts per `exponent`. The column must have no NaN or -inf."""
        digit_width = 62 - sum(counts_by_exponent.values()).bit_length()
        exponents = counts_by_exponent.keys() - {None}
        # Pad by one bit on each side in case log2 was rounded across an integer boundary.
        bits = {bit for e in exponents for bit in range(e - _PRECISION, e + 2)}
        bit_offsets: list[int] = []
        for bit in sorted(bits.intersection(range(_LOWEST_BIT, _BIT_LIMIT))):
            if not bit_offsets or bit >= bit_offsets[-1] + digit_width:
                bit_offsets.append(bit)
        return cls(column, tuple(bit_offsets), any(e > _BIT_LIMIT for e in exponents))

    def split_sql(self) -> list[str]:
        """Return one SQL expression per digit, plus a trailing infinity flag if needed."""
        is_infinite = f"{self.column} = double('inf')"
        value = (
            f"IF({is_infinite}, 0D, {self.column})"
            if self.has_infinity
            else self.column
        )
        remainders = [
            f"{value} % {2.0**next_offset!r}D" for next_offset in self.places[1:]
        ] + [value]
        digits = [
            f"bigint({remainder} / {2.0**offset!r}D)"
            for remainder, offset in zip(remainders, self.places)
        ]
        return [*digits, f"bigint({is_infinite})"] if self.has_infinity else digits

    def join_sql(self, digit_sums: Sequence[str]) -> str:
        """Return SQL that reconstructs the total from the per-digit sum expressions."""
        terms = [
            f"{digit_sum} * {2.0**offset!r}D"
            for digit_sum, offset in zip(digit_sums, self.places)
        ]
        total = " + ".join(terms) or "0D"
        return (
            f"IF({digit_sums[-1]} > 0, double('inf'), {total})"
            if self.has_infinity
            else total
        )
