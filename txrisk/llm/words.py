"""Vectorised byte access and tokenisation for text columns, without a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from txrisk.llm.arrays import (
    lengths_to_bounds,
    list_column,
    splitmix64,
    ranges,
    sequence_sums,
    mask_to_intervals,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Latin-1 symbols, general punctuation and CJK punctuation.
_WIDE_PUNCTUATION = r"[\x{80}-\x{bf}\x{2000}-\x{206f}\x{3000}-\x{303f}]"
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `texts` and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def binary_column(data: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


@dataclass(frozen=True)
class Words:
    """Word `j` is `data[starts[j]:ends[j]]`, and text `i` has words `bounds[i]:bounds[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Split on ASCII whitespace into the matches of `WORD_PATTERN`, without normalising."""
        data, bounds = _padded_bytes(texts)
        starts, ends = mask_to_intervals((data != 0x20) & (data - 0x09 > 4))
        return cls(data, starts, ends, np.searchsorted(starts, bounds))

    @classmethod
    def normalised(cls, texts: pa.Array) -> "Words":
        """Tokenise into lowercase runs of letters and digits."""
        cleaned = pc.replace_substring_regex(
            pc.utf8_lower(texts), _WIDE_PUNCTUATION, " "
        )
        data, bounds = _padded_bytes(cleaned)
        in_word = (data - ord("a") < 26) | (data - ord("0") < 10) | (data >= 0x80)
        starts, ends = mask_to_intervals(in_word)
        return cls(data, starts, ends, np.searchsorted(starts, bounds))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each full word, computed over 8-byte chunks."""
        uint64_view = np.ndarray(
            max(len(self.data) - 7, 0), "<u8", self.data, strides=1
        )
        lengths = self.ends - self.starts
        head_chunks = (
            uint64_view[self.starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        hashes = splitmix64(lengths + (seed << 32)) ^ head_chunks

        long_words = np.flatnonzero(lengths > 8)
        n_tail_chunks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_tail_chunks)
        offset = 8 * ranges(1, n_tail_chunks)
        byte_masks = _PREFIX_BYTE_MASKS[np.minimum(lengths[word_idx] - offset, 8)]
        tail_chunks = uint64_view[self.starts[word_idx] + offset] & byte_masks
        hashes[long_words] += sequence_sums(
            splitmix64(tail_chunks ^ splitmix64(offset + (seed << 32))),
            lengths_to_bounds(n_tail_chunks),
        )
        return splitmix64(hashes)

    def between(self, first: int, end: int) -> list[bytes]:
        spans = zip(self.starts[first:end].tolist(), self.ends[first:end].tolist())
        return [self.data[start:stop].tobytes() for start, stop in spans]

    def joined(self, mask: np.ndarray | None = None) -> pa.StringArray:
        """Join each text's words with single spaces, keeping only those in `mask` if given."""
        word_idx = np.arange(len(self.starts)) if mask is None else np.flatnonzero(mask)
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        words = binary_column(self.data, offsets).take(2 * word_idx)
        by_text = list_column(np.searchsorted(word_idx, self.bounds), words)
        return pc.binary_join(by_text, pa.scalar(b" ")).view(pa.string())


def _padded_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text with eight spaces to end its last word and keep 64-bit reads in bounds."""
    filled = texts.cast(pa.binary()).fill_null(b"")
    return text_bytes(pc.binary_join_element_wise(filled, b"", b" " * 8))
