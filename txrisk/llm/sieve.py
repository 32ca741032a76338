"""Duplicate detection for large numbers of hash keys across a corpus.

A document produces a key every few words, and most keys are unique. The overhead of one row per key
would far exceed the key itself, so entries are shuffled as arrays, one row per block and bucket.

Keys duplicated within a block are resolved map-side. Their entries are bucketed by document and
only one sentinel entry is bucketed by key, so hot keys do not cause skew.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from txrisk.llm.arrays import change_mask, group_bounds, list_column, splitmix64
from txrisk.llm.corpus import map_batches, text_slices

BLOCK_ENTRIES = 400_000

_PACKED_SCHEMA = "bucket int, key array<long>, doc_id array<long>, mark array<long>"
_SETTLED = 0
_WITNESS = -1


class Entries(NamedTuple):
    """Three parallel int64 arrays. `mark` is a non-negative payload returned to the caller."""

    key: np.ndarray
    doc_id: np.ndarray
    mark: np.ndarray

    def take(self, indexer: np.ndarray) -> "Entries":
        return Entries(*(values[indexer] for values in self))


def find_duplicate_key_marks(
    texts: DataFrame,
    extract_entries: Callable[[pa.RecordBatch], Entries],
    expected_entries: int,
) -> DataFrame:
    """Return `doc_id` and the `marks` of that document's entries whose key is not globally unique.

    Documents with no such entries are omitted. `expected_entries` is only used to size the buckets.
    A retried task must read its `texts` in the same order, which holds for a materialised table.
    """
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = n_partitions * (1 + expected_entries // (n_partitions * BLOCK_ENTRIES))

    def partition_entries(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in _batch_entries(map(extract_entries, text_slices(batches))):
            block, is_first, is_repeated = _sort_by_key(block)
            local_duplicates = block.take(is_repeated)
            local_duplicates.key[:] = _SETTLED
            block.mark[is_repeated] = _WITNESS
            distinct = block.take(is_first)
            yield _pack_entries(local_duplicates, local_duplicates.doc_id, n_buckets)
            yield _pack_entries(distinct, distinct.key, n_buckets)

    def select_duplicates(bucket: pa.Table) -> pa.Table:
        entries, _, is_repeated = _sort_by_key(_unpack_entries(bucket))
        is_duplicate = is_repeated | (entries.key == _SETTLED)
        duplicates = entries.take(is_duplicate & (entries.mark != _WITNESS))
        duplicates.key[:] = _SETTLED
        return pa.table(_pack_entries(duplicates, duplicates.doc_id, n_buckets))

    def group_by_document(bucket: pa.Table) -> pa.Table:
        entries = _unpack_entries(bucket)
        entries = entries.take(np.argsort(entries.doc_id))
        bounds = group_bounds(entries.doc_id)
        marks = list_column(bounds, entries.mark)
        return pa.table({"doc_id": entries.doc_id[bounds[:-1]], "marks": marks})

    def apply_per_bucket(packed: DataFrame, func: Callable, schema: str) -> DataFrame:
        buckets = packed.repartitionById(n_partitions, "bucket").groupBy("bucket")
        return buckets.applyInArrow(func, schema)

    duplicates = apply_per_bucket(
        map_batches(texts, partition_entries, _PACKED_SCHEMA),
        select_duplicates,
        _PACKED_SCHEMA,
    )
    return apply_per_bucket(
        duplicates, group_by_document, "doc_id long, marks array<long>"
    )


def _batch_entries(chunks: Iterable[Entries]) -> Iterator[Entries]:
    buffer, n_buffered = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        n_buffered += len(chunk.key)
        if n_buffered >= BLOCK_ENTRIES:
            yield Entries(*map(np.concatenate, zip(*buffer)))
            buffer, n_buffered = [], 0
    if n_buffered:
        yield Entries(*map(np.concatenate, zip(*buffer)))


def _sort_by_key(entries: Entries) -> tuple[Entries, np.ndarray, np.ndarray]:
    """Return the entries sorted by key, with masks for each key's first entry and for repeated keys."""
    entries = entries.take(np.argsort(entries.key))
    is_first = change_mask(entries.key)
    return entries, is_first, ~(is_first & np.roll(is_first, -1))


def _pack_entries(
    entries: Entries, bucket_keys: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    buckets = (splitmix64(bucket_keys) % n_buckets).astype(
        np.min_scalar_type(n_buckets)
    )
    order = np.argsort(buckets, kind="stable")
    buckets = buckets[order].astype(np.int32)
    bounds = group_bounds(buckets)
    columns = [list_column(bounds, values) for values in entries.take(order)]
    return pa.record_batch(
        [buckets[bounds[:-1]], *columns], ["bucket", *Entries._fields]
    )


def _unpack_entries(bucket: pa.Table) -> Entries:
    columns = (bucket[name].combine_chunks() for name in Entries._fields)
    return Entries(*(column.flatten().to_numpy() for column in columns))
