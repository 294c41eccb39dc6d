"""Find which of a document's fingerprints occur elsewhere in the corpus.

A corpus has about as many fingerprints as words, and most occur once. Shuffling one row per fingerprint would write
several times the corpus size, so they are packed into binary messages. Documents are hash-partitioned into blocks, each
block pre-aggregates its fingerprints and sends the partial counts to their hash ranges, and each range responds with
the fingerprints found in more than one document. Even a fingerprint in every document costs only one record per block.

Fingerprints are truncated before the shuffle. Colliding fingerprints are counted together, so a count may be too high
but never too low, and equal fingerprints always get the same result.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, zeroifnull

from ordertide.llm.arrays import binary_search, parent_indices, find_run_bounds
from ordertide.llm.corpus import DOC_KEY
from ordertide.llm.texts import rebatch_by_size
from ordertide.sources.scratch import materialize

BLOCK_BYTES = 8 * 2**20
MESSAGE_SCHEMA = "receiver int, sender int, records binary"
_BUCKETS_PER_BLOCK = 2**16
_LOCAL_COUNT_DTYPE = np.dtype([("key", "<u4"), ("count", "<u4"), ("home", "<u2")])
_GLOBAL_COUNT_DTYPE = np.dtype([("key", "<u4"), ("count", "<i8"), ("home", "<i8")])

Fingerprinter = Callable[[pa.Array], list[np.ndarray]]


class SharedFingerprints:
    """Lookup table of one block's fingerprints that occur in more than one document in the corpus."""

    def __init__(self, global_counts: pa.Table, n_blocks: int):
        range_ids, records = unpack_messages(global_counts, _GLOBAL_COUNT_DTYPE)
        slots = range_ids.astype(np.uint64) << np.uint64(32) | records["key"]
        order = np.argsort(slots)
        self._slots = slots[order]
        self._records = records[order]
        self._n_blocks = n_blocks

    def look_up(
        self, fingerprints: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices of the shared fingerprints, their document frequencies and their bucket ids.

        The bucket id (`home`) is a grouping key derived from the first document containing the fingerprint. Adjacent
        fingerprints of a duplicated text have the same first document, so nearly all of them map to the same bucket.
        """
        is_shared, indices = binary_search(
            self._slots, _slots(fingerprints, self._n_blocks)
        )
        return (
            np.flatnonzero(is_shared),
            self._records["count"][indices],
            self._records["home"][indices],
        )


def map_with_fingerprint_counts(
    texts: DataFrame,
    fingerprint_fn: Fingerprinter,
    block_fn: Callable[[pa.Table, SharedFingerprints], pa.Table],
    schema: str,
) -> DataFrame:
    """Count fingerprints across all keyed texts, then apply `block_fn` to each block and its shared fingerprints.

    `fingerprint_fn` returns distinct 64-bit hashes per text. Rows are deduplicated, so each document is counted and
    processed once.
    """
    n_bytes = texts.agg(zeroifnull(F.sum(octet_length("text")))).first()[0]
    n_blocks = max(
        math.ceil(n_bytes / BLOCK_BYTES),
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    partitioned_df = _repartition_by_group(
        texts.withColumn("block", pmod(F.hash(*DOC_KEY), lit(n_blocks))),
        "block",
        n_blocks,
    )
    blocks = partitioned_df.dropDuplicates(["block", *DOC_KEY]).groupBy("block")

    def count_block(block: pa.Table) -> pa.Table:
        return _count_block_fingerprints(block, fingerprint_fn, n_blocks)

    def process_block(block: pa.Table, global_counts: pa.Table) -> pa.Table:
        return block_fn(block, SharedFingerprints(global_counts, n_blocks))

    global_counts = materialize(
        map_groups(
            blocks.applyInArrow(count_block, MESSAGE_SCHEMA),
            "receiver",
            n_blocks,
            _aggregate_counts,
            MESSAGE_SCHEMA,
        )
    )
    return blocks.cogroup(
        _repartition_by_group(global_counts, "receiver", n_blocks).groupBy("receiver")
    ).applyInArrow(process_block, schema)


def map_groups(
    df: DataFrame,
    group_col: str,
    n_groups: int,
    group_fn: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `group_fn` to each group, spreading groups evenly across tasks. `group_col` holds ids below `n_groups`."""

    def process_group(group: pa.Table) -> pa.Table:
        return group_fn(group)

    return (
        _repartition_by_group(df, group_col, n_groups)
        .groupBy(group_col)
        .applyInArrow(process_group, schema)
    )


def pack_messages(records: np.ndarray, receivers: np.ndarray, sender: int) -> pa.Table:
    """Serialize records into one `MESSAGE_SCHEMA` row per receiver, preserving their order.

    Records are byte-transposed so that repetitive fields compress to almost nothing.
    """
    order = np.argsort(receivers, kind="stable")
    starts, ends = find_run_bounds(receivers[order])
    record_bytes = (
        records.view(np.uint8).reshape(-1, records.itemsize).take(order, axis=0)
    )
    payloads = [record_bytes[start:end].T.tobytes() for start, end in zip(starts, ends)]
    return pa.table(
        {
            "receiver": receivers[order[starts]].astype(np.int32),
            "sender": np.full(len(payloads), sender, np.int32),
            "records": pa.array(payloads, pa.binary()),
        }
    )


def unpack_messages(
    messages: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize messages into parallel arrays of senders and records, in message order."""
    payloads = messages["records"].to_pylist()
    chunks = [
        np.frombuffer(payload, np.uint8).reshape(dtype.itemsize, -1).T
        for payload in payloads
    ]
    records = np.ascontiguousarray(
        np.concatenate([np.empty((0, dtype.itemsize), np.uint8), *chunks])
    )
    senders = messages["sender"].to_numpy()[
        parent_indices(np.array([len(chunk) for chunk in chunks], np.int64))
    ]
    return senders, records.reshape(-1).view(dtype)


def _repartition_by_group(df: DataFrame, group_col: str, n_groups: int) -> DataFrame:
    return df.repartitionById(
        min(n_groups, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))),
        group_col,
    )


def _slots(fingerprints: np.ndarray, n_ranges: int) -> np.ndarray:
    """Map fingerprints to hash slots: the range id in the high 32 bits, the key within that range in the low 32."""
    return fingerprints % np.uint64(n_ranges << 32)


def _count_block_fingerprints(
    block: pa.Table, fingerprint_fn: Fingerprinter, n_blocks: int
) -> pa.Table:
    fingerprint_sets = [
        hashes
        for batch in rebatch_by_size(block.to_batches())
        for hashes in fingerprint_fn(batch["text"])
    ]
    bucket_ids = np.repeat(
        np.arange(len(fingerprint_sets)).astype(np.uint16),
        [len(hashes) for hashes in fingerprint_sets],
    )
    slots = _slots(np.concatenate(fingerprint_sets), n_blocks)
    order = np.argsort(slots)
    starts, ends = find_run_bounds(slots[order])
    slots = slots[order[starts]]
    bucket_ids = np.minimum.reduceat(bucket_ids[order], starts)
    records = np.rec.fromarrays(
        [slots, ends - starts, bucket_ids], dtype=_LOCAL_COUNT_DTYPE
    )
    return pack_messages(records, slots >> 32, block["block"][0].as_py())


def _aggregate_counts(tallies: pa.Table) -> pa.Table:
    block_ids, records = unpack_messages(tallies, _LOCAL_COUNT_DTYPE)
    order = np.argsort(records["key"])
    keys = records["key"][order]
    block_ids = block_ids[order].astype(np.int64)
    starts, ends = find_run_bounds(keys)
    counts = np.add.reduceat(records["count"][order], starts, dtype=np.int64)
    bucket_ids = np.minimum.reduceat(
        block_ids * _BUCKETS_PER_BLOCK + records["home"][order], starts
    )
    key_indices = parent_indices(ends - starts)
    shared_indices = np.flatnonzero(counts[key_indices] > 1)
    global_counts = np.rec.fromarrays(
        [
            keys[shared_indices],
            counts[key_indices[shared_indices]],
            bucket_ids[key_indices[shared_indices]],
        ],
        dtype=_GLOBAL_COUNT_DTYPE,
    )
    return pack_messages(
        global_counts, block_ids[shared_indices], tallies["receiver"][0].as_py()
    )
