"""Read and write token ids as Arrow stream files, packed into fixed-length sequences for a training data loader.

A token folder contains:

- `sequences/*.arrows`: record batches with two fixed-size-list columns, `input_ids` and `attention_mask`. Documents
  are packed contiguously; only a file's last sequence is padded, as marked by its mask. All batches but the last have
  the same number of rows, so a memory-mapped file gives zero-copy, constant-time access to any sequence;
- `documents/*.arrows`: the `doc_id` and `n_tokens` of each document in the sequence file of the same name;
- `manifest`: a Parquet table that lists the files in order, with the starting token offset of each.

Every task attempt writes to a unique file name, and the manifest, which is written last, lists only the attempts that
Spark accepted. Orphaned files from a lost executor are therefore never read.
"""

import os
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from ordertide.llm.arrays import binary_search, concat_ranges
from ordertide.llm.corpus import select_keyed_texts
from ordertide.llm.texts import rebatch_by_size, split_by_bounds
from ordertide.operators.ordered import running
from ordertide.sources import files
from ordertide.sources.jsonl import resolve_arrow_file_system
from ordertide.sources.scratch import materialize, short_lived_scratch

_TOKENS_PER_BATCH = 2**19
_ENCODE_BYTES = 2**22
_CACHE_BYTES = 2**25
_BYTES_PER_CALL, _WORDS_PER_CALL = 2**16, 256
_MARKER = "`"
_FILE_SCHEMA = "part int, name string, n_docs long, n_tokens long"
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids_crc32 long"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    *,
    sequence_length: int = 2048,
    word_by_word: bool = False,
) -> DataFrame:
    """Tokenize every text, append `end_id`, and write the ids in ascending `doc_id` order to a new folder.

    Returns the manifest. `tokenizer_path` is a `tokenizers` JSON file on the driver; no special tokens are added and
    nothing is truncated. A null or empty text produces only `end_id`. Null document ids sort last, ties are broken by
    a hash of the text, and duplicate rows are preserved. Other columns are ignored, and an empty input produces an
    empty manifest.

    If the tokenizer discards whitespace and never uses context across it, `word_by_word` produces the same ids several
    times faster by encoding each distinct word once.
    """
    spark = docs.sparkSession
    if sequence_length < 1 or end_id < 0:
        raise ValueError("sequence_length must be positive, and end_id not negative")
    if files.exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds token files")
    tokenizer_broadcast = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )
    for subfolder in ("sequences", "documents"):
        files.make_folder(spark, f"{folder}/{subfolder}")
    write_partition = partial(
        _write_part,
        folder=files.qualify_path(spark, folder),
        shared=tokenizer_broadcast,
        end_id=end_id,
        length=sequence_length,
        word_by_word=word_by_word,
    )
    sort_keys = col("doc_id").asc_nulls_last(), col("variant")
    texts = select_keyed_texts(docs, col("doc_id").cast("long")).drop("id")
    with short_lived_scratch(spark):
        file_stats = materialize(
            texts.repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .mapInArrow(write_partition, _FILE_SCHEMA)
        )
        running_totals = running(
            file_stats, [], ["part"], sums={"start": col("n_tokens")}
        )
        running_totals.withColumn(
            "start", col("start") - col("n_tokens")
        ).write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file's partition id (`part`), `name`, `n_docs`, `n_tokens` and global token offset (`start`)."""
    return spark.read.schema(f"{_FILE_SCHEMA}, start long").parquet(
        f"{folder}/manifest"
    )


def read_token_files(
    spark: SparkSession, folder: str, with_ids: bool = True
) -> DataFrame:
    """Read each document's `doc_id`, global token offset (`start`), `n_tokens` and, optionally, `ids`.

    `ids_crc32` is the CRC-32 of the ids as little-endian unsigned 32-bit integers, and can be used to compare copies.
    """
    manifest = read_manifest(spark, folder)
    read_partition = partial(
        _read_parts, folder=files.qualify_path(spark, folder), with_ids=with_ids
    )
    one_file_per_task = manifest.repartitionById(max(manifest.count(), 1), "part")
    return one_file_per_task.mapInArrow(
        read_partition,
        f"{_DOCUMENT_SCHEMA}, ids array<int>" if with_ids else _DOCUMENT_SCHEMA,
    )


class SequenceFile:
    """Random-access reader for a local sequence file. Returned ids are zero-copy views of the memory-mapped file."""

    def __init__(self, path: str):
        self._batches = list(pa.ipc.open_stream(pa.memory_map(path)))

    def __len__(self) -> int:
        return (len(self._batches) - 1) * len(self._batches[0]) + len(self._batches[-1])

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and its attention mask, which is false at padded positions."""
        batch_idx, row_idx = divmod(range(len(self))[index], len(self._batches[0]))
        batch = self._batches[batch_idx]
        return (
            batch["input_ids"][row_idx].values.to_numpy(),
            batch["attention_mask"][row_idx].values,
        )


class _Encoder:
    """Encodes texts into a flat array of token ids and a token count per text."""

    def __init__(self, definition: str, end_id: int):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.id_type = (
            np.uint16
            if max(end_id, *self._tokenizer.get_vocab().values()) < 2**16
            else np.uint32
        )
        marker_ids = self._tokenizer.encode(_MARKER, add_special_tokens=False).ids
        self._mark_id = marker_ids[0] if len(marker_ids) == 1 else -1
        self._forget_words()

    def whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = [np.empty(0, self.id_type)], []
        for batch in rebatch_by_size(
            [pa.record_batch({"text": texts})], _BYTES_PER_CALL
        ):
            encodings = self._tokenizer.encode_batch_fast(
                batch["text"].to_pylist(), add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encodings]
            counts += map(len, id_lists)
            ids.append(np.fromiter(chain.from_iterable(id_lists), self.id_type))
        return np.concatenate(ids), np.array(counts, np.int64)

    def word_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._words.nbytes > _CACHE_BYTES:
            self._forget_words()
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        slots = self._places(words.dictionary)[words.indices.to_numpy()]
        counts = self._bounds[slots + 1] - self._bounds[slots]
        token_offsets = np.append(0, np.cumsum(counts))
        return self._ids[concat_ranges(self._bounds[slots], counts)], np.diff(
            token_offsets[word_lists.offsets.to_numpy()]
        )

    def _places(self, words: pa.Array) -> np.ndarray:
        """Return each word's cache slot, encoding and caching any misses. `words` must be distinct."""
        hashes = hash_array(words.to_numpy(zero_copy_only=False), categorize=False)
        order = np.argsort(hashes)
        words = words.take(order)
        hashes = hashes[order]
        slots = np.empty_like(order)
        is_cached, matches = binary_search(self._hashes, hashes)
        slots[order[is_cached]] = matches = self._place_of_hash[matches]
        is_cached[is_cached.copy()] = np.asarray(
            pc.equal(self._words.take(matches), words.filter(is_cached))
        )
        if not is_cached.all():
            slots[order[~is_cached]] = self._remember(
                words.filter(~is_cached), hashes[~is_cached]
            )
        return slots

    def _remember(self, words: pa.Array, hashes: np.ndarray) -> np.ndarray:
        encoded = [
            self._together(words[i : i + _WORDS_PER_CALL])
            for i in range(0, len(words), _WORDS_PER_CALL)
        ]
        ids, counts = map(np.concatenate, zip(*encoded))
        slots = len(self._words) + np.arange(len(words))
        insertion_points = np.searchsorted(self._hashes, hashes)
        self._hashes = np.insert(self._hashes, insertion_points, hashes)
        self._place_of_hash = np.insert(self._place_of_hash, insertion_points, slots)
        self._words = pa.concat_arrays([self._words, words])
        self._bounds = np.append(self._bounds, len(self._ids) + np.cumsum(counts))
        self._ids = np.append(self._ids, ids)
        return slots

    def _together(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Like `whole`, but encode the words as one marker-delimited text, since most tokenizer overhead is per text."""
        joined = f" {_MARKER} ".join([*words.to_pylist(), ""])
        ids = np.array(
            self._tokenizer.encode_batch_fast([joined], add_special_tokens=False)[
                0
            ].ids,
            self.id_type,
        )
        is_marker = ids == self._mark_id
        if is_marker.sum() != len(words):
            return self.whole(words)
        return ids[~is_marker], np.diff(np.flatnonzero(is_marker), prepend=-1) - 1

    def _forget_words(self) -> None:
        self._words = pa.array([], pa.string())
        self._hashes, self._place_of_hash = np.empty(0, np.uint64), np.empty(
            0, np.int32
        )
        self._ids, self._bounds = np.empty(0, self.id_type), np.zeros(1, np.int64)


def _write_part(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    shared: Broadcast,
    end_id: int,
    length: int,
    word_by_word: bool,
) -> Iterator[pa.RecordBatch]:
    text_batches = rebatch_by_size(batches, _ENCODE_BYTES)
    first_batch = next(text_batches, None)
    if first_batch is None:
        return
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    # Python workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
    # It is stored again only on success, so an interrupted task cannot leave a partially updated encoder behind.
    encoder = shared.value.pop("encoder", None) or _Encoder(
        shared.value["definition"], end_id
    )
    encode = encoder.word_by_word if word_by_word else encoder.whole
    partition_id = TaskContext.get().partitionId()
    name = f"{partition_id:06d}-{uuid.uuid4().hex}.arrows"
    tokens_per_batch = max(_TOKENS_PER_BATCH // length, 1) * length
    buffer = np.empty(0, encoder.id_type)
    n_docs = 0
    n_tokens = 0
    fs, path = resolve_arrow_file_system(folder)
    with (
        fs.open_output_stream(f"{path}/sequences/{name}") as sequence_file,
        fs.open_output_stream(f"{path}/documents/{name}") as document_file,
        pa.ipc.new_stream(
            sequence_file, _pack_sequences(buffer, length).schema
        ) as sequence_writer,
        pa.ipc.new_stream(
            document_file, pa.schema({"doc_id": pa.int64(), "n_tokens": pa.int64()})
        ) as document_writer,
    ):
        for batch in chain([first_batch], text_batches):
            ids, counts = encode(batch["text"])
            document_writer.write_batch(
                pa.record_batch({"doc_id": batch["doc_id"], "n_tokens": counts + 1})
            )
            n_docs, n_tokens = n_docs + len(batch), n_tokens + len(ids) + len(batch)
            buffer = np.append(buffer, np.insert(ids, np.cumsum(counts), end_id))
            while len(buffer) > tokens_per_batch:
                sequence_writer.write_batch(
                    _pack_sequences(buffer[:tokens_per_batch], length)
                )
                buffer = buffer[tokens_per_batch:]
        sequence_writer.write_batch(_pack_sequences(buffer, length))
    shared.value["encoder"] = encoder
    entry = {
        "part": pa.array([partition_id], pa.int32()),
        "name": [name],
        "n_docs": [n_docs],
        "n_tokens": [n_tokens],
    }
    yield pa.record_batch(entry)


def _pack_sequences(ids: np.ndarray, length: int) -> pa.RecordBatch:
    padded = np.pad(ids, (0, -len(ids) % length))
    columns = {"input_ids": padded, "attention_mask": np.arange(len(padded)) < len(ids)}
    list_arrays = [
        pa.FixedSizeListArray.from_arrays(pa.array(values), length)
        for values in columns.values()
    ]
    return pa.record_batch(list_arrays, names=list(columns))


def _read_parts(
    batches: Iterator[pa.RecordBatch], folder: str, with_ids: bool
) -> Iterator[pa.RecordBatch]:
    fs, path = resolve_arrow_file_system(folder)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with (
            fs.open_input_stream(f"{path}/sequences/{entry['name']}") as sequence_file,
            fs.open_input_stream(f"{path}/documents/{entry['name']}") as document_file,
        ):
            sequence_reader, buffer, start = (
                pa.ipc.open_stream(sequence_file),
                np.empty(0, np.int32),
                entry["start"],
            )
            for documents in pa.ipc.open_stream(document_file):
                bounds = np.append(0, np.cumsum(documents["n_tokens"]))
                while len(buffer) < bounds[-1]:
                    buffer = np.append(
                        buffer,
                        sequence_reader.read_next_batch()["input_ids"]
                        .flatten()
                        .cast(pa.int32()),
                    )
                ids = buffer[: bounds[-1]]
                checksums = pa.array(
                    map(zlib.crc32, split_by_bounds(ids.astype("<u4"), bounds)),
                    pa.int64(),
                )
                result = documents.add_column(
                    1, "start", start + bounds[:-1]
                ).append_column("ids_crc32", checksums)
                yield (
                    result.append_column("ids", pa.ListArray.from_arrays(bounds, ids))
                    if with_ids
                    else result
                )
                buffer, start = buffer[bounds[-1] :], start + bounds[-1]
