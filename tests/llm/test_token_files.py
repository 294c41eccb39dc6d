"""Exact round-trip tests for token files."""

import zlib
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from ordertide.llm.token_files import (
    SequenceFile,
    read_token_files,
    resolve_tokenizer_path,
    write_token_files,
)
from tests.llm.brute_force import rank
from tests.llm.corpora import (
    make_documents,
    make_overlapping_corpus,
    with_clashing_columns,
)

EDGE_CASE_TEXTS = [
    "it's 12 o'clock # ` `a`",
    "e\u0301 \u0301e ΟΔΟΣ İ",
    "a\x1cb\x85c\u2028d",
    "x<|endoftext|>y <|startoftext|>",
]


@pytest.mark.parametrize(
    ("name", "word_by_word"),
    [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)],
)
def test_round_trip_matches_tokenizer_output(
    big_data_spark, tmp_path, name, word_by_word
):
    rows = [*make_overlapping_corpus(4), *enumerate(EDGE_CASE_TEXTS, 6000)]
    docs_df = with_clashing_columns(make_documents(big_data_spark, rows), "n_tokens")
    folder = str(tmp_path / "my tokens")
    manifest_df = write_token_files(
        docs_df,
        folder,
        resolve_tokenizer_path(name),
        2,
        sequence_length=100,
        word_by_word=word_by_word,
    )
    result = read_token_files(big_data_spark, folder).orderBy("start").collect()

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    expected = [
        (rank(doc_id), [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
        for doc_id, text in rows
    ]
    assert sorted((rank(row.doc_id), row.ids) for row in result) == sorted(expected)
    assert [rank(row.doc_id) for row in result] == sorted(
        rank(doc_id) for doc_id, _ in rows
    )
    assert [row.start for row in result] == [
        0,
        *np.cumsum([row.n_tokens for row in result])[:-1],
    ]
    assert all(row.ids_crc32 == zlib.crc32(np.array(row.ids, "<u4")) for row in result)

    parts = [
        SequenceFile(f"{folder}/sequences/{entry.name}")
        for entry in manifest_df.orderBy("part").collect()
    ]
    sequences = [part[i] for part in parts for i in range(len(part))]
    assert len(parts) > 1 and {len(ids) for ids, _ in sequences} == {100}
    unpadded = np.concatenate([ids[np.asarray(mask)] for ids, mask in sequences])
    assert unpadded.tolist() == [token for row in result for token in row.ids]


def test_random_access_to_sequences_is_zero_copy(spark, tmp_path):
    path = resolve_tokenizer_path("word_bpe_49k.json")
    write_token_files(
        make_documents(spark, [(1, "a b c " * 400_000)]),
        str(tmp_path),
        path,
        2,
        word_by_word=True,
    )
    (part_path,) = (tmp_path / "sequences").iterdir()
    sequences = SequenceFile(str(part_path))
    abc_ids = Tokenizer.from_file(path).encode("a b c", add_special_tokens=False).ids
    ids, _ = sequences[301]
    assert len(sequences) == 586 and sequences[-1][1].true_count == 1_200_001 % 2048
    assert (
        ids[:3].tolist() == [abc_ids[2], abc_ids[0], abc_ids[1]]
        and not ids.flags.owndata
        and not ids.flags.writeable
    )


def test_ignores_files_from_failed_attempts_and_rejects_overwrite(spark, tmp_path):
    args = (
        make_documents(spark, [(1, "one"), (2, "two")]),
        str(tmp_path),
        resolve_tokenizer_path("word_bpe_49k.json"),
        70_000,
    )
    write_token_files(*args)
    for path in list(Path(tmp_path).glob("*/*.arrows")):
        path.with_stem(f"{path.stem}-lost").write_bytes(path.read_bytes()[:-20])
    result = read_token_files(spark, str(tmp_path)).collect()
    assert sorted((row.doc_id, row.ids[-1]) for row in result) == [
        (1, 70_000),
        (2, 70_000),
    ]
    with pytest.raises(FileExistsError):
        write_token_files(*args)


def test_empty_table(spark, tmp_path):
    manifest_df = write_token_files(
        make_documents(spark, []),
        str(tmp_path),
        resolve_tokenizer_path("word_bpe_49k.json"),
        2,
    )
    assert manifest_df.collect() == []
    assert read_token_files(spark, str(tmp_path)).collect() == []
