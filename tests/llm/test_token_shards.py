"""Tests for token shards: lossless round trips, shuffle permutations and resuming from any slot."""

import os
import zlib
from itertools import islice
from pathlib import Path

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from duebook.llm import queries
from duebook.llm.shared_files import whole_file
from duebook.llm.token_shards import (
    feistel_permute,
    read_manifest,
    read_sequences,
    write_token_shards,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_corpus_df,
    generate_sentences,
)
from tests.support import Stop

TEXTS = [*EDGE_CASE_TEXTS, *[generate_sentences(n, 30 * n) for n in range(40)]]


def get_vocabulary_path(name):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def read_tokens_by_document(folder, index_df):
    """Reconstruct each document's token IDs from the shard files, using only the index to locate them."""
    chunks_by_doc = {}
    for row, sequence in zip(
        index_df.orderBy("slot").collect(), read_sequences(folder), strict=True
    ):
        ends = [*row.doc_starts[1:], row.n_tokens]
        for doc_id, start, end in zip(row.doc_ids, row.doc_starts, ends):
            chunks_by_doc.setdefault(doc_id, []).append(
                (max(-start, 0), sequence[max(start, 0) : end].tolist())
            )
    return {
        doc_id: [token for _, chunk in sorted(chunks) for token in chunk]
        for doc_id, chunks in chunks_by_doc.items()
    }


@pytest.mark.parametrize("count", [1, 2, 3, 4, 5, 16, 17, 1_000, 4_097])
def test_permutation_assigns_unique_slot_to_each_sequence(count):
    assert sorted(feistel_permute(np.arange(count), count, seed=1).tolist()) == list(
        range(count)
    )


def test_permutation_is_uniform_and_seed_dependent_beyond_32_bits():
    count = 3 * 10**10
    first, second = (
        feistel_permute(np.arange(20_000), count, seed) / count for seed in (0, 1)
    )
    assert np.histogram(first, 10, (0, 1))[0] == pytest.approx([2_000] * 10, rel=0.1)
    assert (
        max(
            abs(np.corrcoef(first[1:], other)[0, 1])
            for other in (first[:-1], second[1:])
        )
        < 0.03
    )


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k.tiktoken", "byte_bpe_50k.json"])
def test_texts_round_trip_losslessly(spark, tmp_path, vocabulary):
    folder = f"{tmp_path}/token shards"
    path = get_vocabulary_path(vocabulary)
    index_df = write_token_shards(
        make_documents_df(spark, TEXTS),
        folder,
        path,
        sequence_tokens=64,
        shard_sequences=100,
    )
    tokenizer = Tokenizer.from_file(get_vocabulary_path("byte_bpe_50k.json"))
    tokens = read_tokens_by_document(folder, index_df)
    assert all(
        token_ids.index(read_manifest(folder).end_id) == len(token_ids) - 1
        for token_ids in tokens.values()
    )
    assert [tokenizer.decode(tokens[n][:-1]) for n in range(len(TEXTS))] == [
        text or "" for text in TEXTS
    ]
    assert tokens[len(TEXTS) - 1][:-1] == tokenizer.encode(TEXTS[-1]).ids


def test_sentencepiece_vocabulary_produces_native_token_ids(spark, tmp_path):
    path = get_vocabulary_path("piece_bpe_32k.model")
    index_df = write_token_shards(
        make_documents_df(spark, TEXTS[-1:]), str(tmp_path), path
    )
    assert read_tokens_by_document(str(tmp_path), index_df) == {
        0: [*SentencePieceProcessor(path).encode(TEXTS[-1]), 2]
    }


def test_shards_have_fixed_stride_and_reads_resume_from_any_slot(spark, tmp_path):
    def write(name, **options):
        folder = tmp_path / name
        index_df = write_token_shards(
            documents_df, str(folder), sequence_tokens=64, shard_sequences=50, **options
        )
        return index_df, [file.read_bytes() for file in sorted(folder.glob("*.bin"))]

    documents_df = make_documents_df(spark, TEXTS[len(EDGE_CASE_TEXTS) :])
    index_df, shards = write("first")
    assert {len(shard) for shard in shards[:-1]} == {50 * 64 * 2}
    rows = index_df.orderBy("slot").collect()
    assert [row.slot for row in rows] == list(range(sum(map(len, shards)) // 128))
    assert all(
        zlib.crc32(shards[row.shard][row.byte_offset : row.byte_offset + 128])
        == row.crc32
        for row in rows
    )
    for slot in (0, 49, 50, 123, len(rows) - 1, len(rows), len(rows) + 99):
        resumed = islice(read_sequences(f"{tmp_path}/first", slot), 60)
        assert [zlib.crc32(sequence) for sequence in resumed] == [
            row.crc32 for row in rows[slot : slot + 60]
        ]
    assert shards == write("again", passes=5)[1] != write("reseeded", seed=1)[1]


def test_writes_duplicate_rows_and_rows_with_null_ids(spark, tmp_path):
    documents_df = make_corpus_df(
        spark, "documents", [(1, "a"), (1, "a"), (None, None)]
    ).coalesce(1)
    (row,) = write_token_shards(
        documents_df, str(tmp_path), sequence_tokens=6
    ).collect()
    assert (row.doc_ids, row.doc_starts, row.n_tokens) == ([1, 1, None], [0, 2, 4], 5)
    assert next(read_sequences(str(tmp_path))).tolist() == [
        64,
        50256,
        64,
        50256,
        50256,
        50256,
    ]


def test_empty_corpus_writes_no_shards_and_folder_reuse_is_rejected(
    spark, empty_corpus, tmp_path
):
    assert queries.training_shards(spark, empty_corpus, str(tmp_path)).isEmpty()
    assert list(read_sequences(str(tmp_path))) == []
    with pytest.raises(FileExistsError):
        queries.training_shards(spark, empty_corpus, str(tmp_path))


def test_task_failure_during_write_preserves_existing_file(tmp_path):
    with whole_file(f"{tmp_path}/shard.bin") as stream:
        stream.write(b"whole")
    with pytest.raises(Stop), whole_file(f"{tmp_path}/shard.bin") as stream:
        stream.write(b"ha")
        raise Stop
    assert [file.read_bytes() for file in tmp_path.iterdir()] == [b"whole"]
