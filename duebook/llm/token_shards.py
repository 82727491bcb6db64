"""Write token ids to binary shards that are pre-shuffled into training order.

Documents are concatenated and packed into fixed-length sequences. A keyed Feistel permutation assigns each sequence a
global slot, without a global sort or a lookup table. Each shard stores a range of slots at a fixed stride, so a trainer
can read the shards sequentially and resume from any slot by computing its offset.

The output folder contains ``shard-<number>.bin`` files of headerless little-endian ids; ``index``, a table that maps
each slot to its documents; and ``manifest.json``, which is written last.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, crc32, lit

from duebook.functions.numbers import floor_div
from duebook.llm.columns import sanitize_utf8
from duebook.llm.corpus import compact_write_config
from duebook.llm.shared_files import open_file, resolve_empty_folder, whole_file
from duebook.llm.tokenizer import Vocabulary
from duebook.llm.words import generate_odd_constants, chunk_texts, splitmix64_mix
from duebook.sources.scratch import ScratchTable

_FEISTEL_ROUNDS = 8
_CONTENTS_SCHEMA = "n_tokens long, doc_ids array<long>, doc_starts array<long>"
_INDEX_SCHEMA = (
    f"slot long, shard long, byte_offset long, {_CONTENTS_SCHEMA}, crc32 long"
)


@dataclass(frozen=True)
class Manifest:
    vocabulary: str
    dtype: str
    end_id: int
    sequence_tokens: int
    shard_sequences: int
    sequences: int
    seed: int

    @property
    def stride(self) -> int:
        return self.sequence_tokens * np.dtype(self.dtype).itemsize

    @property
    def shards(self) -> int:
        return -(-self.sequences // self.shard_sequences)


def feistel_permute(indices: np.ndarray, count: int, seed: int) -> np.ndarray:
    """Map ``indices`` through a permutation of ``range(count)`` keyed by ``seed``.

    The Feistel network's domain size is a power of four. Out-of-range values are permuted again until they fall below
    ``count`` (cycle-walking), which takes fewer than four iterations on average.
    """
    half_bits = max(((count - 1).bit_length() + 1) // 2, 1)
    mask = np.uint64((1 << half_bits) - 1)
    round_keys = generate_odd_constants(_FEISTEL_ROUNDS, "order", seed)
    slots = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        left = slots[pending] >> half_bits
        right = slots[pending] & mask
        for key in round_keys:
            left, right = right, left ^ (splitmix64_mix(right ^ key) & mask)
        slots[pending] = (left << half_bits) | right
        pending = pending[slots[pending] >= count]
    return slots.astype(np.int64)


def write_token_shards(
    documents: DataFrame,
    folder: str,
    vocabulary_path: str | None = None,
    sequence_tokens: int = 2_048,
    shard_sequences: int = 8_192,
    seed: int = 0,
    passes: int = 2,
) -> DataFrame:
    """Tokenize the full ``text`` of every row, write the shards to an empty shared ``folder``, and return the index.

    The index has one row per sequence: ``slot``, ``shard``, ``byte_offset``, ``n_tokens`` (excluding padding), its
    ``doc_ids`` and their ``doc_starts`` (negative if the document began in an earlier sequence), and the ``crc32`` of
    its bytes. An end-of-text id is appended to each document and pads the last sequence of each input partition.
    Output is byte-identical for the same partitions and ``seed``. Shards are written in ``passes``, each shuffling
    only its own share of the tokens, to limit executor disk usage.

    Null or empty text is encoded as just the end-of-text id, duplicate rows are not removed, and empty input produces
    no shards. Other columns are ignored.
    """
    spark = documents.sparkSession
    vocabulary = Vocabulary(vocabulary_path)
    folder = resolve_empty_folder(spark, folder)
    encoder = vocabulary.encoder()
    dtype = "<u2" if encoder.size <= 1 << 16 else "<u4"
    with compact_write_config(spark):
        packed = ScratchTable(
            _pack_sequences(documents, vocabulary, sequence_tokens, dtype)
        )
        partition_sizes = dict(packed.rows.groupBy("part").count().collect())
        offsets = np.cumsum(
            [
                0,
                *(
                    partition_sizes.get(part, 0)
                    for part in range(max(partition_sizes, default=0) + 1)
                ),
            ]
        )
        manifest = Manifest(
            vocabulary.name,
            dtype,
            encoder.end_id,
            sequence_tokens,
            shard_sequences,
            int(offsets[-1]),
            seed,
        )
        assigned_df = _assign_shard_slots(packed.rows, offsets, manifest)
        pass_starts = sorted(
            {manifest.shards * pass_index // passes for pass_index in range(passes)}
        )
        for start, end in zip(pass_starts, [*pass_starts[1:], manifest.shards]):
            _write_shard_range(assigned_df, start, end, folder).write.mode(
                "append"
            ).parquet(f"{folder}/index")
    packed.discard()
    with whole_file(f"{folder}/manifest.json") as stream:
        stream.write(json.dumps(asdict(manifest), indent=2).encode())
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")


def read_manifest(folder: str) -> Manifest:
    with open_file(f"{folder}/manifest.json") as stream:
        return Manifest(**json.loads(stream.read()))


def read_sequences(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order from ``first_slot``. Resuming takes one seek and needs no Spark session."""
    manifest = read_manifest(folder)
    first_shard, slot_offset = divmod(
        min(first_slot, manifest.sequences), manifest.shard_sequences
    )
    for shard in range(first_shard, manifest.shards):
        with open_file(_shard_path(folder, shard)) as stream:
            stream.seek(slot_offset * manifest.stride if shard == first_shard else 0)
            while sequence := stream.read(manifest.stride):
                yield np.frombuffer(sequence, manifest.dtype)


def _shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:08d}.bin"


def _pack_sequences(
    documents: DataFrame, vocabulary: Vocabulary, seq_len: int, dtype: str
) -> DataFrame:
    """Pack documents into sequences, keyed by input partition (``part``) and position within it (``number``)."""

    def iter_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        encoder = vocabulary.encoder()
        sequence = np.empty(seq_len, dtype)
        filled, doc_ids, doc_starts = 0, [], []
        for row in (
            row
            for batch in batches
            for chunk in chunk_texts(batch["text"])
            for row in batch[chunk].to_pylist()
        ):
            tokens = encoder.encode(row["text"] or "")
            consumed = 0
            while consumed < len(tokens):
                doc_ids.append(row["doc_id"])
                doc_starts.append(filled - consumed)
                token_slice = tokens[consumed : consumed + seq_len - filled]
                sequence[filled : filled + len(token_slice)] = token_slice
                filled = filled + len(token_slice)
                consumed = consumed + len(token_slice)
                if filled == seq_len:
                    yield sequence.tobytes(), filled, doc_ids, doc_starts
                    filled, doc_ids, doc_starts = 0, [], []
        if filled:
            sequence[filled:] = encoder.end_id
            yield sequence.tobytes(), filled, doc_ids, doc_starts

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        int64 = pa.int64()
        int_list = pa.list_(pa.int64())
        fields = dict(
            part=int64,
            number=int64,
            tokens=pa.binary(),
            n_tokens=int64,
            doc_ids=int_list,
            doc_starts=int_list,
        )
        indexed_rows = (
            (partition_id, index, *sequence)
            for index, sequence in enumerate(iter_sequences(batches))
        )
        for _, rows in groupby(indexed_rows, lambda row: row[1] * seq_len >> 20):
            yield pa.RecordBatch.from_struct_array(
                pa.array(list(rows), pa.struct(fields))
            )

    texts_df = documents.select(col("doc_id").cast("long"), sanitize_utf8())
    return texts_df.mapInArrow(
        pack_partition, f"part long, number long, tokens binary, {_CONTENTS_SCHEMA}"
    )


def _assign_shard_slots(
    packed_df: DataFrame, partition_offsets: np.ndarray, manifest: Manifest
) -> DataFrame:
    count, seed = manifest.sequences, manifest.seed

    @arrow_udf("long")
    def compute_slot(partition_id: pa.Array, index: pa.Array) -> pa.Array:
        return pa.array(
            feistel_permute(
                partition_offsets[partition_id.to_numpy()] + index.to_numpy(),
                count,
                seed,
            )
        )

    slot = col("slot")
    return packed_df.withColumn(
        "slot", compute_slot.asNondeterministic()("part", "number")
    ).select(
        slot,
        floor_div(slot, lit(manifest.shard_sequences)).cast("long").alias("shard"),
        (slot % manifest.shard_sequences * manifest.stride).alias("byte_offset"),
        "n_tokens",
        "doc_ids",
        "doc_starts",
        crc32("tokens").alias("crc32"),
        "tokens",
    )


def _write_shard_range(
    assigned_df: DataFrame, start: int, end: int, folder: str
) -> DataFrame:
    """Write the shards in ``[start, end)``, one contiguous range per task, and return their index rows."""

    def split_by_shard(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            shards, starts, counts = np.unique(
                batch["shard"].to_numpy(), return_index=True, return_counts=True
            )
            yield from zip(shards.tolist(), map(batch.slice, starts, counts))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, shard_batches in groupby(
            split_by_shard(batches), lambda pair: pair[0]
        ):
            with whole_file(_shard_path(folder, shard)) as stream:
                for _, rows in shard_batches:
                    stream.writelines(
                        sequence.as_buffer() for sequence in rows["tokens"]
                    )
                    yield rows.drop_columns("tokens")

    num_shards = max(end - start, 1)
    num_tasks = min(
        num_shards,
        int(assigned_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    task_id = floor_div((col("shard") - start) * num_tasks, lit(num_shards)).cast("int")
    partitioned_df = assigned_df.filter(
        col("shard").between(start, end - 1)
    ).repartitionById(num_tasks, task_id)
    return partitioned_df.sortWithinPartitions("slot").mapInArrow(
        write_partition, _INDEX_SCHEMA
    )
