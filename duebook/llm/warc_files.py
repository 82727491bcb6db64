"""Read and write record tables as standard WARC files. Tasks stream the files to keep memory usage bounded."""

import gzip
import io
import re
from collections.abc import Iterator
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.llm.shared_files import open_file, resolve_empty_folder, whole_file
from duebook.llm.warc import RECORD_END, serialize_record

_BATCH_BYTES = 8 << 20
_CONTENT_LENGTH_PATTERN = re.compile(rb"\r\ncontent-length:[ \t]*(\d+)", re.IGNORECASE)
_HTTP_CONTENT_TYPE_PATTERN = re.compile(
    rb"\r\ncontent-type:[ \t]*application/http", re.IGNORECASE
)


def write_warc_files(records: DataFrame, folder: str, files: int) -> int:
    """Write a record table to at most ``files`` files, one gzip member per record, and return the record count.

    Records are partitioned by ``head`` alone, so a retried task rewrites the same file.
    """
    folder = resolve_empty_folder(records.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        record_count, first_batch = 0, next(batches, None)
        if first_batch is not None:
            with whole_file(
                f"{folder}/records-{TaskContext.get().partitionId():06d}.warc.gz"
            ) as stream:
                for batch in chain([first_batch], batches):
                    stream.writelines(
                        gzip.compress(record, 6, mtime=0)
                        for record in batch[0].to_pylist()
                    )
                    record_count += len(batch)
        yield pa.record_batch({"records": [record_count]})

    partitioned_df = (
        records.repartition(files, "head")
        .sortWithinPartitions("head")
        .select(serialize_record().alias("record"))
    )
    return (
        partitioned_df.mapInArrow(write_partition, "records long")
        .agg(F.sum("records"))
        .first()[0]
        or 0
    )


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under ``path`` as a record table. Fails on a malformed record."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for file_path in (
            file_path for batch in batches for file_path in batch["path"].to_pylist()
        ):
            with open_file(file_path) as raw:
                stream = (
                    gzip.open(raw)
                    if file_path.endswith(".gz")
                    else io.BufferedReader(raw)
                )
                for head, payload in _split_records(stream, file_path):
                    buffer.append({"head": head, "payload": payload})
                    buffered_bytes += len(head) + len(payload)
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(buffer)
                        buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer)

    files_df = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return files_df.select("path").mapInArrow(
        read_partition, "head binary, payload binary"
    )


def _split_records(stream: BinaryIO, file_path: str) -> Iterator[tuple[bytes, bytes]]:
    while header := stream.readline():
        while (
            header.startswith(b"WARC/")
            and not header.endswith(RECORD_END)
            and (line := stream.readline())
        ):
            header += line
        length_match = _CONTENT_LENGTH_PATTERN.search(header)
        block = stream.read(int(length_match[1])) if length_match else b""
        if not length_match or stream.read(len(RECORD_END)) != RECORD_END:
            raise ValueError(
                f"{file_path} has a malformed or cut-off record: {header[:200]!r}"
            )
        http_end = (
            block.find(RECORD_END) if _HTTP_CONTENT_TYPE_PATTERN.search(header) else -1
        )
        payload_start = http_end + len(RECORD_END) if http_end >= 0 else 0
        yield header + block[:payload_start], block[payload_start:]
