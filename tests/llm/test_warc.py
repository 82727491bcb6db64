"""Test byte-for-byte round trips through the archive and WARC files. All captures are synthetic."""

import base64
import gzip
import hashlib
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from duebook.llm import warc
from duebook.llm.warc_files import read_warc_files, write_warc_files
from duebook.sources.scratch import materialize
from duebook.sources.tables import read_table, replace_table
from tests.llm.corpus import make_corpus_df
from tests.support import collect_rows

# A payload that looks like the end of one record and the start of the next.
WARC_LIKE_TEXT = "é\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nContent-Length: 0\r\n\r\n"
PAGES = [
    (7, "http://example.org/a b\r\nWARC-Type: forged", WARC_LIKE_TEXT),
    (-3, "http://example.org/ü", WARC_LIKE_TEXT),
    (1, None, None),
    (2, "", ""),
    *[(5, "http://example.org/long", "x" * 3_000_000)] * 2,
    (None, "http://example.org/unnumbered", WARC_LIKE_TEXT),
]


def make_external_record(record_type, block, *header_fields):
    lines = [
        b"WARC/1.0",
        b"warc-type:  " + record_type,
        *header_fields,
        b"content-length: %d" % len(block),
        b"",
        block,
        b"",
        b"",
    ]
    return b"\r\n".join(lines)


@pytest.fixture
def archive(spark, tmp_path):
    warc.archive_pages(make_corpus_df(spark, "pages", PAGES), f"{tmp_path}/archive")
    return f"{tmp_path}/archive"


def test_deduplicates_payloads_with_revisit_records(spark, large_scale, archive):
    assert read_table(spark, archive, "payloads").count() == 3
    summary_df = warc.restore_records(spark, archive).select(
        warc.extract_page_id("WARC-Record-ID"),
        warc.extract_header_field("WARC-Type"),
        warc.extract_page_id("WARC-Refers-To"),
        warc.extract_header_field("WARC-Target-URI"),
        F.length("payload"),
        col("content").cast("string"),
    )
    assert collect_rows(summary_df) == [
        (
            None,
            "response",
            None,
            "http://example.org/unnumbered",
            len(WARC_LIKE_TEXT) + 1,
            WARC_LIKE_TEXT,
        ),
        (
            -3,
            "response",
            None,
            "http://example.org/ü",
            len(WARC_LIKE_TEXT) + 1,
            WARC_LIKE_TEXT,
        ),
        (1, "response", None, "about:blank", 0, ""),
        (2, "revisit", 1, "about:blank", 0, ""),
        *[(5, "response", None, "http://example.org/long", 3_000_000, "x" * 3_000_000)]
        * 2,
        (
            7,
            "revisit",
            -3,
            "http://example.org/a%20b%0D%0AWARC-Type:%20forged",
            0,
            WARC_LIKE_TEXT,
        ),
    ]


def test_written_files_are_valid_warc_and_round_trip(spark, archive, tmp_path):
    records_df = warc.restore_records(spark, archive)
    output_dir = tmp_path / "warc files"
    assert write_warc_files(records_df, str(output_dir), files=3) == len(PAGES)
    assert collect_rows(read_warc_files(spark, str(output_dir))) == collect_rows(
        records_df, "head", "payload"
    )

    remaining = b"".join(
        gzip.decompress(file.read_bytes()) for file in output_dir.iterdir()
    )
    for _ in PAGES:
        header, remaining = remaining.split(b"\r\n\r\n", 1)
        length = int(re.search(rb"\r\nContent-Length: (\d+)", header)[1])
        payload = remaining[:length].split(b"\r\n\r\n", 1)[1]
        terminator = remaining[length : length + 4]
        remaining = remaining[length + 4 :]
        assert header.startswith(b"WARC/1.1\r\n") and terminator == b"\r\n\r\n"
        assert (
            b"WARC-Profile" in header
            or b"sha1:" + base64.b32encode(hashlib.sha1(payload).digest()) in header
        )
    assert remaining == b""


def test_external_records_round_trip_through_archive(spark, tmp_path):
    image = bytes(range(256))
    content_type_header = b"Content-Type: application/http;msgtype=response"
    originals = [
        make_external_record(b"warcinfo", b"software: test\r\n"),
        make_external_record(
            b"response",
            b"HTTP/1.0 200 OK\r\nX-Odd: \xff\r\n\r\n" + image,
            content_type_header,
            b"X-Folded: a\r\n b",
        ),
        make_external_record(b"resource", image),
        make_external_record(b"metadata", b""),
    ]
    (tmp_path / "crawl.warc").write_bytes(b"".join(originals))
    warc.archive_records(read_warc_files(spark, str(tmp_path)), f"{tmp_path}/archive")
    restored_df = warc.restore_records(spark, f"{tmp_path}/archive")
    assert collect_rows(restored_df.select(warc.serialize_record())) == sorted(
        zip(originals)
    )
    assert collect_rows(restored_df.select(warc.extract_header_field("WARC-Type")))[
        2
    ] == ("response",)
    assert read_table(spark, f"{tmp_path}/archive", "payloads").count() == 3


@pytest.mark.parametrize("problem", ["a damaged payload", "no payload"])
def test_restore_raises_on_corrupt_or_missing_payload(spark, archive, problem):
    payloads_df = materialize(read_table(spark, archive, "payloads"))
    corrupt_df = (
        payloads_df.limit(2)
        if problem == "no payload"
        else payloads_df.withColumn("payload", lit(b"changed"))
    )
    replace_table(corrupt_df, archive, "payloads")
    with pytest.raises(Exception, match=f"the archive has {problem}"):
        warc.restore_records(spark, archive).select("content_sha1").collect()


def test_read_raises_on_truncated_file(spark, tmp_path):
    (tmp_path / "crawl.warc").write_bytes(
        make_external_record(b"resource", b"0123456789")[:-8]
    )
    with pytest.raises(Exception, match="malformed or cut-off record"):
        read_warc_files(spark, str(tmp_path)).collect()


def test_refuses_to_overwrite_existing_archive(spark, archive):
    with pytest.raises(FileExistsError):
        warc.archive_pages(make_corpus_df(spark, "pages", []), archive)
