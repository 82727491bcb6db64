"""Store WARC 1.1 records in a content-addressed archive.

A *record table* has two columns: ``head``, the exact bytes of a record before its payload, and ``payload``.
Concatenating them and appending a blank line gives the serialized WARC record. The archive stores heads in one table
and deduplicated payloads in another, keyed by SHA-256 digest. Joining the two restores the records byte for byte.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    conv,
    count,
    format_string,
    lit,
    lpad,
    nullif,
    octet_length,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    sha1,
    sha2,
    substring_index,
    transform,
    translate,
    unhex,
    when,
)

from duebook.llm.columns import text_or_empty
from duebook.llm.corpus import compact_write_config, staged
from duebook.llm.shared_files import resolve_empty_folder
from duebook.operators.joins import find_hot_keys_from_counts, join_skewed
from duebook.sources.tables import read_table, replace_table

RECORD_END = b"\r\n\r\n"

_PAGE_RECORD_ID_PREFIX = "urn:duebook:page:"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def archive_pages(
    pages: DataFrame, folder: str, captured_at: str = "1970-01-01T00:00:00Z"
) -> None:
    """Archive one record per row of ``page_id``, ``url`` and ``html`` to an empty ``folder``.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Among pages with identical payloads (including empty
    ones), the lowest id gets a ``response`` record and the rest get ``revisit`` records that refer to it. Whitespace
    and control characters in URLs are percent-encoded, and a null URL becomes ``about:blank``. Duplicate rows produce
    duplicate records, a row with a null id is always a response, and other columns are ignored.
    """
    folder = resolve_empty_folder(pages.sparkSession, folder)
    payload = F.col("payload")
    captures_df = pages.select(
        "page_id", "url", text_or_empty("html").cast("binary").alias("payload")
    )
    digest_cols = {
        "address": _content_hash(payload),
        "sha1": _sha1_base32(payload),
        "bytes": octet_length(payload),
    }
    metadata_df = staged(captures_df.withColumns(digest_cols).drop("payload"))
    originals_df = metadata_df.groupBy("address").agg(
        F.min("page_id").alias("original"), count("*").alias("pages")
    )
    duplicates_df = staged(originals_df.filter(F.col("pages") > 1))
    joined_df = join_skewed(
        metadata_df,
        duplicates_df,
        ["address"],
        "left",
        hot=find_hot_keys_from_counts(duplicates_df, ["address"], "pages"),
    )
    is_revisit = coalesce(F.col("page_id") != F.col("original"), lit(False))
    heads_df = joined_df.select(
        _build_page_head(is_revisit, captured_at).alias("head"),
        "address",
        (~is_revisit).alias("has_payload"),
    )
    _write_archive(heads_df, captures_df.select("payload"), folder)


def archive_records(records: DataFrame, folder: str) -> None:
    """Archive a record table unchanged to an empty ``folder``. Null payloads are treated as empty."""
    folder = resolve_empty_folder(records.sparkSession, folder)
    payload = coalesce("payload", lit(b""))
    heads_df = records.select(
        "head", _content_hash(payload).alias("address"), lit(True).alias("has_payload")
    )
    _write_archive(heads_df, records.select(payload.alias("payload")), folder)


def restore_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archive as a record table. The read fails if a payload is missing or does not match its digest.

    ``content`` is the full payload, even for a page's revisit record, which has no payload of its own.
    ``content_bytes`` and ``content_sha1`` are computed from the stored bytes before the join, so selecting only those
    columns avoids shuffling payloads.
    """
    payloads_df = read_table(spark, folder, "payloads")
    corrupt_error = raise_error(
        concat(lit("the archive has a damaged payload at "), F.hex("address"))
    )
    payload = F.col("payload")
    content = F.col("content")
    verified_payload = when(
        _content_hash(payload) == F.col("address"), payload
    ).otherwise(corrupt_error)
    contents_df = payloads_df.select(
        "address", verified_payload.alias("content")
    ).withColumns(
        {
            "content_bytes": octet_length(content).cast("long"),
            "content_sha1": _sha1_base32(content),
        }
    )
    joined_df = join_skewed(
        read_table(spark, folder, "heads"), contents_df, ["address"], "left"
    )
    missing_error = raise_error(
        concat(lit("the archive has no payload at "), F.hex("address"))
    )
    content_cols = {
        name: coalesce(name, missing_error)
        for name in ("content", "content_bytes", "content_sha1")
    }
    payload = when(F.col("has_payload"), content_cols["content"]).otherwise(lit(b""))
    return joined_df.select(
        "head",
        payload.alias("payload"),
        *[col.alias(name) for name, col in content_cols.items()],
    )


def serialize_record() -> Column:
    """Serialize a record table row to its WARC file representation."""
    return concat("head", coalesce("payload", lit(b"")), lit(RECORD_END))


def extract_header_field(name: str) -> Column:
    """Extract a WARC header field from ``head``, or null if absent. The HTTP headers that follow are not searched."""
    header = substring_index(F.col("head").cast("string"), "\r\n\r\n", 1)
    return nullif(
        regexp_extract(header, rf"(?i)\r\n\Q{name}\E:[ \t]*([^\r\n]*)", 1), lit("")
    )


def extract_page_id(field: str) -> Column:
    """Parse the ``page_id`` from a record id that ``archive_pages`` wrote to a header field, or return null."""
    return regexp_extract(
        extract_header_field(field), rf"^<{_PAGE_RECORD_ID_PREFIX}(-?\d+):", 1
    ).try_cast("long")


def _write_archive(heads_df: DataFrame, payloads_df: DataFrame, folder: str) -> None:
    """Write the payloads, then the heads. Payloads are deduplicated by content so digest collisions are detected."""
    hashed_df = payloads_df.distinct().withColumn(
        "address", _content_hash(F.col("payload"))
    )
    with compact_write_config(heads_df.sparkSession):
        stored_df = replace_table(hashed_df, folder, "payloads")
        if (
            not stored_df.groupBy("address")
            .count()
            .filter(F.col("count") > 1)
            .isEmpty()
        ):
            raise ValueError("two different payloads have the same SHA-256 digest")
        replace_table(heads_df, folder, "heads")


def _content_hash(payload: Column) -> Column:
    return unhex(sha2(payload, 256))


def _sha1_base32(payload: Column) -> Column:
    """Return the SHA-1 digest in RFC 4648 Base32, converting each group of ten hex digits to eight Base32 digits."""
    groups = regexp_extract_all(sha1(payload), lit(".{10}"), 0)
    digits = array_join(
        transform(groups, lambda group: lpad(conv(group, 16, 32), 8, "0")), ""
    )
    return translate(
        digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


def _target_uri(url: Column) -> Column:
    unsafe_pattern = r"[\x00-\x20\x7F]"

    def percent_encode(char: Column) -> Column:
        return when(
            char.rlike(unsafe_pattern), concat(lit("%"), F.hex(char))
        ).otherwise(char)

    chars = regexp_extract_all(url, lit("(?s)."), 0)
    encoded_url = when(
        url.rlike(unsafe_pattern), array_join(transform(chars, percent_encode), "")
    ).otherwise(url)
    return coalesce(nullif(encoded_url, lit("")), lit("about:blank"))


def _build_header_block(first_line: str, fields: dict[str, Column]) -> Column:
    """Build a header block terminated by a blank line. Fields with null values are omitted."""
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    return concat_ws("\r\n", lit(first_line), *lines, lit(""), lit(""))


def _build_page_head(is_revisit: Column, captured_at: str) -> Column:
    def format_record_id(id_col: str) -> Column:
        return format_string(f"<{_PAGE_RECORD_ID_PREFIX}%s:%s>", id_col, "sha1")

    http_header = _build_header_block(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": F.col("bytes"),
        },
    )
    warc_header = _build_header_block(
        "WARC/1.1",
        {
            "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": format_record_id("page_id"),
            "WARC-Date": lit(captured_at),
            "WARC-Target-URI": _target_uri(F.col("url")),
            "WARC-Payload-Digest": concat(lit("sha1:"), "sha1"),
            "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
            "WARC-Refers-To": when(is_revisit, format_record_id("original")),
            "Content-Type": lit("application/http; msgtype=response"),
            "Content-Length": octet_length(http_header)
            + when(is_revisit, 0).otherwise(F.col("bytes")),
        },
    )
    return concat(warc_header, http_header).cast("binary")
