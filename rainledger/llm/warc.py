"""Build, parse, read and write web archive records (WARC, ISO 28500).

A DataFrame of records has one binary column, ``record``, holding the header, a blank line and the content block.
"""

import gzip
import io
import re
import string
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    concat_ws,
    conv,
    decode,
    instr,
    lit,
    lpad,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sha1,
    sha2,
    to_json,
    transform,
    translate,
    trim,
    when,
)

LINE_END = "\r\n"
HEADER_END = 2 * LINE_END

# The radix-32 digits produced by ``conv``, and the Base32 alphabet (RFC 4648).
_RADIX_32 = string.digits + string.ascii_uppercase[:22]
_BASE_32 = string.ascii_uppercase + "234567"

_BATCH_BYTES = 16 << 20
_CONTENT_LENGTH = re.compile(
    rb"^content-length:[ \t]*([0-9]{1,10})\s*$", re.IGNORECASE | re.MULTILINE
)


def build_record(fields: Mapping[str, Column], block: Column) -> Column:
    """Build a WARC record from the non-null header ``fields`` and ``block``, adding the block's digest and length."""
    block_digest = fields.get("WARC-Block-Digest", digest(block))
    header_fields = {
        **fields,
        "WARC-Block-Digest": block_digest,
        "Content-Length": octet_length(block),
    }
    lines = [
        concat(lit(f"{name}: "), regexp_replace(value.cast("string"), r"[\r\n]+", " "))
        for name, value in header_fields.items()
    ]
    header = concat(concat_ws(LINE_END, lit("WARC/1.1"), *lines), lit(HEADER_END))
    return concat(header.cast("binary"), block)


def header_length(message: Column) -> Column:
    """Return the byte length of a WARC or HTTP header including its closing blank line, or null if that line is missing."""
    delimiter_pos = instr(decode(message, "ISO-8859-1"), HEADER_END)
    return when(delimiter_pos > 0, delimiter_pos + len(HEADER_END) - 1)


def field(header: Column, name: str) -> Column:
    """Return the first value of a header field, matched case-insensitively, or null if it is missing or empty."""
    value = regexp_extract(
        header, rf"\n(?i:{re.escape(name)}):((?:[^\r\n]++|\r\n[ \t])*+)", 1
    )
    return nullif(trim(regexp_replace(value, r"\r\n[ \t]+|\t", " ")), lit(""))


def digest(content: Column) -> Column:
    """Return the SHA-1 digest of ``content`` in WARC format: ``sha1:`` followed by 32 Base32 characters."""
    hex_chunks = regexp_extract_all(sha1(content), lit(".{10}"), 0)
    digits = array_join(
        transform(hex_chunks, lambda chunk: lpad(conv(chunk, 16, 32), 8, "0")), ""
    )
    return concat(lit("sha1:"), translate(digits, _RADIX_32, _BASE_32))


def record_id(*parts: Column) -> Column:
    """Return a deterministic record id (UUID version 8) hashed from ``parts``, so reruns produce the same id."""
    hex_digest = sha2(to_json(array(*[part.cast("string") for part in parts])), 256)
    return regexp_replace(
        hex_digest,
        "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*$",
        "<urn:uuid:$1-$2-8$3-a$4-$5>",
    )


def write_warc(records: DataFrame, path: str, compressed: bool = True) -> None:
    """Write one WARC file per task to a new directory. By default, each file is gzipped as a whole."""
    # Spark's text writer writes a string's bytes unchanged, even if they are not valid UTF-8.
    non_null_records = records.dropna(subset="record").select(
        col("record").cast("string")
    )
    non_null_records.write.text(
        path, compression="gzip" if compressed else "none", lineSep=HEADER_END
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read WARC files into one row per ``record``, with its source ``file`` and index in that file (``number``).

    Files may be uncompressed, gzipped as a whole or gzipped per record. A task loads one raw file
    into memory (Spark limits this to 2 GB) and decompresses it record by record. Bytes between records
    are skipped. A truncated or corrupt file yields the records before the error, then a null record.
    """

    def split_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {"file": pa.string(), "number": pa.int64(), "record": pa.binary()}
        )
        for batch in batches:
            for file_path, content in zip(
                batch["path"].to_pylist(), batch["content"], strict=True
            ):
                rows, buffered_bytes = [], 0
                for index, record in enumerate(_iter_records(content.as_py())):
                    rows.append({"file": file_path, "number": index, "record": record})
                    buffered_bytes += len(record or b"")
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(split_records, "file string, number long, record binary")


def _iter_records(content: bytes) -> Iterator[bytes | None]:
    stream: BinaryIO = io.BytesIO(content)
    if content.startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        for line in stream:
            if line.startswith(b"WARC/"):
                yield _read_record(line, stream)
    except (EOFError, OSError, zlib.error):
        yield None


def _read_record(version_line: bytes, stream: BinaryIO) -> bytes:
    lines = [version_line]
    while lines[-1].strip():
        lines.append(stream.readline())
    header = b"".join(lines)
    length_match = _CONTENT_LENGTH.search(header)
    if length_match is None or len(block := stream.read(int(length_match[1]))) < int(
        length_match[1]
    ):
        raise EOFError("a record has no length, or ends early")
    return header + block
