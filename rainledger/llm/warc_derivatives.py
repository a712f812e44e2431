"""Derive metadata and plain-text records from the responses of a web archive. No row is shuffled."""

import codecs
import re
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    inline,
    isnotnull,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    substr,
    substring,
    to_json,
    transform,
    trim,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from rainledger.llm import markup, warc

_HTML_TYPES = ("text/html", "application/xhtml+xml")
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_CHUNK_SIZE = re.compile(rb"(?:\r\n)?([0-9A-Fa-f]{1,15})[^\r\n]*\r\n")
# HTML must declare its encoding within so many bytes.
_DECLARATION_BYTES = 1024
_CONTENT_TYPE = pa.struct([*markup.PAGE_TYPE, pa.field("problem", pa.string())])


def derive_records(
    records: DataFrame, max_inflated_bytes: int = 256 << 20
) -> DataFrame:
    """A ``metadata`` record for each response in ``records``, and a ``conversion`` record if it has text.

    The conversion holds the plain text of an HTML or text payload. The metadata holds JSON: all
    WARC and HTTP headers of the response in their order, its status, digests, title, declared
    language and links. Both refer to the response and carry its address, date and digests, and
    each names the other. Identifiers follow from the response, so a rerun gives the same bytes.

    Returns ``record_type``, ``record_id``, ``refers_to``, ``concurrent_to``, ``target_uri``,
    ``source_block_digest``, ``source_payload_digest``, ``problem``, ``block_digest``,
    ``content_length`` and the ``record`` itself, which :func:`warc.write_warc` stores.

    Null rows, records of other types and other input columns are passed over. An empty page gives
    an empty text. A payload that is no text, cannot be unpacked or would inflate beyond
    ``max_inflated_bytes`` gets only metadata, with the reason as ``problem``. A SHA-1 block digest
    that does not match is reported there too. Repeated responses give repeated records.
    """
    codings = [
        warc.field(col("http"), name)
        for name in ("Content-Type", "Transfer-Encoding", "Content-Encoding")
    ]
    read = _parse_responses(records).withColumn(
        "content", _make_payload_parser(max_inflated_bytes)("payload", *codings)
    )
    both = array(
        _build_derived_record(
            "metadata", "conversion", "application/json", _metadata()
        ),
        _build_derived_record(
            "conversion", "metadata", "text/plain; charset=utf-8", col("content.text")
        ),
    )
    derived = _with_record_ids(read).select(inline(both)).dropna(subset="record_id")
    header = {
        "WARC-Type": col("record_type"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": col("date"),
        "WARC-Target-URI": col("target_uri"),
        "WARC-Refers-To": col("refers_to"),
        # The standard allows this field on metadata but not on conversions.
        "WARC-Concurrent-To": when(
            col("record_type") == "metadata", col("concurrent_to")
        ),
        "WARC-Source-Block-Digest": col("source_block_digest"),
        "WARC-Source-Payload-Digest": col("source_payload_digest"),
        "Content-Type": col("media_type"),
        "WARC-Block-Digest": col("block_digest"),
    }
    digested = derived.withColumn("block_digest", warc.digest(col("block")))
    sized = digested.withColumn("content_length", octet_length("block").cast("long"))
    return sized.withColumn("record", warc.build_record(header, col("block"))).drop(
        "date", "media_type", "block"
    )


def _with_record_ids(responses: DataFrame) -> DataFrame:
    """Add the identifiers of a response and of its two derivatives, and what is wrong with it."""
    stated = col("source.block_digest")
    altered = stated.rlike("^sha1:[A-Z2-7]{32}$") & (stated != col("block_digest"))
    checked = responses.withColumns(
        {
            "refers_to": coalesce(
                "source.id", warc.record_id(col("header"), col("block_digest"))
            ),
            "source_block_digest": coalesce(stated, "block_digest"),
            "problem": coalesce(
                "content.problem", when(altered, "block digest does not match")
            ),
        }
    )
    metadata, conversion = (
        warc.record_id(lit(kind), col("refers_to"))
        for kind in ("metadata", "conversion")
    )
    has_text = isnotnull("content.text")
    return checked.withColumns(
        {"metadata_id": metadata, "conversion_id": when(has_text, conversion)}
    )


def _build_derived_record(
    kind: str, other: str, media_type: str, block: Column
) -> Column:
    return struct(
        lit(kind).alias("record_type"),
        col(f"{kind}_id").alias("record_id"),
        "refers_to",
        col(f"{other}_id").alias("concurrent_to"),
        "source.target_uri",
        "source.date",
        "source_block_digest",
        "source_payload_digest",
        "problem",
        lit(media_type).alias("media_type"),
        block.cast("binary").alias("block"),
    )


def _split_header_and_body(
    rows: DataFrame, message: str, head: str, body: str, has_head: Column
) -> DataFrame:
    """Replace a binary column by its header as text and the bytes after it."""
    cut = rows.withColumn(
        "cut", coalesce(when(has_head, warc.header_length(col(message))), lit(0))
    )
    parts = {
        head: make_valid_utf8(substring(message, 1, col("cut")).cast("string")),
        body: substr(message, col("cut") + 1),
    }
    return cut.withColumns(parts).drop(message, "cut")


def _parse_responses(records: DataFrame) -> DataFrame:
    """The response records, taken apart into the WARC ``header``, the ``http`` header and the ``payload``."""

    def opens_with(message: str, word: bytes) -> Column:
        return substring(message, 1, len(word)) == lit(word)

    header = col("header")
    named = {
        "type": "WARC-Type",
        "id": "WARC-Record-ID",
        "date": "WARC-Date",
        "target_uri": "WARC-Target-URI",
        "block_digest": "WARC-Block-Digest",
        "payload_digest": "WARC-Payload-Digest",
    }
    source = struct(
        *[warc.field(header, name).alias(column) for column, name in named.items()]
    )
    opened = _split_header_and_body(
        records.select("record"),
        "record",
        "header",
        "block",
        opens_with("record", b"WARC/"),
    )
    # A filter would be pushed below the split and do it all again; a generator is not.
    chosen = F.filter(array(source), lambda fields: lower(fields["type"]) == "response")
    responses = opened.withColumn("source", explode(chosen)).withColumn(
        "block_digest", warc.digest(col("block"))
    )
    parted = _split_header_and_body(
        responses, "block", "http", "payload", opens_with("block", b"HTTP/")
    )
    payload_digest = coalesce("source.payload_digest", warc.digest(col("payload")))
    return parted.withColumn("source_payload_digest", payload_digest)


def _metadata() -> Column:
    def listed(header: str) -> Column:
        lines = regexp_extract_all(
            regexp_replace(header, r"\r\n[ \t]+", " "), lit(r"\n([^\r\n:]+:[^\r\n]*)")
        )
        return transform(
            lines, lambda line: transform(split(line, ":", 2), lambda part: trim(part))
        )

    described = struct(
        listed("header").alias("warc_headers"),
        regexp_extract("http", r"^HTTP/\S+ +([0-9]{3})", 1)
        .try_cast("int")
        .alias("http_status"),
        listed("http").alias("http_headers"),
        col("source_block_digest").alias("block_digest"),
        col("source_payload_digest").alias("payload_digest"),
        *[
            "content.title",
            "content.declared_language",
            "content.links",
            "conversion_id",
            "problem",
        ],
    )
    return to_json(described)


def _make_payload_parser(max_inflated_bytes: int):
    """A function from a payload and its three HTTP fields to its content, or to the problem with it."""

    def read(
        payload: bytes, media: str | None, transfer: str | None, coding: str | None
    ) -> dict:
        kind = (media or "text/html").partition(";")[0].strip().lower()
        if kind not in _HTML_TYPES and not kind.startswith("text/"):
            return {"problem": f"no text in {kind}"}
        try:
            joined = (
                _dechunk(payload) if "chunked" in (transfer or "").lower() else payload
            )
            text = _decode(
                _inflate(joined, (coding or "identity").lower(), max_inflated_bytes),
                media or "",
            )
        except (ValueError, zlib.error) as error:
            return {"problem": f"cannot unpack: {error}"}
        return markup.parse_page(text) if kind in _HTML_TYPES else {"text": text}

    @arrow_udf(from_arrow_type(_CONTENT_TYPE))
    def read_payloads(
        payloads: pa.Array, media: pa.Array, transfers: pa.Array, codings: pa.Array
    ) -> pa.Array:
        bodies = (payload.as_py() for payload in payloads)
        contents = map(
            read, bodies, media.to_pylist(), transfers.to_pylist(), codings.to_pylist()
        )
        return pa.array(contents, _CONTENT_TYPE, size=len(payloads))

    return read_payloads


def _dechunk(payload: bytes) -> bytes:
    """Join the chunks of a body. Many crawlers have done so already and kept the header."""
    chunks, position = [], 0
    while (size := _CHUNK_SIZE.match(payload, position)) and (
        length := int(size[1], 16)
    ):
        chunks.append(payload[size.end() : (position := size.end() + length)])
    return b"".join(chunks) if chunks or size else payload


def _inflate(payload: bytes, coding: str, most: int) -> bytes:
    if coding == "identity" or not payload:
        return payload
    if coding not in ("gzip", "x-gzip", "deflate"):
        raise ValueError(f"unknown content encoding {coding}")
    has_header = coding != "deflate" or int.from_bytes(payload[:2]) % 31 == 0
    inflated = zlib.decompressobj(
        zlib.MAX_WBITS + 32 if has_header else -zlib.MAX_WBITS
    ).decompress(payload, most + 1)
    if len(inflated) > most:
        raise ValueError(f"over {most} bytes")
    return inflated


def _decode(payload: bytes, media: str) -> str:
    """Decode by a byte order mark, the HTTP header or the markup, and else as UTF-8."""
    if payload.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return payload.decode("utf-16", "replace")
    declared = _CHARSET.search(media.encode()) or _CHARSET.search(
        payload, 0, _DECLARATION_BYTES
    )
    if (
        declared
        and declared[1].lower() != b"utf-8"
        and not payload.startswith(codecs.BOM_UTF8)
    ):
        try:
            return (
                payload.decode(declared[1].decode(), "replace")
                .encode(errors="replace")
                .decode()
            )
        except (LookupError, UnicodeError):
            pass
    return payload.decode("utf-8-sig", "replace")
