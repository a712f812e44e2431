"""Detect credentials by regex pattern and by the variable names they are assigned to. Requires no shuffle."""

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    least,
    lit,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from rainledger.llm import documents
from rainledger.llm.assignments import find_candidate_lines, find_sensitive_literals

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "literal")

# Patterns for secret assignments, access keys and hexadecimal keys.
_ASSIGNMENT_PATTERN = re.compile(
    r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
_MIN_ASSIGNED_LENGTH = 8
_KEY_PATTERNS = {
    "access": re.compile(r"AKIA[A-Z0-9]{12,}"),
    "hex": re.compile(r"[0-9a-f]{32,}"),
}

# Placeholders that are not real secrets: template variables, masks, keywords, example values and paths.
_PLACEHOLDER = (
    r"(?i)^(\$\{?\w+\}?|\{\{.*\}\}|\{\w*\}|<.*>|%\(?\w+\)?[%s]?|[x*.#_-]+|null|none|nil|true|false|undefined"
    r"|(your|my|example|dummy|sample|insert|replace)[_ -].*|change_?me|redacted|password|secret|[.~]*/[a-z._/-]+)$"
)

_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "name": pa.string(),
            "literal": pa.string(),
            "quoted": pa.bool_(),
            "sensitivity": pa.float64(),
            "length": pa.float64(),
            "kinds": pa.int32(),
        }
    )
)


def find_secrets(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Add a ``secrets`` column of spans, each with a ``kind``, ``start``, ``end``, target ``name`` and ``score``.

    Spans of kind ``assign``, ``access`` and ``hex`` are full regex matches (leftmost and
    non-overlapping within a kind) and score 1. A ``literal`` is a value assigned to a sensitive name,
    directly or through other variables, concatenation or interpolation. Its score is the name's
    sensitivity multiplied by how closely the value resembles a secret. It is reported if it scores
    at least ``min_score`` and is not already covered by an ``assign`` span.

    Offsets are zero-based code point positions with an exclusive end. Spans are sorted by start,
    then by kind in the order above. Null and empty texts have no spans. Rows are scanned
    independently, in time linear in the text length. An existing ``secrets`` column is overwritten.
    """

    @arrow_udf(from_arrow_type(_FINDINGS_TYPE))
    def scan_texts(texts: pa.Array) -> pa.Array:
        return pa.array([_scan_text(text.as_py()) for text in texts], _FINDINGS_TYPE)

    def score_finding(finding: Column) -> Column:
        return struct(
            finding["start"].alias("start"),
            array_position(lit(list(KINDS)), finding["kind"]).alias("rank"),
            *[finding[name].alias(name) for name in ("end", "kind", "name")],
            when(finding["kind"] == "literal", _literal_score(finding))
            .otherwise(1.0)
            .alias("score"),
        )

    spans = sort_array(
        F.filter(
            transform(scan_texts(documents.text()), score_finding),
            lambda span: span["score"] >= min_score,
        )
    )
    return docs.withColumn(
        "secrets", transform(spans, lambda span: span.dropFields("rank"))
    )


def redact_secrets(
    docs: DataFrame, mask: str = "[SECRET]", min_score: float = 0.5
) -> DataFrame:
    """Run :func:`find_secrets` and replace the detected spans in ``text`` with ``mask``.

    Overlapping or adjacent spans share a single mask. Null texts stay null.
    """

    @arrow_udf("string")
    def mask_texts(texts: pa.Array, secrets: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), secrets.to_pylist(), strict=True)
        return pa.array(
            [text and _mask_spans(text, spans, mask) for text, spans in pairs],
            pa.string(),
        )

    return find_secrets(docs, min_score).withColumn(
        "text", mask_texts("text", "secrets")
    )


def _scan_text(text: str) -> list[dict]:
    findings = [
        {"kind": kind, "start": match.start(), "end": match.end()}
        for kind, pattern in _KEY_PATTERNS.items()
        for match in pattern.finditer(text)
    ]
    covered = bytearray(len(text))
    for line_bounds in find_candidate_lines(text):
        for match in _ASSIGNMENT_PATTERN.finditer(text, *line_bounds):
            if len(match[2]) >= _MIN_ASSIGNED_LENGTH:
                findings.append(
                    {"kind": "assign", "start": match.start(), "end": match.end()}
                )
                covered[match.start() : match.end()] = b"\1" * len(match[0])
    literals = (
        span
        for span in find_sensitive_literals(text)
        if not all(covered[span["start"] : span["end"]])
    )
    return findings + [{"kind": "literal", **span} for span in literals]


def _literal_score(finding: Column) -> Column:
    """Score a literal by name sensitivity, length and character diversity.

    Placeholders score 0. Unquoted words and phrases are penalised because they are usually prose.
    """
    length_score = least(finding["length"] / 8, lit(1.0))
    diversity_score = least(finding["kinds"] / 3, lit(1.0))
    value_score = (
        when(
            finding["literal"].rlike(_PLACEHOLDER)
            | finding["literal"].rlike(r"\s\S+\s"),
            0.0,
        )
        .when(finding["quoted"], 0.5 + 0.5 * diversity_score)
        .when(
            finding["literal"].rlike(r"^[\p{L}_.!?:-]+$") | (finding["kinds"] < 2), 0.3
        )
        .otherwise(0.25 + 0.75 * diversity_score)
    )
    return finding["sensitivity"] * length_score * value_score


def _mask_spans(text: str, spans: list[dict], mask: str) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span["start"] > cursor or not parts:
            parts += [text[cursor : span["start"]], mask]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
