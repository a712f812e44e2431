"""Extract plain text and metadata from HTML pages."""

import html
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

PAGE_TYPE = pa.struct(
    {
        "text": pa.string(),
        "title": pa.string(),
        "declared_language": pa.string(),
        "links": pa.list_(pa.string()),
    }
)

# Elements whose opening and closing tags are treated as line breaks.
_BLOCK_ELEMENTS = (
    "address article aside blockquote body br dd div dl dt figcaption footer form h1 h2 h3 h4 h5 h6 "
    "header hr li main nav ol option p pre section table td th title tr ul"
).split()

_ATTRIBUTES = r"""(?:[^<>"']++|"[^"<]*+"|'[^'<]*+'|["'])*+"""
_HIDDEN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|(script|style|template)\b.*?(?:</\1\s*>|\Z))",
    re.DOTALL | re.IGNORECASE,
)
_BLOCK_TAG = re.compile(
    rf"</?(?:{'|'.join(_BLOCK_ELEMENTS)})(?![\w-]){_ATTRIBUTES}>", re.IGNORECASE
)
_TAG = re.compile(rf"<[/!?]?[A-Za-z]{_ATTRIBUTES}>")
_TITLE = re.compile(r"<title\b[^<>]*>([^<]*)", re.IGNORECASE)
_LANGUAGE = re.compile(
    r"""<html\b[^<>]*?[\s:]lang\s*=\s*["']?([\w-]+)""", re.IGNORECASE
)
_ANCHOR = re.compile(rf"<a(\s{_ATTRIBUTES})>", re.IGNORECASE)
_LINK = re.compile(r"""\shref\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+))""", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{32,};?")


def parse_page(markup: str) -> dict:
    """Extract a page's visible ``text``, ``title``, ``declared_language`` and ``links``.

    Comments, scripts and styles are removed, even if unclosed. Each block element becomes a line,
    with whitespace collapsed. Malformed markup is tolerated.
    """
    visible = _OVERLONG_REFERENCE.sub("�", _HIDDEN.sub("", markup))
    lines = _TAG.sub("", _BLOCK_TAG.sub("\n", visible.replace("\n", " "))).split("\n")
    title = _TITLE.search(visible)
    language = _LANGUAGE.search(visible)
    links = filter(None, map(_LINK.search, _ANCHOR.findall(visible)))
    return {
        "text": "\n".join(filter(None, map(_normalise_text, filter(None, lines)))),
        "title": title and _normalise_text(title[1]),
        "declared_language": language and language[1],
        "links": [html.unescape(link[link.lastindex]) for link in links],
    }


def page_content(markup: Column) -> Column:
    """Apply :func:`parse_page` to an HTML column and return a struct column. Null pages are treated as empty."""

    @arrow_udf(from_arrow_type(PAGE_TYPE))
    def parse_pages(pages: pa.Array) -> pa.Array:
        return pa.array([parse_page(page.as_py() or "") for page in pages], PAGE_TYPE)

    return parse_pages(markup)


def _normalise_text(text: str) -> str:
    return " ".join(html.unescape(text).split())
