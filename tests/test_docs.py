"""Tests that the documentation stays in sync with the code."""

import re
from pathlib import Path

from rainledger.plans import all_queries

QUERY_DOCS_PATH = Path(__file__).resolve().parent.parent / "docs" / "queries.md"


def test_query_docs_match_docstrings():
    entries = re.findall(
        r"^### (\w+)\n\n(.+?)\n\n",
        QUERY_DOCS_PATH.read_text(),
        re.DOTALL | re.MULTILINE,
    )
    descriptions = {name: text.split() for name, text in entries}
    assert descriptions == {
        name: query.__doc__.split() for name, query in all_queries().items()
    }
