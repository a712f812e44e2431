"""Tests for secret scanning. All credentials here are fake."""

import hashlib
import random
import re
import time

import pytest

from rainledger.llm import queries
from rainledger.llm.assignments import find_sensitive_literals, sensitivity
from rainledger.llm.secret_scan import find_secrets, redact_secrets
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_docs_df,
    generate_text,
    table,
    add_conflicting_columns,
)

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

EXPECTED_SECRETS_BY_TEXT = {
    'a = "Zq8!vT2#pL"\nb = a\ndb_password = b': ["Zq8!vT2#pL"],
    'head = "Zq8v"\ntail = "T2pL9x"\nclientSecret = head + tail': ["Zq8v", "T2pL9x"],
    'head = "Zq8v"\ntail = "T2pL9x"\nPWD=head+tail': ["Zq8v", "T2pL9x"],
    'BASE=Zq8vT2pL9x\nexport DB_PASS="${BASE}-1"': ["Zq8vT2pL9x", "-1"],
    '{"user": "ann", "passphrase": "Zq8!vT2#pL"}': ["Zq8!vT2#pL"],
    "<config><password>Zq8!vT2#pL</password></config>": ["Zq8!vT2#pL"],
    "login --user ann --access-key Zq8vT2pL9x --verbose": ["Zq8vT2pL9x"],
    'signing_key: str = "Zq8!vT2#pL"': ["Zq8!vT2#pL"],
    "settings['AWS_SECRET_ACCESS_KEY'] = 'Zq8/vT2+pL'": ["Zq8/vT2+pL"],
    "credentials:\n  pwd: Zq8!vT2#pL\n  port: 5432": ["Zq8!vT2#pL"],
    'a = "Zq8!vT2#pL"\na = "Yr7?uS1%oK"\npwd := a': ["Yr7?uS1%oK"],
}
CLEAN_TEXTS = [
    'greeting = "Zq8!vT2#pL"',
    'pwd = os.environ["DB_PWD"]',
    "pwd = read_from_vault(name)",
    'pwd = "${FROM_VAULT}"',
    'pwd = "<your password>"',
    'pwd = "xxxxxxxxxx"',
    'password_prompt = "Zq8!vT2#pL"',
    'public_key = "Zq8!vT2#pL"',
    'if pwd == "Zq8!vT2#pL": stop',
    "The key: perseverance. The pass: narrow.",
    'pwd = a\na = "Zq8!vT2#pL"',
    generate_text(1, 500),
]


def find_pattern_spans(text):
    rules = [("assign", re.compile(ASSIGNMENT_PATTERN, re.I | re.A), 2, 8)]
    rules += [
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 16),
        ("hex", re.compile("[0-9a-f]+"), 0, 32),
    ]
    spans = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, pattern, group, min_length) in enumerate(rules)
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(spans)]


def test_query_returns_all_pattern_matches_with_code_point_offsets(spark, tmp_path):
    fragments = ["token", "PassWord", "api_key", "ſecret", ":", " = ", '"']
    fragments += ["AKIA", "ABCDEF12", "0123abcd" * 2, "😀", " ", "\n"]
    rng = random.Random(1)
    texts = [
        None,
        "",
        "token:secret:abcdefgh",
        *("".join(rng.choices(fragments, k=60)) for _ in range(300)),
    ]
    make_docs_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = queries.secret_spans(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts) and all(
        any(row[name] for row in rows) for name in ("n_assign", "n_access", "n_hex")
    )
    for row in rows:
        spans = find_pattern_spans(texts[row.doc_id])
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("literal")
        ] == spans
        assert row[1:4] == tuple(
            sum(span.startswith(kind) for span in spans)
            for kind in ("assign", "access", "hex")
        )


def test_traces_literals_to_sensitive_names_and_ignores_clean_text(spark):
    secrets_by_text = {
        row.text: [
            row.text[span.start : span.end]
            for span in row.secrets
            if span.kind == "literal"
        ]
        for row in find_secrets(
            make_docs_df(spark, [*EXPECTED_SECRETS_BY_TEXT, *CLEAN_TEXTS])
        ).collect()
    }
    assert secrets_by_text == EXPECTED_SECRETS_BY_TEXT | {
        text: [] for text in CLEAN_TEXTS
    }


@pytest.mark.parametrize(
    ("name", "weight"),
    [("dbPassword", 1), ("x.API-KEY", 1), ("GH_TOKEN2", 0.9), ("monkey", 0)],
)
def test_names_are_split_into_words(name, weight):
    assert sensitivity(name) == weight


@pytest.mark.parametrize(
    "piece",
    ["a", "a ", " ", 'a="', "a='\\", "pwd = pwd + pwd\n", "a=${", "<a", "--a ", "a:["],
)
def test_scans_adversarial_text_in_linear_time(piece):
    start_time = time.perf_counter()
    list(find_sensitive_literals("pwd = 'x'\nb" + piece * 50_000))
    assert time.perf_counter() - start_time < 5


def test_overlapping_spans_are_redacted_once(spark):
    texts = [None, "", f"é token={'ab12' * 8} and pwd='Zq8!vT2#pL'."]
    redacted_df = redact_secrets(make_docs_df(spark, texts)).orderBy("doc_id")
    assert [row.text for row in redacted_df.collect()] == [
        None,
        "",
        "é [SECRET] and pwd='[SECRET]'.",
    ]


def test_handles_edge_cases(spark):
    long_text = generate_text(2, 200_000) + " passwd: abcd1234"
    docs = table(spark, [(None, None), (1, long_text), (1, long_text)])
    scanned_df = find_secrets(add_conflicting_columns(docs, "secrets"))
    assert sorted(
        [span.end for span in row.secrets] for row in scanned_df.collect()
    ) == [[], *[[len(long_text)]] * 2]
    assert_conflicting_columns_preserved(scanned_df)
    assert find_secrets(docs.limit(0)).isEmpty()
