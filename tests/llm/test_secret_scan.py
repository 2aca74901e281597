"""Tests for secret scanning. All credentials in this file are fake."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_sorted,
    generate_text,
    uses_python_udf,
    with_conflicting_columns,
)
from tillwise.llm.secret_scan import (
    BASE_RULES,
    SecretRule,
    find_candidate_rules,
    build_trigram_index,
    with_secret_spans,
)
from tillwise.llm.trigram_queries import build_trigram_query

PATTERNS = st.recursive(
    st.sampled_from(
        ["abc", "B", "ca", "[ab]", "[^a]", ".", r"\d", "é", "(?i:cab)", "(?<!x)"]
    ),
    lambda inner: st.builds(
        str.format, st.sampled_from(["{}{}"] * 3 + ["(?:{}|{})"]), inner, inner
    )
    | st.builds(
        "(?:{}){}".format,
        inner,
        st.sampled_from(["?", "*", "+", "{2}", "{4}", "{1,2}", "{5,7}"]),
    ),
    max_leaves=8,
)


@settings(deadline=None, max_examples=200)
@given(st.data())
def test_every_regex_match_satisfies_trigram_query(data):
    pattern = "".join(data.draw(st.lists(PATTERNS, min_size=1, max_size=3)))
    text = data.draw(
        st.from_regex(pattern, fullmatch=True, alphabet="abcABC1é")
    ).lower()
    assert any(
        all(trigram in text for trigram in required_trigrams)
        for required_trigrams in build_trigram_query(pattern) or [()]
    )


@pytest.mark.parametrize(
    ("pattern", "query"),
    [
        ("AKIA[A-Z]+", [["aki", "kia"]]),
        (
            "api_?key",
            [["_ke", "api", "i_k", "key", "pi_"], ["api", "ike", "key", "pik"]],
        ),
        ("(one|two).*end", [["end", "one"], ["end", "two"]]),
        *[
            (pattern, [])
            for pattern in (
                "[0-9a-f]{24,}",
                "abc|x",
                "(?:abc)?",
                r"abc\p{L}",
                "[a[b]]cde",
            )
        ],
    ],
)
def test_builds_expected_trigram_query(pattern, query):
    assert sorted(map(sorted, build_trigram_query(pattern) or ())) == query


def base_spans_by_hand(text: str | None) -> list[dict]:
    rules = [
        (
            "assign",
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        {"kind": kind, "start": match.start(), "end": match.end()}
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span["start"])


def test_indexed_scan_matches_full_scan(spark):
    rng = random.Random(7)
    fragments = [
        *"==: '\"😀İ\n",
        "toKEN",
        "token=",
        "api_key",
        "ApiKey",
        "passwd",
        "AKIA",
        "ABCD1234",
        "0123abcdef01",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *["".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(2000)],
    ]
    texts += ["f" * 500_000, "é secret: abcdef " * 20_000, "token=token = abcdefg"]
    result_df = with_secret_spans(
        with_conflicting_columns(
            make_documents_df(spark, texts), "spans", "rules", "document"
        ),
        BASE_RULES,
    )
    rows = collect_sorted(result_df)
    assert [row["spans"] for row in rows] == list(map(base_spans_by_hand, texts))
    assert {span["kind"] for row in rows for span in row["spans"]} == {
        "assign",
        "access",
        "hex",
    }
    assert rows[0]["rules"] == rows[0]["document"] == "extra" and not uses_python_udf(
        result_df
    )


def test_detects_known_secret_formats_with_null_and_duplicate_ids(spark):
    secrets = {
        "private_key": "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----",
        "github": "ghp_" + "X" * 36,
        "slack": "xoxb-" + "X" * 12,
        "stripe": "sk_live_" + "X" * 24,
        "google": "AIza" + "X" * 35,
        "jwt": "eyJXXXXXXXX.eyJXXXXXXXX.XXXXXXXX",
        "url_password": "://user:made-up@",
    }
    texts = [
        f"db{value}host" if kind == "url_password" else f"a {value} b"
        for kind, value in secrets.items()
    ]
    rows = with_secret_spans(
        make_documents_df(spark, texts, [None, None, 1, 1, 1, 2, 3])
    ).collect()
    assert {
        span.kind: row.text[span.start : span.end] for row in rows for span in row.spans
    } == secrets


def test_prebuilt_index_supports_new_rules_and_prunes_candidates(spark):
    docs_df = make_documents_df(
        spark, [generate_text(1, 50), "a Ticket-42", "tick et-", "ticket-"]
    )
    rules = [SecretRule("t", r"Ticket-\d+")]
    index_df = build_trigram_index(docs_df)
    assert find_candidate_rules(index_df, rules).count() == 2
    assert [
        len(row["spans"])
        for row in collect_sorted(with_secret_spans(docs_df, rules, index_df))
    ] == [0, 1, 0, 0]


def test_handles_empty_input_and_rules_without_trigrams(spark):
    assert with_secret_spans(make_documents_df(spark, [])).collect() == []
    assert with_secret_spans(
        make_documents_df(spark, ["a 12"]), [SecretRule("n", r"\d+")]
    ).first().spans == [("n", 2, 4)]
