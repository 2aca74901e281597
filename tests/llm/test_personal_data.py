"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_sorted,
    generate_text,
    uses_python_udf,
    with_conflicting_columns,
)
from tillwise.llm.personal_data import (
    fit,
    redact_pii,
    standard_detector,
    with_pii_spans,
)
from tillwise.llm.personal_examples import generate_labelled_texts
from tillwise.sources.scratch import materialize


@pytest.fixture(scope="module")
def detector(spark):
    return standard_detector(spark)


def strict_spans_by_hand(text: str | None) -> list[dict]:
    def extract_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_valid_card(value: str) -> bool:
        luhn_terms = [
            sum(divmod(digit << i % 2, 10))
            for i, digit in enumerate(reversed(extract_digits(value)))
        ]
        return 16 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0

    formats = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        {"kind": kind, "start": match.start(), "end": match.end()}
        for kind, (pattern, is_valid) in formats.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_base_spans_match_reference_regexes_and_are_preserved(spark, detector):
    rng = random.Random(6)
    fragments = [
        *"..--  +@_(😀\n",
        "a@b.c",
        "1.2",
        ".0255",
        ".256",
        "25",
        "+1 555",
        "4111 1111",
        "1" * 8,
        "4" + "1" * 15,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        *["".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(1500)],
    ]
    spans_df = with_pii_spans(
        with_conflicting_columns(
            make_documents_df(spark, texts), "spans", "base_spans"
        ),
        detector,
    )
    rows = collect_sorted(spans_df)
    assert [row["base_spans"] for row in rows] == list(map(strict_spans_by_hand, texts))
    assert all(
        [span for span in row["spans"] if span in row["base_spans"]]
        == row["base_spans"]
        for row in rows
    )
    assert {span["kind"] for row in rows for span in row["base_spans"]} == {
        "email",
        "ip",
        "card",
        "phone",
    }
    assert not uses_python_udf(spans_df)


def test_redacts_pii_based_on_format_and_context(spark, detector):
    pii_cases = {
        "😀 ﻿ jo.doe@mail.example.org﻿, 10.0.0.7!": "😀 ﻿ [EMAIL]﻿, [IP]!",
        "write to jane [at] example [dot] org today": "write to [EMAIL] today",
        "we moved; (415) 555-0134 is new": "we moved; [PHONE] is new",
        "Phone: 4155550134": "Phone: [PHONE]",
        "my card 4111 1111 1111 1112 was mistyped": "my card [CARD] was mistyped",
        "from 10.20.30.41 4111111111111111 came": "from [IP] [CARD] came",
        "seen at 2001:db8::8a2e:370:7334 twice": "seen at [IP] twice",
        "filed as 078-05-1120.": "filed as [SSN].",
        "pay DE89 3704 0044 0532 0130 00 now": "pay [IBAN] now",
    }
    clean = [
        "Order no. 4155550134",
        "on 2024-03-15 at 12:30:45",
        "it weighs 12500000 kg",
        "pi is 3.14159265",
    ]
    clean += [
        "tracking 4111111111111112",
        "ISBN 978-3-16-148410-0",
        "look at example.com",
        generate_text(1, 300),
        *EDGE_CASE_TEXTS,
    ]
    clean += ["hash 5c378282246310005ad", 'id = "078051120b9ec"']
    rows = collect_sorted(
        redact_pii(make_documents_df(spark, [*pii_cases, *clean]), detector)
    )
    assert [row["text"] for row in rows] == [*pii_cases.values(), *clean]


def test_precision_and_recall_on_holdout_set(spark, detector):
    holdout_df = materialize(
        generate_labelled_texts(spark, 5000).subtract(generate_labelled_texts(spark))
    )
    rows = with_pii_spans(
        holdout_df.withColumnRenamed("spans", "known"), detector
    ).collect()
    true_positives = sum(len({*row.known} & {*row.spans}) for row in rows)
    assert true_positives / sum(len(row.known) for row in rows) > 0.93
    assert true_positives / sum(len(row.spans) for row in rows) > 0.93


def test_long_runs_and_many_matches_avoid_quadratic_runtime(spark, detector):
    texts = [
        "a" * 300_000 + "@",
        "1" * 300_000,
        "1 " * 30_000,
        "a@" + "b." * 100_000,
        "é 10.0.0.1 x " * 20_000,
    ]
    rows = collect_sorted(redact_pii(make_documents_df(spark, texts), detector))
    assert [row["text"] for row in rows] == [
        *texts[:3],
        "[EMAIL].",
        "é [IP] x " * 20_000,
    ]


def test_empty_input_returns_no_rows_and_fit_requires_candidates(spark, detector):
    assert with_pii_spans(make_documents_df(spark, []), detector).collect() == []
    with pytest.raises(ValueError, match="no candidates"):
        fit(generate_labelled_texts(spark, 3).withColumn("text", F.lit("nothing")))
