"""Tests for anchor-based PII detection, covering reference regexes and additional PII types.

All addresses, numbers and credentials in this file are synthetic test data.
"""

import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_same_rows, collect_rows
from tests.llm.samples import documents, make_edge_case_documents, with_extra_columns
from tidemark.llm import pii

SCANNER = pii.PiiScanner()
PEM_BLOCK = "-----BEGIN PRIVATE KEY-----{}-----END PRIVATE KEY-----"


def extract_digits(text: str) -> list[int]:
    return list(map(int, re.findall("[0-9]", text)))


def passes_luhn(text: str) -> bool:
    weighted = [
        digit * (1 + i % 2) for i, digit in enumerate(extract_digits(text)[::-1])
    ]
    return sum(extract_digits(str(weighted))) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda t: 12 <= len(extract_digits(t)) <= 19 and passes_luhn(t),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def find_reference_spans(text: str) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


TEXT_FRAGMENTS = [
    *"@.+- ()_a09:",
    "😀",
    "İ",
    "٣",
    "a@b.c",
    "1.2",
    "255.",
    "256",
    "0000",
    "4242 ",
    "+1234",
]


@settings(max_examples=1_500, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=8, max_size=40).map("".join))
def test_common_pii_types_match_reference_regexes(text):
    assert [
        span for span in SCANNER.spans(text) if span.kind in REFERENCE_RULES
    ] == find_reference_spans(text)


@pytest.mark.parametrize(
    ("text", "found"),
    [
        ("a@b@c.de a@b.c_d@e.f", {"email": ["b@c.de", "a@b.c", "_d@e.f"]}),
        ("999.1.2.3.4 0001.2.3.255.6.7.8.9", {"ip": ["0001.2.3.255", "6.7.8.9"]}),
        ("4242-4242 4242 4242, 4242 4242 4242 4241", {"card": ["4242-4242 4242 4242"]}),
        ("+1 (555) 010-0199. +12345678", {"phone": ["+1 (555) 010-0199"]}),
        ("ann [AT] example.org", {"masked_email": ["ann [AT] example.org"]}),
        ("from 2001:db8::8a2e:7334.", {"ipv6": ["2001:db8::8a2e:7334"]}),
        ("ftp://ann:pw@host/file", {"url_login": ["ann:pw"]}),
        (
            "IBAN: GB82 WEST 1234 5698 7654 32 OK",
            {"iban": ["GB82 WEST 1234 5698 7654 32"]},
        ),
        ("Account number: 12-345678 now", {"account": ["12-345678"]}),
        ('password=letmein. TOKEN = "0a1b2c3d"', {"secret": ["letmein", "0a1b2c3d"]}),
        ("key AKIA" + "EXAMPLE0" * 2, {"access_key": ["AKIA" + "EXAMPLE0" * 2]}),
        ("4242 4242 4242 4242 12/31", {"joined_card": ["4242 4242 4242 4242"]}),
        ("order 1077 4242424242424242 123", {"joined_card": ["4242424242424242"]}),
        (
            "+1 (555) 010-0199 10.0.0.1",
            {"joined_phone": ["+1 (555) 010-0199"], "ip": ["10.0.0.1"]},
        ),
        (
            "Tel: (555) 0199, telephone 555 0100",
            {"local_phone": ["(555) 0199", "555 0100"]},
        ),
        (
            "12 Old Mill Road, 7 5th LANE",
            {"street_address": ["12 Old Mill Road", "7 5th LANE"]},
        ),
        ("Bearer " + "example0" * 3 + ".", {"bearer_token": ["example0" * 3]}),
        (
            PEM_BLOCK.format(f"\n{'Example0' * 8}\n"),
            {"private_key": [f"\n{'Example0' * 8}\n"]},
        ),
        (
            "1 2 3 4242 4242 4242 4242 5 6, hotel 1234567, 3 cars on the road, a 4 Lane Roadway",
            {},
        ),
        ("the bearer of news " + PEM_BLOCK.format("..."), {}),
        (
            "The secret: patience. A token gesture at 12:30:45, std::vector, on account of 1999.",
            {},
        ),
        ("See https://example.org/a@b or IBAN GB83 WEST 1234 5698 7654 32", {}),
    ],
)
def test_span_boundaries_and_validation(text, found):
    spans = [(kind, text[start:end]) for kind, start, end in SCANNER.spans(text)]
    assert spans == [
        (kind, value) for kind, values in found.items() for value in values
    ]


@pytest.mark.parametrize("opening", ["", "+1"])
@pytest.mark.parametrize(
    "unit",
    [
        "1",
        "1.",
        "1 ",
        " ",
        "a@",
        ":",
        "+1",
        "token=",
        "iban A",
        "://a",
        "akia",
        "tel1",
        "A Road",
    ],
)
def test_scans_adversarial_input_in_linear_time(opening, unit):
    start = time.process_time()
    SCANNER.spans(opening + unit * 40_000 + "1")
    assert time.process_time() - start < 5


def test_detects_and_redacts_pii_in_dataframe(spark):
    edge_cases = make_edge_case_documents()
    docs = documents(
        spark, [(1, "😀 http://ann:pw@example.org and 10.0.0.1"), *edge_cases]
    )
    detections = pii.detect_pii(docs).collect()
    spans = {row.doc_id: list(map(tuple, row.spans)) for row in detections}
    assert spans.pop(1) == [("url_login", 9, 15), ("email", 13, 27), ("ip", 32, 40)]
    assert spans == {doc_id: [] for doc_id, _ in edge_cases}
    assert_same_rows(
        pii.redact(docs),
        with_extra_columns([(1, "😀 http://[URL_LOGIN] and [IP]"), *edge_cases]),
    )
    assert collect_rows(pii.detect_pii(documents(spark, []))) == []
