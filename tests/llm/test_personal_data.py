"""Test the PII parsers against reference regexes and on types that require a context cue.

All addresses, numbers and credentials in this file are synthetic test data.
"""

import random
import re

import pytest
from pyspark.sql.functions import size

from tests.llm.support import documents, with_conflicting_columns
from textsignal.llm.personal_data import (
    BASE_KINDS,
    find_personal_data,
    redact_personal_data,
)


def extract_digits(text):
    return [int(char) for char in text if char.isdigit()]


def is_card(text):
    luhn_doubled = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]
    digits = extract_digits(text)[::-1]
    checksum = sum(digits[::2]) + sum(luhn_doubled[digit] for digit in digits[1::2])
    return 16 <= len(digits) <= 19 and checksum % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}


def find_spans_by_regex(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def detect_spans(spark, texts):
    rows = find_personal_data(documents(spark, list(enumerate(texts)))).collect()
    return [[tuple(span) for span in row.spans] for row in rows]


def test_base_spans_match_reference_regexes(spark):
    rng = random.Random(1)
    fragments = [*"@@...+- ()aZé🙂İ_\0", "1", "0", "25", "256", "007", "1.2", ".3.4"]
    fragments += ["4242 4242", "b.org"]
    fragments += [
        "4242424242424242",
        "+1 (555) ",
        "account ",
        "token=",
        "://",
        "::",
        " Road",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(20_000)
    ]
    actual = [
        [span for span in spans if span[0] in BASE_KINDS]
        for spans in detect_spans(spark, texts)
    ]
    assert actual == [find_spans_by_regex(text) for text in texts]
    assert {span[0] for spans in actual for span in spans} == set(BASE_KINDS)


def test_detects_pii_requiring_scheme_or_context_cue(spark):
    cases = {
        "write to jo [at] example [dot] org.": [
            ("masked_email", "jo [at] example [dot] org")
        ],
        "host 2001:DB8::8a2e:7334, at 12:30:45": [("ipv6", "2001:DB8::8a2e:7334")],
        "ftp://jo:hunter2@host/ and http://host/": [("login", "jo:hunter2")],
        "IBAN: GB82 WEST 1234 5698 7654 32 2 times": [
            ("account", "GB82 WEST 1234 5698 7654 32")
        ],
        "IBAN: GB83 WEST 1234 5698 7654 32": [],
        "Account no. 0012-3456 of 2020, account of 7": [("account", "0012-3456")],
        'API_KEY = "a5a6b8714a59", the secret: happiness.': [
            ("secret", "a5a6b8714a59")
        ],
        "at 221 North 5th Street, a 3 lane road": [("street", "221 North 5th Street")],
        "std::vector and dead::beef": [],
    }
    for (text, expected), spans in zip(cases.items(), detect_spans(spark, list(cases))):
        assert [(kind, text[start:end]) for kind, start, end in spans] == expected


@pytest.mark.parametrize(
    "unit", ["1", "1.", "a@", "+1", "token=", "account ", ":", "x://", " Road"]
)
def test_detects_email_after_long_run_of_anchors(spark, unit):
    text = unit * 50_000 + ", jo@example.org"
    assert ("email", len(text) - 14, len(text)) in detect_spans(spark, [text])[0]


def test_edge_case_rows_and_redaction(spark):
    text = "é 10.0.0.1@example.org or +49 30 555 0100."
    rows = [(1, None), (2, ""), (None, text), (None, text)]
    detected = find_personal_data(
        with_conflicting_columns(documents(spark, rows), "spans", "kind")
    )
    redacted = redact_personal_data(detected).select(size("spans"), "text", "kind")
    expected = [
        (0, None),
        (0, ""),
        (3, "é <IP> or <PHONE>."),
        (3, "é <IP> or <PHONE>."),
    ]
    assert [tuple(row) for row in redacted.collect()] == [
        (*row, "clash") for row in expected
    ]
    assert detect_spans(spark, []) == []
