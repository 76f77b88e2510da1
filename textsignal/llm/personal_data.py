"""Detect and redact personal data (PII) using anchor expansion.

A single Aho-Corasick pass finds every anchor in a text: at signs, digits, URL schemes and keywords.
Each anchor is passed to a small parser, which expands it to a candidate span and validates it.
A parser never revisits text that it has consumed, so the scan runs in linear time.
"""

from __future__ import annotations

import ipaddress
from collections import defaultdict
from collections.abc import Callable, Iterator
from string import ascii_letters, digits, hexdigits
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from textsignal.llm import arrays

# PII kinds identified by format alone. The others require a URL scheme or a keyword.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "masked_email", "ipv6", "login", "account", "secret", "street")

# Keywords that precede an account identifier or a secret, or that end a street name.
ACCOUNT_KEYWORDS = (
    "account",
    "acct",
    "iban",
    "passport",
    "routing",
    "ssn",
    "social security",
    "tel:",
)
SECRET_KEYWORDS = ("password", "passwd", "secret", "token", "_key", "-key", "apikey")
STREET_KEYWORDS = (
    " street",
    " avenue",
    " road",
    " boulevard",
    " lane",
    " drive",
    " ave.",
    " rd.",
)
_NUMBER_LABELS = ("number", "no", "nr", "id", "is")

_DIGITS = frozenset(digits)
_LETTERS = frozenset(ascii_letters)
_ALPHANUMERIC = _DIGITS | _LETTERS
_HOST_CHARACTERS = _ALPHANUMERIC | {"-"}
_MAILBOX_CHARACTERS = _HOST_CHARACTERS | set("._%+")
_LOGIN_CHARACTERS = _MAILBOX_CHARACTERS | set("~!$&'()*,;=:")
_SECRET_CHARACTERS = _MAILBOX_CHARACTERS | set("/=!$&*@#")
_PHONE_CHARACTERS = _DIGITS | set(" ().-")
_IPV6_CHARACTERS = frozenset(hexdigits + ":")
_MAX_STREET_WORDS = 3
_MAX_ACCOUNT_CHARACTERS = 34


class Candidate(NamedTuple):
    """A span consumed by a parser, and whether it passed validation as personal data."""

    start: int
    end: int
    is_valid: bool = True


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add a ``spans`` column listing the ``kind, start, end`` of every PII match in ``text``.

    Offsets are in code points, end exclusive. Spans are sorted in ``KINDS`` order, then by start.
    Matches of the same kind are leftmost and non-overlapping; a candidate that fails validation is
    dropped, and no part of it is retried. Null or empty text has no spans. Each row is processed
    independently, regardless of its other columns, and an existing ``spans`` column is replaced.
    """
    schema = "array<struct<kind: string, start: int, end: int>>"
    return docs.withColumn(
        "spans", arrays.make_text_udf(lambda: _Scanner().scan, schema)("text")
    )


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Replace each PII span in ``text`` with a tag such as ``<EMAIL>``, preserving nulls.

    Overlapping spans are merged and use the first span's tag.
    """
    return docs.withColumn(
        "text", arrays.make_text_udf(lambda: _Scanner().redact, "string")("text")
    )


class _Scanner:
    """PII scanner backed by an Aho-Corasick automaton that maps each anchor to its parsers."""

    def __init__(self) -> None:
        parsers_by_anchor = defaultdict(list)
        for kind, (anchors, parse) in _build_rules().items():
            for anchor in anchors:
                parsers_by_anchor[anchor].append(
                    (KINDS.index(kind), len(anchor), parse)
                )
        self._automaton = ahocorasick.Automaton()
        for anchor, parsers in parsers_by_anchor.items():
            self._automaton.add_word(anchor, parsers)
        self._automaton.make_automaton()

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return the PII spans of each text."""
        fields = [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
        return pa.array(
            [spans for _, spans in self._scanned(texts)], pa.list_(pa.struct(fields))
        )

    def redact(self, texts: pa.Array) -> pa.Array:
        """Return each text with its PII spans replaced by tags."""
        redacted = []
        for text, spans in self._scanned(texts):
            parts, cursor = [], 0
            for kind, start, end in sorted(spans, key=lambda span: span[1:]):
                if start >= cursor:
                    parts += text[cursor:start], f"<{kind.upper()}>"
                cursor = max(cursor, end)
            redacted.append("".join([*parts, text[cursor:]]))
        return pa.array(redacted, pa.string(), mask=texts.is_null())

    def _scanned(self, texts: pa.Array) -> Iterator[tuple[str, list]]:
        for text, lowercase_text in zip(
            arrays.strings(texts), arrays.strings(pc.ascii_lower(texts))
        ):
            yield text, self._spans(text, lowercase_text)

    def _spans(self, text: str, lowercase_text: str) -> list[tuple[str, int, int]]:
        consumed_until, matches = [0] * len(KINDS), []
        for last_index, parsers in self._automaton.iter(lowercase_text):
            for kind_index, anchor_length, parse in parsers:
                start = last_index + 1 - anchor_length
                floor = consumed_until[kind_index]
                if start >= floor and (
                    candidate := parse(text, start, last_index + 1, floor)
                ):
                    consumed_until[kind_index] = candidate.end
                    if candidate.is_valid:
                        matches.append((kind_index, candidate.start, candidate.end))
        return [
            (KINDS[kind_index], start, end)
            for kind_index, start, end in sorted(matches)
        ]


def _build_rules() -> (
    dict[str, tuple[tuple[str, ...], Callable[..., Candidate | None]]]
):
    """Map each PII kind to its anchors and parser.

    A parser takes the text, the anchor's start and end, and ``floor``, the lowest usable offset.
    """
    return {
        "email": (("@",), _parse_email),
        "ip": (tuple(f"{digit}." for digit in digits), _parse_ipv4),
        "card": (tuple(digits), _parse_card),
        "phone": (tuple(f"+{digit}" for digit in digits), _parse_phone),
        "masked_email": (("[at]", "(at)", " [at] ", " (at) "), _parse_masked_email),
        "ipv6": (
            tuple(f":{char}" for char in sorted(_IPV6_CHARACTERS - set("ABCDEF"))),
            _parse_ipv6,
        ),
        "login": (("://",), _parse_login),
        "account": (ACCOUNT_KEYWORDS, _parse_account),
        "secret": (SECRET_KEYWORDS, _parse_secret),
        "street": (STREET_KEYWORDS, _parse_street),
    }


def _parse_email(
    text: str, start: int, end: int, floor: int, dots: tuple = (".",)
) -> Candidate | None:
    """Parse an email address: a local part, the anchor, and a domain with at least two labels."""
    span_start = _scan_backward(text, start, _MAILBOX_CHARACTERS, floor)
    span_end = end
    num_labels = 0
    while (label_end := _scan_forward(text, end, _HOST_CHARACTERS)) > end:
        span_end, num_labels = label_end, num_labels + 1
        end = label_end + next(
            (len(dot) for dot in dots if text.startswith(dot, label_end)), 0
        )
    return (
        Candidate(span_start, span_end)
        if span_start < start and num_labels > 1
        else None
    )


def _parse_masked_email(
    text: str, start: int, end: int, floor: int
) -> Candidate | None:
    """Parse an email address obfuscated against scrapers, such as ``name [at] host [dot] org``."""
    return _parse_email(
        text, start, end, floor, (".", "[dot]", "(dot)", " [dot] ", " (dot) ")
    )


def _parse_ipv4(text: str, start: int, end: int, floor: int) -> Candidate | None:
    """Parse an IPv4 address: four dot-separated octets, each at most 255."""
    span_start, span_end = _scan_backward(text, start, _DIGITS, floor), end - 1
    for _ in range(3):
        if (
            text[span_end : span_end + 1] != "."
            or (octet_end := _scan_forward(text, span_end + 1, _DIGITS)) == span_end + 1
        ):
            return None
        span_end = octet_end
    octets = (octet.lstrip("0") for octet in text[span_start:span_end].split("."))
    return Candidate(
        span_start, span_end, all((len(octet), octet) <= (3, "255") for octet in octets)
    )


def _parse_card(text: str, start: int, end: int, floor: int) -> Candidate:
    """Parse a Luhn-valid card number of 16 to 19 digits, allowing single spaces or hyphens."""
    end = _scan_forward(text, end, _DIGITS)
    while text[end : end + 1] in (" ", "-") and text[end + 1 : end + 2] in _DIGITS:
        end = _scan_forward(text, end + 1, _DIGITS)
    number = text[start:end].replace(" ", "").replace("-", "")
    return Candidate(start, end, 16 <= len(number) <= 19 and _passes_luhn(number))


def _parse_phone(text: str, start: int, end: int, floor: int) -> Candidate | None:
    """Parse a phone number: ``+`` and 8 to 15 digits, allowing spaces, parentheses, dots or hyphens."""
    number = text[start : _scan_forward(text, end, _PHONE_CHARACTERS)].rstrip(" ().-")
    num_digits = sum(char in _DIGITS for char in number)
    return Candidate(start, start + len(number), 8 <= num_digits <= 15)


def _parse_ipv6(text: str, start: int, end: int, floor: int) -> Candidate:
    """Parse an IPv6 address that has at least three groups and is not part of a word."""
    span_start = _scan_backward(text, start, _IPV6_CHARACTERS, floor)
    span_end = _scan_forward(text, end, _IPV6_CHARACTERS)
    try:
        ipaddress.IPv6Address(text[span_start:span_end])
    except ValueError:
        return Candidate(span_start, span_end, False)
    in_word = (
        text[span_start - 1 : span_start].isalnum()
        or text[span_end : span_end + 1].isalnum()
    )
    groups = text[span_start:span_end].replace(":", " ").split()
    return Candidate(span_start, span_end, not in_word and len(groups) > 2)


def _parse_login(text: str, start: int, end: int, floor: int) -> Candidate | None:
    """Parse the username and password between a URL's scheme and host."""
    span_end = _scan_forward(text, end, _LOGIN_CHARACTERS)
    if (
        text[start - 1 : start] in _ALPHANUMERIC
        and span_end > end
        and text.startswith("@", span_end)
    ):
        return Candidate(end, span_end)
    return None


def _parse_account(text: str, start: int, end: int, floor: int) -> Candidate | None:
    """Parse the ID after a keyword: a valid IBAN, or groups containing at least six digits in total."""
    if text[start - 1 : start].isalpha():
        return None
    span_start = _scan_forward(text, end, " :#.=")
    for label in _NUMBER_LABELS:
        if (
            text[
                span_start : (
                    token_end := _scan_forward(text, span_start, _ALPHANUMERIC)
                )
            ].lower()
            == label
        ):
            span_start = _scan_forward(text, token_end, " :#.=")
    compact_id, span_end, iban_end, cursor = "", span_start, 0, span_start
    while (
        len(compact_id) <= _MAX_ACCOUNT_CHARACTERS
        and (token_end := _scan_forward(text, cursor, _ALPHANUMERIC)) > cursor
    ):
        compact_id += text[cursor:token_end]
        iban_end = token_end if _is_iban(compact_id) else iban_end
        if cursor <= span_end + 1 and not _DIGITS.isdisjoint(text[cursor:token_end]):
            span_end = token_end
        cursor = token_end + (text[token_end : token_end + 1] in (" ", "-"))
    if iban_end or text[start:end].lower() == "iban":
        return Candidate(span_start, iban_end or span_end, iban_end > 0)
    return Candidate(
        span_start,
        span_end,
        sum(char in _DIGITS for char in text[span_start:span_end]) >= 6,
    )


def _parse_secret(text: str, start: int, end: int, floor: int) -> Candidate | None:
    """Parse a secret assigned to a keyword: at least eight characters, not all letters."""
    operator_pos = _scan_forward(text, end, " \"'")
    if text[operator_pos : operator_pos + 1] not in ("=", ":"):
        return None
    span_start = _scan_forward(text, operator_pos + 1, " \"'")
    value = text[
        span_start : _scan_forward(text, span_start, _SECRET_CHARACTERS)
    ].rstrip(".")
    return Candidate(
        span_start, span_start + len(value), len(value) >= 8 and not value.isalpha()
    )


def _parse_street(text: str, start: int, end: int, floor: int) -> Candidate | None:
    """Parse a house number, up to three capitalised words or ordinals, and a capitalised suffix."""
    if not text[start + 1].isupper() or text[end : end + 1].isalnum():
        return None
    for num_words in range(_MAX_STREET_WORDS + 1):
        word_start = _scan_backward(text, start, _ALPHANUMERIC, floor)
        word = text[word_start:start]
        if word.isdigit():
            return Candidate(word_start, end, num_words > 0 and len(word) <= 5)
        if (
            not (word.istitle() or word[:-2].isdigit())
            or text[word_start - 1 : word_start] != " "
        ):
            break
        start = word_start - 1
    return None


def _scan_forward(text: str, position: int, allowed: frozenset | str) -> int:
    """Return the end offset of the run of allowed characters starting at ``position``."""
    while position < len(text) and text[position] in allowed:
        position += 1
    return position


def _scan_backward(text: str, position: int, allowed: frozenset, floor: int) -> int:
    """Return the start of the run of allowed characters before ``position``, bounded by ``floor``."""
    while position > floor and text[position - 1] in allowed:
        position -= 1
    return position


def _passes_luhn(number: str) -> bool:
    values = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(number))
    )
    return sum(value // 10 + value % 10 for value in values) % 10 == 0


def _is_iban(compact_id: str) -> bool:
    if not (
        15 <= len(compact_id) <= _MAX_ACCOUNT_CHARACTERS and compact_id[:2].isalpha()
    ):
        return False
    number = "".join(str(int(char, 36)) for char in compact_id[4:] + compact_id[:4])
    return compact_id.isupper() and compact_id[2:4].isdigit() and int(number) % 97 == 1
