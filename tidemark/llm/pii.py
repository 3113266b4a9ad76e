"""Detect and redact personally identifiable information (PII) using anchor expansion.

A single Aho-Corasick pass finds the anchors: at-signs, digits, plus signs, URL schemes and keywords
such as "password". From each anchor, a small deterministic parser expands to the boundaries of the
identifier and validates it. Parsers never rescan text they have consumed, so the runtime is linear
in the text length. No shuffle is required.

Span offsets are in code points, with an exclusive end. Spans of the same kind never overlap; spans
of different kinds may. A candidate that fails validation is discarded entirely. A card or phone
number that fails only because it adjoins other numbers is still reported under a separate kind.
Rows are scanned independently, so duplicate rows and rows with null ids are preserved. Null text
has no spans, and empty input produces an empty result.
"""

import ipaddress
import string
from collections import defaultdict
from collections.abc import Callable, Iterable
from itertools import product
from typing import NamedTuple

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from tidemark.llm.batches import batched_udf

SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"

_DIGITS = frozenset(string.digits)
_ALPHANUMERIC = frozenset(string.ascii_letters) | _DIGITS
_UPPERCASE_AND_DIGITS = frozenset(string.ascii_uppercase) | _DIGITS
_EMAIL_LOCAL_CHARS = _ALPHANUMERIC | frozenset("._%+-")
_HOST_LABEL_CHARS = _ALPHANUMERIC | frozenset("-")
_USER_INFO_CHARS = _ALPHANUMERIC | frozenset("-._~%!$&'()*+,;=:")
_SECRET_CHARS = _ALPHANUMERIC | frozenset("-_+/=.~!@#$%^&*")
_PHONE_CHARS = _DIGITS | frozenset(" ().-")
_IPV6_CHARS = frozenset(string.hexdigits + ":.")
_KEYWORD_SEPARATORS = frozenset(" \t:=#.\"'")
_TOKEN_CHARS = _ALPHANUMERIC | frozenset("-._~+/=")
_PEM_BODY_CHARS = _ALPHANUMERIC | frozenset("+/=\r\n")
_MAX_IBAN_LENGTH = 34
_MAX_STREET_LENGTH = 64

# Digit groupings of printed card numbers, and the leading digits used by payment networks.
_CARD_LAYOUTS = ((16,), (15,), (4, 4, 4, 4), (4, 6, 5))
_CARD_LEADING_DIGITS = "23456"

# English street name suffixes.
_STREET_SUFFIXES = ("avenue", "boulevard", "drive", "lane", "road", "street")


class Span(NamedTuple):
    kind: str
    start: int
    end: int


class ParseResult(NamedTuple):
    """The range a parser consumed, and whether it is a valid identifier."""

    start: int
    end: int
    valid: bool


class Anchor(NamedTuple):
    """The position of an anchor. ``floor`` is the end of the previous span of the same kind."""

    start: int
    end: int
    floor: int


def _skip(text: str, position: int, charset: frozenset[str]) -> int:
    while position < len(text) and text[position] in charset:
        position += 1
    return position


def _skip_back(
    text: str, position: int, charset: frozenset[str], min_start: int
) -> int:
    while position > min_start and text[position - 1] in charset:
        position -= 1
    return position


def _find_group_ends(
    text: str,
    start: int,
    charset: frozenset[str],
    separators: str,
    most: int | None = None,
) -> list[int]:
    """Return the end offsets of consecutive ``charset`` groups delimited by single separators."""
    ends = []
    while len(ends) != most and (end := _skip(text, start, charset)) > start:
        ends.append(end)
        if end == len(text) or text[end] not in separators:
            break
        start = end + 1
    return ends


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character in _DIGITS]


def _is_word_start(text: str, position: int) -> bool:
    return position == 0 or not text[position - 1].isalnum()


def _parse_email(text: str, at: Anchor) -> ParseResult:
    start = _skip_back(text, at.start, _EMAIL_LOCAL_CHARS, at.floor)
    label_ends = _find_group_ends(text, at.end, _HOST_LABEL_CHARS, ".")
    return ParseResult(
        start, max(label_ends, default=at.end), start < at.start and len(label_ends) > 1
    )


def _parse_ipv4(text: str, digit: Anchor) -> ParseResult:
    ends = _find_group_ends(text, digit.start, _DIGITS, ".", most=4)
    octets = [
        octet.lstrip("0").zfill(3) for octet in text[digit.start : ends[-1]].split(".")
    ]
    in_range = all(len(octet) == 3 and octet <= "255" for octet in octets)
    return ParseResult(digit.start, ends[-1], len(octets) == 4 and in_range)


def _is_valid_card_number(number: str) -> bool:
    digits = _extract_digits(number)
    luhn_sum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * value, 10)) for value in digits[-2::-2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _parse_card(text: str, digit: Anchor) -> ParseResult:
    end = _find_group_ends(text, digit.start, _DIGITS, " -")[-1]
    return ParseResult(digit.start, end, _is_valid_card_number(text[digit.start : end]))


def _parse_embedded_card(text: str, digit: Anchor) -> ParseResult:
    """Parse a card number adjacent to one or two other numbers, such as an expiry date.

    Longer runs of numbers are treated as tabular data and ignored.
    """
    ends = _find_group_ends(text, digit.start, _DIGITS, " -")
    starts = [digit.start, *(end + 1 for end in ends)]
    sizes = tuple(end - start for start, end in zip(starts, ends))
    layouts = [layout for layout in _CARD_LAYOUTS if len(sizes) - len(layout) in (1, 2)]
    for first_group, layout in product(range(3), layouts):
        if sizes[first_group : first_group + len(layout)] == layout:
            start, end = starts[first_group], ends[first_group + len(layout) - 1]
            if text[start] in _CARD_LEADING_DIGITS and _is_valid_card_number(
                text[start:end]
            ):
                return ParseResult(start, end, not _parse_card(text, digit).valid)
    return ParseResult(digit.start, ends[-1], False)


def _parse_phone(text: str, plus: Anchor) -> ParseResult:
    number = text[plus.start : _skip(text, plus.end, _PHONE_CHARS)].rstrip(" ().-")
    return ParseResult(
        plus.start, plus.start + len(number), 9 <= len(_extract_digits(number)) <= 15
    )


def _parse_embedded_phone(text: str, plus: Anchor) -> ParseResult:
    """Trim an overlong candidate to the leading space-separated parts that fit a phone number."""
    candidate, number = _parse_phone(text, plus), ""
    for part in text[candidate.start : candidate.end].split(" "):
        if len(_extract_digits(number + part)) > 15:
            return ParseResult(
                candidate.start,
                candidate.start + len(number) - 1,
                len(_extract_digits(number)) >= 9,
            )
        if not _extract_digits(part):
            break
        number += f"{part} "
    return candidate._replace(valid=False)


def _parse_local_phone(text: str, cue: Anchor) -> ParseResult:
    """Parse a phone number with no country code, identifiable only by the preceding keyword."""
    start = _skip(text, cue.end, _KEYWORD_SEPARATORS)
    number = text[start : _skip(text, start, _PHONE_CHARS)].rstrip(" ().-")
    has_valid_length = 7 <= len(_extract_digits(number)) <= 15
    return ParseResult(
        start, start + len(number), _is_word_start(text, cue.start) and has_valid_length
    )


def _parse_street_address(text: str, street: Anchor) -> ParseResult:
    """Parse a house number, a one- to three-word name and a capitalised suffix such as "Road"."""
    start = street.start
    min_start = max(street.floor, street.start - _MAX_STREET_LENGTH)
    is_suffix = (
        text[start + 1].isupper() and not text[street.end : street.end + 1].isalnum()
    )
    for n_name_words in range(4 if is_suffix else 0):
        end = start
        start = _skip_back(text, start, _ALPHANUMERIC, min_start)
        word = text[start:end]
        if word.isdigit():
            return ParseResult(
                start, street.end, n_name_words > 0 and _is_word_start(text, start)
            )
        if (
            not word
            or word[0].islower()
            or start == min_start
            or text[start - 1] != " "
        ):
            break
        start -= 1
    return ParseResult(street.start, street.end, False)


def _parse_ipv6(text: str, colon: Anchor) -> ParseResult:
    start = _skip_back(text, colon.start, _IPV6_CHARS, colon.floor)
    end = start + len(text[start : _skip(text, colon.start, _IPV6_CHARS)].rstrip("."))
    has_word_boundaries = (
        _is_word_start(text, start) and not text[end : end + 1].isalnum()
    )
    if not has_word_boundaries or sum(map(bool, text[start:end].split(":"))) < 3:
        return ParseResult(start, end, False)
    try:
        ipaddress.IPv6Address(text[start:end])
    except ValueError:
        return ParseResult(start, end, False)
    return ParseResult(start, end, True)


def _parse_url_credentials(text: str, scheme: Anchor) -> ParseResult:
    end = _skip(text, scheme.end, _USER_INFO_CHARS)
    return ParseResult(scheme.end, end, end > scheme.end and text.startswith("@", end))


def _parse_iban(text: str, cue: Anchor) -> ParseResult:
    """Parse the longest run of groups after the keyword that passes the ISO 13616 mod-97 check."""
    start = _skip(text, cue.end, _KEYWORD_SEPARATORS)
    lookahead = text[start : start + 2 * _MAX_IBAN_LENGTH]
    for end in reversed(_find_group_ends(lookahead, 0, _UPPERCASE_AND_DIGITS, " ")):
        iban = lookahead[:end].replace(" ", "")
        if (
            15 <= len(iban) <= _MAX_IBAN_LENGTH
            and iban[:2].isalpha()
            and iban[2:4].isdigit()
        ):
            if (
                int("".join(str(int(symbol, 36)) for symbol in iban[4:] + iban[:4]))
                % 97
                == 1
            ):
                return ParseResult(start, start + end, True)
    return ParseResult(start, start, False)


def _parse_account_number(text: str, cue: Anchor) -> ParseResult:
    start = _skip(text, cue.end, _KEYWORD_SEPARATORS)
    end = max(_find_group_ends(text, start, _DIGITS, " -"), default=start)
    has_valid_length = 6 <= len(_extract_digits(text[start:end])) <= 20
    return ParseResult(start, end, _is_word_start(text, cue.start) and has_valid_length)


def _parse_secret(text: str, cue: Anchor) -> ParseResult:
    """Parse a value assigned to the keyword, ignoring a plain unquoted word after a colon."""
    start = _skip(text, cue.end, _KEYWORD_SEPARATORS)
    separators = set(text[cue.end : start])
    value = text[start : _skip(text, start, _SECRET_CHARS)].rstrip(".")
    is_assignment = _is_word_start(text, cue.start) and not separators.isdisjoint(":=")
    not_prose = not separators.isdisjoint("=\"'") or not value.isalpha()
    return ParseResult(
        start, start + len(value), is_assignment and not_prose and len(value) >= 6
    )


def _parse_access_key(text: str, prefix: Anchor) -> ParseResult:
    end = _skip(text, prefix.start, _UPPERCASE_AND_DIGITS)
    return ParseResult(
        prefix.start,
        end,
        _is_word_start(text, prefix.start) and end - prefix.start == 20,
    )


def _parse_bearer_token(text: str, cue: Anchor) -> ParseResult:
    token = text[cue.end : _skip(text, cue.end, _TOKEN_CHARS)].rstrip(".")
    return ParseResult(
        cue.end, cue.end + len(token), len(token) >= 20 and bool(_extract_digits(token))
    )


def _parse_private_key(text: str, header: Anchor) -> ParseResult:
    """Parse the Base64 body between the header and footer of a PEM block."""
    end = _skip(text, header.end, _PEM_BODY_CHARS)
    return ParseResult(
        header.end, end, end - header.end >= 64 and text.startswith("-----END", end)
    )


class Detector(NamedTuple):
    kind: str
    anchors: Iterable[str]
    parse: Callable[[str, Anchor], ParseResult]


# Anchors must be lowercase and are matched case-insensitively.
DETECTORS = (
    Detector("email", ["@"], _parse_email),
    Detector("ip", string.digits, _parse_ipv4),
    Detector("card", string.digits, _parse_card),
    Detector("phone", [f"+{digit}" for digit in string.digits], _parse_phone),
    Detector("joined_card", string.digits, _parse_embedded_card),
    Detector(
        "joined_phone", [f"+{digit}" for digit in string.digits], _parse_embedded_phone
    ),
    Detector(
        "local_phone",
        ["fax", "mobile", "phone", "tel", "telephone"],
        _parse_local_phone,
    ),
    Detector(
        "street_address",
        [f" {suffix}" for suffix in _STREET_SUFFIXES],
        _parse_street_address,
    ),
    Detector("masked_email", ["[at]", " [at] ", "(at)", " (at) "], _parse_email),
    Detector("ipv6", [":"], _parse_ipv6),
    Detector("url_login", ["://"], _parse_url_credentials),
    Detector("iban", ["iban"], _parse_iban),
    Detector(
        "account",
        ["account", "account no", "account number", "acct", "ssn"],
        _parse_account_number,
    ),
    Detector(
        "secret",
        ["api_key", "apikey", "passwd", "password", "secret", "token"],
        _parse_secret,
    ),
    Detector("access_key", ["akia"], _parse_access_key),
    Detector("bearer_token", ["bearer "], _parse_bearer_token),
    Detector("private_key", ["private key-----"], _parse_private_key),
)


class PiiScanner:
    """Finds PII spans in text, ordered by start offset and then by detector order."""

    def __init__(self, detectors: Iterable[Detector] = DETECTORS):
        self.detectors = tuple(detectors)
        detector_ids_by_anchor = defaultdict(list)
        for detector_id, detector in enumerate(self.detectors):
            for anchor in detector.anchors:
                detector_ids_by_anchor[anchor].append(detector_id)
        self.automaton = ahocorasick.Automaton()
        for anchor, detector_ids in detector_ids_by_anchor.items():
            self.automaton.add_word(anchor, (len(anchor), detector_ids))
        self.automaton.make_automaton()

    def spans(self, text: str | None) -> list[Span]:
        matches = []
        parsed_until = defaultdict(int)
        last_span_ends = defaultdict(int)
        # Lowercasing bytes only affects A-Z, so offsets still match the original text.
        for last_index, (length, detector_ids) in self.automaton.iter(
            (text or "").encode().lower().decode()
        ):
            for detector_id in detector_ids:
                if last_index >= parsed_until[detector_id]:
                    anchor = Anchor(
                        last_index + 1 - length,
                        last_index + 1,
                        last_span_ends[detector_id],
                    )
                    result = self.detectors[detector_id].parse(text, anchor)
                    parsed_until[detector_id] = result.end
                    if result.valid:
                        matches.append((result.start, detector_id, result.end))
                        last_span_ends[detector_id] = result.end
        return [
            Span(self.detectors[i].kind, start, end)
            for start, i, end in sorted(matches)
        ]

    def redacted(self, text: str | None) -> str | None:
        if text is None:
            return None
        parts, position = [], 0
        for kind, start, end in self.spans(text):
            if start >= position:
                parts += [text[position:start], f"[{kind.upper()}]"]
            position = max(position, end)
        return "".join([*parts, text[position:]])


def detect_pii(docs: DataFrame, detectors: Iterable[Detector] = DETECTORS) -> DataFrame:
    """Return each document's ``doc_id`` and its PII ``spans`` (kind, start, end)."""
    spans_udf = batched_udf(PiiScanner(detectors).spans, SPANS_TYPE)
    return docs.select("doc_id", spans_udf(make_valid_utf8("text")).alias("spans"))


def redact(docs: DataFrame, detectors: Iterable[Detector] = DETECTORS) -> DataFrame:
    """Replace each PII span with a tag such as ``[EMAIL]``. Overlapping spans share one tag."""
    redact_udf = batched_udf(PiiScanner(detectors).redacted, "string")
    return docs.withColumn("text", redact_udf(make_valid_utf8("text")))
