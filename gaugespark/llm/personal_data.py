"""Finding and redacting personal data by anchor expansion.

One Aho-Corasick pass over a text finds the anchors: at-signs, digits, URL schemes and cue words such as "SSN". Only
there does a small parser look left and right for the boundaries of an identifier, and validate it. Prose without
anchors costs a single scan, and nothing is shuffled.
"""

from __future__ import annotations

import ipaddress
import re
import string
from collections.abc import Callable, Iterable
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from gaugespark.llm.batches import apply_row_udf
from gaugespark.llm.corpus import sanitise_text

SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)

# (start, end, is_valid) of the span parsed around an anchor.
ParseResult = tuple[int, int, bool]

# Takes the text, the anchor's start and end offsets, and ``floor``, the lowest offset at which a span may start.
Parser = Callable[[str, int, int, int], ParseResult | None]

_MAILBOX_SYMBOLS = frozenset(string.ascii_letters + string.digits + "._%+-")
_DOMAIN_PATTERN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_OBFUSCATED_DOMAIN_PATTERN = re.compile(
    r" ?[\w-]+(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]+)+", re.IGNORECASE
)
_DOTTED_NUMBERS_PATTERN = re.compile(r"[0-9]+(?:\.[0-9]+){0,3}")
_DIGIT_GROUPS_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])*+")
_DIGITS_PATTERN = re.compile(r"[0-9]+")
_INTERNATIONAL_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_AREA_CODE_PHONE_PATTERN = re.compile(
    r"(?:\+[0-9]{1,3} ?)?\([0-9]{2,4}\) ?[0-9]{3,4}[ -][0-9]{4}(?![0-9])"
)
_DASHED_PHONE_PATTERN = re.compile(
    r"[2-9][0-9]{2}([.-])[0-9]{3}\1[0-9]{4}(?![.-]?[0-9])"
)
_FORMATTED_CARD_PATTERN = re.compile(
    r"(?:[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}|3[0-9]{3}[ -][0-9]{6}[ -][0-9]{5})(?![0-9])"
)
_IBAN_PATTERN = r"([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b"
_HOUSE_AND_STREET_PATTERN = re.compile(
    r"\b[0-9]{1,5}[A-Za-z]? (?:[A-Z][\w'-]{1,20} ){1,3}$"
)
_MAX_STREET_LENGTH = 80
_LABEL_SUFFIX_PATTERN = r"(?i:[ _](?:number|no|nr|id))?[\"'.]?[ :=#]{1,4}"


def _extract_digits(text: str) -> str:
    return "".join(_DIGITS_PATTERN.findall(text))


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_card(value: str) -> bool:
    digits = _extract_digits(value)
    return 16 <= len(digits) <= 19 and _passes_luhn(digits)


def _is_phone(value: str) -> bool:
    return 8 <= len(_extract_digits(value)) <= 15


def _is_ipv4(value: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in value.split(".")]
    return len(octets) == 4 and all(
        len(octet) <= 3 and int(octet) <= 255 for octet in octets
    )


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def _is_ipv6(value: str) -> bool:
    try:
        return ipaddress.ip_address(value).version == 6
    except ValueError:
        return False


def _make_email_parser(
    is_local_part_char: Callable[[str], bool], domain_regex: re.Pattern
) -> Parser:
    """Build a parser that matches a local part to the left of the anchor and a domain to its right."""

    def parse(text: str, start: int, end: int, floor: int) -> ParseResult | None:
        span_start = start
        while span_start > floor and is_local_part_char(text[span_start - 1]):
            span_start -= 1
        domain_match = (
            domain_regex.match(text, end)
            if span_start < start and text[start : end + 1] != "@ "
            else None
        )
        return domain_match and (span_start, domain_match.end(), True)

    return parse


def _make_anchored_parser(
    regex: re.Pattern, is_valid: Callable[[str], bool] = bool
) -> Parser:
    """Build a parser for an identifier that starts at its anchor."""

    def parse(text: str, start: int, end: int, floor: int) -> ParseResult | None:
        match = regex.match(text, start)
        return match and (start, match.end(), is_valid(match[0]))

    return parse


def _make_word_start_parser(
    regex: re.Pattern, is_valid: Callable[[str], bool] = bool, lead: int = 0
) -> Parser:
    """Build a parser for a valid identifier starting a word ``lead`` characters before its anchor, even amid numbers."""

    def parse(text: str, start: int, end: int, floor: int) -> ParseResult | None:
        span_start = start - lead
        match = (
            None
            if span_start < floor or text[span_start - 1 : span_start].isalnum()
            else regex.match(text, span_start)
        )
        return (span_start, match.end(), True) if match and is_valid(match[0]) else None

    return parse


def _make_keyword_parser(
    pattern: str, is_valid: Callable[[str], bool] = bool
) -> Parser:
    """Build a parser that captures group 1 of ``pattern`` right after a keyword, unless that ends a longer word."""
    regex = re.compile(pattern)

    def parse(text: str, start: int, end: int, floor: int) -> ParseResult | None:
        match = None if text[start - 1 : start].isalpha() else regex.match(text, end)
        return match and (*match.span(1), is_valid(match[1]))

    return parse


def _parse_long_number(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse a standalone 16-19 digit number, which counts as an account number even without a valid check digit."""
    end = _DIGITS_PATTERN.match(text, start).end()
    is_fraction = start >= 2 and text[start - 1] in ".," and text[start - 2].isdigit()
    is_standalone = not (
        is_fraction
        or text[start - 1 : start].isalnum()
        or text[end : end + 1].isalnum()
    )
    return start, end, is_standalone and 16 <= end - start <= 19


def _parse_street_address(
    text: str, start: int, end: int, floor: int
) -> ParseResult | None:
    """Parse a house number and capitalised street name before a suffix such as "Street"."""
    match = _HOUSE_AND_STREET_PATTERN.search(
        text, max(floor, start - _MAX_STREET_LENGTH), start
    )
    return match and (match.start(), end, not text[end : end + 1].isalpha())


def _case_variants(*keywords: str) -> set[str]:
    return {
        variant
        for word in keywords
        for variant in (
            word,
            word.lower(),
            word.upper(),
            word.title(),
            word.capitalize(),
        )
    }


class Detector(NamedTuple):
    """A kind of personal data, the strings that betray it, and the parser that finds its boundaries."""

    kind: str
    anchors: Iterable[str]
    parse: Parser


_URL_SCHEMES = (
    "http",
    "https",
    "ftp",
    "sftp",
    "ssh",
    "smtp",
    "postgres",
    "postgresql",
    "mysql",
    "mongodb",
    "redis",
)

# Kinds identified by format alone. Each detector runs left to right independently, so their spans may overlap.
BASE_DETECTORS = (
    Detector(
        "email", "@", _make_email_parser(_MAILBOX_SYMBOLS.__contains__, _DOMAIN_PATTERN)
    ),
    Detector(
        "ip", string.digits, _make_anchored_parser(_DOTTED_NUMBERS_PATTERN, _is_ipv4)
    ),
    Detector(
        "card", string.digits, _make_anchored_parser(_DIGIT_GROUPS_PATTERN, _is_card)
    ),
    Detector(
        "phone", "+", _make_anchored_parser(_INTERNATIONAL_PHONE_PATTERN, _is_phone)
    ),
)

# Kinds that are reported only when not already covered by a base detector's span.
EXTENDED_DETECTORS = (
    Detector(
        "mailbox",
        _case_variants("@", "[at]", " [at]", "(at)", " (at)"),
        _make_email_parser(
            lambda char: char.isalnum() or char in _MAILBOX_SYMBOLS,
            _OBFUSCATED_DOMAIN_PATTERN,
        ),
    ),
    Detector(
        "login",
        _case_variants(*(f"{scheme}://" for scheme in _URL_SCHEMES)),
        _make_keyword_parser(r"([^\s/@]{1,256})@"),
    ),
    Detector(
        "host",
        _case_variants(
            "ip", "IPv6", "inet6", *(f"{scheme}://" for scheme in _URL_SCHEMES)
        ),
        _make_keyword_parser(
            r"(?i: address)?(?:\[|:? |=)([0-9A-Fa-f:]{2,38}[0-9A-Fa-f])", _is_ipv6
        ),
    ),
    Detector(
        "address",
        ("Street", "Road", "Avenue", "Lane", "Drive", "Boulevard", "Terrace"),
        _parse_street_address,
    ),
    Detector("address", ("St", "Rd", "Ave", "Ln", "Blvd"), _parse_street_address),
    Detector("dial", "+(", _make_anchored_parser(_AREA_CODE_PHONE_PATTERN)),
    Detector(
        "dial",
        _case_variants("tel", "telephone", "phone", "mobile", "fax", "sms"),
        _make_keyword_parser(
            _LABEL_SUFFIX_PATTERN + r"([0-9][ ()/.0-9-]{5,20}[0-9])", _is_phone
        ),
    ),
    Detector("dial", string.digits, _make_word_start_parser(_DASHED_PHONE_PATTERN)),
    Detector(
        "iban",
        string.digits,
        _make_word_start_parser(re.compile(_IBAN_PATTERN), _is_iban, lead=2),
    ),
    Detector(
        "account",
        string.digits,
        _make_word_start_parser(
            _FORMATTED_CARD_PATTERN, lambda value: _passes_luhn(_extract_digits(value))
        ),
    ),
    Detector("account", string.digits, _parse_long_number),
    Detector(
        "account",
        _case_variants("account", "acct", "konto", "compte", "cuenta"),
        _make_keyword_parser(_LABEL_SUFFIX_PATTERN + r"([0-9](?:[ -]?[0-9]){5,24})\b"),
    ),
    Detector(
        "identity",
        _case_variants("ssn", "social security", "passport"),
        _make_keyword_parser(
            _LABEL_SUFFIX_PATTERN
            + r"([0-9]{3}-[0-9]{2}-[0-9]{4}|[A-Z]{0,2}[0-9]{6,9})\b"
        ),
    ),
    Detector(
        "secret",
        _case_variants(
            "token",
            "secret",
            "password",
            "passwd",
            "api_key",
            "apiKey",
            "API key",
            "access_key",
        ),
        _make_keyword_parser(
            r"[\"']? ?[:=] ?[\"']?([^\s\"']{8,})",
            lambda value: bool(_DIGITS_PATTERN.search(value)),
        ),
    ),
)

DETECTORS = BASE_DETECTORS + EXTENDED_DETECTORS
BASE_KINDS = tuple(detector.kind for detector in BASE_DETECTORS)
KINDS = tuple(dict.fromkeys(detector.kind for detector in DETECTORS))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``spans``: the ``kind``, ``start`` and exclusive ``end``, in code points, of all personal data in a text.

    Spans are ordered by kind as in ``KINDS``, then by start. What fails validation is dropped whole, without a
    search for a valid part. Null and empty texts have no spans, and time is linear in a text's length. Every row
    stays, repeated or without an id, and so does every column but an earlier ``spans``. An empty table stays empty.
    """
    automaton = _build_automaton()
    return docs.withColumn(
        "spans",
        apply_row_udf(lambda text: _scan(automaton, text), SPANS_TYPE, sanitise_text()),
    )


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Replace the spans found by :func:`find_personal_data` in ``text`` with tags such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's tag. Null texts, texts without personal data and all other
    columns are unchanged.
    """
    automaton = _build_automaton()
    redacted = apply_row_udf(
        lambda text: _redact(text, _scan(automaton, text)), pa.string(), sanitise_text()
    )
    return docs.withColumn("text", coalesce(redacted, "text"))


def _build_automaton() -> ahocorasick.Automaton:
    """Build an automaton that maps each anchor to its length and the indices of the detectors it triggers."""
    automaton = ahocorasick.Automaton()
    for index, detector in enumerate(DETECTORS):
        for anchor in detector.anchors:
            _, existing_indices = automaton.get(anchor, (0, ()))
            automaton.add_word(anchor, (len(anchor), (*existing_indices, index)))
    automaton.make_automaton()
    return automaton


def _scan(automaton: ahocorasick.Automaton, text: str) -> list[tuple[str, int, int]]:
    spans = set()
    cursors = [0] * len(DETECTORS)
    for anchor_last, (length, detector_indices) in automaton.iter(text):
        anchor_start = anchor_last + 1 - length
        for index in detector_indices:
            if anchor_start >= cursors[index] and (
                result := DETECTORS[index].parse(
                    text, anchor_start, anchor_last + 1, cursors[index]
                )
            ):
                start, cursors[index], is_valid = result
                if is_valid:
                    spans.add((DETECTORS[index].kind, start, cursors[index]))
    filtered_spans, max_base_end = [], 0
    for kind, start, end in sorted(
        spans, key=lambda span: (span[1], span[0] not in BASE_KINDS)
    ):
        if kind in BASE_KINDS:
            max_base_end = max(max_base_end, end)
        if kind in BASE_KINDS or end > max_base_end:
            filtered_spans.append((kind, start, end))
    return sorted(filtered_spans, key=lambda span: (KINDS.index(span[0]), *span[1:]))


def _redact(text: str, spans: list[tuple[str, int, int]]) -> str | None:
    """Replace the spans with tags. Return None if there are none, to avoid serialising unchanged text to the JVM."""
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]]) if spans else None
