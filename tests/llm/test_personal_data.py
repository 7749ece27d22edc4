from __future__ import annotations

import hashlib
import random
import re

from gaugespark.llm import queries
from gaugespark.llm.corpus import read_corpus_table
from gaugespark.llm.personal_data import (
    BASE_KINDS,
    find_personal_data,
    redact_personal_data,
)
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, collect_by_doc_id

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def by_regular_expressions(text: str | None) -> list[tuple[str, int, int]]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(char) for char in value if char.isdigit()]
        luhn_sum = sum(
            (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[d] if i % 2 else d
            for i, d in enumerate(reversed(digits))
        )
        if kind == "ip":
            return all(int(octet) <= 255 for octet in value.split("."))
        if kind == "card":
            return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15

    matches = (
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def test_base_spans_match_regex_reference(spark):
    # Fuzz with random concatenations of synthetic address and number fragments.
    fragments = [
        "a",
        "b.c",
        "@",
        "@",
        ".",
        ".",
        "-",
        " ",
        "+",
        "(",
        ")",
        "1",
        "25",
        "256",
        "007",
        "1.2",
    ]
    fragments += [
        "é",
        "🙂",
        "4111",
        "4111 1111 1111 1111",
        "+64 3 555 0100",
        "x@y.example",
        "10.0.0.1",
    ]
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(4_000)
    ]
    spans_by_doc = collect_by_doc_id(
        find_personal_data(documents(spark, texts)), "spans"
    )
    base_spans = [
        [tuple(span) for span in spans if span.kind in BASE_KINDS]
        for spans in spans_by_doc
    ]
    assert base_spans == [by_regular_expressions(text) for text in texts]
    assert {kind for spans in base_spans for kind, _, _ in spans} == set(BASE_KINDS)


def test_redacts_additional_pii_kinds_by_context_and_format(spark):
    # All addresses, numbers and credentials below are synthetic.
    cases = {
        "write to jo@mail.example.": "write to [EMAIL].",
        "josé@münchen.example or jo [at] mail [dot] example": "[MAILBOX] or [MAILBOX]",
        "see ftp://jo:pw9@localhost/x": "see ftp://[LOGIN]@localhost/x",
        "at http://[2001:db8::7]/ now": "at http://[[HOST]]/ now",
        "lives at 12 Old Mill Road, they say": "lives at [ADDRESS], they say",
        "Tel: 03 555 0100 or (212) 555-0100": "Tel: [DIAL] or [DIAL]",
        "+1 (826) 555-0181 192.0.2.204": "[DIAL] [IP]",
        "IBAN: GB82 WEST 1234 5698 7654 32.": "IBAN: [IBAN].",
        "account no. 12-345678 and 1234567812345678": "account no. [ACCOUNT] and [ACCOUNT]",
        "card 4111 1111 1111 1111 12/27": "card [ACCOUNT] 12/27",
        "in 2027 3782 822463 10005 123": "in 2027 [ACCOUNT] 123",
        "pay GB82WEST12345698765432 or 212-555-0100.": "pay [IBAN] or [DIAL].",
        "at 221B Baker St. in 2 Old Stories": "at [ADDRESS]. in 2 Old Stories",
        "SSN 000-12-3456": "SSN [IDENTITY]",
        'API_TOKEN = "0000aaaa1111bbbb"': 'API_TOKEN = "[SECRET]"',
    }
    non_pii_texts = [
        "IBAN GB83 WEST 1234 5698 7654 32",
        "pi is 3.1415926535897932",
        "hotel: 12345678",
        "meet @ noon.today",
    ]
    non_pii_texts += ["1999 2000 2001 2002 2003", "ISBN 978-316-1484-10"]
    cases |= {text: text for text in non_pii_texts}
    assert collect_by_doc_id(
        redact_personal_data(documents(spark, cases)), "text"
    ) == list(cases.values())


def test_edge_case_and_pathological_texts_are_unchanged(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "7" * 200_000,
        "@" * 100_000,
        "a@" * 100_000,
        "+" * 100_000,
    ]
    texts += ["999." * 50_000, "token=" * 30_000]
    assert (
        collect_by_doc_id(redact_personal_data(documents(spark, texts)), "text")
        == texts
    )


def test_query_returns_sha256_of_base_spans(spark, medium_dir):
    spans_by_doc = map(
        by_regular_expressions,
        collect_by_doc_id(read_corpus_table(spark, medium_dir), "text"),
    )
    serialized_spans = [
        ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        for spans in spans_by_doc
    ]
    digests = collect_by_doc_id(queries.personal_data(spark, medium_dir), "base_sha256")
    assert digests == [
        hashlib.sha256(text.encode()).hexdigest() for text in serialized_spans
    ]
