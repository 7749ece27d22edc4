"""Rule-based licence detection using only built-in Spark functions.

Each text is split into sentences, which are normalised and mapped to the identifiers of known licence sentences.
Ordered rules then map sequences of identifiers to licences. See German, Manabe and Inoue, "A Sentence-Matching Method
for Automatic License Identification of Source Code Files" (ASE 2010). No shuffle is required.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_min,
    array_position,
    coalesce,
    concat,
    flatten,
    get,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    trim,
    upper,
    when,
)

from gaugespark.llm.corpus import bind_once, sanitise_text, expand_struct

# Prefilter: every known sentence contains one of these stems, so texts and sentences without any can be skipped.
KEYWORD_STEMS = """
    licen right © (c) permi distribut modify warrant domain released available subject governed advertis conditions
    contributes cc0
""".split()

_GRANT_VERBS = "licensed|released|distributed|available|provided|subject|governed"
_NEGATION_WORDS = (
    "not|never|cannot|neither|nor|nothing|none|no longer|no part|[a-z]+n t"
)
_AUXILIARY_WORDS = "be|been|being|is|are|was|were|ever|yet|here|[a-z]+ly|(?:of|in) (?:it|th[a-z]+(?: [a-z]+)?)"

# Regex replacements that normalise a lower-cased sentence: strip punctuation and comment markers, standardise
# spellings, and remove the verb from negated grants so they do not match.
NORMALISATION_RULES = (
    (r"©|\(c\)", " copyright "),
    (r"(?<=[0-9])\+", " or later "),
    (r"(?<![0-9])\.|\.(?![0-9])|[^\p{L}0-9.]", " "),
    (r"licenc", "licens"),
    (r"(?:\b|(?<=gpl))(?:version|ver|v) *(?=[0-9])", " "),
    (r"(?<=[0-9])\.0\b", ""),
    (r" +", " "),
    (r"(?:gnu )?affero general public license|gnu agpl", "agpl"),
    (r"(?:gnu )?(?:lesser|library) general public license|gnu lgpl", "lgpl"),
    (r"(?:gnu )?general public license|gnu gpl", "gpl"),
    (r"gnu free documentation license", "gfdl"),
    (r"mozilla public license", "mpl license"),
    (r"eclipse public license", "epl license"),
    (r"creative commons attribution", "cc by"),
    (r"non ?commercial", "nc"),
    (r"share ?alike", "sa"),
    (r"no ?deriv(?:ative)?s", "nd"),
    (
        rf"\b(?:{_NEGATION_WORDS})(?: (?:{_AUXILIARY_WORDS})){{0,4}}(?: (?:or |nor |and )?(?:{_GRANT_VERBS}|under)){{1,4}}\b",
        "denied",
    ),
)

# Prefixes that introduce a licence name: a grant phrase ("licensed under") or a tag ("license identifier").
_GRANT_PATTERN = (
    r"(?:(?:licensed|released|distributed|available|provided|modify it|licenses this file to you)(?: \w+){0,8}? under"
    r"(?: (?!not |than |unlike |instead )\S+){0,8}?"
    r"|(?:subject to|governed by)(?: (?:the|an?|terms|and|conditions|of)){0,6}) "
)
_TAG_PATTERN = r"(?:license identifier|^license)(?:(?: \S+){1,5}? (?:or|and))?? "
_GRANT_OR_TAG_PATTERN = f"(?:{_GRANT_PATTERN}|{_TAG_PATTERN})"
_PUBLISHED_BY_PATTERN = (
    r"(?: license)?(?: as published by the free software foundation)?(?: either)?"
)
_DATED_VERSION_PATTERN = r"( [1-3](?:\.[1-3])?)(?: [0-9]+)? [a-z]+ (?:19|20)[0-9]{2}"


def _ambiguous_name_pattern(name: str) -> str:
    """Build a regex for an ambiguous licence name, requiring a tag, "license", a version or "licensed under"."""
    license_suffix = r"(?: (?:style|software|[0-4](?:\.1)?|clause|(?:or|and)(?: the)? \w+)){0,4} licenses?\b"
    bare_grant = rf"licensed under (?:the |either )?(?:\S+ (?:[0-9.]+ )?or )??(?={name}(?: or | and |$))"
    return rf"(?:{_GRANT_PATTERN}(?={name}(?:{license_suffix}| [0-4](?:\.1)?(?: clause| or | and |$)))|{_TAG_PATTERN}|{bare_grant}){name}"


# Patterns for known sentences after normalisation. A capture group, usually a version, is appended to the identifier.
SENTENCE_PATTERNS = {
    "copyright": r"copyright (?:19|20)[0-9]{2}",
    "reserved": r"all rights reserved",
    "apache": _ambiguous_name_pattern("apache")
    + r"(?: software)?(?: license)?( [12](?:\.1)?)?",
    "mit": _ambiguous_name_pattern("mit") + r"(?! 0)",
    "mitzero": _GRANT_OR_TAG_PATTERN + r"mit 0",
    "isc": _ambiguous_name_pattern("isc"),
    "bsd": _ambiguous_name_pattern("bsd") + r"( [234])?",
    "gpl": _GRANT_OR_TAG_PATTERN + r"gpl" + _PUBLISHED_BY_PATTERN + r"( [123])?",
    "lgpl": _GRANT_OR_TAG_PATTERN
    + r"lgpl"
    + _PUBLISHED_BY_PATTERN
    + r"( [23](?:\.1)?)?",
    "agpl": _GRANT_OR_TAG_PATTERN + r"agpl" + _PUBLISHED_BY_PATTERN + r"( [13])?",
    "later": r"any later version|gpl [0-9.]+ or later",
    "mpl": _ambiguous_name_pattern("mpl") + r"(?: license)?( [12](?:\.1)?)?",
    "epl": _ambiguous_name_pattern("epl") + r"(?: license)?( [12])?",
    "boost": _GRANT_OR_TAG_PATTERN + r"boost software license",
    "cc": _GRANT_OR_TAG_PATTERN + r"cc( by(?: nc)?(?: sa| nd)?(?: [1-4](?:\.5)?)?)",
    "cc0": _GRANT_OR_TAG_PATTERN + r"cc0|^cc0 1 universal$",
    "unlicense": _GRANT_OR_TAG_PATTERN
    + r"unlicense|free and unencumbered software released into the public domain",
    "apachetitle": r"apache license( 2) january 2004",
    "apacheterms": r"terms and conditions for use reproduction and distribution",
    "gpltitle": r"gpl" + _DATED_VERSION_PATTERN,
    "lgpltitle": r"lgpl" + _DATED_VERSION_PATTERN,
    "agpltitle": r"agpl" + _DATED_VERSION_PATTERN,
    "gfdltitle": r"gfdl" + _DATED_VERSION_PATTERN,
    "verbatim": r"everyone is permitted to copy and distribute verbatim copies of this license document",
    "mpltitle": r"^mpl license( [12](?:\.1)?)$",
    "contributor": r"contributor means each (?:individual or legal )?entity that creates",
    "endofterms": r"end of terms and conditions",
    "dedication": r"(?:released|placed|dedicated) (?:in|into|to) the public domain|work is in the public domain",
    "mitgrant": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mitnotice": r"the above copyright notice and this permission notice shall be included",
    "iscgrant": r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without",
    "iscnotice": r"provided that the above copyright notice and this permission notice appear in all copies",
    "bsdgrant": r"redistribution and use in source and binary forms with or without modification are permitted",
    "bsdsource": r"redistributions of source code must retain the above copyright notice",
    "bsdbinary": r"redistributions in binary form must reproduce the above copyright notice",
    "bsdadvert": r"all advertising materials mentioning features or use of this software",
    "bsdendorse": r"endorse or promote products derived from this software without specific prior written permission",
    "disclaimer": r"provided .{0,80}as is .{0,80}warrant\w+|without any warranty",
    "forbidden": r"(?:may not|no part(?: \w+){1,4} may) be (?:copied|reproduced|(?:re)?distributed|(?:re)?published) "
    r"(?:\w+ ){0,24}without (?:\w+ ){0,4}permission",
}

# Fallback identifier for grants with unrecognised wording. "The License" is only a reference, so it is excluded.
OTHER_GRANT = "othergrant"
ANY_GRANT_PATTERN = (
    r"\b(?:(?:licensed|(?:released|distributed)(?= under(?: \S+){1,9} license\b)) under\b"
    r"(?!(?: the terms of)? (?:the|this|that|such|said) license\b)|license identifier\b)"
)

# Many open licence headers say "all rights reserved", so unlike an explicit ban it counts only if no rule matches.
ALL_RIGHTS_RESERVED = "All-Rights-Reserved"

# A full licence text mentions other licences and has a sample notice in its appendix. Neither is a separate grant.
_LICENSE_BODY_PATTERN = r"(?:(?: (?!\w*title)[^\s<]+){0,40}? endofterms)?"
_GNU_TEXT_PATTERN = (
    r"(-[0-9.]+)(?: copyright)? verbatim"
    + _LICENSE_BODY_PATTERN
    + r"(?:(?: copyright)? [al]?gpl\1 later)?"
)

# Maps identifier sequences to licences. A rule consumes the sentences it matches, so longer sequences come first.
RULES = (
    ("apachetitle-2.0 apacheterms" + _LICENSE_BODY_PATTERN, "Apache-2.0"),
    ("agpltitle" + _GNU_TEXT_PATTERN, "AGPL$1"),
    ("lgpltitle" + _GNU_TEXT_PATTERN, "LGPL$1"),
    ("gpltitle" + _GNU_TEXT_PATTERN, "GPL$1"),
    ("gfdltitle(-[0-9.]+)(?: copyright)? verbatim", "GFDL$1"),
    ("mpltitle(-[0-9.]+) contributor", "MPL$1"),
    ("bsdgrant bsdsource bsdbinary bsdadvert bsdendorse", "BSD-4-Clause"),
    ("bsdgrant bsdsource bsdbinary bsdendorse", "BSD-3-Clause"),
    ("bsdgrant bsdsource bsdbinary", "BSD-2-Clause"),
    ("bsd-([234])", "BSD-$1-Clause"),
    ("bsd", "BSD"),
    ("mitgrant mitnotice|mit", "MIT"),
    ("mitgrant disclaimer|mitzero", "MIT-0"),
    ("iscgrant iscnotice|isc", "ISC"),
    ("iscgrant disclaimer", "0BSD"),
    ("agpl(-[0-9.]+) later", "AGPL$1-or-later"),
    ("lgpl(-[0-9.]+) later", "LGPL$1-or-later"),
    ("gpl(-[0-9.]+) later", "GPL$1-or-later"),
    ("agpl(-[0-9.]+)?", "AGPL$1"),
    ("lgpl(-[0-9.]+)?", "LGPL$1"),
    ("gpl(-[0-9.]+)?", "GPL$1"),
    ("apache(-[0-9.]+)?", "Apache$1"),
    ("mpl(-[0-9.]+)?", "MPL$1"),
    ("epl(-[0-9.]+)?", "EPL$1"),
    ("boost", "BSL-1.0"),
    (r"cc(-\S+)", "CC$1"),
    ("(?:dedication )?cc0", "CC0-1.0"),
    ("unlicense(?: dedication)?", "Unlicense"),
    ("dedication", "Public-Domain"),
    (f"{OTHER_GRANT}|mitgrant|iscgrant|bsdgrant", "Unknown"),
    ("forbidden", ALL_RIGHTS_RESERVED),
)

# Licence categories and the name patterns they match, from most to least restrictive.
CATEGORIES = {
    "proprietary": ALL_RIGHTS_RESERVED,
    "unknown": "Unknown",
    "non_commercial": "-NC",
    "no_derivatives": "-ND",
    "copyleft": "GPL|GFDL|MPL|EPL|-SA",
    "permissive": "MIT|BSD|ISC|Apache|BSL|CC-BY",
    "public_domain": "CC0|Unlicense|Public-Domain",
}

# Split on a full stop (except in "v." or "ver.") or a blank line. Notices are line-wrapped, so one newline is ignored.
SENTENCE_END_PATTERN = r"\.(?<!\bv\.)(?<!\bver\.)\s|\n\r?\n"


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Detect licences in the full ``text`` and add the following columns.

    - ``sentence_ids``: the identifiers of the matched licence sentences, in text order.
    - ``licenses``: the distinct licences detected, in the same order, using SPDX names where available.
    - ``license`` and ``category``: the most restrictive licence (the earliest on a tie) and its category.

    A null or empty text, or one with no licence, gets empty arrays, a null licence and the category ``none``.
    All rows are preserved, including duplicates and null ids. Existing columns with these four names are overwritten
    and all others are preserved. Texts may be of any length, and empty input gives empty output.
    """
    return expand_struct(
        docs,
        bind_once(
            bind_once(lower(sanitise_text()), _extract_sentence_ids),
            _summarise_licenses,
        ),
    )


def _has_stem(text: Column) -> Column:
    return reduce(or_, (text.contains(stem) for stem in KEYWORD_STEMS))


def _extract_sentence_ids(text: Column) -> Column:
    sentences = when(
        _has_stem(text), F.filter(split(text, SENTENCE_END_PATTERN), _has_stem)
    ).otherwise(array())
    return flatten(
        transform(transform(sentences, _normalise_sentence), _match_sentence_ids)
    )


def _normalise_sentence(sentence: Column) -> Column:
    return trim(
        reduce(
            lambda text, rule: regexp_replace(text, *rule),
            NORMALISATION_RULES,
            sentence,
        )
    )


def _match_sentence_ids(sentence: Column) -> Column:
    """Return the identifiers matching a normalised sentence, ordered by end position. A run-on may match several."""

    def match_pattern(name: str, pattern: str) -> Column:
        regex = rf"\b(?:{pattern})\b()"
        suffix = upper(translate(regexp_extract(sentence, regex, 1), " ", "-"))
        end = regexp_instr(sentence, lit(regex)) + length(
            regexp_extract(sentence, regex, 0)
        )
        suffix = (
            suffix if name == "bsd" else regexp_replace(suffix, r"(-[0-9])$", "$1.0")
        )
        return when(
            sentence.rlike(regex),
            struct(end.alias("end"), concat(lit(name), suffix).alias("id")),
        )

    matched_ids = sort_array(
        array_compact(
            array(*(match_pattern(*entry) for entry in SENTENCE_PATTERNS.items()))
        )
    )["id"]
    is_grant = sentence.rlike(ANY_GRANT_PATTERN)
    return bind_once(
        matched_ids,
        lambda ids: when(
            (size(ids) == 0) & is_grant, array(lit(OTHER_GRANT))
        ).otherwise(ids),
    )


def _apply_rules(ids: Column) -> Column:
    def apply_rule(sequence: Column, rule: tuple[str, str]) -> Column:
        return regexp_replace(sequence, rf"(?<!\S)(?:{rule[0]})(?!\S)", f"<{rule[1]}>")

    def fall_back_to_reserved(licenses: Column) -> Column:
        is_reserved_only = (size(licenses) == 0) & array_contains(ids, "reserved")
        return when(is_reserved_only, array(lit(ALL_RIGHTS_RESERVED))).otherwise(
            licenses
        )

    sequence = array_join(ids, " ")
    return bind_once(
        array_distinct(
            regexp_extract_all(reduce(apply_rule, RULES, sequence), lit("<(.+?)>"))
        ),
        fall_back_to_reserved,
    )


def _summarise_licenses(ids: Column) -> Column:
    def rank_license(name: Column, position: Column) -> Column:
        rank = array_position(
            array(*(name.rlike(pattern) for pattern in CATEGORIES.values())), True
        )
        return struct(rank.cast("int").alias("rank"), position, name.alias("name"))

    def build_summary(licenses: Column) -> Column:
        strictest = array_min(transform(licenses, rank_license))
        category = coalesce(
            get(lit(list(CATEGORIES)), strictest["rank"] - 1), lit("none")
        )
        fields = {
            "sentence_ids": ids,
            "licenses": licenses,
            "license": strictest["name"],
            "category": category,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    return bind_once(
        when(size(ids) > 0, _apply_rules(ids)).otherwise(array()), build_summary
    )
