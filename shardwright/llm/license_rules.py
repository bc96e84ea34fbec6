"""Sentence patterns for license detection, and the rules that map sentence sequences to licenses.

Patterns are Java regular expressions matched against normalized sentences: lowercase, single
spaces, no punctuation except the dot inside a version, "licence" spelled "license", no "version" or
"v" before a number, and no ".0" after one. Licenses are named by their SPDX identifiers.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple


class LicenseCatalog(NamedTuple):
    """The patterns and rules used by a license scan.

    ``sentences`` maps identifiers to patterns. An unmatched sentence that contains one of the
    ``keywords`` is labelled ``unknown``.

    ``rules`` pairs a license with a sequence of consecutive identifiers. A trailing ``?`` makes one
    optional, and ``...`` matches any sentences up to the next step, except those named ``title-*``.
    Rules are applied in order, and each sentence is consumed by the first rule that matches it.

    ``cue`` is a prefilter used only for performance. It runs on lowercase text before normalization
    and must match every known sentence that has no keyword. An empty pattern disables the prefilter.
    """

    keywords: Sequence[str]
    sentences: Mapping[str, str]
    rules: Sequence[tuple[str, str]]
    categories: Mapping[str, str]
    cue: str = ""


# A sentence containing any of these counts as legal text, even if it matches no known pattern.
KEYWORDS = (
    "licen",
    "copyright",
    "rights",
    "permi",
    "warrant",
    "redistribut",
    "liable",
    "advertising",
    "endorse",
    "domain",
    "gpl",
    "commons",
    "cc0",
    "cc by",
    "cc-by",
    "misrepresent",
    "notice",
)

# Phrases that identify the sentences of public license texts.
CLAUSES = {
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": "copyright notice and this permission notice (?:.{0,40} )?shall be included",
    "isc-grant": "permission to use copy modify and (?:or )?distribute this software for any "
    "purpose with or without fee is hereby granted",
    "isc-notice": "copyright notice and this permission notice appear in all copies",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification",
    "bsd-source": "redistributions of source code must retain",
    "bsd-binary": "redistributions in binary form must reproduce",
    "bsd-advertising": "all advertising materials mentioning features or use of this software",
    "bsd-endorsement": "be used to endorse or promote products derived from this software",
    "zlib-grant": "permission is granted to anyone to use this software for any purpose",
    "zlib-origin": "the origin of this software must not be misrepresented",
    "zlib-altered": "altered source versions must be plainly marked as such and must not be misrep",
    "unlicense-grant": "free and unencumbered software released into the public domain",
    "public-domain": "(?<!not )(?:is in|placed in(?:to)?|dedicated to) the public domain",
    "as-is": "is provided (?:by .{0,80} )?as is .{0,60}warrant",
    "rights-reserved": "all rights reserved",
    "fsf-copyright": r"^copyright (?:c )?[\d ]{4,40} free software foundation",
    "fsf-verbatim": "everyone is permitted to copy and distribute verbatim copies of this license",
    "lgpl-proxy": "proxy can decide whether future versions of the gnu lesser general public",
    "gfdl-examples": "if your document contains nontrivial examples of program code",
    "apache-definition": "license shall mean the terms and conditions for use reproduction",
    "mpl-definition": "form to which the initial contributor has attached the notice in exhibit a",
    "mpl-exhibit": "this source code form is incompatible with secondary licenses",
    "mpl-document": "^license means this document$",
    "mpl-note": "this exhibit a may differ slightly from the text of the notices",
    "cc-disclaimer": "creative commons corporation is not a law firm",
    "end-of-terms": "end of terms and conditions",
}

# Full-text licenses as (title pattern, opening sentences, closing sentence). Everything between the
# opening and closing sentences belongs to the license, including mentions of other licenses.
_FSF_HEADER_RULE = "fsf-copyright? fsf-verbatim"
_FULL_TEXT_LICENSES = {
    "GPL-1.0": (
        "gnu general public license 1 february 1989",
        _FSF_HEADER_RULE,
        "end-of-terms",
    ),
    "GPL-2.0": (
        "gnu general public license 2 june 1991",
        _FSF_HEADER_RULE,
        "end-of-terms",
    ),
    "GPL-3.0": (
        "gnu general public license 3 29 june 2007",
        _FSF_HEADER_RULE,
        "end-of-terms",
    ),
    "AGPL-3.0": (
        "affero general public license 3 19 november 2007",
        _FSF_HEADER_RULE,
        "end-of-terms",
    ),
    "LGPL-2.0": (
        "library general public license 2 june 1991",
        _FSF_HEADER_RULE,
        "end-of-terms",
    ),
    "LGPL-2.1": (
        r"lesser general public license 2\.1 february 1999",
        _FSF_HEADER_RULE,
        "end-of-terms",
    ),
    "LGPL-3.0": (
        "lesser general public license 3 29 june 2007",
        _FSF_HEADER_RULE,
        "lgpl-proxy",
    ),
    "GFDL-1.2": (
        r"free documentation license 1\.2 november 2002",
        _FSF_HEADER_RULE,
        "gfdl-examples",
    ),
    "GFDL-1.3": (
        r"free documentation license 1\.3 3 november 2008",
        _FSF_HEADER_RULE,
        "gfdl-examples",
    ),
    "Apache-2.0": (
        "apache license 2 january 2004",
        "apache-definition",
        "end-of-terms",
    ),
    "MPL-1.1": (r"^mozilla public license 1\.1$", "mpl-document", "mpl-note"),
    "MPL-2.0": ("^mozilla public license 2$", "mpl-definition", "mpl-exhibit"),
    "CC0-1.0": ("cc0 1 universal$", "cc-disclaimer", None),
}

# Patterns for license names as they appear in notices.
_GNU_NAME_PATTERNS = {
    "AGPL": "(?:affero general public license|agpl)",
    "LGPL": "(?:(?:lesser|library) general public license|lgpl)",
    "GPL": "(?:(?<!affero |lesser |library )general public license|gpl)",
}
_GNU_VERSIONS = {
    "AGPL": ["3.0"],
    "LGPL": ["2.0", "2.1", "3.0"],
    "GPL": ["1.0", "2.0", "3.0"],
}
_CC_TERMS = {
    "NC": "nc|non ?commercial",
    "SA": "sa|share ?alike",
    "ND": r"nd|no ?deriv\w*",
}
_CC_VARIANTS = ("", "NC", "SA", "ND", "NC-SA", "NC-ND")
_OTHER_NAME_PATTERNS = {
    "MIT": "(?:mit|expat)",
    "Apache-2.0": "apache (?:software )?(?:license )?2",
    "MPL-1.1": r"(?:mozilla public license|mpl) 1\.1",
    "MPL-2.0": "(?:mozilla public license|mpl) 2",
    "EPL-1.0": "(?:eclipse public license|epl) 1",
    "EPL-2.0": "(?:eclipse public license|epl) 2",
    "BSD-2-Clause": "(?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "BSD-3-Clause": "(?:bsd 3 clause|3 clause bsd|new bsd)",
    "BSL-1.0": "(?:boost software license|bsl) 1",
    "ISC": "isc",
    "Zlib": "zlib",
    "Unlicense": "unlicense",
    "CC0-1.0": "(?:cc0|creative commons zero)",
}

# These names can also refer to other things, such as a university.
_AMBIGUOUS_NAMES = ("MIT", "ISC", "Zlib")

# Grant phrases that distinguish a license notice from a mention, and the negations that cancel them.
_LICENSED_UNDER_PATTERN = "licensed under|spdx license identifier|^license"
_RELEASED_UNDER_PATTERN = (
    "(?:released|distributed|available|published|provided|modify it) under"
)
_SUBJECT_TO_PATTERN = "subject to the|governed by"
_NEGATION_PATTERN = r"\b(?:not|never|no longer|neither|nor|cannot|[a-z]{2,6}n t) "
_MODIFIER_PATTERN = (
    "(?:(?:be|been|being|to|yet|even|ever|actually|currently|really|itself) )?"
)
_NEGATION_LOOKBEHIND = rf"(?<!{_NEGATION_PATTERN}{_MODIFIER_PATTERN}{_MODIFIER_PATTERN})(?<!^(?:no part|none|nothing) .{{0,60}})"

# The only words allowed between a grant phrase and a license name: fillers and parts of other names.
_FILLER_WORDS = """a an the terms conditions provisions of and or either both at your option choice any
    later only dual free open source software permissive standard international license licenses
    gnu affero lesser library general public gpl lgpl agpl mit expat x11 apache mozilla mpl eclipse
    epl bsd clause simplified new boost bsl isc zlib unlicense artistic creative commons zero cc0
    attribution nc sa nd noncommercial sharealike""".split()
_FILLER_PATTERN = rf"(?: (?:{'|'.join(_FILLER_WORDS)}|cc by|[\d.]{{1,5}})){{0,24}}?"
# Words allowed after an ambiguous name when the grant phrase does not itself mention licensing.
_NAME_SUFFIX_PATTERN = (
    "license|licenses|terms|style|x11|open|and|or|see|copyright|c|http|https|www"
)

# Known phrases that may appear without a keyword, allowing line breaks or comment markers between words.
CUE_PATTERN = (
    f"{_RELEASED_UNDER_PATTERN}|{_SUBJECT_TO_PATTERN}|misrep|end of terms".replace(
        " ", r"[^\p{L}\p{N}]++"
    )
)

# In priority order, most restrictive first; a document gets the first that matches any of its licenses.
CATEGORIES = {
    "restricted": r"CC-BY.*-N[CD].*",
    "copyleft": r"[AL]?GPL.*|GFDL-.*|[ME]PL-.*|CC-BY-SA.*",
    "permissive": r"MIT|ISC|0BSD|Zlib|Apache-.*|BS[DL]-.*|CC-BY.*",
    "public_domain": r"Unlicense|CC0-.*|LicenseRef-Public-Domain",
    "proprietary": r"LicenseRef-All-Rights-Reserved",
}


def _build_name_patterns() -> dict[str, str]:
    """Build a pattern for each license name, expanding the GNU and Creative Commons families."""
    patterns = dict(_OTHER_NAME_PATTERNS)
    publisher = (
        "(?: [al]?gpl)?(?: license)?(?: as published by the free software foundation)?"
    )
    for family, name in _GNU_NAME_PATTERNS.items():
        for version in _GNU_VERSIONS[family]:
            number = version.removesuffix(".0").replace(".", r"\.")
            suffix = f"{publisher}(?: either)? {number}"
            prefix = f"{number} of the (?:gnu )?"
            patterns[f"{family}-{version}"] = f"(?:{name}{suffix}|{prefix}{name})"
        patterns[family] = (
            rf"(?<!\d of the |\d of the gnu ){name}(?!{publisher}(?: either)? \d)"
        )
    for variant in _CC_VARIANTS:
        terms = "".join(
            f" (?:{_CC_TERMS[term]})" for term in variant.split("-") if term
        )
        name = f"(?:cc by|creative commons attribution){terms}"
        family = f"CC-BY-{variant}".rstrip("-")
        patterns |= {f"{family}-{number}.0": f"{name} {number}" for number in (3, 4)}
        patterns[family] = rf"{name}(?! (?:[34]|{'|'.join(_CC_TERMS.values())})\b)"
    return patterns


def _build_notice_pattern(name: str, pattern: str) -> str:
    """Build a pattern for a non-negated grant phrase, optional filler words, then the license name."""

    def build_grant_pattern(phrase: str, followed_by: str = "") -> str:
        grant = rf"\b(?={phrase}){_NEGATION_LOOKBEHIND}(?:{phrase})"
        return rf"{grant}{_FILLER_PATTERN} {pattern}(?![\w.])(?={followed_by})"

    if name not in _AMBIGUOUS_NAMES:
        return build_grant_pattern(
            f"{_LICENSED_UNDER_PATTERN}|{_RELEASED_UNDER_PATTERN}|{_SUBJECT_TO_PATTERN}"
        )
    released_under = build_grant_pattern(
        _RELEASED_UNDER_PATTERN, rf"$| (?:{_NAME_SUFFIX_PATTERN})\b"
    )
    return "|".join(
        [
            build_grant_pattern(_LICENSED_UNDER_PATTERN),
            released_under,
            build_grant_pattern(_SUBJECT_TO_PATTERN, " license"),
        ]
    )


def _iter_full_text_rules() -> Iterator[tuple[str, str]]:
    for name, (_, opening, closing) in _FULL_TEXT_LICENSES.items():
        if closing:
            yield name, f"title-{name} {opening} ... {closing}"
    for name, (_, opening, _) in _FULL_TEXT_LICENSES.items():
        yield name, f"title-{name} {opening}"


_NOTICE_PATTERNS = {
    name: _build_notice_pattern(name, pattern)
    for name, pattern in _build_name_patterns().items()
}
_TITLE_PATTERNS = {
    f"title-{name}": title for name, (title, _, _) in _FULL_TEXT_LICENSES.items()
}

RULES = (
    *_iter_full_text_rules(),
    (
        "BSD-4-Clause",
        "bsd-grant bsd-source bsd-binary bsd-advertising bsd-endorsement as-is?",
    ),
    ("BSD-3-Clause", "bsd-grant bsd-source bsd-binary bsd-endorsement as-is?"),
    ("BSD-2-Clause", "bsd-grant bsd-source bsd-binary as-is"),
    ("MIT", "mit-grant mit-notice as-is?"),
    ("ISC", "isc-grant isc-notice as-is?"),
    ("0BSD", "isc-grant as-is"),
    ("Zlib", "zlib-grant zlib-origin zlib-altered"),
    ("Unlicense", "unlicense-grant"),
    *((name, f"under-{name}") for name in _NOTICE_PATTERNS),
    ("LicenseRef-Public-Domain", "public-domain"),
)

DEFAULT_CATALOG = LicenseCatalog(
    KEYWORDS,
    CLAUSES
    | _TITLE_PATTERNS
    | {f"under-{name}": pattern for name, pattern in _NOTICE_PATTERNS.items()},
    # "All rights reserved" directly before a license is part of its header, not a separate license.
    [(name, f"rights-reserved? {sequence}") for name, sequence in RULES]
    + [("LicenseRef-All-Rights-Reserved", "rights-reserved")],
    CATEGORIES,
    CUE_PATTERN,
)
