"""Sentence patterns for the licence scanner, and the rules that map sentence sequences to licences.

Patterns are matched against normalised sentences: lower-cased, using the spelling "license", and with punctuation
replaced by single spaces, except for the dot in a version number. Licences are named by their SPDX identifiers.
"""

from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "proprietary",
)


class LicenseRule(NamedTuple):
    """A licence and the sentence identifiers that must match, in order, to detect it."""

    license: str
    category: str
    sentences: tuple[str, ...]


# Fast prefilter: every known sentence contains one of these keywords, so texts and sentences without any are skipped.
KEYWORD_PATTERN = "licen[cs]|under|governed|permission|redistribut|notice|endorse|advertis|warrant|later|rights|domain|origin"

# Phrases that place a work under the licence named next. A bare mention of a licence is not a grant.
GRANT_PATTERN = (
    r"(?<!not )(?<!never )(?<!longer )(?<!n t )"
    r"(?:(?:licensed|released|distributed|published|available|provided|modify it)(?: to you)? under"
    r"|governed by|subject to the terms of|spdx license identifier|^license) (?:\S+ ){0,12}?"
)
_GNU_VERSION = (
    r"(?: as published by the free software foundation)?(?: either)?(?: version| v)? ?"
)
_GPL = r"(?<!lesser )(?<!library )(?<!affero )(?:general public license|gpl)v?"
_LGPL = r"(?:(?:lesser|library) general public license|lgpl)v?"
_AGPL = r"(?:affero general public license|agpl)v?"

_GNU_NAMES = {
    "GPL-2.0": rf"{_GPL}{_GNU_VERSION}2",
    "GPL-3.0": rf"{_GPL}{_GNU_VERSION}3",
    "LGPL-2.1": rf"{_LGPL}{_GNU_VERSION}2\.1",
    "LGPL-3.0": rf"{_LGPL}{_GNU_VERSION}3",
    "AGPL-3.0": rf"{_AGPL}(?:{_GNU_VERSION}3)?",
}
_CC_TERMS = {
    "BY": "(?:by|attribution)",
    "NC": "(?:nc|non ?commercial)",
    "ND": "(?:nd|no ?deriv(?:ative)?s)",
    "SA": "(?:sa|share ?alike)",
}
_CC_KINDS = {
    "BY": "permissive",
    "BY-SA": "copyleft",
    "BY-ND": "no_derivatives",
    "BY-NC": "non_commercial",
    "BY-NC-SA": "non_commercial",
    "BY-NC-ND": "non_commercial",
}
_CC_NAMES = {
    kind: " ".join(["(?:cc|creative commons)", *map(_CC_TERMS.get, kind.split("-"))])
    for kind in _CC_KINDS
}
_CC_VERSIONS = {
    f"-{version}": f"(?: license)?(?: version)? {version}"
    for version in ("2.0", "2.5", "3.0", "4.0")
} | {"": rf"(?!(?: license)?(?: version)? (?:\d\.\d|{'|'.join(_CC_TERMS.values())})\b)"}

# Category and name pattern of each licence that can be granted in a single sentence.
_LICENSE_NAMES = {
    "MIT": ("permissive", r"(?:mit (?:style )?license|(?<=identifier )mit|mit$)"),
    "Apache-2.0": (
        "permissive",
        r"apache (?:software )?(?:license )?(?:version |v ?)?2",
    ),
    "BSD-2-Clause": ("permissive", r"(?:bsd 2 clause|(?:2 clause|simplified) bsd)"),
    "BSD-3-Clause": (
        "permissive",
        r"(?:bsd 3 clause|(?:3 clause|new|modified|revised) bsd)",
    ),
    "ISC": ("permissive", r"isc"),
    "BSL-1.0": ("permissive", r"(?:boost software license|bsl 1\.0)"),
    "Zlib": ("permissive", r"zlib(?: license|$)"),
    "MPL-2.0": ("copyleft", r"(?:mozilla public license|mpl) (?:version |v ?)?2"),
    "EPL-2.0": ("copyleft", r"(?:eclipse public license|epl) (?:version |v ?)?2"),
    "Unlicense": ("public_domain", r"unlicense"),
    "CC0-1.0": ("public_domain", r"(?:cc0|creative commons zero)"),
    **{name: ("copyleft", pattern) for name, pattern in _GNU_NAMES.items()},
    "GPL": ("copyleft", rf"{_GPL}(?!{_GNU_VERSION}[23])"),
    "LGPL": ("copyleft", rf"{_LGPL}(?!{_GNU_VERSION}(?:2\.1|3))"),
    **{
        f"CC-{kind}{suffix}": (category, _CC_NAMES[kind] + version)
        for kind, category in _CC_KINDS.items()
        for suffix, version in _CC_VERSIONS.items()
    },
}

# Patterns by sentence identifier: the grants, followed by distinctive clauses from the full licence texts.
SENTENCE_PATTERNS = {
    f"grant {name}": GRANT_PATTERN + pattern
    for name, (_, pattern) in _LICENSE_NAMES.items()
} | {
    "free of charge": r"permission is hereby granted free of charge to any person obtaining a copy",
    "include notice": r"copyright notice and this permission notice (?:\S+ ){0,4}shall be included in all copies",
    "any purpose": r"permission to use copy modify and(?: or)? distribute this software for any purpose",
    "notice appears": r"copyright notice and this permission notice appear in all copies",
    "source and binary": r"redistribution and use in source and binary forms with or without modification",
    "retain notice": r"redistributions of source code must retain the above copyright notice",
    "reproduce notice": r"redistributions in binary form must reproduce the above copyright notice",
    "advertising": r"all advertising materials mentioning features or use of this software",
    "no endorsement": r"used to endorse or promote products derived from this software",
    "anyone may use": r"permission is granted to anyone to use this software for any purpose",
    "true origin": r"the origin of this software must not be misrepresented",
    "as is": r"provided (?:\S+ ){0,8}as is (?:\S+ ){0,8}warrant(?:y|ies)",
    "compliance": r"you may not use this file except in compliance with the license",
    "apache address": r"apache org licenses license 2\.0",
    "later version": r"(?:any later version|(?<=\d )or later)",
    "unencumbered": r"this is free and unencumbered software released into the public domain",
    "public domain": r"(?<!not )(?<!software )(?:released|placed|dedicated) (?:in|into|to) the public domain",
    "rights reserved": r"all rights reserved",
}

_BSD_CLAUSES = ("source and binary", "retain notice", "reproduce notice")

# Rules are applied in order and consume the sentences they match, so a sequence must precede its subsequences.
RULES = (
    LicenseRule(
        "BSD-4-Clause", "permissive", (*_BSD_CLAUSES, "advertising", "no endorsement")
    ),
    LicenseRule("BSD-3-Clause", "permissive", (*_BSD_CLAUSES, "no endorsement")),
    LicenseRule("BSD-2-Clause", "permissive", _BSD_CLAUSES),
    LicenseRule("MIT", "permissive", ("free of charge", "include notice")),
    LicenseRule("MIT-0", "permissive", ("free of charge", "as is")),
    LicenseRule("ISC", "permissive", ("any purpose", "notice appears")),
    LicenseRule("0BSD", "permissive", ("any purpose", "as is")),
    LicenseRule("Zlib", "permissive", ("anyone may use", "true origin")),
    LicenseRule(
        "Apache-2.0", "permissive", ("grant Apache-2.0", "compliance", "apache address")
    ),
    LicenseRule("Apache-2.0", "permissive", ("compliance", "apache address")),
    LicenseRule("Unlicense", "public_domain", ("unencumbered",)),
    *(
        LicenseRule(f"{name}-or-later", "copyleft", (f"grant {name}", "later version"))
        for name in _GNU_NAMES
    ),
    *(
        LicenseRule(name, category, (f"grant {name}",))
        for name, (category, _) in _LICENSE_NAMES.items()
    ),
    LicenseRule("LicenseRef-Public-Domain", "public_domain", ("public domain",)),
)
# Open licences often start with this sentence, so the rule applies only when no other rule matches.
ALL_RIGHTS_RESERVED_RULE = LicenseRule(
    "LicenseRef-All-Rights-Reserved", "proprietary", ("rights reserved",)
)
