"""Sentence patterns for license notices, and rules that map sentence sequences to licenses.

Patterns are Java regular expressions over normalized sentences: lower case, words separated by
single spaces, no punctuation. License names are SPDX identifiers where one exists.
"""

from __future__ import annotations

from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A rule that detects ``license`` when ``sentences`` appear in sequence."""

    license: str
    terms: str
    sentences: tuple[str, ...]


# License categories, ordered from least to most restrictive.
LICENSE_CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "reserved",
)

# Substrings used as a prefilter. Every known sentence contains at least one.
LICENSE_KEYWORDS = (
    "licen",
    "right",
    "permi",
    "distribut",
    "domain",
    "warrant",
    "provided",
    "under",
    "endorse",
    "advertising",
    "misrepresent",
    "governed",
    "subject",
)

# Matches the grant phrase before a license name, or the "or"/"and" that adds another license.
_GRANT_PATTERN = (
    r"(?:\b(?:(?<!not )(?<!never )(?<!n t )(?<!no longer )(?<!not be )"
    r"(?:licensed|released|distributed|published|provided|available|offered|modify it) under"
    r"|(?<!not )(?:governed by|subject to)|license identifier|^license)"
    r"|\G (?:or|and)(?: under)?)"
    r" (?:the terms (?:and conditions )?of )?(?:either )?(?:the |an? )?"
)

# Licenses granted by name in a single sentence, as (identifier, category, name pattern).
_NAMED_LICENSES = [
    ("MIT", "permissive", r"(?:mit|expat)(?: style)?"),
    ("ISC", "permissive", r"isc"),
    ("Zlib", "permissive", r"zlib"),
    ("BSD-2-Clause", "permissive", r"(?:bsd 2 clause|(?:2 clause|simplified) bsd)"),
    (
        "BSD-3-Clause",
        "permissive",
        r"(?:bsd 3 clause|(?:3 clause|new|modified|revised) bsd)",
    ),
    ("BSD", "permissive", r"bsd(?: style)?"),
    (
        "Apache-2.0",
        "permissive",
        r"apache (?:software )?(?:license )?(?:version |v ?)?2(?: 0)?",
    ),
    ("BSL-1.0", "permissive", r"(?:boost software|bsl 1 0)"),
    (
        "MPL-2.0",
        "copyleft",
        r"(?:mozilla public license|mpl) (?:version |v ?)?2(?: 0)?",
    ),
    (
        "EPL-2.0",
        "copyleft",
        r"(?:eclipse public license|epl) (?:version |v ?)?2(?: 0)?",
    ),
    ("GFDL", "copyleft", r"(?:gnu free documentation|gfdl)"),
    ("CC0-1.0", "public_domain", r"(?:cc0|creative commons (?:zero|cc0))"),
    ("Unlicense", "public_domain", r"unlicense"),
]

# GNU licenses, as (identifier, full name pattern, versions).
_GNU_LICENSES = [
    ("AGPL", "affero general public license", ["3.0"]),
    ("LGPL", "(?:lesser|library) general public license", ["2.1", "2.0", "3.0"]),
    ("GPL", "general public license", ["2.0", "3.0"]),
]

# Patterns for the Creative Commons conditions, and the category of each combination.
_CC_CONDITIONS = {
    "BY": "(?:by|attribution)",
    "NC": "(?:nc|non ?commercial)",
    "ND": "(?:nd|no ?deriv[a-z]*)",
    "SA": "(?:sa|share ?alike)",
}
_CC_CATEGORIES = {
    "BY-NC-ND": "non_commercial",
    "BY-NC-SA": "non_commercial",
    "BY-NC": "non_commercial",
    "BY-ND": "no_derivatives",
    "BY-SA": "copyleft",
    "BY": "permissive",
}


def _generate_gnu_patterns():
    for short_name, full_name, versions in _GNU_LICENSES:
        name_pattern = (
            rf"(?:gnu )?(?:{full_name}(?: {short_name.lower()})?|{short_name.lower()})"
        )
        publisher_pattern = r"(?: as published by the free software foundation)?"
        for version in versions:
            version_pattern = version.replace(".0", "(?: 0)?").replace(".", " ")
            versioned_name_pattern = rf"{name_pattern}{publisher_pattern}(?: either)? ?(?:version |v ?)?{version_pattern}"
            or_later_pattern = (
                r"(?: of the license)? or (?:at your option )?(?:any )?later"
            )
            yield f"{short_name}-{version}-or-later", "copyleft", versioned_name_pattern + or_later_pattern
            yield f"{short_name}-{version}", "copyleft", versioned_name_pattern
        yield short_name, "copyleft", name_pattern


def _generate_cc_patterns():
    for combination, category in _CC_CATEGORIES.items():
        conditions = " ".join(_CC_CONDITIONS[code] for code in combination.split("-"))
        name_pattern = rf"(?:cc|creative commons) {conditions}"
        for major in "43":
            yield f"CC-{combination}-{major}.0", category, rf"{name_pattern} (?:license )?{major} 0"
        yield f"CC-{combination}", category, name_pattern


_LICENSE_NAME_PATTERNS = [
    *_NAMED_LICENSES,
    *_generate_gnu_patterns(),
    *_generate_cc_patterns(),
]

# Patterns by sentence ID. If two match at the same position, the earlier entry takes precedence.
SENTENCE_PATTERNS = {
    **{
        f"grant:{name}": rf"{_GRANT_PATTERN}{pattern}(?: license)?"
        for name, _, pattern in _LICENSE_NAME_PATTERNS
    },
    "mit:permission": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit:notice": r"above copyright notice and this permission notice .{0,40}shall be included",
    "isc:permission": r"permission to use copy modify and (?:or )?distribute this software for any",
    "bsd:permission": r"redistribution and use in source and binary forms .{0,60}are permitted",
    "bsd:source": r"redistributions of source code must retain the (?:above )?copyright notice",
    "bsd:binary": r"redistributions in binary form must reproduce the (?:above )?copyright notice",
    "bsd:advertising": r"all advertising materials mentioning features or use of this software",
    "bsd:endorsement": r"be used to endorse or promote products derived from this software",
    "zlib:permission": r"permission is granted to anyone to use this software for any purpose",
    "zlib:origin": r"the origin of this software must not be misrepresented",
    "zlib:altered": r"altered source versions must be plainly marked .{0,30}misrepresented",
    "apache:contributors": r"licensed to the apache software foundation",
    "apache:compliance": r"you may not use this file except in compliance with the license",
    "unlicense:release": r"free and unencumbered software released into the public domain",
    "dedication": r"(?<!not )(?:released|placed|dedicated) (?:in|into|to) the public domain",
    "as_is": r"(?:software|work) is provided (?:by .{1,80} )?as is",
    "no_warranty": r"distributed in the hope that it will be useful but without any warranty",
    "copyright": r"copyright (?:c )?(?:19|20)[0-9]{2}",
    "reserved": r"\ball rights (?:are )?reserved",
}

# Applied in order. A match consumes its sentences, so longer rules must precede their prefixes.
RULES = [
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        (
            "bsd:permission",
            "bsd:source",
            "bsd:binary",
            "bsd:advertising",
            "bsd:endorsement",
        ),
    ),
    LicenseRule(
        "BSD-3-Clause",
        "permissive",
        ("bsd:permission", "bsd:source", "bsd:binary", "bsd:endorsement"),
    ),
    LicenseRule(
        "BSD-2-Clause", "permissive", ("bsd:permission", "bsd:source", "bsd:binary")
    ),
    LicenseRule("MIT", "permissive", ("mit:permission", "mit:notice")),
    LicenseRule("MIT-0", "permissive", ("mit:permission", "as_is")),
    LicenseRule("ISC", "permissive", ("isc:permission", "as_is")),
    LicenseRule(
        "Zlib", "permissive", ("zlib:permission", "zlib:origin", "zlib:altered")
    ),
    LicenseRule(
        "Apache-2.0", "permissive", ("apache:contributors", "apache:compliance")
    ),
    LicenseRule("Unlicense", "public_domain", ("unlicense:release",)),
    *(
        LicenseRule(name, category, (f"grant:{name}",))
        for name, category, _ in _LICENSE_NAME_PATTERNS
    ),
    LicenseRule("Public-Domain", "public_domain", ("dedication",)),
    LicenseRule("All-Rights-Reserved", "reserved", ("reserved",)),
]
