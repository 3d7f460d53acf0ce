"""Sentence patterns for common licence declarations, and the rules that combine them."""

from __future__ import annotations

from typing import NamedTuple

# Ordered from least to most restrictive.
USAGE_CATEGORIES = (
    "public-domain",
    "permissive",
    "copyleft",
    "restricted",
    "proprietary",
)

# Prefilter keywords: every known sentence contains one when lowercased, so other text is skipped.
# Each must fit within one word, since words can be separated by any punctuation or whitespace.
CUES = (
    "licen",
    "reserved",
    "permission",
    "redistribution",
    "endorse",
    "advertising",
    "domain",
    "commons",
    "gpl",
    "cc",
    "under",
    "provided",
    "governed",
    "subject",
)

# Applied in order to a lowercased sentence: "GPLv3+" becomes "gpl 3 or later", and "Licence,
# Version 2.0" becomes "license 2".
NORMALISATION = (
    (r"licenc", "licens"),
    (r"(?<=\d)\+", " or later"),
    (r"(?<=\d)\.0\b", ""),
    (r"(?<=\d)\.(?=\d)", "_"),
    (r"[^\p{L}\p{N}_]+", " "),
    (r"(?<=gpl)v?(?=\d)| (?:version|v) ?(?=\d)", " "),
    (r"(?:gnu )?(?:lesser|library) general public license", "lgpl"),
    (r"(?:gnu )?affero general public license", "agpl"),
    (r"(?:gnu )?general public license", "gpl"),
    (r"gnu (?=[al]?gpl)| as published by the free software foundation(?: either)?", ""),
    (r"creative commons attribution", "cc by"),
    (r"non ?commercial", "nc"),
    (r"share ?alike", "sa"),
    (r"no ?deriv(?:ative works|atives|s)", "nd"),
)

# Prefix that distinguishes a licence grant from a mention. A second name may follow "or" or "and".
_GRANT_PATTERN = (
    r"(?:(?<!not |never |no longer )"
    r"(?:licensed|released|distributed|published|available|provided|modify it) under"
    r"|governed by|subject to|spdx license identifier)"
    r"(?: either)?(?: the terms of)?(?:(?: \w+){1,5} (?:or|and))?(?: the| an?)?"
)

_GNU_VERSIONS = (
    ("AGPL", "3.0"),
    ("LGPL", "3.0"),
    ("LGPL", "2.1"),
    ("GPL", "3.0"),
    ("GPL", "2.0"),
)
_CREATIVE_COMMONS_TERMS = {
    "BY": "permissive",
    "BY-SA": "copyleft",
    "BY-ND": "restricted",
    "BY-NC": "restricted",
    "BY-NC-SA": "restricted",
    "BY-NC-ND": "restricted",
}
_CREATIVE_COMMONS_VERSIONS = ("4.0", "3.0", "2.5", "2.0")

# Licences granted by name in one sentence: (SPDX id, usage category, normalised name pattern).
_NAMED_LICENCES = (
    ("MIT", "permissive", "mit"),
    ("Apache-2.0", "permissive", "apache(?: software)?(?: license)? 2"),
    ("BSD-3-Clause", "permissive", "bsd 3 clause|3 clause bsd"),
    ("BSD-2-Clause", "permissive", "bsd 2 clause|2 clause bsd"),
    ("ISC", "permissive", "isc"),
    ("BSL-1.0", "permissive", "boost software license|bsl 1"),
    ("MPL-2.0", "copyleft", "(?:mozilla public license|mpl) 2"),
    ("EPL-2.0", "copyleft", "(?:eclipse public license|epl) 2"),
    ("GFDL", "copyleft", "gnu free documentation license|gfdl"),
    ("CC0-1.0", "public-domain", "(?:creative commons )?cc0|creative commons zero"),
    ("Unlicense", "public-domain", "unlicense"),
)


def _normalise_version(version: str) -> str:
    return version.removesuffix(".0").replace(".", "_")


# (identifier, pattern) pairs. A sentence matching several patterns yields their ids in this order.
SENTENCE_PATTERNS = (
    ("reserved", "all rights reserved"),
    (
        "mit-grant",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    (
        "mit-notice",
        "copyright notice and this permission notice shall be included in all copies",
    ),
    (
        "isc-grant",
        "permission to use copy modify and(?: or)? distribute this software for any",
    ),
    ("bsd-grant", "redistribution and use in source and binary forms with or without"),
    ("bsd-source", "redistributions of source code must retain the above copyright"),
    ("bsd-binary", "redistributions in binary form must reproduce the above copyright"),
    (
        "bsd-advertising",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "bsd-endorsement",
        "endorse or promote products derived from this software without",
    ),
    ("as-is", r"is provided(?: \w+){0,8} as is"),
    ("unencumbered", "free and unencumbered software released into the public domain"),
    (
        "dedication",
        "this (?:work|text|file|code) is (?:in|dedicated to) the public domain",
    ),
    *(
        (licence, f"{_GRANT_PATTERN} (?:{name})")
        for licence, _, name in _NAMED_LICENCES
    ),
    *(
        (
            f"{family}-{version}",
            f"{_GRANT_PATTERN} {family.lower()} {_normalise_version(version)}",
        )
        for family, version in _GNU_VERSIONS
    ),
    (
        "or-later",
        r"[al]?gpl \w+(?: of the license)? or(?: at your option)?(?: any)? later",
    ),
    *(
        (family, rf"{_GRANT_PATTERN} {family.lower()}(?! \d)")
        for family in ("AGPL", "LGPL", "GPL")
    ),
    *(
        (
            f"CC-{terms}",
            rf"{_GRANT_PATTERN} cc {terms.lower().replace('-', ' ')}(?! (?:nc|sa|nd)\b)",
        )
        for terms in _CREATIVE_COMMONS_TERMS
    ),
    *(
        (f"cc-{version}", f"cc by(?: nc)?(?: sa| nd)? {_normalise_version(version)}")
        for version in _CREATIVE_COMMONS_VERSIONS
    ),
)


class LicenceRule(NamedTuple):
    """A licence and the consecutive sentence identifiers required to match it."""

    licence: str
    usage: str
    sentences: tuple[str, ...]

    @property
    def run(self) -> str:
        return "".join(f"<{name}>" for name in self.sentences)


_BSD_CLAUSES = ("bsd-grant", "bsd-source", "bsd-binary")
_FULL_TEXT_RULES = (
    LicenceRule(
        "BSD-4-Clause",
        "permissive",
        (*_BSD_CLAUSES, "bsd-advertising", "bsd-endorsement", "as-is"),
    ),
    LicenceRule(
        "BSD-3-Clause", "permissive", (*_BSD_CLAUSES, "bsd-endorsement", "as-is")
    ),
    LicenceRule("BSD-2-Clause", "permissive", (*_BSD_CLAUSES, "as-is")),
    LicenceRule("MIT", "permissive", ("mit-grant", "mit-notice", "as-is")),
    LicenceRule("MIT", "permissive", ("mit-grant", "mit-notice")),
    LicenceRule("MIT-0", "permissive", ("mit-grant", "as-is")),
    LicenceRule("ISC", "permissive", ("isc-grant", "as-is")),
)

# Longer sequences precede the shorter ones they contain. "All rights reserved" at the start of a
# licence text is part of that licence; only a standalone occurrence marks a work as proprietary.
RULES = (
    *(
        rule._replace(sentences=("reserved", *rule.sentences))
        for rule in _FULL_TEXT_RULES
    ),
    *_FULL_TEXT_RULES,
    LicenceRule("Unlicense", "public-domain", ("unencumbered",)),
    LicenceRule("LicenseRef-Public-Domain", "public-domain", ("dedication",)),
    *(LicenceRule(licence, usage, (licence,)) for licence, usage, _ in _NAMED_LICENCES),
    *(
        LicenceRule(
            f"{family}-{version}-{scope}",
            "copyleft",
            (f"{family}-{version}", *extra_ids),
        )
        for scope, extra_ids in (("or-later", ("or-later",)), ("only", ()))
        for family, version in _GNU_VERSIONS
    ),
    *(LicenceRule(family, "copyleft", (family,)) for family in ("AGPL", "LGPL", "GPL")),
    *(
        LicenceRule(f"CC-{terms}-{version}", usage, (f"CC-{terms}", f"cc-{version}"))
        for terms, usage in _CREATIVE_COMMONS_TERMS.items()
        for version in _CREATIVE_COMMONS_VERSIONS
    ),
    *(
        LicenceRule(f"CC-{terms}", usage, (f"CC-{terms}",))
        for terms, usage in _CREATIVE_COMMONS_TERMS.items()
    ),
    LicenceRule("LicenseRef-All-Rights-Reserved", "proprietary", ("reserved",)),
)
