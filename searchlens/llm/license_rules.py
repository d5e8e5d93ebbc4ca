"""Ordered signature rules for licences, as regular expressions over plain words.

Rules see a text as its words in lower case with one space around each and no ASCII
punctuation, so "Apache-2.0" reads " apache 2 0 ". A rule is tried only on texts that hold
its keyword, without which the rule cannot match.
"""

from __future__ import annotations

import re
from typing import NamedTuple


class Rule(NamedTuple):
    """``confidence`` also ranks the rules: a stronger one suppresses weaker ones inside it."""

    label: str
    confidence: float
    keyword: bytes
    pattern: re.Pattern[bytes]
    fixed: bool = False


# Names that always count where they stand, whatever other rules say.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Licences with versions: label, what they are called, and the versions.
FAMILIES = [
    ("afl", ["academic free license", "afl"], "1.1 1.2 2.0 2.1 3.0"),
    ("agpl", ["gnu affero general public license", "affero general public license", "gnu agpl", "agpl"], "1.0 3.0"),
    ("apache", ["apache license", "apache software license", "apache"], "1.0 1.1 2.0"),
    ("apsl", ["apple public source license", "apsl"], "1.0 1.1 1.2 2.0"),
    ("artistic", ["artistic license", "artistic"], "1.0 2.0"),
    ("bsl", ["boost software license", "bsl"], "1.0"),
    ("busl", ["business source license", "busl"], "1.1"),
    ("cc-by", ["creative commons attribution", "cc by"], "1.0 2.0 2.5 3.0 4.0"),
    ("cc-by-nc", ["creative commons attribution noncommercial", "creative commons attribution non commercial", "cc by nc"], "1.0 2.0 2.5 3.0 4.0"),
    ("cc-by-nc-nd", ["creative commons attribution noncommercial noderivatives", "cc by nc nd"], "2.0 2.5 3.0 4.0"),
    ("cc-by-nc-sa", ["creative commons attribution noncommercial sharealike", "cc by nc sa"], "1.0 2.0 2.5 3.0 4.0"),
    ("cc-by-nd", ["creative commons attribution noderivatives", "cc by nd"], "1.0 2.0 2.5 3.0 4.0"),
    ("cc-by-sa", ["creative commons attribution sharealike", "creative commons attribution share alike", "cc by sa"], "1.0 2.0 2.5 3.0 4.0"),
    ("cc0", ["creative commons zero", "cc0"], "1.0"),
    ("cddl", ["common development and distribution license", "cddl"], "1.0 1.1"),
    ("cecill", ["cecill"], "1.0 1.1 2.0 2.1"),
    ("cpl", ["common public license"], "1.0"),
    ("ecl", ["educational community license"], "1.0 2.0"),
    ("epl", ["eclipse public license", "epl"], "1.0 2.0"),
    ("eupl", ["european union public licence", "european union public license", "eupl"], "1.0 1.1 1.2"),
    ("gfdl", ["gnu free documentation license", "gfdl"], "1.1 1.2 1.3"),
    ("gpl", ["gnu general public license", "gnu gpl", "gpl"], "1.0 2.0 3.0"),
    ("lgpl", ["gnu lesser general public license", "gnu library general public license", "gnu lgpl", "lgpl"], "2.0 2.1 3.0"),
    ("lppl", ["latex project public license", "lppl"], "1.0 1.1 1.2 1.3"),
    ("mpl", ["mozilla public license", "mpl"], "1.0 1.1 2.0"),
    ("ms-pl", ["microsoft public license", "ms pl"], "1.0"),
    ("odbl", ["open data commons open database license", "open database license", "odbl"], "1.0"),
    ("odc-by", ["open data commons attribution license", "odc by"], "1.0"),
    ("ofl", ["sil open font license", "ofl"], "1.0 1.1"),
    ("osl", ["open software license", "osl"], "1.0 1.1 2.0 2.1 3.0"),
    ("php", ["php license"], "3.0 3.01"),
    ("zpl", ["zope public license", "zpl"], "1.1 2.0 2.1"),
]

# Licences without versions: label and what they are called.
SINGLE = [
    ("0bsd", ["zero clause bsd", "0bsd"]),
    ("beerware", ["beerware license", "beer ware license"]),
    ("bsd", ["bsd license", "bsd style license"]),
    ("bsd-2-clause", ["bsd 2 clause", "2 clause bsd", "simplified bsd", "freebsd license"]),
    ("bsd-3-clause", ["bsd 3 clause", "3 clause bsd", "new bsd license", "modified bsd license"]),
    ("bsd-4-clause", ["bsd 4 clause", "4 clause bsd", "original bsd license"]),
    ("isc", ["isc license"]),
    ("mit", ["mit license", "mit licence", "expat license"]),
    ("mit-0", ["mit no attribution", "mit 0"]),
    ("ncsa", ["university of illinois ncsa open source license", "ncsa license"]),
    ("openssl", ["openssl license"]),
    ("pddl", ["public domain dedication and license"]),
    ("postgresql", ["postgresql license"]),
    ("psf", ["python software foundation license", "psf license"]),
    ("unlicense", ["the unlicense"]),
    ("wtfpl", ["do what the fuck you want to public license", "wtfpl"]),
    ("x11", ["x11 license"]),
    ("zlib", ["zlib license", "zlib libpng license"]),
]

# Sentences of the licences themselves and of usual notices: label, confidence, keyword, pattern.
SENTENCES = [
    ("0bsd", 0.9, "for any purpose with or without fee is hereby granted the", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software"),
    ("agpl", 0.9, "remotely through a computer network", "users interacting with it remotely through a computer network"),
    ("all-rights-reserved", 0.4, "all rights reserved", "all rights reserved"),
    ("apache-2.0", 0.9, "grants to you a perpetual worldwide", "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free"),
    ("apache-2.0", 0.9, "apache org licenses license 2 0", "www apache org licenses license 2 0"),
    ("bsd", 0.9, "redistribution and use in source and binary forms", "redistribution and use in source and binary forms(?: with or without modification)?(?: are permitted)?"),
    ("bsd-3-clause", 0.95, "to endorse or promote products", "neither the names? of(?: \\S+){1,12} may be used to endorse or promote products"),
    ("bsd-4-clause", 0.95, "must display the following acknowledg", "all advertising materials mentioning features or use of this software must display the following acknowledge?ment"),
    ("bsl-1.0", 0.9, "obtaining a copy of the software and accompanying documentation", "obtaining a copy of the software and accompanying documentation covered by this license"),
    ("cc-by-4.0", 0.9, "creativecommons org licenses by 4 0", "creativecommons org licenses by 4 0"),
    ("cc-by-nc-4.0", 0.9, "creativecommons org licenses by nc 4 0", "creativecommons org licenses by nc 4 0"),
    ("cc-by-nc-sa-4.0", 0.9, "creativecommons org licenses by nc sa 4 0", "creativecommons org licenses by nc sa 4 0"),
    ("cc-by-sa-4.0", 0.9, "creativecommons org licenses by sa 4 0", "creativecommons org licenses by sa 4 0"),
    ("cc0-1.0", 0.9, "creativecommons org publicdomain zero", "creativecommons org publicdomain zero 1 0"),
    ("epl", 0.9, "this eclipse public license", "provided under the terms of this eclipse public license"),
    ("gpl", 0.9, "under the terms of the gnu general public license", "redistribute it and or modify it under the terms of the gnu general public license"),
    ("gpl", 0.9, "gnu org licenses gpl", "gnu org licenses gpl(?: \\d)?(?: 0)?"),
    ("isc", 0.9, "for any purpose with or without fee is hereby granted provided", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted provided"),
    ("lgpl", 0.9, "under the terms of the gnu lesser general public license", "redistribute it and or modify it under the terms of the gnu lesser general public license"),
    ("mit", 0.9, "permission is hereby granted free of charge", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("mit", 0.9, "opensource org licenses mit", "opensource org licenses mit"),
    ("mpl-2.0", 0.95, "subject to the terms of the mozilla public license v 2 0", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("ofl-1.1", 0.9, "scripts sil org ofl", "scripts sil org ofl"),
    ("proprietary", 0.5, "proprietary", "(?:confidential and proprietary|proprietary and confidential)"),
    ("public-domain", 0.7, "public domain", "(?:released|placed|dedicated|dedicate|is|are) (?:in|into|in to|to) the public domain"),
    ("unlicense", 0.9, "free and unencumbered software", "this is free and unencumbered software released into the public domain"),
    ("zlib", 0.9, "must not claim that you wrote the original software", "you must not claim that you wrote the original software"),
]

GRANT = "(?:licen[cs]ed|released|distributed|published|available|provided|covered|permitted)(?: for use)? (?:under|by|with)(?: the terms(?: and conditions)? of)?(?: the| an| a)? "
OR_LATER = "(?: or(?: at your option)?(?: any)? later(?: version)?)?"


def _rule(label: str, confidence: float, keyword: str, pattern: str, fixed: bool = False) -> Rule:
    # Looking for the spaces without taking them lets neighbours match side by side.
    return Rule(label, confidence, keyword.encode(), re.compile(f"(?<= )(?:{pattern})(?= )".encode()), fixed)


def _version(version: str) -> str:
    """A version as words; a final zero may be missing, and no further digit may follow."""
    major, minor = version.split(".")
    number = f"{major}(?: 0)?(?! \\d )" if minor == "0" else f"{major} {minor}"
    return f"(?: as published by the free software foundation)?(?: either)?(?: version| v| ver)? (?:v)?{number}"


def build_rules() -> list[Rule]:
    """All rules, the stronger forms of each licence first.

    Each name gives a rule for a grant ("licensed under ..."), one for the bare name, and
    both again for every version; each label gives one for a machine-readable tag.
    """
    rules = [_rule(label, 0.6, f" {name} ", name, fixed=True) for name, label in NAMES.items()]
    named = [(label, names, versions.split()) for label, names, versions in FAMILIES] + [(label, names, []) for label, names in SINGLE]
    for label, names, versions in named:
        for version in versions:
            exact = f"{label}-{version}"
            words = exact.replace("-", " ").replace(".", " ")
            rules.append(_rule(exact, 1.0, f"spdx license identifier {words}", f"spdx license identifier {words}(?: only| or later)?"))
        if not versions:
            words = label.replace("-", " ")
            rules.append(_rule(label, 1.0, f"spdx license identifier {words}", f"spdx license identifier {words}"))
        for name in names:
            word = f" {name} "
            for version in versions:
                rules.append(_rule(f"{label}-{version}", 0.95, word, GRANT + name + _version(version) + OR_LATER))
                rules.append(_rule(f"{label}-{version}", 0.8, word, name + _version(version) + OR_LATER))
            rules.append(_rule(label, 0.85, word, GRANT + name))
            # Short forms can be other words: alone they say nothing.
            if " " in name:
                rules.append(_rule(label, 0.6, word, name))
    return rules + [_rule(*sentence) for sentence in SENTENCES]
