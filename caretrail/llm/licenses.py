"""Licence notices in documents, found by ordered signature rules.

Every rule is a regular expression over a text's normalised words with a
label, a priority and a keyword. Only rules whose keyword is among the text's
words are run. Where one detection lies inside another, the one of lower
priority is suppressed (of equal ones, the shorter), so "licensed under the GNU
Lesser General Public License, version 3" gives lgpl-3.0 alone. The phrases of ``PLAIN_PHRASES`` are always
reported, suppressed or not.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretrail.llm.texts import text_function, words_of

PLAIN_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Licence families: label, pattern of the written name, keyword, versions.
FAMILIES = (
    ("gpl", "(?:gnu )?(?:general public licen[sc]e|gpl)", "gpl general", ("1", "2", "3")),
    ("lgpl", "(?:gnu )?(?:(?:lesser|library) general public licen[sc]e|lgpl)", "lgpl lesser library", ("2", "2.1", "3")),
    ("agpl", "(?:gnu )?(?:affero general public licen[sc]e|agpl)", "agpl affero", ("1", "3")),
    ("gfdl", "(?:gnu )?(?:free documentation licen[sc]e|gfdl)", "gfdl documentation", ("1.1", "1.2", "1.3")),
    ("apache", "apache(?: software)?(?: licen[sc]e)?", "apache", ("1.0", "1.1", "2.0")),
    ("mpl", "(?:mozilla public licen[sc]e|mpl)", "mozilla mpl", ("1.0", "1.1", "2.0")),
    ("epl", "(?:eclipse public licen[sc]e|epl)", "eclipse epl", ("1.0", "2.0")),
    ("eupl", "(?:european union public licen[sc]e|eupl)", "european eupl", ("1.1", "1.2")),
    ("cddl", "(?:common development and distribution licen[sc]e|cddl)", "cddl distribution", ("1.0", "1.1")),
    ("cpl", "(?:common public licen[sc]e|cpl)", "common cpl", ("1.0",)),
    ("osl", "(?:open software licen[sc]e|osl)", "osl software", ("1.0", "2.0", "3.0")),
    ("afl", "(?:academic free licen[sc]e|afl)", "academic afl", ("1.2", "2.1", "3.0")),
    ("artistic", "artistic licen[sc]e", "artistic", ("1.0", "2.0")),
    ("bsl", "boost software licen[sc]e", "boost", ("1.0",)),
    ("zpl", "zope public licen[sc]e", "zope", ("1.1", "2.0", "2.1")),
    ("lppl", "(?:latex project public licen[sc]e|lppl)", "latex lppl", ("1.0", "1.2", "1.3")),
    ("ofl", "(?:sil open font licen[sc]e|ofl)", "ofl font", ("1.0", "1.1")),
    ("php", "php licen[sc]e", "php", ("3.0", "3.01")),
    ("odbl", "(?:open database licen[sc]e|odbl)", "odbl database", ("1.0",)),
    ("cc-by", "(?:creative commons attribution|cc by)", "cc commons", ("1.0", "2.0", "2.5", "3.0", "4.0")),
    ("cc-by-sa", "(?:creative commons attribution share ?alike|cc by sa)", "cc commons", ("1.0", "2.0", "2.5", "3.0", "4.0")),
    ("cc-by-nd", "(?:creative commons attribution no ?deriv(?:ative)?s?|cc by nd)", "cc commons", ("1.0", "2.0", "2.5", "3.0", "4.0")),
    ("cc-by-nc", "(?:creative commons attribution non ?commercial|cc by nc)", "cc commons", ("1.0", "2.0", "2.5", "3.0", "4.0")),
    ("cc-by-nc-sa", "(?:creative commons attribution non ?commercial share ?alike|cc by nc sa)", "cc commons", ("1.0", "2.0", "2.5", "3.0", "4.0")),
    ("cc-by-nc-nd", "(?:creative commons attribution non ?commercial no ?deriv(?:ative)?s?|cc by nc nd)", "cc commons", ("1.0", "2.0", "2.5", "3.0", "4.0")),
)

# Families whose versions are also written without a space, as in GPLv3.
JOINED = {"gpl", "lgpl", "agpl", "gfdl", "mpl", "epl", "eupl", "cddl", "osl", "afl", "lppl", "ofl"}

# Licences outside those families whose SPDX tags appear in file headers.
TAGS = ("0bsd", "beerware", "bsd-2-clause", "bsd-3-clause", "bsd-4-clause", "cc0-1.0", "curl", "isc", "mit", "mit-0", "ncsa",
        "openssl", "postgresql", "python-2.0", "ruby", "unlicense", "vim", "wtfpl", "x11", "zlib")

# Licences without versions and sentences that only one licence text has: label, pattern, keyword.
PHRASES = (
    ("mit", "mit(?: x11)? licen[sc]e", "mit"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy", "hereby"),
    ("mit", "expat licen[sc]e", "expat"),
    ("isc", "isc licen[sc]e", "isc"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose", "permission"),
    ("bsd-2-clause", "(?:simplified bsd|freebsd|2 clause bsd|bsd 2 clause)(?: licen[sc]e)?", "bsd freebsd"),
    ("bsd-3-clause", "(?:new bsd|revised bsd|modified bsd|3 clause bsd|bsd 3 clause)(?: licen[sc]e)?", "bsd"),
    ("bsd-4-clause", "(?:original bsd|4 clause bsd|bsd 4 clause)(?: licen[sc]e)?", "bsd"),
    ("bsd", "bsd(?: style)? licen[sc]e", "bsd"),
    ("bsd", "redistribution and use in source and binary forms", "redistribution"),
    ("bsd-3-clause", "neither the name of .{1,80}? nor the names of its contributors", "neither"),
    ("gpl", "under the terms of the gnu general public licen[sc]e", "gnu"),
    ("gpl", "this program is free software you can redistribute it", "redistribute"),
    ("lgpl", "this library is free software you can redistribute it", "redistribute"),
    ("apache", "you may not use this file except in compliance with the licen[sc]e", "compliance"),
    ("mpl", "this source code form is subject to the terms of the mozilla public licen[sc]e", "mozilla"),
    ("zlib", "zlib(?: libpng)? licen[sc]e", "zlib"),
    ("zlib", "altered source versions must be plainly marked as such", "altered"),
    ("unlicense", "(?:the unlicense|free and unencumbered software released into the public domain)", "unlicense unencumbered"),
    ("wtfpl", "(?:wtfpl|do what the fuck you want to public licen[sc]e)", "wtfpl fuck"),
    ("cc0-1.0", "(?:cc0(?: 1 0)?|creative commons zero)(?: universal)?", "cc0 zero"),
    ("cc", "(?:under|with) an? creative commons licen[sc]e", "commons"),
    ("mit", "(?:licen[sc]ed|released|distributed|available) under (?:the )?mit", "mit"),
    ("mit-0", "mit no attribution(?: licen[sc]e)?", "attribution"),
    ("0bsd", "(?:zero clause bsd|bsd zero clause)(?: licen[sc]e)?", "bsd"),
    ("beerware", "(?:the )?beer ?ware licen[sc]e", "beer beerware"),
    ("ncsa", "(?:university of illinois ncsa|ncsa) open source licen[sc]e", "ncsa"),
    ("bsl-1.0", "permission is hereby granted free of charge to any person or organi[sz]ation obtaining a copy of the software", "hereby"),
    ("agpl", "under the terms of the gnu affero general public licen[sc]e", "affero"),
    ("lgpl", "under the terms of the gnu (?:lesser|library) general public licen[sc]e", "lesser library"),
    ("gpl", "you should have received a copy of the gnu general public licen[sc]e", "received"),
    ("bsd-3-clause", "may not be used to endorse or promote products derived from this software", "endorse"),
    ("bsd-4-clause", "all advertising materials mentioning features or use of this software must display", "advertising"),
    ("ofl", "this font software is licen[sc]ed under the sil open font licen[sc]e", "font"),
    ("vim", "vim licen[sc]e", "vim"),
    ("curl", "curl licen[sc]e", "curl"),
    ("python-2.0", "python software foundation licen[sc]e", "python"),
    ("ruby", "ruby licen[sc]e", "ruby"),
    ("postgresql", "postgresql licen[sc]e", "postgresql"),
    ("openssl", "openssl licen[sc]e", "openssl"),
    ("unicode", "unicode licen[sc]e agreement", "unicode"),
    ("public-domain", "(?:released|placed|dedicated|is) (?:in|into|to) the public domain", "domain"),
    ("proprietary", "(?:proprietary and confidential|unauthori[sz]ed copying of this file)", "proprietary copying"),
    ("all-rights-reserved", "all rights reserved", "reserved"),
    ("unnamed", "(?:licen[sc]ed|released|distributed) under (?:the|a|an) (?:[^ ]+ ){1,4}?licen[sc]e(?: version)?(?: v?[0-9]+){0,2}", "under"),
)

# What a kind of rule says about the document's licence, from 0 to 1; also its priority.
TAG, VERSIONED, NAMED, WEAK = 1.0, 0.9, 0.7, 0.3


class Rule(NamedTuple):
    label: str
    find: re.Pattern
    keywords: tuple[bytes, ...]
    priority: float


def _rule(label: str, pattern: str, keywords: str, priority: float) -> Rule:
    return Rule(label, re.compile(f"(?<![^ ])(?:{pattern})(?![^ ])".encode()),
                tuple(keywords.encode().split()), priority)


def signature_rules() -> list[Rule]:
    """All rules: for each family and version a tag, a named and a linked form, then names and phrases."""
    rules = []
    for label, name, keywords, versions in FAMILIES:
        for version in versions:
            full = label + "-" + (version if "." in version else version + ".0")
            digits = version.replace(".", " ")
            short = digits.removesuffix(" 0")
            spoken = rf"{digits}|{short}(?: 0)?"
            rules += [
                _rule(full, rf"spdx licen[sc]e identifier {label.replace('-', ' ')} (?:{spoken})(?: only| or later)?", "spdx", TAG),
                _rule(full, rf"{name}(?: (?:version|v))? v?(?:{spoken})(?: only| or later| or any later version)?", keywords, VERSIONED),
                _rule(full, rf"(?:www )?(?:[^ ]+ )?(?:org|net|com) licen[sc]es? {label.replace('-', ' ').removeprefix('cc ')} (?:{spoken})(?: html| txt)?", "org net com", VERSIONED),
            ]
            if label in JOINED:
                major = digits.split()[0]
                rules.append(_rule(full, rf"(?:gnu )?{label}v?(?:{spoken})(?: only| or later)?", f"{label}{major} {label}v{major}", VERSIONED))
        rules.append(_rule(label, name if "apache" not in name else "apache(?: software)? licen[sc]e", keywords, NAMED))
    for label in TAGS:
        rules.append(_rule(label, rf"spdx licen[sc]e identifier {re.sub('[-.]', ' ', label)}", "spdx", TAG))
    for label, pattern, keywords in PHRASES:
        weak = label in ("unnamed", "all-rights-reserved", "proprietary", "public-domain")
        rules.append(_rule(label, pattern, keywords, WEAK if weak else NAMED))
    return rules


class Notice(NamedTuple):
    """One detection: its label, its words [first, end) and its rule's priority."""

    label: str
    first: int
    end: int
    priority: float


class LicenceScanner:
    def __init__(self):
        self.by_keyword: dict[bytes, list[int]] = {}
        self.rules = signature_rules()
        for i, rule in enumerate(self.rules):
            for keyword in rule.keywords:
                self.by_keyword.setdefault(keyword, []).append(i)
        self.plain = [(_rule(label, phrase, "", NAMED), phrase.count(" ") + 1) for phrase, label in PLAIN_PHRASES.items()]

    def scan(self, text: str) -> tuple[int, list[Notice], list[Notice]]:
        """The number of words, all places of plain phrases, and the rules' notices after suppression."""
        words = words_of(text)
        present = self.by_keyword.keys() & set(words)
        if not present:
            return len(words), [], []
        line = b" ".join(words)
        starts = list(accumulate((len(word) + 1 for word in words), initial=0))
        plain = [Notice(rule.label, at := bisect_left(starts, m.start()), at + size, rule.priority)
                 for rule, size in self.plain for m in rule.find.finditer(line)]
        found = []
        for i in sorted({i for keyword in present for i in self.by_keyword[keyword]}):
            rule = self.rules[i]
            for m in rule.find.finditer(line):
                at = bisect_left(starts, m.start())
                found.append(Notice(rule.label, at, at + m[0].count(b" ") + 1, rule.priority))
        return len(words), plain, without_contained(found)


def without_contained(found: list[Notice]) -> list[Notice]:
    """Of every two notices where one lies inside the other, only the one of higher priority, or the longer.

    Only notices that overlap can lie inside each other, so each run of
    overlapping ones is settled by itself.
    """
    kept, run, end = [], [], 0
    for notice in sorted(found, key=lambda n: n.first):
        if notice.first >= end:
            kept += _settled(run)
            run = []
        run.append(notice)
        end = max(end, notice.end)
    return kept + _settled(run)


def _settled(found: list[Notice]) -> list[Notice]:
    """``without_contained`` for one run.

    Kept notices never lie inside each other, so in order of their starts
    their ends ascend too and two searches find any conflict.
    """
    if len(found) < 2:
        return found
    starts: list[int] = []
    kept: list[Notice] = []
    for notice in sorted(found, key=lambda n: (-n.priority, n.first - n.end, n.first, n.label)):
        after, upto = bisect_left(starts, notice.first), bisect_right(starts, notice.first)
        if (after == len(kept) or kept[after].end > notice.end) and (not upto or kept[upto - 1].end < notice.end):
            starts.insert(after, notice.first)
            kept.insert(after, notice)
    return kept


def with_licences(docs: DataFrame, text_col: str = "text", name: str = "licences") -> DataFrame:
    """``docs`` with a struct column of each whole text's licence notices; a column of that name is replaced.

    Its fields: ``n_words``; ``n_plain`` places of the plain phrases, the first
    word of the first and of the last of them (null without any) and their
    ``plain_labels``; all ``labels``; ``score``, the priority of the strongest
    notice (0 without any); ``notices`` with label, first word and the word
    after the last. Null and empty texts have no words and no notice.
    """
    scanners = []

    def scan(text: str) -> tuple:
        if not scanners:
            scanners.append(LicenceScanner())
        n_words, plain, notices = scanners[0].scan(text)
        starts = [n.first for n in plain]
        return (n_words, len(plain), min(starts, default=None), max(starts, default=None),
                sorted({n.label for n in plain}), sorted({n.label for n in plain + notices}),
                max((n.priority for n in plain + notices), default=0.0),
                [{"label": n.label, "first": n.first, "end": n.end} for n in notices])

    fields = ("n_words long, n_plain long, first_word long, last_word long, plain_labels array<string>, "
              "labels array<string>, score double, notices array<struct<label: string, first: long, end: long>>")
    return docs.withColumn(name, text_function(scan, fields)(F.col(text_col)))
