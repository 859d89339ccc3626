"""Licences in text, recognised by their sentences.

A known sentence becomes an identifier. The identifiers of a text, in reading order, are
matched against rules: each licence is one or more sequences of sentences.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlens.llm.common import short_batches
from draftlens.sources.tables import read_table

# Known sentences. Words count, punctuation and white space don't; "..." stands for up to
# forty words of the sentence.
SENTENCES = {
    "apache-short": "licensed under the apache license version 2.0",
    "apache-compliance": "you may not use this file except in compliance with the license",
    "apache-copy": "you may obtain a copy of the license at",
    "apache-as-is": "unless required by applicable law or agreed to in writing software "
                    "distributed under the license is distributed on an as is basis ...",
    "apache-terms": "see the license for the specific language governing permissions and "
                    "limitations under the license",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of "
                 "this software ...",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all "
                  "copies or substantial portions of the software",
    "mit-as-is": "the software is provided as is without warranty of any kind ...",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose "
                 "with or without fee is hereby granted ...",
    "isc-as-is": "the software is provided as is and the author disclaims all warranties ...",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification "
                 "are permitted provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice ...",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice ...",
    "bsd-names": "neither the name of ... may be used to endorse or promote products derived from "
                 "this software without specific prior written permission",
    "unlicense": "this is free and unencumbered software released into the public domain",
    "boost-grant": "permission is hereby granted free of charge to any person or organization "
                   "obtaining a copy of the software and accompanying documentation covered by this "
                   "license ...",
    "epl2-short": "this program and the accompanying materials are made available under the terms of "
                  "the eclipse public license 2.0",
    "zlib-as-is": "this software is provided as is without any express or implied warranty",
    "zlib-liable": "in no event will the authors be held liable for any damages arising from the use of "
                   "this software",
    "zlib-grant": "permission is granted to anyone to use this software for any purpose including "
                  "commercial applications and to alter it and redistribute it freely ...",
    # Titles that open the full texts.
    "apache-title": "apache license version 2.0 january 2004",
    "mpl-title": "mozilla public license version 2.0",
    "gpl2-title": "gnu general public license version 2 june 1991",
    "gpl3-title": "gnu general public license version 3 29 june 2007",
    "lgpl21-title": "gnu lesser general public license version 2.1 february 1999",
    "lgpl3-title": "gnu lesser general public license version 3 29 june 2007",
    "agpl3-title": "gnu affero general public license version 3 19 november 2007",
    "mpl-short": "this source code form is subject to the terms of the mozilla public license v 2.0",
}

# Names of licences in short notices: "licensed under" or "released under" one of them.
# Longer names come before those that they begin with.
NAMES = {
    "MIT": ["mit license"],
    "ISC": ["isc license"],
    "Zlib": ["zlib license"],
    "BSD-3-Clause": ["bsd 3 clause license", "3 clause bsd license", "new bsd license"],
    "BSD-2-Clause": ["bsd 2 clause license", "2 clause bsd license", "simplified bsd license"],
    "MPL-2.0": ["mozilla public license version 2.0", "mozilla public license v 2.0",
                "mozilla public license 2.0", "mpl 2.0"],
    "EPL-2.0": ["eclipse public license version 2.0", "eclipse public license v 2.0",
                "eclipse public license 2.0", "epl 2.0"],
    "BSL-1.0": ["boost software license version 1.0", "boost software license 1.0"],
    "Unlicense": ["unlicense"],
    "CC0-1.0": ["cc0 1.0", "cc0"],
    "CC-BY-4.0": ["cc by 4.0", "creative commons attribution 4.0"],
    "CC-BY-SA-4.0": ["cc by sa 4.0", "creative commons attribution sharealike 4.0"],
    "CC-BY-NC-4.0": ["cc by nc 4.0", "creative commons attribution noncommercial 4.0"],
    "Apache-2.0": ["apache license 2.0", "apache 2.0 license", "apache 2.0"],
}
# The GNU licences: full name, short name and versions.
_GNU = {"GPL": ("gnu general public license", "gpl", ("2.0", "3.0")),
        "LGPL": ("gnu lesser general public license", "lgpl", ("2.1", "3.0")),
        "AGPL": ("gnu affero general public license", "agpl", ("3.0",))}
for _short, (_full, _abbreviated, _versions) in _GNU.items():
    for _version in _versions:
        _numbers = [_version, _version.removesuffix(".0")] if _version.endswith(".0") else [_version]
        _forms = [f"{name} {v}" for name in (_full, _abbreviated, f"gnu {_abbreviated}")
                  for n in _numbers for v in (f"version {n}", f"v{n}", f"v {n}", n)]
        _forms += [f"{_abbreviated}v{n}" for n in _numbers]
        NAMES[f"{_short}-{_version}-or-later"] = [f"{form} or {end}" for form in _forms
                                                  for end in ("later", "any later version",
                                                              "at your option any later version")]
        NAMES[f"{_short}-{_version}-only"] = _forms
        for _end, _terms in (("or-later", "{0} as published by the free software foundation either "
                                          "version {1} of the license or at your option any later version"),
                             ("only", "{0} version {1} as published by the free software foundation")):
            SENTENCES[f"{_short}-{_version}-{_end}-grant"] = (
                "free software you can redistribute it and or modify it under the terms of the "
                + _terms.format(_full, _numbers[-1]))

# Licences and their sentence sequences. Earlier rules win, so longer ones come first.
RULES = [
    ("Apache-2.0", ["apache-short", "apache-compliance", "apache-copy", "apache-as-is", "apache-terms"]),
    ("Apache-2.0", ["apache-short"]),
    ("MIT", ["mit-grant", "mit-notice", "mit-as-is"]),
    ("ISC", ["isc-grant", "isc-as-is"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("Unlicense", ["unlicense"]),
    ("BSL-1.0", ["boost-grant"]),
    ("EPL-2.0", ["epl2-short"]),
    ("MPL-2.0", ["mpl-short"]),
    ("Zlib", ["zlib-as-is", "zlib-liable", "zlib-grant"]),
    ("Zlib", ["zlib-grant"]),
    ("Apache-2.0", ["apache-title"]),
    ("MPL-2.0", ["mpl-title"]),
    ("GPL-2.0-only", ["gpl2-title"]),
    ("GPL-3.0-only", ["gpl3-title"]),
    ("LGPL-2.1-only", ["lgpl21-title"]),
    ("LGPL-3.0-only", ["lgpl3-title"]),
    ("AGPL-3.0-only", ["agpl3-title"]),
    *[(name.removesuffix("-grant"), [name]) for name in SENTENCES if name.startswith(tuple(_GNU))],
    *[(license, [f"{license}-short"]) for license in NAMES],
]

# Every known sentence has one of these words; other texts need no closer look.
_TELLING = re.compile("licens|permission|warrant|redistribution|free software|unencumbered|held liable|(?:released|distributed|available) under")
# Sentences begin at the start of a text or line, or after closing punctuation.
_START = r"(?:^|(?<=[\n.;:!?*#)>]))[^\w\n]*"
_GAP = r"[\W_]+"
# What may stand before "licensed under" and the like: "this project is", for example.
_SUBJECT = r"(?:(?:\w+[^\w\n.;:!?]+){0,12}?(?:is|are)[^\w\n.;:!?]+)?"


def _pattern(sentence: str) -> str:
    parts = [_GAP.join(re.findall(r"\w+", part)) for part in sentence.split("...")]
    between = rf"(?:{_GAP}[^\W_]+){{0,40}}?{_GAP}"
    closed = r"(?:[^.]*\.?)" if not parts[-1] else r"(?!\w|\.\d)\.?"
    subject = _SUBJECT if sentence.startswith(("licensed", "free software")) else ""
    return subject + between.join(p for p in parts if p) + closed


def _notice(license: str, names: list[str]) -> str:
    """Pattern of the sentences that put a work under a licence of one of these names, and of
    the line that states its SPDX identifier."""
    # Older identifiers of the GNU licences end in the version, or in "+" for later ones too.
    base = license.removesuffix("-only").removesuffix("-or-later")
    older = re.escape(base.lower()) + (r"\+" if license.endswith("-or-later") else "")
    spdx = (rf"spdx-license-identifier:[^\w\n]*(?:{re.escape(license.lower())}|{older})"
            r"(?![\w+]|[.-]\w)")
    known = "|".join(_GAP.join(re.findall(r"\w+", name)) for name in names)
    return (rf"{spdx}|{_SUBJECT}(?:licensed|released|distributed|available){_GAP}under{_GAP}(?:the{_GAP}terms{_GAP}of{_GAP})?"
            rf"(?:(?:the|an?){_GAP})?(?:{known})(?!\w|\.\d)\.?")


_PATTERNS = ({name: _pattern(sentence) for name, sentence in SENTENCES.items()}
             | {f"{license}-short": _notice(license, names) for license, names in
                sorted(NAMES.items(), key=lambda item: not item[0].endswith("-or-later"))})
_KNOWN = re.compile(_START + "(?:" + "|".join(
    f"(?P<s{n}>{pattern})" for n, pattern in enumerate(_PATTERNS.values())) + ")")
_NAMES = list(_PATTERNS)


class Found(NamedTuple):
    license: str
    start: int
    end: int


def find_sentences(text: str) -> list[Found]:
    """Known sentences of a text with their spans, in reading order."""
    # Lower-casing letter by letter keeps positions; a few letters would become two.
    lower = text.lower()
    if len(lower) != len(text):
        lower = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    if not _TELLING.search(lower):
        return []
    return [Found(_NAMES[int(m.lastgroup[1:])], *m.span(m.lastgroup)) for m in _KNOWN.finditer(lower)]


def find_licenses(text: str | None) -> list[Found]:
    """Licences of a text with the span from their first sentence to their last.

    At each sentence the first rule that fits takes its sentences. Sentences that no rule
    takes are passed over. A null or empty text has none.
    """
    sentences, found, at = find_sentences(text or ""), [], 0
    names = [s.license for s in sentences]
    while at < len(sentences):
        for license, rule in RULES:
            if names[at:at + len(rule)] == rule:
                found.append(Found(license, sentences[at].start, sentences[at + len(rule) - 1].end))
                at += len(rule)
                break
        else:
            at += 1
    return found


def scan(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``licenses``, an array of (license, start, end), replacing a column of that name.

    Positions are code points, the end exclusive.
    """
    @F.pandas_udf("array<struct<license: string, start: long, end: long>>")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[f._asdict() for f in find_licenses(t)] for t in texts], dtype=object)

    return short_batches(docs).drop("licenses").withColumn("licenses", found(F.col(text)))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences named in every document: how many, which (sorted), and where."""
    found = scan(read_table(spark, folder, "documents").select("doc_id", "text"))
    names = F.array_sort(F.array_distinct(F.transform("licenses", lambda f: f["license"])))
    return found.select("doc_id", F.size("licenses").alias("n_found"), names.alias("names"), "licenses")
