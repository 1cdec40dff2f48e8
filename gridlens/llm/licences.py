"""Licences that a text names or quotes.

A text's sentences are normalised and looked up among known licence sentences; the
identifiers found, in order, are then compared with rules, each a sequence of
identifiers that amounts to a licence.  The first rule that fits takes its
sentences, so a full licence text is not also reported as its parts.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Names as written in grants, in lower case and without commas, and their SPDX identifiers.
LICENCE_NAMES = {
    "mit license": "MIT",
    "isc license": "ISC",
    "apache license version 2.0": "Apache-2.0",
    "apache license 2.0": "Apache-2.0",
    "bsd 2-clause license": "BSD-2-Clause",
    "bsd 3-clause license": "BSD-3-Clause",
    "gnu general public license version 2": "GPL-2.0",
    "gnu general public license version 3": "GPL-3.0",
    "gnu lesser general public license version 2.1": "LGPL-2.1",
    "gnu lesser general public license version 3": "LGPL-3.0",
    "gnu affero general public license version 3": "AGPL-3.0",
    "mozilla public license version 2.0": "MPL-2.0",
    "eclipse public license version 2.0": "EPL-2.0",
    "cc0 1.0": "CC0-1.0",
}
#: Short names, which count in grants only, and their SPDX identifiers.
SHORT_NAMES = {
    "mit": "MIT",
    "isc": "ISC",
    "apache 2.0": "Apache-2.0",
    "apache-2.0": "Apache-2.0",
    "bsd-2-clause": "BSD-2-Clause",
    "bsd-3-clause": "BSD-3-Clause",
    "gplv2": "GPL-2.0",
    "gplv3": "GPL-3.0",
    "lgplv3": "LGPL-3.0",
    "agplv3": "AGPL-3.0",
    "mpl 2.0": "MPL-2.0",
    "mpl-2.0": "MPL-2.0",
    "unlicense": "Unlicense",
    "zlib license": "Zlib",
}
CREATIVE_COMMONS = re.compile(r"(?:cc|creative commons) (by(?:-nc)?(?:-sa|-nd)?) (\d\.\d)(?: international)?(?: license)?")
GRANT = re.compile(
    r"(?:(?:this|the) [\w ]{1,40} is )?(?:dual )?(?:licensed|released|distributed|published|available|made available)"
    r"(?: to you)? under (?:the terms of )?(?:the |a )?(.+)")

COMMONS_TERMS = {"attribution": "by", "noncommercial": "nc", "sharealike": "sa", "noderivatives": "nd", "noderivs": "nd"}

#: Notices whose wording varies, normalised, and their identifiers.
NOTICES = (
    (re.compile(
        r"(?:.{1,200} is free software )?you can redistribute it and/or modify it under the terms of the gnu (?P<kind>lesser |library |affero )?general public license "
        r"as published by the free software foundation (?:either )?version (?P<version>\d(?:\.\d)?) of the license(?: or at your option any later version)?"), "gnu"),
    (re.compile(r"gnu (?P<kind>lesser |library |affero )?general public license version (?P<version>\d(?:\.\d)?) \d{1,2} [a-z]+ \d{4}"), "gnu"),
    (re.compile(r"apache license version 2\.0 january 2004(?: https?//www\.apache\.org/licenses/?)?"), "grant:Apache-2.0"),
    (re.compile(r"(?:.{1,200} )?under the apache license version 2\.0 the license you may not use (?:this|these) files? except in compliance with the license"), "apache-notice"),
    (re.compile(r"this source code form is subject to the terms of the mozilla public license v 2\.0"), "grant:MPL-2.0"),
    (re.compile(r"this program and the accompanying materials are made available under the terms of the eclipse public license (?:v |version )?2\.0(?: which .{1,200})?"), "grant:EPL-2.0"),
    (re.compile(r"to the extent possible under law .{1,200} ha(?:s|ve) (?:waived|dedicated) all copyright and related (?:or|and) neighboring rights to .{1,200}"), "grant:CC0-1.0"),
    (re.compile(
        r"(?:neither the name of .{1,200} )?nor the names of (?:its|their|any) contributors may be used to endorse or promote products derived from this software "
        r"without specific prior written permission"), "bsd-endorsement"),
)
_SPDX_NAME = r"\(*[A-Za-z\d][\w.+-]*\)*"
SPDX_LINE = re.compile(rf"(?i:SPDX-License-Identifier):[ \t]*({_SPDX_NAME}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_SPDX_NAME})*)")

#: Known sentences of licence texts, normalised, and their identifiers.
SENTENCES = {
    "all rights reserved": "reserved",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and/or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions": "mit-permission",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software": "mit-notice",
    "permission to use copy modify and/or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies": "isc-permission",
    "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies": "isc-permission",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd-permission",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer": "bsd-source",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution": "bsd-binary",
    "all advertising materials mentioning features or use of this software must display the following acknowledgement": "bsd-advertising",
    "all advertising materials mentioning features or use of this software must display the following acknowledgment": "bsd-advertising",
    "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely subject to the following restrictions": "zlib-permission",
    "this is free and unencumbered software released into the public domain": "public-domain",
    "you may not use this file except in compliance with the license": "apache-compliance",
}

#: Licences by their sequence of sentences; of two that fit, the one listed first counts.
RULES = (
    ("BSD-4-Clause", ("bsd-permission", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-endorsement")),
    ("BSD-3-Clause", ("bsd-permission", "bsd-source", "bsd-binary", "bsd-endorsement")),
    ("BSD-2-Clause", ("bsd-permission", "bsd-source", "bsd-binary")),
    ("MIT", ("mit-permission", "mit-notice")),
    ("ISC", ("isc-permission",)),
    ("Zlib", ("zlib-permission",)),
    ("Unlicense", ("public-domain",)),
    ("Apache-2.0", ("grant:Apache-2.0", "apache-compliance")),
    ("Apache-2.0", ("apache-notice",)),
    ("all-rights-reserved", ("reserved",)),
)

_TRIGGER = re.compile(r"licen[cs]e|rights reserved|permi(?:ssion|tted)|redistribution|neighboring rights|advertising materials|unencumbered", re.IGNORECASE)
_SENTENCE_END = re.compile(r"(?<=[.!?:])\s+(?!\d)|(?<=[.!?:;])\s*\n(?=[ \t]*\(?[a-zA-Z\d]{1,2}[.)]\s)|\n\s*\n")
_COMMENT_SIGNS = re.compile(r"^[ \t]*(?:/\*+|\*+/?|#+|//+|;+|--+|<!--+)(?=\s|$)|[ \t]*(?:\*+/|--+>)[ \t]*$", re.MULTILINE)
_NOISE = re.compile(r"""^[\s*#/;.-]*(?:\(?[a-z\d]{1,2}[.)]\s)?|[,:;"'()]|\.(?=\s|$)""")


def normalised(sentence: str) -> str:
    """Lower case, one spelling of licence, single spaces, no punctuation or comment signs."""
    return " ".join(_NOISE.sub("", " ".join(sentence.lower().split())).replace("licence", "license").split())


def sentence_id(sentence: str) -> str | None:
    """The identifier of a known licence sentence."""
    plain = normalised(sentence)
    if plain in SENTENCES:
        return SENTENCES[plain]
    heading = re.sub(r"^the | mit$", "", plain)
    if heading in LICENCE_NAMES:
        return "grant:" + LICENCE_NAMES[heading]
    if grant := GRANT.fullmatch(plain):
        name = re.sub(r"^the ", "", grant[1])
        if found := LICENCE_NAMES.get(name) or SHORT_NAMES.get(name):
            return "grant:" + found
        name = re.sub(r"(?<=^creative commons )[a-z-]+", lambda terms: "-".join(COMMONS_TERMS.get(term, term) for term in terms[0].split("-")), name)
        if commons := CREATIVE_COMMONS.fullmatch(name):
            return f"grant:CC-{commons[1].upper().replace(' ', '-')}-{commons[2]}"
    for notice, name in NOTICES:
        if found := notice.fullmatch(plain):
            if name != "gnu":
                return name
            kind = {"affero ": "AGPL", "lesser ": "LGPL", "library ": "LGPL"}.get(found["kind"], "GPL")
            return f"grant:{kind}-{found['version']}" + ("" if "." in found["version"] else ".0")
    return None


def spdx_ids(expression: str) -> list[str]:
    """Identifiers of the licences in an SPDX expression, without exceptions and "or later"."""
    names = re.sub(r"\bWITH\s+\S+|[()]|\b(?:AND|OR)\b", " ", expression).split()
    return ["grant:" + re.sub(r"(?:-only|-or-later|\+)$", "", name.rstrip(".")) for name in names]


def recognise(text: str) -> tuple[list[str], list[str]]:
    """Identifiers of a text's licence sentences, in order, and the licences they amount to."""
    ids = []
    if _TRIGGER.search(text):
        # every second part is the expression of an SPDX line
        for k, part in enumerate(SPDX_LINE.split(_COMMENT_SIGNS.sub("", text))):
            if k % 2:
                ids += spdx_ids(part)
                continue
            for sentence in _SENTENCE_END.split(part):
                if not _TRIGGER.search(sentence):
                    continue
                whole = sentence_id(sentence)
                ids += [whole] if whole else [found for line in sentence.split("\n") if (found := sentence_id(line))]
    # the copyright line that opens a licence's own text reserves nothing that the text grants
    left = [name for name, following in zip(ids, [*ids[1:], ""], strict=False) if name != "reserved" or not following.endswith("-permission")]
    licences = []
    for licence, rule in RULES:
        place = 0
        while place + len(rule) <= len(left):
            if tuple(left[place:place + len(rule)]) == rule:
                licences.append(licence)
                left[place:place + len(rule)] = [""]
            place += 1
    licences += [found.removeprefix("grant:") for found in left if found.startswith("grant:")]
    return ids, sorted(set(licences))


def find_licences(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (``doc_id, text``) its ``licences`` and ``licence_sentences``.

    Licences are distinct and sorted, sentences in the text's order; both are empty
    for a null text or one without known licence sentences.
    """

    @F.arrow_udf("licence_sentences array<string>, licences array<string>")
    def scan(texts: pa.Array) -> pa.Array:
        rows = [dict(zip(("licence_sentences", "licences"), recognise(text or ""), strict=True)) for text in texts.to_pylist()]
        return pa.array(rows, pa.struct([("licence_sentences", pa.list_(pa.string())), ("licences", pa.list_(pa.string()))]))

    return docs.select("doc_id", scan("text").alias("found")).select("doc_id", "found.*")
