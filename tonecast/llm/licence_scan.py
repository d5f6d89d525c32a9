"""Licence scan by sentence rules.

Texts are normalised and split into sentences, and these are looked up in a
table of known licence sentences. A full stop, a colon or a line break may
also stand inside a sentence ("v. 2.0", a wrapped notice, a source comment),
so a known sentence may run over several pieces, but begins and ends where a
piece does. The identifiers found, in order, are matched against ordered
licence rules: a rule that matches uses up its sentences, so a longer licence
is never also reported as a shorter one that it contains. Every row is
handled by itself with built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Names of licences, normalised: lower case, words and numbers only. The patterns
# allow for the usual spellings of a version.
NAMES = {
    "MIT-0": "mit no attribution(?: license)?|mit 0(?: license)?",
    "MIT": "(?:mit|expat)(?: expat)? licen[cs]e(?: mit)?",
    "ISC": "isc licen[cs]e(?: isc)?",
    "0BSD": "(?:bsd zero clause|zero clause bsd|0bsd|bsd 0 clause) license",
    "BSD-2-Clause": "(?:simplified bsd|freebsd|bsd 2 clause|2 clause bsd)(?: simplified)? license",
    "BSD-3-Clause": "(?:modified bsd|new bsd|revised bsd|bsd 3 clause|3 clause bsd)(?: new or revised)? license",
    "BSD-4-Clause": "(?:original bsd|bsd 4 clause|4 clause bsd) license",
    "Apache-2.0": "(?:apache(?: software)? license(?: version)? v?2(?: 0)?(?: january 2004)?(?: http www apache org licenses)?|apache v?2(?: 0)? license)",
    "MPL-1.1": "mozilla public license(?: version| v)? 1 1",
    "MPL-2.0": "mozilla public license(?: version| v)? 2 0",
    "EPL-1.0": "eclipse public license(?: version| v)? 1 0",
    "EPL-2.0": "eclipse public license(?: version| v)? 2 0",
    "CDDL-1.0": "common development and distribution license(?: cddl)?(?: version| v)? 1 0",
    "Artistic-2.0": "artistic license(?: version)? 2 0",
    "BSL-1.0": "boost software license(?: version)? 1 0(?: august 17th 2003)?",
    "Zlib": "zlib license",
    "PostgreSQL": "postgresql licen[cs]e",
    "OFL-1.1": "sil open font license(?: ofl)?(?: version| v)? 1 1(?: 26 february 2007)?",
    "NCSA": "university of illinois ncsa open source license",
    "UPL-1.0": "universal permissive license(?: upl)?(?: version| v)? 1 0",
    "Python-2.0": "python software foundation license version 2",
    "MS-PL": "microsoft public license(?: ms pl)?",
    "EUPL-1.2": "european union public licence(?: version| v)? 1 2",
    "Unlicense": "unlicense",
    "WTFPL": "do what the fuck you want to public license(?: version 2 december 2004)?",
    "CC0-1.0": "(?:creative commons )?(?:cc0 1 0(?: universal)?|cc zero 1 0)(?: public domain dedication)?(?: license)?",
}
# The GNU licences: name, short name, and their versions with the date of each.
_GNU = {
    "GPL": ("general", {"2.0": "june 1991", "3.0": "29 june 2007"}),
    "LGPL": ("lesser general", {"2.1": "february 1999", "3.0": "29 june 2007"}),
    "AGPL": ("affero general", {"3.0": "19 november 2007"}),
}
# Creative Commons licences by their conditions.
_COMMONS = {
    "BY": "attribution",
    "BY-SA": "attribution share\\s?alike",
    "BY-ND": "attribution no\\s?deriv(?:ative)?s",
    "BY-NC": "attribution non\\s?commercial",
    "BY-NC-SA": "attribution non\\s?commercial share\\s?alike",
    "BY-NC-ND": "attribution non\\s?commercial no\\s?deriv(?:ative)?s",
}
_ANY = "(?:[\\p{L}\\p{N}]+ ){1,12}?"
# The same within one piece of text.
_PROGRAM = "(?:[\\p{L}\\p{N}]+\\x20){1,6}?"

# Sentences of public licence texts and notices by identifier, normalised like
# the names. ``{program}`` and ``{any}`` stand for names of programs and owners.
SENTENCES = {
    "permission": (
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    ),
    "permission-alone": (
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so",
    ),
    "mit-notice": (
        "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
        "the above copyright notice and this permission notice including the next paragraph shall be included in all copies or substantial portions of the software",
    ),
    "isc": (
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
        "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    ),
    "0bsd": ("permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",),
    "postgresql": (
        "permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted provided that the above copyright notice and this paragraph and the following two paragraphs appear in all copies",
    ),
    "boost": (
        "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license the software to use reproduce display distribute execute and transmit the software and to prepare derivative works of the software and to permit third parties to whom the software is furnished to do so all subject to the following",
    ),
    "zlib": (
        "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely subject to the following restrictions",
    ),
    "unlicense": ("this is free and unencumbered software released into the public domain",),
    "wtfpl": (
        "everyone is permitted to copy and distribute verbatim or modified copies of this license document and changing it is allowed as long as the name is changed",
    ),
    "apache2-terms": ("you may not use this file except in compliance with the license",),
    "apache2-copy": ("you may obtain a copy of the license at(?: https? www apache org licenses license 2 0(?: txt)?)?",),
    "bsd": (
        "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    ),
    "bsd-advert": ("all advertising materials mentioning features or use of this software must display the following acknowledgement",),
    "bsd-endorse": (
        "neither the names? of {any}(?:nor|or) the names of (?:its|their|any|other|{any})contributors may be used to endorse or promote products derived from this software without specific prior written permission",
        "neither the names? of {any}may be used to endorse or promote products derived from this software without specific prior written permission",
        "the names? of {any}may not be used to endorse or promote products derived from this software without specific prior written permission",
    ),
    "mpl1.1": ("the contents of this file are subject to the mozilla public license version 1 1(?: the license you may not use this file except in compliance with the license)?",),
    "mpl2": ("this source code form is subject to the terms of the mozilla public license v 2 0",),
    "epl2": (
        "this program and the accompanying materials are made available under the terms of the eclipse public license(?: v| version)? 2 0(?: which is available at https? www eclipse org legal epl 2 0| which accompanies this distribution)?",
    ),
    "cc0": (
        "to the extent possible under law (?:the author|the person who associated cc0 with this work|{any})has waived all copyright and related or neighboring rights to (?:{program})?[\\p{L}\\p{N}]+",
    ),
}
# A notice of the GNU licences, by licence and version.
_FREE = (
    "{program}is free software you can redistribute it and or modify it under the terms of (?:the )?gnu {kind} public license"
    " as published by the free software foundation either version {version} of the license or at your option any later version"
)
_FREE_ONLY = (
    "{program}is free software you can redistribute it and or modify it under the terms of (?:the )?gnu {kind} public license"
    " (?:version {version} as published by the free software foundation|as published by the free software foundation version {version}(?: of the license)?)"
)
SENTENCES["gpl-warranty"] = (
    "{program}is distributed in the hope that it will be useful but without any warranty without even the implied warranty of merchantability or fitness for a particular purpose",
)


def _spelled(version: str) -> str:
    return version.removesuffix(".0").replace(".", " ") + "(?: 0)?" * version.endswith(".0")


for _short, (_kind, _versions) in _GNU.items():
    for _version, _date in _versions.items():
        _number = _spelled(_version)
        _name = f"(?:gnu {_kind} public license(?: {_short.lower()})?|gnu {_short.lower()}|{_short.lower()})(?: version| v)?\\s?v?{_number}"
        NAMES[f"{_short}-{_version}-or-later"] = f"{_name}(?: license)?(?: or| or at your option)?(?: any)? (?:later|newer|above)(?: version)?"
        NAMES[f"{_short}-{_version}-only"] = f"{_name}(?: {_date}| only)?(?: license)?"
        SENTENCES[f"{_short.lower()}{_version}-free"] = (_FREE.replace("{kind}", _kind).replace("{version}", _number),)
        SENTENCES[f"{_short.lower()}{_version}-only"] = (_FREE_ONLY.replace("{kind}", _kind).replace("{version}", _number),)
for _short, _kind in _COMMONS.items():
    for _version in ("3.0", "4.0"):
        _number = _version.replace(".", " ")
        NAMES[f"CC-{_short}-{_version}"] = (
            f"(?:(?:creative commons )?{_kind} {_number}(?: international| unported)?(?: public)?(?: licen[cs]e)?|cc {_short.lower().replace('-', ' ')} {_number}(?: licen[cs]e)?)"
        )

# Licence and the sentences it takes, in order; tried from top to bottom. Then a
# name that is left stands for its licence.
RULES = (
    ("MIT", ("permission", "mit-notice")),
    ("MIT", ("permission",)),
    ("MIT-0", ("permission-alone",)),
    ("ISC", ("isc",)),
    ("0BSD", ("0bsd",)),
    ("PostgreSQL", ("postgresql",)),
    ("BSL-1.0", ("boost",)),
    ("Zlib", ("zlib",)),
    ("Unlicense", ("unlicense",)),
    ("WTFPL", ("wtfpl",)),
    ("BSD-4-Clause", ("bsd", "bsd-advert", "bsd-endorse")),
    ("BSD-4-Clause", ("bsd", "bsd-advert")),
    ("BSD-3-Clause", ("bsd", "bsd-endorse")),
    ("BSD-2-Clause", ("bsd",)),
    ("Apache-2.0", ("Apache-2.0", "apache2-terms", "apache2-copy")),
    ("Apache-2.0", ("Apache-2.0", "apache2-copy")),
    ("MPL-1.1", ("mpl1.1",)),
    ("MPL-2.0", ("mpl2",)),
    ("EPL-2.0", ("epl2",)),
    ("CC0-1.0", ("cc0",)),
    # The text of a GNU licence ends with a notice to copy, which allows later versions.
    *(
        (f"{s}-{v}-only", (f"{s}-{v}-only", f"{s.lower()}{v}-free", *more))
        for s, (_, versions) in _GNU.items()
        for v in versions
        for more in (("gpl-warranty",), ())
    ),
    *(
        (f"{s}-{v}-{to}", (f"{s.lower()}{v}-{how}", *more))
        for s, (_, versions) in _GNU.items()
        for v in versions
        for how, to in (("free", "or-later"), ("only", "only"))
        for more in (("gpl-warranty",), ())
    ),
    *((name, (name,)) for name in NAMES),
)
# What a sentence must hold to be looked up, and a document to be split.
_HINT = r"(?i)licen[cs]|copyright|permission|redistribut|free software|warranty|public domain|creative commons|gpl|cc0|cc[ -]by[ -]"


# A line break inside a sentence: a lower-case letter follows, maybe after a comment mark.
_WRAPPED = r"""[ \t]*\r?\n(?:[ \t]*(?:#+|//+|;+|--|%+)|[ \t]+\*)?[ \t]*(?=[a-z("])"""
_ENDS = r"(?<=[.!?:])\s+|\s*[\r\n]+\s*"
_COPYRIGHT = r"(?:c )?copyright (?:c |\d{4})[^|]*"

# A copyright notice that runs into a licence sentence, as in texts without line breaks.
_RUN_IN = (
    r"([|] (?:c )?copyright (?:c |\d{4})[^|]*?) (?=(?:licensed under|released under|permission is hereby"
    r"|permission to use|redistribution and use|this (?:program|project|work|source code form) is) )"
)


# What stands around a licence's name in a notice.
_UNDER = (
    "(?:(?:(?:this|the)(?: source)? (?:project|software|program|library|package|code|file|work|font software|repository|document|content|text|article|module)(?: is| are)? )?"
    "(?:dual )?(?:licensed|released|distributed|available|published|provided) under (?:the (?:terms|conditions) of )?)?(?:the |a |an )?"
)
_DETAILS = "(?: (?:the license(?: you may not use this file except in compliance with the license)?|see (?:the )?(?:accompanying )?(?:file )?licen[cs]e(?: {any}(?:details|information|text))?))?"
_TAG = "spdx license identifier "


def _patterns() -> dict[str, str]:
    """Per identifier the pattern of its sentences. A notice or tag has the licence's name as identifier."""
    found = {name: "|".join(texts) for name, texts in SENTENCES.items()}
    for name, spelled in NAMES.items():
        tag = _TAG + name.lower().replace("-", " ").replace(".", " ")
        found[name] = f"{_UNDER}(?:{spelled}){_DETAILS}|{tag}"
    return {name: pattern.replace("{any}", _ANY).replace("{program}", _PROGRAM) for name, pattern in found.items()}


def _known_sentence(patterns: dict[str, str]) -> str:
    """Pattern of all known sentences in a text of ``_pieces``, each up to the end of a piece."""
    known = "|".join(f"(?:{p})" for p in patterns.values())
    return f"(?<=[|] )(?:(?:{known.replace(' ', ' (?:[|] )?')})|{_COPYRIGHT})(?= [|])"


def _pieces(text: Column) -> Column:
    """The words and numbers of ``text`` in lower case, with ``|`` around each piece.

    Each licence of a tag such as ``SPDX-License-Identifier: MIT OR ISC`` is a piece.
    """
    tag = "SPDX-License-Identifier"
    versions = F.regexp_replace(text, rf"(?<={tag}:[^\r\n]{{1,200}})(\d)[+]", "$1-or-later")
    listed = F.regexp_replace(versions, rf"(?<={tag}:[^\r\n]{{1,200}}) (?:OR|AND) [(]?", f"\n{tag} ")
    tagged = F.regexp_replace(listed, rf"{tag}:?[ (]*([\w.-]+)", f"\n{tag} $1.")
    text = F.when(F.contains(text, F.lit(tag)), tagged).otherwise(text)
    joined = F.regexp_replace(F.translate(text, "|", " "), _WRAPPED, " ")
    marked = F.concat(F.lit("|"), F.regexp_replace(joined, _ENDS, "|"), F.lit("|"))
    words = F.regexp_replace(F.lower(marked), r"[^\p{L}\p{N}|]+", " ")
    return F.regexp_replace(F.regexp_replace(words, r" ?[|][ |]*", " | "), _RUN_IN, "$1 | ")


def licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``licences`` (sorted, each once),
    ``sentence_ids`` in order, and ``n_unknown``, the sentences that mention a
    licence but are not in the table.

    Sentences end at ``.``, ``!``, ``?`` or ``:`` before white space, and at a
    line break unless a lower-case letter follows; known sentences are also
    found where they go on behind such a place. Null and empty texts have no
    licences; repeated rows are returned as often as they occur; other columns
    are ignored.
    """
    patterns = _patterns()
    text = F.coalesce(docs[text_col].cast("string"), F.lit(""))
    rows = docs.select(docs[id_col].alias("doc_id"), F.when(text.rlike(_HINT), _pieces(text)).otherwise("").alias("pieces"))
    pattern = _known_sentence(patterns)

    def identifier(sentence: Column) -> Column:
        plain = F.replace(sentence, F.lit("| "), F.lit(""))
        return F.coalesce(*(F.when(plain.rlike(f"^(?:{p})$"), name) for name, p in patterns.items()), F.lit("copyright"))

    found = F.regexp_extract_all("pieces", F.lit(pattern), F.lit(0))
    named = rows.select(
        "doc_id",
        F.transform(found, identifier).alias("ids"),
        F.size(F.filter(F.split(F.regexp_replace("pieces", pattern, ""), "[|]"), lambda s: s.rlike(_HINT))).alias("n_unknown"),
    )

    rules = F.array(*(F.struct(F.lit(name).alias("name"), F.lit(f" {'  '.join(ids)} ").alias("ids")) for name, ids in RULES))
    sequence = F.concat(F.lit(" "), F.array_join(F.array_remove("ids", "copyright"), "  "), F.lit(" "))
    start = F.struct(sequence.alias("left"), F.array().cast("array<string>").alias("found"))

    def apply(state: Column, rule: Column) -> Column:
        taken = F.struct(
            F.replace(state["left"], rule["ids"], F.lit(" | ")).alias("left"),
            F.concat(state["found"], F.array(rule["name"])).alias("found"),
        )
        return F.when(F.contains(state["left"], rule["ids"]), taken).otherwise(state)

    matched = F.when(F.size("ids") > 0, F.aggregate(rules, start, apply, lambda s: F.array_sort(F.array_distinct(s["found"]))))
    return named.select(
        "doc_id",
        F.coalesce(matched, F.array().cast("array<string>")).alias("licences"),
        F.col("ids").alias("sentence_ids"),
        "n_unknown",
    )
