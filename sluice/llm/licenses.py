"""Licences recognised from the order of their sentences, with built-in functions only."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.sources.tables import table_path

#: Known licence sentences as normalised words, and their identifiers.
SENTENCES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions": "mit-grant",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software": "mit-notice",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies": "isc-grant",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd-grant",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer": "bsd-source",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution": "bsd-binary",
    "names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission": "bsd-names",
    "you may obtain a copy of the license at": "apache-copy",
    "this is free and unencumbered software released into the public domain": "unlicense-grant",
    "this software is provided as is without any express or implied warranty in no event will the authors be held liable for any damages arising from the use of this software": "zlib-warranty",
    "this software is provided as is without any express or implied warranty in no event shall the authors be held liable for any damages arising from the use of this software": "zlib-warranty",
    "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license": "bsl-grant",
    "apache license version 2 0 january 2004": "apache-name",
    "gnu general public license version 2 june 1991": "gpl2-name",
    "gnu general public license version 3 29 june 2007": "gpl3-name",
    "gnu affero general public license version 3 19 november 2007": "agpl3-name",
    "gnu lesser general public license version 2 1 february 1999": "lgpl21-name",
    "gnu lesser general public license version 3 29 june 2007": "lgpl3-name",
    "mozilla public license version 2 0 1 definitions": "mpl-name",
}
#: Names of licences as normalised words; they count after one of the words of LEAD.
NAMES = {
    "mit-name": ("mit license", "mit licence", "mit open source license", "expat license"),
    "isc-name": ("isc license", "isc licence"),
    "bsd3-name": ("bsd 3 clause", "3 clause bsd", "three clause bsd", "new bsd", "modified bsd", "revised bsd"),
    "bsd2-name": ("bsd 2 clause", "2 clause bsd", "two clause bsd", "simplified bsd", "freebsd license"),
    "apache-name": (
        "apache license version 2 0", "apache license v2 0", "apache license 2 0", "apache 2 0", "apache software license version 2 0",
        "apache license version 2", "apache license v 2 0", "apache v2 0", "apache 2 license",
    ),
    "mpl-name": ("mozilla public license v 2 0", "mozilla public license version 2 0", "mozilla public license 2 0", "mpl 2 0", "mpl v2 0"),
    "epl2-name": ("eclipse public license v 2 0", "eclipse public license version 2 0", "eclipse public license 2 0", "epl 2 0"),
    "epl1-name": ("eclipse public license v1 0", "eclipse public license version 1 0", "eclipse public license 1 0", "epl 1 0"),
    "bsl-name": ("boost software license version 1 0", "boost software license 1 0", "boost software license"),
    "zlib-name": ("zlib license", "zlib libpng license"),
    "unlicense-name": ("unlicense",),
    "cc0-name": ("cc0 1 0", "cc0", "creative commons zero", "creative commons cc0"),
}
#: GNU licences: the first part of their SPDX names, their names and their versions.
GNU = {
    "AGPL": (("gnu affero general public license", "affero general public license", "gnu agpl", "agpl"), ("3 0",)),
    "LGPL": (
        ("gnu lesser general public license", "gnu library general public license", "lesser general public license", "gnu lgpl", "lgpl"),
        ("3 0", "2 1", "2 0"),
    ),
    "GPL": (("gnu general public license", "general public license", "gnu gpl", "gpl"), ("3 0", "2 0")),
}
#: Creative Commons licences: their abbreviations and their names.
COMMONS = {
    "by nc sa": "attribution noncommercial sharealike",
    "by nc nd": "attribution noncommercial noderivatives",
    "by nc": "attribution noncommercial",
    "by nd": "attribution noderivatives",
    "by sa": "attribution sharealike",
    "by": "attribution",
}


def _gnu_phrases() -> dict[str, str]:
    """Statements of the GNU licences and their identifiers, which end in ``name`` or ``later``."""
    found = {}
    for short, (names, versions) in GNU.items():
        for version in versions:
            number = version.removesuffix(" 0")
            key = f"{short.lower()}{version[0]}" + ("" if version.endswith(" 0") else version[2:])
            for name in names:
                for written in {version, number}:
                    for v in (f"version {written}", f"v{written}", f"v {written}", written):
                        found[f"{name} {v}"] = f"{key}-name"
                        for later in ("or later", "or any later version", "or at your option any later version"):
                            found[f"{name} {v} {later}"] = f"{key}-later"
                    published = f"{name} as published by the free software foundation"
                    for header in (f"{published} either version {written} of the license", f"{published} version {written} of the license"):
                        found[header] = f"{key}-name"
                        found[f"{header} or at your option any later version"] = f"{key}-later"
                    found[f"{published} version {written}"] = f"{key}-name"
    return found


def _commons_phrases() -> dict[str, str]:
    """Names of the Creative Commons licences and their identifiers."""
    found = {}
    for short, name in COMMONS.items():
        for written in (f"cc {short}", f"creative commons {name}", f"creative commons {short}"):
            for version in ("4 0", "3 0"):
                found[f"{written} {version}"] = f"cc-{short.replace(' ', '-')}" + ("" if version == "4 0" else "-3")
    return found


#: What names count after, as normalised words.
LEAD = (
    r"(?<!not |never )(?:(?:re)?(?:licen[sc]ed|leased|distributed|published|provided|available|redistribute it and or modify it|it)"
    r" under|subject to|governed by|covered by) (?:(?:the|a|an) )?(?:terms (?:and conditions )?of (?:the |a |an )?)?"
)
NAMED = {name: identifier for identifier, names in NAMES.items() for name in names} | _gnu_phrases() | _commons_phrases()
#: Licences and the sentences that they need, in order. Earlier rules come first where several fit.
RULES = (
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("MIT", ("mit-grant", "mit-notice")),
    ("MIT", ("mit-name",)),
    ("ISC", ("isc-grant",)),
    ("Apache-2.0", ("apache-name", "apache-copy")),
    ("Apache-2.0", ("apache-name",)),
    ("GPL-3.0-or-later", ("gpl3-later",)),
    ("GPL-2.0-or-later", ("gpl2-later",)),
    ("GPL-3.0-only", ("gpl3-name",)),
    ("GPL-2.0-only", ("gpl2-name",)),
    ("MPL-2.0", ("mpl-name",)),
    ("CC-BY-SA-4.0", ("cc-by-sa",)),
    ("CC-BY-NC-4.0", ("cc-by-nc",)),
    ("CC-BY-4.0", ("cc-by",)),
    ("Unlicense", ("unlicense-grant",)),
    ("Unlicense", ("unlicense-name",)),
    ("BSD-3-Clause", ("bsd3-name",)),
    ("BSD-2-Clause", ("bsd2-name",)),
    ("ISC", ("isc-name",)),
    ("AGPL-3.0-or-later", ("agpl3-later",)),
    ("AGPL-3.0-only", ("agpl3-name",)),
    ("LGPL-3.0-or-later", ("lgpl3-later",)),
    ("LGPL-3.0-only", ("lgpl3-name",)),
    ("LGPL-2.1-or-later", ("lgpl21-later",)),
    ("LGPL-2.1-only", ("lgpl21-name",)),
    ("LGPL-2.0-or-later", ("lgpl2-later",)),
    ("LGPL-2.0-only", ("lgpl2-name",)),
    ("EPL-2.0", ("epl2-name",)),
    ("EPL-1.0", ("epl1-name",)),
    ("BSL-1.0", ("bsl-grant",)),
    ("BSL-1.0", ("bsl-name",)),
    ("Zlib", ("zlib-warranty",)),
    ("Zlib", ("zlib-name",)),
    ("CC0-1.0", ("cc0-name",)),
    ("CC-BY-NC-SA-4.0", ("cc-by-nc-sa",)),
    ("CC-BY-NC-ND-4.0", ("cc-by-nc-nd",)),
    ("CC-BY-ND-4.0", ("cc-by-nd",)),
    *((f"CC-{short.upper().replace(' ', '-')}-3.0", (f"cc-{short.replace(' ', '-')}-3",)) for short in COMMONS),
)
#: Each known sentence, and what names count after, has one of these words, so other texts need no closer look.
TELLING = (
    "licen", "permi", "unencumbered", "redistribut", "warranty", "contributors", "under", "subject", "governed", "covered",
)
#: A line that names licences by their SPDX identifiers.
SPDX = r"(?i)SPDX-License-Identifier:[ \t]*([(A-Za-z0-9.+-]+(?:[ \t)]+(?:AND|OR|WITH)[ \t(]+[A-Za-z0-9.+-]+)*)"


def _normalised(text: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def _spelled_out(text: Column) -> Column:
    """The text with short statements in the words of longer ones.

    MIT and ISC name a licence only where no other word follows, unlike in the
    names of the institutions. A field or heading "License" and a line that only
    names a licence state it.
    """
    text = F.regexp_replace(text, r"\b(MIT|ISC)\b(?=[ \t]*(?:[^\p{L}\p{N} \t-]|$|(?:and|or)\b))", "$1 License")
    text = F.regexp_replace(text, r"(?im)^[^\p{L}\p{N}\n]*licen[sc]e[\"']?[ \t]*(?::|\n)\s*", "\nlicensed under ")
    return F.regexp_replace(text, r"(?im)^[^\p{L}\p{N}\n]*(?:the )?((?:MIT|ISC) licen[sc]e)(?=[^\p{L}\p{N}\n]*$)", "\nlicensed under $1")


def _any_of(phrases: Iterable[str]) -> str:
    """A pattern for the longest of the phrases, grouped by their first words."""
    rests: dict[str, list[str]] = {}
    for phrase in sorted(phrases, key=len, reverse=True):
        first, _, rest = phrase.partition(" ")
        rests.setdefault(first, []).append(f" {rest}" if rest else "")
    return "(?:" + "|".join(f"{first}(?:{'|'.join(rest)})(?= |$)" for first, rest in rests.items()) + ")"


def _identifiers(text: Column) -> Column:
    """Identifiers of the known sentences and names in a text, in order, however its lines are wrapped."""
    known = F.create_map(*(F.lit(x) for pair in (SENTENCES | NAMED).items() for x in pair))
    pattern = rf"(?<![^ ])(?:{_any_of(SENTENCES)}|{LEAD}{_any_of(NAMED)})"
    found = F.regexp_extract_all(_normalised(_spelled_out(text)), F.lit(pattern), F.lit(0))
    return F.transform(found, lambda phrase: F.try_element_at(known, F.regexp_replace(phrase, f"^{LEAD}", "")))


def _declared(text: Column) -> Column:
    """Licences that SPDX lines name, under their present identifiers."""
    lines = F.regexp_extract_all(text, F.lit(SPDX), F.lit(1))
    names = F.flatten(
        F.transform(lines, lambda line: F.split(F.regexp_replace(line, r"(?i)[ \t)]+WITH[ \t(]+\S+|[()]", ""), r"(?i)\s+(?:AND|OR)\s+"))
    )
    gnu = r"^((?:A|L)?GPL-[0-9]\.[0-9])"
    return F.transform(
        names, lambda name: F.regexp_replace(F.regexp_replace(name, gnu + r"\+$", "$1-or-later"), gnu + "$", "$1-only")
    )


def _licences(identifiers: Column) -> Column:
    """Apply the rules in order; a rule uses up the sentences that it matches."""
    text = F.concat(F.lit(" "), F.array_join(identifiers, "  "), F.lit(" "))
    found = []
    for name, needed in RULES:
        run = "  ".join(needed)
        found.append(F.when(text.contains(f" {run} "), F.lit(name)))
        text = F.replace(text, F.lit(f" {run} "), F.lit(" | "))
    return F.array_distinct(F.array_compact(F.array(*found)))


def scan_licences(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The licences that every document states.

    Returns one row per document: ``<id>``, ``licences`` (SPDX names in the
    order of RULES, then others that SPDX lines declare) and ``sentences``
    (identifiers of the known sentences and names in the order of the text).
    Both are empty for null, empty and other texts.
    Repeated rows are scanned each, a null id stays null, and other columns are
    ignored.
    """
    lower = F.lower(text_column)
    telling = lower.contains(TELLING[0])
    for word in TELLING[1:]:
        telling = telling | lower.contains(word)
    none = F.array().cast("array<string>")
    text = F.col(text_column)
    found = docs.select(
        F.col(id_column).alias("id"),
        F.when(telling, _identifiers(text)).otherwise(none).alias("sentences"),
        F.when(lower.contains("spdx-license-identifier"), _declared(text)).otherwise(none).alias("declared"),
    )
    licences = F.when(F.size("sentences") > 0, _licences(F.col("sentences"))).otherwise(none)
    licences = F.array_distinct(F.concat(licences, "declared"))
    return found.select(F.col("id").alias(id_column), licences.alias("licences"), "sentences")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences stated in the rows of the documents table."""
    return scan_licences(spark.read.parquet(table_path(data_dir, "documents")))
