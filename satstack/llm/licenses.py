"""Licence notices recognised sentence by sentence.

Normalised sentences are looked up among known licence sentences.  A line that
begins with a capital may begin a sentence or go on with one, so both readings
are looked up, and the longest known sentence counts.  The sequence
of the identifiers found in a document is then matched against ordered rules,
the longest first, and each identifier serves one match only.  Everything is
DataFrame operations; the table of known sentences is a constant.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Licences of the GNU project: the short name, the name in the text, and the version.
GNU = (
    ("GPL", "General", "2.0"),
    ("GPL", "General", "3.0"),
    ("LGPL", "Library General", "2.0"),
    ("LGPL", "Lesser General", "2.1"),
    ("LGPL", "Lesser General", "3.0"),
    ("AGPL", "Affero General", "3.0"),
)


def _gnu_key(short: str, version: str) -> str:
    return short.lower() + version.removesuffix(".0").replace(".", "")


def _gnu_notices():
    for short, kind, version in GNU:
        key, number, text = _gnu_key(short, version), version.removesuffix(".0"), f"the GNU {kind} Public License"
        exact = (f"{text}, version {number}", f"{text}, version {version}", f"{text} v{number}", f"{text} v{version}")
        later = tuple(f"{name} {more}" for name in exact for more in ("or later", "or any later version", "or (at your option) any later version"))
        yield f"{key}-notice", f"{short}-{version}-only", exact, (f"{short}-{version}", f"{short}-{version}-only")
        yield f"{key}-later-notice", f"{short}-{version}-or-later", later, (f"{short}-{version}+", f"{short}-{version}-or-later")


#: Notices of one sentence: identifier, licence, its names after "licensed under", and its SPDX identifiers.
NOTICES = (
    ("apache2-notice", "Apache-2.0", ("the Apache License, Version 2.0", "the Apache License 2.0", "the Apache 2.0 License"), ("Apache-2.0",)),
    ("mit-notice", "MIT", ("the MIT License",), ("MIT",)),
    ("mit-apache2-notice", "MIT OR Apache-2.0", (), ("MIT OR Apache-2.0", "Apache-2.0 OR MIT")),
    *_gnu_notices(),
    ("linux-notice", "GPL-2.0-only WITH Linux-syscall-note", (), ("GPL-2.0 WITH Linux-syscall-note", "GPL-2.0-only WITH Linux-syscall-note")),
    ("mpl2-notice", "MPL-2.0", ("the Mozilla Public License 2.0", "the Mozilla Public License, version 2.0", "the Mozilla Public License, v. 2.0"), ("MPL-2.0",)),
    ("isc-notice", "ISC", ("the ISC License",), ("ISC",)),
    ("bsd2-notice", "BSD-2-Clause", (), ("BSD-2-Clause",)),
    ("bsd3-notice", "BSD-3-Clause", (), ("BSD-3-Clause",)),
    ("ccbync4-notice", "CC-BY-NC-4.0", ("CC BY-NC 4.0", "a Creative Commons Attribution-NonCommercial 4.0 International License"), ("CC-BY-NC-4.0",)),
    ("ccby4-notice", "CC-BY-4.0", ("CC BY 4.0", "a Creative Commons Attribution 4.0 International License"), ("CC-BY-4.0",)),
)
BEFORE_NAME = ("Licensed", "Released", "Distributed", *(f"This {what} is {how}" for what in ("work", "project", "software", "program", "library", "file") for how in ("licensed", "released", "distributed")))


def _gnu_sentences():
    """The statements that the GNU licences ask authors to put into each file, whole or parted by semicolons."""
    for short, kind, version in GNU:
        key, number = _gnu_key(short, version), version.removesuffix(".0")
        terms, by = f"you can redistribute it and/or modify it under the terms of the GNU {kind} Public License", "as published by the Free Software Foundation"
        yield f"{key}-later", f"{terms} {by}, either version {number} of the License, or (at your option) any later version."
        yield f"{key}-only", f"{terms} version {number} {by}."
        yield f"{key}-only", f"{terms}, version {number}, {by}."
        yield f"{key}-only", f"{terms} {by}, version {number} of the License."
        yield f"{short.lower()}-terms", f"{terms} {by};"
        yield f"version{key.removeprefix(short.lower())}-later", f"either version {number} of the License, or (at your option) any later version."
        yield f"version{key.removeprefix(short.lower())}-only", f"version {number} of the License."


#: Identifier and text of licence sentences, as their licences and usual notices have them.
SENTENCES = (
    *((key, f"{before} under {name}") for key, _, names, _ in NOTICES for name in names for before in BEFORE_NAME),
    *((key, f"SPDX-License-Identifier: {name}") for key, _, _, ids in NOTICES for name in ids),
    ("rights-reserved", "All rights reserved."),
    ("mit-title", "The MIT License (MIT)"),
    ("mit-title", "MIT License"),
    ("mit-grant", 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:'),
    ("mit-keep", "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."),
    ("apache2-header", 'Licensed under the Apache License, Version 2.0 (the "License");'),
    ("apache2-header", 'The ASF licenses this file to You under the Apache License, Version 2.0 (the "License");'),
    ("apache2-comply", "you may not use this file except in compliance with the License."),
    ("apache2-copy", "You may obtain a copy of the License at"),
    ("gpl-free", "This program is free software:"),
    ("gpl-free", "This library is free software:"),
    *_gnu_sentences(),
    ("mpl2-form", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("isc-grant", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("isc-grant", "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("bsd-grant", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
)


def _gnu_rules():
    for short, _, version in GNU:
        key = _gnu_key(short, version)
        for how, name in (("later", "or-later"), ("only", "only")):
            for proof in (f"{short.lower()}-terms version{key.removeprefix(short.lower())}-{how}", f"{key}-{how}"):
                yield f"{short}-{version}-{name}", f"gpl-free {proof}"
                yield f"{short}-{version}-{name}", proof


#: Licence and the sentences that prove it, in this order; longer rules go first.
RULES = sorted(
    (
        ("Apache-2.0", "apache2-header apache2-comply apache2-copy"),
        ("MIT", "mit-title mit-grant mit-keep"),
        ("Apache-2.0", "apache2-header apache2-comply"),
        ("MIT", "mit-grant mit-keep"),
        *_gnu_rules(),
        ("MPL-2.0", "mpl2-form"),
        ("ISC", "isc-grant"),
        *((name, key) for key, name, _, _ in NOTICES),
        ("BSD", "rights-reserved bsd-grant"),
        ("BSD", "bsd-grant"),
        ("all-rights-reserved", "rights-reserved"),
    ),
    key=lambda rule: -len(rule[1].split()),
)

#: Sentences end at a full stop, colon or semicolon before white space, at an empty line, or before a line that begins like a sentence.
#: "v. 2.0" is no end, " - see the file ..." begins anew, and an SPDX identifier has its line to itself.
#: The first line break before an empty line stays with its sentence, so that its last character tells a sure end from a line's.
SENTENCE_END = (
    r"(?<=[.!?:;])(?<!\bv\.)(?<!SPDX-License-Identifier:)\s+|(?<=\n)\s*\n|\n(?=[^\p{L}\p{N}\n]*[A-Z][A-Za-z]*[a-z ])"
    r"|\s[-\u2013\u2014]\s(?=see\s)|\n(?=[^\p{L}\p{N}\n]*SPDX-License-Identifier:)|\n(?<=SPDX-License-Identifier:[^\n]{1,99}\n)"
)
SURE_ENDS = (".", "!", "?", ":", ";", "\n")

#: What may stand between two words.
GAP = r"[^\p{L}\p{N}]"


def normalised(sentence: Column) -> Column:
    """Lower-case letters and digits, with one space for whatever else lies between them; "2.0+" is "2.0 or later"."""
    return F.trim(F.regexp_replace(F.regexp_replace(F.lower(sentence), r"(?<=\d\.\d)\+", " or later"), f"{GAP}+", " "))


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each licence notice in a document, whole texts read.

    Columns: the id, ``license``, ``rule`` (its sentences), and ``first`` and
    ``last``, the numbers of the sentences between which it stands.  Documents
    without a known notice, null and empty texts give no row; a notice that
    occurs twice gives two.  Other columns are not read.
    """
    spark = docs.sparkSession
    known = spark.createDataFrame(list(SENTENCES), "name string, text string").select("name", normalised(F.col("text")).alias("sentence")).distinct()
    words = [re.findall(r"\w+", text) for _, text in SENTENCES]
    starts = sorted({(some[0], some[1]) for some in words})
    # A piece may end after a sentence's first word; each further piece brings a word at least.
    begins = f"(?i)^{GAP}*(?:" + "|".join(f"{a}(?:{GAP}+{b}|{GAP}*$)" for a, b in starts) + ")"
    most = max(map(len, words))
    pieces = (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .filter(F.col("text").rlike("(?i)" + "|".join(f"{a}{GAP}+{b}" for a, b in starts)))
        .select("id", F.split("text", SENTENCE_END).alias("pieces"))
        .select("id", F.posexplode(F.transform("pieces", lambda p, i: F.when(p.rlike(begins), F.slice("pieces", i + 1, most)))).alias("at", "pieces"))
        .filter("pieces is not null")
    )
    sure = F.array_position(F.transform("pieces", lambda p: F.right(p, F.lit(1)).isin(*SURE_ENDS)), True)
    sentences = (
        pieces.select("id", "at", "pieces", F.explode(F.sequence(F.lit(1), F.when(sure > 0, sure.cast("int")).otherwise(F.size("pieces")))).alias("n"))
        .select("id", "at", (F.col("at") + F.col("n") - 1).alias("end"), normalised(F.array_join(F.slice("pieces", 1, F.col("n")), "\n")).alias("sentence"))
        .join(F.broadcast(known), "sentence")
    )
    # What lies within a longer known sentence is a part of it.
    before = Window.partitionBy("id").orderBy("at", F.desc("end"), "name").rowsBetween(Window.unboundedPreceding, -1)
    apart = sentences.withColumn("so_far", F.max("end").over(before)).filter("so_far is null or at > so_far")
    found = apart.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("at", "end", "name"))).alias("found"))
    # "name@first-last " for each sentence; a rule's match is marked, so that shorter rules don't use it again.
    line = F.array_join(F.transform("found", lambda s: F.concat(s["name"], F.lit("@"), s["at"].cast("string"), F.lit("-"), s["end"].cast("string"), F.lit(" "))), "")
    for number, (_, names) in enumerate(RULES):
        pattern = "".join(rf"{name}@(\d+)-(\d+) " for name in names.split())
        line = F.regexp_replace(line, rf"(?<![^ ]){pattern}", f"#{number}:$1:${2 * len(names.split())} ")
    rules = F.array(*(F.struct(F.lit(name).alias("license"), F.lit(names).alias("rule")) for name, names in RULES))
    match = F.split("match", ":")
    return (
        found.select("id", F.explode(F.regexp_extract_all(line, F.lit(r"#(\d+:\d+:\d+)"), 1)).alias("match"))
        .select("id", F.element_at(rules, match[0].cast("int") + 1).alias("r"), match[1].cast("int").alias("first"), match[2].cast("int").alias("last"))
        .select(F.col("id").alias(id_col), "r.license", "r.rule", "first", "last")
    )
