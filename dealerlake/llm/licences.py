"""Licence notices in texts, recognised by their sentences.

A catalogue names the sentences that licence notices are made of, and each
licence rule is an ordered list of those names. Texts are cut into sentences,
which are normalised and looked up by a join; a rule matches where its
sentences follow each other. The notices of the catalogue are cut the same
way, so both break at the same places. A notice can be wrapped over lines or
have a line to itself, so texts are read both ways: sentence by sentence
across line ends up to the next blank line, and with a break at each line end.
Where one licence's notice is part of another's, the longer one counts.

Everything runs as column expressions, joins and aggregations.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerlake.llm.texts import read_source

# The sentences of common public licence notices, by name.
SENTENCES = """\
mit-grant|Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
mit-notice|The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
apache-head|Licensed under the Apache License, Version 2.0 (the "License");
apache-head-full|Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.
apache-copy|You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
gpl3-free|This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.
gpl-hope|This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.
bsd-grant|Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
bsd-source|Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
bsd-binary|Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.
holder-names|Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.
gpl2-free|This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.
gpl2-only|This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; version 2 of the License.
gpl2-only|This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation.
lgpl2-free|This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.
lgpl3-free|This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.
agpl3-free|This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.
mpl-terms|This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
isc-grant|Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
isc-grant|Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
unlicense-free|This is free and unencumbered software released into the public domain.
"""
# Licence, then the names of its sentences in order.
RULES = """\
MIT|mit-grant,mit-notice
Apache-2.0|apache-head
Apache-2.0|apache-head-full,apache-copy
GPL-2.0-only|gpl2-only
GPL-2.0-or-later|gpl2-free
GPL-3.0-or-later|gpl3-free,gpl-hope
LGPL-2.1-or-later|lgpl2-free
LGPL-3.0-or-later|lgpl3-free
AGPL-3.0-or-later|agpl3-free
BSD-2-Clause|bsd-grant,bsd-source,bsd-binary
BSD-3-Clause|bsd-grant,bsd-source,bsd-binary,holder-names
MPL-2.0|mpl-terms
ISC|isc-grant
Unlicense|unlicense-free
"""
# Licence, then the names that short notices give it.
NAMES = """\
MIT|MIT License,MIT license (MIT),MIT
Apache-2.0|Apache License; Version 2.0,Apache License 2.0,Apache 2.0 License,Apache-2.0
GPL-2.0|GNU General Public License; version 2,GNU General Public License v2.0,GPLv2,GPL-2.0
GPL-3.0|GNU General Public License; version 3,GNU General Public License v3.0,GPLv3,GPL-3.0
LGPL-2.1|GNU Lesser General Public License; version 2.1,GNU Lesser General Public License v2.1,LGPLv2.1,LGPL-2.1
LGPL-3.0|GNU Lesser General Public License; version 3,GNU Lesser General Public License v3.0,LGPLv3,LGPL-3.0
AGPL-3.0|GNU Affero General Public License; version 3,GNU Affero General Public License v3.0,AGPLv3,AGPL-3.0
BSD-2-Clause|BSD 2-Clause License,Simplified BSD License,BSD-2-Clause
BSD-3-Clause|BSD 3-Clause License,New BSD License,BSD-3-Clause
MPL-2.0|Mozilla Public License 2.0,Mozilla Public License; version 2.0,MPL-2.0
ISC|ISC License,ISC
Unlicense|Unlicense
CC0-1.0|CC0 1.0,CC0 1.0 Universal,CC0-1.0
CC-BY-4.0|CC BY 4.0,Creative Commons Attribution 4.0 International License
CC-BY-SA-4.0|CC BY-SA 4.0,Creative Commons Attribution-ShareAlike 4.0 International License
CC-BY-NC-4.0|CC BY-NC 4.0,Creative Commons Attribution-NonCommercial 4.0 International License
"""
# The usual short notices around a name.
SHORT_NOTICES = """\
Licensed under {}.
Licensed under the {}.
Released under {}.
Released under the {}.
Distributed under the {}.
This project is licensed under the {}.
This project is licensed under the {} - see the LICENSE file for details.
This project is licensed under the {} - see the LICENSE.md file for details.
This project is licensed under the {} - see the [LICENSE](LICENSE) file for details.
This project is licensed under the {} - see the [LICENSE.md](LICENSE.md) file for details.
This software is licensed under the {}.
This work is licensed under the {}.
This work is licensed under a {}.
"""
# Source files name their licence by identifier; those of the GNU licences end in one of these.
TAG = "SPDX-License-Identifier: "
TAG_ENDINGS = ("", "-only", "-or-later")


def normalise(sentence: Column) -> Column:
    """Lower-case words and numbers, one space apart, with "the copyright holder" for the one a notice names."""
    words = F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))
    return F.regexp_replace(words, r"^neither the name of .{1,200}? nor the names of (?:its|their) contributors",
                            "neither the name of the copyright holder nor the names of its contributors")


_END = r"(?<=[.!?;:])\s+"                      # the space behind a sentence
_BLANK = r"\n(?:[^\p{L}\p{N}\n]*+\n)++"        # lines without letters, such as " *" in a comment
_NUMBER = r"^[^\p{L}\p{N}]*(?:\p{N}{1,3}|\p{L})[.)](?:\s+|$)"  # of a list: "1.", "(b)"


def cut(text: Column, breaks: str = _BLANK) -> Column:
    """The normalised sentences of a text, without list numbers and empty ones."""
    some = F.transform(F.split(text, f"{_END}|{breaks}"), lambda s: normalise(F.regexp_replace(s, _NUMBER, "")))
    return F.filter(some, lambda s: s != "")


def short_notices(names: str = NAMES, frames: str = SHORT_NOTICES) -> list[tuple[str, str, str]]:
    """(licence, rule, text) of notices that only name a licence or give its identifier."""
    out = []
    for licence, some in (line.split("|") for line in names.strip().splitlines()):
        out += [(licence, "named", frame.format(name.replace(";", ",")))
                for name in some.split(",") for frame in frames.strip().splitlines()]
        out += [(licence, "tagged", f"{TAG}{licence}{ending}")
                for ending in (TAG_ENDINGS if "GPL" in licence else TAG_ENDINGS[:1])]
    return out


def catalogue(spark: SparkSession, sentences: str = SENTENCES, rules: str = RULES) -> DataFrame:
    """(sentence, licence, rule, notice, place, length): where each sentence stands in the rules.

    A name can have several wordings; `notice` numbers their combinations.
    """
    wordings: dict[str, list[str]] = {}
    for line in sentences.strip().splitlines():
        name, wording = line.split("|", 1)
        wordings.setdefault(name, []).append(wording)
    notices = [(licence, rule, " ".join(some))
               for licence, rule in (line.split("|") for line in rules.strip().splitlines())
               for some in product(*[wordings[name] for name in rule.split(",")])]
    listing = "\n".join("|".join(notice) for notice in notices + short_notices())
    line = spark.range(1).select(F.posexplode(F.split(F.lit(listing), "\n")).alias("notice", "line"))
    part = [F.split("line", r"\|", 3).getItem(i) for i in range(3)]
    read = line.select(part[0].alias("licence"), part[1].alias("rule"), "notice", cut(part[2]).alias("some"))
    return read.select("licence", "rule", "notice", F.size("some").alias("length"),
                       F.posexplode("some").alias("place", "sentence"))


def contained_notices(rules: DataFrame) -> DataFrame:
    """(outer, inner, shift): notices that are part of a longer one of another licence, `shift` sentences in."""
    a, b = rules.alias("a"), rules.alias("b")
    return (a.join(b, (F.col("a.sentence") == F.col("b.sentence")) & (F.col("a.licence") != F.col("b.licence"))
                   & (F.col("a.length") < F.col("b.length")))
            .groupBy(F.col("b.notice").alias("outer"), F.col("a.notice").alias("inner"), F.col("a.length").alias("size"),
                     (F.col("b.place") - F.col("a.place")).alias("shift"))
            .agg(F.count(F.lit(1)).alias("found")).where(F.col("found") == F.col("size"))
            .select("outer", "inner", "shift"))


def licence_notices(docs: DataFrame, rules: DataFrame) -> DataFrame:
    """(doc_id, licence, notices) of every licence found in a row of `docs`.

    `notices` counts the matches of its best rule. Documents without a
    notice, null texts included, give no row; rows that repeat a doc_id count
    together.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    sentences = docs.select("doc_id", F.posexplode(F.array(cut(text), cut(text, r"\n"))).alias("reading", "some")).select(
        "doc_id", "reading", F.posexplode("some").alias("at", "sentence"))
    known = sentences.join(rules, "sentence")
    # The sentences of one notice agree on where it starts.
    start = (F.col("at") - F.col("place")).alias("start")
    whole = (known.groupBy("doc_id", "licence", "rule", "notice", "reading", "length", start)
             .agg(F.countDistinct("place").alias("found")).where(F.col("found") == F.col("length")))
    # Each match also marks the shorter notices inside it, which then don't count.
    inside = contained_notices(rules).groupBy("outer").agg(F.collect_list(F.struct("inner", "shift")).alias("inside"))
    own = F.struct(F.col("notice").alias("inner"), F.lit(0).alias("shift"), "licence", "rule")
    marks = F.transform(F.coalesce("inside", F.array()), lambda m: F.struct(
        m["inner"].alias("inner"), m["shift"].alias("shift"), F.lit(None).cast("string").alias("licence"),
        F.lit(None).cast("string").alias("rule")))
    marked = whole.join(inside, F.col("notice") == F.col("outer"), "left").select(
        "doc_id", "reading", "start", F.explode(F.concat(F.array(own), marks)).alias("m"))
    counted = (marked.groupBy("doc_id", "reading", "m.inner", (F.col("start") + F.col("m.shift")).alias("start"))
               .agg(F.max("m.licence").alias("licence"), F.max("m.rule").alias("rule"),
                    F.bool_or(F.col("m.licence").isNull()).alias("hidden")).where(~F.col("hidden")))
    return (counted.groupBy("doc_id", "licence", "rule", "reading").agg(F.countDistinct("start").alias("notices"))
            .groupBy("doc_id", "licence").agg(F.max("notices").alias("notices")))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named in the documents."""
    return licence_notices(read_source(spark, tables_dir, "documents").select("doc_id", "text"), catalogue(spark))
