"""Licence of every file in a source tree: notices by TF-IDF cosine, the rest from the nearest licensed folder.

Everything is DataFrame and SQL expressions. Lines and blocks of lines that speak of a licence, permission or
rights are compared with the usual notices: short ones, the standard headers of source files, and the
paragraphs by which the full licence texts are known.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.storage import written

#: Usual notices in headers and licence files, by SPDX identifier.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at"""),
    ("MIT", "Released under the MIT License."),
    ("MIT", "The MIT License (MIT)"),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions:"""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("GPL-3.0", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option)
        any later version."""),
    ("GPL-2.0", "This program is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-2.0", """This program is free software; you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option)
        any later version."""),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-2.1", """This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser
        General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at
        your option) any later version."""),
    ("MPL-2.0", "This file is subject to the terms of the Mozilla Public License, version 2.0."),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
        not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("BSD-3-Clause", """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
        products derived from this software without specific prior written permission."""),
    ("BSD-2-Clause", """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
        the following conditions are met:"""),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("LicenseRef-Proprietary", "All rights reserved."),
]
NOTICES += [(name, f"SPDX-License-Identifier: {name}") for name in sorted({name for name, _ in NOTICES})]
#: Notices of these also stand in the texts of other licences, so any other notice in a file goes before them.
GENERAL = ["BSD-2-Clause", "LicenseRef-Proprietary"]
#: What every notice speaks of; other lines and blocks are not compared.
SUBJECT = r"(?i)licen[cs]|permission|redistribut|rights\s+reserved"
#: Lines without a letter or digit part blocks, and so do the numbers or bullets of a list.
BLOCK_END = r"\n(?:[^\p{L}\p{N}\n]*\n)+|\n(?=[^\p{L}\p{N}\n]*(?:\(?[0-9a-z][.)]|[*•-]\s+[*•-])\s)"
SIMILARITY = 0.8
WORD = r"[^a-z0-9.-]+"
LICENSE_FILE = r"(?i)^(licen[cs]e|copying|notice)([._-].*)?$"


def _words(line: str) -> list[str]:
    return [w.strip(".-") for w in re.split(WORD, line.lower()) if w.strip(".-")]


def _line_words(line: Column) -> Column:
    words = F.transform(F.split(F.lower(line), WORD), lambda w: F.btrim(w, F.lit(".-")))
    return F.filter(words, lambda w: w != "")


def _parent(path: Column) -> Column:
    return F.regexp_replace(path, r"/?[^/]*$", "")


def file_licenses(files: DataFrame, notices: list[tuple[str, str]] = NOTICES, similarity: float = SIMILARITY) -> DataFrame:
    """The licence of each row of ``files`` (path, with folders parted by "/", and text).

    Each line, and each block of lines between blank ones, is compared with ``notices``, which all have to speak
    of a SUBJECT. A file has the licence whose notice is most like one of them, with a cosine of ``similarity``
    or more (equal: first by name); those in GENERAL only count where no other is found. Any other file inherits
    from the nearest folder above it that holds a
    licence file (LICENSE, COPYING or NOTICE, with any ending) with a recognised notice, unless a nearer folder
    holds a LICENSE or COPYING with a text that is not recognised: then its licence is unknown. Words weigh by
    their inverse document frequency over all lines. Returns all columns but text, with license,
    license_from ("notice" or "folder") and license_similarity; all three null where nothing applies. Rows
    with the same path count as one file; without a path, or with a null text, a row has no notice of its own.
    """
    added = ("license", "license_from", "license_similarity")
    files = files.drop(*added)
    texts = files.where("path is not null")
    lines = texts.select(F.explode(F.transform(F.split("text", "\n"), _line_words)).alias("words"))
    terms = [Counter(_words(notice)) for _, notice in notices]
    vocabulary = sorted(set().union(*terms))
    held = F.array_intersect("words", F.array(*map(F.lit, vocabulary)))
    # The empty word counts the lines themselves.
    counted = (lines.select(F.explode(F.concat(F.array(F.lit("")), held)).alias("word"))
               .groupBy("word").count().collect())
    frequency = {row["word"]: row["count"] for row in counted}
    total = frequency.get("", 0)
    idf = {w: math.log((1 + total) / (1 + frequency.get(w, 0))) + 1 for w in vocabulary}
    unknown = math.log(1 + total) + 1
    shares = []
    for counts in terms:
        norm = math.sqrt(sum((n * idf[w]) ** 2 for w, n in counts.items()))
        shares.append({w: n * idf[w] / norm for w, n in counts.items()})
    # One row per notice word: its weight, and what one occurrence adds to the product with each notice.
    dots = [f"dot{k}" for k in range(len(notices))]
    known = files.sparkSession.createDataFrame(
        [(w, idf[w], *(idf[w] * share.get(w, 0.0) for share in shares)) for w in vocabulary],
        ", ".join(["word string", "idf double", *(f"{dot} double" for dot in dots)]))

    blocks = F.filter(F.split("text", BLOCK_END), lambda block: F.contains(F.btrim(block, F.lit("\n")), F.lit("\n")))
    parts = F.filter(F.concat(F.split("text", "\n"), blocks), lambda part: part.rlike(SUBJECT))
    likely = (texts.where(F.col("text").rlike(SUBJECT)).select("path", F.explode(F.transform(parts, _line_words)).alias("words"))
              .select("path", F.xxhash64("words").alias("line"), "words"))
    # A line that stands twice in a file has all its counts doubled, which leaves the cosine as it is.
    products = (likely.select("path", "line", F.explode("words").alias("word"))
                .groupBy("path", "line", "word").agg(F.count("*").alias("n")).join(F.broadcast(known), "word", "left")
                .groupBy("path", "line").agg(
                    F.sqrt(F.sum(F.pow(F.col("n") * F.coalesce("idf", F.lit(unknown)), F.lit(2.0)))).alias("norm"),
                    *(F.sum(F.col("n") * F.col(dot)).alias(dot) for dot in dots)))
    alike = products.select("path", F.explode(F.array(*(
        F.struct(F.lit(GENERAL.index(name) + 1 if name in GENERAL else 0).alias("general"),
                 (-F.round(F.col(dot) / F.col("norm"), 9)).alias("least"), F.lit(name).alias("license"))
        for dot, (name, _) in zip(dots, notices)))).alias("found")).where(F.col("found.least") <= -similarity)
    own = written(alike.groupBy("path").agg(F.min("found").alias("best")).select(
        "path", F.col("best.license").alias("license"), (-F.col("best.least")).alias("license_similarity")), "notices")

    # A folder whose licence files are all unknown gives null, which stands before what folders further up give.
    named = files.where(F.regexp_extract("path", r"[^/]*$", 0).rlike(LICENSE_FILE))
    stops = named.where((F.trim("text") != "") & ~F.regexp_extract("path", r"[^/]*$", 0).rlike("(?i)^notice"))
    given = stops.select("path").union(own.join(named.select("path"), "path", "left_semi").select("path")).distinct()
    folders = (given.join(own, "path", "left")
               .groupBy(_parent(F.col("path")).alias("above"))
               .agg(F.min(F.when(F.col("license").isNotNull(), F.struct((-F.col("license_similarity")).alias("least"), "license")))
                    .alias("given")))
    steps = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda k: F.array_join(F.slice(steps, F.lit(1), k), "/"))
    inherited = (files.where("path is not null").select(_parent(F.col("path")).alias("folder")).distinct()
                 .select("folder", F.explode(F.array_distinct(above)).alias("above")).join(folders, "above")
                 .groupBy("folder").agg(F.max_by("given", F.length("above")).alias("given")))
    # Packed into one column, the file's own columns cannot clash with those joined to them.
    rows = files.select("path", _parent(F.col("path")).alias("folder"),
                        F.struct(*(F.col(f"`{c}`") for c in files.columns if c != "text")).alias("file"))
    return (rows.join(own, "path", "left").join(inherited, "folder", "left")
            .select("file.*", F.coalesce("license", "given.license").alias("license"),
                    F.when(F.col("license").isNotNull(), "notice").when(F.col("given").isNotNull(), "folder").alias("license_from"),
                    F.coalesce("license_similarity", -F.col("given.least")).alias("license_similarity")))
