"""Find licence statements with a trained classifier, in Spark expressions only."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from distrilake.llm.common import stored

UNKNOWN = "unknown"
#: Names under which licences of each family are cited.
NAMES: dict[str, list[str]] = {
    "apache": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 license", "Apache License"],
    "mit": ["MIT License", "MIT licence", "Expat License", "terms of the MIT license"],
    "isc": ["ISC License", "ISC licence", "Internet Systems Consortium license"],
    "bsd": ["BSD License", "BSD 3-Clause License", "BSD 2-Clause License", "BSD-style license", "New BSD License"],
    "zlib": ["zlib License", "zlib/libpng license"],
    "boost": ["Boost Software License, Version 1.0", "Boost Software License"],
    "gpl": ["GNU General Public License, version 3", "GNU General Public License, version 2", "GNU General Public License", "GNU GPL", "GPL license, version 2", "GPLv3 license"],
    "lgpl": ["GNU Lesser General Public License, version 2.1", "GNU Lesser General Public License", "GNU LGPL", "LGPL license, version 3"],
    "agpl": ["GNU Affero General Public License, version 3", "GNU Affero General Public License", "GNU AGPL", "AGPL license, version 3"],
    "mozilla": ["Mozilla Public License, v. 2.0", "Mozilla Public License, version 2.0", "Mozilla Public License", "MPL 2.0 license"],
    "eclipse": ["Eclipse Public License, version 2.0", "Eclipse Public License v1.0", "Eclipse Public License", "EPL 2.0 license"],
    "cddl": ["Common Development and Distribution License, version 1.0", "Common Development and Distribution License", "CDDL license"],
    "artistic": ["Artistic License 2.0", "Artistic License"],
    "creative-commons": [
        "CC BY 4.0 license", "CC BY-SA 4.0 license", "CC BY-NC 4.0 license", "CC BY-NC-ND 3.0 license", "Creative Commons Attribution 4.0 International License",
        "Creative Commons Attribution-ShareAlike 3.0 Unported License", "Creative Commons license",
    ],
    "public-domain": ["Unlicense", "CC0 1.0 Universal license", "CC0 license"],
}
#: Wordings that grant rights without citing a name as above.
GRANTS: dict[str, list[str]] = {
    "apache": [
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction.",
        "SPDX-License-Identifier: MIT",
    ],
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        "SPDX-License-Identifier: ISC",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "zlib": [
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions.",
        "SPDX-License-Identifier: Zlib",
    ],
    "boost": ["SPDX-License-Identifier: BSL-1.0"],
    "gpl": [
        "You can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "SPDX-License-Identifier: GPL-3.0-or-later", "SPDX-License-Identifier: GPL-2.0-only",
    ],
    "lgpl": [
        "You can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 2.1 of the License, or (at your option) any later version.",
        "SPDX-License-Identifier: LGPL-2.1-or-later",
    ],
    "agpl": [
        "You can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "SPDX-License-Identifier: AGPL-3.0-or-later",
    ],
    "mozilla": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "SPDX-License-Identifier: MPL-2.0"],
    "eclipse": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0.",
        "SPDX-License-Identifier: EPL-2.0",
    ],
    "cddl": ["The contents of this file are subject to the terms of the Common Development and Distribution License.", "SPDX-License-Identifier: CDDL-1.0"],
    "artistic": ["SPDX-License-Identifier: Artistic-2.0"],
    "creative-commons": [
        *[f"Licensed under CC {kind} {version}." for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND") for version in ("4.0", "3.0")],
        "SPDX-License-Identifier: CC-BY-4.0",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain.",
        "To the extent possible under law, the author has waived all copyright and related rights to this work.",
        "This work is dedicated to the public domain.",
    ],
}
#: How works state their licence, and how texts mention one that they do not have.
STATED = [
    "Licensed under the {}.", "Released under the {}.", "Distributed under the {}.", "Published under the {}.", "This work is licensed under the {}.",
    "This project is released under the {}.", "This program is available under the {}.", "The code is provided under the terms of the {}.",
    "This library is distributed under the terms of the {}.", "You may use this file under the {}.", "All files are covered by the {}.", "License: {}",
]
MENTIONED = [
    "This work is not licensed under the {}.", "This project is not released under the {}.", "It is no longer available under the {}.", "The code was never distributed under the {}.",
    "We do not accept files under the {}.", "The {} was written many years ago.", "She compared the {} with other licenses.", "Lawyers have discussed the {} at length.",
    "Is this library licensed under the {}?", "Read more about the {} in the next chapter.", "None of the files are covered by the {}.", "The court had to interpret the {}.",
    "The {} was published before most of its readers were born.", "The {} was revised twice.", "A new version of the {} came out in spring.", "The {} has many users.",
]
#: Sentences with licence vocabulary that name no licence.
ORDINARY = [
    "The driver had to renew his license before the end of the year.",
    "The city council will license new taxis under the revised rules.",
    "All rights reserved.",
    "The software was released last week and the public can download it.",
    "Permission to enter the building is granted at the front desk.",
    "The general public was free to use the library without restriction.",
    "Version 2.0 of the program was distributed to every person in the office.",
    "A warranty covers the machine for two years.",
    "The terms of the agreement were published by the foundation.",
    "She wrote about the commons and the work of creative people.",
    "This work was attributed to an unknown author.",
    "He lost his driving license and a permission slip.",
    "The restaurant is licensed to sell wine under the terms of the city.",
    "The domain was registered with the permission of its owner.",
]
FEATURES = 1 << 13
#: Every statement has one of these, so no sentence without one can be confirmed.
CUES = ("licen", "permission", "redistribut", "domain", "copyright", "gpl")
#: One wording in so many is left out of the training, to set the threshold on.
HELD_OUT = 4


def has_cue(text: str | Column) -> Column:
    """Whether a text has one of ``CUES``: plain searches, far cheaper than a pattern."""
    lower = F.lower(text)
    return reduce(or_, [F.contains(lower, F.lit(cue)) for cue in CUES])


def words(text: Column) -> Column:
    """Lower-case words and version numbers of a text."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+(?:\.\p{N}+)*"), 0)


def ngrams(words: Column) -> Column:
    """The words and the pairs of neighbouring words."""
    pairs = F.zip_with(words, F.slice(words, F.lit(2), F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.concat(words, F.filter(pairs, lambda p: p.isNotNull()))


def _vectors(rows: DataFrame) -> DataFrame:
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="ngrams", outputCol="features").transform(rows)


def templates() -> list[tuple[str, int, str]]:
    """Statements of every family: rows (family, number of the wording, text)."""
    cited = [(family, i, wording.format(name)) for family, names in NAMES.items() for name in names for i, wording in enumerate(STATED)]
    return cited + [(family, -1, text) for family, texts in GRANTS.items() for text in texts]


def ordinary_text() -> list[tuple[int, str]]:
    """Sentences that grant nothing: rows (number of the wording, text)."""
    mentions = [(i, wording.format(name)) for names in NAMES.values() for name in names[:2] for i, wording in enumerate(MENTIONED)]
    return mentions + [(i, text) for i, text in enumerate(ORDINARY)]


def train_classifier(spark: SparkSession) -> tuple[LogisticRegressionModel, list[str], float]:
    """Fit the classifier of sentences; returns model, families and threshold.

    It learns the families from their ``templates``, alone and inside other
    text, and the unknown class from ``ordinary_text``.  One wording in
    ``HELD_OUT`` is kept from it; the threshold is the probability that makes
    the fewest errors on these, which calibrates the unknown class.
    """
    families = [UNKNOWN, *NAMES]
    rows = [(families.index(family), i, text) for family, i, text in templates()] + [(0, i, text) for i, text in ordinary_text()]
    table = spark.createDataFrame(rows, "label int, wording int, text string").coalesce(1).withColumn("words", words(F.col("text")))
    held_out = F.col("wording") % HELD_OUT == HELD_OUT - 1
    inside = F.transform(F.array(*map(F.lit, ORDINARY[:3])), lambda o: F.concat(words(o), F.col("words")))
    samples = table.filter(~held_out).select("label", F.explode(F.concat(F.array("words"), inside)).alias("words"))
    training = _vectors(samples.select(F.col("label").cast("double"), ngrams(F.col("words")).alias("ngrams"))).select("label", "features")
    # A few thousand rows: one partition spares each step of the fit a round of tasks.
    model = LogisticRegression(family="multinomial", regParam=1e-3, elasticNetParam=0.5, maxIter=60).fit(training.coalesce(1))

    scored = model.transform(_vectors(table.filter(held_out).select("label", ngrams(F.col("words")).alias("ngrams"))))
    accepted = (F.col("prediction") > 0) & (F.array_max(vector_to_array("probability")) > F.col("threshold"))
    right = F.when(F.col("label") > 0, accepted & (F.col("prediction") == F.col("label"))).otherwise(~accepted)
    tried = scored.withColumn("threshold", F.explode(F.array(*[F.lit(t / 20) for t in range(6, 20)])))
    best = tried.groupBy("threshold").agg(F.count_if(~right).alias("errors")).orderBy("errors", F.abs(F.col("threshold") - 0.5)).first()
    return model, families, best["threshold"]


def template_pairs(spark: SparkSession) -> DataFrame:
    """The word pairs of every template: one row (family, templates) per family."""
    pairs = F.array_distinct(F.filter(ngrams(words(F.col("text"))), lambda g: F.contains(g, F.lit(" "))))
    table = spark.createDataFrame(templates(), "family string, wording int, text string").coalesce(1)
    return table.groupBy("family").agg(F.collect_list(pairs).alias("templates"))


def sentences(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Sentences with a cue, in whole blocks between blank lines, however these are wrapped.

    Returns ``row`` (a number for each input row), ``doc_id``, ``paragraph``
    (number of the block) and ``statement``.  Where a line begins like a
    sentence, what it begins is also taken apart from the line before.
    """
    blocks = docs.filter(has_cue(text_col)).select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"), F.posexplode(F.split(text_col, r"\n[ \t\r]*\n")).alias("paragraph", "block")
    ).filter(has_cue("block"))
    joined = F.regexp_replace("block", r"\s*\n[\s*#/;%>-]*", " ")
    ends = r"(?<=[.!?:;])\s+(?=[\p{Lu}\"(])"
    parts = F.array_distinct(F.concat(F.split(joined, ends), F.split("block", ends + r"|\n(?=[\s*#/;%>-]*[\p{Lu}\"(])")))
    return blocks.select("row", "doc_id", "paragraph", F.explode(F.filter(parts, has_cue)).alias("statement"))


def license_statements(
    docs: DataFrame, confirm: float = 0.7, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Licence statements of every document, one per family and block of text.

    Returns ``row`` (a number for each input row), ``doc_id``, ``paragraph``
    (number of the block between blank lines, from 0), ``statement``,
    ``family``, ``probability`` and ``similarity`` of each sentence that the
    classifier assigns to a family with more than the calibrated probability
    and of which a template of that family confirms it: at least ``confirm``
    of the template's word pairs occur.  Sentences are read whole.  Null and
    empty texts hold no statement; repeated rows repeat theirs.  Other columns
    are ignored.
    """
    model, families, threshold = train_classifier(docs.sparkSession)
    found = sentences(docs, id_col, text_col).withColumn("ngrams", ngrams(words(F.col("statement"))))
    scored = model.transform(_vectors(found)).select(
        "row", "doc_id", "paragraph", "statement", "ngrams",
        F.element_at(F.array(*map(F.lit, families)), F.col("prediction").cast("int") + 1).alias("family"),
        F.array_max(vector_to_array("probability")).alias("probability"),
    )
    likely = stored(scored.filter((F.col("family") != UNKNOWN) & (F.col("probability") > threshold)), "statements")
    share = lambda t: F.size(F.array_intersect(t, F.col("ngrams"))) / F.size(t)
    confirmed = (
        likely.join(stored(template_pairs(docs.sparkSession), "templates"), "family")
        .withColumn("similarity", F.array_max(F.transform("templates", share)))
        .filter(F.col("similarity") >= confirm)
    )
    best = F.max_by(F.struct("doc_id", "statement", "probability", "similarity"), F.struct("similarity", -F.length("statement"), "statement"))
    return confirmed.groupBy("row", "paragraph", "family").agg(best.alias("best")).select("row", "best.doc_id", "paragraph", "best.statement", "family", "best.probability", "best.similarity")


def document_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, the sorted ``families`` of licences that each document states, and the number of statements.

    Every row is returned; most have an empty list.  Rows with one id, or
    without one, share what any of them states.
    """
    found = stored(license_statements(docs, id_col=id_col, text_col=text_col), "licenses")
    per_row = found.groupBy("row", "doc_id").agg(F.collect_set("family").alias("families"), F.count("*").alias("n"))
    stated = per_row.groupBy(F.struct("doc_id").alias("id")).agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("families")))).alias("families"), F.max("n").alias("n_statements")
    )
    rows = docs.select(F.col(id_col).alias("doc_id"))
    return rows.join(stated, F.struct("doc_id").eqNullSafe(F.col("id")), "left").select(
        "doc_id", F.coalesce("families", F.array().cast("array<string>")).alias("families"), F.coalesce("n_statements", F.lit(0)).alias("n_statements")
    )
