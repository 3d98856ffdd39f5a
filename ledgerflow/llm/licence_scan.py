"""Licence notices in texts: which paragraphs grant or reserve rights, and of which licence family.

A logistic regression over sparse word n-grams is trained on parts of known
notices, alone and inside other text, and on paragraphs of the corpus that are
none, some of which use licence words in prose. It judges all words of every
paragraph. A family is only named if its
probability beats what the model gives to paragraphs that are no notices, and
``confirmed`` tells whether the words agree with a notice of that family.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.storage import stored

NOTICES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "This project is released under the Apache 2.0 license.",
    ],
    "mit": [
        "Released under the MIT License.",
        "This software is distributed under the terms of the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software to deal in the software without restriction.",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "You can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation.",
        "Licensed under GPL version 2 or later.",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted.",
        "Distributed under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license.",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
        "Redistributions in binary form must reproduce the above copyright notice in the documentation provided with the distribution.",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software"
        " without specific prior written permission.",
    ],
    "creative_commons": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Content is available under CC BY-SA 3.0.",
    ],
    "mozilla": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the MPL 2.0 license.",
    ],
    "eclipse": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0.",
        "Licensed under the Eclipse Public License, version 1.0.",
    ],
    "eupl": [
        "Licensed under the EUPL, Version 1.2 or later.",
        "Licensed under the European Union Public Licence.",
    ],
    "public_domain": [
        "This is free and unencumbered software released into the public domain.",
        "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, for any purpose, commercial or non-commercial.",
        "The author has dedicated this work to the public domain by waiving all rights worldwide.",
        "Released under the Unlicense.",
    ],
    "proprietary": [
        "Copyright. All rights reserved.",
        "All rights reserved.",
        "Alle Rechte vorbehalten.",
        "Tous droits réservés.",
        "Todos los derechos reservados.",
        "No part of this publication may be reproduced without the prior written permission of the copyright owner.",
    ],
    "disclaimer": [
        'The software is provided "as is", without warranty of any kind, express or implied.',
        "This program is distributed in the hope that it will be useful, but without any warranty.",
        "In no event shall the authors or copyright holders be liable for any claim, damages or other liability.",
    ],
}
# How texts name the licences, and how they grant them.
NAMES = {
    "apache": ["Apache License 2.0", "Apache 2.0", "Apache-2.0 license"],
    "mit": ["MIT License", "MIT licence", "MIT", "Expat License"],
    "gpl": [
        "GNU General Public License", "GPL-3.0", "GPLv2", "GPLv3", "GNU Lesser General Public License", "LGPL-2.1", "LGPL-3.0",
        "LGPLv2.1", "LGPLv3", "GNU Affero General Public License", "AGPL-3.0", "AGPLv3",
    ],
    "bsd": ["BSD License", "BSD-2-Clause", "BSD 3-Clause License"],
    "creative_commons": ["Creative Commons Attribution License", "CC BY 4.0", "CC-BY-SA-4.0", "CC BY-NC-ND 4.0", "CC0 1.0"],
    "mozilla": ["Mozilla Public License 2.0", "MPL 2.0", "MPL-1.1"],
    "eclipse": ["Eclipse Public License 2.0", "EPL-2.0", "EPL 1.0"],
    "eupl": ["European Union Public Licence", "EUPL-1.2", "EUPL v1.1"],
    "public_domain": ["Unlicense", "public domain"],
}
# The names in source files' licence lines.
IDENTIFIERS = {
    "apache": ["Apache-2.0"], "mit": ["MIT", "MIT", "MIT-0"], "gpl": ["GPL-2.0-only", "GPL-3.0-or-later", "LGPL-2.1-or-later", "AGPL-3.0-only"],
    "bsd": ["BSD-2-Clause", "BSD-3-Clause"], "creative_commons": ["CC-BY-4.0", "CC-BY-SA-4.0", "CC0-1.0"], "mozilla": ["MPL-2.0"],
    "eclipse": ["EPL-2.0"], "eupl": ["EUPL-1.2"], "public_domain": ["Unlicense"],
}
IDENTIFIER_LINE = "SPDX-License-Identifier: {}"
GRANTS = ["Released under {}.", "Licensed under the {}.", "Distributed under {}.", "Covered by the {}.", "Available under {}."]
NO_LICENCES = ["pressure", "another name", "new rules", "old bridge", "insurance", "snow", "same roof", "version 2.0"]
# Words of prose about licences, and words that may be a notice: such paragraphs are no examples of the unknown class.
TERMS = r"licen[sc]|copyright|permission|warrant|patent"
MAYBE_NOTICE = (
    r"licen[sc]ed|(?:released|distributed|available|covered|provided) (?:under|by|as)|rights reserved|warrant(?:y|ies)|redistribut"
    r"|vorbehalten|réservés|reservados|public domain|unlicense|eupl|eclipse public|spdx|hereby|written permission|copyright (?:\(c\)|©|\d)|gpl|\bmpl\b|\bmit\b|\bapache\b|\bbsd\b|\bgnu\b|mozilla|creative commons|\bcc[ -]?(?:by|0)"
)
# Sentences that use licence terms without being a notice.
OTHER_USES = [
    "She renewed her driving licence last week.",
    "The council may revoke the licence of a restaurant.",
    "He asked for permission to leave the room.",
    "The court ruled on copyright and fair use in music.",
    "Fishing without a license is a common offence.",
    "They gave permission for the march.",
    "The driver had no licence.",
    "She studied physics at MIT.",
    "An Apache helicopter landed near the village.",
    "The album was released under the Apache label.",
    "The eclipse was seen by the public in the whole union.",
    "The washing machine was still under warranty.",
]
UNKNOWN = "unknown"
LEAST_PROBABILITY = 0.3


def _tokens(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{Nd}.]+|\.(?!\p{Nd})"), lambda w: w != "")


def ngrams(text: Column) -> Column:
    """All one to three word n-grams of a paragraph; repeated ones stay."""

    def grams(words: Column) -> Column:
        # Past the end there is no word, so the last n-grams are shorter ones again.
        two = F.transform(words, lambda w, i: F.concat_ws(" ", w, F.get(words, i + 1)))
        three = F.transform(words, lambda w, i: F.concat_ws(" ", w, F.get(words, i + 1), F.get(words, i + 2)))
        return F.concat(words, two, three)

    return F.get(F.transform(F.array(_tokens(text)), grams), F.lit(0))


def _training(spark: SparkSession, corpus: DataFrame, most_unknown: int, most_characters: int) -> DataFrame:
    """Notices whole, without up to two words at either end and inside other text, and paragraphs that are none."""
    known = [(family, text) for family, texts in NOTICES.items() for text in texts] + [(UNKNOWN, text) for text in OTHER_USES]
    granted = [(family, grant.format(name)) for family, names in [*NAMES.items(), (UNKNOWN, NO_LICENCES)] for name in names for grant in GRANTS]
    identified = [(family, IDENTIFIER_LINE.format(name)) for family, names in IDENTIFIERS.items() for name in names]
    rows = F.array(*[F.struct(F.lit(f).alias("family"), F.lit(t).alias("text")) for f, t in 4 * (known + identified) + granted])  # single notices count as much as the many grants
    whole = spark.range(1).select(F.inline(rows))
    parts = (
        whole.withColumn("w", F.split("text", " "))
        .withColumn("from", F.explode(F.array(*map(F.lit, (0, 1, 2)))))
        .withColumn("less", F.explode(F.array(*map(F.lit, (0, 1, 2)))))
        .where((F.size("w") - F.col("from") - F.col("less") >= 3) & ((F.col("less") == 0) | (F.size("w") > 8)))
        .select("family", F.expr("array_join(slice(w, from + 1, size(w) - from - less), ' ')").alias("text"))
    )
    # Paragraphs of the corpus by a hash of their id: half of them, if there are as many, with licence words in prose.
    lines = corpus.select("doc_id", F.explode(F.split("text", "\n")).alias("text"))
    prose = lines.where(F.lower("text").rlike(TERMS) & ~F.lower("text").rlike(MAYBE_NOTICE))
    first = corpus.select("doc_id", F.split("text", "\n")[0].alias("text")).where(~F.lower("text").rlike(f"{TERMS}|{MAYBE_NOTICE}"))
    chosen = [
        df.orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(most_unknown // 2).select(F.substring("text", 1, most_characters).alias("text"))
        for df in (prose, first)
    ]
    plain = stored(chosen[0].unionByName(chosen[1]), "plain_paragraphs")
    # Notices inside other text teach that the words around a notice don't matter.
    around = plain.withColumnRenamed("text", "other").crossJoin(F.broadcast(whole.where(F.col("family") != UNKNOWN)))
    inside = around.where(F.pmod(F.xxhash64("other", "text"), F.lit(100)) == 0).select("family", F.concat_ws(" ", "other", "text").alias("text"))
    return parts.unionByName(plain.select(F.lit(UNKNOWN).alias("family"), "text")).unionByName(inside)


def _similarity(found: Column, family: str) -> Column:
    """The largest share of a notice's or of the paragraph's n-grams, whichever are fewer, that both have."""
    shares = []
    for notice in [*NOTICES[family], *NAMES.get(family, []), *map(IDENTIFIER_LINE.format, IDENTIFIERS.get(family, []))]:
        own = F.array_distinct(ngrams(F.lit(notice)))
        shares.append(F.size(F.array_intersect(found, own)) / F.greatest(F.least(F.size(found), F.size(own)), F.lit(1)))
    return F.greatest(*shares)


def _best_family(judged: DataFrame, families: list[str]) -> DataFrame:
    """The likeliest family from ``odds`` and its ``probability``."""
    known = F.slice("odds", 1, len(families) - 1)
    named = judged.withColumn("probability", F.array_max(known))
    return named.withColumn("family", F.get(F.array(*map(F.lit, families)), (F.array_position(known, F.col("probability")) - 1).cast("int")))


def _family_similarity(found: Column) -> Column:
    return F.coalesce(*[F.when(F.col("family") == f, _similarity(found, f)) for f in NOTICES])


def _fit(training: DataFrame, least_similarity: float) -> tuple[CountVectorizerModel, LogisticRegressionModel, list[str], float]:
    families = [*NOTICES, UNKNOWN]
    label = F.array_position(F.array(*map(F.lit, families)), F.col("family")) - 1
    rows = training.select(label.cast("double").alias("label"), ngrams(F.col("text")).alias("ngrams")).coalesce(1).cache()
    vectorizer = CountVectorizer(inputCol="ngrams", outputCol="features", binary=True, minDF=2.0).fit(rows)
    counted = vectorizer.transform(rows)
    model = LogisticRegression(regParam=0.01, maxIter=40, family="multinomial").fit(counted)
    # The calibration: no paragraph known to be none may reach the threshold. Those that agree with a
    # notice were taken for prose by mistake, and must not hide all other notices.
    none = model.transform(counted.where(F.col("label") == len(families) - 1))
    judged = _best_family(none.withColumn("odds", vector_to_array("probability")), families)
    similarity = _family_similarity(F.array_distinct("ngrams"))
    reached = judged.where(similarity < least_similarity).agg(F.max("probability")).first()[0]
    rows.unpersist()
    return vectorizer, model, families, max(reached or 0.0, LEAST_PROBABILITY)


def scan_licences(
    docs: DataFrame, most_unknown: int = 500, most_characters: int = 2000, least_similarity: float = 0.5
) -> DataFrame:
    """Find the licence notices in every text of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Returns a row for each paragraph (line) taken for a notice: ``doc_id``,
    ``paragraph`` (its line number from 0), ``family``, ``probability``,
    ``similarity`` to the nearest notice of the family and ``confirmed``.
    Null and empty texts have none; repeated documents repeat their rows.

    The model learns what is no notice from ``most_unknown`` paragraphs, of which
    it reads ``most_characters``. It judges all paragraphs whole.
    """
    corpus = docs.select(F.col("doc_id").cast("long"), "text").where("text is not null")
    vectorizer, model, families, threshold = _fit(_training(docs.sparkSession, corpus, most_unknown, most_characters), least_similarity)
    paragraphs = (
        corpus.select("doc_id", F.posexplode(F.split("text", "\n")).alias("paragraph", "text"))
        .withColumn("ngrams", ngrams(F.col("text")))
    )
    odds = vector_to_array("probability")
    judged = model.transform(vectorizer.transform(paragraphs)).select("doc_id", "paragraph", "text", odds.alias("odds"))
    named = _best_family(judged, families).where(F.col("probability") > threshold)
    similarity = _family_similarity(F.array_distinct(ngrams(F.col("text"))))
    return (
        named.withColumn("similarity", similarity)
        .select("doc_id", "paragraph", "family", "probability", "similarity", (F.col("similarity") >= least_similarity).alias("confirmed"))
    )
