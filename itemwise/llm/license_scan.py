"""License scan: a trained paragraph classifier confirmed by comparison with templates.

Each line of a text is a paragraph, and so are a few lines together, as notices are often wrapped.
A multinomial logistic regression over the words
and word pairs of known notices gives the probability of each licence family and of "unknown", which
is trained on half of the ordinary paragraphs of the corpus. The probability that a family must
reach is calibrated on the other half, and the paragraph must then share enough word pairs with a
notice of the predicted family, and have no word that makes it the name of another licence, such
as "Lesser" or "NonCommercial". Training and scanning use DataFrame operations only.
"""

from __future__ import annotations

import re

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from itemwise.operators.joins import checkpointed

UNKNOWN = "unknown"

#: Notices by which texts and files commonly state their licence.
NOTICES = {
    "apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this "
        "file except in compliance with the License.",
        "This project is released under the Apache 2.0 license.",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "mit": [
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
        "SPDX-License-Identifier: MIT",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
        "Licensed under the GNU GPL v3 or later.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ],
    "bsd": [
        "Released under the 3-clause BSD License.",
        "Use of this source code is governed by a BSD-style license.",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "lgpl": [
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU Lesser General Public License as published by the Free Software Foundation",
        "Licensed under the GNU LGPL v3 or later.",
        "SPDX-License-Identifier: LGPL-3.0-or-later",
    ],
    "agpl": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU Affero General Public License as published by the Free Software Foundation",
        "Licensed under the GNU AGPL v3 or later.",
        "SPDX-License-Identifier: AGPL-3.0-or-later",
    ],
    "mpl": [
        "Released under the Mozilla Public License 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ],
}

#: Creative Commons licences by their code.
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
NOTICES |= {f"cc-{code.lower()}": [
    f"Licensed under CC {code} 4.0.",
    f"This work is licensed under a Creative Commons {name} 4.0 International License.",
    f"Text is available under the Creative Commons {name} License.",
    f"SPDX-License-Identifier: CC-{code}-4.0",
] for code, name in CREATIVE_COMMONS.items()}

#: Words and word pairs that turn the name of one licence into that of another.
QUALIFIERS = ["lesser", "affero", "lgpl", "agpl", "noncommercial", "non commercial", "sharealike",
              "share alike", "noderivatives", "noderivs", "no derivatives", "by nc", "by sa",
              "by nd", "nc sa", "nc nd"]

#: Sentences about rights that name no known licence.
OTHER_NOTICES = [
    "All rights reserved.", "Copyright of the author, all rights reserved.",
    "You need a driving license to rent a car.", "The license fee is due every year.",
    "This software is proprietary and may not be copied without written permission.",
    "Terms of use and privacy policy.", "Subject to the terms of the agreement.",
]

#: Weight of all ordinary paragraphs together, once there are as many.
BACKGROUND = 4_000
FALSE_ALARMS = 0.001
MIN_OVERLAP = 0.5
#: Numbers of lines that are read together. More than four only follow lines so short that the
#: longest notice would not have ended before.
WRAPPED = (2, 3, 4, 6, 9, 14, 21, 32, 48)
LONGEST = max(len(text) for texts in NOTICES.values() for text in texts)

#: Every line of a notice, but for a short last one, has one of the notices' longer words.
_HINT = r"(?i)\b(?=[a-z]{7})(?:" + "|".join(sorted({
    word for texts in NOTICES.values() for text in texts
    for word in re.findall("[a-z]{7,}", text.lower())})) + r")\b"


def words_of(text: Column) -> Column:
    """Lower-cased letters and digits, as words."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def pairs_of(words: Column) -> Column:
    """Each word joined with its successor."""
    return F.zip_with(words, F.slice(words, F.lit(2), F.greatest(F.size(words), F.lit(1))),
                      lambda a, b: F.concat_ws(" ", a, b))


def paragraphs(docs: DataFrame) -> DataFrame:
    """``doc_id, paragraph, text`` for each line that is not blank, counted from 0."""
    lines = F.posexplode(F.split("text", "\n"))
    return (docs.select("doc_id", lines.alias("paragraph", "text"))
            .where(F.trim("text") != ""))


def wrapped_paragraphs(docs: DataFrame) -> DataFrame:
    """``doc_id, paragraph, lines, text, _text`` for several lines together from each hint on."""
    def together(at: Column, n: int) -> Column:
        return F.concat_ws("\n", F.slice("_lines", at + 1, F.lit(n)))

    def joined(line: Column, at: Column) -> Column:
        return F.when(line.rlike(_HINT), F.array(*[
            F.when(F.lit(n <= 4) | (F.length(together(at, before)) < LONGEST),
                   F.struct(at.alias("paragraph"), F.lit(n).alias("lines"),
                            together(at, n).alias("text")))
            for before, n in zip((1, *WRAPPED), WRAPPED)]))

    found = F.filter(F.transform("_lines", joined), lambda x: x.isNotNull())
    return (docs.where(F.col("text").rlike(_HINT))
            .select("doc_id", F.xxhash64("text").alias("_text"), F.split("text", "\n").alias("_lines"))
            .select("doc_id", "_text", F.size("_lines").alias("_size"),
                    F.explode(F.array_compact(F.flatten(found))).alias("p"))
            .where(F.col("p.paragraph") + F.col("p.lines") <= F.col("_size"))
            .select("doc_id", "p.*", "_text"))


def _apart(found: DataFrame) -> DataFrame:
    """Of paragraphs that overlap in a document, the single line or else the closest one."""
    rank = F.struct((F.col("lines") == 1).alias("single"), "overlap", (-F.col("lines")).alias("n"),
                    (-F.col("paragraph")).alias("at"))
    ranked = F.sort_array(F.collect_set(rank).over(Window.partitionBy("doc_id", "_text")), False)

    def overlapping(a: Column, b: Column) -> Column:
        return (a["at"] + a["n"] < b["at"]) & (b["at"] + b["n"] < a["at"])

    kept = F.aggregate(ranked, F.slice(ranked, 1, 0), lambda kept, x: F.when(
        F.exists(kept, lambda k: overlapping(k, x)), kept).otherwise(F.concat(kept, F.array(x))))
    return found.withColumn("_kept", kept).where(F.array_contains("_kept", rank))


def _once(value: Column) -> Column:
    """The value, computed once a row: filters on a plain column would compute it again for each use."""
    return F.explode(F.array(value))


def _with_words(rows: DataFrame) -> DataFrame:
    return rows.withColumn("words", _once(words_of(F.col("text"))))


def _with_terms(rows: DataFrame) -> DataFrame:
    return _with_words(rows).withColumn("terms", F.concat("words", pairs_of(F.col("words"))))


def _with_known_terms(rows: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Like ``_with_terms``, but only with the terms in ``vocabulary``, so few pairs are built."""
    starts = sorted({term.split(" ")[0] for term in vocabulary if " " in term})
    pairs = F.transform("words", lambda w, i: F.when(
        w.isin(starts), F.concat_ws(" ", w, F.get("words", i + 1))))
    return _with_words(rows).withColumn("terms", F.filter(
        F.concat("words", pairs), lambda term: term.isin(vocabulary)))


def _notices(spark: SparkSession) -> DataFrame:
    rows = [(k, family, text) for k, (family, texts) in enumerate(sorted(NOTICES.items()), 1)
            for text in texts]
    return spark.createDataFrame(rows + [(0, UNKNOWN, text) for text in OTHER_NOTICES],
                                 "label int, family string, text string")


def _vocabulary(notices: DataFrame) -> list[str]:
    return sorted({term for r in notices.select("terms").collect() for term in r[0]})


def _like_notice(notices: DataFrame) -> Column:
    """Whether a paragraph shares two word pairs with the notices, as every found one must.

    The shortest notices have three pairs, of which ``MIN_OVERLAP`` demands two.
    """
    known = {pair for r in notices.where("label > 0").select(pairs_of(F.col("words"))).collect()
             for pair in r[0]}
    return F.size(F.array_distinct(F.filter("terms", lambda term: term.isin(sorted(known))))) >= 2


def train(docs: DataFrame) -> tuple[PipelineModel, float]:
    """The classifier, and the probability from which a family counts as found.

    It learns from the notices and from half of the paragraphs of the corpus. The other half
    sets the threshold: at most a share of ``FALSE_ALARMS`` of them may pass. Paragraphs
    that share two word pairs with a notice are used for neither.
    """
    notices = _with_terms(_notices(docs.sparkSession))
    vocabulary = _vocabulary(notices)
    vectorizer = CountVectorizerModel.from_vocabulary(vocabulary, "terms", "features", binary=True)
    ordinary = checkpointed(vectorizer.transform(_with_known_terms(paragraphs(docs), vocabulary).select(
        "terms", _like_notice(notices).alias("notice"),
        (F.xxhash64("text", F.lit(1)) % 2 == 0).alias("learn"))).drop("terms")).where("not notice")
    learnt = ordinary.where("learn")
    weight = min(1.0, BACKGROUND / max(1, learnt.count()))
    examples = (vectorizer.transform(notices).select("label", "features", F.lit(50.0).alias("weight"))
                .unionByName(learnt.select(F.lit(0).alias("label"), "features",
                                           F.lit(weight).alias("weight"))))
    classifier = LogisticRegression(family="multinomial", regParam=1e-3, weightCol="weight",
                                    maxIter=60).fit(examples)
    known_share = F.array_max(F.slice(_probabilities(), 2, len(NOTICES)))
    found = classifier.transform(ordinary.where("not learn")).agg(
        F.percentile_approx(known_share, 1 - FALSE_ALARMS)).first()[0]
    return PipelineModel([vectorizer, classifier]), max(0.5, found or 0.0)


def _probabilities() -> Column:
    return vector_to_array("probability")


def scan(docs: DataFrame) -> DataFrame:
    """``doc_id, paragraph, family, probability, overlap, text`` of every licence notice.

    ``overlap`` is the share of a notice's word pairs that the paragraph has, for the closest
    notice of the predicted family. ``paragraph`` is the number of its first line; ``text`` has
    several lines if the notice is wrapped. Documents without a notice, and null or empty texts, give
    no rows; repeated rows give theirs each.
    """
    model, threshold = train(docs)
    families = [UNKNOWN, *sorted(NOTICES)]
    lines = paragraphs(docs.select(F.struct("doc_id", F.xxhash64("text").alias("_text"))
                                   .alias("doc_id"), "text"))
    lines = lines.select("doc_id.doc_id", "paragraph", F.lit(1).alias("lines"), "text",
                         "doc_id._text")
    notices = _with_terms(_notices(docs.sparkSession))
    scored = model.transform(_with_known_terms(lines.unionByName(wrapped_paragraphs(docs)),
                                               _vocabulary(notices))
                             .where(_like_notice(notices)).select(
        "doc_id", "paragraph", "lines", "text", "_text", "words",
        _once(F.col("terms")).alias("terms")))  # or else the model would see every line
    likely = scored.where("prediction > 0").select(
        "doc_id", "paragraph", "lines", "text", "_text", "words", F.col("prediction").cast("int").alias("label"),
        F.array_max(_probabilities()).alias("probability")).where(F.col("probability") >= threshold)
    qualifiers = F.array(*map(F.lit, QUALIFIERS))
    templates = notices.where("label > 0").groupBy("label").agg(
        F.collect_list(pairs_of(F.col("words"))).alias("templates"),
        F.array_except(qualifiers, F.flatten(F.collect_list("terms"))).alias("foreign"))
    own = pairs_of(F.col("words"))
    overlap = F.array_max(F.transform(
        "templates", lambda t: F.size(F.array_intersect(t, own)) / F.size(F.array_distinct(t))))
    found = (likely.join(F.broadcast(templates), "label").withColumn("overlap", overlap)
             .where(F.col("overlap") >= MIN_OVERLAP)
             .where(~F.arrays_overlap("foreign", F.concat("words", own)))
             .drop("templates", "foreign", "words"))
    return (_apart(found)
            .select("doc_id", "paragraph",
                    F.element_at(F.array(*map(F.lit, families)), F.col("label") + 1).alias("family"),
                    "probability", "overlap", "text"))
