"""Licence families, addresses, archives and mixing on small made-up rows."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from itemwise.llm import (fingerprints, license_scan, packing, quality_classifier, shingle_join,
                          source_mixing, toxicity, url_filter, warc)
from itemwise.llm.queries import tokenizer_path

WORDS = [f"w{k}" for k in range(400)]
PAGES = "page_id long, url string, html string"


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


#: A notice of each family that differs from those the classifier learns from.
NOTICES = [
    ("lgpl", "This library is free software; you can redistribute it and/or modify it under the terms "
             "of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("agpl", "This program is free software: you can redistribute it and/or modify it under the terms "
             "of the GNU Affero General Public License as published by the Free Software "
             "Foundation, either version 3 of the License, or any later version."),
    ("gpl", "This library is free software; you can redistribute it and/or modify it under the terms "
            "of the GNU General Public License as published by the Free Software Foundation"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. "
            "If a copy of the MPL was not distributed with this file, you can obtain one."),
    ("lgpl", "SPDX-License-Identifier: LGPL-2.1-or-later"),
    ("cc-by", "This article is licensed under a Creative Commons Attribution 4.0 License."),
    ("cc-by-nd", "This article is licensed under a Creative Commons Attribution-NoDerivatives 4.0 "
                 "International License."),
    ("cc-by-nc-sa", "This article is licensed under a Creative Commons "
                    "Attribution-NonCommercial-ShareAlike 4.0 International License."),
    ("cc-by-nc-nd", "Released under CC BY-NC-ND 4.0."),
    ("cc-by-nc", "Released under CC BY-NC 4.0."),
    (None, "This work is licensed under the Example Open Documents Agreement, version 7."),
    (None, "All rights reserved by the publisher."),
]


def test_each_notice_gets_its_own_family(spark):
    texts = [prose(k, 30) + "\n" + prose(k + 500, 30) for k in range(300)]
    for k, (_, notice) in enumerate(NOTICES):
        texts[k] += "\n" + notice
    # The same notice in narrow columns, two words a line, and in a very long text.
    words = NOTICES[0][1].split()
    texts[50] = "\n".join(" ".join(words[k:k + 2]) for k in range(0, len(words), 2))
    texts[51] = (prose(51, 200) + "\n") * 300 + NOTICES[3][1]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {}
    for r in license_scan.scan(docs).collect():
        got.setdefault(r["doc_id"], set()).add(r["family"])
    expected = {k: {family} for k, (family, _) in enumerate(NOTICES) if family}
    assert got == expected | {50: {"lgpl"}, 51: {"mpl"}}


def test_path_words_are_split_like_host_names(spark):
    urls = ["https://example.org/free-bets", "https://example.org/freebets",
            "https://example.org/citylibrary", "https://casinobonus.org/", "https://example.org/"]
    pages = spark.createDataFrame([(k, u, "free bets city library casino bonus")
                                   for k, u in enumerate(urls * 2)], PAGES)
    got = [r["verdict"] for r in url_filter.judge_urls(pages).orderBy("page_id").collect()]
    assert got == ["block", "block", "allow", "block", "allow"] * 2
    other = url_filter.judge_urls(pages, unwanted="city library", wanted="free bets, casino bonus")
    assert [r["verdict"] for r in other.orderBy("page_id").collect()] == [
        "allow", "allow", "block", "allow", "allow"] * 2


def test_hosts_paths_and_rules_match_a_plain_search(spark):
    rng = random.Random(4)
    hosts = ["net", "a.net", "anet", "example.net", "X.Example.NET", "example.com", "b.example.com",
             "w.org", "org", "", "example.com:80"]
    paths = ["", "/", "/en", "/en/", "/en/a?b=/de/", "/de/x#y", "/fr/", "/FR/", "?q=/fr/", "#://x"]
    urls = [rng.choice(["https://", "http://", "", "//"]) + rng.choice(hosts) + rng.choice(paths)
            for _ in range(400)] + [None]
    pages = spark.createDataFrame([(k, u, None) for k, u in enumerate(urls)], PAGES)
    got = {r["page_id"]: r for r in url_filter.judge_urls(pages).collect()}
    for k, url in enumerate(urls):
        _, found, rest = (url or "").partition("://")
        host, path = re.match("([^/?#]*)([^?#]*)", rest if found else "").groups()
        host = host.lower()
        fitting = [(len(rule), rule, verdict) for verdict, rule in url_filter.RULES
                   if ("." + host).endswith("." + rule.split("/")[0])
                   and path.startswith(rule[rule.index("/"):])]
        assert (got[k]["host"], got[k]["path"]) == (host, path), url
        assert got[k]["rule"] == (max(fitting)[1] if fitting else None), url
        if fitting:
            assert got[k]["verdict"] == max(fitting)[2]


def test_hadoop_names_of_object_stores_are_understood():
    assert warc.arrow_uri("s3a://bucket/run/x") == "s3://bucket/run/x"
    for same in ("file:/tmp/a", "/tmp/a", "hdfs://host:8020/a", "gs://bucket/a"):
        assert warc.arrow_uri(same) == same


def test_repeats_can_be_bounded_or_refused(spark):
    docs = spark.createDataFrame([(k, "big" if k % 100 else "small", 100) for k in range(3000)],
                                 "doc_id long, source string, n long")
    weights = {"small": 100.0, "big": 1.0}
    for most in (1, 3):
        got = source_mixing.mix(docs, F.col("n"), weights, max_passes=most)
        counts = {r["source"]: r["count"] for r in got.groupBy("source").count().collect()}
        assert counts == {"small": 30 * most, "big": 2970}
        assert got.select("doc_id").distinct().count() == 3000


def test_edited_texts_and_likeness_match_direct_counts(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "RANGE_BYTES", 2000)
    texts = [prose(k, 60 + k) for k in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    result = fingerprints.fingerprint_edits(docs)
    parts = result.groupBy(F.spark_partition_id()).count().count()
    got = {r["doc_id"]: r for r in result.collect()}
    assert len(got) == 60 and parts > 8
    for k, text in enumerate(texts):
        n = len(text) // 4
        edited = text[:len(text) - n] + texts[(k + 1) % 60][:n]
        assert got[k]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert got[k]["near_edited"] == pytest.approx((len(text) - n) / len(text), abs=0.07)


def test_tables_without_rows_give_no_rows(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    pages = spark.createDataFrame([], PAGES)
    assert quality_classifier.score_quality(docs, labels).count() == 0
    assert toxicity.score_toxicity(docs, labels).count() == 0
    assert license_scan.scan(docs).count() == 0
    assert shingle_join.link_documents(docs).count() == 0
    assert packing.pack(docs, tokenizer_path()).count() == 0
    assert url_filter.judge_urls(pages).count() == 0
    assert warc.read_archives(warc.write_archives(pages, scratch), scratch).count() == 0
