"""Corpus operators on small made-up texts, against brute force and round trips."""

import io
import os
import random
import unicodedata

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from itemwise.llm import (boosted_trees, document_stats, fingerprints, license_scan, packing,
                          quality_classifier, quality_rules, shingle_join, source_mixing, toxicity,
                          url_filter, warc)

DOCS = "doc_id long, text string, lang string, source string, n_chars long, size string"
LABELS = "doc_id long, quality int, toxic int"
ODD_TEXTS = [None, "", " \n\t ", "one", "é ü\n\né ü\n", "word " * 3000, "a b c d e f g h " * 3]


def docs_of(spark, texts):
    rows = [(k, t, "en", f"s{k % 3}" if k % 5 else None, len(t or ""), "x")
            for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def prose(seed, n, words=tuple(f"w{k}" for k in range(400))):
    rng = random.Random(seed)
    return " ".join(rng.choice(words) for _ in range(n))


def test_repeated_words_match_brute_force():
    rng = random.Random(3)
    for _ in range(300):
        ids = [rng.randrange(3) for _ in range(rng.randrange(60))]
        windows = [tuple(ids[k:k + 8]) for k in range(len(ids) - 7)]
        covered = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
        assert document_stats.repeated_words(np.array(ids, dtype=np.int64)) == len(covered)


def test_trees_learn_and_keep_constraints():
    rng = np.random.default_rng(0)
    x = rng.random((3000, 3))
    y = ((x[:, 0] < 0.5) & (x[:, 1] > 0.3)).astype(float)
    forest = boosted_trees.fit(x, y, monotone={0: -1})
    assert ((forest.score(x) > 0.5) == y).mean() > 0.98
    grid = np.repeat(rng.random((50, 1, 3)), 40, axis=1)
    grid[:, :, 0] = np.linspace(0, 1, 40)
    scores = forest.score(grid.reshape(-1, 3)).reshape(50, 40)
    assert (np.diff(scores, axis=1) <= 1e-12).all()
    assert boosted_trees.fit(x[:0], y[:0]).score(x[:2]).tolist() == [0.5, 0.5]


def test_quality_on_odd_and_good_texts(spark):
    texts = ODD_TEXTS + [prose(k, 80) if k % 2 else prose(k, 80).upper() + "!!" for k in range(200)]
    docs = docs_of(spark, texts)
    labels = spark.createDataFrame([(k, k % 2 if k > 6 else 0, 0) for k in range(7, 207)]
                                   + [(None, 1, None)], LABELS)
    # Row k of the prose starts at 7, so even ids hold the good texts.
    labels = labels.withColumn("quality", F.when(F.col("doc_id") % 2 == 0, 1).otherwise(0))
    got = {r["doc_id"]: r for r in quality_rules.judge(docs, labels).collect()}
    assert len(got) == len(texts)
    assert got[0]["n_words"] == 0 and got[0]["base_failed"] and not got[0]["kept"]
    assert got[4]["n_dup_lines"] == 1 and got[5]["n_repeat_words"] == 3000
    assert all(got[k]["kept"] == (k % 2 == 0) for k in range(7, 207))
    scored = quality_classifier.score_quality(docs, labels).collect()
    held = [r for r in scored if r["held_out"] and r["doc_id"] > 6]
    assert held and all(r["predicted"] == (r["doc_id"] % 2 == 0) for r in held)
    assert quality_rules.judge(docs.limit(0), labels.limit(0)).count() == 0


def test_toxicity_finds_documents_and_sentences(spark):
    # Made-up insults stand for toxic words.
    def text(k):
        lines = [prose(f"{k}-{j}", 12) + "." for j in range(6)]
        return " ".join(lines[:3] + ["You grobbel" + "nuxo"[k % 4] + "."] * (k % 3 == 0) + lines[3:])
    docs = docs_of(spark, [text(k) for k in range(300)] + ODD_TEXTS)
    labels = spark.createDataFrame([(k, 1, int(k % 3 == 0)) for k in range(300)], LABELS)
    got = toxicity.score_toxicity(docs, labels).collect()
    assert len(got) == 307
    assert all(r["predicted"] == (r["doc_id"] % 3 == 0 and r["doc_id"] < 300) for r in got)
    model = toxicity.fit_toxicity(docs, labels)
    found = toxicity.offending_sentences(docs, model).collect()
    assert len(found) == 100 and all("grobbel" in r["sentence"] for r in found)


def test_archives_round_trip(spark, scratch):
    big = "<p>" + "é" * 600
    pages = spark.createDataFrame(
        [(1, "http://a/x", big), (2, None, big), (3, "http://a/\r\nb", "small"), (4, "u", "small"),
         (5, "u", None), (9007199254740993, "u", big), (None, "u", "no id")],
        "page_id long, url string, html string")
    files = warc.write_archives(pages, scratch)
    got = {r["page_id"]: r for r in warc.read_archives(files, scratch).collect()}
    assert len(got) == 7
    last = 9007199254740993
    assert {k: (r["record_type"], r["refers_to"]) for k, r in got.items()} == {
        1: ("revisit", last), 2: ("revisit", last), last: ("response", None),
        3: ("response", None), 4: ("response", None), 5: ("response", None), None: ("response", None)}
    assert got[1]["payload_bytes"] == 1203 and got[1]["payload_digest"] == got[last]["payload_digest"]
    assert bytes(got[last]["payload"]).decode() == big and got[5]["payload_bytes"] == 0


def test_damaged_archives_are_refused():
    record = warc.build_record("1", "u", b"x" * 50, None, "2020-01-01T00:00:00Z")
    assert [r.payload for r in warc.read_records(io.BytesIO(record * 3))] == [b"x" * 50] * 3
    with pytest.raises(ValueError, match="inside a record"):
        list(warc.read_records(io.BytesIO(record[:-20])))


def test_best_fit_equals_a_linear_search():
    rng = random.Random(5)
    lengths = sorted((rng.randint(1, 40) for _ in range(500)), reverse=True)
    rooms, expected = [], []
    for n in lengths:
        fits = [r for r in rooms if r >= n]
        if fits:
            rooms.remove(min(fits))
        rooms.append((min(fits) if fits else 40) - n)
        expected.append(sorted(rooms))
    bins, offsets = packing.best_fit(lengths, 40)
    assert len(set(bins)) == len(rooms)
    used = {}
    for b, o, n in zip(bins, offsets, lengths):
        assert used.get(b, 0) == o and o + n <= 40
        used[b] = o + n
    assert sorted(40 - u for u in used.values()) == expected[-1]


def test_words_of_any_letter_keep_their_ids_before_punctuation():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, words = Tokenizer.from_file(path), packing.WordTokenizer(path)
    # Letters that normalisation changes, and some that it does not.
    letters = [c for c in map(chr, range(0x80, 0x30000)) if c.isalpha()
               and unicodedata.normalize("NFC", c) != c] + list("éßİΣжक漢")
    assert {"\u09df", "\u095c", "\ufb2e"} <= set(letters)
    texts = [f"{a}{c}{end}" for c in letters for a in ("", "\u09b9") for end in (",", ").", "")]
    for text, ids in zip(texts, words.encode(texts)):
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == expected, ascii(text)


def test_words_met_again_are_encoded_once():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    words, learnt = packing.WordTokenizer(path, max_words=60), []
    expected = packing.WordTokenizer(path)
    learn = words._learn
    words._learn = lambda new: (learnt.extend(new), learn(new))
    often = " ".join(f"often{k}" for k in range(20))
    for k in range(30):
        texts = [often, " ".join(f"rare{k}x{j}" for j in range(10))]
        assert words.encode(texts) == expected.encode(texts)
    assert len(learnt) == 20 + 300
    for _ in range(5):
        words.encode([often])
    assert len(learnt) == 20 + 300


def test_case_and_punctuation_make_no_new_words():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, words, learnt = Tokenizer.from_file(path), packing.WordTokenizer(path), []
    learn = words._learn
    words._learn = lambda new: (learnt.extend(new), learn(new))
    texts = ["Été, été ÉTÉ. Word", "word. WORD, wOrd été", "", "<|ENDOFTEXT|> <|endoftext|>, it's"]
    for text, ids in zip(texts, words.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(
            text, add_special_tokens=False).ids
    assert sorted(learnt) == sorted(
        ["été", "word", ",", ".", "<|ENDOFTEXT|>", "<|endoftext|>,", "it's"])


def test_long_texts_are_encoded_in_portions(monkeypatch):
    monkeypatch.setattr(packing, "CHARS_AT_ONCE", 10)
    texts = ["", "abcd", "efgh", "ijkl", "m" * 30, "n", ""]
    assert list(packing.in_portions(texts)) == [texts[:3], texts[3:4], texts[4:5], texts[5:]]
    assert list(packing.in_portions([])) == []


def test_packing_keeps_every_token(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ODD_TEXTS + ["Don't  stop,<|endoftext|> 12½ ΣΑΣ.", prose(1, 5000)]
    got = packing.pack(docs_of(spark, texts), path, with_ids=True).collect()
    tokenizer = Tokenizer.from_file(path)
    for k, text in enumerate(texts):
        own = sorted((r["piece"], bytes(r["ids"])) for r in got if r["doc_id"] == k)
        ids = np.frombuffer(b"".join(ids for _, ids in own), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
    by_sequence = {}
    for r in sorted(got, key=lambda r: (r["sequence_id"], r["offset"])):
        assert by_sequence.get(r["sequence_id"], 0) == r["offset"]
        by_sequence[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(by_sequence.values()) <= 2048


def test_sequences_keep_a_mixed_stream_mixed(spark, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_PER_GROUP", 1000)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    # One long text for every seven short ones, all along the stream.
    texts = ["a " * 149 if k % 8 == 0 else "a " * 49 for k in range(4800)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(3)
    got = packing.pack(docs, path, capacity=200).orderBy("sequence_id").collect()
    for k in range(0, 4800, 480):
        part = got[k:k + 480]
        assert 30 <= sum(r["length"] == 150 for r in part) <= 90
        ids = sorted(r["doc_id"] for r in part)
        assert ids[-1] - ids[0] < 2100  # two groups at most


def test_sets_are_passed_on_in_small_portions(monkeypatch):
    monkeypatch.setattr(shingle_join, "SETS_AT_ONCE", 4)
    texts, shingle = [prose(k, 20) for k in range(10)], shingle_join.Shingler(3)
    nodes = [shingle_join.node_of(shingle(text)) for text in texts]
    batch = pd.DataFrame({"node": [*nodes[:9], 0], "text": texts})  # the last one is another text's
    parts = list(shingle_join.pack_texts(iter([batch]), 3))
    assert [len(part) for part in parts] == [4, 4, 1]
    found = pd.concat(parts)
    assert found["node"].tolist() == nodes[:9]
    for text, packed in zip(texts, found["packed"]):
        assert shingle_join.unpack_set(packed).tolist() == shingle(text).tolist()


def test_prefix_hashes_match_direct_comparison():
    rng = random.Random(2)
    a, b = ("".join(rng.choice("ab") for _ in range(60)) for _ in range(2))
    x, y = (fingerprints.PrefixHashes(fingerprints.code_points(t)) for t in (a, b))
    for _ in range(300):
        i, j = rng.randrange(60), rng.randrange(60)
        n = rng.randrange(60 - max(i, j) + 1)
        assert x.same(i, y, j, n) == (a[i:i + n] == b[j:j + n])
        assert x.common_extension(i, y, j) == len(os.path.commonprefix([a[i:], b[j:]]))


def test_scattered_edits_leave_texts_alike():
    for n in (150, 700, 5000):
        words = prose(n, n).split()
        edited = list(words)
        edited[3], edited[n // 2], edited[-3] = "changed", "", "new"
        a, b = (fingerprints.fingerprint(" ".join(w)) for w in (words, edited))
        moved = fingerprints.fingerprint(" ".join(words[n // 2:] + words[:n // 2]))
        other = fingerprints.fingerprint(prose(f"other{n}", n))
        assert fingerprints.likeness(a, b) == fingerprints.likeness(b, a) > 0.5
        assert fingerprints.likeness(a, moved) > 0.5 and fingerprints.likeness(a, other) < 0.05
    same = [fingerprints.fingerprint("a" * n) for n in (5000, 5100)]
    assert 0.9 < fingerprints.likeness(*same) <= 1 and len(same[0]) < 2500


def test_edited_texts_follow_the_next_document(spark):
    texts = [prose(k, 100) for k in range(40)] + ODD_TEXTS
    docs = docs_of(spark, texts).repartition(5)
    got = {r["doc_id"]: r for r in fingerprints.fingerprint_edits(docs).collect()}
    assert len(got) == len(texts)
    full = [t or "" for t in texts]
    for k, text in enumerate(full):
        n = len(text) // 4
        edited = text[:len(text) - n] + full[(k + 1) % len(full)][:n]
        assert got[k]["edited_fingerprint"] == fingerprints.fingerprint(edited)
        assert got[k]["n_chars"] == len(text)
    assert all(got[k]["near_edited"] > 0.65 and got[k]["near_next"] < 0.1 for k in range(39))
    assert fingerprints.fingerprint_edits(docs.limit(0)).count() == 0


def test_schedule_stays_within_one_block():
    slots = source_mixing.slots_per_period({"a": 0.61, "b": 0.3, None: 0.0899, "d": 0.0001})
    order = source_mixing.schedule(slots)
    assert len(order) == sum(slots.values()) == source_mixing.PERIOD
    for source, share in slots.items():
        seen = np.cumsum([s == source for s in order])
        due = np.arange(1, len(order) + 1) * share / len(order)
        assert np.abs(seen - due).max() < 1


def test_mixing_keeps_every_document_and_the_weights(spark):
    docs = docs_of(spark, [prose(k, 50) for k in range(900)])
    weights = {"s0": 2.0, "s1": 1.0, "s2": 1.0, None: 1.0}
    got = source_mixing.mix(docs, F.col("n_chars"), weights, block=1000)
    assert got.columns == [*docs.columns, "mix_slot", "mix_pass"]
    rows = got.select("doc_id", "source", "n_chars", "mix_pass").collect()
    assert {r["doc_id"] for r in rows} == set(range(900))
    assert len({(r["doc_id"], r["mix_pass"]) for r in rows}) == len(rows)
    total = sum(r["n_chars"] for r in rows)
    for source, weight in weights.items():
        own = sum(r["n_chars"] for r in rows if r["source"] == source)
        assert abs(own / total - weight / 5) < 0.02
    assert source_mixing.mix(docs.limit(0), F.col("n_chars")).count() == 0


def test_sources_smaller_than_a_block_get_their_share(spark):
    sizes = {"large": (3000, 100), "small": (15, 10), "odd": (11, 100)}
    docs = spark.createDataFrame(
        [(f"{s}{k}", s, n) for s, (count, n) in sizes.items() for k in range(count)],
        "doc_id string, source string, n long")
    weights = {"large": 0.8, "small": 0.1, "odd": 0.1}
    rows = source_mixing.mix(docs, F.col("n"), weights, block=1000).orderBy("mix_slot").collect()
    assert len({(r["doc_id"], r["mix_pass"]) for r in rows}) == len(rows)
    assert {r["doc_id"] for r in rows} == {r["doc_id"] for r in docs.collect()}
    for part in (rows, rows[:len(rows) // 2]):
        total = sum(r["n"] for r in part)
        assert 0 < total < 380_000
        for source, weight in weights.items():
            own = sum(r["n"] for r in part if r["source"] == source)
            assert abs(own - weight * total) < 1200, source
    few = source_mixing.mix(docs.where("source = 'small'"), F.col("n"))
    assert few.count() <= 16


@pytest.mark.parametrize("words,percent,crowded", [(4, 85, 1), (5, 80, 1), (4, 85, 0.1), (5, 80, 0)])
def test_links_match_brute_force(spark, monkeypatch, words, percent, crowded):
    monkeypatch.setattr(shingle_join, "CROWDED", crowded)
    rng = random.Random(7)
    texts = list(ODD_TEXTS)
    shared = prose("shared", 40)
    for family in range(12):
        base = prose(f"base{family}", rng.choice([6, 30, 90, 200])).split()
        for _ in range(rng.choice([1, 4, 25])):
            own = list(base)
            for _ in range(rng.randrange(5)):
                own[rng.randrange(len(own))] = f"n{rng.random()}"
            texts.append(" ".join(own + shared.split() * (family % 2)))
    texts += [texts[20], texts[20].upper(), shared]
    got = {r["doc_id"]: r for r in shingle_join.link_documents(docs_of(spark, texts), words,
                                                              percent).collect()}
    sets = []
    for text in texts:
        own = (text or "").encode().lower().split()
        sets.append({tuple(own[k:k + words]) for k in range(max(1, len(own) - words + 1))} - {()})
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    assert [got[k]["component_id"] for k in range(len(texts))] == root
    assert [got[k]["n_shingles"] for k in range(len(texts))] == [len(s) for s in sets]


def test_copies_that_differ_too_much_hardly_meet(spark, monkeypatch):
    # Made-up copies of one text, each with too many words of its own to link with another.
    compared = []
    monkeypatch.setattr(shingle_join, "_compare", lambda pairs, *rest, f=shingle_join._compare: (
        compared.append(pairs.count()), f(pairs, *rest))[1])
    rng, base, most = random.Random(3), prose("copied", 300).split(), []
    for count in (100, 400):
        texts = []
        for k in range(count):
            own = list(base)
            for at in rng.sample(range(300), 12):
                own[at] = f"n{k}-{at}"
            texts.append(" ".join(own))
        compared.clear()
        links = shingle_join.link_documents(docs_of(spark, texts))
        assert links.select("component_id").distinct().count() == count
        most.append(sum(compared))
    assert most[1] <= 5 * most[0]


def test_copies_are_one_row_before_their_ngrams_are_gathered(spark):
    sets = spark.createDataFrame([(1, 2, [7, 8])] * 500 + [(2, 2, [8, 9])],
                                 "node long, size long, rare array<long>")
    shared = shingle_join._shared(sets)
    assert sorted(map(tuple, shared.collect())) == [(1, 2, 8), (2, 2, 8)]
    plan = shared._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Window") < plan.index("Aggregate")  # inputs stand below


def test_one_of_each_group_stays_with_its_columns(spark):
    docs = docs_of(spark, [prose(1, 90), prose(1, 90) + " end", prose(2, 90), None])
    docs = docs.unionByName(docs.limit(1)).unionByName(
        docs.limit(1).withColumn("doc_id", F.lit(None).cast("long")))
    kept = shingle_join.keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] if r["doc_id"] is not None else -1 for r in kept.collect()) == [
        -1, 0, 2, 3]


def test_urls_by_rule_and_by_words(spark):
    urls = [(1, "http://A.Example.NET/en/1?x"), (2, "https://b.net"), (3, "http://b.net/x"), (4, None),
            (5, "no scheme"), (6, "https://cheappillscasino.com/free/bets"),
            (7, "https://citylibrary.com/book#top"), (8, "https://" + "x" * 300 + ".com/")]
    pages = spark.createDataFrame([(k, u, "city library book cheap pills casino") for k, u in urls],
                                  "page_id long, url string, html string")
    got = {r["page_id"]: r for r in url_filter.judge_urls(pages).collect()}
    assert (got[1]["host"], got[1]["path"], got[1]["rule"]) == ("a.example.net", "/en/1",
                                                               "example.net/en/")
    assert got[2]["rule"] is None and got[3]["verdict"] == "block"
    assert {k: got[k]["verdict"] for k in range(4, 9)} == {
        4: "allow", 5: "allow", 6: "block", 7: "allow", 8: "allow"}
    counts = {"free": 9, "bets": 3, "freeb": 1, "ets": 1}
    assert url_filter.split_name("freebets", counts, 14) == ["free", "bets"]


def test_joined_hosts_are_split_though_pages_name_them(spark):
    # Made-up pages; each names its own host, in prose, in markup and as an address.
    hosts = ["casinojackpot", "pokerbonus", "citylibrary", "essex", "winter"]
    pages = spark.createDataFrame(
        [(k, f"https://{h}.com/", f"<!-- {h} --><a href='/{h}'>{h}</a> <p>Welcome to {h}, the {h} "
          f"site. <script>var {h}</script></p><footer>&copy; www.{h}.com &middot; {h}.com</footer>")
         for k, h in enumerate(hosts)]
        + [(9, "https://other.com/", "See casinojackpot or pokerbonus.com. The winter was cold.")],
        "page_id long, url string, html string")
    got = {r["page_id"]: r["verdict"] for r in url_filter.judge_urls(pages).collect()}
    assert got == {0: "block", 1: "block", 2: "allow", 3: "allow", 4: "allow", 9: "allow"}
    counts = {"rain": 50, "bow": 40, "rainbow": 5, "farm": 9, "er": 900, "farmer": 20}
    assert url_filter.split_name("rainbow", counts, 1024) == ["rain", "bow"]
    assert url_filter.split_name("farmer", counts, 1024, {"farm"}) == ["farmer"]


def test_names_outside_the_training_list_are_judged():
    trained = url_filter.train_words()
    listed = {name.strip() for names in (url_filter.UNWANTED_NAMES, url_filter.WANTED_NAMES)
              for line in names.splitlines() for name in line.split(",")}
    for names, unwanted in (
            (["casino win", "free bets", "cheap pills", "spam farm", "adult cams", "viagra shop",
              "torrents tube"], True),
            (["city farm", "science library", "school books", "travel news", "music club"], False)):
        for name in names:
            assert name not in listed
            assert (sum(trained.get(w, 0.0) for w in name.split()) > 0) == unwanted, name


def test_licenses_are_named_and_other_lines_left(spark):
    texts = [prose(k, 30) + "\n" + prose(k + 500, 30) for k in range(300)] + ODD_TEXTS
    texts[5] += "\nLicensed under the Apache License, Version 2.0."
    texts[9] = "Released under the MIT License.\n" + texts[9]
    texts[11] += "\nAll rights reserved."
    got = license_scan.scan(docs_of(spark, texts)).collect()
    assert sorted((r["doc_id"], r["paragraph"], r["family"]) for r in got) == [
        (5, 2, "apache-2.0"), (9, 0, "mit")]


def test_license_classifier_learns_from_every_paragraph(spark, monkeypatch):
    monkeypatch.setattr(license_scan, "BACKGROUND", 5)
    # Of many paragraphs, made up for the test, some have one word of a notice.
    texts = [f"{prose(k, 8)} {'warranty apache' if k % 2 else ''}" for k in range(400)]
    seen = []
    fit = license_scan.LogisticRegression.fit
    monkeypatch.setattr(license_scan.LogisticRegression, "fit", lambda self, rows: (
        seen.append(rows.where("label = 0").count()), fit(self, rows))[1])
    license_scan.train(docs_of(spark, texts))
    assert 150 < seen[0] - len(license_scan.OTHER_NOTICES) < 250


def test_license_filters_split_no_text_and_spare_the_model(spark):
    found = license_scan.scan(docs_of(spark, [prose(k, 30) for k in range(40)]))
    plan = found._jdf.queryExecution().executedPlan().toString()
    filters = [line for line in plan.splitlines() if "Filter " in line]
    assert any("INSET" in line for line in filters) and any("UDF(" in line for line in filters)
    assert not any("split(lower(" in line for line in filters)
    # The model only sees what the comparison with the notices' terms has left.
    assert not any("INSET" in line and "UDF(" in line for line in filters)


def test_known_terms_are_those_of_the_vocabulary(spark):
    texts = [t for t in ODD_TEXTS if t is not None] + [
        "", "License", "of the\tof", "under the MIT license", "The GNU, GPL v3 -- or LATER",
        "license license version 2.0 of"]
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, text string")
    vocabulary = license_scan._vocabulary(license_scan._with_terms(license_scan._notices(spark)))
    full = {r["k"]: set(r["terms"]) & set(vocabulary)
            for r in license_scan._with_terms(rows).collect()}
    known = {r["k"]: set(r["terms"])
             for r in license_scan._with_known_terms(rows, vocabulary).collect()}
    assert known == full and {"mit license", "of the", "or later"} <= set().union(*known.values())


def test_wrapped_licenses_are_found_once(spark):
    gpl = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version."""
    bsd = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are
met:"""
    texts = [prose(k, 30) + "\n" + prose(k + 500, 30) for k in range(300)]
    texts[3] = gpl + "\n" + texts[3]
    texts[4] += "\n\n" + bsd + "\n" + prose(1, 9)
    texts[5] = gpl + "\nSPDX-License-Identifier: MIT\n" + bsd
    got = license_scan.scan(docs_of(spark, texts)).collect()
    assert sorted((r["doc_id"], r["paragraph"], r["family"]) for r in got) == [
        (3, 0, "gpl"), (4, 3, "bsd"), (5, 0, "gpl"), (5, 4, "mit"), (5, 5, "bsd")]
