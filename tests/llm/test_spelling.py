"""Spelling variants against brute force, on made-up words."""

import random
from collections import Counter

import pytest

from itemwise.llm import spelling


def one_edit_apart(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:k] + a[k + 1:] == b for k in range(len(a)))


def test_variants_equal_brute_force(spark):
    rng = random.Random(4)
    words = ["".join(rng.choice("abé") for _ in range(rng.randrange(4, 9))) for _ in range(250)]
    words += ["aaaaa", "aaaaaa", "aaaaaaa", "ÉCOLE", "École", "x" * 300, "x" * 301]
    texts = [" ".join(rng.choice(words) + rng.choice([",", "", "9", " ×"]) for _ in range(60))
             for _ in range(60)] + [None, "", " \n", "x" * 300 + " " + "x" * 301 + " " + "X" * 300] * 3
    texts += ["granate " * 20 + "granat " * 8 + "grana " * 3]  # a form with a form of its own
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    counts = Counter()
    letters = set("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ") | {
        chr(c) for c in range(0xC0, 0x100)}
    for text in texts:
        plain = "".join(c if c in letters else " " for c in text or "")
        counts.update("".join(c.lower() if c < "\x80" else c for c in w) for w in plain.split())
    n = {w: k for w, k in counts.items() if len(w) >= 5 and k >= 3}
    near = {w: [v for v in n if one_edit_apart(w, v)] for w in n}
    form = {}
    for w, others in near.items():
        if others and n[best := min(others, key=lambda v: (-n[v], v))] >= 2 * n[w]:
            form[w] = best

    def root(w):
        return root(form[w]) if w in form else w

    found = {tuple(r) for r in spelling.spelling_variants(docs).collect()}
    assert found == {(w, form.get(w), root(w), k, len(near[w]), n.get(form.get(w)))
                     for w, k in n.items()}
    assert form and any(root(w) != f for w, f in form.items())


@pytest.mark.parametrize("texts", [[], [None, ""], ["one two", "three"]])
def test_nothing_to_group(spark, texts):
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert spelling.spelling_variants(docs).count() == 0


def test_words_one_edit_apart_share_a_signature():
    rng = random.Random(9)
    for _ in range(400):
        word = "".join(rng.choice("abcé") for _ in range(rng.randrange(1, 14)))
        k = rng.randrange(len(word))
        for other in (word[:k] + word[k + 1:] or "b", word[:k] + "d" + word[k + 1:]):
            a, b = spelling.signatures([word, other])
            assert set(a) & set(b), (word, other)
