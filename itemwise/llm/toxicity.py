"""Toxicity by multiple-instance learning: documents are labelled, sentences are scored.

A document is toxic if any of its sentences is. Each sentence gets a probability from its
words; a document's is the noisy-or ``1 - prod(1 - p)`` of its sentences. Fitting the words'
weights to document labels therefore also tells which sentences offend.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemwise.llm.labelled import held_out, training_texts
from itemwise.operators.joins import checkpointed

MAX_TRAINING_DOCS = 12_000
MIN_FORM_DOCS = 5
#: A form gets a weight if toxic documents hold it this many times as often as all do.
MIN_LIFT = 3
STEMS = (4, 5, 6)
TOXIC_FROM = 0.5

_SENTENCE = re.compile(r"[^.!?\n]+")
_WORD = re.compile(r"[^\W_]+")


def sentence_words(text: str | None) -> list[set[str]]:
    """The distinct lower-cased words of each sentence that has any."""
    found = (set(_WORD.findall(s)) for s in _SENTENCE.findall((text or "").lower()))
    return [words for words in found if words]


def word_forms(word: str) -> list[str]:
    """What a word is known by: the whole word and the stems it may start with."""
    return [word, *(word[:n] + "-" for n in STEMS if len(word) >= n)]


class WordWeights(dict):
    """The summed weight of each word's forms, worked out when a word is first met."""

    def __init__(self, weights: dict[str, float], max_words: int = 400_000):
        super().__init__()
        self._weights, self._max_words = weights, max_words

    def __missing__(self, word: str) -> float:
        if len(self) >= self._max_words:
            self.clear()
        self[word] = value = sum(self._weights.get(form, 0.0) for form in word_forms(word))
        return value


class ToxicityModel:
    """A weight per word form, and the log-odds of a sentence without known words."""

    def __init__(self, bias: float, weights: dict[str, float]):
        self.bias, self.weights = bias, weights
        self._by_word = WordWeights(weights)

    def __reduce__(self):
        return ToxicityModel, (self.bias, self.weights)

    def sentence_odds(self, sentences: list[set[str]]) -> np.ndarray:
        weight = self._by_word.__getitem__
        # fsum: the same total whatever order a set yields its words in
        return np.array([math.fsum(map(weight, words)) for words in sentences]) + self.bias

    def score(self, text: str | None) -> float:
        """Noisy-or over the sentences; a text without words scores 0."""
        sentences = sentence_words(text)
        if not sentences:
            return 0.0
        return float(-np.expm1(-np.logaddexp(0, self.sentence_odds(sentences)).sum()))


def fit_noisy_or(words: np.ndarray, sentence: np.ndarray, doc: np.ndarray, y: np.ndarray,
                 n_words: int, steps: int = 250, rate: float = 0.1,
                 decay: float = 1e-5) -> tuple[float, np.ndarray]:
    """Bias and word weights that minimise the log loss of the documents' noisy-or.

    ``words`` and ``sentence`` pair each word with its sentence, ``doc`` gives each
    sentence's document and ``y`` each document's label. Full-batch Adam.
    """
    theta = np.zeros(n_words + 1)
    theta[-1] = -9.0  # long clean documents have many sentences
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        odds = theta[-1] + np.bincount(sentence, theta[words], minlength=len(doc))
        hazard = np.bincount(doc, np.logaddexp(0, odds), minlength=len(y))
        p = 1 / (1 + np.exp(-odds))
        pull = np.where(y > 0, -1 / np.expm1(np.clip(hazard, 1e-9, 500)), 1.0)
        slope = p * pull[doc] / len(y)
        grad = np.append(np.bincount(words, slope[sentence], minlength=n_words), slope.sum())
        grad[:-1] += decay * theta[:-1]
        first = 0.9 * first + 0.1 * grad
        second = 0.99 * second + 0.01 * grad * grad
        theta -= rate * (first / (1 - 0.9 ** step)) / (
            np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return float(theta[-1]), theta[:-1]


def fit_toxicity(docs: DataFrame, labels: DataFrame,
                 max_docs: int = MAX_TRAINING_DOCS) -> ToxicityModel:
    """Learn from ``labels.toxic`` of at most ``max_docs`` documents that are not held out.

    Only word forms found in ``MIN_FORM_DOCS`` of them, and mostly in toxic ones, get a
    weight. Without toxic examples every document scores close to 0.
    """
    sample = checkpointed(training_texts(docs, labels, "toxic", max_docs))

    def count_forms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, toxic = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"]):
                forms = {f for words in sentence_words(text) for w in words for f in word_forms(w)}
                total.update(forms)
                if label > 0:
                    toxic.update(forms)
        yield pd.DataFrame([(form, n, toxic[form]) for form, n in total.items()],
                           columns=["form", "n", "toxic"])

    share = sample.agg(F.avg((F.col("label") > 0).cast("int"))).first()[0] or 0.0
    counted = (sample.mapInPandas(count_forms, "form string, n long, toxic long")
               .groupBy("form").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic")))
    telling = counted.where((F.col("n") >= MIN_FORM_DOCS)
                            & (F.col("toxic") >= min(MIN_LIFT * share, 0.9) * F.col("n")))
    index = {form: k for k, form in enumerate(telling.orderBy("form").toPandas()["form"])}

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, label in zip(batch["text"], batch["label"]):
                known = [sorted(index[form] for w in words for form in word_forms(w)
                                if form in index) for words in sentence_words(text)]
                rows.append((int(label > 0), np.array([len(s) for s in known], "i4").tobytes(),
                             np.array([w for s in known for w in s], "i4").tobytes()))
            yield pd.DataFrame(rows, columns=["label", "sizes", "words"])

    rows = (sample.mapInPandas(encode, "label int, sizes binary, words binary")
            .orderBy("label", "words", "sizes").toPandas())
    y = rows["label"].to_numpy()
    if not len(y) or not y.any():
        return ToxicityModel(-12.0, {})
    sizes = [np.frombuffer(s, "i4") for s in rows["sizes"]]
    doc = np.repeat(np.arange(len(y)), [len(s) for s in sizes])
    per_sentence = np.concatenate(sizes)
    words = np.concatenate([np.frombuffer(w, "i4") for w in rows["words"]])
    bias, weights = fit_noisy_or(words, np.repeat(np.arange(len(doc)), per_sentence), doc, y,
                                 len(index))
    return ToxicityModel(bias, dict(zip(index, weights.tolist())))


def _scorer(model: ToxicityModel):
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype=float)

    return score


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document.

    Null, empty and wordless texts score 0; repeated rows score alike.
    """
    score = _scorer(fit_toxicity(docs, labels))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int")))


def keep_civil(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are not toxic, with all their columns."""
    return docs.where(_scorer(fit_toxicity(docs, labels))(docs["text"]) < TOXIC_FROM)


def offending_sentences(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, sentence, score`` of every sentence that is toxic by itself."""
    @F.pandas_udf("array<struct<sentence:string,score:double>>")
    def find(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            sentences = _SENTENCE.findall(text or "")
            odds = model.sentence_odds([set(_WORD.findall(s.lower())) for s in sentences])
            scores = 1 / (1 + np.exp(-odds))
            out.append([{"sentence": s.strip(), "score": float(p)}
                        for s, p in zip(sentences, scores) if p >= TOXIC_FROM])
        return pd.Series(out)

    return docs.select("doc_id", F.explode(find("text")).alias("s")).select("doc_id", "s.*")
