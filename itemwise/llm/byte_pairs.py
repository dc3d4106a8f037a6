"""Byte-level BPE: texts to token ids and back, by speculation and verification.

Merging letters pair by pair is slow. The longest tokens that fit a word from left to right are
mostly what merging would give, and this is cheap to verify: a row of tokens is right exactly if
merging would keep every two neighbours apart. All neighbours of all new words are tested
together in numpy; only words with a failing pair are merged step by step.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

#: Words that a Python worker remembers.
MAX_WORDS = 400_000
TEXTS_AT_ONCE = 200
#: Words of more bytes are merged with a queue.
LONG_WORD = 200

#: How byte-level BPE splits texts into words.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: The same for texts of Latin letters, where plain ranges do and are faster.
_L, _N, _S = "A-Za-zªµºÀ-ÖØ-öø-ɏ", "0-9²³¹¼-¾", r" \t-\r\x85\xa0"
LATIN_WORDS = re.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{_L}]+| ?[{_N}]+| ?[^{_S}{_L}{_N}]+|[{_S}]+(?![^{_S}])|[{_S}]+")
_BEYOND_LATIN = re.compile("[^\0-ɏ]")
#: Beyond these, characters were added to Unicode over time and libraries differ on their kind.
_LATER = re.compile("[^\0-ԯ‐-‧‰-⁞　-〟ぁ-ゔ一-龥가-힣]")
_NEVER = 1 << 40


def settled(text: str) -> bool:
    """Whether every character has had its kind since Unicode 3.2."""
    category = unicodedata.ucd_3_2_0.category
    return all(category(c) not in ("Cn", "Co") for c in set(_LATER.findall(text)))


def byte_letters() -> dict[str, int]:
    """The letters that tokenizer files write for bytes: printable ones stand for themselves."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class BytePairTokenizer:
    """Encodes and decodes like the tokenizer file at ``path``, remembering words.

    Added tokens in a text become their own ids, as usual for these files. When ``max_words`` are
    known, those that the texts at hand don't use are forgotten.
    """

    def __init__(self, path: str, max_words: int = MAX_WORDS):
        from tokenizers.pre_tokenizers import ByteLevel

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        if spec["model"]["type"] != "BPE" or spec["pre_tokenizer"]["type"] != "ByteLevel":
            raise ValueError(f"{path} is not a byte-level BPE tokenizer")
        letters = byte_letters()
        ids = {bytes(letters[c] for c in word): k for word, k in spec["model"]["vocab"].items()
               if all(c in letters for c in word)}
        self._added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = [b""] * (1 + max(*ids.values(), *self._added.values()))
        for token, k in (ids | {t.encode(): k for t, k in self._added.items()}).items():
            self.tokens[k] = token
        self._special = re.compile("(" + "|".join(map(re.escape, self._added)) + ")") \
            if self._added else None
        self._bytes = [ids[bytes([b])] for b in range(256)]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        pairs = [tuple(ids[bytes(letters[c] for c in part)] for part in m) for m in merges]
        self._order = {pair: rank for rank, pair in enumerate(pairs)}
        self._made = [ids[self.tokens[a] + self.tokens[b]] for a, b in pairs]
        left, right = np.array(pairs, "i8").reshape(-1, 2).T
        made = np.array(self._made, "i8")
        keys = left << 32 | right
        order = np.argsort(keys)
        self._keys, self._ranks = keys[order], order
        # How each token came about; single bytes are older than any merge.
        self._rank = np.full(len(self.tokens), -1)
        self._left, self._right = np.zeros((2, len(self.tokens)), "i8")
        self._rank[made], self._left[made], self._right[made] = np.arange(len(made)), left, right
        # Tokens that merging their own letters doesn't give are never proposed.
        whole = self.kept_apart(left, right, 2 * np.arange(len(made)))
        usable = {*self._bytes, *made[whole].tolist()}
        self._ids = {token: k for token, k in ids.items() if k in usable}
        # Length of the longest token by its first four letters.
        self._longest: dict[bytes, int] = {}
        for token in self._ids:
            if len(token) > 3:
                self._longest[token[:4]] = max(len(token), self._longest.get(token[:4], 4))
        self._max_words = max_words
        self._known: dict[str, bytes] = {}
        self._library_split = ByteLevel(add_prefix_space=False).pre_tokenize_str

    def kept_apart(self, a: np.ndarray, b: np.ndarray, until=_NEVER) -> np.ndarray:
        """Whether merging the letters of ``a`` then ``b`` never joins them across the border.

        Goes back in time: at each step the border lies between the last part of ``a`` and the
        first of ``b``, which last until one of them was merged into a larger part. They
        would have joined if their own merge comes before that. Times are twice the
        rank, plus one for merges right of the border, as equal merges run from left to right.
        ``until`` ends the time looked at.
        """
        apart = np.ones(len(a), bool)
        at, until = np.arange(len(a)), np.broadcast_to(until, len(a)).astype("i8")
        while len(at):
            key = a << 32 | b
            found = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
            joined = (self._keys[found] == key) & (2 * self._ranks[found] < until)
            apart[at[joined]] = False
            age_a, age_b = self._rank[a], self._rank[b]
            going = ~joined & (np.maximum(age_a, age_b) >= 0)
            back_a = age_a > age_b
            until = np.where(back_a, 2 * age_a, 2 * age_b + 1)[going]
            a, b = (np.where(back_a, self._right[a], a)[going],
                    np.where(back_a, b, self._left[b])[going])
            at = at[going]
        return apart

    def longest_match(self, word: bytes) -> list[int]:
        """The longest usable tokens from left to right."""
        find, longest, out, start, size = self._ids.get, self._longest.get, [], 0, len(word)
        while start < size:
            end = min(start + longest(word[start:start + 4], 3), size)
            while (token := find(word[start:end])) is None:
                end -= 1
            out.append(token)
            start = end
        return out

    def merge(self, word: bytes) -> list[int]:
        """Join neighbours step by step, always the earliest merge, leftmost first."""
        parts, find = [self._bytes[b] for b in word], self._order.get
        if len(parts) > LONG_WORD:
            return self._merge_long(parts)
        ranks = [find(pair, _NEVER) for pair in zip(parts, parts[1:])]
        while ranks and (rank := min(ranks)) < _NEVER:
            k = ranks.index(rank)
            parts[k:k + 2] = [self._made[rank]]
            del ranks[k]
            if k:
                ranks[k - 1] = find((parts[k - 1], parts[k]), _NEVER)
            if k < len(ranks):
                ranks[k] = find((parts[k], parts[k + 1]), _NEVER)
        return parts

    def _merge_long(self, parts: list[int]) -> list[int]:
        """The same with a queue, whose work hardly grows with the number of parts."""
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        find = self._order.get
        waiting = [(find(pair), k, pair) for k, pair in enumerate(zip(parts, parts[1:]))
                   if pair in self._order]
        heapq.heapify(waiting)
        while waiting:
            rank, k, pair = heapq.heappop(waiting)
            second = after[k]
            if second >= len(parts) or (parts[k], parts[second]) != pair:
                continue  # one of the two has been joined to something else
            parts[k], parts[second] = self._made[rank], -1
            after[k] = after[second]
            if after[k] < len(parts):
                before[after[k]] = k
            for first in (before[k], k):
                if first >= 0 and after[first] < len(parts):
                    new = (parts[first], parts[after[first]])
                    if new in self._order:
                        heapq.heappush(waiting, (find(new), first, new))
        return [part for part in parts if part >= 0]

    def _learn(self, words: list[str]) -> None:
        raw = [word.encode("utf-8", "replace") for word in words]
        proposed = [self.longest_match(word) for word in raw]
        counts = np.array([len(ids) for ids in proposed])
        flat = np.fromiter((k for ids in proposed for k in ids), "i8", counts.sum())
        owner = np.repeat(np.arange(len(words)), counts)
        inner = np.flatnonzero(owner[:-1] == owner[1:])
        wrong = owner[inner[~self.kept_apart(flat[inner], flat[inner + 1])]]
        packed, ends = flat.astype("<i4").tobytes(), (4 * np.cumsum(counts)).tolist()
        self._known.update(zip(words, (packed[a:b] for a, b in zip([0, *ends], ends))))
        for k in np.unique(wrong).tolist():
            self._known[words[k]] = np.array(self.merge(raw[k]), "<i4").tobytes()

    def _words(self, text: str) -> list[str]:
        if not _BEYOND_LATIN.search(text):
            return LATIN_WORDS.findall(text)
        if settled(text):
            return WORDS.findall(text)
        return [text[a:b] for _, (a, b) in self._library_split(text)]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        split = []
        for text in texts:
            pieces = self._special.split(text) if self._special else [text]
            split.append([pieces[0] and self._words(pieces[0]) or []])
            for special, piece in zip(pieces[1::2], pieces[2::2]):
                split[-1] += [special, self._words(piece)]
        distinct = set().union(*(part for parts in split for part in parts[::2]))
        new = [word for word in distinct if word not in self._known]
        if len(self._known) + len(new) > self._max_words:
            self._known = {word: self._known[word] for word in distinct if word in self._known}
        if new:
            self._learn(new)
        out = []
        for parts in split:
            ids = b"".join(map(self._known.__getitem__, parts[0]))
            for special, words in zip(parts[1::2], parts[2::2]):
                ids += self._added[special].to_bytes(4, "little") \
                    + b"".join(map(self._known.__getitem__, words))
            out.append(np.frombuffer(ids, "<i4"))
        return out

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist())).decode("utf-8", "replace")


@cache
def _tokenizer(path: str) -> BytePairTokenizer:
    """One per Python worker, so known words are kept from batch to batch."""
    return BytePairTokenizer(path)


def encode_documents(docs: DataFrame, path: str, with_text: bool = False) -> DataFrame:
    """``doc_id, ids`` of every whole text, for the byte-level BPE tokenizer file at ``path``.

    ``with_text`` adds the text that the ids ``decoded`` to. Null and empty texts give no ids.
    Repeated rows are encoded each; an empty table gives no rows. Other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(path)
        for batch in batches:
            # Small batches go out, so that no task holds the ids of many texts.
            for k in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(k, TEXTS_AT_ONCE)
                ids = tokenizer.encode([t or "" for t in part.column("text").to_pylist()])
                ends = np.cumsum([0, *map(len, ids)]).astype("i4")
                columns = [part.column("doc_id"),
                           pa.ListArray.from_arrays(ends, pa.array(np.concatenate(ids)))]
                if with_text:
                    columns.append(pa.array(map(tokenizer.decode, ids), pa.string()))
                yield pa.record_batch(columns, names=["doc_id", "ids", "decoded"][:len(columns)])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {kind}, ids array<int>" + ", decoded string" * with_text)
