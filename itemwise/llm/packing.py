"""Best-fit packing of tokenised documents into training sequences of a fixed length.

Documents are tokenised, closed with a separator and cut only where they exceed a whole
sequence. The pieces are then packed largest first, each into the fullest sequence that
still has room. Packing runs independently over groups of some thousand consecutive pieces: a
group wastes less than one sequence more than packing everything at once, and no task has to
see all pieces. Sequences are numbered in the order of the documents, so what stands together in
a mixed stream stays together.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemwise.operators.joins import checkpointed

CAPACITY = 2048
SEPARATOR = 0
PIECES_PER_GROUP = 8192
#: Texts are encoded together up to about this many characters; a longer one is encoded alone.
CHARS_AT_ONCE = 4_000_000

#: Latin letters beyond ASCII that normalising leaves whole, also in lower case.
_LETTERS = "".join(map(chr, range(0xC0, 0x180))).translate(dict.fromkeys(map(ord, "×÷İ")))
#: Such letters, then ASCII punctuation but for apostrophes and the first character of special
#: tokens. The two always give tokens of their own.
_PLAIN_WORD = (rf"^(?P<stem>[A-Za-z{_LETTERS}]+)"
               r"(?P<end>[!\"#$%&()*+,\-./:;=>?@\[\\\]^_`{|}~]*)$")
_STEM = re.compile(f"[a-z{_LETTERS}]+")


class WordTokenizer:
    """Token ids of texts, encoding each white-space separated word once.

    For lower-casing tokenizers that drop white space and split letters from punctuation, so
    that a word's ids do not depend on its neighbours. Ids are little-endian unsigned 32-bit
    integers. Words are known without their case and the punctuation after them. Once ``max_words``
    are known, they become the earlier ones, and of these only words that are met again are kept
    when that happens next.
    """

    def __init__(self, path: str, max_words: int = 150_000):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self._as_bytes = {ord(letter): as_bytes(letter)[0][0] for letter in _LETTERS}
        self._max_words = max_words
        self._known: dict[str, bytes] = {"": b""}
        self._earlier: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        split = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()))
        words = split.flatten().dictionary_encode()
        parts = pc.extract_regex(words.dictionary, _PLAIN_WORD)
        stems = pc.coalesce(pc.utf8_lower(pc.struct_field(parts, "stem")), words.dictionary)
        ends = pc.fill_null(pc.struct_field(parts, "end"), "")
        keys = pa.concat_arrays([stems, ends]).dictionary_encode()
        found = pa.array(self._ids_of(keys.dictionary.to_pylist()), pa.large_binary())
        found = found.take(keys.indices)
        ids = pc.binary_join_element_wise(found[:len(stems)], found[len(stems):],
                                          pa.scalar(b"", found.type)).take(words.indices)
        _, starts, raw = ids.buffers()
        cuts = np.frombuffer(starts, "i8")[split.offsets.to_numpy()].tolist()
        raw = memoryview(raw or b"")
        return [bytes(raw[a:b]) for a, b in zip(cuts, cuts[1:])]

    def _ids_of(self, words: list[str]) -> list[bytes]:
        """The ids of distinct words."""
        new = [word for word in words if word not in self._known]
        if new and len(self._known) + len(new) > self._max_words:
            self._earlier, self._known = self._known, {"": b""}
            new = words
        if new:
            earlier = self._earlier
            self._known.update((word, earlier[word]) for word in new if word in earlier)
            self._learn([word for word in new if word not in self._known])
        return [self._known[word] for word in words]

    def _learn(self, words: list[str]) -> None:
        """Encode new words: letters in lower case by the model alone, all others together."""
        known, other = self._known, []
        for word in words:
            if _STEM.fullmatch(word):  # as the model takes them, neither normalised nor split
                found = self._model.tokenize(word.translate(self._as_bytes))
                known[word] = array("I", [token.id for token in found]).tobytes()
            else:
                other.append(word)
        if other:
            known.update(self._encode_together(other))

    def _encode_together(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """Encode words as one text; each id belongs to the word it starts in."""
        found = self._tokenizer.encode(" ".join(words), add_special_tokens=False)
        starts = np.cumsum([0, *(len(word) + 1 for word in words)])
        cuts = np.searchsorted([start for start, _ in found.offsets], starts).tolist()
        raw = np.array(found.ids, "<u4").tobytes()
        return ((word, raw[4 * a:4 * b]) for word, a, b in zip(words, cuts, cuts[1:]))


def in_portions(texts: list[str]) -> Iterator[list[str]]:
    """The texts in order, in lists of about ``CHARS_AT_ONCE`` characters."""
    portion, size = [], 0
    for text in texts:
        if portion and size + len(text) > CHARS_AT_ONCE:
            yield portion
            portion, size = [], 0
        portion.append(text)
        size += len(text)
    if portion:
        yield portion


@cache
def _tokenizer(path: str) -> WordTokenizer:
    """One per Python worker, so known words are kept from batch to batch."""
    return WordTokenizer(path)


def in_stream_order(bins: list[int], rows: np.ndarray) -> np.ndarray:
    """Bins numbered anew by the row of the piece that opened each."""
    _, opened = np.unique(np.array(bins, "i8"), return_index=True)
    place = np.empty(len(opened), "i8")
    place[np.argsort(rows[opened], kind="stable")] = np.arange(len(opened))
    return place[bins]


class OpenBins:
    """Open bins by remaining capacity, in a segment tree over the capacities.

    A node counts the bins below it, so the tightest bin with enough room is found by one
    walk up and one down the tree.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._count = [0] * (2 * self._leaves)
        self._bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _add(self, room: int, change: int) -> None:
        node = room + self._leaves
        while node:
            self._count[node] += change
            node >>= 1

    def put(self, number: int, room: int) -> None:
        self._bins[room].append(number)
        self._add(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return ``(bin, room)`` of the tightest bin with room for ``length``."""
        node = length + self._leaves
        while not self._count[node]:
            while node & 1:  # a right child: everything to its right lies above
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node + (not self._count[2 * node])
        room = node - self._leaves
        self._add(room, -1)
        return self._bins[room].pop(), room


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Bin and offset of each length, packed in the given order."""
    bins, offsets, tree, opened = [], [], OpenBins(capacity), 0
    for length in lengths:
        found = tree.take(length)
        if found is None:
            found, opened = (opened, capacity), opened + 1
        number, room = found
        bins.append(number)
        offsets.append(capacity - room)
        tree.put(number, room - length)
    return bins, offsets


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY,
                 with_ids: bool = False, other: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` (and ``ids``) of every piece.

    ``other`` columns of ``docs`` are kept.
    """
    kind = "piece:int,start:long,length:long,ids_crc32:long" + ",ids:binary" * with_ids
    names = [part.split(":")[0] for part in kind.split(",")]
    close = np.array([SEPARATOR], "<u4").tobytes()

    @F.pandas_udf(f"array<struct<{kind}>>")
    def cut(texts: pd.Series) -> pd.Series:
        tokenizer, out = _tokenizer(tokenizer_path), []
        for portion in in_portions([t or "" for t in texts]):
            for ids in tokenizer.encode(portion):
                ids += close
                pieces = []
                for piece, start in enumerate(range(0, len(ids) // 4, capacity)):
                    own = ids[4 * start:4 * (start + capacity)]
                    values = (piece, start, len(own) // 4, zlib.crc32(own), own)
                    pieces.append(dict(zip(names, values)))
                out.append(pieces)
        return pd.Series(out)

    return docs.select("doc_id", *other, F.explode(cut("text")).alias("p")).select(
        "doc_id", *other, "p.*")


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY,
         with_ids: bool = False, order: tuple[str, ...] = ()) -> DataFrame:
    """Every piece with its ``sequence_id`` and ``offset``; sequences have no gaps.

    A null or empty text is a single separator. Repeated rows are packed each. ``with_ids``
    adds the token ids themselves. An empty table gives no rows. Sequences follow the order of the
    rows in ``docs``, as far as packing allows, or that of its columns ``order``. Files are not read
    in the order of their names, so rows of several files need such columns.
    """
    # Stored once: the number of pieces sets the groups, and the row numbers that deal pieces to
    # groups stay the same if a task runs again.
    pieces = token_pieces(docs, tokenizer_path, capacity, with_ids, order)
    if order:
        pieces = checkpointed(pieces).orderBy(*order, "piece").drop(*order)
    pieces = checkpointed(pieces.withColumn("_row", F.monotonically_increasing_id()))
    # Row numbers have the partition in their upper bits; one count for each closes the gaps.
    part = F.shiftright("_row", 33)
    counts = sorted(pieces.groupBy(part.alias("part")).count().collect())
    ends = np.cumsum([0, *(n for _, n in counts)]).tolist()
    starts = docs.sparkSession.createDataFrame(
        [(k, end) for (k, _), end in zip(counts, ends)], "_part long, _before long")
    per_group = -(-ends[-1] // (ends[-1] // PIECES_PER_GROUP + 1)) or 1

    def pack_group(group: pd.DataFrame) -> pd.DataFrame:
        # Pieces of one length come in a mixed order, or the last ones would be left together.
        mixed = group["_row"].to_numpy("u8") * np.uint64(0x9E3779B97F4A7C15)
        group = group.assign(_mixed=mixed).sort_values(["length", "_mixed"],
                                                       ascending=[False, True])
        bins, offsets = best_fit(group["length"].tolist(), capacity)
        first = int(group["_group"].iloc[0]) << 32
        return group.assign(sequence_id=in_stream_order(bins, group["_row"].to_numpy()) + first,
                            offset=np.array(offsets, "i8")).drop(
                                columns=["_row", "_group", "_mixed"])

    own = ", ".join(f"{f.name} {'string' if f.name == 'doc_id' else f.dataType.simpleString()}"
                    for f in pieces.schema if f.name != "_row")
    # Ids travel as text: pandas would turn a column of whole numbers with nulls into floats.
    kind = docs.schema["doc_id"].dataType
    number = F.col("_before") + F.col("_row").bitwiseAND(F.lit((1 << 33) - 1))
    dealt = (pieces.withColumn("doc_id", F.col("doc_id").cast("string"))
             .join(F.broadcast(starts), part == F.col("_part"))
             .withColumn("_row", number).drop("_part", "_before")
             .withColumn("_group", F.floor(F.col("_row") / per_group)))
    return dealt.groupBy("_group").applyInPandas(
        pack_group, f"{own}, sequence_id long, offset long").withColumn(
            "doc_id", F.col("doc_id").cast(kind))
