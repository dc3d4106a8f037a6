"""Counts and ratios that describe how a text is written.

Words are runs of characters other than the six ASCII white-space characters.
All figures cover the whole text; a null text counts as an empty one.
"""

from __future__ import annotations

import numpy as np

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\r\x0b\f"
WINDOW = 8

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

#: The columns of ``features``, in order.
FEATURES = [
    "log_words", "word_length", "symbol_share", "duplicate_line_share", "repeated_word_share",
    "distinct_word_share", "doubled_word_share", "upper_share", "digit_share",
    "punctuation_share", "words_per_line", "exclamation_share",
]


def repeated_words(ids: np.ndarray, window: int = WINDOW) -> int:
    """Words covered by a ``window``-word sequence that occurs at least twice.

    ``window`` is a power of two. Sequences are ranked by doubling: equal ranks of
    two neighbouring halves mean equal sequences, so the count is exact.
    """
    n = len(ids)
    if n <= window:
        return 0
    ranks, half = ids, 1
    while half < window:
        pairs = ranks[:-half] * n + ranks[half:]
        _, ranks, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        if len(counts) == len(pairs):
            return 0
        half *= 2
    starts = np.flatnonzero(counts[ranks] > 1)
    edges = np.zeros(n + 1, dtype=np.int64)
    edges[starts] += 1
    edges[starts + window] -= 1
    return int(np.count_nonzero(np.cumsum(edges) > 0))


def measure(text: str | None) -> tuple[list[int], list[float]]:
    """``COUNTS`` and ``FEATURES`` of one text."""
    text = text or ""
    words = text.encode("utf-8", "replace").split()
    seen: dict[bytes, int] = {}
    ids = np.array([seen.setdefault(w, len(seen)) for w in words], dtype=np.int64)
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    n, n_lines = len(words), len(lines)
    word_chars = len(text) - sum(map(text.count, WHITE_SPACE))
    symbols = sum(map(text.count, SYMBOLS))
    dup_lines = n_lines - len(set(lines))
    repeats = repeated_words(ids)

    codes = np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32)
    upper = np.count_nonzero((codes - 65 < 26) | (codes - 192 < 31))
    digits = np.count_nonzero(codes - 48 < 10)
    marks = np.count_nonzero((codes - 33 < 15) | (codes - 58 < 7))
    chars, count = max(word_chars, 1), max(n, 1)
    features = [
        np.log1p(n), word_chars / count, symbols / chars, dup_lines / max(n_lines, 1),
        repeats / count, len(seen) / count,
        float(np.count_nonzero(ids[1:] == ids[:-1])) / count, upper / chars, digits / chars,
        marks / chars, n / max(n_lines, 1), text.count("!") / chars,
    ]
    return [n, word_chars, symbols, dup_lines, repeats], features
