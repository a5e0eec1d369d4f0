"""Statistics of whole texts: sizes, symbols and repetition."""

from __future__ import annotations

import numpy as np

from strata.llm.flat import SpanHasher, Texts, mix, owners, per_text

WINDOW = 3
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
DIGITS = np.isin(np.arange(256), list(b"0123456789"))
CAPITALS = np.isin(np.arange(256), list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
STOPS = np.isin(np.arange(256), list(b".,;:!?"))
# A byte that begins a character; the others continue one.
BEGINS = (np.arange(256) & 0xC0) != 0x80


def _in_text(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Hashes that only agree within one text."""
    return mix(hashes + mix(text.astype(np.uint64) + np.uint64(1)))


def text_measures(texts: Texts) -> dict[str, np.ndarray]:
    """Counts for every text, each an array of longs.

    n_words; word_chars, the characters in words; n_symbols; n_dup_lines, lines
    with a word that equal an earlier line; n_repeat_words, words inside
    three-word windows that the text holds twice or more; n_distinct_words; and
    n_lines, n_digits, n_capitals, n_stops.
    """
    starts, ends, bounds = texts.words()
    hashes, owner = SpanHasher(texts.data)(starts, ends), owners(bounds)
    begun = np.concatenate([[0], np.cumsum(BEGINS[texts.data])])

    line_starts, line_ends, line_bounds = texts.lines()
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_owner = owners(line_bounds)[filled]
    keys = _in_text(SpanHasher(texts.data)(line_starts[filled], line_ends[filled]), line_owner)
    first = np.unique(keys, return_index=True)[1]
    count = lambda owner: np.bincount(owner, minlength=texts.size)

    at = np.arange(max(0, len(hashes) - WINDOW + 1))
    at = at[owner[at] == owner[at + WINDOW - 1]]
    _, same, many = np.unique(_in_text(SpanHasher(hashes)(at, at + WINDOW), owner[at]),
                              return_inverse=True, return_counts=True)
    repeated = np.zeros(len(hashes), bool)
    for step in range(WINDOW):
        repeated[at[many[same] > 1] + step] = True

    chars = lambda table: per_text(table[texts.data], texts.bounds)
    return {
        "n_words": np.diff(bounds), "word_chars": per_text(begun[ends] - begun[starts], bounds),
        "n_symbols": chars(SYMBOLS), "n_dup_lines": count(line_owner) - count(line_owner[first]),
        "n_repeat_words": per_text(repeated, bounds),
        "n_distinct_words": count(owner[np.unique(_in_text(hashes, owner), return_index=True)[1]]),
        "n_lines": np.diff(line_bounds), "n_digits": chars(DIGITS), "n_capitals": chars(CAPITALS),
        "n_stops": chars(STOPS),
    }
