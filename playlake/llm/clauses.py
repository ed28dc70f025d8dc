"""Split classified words into clauses and map the relevant punctuation to grammar symbols."""

from collections.abc import Iterator
from functools import reduce

import numpy as np

from playlake.llm.abuse_grammar import (
    PAUSE,
    QUOTE,
    REPORTER,
    SPEAKER,
    TRIGGERS,
    UNQUOTE,
)
from playlake.llm.arrays import concat_ranges
from playlake.llm.words import Words

_CLAUSE_TERMINATORS = ".!?;\n"
_PAUSE_PUNCTUATION = ",:"
_QUOTATION_MARKS = '"“”„«»'

# A quotation is attributed to someone else if a reporting verb occurs within this many words on the same line.
_ATTRIBUTION_WINDOW = 3


def clauses_with_triggers(
    words: Words, classes: np.ndarray
) -> Iterator[tuple[int, list[int], list[int]]]:
    """Yield (text index, symbols, word indices) for each clause that contains a trigger word.

    A punctuation symbol takes the index of the word it precedes.
    """
    triggers = np.flatnonzero(np.isin(classes, TRIGGERS))
    if not len(triggers):
        return
    boundaries = np.union1d(
        words.bounds,
        np.searchsorted(
            words.starts, _find_char_offsets(_CLAUSE_TERMINATORS, words.data)
        ),
    )
    end_indices = np.unique(np.searchsorted(boundaries, triggers, "right"))
    starts = boundaries[end_indices - 1]
    ends = boundaries[end_indices]
    clause_words = concat_ranges(starts, ends - starts)

    after_pause = np.isin(
        clause_words,
        np.searchsorted(
            words.starts, _find_char_offsets(_PAUSE_PUNCTUATION, words.data)
        ),
    )
    is_quoted = np.isin(clause_words, _attributed_words(words, classes))
    # A quotation spanning several clauses is reopened in each one.
    prev_quoted = np.roll(is_quoted, 1) & ~np.isin(clause_words, starts)
    symbol_mask = np.column_stack(
        [
            after_pause,
            is_quoted & ~prev_quoted,
            prev_quoted & ~is_quoted,
            np.ones_like(after_pause),
        ]
    )
    symbols = np.column_stack(
        np.broadcast_arrays(PAUSE, QUOTE, UNQUOTE, classes[clause_words])
    )[symbol_mask]
    word_indices = np.repeat(clause_words, symbol_mask.sum(axis=1))

    text_indices = np.searchsorted(words.bounds, starts, "right") - 1
    for text_index, start, end in zip(
        text_indices.tolist(), *np.searchsorted(word_indices, [starts, ends]).tolist()
    ):
        yield text_index, symbols[start:end].tolist(), word_indices[start:end].tolist()


def _attributed_words(words: Words, classes: np.ndarray) -> np.ndarray:
    """Return the indices of words in quotations attributed to someone else.

    Quotation marks are paired within each line, and an unmatched mark is ignored.
    """
    quotes = _find_char_offsets(_QUOTATION_MARKS, words.data)
    newlines = np.append(-1, _find_char_offsets("\n", words.data))
    lines = np.searchsorted(newlines, quotes)
    is_opening = (np.arange(len(quotes)) - np.searchsorted(lines, lines)) % 2 == 0
    opening = np.flatnonzero(is_opening[:-1] & (lines[:-1] == lines[1:]))
    boundaries = (
        newlines[lines[opening] - 1],
        quotes[opening],
        quotes[opening + 1],
        newlines[lines[opening]],
    )
    line_start, start, end, line_end = np.searchsorted(words.starts, boundaries)

    verbs = np.flatnonzero(classes == REPORTER)
    verbs = verbs[(classes[verbs - 1] != SPEAKER) | np.isin(verbs, words.bounds)]

    def has_verb(low: np.ndarray, high: np.ndarray) -> np.ndarray:
        return np.searchsorted(verbs, np.maximum(low, line_start)) < np.searchsorted(
            verbs, np.minimum(high, line_end)
        )

    is_attributed = has_verb(start - _ATTRIBUTION_WINDOW, start) | has_verb(
        end, end + _ATTRIBUTION_WINDOW
    )
    return concat_ranges(start[is_attributed], (end - start)[is_attributed])


def _find_char_offsets(chars: str, data: np.ndarray) -> np.ndarray:
    """Return the sorted byte offsets at which any of `chars` occurs in padded UTF-8 `data`."""
    patterns = [char.encode() for char in chars]
    candidates = np.flatnonzero(
        reduce(
            np.logical_or,
            (data == lead_byte for lead_byte in {pattern[0] for pattern in patterns}),
        )
    )
    matches = [
        (data[candidates[:, None] + np.arange(len(pattern))] == list(pattern)).all(
            axis=1
        )
        for pattern in patterns
    ]
    return candidates[np.any(matches, axis=0)]
