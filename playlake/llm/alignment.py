"""Batched Smith-Waterman local alignment of word sequences."""

from collections.abc import Sequence

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1


def align_locally(
    queries: Sequence[np.ndarray], passages: Sequence[np.ndarray]
) -> tuple[np.ndarray, ...]:
    """Return each query-passage pair's best alignment score, with its start and end offsets in the passage.

    Ties are broken by earliest end, then by shortest span.
    """
    # Use different pad values so that padding never matches.
    query_words = _pad_sequences(queries, -1)
    passage_words = _pad_sequences(passages, -2)
    # Each cell packs `score * score_scale + start column`, so a single maximum selects both.
    score_scale = passage_words.shape[1] + 1
    zero_score_row = np.arange(score_scale, dtype=np.int32)
    gap_penalties = zero_score_row * (GAP * score_scale)
    row = best = np.tile(zero_score_row, (len(queries), 1))
    for words in query_words.T:
        diagonal = row[:, :-1] + np.where(
            passage_words == words[:, None],
            np.int32(MATCH * score_scale),
            MISMATCH * score_scale,
        )
        row = np.maximum(row + GAP * score_scale, zero_score_row)
        np.maximum(row[:, 1:], diagonal, out=row[:, 1:])
        row = np.maximum.accumulate(row - gap_penalties, axis=1) + gap_penalties
        best = np.maximum(best, row)
    ends = np.argmax(best // score_scale, axis=1)
    scores, starts = np.divmod(best[np.arange(len(queries)), ends], score_scale)
    return scores, starts, ends


def _pad_sequences(sequences: Sequence[np.ndarray], pad_value: int) -> np.ndarray:
    lengths = np.array(list(map(len, sequences)))
    matrix = np.full((len(sequences), lengths.max()), pad_value, np.int64)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = np.concatenate(sequences)
    return matrix
