"""Smith-Waterman local alignment of two sequences of word hashes."""

from __future__ import annotations

import numpy as np

MATCH_SCORE = 2
MISMATCH_SCORE = -1
GAP_SCORE = -1


def find_best_alignment(query: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment score and its end offsets in ``query`` and ``passage``.

    Ties resolve to the first occurrence. Each row of the score matrix is vectorized: with a
    linear gap penalty, the gaps along a row reduce to a cumulative maximum.
    """
    pair_scores = np.where(
        query[:, None] == passage, np.int32(MATCH_SCORE), np.int32(MISMATCH_SCORE)
    )
    gap_scores = GAP_SCORE * np.arange(len(passage) + 1, dtype=np.int32)
    score_matrix = np.zeros((len(query) + 1, len(passage) + 1), np.int32)
    for prev_row, row, row_pair_scores in zip(
        score_matrix, score_matrix[1:], pair_scores
    ):
        np.maximum(
            prev_row[:-1] + row_pair_scores, prev_row[1:] + GAP_SCORE, out=row[1:]
        )
        np.maximum(np.maximum.accumulate(row - gap_scores) + gap_scores, 0, out=row)
    query_end, passage_end = divmod(int(score_matrix.argmax()), score_matrix.shape[1])
    return int(score_matrix[query_end, passage_end]), query_end, passage_end


def find_alignment_start(
    query: np.ndarray, passage: np.ndarray, query_end: int, passage_end: int
) -> int:
    """Return the start offset in ``passage`` of the best alignment, given its end offsets."""
    return (
        passage_end
        - find_best_alignment(query[:query_end][::-1], passage[:passage_end][::-1])[2]
    )
