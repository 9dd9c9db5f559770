"""Byte-pair encoding (BPE) expressed as a constraint on adjacent pieces.

A sequence of pieces is the BPE output if and only if every adjacent pair, encoded on its own, yields
the same two pieces (cf. Berglund and van der Merwe, 2023). With this constraint on its transitions,
a Viterbi search has exactly one complete path, which is the byte-pair encoding.
"""

import math
from collections.abc import Mapping
from itertools import pairwise

import numpy as np
import pandas as pd

from lotline.llm.hashing import GOLDEN

_MEMO_BITS = 20


class MergeOrder:
    """The BPE merge history of each piece in a ``{piece: (id, score)}`` vocabulary.

    Merges apply by highest score, leftmost on ties. ``reachable`` holds the pieces that merging can produce.
    """

    def __init__(self, vocab: Mapping[str, tuple[int, float]]):
        self.reachable = {}
        # The first state and the last id are sentinels for an out-of-vocabulary character, which never merges.
        states = [(-1, -1, -math.inf)]
        self.first_state = np.zeros(
            max(piece_id for piece_id, _ in vocab.values()) + 2, np.int64
        )
        for piece, (piece_id, _) in vocab.items():
            if history := _trace_merges(piece, vocab):
                self.reachable[piece], self.first_state[piece_id] = piece_id, len(
                    states
                )
                states += history
        self.left, self.right, self.next_score = map(
            np.array, zip(*states, strict=True)
        )

        merges = {
            vocab[piece[:split]][0] << 32 | vocab[piece[split:]][0]: score
            for piece, (_, score) in vocab.items()
            for split in range(1, len(piece))
            if piece[:split] in vocab and piece[split:] in vocab
        }
        self.joins = pd.Index(list(merges), np.int64)
        self.join_scores = np.array([*merges.values(), -math.inf])
        self._memo = None

    def stay_apart(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return whether each id pair's concatenated text encodes to the same two ids. Recent results are cached."""
        if self._memo is None:
            self._memo = np.full(1 << _MEMO_BITS, -1)
        keys = (left_ids.astype(np.int64) + 1) << 30 | right_ids + 1
        slots = keys.view(np.uint64) * GOLDEN >> 64 - _MEMO_BITS
        entries = self._memo[slots.view(np.int64)]
        misses = np.flatnonzero(entries >> 1 != keys)
        self._memo[slots[misses]] = entries[misses] = keys[misses] << 1 | self._replay(
            left_ids[misses], right_ids[misses]
        )
        return entries & 1 == 1

    def _replay(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Replay both pieces' merge histories and return True where no cross-boundary merge takes precedence."""
        is_valid_pair = np.zeros(len(left_ids), bool)
        rows = np.arange(len(left_ids))
        left_state = self.first_state[left_ids]
        right_state = self.first_state[right_ids]
        while len(rows):
            cross_score = self.join_scores[
                self.joins.get_indexer(
                    self.right[left_state] << 32 | self.left[right_state]
                )
            ]
            left_score = self.next_score[left_state]
            right_score = self.next_score[right_state]
            no_cross_merge = (cross_score <= left_score) | (cross_score < right_score)
            is_complete = np.maximum(left_score, right_score) == -math.inf
            is_valid_pair[rows[no_cross_merge & is_complete]] = True
            active = no_cross_merge & ~is_complete
            left_first = left_score >= right_score
            rows = rows[active]
            left_state = (left_state + left_first)[active]
            right_state = (right_state + ~left_first)[active]
        return is_valid_pair


def _trace_merges(
    piece: str, vocab: Mapping[str, tuple[int, float]]
) -> list[tuple[int, int, float]]:
    """Return ``(leftmost id, rightmost id, next merge score)`` before each merge and after the last one."""
    parts, states = list(piece), []
    if not all(part in vocab for part in parts):
        return []
    while len(parts) > 1:
        scores = [
            vocab[a + b][1] if a + b in vocab else -math.inf for a, b in pairwise(parts)
        ]
        best = scores.index(max(scores))
        if scores[best] == -math.inf:
            return []
        states.append((vocab[parts[0]][0], vocab[parts[-1]][0], scores[best]))
        parts[best : best + 2] = [parts[best] + parts[best + 1]]
    return [*states, (vocab[piece][0], vocab[piece][0], -math.inf)]
