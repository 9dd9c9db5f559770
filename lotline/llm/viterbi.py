"""Streaming Viterbi segmentation of text into scored pieces, vectorized over many streams (lanes)."""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pandas as pd

MAX_PIECE_LENGTH = 63
UNKNOWN_ID = -1

# Scores are fixed-point integers, so sums are exact and ties break the same way in every batch.
_SCORE_SCALE = 1 << 20
_MIN_SCORE = -1000.0
_UNKNOWN_PENALTY = 10.0
_NODE_BITS = 23
_CODE_POINT_BITS = 21
_STEPS_PER_COMMIT = 64

TransitionRule = Callable[[np.ndarray, np.ndarray], np.ndarray]


class PieceTrie:
    """Trie over a ``{piece: (id, score)}`` vocabulary, with nodes numbered by increasing prefix length.

    Node 0 is the root and also represents a single unknown character. ``may_follow`` takes arrays of
    previous and next ids and returns whether each next id may extend a best path ending in the previous.
    """

    def __init__(
        self,
        pieces: Mapping[str, tuple[int, float]],
        may_follow: TransitionRule | None = None,
    ):
        self.may_follow = may_follow
        prefixes = sorted(
            {p[:end] for p in pieces for end in range(len(p) + 1)},
            key=lambda p: (len(p), p),
        )
        if (
            not pieces
            or len(prefixes[-1]) > MAX_PIECE_LENGTH
            or len(prefixes) >> _NODE_BITS
        ):
            raise ValueError(
                f"a vocabulary needs pieces, of at most {MAX_PIECE_LENGTH} characters"
            )
        node_by_prefix = {prefix: index for index, prefix in enumerate(prefixes)}
        parents = np.array([node_by_prefix[prefix[:-1]] for prefix in prefixes[1:]])
        self.edges = pd.Index(
            parents << _CODE_POINT_BITS | [ord(prefix[-1]) for prefix in prefixes[1:]]
        )
        self.has_children = np.bincount(parents, minlength=len(prefixes)) > 0
        self.lengths = np.array([len(prefix) or 1 for prefix in prefixes], np.uint64)

        terminal_nodes = [node_by_prefix[piece] for piece in pieces]
        ids, scores = zip(*pieces.values(), strict=True)
        self.ids = np.full(len(prefixes), UNKNOWN_ID, np.int32)
        self.scores = np.zeros(len(prefixes), np.int64)
        self.ids[terminal_nodes] = ids
        self.scores[terminal_nodes] = np.rint(
            np.maximum(scores, _MIN_SCORE) * _SCORE_SCALE
        )
        self.scores[0] = (
            self.scores[terminal_nodes].min() - _UNKNOWN_PENALTY * _SCORE_SCALE
        )


class StreamingViterbi:
    """Online Viterbi decoder that advances several streams by one character per step.

    The search state holds only the active partial matches, each with the score and last id of the
    best path to its start. Their number per lane is less than the length of the longest piece.
    Backpointers are kept only back to the last boundary shared by all surviving paths; the pieces
    before it can no longer change and are committed.
    """

    def __init__(self, trie: PieceTrie, num_lanes: int):
        self.trie = trie
        self.lane = self.node = self.score = self.previous = np.zeros(0, np.int64)
        self.last_ids = np.full(num_lanes, UNKNOWN_ID)
        self.position, self.open_lanes = 0, num_lanes
        self.committed = np.zeros(num_lanes, np.int64)
        self.backpointers: list[np.ndarray] = []

    def feed(self, code_points: np.ndarray) -> None:
        """Advance every open lane by one code point."""
        initial_state = np.zeros(self.open_lanes, np.int64)
        lane = np.append(self.lane, np.arange(self.open_lanes))
        node = (
            self.trie.edges.get_indexer(
                np.append(self.node, initial_state) << _CODE_POINT_BITS
                | code_points[lane]
            )
            + 1
        )
        matching = np.flatnonzero(node)
        lane = lane[matching]
        node = node[matching]
        score = np.append(self.score, initial_state)[matching]
        previous = np.append(self.previous, self.last_ids[: self.open_lanes])[matching]
        complete = np.flatnonzero(self.trie.ids[node] != UNKNOWN_ID)
        if self.trie.may_follow:
            complete = complete[
                self.trie.may_follow(previous[complete], self.trie.ids[node[complete]])
            ]

        # Pack the node into the low bits so that ties go to the longest piece.
        best = np.full(self.open_lanes, self.trie.scores[0] << _NODE_BITS)
        terminal_nodes = node[complete]
        np.maximum.at(
            best,
            lane[complete],
            (score[complete] + self.trie.scores[terminal_nodes]) << _NODE_BITS
            | terminal_nodes,
        )
        self.backpointers.append(best & (1 << _NODE_BITS) - 1)
        self.last_ids = self.trie.ids[self.backpointers[-1]]
        self.position += 1

        extendable = np.flatnonzero(self.trie.has_children[node])
        self.lane, self.node, self.previous = (
            lane[extendable],
            node[extendable],
            previous[extendable],
        )
        self.score = score[extendable] - (best >> _NODE_BITS)[self.lane]

    def close_from(self, lane: int) -> None:
        """Close ``lane`` and all higher-numbered lanes."""
        is_open = self.lane < lane
        self.lane, self.node, self.score = (
            self.lane[is_open],
            self.node[is_open],
            self.score[is_open],
        )
        self.previous, self.open_lanes = self.previous[is_open], lane

    def commit(self) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        """Yield the newly finalized pieces as ``(lanes, end position, ids)``."""
        # Bit i of a lane's mask is set if a surviving path has a boundary i characters further back.
        boundary_masks = np.ones(len(self.committed), np.uint64)
        np.bitwise_or.at(boundary_masks, self.lane, 1 << self.trie.lengths[self.node])
        prev_committed = self.committed.copy()
        for position, nodes in zip(
            range(self.position, 0, -1), reversed(self.backpointers)
        ):
            active_masks = boundary_masks[: len(nodes)]
            converged = np.flatnonzero(
                (active_masks == 1) & (prev_committed[: len(nodes)] < position)
            )
            self.committed[converged] = np.maximum(self.committed[converged], position)
            yield converged, position, self.trie.ids[nodes[converged]]
            active_masks[:] = (
                active_masks | (active_masks & 1) << self.trie.lengths[nodes]
            ) >> 1
        pending_steps = self.position - self.committed[: self.open_lanes].min(
            initial=self.position
        )
        del self.backpointers[: len(self.backpointers) - pending_steps]


def viterbi_segment(
    trie: PieceTrie, code_points: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Segment each text delimited by ``offsets`` and return the end offset and id of every piece."""
    order = np.argsort(-np.diff(offsets))
    starts = offsets[order]
    lengths = np.diff(offsets)[order]
    decoder = StreamingViterbi(trie, len(starts))
    is_end = np.zeros(len(code_points) + 1, bool)
    ids = np.empty(len(code_points) + 1, np.int32)
    commit_threshold = _STEPS_PER_COMMIT
    for step, num_lanes in enumerate(
        np.searchsorted(-lengths, -np.arange(lengths.max(initial=0) + 1))
    ):
        if num_lanes < decoder.open_lanes:
            decoder.close_from(num_lanes)
        if num_lanes:
            decoder.feed(code_points[starts[:num_lanes] + step])
        if not num_lanes or len(decoder.backpointers) >= commit_threshold:
            for lane, position, piece_ids in decoder.commit():
                is_end[starts[lane] + position], ids[starts[lane] + position] = (
                    True,
                    piece_ids,
                )
            # Back off exponentially while paths have not converged, which keeps the total work linear.
            commit_threshold = _STEPS_PER_COMMIT + 2 * len(decoder.backpointers)
    return np.flatnonzero(is_end), ids[is_end]
