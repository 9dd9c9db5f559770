"""Learn credential formats as probabilistic automata.

Builds a prefix tree from the examples, then merges states whose suffix distributions are
statistically similar (ALERGIA; Carrasco and Oncina, 1994). A fixed prefix remains a chain of states,
while a random body collapses into a loop.
"""

import math
import string
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby

END = ""

# Characters that are interchangeable in random strings. Every other character is its own class.
_CHAR_CLASSES = (
    string.digits,
    "abcdef",
    string.ascii_lowercase[6:],
    "ABCDEF",
    string.ascii_uppercase[6:],
)
_CHAR_TO_CLASS = {
    char: char_class for char_class in _CHAR_CLASSES for char in char_class
}


@dataclass(frozen=True)
class Automaton:
    """A probabilistic automaton starting at state 0. ``moves[state][char]`` is (next state, log2 probability).

    Loops cannot constrain string length, so ``lengths`` stores the length range of the examples.
    """

    moves: list[dict[str, tuple[int, float]]]
    lengths: range

    def log_likelihood(self, value: str) -> float:
        """Return the log2 probability of ``value``, or ``-inf`` if the automaton rejects it."""
        if len(value) not in self.lengths:
            return -math.inf
        state, total = 0, 0.0
        for char in (*value, END):
            if char not in self.moves[state]:
                return -math.inf
            state, log_prob = self.moves[state][char]
            total += log_prob
        return total


class _State:
    """A state with its next-character counts (including ``END``) and child states.

    Initially the prefix tree of sorted ``examples`` that share their first ``depth`` characters.
    Children are built lazily, so a long example never allocates one state per character up front.
    """

    def __init__(self, examples: list[str], depth: int = 0) -> None:
        self.counts: Counter[str] = Counter(
            example[depth : depth + 1] for example in examples
        )
        self._examples, self._depth = examples, depth

    @cached_property
    def children(self) -> dict[str, "_State"]:
        groups = groupby(
            self._examples, lambda example: example[self._depth : self._depth + 1]
        )
        return {
            char: _State(list(group), self._depth + 1)
            for char, group in groups
            if char != END
        }

    def class_counts(self) -> Counter[str]:
        counts_by_class: Counter[str] = Counter()
        for char, count in self.counts.items():
            counts_by_class[_CHAR_TO_CLASS.get(char, char)] += count
        return counts_by_class


def learn_automaton(examples: Sequence[str], significance: float = 0.01) -> Automaton:
    """Learn an automaton from one or more ``examples``. A lower ``significance`` merges more states.

    Uses red-blue state merging: the most frequent frontier (blue) state is merged into the closest
    compatible finalized (red) state, or is promoted to red if there is none.
    """
    hoeffding_factor = math.sqrt(math.log(2 / significance) / 2)
    red_states = {_State(sorted(examples)): 0}
    while frontier := [
        (s, c)
        for s in red_states
        for c, child in s.children.items()
        if child not in red_states
    ]:
        parent, char = max(frontier, key=lambda edge: edge[0].counts[edge[1]])
        blue_state = parent.children[char]
        candidates = sorted(red_states, key=lambda red: _distance(red, blue_state))
        if merge_target := next(
            (
                red
                for red in candidates
                if _are_states_compatible(red, blue_state, hoeffding_factor)
            ),
            None,
        ):
            parent.children[char] = merge_target
            _merge_states(merge_target, blue_state)
        else:
            red_states[blue_state] = len(red_states)
    lengths = [len(example) for example in examples]
    return Automaton(
        [_build_transitions(state, red_states) for state in red_states],
        range(min(lengths), max(lengths) + 1),
    )


def _distance(left: _State, right: _State) -> float:
    """Return the maximum difference in relative frequency over all characters and character classes."""
    left_total = left.counts.total()
    right_total = right.counts.total()
    count_pairs = (
        (left.counts, right.counts),
        (left.class_counts(), right.class_counts()),
    )
    return max(
        abs(a[key] / left_total - b[key] / right_total)
        for a, b in count_pairs
        for key in a.keys() | b.keys()
    )


def _are_states_compatible(
    red_state: _State, blue_state: _State, hoeffding_factor: float
) -> bool:
    """Check that two states, and all their corresponding descendants, are within the Hoeffding bound."""
    stack = [(red_state, blue_state)]
    while stack:
        left, right = stack.pop()
        bound = hoeffding_factor * (
            left.counts.total() ** -0.5 + right.counts.total() ** -0.5
        )
        if bound >= 1:
            continue
        if _distance(left, right) > bound:
            return False
        stack += [
            (left.children[c], child)
            for c, child in right.children.items()
            if c in left.children
        ]
    return True


def _merge_states(red_state: _State, blue_state: _State) -> None:
    stack = [(red_state, blue_state)]
    while stack:
        target, source = stack.pop()
        target.counts.update(source.counts)
        for char, child in source.children.items():
            if target.children.setdefault(char, child) is not child:
                stack.append((target.children[char], child))
        source.children.clear()


def _build_transitions(
    state: _State, state_ids: dict[_State, int]
) -> dict[str, tuple[int, float]]:
    """Build a state's transitions, smoothing over each class with multiple observed characters."""
    weights = dict(state.counts)
    children = dict(state.children)
    for char_class in _CHAR_CLASSES:
        observed = [char for char in char_class if char in state.counts]
        if len(observed) > 1:
            default_child = state.children[max(observed, key=state.counts.get)]
            for char in char_class:
                weights[char] = weights.get(char, 0) + len(observed) / len(char_class)
                children.setdefault(char, default_child)
    total = sum(weights.values())
    return {
        c: (state_ids[children.get(c, state)], math.log2(weight / total))
        for c, weight in weights.items()
    }
