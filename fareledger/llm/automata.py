"""Probabilistic automata for string formats, inferred from examples by state merging.

Implements ALERGIA (Carrasco and Oncina, 1994). Transitions are keyed by character class so that
random strings share a path. Each state also counts individual characters so that fixed prefixes
remain distinguishable.
"""

import math
import string
from collections import Counter, deque
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

_CHAR_CLASSES = (
    string.digits,
    string.ascii_lowercase[:6],
    string.ascii_lowercase[6:],
    string.ascii_uppercase[:6],
    string.ascii_uppercase[6:],
)
_CHAR_TO_CLASS = {
    char: char_class for char_class in _CHAR_CLASSES for char in char_class
}
_END_SYMBOL = ""


def _get_char_class(char: str) -> str:
    """Return the members of the character's class. Punctuation and the end symbol are singletons."""
    return _CHAR_TO_CLASS.get(char, char)


@dataclass(eq=False)
class _State:
    visits: int = 0
    characters: Counter = field(default_factory=Counter)
    classes: Counter = field(default_factory=Counter)
    following: dict[str, "_State"] = field(default_factory=dict)

    def gap_to(self, other: "_State") -> float:
        """Return the largest relative-frequency difference of any character, class or end symbol."""
        return max(
            abs(counts[symbol] / self.visits - other_counts[symbol] / other.visits)
            for counts, other_counts in (
                (self.characters, other.characters),
                (self.classes, other.classes),
            )
            for symbol in counts.keys() | other_counts.keys()
        )


def _build_prefix_tree(examples: Iterable[str]) -> _State:
    root = _State()
    for example in examples:
        state = root
        for char in (*example, _END_SYMBOL):
            state.visits += 1
            state.characters[char] += 1
            state.classes[_get_char_class(char)] += 1
            if char != _END_SYMBOL:
                state = state.following.setdefault(_get_char_class(char), _State())
    return root


def _are_states_compatible(target: _State, candidate: _State, alpha: float) -> bool:
    """Check that two states and their successors are equivalent under the Hoeffding test."""
    bound_factor = math.sqrt(math.log(2 / alpha) / 2)
    stack = [(target, candidate)]
    while stack:
        left, right = stack.pop()
        hoeffding_bound = bound_factor * (left.visits**-0.5 + right.visits**-0.5)
        if hoeffding_bound < 1 and left.gap_to(right) > hoeffding_bound:
            return False
        shared_classes = left.following.keys() & right.following.keys()
        stack += [
            (left.following[char_class], right.following[char_class])
            for char_class in shared_classes
        ]
    return True


def _merge_states(target: _State, candidate: _State) -> None:
    """Merge the subtree rooted at `candidate` into the automaton, starting at `target`."""
    stack = [(target, candidate)]
    while stack:
        dst, src = stack.pop()
        dst.visits += src.visits
        dst.characters.update(src.characters)
        dst.classes.update(src.classes)
        for char_class, child in src.following.items():
            if char_class in dst.following:
                stack.append((dst.following[char_class], child))
            else:
                dst.following[char_class] = child


@dataclass(frozen=True)
class Automaton:
    """Per-state transition tables mapping a character to its cost in bits and the next state.

    State 0 is the start state, and the empty string is the end symbol.
    """

    states: tuple[Mapping[str, tuple[float, int]], ...]

    def bits(self, text: str) -> float:
        """Return the text's negative log2 probability, or infinity if the probability is zero."""
        total, state = 0.0, 0
        for char in (*text, _END_SYMBOL):
            if char not in self.states[state]:
                return math.inf
            cost, state = self.states[state][char]
            total += cost
        return total


def _build_transitions(
    state: _State, state_ids: Mapping[_State, int]
) -> dict[str, tuple[float, int]]:
    """Build a state's transition table with additive smoothing.

    A pseudocount of 0.5 gives every character of an observed class a non-zero probability.
    """
    transitions = {}
    for char_class, next_state in state.following.items():
        class_count = state.classes[char_class]
        for char in char_class:
            prob_in_class = (state.characters[char] + 0.5) / (
                class_count + 0.5 * len(char_class)
            )
            transitions[char] = (
                -math.log2(prob_in_class * class_count / state.visits),
                state_ids[next_state],
            )
    if state.characters[_END_SYMBOL]:
        transitions[_END_SYMBOL] = (
            -math.log2(state.characters[_END_SYMBOL] / state.visits),
            0,
        )
    return transitions


def infer_automaton(examples: Iterable[str], alpha: float = 0.05) -> Automaton:
    """Infer an automaton from examples, regardless of order. Empty input gives an empty automaton.

    Traverses the prefix tree breadth-first. Each state is merged into the closest retained state
    that is compatible at significance level `alpha`, or is itself retained if there is none.
    """
    retained_states = [_build_prefix_tree(examples)]
    queue = deque(retained_states)
    while queue:
        parent = queue.popleft()
        for char_class in sorted(parent.following):
            candidate = parent.following[char_class]
            if candidate in retained_states:
                continue
            states_by_distance = sorted(retained_states, key=candidate.gap_to)
            if target := next(
                (
                    state
                    for state in states_by_distance
                    if _are_states_compatible(state, candidate, alpha)
                ),
                None,
            ):
                parent.following[char_class] = target
                _merge_states(target, candidate)
                # The merge may have attached new subtrees to any retained state, so requeue them.
                queue.extend(state for state in retained_states if state not in queue)
            else:
                retained_states.append(candidate)
                queue.append(candidate)
    state_ids = {state: state_id for state_id, state in enumerate(retained_states)}
    return Automaton(
        tuple(_build_transitions(state, state_ids) for state in retained_states)
    )
