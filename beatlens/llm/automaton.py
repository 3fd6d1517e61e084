"""A generalised suffix automaton (Blumer et al., 1987) over sequences of integer tokens."""

from collections.abc import Iterable
from itertools import chain

import numpy as np

from beatlens.llm.words import mix64, lengths_to_offsets

ROOT = 0
NO_STATE = -1
# A sentinel that never occurs in a sequence, so it terminates every match.
SEPARATOR_TOKEN = -1
LANE_TOKENS = 64


class SuffixAutomaton:
    """Recognises every substring of the input sequences, with at most two states per token.

    A state represents substrings with the same end positions. ``lengths`` holds the length of the
    longest, and ``links`` holds the suffix link: the state of their longest suffix that also ends
    elsewhere. Everything is stored in flat arrays, which are cheap to send to tasks.
    """

    def __init__(self, sequences: Iterable[Iterable[int]]):
        builder = _AutomatonBuilder(sequences)
        self.links = np.maximum(builder.links, ROOT).astype(np.int32)
        self.lengths = np.array(builder.lengths, np.int32)

        sources = np.repeat(
            np.arange(len(builder.moves)), list(map(len, builder.moves))
        )
        keys = _transition_keys(
            sources, np.fromiter(chain.from_iterable(builder.moves), np.int32)
        )
        targets = np.fromiter(
            chain.from_iterable(map(dict.values, builder.moves)), np.int32
        )
        order = np.argsort(keys)
        self._keys = np.append(keys[order], np.uint64(2**64 - 1))
        self._targets = np.append(targets[order], np.int32(NO_STATE))
        # Keys are uniformly distributed, so their high bits give their approximate position.
        bits = len(self._keys).bit_length()
        self._shift = 64 - bits
        slot_counts = np.bincount(
            (keys >> self._shift).view(np.int64), minlength=2**bits
        )
        self._first_in_slot = lengths_to_offsets(slot_counts).astype(np.int32)

    def matches(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the state and length of the longest match ending at each token.

        The scan is vectorised: a cursor starts every ``LANE_TOKENS`` tokens and all advance in
        lockstep. A cursor that reaches visited tokens continues only while its match is longer, so
        the result equals that of a sequential scan.
        """
        best = np.append(np.full(len(tokens), -1), np.iinfo(np.int64).max)
        tokens = np.append(tokens, SEPARATOR_TOKEN).astype(np.int32)
        cursors = np.arange(0, len(tokens), LANE_TOKENS)
        states = np.full(len(cursors), ROOT)
        lengths = np.zeros(len(cursors), np.int64)
        while len(cursors):
            targets = self._move(states, tokens[cursors])
            has_transition = targets != NO_STATE
            consumed = has_transition | (states == ROOT)
            states = np.where(has_transition, targets, self.links[states])
            lengths = np.where(has_transition, lengths + 1, self.lengths[states])
            packed_matches = np.where(consumed, lengths << 32 | states, -1)
            active = np.flatnonzero(~consumed | (packed_matches > best[cursors]))
            np.maximum.at(best, cursors, packed_matches)
            cursors = (cursors + consumed)[active]
            states = states[active]
            lengths = lengths[active]
        return best[:-1].astype(np.int32), best[:-1] >> 32

    def _move(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        keys = _transition_keys(states, tokens)
        indices = self._first_in_slot[(keys >> self._shift).view(np.int64)].astype(
            np.int64
        )
        pending = np.flatnonzero(self._keys[indices] < keys)
        while len(pending):
            indices[pending] += 1
            pending = pending[self._keys[indices[pending]] < keys[pending]]
        return np.where(self._keys[indices] == keys, self._targets[indices], NO_STATE)


def _transition_keys(states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Return a unique hash key for each (state, token) pair."""
    return mix64(states.astype(np.int64) << 32 | tokens.view(np.uint32))


class _AutomatonBuilder:
    """Builds the automaton incrementally, one token at a time."""

    def __init__(self, sequences: Iterable[Iterable[int]]):
        self.moves: list[dict[int, int]] = [{}]
        self.links = [NO_STATE]
        self.lengths = [0]
        for sequence in sequences:
            state = ROOT
            for token in sequence:
                state = self._extend(state, token)

    def _extend(self, last: int, token: int) -> int:
        if token in self.moves[last]:
            return self._exact_successor(last, token)
        state = self._add_state({}, ROOT, self.lengths[last] + 1)
        while last != NO_STATE and token not in self.moves[last]:
            self.moves[last][token] = state
            last = self.links[last]
        if last != NO_STATE:
            self.links[state] = self._exact_successor(last, token)
        return state

    def _exact_successor(self, state: int, token: int) -> int:
        """Return the successor on ``token`` of length ``lengths[state] + 1``, cloning if needed."""
        target = self.moves[state][token]
        length = self.lengths[state] + 1
        if self.lengths[target] == length:
            return target
        clone = self._add_state(dict(self.moves[target]), self.links[target], length)
        self.links[target] = clone
        while state != NO_STATE and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.links[state]
        return clone

    def _add_state(self, transitions: dict[int, int], link: int, length: int) -> int:
        self.moves.append(transitions)
        self.links.append(link)
        self.lengths.append(length)
        return len(self.moves) - 1
