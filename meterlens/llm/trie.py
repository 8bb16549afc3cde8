"""A double-array trie (Aoe, 1989) with vectorised matching from many start positions."""

from collections import defaultdict
from typing import NamedTuple

import numpy as np

NO_VALUE = -1
_BYTE_VALUES = 256


class DoubleArrayTrie(NamedTuple):
    """State `s` transitions on byte `b` to `t = base[s] + b` if `check[t] == s`. Terminal states have `value` set."""

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    def matches(
        self, data: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and value of every key that matches at one of `starts`, shortest keys first.

        `data` must end with a sentinel byte that does not occur in any key.
        """
        results = [(starts[:0], starts[:0], self.value[:0])]
        states = np.zeros(len(starts), np.int32)
        length = 0
        while len(starts):
            next_states = self.base[states] + data[starts + length]
            active = np.flatnonzero(self.check[next_states] == states)
            starts = starts[active]
            states = next_states[active]
            length = length + 1
            terminal = np.flatnonzero(self.value[states] != NO_VALUE)
            results.append(
                (
                    starts[terminal],
                    starts[terminal] + length,
                    self.value[states[terminal]],
                )
            )
        return tuple(map(np.concatenate, zip(*results)))


def build_trie(values: dict[bytes, int]) -> DoubleArrayTrie:
    """Build a trie from non-empty keys, assigning each state the first base where all its child slots are free."""
    occupied = bytearray(b"\1" * _BYTE_VALUES)
    nodes: dict[int, tuple[int, int, int]] = {}
    stack = [(0, NO_VALUE, 0, sorted(values))]
    first_free = _BYTE_VALUES
    while stack:
        state, parent, depth, keys = stack.pop()
        children = defaultdict(list)
        for key in keys:
            if len(key) > depth:
                children[key[depth]].append(key)
        base = 0
        if children:
            occupied += bytes(
                max(0, occupied.rfind(1) + 2 * _BYTE_VALUES - len(occupied))
            )
            slot = first_free = occupied.find(0, first_free)
            min_byte = min(children)
            while any(occupied[slot - min_byte + byte] for byte in children):
                slot = occupied.find(0, slot + 1)
            base = slot - min_byte
        for byte, child_keys in children.items():
            occupied[base + byte] = 1
            stack.append((base + byte, state, depth + 1, child_keys))
        nodes[state] = (
            base,
            parent,
            values.get(keys[0][:depth], NO_VALUE) if keys else NO_VALUE,
        )
    arrays = np.full((3, len(occupied) + _BYTE_VALUES), NO_VALUE, np.int32)
    arrays[:, list(nodes)] = np.array(list(nodes.values())).T
    return DoubleArrayTrie(*arrays)
