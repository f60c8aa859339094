"""A lexicon of words as a minimal acyclic transducer: each word leads to a list of numbers.

Words share their beginnings, as in a tree, and also their ends, as equal states are merged. An arc
carries how many words of its state come before those behind it, so the sum along a word is its place
among all words in order, and the numbers stand at that place in one flat array.

The transducer is one array of 32-bit integers that can be saved and mapped into memory, so all
processes on a machine share it. Its arcs are laid out as a double array: the arc of state `s` for byte
`b` is at `s + b`, if `source` there is `s`. Many words are looked up at once, byte by byte.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

END = 0  # the byte of the arc that ends a word; words must not contain it


def merged_states(words: Sequence[bytes]) -> list[tuple[tuple[int, int], ...]]:
    """The states of the minimal automaton of distinct words in order, as (byte, state) arcs; the last one is the start.

    State 0 has no arcs. A state comes after all states that its arcs lead to."""
    numbers: dict[tuple[tuple[int, int], ...], int] = {(): 0}
    path: list[list[tuple[int, int]]] = [[]]
    previous = b""
    for word in [*words, b""]:
        word = word + bytes([END]) if word else b""
        shared = 0
        while shared < len(word) and shared < len(previous) and word[shared] == previous[shared]:
            shared += 1
        while len(path) > shared + 1:
            arcs = tuple(path.pop())
            path[-1].append((previous[len(path) - 1], numbers.setdefault(arcs, len(numbers))))
        path += [[] for _ in word[shared:]]
        previous = word
    return [*numbers, tuple(path[0])]


def _places(states: list[tuple[tuple[int, int], ...]]) -> tuple[list[int], int]:
    """Where the arcs of each state start in the double array, and its length; states with many arcs choose first."""
    size = 2 * sum(map(len, states)) + 1024
    taken, starts, first_free = bytearray(size), {0}, 256
    places = [0] * len(states)
    for state in sorted(range(len(states)), key=lambda s: -len(states[s])):
        if not states[state]:
            continue
        codes = [byte for byte, _ in states[state]]
        tries, slot = 0, taken.find(0, first_free)
        while True:
            if slot < 0 or slot + 256 >= len(taken):
                taken += bytes(size)
                slot = taken.find(0, max(slot, first_free))
            place = slot - codes[0]
            if place not in starts and not any(taken[place + code] for code in codes):
                break
            tries, slot = tries + 1, taken.find(0, slot + 1)
        if tries > 30:
            first_free = slot
        starts.add(place)
        places[state] = place
        for code in codes:
            taken[place + code] = 1
    return places, max(starts) + 256


def build(entries: dict[bytes, Sequence[int]]) -> np.ndarray:
    """The transducer that leads from each word to its numbers."""
    words = sorted(entries)
    states = merged_states(words)
    places, length = _places(states)
    source, target, skip = (np.full(length, fill, np.int32) for fill in (-1, 0, 0))
    behind = [1] * len(states)
    for number, arcs in enumerate(states):
        before = 0
        for byte, following in arcs:
            slot = places[number] + byte
            source[slot], target[slot], skip[slot] = places[number], places[following], before
            before += behind[following]
        behind[number] = before if arcs else 1
    bounds = np.cumsum([0, *(len(entries[word]) for word in words)])
    numbers = np.concatenate([np.zeros(0, np.int32), *(np.asarray(entries[word], np.int32) for word in words)])
    head = np.array([places[-1], length, len(bounds)], np.int32)
    return np.concatenate([head, source, target, skip, bounds.astype(np.int32), numbers.astype(np.int32)])


class Transducer:
    """Looks words up in an array made by `build`, which may be mapped from a file."""

    def __init__(self, array: np.ndarray):
        self.start, length, n_bounds = map(int, array[:3])
        self.source, self.target, self.skip = array[3:3 + 3 * length].reshape(3, length)
        self.bounds = array[3 + 3 * length:3 + 3 * length + n_bounds]
        self.numbers = array[3 + 3 * length + n_bounds:]

    def find(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The place of each word in `bounds`, or -1; words are given by where they lie in the bytes of `data`."""
        places = np.full(len(starts), -1, np.int32)
        data = np.append(data, np.uint8(END))
        word, at, left = np.arange(len(starts), dtype=np.int32), starts.astype(np.int32), lengths.astype(np.int32)
        state, place = np.full(len(starts), self.start, np.int32), np.zeros(len(starts), np.int32)
        while len(word):
            ended = left == 0
            slot = state + np.where(ended, END, data[at])
            known = self.source[slot] == state
            place += self.skip[slot]
            done = known & ended
            places[word[done]] = place[done]
            on = np.flatnonzero(known & ~ended)
            word, at, left, place, state = word[on], at[on] + 1, left[on] - 1, place[on], self.target[slot[on]]
        return places
