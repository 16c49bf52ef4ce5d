"""One automaton for all parts of several word sequences, and what a text shares with them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator


class SuffixAutomaton:
    """Accepts every run of words of every sequence in ``sequences``.

    A state stands for runs that end at the same places. ``links`` lead to the
    state of the longest ending that also occurs elsewhere, ``lengths`` has each
    state's longest run, and ``places`` the first end of its runs in each
    sequence, by sequence number. ``whole`` has the state of each complete
    sequence, and ``ending`` the sequences that end with each state's runs.
    """

    def __init__(self, sequences: Iterable[list[bytes]]):
        self.steps: list[dict[bytes, int]] = [{}]
        self.links, self.lengths = [-1], [0]
        self.places: list[dict[int, int]] = [{}]
        self.whole: list[int] = []
        for number, words in enumerate(sequences):
            state = 0
            for end, word in enumerate(words, 1):
                state = self.extend(state, word)
                self.places[state].setdefault(number, end)
            self.whole.append(state)
        # A run's places are also those of its endings, so they move up the links, longest runs first.
        for state in sorted(range(1, len(self.links)), key=self.lengths.__getitem__, reverse=True):
            above = self.places[self.links[state]]
            for number, end in self.places[state].items():
                above[number] = min(end, above.get(number, end))
        self.vocabulary = frozenset(word for steps in self.steps for word in steps)
        complete: dict[int, tuple[int, ...]] = {}
        for number, state in enumerate(self.whole):
            complete[state] = (*complete.get(state, ()), number)
        self.ending: list[tuple[int, ...]] = [()] * len(self.links)
        for state in sorted(range(1, len(self.links)), key=self.lengths.__getitem__):
            self.ending[state] = complete.get(state, ()) + self.ending[self.links[state]]

    def add(self, steps: dict[bytes, int], link: int, length: int) -> int:
        self.steps.append(steps)
        self.links.append(link)
        self.lengths.append(length)
        self.places.append({})
        return len(self.links) - 1

    def parted(self, state: int, word: bytes) -> int:
        """The state one ``word`` after ``state``, split off if it also stands for longer runs."""
        after = self.steps[state][word]
        if self.lengths[after] == self.lengths[state] + 1:
            return after
        twin = self.add(dict(self.steps[after]), self.links[after], self.lengths[state] + 1)
        self.links[after] = twin
        while state >= 0 and self.steps[state].get(word) == after:
            self.steps[state][word] = twin
            state = self.links[state]
        return twin

    def extend(self, last: int, word: bytes) -> int:
        """Append ``word`` to the sequence read up to ``last``."""
        if word in self.steps[last]:
            return self.parted(last, word)
        new = self.add({}, 0, self.lengths[last] + 1)
        while last >= 0 and word not in self.steps[last]:
            self.steps[last][word] = new
            last = self.links[last]
        if last >= 0:
            self.links[new] = self.parted(last, word)
        return new

    def read(self, words: Iterable[tuple[int, bytes]]) -> Iterator[tuple[int, int, int]]:
        """Matching statistics: place, state and length of the longest run that ends at each word.

        ``words`` are numbered and may leave out those outside the vocabulary,
        where every run ends.
        """
        steps, links, lengths = self.steps, self.links, self.lengths
        state = length = 0
        last = -1
        for place, word in words:
            if place != last + 1:
                state = length = 0
            last = place
            while state and word not in steps[state]:
                state = links[state]
                length = lengths[state]
            state = steps[state][word]
            length += 1
            yield place, state, length
