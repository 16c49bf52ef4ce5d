"""Which licenses a text names or quotes, found by what it shares with known notices.

A suffix automaton of all notices reads each text once, word by word, and
tells at every word how long a run of words just ended that also stands in a
notice. Complete short phrases count wherever they stand. Long runs of one
notice that follow each other are chained, so that a notice is still known when
words in it were changed, and the chain tells how much of it is there.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from wardlens.llm.license_texts import NOTICES, PHRASES
from wardlens.llm.suffix_automaton import SuffixAutomaton
from wardlens.llm.tables import add_columns

#: Small letters for A-Z, blanks for all ASCII characters but letters and digits.
FOLDED = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in bytes(range(256)).lower())
#: Bytes of a text whose words are held at a time.
CHUNK = 1 << 20

SCHEMA = (
    "n_words long, phrases array<struct<label: string, first: long>>,"
    " notices array<struct<label: string, first: long, last: long, share: double>>"
)


def words_in_chunks(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text in order: runs of letters, digits and characters beyond ASCII, with A-Z as small letters."""
    folded = text.translate(FOLDED)
    start = 0
    while start < len(folded):
        end = folded.find(b" ", start + CHUNK)
        end = len(folded) if end < 0 else end
        yield folded[start:end].split()
        start = end


def words_of(text: str) -> list[bytes]:
    return [word for words in words_in_chunks(text.encode()) for word in words]


class Scanner:
    """Finds ``phrases`` (label by text) and parts of ``notices`` (label and text) in texts."""

    def __init__(self, phrases: dict[str, str], notices: list[tuple[str, str]], run: int, gap: int, share: float):
        self.labels = [*phrases.values(), *(label for label, _ in notices)]
        self.phrases, self.run, self.gap, self.share = len(phrases), run, gap, share
        sequences = [words_of(text) for text in [*phrases, *(text for _, text in notices)]]
        self.sizes = [len(s) for s in sequences]
        self.automaton = SuffixAutomaton(sequences)

    def scan(self, text: bytes) -> tuple[int, list[dict], list[dict]]:
        count, phrases, runs = 0, [], []
        held = (-1, 0, 0)

        def known():
            nonlocal count
            vocabulary = self.automaton.vocabulary
            for words in words_in_chunks(text):
                yield from [(place, word) for place, word in enumerate(words, count) if word in vocabulary]
                count += len(words)

        for place, state, length in self.automaton.read(known()):
            for number in self.automaton.ending[state]:
                if number < self.phrases and self.sizes[number] <= length:
                    phrases.append({"label": self.labels[number], "first": place - self.sizes[number] + 1})
            if held[2] >= self.run and (place != held[0] + 1 or length <= held[2]):
                runs.append(held)
            held = place, state, length
        if held[2] >= self.run:
            runs.append(held)
        return count, phrases, self.chain(runs)

    def chain(self, runs: list[tuple[int, int, int]]) -> list[dict]:
        """Notices of which enough is there, none overlapping one with more words."""
        open_chains: dict[int, list[int]] = {}  # notice: first and last place in the text, last place in the notice, words found
        done = []
        for place, state, length in runs:
            first = place - length + 1
            for notice, end in self.automaton.places[state].items():
                if notice < self.phrases:
                    continue
                chain = open_chains.get(notice)
                if chain and first - chain[1] - 1 <= self.gap and end > chain[2]:
                    chain[3] += min(length, end - chain[2])
                    chain[1], chain[2] = place, end
                else:
                    if chain:
                        done.append((notice, *chain))
                    open_chains[notice] = [first, place, end, length]
        done += [(notice, *chain) for notice, chain in open_chains.items()]
        found: list[dict] = []
        for notice, first, last, _, words in sorted(done, key=lambda c: (-c[4], self.sizes[c[0]], c)):
            share = words / self.sizes[notice]
            after = bisect_right(found, last, key=itemgetter("first"))
            if share >= self.share and (not after or found[after - 1]["last"] < first):
                found.insert(after, {"label": self.labels[notice], "first": first, "last": last, "share": share})
        return found


def find_licenses(
    df: DataFrame,
    text: str = "text",
    phrases: dict[str, str] = PHRASES,
    notices: list[tuple[str, str]] = NOTICES,
    run: int = 4,
    gap: int = 8,
    share: float = 0.7,
) -> DataFrame:
    """Add what each text says about licenses to the rows of ``df``.

    ``n_words``; ``phrases``, every place where one of ``phrases`` stands, with
    its label; ``notices``, the stretches that hold at least ``share`` of a
    notice in runs of at least ``run`` words with at most ``gap`` other words
    between them. Words are counted from 0. Null and empty texts have no
    words. Each row is judged alone, so repeated rows get equal results, and
    older columns of these three names are replaced.
    """
    scanner = Scanner(phrases, notices, run, gap, share)

    def scan(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        texts = batch.column(text).fill_null("").cast(pa.binary())
        counts, named, quoted = zip(*(scanner.scan(t.as_py()) for t in texts)) if len(texts) else ((), (), ())
        place = [("first", pa.int64())]
        return {
            "n_words": pa.array(counts, pa.int64()),
            "phrases": pa.array(named, pa.list_(pa.struct([("label", pa.string()), *place]))),
            "notices": pa.array(quoted, pa.list_(pa.struct([("label", pa.string()), *place, ("last", pa.int64()), ("share", pa.float64())]))),
        }

    return add_columns(df, scan, SCHEMA)
