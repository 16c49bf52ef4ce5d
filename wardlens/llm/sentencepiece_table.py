"""SentencePiece encoding with a table of last tokens, and decoding.

A merge-type vocabulary joins the best-ranked neighbouring pieces until none
is left to join. Such an encoding has two properties: every neighbouring pair
of its tokens is also the encoding of the pair's own text, and every sequence
of tokens with only such pairs is the encoding of its whole text. So each
prefix of a text has exactly one possible last token: the vocabulary entry
ending there that is compatible with the last token of the prefix before it.
An automaton lists the entries that end at each place, the table keeps the
last token of every prefix, and the ids are read off it backwards. Time grows
with the text, however long it is without a space.

Pieces hold spaces only at their start, so the text falls apart before each
run of spaces, and the ids of short words are remembered within a worker.
"""

from __future__ import annotations

from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame

from wardlens.llm.tables import Memo, add_columns

SPACE = "▁"
PARTS = regex.compile(SPACE + "+[^" + SPACE + "]*")
#: Words up to this many characters are remembered, so many of them at a time.
SHORT, REMEMBERED = 48, 400_000
#: Below every score of a piece.
NONE = float("-inf")


class PrefixTable:
    """The encoder of one model file."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.library.get_piece_size()
        skipped = (self.library.is_control, self.library.is_unknown, self.library.is_byte, self.library.is_unused)
        ids = [i for i in range(size) if not any(test(i) for test in skipped)]
        self.pieces = {i: self.library.id_to_piece(i) for i in ids}
        self.scores = {piece: self.library.get_score(i) for i, piece in self.pieces.items()}
        self.bytes = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if any(SPACE in piece.lstrip(SPACE) for piece in self.scores):
            raise ValueError("a piece holds a space after other characters; texts cannot be cut at spaces")
        self.entries = ahocorasick.Automaton()
        for i, piece in self.pieces.items():
            if self.merged(piece) == [piece]:
                self.entries.add_word(piece, (len(piece), i))
        self.entries.make_automaton()
        self.compatible = Memo(self.is_encoding, 500_000)
        self.neighbours = {piece[k : k + 2] for piece in self.scores for k in range(len(piece) - 1)}
        self.words = Memo(self.encode_word, REMEMBERED)

    def merged(self, text: str) -> list[str]:
        """The plain rule, for texts of one or two tokens: join the best pair, the leftmost of equals."""
        parts, rank = list(text), self.scores.get
        scores = [rank(a + b, NONE) for a, b in zip(parts, parts[1:])]
        while scores and (best := max(scores)) > NONE:
            k = scores.index(best)
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
            del scores[k]
            if k:
                scores[k - 1] = rank(parts[k - 1] + parts[k], NONE)
            if k < len(scores):
                scores[k] = rank(parts[k] + parts[k + 1], NONE)
        return parts

    def is_encoding(self, pair: int) -> bool:
        left, right = self.pieces[pair >> 32], self.pieces[pair & 0xFFFFFFFF]
        return self.merged(left + right) == [left, right]

    def encode_part(self, part: str) -> bytes:
        """Ids of a text that starts with its only run of spaces, as 32-bit integers."""
        size = len(part) + 1
        lengths, tokens = [0] * size, [0] * size  # of the last token of each prefix; length 0: none
        ids = array("i")
        compatible = self.compatible
        start = known = 0  # characters before start are done; prefixes up to known have their last token

        def finish() -> None:
            end, back = known, []
            while end > start:
                back.append(tokens[end])
                end -= lengths[end]
            ids.extend(back[::-1])

        for last, (length, token) in self.entries.iter(part):
            end = last + 1
            if end == known:
                continue
            if last > known:  # characters that no piece holds become bytes
                finish()
                ids.extend(self.bytes[b] for b in part[known:last].encode())
                start = known = last
            before = end - length
            if before == start or (before > start and lengths[before] and compatible[tokens[before] << 32 | token]):
                lengths[end], tokens[end] = length, token
                known = end
        finish()
        if known < len(part):
            ids.extend(self.bytes[b] for b in part[known:].encode())
        return ids.tobytes()

    def encode_word(self, word: str) -> bytes:
        """Ids of a space and ``word``. A last character that no piece joins to the one before it stands alone."""
        if len(word) > 1 and word[-2:] not in self.neighbours:
            return self.words[word[:-1]] + self.encode_part(word[-1])
        return self.encode_part(SPACE + word)

    def encode(self, text: str) -> bytes:
        if not text:
            return b""
        words = text.replace(SPACE, " ").split(" ")
        if "" in words:  # runs of spaces stay with the word after them
            words = [part[1:] for part in PARTS.findall(SPACE + text.replace(" ", SPACE))]
        if max(map(len, words)) <= SHORT:
            return b"".join(map(self.words.__getitem__, words))
        return b"".join([self.words[w] if len(w) <= SHORT else self.encode_part(SPACE + w) for w in words])


@lru_cache(maxsize=2)
def table_of(model: bytes) -> PrefixTable:
    return PrefixTable(model)


def encode_texts(df: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """Add ``ids`` (array of int), each text's ids without begin or end, and ``decoded``, the text they give back.

    A null or empty text has no ids and decodes to the empty text. The model
    file is read where this is called and sent to the tasks (half a megabyte).
    Columns named ``ids`` or ``decoded`` are replaced.
    """
    with open(model_file, "rb") as source:
        model = source.read()

    def work(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        table = table_of(model)
        ids = [table.encode(t or "") for t in batch.column(text).to_pylist()]
        decoded = pa.array([table.library.decode(np.frombuffer(b, np.int32).tolist()) for b in ids], pa.string())
        ends = np.cumsum([0] + [len(b) // 4 for b in ids], dtype=np.int64).astype(np.int32)
        values = pa.array(np.frombuffer(b"".join(ids), np.int32), pa.int32())
        return {"ids": pa.ListArray.from_arrays(pa.array(ends), values), "decoded": decoded}

    return add_columns(df, work, "ids array<int>, decoded string")
