"""Token ids of whole documents by a lower-casing word tokenizer, cut into pieces of bounded length."""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from string import punctuation

import numpy as np
import pyarrow as pa
import regex
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers.pre_tokenizers import ByteLevel

#: Separators that ``str.split`` takes for white space and the tokenizer doesn't.
SEPARATORS = regex.compile("[\x1c-\x1f]")
#: Latin letters, common accents included, in either case. The lower case of İ ends in a mark, which is no letter.
LATIN = "".join(c for c in map(chr, range(0x180)) if c.isalpha() and c != "İ")
#: A word of Latin letters and the signs after it, or any other word; one on each line.
WORD = re.compile(rf"([{LATIN}]+)([{re.escape(punctuation)}]*)$|.+", re.MULTILINE)
#: Words remembered before the ones not used since go, at most about twice as many; and texts whose new words are encoded together.
REMEMBERED, TOGETHER = 150_000, 500


class WordTokenizer:
    """Ids of texts from the ids of their words.

    The tokenizer drops white space and never joins across it, so each word
    can be encoded alone and remembered. New words of a group of texts are
    encoded in one call.
    """

    def __init__(self, definition: str):
        self.library = tokenizers.Tokenizer.from_str(definition)
        self.merges = tokenizers.Tokenizer(self.library.model)
        # The merge model reads bytes, each written as a character of its own.
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.as_bytes = str.maketrans({c: as_bytes(c)[0][0] for c in LATIN if not c.isascii()})
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encode_directly(self, text: str) -> bytes:
        return array("I", self.library.encode(text, add_special_tokens=False).ids).tobytes()

    def learn_letters(self, words: list[str]) -> None:
        """Lower-case words of Latin letters go to the merge model without the steps before it."""
        written = [w if w.isascii() else w.translate(self.as_bytes) for w in words]
        coded = self.merges.encode(written, is_pretokenized=True, add_special_tokens=False)
        ids = array("I", coded.ids).tobytes()
        ends = np.searchsorted(np.array(coded.word_ids, np.int64), np.arange(len(words)), "right") * 4
        start = 0
        for word, end in zip(words, ends.tolist()):
            self.known[word] = ids[start:end]
            start = end

    def learn(self, words: set[str]) -> None:
        """Remember the ids of ``words``, and of few others. Signs after Latin letters are a token apart from them."""
        known = self.known
        if len(known) > REMEMBERED:
            self.older, known = known, {}
            self.known = known
        new = words.difference(known)
        again = new & self.older.keys()
        known.update(zip(again, map(self.older.__getitem__, again)))
        new = list(new - again)
        parts = WORD.findall("\n".join(new))
        lower = [letters.lower() for letters, _ in parts]
        if letters := {w for w in lower if w and w not in known}:
            self.learn_letters(list(letters))
        for word, start, (_, signs) in zip(new, lower, parts):
            if not start:
                known[word] = self.encode_directly(word)
            elif not signs:
                known[word] = known[start]
            else:
                if signs not in known:
                    known[signs] = self.encode_directly(signs)
                known[word] = known[start] + known[signs]

    def encode(self, text: str) -> bytes:
        return next(self.encode_all([text]))

    def encode_all(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text, as unsigned 32-bit numbers."""
        for first in range(0, len(texts), TOGETHER):
            some = texts[first : first + TOGETHER]
            split = [None if SEPARATORS.search(t) else t.split() for t in some]
            self.learn(set().union(*filter(None, split)))
            for text, words in zip(some, split):
                yield self.encode_directly(text) if words is None else b"".join(map(self.known.__getitem__, words))


@lru_cache(maxsize=2)
def tokenizer_of(definition: str) -> WordTokenizer:
    return WordTokenizer(definition)


def token_pieces(
    df: DataFrame, tokenizer_file: str, length: int = 2048, end_id: int = 0, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Each document's ids and then ``end_id``, cut into pieces of at most ``length`` ids.

    Returns ``key``, ``piece`` (from 0), ``start`` (ids of the document before
    the piece), ``length`` and ``ids`` (little-endian unsigned 32-bit). Only
    the last piece of a document can be shorter than ``length``. A null or
    empty text is one piece holding the end id. Rows with equal keys are
    separate documents.
    """
    with open(tokenizer_file, encoding="utf-8") as source:
        definition = source.read()
    fields = T._parse_datatype_string("piece int, start long, length long, ids binary").fields
    schema = T.StructType([df.schema[key], *fields])
    end = np.array([end_id], np.uint32).tobytes()

    def run(batches):
        encode_all = tokenizer_of(definition).encode_all
        for whole in batches:
            for first in range(0, whole.num_rows, 500):
                batch = whole.slice(first, 500)
                rows, pieces, ids = [], [], []
                for row, coded in enumerate(encode_all([t or "" for t in batch.column(text).to_pylist()])):
                    coded += end
                    cut = [coded[k : k + 4 * length] for k in range(0, len(coded), 4 * length)]
                    rows += [row] * len(cut)
                    pieces += range(len(cut))
                    ids += cut
                piece = np.array(pieces, np.int32)
                columns = [
                    batch.column(key).take(pa.array(rows, pa.int64())),
                    pa.array(piece),
                    pa.array(piece.astype(np.int64) * length),
                    pa.array([len(b) // 4 for b in ids], pa.int64()),
                    pa.array(ids, pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=schema.fieldNames())

    return df.select(key, text).mapInArrow(run, schema)
