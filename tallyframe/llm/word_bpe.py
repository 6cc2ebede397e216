"""Byte-pair encoding of whole texts, word by word, by a compiled tokenization automaton.

The vocabulary file (a ``tokenizers`` JSON file with word ends and byte
letters) lists merges in order of priority. ``TokenAutomaton`` compiles them
into a deterministic automaton over tokens: a state per token, and an arc for
every token that may follow it in a correct encoding. It starts with the
single byte letters, all of which may follow each other, and applies one
gadget per merge (u, v):

* the arc v is taken away from u's state, since that pair is now joined;
* the new token uv gets an arc wherever u has one;
* its state starts as a copy of v's.

Copies are kept as references to their source with the gadget's number, so the
automaton for tens of thousands of merges stays small; the arcs that words
really use are worked out once and then read from a table. A word has exactly
one path from the start to a word end, and that path is its encoding. Decoding
emits the arcs' labels.

Words repeat, so each task remembers the encodings of the words it has met.
"""

from __future__ import annotations

import json
import re
import unicodedata
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import Any

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.text_bytes import released

#: Encodings of words a task remembers before it starts afresh.
REMEMBERED_WORDS = 450_000
#: Texts' bytes per batch handed back to Spark.
BATCH_BYTES = 4 << 20

# Python also splits at these four separators; the tokenizer's white space does not hold them.
_SEPARATORS = "\x1c\x1d\x1e\x1f"
_SPACES = re.compile("[\t-\r \x85\xa0  -     　]+")


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte: itself if visible, else the next one from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + k) for k, b in enumerate(hidden)}


class WordSplitter:
    """Texts to chunks without white space, and chunks to the words that are encoded one by one."""

    def __init__(self, vocabulary: dict[str, Any]):
        self.special = {t["content"]: t["id"] for t in vocabulary["added_tokens"]}
        self._special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        pattern = next(p["pattern"]["Regex"] for p in vocabulary["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self._words = regex.compile(pattern.replace(r"\s", " "))
        #: Whether letters alone always make one word.
        self.whole = r"|[\p{L}]+|" in pattern
        self._letters = str.maketrans(byte_letters())

    @staticmethod
    def chunks(text: str) -> list[str]:
        if any(s in text for s in _SEPARATORS):
            return [c for c in _SPACES.split(text) if c]
        # Special tokens count only as they are written, so a text that may hold some keeps its capitals here.
        return (text.lower() if text.isascii() and "<" not in text else text).split()

    def words(self, chunk: str) -> Iterator[tuple[str, int | None]]:
        """A chunk's words in byte letters, each with None; special tokens come with their id."""
        if chunk.isascii() and chunk.isprintable() and "<" not in chunk:  # every byte is its own letter
            chunk = chunk.lower()
            for word in [chunk] if self.whole and chunk.isalpha() else self._words.findall(chunk):
                yield word, None
            return
        parts = self._special.split(chunk) if self._special and "<" in chunk else [chunk]
        for part in parts:
            if part in self.special:
                yield part, self.special[part]
            else:
                # Letter by letter: a capital sigma becomes the same small one at a word's end as elsewhere.
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                for word in [part] if self.whole and part.isalpha() else self._words.findall(part):
                    yield word.encode().decode("latin-1").translate(self._letters), None


class TokenAutomaton:
    """States are tokens; ``follows`` tells whether a state has an arc for a token."""

    END = "</w>"

    def __init__(self, vocabulary: dict[str, Any]):
        ids, merges = vocabulary["model"]["vocab"], vocabulary["model"]["merges"]
        self.arcs = {token: k for token, k in ids.items()}
        self.labels = {k: token for token, k in ids.items()}
        size = max(ids.values(), default=0) + 1
        self._size, self._left, self._right = size, [0] * size, [0] * size
        self._born = [-1] * size
        self._joined: dict[int, int] = {}
        self._table: dict[int, bool] = {}
        for number, pair in enumerate(merges):
            self._add(number, *(pair.split(" ") if isinstance(pair, str) else pair))
        self._reach: dict[str, int] = {}
        for token in self.arcs:
            letters = token.removesuffix(self.END)
            self._reach[letters[:3]] = max(self._reach.get(letters[:3], 1), len(letters))

    def _add(self, number: int, left: str, right: str) -> None:
        """The gadget of one merge."""
        u, v, w = self.arcs.get(left), self.arcs.get(right), self.arcs.get(left + right)
        if u is None or v is None or w is None:
            self.arcs.pop(left + right, None)
        elif self._has_arc(u, v, number):
            self._joined[u * self._size + v] = number
            self._left[w], self._right[w], self._born[w] = u, v, number
        else:  # an earlier merge always separates the two, so no path leads here
            del self.arcs[left + right]

    def _has_arc(self, state: int, token: int, before: int) -> bool:
        """Whether ``state`` had an arc for ``token`` when the gadgets numbered below ``before`` had been applied."""
        born, size = self._born, self._size
        while True:
            if self._joined.get(state * size + token, before) < before:
                return False
            if born[token] >= born[state]:
                if born[token] < 0:
                    return True
                # The token took over its left part's arcs, after the pair itself had been joined.
                before, token = born[token] + 1, self._left[token]
                if born[state] == before - 1:  # a token after itself: its own state was copied before
                    before, state = before - 1, self._right[state]
            else:
                before, state = born[state], self._right[state]

    def follows(self, state: int, token: int) -> bool:
        key = state * self._size + token
        known = self._table.get(key)
        if known is None:
            if len(self._table) > 1_000_000:
                self._table.clear()
            known = self._table[key] = self._has_arc(state, token, len(self._born) + 1)
        return known

    def encode(self, word: str) -> list[int]:
        """The labels' ids on the word's path; ``word`` is in byte letters.

        Tries the longest arc first and steps back from dead ends. Only one
        path leads to any point of a word, so no point is passed twice.
        """
        n, arcs, reach = len(word), self.arcs, self._reach
        path: list[int] = []
        starts: list[int] = []
        at, end = 0, n
        while at < n:
            end = min(end, at + max(reach.get(word[at : at + 3], 2), 2))
            while end > at:
                token = arcs.get(word[at:end] if end < n else word[at:] + self.END)
                if token is not None and (not path or self.follows(path[-1], token)):
                    break
                end -= 1
            if end > at:
                path.append(token)
                starts.append(at)
                at, end = end, n
            else:
                end = at - 1
                at = starts.pop()
                path.pop()
        return path


class _Encodings(dict):
    """Chunk to its ids (little-endian 32-bit) and its labels, worked out when first met."""

    def __init__(self, vocabulary: dict[str, Any]):
        super().__init__()
        self.split, self.automaton = WordSplitter(vocabulary), TokenAutomaton(vocabulary)
        self._words: dict[str, tuple[bytes, str]] = {}

    def _word(self, word: str, special: int | None) -> tuple[bytes, str]:
        if special is not None:
            return array("i", [special]).tobytes(), word
        found = self._words.get(word)
        if found is None:
            path = self.automaton.encode(word)
            found = self._words[word] = array("i", path).tobytes(), " ".join([self.automaton.labels[k] for k in path])
        return found

    def __missing__(self, chunk: str) -> tuple[bytes, str]:
        found = [self._word(word, special) for word, special in self.split.words(chunk)]
        if len(found) == 1:
            self[chunk] = found[0]
        else:
            self[chunk] = b"".join([f[0] for f in found]), " ".join([f[1] for f in found])
        return self[chunk]

    def forget_if_full(self) -> None:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
            self._words.clear()


@lru_cache(maxsize=1)
def _encodings(vocabulary_json: str) -> _Encodings:
    """Kept from task to task, since Spark goes on with the same Python process."""
    return _Encodings(json.loads(vocabulary_json))


def text_batches(batch: pa.RecordBatch, column: str, size: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of whole rows with about ``size`` bytes of text."""
    lengths = np.cumsum([len(t) if t else 0 for t in batch.column(column).to_pylist()])
    cuts = np.flatnonzero(np.diff(lengths // size)) + 1
    for start, end in zip([0, *cuts], [*cuts, len(lengths)], strict=True):
        yield batch.slice(start, end - start)


def encoder(vocabulary_json: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _encodings(vocabulary_json)
        for whole in released(batches):
            for batch in text_batches(whole, "text"):
                ids, ends, decoded = [], [0], []
                for text in batch.column("text").to_pylist():
                    found = [known[c] for c in known.split.chunks(text or "")]
                    own = b"".join([f[0] for f in found])
                    ids.append(own)
                    ends.append(ends[-1] + len(own) // 4)
                    decoded.append(" ".join([f[1] for f in found]))
                    known.forget_if_full()
                values = pa.array(np.frombuffer(b"".join(ids), "<i4"))
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), lists, pa.array(decoded, pa.string())], names=["doc_id", "ids", "decoded"]
                )

    return run


def encode_documents(docs: DataFrame, vocabulary_json: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every document's id, token ``ids`` and the text ``decoded`` from them.

    ``vocabulary_json`` is the vocabulary file's content. A null or empty text
    has no ids and decodes to the empty text. Other columns are not read.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>, decoded string"
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary_json)  # a file of fixed size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from encoder(shared.value)(batches)

    return rows.mapInArrow(run, schema)
