"""Token-id files, packed by Re-Pair grammars and readable from any document on.

Documents are put in order of their id, encoded with the ``tokenizers`` library
and closed with an end id. A file row is a shard: whole documents of about
``SHARD_TOKENS`` ids whose frequent neighbouring pairs are replaced by new
symbols, again and again, until a pass saves little. The row holds

* ``rules``: the two symbols each new symbol stands for, ``rounds`` saying how
  many were added per pass, and ``lengths``, how many ids each expands to;
* ``symbols``: what is left of the shard, and ``places``, where each document
  starts in it. No pair crosses documents, so one can be expanded alone.

Files are Parquet tables with little-endian 32-bit numbers in binary columns.
Shards are numbered within their ``part``; parts and numbers ascend with the
document ids. A null or empty text holds just the end id. Rows with equal or
null ids are all kept, nulls first.
"""

from __future__ import annotations

import gc
import json
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.llm.word_bpe import WordSplitter

SHARD_TOKENS = 1 << 20
#: Pairs replaced in one pass at most, and the least number of times each must occur.
PASS_PAIRS = 4_096
LEAST_COUNT = 4
#: A pass that shortens the shard by less than this share is the last.
LEAST_GAIN = 0.03
REMEMBERED_WORDS = 1_500_000

_BINS = 18


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers ``starts[k]`` to ``starts[k] + lengths[k] - 1`` for every k, one after another."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


def compress(ids: np.ndarray, ends: np.ndarray) -> dict[str, np.ndarray]:
    """The grammar of one shard; ``ends`` are the documents' ends in ``ids``."""
    s, base = ids.astype(np.int64), int(ids.max()) + 1
    last = np.zeros(len(s), bool)
    last[ends - 1] = True
    rules, rounds, size = [], [], base
    owner, number = np.zeros((2, (1 << _BINS) + 1), np.int64)
    while len(s) > 1:
        key = (s[:-1] << 32) | s[1:]
        bins = ((key * np.int64(0x1E3779B97F4A7C15)) >> (64 - _BINS)) & ((1 << _BINS) - 1)
        bins[last[:-1]] = 1 << _BINS
        counts = np.bincount(bins, minlength=(1 << _BINS) + 1)
        counts[-1] = 0
        often = counts[counts >= LEAST_COUNT]
        least = int(np.partition(often, -PASS_PAIRS)[-PASS_PAIRS]) if len(often) > PASS_PAIRS else LEAST_COUNT
        count = counts[bins]
        # Of overlapping pairs the more frequent is replaced, of equally frequent ones always the same, of equal ones in a row every other.
        weight = ((count << (_BINS + 1)) | bins) << 1
        same = np.flatnonzero(bins[1:] == bins[:-1]) + 1
        run = np.maximum.accumulate(np.where(np.diff(same, prepend=-1) > 1, np.arange(len(same)), 0))
        weight[same] += (np.arange(len(same)) - run) & 1
        weight[same[run == np.arange(len(same))] - 1] += 1
        ahead = weight[1:] > weight[:-1]
        best = count >= least
        best[1:] &= ahead
        best[:-1] &= ~ahead
        at = np.flatnonzero(best)
        # One pair of each bin is replaced in a pass, chosen anew where it makes up less than half; the others wait.
        own, pair = bins[at], key[at]
        owner[own] = pair
        other = owner[own] != pair
        rare = 2 * np.bincount(own[other], minlength=len(owner)) > np.bincount(own, minlength=len(owner))
        other &= rare[own]
        owner[own[other]] = pair[other]
        same = owner[own] == pair
        at, own = at[same], own[same]
        times = np.bincount(own, minlength=len(owner))
        used = np.flatnonzero(times >= LEAST_COUNT)
        number[:] = -1
        number[used] = np.arange(len(used))
        which = number[own]
        at, which, pairs = at[which >= 0], which[which >= 0], owner[used]
        if len(at) < LEAST_GAIN * len(s):
            break
        rules.append(np.column_stack([pairs >> 32, pairs & 0xFFFFFFFF]))
        rounds.append(len(pairs))
        s[at], last[at] = size + which, last[at + 1]
        keep = np.ones(len(s), bool)
        keep[at + 1] = False
        s, last, size = s[keep], last[keep], size + len(pairs)
    rules = np.concatenate(rules) if rules else np.zeros((0, 2), np.int64)
    places = np.append(0, np.flatnonzero(last) + 1)
    lengths = np.diff(_table(base, rules, np.array(rounds, int))[1])[base:]
    return {"base": base, "rules": rules, "rounds": np.array(rounds, int), "lengths": lengths, "symbols": s, "places": places}


def _table(base: int, rules: np.ndarray, rounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All symbols' expansions one after another, and where each starts (with the end last)."""
    flat, starts = np.arange(base), np.arange(base + 1)
    for pairs in np.split(rules, np.cumsum(rounds)[:-1]) if len(rounds) else []:
        both = pairs.ravel()
        lengths = starts[both + 1] - starts[both]
        ends = starts[-1] + np.cumsum(lengths.reshape(-1, 2).sum(1))
        flat, starts = np.append(flat, flat[_ranges(starts[both], lengths)]), np.append(starts, ends)
    return flat, starts


def expand(base: int, rules: np.ndarray, rounds: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """The ids that ``symbols``, any part of a shard, stand for."""
    flat, starts = _table(base, rules, rounds)
    return flat[_ranges(starts[symbols], starts[symbols + 1] - starts[symbols])]


class _Encodings(dict):
    """Chunk of text to its ids, by the library's model, worked out when first met."""

    def __init__(self, vocabulary_json: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.split, self.model = WordSplitter(json.loads(vocabulary_json)), Tokenizer.from_str(vocabulary_json).model
        self._words: dict[str, bytes] = {}

    def _word(self, word: str) -> bytes:
        return array("i", [t.id for t in self.model.tokenize(word)]).tobytes()

    def __missing__(self, chunk: str) -> bytes:
        if chunk[-1] in ".,;:!?" and chunk[:-1].isalpha() and self.split.whole:  # a word and one mark
            self[chunk] = ids = self[chunk[:-1]] + self[chunk[-1]]
            return ids
        found = []
        for word, special in self.split.words(chunk):
            if special is not None:
                ids = array("i", [special]).tobytes()
            elif word.isascii():  # its own chunk
                ids = self._word(word) if word == chunk else self[word]
            else:
                ids = self._words.get(word)
                if ids is None:
                    ids = self._words[word] = self._word(word)
            found.append(ids)
        self[chunk] = ids = b"".join(found)
        return ids

    def text(self, text: str | None) -> bytes:
        if len(self) + len(self._words) > REMEMBERED_WORDS:
            self.clear()
            self._words.clear()
        return b"".join(map(self.__getitem__, self.split.chunks(text or "")))


@lru_cache(maxsize=1)
def _encodings(vocabulary_json: str) -> _Encodings:
    """Kept from task to task, since Spark goes on with the same Python process."""
    return _Encodings(vocabulary_json)


_BINARY = ("rules", "rounds", "lengths", "symbols", "places")


def _pack(vocabulary_json: str, end_id: int, shard_tokens: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, part, number = _encodings(vocabulary_json), TaskContext.get().partitionId(), 0
        end = array("i", [end_id]).tobytes()
        docs, held, size = [], [], 0
        # The word tables hold no cycles, and walking through them again and again takes a fifth of the time.
        gc.disable()

        def shard() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(held), "<i4")
            found = compress(ids, np.cumsum([len(h) // 4 for h in held]))
            binary = [pa.array([found[c].astype("<i4").tobytes()]) for c in _BINARY]
            ints = [pa.array([x], pa.int64()) for x in (part, number, len(ids), found["base"])]
            return pa.RecordBatch.from_arrays(
                [*ints, pa.ListArray.from_arrays([0, len(docs)], pa.concat_arrays(docs)), *binary],
                names=["part", "number", "n_tokens", "base", "doc_ids", *_BINARY],
            )

        for batch in batches:
            for k, text in enumerate(batch.column("text").to_pylist()):
                own = known.text(text) + end
                docs.append(batch.column("doc_id").slice(k, 1))
                held.append(own)
                size += len(own) // 4
                if size >= shard_tokens:
                    yield shard()
                    docs, held, size, number = [], [], 0, number + 1
        if held:
            yield shard()
        gc.enable()

    return run


def write_tokens(docs: DataFrame, path: str, vocabulary_json: str, end_id: int = 1, shard_tokens: int = SHARD_TOKENS,
                 id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode every document and write the files to ``path``, in ascending order of id."""
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    schema = f"part bigint, number bigint, n_tokens bigint, base bigint, doc_ids array<{kind}>, " + ", ".join(f"{c} binary" for c in _BINARY)
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    packed = ordered.mapInArrow(_pack(vocabulary_json, end_id, shard_tokens), schema)
    packed.write.option("compression", "zstd").parquet(path)


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(len(batch)):
            row = {c: np.frombuffer(batch.column(c)[k].as_buffer(), "<i4").astype(np.int64) for c in _BINARY}
            flat, starts = _table(batch.column("base")[k].as_py(), row["rules"].reshape(-1, 2), row["rounds"])
            lengths = starts[row["symbols"] + 1] - starts[row["symbols"]]
            ids = flat[_ranges(starts[row["symbols"]], lengths)].astype("<i4")
            place = np.append(0, np.cumsum(lengths))[row["places"]]
            n = len(place) - 1
            content = pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer((place * 4).astype(np.int32)), pa.py_buffer(ids)])
            same = [pa.array(np.full(n, batch.column(c)[k].as_py())) for c in ("part", "number")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_ids")[k].values, *same, pa.array(place[:-1]), content], names=["doc_id", "part", "number", "offset", "ids"]
            )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every document's id, its ``part``, shard ``number``, ``offset`` in the shard, and ``ids`` as little-endian 32-bit numbers."""
    files = spark.read.parquet(path)
    kind = files.schema["doc_ids"].dataType.elementType.simpleString()
    return files.mapInArrow(_unpack, f"doc_id {kind}, part bigint, number bigint, offset bigint, ids binary")


def shard_starts(spark: SparkSession, path: str) -> DataFrame:
    """Each shard's ``part``, ``number`` and ``before``, the ids of all shards before it."""
    sizes = spark.read.parquet(path).select("part", "number", "n_tokens")
    earlier = (Window.unboundedPreceding, -1)
    # One row per part, as many as the writing job had tasks.
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(*earlier)), F.lit(0)).alias("parts_before")
    )
    within = F.coalesce(F.sum("n_tokens").over(Window.partitionBy("part").orderBy("number").rowsBetween(*earlier)), F.lit(0))
    return sizes.withColumn("within", within).join(parts, "part").select(
        "part", "number", (F.col("parts_before") + F.col("within")).alias("before")
    )
