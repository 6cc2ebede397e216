"""Benchmark items that leaked into documents: every exact copy, and reworded ones by latent semantic retrieval.

An exact copy has an item's words one after another, whatever spaces and marks
separate them. All of these are found, of items of any length, by hashes of word runs.

For reworded items texts are read as passages of ``2 * BLOCK`` words, each half
over the last, and passages as TF-IDF vectors, with words counted over all
documents. Even the most frequent word keeps a little weight, since it may owe
its frequency to copies of an item. A randomised singular value decomposition of
the benchmark's passages, summed up by Spark in two passes, gives the directions
in which items differ. Every passage of every document is projected on them,
brought to length 1 and compared with the items' passages; that search only
proposes. A proposal counts if the item's words and the text around the passage
have a long enough common subsequence: ``COPIED`` of the item alone, or
``REWORDED`` of it together with its answer (its last words). Items with fewer
than ``LEAST_WORDS`` words are too short to be told when reworded, so only their
exact copies count.

The benchmark is handled in parts of at most ``PART_ITEMS`` items, so what goes
to the tasks has a bounded size however large it grows. Case does not matter,
and anything but letters and digits separates words. In scripts written without
spaces every character is a word. Null and empty texts hold no leak, and items
without any word have no copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.text_bytes import Piece, pieces, range_hash, released, running_hash

BLOCK = 16
LEAST_WEIGHT = 0.3
DIRECTIONS = 256
LEAST_COSINE = 0.5
COPIED = 0.8
REWORDED = 0.5
ANSWER_WORDS = 6
ANSWER_SHARE = 0.8
LEAST_WORDS = 8
PART_ITEMS = 2_000

_WORD = r"[\p{L}\p{M}\p{N}]"
_SPACELESS = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tai_Le}\p{New_Tai_Lue}\p{Tai_Tham}\p{Javanese}\p{Balinese}]"
_LAST = 0x323B0  # no letters or digits from here on


@lru_cache(maxsize=1)
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """Each character's small form, and its kind: 0 separates words, 1 is part of one, 2 is a word."""
    every = "".join(map(chr, range(_LAST)))
    small, kind = np.arange(_LAST + 1, dtype=np.uint32), np.zeros(_LAST + 1, np.uint8)
    for k, c in enumerate(every):
        for form in (c.lower(), c.lower().casefold()):  # the second joins the two small sigmas
            if len(form) == 1:
                small[k] = ord(form)
    for value, found in ((1, f"{_WORD}+"), (2, f"(?:(?={_WORD}){_SPACELESS})+")):
        for run in regex.finditer(found, every):
            kind[run.start() : run.end()] = value
    return small, kind


def _decoded(piece: Piece) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The piece's characters, and each row's start and end among them."""
    data = piece.data
    wide = np.flatnonzero(data >= 0xC0)
    inner = np.flatnonzero((data & 0xC0) == 0x80)
    if not len(wide) and not len(inner):
        return data, piece.starts, piece.ends
    code, padded = data.astype(np.uint32), np.append(data, np.zeros(3, np.uint8))
    a, b, c, d = (padded[wide + k].astype(np.uint32) & (0xFF if k == 0 else 0x3F) for k in range(4))
    three, four = (a & 0xF) << 12 | b << 6 | c, (a & 7) << 18 | b << 12 | c << 6 | d
    code[wide] = np.minimum(np.where(a < 0xE0, (a & 0x1F) << 6 | b, np.where(a < 0xF0, three, four)), _LAST)
    return np.delete(code, inner), piece.starts - np.searchsorted(inner, piece.starts), piece.ends - np.searchsorted(inner, piece.ends)


def word_hashes(piece: Piece) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word, and each row's first word (with the word count last)."""
    small, kinds = _characters()
    data, starts, ends = _decoded(piece)
    kind = kinds[data]
    joined = np.zeros(len(data) + 1, bool)  # whether a character goes on with the word before it
    joined[1:-1] = (kind[1:] == 1) & (kind[:-1] == 1)
    joined[starts] = joined[ends] = False
    at = np.flatnonzero((kind > 0) & ~joined[:-1])
    until = np.flatnonzero((kind > 0) & ~joined[1:]) + 1
    return range_hash(running_hash(small[data]), at, until), np.searchsorted(at, np.append(starts, len(data)))


@dataclass
class Terms:
    """The benchmark's words, found through a table of their hashes' first bits."""

    hashes: np.ndarray
    weight: np.ndarray | None = None

    def __post_init__(self):
        self.table = np.full(1 << 20, -1, np.int32)
        self.table[(self.hashes >> np.uint64(44)).astype(np.int64)] = np.arange(len(self.hashes))
        own = self.table[(self.hashes >> np.uint64(44)).astype(np.int64)] == np.arange(len(self.hashes))
        self.rest = np.flatnonzero(~own)  # words whose place in the table another one took

    def number(self, found: np.ndarray) -> np.ndarray:
        """Each word's number; words the benchmark does not have get the next one after all."""
        k = self.table[(found >> np.uint64(44)).astype(np.int64)]
        out = np.where((k >= 0) & (self.hashes[k] == found), k, len(self.hashes))
        for r in self.rest:
            out[found == self.hashes[r]] = r
        return out


def _blocks(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start word and row of every block."""
    count = -(-np.diff(first) // BLOCK)
    row = np.repeat(np.arange(len(count)), count)
    return first[:-1][row] + BLOCK * (np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)), row


def _joined(values: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Each block's values plus those of the next block of its row."""
    out = values.copy()
    same = np.flatnonzero(row[1:] == row[:-1])
    out[same] += values[same + 1]
    return out


def passages(numbers: np.ndarray, first: np.ndarray, terms: Terms, basis: np.ndarray, least: int = 1):
    """Projections of all passages with ``least`` or more words of the benchmark: start word, row, vector."""
    start, row = _blocks(first)
    if not len(start):
        return start, row, np.zeros((0, basis.shape[1]), np.float32)
    known = np.flatnonzero(numbers < len(terms.hashes))
    block = np.searchsorted(start, known, "right") - 1
    count = _joined(np.bincount(block, minlength=len(start)), row)
    chosen = np.flatnonzero(count >= least)
    wanted = np.zeros(len(start) + 1, bool)
    wanted[chosen] = wanted[chosen + 1] = True
    known, block = known[wanted[block]], block[wanted[block]]
    half = np.zeros((len(start) + 1, basis.shape[1]), np.float32)
    if len(known):
        weighted = basis * terms.weight[:, None]
        edges = np.flatnonzero(np.append(True, block[1:] != block[:-1]))
        place = np.arange(len(known)) - np.repeat(edges, np.diff(np.append(edges, len(known))))
        for k in range(int(place.max()) + 1):  # every block's first word, then every second one, and so on
            own = np.flatnonzero(place == k)
            half[block[own]] += weighted[numbers[known[own]]]
    follows = (np.append(row, -1)[chosen + 1] == row[chosen])[:, None]
    return start[chosen], row[chosen], half[chosen] + half[chosen + 1] * follows


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


class Copies:
    """Finds exact copies of items: by their first words, then by all of them."""

    def __init__(self, items: list[list[int]]):
        self.own = np.array([k for k, words in enumerate(items) if words], np.int64)
        hashes, starts = [], []
        for k in self.own:
            total, n = running_hash(np.array(items[k], np.uint64)), len(items[k])
            ends = np.array([min(n, LEAST_WORDS), n])
            starts.append((int(ends[0]), int(range_hash(total, np.zeros(1, np.int64), ends[:1])[0]), n))
            hashes.append(int(range_hash(total, np.zeros(1, np.int64), ends[1:])[0]))
        hashes = np.array(hashes, np.uint64)
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.own = hashes[order], self.own[order]
        #: For each number of first words: their hashes, ascending, and the lengths of items that start so.
        self.starts = {}
        for size in {s[0] for s in starts}:
            firsts = sorted({s[1:] for s in starts if s[0] == size})
            self.starts[size] = np.array([f[0] for f in firsts], np.uint64), np.array([f[1] for f in firsts])

    def search(self, found: np.ndarray, first: np.ndarray) -> set[tuple[int, int]]:
        """Row and item of every copy."""
        total, out = running_hash(found), set()
        for size, (hashes, lengths) in self.starts.items():
            at = np.arange(max(len(found) - size + 1, 0))
            at, k = _equal(range_hash(total, at, at + size), hashes)
            row, until = np.searchsorted(first, at, "right") - 1, at + lengths[k]
            inside = until <= first[row + 1]
            place, item = _equal(range_hash(total, at[inside], until[inside]), self.hashes)
            out.update(zip(row[inside][place].tolist(), self.own[item].tolist(), strict=True))
        return out


def _equal(values: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all equal pairs in ``values`` and in ``keys``, which ascend."""
    bits = np.zeros(1 << 16, bool)
    bits[(keys >> np.uint64(48)).astype(np.int64)] = True
    likely = np.flatnonzero(bits[(values >> np.uint64(48)).astype(np.int64)])
    low, high = (np.searchsorted(keys, values[likely], side) for side in ("left", "right"))
    count = high - low
    return np.repeat(likely, count), np.arange(count.sum()) - np.repeat(np.cumsum(count) - count - low, count)


def common_words(masks: dict[int, int], n: int, text: list[int]) -> int:
    """Length of the longest common subsequence of ``text`` and an item of ``n`` words, given where each word stands in it."""
    row = full = (1 << n) - 1
    for word in text:
        hit = row & masks.get(word, 0)
        if hit:
            row = ((row + hit) | (row - hit)) & full
    return n - row.bit_count()


def _masks(item: list[int]) -> dict[int, int]:
    found: dict[int, int] = {}
    for k, word in enumerate(item):
        found[word] = found.get(word, 0) | 1 << k
    return found


@dataclass
class Index:
    """What a task needs to search one part of the benchmark."""

    terms: Terms
    basis: np.ndarray
    queries: np.ndarray
    query_item: np.ndarray
    items: list[list[int]]
    ids: list
    copies: Copies

    def search(self, piece: Piece) -> Iterator[tuple[int, int, float, bool]]:
        """Row, item, share of the item found, and whether its answer is there, for every leak."""
        found, first = word_hashes(piece)
        done = self.copies.search(found, first)
        for r, item in done:
            yield r, item, 1.0, True
        if not len(self.queries):
            return
        start, row, vectors = passages(self.terms.number(found), first, self.terms, self.basis, 2)
        sets, longest = [set(words) for words in self.items], max(map(len, self.items))
        for low in range(0, len(start), 4096):
            near = _unit(vectors[low : low + 4096]) @ self.queries.T >= LEAST_COSINE
            last, around = -1, set()
            for p, q in zip(*(x.tolist() for x in np.nonzero(near)), strict=True):
                r, item = int(row[low + p]), int(self.query_item[q])
                if (r, item) in done:
                    continue
                words, n = self.items[item], len(self.items[item])
                at = int(start[low + p])
                if p != last:
                    last, around = p, set(found[max(first[r], at - longest) : min(first[r + 1], at + 2 * BLOCK + longest)].tolist())
                if len(sets[item] - around) > (1 - REWORDED) * n:  # too few of its words are near in any order
                    continue
                text = found[max(first[r], at - n) : min(first[r + 1], at + 2 * BLOCK + n)].tolist()
                share = common_words(_masks(words), n, text) / n
                if share >= REWORDED:
                    answer = words[-ANSWER_WORDS:]
                    have = common_words(_masks(answer), len(answer), text) >= ANSWER_SHARE * len(answer)
                    if share >= COPIED or have:
                        done.add((r, item))
                        yield r, item, share, have


def _count_terms(terms: Terms):
    """How many blocks' worth of words each task saw, and how often each of the benchmark's words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, blocks = np.zeros(len(terms.hashes) + 1, np.int64), 0
        for batch in released(batches):
            for piece in pieces(batch.column("text")):
                found, first = word_hashes(piece)
                count += np.bincount(terms.number(found), minlength=len(count))
                blocks += int((-(-np.diff(first) // BLOCK)).sum())
        count[-1] = blocks
        seen = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(count[seen])], names=["term", "n"])

    return run


def _apply_passages(terms: Terms, guess: np.ndarray):
    """One row per task: its passages' matrix, transposed, times the matrix times ``guess``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(guess.shape, np.float32)
        for batch in batches:
            for piece in pieces(batch.column("text")):
                found, first = word_hashes(piece)
                numbers = terms.number(found)
                start, row, vectors = passages(numbers, first, terms, guess)
                for at, r, vector in zip(start, row, vectors, strict=True):
                    own = numbers[at : min(at + 2 * BLOCK, first[r + 1])]
                    weight = terms.weight[own]
                    np.add.at(total, own, weight[:, None] * (vector / (weight @ weight)))
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["total"])

    return run


def directions(items: DataFrame, terms: Terms, rank: int = DIRECTIONS, passes: int = 2) -> np.ndarray:
    """The leading right singular directions of the items' passages, by a randomised range search."""
    size = len(terms.hashes)
    basis = np.random.default_rng(5).standard_normal((size + 1, min(rank, size))).astype(np.float32)
    for _ in range(passes):
        basis[-1] = 0
        parts = items.select("text").mapInArrow(_apply_passages(terms, basis), "total binary").collect()
        total = sum(np.frombuffer(p["total"], np.float32).reshape(basis.shape) for p in parts)
        total[-1] = 0
        left, strength, _ = np.linalg.svd(total, full_matrices=False)
        basis = np.ascontiguousarray(left * (strength > 1e-6 * max(strength.max(), 1e-9)), np.float32)
    return basis


def _build_index(docs: DataFrame, items: DataFrame) -> Index | None:
    rows = items.select("item_id", "text").orderBy("item_id", "text").toPandas()  # at most a part of the benchmark
    column = pa.array(rows["text"], pa.string())
    parts = [(p, *word_hashes(p)) for p in pieces(column)]
    own = [h[a:b].tolist() for _, h, f in parts for a, b in zip(f[:-1], f[1:], strict=True)]
    if not any(own):
        return None
    terms = Terms(np.unique(np.concatenate([h for _, h, _ in parts])))
    counts = docs.select("text").mapInArrow(_count_terms(terms), "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n"))
    seen = np.zeros(len(terms.hashes) + 1)
    for row in counts.collect():
        seen[row["term"]] = row["n"]
    blocks = max(seen[-1], 1.0)
    terms.weight = np.maximum(np.log((blocks + 1) / (seen + 1)), LEAST_WEIGHT).astype(np.float32)
    basis = directions(items, terms)
    queries, owner = [], []
    for piece, found, first in parts:
        start, row, vectors = passages(terms.number(found), first, terms, basis)
        # An item's last block alone is also in the passage before it, so it is searched for only if there is no other.
        used = (np.diff(first)[row] >= LEAST_WORDS) & ((start == first[row]) | (start + BLOCK < first[row + 1]))
        queries.append(_unit(vectors[used]))
        owner.append(row[used] + piece.first)
    return Index(terms, basis, np.concatenate(queries), np.concatenate(owner), own, rows["item_id"].tolist(), Copies(own))


def _indexes(texts: DataFrame, benchmark: DataFrame, part_items: int) -> Iterator[Index]:
    """An index for every part of the benchmark that holds any words."""
    items = benchmark.select("item_id", F.col("text").cast("string").alias("text"))
    parts = max(1, -(-items.count() * 5 // (part_items * 4)))  # hashed parts differ a little in size
    for part in range(parts):
        index = _build_index(texts, items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part))
        if index is not None:
            yield index


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
               part_items: int = PART_ITEMS) -> DataFrame:
    """One row per document and leaked item: ``doc_id``, ``item_id``, ``share`` of its words in order, ``answer`` found."""
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    kinds = [x.schema[c].dataType.simpleString() for x, c in ((texts, "doc_id"), (benchmark, "item_id"))]
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, share double, answer boolean"
    context = docs.sparkSession.sparkContext
    found = [texts.mapInArrow(_search(context.broadcast(x)), schema) for x in _indexes(texts, benchmark, part_items)]
    return reduce(DataFrame.union, found) if found else docs.sparkSession.createDataFrame([], schema)


def drop_leaks(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", part_items: int = PART_ITEMS) -> DataFrame:
    """The rows of ``docs`` that hold no item. Each is judged where it is read, so ids may repeat or be null."""
    kept = docs
    for index in _indexes(docs.select(F.col(text_column).alias("text")), benchmark, part_items):
        kept = kept.mapInArrow(_clean(docs.sparkSession.sparkContext.broadcast(index), text_column), docs.schema)
    return kept


def _clean(shared, text_column: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in released(batches):
            for piece in pieces(batch.column(text_column)):
                clean = np.ones(len(piece), bool)
                clean[[leak[0] for leak in shared.value.search(piece)]] = False
                yield batch.slice(piece.first, len(piece)).filter(pa.array(clean))

    return run


def _search(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            leaks = [(r + p.first, index.ids[i], s, a) for p in pieces(batch.column("text")) for r, i, s, a in index.search(p)]
            if leaks:
                rows, ids, shares, answers = zip(*leaks, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(rows)), pa.array(ids), pa.array(shares), pa.array(answers)],
                    names=["doc_id", "item_id", "share", "answer"],
                )

    return run
