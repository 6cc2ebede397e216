"""Ranked search for words: which documents match each query item best, in exact integers.

A word's weight ``w`` falls with the documents that hold it, and its impact in a
document rises with its occurrences there, less so in a long document. A
document's score for an item is the sum of weight times impact over the item's words.

All scores come from dense matrix products. For a tile of documents only the
words that both they and the items hold get a column, so one product of
(documents x words) with (words x items) scores the whole tile. All factors are
whole numbers, and a product covers so few words at a time that its sums stay
below 2**53, where float64 is exact; longer sums go on in 64-bit integers.
Each task keeps the best documents per item, with all rows that tie for the
last place until ids settle it.

Words are runs of ASCII letters, digits and any other characters beyond ASCII;
only A to Z are lower-cased. Words are compared by 64-bit hashes. Items that share an
id count as one item with all their words, so repeated rows change nothing.
Null texts and texts without words are in no result and not in the statistics.
Repeated documents are ranked one by one; those with null ids come last among
equals. Whole texts count, however long. Other columns are not read.

Items are handled in passes of ``PASS_BYTES`` of their text, so what is sent to
every task stays bounded; a larger set of items takes more passes over the documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tallyframe.llm.text_bytes import Piece, pieces, range_hash, running_hash, words

TOP = 50
PASS_BYTES = 8 << 20
TILE_DOCS, TILE_WORDS, TILE_ITEMS = 512, 4096, 256
#: An impact lies below this.
MAX_IMPACT = 1_000_000

_gap = np.ones(256, bool)
_gap[48:58] = _gap[65:91] = _gap[97:123] = _gap[128:] = False
_lower = np.arange(256, dtype=np.uint8)
_lower[65:91] += 32


def text_terms(piece: Piece) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every word's hash and row, and the number of words per row."""
    at, until, first = words(piece, _gap)
    counts = np.diff(first)
    return range_hash(running_hash(_lower[piece.data]), at, until), np.repeat(np.arange(len(piece)), counts), counts


@dataclass
class Items:
    """Items as postings: word k, with hash ``terms[k]``, stands in items ``item[first[k]:first[k + 1]]``."""

    ids: pa.Array
    terms: np.ndarray
    first: np.ndarray
    item: np.ndarray

    def matches(self, piece: Piece) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Row, word number and occurrences of all words that items hold, by row; and every row's word count."""
        hashes, row, counts = text_terms(piece)
        place = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        known = self.terms[place] == hashes
        pairs, times = np.unique(row[known] * len(self.terms) + place[known], return_counts=True)
        return pairs // len(self.terms), pairs % len(self.terms), times, counts

    def columns(self, words: np.ndarray, low: int, high: int) -> np.ndarray:
        """The (words x items) tile: 1 where an item from ``low`` up to ``high`` holds the word."""
        size = self.first[words + 1] - self.first[words]
        own = np.repeat(np.arange(len(words)), size)
        item = self.item[np.repeat(self.first[words] - np.cumsum(size) + size, size) + np.arange(size.sum())]
        tile, inside = np.zeros((len(words), high - low)), (item >= low) & (item < high)
        tile[own[inside], item[inside] - low] = 1
        return tile


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch["text"]):
            hashes, row, _ = text_terms(piece)
            yield pa.RecordBatch.from_arrays([batch["item_id"].take(pa.array(row + piece.first)), pa.array(hashes.view("i8"))], names=["item_id", "term"])


def read_items(items: DataFrame) -> Items | None:
    """The items (``item_id``, ``text``) of one pass; None if they hold no word."""
    kind = items.schema["item_id"].dataType.simpleString()
    found = items.mapInArrow(_item_terms, f"item_id {kind}, term bigint").distinct().toArrow().combine_chunks()
    if not len(found):
        return None
    coded = found["item_id"].combine_chunks().dictionary_encode("encode")
    terms, word = np.unique(found["term"].to_numpy().view("u8"), return_inverse=True)
    order = np.argsort(word, kind="stable")
    item = coded.indices.to_numpy()[order]
    return Items(coded.dictionary, terms, np.searchsorted(word[order], np.arange(len(terms) + 1)), item)


def statistics(docs: DataFrame, items: Items) -> tuple[int, int, np.ndarray]:
    """Documents with a word, all their words, and the documents that hold each of the items' words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(items.terms) + 2, np.int64)
        for batch in batches:
            for piece in pieces(batch["text"]):
                _, word, _, counts = items.matches(piece)
                totals += np.bincount(word, minlength=len(totals))
                totals[-2:] += (np.count_nonzero(counts), counts.sum())
        place = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(totals[place])], names=["place", "n"])

    totals = np.zeros(len(items.terms) + 2, np.int64)
    for place, n in docs.select("text").mapInArrow(count, "place bigint, n bigint").groupBy("place").agg(F.sum("n")).collect():
        totals[place] = n
    return int(totals[-2]), int(totals[-1]), totals[:-2]


class Best:
    """The best documents of every item so far."""

    def __init__(self, items: int, top: int):
        self.top, self.least = top, np.ones(items, np.int64)
        self.rows = [np.zeros(0, np.int64) for _ in range(4)]

    def add(self, item: np.ndarray, score: np.ndarray, unnamed: np.ndarray, doc: np.ndarray) -> None:
        item, score, unnamed, doc = (np.concatenate(p) for p in zip(self.rows, (item, score, unnamed, doc), strict=True))
        order = np.lexsort((doc, unnamed, -score, item))
        item = item[order]
        place = np.arange(len(item)) - np.searchsorted(item, item)
        order = order[place < self.top]
        self.rows = [item[place < self.top], score[order], unnamed[order], doc[order]]
        full = place == self.top - 1
        self.least[item[full]] = self.rows[1][place[place < self.top] == self.top - 1]


def best_documents(docs: DataFrame, items: Items, top: int = TOP) -> DataFrame:
    """For one pass of items: ``item_id``, ``doc_id`` and ``score`` of each task's best documents."""
    n_docs, n_words, holding = statistics(docs, items)
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)
    # As many words at a time as keep every sum exact in float64.
    width = min(TILE_WORDS, max(1, (2**53 - 1) // (max(1, int(weight.max())) * MAX_IMPACT)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(items.ids), top)
        for batch in batches:
            unnamed = batch["doc_id"].is_null().to_numpy(zero_copy_only=False).astype(np.int64)
            ids = batch["doc_id"].fill_null(0).to_numpy()
            for piece in pieces(batch["text"]):
                row, word, times, counts = items.matches(piece)
                length = np.array([50 + 50 * n * n_docs // max(n_words, 1) for n in counts.tolist()], np.int64)
                impact = weight[word] * (1_000_000_000 * times // (1000 * times + 20 * length[row]))
                full = np.unique(row)
                for tile in np.split(full, range(TILE_DOCS, len(full), TILE_DOCS)):
                    if not len(tile):
                        continue
                    own = slice(*np.searchsorted(row, [tile[0], tile[-1] + 1]))
                    used, column = np.unique(word[own], return_inverse=True)
                    line = np.searchsorted(tile, row[own])
                    for low in range(0, len(items.ids), TILE_ITEMS):
                        high = min(low + TILE_ITEMS, len(items.ids))
                        score = np.zeros((len(tile), high - low), np.int64)
                        for left in range(0, len(used), width):
                            part = used[left : left + width]
                            inside = (column >= left) & (column < left + width)
                            impacts = np.zeros((len(tile), len(part)))
                            impacts[line[inside], column[inside] - left] = impact[own][inside]
                            score += (impacts @ items.columns(part, low, high)).astype(np.int64)
                        at, item = np.nonzero(score >= best.least[low:high])
                        place = tile[at] + piece.first
                        best.add(item + low, score[at, item], unnamed[place], ids[place])
        item, score, unnamed, doc = best.rows
        yield pa.RecordBatch.from_arrays(
            [items.ids.take(pa.array(item)), pa.array(doc, mask=unnamed > 0), pa.array(score)], names=["item_id", "doc_id", "score"]
        )

    kind = from_arrow_type(items.ids.type).simpleString()
    return docs.select("doc_id", "text").mapInArrow(search, f"item_id {kind}, doc_id bigint, score bigint")


def search(
    docs: DataFrame, items: DataFrame, top: int = TOP, id_column: str = "doc_id", text_column: str = "text",
    item_column: str = "item_id", item_text: str = "text", pass_bytes: int = PASS_BYTES,
) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of each item's ``top`` best documents, equal scores by id."""
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    items = items.select(F.col(item_column).alias("item_id"), F.col(item_text).cast("string").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-size // pass_bytes)
    found = []
    for number in range(passes):
        own = read_items(items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number))
        if own is not None:
            found.append(best_documents(docs, own, top))
    if not found:
        return items.limit(0).selectExpr("item_id", "0 AS rank", "0L AS doc_id", "0L AS score")
    # Tasks' lists meet in groups first, so that no task reads the lists of all others for an item.
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    rows = reduce(DataFrame.union, found).withColumn("group", F.pmod(F.spark_partition_id(), F.lit(64)))
    for keys in (["item_id", "group"], ["item_id"]):
        rows = rows.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= top)
    return rows.select("item_id", "rank", "doc_id", "score")
