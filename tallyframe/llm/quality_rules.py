"""Quality rules: counts of each document's words, symbols and repeats, judged by an isolation forest.

Two fixed rules reject a document at once: fewer than ``MIN_WORDS`` words, or
more than ``MAX_REPEAT_PERCENT`` percent of its words inside 8-word windows
that occur at least twice in it. For all others an isolation forest looks at
the statistics together: random axis-parallel splits cut off an unusual
document after few steps, so a short mean path marks it. How short is too
short is set from labelled rows, so that nearly all good ones stay.

The forest's trees are grown on all documents that pass the fixed rules, and the
threshold is set on all labelled ones. The shares count in steps, so all documents
together make up a few thousand combinations at most; only these and their counts are collected.

Null and empty texts have all counts zero and are rejected for having too few
words. Without labelled good and bad rows only the two fixed rules apply. The input's
other columns are not read.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.llm.text_bytes import SPACE, Piece, map_text, mix, range_hash, repeated, running_hash, sums, words

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW = 8
SYMBOLS = "#*$%&|<>"

TREES = 100
TREE_DEPTH = 8
#: Shares count in steps of this size, so that a few stray marks do not set a document apart.
SHARE_STEP = 0.05
#: Share of labelled good rows that the forest may reject.
GOOD_LOSS = 0.002

_symbol = np.zeros(256, bool)
_symbol[list(SYMBOLS.encode())] = True
_upper = np.zeros(256, bool)
_upper[65:91] = True

#: ``n_echo_words`` equal the word before them; ``n_inner_capitals`` follow another capital.
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_echo_words", "n_inner_capitals")
_FIELDS = pa.schema([(c, pa.int64()) for c in COUNTS])


def text_counts(piece: Piece) -> dict[str, np.ndarray]:
    """The statistics in ``COUNTS`` for every text of a piece."""
    data, starts, ends = piece.data, piece.starts, piece.ends
    n, rows = len(data), len(piece)
    at, until, first = words(piece)
    total = running_hash(data)
    in_words = (~SPACE[data]) & ((data & 0xC0) != 0x80)

    # Windows of eight words, keyed by their words' hashes and their row.
    word, row = range_hash(total, at, until), np.repeat(np.arange(rows, dtype=np.uint64), np.diff(first))
    covered = np.zeros(len(at), np.int64)
    if len(at) >= WINDOW:
        key = mix(row[: 1 - WINDOW])
        for k in range(WINDOW):
            key = key * np.uint64(0x100000001B3) + word[k : len(word) - WINDOW + 1 + k]
        whole = np.flatnonzero(row[: 1 - WINDOW] == row[WINDOW - 1 :])
        found = whole[repeated(key[whole])[0]]
        steps = np.zeros(len(at) + 1, np.int64)
        steps[found] += 1
        steps[found + WINDOW] -= 1
        covered = (np.cumsum(steps[:-1]) > 0).astype(np.int64)

    # Lines that hold a word, keyed likewise. A row's first line starts with the row.
    breaks = np.flatnonzero(data == 10)
    line = np.unique(np.concatenate([starts[ends > starts], breaks + 1]))
    line = line[line < n]
    stop = np.minimum(np.append(breaks, n)[np.searchsorted(breaks, line)], ends[np.searchsorted(starts, line, "right") - 1])
    full = np.searchsorted(at, stop) > np.searchsorted(at, line)
    line, stop = line[full], stop[full]
    owner = np.searchsorted(starts, line, "right") - 1
    again = repeated(range_hash(total, line, stop) ^ mix(owner.astype(np.uint64)))[1]

    echo = np.zeros(len(at), bool)
    echo[1:] = (word[1:] == word[:-1]) & (row[1:] == row[:-1])
    inner = _upper[data]
    inner[1:] &= inner[:-1].copy()

    return {
        "n_words": np.diff(first),
        "word_chars": sums(in_words, starts, ends),
        "n_symbols": sums(_symbol[data], starts, ends),
        "n_dup_lines": np.bincount(owner[again], minlength=rows),
        "n_repeat_words": sums(covered, first[:-1], first[1:]),
        "n_echo_words": sums(echo, first[:-1], first[1:]),
        "n_inner_capitals": sums(inner, starts, ends),
    }


def measure(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id and ``COUNTS``."""
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, " + ", ".join(f"{c} bigint" for c in COUNTS)
    return rows.mapInArrow(map_text("text", ["doc_id"], _FIELDS, text_counts), schema)


#: What the forest splits on: shares that are near zero in ordinary prose of any length and language.
SHARES = (("n_symbols", "word_chars"), ("n_echo_words", "n_words"), ("n_inner_capitals", "word_chars"))


def features(counts: dict[str, np.ndarray]) -> np.ndarray:
    """The ``SHARES`` of every text, in whole steps of ``SHARE_STEP``."""
    return np.floor(np.column_stack([counts[part] / np.maximum(counts[whole], 1) for part, whole in SHARES]) / SHARE_STEP)


def _usual_path(n: np.ndarray | float) -> np.ndarray:
    """Mean path length of an unsuccessful search in a binary search tree of ``n`` rows."""
    n = np.asarray(n, float)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + 0.5772156649) - 2 * (n - 1) / np.maximum(n, 1), (n == 2) * 1.0)


@dataclass
class IsolationForest:
    """Complete binary trees in heap order: node k's children are 2k + 1 and 2k + 2; leaves have no feature."""

    feature: np.ndarray
    cut: np.ndarray
    path: np.ndarray
    depth: int
    usual: float

    @classmethod
    def fit(
        cls, x: np.ndarray, copies: np.ndarray | None = None, trees: int = TREES, depth: int = TREE_DEPTH, seed: int = 7
    ) -> IsolationForest:
        """Grow every tree on all rows of ``x``; row k stands for ``copies[k]`` equal ones."""
        rng = np.random.default_rng(seed)
        copies = np.ones(len(x), np.int64) if copies is None else copies
        nodes = 2 ** (depth + 1) - 1
        feature, cut = np.full((trees, nodes), -1, np.int16), np.zeros((trees, nodes))
        path = np.zeros((trees, nodes))
        for t in range(trees):
            todo = [(0, 0, np.arange(len(x)))]
            while todo:
                node, level, rows = todo.pop()
                part = x[rows]
                low, high = (part.min(0), part.max(0)) if len(part) else (np.zeros(1), np.zeros(1))
                uneven = np.flatnonzero(high > low)
                if level == depth or not len(uneven):
                    path[t, node] = level + _usual_path(copies[rows].sum())
                    continue
                f = rng.choice(uneven)
                feature[t, node], cut[t, node] = f, rng.uniform(low[f], high[f])
                left = part[:, f] < cut[t, node]
                todo += [(2 * node + 1, level + 1, rows[left]), (2 * node + 2, level + 1, rows[~left])]
        return cls(feature, cut, path, depth, float(max(_usual_path(copies.sum()), 1.0)))

    def score(self, x: np.ndarray) -> np.ndarray:
        """Anomaly score from 0 to 1; higher means isolated sooner."""
        total, every = np.zeros(len(x)), np.arange(len(x))
        for feature, cut, path in zip(self.feature, self.cut, self.path, strict=True):
            node = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                f = feature[node]
                node = np.where(f < 0, node, 2 * node + 1 + (x[every, f] >= cut[node]))
            total += path[node]
        return 2.0 ** (-total / len(self.path) / self.usual)


def threshold(good: np.ndarray, bad: np.ndarray, loss: float = GOOD_LOSS, copies: np.ndarray | None = None) -> float:
    """Half way from the score that all but ``loss`` of the good rows stay within to the next bad row's score.

    ``copies`` says how many good rows have each score in ``good``, one each by default.
    Infinite, so that nothing is rejected, where no bad row lies beyond the good ones.
    """
    if not len(good) or not len(bad):
        return float("inf")
    order = np.argsort(good)
    until = np.cumsum(np.ones(len(good), np.int64) if copies is None else copies[order])
    limit = float(good[order][np.searchsorted(until, np.ceil((until[-1] - 1) * (1 - loss)), "right")])
    return (limit + float(bad[bad > limit].min())) / 2 if (bad > limit).any() else float("inf")


def judge_documents(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    with_row: bool = False,
) -> DataFrame:
    """Every document's id, counts, ``base_failed``, ``anomaly`` and ``kept``.

    ``labels`` has the id column and ``quality`` (1 good, 0 bad). ``with_row``
    adds the document's own columns as the struct ``row``, so that a filter
    needs no join.
    """
    passes = (F.col("n_words") >= MIN_WORDS) & (100 * F.col("n_repeat_words") <= MAX_REPEAT_PERCENT * F.col("n_words"))
    known = labels.groupBy(F.col(id_column).alias("doc_id")).agg(
        F.count_if(F.col("quality").cast("int") == 1).alias("good"), F.count_if(F.col("quality").cast("int") == 0).alias("bad")
    )
    steps = [
        F.floor(F.col(part) / F.greatest(F.col(whole), F.lit(1)) / F.lit(SHARE_STEP)).alias(f"share{k}")
        for k, (part, whole) in enumerate(SHARES)
    ]
    shares = measure(docs, id_column, text_column).where(passes).select("doc_id", *steps).join(known, "doc_id", "left")
    found = shares.groupBy(*[f"share{k}" for k in range(len(SHARES))]).agg(
        F.count(F.lit(1)).alias("documents"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("good", "bad")]
    ).toPandas()

    forest, limit = None, float("inf")
    if len(found):
        # In a fixed order, so that the same documents always grow the same trees.
        cells = found.sort_values(list(found.columns)).to_numpy(np.int64)
        x, (documents, good, bad) = cells[:, : len(SHARES)].astype(float), cells[:, len(SHARES) :].T
        forest = IsolationForest.fit(x, documents)
        scores = forest.score(x)
        limit = threshold(scores[good > 0], scores[bad > 0], copies=good[good > 0])

    def with_score(piece: Piece) -> dict[str, np.ndarray]:
        found = text_counts(piece)
        return found | {"anomaly": forest.score(features(found)) if forest else np.zeros(len(piece))}

    # A carried row brings its text along, which then isn't sent a second time.
    carried = F.struct("*").alias("row") if with_row else F.col(text_column).cast("string").alias("text")
    texts = docs.select(F.col(id_column).alias("doc_id"), carried)
    text = (lambda batch: pc.struct_field(batch.column("row"), text_column).cast(pa.string())) if with_row else "text"
    fields = _FIELDS.append(pa.field("anomaly", pa.float64()))
    schema = T.StructType([f for f in texts.schema if f.name != "text"])
    for c in COUNTS:
        schema = schema.add(c, "long")
    judged = texts.mapInArrow(map_text(text, schema.names[: 1 + with_row], fields, with_score), schema.add("anomaly", "double"))
    return judged.withColumn("base_failed", ~passes).withColumn(
        "kept", ~F.col("base_failed") & (F.col("anomaly") < F.lit(limit))
    )
