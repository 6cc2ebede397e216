"""Document quality from how well two compression dictionaries fit the text.

One Zstandard dictionary is trained on text labelled good, one on text
labelled bad. A text compresses better with the dictionary whose material it
resembles, so the difference of the two compressed sizes, divided by the
text's length, tells the two kinds apart. A logistic curve fitted on labelled
rows that trained neither dictionary turns that difference, read beside the
compressed size itself (mere repetition compresses far below prose), into the
probability that the text is good.

Texts are compressed whole, in blocks of ``BLOCK_BYTES`` that each start from
the dictionary, so a long text counts evenly from start to end.

The dictionaries and the curve use a bounded sample of labelled rows
(``LABELLED_ROWS`` per label). Null and empty texts have sizes zero and
get the curve's value there. If one label is missing, every score is the share
of good rows (0.5 without any label).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.samples import sample_per_class
from tallyframe.llm.text_bytes import Piece, map_text

LABELLED_ROWS = 3_000
DICTIONARY_BYTES = 32 << 10
BLOCK_BYTES = 2 << 10
LEVEL = 3


def _blocks(data: np.ndarray) -> list[bytes]:
    return [data[k : k + BLOCK_BYTES].tobytes() for k in range(0, len(data), BLOCK_BYTES)]


def _dictionary(texts: list[bytes]) -> bytes:
    """A trained dictionary; too little text to train on is taken as it is."""
    blocks = [b for t in texts for b in _blocks(np.frombuffer(t, np.uint8))]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, blocks, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b"".join(blocks)[-DICTIONARY_BYTES:]


@dataclass
class CompressionClassifier:
    """Plain data, so Spark can send it to the tasks; compressors are made where it is used."""

    good: bytes = b""
    bad: bytes = b""
    weights: tuple[float, ...] = (0.0, 0.0)
    offset: float = 0.0

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        found = []
        for content in (self.bad, self.good):
            words = zstandard.ZstdCompressionDict(content)
            words.precompute_compress(level=LEVEL)
            found.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=words, write_content_size=False))
        return found

    def measure(self, piece: Piece) -> np.ndarray:
        """Per text, each for a byte of it: what the bad dictionary needs more than the good one, and the smaller size."""
        out = np.zeros((len(piece), 2))
        if not (self.good and self.bad):
            return out
        bad, good = self.compressors()
        for k, (start, end) in enumerate(zip(piece.starts.tolist(), piece.ends.tolist(), strict=True)):
            if end > start:
                blocks = _blocks(piece.data[start:end])
                with_bad, with_good = (sum(len(x.compress(b)) for b in blocks) for x in (bad, good))
                out[k] = (with_bad - with_good) / (end - start), min(with_bad, with_good) / (end - start)
        return out

    def score(self, measured: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(measured @ np.array(self.weights) + self.offset, -30, 30)))


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, steps: int = 50) -> tuple[tuple[float, ...], float]:
    """Weights and offset of the fitted curve (Newton steps, lightly held towards zero)."""
    middle, scale = x.mean(0), np.maximum(x.std(0), 1e-9)
    z = np.column_stack([(x - middle) / scale, np.ones(len(x))])
    w, hold = np.zeros(z.shape[1]), np.full(z.shape[1], 1e-2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        curve = (z * (weight * p * (1 - p))[:, None]).T @ z + np.diag(hold)
        w -= np.linalg.solve(curve, z.T @ (weight * (p - y)) + hold * w)
    own = w[:-1] / scale
    return tuple(own.tolist()), float(w[-1] - own @ middle)


def fit(texts: list[bytes], quality: np.ndarray, good_share: float) -> CompressionClassifier:
    """Dictionaries from every other row of each label, the curve from the rest.

    ``good_share`` is the share of good rows among all labelled ones; the curve's rows are weighted to it.
    """
    turn = np.zeros(len(texts), int)
    for label in (0, 1):
        turn[quality == label] = np.arange((quality == label).sum()) % 2
    build = [[t for t, q, k in zip(texts, quality, turn, strict=True) if q == label and k == 0 and t] for label in (1, 0)]
    share = min(max(good_share, 0.001), 0.999)
    if not (build[0] and build[1]):
        return CompressionClassifier(offset=float(np.log(share / (1 - share))))
    model = CompressionClassifier(_dictionary(build[0]), _dictionary(build[1]))
    rest = [k for k in range(len(texts)) if turn[k] == 1] or list(range(len(texts)))
    ends = np.cumsum([len(texts[k]) for k in rest])
    data = np.frombuffer(b"".join(texts[k] for k in rest), np.uint8)
    y = quality[rest].astype(float)
    weight = np.where(y == 1, share / max(y.mean(), 1e-9), (1 - share) / max(1 - y.mean(), 1e-9))
    model.weights, model.offset = _logistic(model.measure(Piece(0, data, np.append(0, ends[:-1]), ends)), y, weight)
    return model


def train(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          rows_per_label: int = LABELLED_ROWS) -> CompressionClassifier:
    """Fit on the labelled rows of ``labels`` (the id column and ``quality``, 1 good, 0 bad)."""
    known = labels.select(F.col(id_column).alias("_id"), F.col("quality").cast("int").alias("quality"))
    known = known.where(F.col("_id").isNotNull() & F.col("quality").isin(0, 1))
    share = known.agg(F.avg("quality")).first()[0]
    known = sample_per_class(known, "_id", "quality", rows_per_label)
    texts = docs.select(F.col(id_column).alias("_id"), F.col(text_column).cast("string").alias("text"))
    # The sample's size is bounded by rows_per_label, so it can go to every task.
    rows = texts.join(F.broadcast(known), "_id").orderBy("_id").select("quality", "text").toPandas()
    return fit([(t or "").encode() for t in rows["text"]], rows["quality"].to_numpy(), 0.5 if share is None else share)


def score_documents(docs: DataFrame, model: CompressionClassifier, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every document's id, ``size_difference`` per byte and ``score`` (0 to 1, higher: likelier good)."""
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))

    def measure(piece: Piece) -> dict[str, np.ndarray]:
        measured = model.measure(piece)
        return {"size_difference": measured[:, 0], "score": model.score(measured)}

    fields = pa.schema([("size_difference", pa.float64()), ("score", pa.float64())])
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, size_difference double, score double"
    return rows.mapInArrow(map_text("text", ["doc_id"], fields, measure), schema)
