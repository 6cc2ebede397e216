"""Secrets in text: fixed patterns, and a conditional random field that finds what they miss.

The patterns (``BASE_PATTERNS``) always count. Beside them every word is tagged
as the begin of a secret, its inside, or outside, by a linear-chain conditional
random field. It looks at a word's shape (length, digits, capitals, marks, how
often letters and digits alternate), the two words before and the one after,
and how the file as a whole looks. The best tagging is found by Viterbi's
algorithm. A word that is outside by more than any neighbour could outweigh
splits the text, so only the few doubtful stretches need the search.

The field learns from a bounded sample in which the patterns' own findings mark
the secrets: half of ``SAMPLE_ROWS`` documents hold a finding, however rare those are,
half hold none, and at most ``SAMPLE_WINDOWS`` stretches of their words are used. Only where the
patterns find nothing in any document do they count alone.

Spans are in code points, with exclusive ends. A null or empty text has none.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.samples import hashed_part
from tallyframe.llm.text_bytes import SPACE, Piece, pieces, range_hash, released, running_hash, words

#: Kind, pattern, group that holds the secret, and its least length; in order of listing.
BASE_PATTERNS = (
    ("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]+", 0, 16),
)
KINDS = ("assign", "access", "hex", "model")

SAMPLE_ROWS = 4_000
SAMPLE_WINDOWS = 10_000
WINDOW = 12
STEPS = 120
WORD_BUCKETS = 4_096

#: Holds wherever one of the patterns finds something, for Spark's own pattern matching.
ANY_FINDING = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{12}|AKIA[A-Z0-9]{14}|[0-9a-f]{16}"""
)

_assign = re.compile(BASE_PATTERNS[0][1], re.ASCII | re.IGNORECASE)
# Failing shorter matches of these two never hide a longer one, so the least length can stand in the pattern.
_access, _hex = re.compile(r"AKIA[A-Z0-9]{14,}"), re.compile(r"[0-9a-f]{16,}")

_kind = {name: np.zeros(256, bool) for name in ("digit", "upper", "lower", "hex")}
_kind["digit"][48:58] = _kind["upper"][65:91] = _kind["lower"][97:123] = True
_kind["hex"][list(b"0123456789abcdef")] = True
_small = np.arange(256, dtype=np.uint8)
_small[65:91] += 32


def base_spans(text: str) -> list[tuple[int, int, str, int]]:
    """Start, end, kind and start of the secret itself for every finding of the fixed patterns."""
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), m.end(), "assign", m.start(2)) for m in _assign.finditer(text) if m.end(2) - m.start(2) >= 12]
    if "AKIA" in text:
        found += [(m.start(), m.end(), "access", m.start()) for m in _access.finditer(text)]
    return found + [(m.start(), m.end(), "hex", m.start()) for m in _hex.finditer(text)]


def _level(values: np.ndarray, steps: tuple[float, ...]) -> np.ndarray:
    return np.searchsorted(steps, values, "right")


def word_features(piece: Piece) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words' starts, ends and rows, and one row of feature numbers per word (all below ``FEATURES``)."""
    data = piece.data
    at, until, first = words(piece)
    row = np.repeat(np.arange(len(piece)), np.diff(first))
    if not len(at):
        return at, until, row, np.zeros((0, 7), np.int64)
    count = {k: np.add.reduceat(m[data], at, dtype=np.int32) for k, m in _kind.items() if k != "hex"}
    length = until - at
    digit = _kind["digit"][data]
    switch = np.zeros(len(data), bool)
    switch[1:] = (digit[1:] != digit[:-1]) & ~SPACE[data[1:]] & ~SPACE[data[:-1]]
    switches = np.add.reduceat(switch, at, dtype=np.int32)
    marks = length - count["digit"] - count["upper"] - count["lower"]
    size = _level(length, (4, 8, 12, 16, 20, 24, 32, 48, 80))
    shape = (size * 4 + _level(count["digit"] / length, (1e-9, 0.2, 0.95))) * 4 + _level(switches, (1, 3, 8))
    letters = _level(count["upper"], (1, 2)) * 4 + _level(marks / length, (1e-9, 0.15, 0.5))
    word = (range_hash(running_hash(_small[data]), at, until) >> np.uint64(40)).astype(np.int64) % WORD_BUCKETS
    before, further, after = np.zeros_like(word), np.zeros_like(word), np.zeros_like(word)
    before[1:] = np.where(row[1:] == row[:-1], word[:-1], 0)
    further[2:] = np.where(row[2:] == row[:-2], word[:-2], 0)
    after[:-1] = np.where(row[1:] == row[:-1], word[1:], 0)
    share = np.bincount(row, count["digit"] > 0, len(piece)) / np.maximum(np.diff(first), 1)
    file = _level(share, (1e-9, 0.02, 0.2))[row]
    parts, offset = [], 0
    for values, n in zip((shape, letters, before, further, after, file, size * 4 + file), _SIZES, strict=True):
        parts.append(values + offset)
        offset += n
    return at, until, row, np.column_stack(parts)


_SIZES = (160, 12, WORD_BUCKETS, WORD_BUCKETS, WORD_BUCKETS, 4, 40)
FEATURES = sum(_SIZES)
OUTSIDE, BEGIN, INSIDE = 0, 1, 2


@dataclass
class TagField:
    """Weights of every feature for every tag, and of every tag after another."""

    weights: np.ndarray = field(default_factory=lambda: np.zeros((FEATURES, 3), np.float32))
    follow: np.ndarray = field(default_factory=lambda: np.zeros((3, 3), np.float32))

    def tags(self, features: np.ndarray, row: np.ndarray) -> np.ndarray:
        """The best tag sequence of every row."""
        out = np.zeros(len(row), np.int8)
        score = np.zeros((len(row), 3), np.float32)
        for k in range(features.shape[1]):
            score += self.weights[features[:, k]]
        # Setting one word outside changes two steps between tags at most.
        doubtful = score[:, 0] - score[:, 1:].max(1) <= 2 * (self.follow.max() - self.follow.min())
        at = np.flatnonzero(doubtful)
        for run in np.split(at, np.flatnonzero((np.diff(at) > 1) | (np.diff(row[at]) > 0)) + 1) if len(at) else []:
            inner_start = run[0] > 0 and row[run[0] - 1] == row[run[0]]
            inner_end = run[-1] + 1 < len(row) and row[run[-1] + 1] == row[run[-1]]
            best, back = score[run[0]] + (self.follow[OUTSIDE] if inner_start else 0), []
            for k in run[1:]:
                step = best[:, None] + self.follow
                back.append(step.argmax(0))
                best = step.max(0) + score[k]
            tag = int((best + (self.follow[:, OUTSIDE] if inner_end else 0)).argmax())
            for k, pointer in zip(run[::-1], [*back[::-1], None], strict=True):
                out[k] = tag
                tag = int(pointer[tag]) if pointer is not None else tag
        return out


def fit(features: np.ndarray, tags: np.ndarray, steps: int = STEPS) -> TagField:
    """Maximum likelihood with a small penalty, for windows (n, ``WINDOW``) of words, by forward and backward sums."""
    n, length, _ = features.shape
    model = TagField(np.zeros((FEATURES, 3)), np.zeros((3, 3)))
    seen_w, seen_t = np.full((FEATURES, 3), 1e-6), np.full((3, 3), 1e-6)
    truth = np.eye(3)[tags]
    pairs = np.einsum("nta,ntb->ab", truth[:, :-1], truth[:, 1:])
    for _ in range(steps):
        score = model.weights[features].sum(2)
        ahead, behind = np.zeros((n, length, 3)), np.zeros((n, length, 3))
        ahead[:, 0] = score[:, 0]
        for t in range(1, length):
            ahead[:, t] = np.logaddexp.reduce(ahead[:, t - 1, :, None] + model.follow, axis=1) + score[:, t]
        for t in range(length - 2, -1, -1):
            behind[:, t] = np.logaddexp.reduce(model.follow + (behind[:, t + 1] + score[:, t + 1])[:, None, :], axis=2)
        total = np.logaddexp.reduce(ahead[:, -1], axis=1)
        chance = np.exp(ahead + behind - total[:, None, None])
        joint = np.exp(
            ahead[:, :-1, :, None] + model.follow + (behind[:, 1:] + score[:, 1:])[:, :, None, :] - total[:, None, None, None]
        )
        slope = np.zeros((FEATURES, 3))
        for k in range(features.shape[2]):
            for tag in range(3):
                slope[:, tag] += np.bincount(features[:, :, k].ravel(), (truth - chance)[:, :, tag].ravel(), FEATURES)
        slope -= 0.05 * model.weights
        slope_t = pairs - joint.sum((0, 1)) - 0.05 * model.follow
        seen_w += slope**2
        seen_t += slope_t**2
        model.weights += 0.5 * slope / np.sqrt(seen_w)
        model.follow += 0.5 * slope_t / np.sqrt(seen_t)
    return TagField(model.weights.astype(np.float32), model.follow.astype(np.float32))


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows of words around the patterns' findings, and one at a fixed place of every text."""
    for batch in released(batches):
        for piece in pieces(batch.column("text")):
            at, until, row, features = word_features(piece)
            tags, chosen = np.zeros(len(at), np.int8), []
            begin = np.searchsorted(row, np.arange(len(piece) + 1))
            for k, (start, end) in enumerate(zip(piece.starts.tolist(), piece.ends.tolist(), strict=True)):
                text = piece.data[start:end].tobytes().decode()
                centres = [begin[k] + (begin[k + 1] - begin[k]) // 2]
                for _, stop, _, secret in base_spans(text):
                    low, high = (start + len(text[:x].encode()) for x in (secret, stop))
                    own = np.arange(np.searchsorted(until, low, "right"), np.searchsorted(at, high))
                    tags[own] = INSIDE
                    tags[own[:1]] = BEGIN
                    centres.append(own[0] if len(own) else begin[k])
                chosen += [max(begin[k], min(c - WINDOW // 2, begin[k + 1] - WINDOW)) for c in centres if begin[k + 1] - begin[k] >= WINDOW]
            place = np.array(chosen, int)[:, None] + np.arange(WINDOW)
            yield pa.RecordBatch.from_arrays(
                [pa.array([f.tobytes() for f in features[place]] if len(place) else [], pa.binary()),
                 pa.array([t.tobytes() for t in tags[place]] if len(place) else [], pa.binary())], names=["features", "tags"])


def train(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", sample_rows: int = SAMPLE_ROWS,
          sample_windows: int = SAMPLE_WINDOWS) -> TagField | None:
    """Learn from a sample of documents with and without findings; None if no document has any."""
    holds = F.coalesce(F.col(text_column).cast("string").rlike(ANY_FINDING), F.lit(False))
    with_findings, every = docs.agg(F.count_if(holds), F.count(F.lit(1))).first()
    if not with_findings:
        return None
    shares = [min(1.0, sample_rows / 2 / max(n, 1)) for n in (with_findings, every - with_findings)]
    chosen = docs.where(hashed_part(id_column, F.when(holds, shares[0]).otherwise(shares[1])))
    found = chosen.select(F.col(text_column).cast("string").alias("text")).mapInArrow(_windows, "features binary, tags binary").distinct()
    found = found.orderBy(F.xxhash64("features", "tags")).limit(sample_windows).toPandas()
    if not len(found):
        return None
    features = np.frombuffer(b"".join(found["features"]), np.int64).reshape(len(found), WINDOW, len(_SIZES))
    tags = np.frombuffer(b"".join(found["tags"]), np.int8).reshape(len(found), WINDOW)
    return fit(features, tags) if tags.any() else None


def find(piece: Piece, model: TagField | None) -> list[list[tuple[int, int, str, int]]]:
    """Every row's spans (start, end, kind, start of the secret itself) by start, then kind."""
    hexes = np.append(0, np.cumsum(_kind["hex"][piece.data], dtype=np.int32))
    long = np.zeros(len(piece.data) + 1, np.int32)
    if len(piece.data) >= 16:
        np.cumsum(hexes[16:] - hexes[:-16] == 16, out=long[1 : len(hexes) - 15])
        long[len(hexes) - 15 :] = long[len(hexes) - 16]
    extra: dict[int, list[tuple[int, int]]] = {}
    if model is not None:
        at, until, row, features = word_features(piece)
        tags = model.tags(features, row)
        for k in np.flatnonzero(tags).tolist():
            own = extra.setdefault(int(row[k]), [])
            if tags[k] == INSIDE and own and k and tags[k - 1] and row[k - 1] == row[k]:
                own[-1] = (own[-1][0], int(until[k]))
            else:
                own.append((int(at[k]), int(until[k])))
    out = []
    for k, (start, end) in enumerate(zip(piece.starts.tolist(), piece.ends.tolist(), strict=True)):
        raw = piece.data[start:end].tobytes()
        if k not in extra and long[end] == long[start] and b"=" not in raw and b":" not in raw and b"AKIA" not in raw:
            out.append([])
            continue
        text = raw.decode()
        found = base_spans(text)
        for low, high in extra.get(k, []):
            low, high = (len(raw[: x - start].decode()) for x in (low, high))
            while low < high and not text[low].isalnum():
                low += 1
            while high > low and not text[high - 1].isalnum():
                high -= 1
            if low < high and not any(low < e and s < high for s, e, _, _ in found):
                found.append((low, high, "model", low))
        out.append(sorted(found, key=lambda s: (s[0], KINDS.index(s[2]))))
    return out


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("secret", pa.int64())]))


def find_secrets(docs: DataFrame, model: TagField | None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every document's id and ``spans``: kind, start, end, and where the ``secret`` itself starts."""
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [own for piece in pieces(batch.column("text")) for own in find(piece, model)]
            spans = [[{"kind": k, "start": s, "end": e, "secret": v} for s, e, k, v in own] for own in found]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, _SPANS)], names=["doc_id", "spans"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, spans array<struct<kind:string,start:bigint,end:bigint,secret:bigint>>")


def mask_secrets(docs: DataFrame, model: TagField | None, text_column: str = "text", mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in the text replaced by ``mask``; all other columns and texts stay."""

    def masked(text: str, spans: list[tuple[int, int, str, int]]) -> str:
        parts, at = [], 0
        for secret, end in sorted((v, e) for _, e, _, v in spans):
            if secret >= at:
                parts += [text[at:secret], mask]
            at = max(at, end)
        return "".join([*parts, text[at:]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in released(batches):
            place = batch.schema.get_field_index(text_column)
            for piece in pieces(batch.column(place)):
                own = batch.slice(piece.first, len(piece))
                texts = [masked(t.as_py(), spans) if spans else t.as_py() for t, spans in zip(own.column(place), find(piece, model), strict=True)]
                yield own.set_column(place, batch.schema.field(place), pa.array(texts, own.column(place).type))

    return docs.mapInArrow(run, docs.schema)
