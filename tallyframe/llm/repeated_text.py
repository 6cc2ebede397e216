"""Remove every byte that a long string found elsewhere covers, by suffix sorting where it can matter.

A byte goes if any ``LENGTH``-byte string over it also starts at another place,
in the same text or another. Sorting all suffixes of a corpus would move each
many times over, so the work is narrowed first, without losing a match:

1. Every string start is tagged with the smallest hash among the short grams in
   its string, its anchor. Equal strings have equal anchors. Neighbouring starts
   with one anchor form a run, described by the hash of the bytes it covers.
2. Runs whose anchor occurs nowhere else cannot repeat. Runs that occur as a
   whole elsewhere repeat entirely. Both are settled by counting hashes.
3. Only runs at the edges of repeated passages are left. Their bytes are brought
   together by anchor, and each task sorts the suffixes of its shard: starts are
   ranked by their first bytes, then by twice as many at a time, and only places
   still tied are sorted again. Starts that tie over the full length repeat.
4. An anchor with more runs than fit a shard is cut into tiles. Each tile hands on
   one digest per distinct string, packed by ranges of digests. A range from all
   tiles comes together, and digests met in several tiles repeat too.

Texts are UTF-8 bytes, matched whole and never across documents. A null text
counts as empty; texts shorter than ``LENGTH`` lose nothing. Rows are numbered and
stored first, so ids may repeat or be null, and repeated rows are copies of each
other. The input's other columns are not read. Equality of byte ranges is judged by 64-bit hashes in steps 2 and 4.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.text_bytes import Piece, mix, pieces, range_hash, repeated, running_hash
from tallyframe.operators.joins import join_lookup
from tallyframe.sources.storage import run_folder

LENGTH = 400
GRAM = 100
#: Runs of one anchor sorted together.
TILE = 2_000
#: Bytes of a suffix-sorted shard; an anchor's tile is never cut.
SHARD_BYTES = 2 << 20


def window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values, from running minima of blocks of that width."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def string_runs(piece: Piece, length: int = LENGTH, gram: int = GRAM) -> dict[str, np.ndarray]:
    """Runs of neighbouring string starts with one anchor: ``row``, first ``start``, ``count``, ``anchor``, ``content``."""
    data, n = piece.data, len(piece.data)
    none = np.zeros(0, np.int64)
    if n < length:
        return {"row": none, "start": none, "count": none, "anchor": none, "content": none}
    total = running_hash(data)
    at = np.arange(n - gram + 1)
    grams = range_hash(total, at, at + gram)
    anchor = window_minimum(grams, length - gram + 1)
    row = np.repeat(np.arange(len(piece)), piece.ends - piece.starts)
    whole = row[: n - length + 1] == row[length - 1 :]
    new = np.ones(len(whole), bool)
    # A run ends where its anchor leaves the string, even if the same gram follows: no string repeats within a run.
    new[1:] = (anchor[1:] != anchor[:-1]) | (grams[: len(anchor) - 1] == anchor[:-1]) | ~whole[:-1]
    first = np.flatnonzero(new & whole)
    stop = np.append(np.flatnonzero(new | ~whole), len(whole))
    last = stop[np.searchsorted(stop, first, "right")]
    content = range_hash(total, first, last + length - 1) ^ mix((last - first).astype(np.uint64))
    return {
        "row": row[first], "start": first - piece.starts[row[first]], "count": last - first,
        "anchor": anchor[first].view(np.int64), "content": content.view(np.int64),
    }


def _list_runs(length: int, gram: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch.column("text")):
                found = string_runs(piece, length, gram)
                ids = batch.column("doc_id").take(pa.array(found.pop("row") + piece.first))
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, found.values())], names=["doc_id", *found])

    return run


def tied_starts(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """For every start in ``text``, a number shared by exactly the starts with the same ``length`` bytes.

    Ranks by the first eight bytes are refined by doubling; places whose rank is already their own are left alone.
    The length is then put together from powers of two, each read from the ranks at its depth.
    """
    n = len(text)
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    key = np.zeros(n, np.uint64)
    for k in range(8):
        key |= padded[k : k + n].astype(np.uint64) << np.uint64(56 - 8 * k)
    order = np.argsort(key, kind="stable")
    rank = np.empty(n + 1, np.int64)
    rank[n] = -1
    new = np.ones(n, bool)
    new[1:] = key[order[1:]] != key[order[:-1]]
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    tied = order[~(new & np.append(new[1:], True))]
    depth, offset = 8, length - length % 8
    parts = [np.array([text[s + offset : s + length].tobytes() for s in starts])] if length % 8 else []
    labels = np.unique(parts[0], return_inverse=True)[1] if parts else np.zeros(len(starts), np.int64)
    while True:
        if length & depth:
            offset -= depth
            pair = labels * np.int64(n + 1) + rank[starts + offset]
            labels = np.unique(pair, return_inverse=True)[1]
        if not offset:
            return labels
        pair = rank[tied] * np.int64(n + 2) + rank[np.minimum(tied + depth, n)] + 1
        by = np.argsort(pair, kind="stable")
        tied, pair = tied[by], pair[by]
        old = rank[tied]
        group, new = np.ones(len(tied), bool), np.ones(len(tied), bool)
        group[1:], new[1:] = old[1:] != old[:-1], pair[1:] != pair[:-1]
        place = np.arange(len(tied))
        rank[tied] = old + np.maximum.accumulate(np.where(new, place, 0)) - np.maximum.accumulate(np.where(group, place, 0))
        tied = tied[~(new & np.append(new[1:], True))]
        depth *= 2


#: Repeated starts (``part`` is null), or one of each kind of string with its digest, packed by anchor and part.
_FOUND = "anchor bigint, part bigint, doc_id array<{0}>, start array<bigint>, count array<bigint>, digest array<bigint>"


def _sort_shards(length: int):
    """Contexts sorted by anchor and tile to repeated starts, and to digests where an anchor has several tiles."""

    def shard(rows: list[dict]) -> pa.RecordBatch:
        text = np.frombuffer(b"".join(r["bytes"] for r in rows), np.uint8)
        begin = np.cumsum([0] + [len(r["bytes"]) for r in rows[:-1]])
        count = np.array([r["count"] for r in rows])
        owner = np.repeat(np.arange(len(rows)), count)
        within = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
        starts = begin[owner] + within
        labels = tied_starts(text, starts, length)
        twice = np.bincount(labels)[labels] > 1
        # Neighbouring repeated starts go out as one range.
        edge = np.ones(len(owner), bool)
        edge[1:] = (owner[1:] != owner[:-1]) | (twice[1:] != twice[:-1])
        first = np.flatnonzero(edge)
        size = np.diff(np.append(first, len(owner)))
        first, size = first[twice[first]], size[twice[first]]
        # One string of each kind stands for its tile in the comparison with the anchor's other tiles.
        several = np.array([r["tiles"] > 1 for r in rows])[owner]
        one = np.flatnonzero(several)
        one = one[np.unique(labels[one], return_index=True)[1]]
        digest = range_hash(running_hash(text), starts[one], starts[one] + length).view(np.int64)
        own = np.array([r["start"] for r in rows])
        anchor, tiles = (np.array([r[c] for r in rows]) for c in ("anchor", "tiles"))
        groups = [(None, None, first, size, None)] if len(first) else []
        # As many ranges as tiles, so that a range's digests from all tiles are as many as one tile's.
        part = (mix(digest) % tiles[owner[one]].astype(np.uint64)).astype(np.int64)
        order = np.lexsort((part, anchor[owner[one]]))
        one, part, digest = one[order], part[order], digest[order]
        hot = anchor[owner[one]]
        cuts = np.flatnonzero((hot[1:] != hot[:-1]) | (part[1:] != part[:-1])) + 1
        for k in np.split(np.arange(len(one)), cuts) if len(one) else []:
            groups.append((int(hot[k[0]]), int(part[k[0]]), one[k], np.ones(len(k), np.int64), digest[k]))
        return _packed([
            (a, p, [rows[r]["doc_id"] for r in owner[at]], own[owner[at]] + within[at], size, digests) for a, p, at, size, digests in groups
        ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, last = [], 0, None
        for batch in batches:
            for row in batch.to_pylist():
                if size > SHARD_BYTES and (row["anchor"], row["tile"]) != last:
                    yield shard(held)
                    held, size = [], 0
                held.append(row)
                size, last = size + len(row["bytes"]), (row["anchor"], row["tile"])
        if held:
            yield shard(held)

    return run


def _packed(groups: list[tuple]) -> pa.RecordBatch:
    columns = zip(*groups, strict=True) if groups else [[]] * 6
    kinds = [pa.int64(), pa.int64(), None, *[pa.list_(pa.int64())] * 3]
    return pa.RecordBatch.from_arrays(
        [pa.array(list(c), k) if k or groups else pa.array([], pa.list_(pa.int64())) for c, k in zip(columns, kinds, strict=True)],
        names=["anchor", "part", "doc_id", "start", "count", "digest"],
    )


def _match_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests that several tiles of an anchor have, from rows sorted by anchor and part."""

    def matched(rows: list[dict]) -> pa.RecordBatch:
        twice = repeated(np.concatenate([r["digest"] for r in rows]))[0]
        ids = [d for r in rows for d in r["doc_id"]]
        start = np.concatenate([r["start"] for r in rows])
        at = np.flatnonzero(twice)
        return _packed([(None, None, [ids[k] for k in at], start[at], np.ones(len(at), np.int64), None)] if len(at) else [])

    held: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            if held and (row["anchor"], row["part"]) != (held[0]["anchor"], held[0]["part"]):
                yield matched(held)
                held = []
            held.append(row)
    if held:
        yield matched(held)


def _cut_contexts(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                text = row["text"].encode()
                for r in row["runs"]:
                    rows.append(r | {"doc_id": row["doc_id"], "bytes": text[r["start"] : r["start"] + r["count"] + length - 1]})
            if rows:
                names = ["doc_id", "start", "count", "anchor", "tile", "tiles", "bytes"]
                yield pa.RecordBatch.from_arrays([pa.array([r[c] for r in rows]) for c in names], names=names)

    return run


def _remove(length: int):
    """Each text without the bytes of its repeated strings."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, spans, kept = [], [], [], []
            for text, found in zip(batch.column("text").to_pylist(), batch.column("found").to_pylist(), strict=True):
                data, rest, end, gone, runs = (text or "").encode(), [], 0, 0, 0
                for r in sorted(found or [], key=lambda r: r["start"]):
                    until = r["start"] + r["count"] + length - 1
                    if r["start"] > end or not runs:
                        rest.append(data[end : r["start"]])
                        runs, gone, end = runs + 1, gone + until - r["start"], until
                    elif until > end:
                        gone, end = gone + until - end, until
                rest.append(data[end:])
                sizes.append(len(data))
                removed.append(gone)
                spans.append(runs)
                kept.append(b"".join(rest))
            columns = [batch.column("doc_id"), *(pa.array(x, pa.int64()) for x in (sizes, removed, spans)), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return run


def remove_repeated(docs: DataFrame, length: int = LENGTH, gram: int = GRAM, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Every document's id, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and the ``kept`` bytes.

    What is kept is binary, since a removed run may end inside a character.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "repeated-text")
    # Within this function a document goes by its row number.
    docs.select(
        F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"), F.monotonically_increasing_id().alias("doc_id")
    ).write.parquet(f"{folder}/texts")
    stored, kind = spark.read.parquet(f"{folder}/texts"), "bigint"
    texts = stored.select("doc_id", "text")
    texts.mapInArrow(
        _list_runs(length, gram), f"doc_id {kind}, start bigint, count bigint, anchor bigint, content bigint"
    ).write.parquet(f"{folder}/runs")
    runs = spark.read.parquet(f"{folder}/runs")

    shared = runs.groupBy("anchor").agg(
        F.count(F.lit(1)).alias("n"), (F.min("content") != F.max("content")).alias("mixed")
    ).where("n > 1")
    candidates = join_lookup(runs, shared.select("anchor", "mixed"), "anchor", spread_by=["doc_id", "start"])
    candidates.write.parquet(f"{folder}/candidates")
    candidates = spark.read.parquet(f"{folder}/candidates")

    # One row for each distinct run of a mixed anchor; its first place stands for all.
    kinds = candidates.where("mixed").groupBy("anchor", "content").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "start", "count")).alias("at")
    )
    tiles = kinds.groupBy("anchor").agg(F.ceil(F.count(F.lit(1)) / TILE).cast("int").alias("tiles"))
    wanted = join_lookup(kinds, tiles, "anchor", spread_by=["content"]).select(
        "at.*", "anchor", "tiles", F.pmod(F.xxhash64("content"), F.col("tiles")).cast("int").alias("tile")
    )
    wanted = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("start", "count", "anchor", "tile", "tiles")).alias("runs"))
    contexts = texts.join(wanted, "doc_id").mapInArrow(
        _cut_contexts(length), f"doc_id {kind}, start bigint, count bigint, anchor bigint, tile bigint, tiles bigint, bytes binary"
    )
    contexts = contexts.repartition("anchor", "tile").sortWithinPartitions("anchor", "tile", "doc_id", "start")
    contexts.mapInArrow(_sort_shards(length), _FOUND.format(kind)).write.parquet(f"{folder}/sorted")
    found = spark.read.parquet(f"{folder}/sorted")

    across = found.where("part IS NOT NULL").repartition("anchor", "part").sortWithinPartitions("anchor", "part")
    across = across.mapInArrow(_match_tiles, _FOUND.format(kind))
    edges = found.where("part IS NULL").union(across).select(F.inline(F.arrays_zip("doc_id", "start", "count")))
    # Runs met as a whole elsewhere: all runs of an unmixed anchor, and the repeated kinds of a mixed one.
    again = kinds.where("n > 1").select("content").distinct()
    whole = candidates.where("NOT mixed").select("doc_id", "start", "count").union(
        join_lookup(candidates.where("mixed"), again, "content", spread_by=["doc_id", "start"]).select("doc_id", "start", "count")
    )
    every = whole.union(edges).groupBy("doc_id").agg(F.collect_list(F.struct("start", "count")).alias("found"))
    kind = stored.schema["id"].dataType.simpleString()
    return stored.join(every, "doc_id", "left").select(F.col("id").alias("doc_id"), "text", "found").mapInArrow(
        _remove(length), f"doc_id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    )
