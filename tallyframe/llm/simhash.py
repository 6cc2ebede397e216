"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

A fingerprint has a bit set where more than half of the hashes of the text's
word shingles have it. Texts that share most shingles get fingerprints a few
bits apart. Pairs within the distance are found by the pigeonhole principle:
with two blocks more than differing bits, at least two blocks are equal, so it
is enough to compare fingerprints that share a pair of blocks.

Copies collapse to one row per distinct fingerprint first. Inside a block only
links that connect are kept, never all pairs: a search from one fingerprint
takes in everything near it and goes on from there. The fingerprints of a crowded
block are blocked once more, by a part of their other bits. What is crowded even
then is cut into tiles of bounded size and compared tile by tile, so no task gets
more than two tiles. Groups are the connected components of the links.

Letters A to Z count as small ones; words are runs of anything but space and
the controls 9 to 13. A text with fewer words than a shingle is one shingle; a
text without words, or null, has fingerprint zero and links like any other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.components import smallest_reachable
from tallyframe.llm.text_bytes import Piece, map_text
from tallyframe.operators.joins import join_lookup
from tallyframe.sources.storage import run_folder

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
#: Fingerprints compared with each other at once.
TILE = 2_048


def fingerprints(piece: Piece, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """One 64-bit fingerprint per text."""
    hashes, ends, digest = [], [0], xxhash.xxh64_intdigest
    for start, end in zip(piece.starts.tolist(), piece.ends.tolist(), strict=True):
        words = piece.data[start:end].tobytes().lower().split()
        if words:
            text = b" ".join(words)
            until = np.cumsum([len(w) + 1 for w in words])
            first = [0, *until.tolist()]
            last = (until[min(shingle_words, len(words)) - 1 :] - 1).tolist()
            hashes += [digest(text[a:b], SEED) for a, b in zip(first, last)]
        ends.append(len(hashes))
    out, ends = np.zeros(len(piece), np.uint64), np.array(ends)
    full = np.flatnonzero(np.diff(ends))
    if len(full):
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_bits = np.add.reduceat(bits, ends[full], axis=0, dtype=np.int32)
        most = 2 * set_bits > np.diff(ends)[full][:, None]
        out[full] = np.packbits(most, axis=1, bitorder="little").view("<u8").ravel()
    return out


def connecting_links(prints: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Index pairs within the distance that connect whatever all such pairs would connect."""
    links, left = [], np.arange(len(prints))
    while len(left):
        reached, left = [int(left[0])], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = np.bitwise_count(prints[left] ^ prints[at]) <= distance
            found = left[near].tolist()
            links += [(at, k) for k in found]
            reached += found
            left = left[~near]
    return links


def _link_blocks(distance: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = [], []
            for members in batch.column("members"):
                rows = members.values
                ids = rows.field("first")
                prints = rows.field("fingerprint").to_numpy(zero_copy_only=False).view(np.uint64)
                links = connecting_links(prints, distance)
                a.append(ids.take(pa.array([x for x, _ in links], pa.int64())))
                b.append(ids.take(pa.array([y for _, y in links], pa.int64())))
            if a:
                yield pa.RecordBatch.from_arrays([pa.concat_arrays(a), pa.concat_arrays(b)], names=["a", "b"])

    return run


def _ranges(bits: int, count: int) -> list[int]:
    """The set bits of ``bits``, from the lowest up, as ``count`` masks of even size."""
    places = [k for k in range(64) if bits >> k & 1]
    return [sum(1 << k for k in part.tolist()) for part in np.array_split(places, count)]


def _signed(mask: int) -> Column:
    return F.lit(mask - (1 << 64) if mask >> 63 else mask)


def _block_masks(distance: int) -> dict[int, list[int]]:
    """Masks that each keep two of ``distance + 2`` blocks, with the finer masks that add a part of the other bits.

    Fingerprints that are equal under a mask and within the distance are equal under one of its finer masks too.
    """
    pairs = [a | b for a, b in combinations(_ranges((1 << 64) - 1, distance + 2), 2)]
    return {m: [m | part for part in _ranges((1 << 64) - 1 - m, distance + 1)] for m in pairs}


def _in_blocks(rows: DataFrame, masks: Column) -> DataFrame:
    """Every fingerprint under each of its ``masks``, with the number ``n`` in its ``block``; those alone in one are left out.

    A block is named by a hash. Should two share a name, their rows are only compared in vain.
    """
    rows = rows.select("fingerprint", "first", F.explode(masks).alias("mask"))
    rows = rows.withColumn("block", F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask"))))
    sizes = rows.groupBy("block").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return join_lookup(rows, sizes, "block", spread_by=["fingerprint"])


def fingerprint_links(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (``a``, ``b``) that connect the rows of ``prints`` (distinct ``fingerprint``, ``first``) within the distance."""
    masks = _block_masks(distance)
    finer = F.create_map(*[x for m, parts in masks.items() for x in (_signed(m), F.array(*map(_signed, parts)))])
    rows = _in_blocks(prints, F.array(*map(_signed, masks)))
    crowded = _in_blocks(rows.where(F.col("n") > TILE), finer[F.col("mask")])
    rows = rows.where(F.col("n") <= TILE).unionByName(crowded).withColumn("tiles", F.ceil(F.col("n") / TILE).cast("int"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("tiles")).cast("int")
    rows = rows.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    tiles = rows.groupBy("block", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    members = tiles.agg(F.collect_list(F.struct("fingerprint", "first")).alias("members"))
    kind = prints.schema["first"].dataType.simpleString()
    return members.select("members").mapInArrow(_link_blocks(distance), f"a {kind}, b {kind}")


def near_duplicates(docs: DataFrame, distance: int = MAX_DISTANCE, shingle_words: int = SHINGLE_WORDS,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every document's id, ``fingerprint`` (64 bits as a signed number) and ``component_id``.

    The component is named by the smallest id that links lead to. Rows with a null id keep a null component.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "near-duplicates")
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    run = map_text("text", ["doc_id"], pa.schema([("fingerprint", pa.int64())]),
                   lambda piece: {"fingerprint": fingerprints(piece, shingle_words).view(np.int64)})
    rows.mapInArrow(run, f"doc_id {kind}, fingerprint bigint").write.parquet(f"{folder}/fingerprints")
    prints = spark.read.parquet(f"{folder}/fingerprints")
    distinct = prints.where("doc_id IS NOT NULL").groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    found = smallest_reachable(fingerprint_links(distinct, distance), folder)
    named = distinct.join(found, distinct["first"] == found["node"], "left").select(
        "fingerprint", F.coalesce("component", "first").alias("component_id")
    )
    joined = join_lookup(prints, named, "fingerprint", "left", spread_by=["doc_id"])
    return joined.select("doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))
