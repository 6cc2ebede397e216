"""Language identification by partial matching: which language's byte statistics code a text shortest.

Every language has a tree of byte contexts (the up to ``ORDER`` bytes before a
byte). In a context, a byte seen there in training costs what its share of the
context's count says; any other byte first pays the context's escape share and
is then coded in the next shorter context, down to one of 256 equal bytes. The
costs in bits, summed over the whole text, are its exact code length under the
frozen counts, and the shortest code names the language.

The counts come from a bounded sample of labelled texts (``SAMPLE_ROWS`` per
language) and are summed by Spark. One shared tree holds ``MAX_CONTEXTS`` contexts, so the
model that goes to the tasks has a bounded size. Languages take turns in choosing their
most frequent contexts, so a rare one gets as many as any other. Scoring walks that tree for all bytes of many texts at once.

Texts that are null, empty or without any letter get ``UNDETERMINED`` and score
0. Between equal code lengths the language first in order of name wins. With no
labelled text at all, every document is undetermined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.samples import sample_per_class
from tallyframe.llm.text_bytes import Piece, map_text, pieces, sums

ORDER = 4
SAMPLE_ROWS = 1_000
MAX_CONTEXTS = 12_000
UNDETERMINED = "und"

_GRAM = (1 << (8 * (ORDER + 1))) - 1
_GRAMS = pa.schema([("lang", pa.string()), ("gram", pa.int64()), ("n", pa.int64())])


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of every byte with the ``ORDER`` bytes before it, by language; bytes before a text count as zero."""
    for batch in batches:
        code, langs = pd.factorize(np.array(batch.column("lang").to_pylist(), object))
        for piece in pieces(batch.column("text")):
            gram, data, lengths = np.zeros(len(piece.data), np.int64), piece.data.astype(np.int64), piece.ends - piece.starts
            place = np.arange(len(data)) - np.repeat(piece.starts, lengths)
            for k in range(ORDER + 1):
                gram[k:] |= np.where(place[k:] >= k, data[: max(len(data) - k, 0)], 0) << (8 * k)
            own = np.repeat(code[piece.first : piece.first + len(piece)].astype(np.int64), lengths)
            keys, n = np.unique(gram | own << (8 * (ORDER + 1)), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(langs[keys >> (8 * (ORDER + 1))], pa.string()), pa.array(keys & _GRAM), pa.array(n, pa.int64())], schema=_GRAMS
            )


@dataclass
class LanguageModel:
    """``child[node, symbol]`` leads to the context one byte longer; ``bits[node, symbol, language]`` is a byte's cost."""

    languages: list[str]
    symbol: np.ndarray
    child: np.ndarray
    bits: np.ndarray

    def code_lengths(self, piece: Piece) -> np.ndarray:
        """Bits per text and language."""
        n_symbols, dead = self.child.shape[1], len(self.child) - 1
        symbol = self.symbol[piece.data]
        child, lengths = self.child.ravel(), piece.ends - piece.starts
        node = best = np.zeros(len(symbol), np.int32)
        for k in range(1, ORDER + 1):
            node = node.copy()
            node[k:] = child[node[k:] * n_symbols + symbol[: max(len(symbol) - k, 0)]]
            for early in range(k):  # the first bytes of a text have fewer bytes before them
                node[piece.starts[lengths > early] + early] = dead
            best = np.where(node == dead, best, node)
        bits = self.bits.reshape(-1, len(self.languages))[best * n_symbols + symbol]
        return sums(bits, piece.starts, piece.ends, np.float64)


def compile_model(grams: pd.DataFrame, max_contexts: int = MAX_CONTEXTS) -> LanguageModel:
    """The shared context tree with every byte's exact cost per language, from counted grams."""
    languages = sorted(grams["lang"].unique())
    lang = grams["lang"].map({name: k for k, name in enumerate(languages)}).to_numpy(np.int64)
    gram, n = grams["gram"].to_numpy(np.int64), grams["n"].to_numpy(np.int64)
    used = np.unique(gram & 255)
    symbol = np.full(256, len(used), np.int32)  # the last symbol stands for every byte not seen in training
    symbol[used] = np.arange(len(used))
    n_symbols = len(used) + 1

    # Contexts of each length by their best place in any language; a context's shorter form is never less frequent.
    counted = []
    for k in range(1, ORDER + 1):
        context = (gram >> 8) & ((1 << (8 * k)) - 1)
        whole = (context >> (8 * (k - 1))) > 0
        rows = pd.DataFrame({"order": k, "context": context[whole], "lang": lang[whole], "n": n[whole]})
        counted.append(rows.groupby(["order", "context", "lang"], as_index=False)["n"].sum())
    contexts = pd.concat(counted).sort_values(["n", "order", "context"], ascending=[False, True, True])
    contexts["place"] = contexts.groupby("lang").cumcount()
    contexts = contexts.groupby(["order", "context"], as_index=False)["place"].min().sort_values(["place", "order", "context"])
    contexts = contexts.head(max_contexts).sort_values(["order", "context"])
    nodes, dead = {(0, 0): 0}, len(contexts) + 1
    child = np.full((dead + 1, n_symbols), dead, np.int32)
    bits = np.full((dead + 1, n_symbols, len(languages)), 8.0)
    cost = np.full((n_symbols, len(languages)), 1 / 256)
    chance = np.empty((dead + 1, n_symbols, len(languages)), np.float32)
    step = {}
    for k in range(ORDER + 1):
        context = (gram >> 8) & ((1 << (8 * k)) - 1)
        order = np.argsort(context, kind="stable")
        step[k] = (context[order], symbol[gram[order] & 255], lang[order], n[order])
    for k, context in [(0, 0), *zip(contexts["order"].tolist(), contexts["context"].tolist(), strict=True)]:
        if k:
            shorter = nodes.get((k - 1, context & ((1 << (8 * (k - 1))) - 1)))
            if shorter is None:
                continue
            node = nodes[(k, context)] = len(nodes)
            child[shorter, symbol[context >> (8 * (k - 1))]] = node
            cost = chance[shorter]
        else:
            node = 0
        keys, symbols, langs, counts = step[k]
        own = slice(*np.searchsorted(keys, [context, context + 1]))
        seen = np.zeros((n_symbols, len(languages)))
        np.add.at(seen, (symbols[own], langs[own]), counts[own])
        total, distinct = seen.sum(0), (seen > 0).sum(0)
        with np.errstate(invalid="ignore", divide="ignore"):
            known = np.where(seen > 0, seen, distinct * cost) / (total + distinct)
        chance[node] = np.where(total > 0, known, cost)
    bits[: len(nodes)] = -np.log2(chance[: len(nodes)])
    return LanguageModel(languages, symbol, child, bits.astype(np.float32))


def train(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang",
          rows_per_language: int = SAMPLE_ROWS) -> LanguageModel | None:
    """Learn from rows with a language; None if there are none."""
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"), F.col(lang_column).alias("lang"))
    rows = sample_per_class(rows.where(F.col("lang").isNotNull() & (F.length("text") > 0)), "id", "lang", rows_per_language)
    counts = rows.select("lang", "text").mapInArrow(_count_grams, "lang string, gram bigint, n bigint")
    grams = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    return compile_model(grams.sort_values(["lang", "gram"])) if len(grams) else None


def identify(docs: DataFrame, model: LanguageModel | None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every document's id, ``lang_pred``, ``score`` (its share among the languages) and ``bits_per_byte``."""
    text = F.col(text_column).cast("string")
    rows = docs.select(F.col(id_column).alias("doc_id"), text.alias("text"), F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def measure(piece: Piece) -> dict[str, np.ndarray]:
        model = shared.value
        if model is None:
            return {"lang_pred": np.full(len(piece), UNDETERMINED, object), "score": np.zeros(len(piece)), "bits_per_byte": np.zeros(len(piece))}
        bits = model.code_lengths(piece)
        best, rows = bits.argmin(1), np.arange(len(piece))
        share = 1 / np.exp2(np.maximum(bits[rows, best][:, None] - bits, -1000)).sum(1)
        return {
            "lang_pred": np.array(model.languages, object)[best], "score": share,
            "bits_per_byte": bits[rows, best] / np.maximum(piece.ends - piece.starts, 1),
        }

    fields = pa.schema([("lang_pred", pa.string()), ("score", pa.float64()), ("bits_per_byte", pa.float64())])
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, letters boolean, lang_pred string, score double, bits_per_byte double"
    found = rows.mapInArrow(map_text("text", ["doc_id", "letters"], fields, measure), schema)
    return found.select(
        "doc_id", F.when(F.col("letters"), F.col("lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(F.col("letters"), F.col("score")).otherwise(0.0).alias("score"), "bits_per_byte",
    )
