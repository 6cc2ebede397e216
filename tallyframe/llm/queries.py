"""The corpus operators as queries over a folder of tables.

Each function takes ``(spark, folder)`` and returns one row per document of
``documents`` with the operator's result in a form that is easy to compare:
counts, spans and checksums instead of whole texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm import (
    compression_quality, exact_copies, language, leaks, lexical_search, quality_rules, repeated_text, secrets, simhash, token_files, word_bpe,
)
from tallyframe.sources.storage import run_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _held_out(folds: int, fold: int) -> Column:
    """Rows kept from training: those whose id's checksum leaves ``fold``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def vocabulary(path: str | None = None) -> str:
    """The content of the word vocabulary file, by default the one in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learned from three quarters of the labelled texts."""
    docs = _table(spark, folder, "documents")
    model = language.train(docs.where(~_held_out(4, 2)))
    found = language.identify(docs, model)
    return found.select("doc_id", _held_out(4, 2).alias("held_out"), "lang_pred", "score", "bits_per_byte")


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's rule statistics and whether it stays in the corpus."""
    judged = quality_rules.judge_documents(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *counts, "base_failed", "kept", "anomaly")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability of being good, learned from four fifths of the labels."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = compression_quality.train(docs, labels.where(~_held_out(5, 0)))
    scored = compression_quality.score_documents(docs, model)
    predicted = (F.col("score") >= 0.3).cast("int")
    return scored.select("doc_id", _held_out(5, 0).alias("held_out"), "score", predicted.alias("predicted"), "size_difference")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Checksums of each document's token ids and of the text decoded from them."""
    encoded = word_bpe.encode_documents(_table(spark, folder, "documents"), vocabulary())
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and the group of near copies it belongs to."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses when 400-byte strings found elsewhere are removed."""
    found = repeated_text.remove_repeated(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document lies in the token files, and a checksum of its ids as read back."""
    path = run_folder(spark, "token-files")
    token_files.write_tokens(_table(spark, folder, "documents"), path, vocabulary())
    read = token_files.read_tokens(spark, path).select(
        "doc_id", "part", "number", "offset", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
    starts = token_files.shard_starts(spark, path)
    return read.join(starts, ["part", "number"]).select(
        "doc_id", (F.col("before") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32"
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of each document's secrets."""
    docs = _table(spark, folder, "documents")
    found = secrets.find_secrets(docs, secrets.train(docs))

    def of_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    def joined(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))

    counts = [F.size(of_kind(k)).cast("long").alias(f"n_{k}") for k in ("assign", "access", "hex", "model")]
    base = F.sha2(joined(of_kind("assign", "access", "hex")), 256).alias("base_sha256")
    return found.select("doc_id", *counts, base, joined(F.col("spans")).alias("spans"))


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Each document, whether it holds benchmark items, and which."""
    docs = _table(spark, folder, "documents")
    found = leaks.find_leaks(docs, _table(spark, folder, "benchmark"))
    found = found.groupBy("doc_id").agg(F.sort_array(F.collect_list("item_id")).alias("item_ids"), F.max("share").alias("share"))
    joined = docs.select("doc_id").join(found, "doc_id", "left")
    return joined.select(
        "doc_id", F.col("item_ids").isNotNull().alias("contaminated"), F.coalesce("item_ids", F.array().cast("array<bigint>")).alias("item_ids"),
        F.coalesce("share", F.lit(0.0)).alias("share"),
    )


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of equal texts, of which the one with the largest id stays."""
    found = exact_copies.find_copies(_table(spark, folder, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return lexical_search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), top=50)
