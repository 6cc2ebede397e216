"""Corpus operators against brute force, round trips and held-out rows, with odd rows among them.

All texts here are made up for the tests, the secrets in them too.
"""

from __future__ import annotations

import json
import os
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tallyframe.llm import (
    compression_quality, language, leaks, quality_rules, repeated_text, secrets, simhash, token_files, word_bpe,
)
from tallyframe.llm.queries import vocabulary

SCHEMA = "doc_id bigint, text string, lang string, n_words string, kept string, spans string, shard string"
WORDS = {
    "en": "the of and to in that was with from house water light thing other people should through between".split(),
    "de": "der die und nicht das ist ein auf für mit wasser licht haus zwischen über schön große leute".split(),
}


def prose(rng: random.Random, lang: str = "en", words: int = 60) -> str:
    own = [rng.choice(WORDS[lang]) + rng.choice(["", "", "s", "er"]) for _ in range(words)]
    return " ".join(own).capitalize() + "."


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(4)
    long = prose(rng, words=300)
    plain = [prose(rng, lang) for lang in ("en", "de") * 20]
    near = [long.replace("house", "home", k) for k in range(3)]
    odd = [None, "", "   \n\t", "!!!", "x", "7 8 9", "a\x1cb ẞ İ ΑΣ é ﬁ", "né" * 700, "ab " * 900, long, long]
    return plain + near + odd + [prose(rng) + "\n" + long[100:900], "tail " + long[500:]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Also columns whose names clash with results."""
    rows = [(k, t, "de" if k < 40 and k % 2 else "en" if k < 40 else None, "n", "k", "s", "h") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(frame) -> dict:
    return {r["doc_id"]: r for r in frame.collect()}


def test_languages_of_held_out_texts(docs, nothing, texts):
    model = language.train(docs.where("doc_id < 20"))
    found = by_id(language.identify(docs, model))
    assert len(found) == len(texts)
    assert [found[k]["lang_pred"] for k in range(20, 40)] == ["en", "de"] * 10
    for k, text in enumerate(texts):
        assert 0 <= found[k]["score"] <= 1
        assert (found[k]["lang_pred"] == "und") == (not re.search(r"[^\W\d_]", text or ""))
    assert language.train(nothing) is None
    assert {r["lang_pred"] for r in language.identify(docs, None).collect()} == {"und"}
    assert language.identify(nothing, model).count() == 0


def test_a_rare_language_keeps_its_contexts(spark):
    """Two texts against hundreds, with a tree of few contexts."""
    rng = random.Random(6)
    rows = [(k, prose(rng, "en"), "en") for k in range(300)] + [(k, prose(rng, "de"), "de") for k in (300, 301)]
    model = language.compile_model(
        spark.createDataFrame(rows, "id long, text string, lang string").select("lang", "text")
        .mapInArrow(language._count_grams, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas(), 200)
    unseen = spark.createDataFrame([(k, prose(rng, "de", 12)) for k in range(40)], "doc_id long, text string")
    assert {r["lang_pred"] for r in language.identify(unseen, model).collect()} == {"de"}


def test_rare_secrets_are_learned_from(spark):
    """One finding in a thousand documents is in the sample, however small that is."""
    rng = random.Random(9)
    rows = [(k, prose(rng, words=20)) for k in range(1_000)]
    rows[437] = (437, f"{rows[437][1]} password = Zx81Qm44Lp09Tt {rows[3][1]}")  # made up
    assert secrets.train(spark.createDataFrame(rows, "doc_id long, text string"), sample_rows=20) is not None
    assert secrets.train(spark.createDataFrame(rows[:400], "doc_id long, text string"), sample_rows=20) is None


def test_repeats_among_rows_with_null_and_equal_ids(spark):
    """Copies go whatever their ids; a text with nothing in common stays, also where it shares its id."""
    rng = random.Random(12)
    copy, own, passage = prose(rng, words=120), prose(rng, words=120), prose(rng, words=90)
    rows = [(None, copy), (None, copy), (1, copy), (1, own), (2, f"{own[:200]} {passage}"), (2, f"{passage} {own[-200:]}"), (3, None)]
    found = repeated_text.remove_repeated(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    removed = sorted((r["n_bytes"], r["n_removed"], r["doc_id"] or 0) for r in found)
    # The space beside the passage is the same on neither side.
    expected = [(len(t or ""), len(t) if t == copy else len(passage) if t and passage in t else 0, k or 0) for k, t in rows]
    assert removed == sorted(expected)


def test_rule_counts_match_a_plain_count(spark, docs, nothing, texts):
    found = by_id(quality_rules.measure(docs))
    for k, text in enumerate(texts):
        words = re.findall("[^\x20\x09-\x0d]+", text or "")
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        covered = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
        lines = [x for x in (text or "").split("\n") if re.search("[^\x20\x09-\x0d]", x)]
        expected = (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
        assert tuple(found[k][c] for c in ("n_words", "word_chars", "n_dup_lines", "n_repeat_words")) == expected
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    judged = by_id(quality_rules.judge_documents(docs, labels, with_row=True))
    assert judged[0]["kept"] and judged[0]["row"]["kept"] == "k"
    assert not judged[texts.index(None)]["kept"]
    assert quality_rules.judge_documents(nothing, labels).count() == 0


def test_every_labelled_document_counts_for_the_threshold(spark):
    """30 of 9,000 good texts, made up for the test, hold many marks: more than may be lost, so all must stay."""
    plain = " ".join(f"word{k}" for k in range(24))
    # Ids that fall beyond the first half in the order of their hashes.
    late = F.pmod(F.xxhash64(F.col("doc_id").cast("string"), F.lit("sample")), F.lit(1_000_000)) > 500_000
    marked = [r["doc_id"] for r in spark.range(9_000).toDF("doc_id").where(late).orderBy("doc_id").limit(30).collect()]
    text = F.when(F.col("doc_id") == 9_000, plain.replace("word", "####")).when(F.col("doc_id").isin(marked), plain.replace("word", "wor#"))
    docs = spark.range(9_001).select(F.col("id").alias("doc_id")).withColumn("text", text.otherwise(plain))
    labels = docs.select("doc_id", (F.col("doc_id") < 9_000).cast("int").alias("quality"))
    judged = quality_rules.judge_documents(docs, labels)
    assert [r["doc_id"] for r in judged.where("not kept").collect()] == [9_000]


def test_forest_rejects_what_labels_call_bad():
    rng = np.random.default_rng(1)
    x = np.where(rng.random((2000, 1)) < 0.05, rng.random((2000, 3)), 0)
    scores = quality_rules.IsolationForest.fit(x).score(x)
    odd = x.any(1)
    limit = quality_rules.threshold(scores[~odd], scores[odd])
    assert (scores[odd] >= limit).mean() > 0.95 and (scores[~odd] < limit).all()
    assert quality_rules.threshold(scores, scores[:0]) == float("inf")


def test_compression_tells_labelled_kinds_apart(spark, nothing):
    rng = random.Random(2)
    rows = [(k, prose(rng) if k % 2 else " ".join(f"{w}$$#" for w in prose(rng).split())) for k in range(400)]
    docs = spark.createDataFrame([*rows, (400, None), (401, "")], "doc_id bigint, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("quality")).where("doc_id < 300")
    found = by_id(compression_quality.score_documents(docs, compression_quality.train(docs, labels)))
    assert np.mean([(found[k]["score"] >= 0.5) == (k % 2 == 1) for k in range(300, 400)]) > 0.97
    assert found[400]["score"] == found[401]["score"]
    alone = compression_quality.train(docs, labels.where("quality = 1"))
    assert all(r["score"] > 0.9 for r in compression_quality.score_documents(docs, alone).collect())
    assert compression_quality.score_documents(nothing, alone).count() == 0


def test_near_duplicates_match_all_pairs(docs, nothing, texts):
    def fingerprint(text: str) -> int:
        words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(t or "") for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            group[i] = min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 3)
    found = by_id(simhash.near_duplicates(docs))
    assert [found[k]["fingerprint"] % (1 << 64) for k in range(len(texts))] == prints
    assert [found[k]["component_id"] for k in range(len(texts))] == group
    assert simhash.near_duplicates(nothing).count() == 0


def test_crowded_blocks_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 3)
    prints = spark.range(40).select(F.col("id").alias("first"), (F.col("id") * 7).alias("fingerprint"))
    links = {(r["a"], r["b"]) for r in simhash.fingerprint_links(prints).collect()}
    assert all((7 * a ^ 7 * b).bit_count() <= 3 for a, b in links)
    reached, before = {0}, 0
    while len(reached) > before:
        before = len(reached)
        reached |= {b for a, b in links if a in reached} | {a for a, b in links if b in reached}
    assert reached == set(range(40))


def test_crowded_blocks_are_blocked_again(spark, monkeypatch):
    """Fingerprints that agree in 38 bits crowd a few blocks; the groups are those of all pairs."""
    monkeypatch.setattr(simhash, "TILE", 16)
    rng = np.random.default_rng(4)
    prints = list({int(x) << 38 | 12345 for x in rng.integers(0, 1 << 26, 400)} | {1 << 63 | 12345})
    prints += list({p ^ 1 << int(a) ^ 1 << int(b) ^ 1 << 63 for p, a, b in zip(prints[:100], rng.integers(0, 30, 100), rng.integers(30, 60, 100))} - set(prints))
    rows = spark.createDataFrame([(k, p - (1 << 64) if p >> 63 else p) for k, p in enumerate(prints)], "first bigint, fingerprint bigint")
    links = {frozenset(r) for r in simhash.fingerprint_links(rows).collect()}
    near = {frozenset((i, j)) for i, a in enumerate(prints) for j, b in enumerate(prints[:i]) if (a ^ b).bit_count() <= 3}

    def groups(pairs: set) -> list[int]:
        group = list(range(len(prints)))
        for _ in prints:
            for i, j in pairs:
                group[i] = group[j] = min(group[i], group[j])
        return group

    assert links <= near and len(near) >= 100
    assert groups(links) == groups(near)


@pytest.mark.parametrize("tile", [2, 2_000])
def test_repeated_strings_match_a_plain_search(docs, nothing, texts, monkeypatch, tile):
    monkeypatch.setattr(repeated_text, "TILE", tile)
    length, seen = 60, {}
    data = [(t or "").encode() for t in texts]
    for text in data:
        for i in range(len(text) - length + 1):
            seen[text[i : i + length]] = seen.get(text[i : i + length], 0) + 1
    found = by_id(repeated_text.remove_repeated(docs, length, 20))
    for k, text in enumerate(data):
        gone = {i + j for i in range(len(text) - length + 1) if seen[text[i : i + length]] > 1 for j in range(length)}
        spans = sum(i - 1 not in gone for i in gone)
        assert bytes(found[k]["kept"]) == bytes(b for i, b in enumerate(text) if i not in gone)
        assert (found[k]["n_bytes"], found[k]["n_removed"], found[k]["n_spans"]) == (len(text), len(gone), spans)
    assert repeated_text.remove_repeated(nothing).count() == 0


def test_tokens_match_the_library(docs, nothing, texts):
    content = vocabulary()
    library = Tokenizer.from_str(content)
    expected = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    found = by_id(word_bpe.encode_documents(docs, content))
    assert [found[k]["ids"] for k in range(len(texts))] == expected
    assert [found[k]["decoded"] for k in range(len(texts))] == [library.decode(e, skip_special_tokens=False) for e in expected]
    assert word_bpe.encode_documents(nothing, content).count() == 0


def test_special_tokens_count_only_as_written(spark):
    content = vocabulary()
    texts = ["a <|ENDOFTEXT|> b", "a <|endoftext|> B", "A<|EndOfText|>B <|startoftext|>", "é <|ENDOFTEXT|> b", "X < Y"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found, library = by_id(word_bpe.encode_documents(docs, content)), Tokenizer.from_str(content)
    assert [found[k]["ids"] for k in range(len(texts))] == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_automaton_on_random_words():
    content, rng = vocabulary(), random.Random(5)
    automaton, library = word_bpe.TokenAutomaton(json.loads(content)), Tokenizer.from_str(content)
    for _ in range(3000):
        word = "".join(rng.choice("aaehilnorst") for _ in range(rng.randint(1, 25)))
        assert automaton.encode(word) == library.encode(word, add_special_tokens=False).ids


def test_token_files_round_trip(spark, docs, nothing, texts, scratch):
    content = vocabulary()
    library, path = Tokenizer.from_str(content), os.path.join(scratch, "tokens")
    token_files.write_tokens(docs, path, content, shard_tokens=500)
    starts = {(r["part"], r["number"]): r["before"] for r in token_files.shard_starts(spark, path).collect()}
    found, at = by_id(token_files.read_tokens(spark, path)), 0
    for k, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(found[k]["ids"], "<u4").tolist() == ids
        assert starts[found[k]["part"], found[k]["number"]] + found[k]["offset"] == at
        at += len(ids)
    token_files.write_tokens(nothing, os.path.join(scratch, "none"), content)
    assert token_files.read_tokens(spark, os.path.join(scratch, "none")).count() == 0


def test_grammar_expands_from_any_document():
    rng = np.random.default_rng(3)
    ids = np.concatenate([rng.integers(0, 9, 4000), np.tile([5, 6, 7], 800), np.full(999, 3)])
    ends = np.array([1, 4000, 6400, len(ids)])
    packed = token_files.compress(ids, ends)
    assert len(packed["symbols"]) < 0.5 * len(ids)
    for start, end, a, b in zip([0, *ends], ends, packed["places"], packed["places"][1:], strict=False):
        part = token_files.expand(packed["base"], packed["rules"], packed["rounds"], packed["symbols"][a:b])
        assert part.tolist() == ids[start:end].tolist()


def test_secrets_by_pattern_and_by_context(spark, nothing):
    rng = random.Random(6)
    value = lambda n=40: "".join(rng.choice("0123456789abcdef") for _ in range(n))
    rows = [(k, f'{prose(rng, words=20)} token = "{value()}" {prose(rng, words=20)}' if k % 2 else prose(rng)) for k in range(300)]
    other = "".join(rng.choice("ABCDEFGHJKabcdefgh0123456789") for _ in range(40))
    rows += [(300, f"{prose(rng, words=20)} token = '{other}!' {prose(rng, words=20)}"), (301, f"é token is {other} {prose(rng)}")]
    rows += [(302, None), (303, ""), (304, "Secret: short AKIA" + "A1" * 8 + " api_key=aaaabbbbcccc")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    model = secrets.train(docs.where("doc_id < 300"))
    found = by_id(secrets.find_secrets(docs, model))
    text = dict(rows)
    assert all([s["kind"] for s in found[k]["spans"]] == ["assign", "hex"] * (k % 2) for k in range(300))
    assert [text[301][s["start"] : s["end"]] for s in found[301]["spans"]] == [other]
    assert not found[302]["spans"] and not found[303]["spans"]
    assert [s["kind"] for s in found[304]["spans"]] == ["access", "assign"]
    masked = by_id(secrets.mask_secrets(docs, model))
    assert other not in masked[300]["text"] and masked[302]["text"] is None and masked[0]["text"] == text[0]
    assert secrets.find_secrets(nothing, secrets.train(nothing)).count() == 0


def test_leaks_copied_and_reworded(spark, nothing):
    rng = random.Random(8)
    new = lambda n: " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(3, 9))) for _ in range(n))
    items = [(k, new(30)) for k in range(20)] + [(20, None), (21, "too short")]
    reworded = items[3][1].split()
    for k in range(1, 24, 4):
        reworded[k] = "other"
    rows = [(k, prose(rng, words=200)) for k in range(200)]
    rows += [(200, rows[0][1] + items[2][1].upper() + ". " + rows[1][1]), (201, " ".join([rows[2][1], *reworded, rows[3][1]])), (202, None), (203, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    for part in (2_000, 8):
        found = leaks.find_leaks(docs, benchmark, part_items=part)
        assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(200, 2), (201, 3)}
    assert leaks.find_leaks(nothing, benchmark).count() == 0
    assert leaks.find_leaks(docs, benchmark.where("item_id > 19")).count() == 0


def test_leaks_of_a_large_benchmark(spark):
    rng = random.Random(9)
    known = ["".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(3, 9))) for _ in range(9_000)]
    items = [(k, " ".join(rng.choices(known, k=30))) for k in range(2_000)]
    rows = [(k, f"{prose(rng, words=100)} {text} {prose(rng, words=100)}") for k, text in items]
    for k in range(0, 2_000, 20):
        words = items[k][1].split()
        words[1:24:4] = ["other"] * 6
        rows.append((2_000 + k, " ".join([prose(rng, words=100), *words, prose(rng, words=100)])))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(8)
    found = leaks.find_leaks(docs, spark.createDataFrame(items, "item_id bigint, text string"), part_items=4_000)
    pairs = {(r["doc_id"], r["item_id"]) for r in found.collect()}
    assert {(k, k) for k in range(2_000)} <= pairs
    assert len(pairs & {(2_000 + k, k) for k in range(0, 2_000, 20)}) >= 98
    assert all(d % 2_000 == i for d, i in pairs)


def test_leaks_found_however_often_copied(spark):
    rng = random.Random(10)
    item = "which metal melts when held in a warm hand yet boils far above iron red heat answer gallium of course"
    changed = item.replace("metal", "element").replace("held", "kept").replace("iron", "any")
    rows = [(k, f"{prose(rng)} {[item, changed, ''][k % 3]} {prose(rng, words=20)}") for k in range(300)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = leaks.find_leaks(docs, spark.createDataFrame([(1, item)], "item_id bigint, text string"))
    assert {r["doc_id"] for r in found.collect()} == {k for k in range(300) if k % 3 < 2}


def test_leaks_of_short_items_and_scripts_without_spaces(spark):
    items = ["Who wrote Émile?", "水的沸点是多少度？", "日本で一番高い山は何ですか", "เมืองหลวงของประเทศไทยคืออะไร", "?!", ""]
    texts = [
        "He asked: “who wrote émile” and left.", "Who never wrote Émile?", "大家都知道水的沸点是多少度吗。", "水的冰点是多少度？",
        "問題、日本で一番高い山は何ですか。富士山", "ถามว่าเมืองหลวงของประเทศไทยคืออะไรครับ", "who", "wrote Émile? Who", "",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").coalesce(1)
    found = leaks.find_leaks(docs, spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect() if r["share"] == 1} == {(0, 0), (2, 1), (4, 2), (5, 3)}


def test_stages_judge_rows_with_repeated_and_null_ids(spark, scratch):
    rng = random.Random(11)
    one, two, three, item = prose(rng, "en", 90), prose(rng, "de", 90), prose(rng, "en", 90), "which river runs through the old town of Basel"
    rows = [(1, one), (1, one), (2, one), (None, one), (None, two), (None, two), (3, two[::-1]), (3, three), (4, three)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = corpus_pipeline.keep_one_of_each(spark, docs, scratch).collect()
    assert {tuple(r) for r in kept} == {(1, one), (None, two), (3, two[::-1]), (3, three)} and len(kept) == 4
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(None, f"{one} {item} {two}"), (None, two), (5, f"{item} {one}"), (5, three), (6, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = corpus_pipeline.drop_leaks(spark, docs, scratch).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [(None, two), (5, three), (6, None)]))


def test_pipeline_keeps_clean_documents(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    kept = corpus_pipeline.run(spark, tiny)
    assert kept.columns == ["doc_id", "ids", "decoded"]
    assert 0.6 * docs.count() < kept.count() < docs.count()
