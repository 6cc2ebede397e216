"""Ranked search against scores worked out word by word."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from tallyframe.llm import lexical_search
from tallyframe.llm.lexical_search import search

DOCS = "doc_id bigint, text string, score string, item_id string, rank string"
TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(docs: list[tuple], items: list[tuple], top: int) -> list[tuple]:
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n = sum(bool(c) for _, c in counts)
    length = sum(c.total() for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    wanted: dict = {}
    for item_id, text in items:
        wanted.setdefault(item_id, set()).update(terms(text))
    out = []
    for item_id, own in wanted.items():
        scored = []
        for doc_id, c in counts:
            m = 50 + 50 * c.total() * n // max(length, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in own if c[t])
            if score > 0:
                scored.append((-score, doc_id is None, doc_id or 0, doc_id))
        out += [(item_id, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scored)[:top], 1)]
    return out


@pytest.fixture(scope="module")
def docs() -> list[tuple]:
    rng = random.Random(8)
    vocabulary = ["Haus", "haus", "ÜBER", "über", "a1", "x", "the", "of", "日本語", *[f"w{k}" for k in range(80)]]
    made = [(k, rng.choice([" ", "-", "\n", "_"]).join(rng.choices(vocabulary, k=rng.randint(1, 40)))) for k in range(400)]
    same = [(k, "the same house w1") for k in range(500, 620)]
    return made + same + [(700, None), (701, ""), (702, "?! --"), (703, "w1 " * 60_000), (None, "the same house w1"), (500, "the same house w1")]


ITEMS = [(1, "the same w1"), (2, "Über Haus, ÜBER haus"), (3, None), (4, "nothing-here"), (5, "w2 w2 w3 日本語"), (5, "w4"), (None, "x"), (6, "w5"), (6, "w5")]


@pytest.mark.parametrize(("words", "pass_bytes"), [(4096, 1 << 20), (3, 20)])
def test_ranks_match_plain_scores(spark, docs, words, pass_bytes, monkeypatch):
    """Also with sums cut after three words and items spread over several passes."""
    monkeypatch.setattr(lexical_search, "TILE_WORDS", words)
    frame = spark.createDataFrame([(*d, "s", "i", "r") for d in docs], DOCS).repartition(4)
    found = search(frame, spark.createDataFrame(ITEMS, "item_id bigint, text string"), top=50, pass_bytes=pass_bytes)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, plain_search(docs, ITEMS, 50)))


def test_nothing_to_search(spark, docs):
    none = spark.createDataFrame([], DOCS)
    items = spark.createDataFrame(ITEMS, "item_id bigint, text string")
    assert search(none, items).count() == 0
    assert search(spark.createDataFrame([(*d, "s", "i", "r") for d in docs[:5]], DOCS), items.limit(0)).count() == 0
