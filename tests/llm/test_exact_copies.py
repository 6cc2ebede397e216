"""Exact copies against plain grouping of the texts."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from tallyframe.llm import exact_copies
from tallyframe.llm.exact_copies import ENTRY, find_copies, merge

SCHEMA = "doc_id bigint, text string, row string, digest string, kept string"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(2)
    texts = [None, "", " ", "a", "A", "long " * 50_000, *[f"text {k}" for k in range(300)]]
    made = [(k, rng.choice(texts)) for k in range(900)] + [(k, "everywhere") for k in range(1_000, 1_500)]
    return made + [(None, "everywhere"), (None, "nameless"), (None, "nameless"), (7, "twice the same"), (7, "twice the same"), (-(2**63), "least"), (2**63 - 1, "most")]


@pytest.mark.parametrize("keep", ["largest", "smallest"])
@pytest.mark.parametrize("run_rows", [exact_copies.RUN_ROWS, 16])
def test_groups_match_plain_grouping(spark, rows, keep, run_rows, monkeypatch):
    """Also with runs so short that the tree has several levels."""
    monkeypatch.setattr(exact_copies, "RUN_ROWS", run_rows)
    docs = spark.createDataFrame([(*r, "r", "d", "k") for r in rows], SCHEMA).repartition(11)
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    found = defaultdict(list)
    for r in find_copies(docs, keep=keep).collect():
        found[bytes(r["digest"])].append(r)
    assert set(found) == {hashlib.sha256(t.encode()).digest() for t in groups}
    for text, ids in groups.items():
        own = found[hashlib.sha256(text.encode()).digest()]
        named = [i for i in ids if i is not None]
        best = (max if keep == "largest" else min)(named, default=None)
        assert sorted(map(str, ids)) == sorted(str(r["doc_id"]) for r in own)
        assert {(r["keep_id"], r["group_size"]) for r in own} == {(best, len(ids))}
        assert [r["doc_id"] for r in own if r["kept"]] == [best]


def test_texts_that_share_a_short_hash_stay_apart():
    entries = np.zeros(6, ENTRY)
    entries["short"], entries["digest"], entries["row"], entries["rows"] = 5, [b"x", b"y", b"x", b"z", b"y", b"x"], range(6), 1
    assert [(e["digest"], e["row"], e["rows"]) for e in merge(entries)] == [(b"x", 0, 3), (b"y", 1, 2), (b"z", 3, 1)]


def test_no_rows(spark):
    assert find_copies(spark.createDataFrame([], SCHEMA)).count() == 0
