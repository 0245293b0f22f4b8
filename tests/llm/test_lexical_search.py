"""Search results equal those of a plain Python search over all pairs."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from meridian.llm.lexical_search import search_documents

DOCS, ITEMS = "doc_id long, text string, score long, item_id long", "item_id long, text string, doc_id long"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(docs: list[tuple], items: list[tuple], k: int) -> set[tuple]:
    bags = [(doc, Counter(words(text))) for doc, text, *_ in docs]
    n, total = sum(bool(bag) for _, bag in bags), sum(sum(bag.values()) for _, bag in bags)
    holders = Counter(term for _, bag in bags for term in bag)
    found = set()
    for item, text, *_ in items:
        scored = []
        for doc, bag in bags:
            m = 25 + 75 * sum(bag.values()) * n // max(total, 1)
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 8 * m)) for t in words(text) if t in bag
            )
            if score > 0 and doc is not None:
                scored.append((-score, doc))
        found |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:k], 1)}
    return found


def run(spark, docs: list[tuple], items: list[tuple], **settings) -> set[tuple]:
    rows = search_documents(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS), **settings).collect()
    assert len(set(rows)) == len(rows)
    return {tuple(r) for r in rows}


@pytest.mark.parametrize("settings", [{}, {"k": 3, "block_terms": 8, "cells": 40}])
def test_equals_a_plain_search(spark, settings):
    draw = random.Random(3)
    vocabulary = ["the", "THE", "of", "Straße", "straße", "x1", "été", "ÉTÉ", "日本", "a\x85b", *[f"w{i}" for i in range(40)]]

    def some(n: int) -> str:
        return "".join(draw.choice(vocabulary) + draw.choice([" ", ", ", "\n", "_"]) for _ in range(n))

    docs = [(i, some(draw.randint(0, 30)), 1, 1) for i in range(300)]
    docs += [(1000 - i, "the same words w1 w2 here", 0, 0) for i in range(40)]  # ties across one large class
    docs += [(2000 + i, "w2 w1 the other words here", 0, 0) for i in range(5)]
    items = [(i, some(draw.randint(1, 12)), 5) for i in range(9)] + [(50, "w1 w1 w2", 5)]
    assert run(spark, docs, items, **settings) == plain_search(docs, items, settings.get("k", 10))


def test_nulls_repeats_and_empty_tables(spark):
    docs = [(None, "apple", 0, 0), (1, None, 0, 0), (2, "", 0, 0), (3, "Apple pie", 0, 0), (4, "pear " * 100_000, 0, 0), (5, "plum", 0, 0), (6, "fig", 0, 0)]
    items = [(None, "apple", 0), (7, None, 0), (8, "PEAR", 0), (8, "PEAR", 1)]
    assert run(spark, docs, items) == plain_search(docs, items[:3], 10)
    assert run(spark, [], items) == set() == run(spark, docs, [])
    twice = run(spark, [(3, "kiwi", 0, 0)] * 2 + [(9, "fig", 0, 0)] * 3, [(1, "kiwi", 0)])
    assert {r[:3] for r in twice} == {(1, 1, 3), (1, 2, 3)}
