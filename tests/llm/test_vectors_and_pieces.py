"""Vector operators against brute force, and segmentations against exact chances and round trips."""

from __future__ import annotations

import os
from collections import Counter
from math import exp, nan

import numpy as np
import pytest

import corpus_pipeline
from meridian.llm import segmentation, vector_duplicates, vector_search
from tests.conftest import sf_dir

ODD = [(9001, None), (9002, []), (9003, [0.0] * 8), (9004, [nan] * 8), (9005, [None] * 8), (None, [1.0] * 8)]


def vectors(spark, x, more=ODD):
    rows = [(i, [float(v) for v in row]) for i, row in enumerate(x)] + more
    return spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, component string")


def test_nearest_vectors_match_brute_force(spark):
    x = np.random.default_rng(1).normal(size=(1500, 8)).round(1)
    x[100:500] = x[100]  # copies tie
    found = {}
    for r in vector_search.nearest_vectors(vectors(spark, x)).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.score, r.vec_id))
    assert sorted(found) == list(range(0, 1500, 100))
    for q, rows in found.items():
        away = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        best = sorted((d, i) for i, d in enumerate(away) if i != q)[:10]
        assert [i for _, i in rows] == [i for _, i in best]
        assert [d for d, _ in rows] == pytest.approx([d for d, _ in best])


def test_vector_links_match_brute_force(spark):
    draw = np.random.default_rng(2)
    x = draw.normal(size=(600, 8))
    x[:200] = x[0] + draw.normal(size=(200, 8)) * 0.15
    x[200:220] = x[200]
    y = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = y @ y.T >= 0.9
    part = np.arange(600)
    for _ in range(50):
        part = np.array([part[row].min() for row in near])
    table = vectors(spark, x)
    found = {r.vec_id: r for r in vector_duplicates.near_duplicate_vectors(table).collect()}
    assert len(found) == 606 and all(found[i].n_links == 0 and found[i].kept for i, _ in ODD)
    assert [found[i].component_id for i in range(600)] == part.tolist()
    counted = sum(found[i].n_links for i in range(600))
    assert 0.95 * (near.sum() - 600) <= counted <= near.sum() - 600


def test_audit_notices_lost_pairs_beside_a_large_group(spark):
    # 300 vectors close together, all found, and 50 pairs, all lost.
    draw = np.random.default_rng(3)
    pairs = draw.normal(size=(50, 64))
    x = np.vstack([np.ones((300, 64)) + draw.normal(size=(300, 64)) * 0.01, pairs, pairs * 1.5 + draw.normal(size=(50, 64)) * 0.01])
    points = spark.createDataFrame([(i, 1, v.tolist()) for i, v in enumerate(x)], "rep long, weight long, vector array<double>")
    links = spark.createDataFrame([(i, None, 299) for i in range(300)], "rep long, other long, n long")
    assert vector_duplicates.audited_recall(points, links, 0.9) == 0
    both = links.union(spark.createDataFrame([(i, None, 1) for i in range(300, 400)], links.schema))
    assert vector_duplicates.audited_recall(points, both, 0.9) == 1


def test_vectors_of_every_length_are_linked(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.1]), (3, [0.0, 1.0]), (4, [1.0, 0.0, 0.0]), (5, [1.0, 0.0, 0.0]), (6, [1.0, 0.1, 0.0]), (7, [1.0])]
    found = vector_duplicates.near_duplicate_vectors(vectors(spark, [], rows)).orderBy("vec_id").collect()
    assert [(r.n_links, r.component_id) for r in found] == [(1, 1), (1, 1), (0, 3), (2, 4), (2, 4), (2, 4), (0, 7)]


def test_empty_vectors(spark):
    none = vectors(spark, np.empty((0, 8)), []).filter("false")
    assert vector_search.nearest_vectors(none).count() == 0
    assert vector_duplicates.near_duplicate_vectors(none).count() == 0


@pytest.fixture(scope="module")
def sampler():
    with open(segmentation.default_model(), "rb") as file:
        return segmentation.Sampler(segmentation.Vocabulary(file.read()))


def test_samples_follow_their_chances(sampler):
    draws = sampler.sample(["helo"] * 5000, range(5000), 2)
    first, chance, weight = Counter(), {}, 0.0
    for one, two in draws:
        assert one.ids.tolist() != two.ids.tolist()
        first[tuple(one.ids)] += 1
        chance[tuple(one.ids)] = exp(one.log_probability)
        weight += sum(exp(s.log_probability - s.log_inclusion) for s in (one, two))
    assert sum(chance.values()) == pytest.approx(1, abs=0.01)
    assert all(first[ids] / 5000 == pytest.approx(p, abs=0.03) for ids, p in chance.items())
    assert weight / 5000 == pytest.approx(1, abs=0.05)


def test_all_segmentations_of_a_short_text(sampler):
    (found,) = sampler.sample(["ab"], [1], 100)
    assert 1 < len(found) < 100 and len({tuple(s.ids) for s in found}) == len(found)
    assert sum(exp(s.log_probability) for s in found) == pytest.approx(1) and all(s.log_inclusion == 0 for s in found)


def test_decoding_restores_texts(spark):
    texts = ["", None, "plain words", " two  spaces\n\n\ttabs ", "é ñ 😀 ▁ 　", "x" * 70_000, "word " * 20_000]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(2, texts[2])], "doc_id long, text string")
    rows = segmentation.sampled_segmentations(docs, segmentation.default_model(), samples=3).collect()
    assert all(r.restored for r in rows)
    counts = Counter(r.doc_id for r in rows)
    assert counts == {0: 1, 1: 1, 2: 6, 3: 3, 4: 2, 5: 3, 6: 3}
    assert len({(r.sample, tuple(r.ids)) for r in rows if r.doc_id == 2}) == 3


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary")
def test_pipeline_runs_on_odd_rows(spark):
    result = corpus_pipeline.run(spark, sf_dir("odd"))
    assert result.filter("NOT restored").count() == 0 and result.count() > 1000
