"""Classifiers on held-out documents, exact search and URL rules (all texts and URLs are made up)."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from serialstore.llm import quality_ranking, recurrent, top_k, toxicity, url_filter
from serialstore.session import WorkTables


@pytest.mark.parametrize(("job", "label"), [(quality_ranking.ranked_documents, "quality"), (toxicity.document_toxicity, "toxic")])
def test_held_out_accuracy(spark, job, label):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    judged = job(spark, folder).join(labels, "doc_id").filter("held_out").toPandas()
    assert judged["score"].between(0, 1).all()
    found = judged.groupby(label)["predicted"].mean()
    assert found[1] >= 0.9 and found[0] <= 0.05


def test_all_labels_set_the_cut(spark, monkeypatch):
    monkeypatch.setattr(quality_ranking, "PER_CLASS", 100)
    draw = np.random.default_rng(4)
    label = (np.arange(4000) % 10 > 0).astype(int)
    x = draw.normal(size=(4000, quality_ranking.FEATURES)) + label[:, None] * 0.6
    described = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "doc_id long, features array<double>")
    labels = spark.createDataFrame([(i, int(v)) for i, v in enumerate(label)], "doc_id long, quality int")
    score = quality_ranking.quality_score(described, labels)
    rows = described.join(labels, "doc_id").filter(~quality_ranking.held_out()).select(score.alias("score"), "quality").toPandas()
    errors = lambda cut: int(((rows["score"] >= cut) != (rows["quality"] == 1)).sum())
    assert errors(quality_ranking.THRESHOLD) <= min(map(errors, rows["score"])) + 5


def test_gradients_equal_differences():
    draw = np.random.default_rng(1)
    network = {k: v.astype(float) for k, v in recurrent.initial(3).items()}
    x, y = draw.normal(size=(4, 5, 3)), np.array([0.0, 1, 1, 0])
    _, slopes = recurrent.gradients(network, x, y)
    for name, value in network.items():
        at = tuple(draw.integers(n) for n in value.shape)
        value[at] += 1e-2
        above = recurrent.gradients(network, x, y)[0]
        value[at] -= 2e-2
        below = recurrent.gradients(network, x, y)[0]
        value[at] += 1e-2
        assert (above - below) / 2e-2 == pytest.approx(slopes[name][at], abs=1e-3)


def test_neighbours_equal_a_full_sort(spark):
    draw = np.random.default_rng(2)
    vectors = {i: draw.integers(-2, 3, 4) / 4 for i in range(60)}
    rows = [(i, v.tolist()) for i, v in vectors.items()] + [(100, None), (101, [1.0, None, 0.0, 0.0]), (102, [float("nan")] * 4)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = top_k.top_neighbours(table, F.col("vec_id") % 10 == 0).collect()
    for query in range(0, 60, 10):
        scores = {i: int(np.floor(v * 256) @ np.floor(vectors[query] * 256)) for i, v in vectors.items() if i != query}
        want = sorted(scores.items(), key=lambda x: (-x[1], x[0]))[:5]
        got = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == query)
        assert got == [(n, *pair) for n, pair in enumerate(want, 1)]
    assert top_k.top_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_rules_and_odd_urls(spark):
    cases = {
        "https://A.Example.NET/en/1?x": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://b.net/x": ("b.net", "/x", "net/", "block"),
        "http://example.com/de/?q": ("example.com", "/de/", "example.com/de/", "block"),
        "http://notexample.com/de/": ("notexample.com", "/de/", None, None),
        "http://b.net": ("b.net", "", None, None),
        "no scheme.net/": ("", "", None, None),
        None: ("", "", None, None),
    }
    table = spark.createDataFrame([(u, "clash") for u in cases] * 2, "url string, rule string")
    rows = url_filter.judge_urls(table, WorkTables(spark)).collect()
    assert len(rows) == 2 * len(cases)
    for r in rows:
        host, path, rule, verdict = cases[r["url"]]
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule)
        assert r["verdict"] == verdict if verdict else r["verdict"] in ("allow", "block")
    assert url_filter.judge_urls(table.limit(0), WorkTables(spark)).count() == 0


def test_the_whole_url_is_scored(spark):
    taught = [f"http://example.net/en/{i}?page={i}" for i in range(40)] + [f"http://b.net/{i}?buy=now" for i in range(40)]
    asked = ["http://c.test/a?page=1", "http://c.test/a?buy=now", "page=1", "buy=now"]
    table = spark.createDataFrame([(u,) for u in taught + asked], "url string")
    score = {r["url"]: r["score"] for r in url_filter.judge_urls(table, WorkTables(spark)).collect()}
    assert score[asked[0]] > score[asked[1]] and score[asked[2]] > score[asked[3]]
