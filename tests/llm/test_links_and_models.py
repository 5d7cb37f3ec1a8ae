"""Similarity joins against brute force, the URL cascade, and classifiers on held-out texts."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sitestats.llm import compression_quality, jaccard_join, toxicity, url_filter, vector_links
from sitestats.llm.recurrent import WindowNetwork, cut_windows, read_words


def groups_of(nodes, linked):
    """Smallest reachable node of every node."""
    label = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_jaccard_groups(spark):
    rng = random.Random(3)
    texts = {0: None, 1: "", 2: "One two", 3: "one  TWO", 4: "one two three"}
    for family in range(12):  # chains of copies that drift apart
        words = [f"w{rng.randrange(400)}" for _ in range(rng.choice([8, 40, 300]))]
        for _ in range(8):
            texts[len(texts)] = " ".join(words)
            words[rng.randrange(len(words))] = f"n{rng.randrange(10**6)}"
    sets = {}
    for doc, text in texts.items():
        words = (text or "").lower().split()
        sets[doc] = {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
              and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    docs = spark.createDataFrame([*texts.items(), (None, "no id")], "doc_id long, text string")
    found = jaccard_join.similar_groups(docs, width=4, percent=85).where("id is not null").collect()
    assert {row.id: row.component_id for row in found} == groups_of(sets, linked)
    assert {row.id: row.n_shingles for row in found} == {doc: len(members) for doc, members in sets.items()}
    assert jaccard_join.similar_groups(docs.where("doc_id < 0")).count() == 0


@pytest.mark.parametrize("width", [4, 5])
@pytest.mark.parametrize("text", ["one two", "one two three"])
def test_lone_text_shorter_than_a_shingle(spark, text, width):
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert [tuple(row) for row in jaccard_join.similar_groups(docs, width=width).collect()] == [(1, 1, 1)]


def test_small_similar_sets_share_a_segment():
    for size, percent in ((5, 80), (7, 85)):
        # Made-up hashes that all lie in the same tenth of the range.
        hashes = np.arange(size, dtype=np.uint64) * np.uint64(2 ** 64 // 80)
        found, owner, _ = jaccard_join.segments(np.array([0, size - 1, 2 * size - 1]), np.append(hashes[:-1], hashes), percent)
        assert len(np.intersect1d(found[owner == 0], found[owner == 1])) > 0


def test_vector_links(spark):
    rng = np.random.default_rng(5)
    base = rng.standard_normal((40, 32))
    vectors = [list(map(float, row + rng.standard_normal(32) * 0.12)) for row in np.repeat(base, 6, axis=0)]
    vectors += [vectors[0], [0.0] * 32, [float("nan")] * 32, None, [None] * 32]
    usable = range(len(vectors) - 4)
    unit = np.array([vectors[i] for i in usable])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    linked = [(a, b) for a in usable for b in usable if a < b and near[a, b]]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    found = {row.id: row for row in vector_links.link_vectors(table).collect()}
    assert {i: row.component_id for i, row in found.items()} == groups_of(range(len(vectors)), linked)
    assert [found[i].n_links for i in usable] == (near.sum(axis=1) - 1).tolist()
    assert all(found[i].n_links == 0 for i in range(len(vectors) - 4, len(vectors)))


def test_near_vectors_share_a_filter():
    rng = np.random.default_rng(1)
    left, noise = rng.standard_normal((2, 1000, 64))
    left /= np.linalg.norm(left, axis=1, keepdims=True)
    noise -= (noise * left).sum(axis=1, keepdims=True) * left
    right = 0.95 * left + np.sqrt(1 - 0.95 ** 2) * noise / np.linalg.norm(noise, axis=1, keepdims=True)
    filters = vector_links.CapFilters(64, 22)
    shared = [len(np.intersect1d(a, b)) > 0 for a, b in zip(filters.holding(left), filters.holding(right))]
    assert np.mean(shared) > 0.98


def test_filters_are_listed_in_full():
    filters = vector_links.CapFilters(12, 5)
    rng = np.random.default_rng(4)
    unit = rng.standard_normal((40, 12))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    for vector, found in zip(unit, filters.holding(unit)):
        exceeded = []
        for offset, (turn, (first, second)) in enumerate(filters.turns):
            left, right = (vector @ turn)[filters.parts[0]] @ first, (vector @ turn)[filters.parts[1]] @ second
            exceeded += [(offset * 5 + i) * 5 + j for i in range(5) for j in range(5)
                         if left[i] + right[j] > filters.threshold]
        assert found.tolist() == sorted(exceeded)


def test_vector_tables_may_be_empty_or_repeat_ids(spark):
    columns = "vec_id long, embedding array<float>, code string, vector int"
    assert vector_links.link_vectors(spark.createDataFrame([], columns)).count() == 0
    rows = [(1, [1.0, 0.0], "x", 1), (1, [1.0, 0.0], None, 2), (2, [1.0, 0.01], "y", 3), (3, [0.0, 1.0], "z", None)]
    found = vector_links.link_vectors(spark.createDataFrame(rows, columns)).collect()
    assert sorted(map(tuple, found)) == [(1, 2, 1), (1, 2, 1), (2, 2, 1), (3, 0, 3)]


def test_url_rules(spark):
    rules = spark.createDataFrame([("test", "/", "block"), ("a.test", "/x", "allow")], "host string, path string, verdict string")
    urls = {"http://A.test/xy?q": ("a.test/x", "allow"), "http://b.a.test/y": ("test/", "block"),
            "http://contest/": (None, "allow"), "http://test": (None, "allow"), "no url": (None, "allow"), None: (None, "allow")}
    pages = spark.createDataFrame([(url, 1) for url in urls], "url string, host int")
    found = url_filter.judge_urls(pages, rules).collect()
    assert {row["row"]["url"]: (row["rule"], row["verdict"]) for row in found} == urls
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0


def test_a_rule_listed_twice_blocks(spark):
    rules = spark.createDataFrame([("a.test", "/", "block"), ("a.test", "/", "allow")], "host string, path string, verdict string")
    pages = spark.createDataFrame([("http://a.test/x",)], "url string")
    assert [row.verdict for row in url_filter.judge_urls(pages, rules).collect()] == ["block"]


def test_near_copies_that_differ_too_much_do_not_meet(spark):
    # Copies of one text with some words replaced each: alike, but most pairs not alike enough.
    rng = random.Random(4)
    base = [f"w{i}" for i in range(150)]
    texts = []
    for i in range(300):
        words = list(base)
        for at in rng.sample(range(150), rng.choice([1, 2, 4, 5, 6])):
            words[at] = f"new{i}.{at}"
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = [{tuple(w[k:k + 4]) for k in range(len(w) - 3)} for w in map(str.split, texts)]
    group = list(range(len(texts)))
    for i in group:
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert 1 < len(set(group)) < len(group)
    found = {row.id: row.component_id for row in jaccard_join.similar_groups(docs, 4, 85).collect()}
    assert [found[i] for i in range(len(texts))] == group


def test_cascade_is_exact(spark):
    universe = spark.range(20000).select(F.concat(F.lit("k"), "id").alias("key"), (F.col("id") % 7 == 0).alias("listed"))
    cascade = url_filter.build_cascade(universe)
    assert len(cascade) > 1
    assert universe.where(url_filter.in_cascade(F.col("key"), cascade) != F.col("listed")).count() == 0


@pytest.fixture(scope="module")
def words():
    rng = random.Random(9)
    return ["".join(rng.choice("aeiounrstl") for _ in range(rng.randrange(2, 9))) for _ in range(300)]


def test_quality_on_unseen_texts(words):
    rng = random.Random(2)

    def text(good: int) -> str:
        chosen = [rng.choice(words) for _ in range(rng.randrange(30, 200))]
        return " ".join(chosen if good else [word.upper() + "!!" for word in chosen])

    model = compression_quality.fit_quality([(text(i % 2), i % 2) for i in range(200)])
    assert np.mean([(model.score(text(i % 2)) >= 0.3) == i % 2 for i in range(200)]) > 0.95
    assert 0 <= model.score("") <= 1


def test_a_window_holds_each_phrase_whole():
    windows, _ = cut_windows(np.array([0, 100]))
    for start in range(100 - 16 + 1):
        assert np.isin(np.arange(start, start + 16), windows).all()
        assert any(np.isin([start, start + 15], window).all() for window in windows), start


def test_toxicity_on_unseen_texts(words):
    rng = random.Random(4)

    def text(toxic: int) -> str:
        chosen = [rng.choice(words) for _ in range(rng.randrange(20, 120))]
        for _ in range(3 * toxic):  # an invented insult with varying endings
            chosen.insert(rng.randrange(len(chosen)), "grobian" + rng.choice(["", "o", "es", "isch"]))
        return " ".join(chosen)

    network, (slope, offset) = toxicity.fit_toxicity([(text(i % 2), i % 2) for i in range(400)])
    texts = [text(i % 2) for i in range(200)] + [""]
    read, counts = read_words(*toxicity._joined(texts))
    windows, owner = cut_windows(counts)
    odds = slope * toxicity.highest_of(network.score(read, windows), owner, len(texts)) + offset
    assert np.mean((odds[:200] > 0) == np.arange(200) % 2) > 0.9
    assert odds[200] < 0


def test_classifiers_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, None, 0.5), (2, "", 0.5), (2, "a word", 0.5)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for score in (compression_quality.score_quality, toxicity.score_toxicity):
        rows = score(docs, labels).collect()
        assert len(rows) == 3 and all(0 <= row.score <= 1 for row in rows)
        assert score(docs.limit(0), labels).count() == 0


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    read, counts = read_words(*toxicity._joined(["one two three two", "", "four five " * 20]))
    windows, _ = cut_windows(counts)
    network, marks = WindowNetwork.for_words(read, rng, least=1), np.arange(len(windows)) % 2.0
    weights = network.weights
    for name, value in weights.items():
        weights[name] = value.astype(float) + rng.standard_normal(value.shape) * 0.3
    weights["word"][-1] = 0
    slopes = network._slopes(read, network._known(read), windows, marks)

    def loss() -> float:
        odds = network.score(read, windows).astype(float)
        return float(np.mean(np.log1p(np.exp(-odds)) * marks + np.log1p(np.exp(odds)) * (1 - marks)))

    for name, value in weights.items():
        at = np.unravel_index(np.abs(slopes[name]).argmax(), value.shape)
        kept, step = value[at], 1e-2
        value[at] = kept + step
        above = loss()
        value[at] = kept - step
        below = loss()
        value[at] = kept
        assert slopes[name][at] == pytest.approx((above - below) / (2 * step), rel=0.05, abs=1e-4), name
