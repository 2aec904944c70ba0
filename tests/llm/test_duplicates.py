"""Near duplicates, graph components, shared passages and leaked items against brute force."""

import random

import numpy as np
import pytest

from chorus.llm import components as graph
from chorus.llm.contamination import contained_items
from chorus.llm.near_duplicates import _bands, band_rows, near_duplicates, signature
from chorus.llm.shared_passages import shared_blocks, without_shared_passages


def edited(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**9)}"
    return words


def roots(links):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {x: root(x) for x in parent}


@pytest.mark.parametrize("block", [250_000, 40])
def test_components_with_one_and_many_blocks(spark, monkeypatch, block):
    monkeypatch.setattr(graph, "BLOCK", block)
    rng = random.Random(3)
    links = [(k, k + 1) for k in range(60)] + [(rng.randrange(100, 300), rng.randrange(100, 300)) for _ in range(90)]
    df = spark.createDataFrame(links, "a long, b long").repartition(5)
    expected = roots([(a, b) for a, b in links if a != b])
    assert {(r.node, r.root) for r in graph.components(df).collect()} == set(expected.items())


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(1)
    docs = []
    for _ in range(12):
        base = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([6, 40, 200]))]
        docs += [edited(rng, base, rng.randrange(0, max(2, len(base) // 15))) for _ in range(rng.choice([1, 2, 12]))]
    rng.shuffle(docs)
    sets = [set(zip(d, d[1:])) for d in docs]
    links = [(i, j) for i in range(len(docs)) for j in range(i) if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    expected = {k: k for k in range(len(docs))} | roots(links)
    df = spark.createDataFrame([(k, " ".join(d).upper()) for k, d in enumerate(docs)], "doc_id long, text string")
    found = near_duplicates(df, shingle_words=2).collect()
    assert {r.doc_id: r.component_id for r in found} == expected
    assert all(r.kept == (r.doc_id == r.component_id) and r.n_shingles == len(sets[r.doc_id]) for r in found)


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(0)
    for size in (20, 300, 3000):
        hits = []
        for _ in range(40):
            x = rng.integers(0, 2**63, size, dtype=np.uint64)
            hits.append(np.mean(signature(x[: size * 9 // 10]) == signature(x[size // 10 :])))
        assert abs(np.mean(hits) - 0.8) < 0.02


def test_shared_blocks_finds_moved_and_repeated_passages():
    passage, other = [1, 2, 3], [7, 8]
    words = lambda lines: [20] * len(lines)
    first = [*passage, 50, *other, 51]
    later = [60, *other, 61, *passage, 62, *passage]
    # Runs of 40 words are two lines long.
    assert shared_blocks((first, words(first)), (later, words(later)), 40) == [(1, 3), (4, 7), (8, 11)]
    assert shared_blocks((first, words(first)), ([1, 60, 2], [20] * 3), 40) == []


def test_later_document_loses_the_passage(spark):
    passage = " ".join(f"p{k}" for k in range(30)) + "\n" + " ".join(f"q{k}" for k in range(30))
    short = "All rights reserved."
    rows = [(3, f"own three\n\n{passage}\n{short}"), (1, f"{short}\nown one\n{passage}"), (2, f"{passage}"), (4, f"{short}\nown four")]
    found = {r.doc_id: (r.text, r.n_deleted_lines) for r in without_shared_passages(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: (rows[1][1], 0), 2: ("", 2), 3: (f"own three\n\n{short}", 2), 4: (rows[3][1], 0)}


def test_leaks_equal_brute_force(spark):
    rng = random.Random(5)
    items = [[f"i{rng.randrange(60)}" for _ in range(rng.randrange(3, 40))] for _ in range(25)]
    docs = [[f"d{rng.randrange(500)}" for _ in range(400)] for _ in range(30)]
    for doc in docs[::2]:
        at, item = rng.randrange(300), rng.choice(items)
        doc[at:at] = edited(rng, item, rng.randrange(3))
    runs = lambda w: {tuple(w[k : k + 5]) for k in range(len(w) - 4)}
    expected = {(d, i) for d, doc in enumerate(docs) for i, item in enumerate(items)
                if runs(item) and len(runs(doc) & runs(item)) * 100 >= 80 * len(runs(item))}
    to_df = lambda rows, key: spark.createDataFrame([(k, ", ".join(r).title()) for k, r in enumerate(rows)], f"{key} long, text string")
    found = contained_items(to_df(docs, "doc_id"), to_df(items, "item_id")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected and expected


def test_short_texts_at_the_threshold_share_a_band():
    rng = np.random.default_rng(1)
    rows, missed = band_rows(0.8), 0
    for _ in range(4000):
        shingles = rng.integers(0, 2**64, 5, dtype=np.uint64)
        missed += not (_bands(signature(shingles), rows) == _bands(signature(shingles[:4]), rows)).any()
    # With a chance of 5e-4 each, 2 are expected.
    assert missed <= 8


def test_short_items_and_scripts_without_spaces(spark):
    docs = [(1, "He said: Open sesame! And it did."), (2, "open the sesame"), (3, "他说今天天气很好我们去公园散步吧。"), (4, "今天天气不错"), (5, "yes"), (6, "yes" * 3)]
    items = [(1, "Open sesame"), (2, "今天天气很好，我们去公园"), (3, "YES."), (4, "..."), (5, "a b c")]
    frames = [spark.createDataFrame(rows, f"{key} long, text string") for rows, key in ((docs, "doc_id"), (items, "item_id"))]
    found = contained_items(*frames).select("doc_id", "item_id", "containment").collect()
    assert sorted(tuple(row) for row in found) == [(1, 1, 1.0), (3, 2, 1.0), (5, 3, 1.0)]
