"""Near-duplicate classes against a brute-force comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from brandpulse.llm import near
from brandpulse.llm.components import components


def shingle_set(text):
    words = re.sub(r"[!-/:-@\[-`{-~\s\x00-\x1f]+", " ", (text or "").lower()).split(" ")
    words = [w for w in words if w]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    """doc position -> (links, class) over all pairs."""
    sets = [shingle_set(text) for _, text in rows]
    leader, links = list(range(len(rows))), [0] * len(rows)
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                links[i] += 1
                links[j] += 1
                a, b = leader[i], leader[j]
                leader = [a if x == b else x for x in leader]
    return links, leader


def make_rows(seed=3, families=12):
    """Made-up texts: families of copies with a few words changed, and odd ones."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeé", k=4)) for _ in range(400)]
    texts = []
    for _ in range(families):
        base = rng.choices(words, k=rng.randint(30, 120))
        for _ in range(rng.randint(1, 9)):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts += [" ".join(copy)] * rng.randint(1, 2)
    texts += [None, "", " \n ", "...", "one", "One!", "one two", "one two three four", "漢字", "x " * 3000]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("tile_weight", [near.TILE_WEIGHT, 20_000])
def test_equals_brute_force(spark, monkeypatch, tile_weight):
    monkeypatch.setattr(near, "TILE_WEIGHT", tile_weight)
    rows = make_rows()
    links, leader = brute_force(rows)
    got = {r.doc_id: r for r in near.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[i].n_links for i, _ in rows] == links
    largest = {a: max(i for i, b in enumerate(leader) if b == a) for a in set(leader)}
    assert [got[i].class_id for i, _ in rows] == [largest[a] for a in leader]
    assert sum(r.kept for r in got.values()) == len(set(leader))


def test_boilerplate_chains(spark, monkeypatch):
    """Made-up pages: each site's pages are near copies, and neighbouring sites share half their words."""
    monkeypatch.setattr(near, "TILE_WEIGHT", 30_000)
    rng = random.Random(8)
    parts = [[f"w{rng.randrange(10**6)}" for _ in range(60)] for _ in range(13)]
    rows = []
    for site in range(12):
        for _ in range(5):
            page = parts[site] + parts[site + 1]
            page[rng.randrange(len(page))] = "other"
            rows.append((len(rows), " ".join(page)))
    links, leader = brute_force(rows)
    got = {r.doc_id: r for r in near.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(set(leader)) == 12 and [got[i].n_links for i, _ in rows] == links
    assert len({r.class_id for r in got.values()}) == 12


def test_chained_candidates_meet_only_those_they_share_a_band_with(spark, monkeypatch):
    monkeypatch.setattr(near, "TILE_WEIGHT", 40)
    places = {i: sorted({i // 5 * 5 + 4, min(i // 5 * 5 + 9, 99)}) for i in range(100)}  # a chain of 20 groups
    rows = [(i, 1, 10, 99, places[i]) for i in range(100)] + [(200, 1, 10, 201, [201]), (201, 1, 10, 201, [201])]
    found = near.meetings(spark.createDataFrame(rows, "id long, size long, weight long, block long, places array<long>")).collect()
    pairs = []
    for a in found:
        for b in found:
            same = (a.place, a.tile_a, a.tile_b) == (b.place, b.tile_a, b.tile_b) and (a.tile_a == a.tile_b or a.tile != b.tile)
            if same and a.id < b.id and not set(a.earlier) & set(b.earlier):
                pairs.append((a.id, b.id))
    expected = {(a, b) for a in places for b in places if a < b and set(places[a]) & set(places[b])} | {(200, 201)}
    assert len(pairs) == len(set(pairs)) and set(pairs) == expected


def test_null_and_repeated_ids(spark):
    text = "a b c d e f g h"
    rows = [(None, text, "x"), (1, text, None), (1, text, "x"), (2, "other words", "y"), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, group string")
    assert near.near_duplicates(docs).count() == 5
    kept = near.one_of_each_group(docs)
    assert kept.columns == docs.columns and kept.count() == 3
    assert near.near_duplicates(docs.limit(0)).count() == 0


def test_word_hashes_do_not_depend_on_place():
    a, counts, order = near.shingles(["p q r s t u", "zz p q r s t u"])
    assert counts.tolist() == [2, 3] and a[:2].tolist() == a[3:].tolist()
    assert not np.array_equal(order[0], order[1])


def test_components_of_long_chain(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 101), (102, 101), (7, 7)]
    found = {r.node: r.root for r in components(spark.createDataFrame(edges, "node long, id long")).collect()}
    found = {k: v for k, v in found.items() if k != v}
    assert found == {**{i: 60 for i in range(60)}, 100: 102, 101: 102}
