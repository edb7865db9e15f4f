"""Near-duplicate groups against brute force on texts made up for the tests."""

import random
import re

import numpy as np
import pytest

from airlens.llm import similarity_sketches
from airlens.llm.tables import mix64


def brute_force(rows, percent=85):
    """(set size, least reachable id) of every document."""
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[j : j + 5]) for j in range(max(len(words) - 4, 1))} if words else set()
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    order = sorted(sets)
    for n, i in enumerate(order):
        for j in order[:n]:
            a, b = sets[i], sets[j]
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                x, y = sorted((root(i), root(j)))
                parent[y] = x
    return {i: (len(sets[i]), root(i)) for i in sets}


def answers(df):
    return {r.id: (r.n_shingles, r.component_id) for r in df.collect()}


def test_every_bin_fills_and_agreement_follows_similarity():
    common, own = np.arange(300, dtype=np.uint64), np.arange(1000, 1100, dtype=np.uint64)
    sets = [mix64(x) for x in (np.append(common, own[:50]), np.append(common, own[50:]), common[:1], common[:2])]
    offsets = np.append(0, np.cumsum([len(x) for x in sets]))
    sketch = similarity_sketches.sketches(np.concatenate(sets), offsets, 2000)
    assert (sketch < np.iinfo(np.uint64).max).all()
    assert (sketch[0] == sketch[1]).mean() == pytest.approx(0.75, abs=0.05)
    assert (sketch[2] == sketch[3]).mean() == pytest.approx(0.5, abs=0.06)
    alone = similarity_sketches.sketches(sets[1], np.array([0, len(sets[1])]), 2000)
    assert (alone[0] == sketch[1]).all()


@pytest.mark.parametrize("block", [8, 256])
def test_groups_equal_brute_force(spark, block):
    rng = random.Random(11)
    words = [f"{rng.choice('abcdéß')}{i}" for i in range(3000)]
    rows = []
    for family in range(12):
        base = rng.choices(words, k=rng.choice([3, 5, 6, 40, 150, 400]))
        for _ in range(rng.choice([1, 2, 5, 40])):
            text = list(base)
            for _ in range(rng.choice([0, 0, 1, 1, 2, 3])):
                text[rng.randrange(len(text))] = rng.choice(words)
            rows.append(" ".join(text).upper() if rng.random() < 0.2 else "\n".join(text))
    rng.shuffle(rows)
    rows = [*enumerate(rows), (900, None), (901, ""), (902, " \n"), (903, " \n"), (904, "one two"), (905, "ONE\ttwo"), (905, "ONE\ttwo"), (906, "w " * 30000)]
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, copy string, band int").repartition(5)
    found = similarity_sketches.near_duplicate_groups(table, block=block)
    assert answers(found) == brute_force(rows)
    assert {(r.id == r.component_id) == r.kept for r in found.collect()} == {True}
    assert found.count() == len(rows)


def test_chains_across_blocks_of_one_band_are_joined(spark):
    """Neighbours are alike, the ends of the chain aren't; all documents share most of their words."""
    words = [f"w{i}" for i in range(400)]
    rows = [(n, " ".join(words[:300] + [f"{w}.{max(0, n - i) // 12}" for i, w in enumerate(words[300:])])) for n in range(0, 60)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert answers(similarity_sketches.near_duplicate_groups(table, block=4)) == brute_force(rows)


def test_no_documents(spark):
    table = spark.createDataFrame([], "doc_id long, text string")
    assert similarity_sketches.near_duplicate_groups(table).count() == 0
