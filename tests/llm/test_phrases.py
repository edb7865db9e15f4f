"""Phrase mining against brute force on texts made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from airlens.llm import phrases


def brute_force(rows, longest, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if a >= least}
        inside = {q[i:j] for q, b in often.items() for i in range(len(q)) for j in range(i + 1, len(q) + 1) if j - i < len(q) and often[q[i:j]] <= b}
        found = []
        for p, a in often.items():
            if len(p) > 1 and p not in inside:
                score, k = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, rank, p.decode(), -a, l, r, totals[lang], -score) for rank, (score, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


def made_up(seed, n):
    rng = random.Random(seed)
    words = ["a", "b", "A", "ß", "É", "of", "the", *[f"w{i}" for i in range(40)]]
    idioms = ["of the w1", "w2 w3 w4 w5 w6 w7", "a a a", "É ß"]
    parts = lambda: (rng.choice(idioms) if rng.random() < 0.3 else rng.choice(words) for _ in range(rng.randint(0, 60)))
    return [("".join(p + rng.choice([" ", " ", "  ", "\t", ", ", ".", "\n"]) for p in parts()), rng.choice(["x", "x", "y", None])) for _ in range(n)]


@pytest.mark.parametrize("places", [phrases.PLACES, 16])
def test_phrases_equal_brute_force(spark, monkeypatch, places):
    rows = made_up(3, 300) + [(None, "x"), ("", None), ("w1 " * 500, "z"), ("one two", "y"), ("one two", "y")]
    table = spark.createDataFrame([(t, la, 1, "n") for t, la in rows], "text string, lang string, n int, words string").repartition(4)
    monkeypatch.setattr(phrases, "PLACES", places)
    found = phrases.mine_phrases(table, least=7, top=60)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, 5, 7, 60)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def test_pairs_are_counted_alike_in_tiles_and_in_sorted_lists(monkeypatch):
    rng = np.random.default_rng(1)
    names = np.unique(rng.integers(0, 1 << 64, 50, dtype=np.uint64))
    left, right = names[rng.integers(0, len(names), 4000) // 3], names[rng.integers(0, len(names), 4000)]
    monkeypatch.setattr(phrases, "TILE", 8)
    ranked = names[:30]
    places = np.zeros(1 << 17, np.uint64), np.full(1 << 17, -1, np.int32)
    at = ranked >> np.uint64(47)
    places[0][at], places[1][at] = ranked, np.arange(30)
    frequent = phrases.Frequent(np.zeros(1, np.uint64), *places)
    found = Counter()
    for a, b, n in phrases.count_pairs(left, right, frequent):
        found.update(dict(zip(zip(a.tolist(), b.tolist(), strict=True), n.tolist(), strict=True)))
    assert found == Counter(zip(left.tolist(), right.tolist(), strict=True))


def test_no_phrases(spark):
    schema = "text string, lang string"
    assert phrases.mine_phrases(spark.createDataFrame([], schema)).count() == 0
    assert phrases.mine_phrases(spark.createDataFrame([("a b c", "x")], schema)).count() == 0
