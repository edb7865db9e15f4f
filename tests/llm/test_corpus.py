"""Corpus operators against brute force on small made-up texts."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from airlens.llm import (
    fingerprints, language, line_dedup, mixing, near_duplicates, ngram_model, packing, private_data, repeated_bytes, vector_search,
)

SCHEMA = "doc_id long, text string, lang string, source string, row string"


def made_up_texts(n: int, seed: int = 1) -> list[str]:
    """Random words, with copies, near copies, shared passages and accents."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdeéoß") for _ in range(rng.randint(1, 7))) for _ in range(400)]
    passage = " ".join(rng.choices(words, k=60))
    texts = []
    for i in range(n):
        text = " ".join(rng.choices(words, k=rng.randint(1, 150)))
        if i % 5 == 1:
            text = texts[-1]
        if i % 5 == 2:
            text = texts[-1] + " " + rng.choice(words)
        if i % 7 == 3:
            text = text[:40] + passage + text[40:]
        texts.append(text)
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with an extra column, null and empty texts, null labels and a repeated row."""
    rows = [(i, t, "ab"[i % 2], f"s{i % 4}", "x") for i, t in enumerate(made_up_texts(60))]
    rows += [(60, None, None, None, None), (61, "", "a", None, "x"), (62, "12 !?", "b", "s0", "x"), (62, "12 !?", "b", "s0", "x")]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_language_is_learned_and_letterless_texts_are_undetermined(spark):
    rng = random.Random(2)
    text = lambda letters: " ".join("".join(rng.choices(letters, k=5)) for _ in range(8))
    rows = [(i, text("aeiou" if i % 2 else "xyzpq"), "v" if i % 2 else "c", "", "") for i in range(80)]
    table = spark.createDataFrame(rows, SCHEMA)
    model = language.train(table.filter("doc_id < 40"))
    found = language.identify(table.filter("doc_id >= 40"), model).collect()
    assert all(r["lang"] == r["lang_pred"] and 0 <= r["score"] <= 1 for r in found)
    odd = spark.createDataFrame([(1, None, None, "", ""), (2, "12 ...", "v", "", "")], SCHEMA)
    assert {r["lang_pred"] for r in language.identify(odd, model).collect()} == {"und"}


def test_language_without_labels(docs, none):
    found = language.identify(docs, language.train(none))
    assert {r["lang_pred"] for r in found.collect()} == {"und"}


def test_private_data_spans_equal_plain_patterns():
    # addresses and numbers made up for the test
    text = "é a.b@c.de, x@y 1.2.3.4 300.1.1.1 4111 1111 1111 1111 +1 (555) 010-2000 a@b.c@d.e account: AB-12345678"
    spans = private_data.find_spans(text)
    emails = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    assert spans["email"] == emails
    assert [text[a:b] for a, b in spans["ip"]] == ["1.2.3.4"]
    assert [text[a:b] for a, b in spans["phone"]] == ["+1 (555) 010-2000"]
    assert [text[a:b] for a, b in spans["account"]] == ["AB-12345678"]
    assert private_data.passes_luhn("4111111111111111") and not private_data.passes_luhn("4111111111111112")


@pytest.mark.parametrize(("text", "kind", "want"), [
    # numbers, secrets and places made up for the test
    ("My SSN is 123-45-6789.", "account", "123-45-6789"),
    ("account number 12345678 and", "account", "12345678"),
    ("IBAN: DE89 3704 0044 0532 0130 00 was used", "account", "DE89 3704 0044 0532 0130 00"),
    ("passport no. X1234567.", "account", "X1234567"),
    ("token=abcdefghijkl", "secret", "abcdefghijkl"),
    ("Password: hunter2!x", "secret", "hunter2!x"),
    ("at 12 Oak Street, Springfield, IL 62704 now", "address", "12 Oak Street, Springfield, IL 62704"),
    ("IBAN DE00 3704 0044 0532 0130 00", "account", None),
    ("the account of 1984", "account", None),
    ("a token of appreciation", "secret", None),
    ("The secret: ingredients matter, a password is required", "secret", None),
    ("in 1990 the street", "address", None),
])
def test_announced_identifiers_secrets_and_addresses(text, kind, want):
    assert [text[a:b] for a, b in private_data.find_spans(text)[kind]] == ([want] if want else [])


def test_private_data_of_odd_rows(docs, none):
    found = {r["doc_id"]: r["private"] for r in private_data.find_private_data(docs).collect()}
    assert found[60]["spans"] == found[61]["spans"] == "" and found[60]["base_sha256"] == hashlib.sha256(b"").hexdigest()
    assert private_data.find_private_data(docs).count() == docs.count() and private_data.find_private_data(none).count() == 0


def test_packing_holds_every_length_once_within_capacity():
    rng = random.Random(3)
    counts = Counter(rng.randint(1, 50) for _ in range(400))
    fillings = packing.solve(dict(counts), 50)
    packed = Counter()
    for filling in fillings:
        assert sum(filling.lengths) <= 50
        for length in filling.lengths:
            packed[length] += filling.copies
    assert packed == counts
    least = math.ceil(sum(n * c for n, c in counts.items()) / 50)
    assert sum(f.copies for f in fillings) <= least * 1.03 + 1


def test_mix_comes_near_its_targets(docs, none):
    rows = mixing.mix(docs).collect()
    assert len(rows) == 64
    words = sum(r["size"] for r in rows)
    targets, taken = {}, Counter()
    for r in rows:
        targets[r["row"]["source"]] = r["target"]
        taken[r["row"]["source"]] += r["taken"]
        assert r["taken"] == r["size"] * len(r["positions"]) <= 3 * r["size"]
    assert sum(targets.values()) == pytest.approx(words)
    assert all(abs(taken[s] - t) <= max(r["size"] for r in rows) for s, t in targets.items())
    assert mixing.curriculum(docs).columns == docs.columns
    assert mixing.mix(none).count() == 0


def test_moments_follow_the_words_read_before(spark):
    # Made-up documents of very unequal length: one holds most words of its source.
    lengths = [(i, "ab"[i % 2], 5000 if i == 8 else 1 + i % 7) for i in range(60)]
    docs = spark.createDataFrame([(i, s, "w " * n) for i, s, n in lengths], "doc_id long, source string, text string")
    rows = mixing.mix(docs).collect()
    for source, tilt in (("a", -0.5), ("b", 0.0)):
        read = sorted((m, r["size"], r["target"]) for r in rows if r["row"]["source"] == source for m in r["positions"])
        words = 0
        for m, size, target in read:
            assert ((1 - tilt) * m + tilt * m * m) * target == pytest.approx(words, abs=1e-6)
            words += size


def test_repeated_lines_lose_later_windows_only(spark):
    rows = [(1, "a\nb\nc\nd"), (2, "x\nb\nc\nd\ny"), (3, "b\nc\nq"), (4, None), (5, ""), (6, "m\nm\nm\nm")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["row"]["doc_id"]: r["row"]["text"] for r in line_dedup.remove_repeated_lines(table).collect()}
    assert found == {1: "a\nb\nc\nd", 2: "x\ny", 3: "b\nc\nq", 4: None, 5: "", 6: "m"}


def test_repeated_sentences_go_wherever_lines_break(spark):
    sentence = lambda n: " ".join(f"é{n}.{i}" for i in range(8)) + "."
    a, b, c, d, short = *map(sentence, range(4)), "Oh."
    rows = [(1, f"{a} {b} {c} {short}"), (2, f"New one. {a}\n{b} {c} {short} Last one."), (3, f"{a} {b} {c} {short}"), (4, f"{a} {b}\n\n{d}"),
            (5, f"Top.\n{a} {b} {c} End."), (6, "A. B. C."), (7, "A. B. C. D.")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["row"]["doc_id"]: (r["row"]["text"], r["n_removed"]) for r in line_dedup.remove_repeated_lines(table).collect()}
    assert found == {1: (rows[0][1], 0), 2: ("New one. Last one.", 2), 3: ("", 1), 4: (rows[3][1], 0), 5: ("Top.\nEnd.", 1), 6: ("A. B. C.", 0), 7: ("A. B. C. D.", 0)}


def test_repeated_lines_of_odd_rows(docs, none):
    """Repeated rows each stay, with short texts as they were."""
    found = [r["row"] for r in line_dedup.remove_repeated_lines(docs).collect()]
    assert len(found) == docs.count() and [r["text"] for r in found if r["doc_id"] == 62] == ["12 !?"] * 2
    assert line_dedup.remove_repeated_lines(none).count() == 0


def test_near_duplicate_classes_equal_brute_force(docs, none):
    rows = sorted({(r["doc_id"], r["text"]) for r in docs.collect()}, key=lambda r: r[0])

    def grams(text):
        w = (text or "").split()
        return {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()

    parent = {i: i for i, _ in rows}

    def root(i):
        return i if parent[i] == i else root(parent[i])

    sets = [(i, t, grams(t)) for i, t in rows]
    for n, (i, t, a) in enumerate(sets):
        for j, u, b in sets[:n]:
            if t is not None and (t == u or (a and b and len(a & b) / len(a | b) >= 0.8)):
                x, y = sorted((root(i), root(j)))
                parent[y] = x
    found = {r["id"]: r["class_id"] for r in near_duplicates.near_duplicates(docs).collect()}
    assert found == {i: root(i) for i, _ in rows}
    assert near_duplicates.keep_one_of_each(docs).count() == len(set(found.values()))
    assert near_duplicates.near_duplicates(none).count() == 0


def test_pairs_inside_a_large_family_are_found(spark):
    """All texts share a passage and are 0.78 alike; 40 pairs share some words more and are 0.84 alike."""
    common = " ".join(f"w{i}" for i in range(160))
    tail = lambda n: [f"p{n % 1000 if n % 1000 < 40 else n}.{i}" for i in range(7)] + [f"x{n}.{i}" for i in range(15)]
    table = spark.createDataFrame([(n, f"{common} {' '.join(tail(n))}") for n in range(2000)], "doc_id long, text string")
    found = {r["id"]: r["class_id"] for r in near_duplicates.near_duplicates(table).collect()}
    assert found == {n: n % 1000 if n % 1000 < 40 else n for n in range(2000)}


def test_every_link_of_a_large_family_counts(spark):
    """Pairs that are close enough, among many texts that are almost so."""
    rng = random.Random(7)
    base = [f"w{i}" for i in range(200)]
    texts = []
    for n in range(300):
        words = [w if i % 10 or rng.random() < 0.7 else f"x{n}.{i}" for i, w in enumerate(base)]
        texts.append(" ".join(words))
    sets = [{tuple(t.split()[i : i + 5]) for i in range(196)} for t in texts]
    alike = {i: {j for j, b in enumerate(sets) if i != j and len(a & b) / len(a | b) >= 0.8} for i, a in enumerate(sets)}
    classes = {}
    for i in alike:
        reached, ahead = {i}, [i]
        while ahead:
            new = alike[ahead.pop()] - reached
            reached |= new
            ahead += new
        classes[i] = min(reached)
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for block in (64, 512):
        found = near_duplicates.near_duplicates(table, recall=0.9999999, block=block).collect()
        assert {r["id"]: (r["class_id"], r["n_links"]) for r in found} == {i: (classes[i], len(alike[i])) for i in alike}
    assert max(map(len, alike.values())) > 15 and len(set(classes.values())) > 1


def test_repeated_bytes_equal_brute_force(docs, none):
    seen, want = set(), {}
    for i, text in sorted({(r["doc_id"], r["text"]) for r in docs.collect()}, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = set()
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                gone.update(range(at, at + 100))
            seen.add(data[at : at + 100])
        want[i] = bytes(b for at, b in enumerate(data) if at not in gone)
    found = {r["id"]: bytes(r["kept"]) for r in repeated_bytes.remove_repeated_bytes(docs).collect()}
    assert found == want
    assert any(len(want[i]) < len((t or "").encode()) for i, t in [(r["doc_id"], r["text"]) for r in docs.collect()])
    assert repeated_bytes.remove_repeated_bytes(none).count() == 0


def test_runs_are_told_apart_by_64_bits():
    rng = random.Random(8)
    texts = ["".join(rng.choices("abcdefgh ", k=300)) for _ in range(4)]
    batch = pa.RecordBatch.from_pydict({"doc": pa.array(range(4), pa.int64()), "copy": pa.array([0] * 4, pa.int32()), "text": texts})
    runs = np.concatenate([b.column("run").to_numpy() for b in repeated_bytes.find_runs([batch])])
    assert runs.dtype == np.int64 and len(np.unique(runs >> 32)) > 4


def test_scores_equal_counted_words(docs, none):
    learned = Counter()
    rows = [(r["doc_id"], (r["text"] or "").split() + [None]) for r in docs.collect()]
    for i, words in rows:
        if i % 3:
            learned.update(words)
    total, known = sum(learned.values()), len(learned)
    found = {r["id"]: r for r in ngram_model.score_documents(docs, F.col("doc_id") % 3 != 0).collect()}
    for i, words in rows:
        base = sum(math.log10((learned[w] + 1) / (total + known + 1)) for w in words)
        assert (found[i]["n_tokens"], found[i]["n_known"]) == (len(words), sum(learned[w] > 0 for w in words))
        assert found[i]["base_score"] == pytest.approx(base)
    assert ngram_model.score_documents(none, F.lit(True)).count() == 0


@pytest.mark.parametrize("order", [2, 3])
def test_scores_equal_a_counted_model(docs, order):
    """The same smoothing over plain counters; quantising moves a probability by 3 % at most for each order."""
    counts, trust = Counter(), ngram_model.HALF_TRUST
    rows = [(r["doc_id"], [None, *(r["text"] or "").split(), None]) for r in docs.collect()]
    for i, words in rows:
        if i % 3:
            counts.update((w,) for w in words[1:])
            counts.update(tuple(words[at - n + 1 : at + 1]) for n in range(2, order + 1) for at in range(max(n - 1, 1), len(words)))
    single = {k: c for k, c in counts.items() if len(k) == 1}
    total, once = sum(single.values()), sum(c == 1 for c in single.values())
    unseen = (once + 1) / (total + 2)
    found = {r["id"]: r["score"] for r in ngram_model.score_documents(docs, F.col("doc_id") % 3 != 0, order=order).collect()}
    for i, words in rows:
        score = 0.0
        for at in range(1, len(words)):
            p = (1 - unseen) * counts[(words[at],)] / total if counts[(words[at],)] else unseen
            for n in range(2, min(order, at + 1) + 1):
                gram = tuple(words[at - n + 1 : at + 1])
                p = (counts[gram] + trust * p) / (counts[gram[:-1]] + trust)
            score += math.log10(p)
        assert found[i] == pytest.approx(score, abs=0.014 * (order - 1) * len(words))


def test_a_frequent_pair_keeps_its_probability_in_a_larger_corpus():
    keys = np.array([5 << 20 | 7, 5 << 20 | 9], np.uint64)
    for size in (1e4, 1e9, 1e14):
        trie = ngram_model.Trie(keys, np.array([0.9, 0.1]) * size, np.full(2, size))
        found = ngram_model.unquantised(trie.find(np.append(keys, np.uint64(5 << 20 | 8)), trie.pointers.values()))
        assert found == pytest.approx([0.9, 0.1, 0], rel=0.04)


def test_rising_sequences_survive_their_code():
    values = np.unique(np.random.default_rng(4).integers(0, 1 << 40, 1000, dtype=np.uint64))
    assert (ngram_model.Monotone(values, 1 << 40).values() == values).all()


def test_fingerprints_follow_the_text(docs):
    rows = [(r["doc_id"], r["text"] or "") for r in docs.filter("doc_id < 62").collect()]
    rows.sort()
    found = {r["doc_id"]: r for r in fingerprints.compare_with_edits(docs.filter("doc_id < 62")).collect()}
    for n, (i, text) in enumerate(rows):
        half = len(text) // 2
        edited = text[: len(text) - half] + rows[(n + 1) % len(rows)][1][:half]
        assert found[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert (found[i]["near_next"] == 1) >= (text == rows[(n + 1) % len(rows)][1])


def test_fingerprints_of_odd_rows(docs, none):
    """Null and empty texts are equal, repeated rows stay and are equal, and an empty table gives no rows."""
    found = fingerprints.compare_with_edits(docs).collect()
    assert len(found) == docs.count()
    prints = {i: {r["fingerprint"] for r in found if r["doc_id"] == i} for i in (60, 61, 62)}
    assert prints[60] == prints[61] != prints[62] and len(prints[62]) == 1
    assert all(0 <= r[x] <= 1 for r in found for x in ("near_edited", "near_next"))
    assert fingerprints.compare_with_edits(none).count() == 0


def test_one_rare_word_in_common_is_no_likeness(spark):
    common = [f"a{i}" for i in range(6)], [f"b{i}" for i in range(6)]
    texts = [" ".join(common[i % 2] + (["rare"] if i < 2 else [])) for i in range(20)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["near_next"] for r in fingerprints.compare_with_edits(table).collect()}
    assert found[0] < 0.5


def test_texts_on_both_sides_of_the_least_number_of_band_terms_are_alike(spark):
    """Two texts share 24 of 25 words; one has five terms in the band, the other four."""
    common = [f"c{i}" for i in range(20)]
    rows = [(0, " ".join(common + [f"r{i}" for i in range(5)])), (1, " ".join(common + [f"r{i}" for i in range(4)] + ["c20"]))]
    rows += [(i, " ".join(common + ["c20"])) for i in range(2, 40)]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(2)
    found = {r["doc_id"]: r for r in fingerprints.compare_with_edits(table).collect()}
    assert "band" in found[0]["fingerprint"] and "band" not in found[1]["fingerprint"]
    assert found[0]["near_next"] > 0.7


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = rng.integers(-50, 50, (300, 20)).astype(float)
    vectors[10:20] = vectors[10]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, vector array<double>")
    found = vector_search.nearest_vectors(table, table.filter("id % 10 = 0"), 5).collect()
    for query in range(0, 300, 10):
        scores = vectors @ vectors[query]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != query][:5]
        assert [r["vec_id"] for r in sorted((r for r in found if r["query_id"] == query), key=lambda r: r["rank"])] == best
    assert vector_search.nearest_vectors(table.limit(0), table.limit(0)).count() == 0
