"""The corpus pipeline and packing on documents made up for the tests."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from airlens.llm import packing
from airlens.llm.queries import tokenizer_path


def texts(n, seed):
    rng = random.Random(seed)
    letters = {"a": "aeioulmn", "b": "xyzkwpqr"}
    for i in range(n):
        lang = "ab"[i % 2]
        word = lambda: "".join(rng.choices(letters[lang], k=rng.randint(2, 8)))
        yield " ".join(word() for _ in range(rng.randint(1, 200))) + rng.choice([".", "!?", "\nÉ's 12"]), lang


@pytest.fixture(scope="module")
def corpus():
    rows = [(i, text, lang, f"s{i % 3}", "extra") for i, (text, lang) in enumerate(texts(120, 1))]
    copied = rows[4][1]
    rows += [(200, copied, "a", "s1", None), (201, f"{copied} end", "a", "s1", None), (202, None, None, None, None), (203, "", "a", None, ""),
             (204, "12 !?", "b", "s0", ""), (205, "word " * 9000, "a", "s2", ""), *[(206, "solo " + rows[7][1], "b", None, "")] * 2]
    return rows


def run(spark, folder, rows, schema):
    table = spark.createDataFrame(rows, schema).repartition(3)
    table.write.parquet(os.path.join(folder, "documents.parquet"))
    return corpus_pipeline.run(spark, folder)


def test_all_stages(spark, scratch_dir, corpus):
    """Without ``n_chars``; with a column whose name the stages use themselves."""
    found = run(spark, scratch_dir, corpus, "doc_id long, text string, lang string, source string, copy string").collect()
    kept = {r.doc_id for r in found}
    assert kept.isdisjoint({200, 201, 202, 203, 204}) and len(kept) > 60
    assert len({(r.reading, r.piece) for r in found}) == len(found)
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append(r)
    for rows in sequences.values():
        rows.sort(key=lambda r: r.offset)
        assert [r.offset for r in rows] == np.cumsum([0, *(r.length for r in rows[:-1])]).tolist()
        assert sum(r.length for r in rows) <= 2048
        assert {r.read_at for r in rows} == {min(r.reading for r in rows)}


def test_no_documents(spark, scratch_dir):
    assert run(spark, scratch_dir, [], "doc_id long, text string, lang string, source string, n_chars long").count() == 0


def test_packing_keeps_every_token(spark, corpus):
    plain = Tokenizer.from_file(tokenizer_path())
    table = spark.createDataFrame([r[:2] for r in corpus], "doc_id long, text string").repartition(3)
    found = packing.pack(table, tokenizer_path()).collect()
    want = []
    for i, text, *_ in corpus:
        ids = np.array(plain.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        want += [(i, n, at, len(ids[at : at + 2048]), zlib.crc32(ids[at : at + 2048].tobytes())) for n, at in enumerate(range(0, len(ids), 2048))]
    assert sorted((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in found) == sorted(want)
    held = defaultdict(list)
    for r in found:
        held[r.sequence_id].append((r.offset, r.length))
    for places in held.values():
        places.sort()
        assert [at for at, _ in places] == np.cumsum([0, *(n for _, n in places[:-1])]).tolist() and sum(places[-1]) <= 2048


def test_texts_are_encoded_as_the_tokenizer_does():
    rng = random.Random(5)
    letters = "aBcÉß ΣσςÅİı'sdt\0\t\ń 　漢字123½²_.,!?😀éﬁ​٣"
    odd = ["".join(rng.choices(letters, k=rng.randint(0, 30))) for _ in range(5000)]
    odd += ["".join(chr(rng.choice([rng.randint(1, 0x2FF), rng.randint(1, 0xD7FF), rng.randint(0xE000, 0x1FFFF)])) for _ in range(12)) for _ in range(5000)]
    odd += ["x<|endoftext|>y z", "it's 's ''s don't DON'T"]
    plain = Tokenizer.from_file(tokenizer_path()).encode_batch(odd, add_special_tokens=False)
    assert list(packing.WordEncoder(tokenizer_path()).encode(odd)) == [np.array(x.ids, "<u4").tobytes() for x in plain]


def test_the_encoder_forgets_words_that_do_not_return(monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED", 1000)
    rng = random.Random(6)
    lines = ["often " + " ".join("".join(rng.choices("abcdefgh", k=7)) for _ in range(10)) for _ in range(1000)]
    encoder = packing.WordEncoder(tokenizer_path())
    plain = Tokenizer.from_file(tokenizer_path()).encode_batch(lines, add_special_tokens=False)
    assert list(encoder.encode(lines)) == [np.array(x.ids, "<u4").tobytes() for x in plain]
    assert "often" in encoder.known.recent
    for memory in (encoder.known, encoder.parts):
        assert len(memory.recent) + len(memory.older) < 4000


def test_repeats_are_cut_once_however_the_result_is_filtered(spark):
    docs = spark.createDataFrame([(1, "a text")], "doc_id long, text string")
    plan = corpus_pipeline.remove_repeated_passages(spark, docs, "")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_many_equal_pairs_are_one_filling():
    fillings = packing.solve({2000: 100_000, 30: 100_000}, 2048)
    assert len(fillings) == 1 and fillings[0].copies == 100_000
