import hashlib
import random
from collections import Counter

import numpy as np

from estrella.llm import repeats
from estrella.llm.suffixes import suffix_order


def _brute(texts, length):
    """Bytes, removed bytes, removed runs and rest of each text, from counts of all windows."""
    raw = [(t or "").encode() for t in texts]
    often = Counter(b[i:i + length] for b in raw for i in range(len(b) - length + 1))
    out = []
    for b in raw:
        gone = np.zeros(len(b) + 1, bool)
        for i in range(len(b) - length + 1):
            if often[b[i:i + length]] > 1:
                gone[i:i + length] = True
        runs = int((gone[1:] & ~gone[:-1]).sum() + gone[0])
        out.append((len(b), int(gone.sum()), runs, bytes(x for x, g in zip(b, gone) if not g)))
    return out


def test_suffix_order():
    rng = random.Random(1)
    for _ in range(500):
        s = [rng.randrange(1, rng.choice([2, 3, 9])) for _ in range(rng.randrange(40))] + [0]
        assert suffix_order(np.array(s)).tolist() == sorted(range(len(s)), key=lambda i: s[i:])


def test_documents(spark, sf001):
    docs = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    want = {i: (*w[:3], hashlib.sha256(w[3]).hexdigest(), w[3].decode("utf-8", "ignore"))
            for i, w in zip(docs, _brute(docs.values(), 400))}
    assert sum(w[1] > 0 for w in want.values()) > 3
    assert {r["doc_id"]: tuple(r)[1:] for r in repeats.document_repeats(spark, sf001).collect()} == want


def test_documents_without_their_passages(spark, scratch_dir):
    passage = " ".join(f"word{i}" for i in range(70))
    texts = [f"first {passage} end", f"second {passage}", passage, "alone", "", None]
    # Here the repeated bytes begin within a character: ê and Ī share only their last byte.
    texts += ["ê" + "ñ" * 200 + "a", "Ī" + "ñ" * 200 + "b"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    found = {r["doc_id"]: r for r in repeats.document_repeats(spark, scratch_dir).collect()}
    assert [found[i]["text"] for i in range(8)] == ["first end", "second", "", "alone", "", None, "a", "b"]
    for i, (*counts, rest) in enumerate(_brute(texts, 400)):
        assert tuple(found[i])[1:5] == (*counts, hashlib.sha256(rest).hexdigest())


def test_short_windows_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(repeats, "GROUP_STRETCHES", 8)
    rng = random.Random(7)
    passages = ["".join(rng.choice("abcd é") for _ in range(rng.randrange(20, 90))) for _ in range(12)]
    texts = [None, "", "a" * 300, "ab" * 200, "ñ" * 100] + [
        "".join(rng.choice(passages) if rng.random() < 0.5 else "".join(rng.choice("abcdefgh") for _ in range(30))
                for _ in range(rng.randrange(6))) for _ in range(80)]
    texts += texts[8:12]
    table = spark.createDataFrame([(i % 60 or None, t, i) for i, t in enumerate(texts)], "doc_id long, text string, repeats int")
    for length in (33, 50):
        found = repeats.with_repeats(table.withColumnRenamed("repeats", "n"), length=length).collect()
        assert [repeats._kept(r["text"], r["repeats"]) for r in sorted(found, key=lambda r: r["n"])] == _brute(texts, length)
    cut = repeats.cut_repeats(table, length=50)
    assert cut.columns == table.columns
    want = {i: w[3].decode("utf-8", "ignore") for i, w in enumerate(_brute(texts, 50)) if not w[1] or w[3]}
    assert {r["repeats"]: r["text"] or "" for r in cut.collect()} == want
    assert repeats.with_repeats(table.limit(0)).count() == 0


def test_texts_are_cut_in_one_pass(spark, capsys):
    passage = " ".join(f"abc{i}" for i in range(20))
    table = spark.createDataFrame([(i, f"{i} {passage} {i}") for i in range(3)] + [(3, passage), (4, None)], "doc_id long, text string")
    cut = repeats.cut_repeats(table, length=50)
    capsys.readouterr()
    cut.explain()
    plan = capsys.readouterr().out
    # A second Python step would hold the texts of its batches in processes of its own.
    assert plan.count("MapInArrow cut(") + plan.count("EvalPython [cut(") == 1
    assert sorted((r["doc_id"], r["text"]) for r in cut.collect()) == [(0, "00"), (1, "11"), (2, "22"), (4, None)]
