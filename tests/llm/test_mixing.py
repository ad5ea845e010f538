from collections import Counter

import pytest

from estrella.llm import mixing

SCHEMA = "doc_id long, text string, source string, place string"


def test_exponent_meets_entropy_and_limit():
    tokens = [900, 50, 50]
    x = mixing.find_exponent(tokens, target=0.9, max_passes=100)
    assert mixing.evenness(mixing.weights_at(tokens, x)) == pytest.approx(0.9, abs=1e-6)
    x = mixing.find_exponent(tokens, target=0.9, max_passes=2)
    assert max(mixing.passes_at(tokens, x)) == pytest.approx(2, abs=1e-6)
    assert mixing.find_exponent([5, 5], target=0.9) == 1
    assert mixing.find_exponent([]) == 1 and mixing.find_exponent([0, 0]) == 1


def test_tokens_follow_weights(spark):
    rows = [(i, "w " * (i % 7) + "w", "big" if i % 10 else "small", "x") for i in range(4000)]
    out = mixing.mix_sources(spark.createDataFrame(rows, SCHEMA)).collect()
    tokens, weight = Counter(), {}
    for r in out:
        tokens[r["source"]] += len(r["text"].split())
        weight[r["source"]] = r["weight"]
    assert {r["doc_id"] for r in out} == set(range(4000))
    for source, w in weight.items():
        assert tokens[source] / sum(tokens.values()) == pytest.approx(w, abs=2e-3)
    times = Counter(r["doc_id"] for r in out)
    assert max(times.values()) <= mixing.MAX_PASSES
    assert all(len({r["pass_no"] for r in out if r["doc_id"] == i}) == times[i] for i in range(0, 100, 10))


def test_odd_rows(spark):
    rows = [(1, None, None, "x"), (2, "", "a", None), (None, "b c", "a", "x"), (4, "b", "b", "x"), (4, "b", "b", "x")]
    out = mixing.mix_sources(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r["doc_id"], r["source"]) for r in out} == {(r[0], r[2]) for r in rows}
    assert mixing.mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0


def test_texts_without_blanks_count_in_full(spark):
    rows = [(i, "word " * 60, "a", "x") for i in range(100)] + [(i, "語" * 100, "b", "x") for i in range(100, 200)]
    out = mixing.mix_sources(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["weight"] for r in out} == {0.5} and len(out) == len(rows)
