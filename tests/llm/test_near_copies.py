import random
import re

from estrella.llm import links
from estrella.llm.near_copies import document_groups, drop_near_copies, near_copy_groups

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _groups(rows):
    """Brute force: compare all pairs and join what is linked."""
    sets, top = [_shingles(t) for _, t in rows], list(range(len(rows)))

    def find(i):
        while top[i] != i:
            i = top[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if both and 100 * both >= 85 * (len(a) + len(sets[j]) - both):
                top[find(i)] = find(j)
    least = {}
    for i, (key, _) in enumerate(rows):
        least[find(i)] = min(key, least.get(find(i), key))
    return sorted((key, len(sets[i]), least[find(i)]) for i, (key, _) in enumerate(rows))


def _found(df):
    return sorted((r["doc_id"], r["n_shingles"], r["component_id"]) for r in df.collect())


def test_documents(spark, sf01):
    rows = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{sf01}/documents.parquet").collect()]
    assert _found(document_groups(spark, sf01)) == _groups(rows)


def test_chains_of_edits_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(links, "GROUP_ROWS", 16)  # so that groups are cut into blocks
    rng = random.Random(4)
    base = [f"w{rng.randrange(400)}" for _ in range(120)]
    rows = [(i, t) for i, t in enumerate([None, "", " \t", "one two", "One  TWO", "one", "a b c d e", "a b c d e f"])]
    for i in range(150):  # each copy has edits of its own, so many pairs are just short of a link
        words = list(base)
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
        rows.append((1000 - i, " ".join(words)))
    rows += [(2000, "very long " * 40_000), (2001, "Very long " * 40_000), (2000, "very long " * 40_000)]
    table = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, kept string")
    assert _found(near_copy_groups(table)) == _groups(rows)
    stay = drop_near_copies(table)
    assert stay.columns == table.columns
    assert {r["doc_id"] for r in stay.collect()} == {g for _, _, g in _groups(rows)}
    assert near_copy_groups(table.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(1, 300)] + [(500, 501), (501, 500)]
    got = dict(map(tuple, links.components(spark.createDataFrame(chain, "a long, b long")).collect()))
    assert got == {i: 1 for i in range(1, 301)} | {500: 500, 501: 500}


def test_least_similarity_is_a_choice(spark):
    words = [f"w{i}" for i in range(104)]
    other = words[:50] + ["x"] + words[51:75] + ["y"] + words[76:]  # 90 of 110 shingles: 82 %
    table = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(other))], "doc_id long, text string")
    assert drop_near_copies(table).count() == 2
    assert [r["doc_id"] for r in drop_near_copies(table, percent=80).collect()] == [1]


def test_one_row_of_each_group_stays(spark):
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(60)) for x in "abcd")
    rows = [(1, a), (1, a), (1, b), (None, a), (None, c), (None, d), (None, d), (2, None), (2, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    want = [(1, a), (1, b), (None, c), (None, d), (2, None), (2, None)]
    assert sorted(map(str, map(tuple, drop_near_copies(table).collect()))) == sorted(map(str, want))
