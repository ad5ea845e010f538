import hashlib
import random

import pytest
import tiktoken

from estrella.llm import byte_pairs

TEXTS = ["", "Hello  world\n\n  it's 42!", "ñandú 漢字 🙂🙂  \t\n", "a" * 3000, "ab" * 2001 + " x", "\u0085​\x1c x\x1f", "<|endoftext|>",
         "don't I'LL we've\r\n\r\n", "�  　x"]


@pytest.fixture(scope="module")
def library():
    pairs = byte_pairs.vocabulary(byte_pairs.default_rank_file())
    return tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT, mergeable_ranks=pairs.ranks, special_tokens={})


def test_same_ids_as_library(library):
    rng = random.Random(5)
    pairs = byte_pairs.vocabulary(byte_pairs.default_rank_file())
    mixed = ["".join(rng.choice("ab é's \n\t1½漢🙂.,\x1e ") for _ in range(rng.randrange(60))) for _ in range(3000)]
    for text in TEXTS + mixed:
        ids = pairs.encode(text)
        assert ids == library.encode_ordinary(text)
        assert pairs.decode(ids) == text.encode()


def test_many_pieces_at_once(library):
    rng = random.Random(8)
    pairs = byte_pairs.BytePairs(byte_pairs.default_rank_file())
    words = {"".join(rng.choice(letters) for _ in range(rng.randrange(1, 40)))
             for letters in ("ab", "aabé", "xyzing漢", "theing") for _ in range(3000)}
    texts = [" ".join(sorted(words)[i::50]) for i in range(50)]
    assert len(words) > byte_pairs.SHARED_FROM
    assert list(pairs.encode_all(texts)) == [library.encode_ordinary(text) for text in texts]
    assert all(pairs[word] == pairs.merge(word.encode()) for word in words)


def test_documents(spark, sf001, library):
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = byte_pairs.token_digests(spark, sf001).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    for r in rows:
        ids = library.encode_ordinary(texts[r["doc_id"]])
        assert (r["n_tokens"], r["ids_sha256"]) == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())
        assert r["decoded_sha256"] == hashlib.sha256(texts[r["doc_id"]].encode()).hexdigest()


def test_odd_rows(spark):
    table = spark.createDataFrame([(None, None, 1), (1, "", 2), (1, "x", 3), (1, "x", 3)], "id long, text string, n_tokens int")
    rows = byte_pairs.encode_texts(table).collect()
    assert sorted(r["n_tokens"] for r in rows) == [0, 0, 1, 1] and all(r["exact"] for r in rows)
    assert byte_pairs.encode_texts(table.limit(0)).count() == 0
