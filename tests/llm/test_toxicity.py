import os

import numpy as np

from estrella.llm import toxicity
from estrella.llm.text_blocks import TextBlock
from estrella.llm.toxicity import document_toxicity, fit, score_texts, score_toxicity, swap_identities


def _scores(model, *texts):
    return score_texts(model, TextBlock.of(list(texts))).tolist()


def test_finds_toxic_documents_it_has_not_learnt_from(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = document_toxicity(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    assert rows.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    held = rows.where("held_out").join(labels, "doc_id").where("toxic is not null").collect()
    toxic = [r["predicted"] for r in held if r["toxic"]]
    clean = [r["predicted"] for r in held if not r["toxic"]]
    assert sum(toxic) >= 0.8 * len(toxic) and sum(clean) <= 0.01 * len(clean)


def test_mentions_of_a_group_are_not_toxic():
    # Made-up sentences: one group is mentioned mostly in toxic ones.
    words = [f"word{i}" for i in range(40)]
    rng = np.random.default_rng(1)
    say = lambda *extra: " ".join([*rng.choice(words, 6), *extra])
    texts = [say("muslims", *(["horrid"] if i % 2 else [])) for i in range(60)] + [say("christians") for _ in range(20)]
    texts += [say() for _ in range(120)]
    toxic = [1] * 60 + [0] * 140
    plain, fair = fit(texts, toxic, fairness=0.0), fit(texts, toxic, fairness=50.0)
    gap = lambda model: np.subtract(*_scores(model, "word1 muslims word2", "word1 christians word2"))
    assert gap(plain) > 0.3 and abs(gap(fair)) < gap(plain) / 4
    assert _scores(fair, "word1 horrid word2")[0] > _scores(fair, "word1 word3 word2")[0]


def test_swapped_terms_keep_their_case():
    assert swap_identities("Women and christians, she said; womenfolk") == "Men and jews, he said; womenfolk"


def test_odd_texts(spark):
    model = fit(["bad thing", "good thing", "bad day", "good day"] * 20, [1, 0, 1, 0] * 20)
    rows = [(1, None, "a"), (1, "", "b"), (2, "bad " * 300_000, "c"), (3, "good day", "d"), (3, "good day", "d")]
    table = spark.createDataFrame(rows, "id long, text string, score string")
    got = score_toxicity(table, model).orderBy("id").collect()
    assert len(got) == 5 and got[0]["score"] == got[1]["score"] and got[3] == got[4]
    assert got[2]["predicted"] == 1 and got[3]["predicted"] == 0
    assert score_toxicity(table.limit(0), model).count() == 0
    assert _scores(fit([], []), "x")[0] < 1e-9 and _scores(fit(["x"], [1]), "y") == [1.0]
    assert toxicity.training_sample(table, table.limit(0).withColumn("toxic", table.id), "id") == ([], [], 0.0)
