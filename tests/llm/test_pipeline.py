import corpus_pipeline


def test_stages(spark, sf001, tmp_path):
    docs = before = spark.read.parquet(f"{sf001}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        path = str(tmp_path / name.replace(" ", "-"))
        stage(spark, docs, sf001).write.parquet(path)
        docs = spark.read.parquet(path)
        kept[name] = [r["doc_id"] for r in docs.select("doc_id").collect()]
        if name != "token ids":
            assert docs.columns == before.columns
    assert docs.where("not exact").count() == 0 and docs.count() > 0.5 * before.count()
    assert len(kept["near copies"]) == len(set(kept["near copies"])) < len(kept["language"])
    assert set(kept["source mix"]) == set(kept["repeated passages"])


def test_empty_and_unlabelled_tables(spark, sf001, tmp_path):
    for n, docs in enumerate([spark.read.parquet(f"{sf001}/documents.parquet").limit(0),
                              spark.createDataFrame([(1, None, None, None, 0), (2, "a b c", None, None, 5)],
                                                    "doc_id long, text string, lang string, source string, n_chars long")]):
        for name, stage in corpus_pipeline.STAGES:
            path = str(tmp_path / f"{n}-{name.replace(' ', '-')}")
            stage(spark, docs, sf001).write.parquet(path)
            docs = spark.read.parquet(path)
        assert docs.count() == 2 * n


def test_copies_and_shared_passages(spark, sf001, tmp_path):
    def words(name, n):
        return " ".join(f"{name}{i}" for i in range(10, 10 + n))

    shared = words("abc", 51)  # 305 bytes
    rows = [(1, words("row", 100)), (1, words("row", 100)), (2, f"{words('p', 80)} {shared} {words('q', 80)}"),
            (3, f"{words('r', 80)} {shared} {words('s', 80)}")]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    for name, stage in corpus_pipeline.STAGES[:3]:
        path = str(tmp_path / name.replace(" ", "-"))
        stage(spark, docs, sf001).write.parquet(path)
        docs = spark.read.parquet(path)
    found = sorted((r["doc_id"], r["text"]) for r in docs.collect())
    assert found[0] == rows[0] and [i for i, _ in found] == [1, 2, 3]
    assert not any("abc30" in text for _, text in found)
