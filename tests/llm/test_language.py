from estrella.llm import language


def test_held_out_accuracy(spark, sf01):
    truth = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{sf01}/documents.parquet").collect()}
    rows = language.document_languages(spark, sf01).collect()
    assert len(rows) == len(truth)
    tested = [r["lang_pred"] == truth[r["doc_id"]] for r in rows if r["held_out"] and truth[r["doc_id"]] and r["lang_pred"] != "und"]
    assert sum(tested) / len(tested) > 0.97
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_odd_rows(spark):
    rows = [(1, None, "en"), (2, "", "en"), (3, "123 !?", None), (4, "the cat and the dog", "x"), (4, "el gato y el perro " * 30_000, "x")]
    table = spark.createDataFrame(rows, "id long, text string, lang_pred string")
    model = language.fit(["the dog and a cat", "the man and the sea", "el perro y el gato", "el mar y la mujer"], ["en", "en", "es", "es"])
    assert sorted((r["id"], r["lang_pred"]) for r in language.predict(table, model).collect()) == [
        (1, "und"), (2, "und"), (3, "und"), (4, "en"), (4, "es")]
    unknown = language.predict(table, language.fit([], []))
    assert {r["lang_pred"] for r in unknown.collect()} == {"und"}
    assert language.predict(table.limit(0), model).count() == 0


def test_unlabelled_texts_in_unknown_languages_go(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text", "lang")
    known = docs.where("lang = 'en' and length(text) > 500").first()["text"]
    extra = [(-1, "Это русский текст, который модель не знает", None), (-2, known, None), (-3, "これは日本語の文章です", None)]
    kept = language.keep_identified(docs.union(spark.createDataFrame(extra, docs.schema))).where("doc_id < 0")
    assert [(r["doc_id"], r["lang"]) for r in kept.collect()] == [(-2, "en")]
