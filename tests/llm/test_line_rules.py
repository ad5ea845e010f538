import re
from collections import Counter

import pyarrow as pa

from estrella.llm.quality import clean_lines, document_verdicts, judge
from estrella.llm.text_blocks import TextBlock

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _counts(text):
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often, repeated = Counter(windows), set()
    for i, w in enumerate(windows):
        if often[w] > 1:
            repeated.update(range(i, i + 5))
    lines = [line for line in text.split("\n") if WORD.search(line)]
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed)


def _found(r):
    return tuple(r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"))


def test_documents(spark, sf01):
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{sf01}/documents.parquet").collect()}
    rows = document_verdicts(spark, sf01).collect()
    assert {r["doc_id"]: _found(r) for r in rows} == {i: _counts(t) for i, t in texts.items()}
    assert not any(r["kept"] and r["base_failed"] for r in rows)
    assert sum(r["kept"] for r in rows) > 0.7 * len(rows)


def test_lines_are_removed_and_documents_rejected(spark):
    prose = "One plain line of text that nobody would ever want to lose from here"
    menu = "Home | About | News | Contact"
    texts = [None, "", " \n\x0b", f"{prose}\n{menu}\nAll rights reserved.", "\n".join([prose, *[f"a{i} | b{i} | c{i} | d{i}" for i in range(9)]]),
             "á é í\n" * 3 + "x", prose + "\n" + prose, "w " * 60_000]
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, kept string")
    rows = {r["doc_id"]: r for r in clean_lines(table).collect()}
    assert {i: _found(r) for i, r in rows.items()} == {i: _counts(t or "") for i, t in enumerate(texts)}
    assert rows[3]["kept"] and rows[3]["clean_text"].strip() == prose and rows[3]["n_failed_lines"] == 2
    assert not rows[4]["kept"] and not rows[4]["base_failed"]
    assert clean_lines(table.limit(0)).count() == 0


def test_columns_named_like_results_are_kept_apart(spark):
    table = spark.createDataFrame([(1, "some text", "x")], "doc_id long, text string, kept string")
    row = clean_lines(table, keep=("doc_id", "kept")).select("doc_id", "input_kept", "kept").first()
    assert tuple(row) == (1, "x", False)


def test_lines_made_to_collide_count_as_different():
    # Made-up lines: a Thue-Morse word and its complement share every polynomial hash modulo 2**64.
    word = "".join("ab"[i.bit_count() % 2] for i in range(2048))
    text = word + "\n" + word.translate(str.maketrans("ab", "ba"))
    block = TextBlock.from_arrow(pa.array([text, text + "\n" + word]))
    assert len(set(block.hashes(*block.lines()).tolist())) == 1
    assert judge(block, 0.5)["n_dup_lines"].tolist() == [0, 1]


def test_menus_and_notices_of_several_languages():
    # Made-up pages: lines that stand between two of prose.
    prose = "Una línea de texto corriente que nadie querría perder de vista aquí"
    gone = ["Inicio › Noticias › Deportes › Fútbol", "Home > News > Sport > Chess", "Start · Wetter · Politik · Kultur",
            "Todos los derechos reservados", "© 2020 Tous droits réservés", "Es gilt unsere Datenschutzerklärung", "Política de cookies"]
    menu = ["Home", "About us", "", "News", "Contact", "Log in"]
    verse = ["Sleep,", "little one.", "Sleep,", "my own.", "Asleep?", "黄昏。", "夜。"]
    few = ["Chapter one", "The road", "Morning"]
    stays = ["The ratio was 3 / 4 in most of the towns", "La col·lecció és molt il·lustrada", "Il dit « oui » puis « non »."]
    texts = ["\n".join([prose, line, prose]) for line in gone] + ["\n".join([prose, *menu, prose])]
    texts += ["\n".join([prose, *lines, prose]) for lines in (verse, few, stays)] + ["Home\nNews\nSport", "Home\nNews", ""]
    found = judge(TextBlock.from_arrow(pa.array(texts)))
    assert found["n_failed_lines"].tolist() == [1] * len(gone) + [5, 0, 0, 0, 0, 0, 0]
