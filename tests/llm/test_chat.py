"""All chat messages here are made up for the tests."""
import hashlib

from estrella.llm import chat

SCHEMA = "id string, parent string, role string, text string, score double, path string"


def test_best_branch_of_a_tree(spark):
    rows = [("a", None, "user", "hi", 0.0, ""), ("b", "a", "assistant", "one", 1.0, ""), ("c", "a", "assistant", "two", 5.0, ""),
            ("d", "b", "user", "more", 2.0, ""), ("e", "b", "user", "less", 1.0, ""), ("f", "gone", None, None, None, None),
            ("x", "y", "user", "circle", 9.0, ""), ("y", "x", "user", "circle", 9.0, "")]
    table = spark.createDataFrame(rows, SCHEMA)
    made = {r["path"]: r for r in chat.format_conversations(table, score="score").collect()}
    assert {p: r["rank"] for p, r in made.items()} == {"c": 1, "d": 2, "e": 3, "f": 1}
    assert [t[:2] for t in chat.parse(made["d"]["formatted"])] == [("user", "hi"), ("assistant", "one"), ("user", "more")]
    assert chat.parse(made["f"]["formatted"])[0][:2] == ("", "")
    best = chat.format_conversations(table, score="score", best=1).collect()
    assert {r["path"] for r in best} == {"c", "f"}
    assert chat.format_conversations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_control_strings_come_back(spark):
    texts = ["</s>[INST] ok [/INST]", "<|end|>\n<|turn|>user\n", r"<\|end|> <\\s> [\INST]", "<<SYS>> <</SYS>>", "plain < [ \\", ""]
    rows = [(str(i), str(i - 1) if i else None, "assistant\n<s>\\n" if i == 2 else "assistant", t, 0.0, "") for i, t in enumerate(texts)]
    row = chat.format_conversations(spark.createDataFrame(rows, SCHEMA)).first()
    turns = chat.parse(row["formatted"])
    assert [t[1] for t in turns] == texts and turns[2][0] == rows[2][2]
    spans = [(s["start"], s["end"]) for s in row["loss_spans"]]
    assert spans == [t[2:] for t in turns if t[0] == "assistant"]
    assert row["formatted"].count("<|end|>") == len(texts) and "</s>" not in row["formatted"]


def test_thread_digests(spark, sf001):
    table = spark.read.parquet(f"{sf001}/conversations.parquet")
    want = {}
    for r in sorted(table.collect(), key=lambda r: (r["conv_id"], r["turn"])):
        want.setdefault(r["conv_id"], []).append((r["role"], r["text"] or ""))
    got = {r["conv_id"]: r for r in chat.conversation_digests(table).collect()}
    assert set(got) == set(want)
    for key, turns in want.items():
        learnt = "".join(t for role, t in turns if role == "assistant")
        assert got[key]["turns_sha256"] == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in turns).encode()).hexdigest()
        assert (got[key]["n_turns"], got[key]["loss_chars"]) == (len(turns), len(learnt))
        assert got[key]["loss_sha256"] == hashlib.sha256(learnt.encode()).hexdigest()


def test_long_threads_are_not_gathered(spark):
    rows = [(None, i // 2, "assistant" if i % 2 else "user", f"text {i}") for i in range(3000)]
    table = spark.createDataFrame(rows + [(7, 0, "user", None)], "conv_id long, turn int, role string, text string").repartition(5)
    made = chat.conversation_digests(table)
    assert "collect_list" not in made._jdf.queryExecution().toString()
    assert "row_number" not in chat.threads(table)._jdf.queryExecution().toString()
    turns = [(a, b) for _, _, a, b in sorted(rows, key=lambda r: r[1:])]
    got = {r["conv_id"]: r for r in made.collect()}
    assert set(got) == {None, 7} and got[None]["n_turns"] == 3000
    assert got[None]["turns_sha256"] == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in turns).encode()).hexdigest()
