import hashlib
import random
from collections import defaultdict

from estrella.llm import prefix_trie
from estrella.llm.prefix_trie import SpillingQueue, conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def _trie(conversations):
    """Nodes of {conversation: [(role, text), ...]} by brute force."""
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    out = set()
    for path, convs in members.items():
        under = [p for p in members if p[:len(path)] == path]
        leaf = lambda p: not any(len(q) == len(p) + 1 and q[:len(p)] == p for q in members)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(path))
        out.add((min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs),
                 sum(len(p) == len(path) + 1 for p in under), sum(map(leaf, under)),
                 sum((len(members[p]) - 1) * len(p[-1][1].encode().split()) for p in under if p),
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out


def test_equals_brute_force(spark, monkeypatch):
    # Small limits, so that shards, bands and the nodes above them all occur.
    monkeypatch.setattr(prefix_trie, "LEAST_SHARED", 6)
    monkeypatch.setattr(prefix_trie, "BAND_TURNS", 4)
    monkeypatch.setattr(prefix_trie, "MOST_SHARED", 100)
    rng = random.Random(4)
    say = ["", "yes", "no  more\n", "a b\tc", "ñ x"]
    talks = {c: [(rng.choice(["user", "bot"]), rng.choice(say)) for _ in range(rng.choice([1, 2, 3, 5]))] for c in range(80)}
    talks |= {c: [("user", "hello there")] * 3 for c in range(100, 160)}            # a very common conversation
    talks |= {c: [("user", "on and on")] * 30 + [("bot", str(c % 2))] for c in (200, 201, 202)}  # long ones
    rows = [(c, None if t == 0 else t, None if r == "x" else r, x or None, "x") for c, turns in talks.items() for t, (r, x) in enumerate(turns)]
    rng.shuffle(rows)
    rows.append((None, 0, "user", "nobody's", "x"))
    table = spark.createDataFrame(rows, SCHEMA)
    ids = spark.createDataFrame([(c,) for c in [*talks, -7, -7, 500, None]], "conv_id long")
    got = [tuple(r) for r in conversation_trie(table, ids).collect()]
    want = _trie(talks | {-7: [], 500: []})
    assert len(got) == len(want) and set(got) == want


def test_without_turns(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert conversation_trie(none).count() == 0
    ids = spark.createDataFrame([(3,), (12,)], "conv_id long")
    assert {tuple(r) for r in conversation_trie(none, ids).collect()} == _trie({3: [], 12: []})


def test_queue_returns_rows_that_were_written_out(monkeypatch):
    monkeypatch.setattr(prefix_trie, "QUEUED_ROWS", 7)
    queue, rng = SpillingQueue(), random.Random(1)
    rows = [(-rng.randrange(5), bytes([rng.randrange(4)]), i) for i in range(100)]
    for row in rows:
        queue.push(row)
    got = [row for place in sorted({r[:2] for r in rows}) for row in queue.take(*place)]
    assert sorted(got) == sorted(rows) and not queue.rows and not queue.runs
