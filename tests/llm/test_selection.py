"""Resampling, nearest neighbours and conversation repair against brute force.

All texts, turns and vectors here are made up for the tests.
"""

import hashlib
import math
import random
import re
import zlib
from functools import lru_cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from tradeflow.llm import conversations, neighbours, resampling


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def drawn_by_brute_force(rows, target, percent, min_words, longest, buckets):
    def features(text):
        w = words(text)
        return [zlib.crc32(" ".join(w[i:i + n]).encode()) % buckets for n in range(1, longest + 1) for i in range(len(w) - n + 1)]

    def counts(texts):
        return np.bincount([b for t in texts for b in features(t)], minlength=buckets)

    s, t = counts(text for _, text in rows), counts(target)
    gains = [math.floor(1000 * math.log(float((t[b] + 1) * (s.sum() + buckets)) / float((s[b] + 1) * (t.sum() + buckets)))) for b in range(buckets)]
    scored = []
    for key, text in rows:
        uniform = (int(hashlib.sha256(f"2024:{'' if key is None else key}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        weight = sum(gains[b] for b in features(text))
        scored.append((key, len(features(text)), weight, weight + math.floor(-1000 * math.log(-math.log(uniform)))))
    able = [r for r, (_, text) in zip(scored, rows) if len(words(text)) >= min_words]
    able.sort(key=lambda r: (-r[3], r[0] is not None, r[0]))
    ranks = [(*r, k + 1) for k, r in enumerate(able[:len(able) * percent // 100])]
    rest = list(scored)
    for r in ranks:
        rest.remove(r[:4])
    return sorted(map(str, ranks + [(*r, None) for r in rest]))


@pytest.mark.parametrize("percent,longest", [(10, 1), (50, 2), (100, 1), (0, 1)])
def test_documents_drawn_equal_brute_force(spark, docs, nothing, percent, longest):
    rng = random.Random(percent)
    made = [(100 + i, " ".join(rng.choice(["Café", "it's", "a1", "THE", "語", "end.", "\x7f"]) for _ in range(rng.randrange(12)))) for i in range(150)]
    rows = spark.createDataFrame(made, "doc_id long, text string").unionByName(docs.select("doc_id", "text")).withColumn("weight", F.lit("x"))
    target = spark.createDataFrame([("the café the",), (None,), ("",)], "text string")
    got = resampling.resample(rows, target, percent, min_words=3, longest=longest, buckets=50).collect()
    expected = drawn_by_brute_force([(r.doc_id, r.text) for r in rows.collect()], ["the café the"], percent, 3, longest, 50)
    assert sorted(str(tuple(r)) for r in got) == expected
    assert resampling.resample(nothing, target).count() == 0


def test_nearest_neighbours_find_what_brute_force_finds(spark):
    rng = np.random.default_rng(3)
    made = [(i, v.tolist()) for i, v in enumerate(rng.standard_normal((3000, 24)))]
    made += [(3000 + i, made[7][1]) for i in range(40)]  # ties
    odd = [(5000, None), (5001, [0.0] * 24), (5002, [float("nan")] + [1.0] * 23), (5003, [None] + [1.0] * 23), (5004, [float("inf")] * 24),
           (None, [1.0] * 24), (5005, []), (5020, [1.0, 2.0]), (5021, [3.0, 1.0]), made[0], (20, [9.0] * 24)]
    table = spark.createDataFrame(made + odd, "vec_id long, embedding array<double>").withColumn("score", F.lit("x"))
    got = {}
    for r in neighbours.nearest(table, table.where("vec_id % 20 = 0"), count=10).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert len(got[r.query_id]) == r.rank
    assert got.pop(5020) == [(5021, 5.0)]
    known = dict(made)
    assert made[20][1] < [9.0] * 24  # of two rows with one id the lesser vector counts
    same = total = 0
    for query, found in got.items():
        scores = sorted(((-float((np.array(known[query]) * np.array(v)).sum()), i) for i, v in known.items() if i != query))[:10]
        assert [s for _, s in found] == sorted((s for _, s in found), reverse=True)
        assert all(abs(s - np.dot(known[query], known[i])) < 1e-9 for i, s in found)
        same, total = same + len({i for i, _ in found} & {i for _, i in scores}), total + 10
    assert set(got) == {i for i in known if i % 20 == 0}
    assert same / total >= 0.99
    assert neighbours.nearest(table.limit(0), table.limit(0)).count() == 0


def cheapest_edits(turns):
    """Least (cost, audit) over all ways to edit (initial, fault) turns."""
    due = {"start": "u", "system": "u", "whole": "u", "half": "a"}
    then = {"s": "system", "u": "half", "a": "whole"}

    @lru_cache(None)
    def rest(i, state, inserted):
        ways = [(0, "")] if i == len(turns) and state in ("start", "whole") else []

        def go(cost, edit, *where):
            ways.extend((cost + c, edit + audit) for c, audit in [rest(*where)] if c < math.inf)

        if inserted < 2:
            go(5, "I", i, then[due[state]], inserted + 1)
        if i < len(turns):
            initial, fault = turns[i]
            go(2, "D", i + 1, state, 0)
            if fault not in ("blank", "duplicate"):
                cut = 5 * (fault == "truncated")
                if initial == due[state] or (state == "start" and initial == "s"):
                    go(cut, "K", i + 1, then[initial], 0)
                go(cut + 1, "R", i + 1, then[due[state]], 0)
        return min(ways, default=(math.inf, ""))

    return rest(0, "start", 0)


@pytest.mark.parametrize("part", [1, 3, 64])
def test_edits_are_the_cheapest_of_all(monkeypatch, part):
    monkeypatch.setattr(conversations, "PART", part)
    rng = random.Random(part)
    for _ in range(1500):
        turns = [(rng.choice("suuuaaao"), rng.choice([None, None, None, "blank", "duplicate", "truncated"])) for _ in range(rng.randrange(9))]
        open_one, edits = conversations.Conversation(), []
        for initial, fault in turns:
            letter = "x" if fault in ("blank", "duplicate") else initial.upper() if fault else initial
            edits += open_one.add((0, initial, "", fault, initial), letter)
        edits += open_one.end()
        assert "".join(e[4] for e in edits) == cheapest_edits(tuple(turns))[1]


def test_a_long_conversation_is_let_go_in_parts():
    rng, open_one, most = random.Random(1), conversations.Conversation(), 0
    for i in range(3000):
        letter = rng.choice("uaxU") if rng.random() < 0.1 else "ua"[i % 2]
        list(open_one.add((i, letter, "", None, letter.lower()), letter))
        most = max(most, len(open_one.turns))
    assert most <= 4 * conversations.PART


def test_repaired_conversations(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello. "),
        (2, 4, "user", "One."), (2, None, "user", "None."), (2, 4, "user", "One."), (2, 7, None, "Seven"), (2, 8, "assistant", None),
        (3, 0, "user", "\n"), (None, 1, "user", "Who?"), (None, 2, "assistant", "Me."),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("fault", F.lit("x"))
    repaired = conversations.repair(turns)
    got = {r.conv_id: tuple(r)[1:] for r in conversations.report(repaired).collect()}

    def digest(*lines):
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.", "user:Hi!", "assistant:Hello. ")),
        # Turns 5 and 6 are missing; the second of two user turns answers the first.
        2: (2, 1, 1, 1, 4, 7, "KRDDD", digest("user:None.", "assistant:One.")),
        3: (0, 1, 0, 0, 0, 2, "D", digest()),
        None: (0, 0, 0, 0, 0, 0, "KK", digest("user:Who?", "assistant:Me.")),
    }
    assert {r.edit for r in repaired.where("repaired_role is null").collect()} == {"D"}
    assert conversations.report(conversations.repair(turns.limit(0))).count() == 0
