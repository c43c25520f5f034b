"""Test passages in training texts against looking up every window in plain Python."""

from __future__ import annotations

import random
import re

from basketry.llm.decontamination import NEAR, contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def judged_plainly(docs: list[tuple], items: list[tuple]) -> list[tuple]:
    wins = [(item, w[i:i + 10]) for item, text in items if (w := split(text)) for i in range(max(len(w) - 10, 0) + 1)]
    out = []
    for doc, text in docs:
        w, hit, found = split(text), set(), set()
        for item, win in wins:
            for at in range(len(w) - len(win) + 1):
                if w[at:at + len(win)] == win:
                    hit.update(range(at, at + len(win)))
                    found |= {str(item)} - {"None"}
        out.append((doc, len(w), len(hit), sorted(found)))
    return out


def test_matches_plain_search(spark):
    rng = random.Random(5)
    names = ["the", "of", "and", "Étude", "étude", "x1", "日本", "don", "t", "rare"] + [f"w{k}" for k in range(60)]
    some = lambda n: " ".join(rng.choice(names) for _ in range(n))
    items = [(k, some(rng.choice([3, 9, 10, 11, 40]))) for k in range(30)]
    items += [(30, None), (31, "?!"), (32, items[3][1]), (None, some(12)), (33, "of of of of"), (10, some(15)), (34, "unseen " * 3)]
    docs = []
    for k in range(120):
        text = some(rng.randrange(60))
        for _ in range(rng.randrange(3)):
            w = (rng.choice(items)[1] or "").split()
            cut = rng.randrange(len(w) // 2 + 1)
            text += rng.choice([" ", ", ", "\n"]) + "-".join(w[cut:cut + rng.choice([9, 10, 25, 99])]).upper() + " " + some(5)
        docs.append((k, text))
    docs += [(200, None), (201, ""), docs[0], docs[0], (None, docs[1][1]), (7, docs[2][1]), (202, "of " * 3000)]
    table = spark.createDataFrame([(*d, "a") for d in docs], "doc_id long, text string, doc string").repartition(4)
    got = contamination(table, spark.createDataFrame(items, "item_id long, text string")).collect()
    key = lambda r: (str(r[0]), *r[1:])
    assert sorted(((r.id, r.n_words, r.n_hit, r["items"]) for r in got), key=key) == sorted(judged_plainly(docs, items), key=key)
    assert sum(r.n_hit > 0 for r in got) > 30


def test_rare_words_close_together_are_a_proximity_match(spark):
    item = "the heron waded through the cold marsh at dawn alone"
    filler = "and so it goes on " * 10
    docs = [(1, "at dawn a heron and a badger"), (2, f"heron {filler} badger"), (3, "badger, then some heron"), (4, "nothing of it"), (5, filler + item)]
    items = spark.createDataFrame([("q", "heron badger"), ("r", item)], "item_id string, text string")
    got = {r.id: r for r in contamination(spark.createDataFrame(docs, "doc_id long, text string"), items).collect()}
    assert {k: "q" in r.near_items for k, r in got.items()} == {1: True, 2: False, 3: True, 4: False, 5: False}
    assert got[5]["items"] == ["r"] and got[5].n_hit == 10 and len(filler.split()) > NEAR


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in contamination(docs, items).collect()] == [(1, 2, 0, [], [])]
    assert contamination(docs.limit(0), items.union(docs)).count() == 0
