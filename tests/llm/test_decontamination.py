"""Benchmark items in texts, against plain edit distances."""

from __future__ import annotations

import random

from textpulse.llm import decontamination as search


def plain_least_edits(item: str, text: str) -> int:
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[j - 1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def test_distance_matches_the_full_table():
    rng = random.Random(1)
    for _ in range(300):
        item = "".join(rng.choices("abc", k=rng.randint(1, 80)))
        text = "".join(rng.choices("abc", k=rng.randint(0, 90)))
        assert search.least_edits(item, text) == plain_least_edits(item, text)


def test_every_item_within_its_budget_is_found():
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("aeiou lnrstéü", k=rng.randint(2, 8))).strip() or "a"
    items = [(i, " ".join(word() for _ in range(rng.randint(8, 60)))) for i in range(40)]
    finder = search.ItemSearch(items)
    for key, (item, budget) in finder.items.items():
        for edits in range(budget + 4):
            changed = list(item)
            for at in rng.sample(range(len(item)), edits):
                changed[at] = rng.choice(["", "x", "yz"[:rng.randint(1, 2)]])
            text = " ".join(word() for _ in range(50)) + "  " + "".join(changed).upper() + "\n end"
            least = plain_least_edits(item, search.normalise(text))
            want = [(items[key][0], least)] if least <= budget else []
            assert [m for m in finder.matches(text) if m[0] == items[key][0]] == want


def test_odd_rows(spark):
    passage = "the quick brown fox jumps over the lazy dog near the river bank"
    docs = spark.createDataFrame(
        [(1, None, 0), (2, "", 0), (3, passage * 900, 0), (3, passage, 0), (None, "a fox", 0)],
        "doc_id bigint, text string, matches int")
    items = spark.createDataFrame([(7, passage), (7, passage), (7, "another text of the item"),
                                   (8, None), (None, passage), (9, "fox")],
                                  "item_id int, text string")
    found = search.with_benchmark_matches(docs, items)
    assert [[tuple(m) for m in r.matches] for r in found.collect()] == [
        [], [], [(7, 0), (9, 0)], [(7, 0), (9, 0)], [(9, 0)]]
    assert search.with_benchmark_matches(docs.limit(0), items).collect() == []
    assert all(r.matches == [] for r in search.with_benchmark_matches(docs, items.limit(0))
               .collect())


def test_short_items_match_as_whole_words():
    finder = search.ItemSearch([(1, "a fox"), (2, "Fox"), (3, "c++"), (4, "?!"), (5, "fox"), (6, "")])
    cases = {"A  fox, ran": [1, 2, 5], "foxes": [], "a foxglove": [], "(fox)": [2, 5],
             "in c++ ?!": [3], "c+": [], "": [], None: []}
    assert {text: [key for key, _ in finder.matches(text)] for text in cases} == cases


def test_blocks_give_what_one_search_gives(spark, monkeypatch):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randint(2, 7)))
    texts = [" ".join(word() for _ in range(rng.randint(1, 20))) for _ in range(40)]
    items = spark.createDataFrame([(i % 30, text) for i, text in enumerate(texts)],
                                  "item_id int, text string")
    docs = [" ".join(rng.sample(texts, 3)) for _ in range(50)]
    docs = spark.createDataFrame([(i, text, "clash") for i, text in enumerate(
        [None, "", *docs, docs[0]])], "doc_id bigint, text string, edits string")
    found = lambda: {r.doc_id: [tuple(m) for m in r.matches]
                     for r in search.with_benchmark_matches(docs, items).collect()}
    whole = found()
    monkeypatch.setattr(search, "BLOCK_CHARS", 500)
    assert found() == whole
    assert len(whole) == 53 and all(len(whole[i]) >= 2 for i in range(2, 53))
