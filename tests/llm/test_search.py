"""Ranked search, against scores computed one by one."""

import math
import random
import re

import pytest

from tests.llm.support import documents
from velostream.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def lowered(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def one_by_one(texts, items, best):
    docs = {k: lowered(t) for k, t in texts if lowered(t)}
    n_docs, n_terms = len(docs), sum(map(len, docs.values()))
    out = []
    for item, text in items:
        scores = []
        for k, found in docs.items():
            m = 100 - 50 + 50 * len(found) * n_docs // n_terms
            score = 0
            for term in set(lowered(text)) & set(found):
                held = sum(term in x for x in docs.values())
                score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held + 1))) * (1_000_000_000 * found.count(term) // (1000 * found.count(term) + 20 * m))
            if score > 0:
                scores.append((-score, k))
        out += [(item, rank + 1, k, -score) for rank, (score, k) in enumerate(sorted(scores)[:best])]
    return sorted(out)


@pytest.mark.parametrize("cells,item_bytes", [(search.BATCH_CELLS, search.ITEM_BYTES), (2000, 300)])
def test_ranking_equals_scores_one_by_one(spark, monkeypatch, cells, item_bytes):
    monkeypatch.setattr(search, "BATCH_CELLS", cells)
    monkeypatch.setattr(search, "ITEM_BYTES", item_bytes)
    pick = random.Random(4)
    words = [[f"{tongue}{int(pick.expovariate(0.1))}" for _ in range(300)] for tongue in ("The", "der", "é", "Ünd")]
    texts = [(k, pick.choice([" ", ", ", "\n", "_"]).join(pick.choices(words[k % 4], k=pick.randint(1, 60)))) for k in range(600)]
    texts += [(1000 + k, texts[k][1]) for k in range(30)] + [(2000, None), (2001, ""), (2002, "... --"), (2003, "The1 " * 3000)]
    items = [(k, " ".join(pick.choices(words[k % 4] + words[0], k=12))) for k in range(25)] + [(90, None), (91, "?"), (92, "nowhere")]
    got = search.search_documents(documents(spark, texts), spark.createDataFrame(items + items[:3], "item_id long, text string"), 7)
    assert sorted(map(tuple, got.collect())) == one_by_one(texts, items, 7)


def test_empty_tables_and_missing_ids(spark):
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    docs = documents(spark, [(3, "a c"), (None, "a c"), (2, "a c"), (5, "x"), (6, "y"), (7, "z")])
    assert search.search_documents(docs.limit(0), items).count() == 0
    assert search.search_documents(docs, items.limit(0)).count() == 0
    assert [r.doc_id for r in search.search_documents(docs, items).sort("rank").collect()] == [2, 3, None]
