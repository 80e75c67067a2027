"""Ranked search against scoring every document for every query."""

import math
import os
import re
from collections import Counter

import pytest

from keelson.llm import search as module
from keelson.llm.search import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(x): chr(x + 32) for x in range(65, 91)})


def plain_search(docs, queries, most):
    counts = [(i, Counter(TERM.findall((text or "").translate(LOWER)))) for i, text in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holders = Counter(term for _, c in counts for term in c)
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for t, n in holders.items()}
    found = []
    for item, text in queries:
        wanted, scores = TERM.findall((text or "").translate(LOWER)), []
        for i, c in counts:
            m = 75 + 25 * c.total() * n_docs // n_terms if n_terms else 0
            score = sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in wanted if t in c)
            if score > 0:
                scores.append((-score, i is None, i or 0))
        best = sorted(scores)[:most]
        found += [(item, rank, None if none else i, -score) for rank, (score, none, i) in enumerate(best, 1)]
    return sorted(found, key=str)


def rows_of(found):
    return sorted((tuple(r) for r in found.select("item_id", "rank", "doc_id", "score").collect()), key=str)


@pytest.mark.parametrize("postings", [module.POSTINGS, 500])
def test_search_matches_scoring_every_document(spark, sf001, monkeypatch, postings):
    monkeypatch.setattr(module, "POSTINGS", postings)
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "text")
    queries = spark.read.parquet(os.path.join(sf001, "benchmark.parquet")).select("item_id", "text")
    want = plain_search([tuple(r) for r in docs.collect()], [tuple(r) for r in queries.collect()], 20)
    assert len(want) > 500 and rows_of(search(docs.repartition(3), queries, block=30)) == want


def test_ties_nulls_and_repeated_rows(spark, odd_docs, no_docs):
    copies = spark.createDataFrame([(100 + i, "Same words é2 for all") for i in range(90)], "doc_id long, text string")
    docs = odd_docs.unionByName(copies, allowMissingColumns=True)
    rows = [(1, "SAME words, words"), (1, "SAME words, words"), (2, None), (None, "alpha-beta É2 é2"), (3, "..."), (4, "nowhere")]
    queries = spark.createDataFrame(rows, "item_id long, text string")
    plain = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    for most in (1, 20, 200):
        assert rows_of(search(docs, queries, most)) == plain_search(plain, rows, most)
    assert search(no_docs, queries).count() == 0 and search(docs, queries.limit(0)).count() == 0
