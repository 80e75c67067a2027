"""Near duplicates by registers against comparing every pair of texts."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from keelson.llm.register_duplicates import band_count, near_duplicates, registers, similarity


def shingles(text, size):
    words = [w for w in "".join(c.lower() if c < "\x80" else c for c in text or "").translate({x: " " for x in range(9, 14)}).split(" ") if w]
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def plain_groups(rows, size, percent):
    sets = [shingles(text, size) for _, text in rows]
    holders, label = defaultdict(set), list(range(len(rows)))
    for i, own in enumerate(sets):
        for j in set().union(*[holders[s] for s in own]):
            common = len(own & sets[j])
            if label[i] != label[j] and 100 * common >= percent * (len(own) + len(sets[j]) - common):
                label = [label[j] if x == label[i] else x for x in label]
        for s in own:
            holders[s].add(i)
    ids = defaultdict(list)
    for x, (i, _) in zip(label, rows):
        ids[x].append(i)
    least = {x: min((i for i in own if i is not None), default=None) for x, own in ids.items()}
    return Counter((i, len(own), least[x]) for x, (i, _), own in zip(label, rows, sets))


def found_groups(docs, **options):
    return Counter(tuple(r) for r in near_duplicates(docs, **options).collect())


def test_groups_match_comparing_every_pair(spark, odd_docs, no_docs):
    rng = random.Random(3)
    base = [f"w{i}" for i in range(80)]
    # Made-up texts: a large group of near copies, short texts that differ by a word, and unlike ones.
    rows = [(i, " ".join(w if rng.random() > 0.015 else f"x{rng.random()}" for w in base)) for i in range(200)]
    rows += [(300 + i, " ".join(f"s{i // 4}-{k}" for k in range(9 + i % 4))) for i in range(80)]
    rows += [(1000 + i, " ".join(f"y{rng.randrange(9999)}" for _ in range(30))) for i in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    want = plain_groups(rows, 5, 85)
    for block in (4096, 40):
        assert found_groups(docs, percent=85, block=block) == want
    assert found_groups(odd_docs) == plain_groups([(r["doc_id"], r["text"]) for r in odd_docs.collect()], 5, 80)
    assert near_duplicates(no_docs).count() == 0


@pytest.mark.parametrize("percent", [80, 85])
def test_real_documents(spark, sf01, percent):
    docs = spark.read.parquet(os.path.join(sf01, "documents.parquet")).select("doc_id", "text")
    want = plain_groups([tuple(r) for r in docs.collect()], 5, percent)
    assert sum(n for (i, _, least), n in want.items() if i != least) > 10 and found_groups(docs, percent=percent) == want


@pytest.mark.parametrize("size", [7, 300, 20_000])
def test_registers_estimate_similarity(size):
    rng = np.random.default_rng(size)
    buckets, found, bands = 256, [], band_count(85)
    for _ in range(60):
        hashes = rng.integers(0, 2**64, size + max(1, size // 7), dtype=np.uint64)
        a, b = (registers(np.sort(part), buckets)[0] for part in (hashes[:size], hashes))
        found.append(similarity((a == b).mean(), size, np.array([len(hashes)]), buckets)[0])
        assert (a[: bands * 6].reshape(-1, 6) == b[: bands * 6].reshape(-1, 6)).all(axis=1).any()
    assert abs(np.mean(found) - size / (size + max(1, size // 7))) < 0.03
