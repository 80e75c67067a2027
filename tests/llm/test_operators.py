"""Every corpus operator against a plain version of what it computes, on odd and on real rows."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from keelson.llm import edit_fingerprint, language, language_model, mixing, near_duplicates, packing, toxicity, web_archive
from keelson.llm import transducers as tr
from keelson.llm.exact_dedup import exact_groups
from keelson.llm.passage_dedup import remove_repeats
from keelson.llm.words import column_shingles, column_words
from keelson.sources.store import new_work_dir


def texts_of(docs):
    return [(r["doc_id"], r["text"] or "") for r in docs.select("doc_id", "text").collect()]


@pytest.fixture(scope="module")
def real_docs(spark, sf001):
    return spark.read.parquet(os.path.join(sf001, "documents.parquet"))


def test_word_hashes_depend_on_the_word_alone():
    words, bounds = column_words(pa.array(["a bc  a", None, "bc", "é" * 400_000 + " a", "A"]))
    assert bounds.tolist() == [0, 3, 3, 4, 6, 7]
    assert words[0] == words[2] == words[5] and words[1] == words[3] and len(set(words.tolist())) == 4
    assert column_words(pa.array(["A"]), fold_case=True)[0][0] == words[0]


def test_packing_cuts_every_id_once(odd_docs, no_docs, ranks_path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.path.dirname(ranks_path), "byte_bpe_50k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack(odd_docs, ranks_path, length=64, windows=2).collect():
        pieces[r["doc_id"], r["doc_tokens"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for doc_id, text in set(texts_of(odd_docs)):
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4")
        rows = [r for r in pieces[doc_id, len(ids)]]
        assert sum(r["length"] for r in rows) % len(ids) == 0
        for r in rows:
            if doc_id not in (3, 4):
                assert r["ids_crc32"] == zlib.crc32(ids[r["start"] : r["start"] + r["length"]].tobytes())
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64
    assert packing.pack(no_docs, ranks_path).count() == 0


def test_exact_groups_match_plain_grouping(odd_docs, no_docs):
    groups = defaultdict(list)
    for doc_id, text in texts_of(odd_docs):
        groups[re.sub(r"[\x20\x09-\x0D]", "", text)].append((-len(text), doc_id is None, doc_id))
    want = sorted(
        (str(doc_id), str(min(rows)[2]), len(rows), hashlib.sha256(key.encode()).hexdigest())
        for key, rows in groups.items()
        for _, _, doc_id in rows
    )
    for digest_bytes in (16, 1):
        rows = exact_groups(odd_docs, digest_bytes=digest_bytes).collect()
        assert sorted((str(r["id"]), str(r["keep_id"]), r["group_size"], r["text_sha256"]) for r in rows) == want
    assert exact_groups(no_docs).count() == 0


def test_mix_reaches_targets_without_exceeding_three_copies(spark, sf01, odd_docs, no_docs):
    real_docs = spark.read.parquet(os.path.join(sf01, "documents.parquet"))
    mixed = mixing.mix(real_docs)
    sums = mixed.groupBy("source", "mix.target").agg(F.sum(F.col("mix.size") * F.col("mix.copies")).alias("taken"))
    assert max(abs(r["taken"] / r["target"] - 1) for r in sums.collect()) <= 0.05
    assert mixed.where("mix.copies > 3").isEmpty() and mixed.count() == real_docs.count()
    odd = mixing.mix(odd_docs)
    assert odd.columns == [*odd_docs.columns, "mix"] and odd.count() == odd_docs.count()
    assert mixing.mix(no_docs).count() == 0


def brute_force_components(docs, words, percent):
    rows = texts_of(docs)
    sets = [set(s.tolist()) for s in column_shingles(pa.array([t for _, t in rows]), words)]
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and label[i] != label[j] and 100 * len(a & b) >= percent * len(a | b):
                label = [label[j] if x == label[i] else x for x in label]
    ids = defaultdict(list)
    for x, (doc_id, _) in zip(label, rows):
        ids[x].append(doc_id)
    return Counter((d, min((i for i in ids[x] if i is not None), default=None)) for x, (d, _) in zip(label, rows))


def test_near_duplicates_match_brute_force(spark, odd_docs, no_docs):
    rng = random.Random(3)
    base = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join(w if rng.random() > 0.02 else f"x{rng.random()}" for w in base)) for i in range(150)]
    rows += [(1000 + i, " ".join(f"y{rng.randrange(9999)}" for _ in range(30))) for i in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    want = brute_force_components(docs, 4, 85)
    for block in (4096, 40):
        found = near_duplicates.near_duplicate_groups(docs, words=4, percent=85, block=block)
        assert Counter((r["id"], r["component_id"]) for r in found.collect()) == want
    found = near_duplicates.near_duplicate_groups(odd_docs).collect()
    assert Counter((r["id"], r["component_id"]) for r in found) == brute_force_components(odd_docs, 5, 80)
    assert near_duplicates.near_duplicate_groups(no_docs).count() == 0


def test_repeated_passages_match_a_plain_scan(odd_docs, no_docs):
    rows = [(2**63 - 1 if d is None else d, d, t.split()) for d, t in texts_of(odd_docs)]
    first = {}
    for key, _, words in sorted(rows):
        for k in range(len(words) - 12):
            first.setdefault(tuple(words[k : k + 13]), key)
    want = Counter()
    for key, doc_id, words in rows:
        gone = {k + i for k in range(len(words) - 12) if first[tuple(words[k : k + 13])] < key for i in range(13)}
        want[doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)] += 1
    assert Counter(tuple(r) for r in remove_repeats(odd_docs).collect()) == want
    assert remove_repeats(no_docs).count() == 0


def test_bounds_on_shards_and_filter_do_not_change_the_result(real_docs, monkeypatch):
    from keelson.llm import passage_dedup

    whole = {tuple(r) for r in remove_repeats(real_docs).collect()}
    split = lambda texts: original(texts, shard_rows=50, slice_rows=1, most_anchors=0)
    original = passage_dedup.find_repeats
    monkeypatch.setattr(passage_dedup, "find_repeats", split)
    assert {tuple(r) for r in remove_repeats(real_docs).collect()} == whole


def test_no_task_gathers_the_copies_of_a_quoted_passage(spark, monkeypatch):
    from keelson.llm import passage_dedup

    search, find = passage_dedup._search_shard, passage_dedup.find_repeats

    def search_few(table):
        assert len(table) < 150, "a shard has a row for every quoting document"
        return search(table)

    monkeypatch.setattr(passage_dedup, "_search_shard", search_few)
    monkeypatch.setattr(passage_dedup, "find_repeats", lambda texts: find(texts, shard_rows=10, slice_rows=5))
    passage = " ".join(f"w{i}" for i in range(40))
    docs = spark.createDataFrame([(i, f"a{i} b{i} {passage} c{i}") for i in range(200)], "doc_id long, text string")
    assert {(r["id"], r["n_removed"]) for r in remove_repeats(docs).collect()} == {(i, 40 if i else 0) for i in range(200)}


def test_archives_round_trip(spark):
    rows = [(1, "http://a.example/x y", "same"), (5, None, "same"), (2, "u\r\nX: 1", None), (3, "v", ""), (None, "w", "é\r\n\r\nend")]
    place = new_work_dir(spark, "archive-test")
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = web_archive.read_archives(web_archive.write_archives(pages, place), place).collect()
    got = {(r["page_id"], r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) for r in found}
    digest = lambda text: web_archive.payload_digest(text.encode())
    assert got == {
        (1, 4, digest("same"), "revisit", 5),
        (5, 4, digest("same"), "response", None),
        (2, 0, digest(""), "revisit", 3),
        (3, 0, digest(""), "response", None),
        (None, 9, digest("é\r\n\r\nend"), "response", None),
    }
    assert web_archive.read_archives(web_archive.write_archives(pages.limit(0), place), place).count() == 0


def test_language_is_found_on_held_out_texts(real_docs, odd_docs, no_docs):
    model = language.fit(real_docs.where("doc_id % 4 <> 2"))
    rest = language.identify(real_docs.where("doc_id % 4 = 2"), model)
    assert rest.agg(F.avg((F.col("lang") == F.col("language.lang")).cast("int"))).first()[0] > 0.9
    odd = {r["doc_id"]: r["language"]["lang"] for r in language.identify(odd_docs, model).collect()}
    assert {odd[i] for i in (3, 4, 5, 7)} == {"und"} and odd[6] != "und"
    assert language.identify(odd_docs, language.fit(no_docs)).where("language.lang <> 'und'").isEmpty()


def test_short_texts_are_kept_whatever_stands_next_to_them(spark, real_docs):
    from corpus_pipeline import keep_languages

    alone, beside = (language.text_grams(texts) for texts in (["Re."], ["Re.", "next"]))
    assert alone[0].tolist() == beside[0][beside[1] == 0].tolist()
    short = spark.createDataFrame([(-1, "A."), (-2, "Re."), (-3, "12.")], "doc_id long, text string")
    docs = real_docs.select("doc_id", "text", "lang").unionByName(short, allowMissingColumns=True)
    kept = keep_languages(spark, docs, "").where("doc_id < 0").collect()
    assert {r["doc_id"] for r in kept} == {-1, -2}


def test_grammar_weighs_clauses():
    grammar = toxicity.Grammar({"idiot": 2.0})
    weight = lambda text: sum(grammar.clause_weights(text))
    assert weight("You idiot.") > weight("An idiot.") > weight("Not an idiot.") > 0
    assert weight("He said idiot.") < weight("You say idiot.")
    assert grammar.clause_weights(None) == grammar.clause_weights("A fine day.") == []


def test_each_transducer_weighs_its_own_part():
    factors = lambda transducer, *symbols: transducer.factors(list(symbols))[-1]
    assert factors(tr.INSULTS, tr.INSULT, tr.INSULT) > factors(tr.INSULTS, tr.INSULT) == 1
    assert factors(tr.INSULTS, tr.INSULT, tr.END, tr.INSULT) == 1
    assert factors(tr.THREATS, tr.INTENT, tr.THREAT) > 1 > factors(tr.THREATS, tr.THREAT)
    assert factors(tr.THREATS, tr.THREAT, tr.OTHER, tr.TARGET) == 1 and factors(tr.THREATS, tr.TARGET) == 0
    assert factors(tr.TARGETS, tr.TARGET, *[tr.OTHER] * 2, tr.INSULT) > factors(tr.TARGETS, tr.TARGET, *[tr.OTHER] * 3, tr.INSULT) == 1
    assert factors(tr.NEGATIONS, tr.NEGATION, tr.INSULT) < factors(tr.NEGATIONS, tr.INSULT) == 1
    assert factors(tr.REPORTS, tr.INSULT, tr.REPORT, tr.END) < factors(tr.REPORTS, tr.INSULT, tr.END) == 1


def test_composed_transducers_give_the_product_and_skipping_words_changes_nothing():
    rng = np.random.default_rng(4)
    parts = (tr.INSULTS, tr.THREATS, tr.TARGETS, tr.NEGATIONS, tr.REPORTS)
    symbols = rng.choice(tr.SYMBOLS, 3000, p=[0.65] + [0.05] * 7).tolist() + [tr.END]
    factors = tr.CLAUSE.factors(symbols)
    assert np.allclose(factors, np.prod([part.factors(symbols) for part in parts], axis=0))
    weights, total = [], 0.0
    for symbol, factor in zip(symbols, factors):
        if symbol == tr.END and total:
            weights.append(total * factor)
        total = 0.0 if symbol == tr.END else total + factor * (symbol in (tr.INSULT, tr.THREAT, tr.TARGET))
    marks = [(i, s, float(s in (tr.INSULT, tr.THREAT, tr.TARGET))) for i, s in enumerate(symbols) if s != tr.OTHER]
    assert np.allclose(tr.clause_reader(tr.CLAUSE)(marks), weights)


def test_threats_are_learned_from_what_follows_an_intention(spark):
    """Made-up texts: the same word is harmless unless somebody intends it."""
    rows = [(f"i will zorp you {i}" if i % 2 else f"a zorp sleeps {i}", i % 2) for i in range(200)]
    learned = toxicity.learn_insults(spark.createDataFrame(rows, "text string, toxic long"))
    assert learned.get(">zorp", 0) > 0 and "zorp" not in learned
    grammar = toxicity.Grammar({">zorp": learned[">zorp"]})
    weight = lambda text: sum(grammar.clause_weights(text))
    assert weight("I will zorp you.") > weight("We never will zorp you.") > weight("A zorp sleeps.")


def test_toxicity_separates_labelled_texts(spark, real_docs, odd_docs):
    rows = [(i, ("you grumpf " if i % 4 == 0 else "you fine ") + f"w{i} text") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    insults, beta = toxicity.fit(docs.where("doc_id < 300"), labels.where("doc_id < 300"))
    rest = toxicity.score(docs.where("doc_id >= 300"), insults, beta).join(labels, "doc_id")
    assert rest.where((F.col("toxicity.score") >= 0.5).cast("int") != F.col("toxic")).isEmpty()
    assert toxicity.score(odd_docs, insults, beta).where("toxicity.score between 0 and 1").count() == odd_docs.count()


def test_base_scores_are_exact_and_the_model_is_normalised(odd_docs, no_docs):
    docs = odd_docs.where("doc_id is not null")
    counts = Counter()
    for doc_id, text in texts_of(docs):
        if doc_id % 3:
            counts.update(language_model.tokens(text))
    total, known = sum(counts.values()), len(counts)
    scored = language_model.score(docs, F.col("doc_id") % 3 != 0, classes=8, frequent=12).collect()
    texts = dict(texts_of(docs))
    for r in scored:
        words = language_model.tokens(texts[r["id"]])
        base = sum(np.log10((counts[w] + 0.1) / (total + 0.1 * (known + 1))) for w in words)
        assert (r["n_tokens"], r["n_known"]) == (len(words), sum(w in counts for w in words))
        assert r["train_tokens"] == total and abs(r["base_score"] - base) < 1e-6 * abs(base) + 1e-9 and r["score"] <= 0
    assert language_model.score(no_docs, F.lit(True)).count() == 0
    rng = np.random.default_rng(0)
    model = language_model.Model(rng.normal(size=(9, 4)), rng.normal(size=(9, 4)), rng.normal(size=9))
    model.normalise()
    chances = model.log_probability(np.repeat(np.arange(9), 9), np.tile(np.arange(9), 9)).reshape(9, 9)
    assert np.allclose(np.exp(chances).sum(axis=1), 1, atol=1e-5)


def test_training_uses_every_occurrence(spark):
    rng = np.random.default_rng(4)
    model = language_model.Model(*(rng.normal(size=(500, 4)).astype(np.float32) for _ in range(2)), np.zeros(500, np.float32))
    each, n = np.arange(500), np.where(np.arange(500) == 7, 100_000, 1)
    trained = language_model.train_round(model, each, each[::-1], n, np.full(500, 1 / 500), 1)
    assert (trained.context != model.context).any(axis=1).all()
    pairs = spark.createDataFrame([(i, i * i + 1) for i in range(40)], "pair long, n long")
    dealt = language_model.deal_pairs(pairs, 12)
    assert {tuple(r) for r in dealt.groupBy("pair").agg(F.sum("n")).collect()} == {(i, i * i + 1) for i in range(40)}
    spread = dealt.groupBy("pair").agg(F.max("n") - F.min("n"), F.count("*") - F.count_distinct("trainer")).collect()
    assert all(r[1] <= 1 and r[2] == 0 for r in spread)


def test_fingerprints_follow_edits(real_docs, odd_docs, no_docs):
    rng = random.Random(5)
    text = "".join(rng.choice("abcdefgh ") for _ in range(3000))
    other = "".join(rng.choice("abcdefgh ") for _ in range(3000))
    prints = edit_fingerprint.fingerprints([text, text[:2500] + "xy" + text[2500:], other, text, ""])
    near, far, equal = (edit_fingerprint.likeness(prints[:1], prints[i : i + 1])[0] for i in (1, 2, 3))
    assert equal == 1 and near > 0.75 and far < 0.2
    rows = sorted(edit_fingerprint.compare_with_edits(real_docs).collect())
    docs = sorted(texts_of(real_docs))
    for r, (doc_id, own), (_, following) in zip(rows, docs, docs[1:] + docs[:1], strict=True):
        edited = own[: len(own) - len(own) // 4] + following[: len(own) // 4]
        assert (r["id"], r["n_chars"], r["edited_sha256"]) == (doc_id, len(own), hashlib.sha256(edited.encode()).hexdigest())
    assert edit_fingerprint.compare_with_edits(odd_docs).count() == odd_docs.count()
    assert edit_fingerprint.compare_with_edits(no_docs).count() == 0


def test_near_copies_match_brute_force(spark):
    rng = np.random.default_rng(8)
    base = rng.integers(1, 256, 128, dtype=np.uint8)
    # Made-up fingerprints: a large group that keeps most slots of one base, and a pair with 25 unequal slots.
    prints = np.where(rng.random((500, 128)) < 0.86, base, rng.integers(1, 256, (500, 128), dtype=np.uint8))
    pair = np.repeat(rng.integers(1, 256, (1, 128), dtype=np.uint8), 2, axis=0)
    pair[1, np.arange(25) * 5] ^= 255
    prints = np.concatenate([prints, pair, prints[:3]])
    label = np.arange(len(prints))
    for i, own in enumerate(prints):
        near = label[: i + 1][(prints[: i + 1] == own).sum(axis=1) >= 103]
        label[np.isin(label, near)] = near.min()
    want = {i: int(x) for i, x in enumerate(label) if x < i}
    assert want[501] == 500 and len(want) > 100
    docs = spark.createDataFrame([(i, x.tobytes().hex()) for i, x in enumerate(prints)], "id long, fingerprint string")
    for block in (4096, 60):
        assert {r["id"]: r["copy_of"] for r in edit_fingerprint.near_copies(docs, block=block).collect()} == want
