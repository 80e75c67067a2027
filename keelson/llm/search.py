"""Ranked search: the best documents for every text of a query set, by how rare and frequent shared terms are.

A term is a run of letters and digits; every character outside ASCII counts as a letter, and only
A-Z are lower-cased.  A document's score adds, for each term of the query, the term's weight (more
for rare terms) times its impact (more for frequent terms in short documents), in integers.

Every task keeps a posting list per query term in id order, and over each list a sparse table of
range maxima.  An interval of documents scores at most the sum of its terms' largest impacts.  The
most promising intervals are split first, at the document where one term has its largest impact:
it is scored, and what lies before and after it are new intervals.  The search for a query ends
when no interval can beat the documents it has found.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.common import documents
from keelson.llm.words import column_bytes, text_blocks
from keelson.operators.keys import first_n_per_group
from keelson.sources.tables import read_table

#: A document of average length has length factor 100, of which this part depends on the length.
LENGTH_PART = 25
#: Intervals split at a time, postings a task searches at a time, queries searched in one pass.
SPLITS, POSTINGS, QUERIES = 32, 1_000_000, 2_000
#: Stands for a null id, so that it comes last.
NO_ID = 2**63 - 1


def _term_bytes() -> np.ndarray:
    values = np.arange(256, dtype=np.uint8)
    letter = np.array([x > 127 or chr(x).isalnum() for x in range(256)])
    values[65:91] += 32
    return np.where(letter, values, 0).astype(np.uint8)


_TERM = _term_bytes()


def column_terms(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All terms of a text column in order, as bytes, and the bounds of each text's terms."""
    data, bounds = column_bytes(column)
    data = _TERM[data]
    inside = data > 0
    start = inside.copy()
    start[1:] &= ~inside[:-1]
    firsts = bounds[:-1][bounds[:-1] < bounds[1:]]
    start[firsts] = inside[firsts]
    starts = np.flatnonzero(start)
    data = data[inside]
    offsets = np.append(np.flatnonzero(start[inside]), len(data)).astype(np.int64)
    terms = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    return terms, np.searchsorted(starts, bounds)


def _counts(batch: pa.RecordBatch, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Terms of each text, and (text, term, times) for the terms of the vocabulary."""
    terms, bounds = column_terms(batch["text"])
    codes = pc.fill_null(pc.index_in(terms, value_set=vocabulary), -1).to_numpy(zero_copy_only=False).astype(np.int64)
    texts = np.repeat(np.arange(len(batch)), np.diff(bounds))[codes >= 0]
    pairs, times = np.unique(texts * len(vocabulary) + codes[codes >= 0], return_counts=True)
    return np.diff(bounds), pairs // max(1, len(vocabulary)), pairs % max(1, len(vocabulary)), times


class Best:
    """The best (score, id) pairs so far: highest scores, smallest ids among equals."""

    def __init__(self, most: int):
        self.most, self.scores, self.ids = most, np.empty(0, np.int64), np.empty(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.append(self.scores, scores), np.append(self.ids, ids)
        order = np.lexsort((ids, -scores))[: self.most]
        order = order[scores[order] > 0]
        self.scores, self.ids = scores[order], ids[order]

    def may_enter(self, scores: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Whether documents with such scores at most, and such ids at least, could still enter."""
        if len(self.scores) < self.most:
            return scores > 0
        return (scores > self.scores[-1]) | ((scores == self.scores[-1]) & (ids < self.ids[-1]))


class Postings:
    """Posting lists of some documents, each with a sparse table of its range maxima."""

    def __init__(self, ids: np.ndarray, docs: np.ndarray, terms: np.ndarray, impacts: np.ndarray, n_terms: int):
        order = np.argsort(ids, kind="stable")
        rank = np.empty(len(ids), np.int64)
        rank[order] = np.arange(len(ids))
        self.ids, self.size = ids[order], len(ids)
        keys = terms * self.size + rank[docs]
        order = np.argsort(keys)
        self.impacts, keys = impacts[order], keys[order]
        self.bounds = np.searchsorted(keys, np.arange(n_terms + 1) * self.size)
        self.keys = np.append(keys, -1)
        longest = int(np.diff(self.bounds).max(initial=1))
        self.tops = [np.arange(len(keys), dtype=np.int32)]
        while 2 ** len(self.tops) <= longest:
            last, half = self.tops[-1], 2 ** (len(self.tops) - 1)
            level = last.copy()
            later = self.impacts[last[half:]] > self.impacts[last[:-half]]
            level[:-half][later] = last[half:][later]
            self.tops.append(level)
        self.tops = np.stack(self.tops)

    def peaks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The posting with the largest impact in each of the ranges, none of them empty."""
        level = np.frexp(right - left)[1] - 1
        a, b = self.tops[level, left], self.tops[level, right - (1 << level)]
        return np.where(self.impacts[b] > self.impacts[a], b, a)

    def search(self, terms: np.ndarray, weights: np.ndarray, best: Best) -> None:
        """Bring the documents that score best for weighted terms into ``best``."""
        held = self.bounds[terms] < self.bounds[terms + 1]
        terms, weights = terms[held], weights[held]
        if not len(terms):
            return

        def bounded(first: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, ...]:
            filled = left < right
            some = filled.any(axis=1)
            first, left, right, filled = first[some], left[some], right[some], filled[some]
            peak = np.zeros(left.shape, np.int64)
            peak[filled] = self.peaks(left[filled], right[filled])
            most = np.where(filled, weights * self.impacts[peak], -1)
            split = peak[np.arange(len(peak)), most.argmax(axis=1)]
            return first, left, right, np.maximum(most, 0).sum(axis=1), self.keys[split] % self.size

        open_ = bounded(np.zeros(1, np.int64), self.bounds[terms][None], self.bounds[terms + 1][None])
        while True:
            keep = best.may_enter(open_[3], self.ids[open_[0]])
            open_ = tuple(x[keep] for x in open_)
            if not keep.any():
                return
            order = np.argsort(-open_[3], kind="stable")
            first, left, right, _, split = (x[order[:SPLITS]] for x in open_)
            wanted = terms * self.size + split[:, None]
            at = np.searchsorted(self.keys[:-1], wanted)
            hit = self.keys[at] == wanted
            best.add((np.where(hit, self.impacts[np.minimum(at, len(self.impacts) - 1)], 0) * weights).sum(axis=1), self.ids[split])
            after = np.minimum(split + 1, self.size - 1)
            new = bounded(np.append(first, after), np.concatenate([left, at + hit]), np.concatenate([at, right]))
            open_ = tuple(np.concatenate([x[order[SPLITS:]], y]) for x, y in zip(open_, new))


def _term_statistics(texts: DataFrame, vocabulary: pa.Array) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and how many documents hold each of the vocabulary."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders, totals = np.zeros(len(vocabulary), np.int64), np.zeros(2, np.int64)
        for batch in text_blocks(batches, "text"):
            sizes, _, terms, _ = _counts(batch, vocabulary)
            holders += np.bincount(terms, minlength=len(vocabulary))
            totals += (np.count_nonzero(sizes), sizes.sum())
        counts = np.concatenate([totals, holders])
        some = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(some), pa.array(counts[some])], names=["term", "n"])

    found = np.zeros(len(vocabulary) + 2, np.int64)
    for row in texts.select("text").mapInArrow(read, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        found[row["term"]] = row["n"]
    return int(found[0]), int(found[1]), found[2:]


def _query_blocks(queries: DataFrame, block: int, most_bytes: int = 1 << 24) -> Iterator[pa.RecordBatch]:
    """The query set, so many queries at a time and no more text than a closure should carry."""
    rows, held = [], 0
    for row in queries.toLocalIterator():
        rows.append(row)
        held += len(row["text"].encode())
        if len(rows) == block or held > most_bytes:
            yield rows
            rows, held = [], 0
    if rows:
        yield rows


def _search_block(texts: DataFrame, queries: list, number: int, most: int) -> DataFrame:
    terms, bounds = column_terms(pa.array([q["text"] for q in queries], pa.string()))
    coded = terms.dictionary_encode()
    vocabulary, codes = coded.dictionary, coded.indices.to_numpy(zero_copy_only=False)
    n_docs, n_terms, holders = _term_statistics(texts, vocabulary)
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(n) + 1))) for n in holders], np.int64)
    wanted = []
    for a, z in zip(bounds[:-1], bounds[1:]):
        own = sorted(Counter(codes[a:z].tolist()).items())
        own = np.array(own, np.int64).reshape(-1, 2)
        wanted.append((own[:, 0], own[:, 1] * weight[own[:, 0]]))
    ids = [q["id"] for q in queries]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(most) for _ in wanted]
        held: list[tuple] = []

        def search() -> None:
            first = np.cumsum([0] + [len(own) for own, *_ in held])
            docs = np.concatenate([docs + a for (_, docs, _, _), a in zip(held, first)])
            own, terms, impacts = (np.concatenate([part[i] for part in held]) for i in (0, 2, 3))
            postings = Postings(own, docs, terms, impacts, len(vocabulary))
            for (terms, weights), found in zip(wanted, best):
                postings.search(terms, weights, found)
            held.clear()

        for batch in text_blocks(batches, "text"):
            sizes, docs, terms, times = _counts(batch, vocabulary)
            factor = 100 - LENGTH_PART + LENGTH_PART * sizes * n_docs // max(1, n_terms)
            impacts = 1_000_000_000 * times // (1000 * times + 12 * factor[docs])
            held.append((batch["id"].to_numpy(), docs, terms, impacts))
            if sum(len(part[1]) for part in held) >= POSTINGS:
                search()
        if held:
            search()
        sizes = [len(found.ids) for found in best]
        at = np.repeat(np.arange(len(best)), sizes)
        columns = [pa.array(at + number), pa.array([ids[i] for i in at], pa.int64())]
        columns += [pa.array(np.concatenate([getattr(b, name) for b in best]), pa.int64()) for name in ("ids", "scores")]
        yield pa.record_batch(columns, names=["query", "item_id", "doc_id", "score"])

    return texts.mapInArrow(read, "query long, item_id long, doc_id long, score long")


def search(
    docs: DataFrame,
    queries: DataFrame,
    most: int = 20,
    id_column: str = "doc_id",
    text_column: str = "text",
    query_id_column: str = "item_id",
    query_text_column: str = "text",
    block: int = QUERIES,
) -> DataFrame:
    """(item_id, rank, doc_id, score): for each query the ``most`` best documents with a score above 0.

    Equal scores rank by ascending id, null ids last.  Null texts have no terms: such documents are
    never found and such queries find nothing.  Repeated rows count and are found as often as they
    occur, and a repeated query is answered as often.  Texts of any length are read whole.  All
    documents are read twice for every ``block`` queries, which pass through the driver.
    """
    texts = docs.select(
        F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text")
    )
    asked = queries.select(F.col(query_id_column).cast("long").alias("id"), F.col(query_text_column).alias("text"))
    found, number = None, 0
    for rows in _query_blocks(asked.where(F.col("text").isNotNull()), block):
        part = _search_block(texts, rows, number, most)
        found, number = part if found is None else found.union(part), number + len(rows)
    if found is None:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    ordered = found.withColumns({"order": -F.col("score"), "most": F.lit(most)})
    best = first_n_per_group(ordered, ["query", "item_id"], ["order", "doc_id"], "most", "rank")
    return best.select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best of all documents for every benchmark item."""
    return search(documents(spark, folder), read_table(spark, folder, "benchmark"))
