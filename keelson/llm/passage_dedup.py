"""Remove passages that an earlier document already has, with FM-indexes over shared fragments.

Every window of ``WINDOW`` words has an anchor, its smallest hash of a few consecutive words, so
equal windows have equal anchors wherever they stand.  Anchors found in one document only end the
search early; a Bloom filter sized by the number of shared anchors tells tasks which ones go on, and
a join does so where that filter would be too large to send.  Windows around a shared anchor form a
fragment, and each distinct fragment goes once to the shard of its anchor.  A shard builds an
FM-index of its fragments (the Burrows-Wheeler transform in a wavelet matrix) and finds, by backward
search for all windows at once, the first document of each.

An anchor with very many fragments, like one at the edge of a passage that a third of all documents
quote, is spread over several shards.  Each of them then names the windows that it saw first by a
digest of their words, once each, and the smallest document of equal digests is an aggregate.  So no
task gathers a passage's copies.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.common import documents, lookup, stored
from keelson.llm.words import column_bytes, column_words, mix, text_blocks, window_hashes, word_starts

WINDOW = 13
ANCHOR = 5
RUN = WINDOW - ANCHOR + 1
#: The filter has about so many bits for each shared anchor, in parts of a fixed size.
ANCHOR_BITS = 12
PART_BITS = 1 << 16
#: With more shared anchors than this (a filter of 128 MB) a join takes the filter's place.
MOST_ANCHORS = (1 << 30) // ANCHOR_BITS
NO_DOC = 2**63 - 1


class WaveletMatrix:
    """Ranks of symbols in a sequence, from one packed bit row per binary digit."""

    def __init__(self, symbols: np.ndarray, digits: int):
        self.rows, self.ones, self.zeros, self.digits = [], [], [], digits
        for digit in reversed(range(digits)):
            bits = ((symbols >> digit) & 1).astype(bool)
            packed = np.packbits(np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little").view(np.uint64)
            self.rows.append(packed)
            self.ones.append(np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)]))
            self.zeros.append(len(bits) - int(bits.sum()))
            symbols = np.concatenate([symbols[~bits], symbols[bits]])

    def move(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Where each place ends up when its symbol's digits are followed down the rows."""
        for digit, row, ones, zeros in zip(reversed(range(self.digits)), self.rows, self.ones, self.zeros):
            block = places >> 6
            below = (np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)
            rank = ones[block] + np.bitwise_count(row[block] & below)
            places = np.where((symbols >> digit) & 1, zeros + rank, places - rank)
        return places


class FMIndex:
    """Backward search over a sequence of word numbers, exact for patterns up to 16 words."""

    def __init__(self, text: np.ndarray):
        rank, step = text.astype(np.int64), 1
        while step < 16:
            after = np.full(len(text), -1, np.int64)
            after[:-step] = rank[step:]
            key = rank * (len(text) + text.max() + 2) + after + 1
            order = np.argsort(key)
            sorted_key = key[order]
            rank = np.empty(len(text), np.int64)
            rank[order] = np.cumsum(np.concatenate([[0], sorted_key[1:] != sorted_key[:-1]]))
            step *= 2
        self.suffixes = order
        symbols = int(text.max()) + 1
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=symbols))])
        self.ranks = WaveletMatrix(text[order - 1], max(1, symbols.bit_length()))
        self.origin = self.ranks.move(np.arange(symbols), np.zeros(symbols, np.int64))

    def find(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For patterns (rows of word numbers) taken from the text, the interval of suffixes that begin with each.

        A pattern whose last words occur once is not followed further: its interval is theirs.
        """
        low, high = self.starts[patterns[:, -1]], self.starts[patterns[:, -1] + 1]
        several = np.flatnonzero(high - low > 1)
        for column in reversed(range(patterns.shape[1] - 1)):
            symbols = patterns[several, column]
            base = self.starts[symbols] - self.origin[symbols]
            below, above = (base + self.ranks.move(symbols, x[several]) for x in (low, high))
            low[several], high[several] = below, above
            several = several[above - below > 1]
        return low, high


def first_documents(bodies: pa.Array, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every window of every fragment the smallest document of an equal window.

    Returns these documents and the bounds of each fragment's windows.
    """
    words, bounds = column_words(bodies)
    lengths = np.diff(bounds)
    _, numbers = np.unique(words, return_inverse=True)
    owner = np.repeat(np.arange(len(lengths)), lengths)
    text = np.zeros(len(words) + len(lengths), np.int64)  # a 0 ends each fragment
    text[np.arange(len(words)) + owner] = numbers + 1
    doc_of = np.repeat(docs, lengths + 1)
    counts = np.maximum(lengths - WINDOW + 1, 0)
    ends = np.cumsum(counts)
    starts = np.arange(ends[-1]) + np.repeat(bounds[:-1] + np.arange(len(lengths)) - (ends - counts), counts)
    index = FMIndex(text)
    low, high = index.find(text[starts[:, None] + np.arange(WINDOW)])
    sorted_docs = np.append(doc_of[index.suffixes], NO_DOC)
    distinct, which = np.unique(low, return_inverse=True)
    tops = np.zeros(len(distinct), np.int64)
    tops[which] = high
    least = np.minimum.reduceat(sorted_docs, np.column_stack([distinct, tops]).ravel())[::2]
    return least[which], np.concatenate([[0], ends])


def _runs(column: pa.Array) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: anchor, text, first window and number of windows."""
    words, bounds = column_words(column)
    count = max(0, len(words) - WINDOW + 1)
    if not count:
        return (words, *[np.empty(0, np.int64)] * 4, words, bounds)
    least = window_hashes(words, ANCHOR)
    grams = least
    for step in (1, 2, 4):
        least = np.minimum(least[:-step], least[step:])
    least = np.minimum(least[:count], grams[RUN - 1 :])
    owner = np.repeat(np.arange(len(column)), np.diff(bounds))
    whole = owner[:count] == owner[WINDOW - 1 :]
    starts = np.empty(count, bool)
    starts[0] = True
    starts[1:] = (least[1:] != least[:-1]) | (owner[1:count] != owner[: count - 1])
    at = np.arange(count)
    run_start = np.maximum.accumulate(np.where(starts, at, 0))
    starts |= (at - run_start) % RUN == 0
    first = np.flatnonzero(starts & whole)
    number = np.cumsum(starts & whole) - 1
    n = np.bincount(number[whole], minlength=len(first)) if len(first) else np.empty(0, np.int64)
    return least[first], owner[first], first - bounds[owner[first]], n, first, words, bounds


def _doc_numbers(column: pa.Array) -> np.ndarray:
    return column.fill_null(NO_DOC).to_numpy(zero_copy_only=False)


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_blocks(batches, "text", 1 << 24):
        anchors, owner, *_ = _runs(batch.column(1))
        docs = _doc_numbers(batch.column(0))[owner]
        order = np.argsort(anchors, kind="stable")
        anchors, docs = anchors[order], docs[order]
        at = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]])) if len(anchors) else []
        low, high = (f.reduceat(docs, at) if len(docs) else docs for f in (np.minimum, np.maximum))
        yield pa.record_batch(
            [pa.array(anchors[at].view(np.int64) if len(docs) else []).cast(pa.int64()), pa.array(low), pa.array(high - low)],
            names=["anchor", "low", "span"],
        )


def shared_anchors(texts: DataFrame) -> DataFrame:
    """The anchors that occur in two documents or more."""
    found = texts.mapInArrow(_anchor_rows, "anchor long, low long, span long")
    shared = found.groupBy("anchor").agg(F.min("low").alias("low"), F.max(F.col("low") + F.col("span")).alias("high"))
    return stored(shared.where("low < high").select("anchor"), "shared-anchors")


def _filter_places(anchors: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The part of the filter that an anchor belongs to, and its two bits there."""
    spread = mix(anchors)
    part = ((spread >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
    last = np.uint64(PART_BITS - 1)
    return tuple(x.astype(np.int64) for x in (part, spread & last, (spread >> np.uint64(16)) & last))


def anchor_filter(shared: DataFrame, anchors: int) -> np.ndarray:
    """A Bloom filter of ``anchors`` anchors, one row of bytes for each part; parts are built side by side."""
    parts = anchors * ANCHOR_BITS // PART_BITS + 1

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = _filter_places(batch.column(0).to_numpy().view(np.uint64), parts)
            yield pa.record_batch([pa.array(x) for x in places], names=["part", "one", "two"])

    def mark(table: pa.Table) -> pa.Table:
        bits = np.zeros(PART_BITS, bool)
        bits[table["one"].to_numpy()] = bits[table["two"].to_numpy()] = True
        return pa.table({"part": table["part"].slice(0, 1), "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    dealt = shared.mapInArrow(deal, "part long, one long, two long")
    whole = np.zeros((parts, PART_BITS // 8), np.uint8)
    for batch in dealt.groupBy("part").applyInArrow(mark, "part long, bits binary").toArrow().to_batches():
        for part, bits in zip(batch["part"].to_pylist(), batch["bits"]):
            whole[part] = np.frombuffer(bits.as_buffer(), np.uint8)
    return whole


_FRAGMENTS = "fragment long, guard int, anchor long, doc long, row_key long, place long, body string"


def _fragments(texts: DataFrame, shared: DataFrame, most_anchors: int) -> DataFrame:
    """Rows of two kinds: every use of a fragment (row_key, place), and each fragment with its body.

    ``fragment`` and ``guard`` are 96 bits of hash that name a fragment together.
    """
    anchors = shared.count()
    held = texts.sparkSession.sparkContext.broadcast(anchor_filter(shared, anchors) if anchors <= most_anchors else None)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = held.value
        for batch in text_blocks(batches, "text"):
            column = batch.column(1)
            anchor, owner, place, n, first, words, bounds = _runs(column)
            if bits is not None:
                part, one, two = _filter_places(anchor, len(bits))
                keep = (bits[part, one >> 3] >> (one & 7)) & (bits[part, two >> 3] >> (two & 7)) & 1 == 1
                anchor, owner, place, n, first = (x[keep] for x in (anchor, owner, place, n, first))
            if not len(anchor):
                continue
            windows = window_hashes(words, WINDOW)
            begin, end = windows[first], windows[first + n - 1]  # together they cover the fragment
            fragment = mix(begin * np.uint64(31) + mix(end) + n.astype(np.uint64))
            guard = (mix(mix(begin) + end * np.uint64(37)) >> np.uint64(32)).astype(np.uint32).view(np.int32)
            docs, keys = _doc_numbers(batch.column(0))[owner], batch.column(2).to_numpy()[owner]
            order = np.lexsort((docs, fragment))
            own = order[np.concatenate([[True], fragment[order][1:] != fragment[order][:-1]])]
            data, text_bounds = column_bytes(column)
            starts = np.append(word_starts(data, text_bounds), len(data))
            last = first[own] + n[own] + WINDOW - 1
            ends = np.minimum(starts[last], text_bounds[owner[own] + 1])
            whole = data.tobytes()
            bodies = [whole[a:b].decode() for a, b in zip(starts[first[own]].tolist(), ends.tolist())]
            use = [fragment.view(np.int64), guard, anchor.view(np.int64), docs, keys, place, None]
            body = [fragment[own].view(np.int64), guard[own], anchor[own].view(np.int64), docs[own], None, None, bodies]
            for columns, length in ((use, len(fragment)), (body, len(own))):
                kinds = [pa.int64(), pa.int32(), *[pa.int64()] * 4, pa.string()]
                yield pa.record_batch(
                    [pa.nulls(length, t) if c is None else pa.array(c, t) for c, t in zip(columns, kinds)],
                    names=["fragment", "guard", "anchor", "doc", "row_key", "place", "body"],
                )

    rows = texts.mapInArrow(read, _FRAGMENTS)
    if anchors > most_anchors:
        rows = rows.join(shared, "anchor", "left_semi")
    return rows.withColumn("anchor", F.when(F.col("body").isNotNull(), F.col("anchor")))


_FIRSTS = "fragment long, guard int, firsts array<long>, heads array<binary>"


def _search_shard(table: pa.Table) -> pa.Table:
    """The first document of every window of each fragment, among those of the shard.

    For fragments of an anchor that other shards have too, ``heads`` holds digests of the windows
    without an earlier document here.
    """
    table = table.combine_chunks()
    bodies = table["body"].combine_chunks()
    bodies = bodies.chunk(0) if isinstance(bodies, pa.ChunkedArray) else bodies
    docs = table["doc"].to_numpy()
    firsts, bounds = first_documents(bodies, docs)
    heads: list[list[bytes | None] | None] = [None] * len(table)
    for i in np.flatnonzero(table["slices"].to_numpy() > 1).tolist():
        words = bodies[i].as_py().encode("utf-8", "surrogatepass").split()
        heads[i] = [
            hashlib.blake2b(b" ".join(words[k : k + WINDOW]), digest_size=16).digest() if own else None
            for k, own in enumerate((firsts[bounds[i] : bounds[i + 1]] == docs[i]).tolist())
        ]
    lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(firsts))
    return pa.table(
        {"fragment": table["fragment"], "guard": table["guard"], "firsts": lists, "heads": pa.array(heads, pa.list_(pa.binary()))}
    )


def _first_in_other_shards(found: DataFrame) -> DataFrame:
    """Windows whose first document is in another shard than their fragment: (fragment, guard, shift, firsts)."""
    heads = found.where("heads is not null").select("fragment", "guard", "firsts", F.posexplode("heads").alias("shift", "window"))
    heads = heads.where("window is not null").withColumn("first", F.get("firsts", F.col("shift"))).drop("firsts")
    spread = heads.groupBy("window").agg(F.min("first").alias("least"), F.max("first").alias("last")).where("least < last")
    spread = stored(spread.select("window", "least"), "spread-windows")
    return heads.join(lookup(spread), "window").where("least < first").select("fragment", "guard", "shift", F.array("least").alias("firsts"))


def find_repeats(texts: DataFrame, shard_rows: int = 20_000, slice_rows: int = 5_000, most_anchors: int = MOST_ANCHORS) -> DataFrame:
    """Per row (doc, row_key) the windows that start in an earlier document: pairs of place and a bit mask.

    A shard indexes about ``shard_rows`` fragments, at most about ``slice_rows`` of them from one
    anchor.  Neither these bounds nor ``most_anchors`` change the result.
    """
    rows = stored(_fragments(texts, shared_anchors(texts), most_anchors), "passage-fragments", "zstd")
    bodies = rows.where("body is not null").groupBy("fragment", "guard").agg(
        F.min("doc").alias("doc"), F.min("anchor").alias("anchor"), F.min("body").alias("body")
    )
    bodies = stored(bodies, "passage-bodies", "zstd")
    slices = bodies.groupBy("anchor").agg(F.ceil(F.count("*") / slice_rows).alias("slices")).where("slices > 1")
    dealt = bodies.join(lookup(stored(slices, "anchor-slices")), "anchor", "left").withColumn("slices", F.coalesce("slices", F.lit(1)))
    shards = max(1, -(-bodies.count() // shard_rows))
    shard = F.pmod(F.xxhash64("anchor", F.pmod("fragment", "slices")), F.lit(shards))
    routed = dealt.select(shard.alias("shard"), "fragment", "guard", "doc", "slices", "body")
    found = stored(routed.groupBy("shard").applyInArrow(_search_shard, _FIRSTS), "passage-firsts")
    firsts = found.select("fragment", "guard", F.lit(0).alias("shift"), "firsts").union(_first_in_other_shards(found))
    uses = rows.where("row_key is not null").select("fragment", "guard", "doc", "row_key", "place")
    earlier = F.aggregate(
        F.transform("firsts", lambda first, i: F.when(first < F.col("doc"), F.call_function("shiftleft", F.lit(1), i)).otherwise(0)),
        F.lit(0),
        lambda a, b: a.bitwiseOR(b),
    )
    hits = uses.join(firsts, ["fragment", "guard"]).select(
        "doc", "row_key", (F.col("place") + F.col("shift")).alias("place"), earlier.alias("windows")
    )
    return hits.where("windows > 0").groupBy("doc", "row_key").agg(F.collect_set(F.struct("place", "windows")).alias("repeats"))


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: id, n_words, n_removed, kept_text.

    A word goes when a window of 13 words that covers it also starts in a document with a smaller
    id; windows are judged on the input.  Null and empty texts have no words.  Null ids count as
    larger than all others, rows with one id never remove each other's words, other columns are
    left out, and an empty table gives an empty result.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    texts = texts.withColumn("row_key", F.xxhash64("id", "text"))
    repeats = find_repeats(texts).withColumnsRenamed({"doc": "_doc", "row_key": "_key"})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches, "text"):
            out = []
            for text, found in zip(batch.column(1), batch.column(2)):
                words = (text.as_py() or "").encode("utf-8", "surrogatepass").split()
                gone = np.zeros(len(words), bool)
                for hit in found.as_py() or ():
                    for i in range(hit["windows"].bit_length()):
                        if hit["windows"] >> i & 1:
                            gone[hit["place"] + i : hit["place"] + i + WINDOW] = True
                kept = b" ".join([w for w, g in zip(words, gone.tolist()) if not g]) if gone.any() else b" ".join(words)
                out.append((len(words), int(gone.sum()), kept.decode("utf-8", "surrogatepass")))
            n_words, n_removed, kept_text = zip(*out)
            yield pa.record_batch(
                [batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept_text, pa.string())],
                names=["id", "n_words", "n_removed", "kept_text"],
            )

    same_row = (texts["row_key"] == repeats["_key"]) & (F.coalesce(texts["id"], F.lit(NO_DOC)) == repeats["_doc"])
    joined = texts.join(repeats, same_row, "left").select("id", "text", "repeats")
    return joined.mapInArrow(cut, "id long, n_words long, n_removed long, kept_text string")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """For every document how many words repeat an earlier document, and a digest of the rest."""
    kept = remove_repeats(documents(spark, folder))
    return kept.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
