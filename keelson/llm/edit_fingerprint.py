"""Document fingerprints by a randomised edit embedding.

A walker reads a text and at each step stays or moves on by one character, as a random bit of the
step and the character says.  All texts share these bits, so two walkers that a few edits have
set apart soon meet again, and edit distance turns into Hamming distance between what they read.
A fingerprint keeps ``SLOTS`` of the characters read, at steps drawn uniformly from the walk in a
way that texts of similar length share.  Fingerprints with an equal band of slots are candidates
for near copies and are compared with each other in all slots.
"""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.common import documents, stored
from keelson.llm.components import linked_groups

SLOTS = 128
CHECK_STEPS = 32
#: Texts are walked together until they hold so many characters, which bounds a task's memory.
BLOCK_CHARS = 6_000_000
#: So many fingerprints are compared with each other in one piece.
BLOCK = 4096
_FACTOR = np.uint32(2654435761)


def _sampled_steps() -> dict[int, np.ndarray]:
    """At which steps a slot takes a new character: at step j with chance 1 / (j + 1).

    Whatever a walk's length, each slot then holds a uniformly drawn step of it.
    """
    rng, at = np.random.default_rng(97), defaultdict(list)
    for slot in range(SLOTS):
        step = 0
        while step < 1 << 40:
            at[step].append(slot)
            step = int((step + 1) / (1 - rng.random()))
    return {step: np.array(slots) for step, slots in at.items()}


_STEPS = _sampled_steps()


def fingerprints(texts: list[str]) -> np.ndarray:
    """A row of ``SLOTS`` bytes for each text; an empty text's are all 0."""
    gap = "\0" * (CHECK_STEPS + 4)
    codes = np.frombuffer((gap.join(texts) + gap).encode("utf-32-le", "surrogatepass"), np.uint32) * _FACTOR
    lengths = np.array([len(t) for t in texts], np.int64)
    place = np.concatenate([[0], np.cumsum(lengths + len(gap))[:-1]]) if len(texts) else lengths
    end, rows, step = place + lengths, np.arange(len(texts)), 0
    out = np.zeros((len(texts), SLOTS), np.uint8)
    while len(rows):
        if step % CHECK_STEPS == 0:
            on = place < end
            place, end, rows = place[on], end[on], rows[on]
        slots = _STEPS.get(step)
        if slots is not None and len(rows):
            live = place < end
            at = place[live]
            seen = (codes[at] ^ (codes[at + 1] >> np.uint32(5)) ^ (codes[at + 2] >> np.uint32(9))) * _FACTOR
            out[rows[live][:, None], slots] = ((seen >> np.uint32(24)) | np.uint32(1)).astype(np.uint8)[:, None]
        turn = np.uint32((step * 0x9E3779B1 + 0x7F4A7C15) & 0xFFFFFFFF)
        place = place + (((codes[place] ^ turn) * _FACTOR) >> np.uint32(31))
        step += 1
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The share of equal slots, row by row."""
    return (a == b).mean(axis=1)


def alike(prints: np.ndarray, labels: np.ndarray, least: int) -> np.ndarray:
    """For each row the first row that chains of rows with ``least`` equal slots lead to.

    Rows with one label are connected already.
    """
    first = np.arange(len(prints))
    left, slots, queue = first.copy(), np.ascontiguousarray(prints.T), []
    while len(left):
        if not queue:
            queue, left, slots = [left[0]], left[1:], slots[:, 1:]
        row = queue.pop()
        equal = (slots == prints[row][:, None]).view(np.uint8).sum(axis=0, dtype=np.uint8)
        near = (equal >= least) | (labels[left] == labels[row])
        if near.any():
            first[left[near]] = first[row]
            queue += left[near].tolist()
            left, slots = left[~near], slots[:, ~near]
    return first


def _link_blocks(members: DataFrame, prints: DataFrame, least: int) -> DataFrame:
    """Links (a, b) between the fingerprints of every (family, block), as stars."""

    def match(rows: pa.Table, starts: np.ndarray) -> pa.RecordBatch:
        node, label = rows["node"].to_numpy(), rows["label"].to_numpy()
        slots = np.frombuffer(b"".join(rows["slots"].to_pylist()), np.uint8).reshape(-1, SLOTS)
        first, sizes = np.arange(len(node)), np.diff(starts)
        twos = starts[:-1][sizes == 2]
        near = (slots[twos] == slots[twos + 1]).sum(axis=1) >= least
        first[twos[near] + 1] = twos[near]
        for a, n in zip(starts[:-1][sizes > 2].tolist(), sizes[sizes > 2].tolist()):
            first[a : a + n] = a + alike(slots[a : a + n], label[a : a + n], least)
        new = label != label[first]
        return pa.record_batch([pa.array(node[first[new]]), pa.array(node[new])], names=["a", "b"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[pa.RecordBatch] = []
        for batch in batches:
            rows = pa.Table.from_batches([*rest, batch])
            family, block = rows["family"].to_numpy(), rows["block"].to_numpy()
            starts = np.flatnonzero((family[1:] != family[:-1]) | (block[1:] != block[:-1])) + 1
            if len(starts):
                yield match(rows.slice(0, starts[-1]), np.concatenate([[0], starts]))
                rows = rows.slice(starts[-1])
            rest = rows.to_batches()
        if rest:
            rows = pa.Table.from_batches(rest)
            yield match(rows, np.array([0, len(rows)]))

    rows = members.join(prints.select("node", "slots"), "node").select("family", "block", "node", "label", "slots")
    dealt = rows.repartition("family", "block").sortWithinPartitions("family", "block", "node")
    return dealt.mapInArrow(read, "a long, b long")


def near_copies(prints: DataFrame, least: float = 0.8, block: int = BLOCK) -> DataFrame:
    """(id, copy_of) for rows (id, fingerprint) that are near copies of an earlier one.

    Fingerprints are hexadecimal.  Two are near copies when at least the share ``least`` of their
    slots is equal, and so are all that chains of near copies connect; ``copy_of`` is the smallest
    id of these.  There is one band of slots more than slots may differ, so near copies always
    agree on a whole band.  All distinct fingerprints that share a band are compared.
    """
    equal = math.ceil(round(least * SLOTS, 6))
    bounds = np.linspace(0, SLOTS, min(SLOTS, SLOTS - equal + 1) + 1).astype(int).tolist()
    node = F.xxhash64("fingerprint").alias("node")
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("first"))
    distinct = stored(distinct.select(node, "first", F.unhex("fingerprint").alias("slots")), "distinct-fingerprints")
    cuts = [F.xxhash64(F.lit(a), F.substring("slots", a + 1, z - a)) for a, z in zip(bounds, bounds[1:])]
    bands = distinct.select("node", F.explode(F.array(*cuts)).alias("family"))
    shared = stored(bands.groupBy("family").count().where("count > 1").select("family"), "fingerprint-bands")
    members = stored(bands.join(shared, "family"), "band-members")
    groups = linked_groups(members, lambda rows: _link_blocks(rows, distinct, equal), block)
    named = distinct.select("node", "first").join(groups, "node", "left")
    named = stored(named.withColumn("component", F.coalesce("component", "node")), "fingerprint-groups")
    least_ids = named.groupBy("component").agg(F.min("first").alias("copy_of"))
    copies = named.join(least_ids, "component").select("node", "copy_of")
    return prints.select("id", node).join(copies, "node").where("copy_of < id").groupBy("id").agg(F.min("copy_of").alias("copy_of"))


def _with_successors(docs: DataFrame) -> DataFrame:
    """Deal (id, text) out in id order: (bucket, head, id, text), sorted, null ids last.

    A bucket ends with a copy of the next one's first row, marked ``head``; the last bucket with
    the very first row.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = docs.approxQuantile("id", [i / parts for i in range(1, parts)], 0.001) if parts > 1 else []
    bounds = np.unique(np.array(bounds, np.float64))

    def bucket_of(ids: pa.Array) -> pa.Array:
        numbers = ids.cast(pa.float64(), safe=False).fill_null(np.inf).to_numpy(zero_copy_only=False)
        return pa.array(np.searchsorted(bounds, numbers, "right"), pa.int64())

    rows = docs.withColumn("bucket", F.arrow_udf(bucket_of, "long")("id"))
    order = F.struct(F.col("id").isNull(), "id", F.xxhash64("text"))
    heads = stored(rows.groupBy("bucket").agg(F.min_by(F.struct("id", "text"), order).alias("first")), "bucket-heads")
    used = sorted(r["bucket"] for r in heads.select("bucket").collect())
    before = {bucket: used[i - 1] for i, bucket in enumerate(used)}
    if not used:
        return rows.select("bucket", F.lit(False).alias("head"), "id", "text")
    previous = F.create_map(*[F.lit(x).cast("long") for pair in before.items() for x in pair])
    copies = heads.select(previous[F.col("bucket")].alias("bucket"), F.lit(True).alias("head"), "first.id", "first.text")
    dealt = rows.select("bucket", F.lit(False).alias("head"), "id", "text").union(copies)
    return dealt.repartition(parts, "bucket").sortWithinPartitions(
        "bucket", "head", F.col("id").asc_nulls_last(), F.xxhash64("text")
    )


def compare_with_edits(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprint every text, the next document's text and an edited text made of both.

    The edited text has the last quarter replaced by as many characters from the start of the
    next document in id order; the last document is followed by the first.  Null texts are empty.
    Returns id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next.
    """
    texts = docs.select(
        F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text")
    )

    def compare(rows: list[tuple]) -> pa.RecordBatch:
        pairs = [(a, b[3]) for a, b in zip(rows, rows[1:]) if a[0] == b[0] and not a[1]]
        own = [row[3] for row, _ in pairs]
        following = [text for _, text in pairs]
        edited = [t[: len(t) - len(t) // 4] + n[: len(t) // 4] for t, n in zip(own, following)]
        whole = fingerprints([row[3] for row in rows] + edited)
        at = [i for i, (a, b) in enumerate(zip(rows, rows[1:])) if a[0] == b[0] and not a[1]]
        mine, after, changed = whole[at], whole[[i + 1 for i in at]], whole[len(rows) :]
        return pa.record_batch(
            [
                pa.array([row[2] for row, _ in pairs], pa.int64()),
                pa.array([len(t) for t in own], pa.int64()),
                pa.array([hashlib.sha256(t.encode("utf-8", "surrogatepass")).hexdigest() for t in edited], pa.string()),
                pa.array([x.tobytes().hex() for x in mine], pa.string()),
                pa.array([x.tobytes().hex() for x in changed], pa.string()),
                pa.array(likeness(mine, changed), pa.float64()),
                pa.array(likeness(mine, after), pa.float64()),
            ],
            names=["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
        )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        held = 0
        for batch in batches:
            for at in range(0, len(batch), 100):
                more = list(zip(*(c.to_pylist() for c in batch.slice(at, 100).columns)))
                rows += more
                held += sum(len(row[3]) for row in more)
                if held >= BLOCK_CHARS:
                    yield compare(rows)
                    rows, held = rows[-1:], len(rows[-1][3])
        if len(rows) > 1:
            yield compare(rows)

    kind = (
        "id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"
    )
    return _with_successors(texts).mapInArrow(read, kind)


def fingerprinted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, their likeness to edited and next texts, and near copies."""
    compared = stored(compare_with_edits(documents(spark, folder)), "fingerprints")
    copies = near_copies(compared.where("n_chars > 0").select("id", "fingerprint"))
    return compared.join(copies, "id", "left").withColumnRenamed("id", "doc_id")
