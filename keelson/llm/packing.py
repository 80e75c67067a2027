"""Pack tokenised documents into training sequences of a fixed length.

Every partition packs online in bounded space.  Full-length cuts of a document leave at once as
sequences of their own; what remains of it goes to the open window with the least room that
still fits (best fit).  When none fits, the fullest window is topped up with the head of the
piece and emitted; a gap of a few tokens is left as padding rather than cut for.  At the end a
partition merges its open windows into full sequences and one rest, and the rests of all
partitions are merged whole with each other.
"""

from __future__ import annotations

import base64
import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.common import documents, stored

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: How the byte-level vocabulary splits a text before it merges bytes, and its special token.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
END_OF_DOCUMENT = b"\0\0\0\0"
ID_BYTES = 4

_PIECES = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("ids_crc32", pa.int64()),
        ("doc_tokens", pa.int64()),
        ("sequence_id", pa.int64()),
        ("offset", pa.int64()),
        ("rest", pa.bool_()),
    ]
)
_PIECES_SQL = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
    "offset long, rest boolean"
)


class TokenEncoder:
    """Token ids of texts as little-endian unsigned 32-bit numbers, from a file of byte-pair ranks.

    The end-of-text token is recognised inside a text, as the tokenizer's own library does.
    """

    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding(
            os.path.basename(path),
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={END_OF_TEXT: len(ranks)},
        )

    def encode(self, text: str) -> bytes:
        return self.encoding.encode_to_numpy(text, allowed_special={END_OF_TEXT}).astype("<u4").tobytes()


class Packer:
    """Best-fit packing of token strings into windows, at most ``windows`` of them open."""

    def __init__(self, length: int, windows: int, gap: int, first_id: int):
        self.length, self.windows, self.gap = length, windows, gap
        self.next_id = first_id
        self.opened = 0
        self.open: list[tuple[int, int]] = []  # (room, key), sorted
        self.held: dict[int, list[tuple]] = {}
        self.rows: list[tuple] = []

    def _emit(self, pieces: list[tuple], rest: bool = False) -> None:
        offset = 0
        for doc_id, start, ids, doc_tokens in pieces:
            n = len(ids) // ID_BYTES
            self.rows.append((doc_id, start, n, zlib.crc32(ids), doc_tokens, self.next_id, offset, rest))
            offset += n
        self.next_id += 1

    def add(self, doc_id: int | None, ids: bytes) -> None:
        total, step = len(ids) // ID_BYTES, self.length * ID_BYTES
        full = len(ids) // step * step
        for at in range(0, full, step):
            self._emit([(doc_id, at // ID_BYTES, ids[at : at + step], total)])
        if full < len(ids):
            self._place((doc_id, full // ID_BYTES, ids[full:], total))

    def _place(self, piece: tuple) -> None:
        doc_id, start, ids, total = piece
        need = len(ids) // ID_BYTES
        at = bisect_left(self.open, (need, -1))
        if at == len(self.open) and len(self.open) >= self.windows:
            room, key = self.open.pop(0)
            pieces = self.held.pop(key)
            if room > self.gap:
                cut = room * ID_BYTES
                pieces.append((doc_id, start, ids[:cut], total))
                start, ids, need = start + room, ids[cut:], need - room
            self._emit(pieces)
            at = bisect_left(self.open, (need, -1))
        if at < len(self.open):
            room, key = self.open.pop(at)
        else:
            room, key = self.length, self.opened
            self.opened += 1
            self.held[key] = []
        self.held[key].append((doc_id, start, ids, total))
        if room == need:
            self._emit(self.held.pop(key))
        else:
            insort(self.open, (room - need, key))

    def finish(self) -> None:
        """Pour the open windows into full sequences; the last, unfilled one is the rest."""
        sequence, room = [], self.length
        for _, key in self.open:
            for doc_id, start, ids, total in self.held[key]:
                while ids:
                    part = ids[: room * ID_BYTES]
                    sequence.append((doc_id, start, part, total))
                    n = len(part) // ID_BYTES
                    ids, start, room = ids[len(part) :], start + n, room - n
                    if not room:
                        self._emit(sequence)
                        sequence, room = [], self.length
        if sequence:
            self._emit(sequence, rest=True)
        self.open, self.held = [], {}

    def take_rows(self) -> pa.RecordBatch:
        rows, self.rows = self.rows, []
        columns = list(zip(*rows)) or [[] for _ in _PIECES]
        return pa.record_batch([pa.array(c, t.type) for c, t in zip(columns, _PIECES)], schema=_PIECES)


def _merge_rests(rests: pa.Table, length: int) -> pa.Table:
    """Place whole rests together, the longest first, each where the least room still fits."""
    moves, rooms = [], []
    for used, sequence in sorted(zip(rests["used"].to_pylist(), rests["sequence_id"].to_pylist()), reverse=True):
        at = bisect_left(rooms, (used, -1))
        room, target = rooms.pop(at) if at < len(rooms) else (length, sequence)
        moves.append((sequence, target, length - room))
        if room > used:
            insort(rooms, (room - used, target))
    return pa.table(
        [pa.array(c, pa.int64()) for c in zip(*moves)], names=["sequence_id", "target", "shift"]
    )


def pack(
    docs: DataFrame,
    ranks_path: str,
    length: int = 1024,
    windows: int = 64,
    gap: int = 8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cut and pack all documents; one row per piece, as in the returned columns.

    A document is its token ids and one id 0 as its end; a null or empty text is that end alone.
    ``start`` counts the ids of the document before the piece and ``offset`` those of the
    sequence.  Repeated rows and ids are packed as often as they occur, null ids stay null, other
    input columns are left out, and an empty table gives no piece.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TokenEncoder(ranks_path)
        packer = Packer(length, windows, gap, TaskContext.get().partitionId() << 36)
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                packer.add(doc_id.as_py(), encoder.encode(text.as_py() or "") + END_OF_DOCUMENT)
            yield packer.take_rows()
        packer.finish()
        yield packer.take_rows()

    source = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    pieces = stored(source.mapInArrow(pack_partition, _PIECES_SQL), "packed-pieces")
    rests = pieces.where("rest").groupBy("sequence_id").agg(F.sum("length").alias("used"))
    groups = rests.withColumn("bundle", F.shiftright("sequence_id", 36 + 12))
    moves = groups.groupBy("bundle").applyInArrow(
        lambda table: _merge_rests(table, length), "sequence_id long, target long, shift long"
    )
    moved = (
        pieces.where("rest")
        .join(moves, "sequence_id")
        .withColumns({"sequence_id": F.col("target"), "offset": F.col("offset") + F.col("shift")})
        .select(pieces.columns)
    )
    return pieces.where("not rest").unionByName(moved).drop("rest")


def packed_documents(spark: SparkSession, folder: str, ranks_path: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    return pack(documents(spark, folder), path)
