"""Language identification by n-gram filters whose cells are bit masks of languages.

Training counts the character n-grams of every labelled text.  An n-gram belongs to a language
when it makes up a least share of that language's n-grams and is not much rarer there than in
the language that uses it most.  One bit-sliced Bloom filter holds all languages: every cell is
a mask with a bit per language, and the masks of an n-gram's cells combined by AND name all
languages that contain it.  A text's language is the one with the most hits, after taking off
the hits that the filter's fill would give by chance.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.llm.common import documents, fold_of, stored
from keelson.llm.words import mix, text_blocks

UNDETERMINED = "und"
GRAM = 4
HASHES = 3
#: Texts are taken apart in blocks of so many bytes; a block needs about a hundred times that for its n-grams.
BLOCK_BYTES = 1 << 19
_letters: list[np.ndarray] = []


def _letter_table() -> np.ndarray:
    if not _letters:
        _letters.append(np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1))
    return _letters[0]


def text_grams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all n-grams, the text of each, and whether each text has a letter.

    Letters count in lower case and everything else as one kind of gap; an n-gram has at most one
    gap in a row and starts with a letter or a gap before one.  Every text has a gap on both sides, so
    its n-grams do not depend on the texts around it.
    """
    low = [" " + (text or "").lower() + " " * GRAM for text in texts]
    points = np.frombuffer("".join(low).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    letters = _letter_table()[points]
    owner = np.repeat(np.arange(len(low)), [len(x) for x in low])
    has_letter = np.zeros(len(low), dtype=bool)
    has_letter[owner[letters]] = True
    keep = letters.copy()
    keep[1:] |= letters[:-1]
    keep[:-1] |= letters[1:]
    points, owner = np.where(letters, points, 0)[keep].astype(np.uint64), owner[keep]
    count = len(points) - GRAM + 1
    if count <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64), has_letter
    codes = points[:count].copy()
    for k in range(1, GRAM):
        codes *= np.uint64(0x100000001B3)
        codes += points[k : k + count]
    same = owner[:count] == owner[GRAM - 1 :]
    return mix(codes[same]), owner[:count][same], has_letter


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_blocks(batches, "text", BLOCK_BYTES):
        langs = np.array(part.column(1).to_pylist(), dtype=object)
        grams, owner, _ = text_grams(part.column(0).to_pylist())
        for lang in sorted(set(langs)):
            found, counts = np.unique(grams[(langs == lang)[owner]], return_counts=True)
            yield pa.record_batch(
                [pa.array([lang] * len(found), pa.string()), pa.array(found.view(np.int64)), pa.array(counts, pa.int64())],
                names=["lang", "gram", "n"],
            )


class LanguageFilter:
    """The bit-sliced Bloom filter of all languages."""

    def __init__(self, languages: list[str], grams: np.ndarray, language_of: np.ndarray):
        self.languages = languages
        self.slices = max(1, -(-len(languages) // 64))
        self.cells = 1 << max(10, int(np.ceil(np.log2(max(1, len(grams)) * 8))))
        self.table = np.zeros((self.slices, self.cells), dtype=np.uint64)
        bits = np.uint64(1) << (language_of % 64).astype(np.uint64)
        for places in self._places(grams):
            np.bitwise_or.at(self.table, (language_of // 64, places), bits)
        fill = [((self.table[i // 64] >> np.uint64(i % 64)) & np.uint64(1)).mean() for i in range(len(languages))]
        self.by_chance = np.minimum(np.array(fill) ** HASHES, 0.99)

    def _places(self, grams: np.ndarray) -> Iterator[np.ndarray]:
        step = (grams >> np.uint64(32)) | np.uint64(1)
        for k in range(HASHES):
            yield ((grams + step * np.uint64(k)) & np.uint64(self.cells - 1)).astype(np.int64)

    def hits(self, grams: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
        """Corrected hits of every text (row) in every language (column)."""
        out = np.zeros((texts, len(self.languages)))
        total = np.bincount(owner, minlength=texts)
        for part in range(self.slices):
            masks = np.full(len(grams), ~np.uint64(0))
            for places in self._places(grams):
                masks &= self.table[part][places]
            for i in range(part * 64, min(len(self.languages), part * 64 + 64)):
                bit = (masks >> np.uint64(i % 64)) & np.uint64(1)
                out[:, i] = np.bincount(owner, weights=bit, minlength=texts)
        return np.maximum(0, (out - total[:, None] * self.by_chance) / (1 - self.by_chance))


def fit(
    docs: DataFrame,
    text_column: str = "text",
    lang_column: str = "lang",
    least_share: float = 2e-5,
    least_ratio: float = 0.2,
) -> LanguageFilter:
    """Learn from all rows with a text and a language.

    At most ``1 / least_share`` n-grams of a language can reach the share, which bounds the filter.
    """
    labelled = docs.select(F.col(text_column).alias("text"), F.col(lang_column).cast("string").alias("lang"))
    counted = labelled.where("text is not null and lang is not null").mapInArrow(
        _count_grams, "lang string, gram long, n long"
    )
    counts = stored(counted.groupBy("lang", "gram").agg(F.sum("n").alias("n")), "language-grams")
    totals = {r["lang"]: r["n"] for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    languages = sorted(totals, key=lambda lang: (-totals[lang], lang))
    if not languages:
        return LanguageFilter([], np.empty(0, np.uint64), np.empty(0, np.int64))
    total = F.create_map(*[x for lang in languages for x in (F.lit(lang), F.lit(float(totals[lang])))])
    shares = counts.withColumn("share", F.col("n") / total[F.col("lang")]).where(F.col("share") >= least_share)
    most = F.max("share").over(Window.partitionBy("gram"))
    chosen = shares.withColumn("most", most).where(F.col("share") >= F.col("most") * least_ratio)
    rows = chosen.select("gram", "lang").toArrow()
    index = {lang: i for i, lang in enumerate(languages)}
    return LanguageFilter(
        languages,
        rows["gram"].to_numpy().view(np.uint64),
        np.fromiter((index[x] for x in rows["lang"].to_pylist()), np.int64, len(rows)),
    )


def identify(docs: DataFrame, model: LanguageFilter, text_column: str = "text") -> DataFrame:
    """Add a struct column ``language``: lang, score, known and grams of every row.

    ``score`` is the winner's part of all languages' hits, ``known`` the share of the text's
    n-grams that the winner contains, ``grams`` their number.  A null text or one without letters is ``und`` with score 0;
    a text with letters but no known n-gram gets the most common language with score 0.  An input
    column named ``language`` is replaced.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = held.value
        for column in texts:
            whole = pa.record_batch([column], names=["text"])
            langs, scores, known, counts = [], [], [], []
            for block in text_blocks([whole], "text", BLOCK_BYTES):
                part = block.column(0).to_pylist()
                grams, owner, has_letter = text_grams(part)
                has_letter = has_letter & bool(model.languages)
                hits = model.hits(grams, owner, len(part)) if model.languages else np.zeros((len(part), 1))
                best, most = hits.argmax(axis=1), hits.max(axis=1)
                langs += [model.languages[i] if ok else UNDETERMINED for i, ok in zip(best, has_letter)]
                scores.append(most / np.maximum(hits.sum(axis=1), 1e-9) * has_letter)
                counts.append(np.bincount(owner, minlength=len(part)))
                known.append(most / np.maximum(counts[-1], 1) * has_letter)
            values = [pa.array(langs, pa.string())]
            values += [pa.array(np.clip(np.concatenate(x or [np.empty(0)]), 0, 1)) for x in (scores, known)]
            values.append(pa.array(np.concatenate(counts or [np.empty(0)]), pa.int64()))
            yield pa.StructArray.from_arrays(values, names=["lang", "score", "known", "grams"])

    predicted = F.arrow_udf(predict, "lang string, score double, known double, grams long", F.ArrowUDFType.SCALAR_ITER)
    return docs.withColumn("language", predicted(F.col(text_column)))


def documents_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from those outside the held-out fold."""
    docs = documents(spark, folder).withColumn("held_out", fold_of("doc_id", 4) == 2)
    found = identify(docs.select("doc_id", "held_out", "text"), fit(docs.where("not held_out")))
    return found.select(
        "doc_id", "held_out", F.col("language.lang").alias("lang_pred"), "language.score", "language.known"
    )
