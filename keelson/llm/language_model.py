"""Score texts with a log-bilinear neural language model.

The model predicts a token from the one before it: ``exp(context . target + bias)``, normalised
over its classes.  The most frequent words are a class each and all other words share one, inside
which a word's probability follows its discounted count; what the discount frees belongs to the
one slot of unknown words.  So the probabilities of all known words and the unknown slot sum to 1.

Counts of words and of class pairs cover every training text and are taken by Spark.  Training is
noise-contrastive estimation in numpy: every occurrence of a pair is dealt to one task, tasks train
on all they got, and their parameters are averaged after each round.  With one token of context the
normaliser is a table, computed once by a matrix product.  Counts of rare words, whose number grows
with the corpus, are joined to the texts that use them and never sent out whole.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.common import documents, fold_of, stored

END = b""
SMOOTHING = 0.1
DISCOUNT = 0.7
#: Parameters are averaged in so many parts.
PARTS = 16
#: A task trains on about so many tokens at most.
TRAINER_TOKENS = 20_000_000


def tokens(text: str | None) -> list[bytes]:
    """The words of a text with A-Z in lower case, then the end token."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    words.append(END)
    return words


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows(found: Counter) -> pa.RecordBatch:
        return pa.record_batch(
            [pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())], names=["word", "c"]
        )

    found: Counter = Counter()
    for batch in batches:
        for text in batch.column(0):
            found.update(tokens(text.as_py()))
            if len(found) > 300_000:
                yield rows(found)
                found = Counter()
    yield rows(found)


@dataclass
class Model:
    """Parameters of the classes; class 0 holds all words that have no class of their own."""

    context: np.ndarray
    target: np.ndarray
    bias: np.ndarray
    log_total: np.ndarray | None = None

    def normalise(self) -> None:
        self.log_total = np.empty(len(self.bias), np.float32)
        for at in range(0, len(self.bias), 512):
            scores = self.context[at : at + 512] @ self.target.T + self.bias
            top = scores.max(axis=1)
            self.log_total[at : at + 512] = top + np.log(np.exp(scores - top[:, None]).sum(axis=1))

    def log_probability(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Normalised natural log-probabilities of ``after`` following ``before``."""
        out = np.empty(len(before))
        for at in range(0, len(before), 50_000):
            a, b = before[at : at + 50_000], after[at : at + 50_000]
            scores = np.einsum("ij,ij->i", self.context[a], self.target[b])
            out[at : at + 50_000] = scores + self.bias[b] - self.log_total[a]
        return out

    def packed(self) -> np.ndarray:
        return np.concatenate([self.context.ravel(), self.target.ravel(), self.bias]).astype(np.float32)

    @staticmethod
    def unpacked(flat: np.ndarray, classes: int) -> Model:
        context, target, bias = np.split(flat, [(len(flat) - classes) // 2, len(flat) - classes])
        return Model(context.reshape(classes, -1), target.reshape(classes, -1), bias)


def train_round(model: Model, before: np.ndarray, after: np.ndarray, n: np.ndarray, noise: np.ndarray, seed: int) -> Model:
    """One pass of noise-contrastive estimation over all pairs, each weighted by its count ``n``.

    The noise words of a batch are shared by its pairs, so their scores are one matrix product.
    """
    size, negatives, rate = 2048, 256, 0.15
    rng = np.random.default_rng(seed)
    context, target, bias = model.context.copy(), model.target.copy(), model.bias.copy()
    squares = [np.full(len(bias), 1e-2, np.float32) for _ in range(2)]
    log_noise = np.log(noise * negatives).astype(np.float32)
    order = rng.permutation(len(n))
    heap = np.cumsum(noise)
    for at in range(0, len(order), size):
        pairs = order[at : at + size]
        a, b, weight = before[pairs], after[pairs], n[pairs].astype(np.float32)
        wrong = np.searchsorted(heap, rng.random(negatives)).clip(0, len(noise) - 1)
        seen, fake, real = context[a], target[wrong], target[b]
        own = weight / (1 + np.exp(np.clip(np.einsum("ij,ij->i", seen, real) + bias[b] - log_noise[b], -30, 30)))
        others = -weight[:, None] / (1 + np.exp(-np.clip(seen @ fake.T + bias[wrong] - log_noise[wrong], -30, 30)))
        to_context = own[:, None] * real + others @ fake
        to_target = np.concatenate([own[:, None] * seen, others.T @ seen])
        rows = np.concatenate([b, wrong])
        for table, place, step, past in ((context, a, to_context, squares[0]), (target, rows, to_target, squares[1])):
            total = np.zeros_like(table)
            np.add.at(total, place, step)
            touched = np.unique(place)
            past[touched] += np.square(total[touched]).mean(axis=1)
            table[touched] += rate * total[touched] / np.sqrt(past[touched])[:, None]
    return Model(context, target, bias)


@dataclass
class Vocabulary:
    """Counts of the frequent words, and which of them have a class."""

    counts: dict[bytes, int]
    classes: int

    def __post_init__(self) -> None:
        self.index = {word: i for i, word in enumerate(self.counts)}
        self.count_of = np.fromiter(self.counts.values(), np.float64, len(self.counts))

    def indexes(self, text: str | None) -> tuple[list[bytes], np.ndarray]:
        """The tokens of a text and their ranks, -1 for those outside the vocabulary."""
        words = tokens(text)
        return words, np.fromiter(map(self.index.get, words, repeat(-1)), np.int64, len(words))

    def class_of(self, index: np.ndarray) -> np.ndarray:
        return np.where((index >= 0) & (index < self.classes - 1), index + 1, 0)

    def pairs(self, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Classes of every token and of the one before it; a text begins after an end."""
        own = self.class_of(index)
        return np.concatenate([own[-1:], own[:-1]]), own


def frequent_words(counts: DataFrame, most: int, classes: int) -> Vocabulary:
    """At most ``most`` words, all those whose count reaches a bound found from binned counts."""
    step = F.floor(F.log(F.col("c")) * 50)
    words, bound = 0, 0
    for row in sorted(counts.groupBy(step.alias("bin")).agg(F.count("*").alias("n")).collect(), reverse=True):
        words += row["n"]
        if words > most:
            bound = row["bin"] + 1
            break
    top = counts.where(step >= bound).toArrow()
    order = np.argsort(-top["c"].to_numpy(), kind="stable")
    top = top.take(order)
    return Vocabulary(dict(zip(top["word"].to_pylist(), top["c"].to_pylist())), min(classes, len(top) + 1))


def _count_pairs(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    held = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = held.value
        for batch in batches:
            for at in range(0, len(batch), 3000):
                codes = [np.empty(0, np.int64)]
                for text in batch.column(0).slice(at, 3000):
                    before, after = words.pairs(words.indexes(text.as_py())[1])
                    codes.append(before * words.classes + after)
                found, n = np.unique(np.concatenate(codes), return_counts=True)
                yield pa.record_batch([pa.array(found), pa.array(n, pa.int64())], names=["pair", "n"])

    return texts.mapInArrow(read, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def _mean_parameters(table: pa.Table) -> pa.Table:
    """The mean of what all tasks found for one part of the parameters."""
    total = np.zeros(1, np.float32)
    for values in table["values"]:
        total = total + np.frombuffer(values.as_py(), np.float32)
    return pa.table({"part": table["part"].slice(0, 1), "values": pa.array([(total / len(table)).tobytes()], pa.binary())})


def deal_pairs(pairs: DataFrame, trainers: int) -> DataFrame:
    """Deal the occurrences of every pair (pair, n) out evenly: (trainer, pair, n)."""
    shares = pairs.select("pair", "n", F.least("n", F.lit(trainers)).alias("shares"))
    dealt = shares.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)).alias("i"))
    trainer = F.pmod(F.pmod(F.xxhash64("pair"), F.lit(trainers)) + F.col("i"), F.lit(trainers)).cast("int")
    own = F.floor((F.col("n") - F.col("i") - 1) / F.col("shares")) + 1
    return dealt.select(trainer.alias("trainer"), "pair", own.alias("n"))


def fit_model(texts: DataFrame, vocabulary: Vocabulary, size: int = 24, rounds: int = 3, trainers: int = 12) -> Model:
    """Train on the class pairs of all texts; ``trainers`` tasks, or more for many tokens, train side by side."""
    pairs = stored(_count_pairs(texts, vocabulary), "language-model-pairs")
    classes, rng = vocabulary.classes, np.random.default_rng(11)
    singles = pairs.groupBy((F.col("pair") % classes).alias("class")).agg(F.sum("n").alias("n")).toArrow()
    trainers = max(trainers, -(-sum(singles["n"].to_pylist()) // TRAINER_TOKENS))
    noise = np.full(classes, 0.5)
    noise[singles["class"].to_numpy()] += singles["n"].to_numpy()
    noise /= noise.sum()
    first = [rng.normal(0, 0.1, (classes, size)).astype(np.float32) for _ in range(2)]
    model = Model(*first, np.log(noise).astype(np.float32))
    for turn in range(rounds):
        held = texts.sparkSession.sparkContext.broadcast((model, noise))

        def train(batches: Iterator[pa.RecordBatch], turn: int = turn) -> Iterator[pa.RecordBatch]:
            parts = [(b.column(1).to_numpy(), b.column(2).to_numpy()) for b in batches if len(b)]
            if parts:
                code, n = (np.concatenate(x) for x in zip(*parts))
                start, share = held.value
                seed = 1000 * turn + TaskContext.get().partitionId()
                result = train_round(start, code // classes, code % classes, n, share, seed)
                parts = [part.tobytes() for part in np.array_split(result.packed(), PARTS)]
                yield pa.record_batch([pa.array(range(PARTS), pa.int64()), pa.array(parts, pa.binary())], names=["part", "values"])

        dealt = deal_pairs(pairs, trainers).repartitionById(trainers, "trainer")
        trained = dealt.mapInArrow(train, "part long, values binary")
        sent = trained.groupBy("part").applyInArrow(_mean_parameters, "part long, values binary").toArrow().sort_by("part")
        if len(sent):
            flat = np.concatenate([np.frombuffer(x.as_py(), np.float32) for x in sent["values"]])
            model = Model.unpacked(flat, classes)
    model.normalise()
    return model


def score(
    docs: DataFrame,
    train: Column,
    id_column: str = "doc_id",
    text_column: str = "text",
    classes: int = 4096,
    frequent: int = 200_000,
) -> DataFrame:
    """Score every row with counts and a model learned from the rows that ``train`` selects.

    Returns id, held_out, n_tokens, n_known, train_tokens, base_score (the smoothed frequency of
    each token) and score (the model), both log10.  A null or empty text is its end token alone.
    Rows are scored one by one, so repeated ids are fine; other columns are left out.  Without any
    training row every token is unknown and both scores give it probability 1.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.coalesce(train, F.lit(False)).alias("train"))
    texts = rows.where("train").select("text")
    counts = stored(
        texts.mapInArrow(_count_tokens, "word binary, c long").groupBy("word").agg(F.sum("c").alias("c")), "word-counts"
    )
    total, known = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    vocabulary = frequent_words(counts, frequent, min(classes, known + 1))
    model = fit_model(texts, vocabulary)
    rest_words = known - min(known, vocabulary.classes - 1)
    rest_total = total - int(vocabulary.count_of[: vocabulary.classes - 1].sum())
    unknown = DISCOUNT * rest_words / rest_total if rest_words else 1.0
    base_total = total + SMOOTHING * (known + 1)
    held = docs.sparkSession.sparkContext.broadcast((vocabulary, model))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, model = held.value
        own_class = words.classes - 1
        for batch in batches:
            sums, rare = [], []
            for text in batch.column(1):
                found, index = words.indexes(text.as_py())
                chain = model.log_probability(*words.pairs(index)).sum() / np.log(10)
                frequent_counts = words.count_of[index[index >= 0]]
                shared = words.count_of[index[index >= own_class]]
                chain += np.log10((shared - DISCOUNT) / max(rest_total, 1)).sum()
                base = np.log10((frequent_counts + SMOOTHING) / base_total).sum()
                sums.append((len(found), len(frequent_counts), base, chain))
                rare.append([found[i] for i in np.flatnonzero(index < 0)])
            columns = list(zip(*sums)) or [[]] * 4
            yield pa.record_batch(
                [batch.column(0), pa.array([not x for x in batch.column(2).to_pylist()], pa.bool_())]
                + [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64(), pa.float64()))]
                + [pa.array(rare, pa.list_(pa.binary()))],
                names=["id", "held_out", "n_tokens", "n_frequent", "base", "chain", "rare"],
            )

    id_type = rows.schema["id"].dataType.simpleString()
    kind = f"id {id_type}, held_out boolean, n_tokens long, n_frequent long, base double, chain double, rare array<binary>"
    scored = stored(rows.mapInArrow(read, kind).withColumn("row", F.monotonically_increasing_id()), "frequent-scores")
    uses = scored.select("row", F.explode("rare").alias("word"))
    c = F.coalesce("c", F.lit(0))
    rare_sums = (
        uses.join(counts, "word", "left")
        .groupBy("row")
        .agg(
            F.count("c").alias("n_rare"),
            F.sum(F.log10((c + SMOOTHING) / base_total)).alias("rare_base"),
            F.sum(F.when(c > 0, F.log10((c - DISCOUNT) / max(rest_total, 1))).otherwise(np.log10(unknown).item())).alias("rare_chain"),
        )
    )
    nothing = F.lit(0.0)
    return scored.join(rare_sums, "row", "left").select(
        "id",
        "held_out",
        "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_base", nothing)).alias("base_score"),
        (F.col("chain") + F.coalesce("rare_chain", nothing)).alias("score"),
    )


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probabilities of every document, learned outside the held-out fold."""
    return score(documents(spark, folder), fold_of("doc_id", 10) != 0).withColumnRenamed("id", "doc_id")
