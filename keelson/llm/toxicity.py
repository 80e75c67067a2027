"""Toxicity by a weighted finite-state grammar over clauses.

A lexicon maps words to symbols: insults and threats with a weight, intentions, targets, negations
and verbs of reported speech.  One transducer for each of insult, threat, target, negation and
reported speech reads the symbols of a clause; composed into one (``keelson.llm.transducers``) they
give the clause's weight.  A document is scored by its clauses' weights, never by a word alone.

Insults are learned from labelled rows, threats from what follows an intention there, beside a few
fixed ones.  The last step, from clause weights to a probability, is learned too.  Repeated rows,
ties and very long texts need no special care: each text is read once, by itself.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm import transducers as tr
from keelson.llm.common import documents, fold_of, stored
from keelson.sources.tables import read_table

#: Words of the grammar's fixed symbols, in English, German, French and Spanish.
TARGETS = frozenset(
    "you your he she they this these people du dein ihr euch sie tu toi vous ton ils usted vosotros ellos".split()
)
NEGATIONS = frozenset("not no never nobody isn't aren't don't nicht kein keine nie pas jamais aucun nunca jamás ningún".split())
REPORTS = frozenset(
    "said says called quoted wrote reported claimed sagte nannte schrieb dit appelé écrit dijo llamó escribió".split()
)
INTENTS = frozenset("will shall gonna i'll we'll werde werden vais allons voy vamos".split())
#: Threats known without labels.  Learned ones are named by a leading mark and the word.
THREATS = frozenset("kill hurt destroy burn shoot umbringen töten tuer brûler matar quemar".split())
THREAT_WEIGHT = 2.0
THREAT_MARK = ">"
THREAT_REACH = 3
STEMS = (4, 5)
MEMORY = 300_000

_TOKENS = re.compile(r"[\w'’]+|[.!?;\n]")
_CLAUSE_ENDS = frozenset(".!?;\n")


def _stems(word: str) -> list[str]:
    """Beginnings of a word, marked by a star, that stand for all its endings."""
    return [word[:n] + "*" for n in STEMS if len(word) > n]


_FIXED = {
    word: (symbol, weight)
    for symbol, weight, words in (
        (tr.TARGET, 1.0, TARGETS), (tr.NEGATION, 0.0, NEGATIONS), (tr.REPORT, 0.0, REPORTS), (tr.INTENT, 0.0, INTENTS), (tr.END, 0.0, _CLAUSE_ENDS),
    )
    for word in words
}


class Grammar(dict):
    """Lexicon and transducers; as a dict it maps a word to its symbol and weight, found on first use."""

    read = staticmethod(tr.clause_reader(tr.CLAUSE))

    def __init__(self, learned: dict[str, float]):
        super().__init__()
        self.learned = learned

    def __missing__(self, word: str) -> tuple[int, float] | None:
        insult = max(self.learned.get(form, 0.0) for form in [word, *_stems(word)])
        threat = self.learned.get(THREAT_MARK + word, THREAT_WEIGHT if word in THREATS else 0.0)
        symbol = (tr.INSULT, insult) if insult else (tr.THREAT, threat) if threat else _FIXED.get(word)
        if len(self) >= MEMORY:
            self.clear()
        self[word] = symbol
        return symbol

    def clause_weights(self, text: str | None) -> list[float]:
        """The weight of every clause that has any."""
        words = _TOKENS.findall((text or "").lower())
        if not any(symbol and symbol[0] in (tr.INSULT, tr.THREAT) for symbol in map(self.__getitem__, set(words))):
            return []
        marks = [(at, *symbol) for at, symbol in enumerate(map(self.__getitem__, words)) if symbol]
        return self.read([*marks, (len(words), tr.END, 0.0)])


def _intended(words: list[str]) -> set[str]:
    """Words that closely follow an intention in the same clause, marked as threats."""
    found = set()
    for at, word in enumerate(words):
        if word in INTENTS:
            for following in words[at + 1 : at + 1 + THREAT_REACH]:
                if following in _CLAUSE_ENDS:
                    break
                if following not in _FIXED:
                    found.add(THREAT_MARK + following)
    return found


def _features(weights: list[float]) -> tuple[float, float]:
    return math.log1p(sum(weights)), math.log1p(max(weights, default=0.0))


def _word_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every distinct word, stem and intended word of a text, with its label."""
    for batch in batches:
        words, labels = [], []
        for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            tokens = _TOKENS.findall((text or "").lower())
            found = set(tokens) - _CLAUSE_ENDS
            found |= {stem for word in found for stem in _stems(word)} | _intended(tokens)
            words += found
            labels += [toxic] * len(found)
        yield pa.record_batch([pa.array(words, pa.string()), pa.array(labels, pa.int64())], names=["word", "toxic"])


def learn_insults(labelled: DataFrame, least_weight: float = 1.5) -> dict[str, float]:
    """Words, stems and threats that toxic texts have much more often, with a cautious log-odds weight.

    The weight is the lower end of the log-odds' confidence interval; a word must be in half a
    percent of the toxic texts and in three at least, so there are at most 200 times as many as
    such a text has on average.
    """
    classes = {r["toxic"]: r["n"] for r in labelled.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    toxic, clean = classes.get(1, 0), classes.get(0, 0)
    counted = labelled.mapInArrow(_word_rows, "word string, toxic long").groupBy("word").agg(
        F.sum("toxic").alias("yes"), F.sum(1 - F.col("toxic")).alias("no")
    )
    odds = F.log((F.col("yes") + 0.5) / (toxic + 1.0)) - F.log((F.col("no") + 0.5) / (clean + 1.0))
    weight = odds - 1.64 * F.sqrt(1 / (F.col("yes") + 0.5) + 1 / (F.col("no") + 0.5))
    rows = (
        counted.where(F.col("yes") >= max(3, toxic / 200))
        .withColumn("weight", weight)
        .where(F.col("weight") >= least_weight)
        .select("word", "weight")
    )
    return {r["word"]: r["weight"] for r in rows.collect()}


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.05) -> np.ndarray:
    """Coefficients, the last being the constant, by Newton steps with a small ridge penalty."""
    x = np.column_stack([x, np.ones(len(x))])
    ridge = np.diag([penalty] * (x.shape[1] - 1) + [1e-6])
    beta = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ beta)
        beta += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return beta


def score(docs: DataFrame, insults: dict[str, float], beta: np.ndarray | None, text_column: str = "text") -> DataFrame:
    """Add a struct column ``toxicity``: score, clauses (how many have weight) and the two features.

    Null and empty texts have no clause and get the score of a text without any match.  An input
    column named ``toxicity`` is replaced.
    """
    held = docs.sparkSession.sparkContext.broadcast(insults)
    constants = [0.0, 0.0, 0.0] if beta is None else beta.tolist()

    def read(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        grammar = Grammar(held.value)
        for column in columns:
            weights = [grammar.clause_weights(text.as_py()) for text in column]
            x = np.array([_features(w) for w in weights]).reshape(-1, 2)
            scores = 1 / (1 + np.exp(-np.clip(x @ constants[:2] + constants[2], -30, 30)))
            yield pa.StructArray.from_arrays(
                [pa.array(scores), pa.array([len(w) for w in weights], pa.int64()), pa.array(x[:, 0]), pa.array(x[:, 1])],
                names=["score", "clauses", "total", "heaviest"],
            )

    kind = "score double, clauses long, total double, heaviest double"
    return docs.withColumn("toxicity", F.arrow_udf(read, kind, F.ArrowUDFType.SCALAR_ITER)(F.col(text_column)))


def fit(
    docs: DataFrame, labels: DataFrame, fit_rows: int = 20_000, id_column: str = "doc_id", text_column: str = "text"
) -> tuple[dict[str, float], np.ndarray]:
    """Learn from at most ``fit_rows`` labelled rows, chosen by a hash of their ids.

    Two thirds teach the words; the rest, unseen by them, teaches the step to a probability.
    Without usable labels there are no words, and every text gets the same score of 0.27.
    """
    place = F.xxhash64(F.col(id_column), F.lit(5))
    chosen = (
        labels.where(F.col("toxic").isin(0, 1) & F.col(id_column).isNotNull())
        .select(F.col(id_column).alias("_id"), F.col("toxic").cast("long").alias("toxic"), place.alias("place"))
        .orderBy("place", "toxic")
        .limit(fit_rows)
    )
    texts = docs.select(F.col(id_column).alias("_doc"), F.col(text_column).alias("text"))
    labelled = stored(
        texts.join(F.broadcast(chosen), F.col("_doc") == F.col("_id")).select("text", "toxic", F.pmod("place", F.lit(3)).alias("part")),
        "toxicity-labelled",
    )
    insults = learn_insults(labelled.where("part > 0").select("text", "toxic"))
    rest = score(labelled.where("part = 0"), insults, None).select("toxic", "toxicity.total", "toxicity.heaviest").toArrow()
    if not len(rest):
        return insults, np.array([0.0, 0.0, -1.0])
    x = np.column_stack([rest["total"].to_numpy(), rest["heaviest"].to_numpy()])
    return insults, fit_logistic(x, rest["toxic"].to_numpy().astype(float))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned outside the held-out fold."""
    docs = documents(spark, folder).select("doc_id", (fold_of("doc_id", 5) == 0).alias("held_out"), "text")
    labels = read_table(spark, folder, "labels").where(fold_of("doc_id", 5) != 0)
    insults, beta = fit(docs.where("not held_out"), labels)
    scored = score(docs, insults, beta)
    value = F.col("toxicity.score")
    return scored.select(
        "doc_id", "held_out", value.alias("score"), (value >= 0.5).cast("int").alias("predicted"), "toxicity.clauses"
    )
