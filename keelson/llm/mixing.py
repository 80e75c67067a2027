"""Mix sources to target token shares by entropy balancing.

Each source has a target number of words.  Among all document rates between 0 and ``most`` that
reach every target, the chosen ones stay closest to 1 in (bounded) entropy.  Their form is an
exponential tilt, ``rate = most / (1 + (most - 1) * exp(-lambda * leaning))``, with one
multiplier per source; Newton iterations on the convex dual find the multipliers from
distributed sums over a histogram of document sizes.  Rates become whole copies: every document
gets the whole part, and the fraction is settled by a hash of its id against a per-source
threshold that brings the words taken to the target.

Everything is DataFrame expressions, and what a document gets is a function of its own columns
and a small table with a row per source, so texts are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.llm.common import WORD_PATTERN, documents, lookup, stored
from keelson.operators.keys import consecutive_ids

BINS = 4096
#: So many documents of a source are chosen by size, to close the gap that the threshold leaves.
LAST = 4
#: Tasks for tables with a row per source, which need no more however many tasks read the documents.
FEW = 8
_SIZE, _SOURCE, _LIMITS = "_mix_size", "_mix_source", "_mix_limits"


def target_words(sources: DataFrame, weights: int, most: float) -> DataFrame:
    """Add ``target`` to a table of (source, words): weights 1, 2, ... repeat in source order.

    A target stops at ``most`` times the source's words; the excess is shared again by weight.
    """
    ranked = consecutive_ids(sources, [F.col(_SOURCE).asc_nulls_last()], "rank")
    ranked = stored(ranked.withColumn("weight", (F.col("rank") - 1) % weights + 1), "mix-sources")
    limit, share = F.col("words") * F.lit(most), 0.0
    while True:
        stopped = limit <= F.lit(share) * F.col("weight")
        total, held, weight = ranked.agg(
            F.sum("words"), F.sum(F.when(stopped, limit)), F.sum(F.when(~stopped, F.col("weight")))
        ).first()
        new_share = ((total or 0) - (held or 0.0)) / weight if weight else share
        if new_share <= share * (1 + 1e-12):
            return ranked.withColumn("target", F.least(limit, F.lit(share) * F.col("weight")))
        share = new_share


def _rate(multiplier: Column, leaning: Column, most: float) -> Column:
    return F.lit(most) / (1 + (most - 1) * F.exp(-multiplier * leaning))


def _leaning(size: Column, mean: Column, tilt: float) -> Column:
    """How strongly a document follows its source's multiplier; 1 for one of mean size."""
    return F.pow(F.greatest(size, F.lit(1)) / F.greatest(mean, F.lit(1.0)), F.lit(tilt))


def solve_multipliers(histogram: DataFrame, sources: DataFrame, most: float, tilt: float) -> DataFrame:
    """The dual's multiplier of every source, by Newton steps kept inside a shrinking bracket."""
    state = sources.withColumns({"multiplier": F.lit(0.0), "low": F.lit(-80.0), "high": F.lit(80.0)})
    weight = F.col("n") * F.col("size")
    leaning = _leaning(F.col("size"), F.col("mean"), tilt)
    rate = _rate(F.col("multiplier"), leaning, most)
    for _ in range(60):
        sums = histogram.join(lookup(state.select("rank", "mean", "multiplier")), "rank").groupBy("rank").agg(
            F.sum(weight * rate).alias("reached"),
            F.sum(weight * leaning * rate * (1 - rate / most)).alias("slope"),
        ).coalesce(FEW)
        over = F.col("reached") > F.col("target")
        low = F.when(over, F.col("low")).otherwise(F.col("multiplier"))
        high = F.when(over, F.col("multiplier")).otherwise(F.col("high"))
        newton = F.col("multiplier") - F.try_divide(F.col("reached") - F.col("target"), F.col("slope"))
        inside = (newton > low) & (newton < high)
        done = F.abs(F.col("reached") - F.col("target")) <= 1e-6 * F.col("target") + 1e-6
        state = stored(
            state.drop("open")
            .join(lookup(sums, within=sources), "rank")
            .select(
                *sources.columns,
                # Sums of fractions depend on their order in the last digits, which reruns must not see.
                F.round(F.when(done, F.col("multiplier")).when(inside, newton).otherwise((low + high) / 2), 9).alias("multiplier"),
                F.when(done, F.col("low")).otherwise(low).alias("low"),
                F.when(done, F.col("high")).otherwise(high).alias("high"),
                (~done & (high - low > 1e-9)).alias("open"),
            ),
            "mix-multipliers",
        )
        if state.where("open").isEmpty():
            break
    return state.drop("low", "high", "open")


def _uniform(*columns: Column) -> Column:
    """A number in [0, 1) that depends on the columns alone."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(1 << 53))


def mix(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    weights: int = 3,
    most: float = 3.0,
    tilt: float = 0.25,
) -> DataFrame:
    """Add a struct column ``mix``: size, source_size, target, rate and copies of every row.

    ``size`` is the number of words; a null text has none.  A null source is a source of its own,
    after all others.  ``tilt`` says how much more long documents lean than short ones: 0 gives
    all documents of a source one rate.  Rows without words get copies like the others but take
    nothing; rows with one id get equal copies; an input column named ``mix`` is replaced; an
    empty table stays empty.
    """
    size = F.coalesce(F.regexp_count(F.col(text_column), F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
    chance = _uniform(F.col(id_column), F.lit(41))
    sizes = stored(
        docs.select(F.col(source_column).cast("string").alias(_SOURCE), size.alias("size"), chance.alias("chance")),
        "mix-sizes",
    )
    sources = target_words(
        sizes.groupBy(_SOURCE).agg(F.sum("size").alias("words"), F.avg("size").alias("mean")), weights, most
    )
    sources = stored(sources, "mix-targets")
    ranked = sizes.join(lookup(sources.select(F.col(_SOURCE).alias("_s"), "rank")), F.col(_SOURCE).eqNullSafe(F.col("_s")))
    ranked = ranked.select("rank", "size", "chance")
    histogram = stored(ranked.groupBy("rank", "size").agg(F.count("*").alias("n")), "mix-histogram")
    solved = solve_multipliers(histogram, sources, most, tilt)

    rate = _rate(F.col("multiplier"), _leaning(F.col("size"), F.col("mean"), tilt), most)
    part = rate - F.floor(rate)
    place = F.col("chance") / (F.col("chance") + part)
    placed = ranked.join(lookup(solved), "rank").select("rank", "size", "chance", rate.alias("rate"), place.alias("place"))
    limits = solved.join(_thresholds(placed, solved, most), "rank", "left").select(
        F.col(_SOURCE).alias("_mix_key"),
        F.struct("words", "target", "mean", "multiplier", "last", F.coalesce("threshold", F.lit(0.0)).alias("threshold")).alias(_LIMITS),
    )
    limits = stored(limits, "mix-limits")
    full = docs.drop("mix").withColumns({_SIZE: size, _SOURCE: F.col(source_column).cast("string")})
    limit = lambda name: F.col(f"{_LIMITS}.{name}")
    own_rate = _rate(limit("multiplier"), _leaning(F.col(_SIZE), limit("mean"), tilt), most)
    own_place = chance / (chance + own_rate - F.floor(own_rate))
    one_more = (own_place < limit("threshold")) | F.coalesce(F.array_contains(limit("last"), chance), F.lit(False))
    copies = F.floor(own_rate) + one_more.cast("long")
    return full.join(lookup(limits), F.col(_SOURCE).eqNullSafe(F.col("_mix_key"))).select(
        *[F.col(f"`{c}`") for c in docs.columns if c != "mix"],
        F.struct(
            F.col(_SIZE).alias("size"),
            limit("words").alias("source_size"),
            limit("target").alias("target"),
            own_rate.alias("rate"),
            F.least(copies, F.lit(int(most))).cast("long").alias("copies"),
        ).alias("mix"),
    )


def _thresholds(placed: DataFrame, sources: DataFrame, most: float) -> DataFrame:
    """Per source, the place below which documents get one copy more, so that words meet the target.

    Found in two histograms of ``BINS`` bins, the second inside the bin where the first crosses.
    What is then still missing goes to the largest documents that still fit; ``last`` has their chances.
    """
    whole = placed.groupBy("rank").agg(F.sum(F.col("size") * F.floor("rate")).alias("sure"))
    need = sources.join(whole, "rank").select("rank", (F.col("target") - F.col("sure")).alias("need"), F.lit(0.0).alias("start"))
    width = 1.0
    for _ in range(2):
        width /= BINS
        inside = placed.join(lookup(stored(need, "mix-need")), "rank")
        bin_of = F.floor((F.col("place") - F.col("start")) / F.lit(width))
        sums = (
            inside.select("rank", "size", "need", "start", bin_of.alias("bin"))
            .where(F.col("bin").between(0, BINS - 1))
            .groupBy("rank", "need", "start", "bin")
            .agg(F.sum("size").alias("words"))
        )
        before = F.sum("words").over(Window.partitionBy("rank").orderBy("bin")) - F.col("words")
        need = (
            sums.withColumn("before", before)
            .where(F.col("before") <= F.col("need"))
            .groupBy("rank")
            .agg(F.max_by(F.struct("start", "bin", "need", "before", "words"), "bin").alias("at"))
            .select(
                "rank",
                (F.col("at.need") - F.col("at.before")).alias("need"),
                (F.col("at.start") + F.col("at.bin") * width).alias("start"),
                F.col("at.words").alias("words"),
            )
            .coalesce(FEW)
        )
    found = need.select("rank", "need", F.col("start").alias("threshold"), F.array().cast("array<double>").alias("last"))
    fits = (F.col("size") > 0) & (F.col("size") <= F.col("need"))
    for _ in range(LAST):
        found = stored(found, "mix-thresholds")
        free = (F.col("place") >= F.col("threshold")) & ~F.array_contains("last", F.col("chance"))
        closest = (
            placed.join(lookup(found), "rank")
            .where(free & fits & (F.floor("rate") + 1 <= most))
            .groupBy("rank")
            .agg(F.max(F.struct("size", "chance")).alias("one"))
            .coalesce(FEW)
        )
        found = found.join(lookup(closest, within=found), "rank", "left").select(
            "rank",
            (F.col("need") - F.coalesce("one.size", F.lit(0))).alias("need"),
            "threshold",
            F.when(F.col("one").isNull(), F.col("last")).otherwise(F.array_append("last", F.col("one.chance"))).alias("last"),
        )
    return found.select("rank", "threshold", "last")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix takes, with its source's size and target."""
    mixed = mix(documents(spark, folder))
    return mixed.select(
        "doc_id",
        "mix.size",
        "mix.source_size",
        "mix.target",
        (F.col("mix.size") * F.col("mix.copies")).alias("taken"),
        "mix.rate",
        "mix.copies",
    )
