"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

A source whose target is 1.6 times its word count contributes one full copy of every document, plus
a sample for the remainder. Each document has an inclusion probability and is ranked by the odds of
a uniform random draw divided by the odds of that probability. The sample is a prefix of that
ranking, sized in words, so a source misses its target by at most half a document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    row_number,
    shiftrightunsigned,
    struct,
    substring,
    try_divide,
    when,
    xxhash64,
)

from tallyway.llm.frames import (
    materialise_result,
    pack_passthrough_columns,
    unpack_passthrough_columns,
    workspace,
)
from tallyway.llm.words import WORD_PATTERN
from tallyway.operators.joins import join_null_safe, salted_join
from tallyway.operators.ranking import with_cumulative_weights

OUTPUT_COLUMNS = ("size", "source_size", "target", "inclusion", "copies", "taken")

# Split each source's ranks into this many range buckets, so no task sorts an entire source.
NUM_SLICES = 4096


def count_words(docs: DataFrame) -> DataFrame:
    """Materialise each row's `doc_id`, `source` and word count `size`, which is 0 for null text."""
    word_count = regexp_count(col("text").cast("string"), lit(WORD_PATTERN))
    size = coalesce(word_count, lit(0)).cast("long")
    return materialise_result(
        docs.select("doc_id", col("source").cast("string"), size.alias("size"))
    )


def assign_cyclic_weights(sizes: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `cycle`, in code point order, nulls last."""
    sources = materialise_result(sizes.select("source").distinct())
    prefix_bucket = coalesce(concat(lit("0"), substring("source", 1, 4)), lit("1"))
    ranked = with_cumulative_weights(sources, [], prefix_bucket, ["source"], lit(1))
    cycle_idx = (col("weight_before") % len(cycle)).cast("int")
    return ranked.select(
        "source", lit(list(map(float, cycle)))[cycle_idx].alias("weight")
    )


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, volume: float, max_copies: int
) -> DataFrame:
    """Return `source_size` and `target` per `source`, for a budget of `volume` times all words.

    The budget is allocated by weight, with each target capped at `max_copies` times its source's
    size. Any excess is redistributed until no cap is exceeded. A source without a positive weight
    gets a target of 0.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = materialise_result(join_null_safe(totals, weights, ["source"], "left"))
    weight = greatest("weight", lit(0.0))
    cap = col("source_size") * float(max_copies)

    # Water-filling: the words per unit of weight can only increase as more sources are capped.
    words_per_weight = 0.0
    while True:
        is_capped = cap <= weight * words_per_weight
        remaining_words, uncapped_weight = sources.agg(
            F.sum("source_size") * volume - F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if not uncapped_weight or remaining_words / uncapped_weight <= words_per_weight:
            break
        words_per_weight = remaining_words / uncapped_weight
    return sources.select(
        "source", "source_size", least(cap, weight * words_per_weight).alias("target")
    )


def sample_mix(
    sizes: DataFrame, targets: DataFrame, seed: int = 0, exponent: float = 1
) -> DataFrame:
    """Add source totals and sampling results to the output of `count_words`.

    `inclusion` is the probability that a document is sampled on top of its guaranteed copies. It is
    proportional to size to the power `exponent`, capped at 1. `copies` is how often the document
    appears in the mix, and `taken` is the number of words it contributes. The result is
    deterministic for the same rows and seed.

    Null sources and ids are treated as ordinary values. A document without words gets only its
    guaranteed copies. Ties are broken by id and size, and duplicate rows are sampled individually.
    """
    full_copies = coalesce(floor(try_divide("target", "source_size") + 1e-12), lit(0))
    targets = targets.withColumn("whole", full_copies).withColumn(
        "wanted", greatest(expr("target - whole * source_size"), lit(0.0))
    )
    with workspace(sizes.sparkSession) as scratch:
        probabilities = scratch.keep(
            _compute_inclusion_probabilities(sizes, targets, exponent)
        )
        ranked = salted_join(sizes, probabilities, ["source", "size"], ["doc_id"])
        ranked = materialise_result(ranked.withColumn("rank", _pareto_rank(seed)))

    rank_bucket = floor(col("rank") * NUM_SLICES)
    sort_keys = ["rank", "doc_id", "size"]
    cumulative = with_cumulative_weights(
        ranked, ["source"], rank_bucket, sort_keys, col("size")
    )
    is_sampled = expr("size > 0 AND weight_before + size / 2 < wanted")
    mix = cumulative.withColumn("copies", col("whole") + is_sampled.cast("long"))
    return mix.withColumn("taken", expr("copies * size")).select(
        "doc_id", "source", *OUTPUT_COLUMNS
    )


def replicate_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """Build the mixed corpus by repeating each row of `docs` by its `copies` from `sample_mix`.

    Copies are split evenly among rows with the same id and source.
    """
    key = struct("doc_id", col("source").cast("string").alias("source"))
    key_totals = mix.groupBy(key.alias("key")).agg(
        F.sum("copies").alias("copies"), count("*").alias("rows")
    )
    joined = pack_passthrough_columns(docs, (), key=key).join(key_totals, "key")
    row_num = row_number().over(Window.partitionBy("key").orderBy("own.text"))
    row_copies = ((col("copies") + row_num - 1) / col("rows")).cast("int")
    with_copies = joined.select("own", row_copies.alias("copies"))
    return unpack_passthrough_columns(
        with_copies.select("own", explode(array_repeat(lit(0), "copies"))), ()
    )


def _compute_inclusion_probabilities(
    sizes: DataFrame, targets: DataFrame, exponent: float
) -> DataFrame:
    """Compute probabilities that make each source's expected sample size `wanted` words.

    Each size cutoff gives a candidate scale factor, assuming that documents beyond the cutoff have
    probability 1. The correct scale is the largest candidate. A source of n words has at most
    sqrt(2n) distinct sizes, so its histogram fits in a single task.
    """
    size_weight = when(col("size") > 0, F.pow("size", exponent)).otherwise(0.0)
    histogram = sizes.groupBy("source", "size").agg(F.sum("size").alias("words"))
    source_window = Window.partitionBy("source")
    running_window = source_window.orderBy(size_weight, "size")
    guaranteed_words = col("source_size") - F.sum("words").over(running_window)
    weighted_words = F.sum(col("words") * size_weight).over(running_window)
    scale = try_divide(col("wanted") - guaranteed_words, weighted_words)
    max_scale = coalesce(F.max("scale").over(source_window), lit(0.0))
    return (
        join_null_safe(histogram, targets, ["source"])
        .withColumn("scale", scale)
        .withColumn("inclusion", least(max_scale * size_weight, lit(1.0)))
        .drop("words", "scale")
    )


def _pareto_rank(seed: int) -> Column:
    """Return the odds ratio q of a uniform draw to `inclusion`, as q / (1 + q) to keep it finite.

    Documents with probability 1 or 0 would all tie, so they are spread below 0 and above 1.
    """
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), "source", "doc_id"), 12) + 0.5
    ) / 2.0**52
    numerator = uniform * (1 - col("inclusion"))
    ratio = numerator / (numerator + (1 - uniform) * col("inclusion"))
    return when(ratio == 0, uniform - 1).when(ratio == 1, uniform + 1).otherwise(ratio)
