"""Mix sources to target weights, meeting each source's token budget as closely as its documents allow.

Each source is repeated in full as many times as fit in its target. The remainder is a subset-sum problem, solved
on a histogram of document lengths: a source with n tokens has fewer than sqrt(2n) distinct lengths, so the
histogram is small even if one source is the whole corpus. Seeded sampling then fills the quota for each length.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    create_map,
    expr,
    first,
    get,
    greatest,
    inline,
    least,
    lit,
    rint,
    row_number,
    shiftright,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from tidegauge.llm.expressions import words
from tidegauge.operators.rows import repeat_rows
from tidegauge.sources.scratch import ScratchFolder, materialize
from tidegauge.sources.sizing import broadcast_if_small, prepare_skewed_join

_KNAPSACK_TOKENS = (
    2**14
)  # minimum number of budget tokens reserved for the knapsack solver
_SLICE_BITS = 10  # leading hash bits used to bucket the documents of each source and length for ranking


@dataclass(frozen=True)
class TokenBudget:
    """A budget of ``share`` times the corpus's tokens, using each source or document at most ``max_repeats`` times."""

    share: float = 1.0
    max_repeats: int = 3
    seed: int = 0


def fixed_weights(weights: Mapping[str | None, float]) -> Column:
    """Look up weights by source name. Unlisted sources get weight 0."""
    weight_map = create_map(
        *(lit(item) for pair in weights.items() if pair[0] is not None for item in pair)
    )
    lookup = try_element_at(weight_map.cast("map<string, double>"), col("source"))
    return when(col("source").isNull(), weights.get(None, 0)).otherwise(
        coalesce(lookup, lit(0))
    )


def rotating_weights(*weights: float) -> Column:
    """Assign weights round-robin to the sources, sorted in code point order with nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return get(lit(list(weights)), source_index % len(weights))


def mix_sources(
    documents: DataFrame,
    weight: Column,
    budget: TokenBudget = TokenBudget(),
    size: Column | None = None,
    id_column: str = "doc_id",
) -> DataFrame:
    """Return one row per input row with id, ``source``, ``size``, ``source_size``, ``target``, ``copies`` and ``taken``.

    ``size`` is a document's token count and defaults to its word count. ``weight`` is evaluated per source and may
    reference ``source`` and ``source_size``. The budget is split into targets by weight; tokens that a source cannot
    supply within ``max_repeats`` are redistributed. ``copies`` is the number of times the document appears in the
    mix, and ``taken`` is the number of tokens it contributes.

    A null source is treated like any other. Null or empty text has size 0 and gets only its source's full repeats.
    Duplicate rows are sampled separately. The result depends on the seed, but not on row order or partitioning.
    Other columns are ignored.
    """
    scratch = ScratchFolder(documents.sparkSession)
    sampling_hash = _sampling_hash(id_column, budget)
    # Wrap the source in an array to make the join key null-safe.
    doc_sizes = scratch.save(
        documents.select(
            col(id_column).alias("id"),
            array("source").alias("pool"),
            _token_count(size).alias("size"),
            sampling_hash.alias("draw"),
            shiftright(sampling_hash, 64 - _SLICE_BITS).alias("slice"),
        )
    )
    bucket_counts = doc_sizes.groupBy("pool", "size", "slice").count()
    length_counts = doc_sizes.groupBy("pool", "size").count()
    quotas = scratch.save(
        _compute_quotas(
            length_counts,
            _compute_source_targets(doc_sizes, weight, budget),
            budget.seed,
        )
    )

    # Each window requires a shuffle anyway, so the preceding join shares that shuffle instead of broadcasting.
    bucket_offset = F.sum("count").over(
        Window.partitionBy("pool", "size").orderBy("slice")
    ) - col("count")
    bucket_quotas = bucket_counts.join(
        quotas.hint("merge"), ["pool", "size"]
    ).withColumn("quota", col("quota") - bucket_offset)
    rank = row_number().over(
        Window.partitionBy("pool", "size", "slice").orderBy("draw", "id")
    )
    copies = col("repeats") + (rank <= col("quota")).cast("long")
    sampled = doc_sizes.join(
        bucket_quotas.hint("merge"), ["pool", "size", "slice"]
    ).withColumn("copies", copies)
    return sampled.select(
        col("id").alias(id_column),
        "size",
        "source_size",
        "target",
        (col("size") * col("copies")).alias("taken"),
        "copies",
        col("pool")[0].alias("source"),
    )


def build_mixed_dataset(
    documents: DataFrame,
    weight: Column,
    budget: TokenBudget = TokenBudget(),
    size: Column | None = None,
    identity: Column | str = "doc_id",
) -> DataFrame:
    """Return the mixed dataset, repeating each row with all its columns as many times as ``mix_sources`` specifies.

    Within a source and length, the rows with the lowest hashes get the extra copy, so each row only needs to look up
    the cutoff hash. The cutoff table has one row per source and length; as long as it can be broadcast, no text is shuffled.
    Rows with the same ``identity``, source and size have the same hash, and one of them may represent the others.
    """
    rows = documents.select(struct("*"), identity, "source", _token_count(size)).toDF(
        "row", "id", "source", "size"
    )
    sampling_columns = {"pool": array("source"), "draw": _sampling_hash("id", budget)}
    mix = mix_sources(rows, weight, budget, col("size"), "id").withColumns(
        sampling_columns
    )
    # If a quota's cutoff falls among rows with the same hash, only their total number of copies is known.
    tied_copies = when(F.min("copies") < F.max("copies"), F.sum("copies")).alias(
        "shared"
    )
    per_hash = mix.groupBy("pool", "size", col("draw").alias("last")).agg(
        F.max("copies").alias("most"), tied_copies
    )
    cutoffs = per_hash.groupBy("pool", "size").agg(
        F.max(struct("most", "last", "shared")).alias("cutoff")
    )
    cutoffs = materialize(cutoffs.select("pool", "size", "cutoff.*"))

    def join_cutoffs(lookup: DataFrame) -> DataFrame:
        return rows.withColumns(sampling_columns).join(
            broadcast_if_small(lookup), ["pool", "size"]
        )

    untied = join_cutoffs(cutoffs).selectExpr(
        "row", "if(draw = last AND shared > 0, 0, most - int(draw > last)) AS copies"
    )
    tied = join_cutoffs(cutoffs.filter("shared > 0")).filter("draw = last")
    representatives = (
        tied.groupBy("pool", "size", "shared")
        .agg(first("row").alias("row"))
        .select("row", "shared")
    )
    return repeat_rows(untied.union(representatives), "copies").select("row.*")


def _token_count(size: Column | None) -> Column:
    return (F.size(words("text")) if size is None else greatest(size, lit(0))).cast(
        "long"
    )


def _sampling_hash(id_column: str, budget: TokenBudget) -> Column:
    return xxhash64(lit(budget.seed), id_column)


def _compute_source_targets(
    doc_sizes: DataFrame, weight: Column, budget: TokenBudget
) -> DataFrame:
    """Compute token targets by water-filling, returning one row per source.

    Sources are sorted in the order they are exhausted. Each row computes the tokens per unit of weight, assuming
    all preceding sources contribute their full capacity. The highest of these levels is the one that meets the budget.
    """
    sources = (
        doc_sizes.groupBy("pool")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source", col("pool")[0])
    )
    weighted = sources.withColumn("weight", greatest(weight.cast("double"), lit(0.0)))
    capacity = col("source_size") * budget.max_repeats
    ordered_window = Window.orderBy(
        try_divide(capacity, "weight").asc_nulls_last(), "source"
    )
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def subtract_preceding(total: Column, amount: Column) -> Column:
        return total - coalesce(
            F.sum(amount).over(
                ordered_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            lit(0),
        )

    remaining_tokens = subtract_preceding(
        F.sum("source_size").over(full_window) * budget.share, capacity
    )
    remaining_weight = subtract_preceding(
        F.sum("weight").over(full_window), col("weight")
    )
    with_levels = weighted.withColumn(
        "level", when(col("weight") > 0, try_divide(remaining_tokens, remaining_weight))
    )
    level = coalesce(F.max("level").over(full_window), lit(0.0))
    target = least(capacity.cast("double"), level * col("weight"))
    return with_levels.select("pool", "source_size", target.alias("target"))


def _compute_quotas(
    length_counts: DataFrame, targets: DataFrame, seed: int
) -> DataFrame:
    """Compute, per source and length, the full ``repeats`` and the ``quota`` of documents that get an extra copy."""
    histograms = length_counts.groupBy("pool").agg(
        sort_array(collect_list(struct("size", "count"))).alias("lengths")
    )
    full_repeats = {
        "repeats": expr("CAST(rint(target) AS long) div greatest(source_size, 1)")
    }
    remainder = rint("target").cast("long") - col("repeats") * col("source_size")
    source_seed = xxhash64(lit(seed), "pool")
    quotas = arrow_udf(_fit_budgets, "array<long>")(
        "lengths.size", "lengths.count", remainder, source_seed
    )
    with_quotas = (
        histograms.join(prepare_skewed_join(targets), "pool")
        .withColumns(full_repeats)
        .withColumn("quota", quotas)
    )
    per_length = inline(arrays_zip(col("lengths.size").alias("size"), "quota"))
    return with_quotas.select("pool", "source_size", "target", "repeats", per_length)


def _fit_budgets(
    sizes: pa.Array, counts: pa.Array, budgets: pa.Array, seeds: pa.Array
) -> pa.Array:
    quotas = [
        fit_budget(
            size.values.to_numpy(),
            count.values.to_numpy(),
            budget,
            np.random.default_rng(abs(seed)),
        )
        for size, count, budget, seed in zip(
            sizes, counts, budgets.to_pylist(), seeds.to_pylist()
        )
    ]
    return pa.array(quotas, pa.list_(pa.int64()))


def fit_budget(
    sizes: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return how many documents of each size to select, up to ``counts``, to meet ``budget`` tokens.

    Most of a large budget is allocated proportionally across sizes, which preserves the source's length
    distribution and bounds the knapsack size by the longest document.
    """
    proportional_budget = max(budget - _KNAPSACK_TOKENS, 0)
    expected = counts * (proportional_budget / max(int(sizes @ counts), 1))
    selected = expected.astype(np.int64)
    # Pareto sampling: sizes with a larger fractional part tend to come first for an extra document.
    uniform = rng.random(len(sizes))
    fraction = expected - selected
    order = np.argsort(
        uniform * (1 - fraction) / np.maximum((1 - uniform) * fraction, 1e-12)
    )
    remaining = proportional_budget - int(sizes @ selected)
    for index in order:
        if 0 < sizes[index] <= remaining and selected[index] < counts[index]:
            selected[index] += 1
            remaining -= sizes[index]
    order = np.argsort(
        rng.exponential(size=len(sizes)) / np.maximum(counts - selected, 1)
    )
    selected[order] += bounded_knapsack(
        sizes[order], (counts - selected)[order], budget - int(sizes @ selected)
    )
    return selected


def bounded_knapsack(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """Return the quantities, up to ``counts``, whose total size is closest to ``budget``; ties go to the lower total.

    Each count is split into bundles of 1, 2, 4, ... documents. For every sum, the DP table stores the bundle that
    first reached it, which is enough to backtrack the solution.
    """
    capacity = 2 * budget + 1
    reachable = np.arange(capacity) == 0
    backpointers = np.zeros((capacity, 2), np.int64)
    for index in np.flatnonzero((sizes > 0) & (sizes < capacity)):
        remaining = min(counts[index], (capacity - 1) // sizes[index])
        bundle_size = 1
        while remaining and not reachable[budget]:
            bundle_size = min(bundle_size, remaining)
            step = bundle_size * sizes[index]
            new_sums = step + np.flatnonzero(reachable[:-step] & ~reachable[step:])
            reachable[new_sums], backpointers[new_sums] = True, (index, bundle_size)
            remaining = remaining - bundle_size
            bundle_size = 2 * bundle_size

    sums = np.flatnonzero(reachable)
    total = sums[np.argmin(np.abs(sums - budget))]
    selected = np.zeros(len(sizes), np.int64)
    while total:
        index, bundle_size = backpointers[total]
        selected[index] += bundle_size
        total -= bundle_size * sizes[index]
    return selected
