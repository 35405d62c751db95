"""Random allocation of counts to shards, using a tree of multivariate hypergeometric draws in Spark SQL."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    call_function,
    coalesce,
    col,
    collect_list,
    element_at,
    explode,
    expr,
    factorial,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    sequence,
    shiftright,
    shiftrightunsigned,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
    zip_with,
)

from shelfcast.session import checkpointed

# Stadlober's (1989) ratio-of-uniforms bounds: width = HAT_WIDTH_SCALE * sqrt(variance + 1/2) + HAT_WIDTH_OFFSET.
HAT_WIDTH_SCALE = 2 * math.sqrt(2 / math.e)
HAT_WIDTH_OFFSET = 3 - 2 * math.sqrt(3 / math.e)
# The acceptance rate is at least 1/4, so the probability that every attempt is rejected is below 1e-12.
MAX_SAMPLING_ATTEMPTS = 100
LEVELS_PER_STAGE = 6


def sample_hypergeometric(
    total: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample the success count in `draws` draws without replacement from `total` items. Deterministic given `seed`."""
    min_count = greatest(draws + successes - total, lit(0))
    max_count = least(draws, successes)
    mean = draws * (successes / total)
    width = (
        HAT_WIDTH_SCALE
        * sqrt(mean * (1 - successes / total) * (total - draws) / (total - 1) + 0.5)
        + HAT_WIDTH_OFFSET
    )
    mode = floor((draws + 1) * ((successes + 1) / (total + 2)))

    def unnormalised_neg_log_pmf(count: Column) -> Column:
        contingency_table = array(
            count, successes - count, draws - count, total - successes - draws + count
        )
        return aggregate(
            contingency_table, lit(0.0), lambda acc, cell: acc + _log_factorial(cell)
        )

    def try_sample(attempt: Column) -> Column:
        u, v = (_sample_uniform(seed, attempt, lit(axis)) for axis in range(2))
        count = floor(mean + 0.5 + width * (v - 0.5) / u)
        accepted = 2 * log(u) <= unnormalised_neg_log_pmf(
            mode
        ) - unnormalised_neg_log_pmf(count)
        return when(count.between(min_count, max_count), when(accepted, count))

    attempts = sequence(lit(1), lit(MAX_SAMPLING_ATTEMPTS))
    sample = aggregate(
        attempts,
        lit(None).cast("bigint"),
        lambda acc, attempt: coalesce(acc, try_sample(attempt)),
    )
    return when(min_count == max_count, min_count).otherwise(coalesce(sample, mode))


def split_quotas(
    quotas: DataFrame, n_sources: int, n_shards: int, seed: int
) -> DataFrame:
    """Allocate each source's `n_blocks` to shards with the same distribution as a random permutation of all blocks.

    `quotas` must index its sources from 0 in `source_no`. The result has `source_no, shard, first_slot, n_slots`
    for each source and shard with a non-empty allocation. A source's slot ranges cover its quota without gaps or
    overlaps, and shard sizes differ by at most one block.

    Each node of a binary tree over the shards splits its blocks between its two children with a multivariate
    hypergeometric draw. That draw is itself a binary tree of univariate draws over the sources. Each row stores in
    `totals` the node's block counts along the path from all sources down to its own, and recomputes the draws on
    that path. Rows that share a step use the same seed for it, so they agree without coordination: no task needs
    all sources, and no level requires a shuffle.
    """
    depth = max(n_sources - 1, 1).bit_length()
    level = explode(sequence(lit(0), lit(depth)))
    ancestors = quotas.withColumn("level", level).withColumn(
        "ancestor", _ancestor_index(depth - col("level"))
    )
    subtree_totals = ancestors.groupBy("level", "ancestor").agg(
        F.sum("n_blocks").alias("total")
    )
    nodes = (
        ancestors.join(checkpointed(subtree_totals), ["level", "ancestor"])
        .groupBy("source_no")
        .agg(sort_array(collect_list("total"), asc=False).alias("totals"))
        .select(
            "*",
            lit(0).alias("shard"),
            lit(n_shards).alias("n_shards"),
            expr("0L AS first_slot"),
        )
    )
    left_totals = _sample_left_totals(depth, seed)
    children = inline(_child_nodes())
    for shard_level in range((n_shards - 1).bit_length()):
        if shard_level and shard_level % LEVELS_PER_STAGE == 0:
            nodes = checkpointed(nodes.repartition("source_no", "shard"))
        nodes = nodes.withColumn("first_totals", left_totals).select(
            "source_no", children
        )
        nodes = nodes.filter(element_at("totals", -1) > 0)
    return nodes.select(
        "source_no", "shard", "first_slot", element_at("totals", -1).alias("n_slots")
    )


def _sample_uniform(*seeds: Column) -> Column:
    """Hash `seeds` to a uniform value in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*seeds), 24) + 0.5) / 2**40


def _log_factorial(n: Column) -> Column:
    """Compute log(n!), exactly for n <= 20 and with Stirling's series otherwise."""
    stirling = (
        (n + 0.5) * log(n) - n + math.log(2 * math.pi) / 2 + 1 / (12 * n + 0.4 / n)
    )
    return when(n <= 20, log(factorial(n))).otherwise(stirling)


def _ancestor_index(levels_up: Column) -> Column:
    return call_function("shiftright", col("source_no"), levels_up)


def _left_shard_count() -> Column:
    return shiftright(col("n_shards") + 1, 1)


def _sample_left_totals(depth: int, seed: int) -> Column:
    """Sample the share of `totals` allocated to a node's left child, i.e. the first half of its shards."""
    totals = col("totals")
    n_left = _left_shard_count()
    capacity = expr("totals[0] DIV n_shards") * n_left + least(
        totals[0] % col("n_shards"), n_left
    )

    def sample_level(path: Column, level: Column) -> Column:
        is_left = _ancestor_index(depth - level) % 2 == 0
        draws = path[level - 1]
        left_total = when(is_left, totals[level]).otherwise(
            totals[level - 1] - totals[level]
        )
        step_seed = xxhash64(
            lit(seed), "shard", "n_shards", level, _ancestor_index(depth - level + 1)
        )
        left_draws = sample_hypergeometric(
            totals[level - 1], left_total, draws, step_seed
        )
        return array_append(path, F.abs(when(is_left, 0).otherwise(draws) - left_draws))

    return aggregate(sequence(lit(1), lit(depth)), array(capacity), sample_level)


def _child_nodes() -> Column:
    n_left = _left_shard_count()
    left_totals = col("first_totals")
    left_child = struct(
        left_totals.alias("totals"), "shard", n_left.alias("n_shards"), "first_slot"
    )
    right_child = struct(
        zip_with(
            "totals", left_totals, lambda total, left_total: total - left_total
        ).alias("totals"),
        (col("shard") + n_left).alias("shard"),
        (col("n_shards") - n_left).alias("n_shards"),
        (col("first_slot") + element_at(left_totals, -1)).alias("first_slot"),
    )
    return array(left_child, right_child)
