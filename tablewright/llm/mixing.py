"""Mix sources to target weights using only built-in Spark functions.

Each source is read in a seeded order, for multiple epochs if needed, until it reaches its target,
and the resulting stream is split into blocks. A binary tree then distributes the sources' block
quotas across the output shards. Each split is one multivariate hypergeometric draw, so the shards
resemble slices of a global shuffle without one being performed. Large numbers of sources are
sampled in hash buckets (bands), so no task holds them all.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.columns import array_literal
from tablewright.functions.random import Seed, seeded_hash, seeded_uniform
from tablewright.llm.corpus import WORD_PATTERN, let, stored, text_or_empty
from tablewright.operators.ordering import running_totals_by_slices
from tablewright.runtime import broadcast_if_small, materialize, collect_single_row

_LEVELS_PER_SHUFFLE = 8
_LEAST_BAND_WIDTH = 256


@dataclass(frozen=True)
class MixSettings:
    """``volume`` is the output size relative to the corpus; ``max_epochs`` caps passes per source.

    A shard holds about ``shard_blocks`` blocks of ``block_words`` words. Running totals are computed
    over slices of about ``slice_rows`` rows, so no single task processes all of a large source.
    """

    volume: float = 1.5
    max_epochs: float = 2.0
    block_words: int = 2**12
    shard_blocks: int = 2**9
    slice_rows: int = 2**10
    seed: int = 0


def cyclic_weights(weights: Sequence[float]) -> Column:
    """Assign the weights round-robin to sources sorted by name, nulls last."""
    return F.lit([float(weight) for weight in weights])[
        F.col("source_rank") % len(weights)
    ]


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Column:
    """Look up each source's weight by name, falling back to ``default``."""
    weight_map = F.map_from_arrays(
        F.lit(list(weights)), F.lit([float(w) for w in weights.values()])
    )
    return F.coalesce(F.try_element_at(weight_map, F.col("source")), F.lit(default))


def _compute_source_targets(
    units: DataFrame, weight: Column, settings: MixSettings
) -> DataFrame:
    """Allocate the volume by weight, redistributing any excess over a source's epoch cap.

    Uses water-filling: with sources sorted by how soon they reach their cap, each prefix of capped
    sources implies an allocation per unit of weight for the rest. The maximum is the solution.
    """
    sizes = units.groupBy("source").agg(
        F.sum("words").alias("source_size"),
        F.count("*").alias("units"),
        F.lit(1).alias("one"),
    )
    name_order = [F.isnull("source"), "source"]
    numbered = running_totals_by_slices(materialize(sizes), [], name_order, ["one"])
    ranked = numbered.selectExpr(
        "source", "source_size", "units", "int(one_running - 1) source_rank"
    )
    sources = materialize(ranked.withColumn("weight", weight))

    (corpus_size,) = collect_single_row(sources.agg(F.sum("source_size")))
    max_epochs = float(settings.max_epochs)
    volume = float(settings.volume) * (corpus_size or 0)
    saturation_order = [F.try_divide("source_size", "weight"), "source_rank"]
    cumulative = running_totals_by_slices(
        sources.filter("weight > 0"), [], saturation_order, ["source_size", "weight"]
    )
    remaining_volume = volume - max_epochs * F.expr("source_size_running - source_size")
    remaining_weight = F.expr("greatest(weight_total - weight_running, 0) + weight")
    (words_per_weight,) = collect_single_row(
        cumulative.agg(F.max(remaining_volume / remaining_weight))
    )
    target = F.least(
        max_epochs * F.col("source_size"), (words_per_weight or 0.0) * F.col("weight")
    )
    blocks = F.ceil(target / settings.block_words)
    return sources.withColumns({"target": target, "blocks": blocks}).drop("weight")


def _with_prefix_sum(
    rows: DataFrame, amount: Column, count: str, slice_rows: int
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``amount`` within each source.

    The ``draw`` hash determines the row order. A source with ``count`` rows is split into at most
    ceil(sqrt(count)) slices, which keeps the partitions of both windows small.
    """
    num_slices = F.ceil(F.least(F.col(count) / slice_rows, F.sqrt(count)))
    sliced = rows.withColumns({"slice": F.pmod("draw", num_slices), "amount": amount})

    def sum_preceding(partition_by: Sequence[str], order_by: Sequence[str]) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(F.sum("amount").over(window), F.lit(0))

    keys = ["source_rank", "slice"]
    totals = sliced.groupBy(*keys).agg(F.sum("amount").alias("amount"))
    offsets = totals.select(
        *keys, sum_preceding(["source_rank"], ["slice"]).alias("offset")
    )
    return sliced.join(offsets, keys).select(
        *rows.columns,
        (F.col("offset") + sum_preceding(keys, ["draw", *rows.columns])).alias(
            "before"
        ),
    )


def _named_struct(**fields: Column) -> Column:
    return F.struct(*[value.alias(name) for name, value in fields.items()])


def hypergeometric(
    total: Column, successes: Column, draws: Column, key: Column
) -> Column:
    """Sample from a hypergeometric distribution, seeded by ``key``.

    Returns the number of hits in ``draws`` draws without replacement from ``total`` items, of which
    ``successes`` count as hits. Uses the Gumbel-max trick over a truncated support. By Hoeffding's
    bound, the excluded outcomes have a combined probability below e^-49.
    """
    mean = successes.cast("double") * draws / total
    max_deviation = 5 * F.sqrt(F.least(successes, draws))
    min_hits = F.greatest(
        F.lit(0), successes + draws - total, F.floor(mean - max_deviation)
    )
    max_hits = F.least(successes, draws, F.ceil(mean + max_deviation))

    def update_argmax(state: Column, hits: Column) -> Column:
        score = state.weight - F.log(-F.log(seeded_uniform([key, hits], "gumbel")))
        ratio = (
            (successes - hits)
            / (hits + 1)
            * (draws - hits)
            / (total - successes - draws + hits + 1)
        )
        return _named_struct(
            weight=state.weight + F.log(ratio),
            best=F.greatest(state.best, score),
            hits=F.when(score > state.best, hits).otherwise(state.hits),
        )

    initial_state = _named_struct(
        weight=F.lit(0.0), best=F.lit(-math.inf), hits=min_hits
    )
    return F.aggregate(
        F.sequence(min_hits, max_hits),
        initial_state,
        update_argmax,
        lambda state: state.hits,
    )


def _draw_multivariate_hypergeometric(
    quotas: Column, wanted: Column, seed: Seed
) -> Column:
    """Sample ``wanted`` blocks without replacement and return the count drawn from each quota."""

    def draw_from_quota(state: Column, quota: Column) -> Column:
        key = seeded_hash(["low", "high", quota.owner], seed)
        return let(
            hypergeometric(state.total, quota.blocks, state.wanted, key),
            lambda hits: _named_struct(
                total=state.total - quota.blocks,
                wanted=state.wanted - hits,
                hits=F.array_append(state.hits, hits),
            ),
        )

    total = F.aggregate(quotas.blocks, F.lit(0).cast("long"), lambda acc, x: acc + x)
    initial_state = _named_struct(
        total=total, wanted=wanted, hits=F.array().cast("array<long>")
    )
    return F.aggregate(quotas, initial_state, draw_from_quota, lambda state: state.hits)


def _child_quotas(quotas: Column, hits: Column, is_left: bool) -> Column:
    """Return the non-empty quotas that a draw assigns to the left or right child."""

    def allocate(quota: Column, left_blocks: Column) -> Column:
        return quota.withField(
            "blocks", left_blocks if is_left else quota.blocks - left_blocks
        )

    return F.filter(F.zip_with(quotas, hits, allocate), lambda quota: quota.blocks > 0)


def _split_node(seed: int) -> Column:
    """Bisect a node's shard range ``low`` to ``high`` and return the children with non-empty quotas.

    The left child's blocks are first sampled across ``bands``. Every band's node repeats that draw
    with the same seed, so they agree without a shuffle, and each then samples from its own sources.
    """
    low, high, total, bands, quotas = map(
        F.col, ("low", "high", "total", "bands", "quotas")
    )
    middle = F.expr("(low + high) div 2")
    left_total = F.expr("total * ((high - low) div 2) div (high - low)")
    spans = {
        True: {"low": low, "high": middle, "total": left_total},
        False: {"low": middle, "high": high, "total": total - left_total},
    }

    def build_children(band_hits: Column) -> Column:
        def build_child(hits: Column, is_left: bool) -> Column:
            source_quotas = _child_quotas(quotas, hits, is_left)
            return _named_struct(
                **spans[is_left],
                bands=_child_quotas(bands, band_hits, is_left),
                quotas=source_quotas,
            )

        wanted = F.get(band_hits, F.expr("int(array_position(bands.owner, band) - 1)"))
        source_hits = _draw_multivariate_hypergeometric(quotas, wanted, seed)
        return let(
            source_hits,
            lambda hits: F.array(build_child(hits, True), build_child(hits, False)),
        )

    children = let(
        _draw_multivariate_hypergeometric(bands, left_total, f"{seed}/bands"),
        build_children,
    )
    non_empty_children = F.filter(children, lambda node: F.size(node.quotas) > 0)
    leaf = F.array(F.struct(low, high, total, bands, quotas))
    return F.when(high - low > 1, non_empty_children).otherwise(leaf)


def _build_root_nodes(quotas: DataFrame, num_shards: int) -> DataFrame:
    """Build one root node per band, spanning all shards. A band holds about sqrt(n) of n sources."""
    count = quotas.count()
    band_count = max(1, math.ceil(count / max(_LEAST_BAND_WIDTH, math.sqrt(count))))
    per_band = quotas.groupBy(F.pmod(F.hash("source_rank"), band_count).alias("band"))
    totals = dict(sorted(per_band.agg(F.sum("blocks")).collect()))
    bands = F.zip_with(
        array_literal(totals, "int"),
        array_literal(totals.values(), "long"),
        lambda band, blocks: _named_struct(owner=band, blocks=blocks),
    )
    quota = _named_struct(owner=F.col("source_rank"), blocks=F.col("blocks"))
    roots = per_band.agg(
        F.lit(0).cast("long").alias("low"),
        F.lit(num_shards).cast("long").alias("high"),
        F.lit(sum(totals.values())).cast("long").alias("total"),
        bands.alias("bands"),
        F.sort_array(F.collect_list(quota)).alias("quotas"),
    )
    return roots.repartition(min(band_count, 2**_LEVELS_PER_SHUFFLE), "band", "low")


def split_quotas(quotas: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Split ``blocks`` per ``source_rank`` into ``blocks`` per ``shard`` and ``source_rank``.

    Per-source totals are preserved exactly, and per-shard totals differ by at most one.
    """
    nodes = _build_root_nodes(quotas.filter("blocks > 0"), num_shards)
    children = _split_node(seed)
    for level in range(1, (num_shards - 1).bit_length() + 1):
        nodes = nodes.select("band", F.inline(children))
        if level % _LEVELS_PER_SHUFFLE == 0:
            nodes = stored(
                nodes.repartition(2**_LEVELS_PER_SHUFFLE, "band", "low"), "quota-tree"
            )
    return nodes.selectExpr("low AS shard", "inline(quotas) AS (source_rank, blocks)")


def _assign_blocks_to_shards(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Assign blocks to shards by quota, using a seeded permutation of each source's blocks."""
    total = collect_single_row(sources.agg(F.sum("blocks")))[0] or 0
    num_shards = max(1, math.ceil(total / settings.shard_blocks))
    quotas = stored(split_quotas(sources, num_shards, settings.seed), "shard-quotas")
    slots = (
        quotas.selectExpr(
            "shard", "source_rank", "explode(sequence(1, blocks)) AS slot"
        )
        .withColumn(
            "draw", seeded_hash(["shard", "source_rank", "slot"], settings.seed)
        )
        .join(sources.select("source_rank", "blocks"), "source_rank")
    )
    permuted = _with_prefix_sum(slots, F.lit(1), "blocks", settings.slice_rows)
    return permuted.select("source_rank", F.col("before").alias("block"), "shard")


def plan_mix(
    docs: DataFrame, weight: Column, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Return each row as a ``doc`` struct with ``size``, ``source_size``, ``target`` and ``copies``.

    Sizes are word counts. ``weight`` is an expression over ``source`` and ``source_rank``. Each copy
    has an ``epoch``, a ``shard`` and an ``order`` within that shard. Documents are never split, so a
    source deviates from its target by at most half the size of its longest document.

    A null ``source`` is treated as one source, and a null text has zero words. Sources with no words
    or weight contribute nothing. Ids only seed the ordering, so they may be null. Duplicates on id,
    source and text are all counted and are sampled as one unit. Other columns are passed through,
    and empty input yields empty output.
    """
    rows = docs.select(
        F.struct("*").alias("doc"),
        "source",
        seeded_hash(["doc_id", "source", text_or_empty()], settings.seed).alias("draw"),
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long").alias("size"),
    )
    units = rows.groupBy("source", "draw").agg(
        F.max("size").alias("size"), F.sum("size").alias("words")
    )
    units = stored(units, "mix-units")
    sources = broadcast_if_small(_compute_source_targets(units, weight, settings))
    units = units.join(sources, units.source.eqNullSafe(sources.source)).drop(
        sources.source
    )
    units = _with_prefix_sum(units, F.col("words"), "units", settings.slice_rows)

    def get_start_offset(epoch: Column) -> Column:
        return epoch * F.col("source_size") + F.col("before")

    epochs = F.filter(
        F.sequence(F.lit(0), F.lit(math.ceil(settings.max_epochs))),
        lambda epoch: get_start_offset(epoch) + F.col("words") / 2 < F.col("target"),
    )
    copy = F.struct(
        "epoch", "shard", seeded_hash(["draw", "epoch"], settings.seed).alias("order")
    )
    plan = (
        units.withColumn("epoch", F.explode_outer(epochs))
        .withColumn(
            "block", F.floor(get_start_offset(F.col("epoch")) / settings.block_words)
        )
        .join(
            _assign_blocks_to_shards(sources, settings),
            ["source_rank", "block"],
            "left",
        )
        .groupBy(
            F.struct("source", "draw").alias("unit"), "size", "source_size", "target"
        )
        .agg(
            F.sort_array(F.collect_list(F.when(F.isnotnull("shard"), copy))).alias(
                "copies"
            )
        )
    )
    keyed = rows.select("doc", F.struct("source", "draw").alias("unit"))
    return keyed.join(stored(plan, "mix-plan").hint("shuffle_hash"), "unit").drop(
        "unit"
    )


def mix_documents(
    docs: DataFrame, weight: Column, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Return one row per :func:`plan_mix` copy, partitioned by shard and shuffled within each."""
    copies = plan_mix(docs, weight, settings).select("doc", F.inline("copies"))
    return (
        copies.repartition("shard")
        .sortWithinPartitions("shard", "order")
        .select("doc.*")
    )
