"""Test source targets against iterative redistribution, and the distribution of quota splits."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablewright.llm import mixing
from tablewright.llm.mixing import (
    MixSettings,
    cyclic_weights,
    hypergeometric,
    mix_documents,
    named_weights,
    plan_mix,
    split_quotas,
)
from tablewright.llm.queries import source_mix
from tablewright.runtime import create_small_dataframe
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, split_words
from tests.support import load

SMALL_BLOCKS = MixSettings(block_words=64, shard_blocks=40, slice_rows=16)


def compute_redistributed_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[rank % 3] for rank, source in enumerate(sources)}
    targets = {}
    while True:
        words_per_weight = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = [
            source
            for source in weights
            if words_per_weight * weights[source] > 2 * sizes[source]
        ]
        if not capped:
            return targets | {
                source: words_per_weight * weight for source, weight in weights.items()
            }
        for source in capped:
            targets[source] = 2 * sizes[source]
            del weights[source]


def assert_meets_targets(rows):
    sizes, sampled_words = Counter(), Counter()
    for row in rows:
        assert row["size"] == len(split_words(row["text"]))
        assert row["taken"] in (0, row["size"], 2 * row["size"])
        sizes[row["source"]] += row["size"]
        sampled_words[row["source"]] += row["taken"]
    for source, target in compute_redistributed_targets(sizes).items():
        source_rows = [row for row in rows if row["source"] == source]
        assert all(row["source_size"] == sizes[source] for row in source_rows)
        assert all(row["target"] == pytest.approx(target) for row in source_rows)
        assert (
            abs(sampled_words[source] - target)
            <= max(row["size"] for row in source_rows) / 2
        )


def mixed_rows():
    sources = ["hot", "hot", "hot", "Zed", "é", None, "", "hot"]
    rows = [(n, generate_text(n, 5 + n % 40), sources[n % 8]) for n in range(300)]
    rows += [(None, text, "Zed") for text in EDGE_CASE_TEXTS] + [
        (900, None, "void"),
        rows[0],
    ]
    return rows + [(901, generate_text(901, 3_000), "long")]


def test_every_source_meets_target_within_tolerance(spark):
    plan_df = plan_mix(
        documents(spark, mixed_rows()), cyclic_weights((3, 1, 2)), SMALL_BLOCKS
    )
    rows = plan_df.selectExpr(
        "doc.text", "doc.source", "*", "size * size(copies) AS taken"
    ).collect()
    assert len(rows) == len(mixed_rows())
    assert_meets_targets(rows)
    hot_shards = {
        copy.shard for row in rows if row.source == "hot" for copy in row.copies
    }
    assert hot_shards == {copy.shard for row in rows for copy in row.copies} != {0}


def test_mix_matches_plan_regardless_of_partitioning(spark):
    weights = named_weights({"hot": 1, "Zed": 5})
    docs_df = documents(spark, mixed_rows())
    plan_rows = plan_mix(
        documents(spark, mixed_rows()[::-1], 7), weights, SMALL_BLOCKS
    ).collect()
    mixed_df = mix_documents(docs_df, weights, SMALL_BLOCKS)
    assert mixed_df.dtypes == docs_df.dtypes
    assert Counter(mixed_df.collect()) == Counter(
        row.doc for row in plan_rows for _ in row.copies
    )
    assert {row.doc.source for row in plan_rows if row.copies} == {"hot", "Zed"}


def test_samples_follow_hypergeometric_distribution(spark):
    population, successes, sample_size = (
        F.lit(value).cast("long") for value in (30, 12, 21)
    )
    samples_df = spark.range(20_000).select(
        hypergeometric(population, successes, sample_size, F.col("id")).alias("k")
    )
    counts = dict(samples_df.groupBy("k").count().collect())
    assert set(counts) <= set(range(3, 13))
    for k in range(3, 13):
        probability = math.comb(12, k) * math.comb(18, 21 - k) / math.comb(30, 21)
        assert counts.get(k, 0) / 20_000 == pytest.approx(probability, abs=0.01)


def test_split_quotas_preserves_marginal_totals_and_matches_shuffle_variance(spark):
    quotas = {0: 20_000, 1: 9_990, 2: 17, 3: 0}
    quotas_df = create_small_dataframe(
        spark, quotas.items(), "source_rank int, blocks long"
    )
    split = split_quotas(quotas_df, 300).toPandas()
    assert split.groupby("source_rank").blocks.sum().to_dict() == {
        0: 20_000,
        1: 9_990,
        2: 17,
    }
    assert sorted(split.groupby("shard").blocks.sum()) == [100] * 293 + [101] * 7
    assert split[split.source_rank == 0].blocks.var() == pytest.approx(
        100 * 2 / 9, rel=0.25
    )


def test_banded_split_matches_random_shuffle_statistics(spark, monkeypatch):
    monkeypatch.setattr(mixing, "_LEAST_BAND_WIDTH", 1)
    quotas = np.array([2_000, *[5, 35] * 100])
    num_shards = 60
    quotas_df = create_small_dataframe(
        spark, enumerate(quotas.tolist()), "source_rank int, blocks long"
    )
    split = split_quotas(quotas_df, num_shards).toPandas()
    actual = (
        split.pivot(index="shard", columns="source_rank", values="blocks")
        .fillna(0)
        .to_numpy()
    )
    assert (actual.sum(axis=0) == quotas).all() and (actual.sum(axis=1) == 100).all()

    def compute_stats(counts):
        deviation = (counts - quotas / num_shards) ** 2 / quotas
        return [
            deviation[:, 0].sum(),
            deviation.sum(),
            *((counts == size).sum() for size in range(4)),
        ]

    rng = np.random.default_rng(0)
    blocks = np.repeat(range(len(quotas)), quotas)
    trials = (rng.permutation(blocks).reshape(num_shards, -1) for _ in range(200))
    baseline = [
        compute_stats(np.array([np.bincount(shard, minlength=201) for shard in trial]))
        for trial in trials
    ]
    assert (
        abs(compute_stats(actual) - np.mean(baseline, axis=0))
        < 4 * np.std(baseline, axis=0)
    ).all()


def test_meets_targets_with_one_hot_source_and_many_small_sources(
    spark, many_partitions
):
    rows = [
        (n, generate_text(n, 3 + n % 17), f"site{n // 2}" if n % 3 else "hot")
        for n in range(2_000)
    ]
    settings = MixSettings(block_words=16, shard_blocks=400, slice_rows=16)
    plan_df = plan_mix(documents(spark, rows), cyclic_weights((3, 1, 2)), settings)
    result_df = plan_df.selectExpr(
        "doc.text", "doc.source", "*", "size * size(copies) AS taken"
    )
    assert_meets_targets(result_df.toArrow().to_pylist())


def test_empty_input_returns_no_rows(spark):
    assert mix_documents(documents(spark, []), cyclic_weights((1,))).count() == 0


def test_report_meets_targets(spark, tiny_data):
    report = pd.merge(
        source_mix(spark, tiny_data).toPandas(), load(tiny_data, "documents")
    )
    assert_meets_targets(report.to_dict("records"))
