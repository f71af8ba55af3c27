import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from changeledger.llm.jobs import run_source_mix
from changeledger.llm.mixing import compute_source_mix, resample_documents
from changeledger.llm.ordering import Ranges, nth_smallest, with_rank
from changeledger.llm.tables import uniform
from tests.comparison import assert_same_rows, initial_plan
from tests.llm.corpus import documents, edge_case_rows

pytestmark = pytest.mark.concurrent


def make_sized_documents(*sources: tuple[str | None, list[int]]) -> list[tuple]:
    texts = [("w " * size, source) for source, sizes in sources for size in sizes]
    return [(i, *text) for i, text in enumerate(texts)]


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    # Weights are assigned in code point order: B=5, a=2, é=1, null=5.
    # Capping B and null pushes source a over its cap.
    rows = make_sized_documents(
        ("a", [10] * 10), ("B", [10] * 2), ("é", [10] * 87), (None, [10])
    )
    mix = compute_source_mix(documents(spark, rows), (5, 2, 1))
    totals = mix.groupBy("source_size", "target").agg(F.sum("taken"), F.max("copies"))
    assert_same_rows(
        totals,
        [
            (100, 300.0, 300, 3),
            (20, 60.0, 60, 3),
            (870, 610.0, 610, 1),
            (10, 30.0, 30, 3),
        ],
    )


def test_fractional_remainder_is_sampled_by_lowest_odds_ratio(spark):
    docs = documents(spark, make_sized_documents(("web", [32, 44] * 1000)))
    mix = compute_source_mix(docs, [1], share=1.25, seed=3).collect()
    draws = dict(docs.select("doc_id", uniform(F.lit(3), "doc_id", "text")).collect())

    count = round(0.25 * 2000 * 38 / ((32**2 + 44**2) / 76))

    def odds_ratio(row) -> float:
        draw = draws[row.doc_id]
        inclusion_prob = count * row.size / (2000 * 38)
        return draw / (1 - draw) / (inclusion_prob / (1 - inclusion_prob))

    assert [row.copies for row in sorted(mix, key=odds_ratio)] == [2] * count + [1] * (
        2000 - count
    )
    sampled = Counter(row.size for row in mix if row.copies == 2)
    assert sampled[44] / sampled[32] == pytest.approx(44 / 32, rel=0.2)


def test_sample_data_mix_is_close_to_source_targets(spark, data_root):
    mix = run_source_mix(spark, f"{data_root}/sf0.01")
    sources = (
        mix.groupBy("source_size", "target")
        .agg(F.sum("taken").alias("taken"))
        .collect()
    )
    assert sum(row.target for row in sources) == pytest.approx(
        sum(row[0] for row in sources)
    )
    assert all(row.taken == pytest.approx(row.target, rel=0.05) for row in sources)
    assert mix.filter("taken > 3 * size").isEmpty()
    assert "Python" not in initial_plan(mix)


def test_resampling_edge_case_rows_is_deterministic_and_preserves_columns(spark):
    rows = [*edge_case_rows(), (1, "unweighted source", "other")]
    weights = [("web", 1), ("books", 1), (None, 1), ("absent", 5), ("other", None)]
    weights = spark.createDataFrame(weights, "source string, weight int")
    mix = compute_source_mix(documents(spark, rows), weights, share=2.5).collect()
    assert len(mix) == len(rows) and all(0 <= row.copies <= 3 for row in mix)
    assert {row.doc_id for row in mix if not row.copies} == {9001, 9002, 9003, None, 1}

    copies = {(row.doc_id, row.size): row.copies for row in mix}
    sizes = [len((row[1] or "").encode().split()) for row in rows]
    expected = [
        row for row, size in zip(rows, sizes) for _ in range(copies[row[0], size])
    ]
    resampled = resample_documents(
        documents(spark, rows[::-1]).repartition(3), weights, share=2.5
    )
    assert_same_rows(resampled, documents(spark, expected))


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_source_mix_handles_empty_input_and_null_text(spark, rows):
    mix = compute_source_mix(documents(spark, rows), (5, 2, 1))
    assert_same_rows(mix, [(1, 0, 0, 0.0, 0, 0)] * len(rows))


def test_bucketed_ranks_match_full_sort(spark):
    rng = random.Random(13)
    rows = [(rng.choice("aaab"), rng.randrange(50) / 50, i, 40) for i in range(600)]
    df = spark.createDataFrame(rows, "team string, quantile double, id int, n int")
    rows_by_team = {
        team: sorted(row for row in rows if row[0] == team) for team in "ab"
    }
    share = F.when(F.col("team") == "a", 0.75).otherwise(0.25)
    ranked = [
        (*row, rank)
        for group in rows_by_team.values()
        for rank, row in enumerate(group)
    ]
    assert_same_rows(with_rank(df, "team", share, F.col("quantile"), ["id"]), ranked)
    expected_nth = [(team, group[39][1]) for team, group in rows_by_team.items()]
    assert_same_rows(
        nth_smallest(df, "team", share, F.col("quantile"), "n"), expected_nth
    )


def test_range_partitions_are_ordered_and_balanced_for_skewed_keys(spark):
    keys = spark.range(20_000).select((F.col("id") ** 4).cast("long").alias("key"))
    ranges = Ranges.of(keys, "key")
    partitions = (
        keys.groupBy(ranges.number(F.col("key")))
        .agg(F.max("key"), F.count("*"))
        .collect()
    )
    assert [max_key for _, max_key, _ in sorted(partitions)][:-1] == ranges.cuts
    assert len(partitions) == 4 and all(3000 < size < 7000 for _, _, size in partitions)
