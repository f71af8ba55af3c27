import random

import pytest
from pyspark.sql import functions as F

from changeledger.llm import sql
from changeledger.llm.jobs import run_top_k
from changeledger.llm.top_k import quantize, top_k
from tests.comparison import assert_same_rows
from tests.llm.corpus import assert_matches_sql, with_conflicting_columns

pytestmark = pytest.mark.concurrent


def table(spark, rows):
    df = spark.createDataFrame(list(rows), "vec_id long, vector array<long>")
    return with_conflicting_columns(df.coalesce(2))


def brute_force_top_k(queries, vectors, k):
    expected = []
    for query_id, query in queries:
        candidates = (row for row in vectors if row[0] != query_id)
        ranked = sorted(
            (-sum(x * y for x, y in zip(query, v)), vec_id) for vec_id, v in candidates
        )
        expected += [
            (query_id, n, vec_id, -neg_dot)
            for n, (neg_dot, vec_id) in enumerate(ranked[:k], 1)
        ]
    return expected


def varied_lengths(rng):
    scale = 2 ** rng.uniform(0, 12)
    return [int(rng.gauss(0, scale)) for _ in range(8)]


def tight_clusters(rng):
    centroid_rng = random.Random(rng.randrange(12))
    direction = [centroid_rng.gauss(0, 1) + rng.gauss(0, 0.03) for _ in range(8)]
    return [int(1000 * x / sum(y * y for y in direction) ** 0.5) for x in direction]


def many_ties(rng):
    return [rng.randint(-1, 1) for _ in range(3)]


def beyond_doubles(rng):
    return [10**9 + rng.randint(0, 3) for _ in range(4)]


@pytest.mark.parametrize(
    "draw", [varied_lengths, tight_clusters, many_ties, beyond_doubles]
)
@pytest.mark.parametrize("block_components", [200, 100_000])
def test_pruned_search_matches_brute_force(spark, draw, block_components):
    rng = random.Random(6)
    vectors = [(i, draw(rng)) for i in rng.sample(range(-5000, 5000), 3000)]
    queries = vectors[:60]
    result_df = top_k(table(spark, queries), table(spark, vectors), 5, block_components)
    assert_same_rows(result_df, brute_force_top_k(queries, vectors, 5))


def test_sample_matches_sql(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    assert_matches_sql(run_top_k(spark, data_dir), sql.TOP_K_INNER_PRODUCTS, data_dir)


def test_ignores_invalid_and_duplicate_vectors(spark):
    valid = [(1, [1, 2]), (2, [-3, -4, 9]), (3, []), (4, [0, 0]), (5, [7])]
    ignored = [
        (6, None),
        (7, [1, None]),
        (None, [9]),
        (8, [2**62]),
        (1, [1, 2]),
        (5, [6, 9]),
    ]
    vectors_df = table(spark, valid + ignored)
    assert_same_rows(
        top_k(vectors_df, vectors_df, 5), brute_force_top_k(valid, valid, 5)
    )


def test_empty_tables(spark):
    empty_df = table(spark, [])
    one_row_df = table(spark, [(1, [1])])
    for queries, vectors in (
        (empty_df, one_row_df),
        (one_row_df, empty_df),
        (one_row_df, one_row_df),
    ):
        assert top_k(queries, vectors, 5).collect() == []


def test_quantize_rounds_down_and_returns_null_for_unrepresentable_values(spark):
    values = [0.5, -0.001, float("nan"), float("inf"), None, 1e30]
    df = spark.createDataFrame([(values,)], "x array<float>").select(
        quantize(F.col("x"), 256)
    )
    assert df.first()[0] == [128, -1, None, None, None, None]
