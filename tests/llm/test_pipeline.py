import re
from collections import Counter

import pytest

import corpus_pipeline
from changeledger.llm.tables import read_table
from tests.llm.corpus import documents, edge_case_rows
from tests.llm.test_near_duplicates import brute_force_near_duplicates

pytestmark = pytest.mark.concurrent


def read_stage_results(spark, output_dir):
    return [
        spark.read.parquet(f"{output_dir}/{name}") for name, _ in corpus_pipeline.STAGES
    ]


def test_each_stage_processes_previous_stage_output(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.01"
    corpus_pipeline.run(spark, data_dir, str(tmp_path))
    filtered, deduplicated, masked, mixed, packed = (
        df.collect() for df in read_stage_results(spark, tmp_path)
    )

    retained_ids = {row.doc_id for row in filtered}
    confusion_matrix = Counter(
        (q, i in retained_ids)
        for i, q, _ in read_table(spark, data_dir, "labels").collect()
    )
    assert confusion_matrix[1, False] <= 2 and confusion_matrix[0, True] <= 3

    groups = brute_force_near_duplicates(filtered)
    assert sorted(row.doc_id for row in deduplicated) == sorted(
        row[0] for row in groups if row[3]
    )
    assert len(masked) == len(deduplicated) < len(filtered)

    secret_re = re.compile("AKIA[A-Z0-9]{14}|[0-9a-f]{16}")
    assert any(secret_re.search(row.text) for row in deduplicated)
    assert all(
        not secret_re.search(row.text) and row.n_chars == len(row.text)
        for row in masked
    )

    assert set(mixed) < set(masked) and set(Counter(mixed).values()) == {1, 2, 3}
    first_chunks = [chunk for chunk in packed if chunk.start == 0]
    assert Counter(chunk.doc_id for chunk in first_chunks) == Counter(
        row.doc_id for row in mixed
    )
    assert sum(chunk.length for chunk in packed) == sum(
        chunk.doc_tokens for chunk in first_chunks
    )


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_stages_preserve_input_schema(spark, tmp_path, rows):
    docs = documents(spark, rows)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.createDataFrame(
        [(row[0], 1) for row in rows], "doc_id long, quality int"
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")

    packed = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/stages")
    *stage_results, _ = read_stage_results(spark, f"{tmp_path}/stages")
    assert all(result.dtypes == docs.dtypes for result in stage_results)
    assert [result.count() for result in stage_results[:3]] == [
        len(rows),
        *[len(set(rows))] * 2,
    ]
    assert packed.filter("start = 0").count() == stage_results[-1].count()
