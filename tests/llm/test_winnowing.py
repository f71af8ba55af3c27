import random
from functools import reduce

import pytest
from pyspark.sql import functions as F

from changeledger.llm.winnowing import (
    Winnowing,
    format_fingerprint,
    fingerprint_documents,
    jaccard_similarity,
    find_shared_passages,
)
from tests.comparison import initial_plan
from tests.llm.corpus import documents, edge_case_rows, random_text

pytestmark = pytest.mark.concurrent


def gram_hashes(word_hashes: list[int], k: int) -> list[int]:
    """Compute each k-gram's cyclic polynomial hash from scratch, as a signed 64-bit integer."""

    def update_hash(acc: int, word_hash: int) -> int:
        return ((acc << 1 | acc >> 63) ^ word_hash) % 2**64

    padded = word_hashes + [0] * (k - len(word_hashes)) if word_hashes else []
    hashes = (
        reduce(update_hash, padded[i : i + k], 0) for i in range(len(padded) - k + 1)
    )
    return [value - (value >> 63 << 64) for value in hashes]


def reference_fingerprints(hashes: list[int], window: int) -> list[tuple]:
    positions = range(len(hashes))
    windows = (
        positions[i : i + window] for i in positions[: max(1, len(hashes) - window + 1)]
    )
    min_positions = {
        min(reversed(indices), key=hashes.__getitem__) for indices in windows
    }
    return [(pos, hashes[pos]) for pos in sorted(min_positions)]


@pytest.mark.parametrize("winnowing", [Winnowing(), Winnowing(1, 1), Winnowing(3, 5)])
def test_fingerprints_match_reference_implementation(spark, winnowing):
    rng = random.Random(10)
    texts = [random_text(rng, count) for count in (*range(32), 53, 400)]
    texts += ["a " * 40, "a b " * 30, " ".join(rng.choices("ab", k=200))]
    hash_expr = F.expr(
        "transform(regexp_extract_all(text, '[a-z]+', 0), word -> xxhash64(word))"
    )
    df = fingerprint_documents(documents(spark, list(enumerate(texts))), winnowing)
    for word_hashes, fingerprints in df.select(hash_expr, "marks").collect():
        expected = reference_fingerprints(
            gram_hashes(word_hashes, winnowing.k), winnowing.window
        )
        assert list(map(tuple, fingerprints)) == expected


def test_finds_all_passages_of_guaranteed_length_at_correct_positions(spark):
    rng = random.Random(11)
    length = Winnowing().guaranteed_words
    source = [f"s{i}" for i in range(300)]
    rows = [(0, " ".join(source))]
    for i in range(1, 200):
        rows.append(
            (
                i,
                f"{random_text(rng, 20)} {' '.join(source[i : i + length]).upper()} end{i}",
            )
        )
    matches = find_shared_passages(documents(spark, rows)).collect()
    assert {row.doc_id for row in matches if row.first_doc_id == 0} == set(
        range(1, 200)
    )
    words = {doc_id: text.lower().split() for doc_id, text in rows}
    for doc_id, pos, first_doc_id, first_pos in matches:
        assert (
            words[doc_id][pos : pos + 5]
            == words[first_doc_id][first_pos : first_pos + 5]
        )


def test_jaccard_similarity_approximates_text_overlap(spark):
    rng, winnow = random.Random(12), Winnowing().marks
    a, b, c = (random_text(rng, 2000) for _ in range(3))
    cjk_text = "".join(chr(0x4E00 + rng.randrange(5000)) for _ in range(3000))
    half_overlap_pairs = [(f"{a} {b}", f"{a} {c}"), (cjk_text[:2000], cjk_text[1000:])]
    pairs = [(a, a), *half_overlap_pairs, (a, b), (a, ""), (None, "")]
    df = spark.createDataFrame(pairs, "x string, y string")
    scores = [
        row[0]
        for row in df.select(jaccard_similarity(winnow("x"), winnow("y"))).collect()
    ]
    assert scores == pytest.approx([1, 1 / 3, 1 / 3, 0, 0, 1], abs=0.04)


def test_fingerprints_edge_cases_without_python_udf_or_shuffle(spark):
    df = fingerprint_documents(documents(spark, edge_case_rows()))
    rows = df.select(
        "doc_id", "marks", format_fingerprint("marks").alias("listed")
    ).collect()
    by_id = {row.doc_id: row for row in rows}
    assert len(rows) == len(edge_case_rows())
    assert [by_id[i].listed for i in (9001, 9002, 9003)] == ["", "", ""]
    assert (
        by_id[9004].listed.startswith("0:") and by_id[9005].marks[-1].position > 59_980
    )
    assert not any(node in initial_plan(df) for node in ("Python", "Arrow", "Exchange"))
    assert fingerprint_documents(documents(spark, [])).collect() == []
