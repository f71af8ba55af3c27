import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from changeledger.llm import sql
from changeledger.llm.jobs import run_near_duplicates
from changeledger.llm.minhash import MinHash
from changeledger.llm.near_duplicates import drop_near_duplicates, near_duplicates
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    assert_matches_sql,
    documents,
    edge_case_rows,
    random_text,
    words,
)

pytestmark = pytest.mark.concurrent


def shingles(text: str | None) -> set[tuple]:
    tokens = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return {
        tuple(tokens[i : i + 5])
        for i in range(max(len(tokens) - 4, min(len(tokens), 1)))
    }


def brute_force_near_duplicates(rows: list[tuple]) -> list[tuple]:
    shingle_sets, groups = [shingles(row[1]) for row in rows], list(range(len(rows)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        overlap = len(a & b)
        if overlap and 100 * overlap >= 75 * (len(a) + len(b) - overlap):
            old_group, new_group = groups[j], groups[i]
            groups = [new_group if group == old_group else group for group in groups]
    group_doc_ids = [
        (group, row[0]) for group, row in zip(groups, rows) if row[0] is not None
    ]
    min_id_by_group = dict(sorted(group_doc_ids, reverse=True))
    return [
        (
            row[0],
            len(shingle_set),
            min_id_by_group.get(group),
            row[0] == min_id_by_group.get(group),
        )
        for row, shingle_set, group in zip(rows, shingle_sets, groups)
    ]


def apply_random_edits(
    rng: random.Random, original: list[str], num_edits: int
) -> list[str]:
    edited = list(original)
    for index in rng.sample(range(len(edited)), num_edits):
        edited[index] = f"w{rng.random()}"
    return edited


def test_sample_data_matches_sql(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    assert_matches_sql(
        run_near_duplicates(spark, data_dir), sql.NEAR_DUPLICATES, data_dir
    )


def test_large_groups_transitive_chains_and_edge_cases_match_brute_force(spark):
    rng = random.Random(1)
    base = words(rng, 150)
    passage = random_text(rng, 60)
    chain = [words(rng, 100)]
    for _ in range(40):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    unique_words = [f"n{i}" for i in range(104)]
    texts = [
        *(
            " ".join(apply_random_edits(rng, base, rng.randint(0, 7)))
            for _ in range(200)
        ),
        *map(" ".join, chain),
        *(f"{passage} {random_text(rng, rng.randint(5, 60))}" for _ in range(60)),
        " ".join(unique_words),
        " ".join(unique_words[:79]),
        " ".join(unique_words[-78:]),
        *("Short  Text", "short\ttext", "short text too", "É", "é"),
    ]
    rng.shuffle(texts)
    rows = [*enumerate(texts), *edge_case_rows(), (None, " ".join(base))]
    assert_same_rows(
        near_duplicates(documents(spark, rows), block_nodes=8),
        brute_force_near_duplicates(rows),
    )


def test_deduplication_keeps_one_complete_row_per_group(spark):
    text = random_text(random.Random(2), 80)
    rows = [
        (5, text, "web"),
        (3, f"{text} more", "books"),
        (None, text, "web"),
        *edge_case_rows(),
    ]
    expected = [rows[1], *dict.fromkeys(edge_case_rows())]
    assert_same_rows(
        drop_near_duplicates(documents(spark, rows)), documents(spark, expected)
    )


def test_empty_input_has_no_groups(spark):
    assert near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize("bits", [1, 2, 4])
def test_jaccard_estimates_are_corrected_for_hash_collisions(bits):
    minhash = MinHash(bits=bits)
    rng = random.Random(bits)
    for num_edits in (0, 5, 20, 200):
        originals = [words(rng, 200) for _ in range(100)]
        texts = [
            " ".join(text)
            for base in originals
            for text in (base, apply_random_edits(rng, base, num_edits))
        ]
        signatures = minhash.signatures(
            minhash.minima(minhash.shingle_sets(pa.array(texts)))
        )
        estimates = minhash.estimates(signatures[::2], signatures[1::2]).diagonal()
        shingle_sets = list(map(shingles, texts))
        exact = [
            len(a & b) / len(a | b)
            for a, b in zip(shingle_sets[::2], shingle_sets[1::2])
        ]
        assert signatures[0].nbytes == 128 * bits // 8
        assert estimates.mean() == pytest.approx(np.mean(exact), abs=0.025)
