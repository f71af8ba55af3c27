import random
import re

import pytest

from changeledger.llm import sql
from changeledger.llm.__main__ import main
from changeledger.llm.jobs import URL_RULES, run_url_filter
from changeledger.llm.url_filter import apply_url_rules
from tests.comparison import assert_same_rows, initial_plan
from tests.llm.corpus import assert_matches_sql, with_conflicting_columns

pytestmark = pytest.mark.concurrent


def judged(spark, urls, rules, **options):
    pages_df = spark.createDataFrame(
        [(url, "stale") for url in urls], "url string, Verdict string"
    )
    rules_df = spark.createDataFrame(
        list(rules), "verdict string, host string, path string"
    )
    return apply_url_rules(with_conflicting_columns(pages_df), rules_df, **options)


def test_sample_matches_sql(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    assert_matches_sql(run_url_filter(spark, data_dir), sql.URL_VERDICTS, data_dir)


def test_nested_rules_and_edge_case_urls(spark):
    expected = [
        (
            "https://A.Example.COM/en/x?q#f",
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        (
            "x://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
        ("http://example.com?/en/", "example.com", "", None, "block"),
        ("http://x.net:80/es/", "x.net:80", "/es/", None, "block"),
        ("://net/fr/://com/", "net", "/fr/://com/", "net/fr/", "block"),
        ("http://É.com/\n", "É.com", "/\n", "com/", "allow"),
        ("http://com/" + "a" * 100_000, "com", "/" + "a" * 100_000, "com/", "allow"),
        ("example.com/en/", "", "", None, "block"),
        ("", "", "", None, "block"),
        (None, "", "", None, "block"),
        (None, "", "", None, "block"),
    ]
    rules = [
        *URL_RULES,
        *URL_RULES,
        ("allow", None, "/"),
        ("allow", "", ""),
        (None, "com", "/en"),
    ]
    result_df = judged(spark, [row[0] for row in expected], rules, default="block")
    assert_same_rows(
        result_df.select("url", "host", "path", "rule", "verdict"), expected
    )
    assert {(row.key, row["a.b"]) for row in result_df.collect()} == {
        ("extra", "extra")
    }
    assert "Join" not in initial_plan(result_df)


def test_many_rules_with_skewed_host_match_brute_force(spark):
    rng = random.Random(3)

    def make_host():
        return ".".join(
            rng.choices(["a", "ab", "a-b", "b", "a0", ""], k=rng.randint(1, 4))
        )

    def make_path():
        return "".join(rng.choices(["/x", "/xy", "/"], k=rng.randint(0, 3)))

    rules = [
        (rng.choice(["allow", "block"]), make_host(), make_path() or None)
        for _ in range(150)
    ]
    urls = [
        f"http://{rng.choice([make_host(), 'b.a.a'])}{make_path()}?{i}"
        for i in range(1500)
    ]
    expected = []
    for url in urls:
        url_host, url_path = re.search(r"://([^/?]*)([^?]*)", url).groups()
        matches = [
            (len(h + (p or "")), len(h), h + (p or ""), verdict)
            for verdict, h, p in rules
            if h and f".{url_host}".endswith(f".{h}") and url_path.startswith(p or "")
        ]
        expected.append((url, *max(matches, default=(0, 0, None, "allow"))[2:]))
    assert_same_rows(
        judged(spark, urls, rules).select("url", "rule", "verdict"), expected
    )


def test_empty_tables(spark):
    assert judged(spark, [], URL_RULES).collect() == []
    assert_same_rows(
        judged(spark, ["http://a/"], []).select("rule", "verdict"), [(None, "allow")]
    )


def test_cli_accepts_rules_table(spark, data_root, tmp_path):
    rules_dir = f"{tmp_path}/rules"
    output_dir = f"{tmp_path}/saved"
    spark.sql("SELECT 'block' AS verdict, 'ORG' AS host, '' AS path").write.parquet(
        rules_dir
    )
    args = ["url_filter", "--input", f"{data_root}/sf0.001"]
    main([*args, "--set", f"rules={rules_dir}", "--save", output_dir])
    df = (
        spark.read.parquet(output_dir)
        .selectExpr("endswith(host, '.org')", "verdict")
        .distinct()
    )
    assert_same_rows(df, [(True, "block"), (False, "allow")])
