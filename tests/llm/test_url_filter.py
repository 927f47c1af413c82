import random

import pytest

from sluicework.llm import queries, queries_sql, url_filter
from sluicework.llm.bloom import BlockedBloomFilter
from sluicework.llm.url_filter import apply_url_rules
from sluicework.operators.frames import create_small_dataframe
from tests.llm.corpus import assert_equals_sql, with_conflicting_columns
from tests.support import assert_rows_equal, physical_plan


def run_url_filter(spark, urls, rules, **options):
    pages_df = with_conflicting_columns(
        create_small_dataframe(spark, [(url,) for url in urls], "url string")
    )
    rules_df = create_small_dataframe(
        spark, rules, "host string, path string, verdict string"
    )
    return apply_url_rules(pages_df, rules_df, **options).select(
        "url", "host", "path", "rule", "verdict"
    )


def test_parses_urls_and_applies_longest_matching_rule(spark):
    long_path = "/es/" + "x" * 500_000
    expected = [
        (
            "https://WWW.Example.ORG/es/A?q=/x#y",
            "www.example.org",
            "/es/A",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/15",
            "example.org",
            "/en/15",
            "example.org/en/1",
            "block",
        ),
        (
            "http://example.org/en/15",
            "example.org",
            "/en/15",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        ("http://example.com:80/de/", "example.com:80", "/de/", None, "allow"),
        (
            "a?b://É.com/de/\nhttp://x.org/",
            "É.com",
            "/de/\nhttp://x.org/",
            "com/de/",
            "block",
        ),
        ("://com/de/", "com", "/de/", "com/de/", "block"),
        (
            f"ftp://example.org{long_path}",
            "example.org",
            long_path,
            "example.org/es/",
            "block",
        ),
        *[(url, "", "", None, "allow") for url in (None, None, "", "example.com/de/")],
    ]
    assert_rows_equal(
        run_url_filter(spark, [row[0] for row in expected], queries.URL_RULES), expected
    )


def test_resolves_ties_and_conflicts_and_ignores_invalid_rules(spark):
    rules = [
        ("a.b", "/", "allow"),
        ("b", "/xy", "block"),
        ("C", None, "allow"),
        ("c", "", "block"),
    ]
    rules += [
        (None, "/", "block"),
        ("", "", "block"),
        ("d", "/", None),
        ("d", "/", "perhaps"),
    ]
    result_df = run_url_filter(
        spark, ["x://a.b/xy", "x://c", "x://d/", None], rules
    ).select("rule", "verdict")
    assert_rows_equal(
        result_df, [("a.b/", "allow"), ("c", "block"), (None, "allow"), (None, "allow")]
    )


def test_handles_empty_rules_and_empty_pages(spark):
    assert_rows_equal(
        run_url_filter(spark, ["x://a/b"], [], default="block"),
        [("x://a/b", "a", "/b", None, "block")],
    )
    assert run_url_filter(spark, [], queries.URL_RULES).isEmpty()


@pytest.mark.parametrize("max_filter_blocks", [1, 1000])
def test_rules_above_broadcast_threshold_match_brute_force(
    spark, many_tasks, monkeypatch, max_filter_blocks
):
    monkeypatch.setattr(url_filter, "MAX_BROADCAST_RULE_BYTES", 0)
    rng = random.Random(3)

    def generate_host_and_path(min_length):
        host = ".".join(rng.choices("abcde", k=rng.randint(min_length, 4)))
        return host, "/" + "".join(rng.choices("xyz/", k=rng.randint(min_length, 5)))

    rules = {
        generate_host_and_path(2): rng.choice(url_filter.VERDICTS) for _ in range(1500)
    }
    expected = []
    for host, path in (generate_host_and_path(3) for _ in range(600)):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        best_rule = max(
            matching_rules,
            key=lambda rule: (len("".join(rule)), len(rule[0])),
            default=None,
        )
        expected.append(
            (
                f"x://{host}{path}",
                host,
                path,
                best_rule and "".join(best_rule),
                rules.get(best_rule, "allow"),
            )
        )
    rule_rows = [(*rule, verdict) for rule, verdict in rules.items()]
    assert_rows_equal(
        run_url_filter(
            spark,
            [row[0] for row in expected],
            rule_rows,
            max_filter_blocks=max_filter_blocks,
        ),
        expected,
    )


def test_bloom_filter_is_accurate_and_uses_broadcast_join_without_python_udfs(spark):
    hits_df = BlockedBloomFilter(spark.range(20_000), 20_000).possible_hits(
        spark.range(220_000), ["id"]
    )
    assert hits_df.filter("id < 20000").count() == 20_000
    assert hits_df.filter("id >= 20000").count() < 400
    assert "BroadcastHashJoin" in physical_plan(
        hits_df
    ) and "Python" not in physical_plan(hits_df)


def test_sample_page_verdicts_match_sql(spark, data_dir):
    assert_equals_sql(
        queries.url_verdicts(spark, data_dir),
        data_dir,
        "pages",
        queries_sql.URL_VERDICTS,
    )
