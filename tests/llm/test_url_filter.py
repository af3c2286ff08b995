import random
import re
from collections import Counter

import pytest

from feedweir.llm.queries import URL_RULES, url_verdicts
from feedweir.llm.sql import URL_VERDICTS_SQL
from feedweir.llm.url_filter import filter_urls
from tests.comparison import assert_matches_sql
from tests.helpers import collect_multiset, create_df
from tests.llm.corpus import add_conflicting_columns

RULES_SCHEMA = "host string, path string, verdict string"


def run_url_filter(spark, urls, rules, **options):
    pages_df = create_df(spark, "url string", [(url,) for url in urls])
    return filter_urls(pages_df, create_df(spark, RULES_SCHEMA, list(rules)), **options)


def match_rules_brute_force(url, rules):
    url_match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (url_match[1].encode().lower().decode(), url_match[2])
        if url_match
        else ("", "")
    )
    matching_rules = [
        (
            len(rule_host + rule_path),
            verdict == "block",
            len(rule_host),
            rule_host + rule_path,
            verdict,
        )
        for rule_host, rule_path, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    return url, host, path, *max(matching_rules, default=(None, "allow"))[-2:]


def test_query_matches_sql(spark, sample_dir):
    assert_matches_sql(url_verdicts(spark, sample_dir), URL_VERDICTS_SQL, sample_dir)


def test_handles_edge_case_urls(spark):
    expected = {
        None: ("", "", None, "allow"),
        "example.net/x": ("", "", None, "allow"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://example.net?/en/": ("example.net", "", None, "allow"),
        "HTTP://WWW.Example.NET/en/a?b#c": (
            "www.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://counterexample.net/en/": (
            "counterexample.net",
            "/en/",
            "net/",
            "block",
        ),
        "http://Ä.planet/": ("Ä.planet", "/", None, "allow"),
        "://net/://org/fr/": ("net", "/://org/fr/", "net/", "block"),
    }
    assert collect_multiset(run_url_filter(spark, expected, URL_RULES)) == Counter(
        (url, *result) for url, result in expected.items()
    )


@pytest.mark.parametrize("shuffled", [False, True])
def test_matches_brute_force_on_random_rules(spark, request, shuffled):
    if shuffled:
        request.getfixturevalue("no_broadcasts")
    rng = random.Random(1)

    def generate_string(alphabet, max_length):
        return "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))

    rules = [
        (
            generate_string("ab.", 3) + "a",
            rng.choice(["", "/" + generate_string("xy/", 3)]),
            verdict,
        )
        for verdict in ("allow", "block") * 20
    ]
    urls = [
        f"s://{generate_string('aAb.', 7)}{generate_string('/xy/?', 7)}"
        for _ in range(600)
    ] + [None] * 5
    urls.append("s://" + "b." * 50_000 + "a" + "/x" * 50_000)
    assert collect_multiset(run_url_filter(spark, urls, rules)) == Counter(
        match_rules_brute_force(url, rules) for url in urls
    )


def test_preserves_extra_columns_and_uses_no_python_udfs(spark):
    pages_df = create_df(spark, "url string", [("http://a.net/",)] * 2)
    pages_df = add_conflicting_columns(pages_df, "HOST", "rule", "prefix", "digest")
    result_df = filter_urls(pages_df, create_df(spark, RULES_SCHEMA, list(URL_RULES)))
    assert collect_multiset(result_df, "host", "rule", "prefix") == {
        ("a.net", "net/", "clash"): 2
    }
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_handles_empty_input_and_ignores_invalid_rules(spark):
    invalid_rules = [("", "/", "allow"), (None, "/", "allow"), ("net", None, "allow")]
    assert run_url_filter(spark, [], URL_RULES).isEmpty()
    result_df = run_url_filter(spark, ["http://a.net/"], invalid_rules, default="block")
    assert collect_multiset(result_df, "rule", "verdict") == {(None, "block"): 1}
