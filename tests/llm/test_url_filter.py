"""Test the URL range join against a SQL reference, hand-written cases and brute-force matching."""

import random

from screenledger.llm import plans, plans_sql, policy
from screenledger.llm.url_filter import apply_url_rules
from tests.llm.support import pages, fetch_sql_rows
from tests.support import assert_rows, frame, sample_dir

RULES_SCHEMA = "host string, path string, verdict string"


def test_sample_matches_sql_reference(spark):
    data_dir = sample_dir("sf0.1")
    expected = fetch_sql_rows(data_dir, "pages", plans_sql.URL_VERDICTS)
    assert_rows(plans.url_verdicts(spark, data_dir), expected)


def test_handles_edge_case_urls(spark):
    long_path = "/de/" + "x" * 300_000
    cases = {
        "HTTP://A.Example.ORG/en/17?x#y": (
            "a.example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org?to=http://a.com/de/": ("example.org", "", None, "allow"),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
        "http://É.com/fr/é\n": ("É.com", "/fr/é\n", "com/fr/", "allow"),
        f"http://com{long_path}": ("com", long_path, "com/de/", "block"),
        "file:///de/": ("", "/de/", None, "allow"),
        "example.com/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [*enumerate(cases), (0, next(iter(cases))), (None, None), (None, "")]
    verdicts_df = apply_url_rules(pages(spark, rows), policy.url_rules(spark))
    assert_rows(verdicts_df, [(page_id, *cases[url]) for page_id, url in rows])


def test_nested_rules_match_brute_force_across_ranges_with_skewed_urls(spark):
    rng = random.Random(1)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "ab", "a-b", "é"], k=rng.randint(1, 3)))
        path_parts = rng.choices(["x", "y", "/", "z" * 300], k=rng.randint(0, 4))
        return host, "/" + "".join(path_parts)

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(150)
    ]
    host_paths = [generate_host_and_path() for _ in range(1000)] + [rules[0][:2]] * 500

    def match_rule(host, path):
        matching_rules = [
            (len(rule_host + rule_path), len(rule_host), verdict, rule_host + rule_path)
            for rule_host, rule_path, verdict in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
        ]
        *_, verdict, rule = max(matching_rules, default=("block", None))
        return rule, verdict

    pages_df = pages(
        spark,
        [(n, f"http://{host}{path}") for n, (host, path) in enumerate(host_paths)],
    )
    verdicts_df = apply_url_rules(
        pages_df, frame(spark, RULES_SCHEMA, rules), default="block"
    )
    assert_rows(
        verdicts_df,
        [
            (n, *host_path, *match_rule(*host_path))
            for n, host_path in enumerate(host_paths)
        ],
    )


def test_handles_edge_case_rules_and_breaks_ties(spark):
    rules = [
        (None, "/", "block"),
        ("net", "/", None),
        ("ORG", None, "block"),
        ("com", "/", "allow"),
        ("com", "/", "block"),
        ("edu", "/xy", "block"),
        ("a.edu", "/", "allow"),
    ]
    urls = ["x://a.net/", "x://a.org", "x://a.com/", "x://a.edu/xy"]
    verdicts_df = apply_url_rules(
        pages(spark, enumerate(urls)), frame(spark, RULES_SCHEMA, rules)
    )
    expected = [
        (None, "allow"),
        ("org", "block"),
        ("com/", "block"),
        ("a.edu/", "allow"),
    ]
    assert_rows(verdicts_df.select("rule", "verdict"), expected)


def test_empty_tables(spark):
    empty_rules_df = frame(spark, RULES_SCHEMA, [])
    assert_rows(apply_url_rules(pages(spark, []), empty_rules_df), [])
    assert_rows(
        apply_url_rules(pages(spark, [(1, "x://a/")]), empty_rules_df),
        [(1, "a", "/", None, "allow")],
    )
