"""Tests for trie-based URL rule matching against a linear scan of all rules."""

from random import Random

import pytest

from foldcast.llm.url_filter import VERDICTS, UrlRule, classify_urls
from tests.support import to_sorted_tuples

PAGES_SCHEMA = "page_id bigint, url string"


@pytest.mark.parametrize("rules_per_trie", [1000, 25])
def test_uses_longest_matching_rule_and_prefers_block_on_ties(table, rules_per_trie):
    rng = Random(1)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 3)))
        return host, "".join(rng.choices(["/", "/x", "/xy"], k=rng.randrange(4)))

    rules = [
        UrlRule(rng.choice(VERDICTS), *generate_host_and_path()) for _ in range(60)
    ]
    pages, expected = [], []
    for page_id, (host, path) in enumerate(
        generate_host_and_path() for _ in range(400)
    ):
        matches = [
            (len(rule.host + rule.path), rule.verdict, rule.host + rule.path)
            for rule in rules
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        pages.append((page_id, f"https://{host.upper()}{path}?next=/x#/xy"))
        expected.append((page_id, *max(matches, default=(0, "allow", None))[1:]))
    classified_df = classify_urls(
        table(PAGES_SCHEMA, pages), rules, rules_per_trie=rules_per_trie
    )
    assert to_sorted_tuples(classified_df, "page_id", "verdict", "rule") == expected


def test_handles_malformed_urls_rule_edge_cases_and_column_collisions(table):
    urls = [None, "", "a.net/x", "x://É.NET", "://a.net#/", "a://me@b.net.:80/?u=c://d"]
    urls += ["a://b.net/\n" + "/x" * 200_000] * 2
    pages_df = table(
        f"{PAGES_SCHEMA}, rule int, location int",
        [(*row, 1, 2) for row in enumerate(urls)],
    )
    rules = [UrlRule("allow", "NET", "/")]
    rows = sorted(classify_urls(pages_df, rules, default="block").collect())
    assert [(row.host, row.path[:2], row.rule, row.verdict) for row in rows] == [
        *[("", "", None, "block")] * 3,
        ("É.net", "", None, "block"),
        ("a.net", "", None, "block"),
        ("me@b.net.:80", "/", None, "block"),
        *[("b.net", "/\n", "net/", "allow")] * 2,
    ]
    assert {row.location for row in rows} == {2}
    assert (
        classify_urls(pages_df.filter("page_id = 5"), rules, bare_hosts=True)
        .first()
        .rule
        == "net/"
    )
    assert {row.verdict for row in classify_urls(pages_df, []).collect()} == {"allow"}
    assert classify_urls(pages_df.limit(0), rules).collect() == []
    with pytest.raises(ValueError):
        classify_urls(pages_df, [UrlRule("maybe", "net")])
