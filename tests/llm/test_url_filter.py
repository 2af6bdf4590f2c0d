import random
from fnmatch import fnmatchcase

import pytest
from pyspark.errors import PySparkException

from tests.comparing import collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_PAGES,
    to_arrow_table,
    row_multiset,
    with_clashing_columns,
)
from weatherlake.llm.production import URL_RULES
from weatherlake.llm.url_filter import (
    apply_url_rules,
    build_rule_index,
    create_url_rules,
)


@pytest.fixture
def pages(spark):
    return lambda rows: spark.createDataFrame(to_arrow_table("pages", rows))


def test_parses_host_and_path_and_applies_longest_matching_rule(spark, pages):
    verdicts = row_multiset(
        apply_url_rules(
            with_clashing_columns(pages(EDGE_CASE_PAGES)),
            create_url_rules(spark, URL_RULES),
        )
    )
    assert (
        verdicts.total() == len(EDGE_CASE_PAGES)
        and verdicts[1, "example.org", "/es/page", "example.org/es/", "block"] == 2
    )
    assert set(verdicts) > {
        (1, "www.example.org", "/en/12", "example.org/en/1", "block"),
        (None, "a.example.org", "/EN/1", "org/", "allow"),
        (3, "badexample.org", "/es/", "org/", "allow"),
        (5, "example.org", "", None, "allow"),
        (7, "", "", None, "allow"),
        (8, "", "", None, "allow"),
        (10, "b:", "//shop.com/de/", None, "allow"),
        (12, "Äb.com", "/fr/", "com/fr/", "allow"),
    }


@pytest.mark.usefixtures("heavy_keys_split")
def test_indexed_rule_lookup_matches_brute_force(spark, pages):
    rng = random.Random(3)

    def generate_host_and_path(segments):
        host, path = (rng.choices(segments, k=rng.randint(1, 3)) for _ in range(2))
        return ".".join(host), "/" + "/".join(path)

    def matches_rule(rule, host, path):
        return (
            fnmatchcase(host, rule[0]) or fnmatchcase(host, f"*.{rule[0]}")
        ) and fnmatchcase(path, f"{rule[1]}*")

    literal_segments = ["ad", "ads", "x-1", "a+b", "(é)", "news"]
    rules = [
        (
            rng.choice(["allow", "block"]),
            generate_host_and_path([*literal_segments, "*", "a*", "*s"]),
        )
        for _ in range(150)
    ]
    addresses = [generate_host_and_path(literal_segments) for _ in range(400)]
    expected = set()
    for page_id, address in enumerate(addresses):
        matches = [
            ("".join(rule), action)
            for action, rule in rules
            if matches_rule(rule, *address)
        ]
        best_match = min(
            matches,
            key=lambda match: (-len(match[0]), match[1] != "block", match[0]),
            default=(None, "block"),
        )
        expected.add((page_id, *best_match))

    pages_df = pages(
        [
            (page_id, "http://" + "".join(address))
            for page_id, address in enumerate(addresses)
        ]
    )
    verdicts_df = apply_url_rules(
        pages_df,
        create_url_rules(spark, [(action, "".join(rule)) for action, rule in rules]),
        default="block",
    )
    assert (
        set(collect_tuples(verdicts_df, "page_id", "rule", "verdict")) == expected
        and len({row[1] for row in expected}) > 20
    )


def test_rule_is_indexed_by_least_frequent_complete_token(spark, build):
    tokens_df = build.frame(
        [(token,) for token in ["", "org", "en"] * 3 + ["", "shop"]], token="string"
    )
    rules_df = create_url_rules(
        spark,
        [
            ("block", pattern)
            for pattern in ("shop.org/en/", "org/en/1", "org/new/", "*/x*")
        ],
    )
    index = dict(collect_tuples(build_rule_index(rules_df, tokens_df), "rule", "token"))
    assert index == {
        "shop.org/en/": "shop",
        "org/en/1": "org",
        "org/new/": "new",
        "*/x*": "",
    }


def test_null_host_or_path_is_wildcard_and_null_action_disables_rule(pages, build):
    rules_df = build.frame(
        [("block", None, "/a"), (None, "org", None)],
        action="string",
        host="string",
        path="string",
    )
    verdicts_df = apply_url_rules(
        pages([(1, "http://x.org/a"), (2, "http://x.org/b")]), rules_df
    )
    assert sorted(collect_tuples(verdicts_df, "page_id", "rule", "verdict")) == [
        (1, "/a", "block"),
        (2, None, "allow"),
    ]


def test_empty_rules_fall_back_to_default_action(spark, pages):
    assert collect_tuples(
        apply_url_rules(pages(EDGE_CASE_PAGES[:1]), create_url_rules(spark, [])),
        "rule",
        "verdict",
    ) == [(None, "allow")]


def test_unknown_action_raises(spark, pages):
    with pytest.raises(PySparkException, match="action must be"):
        apply_url_rules(
            pages(EDGE_CASE_PAGES), create_url_rules(spark, [("deny", "org/")])
        )
