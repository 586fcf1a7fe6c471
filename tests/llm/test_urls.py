"""Matching URL rules through the token index gives the same verdicts as evaluating every rule."""

from footfall.llm import urls
from footfall.llm.queries import SITE_RULES, url_verdicts
from footfall.llm.queries_sql import URL_VERDICTS
from footfall.llm.urls import Rule, apply_url_rules, keyword_rules, rule_table
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    NO_BROADCAST_CONF,
    run_corpus_sql,
    add_conflicting_columns,
)
from tests.support import (
    LOW_LIMITS_CONF,
    assert_same_table,
    data_dir,
    executed_plans,
    collect_sorted_rows,
    settings,
)


def _collect_decisions(spark, frame, page_urls, rules):
    pages = frame([(url,) for url in page_urls], "url string")
    result = apply_url_rules(pages, rule_table(spark, rules))
    return {row.url: (row.rule, row.verdict) for row in result.collect()}


def test_query_matches_reference_sql(spark):
    dataset_dir = data_dir("sf0.1")
    assert_same_table(
        url_verdicts(spark, dataset_dir).toArrow(),
        run_corpus_sql(dataset_dir, URL_VERDICTS),
    )


def test_longest_site_rule_takes_precedence_with_keyword_fallback(spark, frame):
    # The URLs are synthetic.
    expected = {
        "http://a.EXAMPLE.net/en/1?x#y": ("example.net/en/", "allow"),
        "http://example.net/en": ("net/", "block"),
        "http://example.net/EN/": ("net/", "block"),
        "http://notexample.net/en/": ("net/", "block"),
        "http://example.net?/en/": (None, "allow"),
        "http://planet/": (None, "allow"),
        "http://exampleXcom/de/": (None, "allow"),
        "http://a.com/example.com/de/": (None, "allow"),
        "http://casino-win.org/fr/": ("org/fr/", "allow"),
        "http://casino-win.org/es/": ("*^casino^*", "block"),
        "http://roads.org/casino": (None, "allow"),
        "x://line\nbreak.net/?next=http://a.org/fr/": ("net/", "block"),
    }
    assert (
        _collect_decisions(spark, frame, expected, [*SITE_RULES, *keyword_rules()])
        == expected
    )


def test_partial_tokens_wildcards_and_ties(spark, frame):
    rules = [
        Rule("block", "a.io", "/down"),
        Rule("block", "*track*"),
        Rule("allow", "b.io", "/*.pdf^"),
        Rule("allow", "c.io", "/x(1)"),
        Rule("block", "C.io", "/x(1)"),
    ]
    expected = {
        "http://a.io/downloads": ("a.io/down", "block"),
        "http://mytracker.io": ("*track*", "block"),
        "http://d.io/track": (None, "allow"),
        "http://b.io/deep/er.pdf": ("b.io/*.pdf^", "allow"),
        "http://b.io/file.pdfx": (None, "allow"),
        "http://c.io/x(1)": ("c.io/x(1)", "block"),
    }
    with settings(spark, NO_BROADCAST_CONF):
        assert _collect_decisions(spark, frame, expected, rules) == expected


def test_rule_is_indexed_by_least_frequent_url_token(spark, frame):
    url_tokens = frame([("com",)] * 3 + [("shop",)] * 2 + [("cart",)], "token string")
    rules = [Rule("block", "shop.com", "/cart/"), Rule("block", "shop.com", "/cart")]
    index = urls._build_rule_index(
        rule_table(spark, rules), url_tokens.groupBy("token").count()
    )
    assert collect_sorted_rows(index, "rule", "token") == [
        ("shop.com/cart", "shop"),
        ("shop.com/cart/", "cart"),
    ]


def test_skewed_token_and_url_keys_are_salted(spark):
    # The URLs are synthetic.
    url_expr = "if(id % 3 = 0, 'http://a.net/', 'http://site' || id || if(id % 3 = 1, '.net/', '.org/'))"
    pages = spark.range(600, numPartitions=6).selectExpr("id", f"{url_expr} AS url")
    with settings(spark, LOW_LIMITS_CONF), executed_plans(spark) as plans:
        verdicts = collect_sorted_rows(
            apply_url_rules(pages, rule_table(spark, SITE_RULES)), "id", "verdict"
        )
    assert verdicts == [(n, "allow" if n % 3 == 2 else "block") for n in range(600)]
    assert sum("_lane" in plan for plan in plans) == 2


def test_edge_case_rows_are_preserved(spark, frame):
    long_path = "/de/" + "x/" * 100_000
    rows = [
        (None, None),
        (1, ""),
        (2, "example.net/"),
        *[(3, f"a://example.com{long_path}")] * 2,
    ]
    pages = add_conflicting_columns(
        frame(rows, "page_id long, url string"), "host", "address", "best"
    )
    result = apply_url_rules(pages, rule_table(spark, [*SITE_RULES, *SITE_RULES]))
    assert collect_sorted_rows(result, "page_id", "host", "path", "verdict") == [
        *[(page_id, "", "", "allow") for page_id in (None, 1, 2)],
        *[(3, "example.com", long_path, "block")] * 2,
    ]
    assert {
        result.first()[name] for name in (*CONFLICTING_COLUMNS[-1:], "address")
    } == {"extra"}
    assert apply_url_rules(pages.limit(0), rule_table(spark, SITE_RULES)).count() == 0
    assert (
        apply_url_rules(pages, rule_table(spark, []), "block")
        .filter("verdict = 'block'")
        .count()
        == 5
    )
