"""Tests for URL filtering. All URLs are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from natalink.llm import queries
from natalink.llm.url_filter import ALLOW, BLOCK, Rule, TreeSettings, classify_urls
from tests.llm.corpora import with_conflicting_columns, words
from tests.support import assert_matches_sql, assert_same_rows, frame

PAGES_SCHEMA = "page_id long, url string, is_bad boolean"


def make_labeled_urls(pattern, bad=0, good=0, unknown=2):
    labels = [True] * bad + [False] * good + [None] * unknown
    slugs = words(pattern, len(labels))
    return [
        (n, f"https://{pattern.format(n=n, slug=slugs[n])}?page={n}", label)
        for n, label in enumerate(labels)
    ]


def test_templates_are_learned_merged_and_classified_per_host(spark):
    rows = [
        *make_labeled_urls("mixed.test/ads/{slug}/{n}.html", bad=20, good=1),
        *make_labeled_urls("mixed.test/news/{slug}", good=20),
        *make_labeled_urls("mixed.test/unlabelled/{n}", unknown=9),
        *make_labeled_urls("mixed.test/few/{n}", bad=3, unknown=4),
        *make_labeled_urls("clean.test/ads/{slug}/{n}.html", good=20),
        *make_labeled_urls("ruled.test/ads/{n}", bad=20),
    ]
    # No single language has enough labels, but the merged casino template does.
    for language in ("en", "de", "fr"):
        rows += make_labeled_urls(f"shop.test/{language}/casino/{{n}}", bad=5)
        rows += make_labeled_urls(f"shop.test/{language}/help/{{n}}", good=5)
    classified_df = classify_urls(
        frame(spark, rows, PAGES_SCHEMA), [Rule(ALLOW, "ruled.test")]
    )
    assert_same_rows(
        classified_df.groupBy("host", "template", "purity", "verdict").count(),
        [
            ("mixed.test", "/ads/*/{n}.html", 21 / 26, BLOCK, 23),
            ("mixed.test", "/news/*", 1 / 25, ALLOW, 22),
            ("mixed.test", "/unlabelled/{n}", 1 / 5, ALLOW, 9),
            ("mixed.test", "/few/{n}", 4 / 8, ALLOW, 7),
            ("clean.test", "/ads/*/{n}.html", 1 / 25, ALLOW, 22),
            ("ruled.test", "/ads/{n}", 21 / 25, ALLOW, 22),
            ("shop.test", "/*/casino/{n}", 16 / 20, BLOCK, 21),
            ("shop.test", "/*/help/{n}", 1 / 20, ALLOW, 21),
        ],
    )


def test_handles_edge_case_urls_and_rule_length_ties(spark):
    deep_path = "/a" * 50_000
    rules = [Rule(ALLOW, "a.test"), Rule(BLOCK, "test", "/x/")]
    cases = [
        (None, None, "", "", None, ALLOW, "/"),
        (1, "", "", "", None, ALLOW, "/"),
        (1, "HTTP://A.Test/x/", "a.test", "/x/", "test/x/", BLOCK, "/*"),
        (1, "HTTP://A.Test/x/", "a.test", "/x/", "test/x/", BLOCK, "/*"),
        (
            2,
            f"ftp://É.a.test{deep_path}#end",
            "É.a.test",
            deep_path,
            "a.test/",
            ALLOW,
            "/*/*",
        ),
    ]
    pages_df = frame(spark, [(*case[:2], None) for case in cases], PAGES_SCHEMA)
    pages_df = with_conflicting_columns(pages_df, "id host path rule verdict shape row")
    classified_df = classify_urls(pages_df, rules, settings=TreeSettings(depth=2)).drop(
        "purity"
    )
    assert_same_rows(classified_df, [(case[0], *case[2:]) for case in cases])


def test_empty_input_returns_no_rows(spark):
    assert classify_urls(frame(spark, [], PAGES_SCHEMA)).collect() == []


def test_rule_rejects_invalid_verdict():
    with pytest.raises(ValueError, match="allow or block"):
        Rule("deny", "a.test")


def test_rule_verdicts_match_sql_and_unmatched_urls_use_labels(spark, tmp_path):
    urls = [
        None,
        "example.net/en/",
        "http://a.net",
        "http://a.net?x=/",
        "http://NET/",
        "://net/en/",
        "http://badexample.net/en/",
        "http://m.EXAMPLE.net/en/1",
        "http://example.net/EN/",
        "http://example.net:80/",
        "http://planet/",
        "http://example.com/de",
        "x?y=http://a.org/fr/",
        "http://example.com/de/\n#http://a.org/fr/",
        *(f"http://farm.test/{n}" for n in range(30)),
    ]
    pq.write_table(
        pa.table({"page_id": range(len(urls)), "url": urls}), tmp_path / "pages.parquet"
    )
    labels = {"doc_id": range(20), "quality": [0] * 20, "toxic": [None, 0] * 10}
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")
    classified_df = queries.url_verdicts(spark, str(tmp_path)).checkpoint()
    verdict_expr = "IF(rule IS NULL, NULL, verdict) AS verdict"
    rule_verdicts_df = classified_df.selectExpr(
        "page_id", "host", "path", "rule", verdict_expr
    )
    assert_matches_sql(rule_verdicts_df, queries.URL_RULES_SQL, str(tmp_path))
    model_blocked_df = classified_df.filter(
        "rule IS NULL AND verdict = 'block'"
    ).select("host")
    assert_same_rows(model_blocked_df, [("farm.test",)] * 30)
