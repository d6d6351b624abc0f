"""Tests for URL parsing, filter rules and learned path templates. All sites are fictitious."""

import re

import pytest
from pyspark.sql.functions import col

from tallymart.llm import queries
from tallymart.llm.url_filter import (
    TemplateTree,
    fit_template_tree,
    is_junk_page,
    judge_urls,
)
from tests.llm.support import collect_by_id, read_table_rows, with_conflicting_columns
from tests.support import collect_sorted_rows


def make_pages(spark, rows):
    return spark.createDataFrame(list(rows), "url string, bad boolean").coalesce(2)


def classify_urls(spark, tree, urls, *columns, rules=()):
    verdicts_df = judge_urls(
        make_pages(spark, [(url, None) for url in urls]), tree, rules
    )
    return {row[0]: row[1:] for row in verdicts_df.select("url", *columns).collect()}


@pytest.fixture(scope="module")
def tree(spark):
    sections = ("news", "sport", "food")
    rows = [
        *(
            (f"http://a.test/{s}/{n}.html", n % 20 == 0)
            for s in sections
            for n in range(60)
        ),
        *((f"http://a.test/{s}/print/{n}", True) for s in sections for n in range(3)),
        *((f"http://a.test/tag/{'x' * n}?page=2", n != 7) for n in range(1, 40)),
        *((f"http://b.test/tag/{n:032x}", False) for n in range(40)),
        *((f"http://spam.test/{'y' * n}", True) for n in range(1, 40)),
        *[("http://once.test/page", True), ("http://deep.test" + "/d" * 5000, False)],
        *[("http://unlabelled.test/", None), (None, False)],
    ]
    return fit_template_tree(make_pages(spark, rows), col("bad"))


def test_assigns_templates_and_verdicts(spark, tree):
    expected = {
        "https://A.test/tag/unseen": ("/tag/*", "block"),
        "http://a.test/sport/999.html": ("/*/{n}.html", "allow"),
        "http://a.test/travel/1.html": ("/*/{n}.html", "allow"),
        # Three pages per section is too small a sample, but the merged sections have nine.
        "http://a.test/travel/print/5": ("/*/print/{n}", "block"),
        f"http://b.test/tag/{'ab12' * 8}": ("/tag/{id}", "allow"),
        "http://spam.test/any/thing": ("/*/*", "block"),
        "http://once.test/page": ("/*", "allow"),
        "http://unlabelled.test/": ("/", "allow"),
        "http://new.test" + "/d" * 5000: ("/*" * 6, "allow"),
    }
    assert classify_urls(spark, tree, expected, "template", "verdict") == expected


def test_tree_gives_same_results_after_save_and_load(spark, tree, tmp_path):
    tree.save(str(tmp_path))
    urls = [
        "http://a.test/tag/x",
        "http://a.test/news/print/5",
        "http://new.test" + "/d" * 9,
    ]
    loaded_tree = TemplateTree.load(spark, str(tmp_path))
    columns = ("template", "purity")
    assert classify_urls(spark, loaded_tree, urls, *columns) == classify_urls(
        spark, tree, urls, *columns
    )


def test_purity_is_smoothed_towards_host_and_global_priors(spark):
    rows = [
        *[("x://a/bad", True)] * 8,
        *[("x://a", False)] * 2,
        *[("x://b/", False)] * 10,
    ]
    tree = fit_template_tree(make_pages(spark, rows), col("bad"))
    host_purity = (8 + 2 * 0.4) / 12
    purities = classify_urls(
        spark, tree, ["x://a/bad", "x://a/other", "x://c"], "purity"
    )
    assert purities == {
        "x://a/bad": (pytest.approx((8 + 2 * host_purity) / 10),),
        "x://a/other": (pytest.approx(host_purity),),
        "x://c": (None,),
    }


def test_distinguishes_paths_that_differ_only_beyond_max_depth(spark):
    sections = ("news", "sport", "food", "ads")
    rows = [(f"x://a/one/two/{s}/{n}", s == "ads") for s in sections for n in range(20)]
    tree = fit_template_tree(make_pages(spark, rows), col("bad"), max_depth=2)
    expected = {
        "x://a/one/two/ads/77": ("/one/two/ads/{n}", "block"),
        "x://a/one/two/news/77": ("/one/*", "allow"),
    }
    assert classify_urls(spark, tree, expected, "template", "verdict") == expected


def test_parses_host_and_path_and_applies_longest_matching_rule(spark, tree):
    expected = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "example.net/en/": ("", "", None, "allow"),
        "ftp://M.EXAMPLE.net/en/A?x=/#y": (
            "m.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://net/": ("net", "/", "net/", "block"),
        "http://example.net?next=http://a.org/fr/": ("example.net", "", None, "allow"),
        "://É.internet/a\nb": ("É.internet", "/a\nb", None, "allow"),
        "http://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
    }
    columns = "host", "path", "rule", "verdict"
    assert (
        classify_urls(spark, tree, expected, *columns, rules=queries.URL_RULES)
        == expected
    )


def test_handles_duplicates_conflicting_columns_and_empty_input(spark, tree):
    pages_df = make_pages(spark, [("http://spam.test/x", True)] * 2)
    pages_df = with_conflicting_columns(
        pages_df, "host", "Verdict", "row", "segments", "pages"
    )
    actual = collect_sorted_rows(
        judge_urls(pages_df, tree), "row", "segments", "host", "verdict"
    )
    assert actual == [("mine", "mine", "spam.test", "block")] * 2
    assert judge_urls(pages_df.limit(0), tree).collect() == []
    empty_tree = fit_template_tree(pages_df.limit(0), col("bad"))
    assert (
        collect_sorted_rows(judge_urls(pages_df, empty_tree), "verdict")
        == [("allow",)] * 2
    )


def test_long_url_path_is_not_truncated(spark, tree):
    path = "/" + "a-" * 400_000 + "z"
    (actual,) = classify_urls(
        spark, tree, [f"http://spam.test{path}"], "path", "verdict"
    ).values()
    assert actual == (path, "block")


def test_pages_with_little_visible_prose_are_junk(spark):
    labels = {
        "<script>$$$('</p>###')</script><p>Plain fish &amp; chips.</p><!-- %%%%%% -->": False,
        "<p>buy$$$ now### &amp;&amp;&amp;</p>": True,
        "<html><script>unclosed": True,
        None: None,
    }
    pages_df = spark.createDataFrame([(html,) for html in labels], "html string")
    assert dict(pages_df.select("html", is_junk_page(col("html"))).collect()) == labels


def test_url_verdicts_on_sample_data(spark, sample):
    verdicts = collect_by_id(queries.url_verdicts(spark, sample))
    for page in read_table_rows(sample, "pages"):
        host, path = re.search(r"://([^/?#]*)([^?#]*)", page["url"]).groups()
        matching_rules = [
            (rule.host + rule.path, rule.verdict)
            for rule in queries.URL_RULES
            if f".{host}".lower().endswith(f".{rule.host}")
            and path.startswith(rule.path)
        ]
        longest_match = max(
            matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")
        )
        assert verdicts[page["page_id"]][1:5] == (host.lower(), path, *longest_match)
