"""Tests for URL rules and path templates. All URLs are synthetic."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from slidetally.llm import queries
from slidetally.llm.corpus import read
from slidetally.llm.queries import URL_RULES
from slidetally.llm.urls import Rule, classify_urls, label_by_keywords
from tests.llm import corpora
from tests.llm.corpora import create_df
from tests.support import row_multiset, get_final_plan, rows


def by_rules(url: str | None) -> tuple:
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = corpora.ascii_lower(host), slash + path
    matching_rules = [
        (rule.host + rule.path, rule.verdict)
        for rule in URL_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")),
    )


def test_rules_match_reference_on_edge_case_urls(spark):
    urls = [
        *(
            None,
            "",
            "example.net/en/",
            "://",
            "a://",
            "http://example.net",
            "http://net/",
        ),
        *(
            "HTTP://WWW.Example.NET/en/A?b=/c#d",
            "http://example.net/EN/",
            "http://example.net/en",
        ),
        *("http://badexample.net/en/", "http://planet/", "http://example.com?x/de/"),
        *("http://example.com:80/de/", "x://a.org#/fr/", "a?u=http://b.net/c://d"),
        *("x://É.org/fr/", "x://a\n.net/\nb"),
        "http://example.com/de/" + "deep/" * 20_000,
    ] * 2
    pages_df = corpora.with_conflicting_columns(
        create_df(spark, zip(urls), "url string"), "HOST", "shape"
    )
    classified_df = classify_urls(pages_df, URL_RULES)
    assert row_multiset(
        classified_df.select("host", "path", "rule", "verdict")
    ) == Counter(map(by_rules, urls))
    corpora.assert_conflicting_columns_preserved(classified_df)


def test_path_templates_are_generalized_merged_and_classified(spark):
    usernames = "ann bob cy di ed flo gus hal ivy jo".split()
    labeled_paths = [(f"/user/{name}/ads", True) for name in usernames]
    labeled_paths += [(f"/user/{name}/posts", False) for name in usernames]
    labeled_paths += [
        (f"/shop/{category}/{n}", n > 0)
        for category in ("hats", "shoes")
        for n in range(20)
    ]
    labeled_paths += [
        (f"/news/{category}/{n}", category == "paid")
        for category in ("paid", "own")
        for n in range(6)
    ]
    labeled_paths += [(f"/news/own/{n}", False) for n in range(90)]
    labeled_paths += [
        ("/once/1", True),
        ("/tie/1", True),
        ("/tie/2", True),
        ("/tie/3", True),
    ]
    expected = {
        "a://user/user/zed/ads": ("/user/*/ads", 11 / 12, "block"),
        "a://user/user/zed/posts": ("/user/*/posts", 1 / 12, "allow"),
        "a://shop/shop/HATS/777": ("/shop/*/<n>", 39 / 42, "block"),
        "a://shop/shop/shoes/5": ("/shop/*/<n>", 39 / 42, "block"),
        "a://shop/shop/socks/1": ("/shop/socks/<n>", 1 / 2, "allow"),
        "a://news/news/paid/777": ("/news/paid/<n>", 7 / 8, "block"),
        "a://news/news/own/777": ("/news/own/<n>", 1 / 98, "allow"),
        "a://once/once/2": ("/once/<n>", 2 / 3, "allow"),
        "a://tie/tie/4": ("/tie/<n>", 4 / 5, "block"),
        "a://other/news/paid/0123456789abcdef01": ("/news/paid/<id>", 1 / 2, "allow"),
    }
    labeled_urls = [
        (f"a://{path.split('/')[1]}{path}", is_bad) for path, is_bad in labeled_paths
    ]
    pages_df = create_df(
        spark,
        labeled_urls + [(url, None) for url in expected],
        "url string, bad boolean",
    )
    classified_df = classify_urls(pages_df, bad=col("bad")).where("bad IS NULL")
    actual = {
        url: tuple(rest)
        for url, *rest in rows(classified_df["url", "template", "purity", "verdict"])
    }
    assert actual == expected

    rules = [
        Rule("allow", "shop", "/shop/shoes/5"),
        Rule("block", "shop", "/shop/shoes/5"),
    ]
    with_rules_df = classify_urls(pages_df, rules, col("bad")).where("bad IS NULL")
    template_verdicts = {url: row[2] for url, row in expected.items()}
    assert dict(rows(with_rules_df["url", "verdict"])) == template_verdicts | {
        "a://shop/shop/shoes/5": "allow"
    }


def test_keywords_match_whole_words_only(spark):
    urls_df = create_df(
        spark, zip(["x://Casino-1.test", "x://occasinot.test", None]), "url string"
    )
    assert rows(urls_df.select(label_by_keywords(col("url"), ["casino"]))) == [
        (True,),
        (None,),
        (None,),
    ]


def test_rare_spam_keywords_do_not_block_clean_template(spark, tmp_path):
    urls = [f"a://large.test/en/{n}{'?q=casino' * (n < 3)}" for n in range(1000)]
    urls += [f"a://casino.test/en/{n}" for n in range(10)]
    pages = [(n, url, "") for n, url in enumerate(urls)]
    pages_df = create_df(spark, pages, "page_id bigint, url string, html string")
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    assert row_multiset(
        queries.url_filter(spark, tmp_path)["host", "purity", "verdict"]
    ) == {
        ("large.test", 4 / 1002, "allow"): 1000,
        ("casino.test", 11 / 12, "block"): 10,
    }


def test_accepts_empty_input_and_rejects_invalid_rules(spark):
    assert rows(classify_urls(create_df(spark, [], "url string"))) == []
    with pytest.raises(ValueError):
        classify_urls(create_df(spark, [], "url string"), [Rule("deny", "net")])


def test_url_filter_applies_rules_without_python_udfs_or_scanning_html(spark, medium):
    classified_df = queries.url_filter(spark, medium)
    urls_df = read(spark, medium, "pages")["page_id", "url"]
    expected = {page_id: by_rules(url) for page_id, url in rows(urls_df)}
    actual = classified_df.collect()
    assert {row.page_id: row[1:4] for row in actual} == {
        page_id: row[:3] for page_id, row in expected.items()
    }
    assert all(row.verdict == expected[row.page_id][3] for row in actual if row.rule)
    assert not re.search("Python|Arrow|Pandas|html", get_final_plan(classified_df))
