from collections import Counter

from pyspark.sql import functions as F

from tests.llm.corpora import create_df
from tripmart.llm import queries
from tripmart.llm.url_filter import (
    match_rule,
    classify_urls,
    looks_like_junk,
    url_host,
    url_path,
)

SCHEMA = "page_id long, url string, bad boolean"


def test_parses_host_and_path_and_selects_longest_matching_rule(spark):
    # Synthetic URLs.
    cases = {
        "https://WWW.Example.com/en/A?x=/y#z": (
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            "allow",
        ),
        "http://m.example.com/en/1": (
            "m.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "http://notexample.com/en/1": ("notexample.com", "/en/1", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, None),
        "http://É.net/fr/x\n://y": ("É.net", "/fr/x\n://y", "net/fr/", "block"),
        "http://a.net:80/fr/": ("a.net:80", "/fr/", None, None),
        "example.com/en/": ("", "", None, None),
        None: ("", "", None, None),
    }
    host = url_host(F.col("url"))
    path = url_path(F.col("url"))
    rule = match_rule(host, path, queries.URL_RULES)
    urls_df = create_df(spark, [(url,) for url in cases], "url string")
    result_df = urls_df.select("url", host, path, rule["name"], rule["verdict"])
    assert {row[0]: row[1:] for row in result_df.collect()} == cases


def test_templates_generalise_merge_and_block(spark):
    # Synthetic site: tag and advert pages are bad, and only every other page is labelled.
    slugs = [f"{a}{b}" for a in "ghijkl" for b in "mnopqrstuv"]
    section_labels = {
        "tag": True,
        "advert": True,
        "news": False,
        "blog": False,
        "fresh": None,
    }
    rows = [
        (
            page_id,
            f"http://site.test/{section}/{slug if section == 'tag' else page_id}",
            is_bad if page_id % 2 else None,
        )
        for section, is_bad in section_labels.items()
        for page_id, slug in enumerate(slugs)
    ]
    rows += [
        (1, "http://other.test/tag/x", True),
        (None, None, None),
        (None, None, None),
    ]
    rows += [(2, "://" + "/a" * 50_000, None)]
    classified_df = classify_urls(
        create_df(spark, rows, SCHEMA), F.col("bad"), max_depth=2
    )
    assert Counter(
        (row.host, row.template, row.verdict) for row in classified_df.collect()
    ) == {
        ("site.test", "/{advert..tag}/*", "block"): 60,
        ("site.test", "/{advert..tag}/{n}", "block"): 60,
        ("site.test", "/{blog..news}/{n}", "allow"): 120,
        ("site.test", "/fresh/{n}", "allow"): 60,
        ("other.test", "/*/*", "allow"): 1,
        ("", "/*/*/*", "allow"): 1,
        ("", "", "allow"): 2,
    }


def test_distinguishes_paths_that_differ_only_beyond_max_depth(spark):
    # Synthetic site whose print views are labelled bad.
    view_labels = {"print/": True, "read": False}
    rows = [
        (page_id, f"http://site.test/a/b//{page_id}/{view}", is_bad)
        for view, is_bad in view_labels.items()
        for page_id in range(40)
    ]
    classified_df = classify_urls(
        create_df(spark, rows, SCHEMA), F.col("bad"), max_depth=1
    )
    assert Counter((row.template, row.verdict) for row in classified_df.collect()) == {
        ("/a/b//{n}/print/", "block"): 40,
        ("/a/b//{n}/read", "allow"): 40,
    }


def test_empty_input_returns_no_verdicts(spark):
    assert (
        classify_urls(
            create_df(spark, [], SCHEMA), F.col("bad"), queries.URL_RULES
        ).count()
        == 0
    )


def test_junk_detection_uses_visible_text(spark):
    text = "plain words here " * 30
    pages = [
        f"<p>{text}</p><script>{'#' * 900}</script>",
        f"<script>{text}</script><p>hi",
        text + "$" * 900,
        None,
    ]
    result_df = create_df(spark, [(page,) for page in pages], "html string").select(
        looks_like_junk(F.col("html"))
    )
    assert [row[0] for row in result_df.collect()] == [False, True, True, None]


def test_matching_rules_override_purity_threshold(spark, small_data):
    verdict_by_rule = {
        rule.host + rule.path: rule.verdict for rule in queries.URL_RULES
    }
    rows = queries.url_verdicts(spark, small_data).collect()
    assert len(rows) == queries.read_table(spark, small_data, "pages").count()
    assert all(
        row.verdict
        == verdict_by_rule.get(row.rule, "block" if row.purity >= 0.8 else "allow")
        for row in rows
    )
