"""Tests for URL filtering rules and the path template tree."""

from pyspark.sql.functions import col, lit

from skyledger.llm.queries import URL_RULES, url_verdicts
from skyledger.llm.url_templates import TreeSettings, filter_urls, is_thin_content
from tests.llm.corpus import assert_no_python_udfs, collect_by_id, with_clashing_columns
from tests.support import make_df, collect_sorted_rows


def pages(spark, rows):
    return make_df(spark, list(rows), "page_id BIGINT, url STRING")


def test_parses_urls_and_applies_longest_matching_rule(spark):
    cases = {
        "https://A.Example.COM/en/X?q=/y": (
            "a.example.com",
            "/en/X",
            "example.com/en/",
            "block",
        ),
        "http://www.example.com/en/#a": (
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "ftp://net/es/\n1": ("net", "/es/\n1", "net/es/", "block"),
        "http://example.com": ("example.com", "", None, "allow"),
        "http://É.org?next=http://b.net/fr/": ("É.org", "", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    verdicts_df = filter_urls(pages(spark, enumerate(cases)), URL_RULES)
    assert_no_python_udfs(verdicts_df)
    assert [row[1:5] for row in collect_sorted_rows(verdicts_df)] == list(
        cases.values()
    )


def test_templates_generalise_merge_and_classify_unlabelled_pages(spark):
    rows = []
    for section, label in [("tag", 1), ("search", 1), ("news", 0)]:
        slugs = [f"{section}-{letter}" for letter in "abcdefghijkl"]
        rows += [(f"http://a.org/{section}/{slug}", label) for slug in slugs]
    rows += [(f"http://a.org/{name}/feed", 0) for name in ("ann", "bob", "cy")]
    rows += [("http://b.org/once/1", 1)]
    unlabelled_cases = {
        "http://a.org/tag/fresh": ("/{search+1}/*", "block"),
        "http://a.org/news/20250401": ("/news/*", "allow"),
        "http://a.org/dee/feed": ("/*/feed", "allow"),
        "http://b.org/once/2": ("/*/*", "allow"),
    }
    rows = [
        (i, *row)
        for i, row in enumerate([(url, None) for url in unlabelled_cases] + rows)
    ]
    pages_df = make_df(spark, rows, "page_id INT, url STRING, bad INT")
    rows_by_id = collect_by_id(
        filter_urls(pages_df, [], label=col("bad") == 1), "page_id"
    )
    assert [(rows_by_id[i].template, rows_by_id[i].verdict) for i in range(4)] == list(
        unlabelled_cases.values()
    )


def test_handles_edge_case_rows_and_deep_paths(spark):
    deep_url = "http://a.org" + "/x" * 50_000
    rows = [(1, deep_url)] * 3 + [(None, "http://a.com/"), (2, ""), (3, "://")]
    pages_df = with_clashing_columns(
        pages(spark, rows), "host", "path", "rule", "shape", "template"
    )
    verdicts_df = filter_urls(pages_df, URL_RULES, settings=TreeSettings(max_depth=2))
    assert collect_sorted_rows(
        verdicts_df.select("page_id", "template", "verdict")
    ) == [
        (None, "/", "allow"),
        *[(1, "/x/x/**", "allow")] * 3,
        (2, "/", "allow"),
        (3, "/", "allow"),
    ]
    assert filter_urls(pages(spark, []), URL_RULES).count() == 0


def test_distinguishes_branches_at_any_depth(spark):
    rows = [("http://c.org" + "/x" * 50_000, 0)]
    expected = {"/*" * 50_000: "allow"}
    for host, prefix in [("a.org", "/x" * 8), ("b.org", "/x" * 5_000)]:
        for section, label, verdict in [("login", 1, "block"), ("news", 0, "allow")]:
            rows += [
                (f"http://{host}{prefix}/{section}/{n}", label if n else None)
                for n in range(20)
            ]
            expected[f"{prefix}/{section}/*"] = verdict
    pages_df = make_df(spark, rows, "url STRING, bad INT").withColumn("page_id", lit(1))
    verdicts_df = filter_urls(pages_df, [], label=col("bad"))
    assert set(verdicts_df.select("template", "verdict").collect()) == set(
        expected.items()
    )


def test_path_block_generalises_from_many_domains_but_not_from_subdomains_of_one(spark):
    rows = [("http://new.org/login/1", None), ("http://new.org/en/1", None)] * 3
    rows += [(f"http://site{n}.com/login/1", 1) for n in range(30)]
    rows += [(f"http://user{n}.one.com:{n}/en/1", 1) for n in range(30)]
    pages_df = make_df(spark, rows, "url STRING, bad INT").withColumn("page_id", lit(1))
    verdicts_df = filter_urls(pages_df, [], label=col("bad")).filter("host = 'new.org'")
    assert dict(verdicts_df.select("path", "verdict").collect()) == {
        "/login/1": "block",
        "/en/1": "allow",
    }


def test_thin_content_check_ignores_markup_and_boilerplate(spark):
    filler = "word " * 50
    cases = {
        f"<p>{filler}</p>": False,
        f"<navigator>{filler}": False,
        "<" * 500_000: False,
        f"<NAV>{filler}</nav ><script>'<p>'{filler}</script><!-- {filler} -->Sign in": True,
        "<script>" * 100_000: True,
        "<br>\n  " * 500: True,
        "": True,
        None: None,
    }
    pages_df = make_df(spark, list(enumerate(cases)), "page_id INT, html STRING")
    labelled_df = pages_df.select("page_id", is_thin_content(col("html")).alias("thin"))
    assert collect_sorted_rows(labelled_df) == list(enumerate(cases.values()))


def test_blocks_thin_content_template_unless_allowed_by_rule(spark, tmp_path):
    article_html = f"<p>{'word ' * 50}</p>"
    login_html = "<p>Sign in</p>"
    sections = [
        ("a.org/account", [login_html] * 19 + [article_html, None]),
        ("a.org/news", [article_html] * 19 + [login_html, None]),
        ("a.com/account", [login_html] * 20),
    ]
    rows = [
        (n, f"http://{section}/{n}", html)
        for section, bodies in sections
        for n, html in enumerate(bodies)
    ]
    pages_df = make_df(spark, rows, "page_id BIGINT, url STRING, html STRING")
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    verdicts_df = url_verdicts(spark, str(tmp_path))
    assert collect_sorted_rows(
        verdicts_df.select("host", "template", "verdict").distinct()
    ) == [
        ("a.com", "/account/*", "allow"),
        ("a.org", "/account/*", "block"),
        ("a.org", "/news/*", "allow"),
    ]
