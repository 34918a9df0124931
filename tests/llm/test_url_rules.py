"""URL verdicts against trying every rule on every URL."""

import os
import re

import duckdb
import pytest

from landfall.llm import url_rules

URLS = ["http://a.example.org/es/1", "https://EXAMPLE.org/es/x?y=/fr/", "http://example.org/en/12", "http://example.org/en/2",
        "http://example.org", "http://org/", "http://myorg/", "http://shop.com/fr/casino", "http://shop.com/FR/casino",
        "http://shop.com/de", "http://shop.com/de/", "http://free-bets.net/a", "http://carefree-bets.net/a", None, "",
        "no scheme.org/", "http://", "ftp://x.net/xxx#top", "http://x.net?u=casino", "http://x.net/" + "a/" * 50_000,
        "http://münchen.de/casino/é"]


def plain(url, rules):
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.match("[^/?#]*", rest)[0]
        path = re.match("[^?#]*", rest[len(host):])[0]
        host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [r for r in rules if re.search(r.pattern, host + path)]
    best = max(fits, key=lambda r: (r.rank, len(r.name), r.verdict == "block", r.name), default=None)
    return host, path, best and best.name, best.verdict if best else "allow"


def test_same_verdicts_as_trying_every_rule(spark):
    rules = (*url_rules.SITES, *url_rules.UNWANTED, url_rules.Rule("slashes", "block", "/a/a/", (), 0))
    rows = [(i, u, "old", 1) for i, u in enumerate(URLS * 2)] + [(None, URLS[0], None, None)]
    found = url_rules.judge_urls(spark.createDataFrame(rows, "page_id long, url string, rule string, token int"), rules)
    assert found.columns == ["page_id", "url", "token", "host", "path", "rule", "verdict"]
    got = found.collect()
    assert len(got) == len(rows)
    for row in got:
        assert (row.host, row.path, row.rule, row.verdict) == plain(row.url, rules), row.url


def test_empty_table_and_no_rules(spark):
    pages = spark.createDataFrame([("http://a.b/c",)], "url string")
    assert url_rules.judge_urls(pages.limit(0), url_rules.SITES).count() == 0
    assert url_rules.judge_urls(pages, ()).first().verdict == "allow"


def test_site_rules_need_a_host_and_a_path():
    with pytest.raises(ValueError, match="host and a path"):
        url_rules.site_rule("allow", "org")


def test_query_matches_reference_sql(spark, sf01):
    found = url_rules.judge_pages(spark, sf01).toPandas().sort_values("page_id", ignore_index=True)
    with duckdb.connect() as db:
        db.execute(f"CREATE VIEW pages AS SELECT * FROM '{os.path.join(sf01, 'pages.parquet')}'")
        expected = db.execute(url_rules.JUDGE_PAGES_SQL).df().sort_values("page_id", ignore_index=True)
    assert found.astype(str).replace("nan", "None").equals(expected[found.columns].astype(str).replace("nan", "None"))
