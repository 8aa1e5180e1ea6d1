from labourcost.llm.url_filter import HostRule, judge_urls

RULES = [HostRule("net", "/", "block"), HostRule("a.net", "/en/", "allow")]


def test_rules_then_list(spark):
    urls = {
        1: "http://x.NET/p",
        2: "https://b.a.net/en/1?q",
        3: "http://xa.net/en/",
        4: "http://net",
        5: None,
        6: "no scheme/net/",
        7: "https://www.Bad.org/page/?utm_source=x#top",
        8: "https://bad.org/page?id=1",
        9: "http://good.org/http://x.net/",
    }
    pages = spark.createDataFrame([(i, u, "h") for i, u in urls.items()], "page_id bigint, url string, host string")
    listed = spark.createDataFrame([("http://bad.org/page",), ("http://bad.org/page",), (None,)], "url string")
    rows = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, listed, RULES).collect()}
    assert rows == {
        1: ("x.net", "/p", "net/", "block"),
        2: ("b.a.net", "/en/1", "a.net/en/", "allow"),
        3: ("xa.net", "/en/", "net/", "block"),
        4: ("net", "", None, "allow"),
        5: ("", "", None, "allow"),
        6: ("", "", None, "allow"),
        7: ("www.bad.org", "/page/", None, "block"),
        8: ("bad.org", "/page", None, "allow"),
        9: ("good.org", "/http://x.net/", None, "allow"),
    }


def test_every_listed_url_is_found(spark):
    pages = spark.range(3000).selectExpr("id AS page_id", "concat('http://h', id % 50, '.org/', id) AS url")
    listed = pages.where("page_id % 3 = 0").select("url")
    rows = judge_urls(pages, listed, []).collect()
    assert {r.page_id for r in rows if r.verdict == "block"} == set(range(0, 3000, 3)) and len(rows) == 3000
    assert judge_urls(pages.where("false"), listed.where("false"), RULES).count() == 0
