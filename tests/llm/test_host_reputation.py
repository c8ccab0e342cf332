"""URL rules against plain matching, and how reputations shrink; made-up hosts."""

from pyspark.sql import functions as F

from vigil.llm import host_reputation

RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"))


def plain(url):
    rest = url.partition("://")[2] if url and "://" in url else ""
    cut = min([rest.find(c) for c in "/?#" if c in rest] + [len(rest)])
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:cut])
    path = rest[cut:]
    path = path[:min([path.find(c) for c in "?#" if c in path] + [len(path)])]
    best = None
    for rule, verdict in RULES:
        name, _, start = rule.partition("/")
        if (host == name or host.endswith("." + name)) and path.startswith("/" + start):
            best = max(best or ("", ""), (rule, verdict), key=lambda r: len(r[0]))
    return host, path, best


def test_rules_match_plain_version(spark):
    urls = [None, "", "x", "://", "http://", "http://A.Com", "http://a.com/", "http://a.com?x/", "http://example.com/en/1",
            "https://www.EXAMPLE.com/en/1#a", "http://m.www.example.com/en/", "http://notexample.com/en/", "http://net/es/",
            "http://a.net/es/?q=http://b.com/", "http://é.org/ä\nb#c", "http://a.com/b://c.net/es/", "http://..com//en"]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, host string")
    rows = host_reputation.judge_pages(pages, RULES, F.lit(None).cast("boolean")).collect()
    assert len(rows) == len(urls)
    for r in rows:
        host, path, best = plain(urls[r.page_id])
        assert (r.host, r.path, r.rule) == (host, path, best and best[0])
        assert r.verdict == best[1] if best else r.verdict in ("allow", "block")


def test_reputation_shrinks_towards_the_levels_above(spark):
    outcomes = [("bad.spam.net", True)] * 40 + [("worse.spam.net", True)] * 30 + [("new.spam.net", None)]
    outcomes += [("a.fine.org", False)] * 50 + [("b.fine.org", False)] * 20 + [("c.fine.org", True)] + [("x.other.dev", None)]
    got = {r.host: r for r in host_reputation.host_reputation(
        spark.createDataFrame(outcomes, "host string, bad boolean")).collect()}
    assert got["bad.spam.net"].lower_bound > 0.8
    assert 0.5 < got["new.spam.net"].bad_rate <= got["bad.spam.net"].bad_rate
    assert got["a.fine.org"].bad_rate < got["c.fine.org"].bad_rate < 0.9 and got["c.fine.org"].lower_bound < 0.5
    assert got["x.other.dev"].lower_bound == 0


def test_without_labels_or_rows(spark):
    rows = host_reputation.host_reputation(spark.createDataFrame([(None, None)], "host string, bad boolean")).collect()
    assert [(r.host, r.bad_rate) for r in rows] == [("", 0.5)]
    assert host_reputation.judge_pages(spark.createDataFrame([], "page_id long, url string"), RULES, F.lit(True)).collect() == []


def test_outcomes_come_from_pages_and_not_from_rules(spark):
    rows = [(f"http://a{i % 3}.net/es/", "<p>fine words") for i in range(60)] + [("http://a0.net/x", "<p>fine words")]
    rows += [("http://junk.co.uk/", "<b>### $$$ word")] * 40 + [("http://fine.co.uk/", "good &amp; plain")] * 40 + [("http://fine.co.uk/", None)]
    pages = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "page_id long, url string, html string")
    got = host_reputation.judge_pages(pages, RULES, host_reputation.junk_page(F.col("html"))).collect()
    assert {(r.host, r.path, r.verdict) for r in got} == {
        *((f"a{i}.net", "/es/", "block") for i in range(3)), ("a0.net", "/x", "allow"), ("junk.co.uk", "/", "block"),
        ("fine.co.uk", "/", "allow")}


def test_junk_is_judged_by_visible_text(spark):
    pages = {"<p>one two": False, "<script>$$$ *** ###</script>one <!-- %%% -->two": False, "one ## two": True,
             "a&amp;b&#39;c &lt;": False, "": None, "<br>": None, None: None, "<STYLE>#a{}</style >x|": True, "x < y " * 50_000: False,
             "two words" + "<!-- $$ " * 50_000: False, "two words" + "<script>$$" * 50_000: False}
    rows = spark.createDataFrame([(h,) for h in pages], "html string").select("html", host_reputation.junk_page(F.col("html")).alias("bad"))
    assert {r.html: r.bad for r in rows.collect()} == pages
