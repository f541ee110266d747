"""URL verdicts against all rules run on every URL."""

import random
import re

from motorstar.llm import urls

SCHEMA = "page_id long, url string, host string, rule string, word string"


def expected(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host):])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = []
    for verdict, rule in urls.SITE_RULES:
        site, start = rule.split("/", 1)
        if (host == site or host.endswith("." + site)) and path.startswith("/" + start):
            fits.append((len(rule), rule, verdict))
    if fits:
        _, rule, verdict = max(fits)
        return host, path, rule, verdict
    blocked = any(re.search(urls.pattern_rule(*r)[3], f"{host}#{path}") for r in urls.PATTERN_RULES)
    return host, path, None, "block" if blocked else "allow"


def test_the_index_finds_what_running_all_rules_finds(spark):
    rng = random.Random(6)
    bits = ["http://", "HTTPS://", "www.", "Example.net", "example.com", "org", "notexample.net", "/en/", "/de/", "/fr/", "/de",
            "?q=", "#", "spam", "casino", "-", ".", "/", "x", ":80", "é", "torrent/a/download", "\n"]
    links = [None, "", "://", "no scheme", "http://net", "http://net/", "http://spam-farm.example.org/a", "http://a b.net/x"]
    links += ["http://" * rng.randrange(2) + "".join(rng.choice(bits) for _ in range(rng.randrange(8))) for _ in range(400)]
    links += ["http://example.org/" + "long" * 50000, "http://net/", "http://net/"]
    pages = spark.createDataFrame([(i, u, "old", "old", "old") for i, u in enumerate(links)], SCHEMA)
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.filtered(pages).collect()}
    assert len(got) == len(links)
    for i, url in enumerate(links):
        assert got[i] == expected(url), url
    assert urls.filtered(pages.limit(0)).count() == 0


def test_a_rule_without_a_whole_word_is_still_tried(spark):
    pages = spark.createDataFrame([(1, "http://a.org/prefix-banners", "", "", "")], SCHEMA)
    assert urls.filtered(pages, sites=[], patterns=[("block", "anner")]).first().verdict == "block"


def test_junk_sites_are_told_by_their_host(spark):
    junk = ["best-betting.example.org", "gambling.example.org", "my-pharmacy.example.org", "pills24.pills", "ads.example.org",
            "tracking.example.org:80", "BANNERS.example.org"]
    fine = ["example.org", "threads.example.org", "alphabets.example.org"]
    links = [f"http://{h}/a" for h in junk] + [f"http://{h}/history/of/pharmacy/and/gambling" for h in fine]
    pages = spark.createDataFrame([(i, u, "", "", "") for i, u in enumerate(links)], SCHEMA)
    found = [r.verdict for r in urls.filtered(pages).orderBy("page_id").collect()]
    assert found == ["block"] * len(junk) + ["allow"] * len(fine)
