import re

from skywatts.llm.url_rules import UNWANTED, judge_urls, site_rule

SITES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"), ("allow", "com", "/fr/")]
URLS = [
    "http://Example.ORG/es/x", "http://a.example.org/en/12?q=/es/", "https://example.org/en/2#x", "http://badexample.org/es/", "http://org",
    "http://org/", "http://x.com/fr/://y.org/", "x.org/", None, "", "://", "http://x.com/FR/", "http://x.com:80/fr/", "http://cheap-pills.example.com/fr/1",
    "http://cheap-pills.example.com/it/1", "http://spam-farm.net/", "http://spamless.net/a", "http://é.org/ä\nb", "http://x.org/" + "a/" * 9000,
]


def expected(url):
    rest = (url or "").partition("://")[2]
    host = re.split("[/?#]", rest, maxsplit=1)[0]
    path = re.split("[?#]", rest[len(host) :], maxsplit=1)[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(h + p), h + p, v) for v, h, p in SITES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, *(max(fits)[1:] if fits else (None, "block" if re.search(r"pills|spam-", host) else "allow"))


def test_equals_trying_every_rule(spark):
    urls = spark.createDataFrame([(u, "x") for u in URLS + URLS[:3]], "url string, host string")
    judged = judge_urls(urls, [site_rule(*s) for s in SITES] + UNWANTED)
    assert judged.columns == ["url", "host", "judged"]
    names = {h + p for _, h, p in SITES}
    found = [(r.judged.host, r.judged.path, r.judged.rule if r.judged.rule in names else None, r.judged.verdict) for r in judged.collect()]
    assert found == [expected(u) for u in URLS + URLS[:3]]
    assert judge_urls(urls.where("false"), UNWANTED).collect() == []
