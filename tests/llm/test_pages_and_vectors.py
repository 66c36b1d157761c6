import math
import random

from pyspark.sql import functions as F

from washrank.llm.extraction import extract_main_text
from washrank.llm.url_filter import judge_urls, label_by_words
from washrank.llm.vector_search import top_products


def test_search_equals_brute_force(spark):
    rng = random.Random(2)
    rows = [(i, [rng.uniform(-1, 1) for _ in range(6)]) for i in range(700)]
    rows += [(i, rows[0][1]) for i in range(700, 730)]
    rows += [(800, None), (801, [None, 1.0]), (802, [float("nan")]), (803, [float("inf")]), (804, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    stored = {r[0]: r[1] for r in table.collect() if r[1] is not None}
    whole = {i: [math.floor(64 * x) for x in v] for i, v in stored.items() if all(x is not None and math.isfinite(x) for x in v)}
    want = []
    for q in (i for i in whole if i % 20 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5]
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores)]
    got = top_products(table, F.col("vec_id") % 20 == 0, k=5, range_rows=300).collect()
    assert sorted(map(tuple, got)) == sorted(want)
    assert top_products(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_rules_and_trees(spark):
    hosts = ["casino-win.example.org", "good.example.org", "fine.example.org", "spam-farm.example.org"]
    urls = [f"https://{h}/en/{i}" for h in hosts for i in range(30)]
    odd = [None, "no address", "http://WWW.Example.com/en/1?x=1", "http://a.example.com/en/", "http://example.com", "ftp://b.net/fr/2#x"]
    pages = spark.createDataFrame(list(enumerate(urls + odd)), "page_id long, url string")
    rules = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/fr/")]
    got = {r.page_id: r for r in judge_urls(pages, label_by_words(pages), rules).collect()}
    for i, url in enumerate(urls):
        assert got[i].verdict == ("block" if "casino" in url or "spam" in url else "allow")
    last = [(got[len(urls) + i].host, got[len(urls) + i].path, got[len(urls) + i].rule) for i in range(len(odd))]
    assert last == [
        ("", "", None),
        ("", "", None),
        ("www.example.com", "/en/1", "www.example.com/en/"),
        ("a.example.com", "/en/", "example.com/en/"),
        ("example.com", "", None),
        ("b.net", "/fr/2", "net/fr/"),
    ]
    assert judge_urls(pages.limit(0), label_by_words(pages.limit(0)), rules).count() == 0


def test_hosts_outside_the_sample_are_judged_by_their_labels(spark):
    # Made-up hosts of one shape: only their labelled addresses tell them apart.
    urls = [(60 * h + i, f"https://site{h}.example{h}.org/{i}", h % 2) for h in range(100, 200) for i in range(3)]
    labelled = spark.createDataFrame(urls, "page_id long, url string, unwanted int")
    got = judge_urls(labelled, labelled.select("url", "unwanted"), sample=40).collect()
    assert {r.page_id: r.verdict for r in got} == {i: "block" if bad else "allow" for i, _, bad in urls}


def test_article_without_furniture(spark):
    page = (
        '<html><head><title>T</title><script>var t="</p>";</script></head><body><nav><a href="/x">Menu</a></nav><div>Our site</div>'
        '<div class="ad">Buy</div>{}<div id="comments"><p>First!</p></div><footer>&copy; us</footer></body></html>'
    )
    with_article = [(i, "http://a.org/1", page.format(f"<article><h1>H{i}</h1><p>One &amp;\n two<p>Three <b>four</b></article>")) for i in range(4)]
    without = [(i, "http://b.org/1", page.format(f"<div><p>Text {i}</p></div>")) for i in range(10, 14)]
    odd = [(20, None, None), (21, "http://c.org", "<article><p>cut sh"), (22, "", "plain")]
    pages = spark.createDataFrame(with_article + without + odd, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    assert all(got[i] == f"H{i}\nOne & two\nThree four" for i in range(4))
    assert all(got[i] == f"Text {i}" for i in range(10, 14))
    assert (got[20], got[21], got[22]) == ("", "cut sh", "plain")


def texts_of(spark, htmls, host="a.org"):
    rows = [(i, f"http://{host}/{i}", html) for i, html in enumerate(htmls)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r.text for r in sorted(got, key=lambda r: r.page_id)]


def test_names_and_forms_do_not_hide_the_article(spark):
    page = '<body class="has-sidebar"><form><nav>Menu<article><div class="article-header"><h1>H{0}</h1></div><p>Text {0}</article></form></body>'
    assert texts_of(spark, [page.format(i) for i in range(4)]) == [f"H{i}\nText {i}" for i in range(4)]


def test_long_notice_is_part_of_the_template(spark):
    page = "<body><div>" + "We keep your settings. " * 20 + "</div><div><p>Text {}</p></div></body>"
    assert texts_of(spark, [page.format(i) for i in range(4)]) == [f"Text {i}" for i in range(4)]


def test_template_of_part_of_the_pages(spark):
    page = "<body><div>Our site</div>{}<div><p>Text {}</p></div></body>"
    notice = '<div class="moved">This section has moved</div>'
    htmls = [page.format(notice if i < 3 else "", i) for i in range(9)]
    assert texts_of(spark, [*htmls, None, "", "<body><p>Log in</p></body>"]) == [*(f"Text {i}" for i in range(9)), "", "", "Log in"]


def test_notice_inside_every_article(spark):
    page = "<body><article><h1>H{0}</h1><p>Text {0}</p><p>Read more on our site</p></article></body>"
    assert texts_of(spark, [page.format(i) for i in range(4)]) == [f"H{i}\nText {i}" for i in range(4)]
    assert texts_of(spark, [page.format(1)] * 5) == ["H1\nText 1\nRead more on our site"] * 5
    near = "<body><article>" + "".join(f"<p>Part {i}</p>" for i in range(9)) + "<p>Edit {}</p></article></body>"
    assert all(text.startswith("Part 0\nPart 1\n") for text in texts_of(spark, [near.format(i) for i in range(4)]))
