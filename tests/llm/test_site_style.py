"""Main text of invented pages."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyline.llm.site_style import branch_entropies, main_text, text_blocks

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header>Site</header><nav><ul><li><a href="/x">Menu</a></ul></nav><!-- <p>old</p> --><div class="ad">Buy</div>
<article><h1>A &amp;amp; B&nbsp;c</h1><p><b>One  <i>t</i>wo<br>three<p>four <a title="a>b">five</a></p>
<div class="x1">Written by us</div><form><input>Sign up</form><section id="comments"><p>Nice!</p></section>{more}</article>
<aside>Side</aside><footer>&copy; us</footer></body></html>"""
TEXT = "A &amp; B c One two three four five Written by us"


def test_one_page():
    assert " ".join(t for t, _ in text_blocks(PAGE.replace("{more}", "<p>x &lt;b&gt; y"))) == TEXT + " x <b> y"
    assert [t for t, _ in text_blocks("plain <p>text <span class=ad>buy</span> on")] == ["plain", "text on"]
    assert text_blocks(None) == text_blocks("<script>never closed") == text_blocks("<p") == []


def test_elements_left_open_end_with_their_parent():
    read = lambda page: " ".join(t for t, _ in text_blocks(page))
    assert read("<p>a <svg/> b <svg><title/><path d='x'/><text>no</text></svg> c</p>d") == "a b c d"
    for name in ("svg", "object", "template", "noscript"):
        assert read(f"<div>a <{name}>no</div><p>b <i><{name} class='x'>no</i> c</p> d") == "a b c d"
        assert read(f"a <{name} data=/x/><div>no</div> no</{name}> b") == "a b"
    assert read("<ul><li>a <svg><path/><li>b</ul><script/>no</script>c") == "a b c"


def test_what_a_site_repeats_is_removed(spark):
    rows = [(i, f"https://A.example/{i}", PAGE.replace("{more}", f"<p>story {i} {'long ' * i}</p>")) for i in range(40)]
    copies = [(100 + i, "https://b.example/", "<article><div class=body><p>the same text on every page</div></article>") for i in range(30)]
    odd = [(200, None, PAGE), (201, "x", None), (202, "https://c.example", ""), (202, "https://c.example", "")]
    pages = spark.createDataFrame(rows + copies + odd, "page_id long, url string, html string").withColumn("text", F.lit("clash"))
    got = main_text(pages).collect()
    assert len(got) == len(rows + copies + odd) and all(r.n_chars == len(r.text) for r in got)
    texts = {r.page_id: r.text for r in got}
    assert texts[7] == "A &amp; B c One two three four five story 7 " + " ".join(["long"] * 7)
    assert texts[105] == "the same text on every page"
    assert texts[200] == TEXT + " {more}" and texts[201] == texts[202] == ""
    assert main_text(pages.limit(0)).count() == 0


def test_copies_of_a_page_count_once(spark):
    page = "<article><p>{0} {1}</p><div class=note><p>part {0}</p></div></article>"
    rows = [(i, "https://a.example/", page.format(i % 12 if i < 60 else 0, "story " * 9)) for i in range(400)]
    texts = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(texts[i].endswith(f" part {i % 12 if i < 60 else 0}") for i in range(400))


def test_a_few_pages_show_what_their_site_repeats(spark):
    page = "<article><p>{0} {1}</p><div class=x><p>{2}</p></div></article>"
    rows = [(10 * n + i, f"https://s{n}.example/", page.format(f"page {i}", "story " * 9, "same" if i else last))
            for n, last in ((2, "same"), (3, "same"), (4, "other"), (9, "same")) for i in range(n)]
    texts = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert {n: texts[10 * n + 1].endswith("same") for n in (2, 3, 4, 9)} == {2: True, 3: False, 4: True, 9: False}


def test_menus_and_adverts_go_by_their_form_alone(spark):
    # invented pages whose elements name no purpose and whose words all differ
    def page(i):
        links = "".join(f"<li>link {i} {k}</li>" for k in range(3 + i % 2))
        story = "".join(f"<p>story {i} part {k}</p>" for k in range(2 + i % 9))
        return (f"<div class=w><div class=a><ul>{links}</ul></div><div class=b>buy {i}</div>"
                f"<div class=c>{story}<div class=d>by author {i}</div></div><div class=e><p>words {i} of the site</p></div></div>")

    rows = [(i, "https://a.example/", page(i)) for i in range(36)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    for by_name in (True, False):
        for row in main_text(pages, by_name=by_name).collect():
            parts = [f"story {row.page_id} part {k}" for k in range(2 + row.page_id % 9)]
            assert row.text == " ".join([*parts, f"by author {row.page_id}"])

    def entropy(values):
        return -sum(n / len(rows) * math.log(n / len(rows)) for n in Counter(values).values())

    got = branch_entropies(pages.withColumn("host", F.lit("a"))).collect()
    assert {r.pages for r in got} == {36} and len(got) == 7
    assert all(r.content_entropy == pytest.approx(math.log(36)) for r in got)
    want = [entropy((i % 2, i % 9) for i in range(36)), entropy(i % 9 for i in range(36)), *[entropy(i % 2 for i in range(36))] * 2, 0, 0, 0]
    assert sorted((r.presentation_entropy for r in got), reverse=True) == pytest.approx(want, abs=1e-9)


def test_the_style_tree_alone_finds_the_articles_of_larger_sites(spark, data_root):
    pages = spark.read.parquet(f"{data_root}/sf0.1/pages.parquet")
    alone = main_text(pages, by_name=False).select("page_id", F.col("text").alias("alone"))
    assert main_text(pages).join(alone, "page_id").where(F.col("text") == F.col("alone")).count() == pages.count()
