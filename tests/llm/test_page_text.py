"""The main text of made-up pages that hold what real ones do, broken markup included."""

from __future__ import annotations

import random

import pytest

from erario.llm import page_text

SCHEMA = "page_id long, url string, html string, text string, host string"  # the last two clash with columns of the result


def text_of(html: str) -> str:
    return "\n\n".join(page_text.read_page(html)["texts"])


ARTICLE = "<h1>A title</h1><p>First &amp; <b>bold</b>\n  words&nbsp;here.</p><ul><li>one<li>two</ul>"
TEXT = "A title\n\nFirst & bold words here.\n\none\n\ntwo"


@pytest.mark.parametrize("html", [
    f"<html><head><title>T</title><style>p{{}}</style></head><body><nav>Menu</nav><article>{ARTICLE}</article><footer>End</footer>",
    f"<body><header><h1>Site</h1></header><main>{ARTICLE}<aside>More</aside></main><script>var a = '<p>no</p>';</script>",
    f"<div id='topBar-menu'>Menu</div>{ARTICLE}<form><label>Mail</label><input value='x'></form><div class='cookie-notice'>We use cookies</div>",
    f"<article>{ARTICLE}<div class='ad'>Buy <p>now</p></div><section id='comments'><article>First!</article></section></article>",
    f"<form id='page'><div class='has-sidebar'><article>{ARTICLE}</article></div><div>Other</div></form>",
    f"<nav><ul><li>Menu<article>{ARTICLE}</article>",  # nothing is closed
    f"<article><header>{ARTICLE}</header></div></section></p></article><!-- <p>no</p> -->",  # nothing was open
    f"<div class='sidebar'><article>Teaser</article></div><div class='text'>{ARTICLE}</div>",
    f"<article>{ARTICLE}</article><template>no</template><div hidden>no</div>",
    f"<body>{ARTICLE}<p style='display: none'>no</p><dialog>no</dialog></body>",
])
def test_only_the_article_stays(html):
    assert text_of(html) == TEXT


def test_blocks_and_white_space():
    assert text_of("a<br>b <i>c</i>d<hr>e<p>f<div>g</div>h") == "a b cd\n\ne\n\nf\n\ng\n\nh"
    assert text_of("<table><tr><td>1<td>2<tr><td>3</table><pre>x\n\n  y</pre>") == "1 2\n\n3\n\nx y"
    assert text_of("<p title=it's>a<p title='x>y' id=\"z\">b<!-- > --><!doctype x>c</ >d<p cla") == "a\n\nbcd"
    assert text_of("1 < 2 &lt;b&gt; &#233;&euro; &unknown;") == "1 < 2 <b> é€ &unknown;"
    assert text_of("") == text_of("<article></article>") == text_of("<nav>only</nav>") == ""
    assert text_of("<div>" * 20_000 + "deep" + "</div>" * 20_000 + "<p>after") == "deep\n\nafter"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(n))


def test_what_recurs_on_a_host_goes_and_copies_stay(spark):
    rng = random.Random(1)
    boiler, shared, whole = "All offers are subject to our terms", sentence(rng, 60), sentence(rng, 80)
    rows, expected = [], {}

    def add(url, html, text):
        rows.append((len(rows), url, html, None, "x"))
        expected[len(rows) - 1] = text

    for i in range(12):
        body = sentence(rng, 30)
        # Nothing but its recurrence tells that the box is no part of the text; the passage is in an article.
        add(f"http://Site.example/{i}", f"<div class=x1>{boiler}<div><p>Call us</p></div></div><div class=x2><p>{body}</p></div>", body)
        add(f"https://site.example:80/a/{i}", f"<article><p>{body}</p><p>{shared}</p><div class=x1>{boiler}</div></article>", f"{body}\n\n{shared}")
        # The same words on hosts of their own are no template, nor are copies of one text.
        add(f"http://host{i}.example/", f"<div>{boiler}</div><p>{body}</p>", f"{boiler}\n\n{body}")
        add("http://copies.example/", f"<div>{whole}</div><p>short</p>", f"{whole}\n\nshort")
        add(None, f"<div>{boiler}</div><p>{body}</p>", f"{boiler}\n\n{body}")
    add("no address", None, "")
    add("http://site.example/", "", "")
    got = page_text.extract(spark.createDataFrame(rows + rows[:1], SCHEMA).repartition(4)).collect()
    assert len(got) == len(rows) + 1 and got[0].asDict().keys() == {"page_id", "url", "text", "n_chars"}
    assert {r["page_id"]: r["text"] for r in got} == expected
    assert all(r["n_chars"] == len(r["text"]) and r["url"] == rows[r["page_id"]][1] for r in got)


def test_no_pages(spark):
    assert page_text.extract(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_rare_subtree_of_a_large_host_is_no_template(spark):
    pages = [("h", [1 if i < 5 else 100 + i, 2], [i, i]) for i in range(1000)]
    found = page_text.templates(spark.createDataFrame(pages, "host string, subtrees array<long>, beside array<long>"), 3, 0.02)
    assert [tuple(r) for r in found.collect()] == [("h", 2)]
