import random

from pyspark.sql import functions as F

from tablescope.llm.html import main_text, main_text_of

PARAGRAPH = "This is a longer sentence, with some commas, that tells a part of the story at length."
# A made-up page with everything that does not belong to its article.
PAGE = f"""<html><head><title>t</title><style>p{{}}</style></head><body><header class=top><h1>Site</h1></header>
<nav><ul><li><a href=/>Home</a></ul></nav><div class="cookie-notice">We use cookies, a lot, really.</div>
<div id=content><article><header><h1>News &amp; more</h1></header><p>{PARAGRAPH}<br>Next&nbsp; line<p>{PARAGRAPH}
<ul><li>one<li>two <b>bold</b></ul><form><p>Sign up, now, please</form><script>var x = "</p><p>no";</script></article>
<div class=comments><p>{PARAGRAPH} {PARAGRAPH}</p></div></div>
<aside><p>{PARAGRAPH}</p></aside><footer><p>&copy; all</p></footer></body></html>"""


def test_article_without_its_surroundings():
    assert main_text(PAGE) == f"News & more\n\n{PARAGRAPH} Next line\n\n{PARAGRAPH}\n\none\n\ntwo bold"


def test_siblings_of_the_best_container_are_kept():
    parts = [f"<section><p>{PARAGRAPH}</p><p>{PARAGRAPH}</p></section>", f"<section><p>{PARAGRAPH}</p></section>"]
    links = "<section>" + "<p><a href=/>Another page, of many, here</a></p>" * 3 + "</section>"
    assert main_text("<div>" + parts[0] + links + parts[1] + "</div>") == "\n\n".join([PARAGRAPH] * 3)


def test_wrappers_around_the_text_are_kept():
    article = f"<article><h1>News</h1><p>{PARAGRAPH}</p></article>"
    text = f"News\n\n{PARAGRAPH}"
    side = f"<div class=sidebar><article><p>A teaser, short.</p></article></div><div class=comments><p>{PARAGRAPH * 5}</p></div>"
    assert main_text(f"<html><head><title>t</title><meta name=a><body>{article}") == text
    assert main_text(f"<head><title>t</title><div>{article}</div>") == text
    assert main_text("<head><title>t</title>\n<b>Bold</b> start") == "Bold start"
    assert main_text(f"<div class='page has-sidebar'>{article}{side}</div>") == text
    assert main_text(f"<body class=has-header><form id=login>{article}{side}</form>") == text
    plain = f"<div><h1>News</h1><p>{PARAGRAPH}</p></div>"
    assert main_text(f"<form>{plain}<div class=ad><p>Buy, now</p></div></form>") == text
    assert main_text(f"{plain}<div class=comments><p>{PARAGRAPH * 5}</p></div>") == text


def test_short_parts_of_an_article_are_kept():
    long = "<div>" + f"<p>{PARAGRAPH}</p>" * 10 + "</div>"
    links = "<ul><li><a href=/>Source</a></ul>"
    text = "\n\n".join(["Title", *[PARAGRAPH] * 10, "The end."])
    assert main_text(f"<article><header><h1>Title</h1></header>{long}<section>The end.</section></article>") == text
    page = f"<main><header><h1>Title</h1></header><article>{long}<section>The end.</section>{links}</article>{links}</main>"
    assert main_text(page) == text + "\n\nSource"


def test_odd_pages(spark):
    odd = [None, "", "<p>", "plain  text", "<div>" * 3000 + "deep", "<p>cut &am", "</div></p>x", "<table><tr><td>1<td>2</table>"]
    rows = spark.createDataFrame([(h,) for h in odd], "html string").select(main_text_of(F.col("html")).alias("t")).collect()
    assert [r["t"] for r in rows] == ["", "", "", "plain text", "deep", "cut &am", "x", "1\n\n2"]


def test_broken_markup_never_stops_a_page():
    assert main_text("<p>a<![x[ y]]></p><p>b</p>") == "a\n\nb"
    assert main_text("<p>a</p><![ x]><p>b") == "a\n\nb"
    assert main_text("<p>a</p><![CDATA[ x ]]><p>b") == "a\n\nb"
    rng = random.Random(3)
    parts = "< > <! <![ ]]> <!-- --> <!doctype [ </ /> <p <p> </p> <div> <script> </script> & &# &#x &#99999999; \x00 a ' \" = <?".split(" ")
    for _ in range(3000):
        assert isinstance(main_text("".join(rng.choices(parts, k=rng.randint(1, 12)))), str)
