from tablescope.llm import urls

PLACES = [("org/", "allow"), ("a.org/x", "block"), ("a.org/x", "allow"), ("B.a.org/", "block"), (None, "block")]
CASES = [
    ("https://A.org/xy?q=http://b", "a.org", "/xy", "a.org/x", "block"),
    ("http://b.a.org/x#t", "b.a.org", "/x", "B.a.org/", "block"),
    ("http://ba.org/x", "ba.org", "/x", "org/", "allow"),
    ("http://a.org", "a.org", "", None, "allow"),
    ("http://org.net/org/", "org.net", "/org/", None, "allow"),
    ("a.org/x", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_longest_place_decides(spark):
    pages = spark.createDataFrame([(c[0], "clash") for c in CASES * 2], "url string, verdict string")
    places = spark.createDataFrame(PLACES, "rule string, verdict string")
    found = urls.judge_urls(pages, places).select("url", "host", "path", "rule", "verdict").collect()
    assert sorted(map(tuple, found), key=str) == sorted(CASES * 2, key=str)


def test_no_places_and_no_pages(spark):
    pages = spark.createDataFrame([("http://a.org/",)], "url string")
    nothing = spark.createDataFrame([], "rule string, verdict string")
    assert [r["verdict"] for r in urls.judge_urls(pages, nothing).collect()] == ["allow"]
    assert urls.judge_urls(pages.where("false"), spark.createDataFrame(PLACES, nothing.schema)).count() == 0
