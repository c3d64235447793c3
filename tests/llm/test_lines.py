from rows import ODD, documents

from tablescope.llm import lines


def test_later_passages_go(spark):
    texts = ["a\nb\nc\nd", "x\na\n\nb\nc\ny", "a\nb", "c\na\nb\nc\na\nb\nc", "b\nc\nd", *ODD]
    found = {r["doc_id"]: r for r in lines.drop_repeated_lines(documents(spark, texts)).collect()}
    assert [found[i]["text"] for i in range(5)] == ["a\nb\nc\nd", "x\ny", "a\nb", "c", ""]
    assert [found[i]["lines_removed"] for i in range(5)] == [0, 4, 0, 6, 3]
    assert [found[5 + i]["text"] for i in range(len(ODD) - 1)] == ODD[:-1]
    assert found[4 + len(ODD)]["text"] == "A b"
    assert set(found[0].asDict()) == {"doc_id", "text", "row", "id", "lines_removed"}


def test_copies_of_short_texts_go(spark):
    texts = ["one long line", "a\nb", "one long line", "\na\n \nb", "b\na", "a", "x\na\nb", None, "", " "]
    rows = lines.drop_repeated_lines(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r["text"] for r in rows] == [*texts[:2], "", "", *texts[4:]]
    assert [r["lines_removed"] for r in rows] == [0, 0, 1, 3, 0, 0, 0, 0, 0, 0]


def test_repeated_rows_are_one_document(spark):
    rows = spark.createDataFrame([(1, "a\nb\nc"), (1, "a\nb\nc"), (None, "a\nb\nc"), (1, "z\na\nb\nc")], "doc_id long, text string")
    assert sorted(r["text"] for r in lines.drop_repeated_lines(rows).collect()) in (["", "a\nb\nc", "a\nb\nc", "z"], ["", "", "", "z\na\nb\nc"])
    assert lines.drop_repeated_lines(rows.where("false")).count() == 0
