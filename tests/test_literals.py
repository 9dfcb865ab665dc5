"""Comment cells written as Python list text or JSON."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from newslens.functions.literals import comments_to_text, parse_comment_cell, parse_comments, parse_token_list, parse_tokens
from newslens.schemas import COMMENT_LIST


def test_pairs_with_python_quoting():
    got, ok = parse_comment_cell("[['좋은 결정', 12], [\"it's fine\", 40]]")
    assert ok and got == [{"comment": "좋은 결정", "likes": 12}, {"comment": "it's fine", "likes": 40}]


def test_python_escapes():
    got, ok = parse_comment_cell(r"[['a\xa0b', 1], ['c\nd\\', 2]]")
    assert ok and got == [{"comment": "a\xa0b", "likes": 1}, {"comment": "c\nd\\", "likes": 2}]


def test_bad_elements_are_dropped_and_the_rest_survive():
    got, ok = parse_comment_cell("[['a', 1], 7, ['b', '2'], ['c', 1, 2], ['d', None], ['e', 3.0], ['f', 2.5], ['g', True]]")
    assert ok and got == [{"comment": "a", "likes": 1}, {"comment": "e", "likes": 3}]


def test_json_records():
    got, ok = parse_comment_cell('[{"comment": "x", "likes": 3}, {"comment": "y", "likes": null}, {"comment": "z", "likes": 1, "k": 2}]')
    assert ok and got == [{"comment": "x", "likes": 3}]


def test_unparsable_cells():
    for cell in [None, "", "   ", "[['broken', 1", "[['a', 1]] junk", "5", "{'comment': 'a', 'likes': 1}"]:
        assert parse_comment_cell(cell) == (None, False), cell


def test_empty_list_parses():
    assert parse_comment_cell("[]") == ([], True)


def test_token_lists():
    assert parse_token_list("['국회', '예산']") == ["국회", "예산"]
    assert parse_token_list("['국회']") == ["국회"]
    assert parse_token_list("[]") == []
    assert parse_token_list("['국회', '예") is None
    assert parse_token_list(None) is None


def test_parse_through_spark(spark):
    df = spark.createDataFrame([("[['a', 1], ['', 0]]",), (None,), ("[['x'",)], "c string")
    rows = df.select(parse_comments("c").alias("p")).select("p.*").collect()
    assert [r.parse_ok for r in rows] == [True, False, False]
    assert [(c.comment, c.likes) for c in rows[0].comments] == [("a", 1), ("", 0)]


comment = st.fixed_dictionaries(
    {"comment": st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12)),
     "likes": st.one_of(st.none(), st.integers(min_value=-(2**63), max_value=2**63 - 1))}
)


@settings(max_examples=25, deadline=None)
@given(st.lists(comment, max_size=5))
def test_serialised_cells_parse_back(spark, comments):
    df = spark.createDataFrame([(comments,)], f"c {COMMENT_LIST.simpleString()}")
    cell = df.select(comments_to_text("c").alias("t")).first()["t"]
    kept = [c for c in comments if c["comment"] is not None and c["likes"] is not None]
    assert parse_comment_cell(cell) == (kept, True)


def test_error_policies(spark):
    import pytest

    df = spark.createDataFrame([("[['a', 1]]",), ("[['x'",)], "c string")
    empty = [r.p.comments for r in df.select(parse_comments("c", on_error="empty").alias("p")).collect()]
    assert [len(x) for x in empty] == [1, 0]
    with pytest.raises(Exception, match="not a list literal"):
        df.select(parse_comments("c", on_error="raise").alias("p")).collect()
    assert df.where(F.col("c").startswith("[['a")).select(parse_comments("c", on_error="raise").alias("p")).count() == 1


# Made-up cells around the edges of the natively parsed shape.
EDGE_CELLS = [
    "[['a b', 1]]", "[['a\x85b', -0]]", "[['tab\there', 2]]", "[['😀', 3]]", "[['x', 123456789012345678]]",
    "[['x', 1234567890123456789]]", "[['x', 12345678901234567890]]", "[['a', 01]]", "[['a\nb', 1]]",
    "[['a', 1], ['b', 2],]", "[['a', 1] ['b', 2]]", "[['a', 1]]\n", " [['a', 1]]", "[[\"it's\", 4]]",
    "[['', 0]]", "[]", "[[]]", "[['a', -5]]", "[['a',1]]", "[['a b', 1]]", "[['a\x00b', 1]]", None, "",
]


def test_native_and_python_paths_agree(spark, sf001, odd):
    import pyarrow.parquet as pq

    cells = list(EDGE_CELLS)
    for base in (sf001, odd):
        cells += pq.read_table(f"{base}/article_rows.parquet", columns=["comments"]).column(0).to_pylist()
    df = spark.createDataFrame(list(enumerate(cells)), "i int, c string")
    got = {
        r.i: (None if r.p.comments is None else [{"comment": x.comment, "likes": x.likes} for x in r.p.comments], r.p.parse_ok)
        for r in df.select("i", parse_comments("c").alias("p")).collect()
    }
    assert {i: got[i] for i in got} == {i: parse_comment_cell(c) for i, c in enumerate(cells)}


def test_token_lists_native_and_python_agree(spark):
    # Made-up token cells, including cut-off and non-string lists.
    cells = ["['국회', '예산']", "['국회']", "[]", "['국회', '예", "[\"it's\", 'b']", "['a\\\\b']", "['a', 1]",
             "['a' , 'b']", "['']", None, "", "['x',]", "['a\nb']"]
    df = spark.createDataFrame(list(enumerate(cells)), "i int, c string")
    got = {r.i: r.t for r in df.select("i", parse_tokens("c").alias("t")).collect()}
    assert got == {i: parse_token_list(c) for i, c in enumerate(cells)}
