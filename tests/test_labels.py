"""Reply validation, likes text and the model runners' empty-input rules."""

import os

import pytest
from pyspark.sql import functions as F

from newslens.operators import sentiment
from newslens.plans.labelling import emotion_labels, local_labels, rubric_labels
from newslens.sources.pages import parse_likes


@pytest.mark.parametrize(
    "text, thousands, expected",
    [("12", True, 12), ("", True, 0), (None, True, 0), ("1,234", True, 1234), ("1,234", False, 0), ("12a", True, 0)],
)
def test_parse_likes(spark, text, thousands, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_likes(F.col("t"), thousands).alias("n")).first().n == expected


@pytest.mark.parametrize(
    "reply, failed, expected",
    [("1\n", False, "1"), (" 0 ", False, "0"), ("1.", False, "Invalid Response"), ("Positive", False, "Invalid Response"),
     (None, True, "Error"), ("", False, "Invalid Response")],
)
def test_validated_reply(spark, reply, failed, expected):
    df = spark.createDataFrame([((reply, failed),)], "r struct<reply:string, failed:boolean>")
    assert df.select(sentiment.validated_reply(F.col("r")).alias("l")).first().l == expected


@pytest.mark.parametrize(
    "label, expected",
    [(" 1\n", "1"), ("2.", "Invalid Response"), ("Error", "Error"), (None, "Error"), ("Invalid Response", "Invalid Response"), ("", "Invalid Response")],
)
def test_clean_label(spark, label, expected):
    df = spark.createDataFrame([(label,)], "l string")
    assert df.select(sentiment.clean_label(F.col("l")).alias("c")).first().c == expected


def logging_factory(folder, reply):
    def factory():
        def model(*args):
            # Made-up replies for the test; every call is logged.
            with open(os.path.join(folder, f"{os.getpid()}.log"), "a", encoding="utf-8") as f:
                f.write(repr(args) + "\n")
            if args[-1] == "boom":
                raise RuntimeError("made-up failure")
            return reply

        return model

    return factory


def calls(folder):
    return sorted(line.strip() for f in os.listdir(folder) for line in open(os.path.join(folder, f), encoding="utf-8"))


def test_local_model_skips_empty_comments(spark, scratch):
    pairs = spark.createDataFrame([("t", None), ("t", ""), ("t", " "), (None, "x"), ("t", "boom")], "title string, comment_text string")
    got = {(r.title, r.comment_text): r.label for r in local_labels(logging_factory(scratch, " 1 \n"))(pairs).collect()}
    assert got == {("t", None): "2", ("t", ""): "2", ("t", " "): "1", (None, "x"): "1", ("t", "boom"): "Error"}
    assert calls(scratch) == sorted([repr(("", "x")), repr(("t", " ")), repr(("t", "boom"))])


def test_emotion_tags(spark, scratch):
    texts = spark.createDataFrame([(None,), ("",), ("좋다",), ("boom",)], "comment_text string")
    got = {r.comment_text: r.label for r in emotion_labels(logging_factory(scratch, " 기쁨 "))(texts).collect()}
    assert got == {None: "중립", "": "중립", "좋다": "기쁨", "boom": "Error"}
    assert calls(scratch) == sorted([repr(("boom",)), repr(("좋다",))])


def test_rubric_sends_empty_text_for_nulls(spark, scratch):
    pairs = spark.createDataFrame([(None, None), ("t", "boom")], "title string, comment_text string")
    got = {(r.title, r.comment_text): r.label for r in rubric_labels(logging_factory(scratch, "2."))(pairs).collect()}
    assert got == {(None, None): "Invalid Response", ("t", "boom"): "Error"}
    assert calls(scratch) == sorted([repr((sentiment.RUBRIC, "", "")), repr((sentiment.RUBRIC, "t", "boom"))])
