"""Text expressions against Python's own string semantics."""

import sys

import pytest
from pyspark.sql import functions as F

from newslens.functions import text


def one(spark, expr, value, typ="string"):
    df = spark.createDataFrame([(value,)], f"v {typ}")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


def test_word_tokens_lowercase_after_matching(spark):
    assert one(spark, text.word_tokens, "尹 '예산' 3차 Café") == ["尹", "'예산'", "3차", "café"]


def test_word_tokens_of_null_is_null(spark):
    assert one(spark, text.word_tokens, None) is None


def test_clean_and_split_keeps_order_and_repeats(spark):
    got = one(spark, lambda c: text.split_tokens(text.clean_text(c)), "[속보] 예산안, 국회 AI 논의 예산안 3차 é")
    assert got == ["속보", "예산안", "국회", "ai", "논의", "예산안"]


def test_split_tokens_of_null_is_empty(spark):
    assert one(spark, lambda c: text.split_tokens(text.clean_text(c)), None) == []


WHITESPACE = [chr(c) for c in range(sys.maxunicode + 1) if chr(c).isspace()]


def test_space_pattern_matches_python_whitespace(spark):
    sample = "a" + "".join(WHITESPACE) + "b" + "​" + "c"
    assert one(spark, text.normalize_space, "  " + sample + "\t") == " ".join(("  " + sample + "\t").split())


@pytest.mark.parametrize("value", ["  x\xa0y　 ", "\n\tz ", "plain", "", "   "])
def test_strip_space_matches_str_strip(spark, value):
    assert one(spark, text.strip_space, value) == value.strip()


@pytest.mark.parametrize(
    "value, expected",
    [("cafÃ©", "café"), ("café", "café"), ("국회", "국회"), ("abc", "abc"), ("Ã", "Ã"), (None, None)],
)
def test_repair_mojibake(spark, value, expected):
    assert one(spark, text.repair_mojibake, value) == expected


def test_repair_is_idempotent_on_a_repaired_value(spark):
    once = one(spark, text.repair_mojibake, "ì¡°ì\x84ì\x9d¼ë³´")
    assert one(spark, text.repair_mojibake, once) == once


@pytest.mark.parametrize(
    "line, expected",
    [("3차\t12", "차"), ("2024\t5", None), ("'예산'\t812", "예산"), ("  국회  ", "국회"), ("''", None), ("a b", "a b"), ("٣차", "차")],
)
def test_keyword_from_line(spark, line, expected):
    assert one(spark, text.keyword_from_line, line) == expected
