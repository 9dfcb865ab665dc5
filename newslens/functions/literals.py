"""Comment cells written as Python list text or JSON.

The flat article export stores each article's comments as the text of a
Python list of ``[text, likes]`` pairs, e.g. ``[['좋은 결정', 12], ["it's
fine", 40]]``, and sometimes as JSON records ``[{"comment": ..., "likes":
...}]``.  Python quoting (single quotes, ``\\xa0``, ``\\u...``) is not JSON.  Cells
in the common shape that Python itself writes (plain quoted texts and
integers) are parsed with native regular expressions; the rest go to
Python's literal reader inside an Arrow-batched pandas UDF.  Spark
partitions the work either way and everything downstream is native.
"""

from __future__ import annotations

import ast
import json
import warnings

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newslens.schemas import COMMENT_LIST
from newslens.session import ship_library

_INT64_MIN = -(2**63)
_INT64_MAX = 2**63 - 1


def _read_literal(text: str):
    """The value of one complete JSON or Python literal, or raise ValueError.

    JSON comes first: a text that is both means what JSON says, where ``\\/`` is
    a slash and an emoji may be written as two escapes.
    """
    if not text or not text.strip():
        raise ValueError("empty cell")
    try:
        return json.loads(text, parse_constant=_no_constant)
    except (ValueError, RecursionError):
        pass
    with warnings.catch_warnings():
        warnings.simplefilter("ignore")
        try:
            return ast.literal_eval(text.strip())
        except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError) as exc:
            raise ValueError("not a literal") from exc


def _no_constant(name: str):
    raise ValueError(f"{name} is no JSON value")


def _whole_characters(text: str) -> str:
    """Join surrogate pairs; a lone surrogate, which no text column can hold, becomes U+FFFD."""
    if text.isascii() or not any("\ud800" <= c <= "\udfff" for c in text):
        return text
    return text.encode("utf-16-le", "surrogatepass").decode("utf-16-le", "replace")


def _as_likes(value):
    if isinstance(value, bool):
        return None
    if isinstance(value, int):
        return value if _INT64_MIN <= value <= _INT64_MAX else None
    if isinstance(value, float) and value.is_integer():
        return _as_likes(int(value))
    return None


def _comment_of(element):
    """A ``{'comment', 'likes'}`` dict for a well-formed element, else None."""
    if isinstance(element, list) and len(element) == 2 and isinstance(element[0], str):
        likes = _as_likes(element[1])
        if likes is not None:
            return {"comment": _whole_characters(element[0]), "likes": likes}
    elif isinstance(element, dict) and set(element) == {"comment", "likes"}:
        text, likes = element["comment"], element["likes"]
        if isinstance(text, str) and isinstance(likes, int) and not isinstance(likes, bool):
            if _INT64_MIN <= likes <= _INT64_MAX:
                return {"comment": _whole_characters(text), "likes": likes}
    return None


def parse_comment_cell(text):
    """Parse one cell: ``(comments, ok)``.

    ``comments`` keeps, in order, the well-formed elements: two-item lists of
    a string and an integer (or integral float), and records with exactly a
    string ``comment`` and an integer ``likes``.  Other elements are dropped.
    A null, empty or unparsable cell, or one that is not a list, gives
    ``(None, False)``.
    """
    if text is None:
        return None, False
    try:
        value = _read_literal(text)
    except ValueError:
        return None, False
    if not isinstance(value, list):
        return None, False
    kept = [c for c in map(_comment_of, value) if c is not None]
    return kept, True


_PARSED = T.StructType(
    [
        T.StructField("comments", COMMENT_LIST),
        T.StructField("parse_ok", T.BooleanType()),
    ]
)


@F.pandas_udf(_PARSED)
def _parse_cells(cells: pd.Series) -> pd.DataFrame:
    parsed = [parse_comment_cell(None if v is None else str(v)) for v in cells]
    return pd.DataFrame(
        {"comments": [p[0] for p in parsed], "parse_ok": [p[1] for p in parsed]}
    )


# The common cell shape, as Python itself renders a list of pairs: quoted
# texts without quotes, backslashes, line breaks or NUL bytes, and integers
# of at most 18 digits (so they always fit in a bigint).  Cells of this shape
# are parsed natively; every other cell goes to Python's literal reader.
_TEXT_SQ = r"'[^'\\\n\r\x00]*+'"
_TEXT_DQ = r'"[^"\\\n\r\x00]*+"'
_INT = r"-?(?:0|[1-9][0-9]{0,17})"
_PAIR = rf"\[(?:{_TEXT_SQ}|{_TEXT_DQ}), {_INT}\]"
_SIMPLE_CELL = rf"\A\[(?:{_PAIR}(?:, {_PAIR})*+)?\]\z"


def _native_comments(c: Column) -> Column:
    pairs = F.regexp_extract_all(c, F.lit(f"({_PAIR})"), 1)
    return F.transform(
        pairs,
        lambda p: F.struct(
            F.regexp_extract(p, r"(?s)\A\[.(.*)., -?[0-9]+\]\z", 1).alias("comment"),
            F.regexp_extract(p, r", (-?[0-9]+)\]\z", 1).cast("bigint").alias("likes"),
        ),
    )


def parse_comments(c, on_error: str = "null") -> Column:
    """``struct<comments array<struct<comment,likes>>, parse_ok boolean>`` of a cell.

    ``on_error`` sets what ``comments`` holds for a cell that does not parse:
    ``"null"`` (the default), ``"empty"`` (an empty list) or ``"raise"``
    (the job fails, naming the bad value).
    """
    ship_library()
    c = F.col(c) if isinstance(c, str) else c
    simple = c.rlike(_SIMPLE_CELL)
    # Python only sees the cells the native path cannot take (others as null).
    slow = _parse_cells(F.when(~simple, c))
    fast = F.struct(_native_comments(c).alias("comments"), F.lit(True).alias("parse_ok"))
    parsed = F.when(simple, fast).otherwise(slow)
    if on_error == "null":
        return parsed
    if on_error == "empty":
        fixed = F.coalesce(parsed["comments"], F.array().cast(COMMENT_LIST))
    elif on_error == "raise":
        fixed = F.when(parsed["parse_ok"], parsed["comments"]).otherwise(
            F.raise_error(F.lit("comment cell is not a list literal")).cast(COMMENT_LIST)
        )
    else:
        raise ValueError(f"on_error must be 'null', 'empty' or 'raise', not {on_error!r}")
    return F.struct(fixed.alias("comments"), parsed["parse_ok"].alias("parse_ok"))


def parse_token_list(text):
    """A list of strings from list text, ``[]`` for an empty list, else None."""
    if text is None:
        return None
    try:
        value = _read_literal(text)
    except ValueError:
        return None
    if isinstance(value, list) and all(isinstance(t, str) for t in value):
        return [_whole_characters(t) for t in value]
    return None


@F.pandas_udf(T.ArrayType(T.StringType()))
def _parse_token_cells(cells: pd.Series) -> pd.Series:
    return pd.Series([parse_token_list(None if v is None else str(v)) for v in cells])


# A list of plain quoted strings, as Python renders one; parsed natively.
_TOKEN = rf"(?:{_TEXT_SQ}|{_TEXT_DQ})"
_SIMPLE_TOKENS = rf"\A\[(?:{_TOKEN}(?:, {_TOKEN})*+)?\]\z"


def parse_tokens(c) -> Column:
    """``array<string>`` of a token-list cell such as ``['국회', '예산']``; bad cells give null.

    Lists of plain quoted strings are parsed natively; other cells go to
    Python's literal reader.
    """
    ship_library()
    c = F.col(c) if isinstance(c, str) else c
    simple = c.rlike(_SIMPLE_TOKENS)
    quoted = F.regexp_extract_all(c, F.lit(f"({_TOKEN})"), 1)
    native = F.transform(quoted, lambda t: t.substr(F.lit(2), F.length(t) - 2))
    return F.when(simple, native).otherwise(_parse_token_cells(F.when(~simple, c)))


def comments_to_text(c) -> Column:
    """Render a comment list as a JSON array of ``[comment, likes]`` pairs.

    Elements with a null comment or null likes are left out.  The text reads
    back through :func:`parse_comments` to exactly the kept elements.
    Non-ASCII characters are written as themselves; a null list gives null.
    """
    c = F.col(c) if isinstance(c, str) else c
    kept = F.filter(c, lambda e: e["comment"].isNotNull() & e["likes"].isNotNull())

    def pair(e):
        quoted = F.to_json(F.array(e["comment"]))  # ["..."], JSON-escaped
        text = quoted.substr(F.lit(2), F.length(quoted) - 2)
        return F.concat(F.lit("["), text, F.lit(","), e["likes"].cast("string"), F.lit("]"))

    return F.concat(F.lit("["), F.array_join(F.transform(kept, pair), ","), F.lit("]"))


def tokens_to_text(c) -> Column:
    """Render a token array as Python list text, e.g. ``['국회', '예산']``.

    Tokens are single-quoted with backslash escapes for quotes, backslashes
    and line breaks, so :func:`parse_tokens` reads the text back to the same
    array.
    """
    c = F.col(c) if isinstance(c, str) else c

    def quoted(t):
        escaped = F.regexp_replace(F.regexp_replace(t, r"\\", r"\\\\"), "'", "\\\\'")
        escaped = F.regexp_replace(F.regexp_replace(F.regexp_replace(escaped, "\n", "\\\\n"), "\r", "\\\\r"), "\t", "\\\\t")
        return F.concat(F.lit("'"), escaped, F.lit("'"))

    return F.concat(F.lit("["), F.array_join(F.transform(c, quoted), ", "), F.lit("]"))
