"""Quality rules over single texts and over lines that many documents of a host share.

Everything runs on built-in functions.  Line counts are partial aggregates,
so a line that stands in a third of all documents costs one row per task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslens.llm.expressions import NOT_SPACE, ascii_lower, let, space_words
from newslens.operators.joins import broadcast_if_small
from newslens.session import cut_lineage

SYMBOLS = "#*$%&|<>"
#: Words in a window whose repetition counts, fewest words of a text, and the
#: largest share of its words in repeated windows, in per cent.
WINDOW, MIN_WORDS, MAX_REPEATED = 8, 20, 30
#: Documents of one host that may share a line, as a number and as a share of
#: its documents (the larger limit holds), and the share of a text's words
#: that must be left once lines above the limit are gone.
MAX_LINE_DOCS, MAX_LINE_SHARE, MIN_LEFT = 20, 0.001, 0.3


def _pairs(hashes: Column, step: int) -> Column:
    """Hash of each entry with the one ``step`` places on."""
    return let(
        hashes,
        lambda a: F.transform(F.slice(a, 1, F.greatest(F.size(a) - step, F.lit(0))), lambda x, i: F.xxhash64(x, F.get(a, i + step))),
    )


def repeated_words(words: Column) -> Column:
    """How many words stand in windows of ``WINDOW`` words found twice or more in the list."""
    windows = _pairs(_pairs(_pairs(F.transform(words, lambda w: F.xxhash64(w)), 1), 2), 4)

    def covered(found: Column) -> Column:
        ordered = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(s: Column) -> Column:
            same = lambda e, j: F.coalesce(e["h"] == F.get(s, j)["h"], F.lit(False))
            repeated = F.transform(s, lambda e, j: F.when(same(e, j - 1) | same(e, j + 1), e["i"]))
            return F.sort_array(F.filter(repeated, lambda i: i.isNotNull()))

        def add(state: Column, i: Column) -> Column:
            return F.struct((state["n"] + F.least(F.lit(WINDOW), i - state["last"])).alias("n"), i.alias("last"))

        start = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last"))
        return F.aggregate(let(ordered, starts), start, add, lambda state: state["n"])

    return let(windows, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0)).cast("long")


def _real_lines(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(NOT_SPACE))


def text_rules(text: Column) -> list[Column]:
    """Counts of one text: words, their characters, symbols, repeated lines and repeated words."""
    text = F.coalesce(text, F.lit(""))
    repeated_lines = let(F.transform(_real_lines(text), lambda line: F.xxhash64(line)), lambda a: F.size(a) - F.size(F.array_distinct(a)))
    counted = let(space_words(text), lambda w: F.struct(F.size(w).cast("long").alias("n_words"), repeated_words(w).alias("n_repeat_words")))
    return [
        counted.alias("counted"),
        F.length(F.translate(text, " \t\n\x0b\f\r", "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        repeated_lines.cast("long").alias("n_dup_lines"),
    ]


def normal_line(line: Column) -> Column:
    """A line as it is compared between documents: lower case, digits as one sign, single spaces."""
    return F.trim(F.regexp_replace(F.regexp_replace(ascii_lower(line), "[0-9]+", "0"), "[\\x09-\\x0D ]+", " "))


def _without_lines(text: Column, common: Column, hashed: Callable[[Column], Column]) -> Column:
    """``text`` without the lines whose hash is in ``common``, and as it is if it has none of them or the list is null."""
    lines = F.split(text, "\n")

    def cut(prints: Column, gone: Column) -> Column:
        left = F.filter(lines, lambda _, i: ~F.coalesce(F.array_contains(gone, F.get(prints, i)), F.lit(False)))
        return F.when(F.size(gone) > 0, F.array_join(left, "\n")).otherwise(text)

    prints = F.transform(lines, lambda line: F.when(line.rlike(NOT_SPACE), hashed(line)))
    return F.when(common.isNull(), text).otherwise(let(prints, lambda p: let(F.array_intersect(common, p), lambda gone: cut(p, gone))))


def remove_common_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", host_column: str = "source", to: str = "text") -> DataFrame:
    """``docs``, in all columns, with each text rebuilt without the lines that its host repeats, in column ``to``.

    A line goes if it stands in more documents of the host than the limits
    allow.  All other lines, blank ones too, stay as they are.  Documents
    without a host form a host of their own, rows that repeat an id count as one
    document and those without an id as none, and a null text stays null.
    """
    hashed = lambda line: F.xxhash64(normal_line(line))
    marked = docs.withColumn("_host", F.coalesce(F.col(host_column).cast("string"), F.lit("")))
    base = marked.select(F.col(id_column).alias("id"), F.col("_host").alias("host"), F.col(text_column).alias("text"))
    lines = base.select("id", "host", F.explode(F.array_distinct(F.transform(_real_lines(F.col("text")), hashed))).alias("line"))
    n_ids = F.count_distinct("id")
    limit = F.greatest(F.lit(MAX_LINE_DOCS), n_ids * MAX_LINE_SHARE)
    hosts = cut_lineage(base.groupBy("host").agg(limit.alias("limit"), (F.count(F.lit(1)) > n_ids).alias("ids_repeat")))
    often = lines.groupBy("host", "line").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > MAX_LINE_DOCS)
    often = cut_lineage(often.join(broadcast_if_small(hosts), "host").where("rows > limit").select("host", "line", "limit", "ids_repeat"))
    # Each row is a document of its own unless ids of the host repeat or are null.
    # Only then are its frequent lines counted again, by distinct documents.
    unsure = often.where("ids_repeat").select("host", "line", "limit")
    again = lines.join(broadcast_if_small(unsure), ["host", "line"]).groupBy("host", "line", "limit").agg(n_ids.alias("docs")).where("docs > limit")
    common = often.where("NOT ids_repeat").select("host", "line").union(again.select("host", "line"))
    common = common.groupBy(F.col("host").alias("_host")).agg(F.collect_list("line").alias("_common"))
    # The lines go to the texts, which are much larger and stay where they are read.
    # The limits leave a host at most 1,000 times the lines of its average document.
    marked = marked.join(broadcast_if_small(cut_lineage(common)), "_host", "left")
    return marked.withColumn(to, _without_lines(F.col(text_column), F.col("_common"), hashed)).drop("_host", "_common")


def score_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", host_column: str = "source") -> DataFrame:
    """One row per document with its counts, ``base_failed``, ``kept``, ``n_common_words`` and ``cleaned_text``.

    ``base_failed`` marks texts that are short or repeat themselves.
    ``cleaned_text`` is the text that :func:`remove_common_lines` leaves and
    ``n_common_words`` counts the words that it took away.  A document of which
    too little is left is rejected: ``kept`` is false for it as for every
    ``base_failed`` text.  Null texts count as empty, and rows that repeat an
    id and text are judged alike.
    """
    base = docs.select(F.col(id_column).alias("id"), F.col(host_column).alias("host"), F.col(text_column).alias("text"))
    counted = remove_common_lines(base.select("*", *text_rules(F.col("text"))), "id", "text", "host", "cleaned_text")
    n_words = F.col("counted.n_words")
    n_left = F.when(F.col("cleaned_text").eqNullSafe(F.col("text")), n_words).otherwise(F.size(space_words(F.col("cleaned_text"))))
    failed = (n_words < MIN_WORDS) | (100 * F.col("counted.n_repeat_words") > MAX_REPEATED * n_words)
    return counted.withColumn("n_left", n_left).select(
        F.col("id").alias(id_column),
        "counted.n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "counted.n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (F.col("n_left") >= MIN_LEFT * n_words)).alias("kept"),
        (n_words - F.col("n_left")).alias("n_common_words"),
        "cleaned_text",
    )
