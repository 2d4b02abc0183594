"""Quality rules that clean a text line by line before judging the whole."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.words import GAPS

#: A word with a run of marks behind it, such as ``word***`` or ``word.%%%``.
MARKED_WORD = r"[\p{L}\p{N}][.,;:]*([#*$%&|<>])\1\1+(?=\s|\z)"
SHOUTED_WORD = r"[\p{L}\p{N}][.,;:]*(?:!!+|\?\?+)(?=\s|\z)"
#: What parts the entries of a menu.  Rows of a table start with a bar of their own.
MENU_BAR = r"\S\s+[|/»•·>]\s+(?=\S)"
#: A line of a program: how it ends, how it starts, or an assignment or call.
CODE_LINE = r"[;{}]\s*\z|^\s*(?:import|from|def|class|return|if|elif|else|for|while|try|with|function|var|let|const|public|private|static|package|#include|@\w+)\b.*[:;({})\w]\s*\z(?<![.!?])|^\s*[\w.\[\]\"']+\s*(?:[-+*/|&]?=|\()\s*\S"
#: Phrases of page furniture, in small letters.
BOILERPLATE = (
    "all rights reserved", "terms of use", "terms of service", "privacy policy", "cookie policy", "use cookies",
    "enable javascript", "lorem ipsum", "sign up for our newsletter", "subscribe to our newsletter",
    "click here to", "share on facebook", "share on twitter", "powered by wordpress",
)
#: Words of menus, in small letters.
NAVIGATION = (
    "home", "menu", "login", "log in", "sign in", "sign up", "register", "search", "contact", "contact us", "about",
    "about us", "next", "previous", "back to top", "read more", "skip to content", "sitemap", "share", "print",
)


def text_measures(text: Column, words: Column) -> dict[str, Column]:
    """word_chars, n_symbols and n_dup_lines of a text and its array of words."""
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return {
        "word_chars": F.length(F.array_join(words, "")).cast("long"),
        "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long"),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
    }


def _doublings(window: int) -> list[int]:
    """Steps that lengthen runs of one word to runs of ``window`` words."""
    steps, length = [], 1
    while length < window:
        steps.append(min(length, window - length))
        length += steps[-1]
    return steps


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however the optimizer moves the expression."""
    return F.get(F.transform(F.array(value), lambda x: use(x)), F.lit(0))


def repeated_words(words: Column, window: int) -> Column:
    """How many words lie in a run of ``window`` words that the array holds twice or more.

    Only arrays that hold such a run have their runs sorted.
    """

    def lengthened(runs: Column, steps: list[int]) -> Column:
        """Hashes of runs, and of those that start a step later, make the hashes of longer runs."""
        if not steps:
            return _let(F.slice(runs, 1, F.size(runs) - window + 1), counted)
        later = F.slice(runs, steps[0] + 1, F.greatest(F.size(runs) - steps[0], F.lit(0)))
        return _let(F.zip_with(runs, later, lambda a, b: F.xxhash64(a, b)), lambda x: lengthened(x, steps[1:]))

    def counted(runs: Column) -> Column:
        in_order = F.array_sort(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(runs)) < F.size(runs), _let(in_order, covered)).otherwise(0)

    def covered(runs: Column) -> Column:
        def again(x: Column, k: Column) -> Column:
            return x["h"].eqNullSafe(F.get(runs, k - 1)["h"]) | x["h"].eqNullSafe(F.get(runs, k + 1)["h"])

        places = F.array_sort(F.transform(F.filter(runs, again), lambda x: x["i"]))
        zero = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        return F.aggregate(places, zero, lambda a, i: F.struct((a["n"] + window - F.greatest(a["end"] - i, F.lit(0))).alias("n"), (i + window).alias("end")), lambda a: a["n"])

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) >= window, _let(hashes, lambda x: lengthened(x, _doublings(window)))).otherwise(0).cast("long")


def line_fails(line: Column) -> Column:
    """Whether a line is noise: marks behind a third of its words, a menu, a long Latin line without any punctuation, or page furniture.

    Marks that text uses (``5%``, ``R&D``, Markdown headings, emphasis and tables) are no noise.
    """
    size, words = F.length(line), F.size(F.split(F.trim(line), GAPS))
    entry = "|".join(NAVIGATION)

    def count(pattern: str, signs: list[str]) -> Column:
        """Matches of a pattern that needs one of ``signs``; most lines have none and skip it."""
        return F.when(reduce(Column.__or__, [line.contains(x) for x in signs]), F.regexp_count(line, F.lit(pattern))).otherwise(0)

    marked = count(MARKED_WORD, [3 * x for x in "#*$%&|<>"])
    shouted, bars = count(SHOUTED_WORD, ["!!", "??"]), count(MENU_BAR, list("|/»•·>"))
    noisy = ((marked > 0) & (marked * 3 >= words)) | ((shouted > 2) & (shouted * 3 >= words))
    unpunctuated = (size >= 240) & line.rlike(r"\p{IsLatin}{3}") & ~line.rlike(r"\p{P}")
    menu = (size <= 240) & F.lower(line).rlike(rf"^\s*({entry})(\s*[|>/·»•-]?\s+({entry}))++\s*$")
    entries = (bars > 5) & (words <= 5 * bars) & ~line.rlike(r"^\s*\|")
    furniture = (size <= 240) & F.lower(line).rlike("|".join(BOILERPLATE))
    return noisy | unpunctuated | menu | entries | furniture


def is_code(lines: Column) -> Column:
    """Whether a quarter of the lines with text look like a program's, and three at least."""
    written = F.filter(lines, lambda x: x.rlike(r"\S"))
    found = F.size(F.filter(written, lambda x: x.rlike(CODE_LINE)))
    return (found > 2) & (found * 4 >= F.size(written))


def judge_quality(docs: DataFrame, least_words: int = 20, most_repeated: float = 0.3, window: int = 8, most_lost: float = 0.5, text_col: str = "text") -> DataFrame:
    """``docs`` with a cleaned text and a verdict for each.

    Adds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    clean_text and kept to all columns of ``docs`` (columns of these names are
    replaced).  Lines that fail ``line_fails`` are removed first, but none of a
    program's, which would break it.  Equal rows get equal results.  A text is
    rejected if it has fewer than ``least_words`` words, if over ``most_repeated``
    of its words lie in repeated runs of ``window`` words, or if it loses more
    than ``most_lost`` of its characters with the removed lines.  Null counts as an
    empty text and is rejected; its clean_text is empty.
    """
    made = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "clean_text", "kept"]
    kept_columns = [c for c in docs.columns if c.lower() not in made]
    rows = docs.select(F.struct(*kept_columns, F.coalesce(text_col, F.lit("")).alias("_text")).alias("_row"))
    text = F.col("_row._text")
    rows = rows.withColumn("_words", F.array_remove(F.split(text, GAPS), ""))
    rows = rows.withColumn("n_repeat_words", repeated_words(F.col("_words"), window))

    def cleaned(lines: Column) -> Column:
        left = F.filter(lines, lambda x: ~line_fails(x))
        return _let(left, lambda x: F.when((F.size(x) < F.size(lines)) & is_code(lines), lines).otherwise(x))

    rows = rows.withColumn("_lines", _let(F.split(text, "\n"), cleaned))
    rows = rows.select("_row", "n_repeat_words", F.size("_words").cast("long").alias("n_words"), F.array_join("_lines", "\n").alias("clean_text"),
                       *[v.alias(k) for k, v in text_measures(text, F.col("_words")).items()])
    failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") > F.col("n_words") * F.lit(most_repeated).cast("decimal(9,6)"))
    rows = rows.withColumn("base_failed", failed)
    rows = rows.withColumn("kept", ~F.col("base_failed") & (F.length("clean_text") >= F.length(text) * (1 - most_lost)))
    return rows.select(*[F.col("_row")[c].alias(c) for c in kept_columns], *made)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's counts and whether the quality rules keep it."""
    return judge_quality(spark.read.parquet(f"{sf_dir}/documents.parquet")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
