"""Quality rules as a short-circuit cascade, ordered by rejections per cost on a sample."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.common import keeper

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
#: Rows on which rules are timed; the sample decides their order only, never a verdict.
SAMPLE_ROWS = 2_000


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _words(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE), lambda w: w != "")


def word_count(text: Column) -> Column:
    return F.size(_words(text)).cast("long")


def word_chars(text: Column) -> Column:
    """Code points inside words."""
    return F.length(F.array_join(_words(text), "")).cast("long")


def symbol_count(text: Column) -> Column:
    """Characters that mark up or decorate text: # * $ % & | < >."""
    return F.coalesce(F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, "")), F.lit(0)).cast("long")


def _lines(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))


def repeated_lines(text: Column) -> Column:
    """Lines holding a word that equal an earlier line."""
    return _let(_lines(text), lambda lines: F.size(lines) - F.size(F.array_distinct(lines))).cast("long")


def _covered(hashes: Column) -> Column:
    """Words inside three-word windows whose hash occurs twice or more."""

    def starts(ordered: Column) -> Column:
        def repeats(x: Column, i: Column) -> Column:
            before = F.when(i > 0, F.get(ordered, i - 1)["h"] == x["h"])
            return F.coalesce(before, F.lit(False)) | F.coalesce(F.get(ordered, i + 1)["h"] == x["h"], F.lit(False))

        return F.sort_array(F.transform(F.filter(ordered, repeats), lambda x: x["i"]))

    def spread(at: Column) -> Column:
        steps = F.transform(at, lambda i, k: F.least(F.lit(3), F.coalesce(F.get(at, k + 1) - i, F.lit(3))))
        return F.aggregate(steps, F.lit(0), lambda total, n: total + n)

    ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return _let(_let(ordered, starts), spread)


def repeated_words(text: Column) -> Column:
    """Words in three-word windows found twice or more in the text, the first occurrence included."""

    def windows(words: Column) -> Column:
        # A text of three words or fewer has one window at most; its range is empty.
        starts = F.when(F.size(words) > 3, F.sequence(F.lit(0), F.size(words) - 3)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))

    def count(hashes: Column) -> Column:
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(_covered(hashes))

    return _let(_let(_words(text), windows), count).cast("long")


#: Rejection conditions on a text. Null texts and texts without words meet none of them.
RULES: dict[str, Callable[[Column], Column]] = {
    "symbols": lambda text: symbol_count(text) * 10 > word_count(text),
    "repeated_lines": lambda text: _let(_lines(text), lambda lines: (F.size(lines) - F.size(F.array_distinct(lines))) * 10 > F.size(lines) * 3),
    "word_length": lambda text: _let(_words(text), lambda w: (F.length(F.array_join(w, "")) < F.size(w) * 2) | (F.length(F.array_join(w, "")) > F.size(w) * 15)),
    "letterless_words": lambda text: _let(_words(text), lambda w: F.size(F.filter(w, lambda x: ~x.rlike(r"\p{L}"))) * 10 > F.size(w) * 3),
}


def order_rules(docs: DataFrame, rules: dict[str, Callable[[Column], Column]] | None = None, text_col: str = "text") -> list[str]:
    """Rule names by rejections per second of evaluation on a sample, best first.

    Timings differ between runs, so the order may; it changes what a cascade
    costs, not which documents it rejects.
    """
    rules = rules or RULES
    n = docs.count()
    if not n:
        return list(rules)
    sample = keeper(docs.sparkSession, "order_rules")(docs.select(F.col(text_col).alias("text")).sample(min(1.0, SAMPLE_ROWS / n), seed=1), "sample")
    sample.agg(F.max(F.length("text"))).first()
    worth = {}
    for name, rule in rules.items():
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(rule(F.col("text")))).first()[0]
        worth[name] = rejected / (time.perf_counter() - began)
    return sorted(rules, key=lambda name: -worth[name])


def first_failure(text: Column, order: list[str], rules: dict[str, Callable[[Column], Column]] | None = None) -> Column:
    """Name of the first rule of ``order`` that rejects the text, or null.

    Later rules are not evaluated once one rejects.
    """
    rules = rules or RULES
    verdict = F.when(rules[order[0]](text), order[0])
    for name in order[1:]:
        verdict = verdict.when(rules[name](text), name)
    return verdict
