"""Language identification: known words first, then ever shorter character n-grams."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.common import id_text_batches, keeper

UNKNOWN = "und"
#: Letters, and the few number signs that are not digits.
WORDS = re.compile(r"[^\W\d_]+")
GRAMS = (5, 4, 3, 2, 1)
PIECE_BYTES = 4_000_000
#: Tokens whose scores a task remembers at once.
MEMORY = 250_000


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log frequencies of words and of character n-grams (words are padded with a blank)."""

    languages: list[str]
    words: dict[str, tuple[float, ...]]
    grams: dict[str, tuple[float, ...]]

    def score_word(self, word: str) -> tuple[float, ...]:
        """Log frequency of a word in each language; an unseen word backs off to the longest known n-grams."""
        if word in self.words:
            return self.words[word]
        padded = f" {word} "
        for n in GRAMS:
            known = [g for g in map(self.grams.get, [padded[i : i + n] for i in range(len(padded) - n + 1)]) if g]
            if known:
                return tuple([sum(column) / len(known) for column in zip(*known)])
        return (0.0,) * len(self.languages)

    def score_token(self, token: str) -> tuple[float, ...]:
        """Sum over the words of a token, which punctuation may join."""
        words = WORDS.findall(token.lower())
        if len(words) == 1:
            return self.score_word(words[0])
        return tuple(map(sum, zip(*map(self.score_word, words)))) or (0.0,) * len(self.languages)


def has_letter(text: str) -> bool:
    return any(any(map(str.isalpha, found[0])) for found in WORDS.finditer(text))


def _table(rows: list, languages: list[str]) -> dict[str, tuple[float, ...]]:
    """Log frequencies by key and language from ``(lang, key, n)`` rows, add-half smoothed."""
    counts: dict[str, list[float]] = defaultdict(lambda: [0.5] * len(languages))
    for lang, key, n in rows:
        counts[key][languages.index(lang)] += n
    sums = np.sum(list(counts.values()), axis=0) if counts else np.ones(len(languages))
    return {k: tuple(math.log(n / s) for n, s in zip(v, sums)) for k, v in counts.items()}


def _ngrams(text: Column, n: int) -> Column:
    starts = F.filter(F.sequence(F.lit(1), F.length(text)), lambda i: i <= F.length(text) - (n - 1))
    return F.transform(starts, lambda i: F.substring(text, i, F.lit(n)))


def fit_language_model(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", docs_per_language: int = 2_000, entries_per_language: int = 30_000
) -> LanguageModel:
    """Learn from labelled texts; rows with a null label or text are left out.

    About ``docs_per_language`` random texts of each language are counted, and its
    ``entries_per_language`` most frequent words and n-grams make the model, which
    bounds what the driver and the tasks hold.
    """
    keep = keeper(docs.sparkSession, "language_model")
    rows = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang IS NOT NULL AND text IS NOT NULL")
    shares = {r.lang: min(1.0, docs_per_language / r["count"]) for r in rows.groupBy("lang").count().collect()}
    languages = sorted(shares)
    if not languages:
        return LanguageModel([], {}, {})
    sampled = rows.sampleBy("lang", shares, seed=7)
    word = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), 1)).alias("key")
    words = keep(sampled.select("lang", word).groupBy("lang", "key").agg(F.count("*").alias("n")), "words")

    grams = words.select("lang", "n", F.explode(F.concat(*[_ngrams(F.concat(F.lit(" "), "key", F.lit(" ")), n) for n in GRAMS])).alias("key"))
    grams = keep(grams.groupBy("lang", "key").agg(F.sum("n").alias("n")), "grams")

    def most_frequent(counts: DataFrame) -> list:
        rows = []
        for lang in languages:
            top = counts.where(F.col("lang") == lang).orderBy(F.desc("n"), "key").limit(entries_per_language)
            rows += [(r.lang, r.key, r.n) for r in top.collect()]
        return rows

    return LanguageModel(languages, _table(most_frequent(words), languages), _table(most_frequent(grams), languages))


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, lang_pred, score`` for every row, from its whole text and nothing else.

    ``score`` is the predicted language's share of the posterior under equal
    priors.  A null text, one without letters, and any text under a model that
    learned no language give ``und`` with score 0.  Ties go to the first language
    in alphabetical order.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place: dict[str, int] = {}
        scores = np.zeros((MEMORY, max(1, len(model.languages))))

        def one(text: str) -> tuple[str, float]:
            if not model.languages or not has_letter(text):
                return UNKNOWN, 0.0
            tokens, total = text.split(), 0.0
            for start in range(0, len(tokens), MEMORY):
                part = tokens[start : start + MEMORY]
                if len(place) + len(part) > MEMORY:
                    place.clear()
                for token in set(part).difference(place):
                    scores[len(place)] = model.score_token(token)
                    place[token] = len(place)
                total = total + scores[[place[t] for t in part]].sum(axis=0)
            best = int(np.argmax(total))
            return model.languages[best], float(1 / np.exp(total - total[best]).sum())

        for ids, texts in id_text_batches(batches, PIECE_BYTES):
            found = [one(t.decode()) for t in texts]
            yield pa.RecordBatch.from_arrays([ids.cast(pa.int64()), pa.array([f[0] for f in found]), pa.array([f[1] for f in found])], ["id", "lang_pred", "score"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(run, "id long, lang_pred string, score double")
