"""Tokenizer round trips, language identification and language-model scores."""

from __future__ import annotations

import math
import os
import re
import struct
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from txnrisk.llm import bpe, gru, jobs, langid, lm

ODD = [
    None, "", " \n", "a", "Ünïcode ÀÉ ß ŒUVRE İstanbul", "don't I'LL we've 12345 3.14 ½ ²", "<|endoftext|> x<|startoftext|>y<|endoftext|>", "a b c\u0085d​e",
    "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa", "emoji 😀👩‍👩‍👧 中文字符 日本語 العربية", "x" * 3_000, "é ́ ﬁ", "word " * 5_000, "\x00\x01\x1f �", "!!!??? --- ...", "<|ENDOFTEXT|>",
]


def test_tokens_equal_those_of_the_tokenizers_library(documents, data_root):
    path = jobs.default_tokenizer()
    library = Tokenizer.from_file(path)
    library.no_truncation()
    library.no_padding()
    rng = np.random.default_rng(1)
    letters = list("aaeeinorst'lLmM dD  .,12é\n")
    texts = [*ODD, *("".join(rng.choice(letters, int(rng.integers(1, 200)))) for _ in range(300))]
    for r in bpe.encode_documents(documents(list(enumerate(texts))), path).collect():
        ids = library.encode(texts[r.id] or "", add_special_tokens=False).ids
        assert list(struct.unpack(f"<{r.n_tokens}I", r.token_ids)) == ids, texts[r.id]
        assert r.decoded == library.decode(ids, skip_special_tokens=False)


def test_languages_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = langid.fit_language_model(docs.where(~held_out))
    found = langid.identify_languages(docs.where(held_out), model).join(docs.select(F.col("doc_id").alias("id"), "lang"), "id").where("lang IS NOT NULL").collect()
    assert all(0 <= r.score <= 1 for r in found)
    assert np.mean([r.lang_pred == r.lang for r in found]) > 0.95


def test_odd_texts_have_a_language_or_none(documents):
    rows = [(i, t, "en") for i, t in enumerate(["the cat and the dog", "this is the house"] * 3)] + [(10 + i, t, "de") for i, t in enumerate(["der Hund und die Katze", "das ist das Haus"] * 3)]
    model = langid.fit_language_model(documents([*rows, (99, None, "en"), (98, "x", None)]))
    asked = [None, "", "123 ½ ²_ !?", "the DOG", "die Katzen", "漢字", "the " * 30_000]
    found = [(r.lang_pred, r.score) for r in sorted(langid.identify_languages(documents(list(enumerate(asked))), model).collect())]
    assert [f[0] for f in found[:3]] == ["und"] * 3
    assert [f[0] for f in found[3:5]] == ["en", "de"]
    assert found[5][0] in ("de", "en") and found[6][0] == "en"
    nothing = langid.fit_language_model(documents([]))
    assert {r.lang_pred for r in langid.identify_languages(documents([(1, "the dog")]), nothing).collect()} == {"und"}


def _sentences(seed: int, n: int) -> list[str]:
    """Texts in which each word mostly decides the next, which word counts alone can't tell."""
    rng = np.random.default_rng(seed)
    texts = []
    for _ in range(n):
        at, words = int(rng.integers(0, 30)), []
        for _ in range(int(rng.integers(5, 60))):
            words.append(f"W{at}")
            at = (at * 7 + 3) % 30 if rng.random() < 0.9 else int(rng.integers(0, 30))
        texts.append(" ".join(words))
    return texts


def test_network_beats_word_counts_on_held_out_texts(documents):
    texts = [*_sentences(2, 1_500), *ODD[:8], "only here once"]
    docs = documents(list(enumerate(texts)))
    rows = {r.id: r for r in lm.score_texts(docs, F.col("doc_id") % 5 == 0).collect()}
    assert len(rows) == len(texts)

    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None] for i, t in enumerate(texts)}
    counts = Counter(t for i in tokens if i % 5 for t in tokens[i])
    total = sum(counts.values())
    for i, r in rows.items():
        assert (r.held_out, r.n_tokens, r.train_tokens) == (i % 5 == 0, len(tokens[i]), total)
        assert r.n_known == sum(t in counts for t in tokens[i])
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens[i]))
        assert r.score < 0
    held_out = [r for i, r in rows.items() if i % 5 == 0 and i < 1_500]
    assert sum(r.score for r in held_out) > 0.9 * sum(r.base_score for r in held_out)


def _lessons(spark, monkeypatch, texts, n_words):
    """What each learner read in each round, as (round, learner, tokens)."""
    tables, keeper = {}, lm.keeper

    def noting(spark, job):
        keep = keeper(spark, job)
        return lambda df, name: tables.setdefault(name, keep(df, name))

    monkeypatch.setattr(lm, "keeper", noting)
    nothing = np.array([], np.int64)
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    lm.train_network(docs, lm.Vocabulary(nothing.view(np.uint64), nothing, nothing), n_words, len(texts), "id", "text")
    return [(k, r.learner, r.weight) for k in range(lm.ROUNDS) for r in tables[f"round-{k}"].collect()]


def test_copies_of_a_text_are_spread_over_learners_and_rounds(spark, monkeypatch):
    lessons = _lessons(spark, monkeypatch, ["one text that is there many times"] * 800, 5_600)
    assert len(lessons) == lm.ROUNDS * lm.LEAST_LEARNERS
    assert max(weight for *_, weight in lessons) < 0.15 * 8 * 800


def test_every_training_text_is_read_however_large_the_corpus(spark, monkeypatch):
    lessons = _lessons(spark, monkeypatch, [f"text {i} of a large corpus" for i in range(400)], 100_000_000)
    assert sum(weight for *_, weight in lessons) == 7 * 400
    assert {learner for _, learner, _ in lessons} == set(range(5))


def test_state_is_carried_over_windows_and_reset_between_texts():
    rng = np.random.default_rng(3)
    model = gru.Gru.start(np.ones(20), 8)
    lengths = np.array([1, 5, 100, 3, 70])
    tokens = np.concatenate([np.append(rng.integers(1, 20, n - 1), 0) for n in lengths])
    together = model.score(tokens, lengths)
    starts = np.cumsum(lengths) - lengths
    alone = np.concatenate([model.score(tokens[a : a + n], np.array([n]), 1) for a, n in zip(starts, lengths)])
    assert together == pytest.approx(alone, abs=1e-4)


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(4)
    model = gru.Gru.start(np.ones(12), 4)
    part, state, last = rng.integers(0, 12, (6, 3)), np.zeros((3, 4), "f4"), np.zeros(3, np.int64)
    grads = model.gradients(part, state, last)[0]
    for array, grad in zip(model.arrays(), grads.arrays()):
        at = np.unravel_index(np.argmax(np.abs(grad)), grad.shape)
        before, losses = array[at], []
        for step in (0.01, -0.01):
            array[at] = before + step
            losses.append(model.gradients(part, state, last)[3])
        array[at] = before
        assert (losses[0] - losses[1]) / 0.02 == pytest.approx(grad[at], rel=0.05)


def test_models_of_empty_tables(documents):
    docs = documents([])
    assert lm.score_texts(docs, F.lit(False)).collect() == []
    assert bpe.encode_documents(docs, jobs.default_tokenizer()).collect() == []
    untrained = lm.score_texts(documents([(1, "a b"), (2, None)]), F.lit(True)).collect()
    assert {(r.id, r.n_tokens, r.n_known, r.train_tokens) for r in untrained} == {(1, 3, 0, 0), (2, 1, 0, 0)}


def test_pipeline_drops_copies_and_texts_without_letters(spark, documents, tmp_path):
    english = [" ".join(["the", "old", "house", "and", "a", f"road{i}", "that", f"leads{i * i}", "over", f"hill{i * 7}", "to", "town"]) for i in range(30)]
    rows = [(i, t, "en", "ab"[i % 2]) for i, t in enumerate(english)] + [(100, english[0], "en", "a"), (101, None, None, None), (102, "12 34", None, "b")]
    documents(rows).select("doc_id", "text", "lang", "source", "n_chars").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert found and found <= {*range(1, 30), 100}


def test_repeated_rows_are_scored_each(documents):
    docs = documents([(1, "one two rare"), (1, "one two rare"), (2, "one two"), (None, "one")])
    found = lm.score_texts(docs, F.col("doc_id") == 2).collect()
    assert len(found) == 4 and len({tuple(r) for r in found if r.id == 1}) == 1


@pytest.mark.parametrize("size", [0, 1, 2, 5_000])
def test_words_are_found_at_their_place(size):
    rng = np.random.default_rng(size)
    # Some hashes differ in their last bits only.
    hashes = np.unique(np.r_[rng.integers(0, 2**64, size, np.uint64), rng.integers(0, 9, size // 100, np.uint64)])
    words = np.r_[hashes, rng.integers(0, 2**64, 100, np.uint64), np.array([0, 2**64 - 1], np.uint64)]
    places = {h: i for i, h in enumerate(hashes.tolist())}
    found = lm.Vocabulary(hashes, np.ones(len(hashes)), np.ones(len(hashes), int)).find(words)
    assert found.tolist() == [places.get(w, -1) for w in words.tolist()]
