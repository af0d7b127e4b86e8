"""Score texts by a recurrent language model backed by word counts over the whole corpus."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.common import id_text_batches, keeper, pieces
from txnrisk.llm.gru import Gru
from txnrisk.llm.wordhash import word_hashes

#: Most frequent words whose counts every task holds, and how many of them the network predicts one by one.
HEAD, PREDICTED = 65_536, 2_046
HIDDEN, ROUNDS = 16, 4
#: Training words dealt to one learner over all rounds, and the fewest learners.
WORDS_PER_LEARNER, LEAST_LEARNERS = 20_000_000, 4
PIECE_BYTES = 8_000_000
#: First bits of a word's hash by which it is looked up.
PLACE_BITS = 18
#: How network tokens are stored for training, and the bytes of them that a learner holds at a time.
STORED, LESSON_BYTES = np.dtype("<u2"), 2_000_000
#: The token that ends every text, and the network's token for all words that it does not predict one by one.
END, RARE = 0, 1


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent training words by ascending hash, with their counts and network tokens."""

    hashes: np.ndarray
    counts: np.ndarray
    tokens: np.ndarray

    def find(self, words: np.ndarray) -> np.ndarray:
        """Place of each word, or -1."""
        if not len(self.hashes):
            return np.full(len(words), -1)
        # Hashes are spread evenly, so their first bits lead to within a few places of each.
        shift, end = np.uint64(64 - PLACE_BITS), len(self.hashes) - 1
        firsts = np.searchsorted(self.hashes, np.arange(2**PLACE_BITS, dtype=np.uint64) << shift).astype(np.int32)
        place = np.minimum(firsts[words >> shift], end)
        left = np.flatnonzero(self.hashes[place] != words)
        for _ in range(int(np.diff(firsts, append=end + 1).max()) - 1):
            place[left] = np.minimum(place[left] + 1, end)
            left = left[self.hashes[place[left]] != words[left]]
        place[left] = -1
        return place

    def text_tokens(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Words, their places here, network tokens with each text's end, and the number of tokens per text."""
        words, n = word_hashes(texts)
        place = self.find(words)
        tokens = np.where(place >= 0, np.append(self.tokens, RARE)[place], RARE)
        return words, place, np.insert(tokens, np.cumsum(n), END), n + 1


def count_words(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``word, n`` for every distinct word (as a hash), counted over whole texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in id_text_batches(batches, PIECE_BYTES):
            words, n = np.unique(word_hashes(texts)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n.astype(np.int64))], ["word", "n"])

    return docs.select(id_col, text_col).mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _averaged(learners: DataFrame) -> np.ndarray:
    """Mean of packed parameters, weighted by words read, summed in groups of 32 until few are left."""

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(p, "f4").astype("f8") * w for p, w in zip(rows.packed, rows.weight))
        weight = rows.weight.sum()
        return pd.DataFrame({"learner": [int(rows.learner.iloc[0]) // 32], "weight": [weight], "packed": [(total / weight).astype("f4").tobytes()]})

    n = learners.count()
    while n > 32:
        learners = learners.groupBy(F.floor(F.col("learner") / 32)).applyInPandas(add, learners.schema)
        n = -(-n // 32)
    return np.frombuffer(add(learners.toPandas()).packed[0], "f4")


def train_network(docs: DataFrame, vocabulary: Vocabulary, n_words: int, n_docs: int, id_col: str, text_col: str) -> Gru:
    """Train copies of the network in parallel, each on its share of all texts, and average them after each round.

    Every text is read once, in the round and by the learner that its id gives.
    """
    keep = keeper(docs.sparkSession, "train_network")
    counts = np.bincount(vocabulary.tokens, weights=vocabulary.counts, minlength=RARE + 1)
    counts[END], counts[RARE] = n_docs, n_words - counts[RARE + 1 :].sum()
    model = Gru.start(counts, HIDDEN)
    if not n_words:
        return model
    learners = max(LEAST_LEARNERS, -(-n_words // WORDS_PER_LEARNER))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in id_text_batches(batches, PIECE_BYTES):
            _, _, tokens, lengths = vocabulary.text_tokens(texts)
            stored, ends = tokens.astype(STORED).tobytes(), (np.cumsum(lengths) * STORED.itemsize).tolist()
            yield pa.RecordBatch.from_pydict({"id": ids, "tokens": pa.array([stored[a:b] for a, b in zip([0, *ends], ends)], pa.binary())})

    # By id, so that copies of a text are spread over all learners and rounds.
    dealt = docs.select(F.col(id_col).cast("long").alias("id"), text_col).mapInArrow(read, "id long, tokens binary")
    dealt = dealt.select(F.pmod(F.xxhash64("id"), F.lit(learners)).alias("learner"), F.pmod(F.xxhash64("id", F.lit(1)), F.lit(ROUNDS)).alias("round"), "tokens")
    dealt = keep(dealt, "tokens")
    for turn in range(ROUNDS):

        def learn(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            n_read = 0

            def lessons() -> Iterator[tuple[np.ndarray, np.ndarray]]:
                nonlocal n_read
                for batch in batches:
                    for rows in pieces(batch.select(["learner", "tokens"]), 1, LESSON_BYTES):
                        texts = rows.column(1).to_pylist()
                        tokens = np.frombuffer(b"".join(texts), STORED).astype(np.int64)
                        n_read += len(tokens)
                        yield tokens, np.array([len(t) // STORED.itemsize for t in texts])

            packed = model.trained(lessons()).packed().astype("f4").tobytes()
            yield pa.RecordBatch.from_pydict({"learner": [key[0].as_py()], "weight": [float(n_read)], "packed": [packed]})

        learned = dealt.where(F.col("round") == turn).groupBy("learner").applyInArrow(learn, "learner long, weight double, packed binary")
        learned = keep(learned, f"round-{turn}")
        if learned.count():
            model = model.unpacked(_averaged(learned))
    return model


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every whole text under a model learned from the rows not ``held_out``.

    Tokens are words, A-Z lower-cased, and one end per text.  The network predicts
    frequent words, the end, or that a rare word follows, given all tokens before
    it; which rare word it is follows its count among all training words, so
    probabilities add up to one with a share left for unseen words.

    Returns ``id, held_out, n_tokens, n_known, train_tokens, base_score, score``.
    ``n_known`` counts tokens seen in training, and ``base_score`` is the add-one
    unigram model over the same counts.  A null text is empty: one end token.  A
    table without training rows gives unknown tokens only.  Rows repeated with an
    id are counted and returned each.
    """
    keep = keeper(docs.sparkSession, "score_texts")
    marked = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), held_out.alias("held_out"))
    training = marked.where(~F.col("held_out"))
    counts = keep(count_words(training, "id", "text"), "counts")
    n_docs = training.count()
    sums = counts.agg(F.sum("n").alias("n"), F.count("*").alias("distinct")).first()
    n_words, total, distinct = sums.n or 0, (sums.n or 0) + n_docs, sums.distinct + bool(n_docs)

    top = counts.orderBy(F.desc("n"), "word").limit(HEAD).toPandas()
    hashes, order = top.word.to_numpy(np.int64).view(np.uint64), np.argsort(top.word.to_numpy(np.int64).view(np.uint64))
    tokens = np.where(np.arange(len(top)) < PREDICTED, np.arange(len(top)) + RARE + 1, RARE)
    vocabulary = Vocabulary(hashes[order], top.n.to_numpy(np.int64)[order], tokens[order])
    model = train_network(training, vocabulary, n_words, n_docs, "id", "text")

    # Every word that the network takes together weighs its count plus one; one more stands for all unseen words.
    apart = int(vocabulary.counts[vocabulary.tokens != RARE].sum())
    n_apart = int((vocabulary.tokens != RARE).sum())
    rare_weight = (n_words - apart) + (sums.distinct - n_apart) + 1
    base_weight = total + distinct + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gains = np.append(np.log10(vocabulary.counts + 1.0), 0.0)
        for ids, texts, held in id_text_batches(batches, PIECE_BYTES):
            words, place, tokens, lengths = vocabulary.text_tokens(texts)
            text = np.repeat(np.arange(len(texts)), lengths - 1)
            sums = partial(np.bincount, text, minlength=len(texts))
            network = np.add.reduceat(model.score(tokens, lengths), np.cumsum(lengths) - lengths) / np.log(10)
            rare = np.append(vocabulary.tokens, RARE)[place] == RARE
            tail = np.flatnonzero(place < 0)
            offsets = np.searchsorted(text[tail], np.arange(len(texts) + 1)).astype("i4")
            yield pa.RecordBatch.from_pydict({
                "id": ids.cast(pa.int64()),
                "held_out": held,
                "n_tokens": lengths.astype(np.int64),
                "n_known": sums(weights=place >= 0).astype(np.int64) + bool(n_docs),
                "base": sums(weights=gains[place]) + np.log10(n_docs + 1) - lengths * np.log10(base_weight),
                "network": network + sums(weights=np.where(rare, gains[place] - np.log10(rare_weight), 0.0)),
                "tail": pa.ListArray.from_arrays(pa.array(offsets), pa.array(words[tail].view(np.int64))),
            })

    fields = "id long, held_out boolean, n_tokens long, n_known long, base double, network double, tail array<long>"
    # The number tells rows with the same id apart.
    scored = keep(marked.mapInArrow(run, fields).withColumn("row", F.monotonically_increasing_id()), "scored")
    # Words outside the head are each a small share of all, so the join has no hot key.
    tail = scored.select("row", F.explode("tail").alias("word")).join(counts, "word")
    tail = tail.groupBy("row").agg(F.sum(F.log10(F.col("n") + 1)).alias("gain"), F.count("*").alias("seen"))
    gain = F.coalesce("gain", F.lit(0.0))
    return scored.drop("tail").join(tail, "row", "left").select(
        "id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("seen", F.lit(0))).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + gain).alias("base_score"), (F.col("network") + gain).alias("score"),
    )
