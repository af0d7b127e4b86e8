"""Remove byte strings that repeat across documents, found by sampled prefixes and then compared at full length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.llm.common import id_text_batches, keeper, pieces
from txnrisk.llm.wordhash import mixed

#: Prefix length at which positions are first ranked across documents.
FIRST = 16
PIECE_BYTES = 1_000_000
#: Text whose repeated contexts are found before the shuffle.
CONTEXT_BYTES = 3_000_000
#: Ways in which the rows of a prefix that is known to repeat are spread.
SALTS = 4_096
#: Runs of strings that one task compares by their sample; beyond that, each string is compared by itself.
MOST_RUNS = 5_000
_BASE = 0xC6BC279692B5CC83
_VALUES = np.random.default_rng(20_231_117).integers(1, 2**64, 256, np.uint64)


def ranks(text: np.ndarray, length: int) -> np.ndarray:
    """A number for the ``length`` bytes from each position on, equal where they are equal.

    Starts from single bytes and doubles: the number for a prefix comes from the
    pair of numbers at a position and at the offset of half its length; the last
    pair overlaps if ``length`` is no power of two.
    """
    found, known = _VALUES[text], 1
    while known < length:
        offset = min(known, length - known)
        factor = np.uint64(pow(_BASE, known, 2**64))
        found = found[: len(found) - offset] * factor + found[offset:]
        if offset < known:
            found = mixed(found)
        known += offset
    return found


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours."""
    known = 1
    while known < width:
        offset = min(known, width - known)
        values = np.minimum(values[: len(values) - offset], values[offset:])
        known += offset
    return values


def _runs(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of string starts that share a sampled position: its rank, text, first start in the text, and number of starts.

    Of the prefixes inside a string, the one with the least rank is the sample.  It
    depends on the string alone, so equal strings have equal samples.
    """
    text = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts])
    starts = np.cumsum(sizes) - sizes
    if len(text) < length:
        return (np.array([], np.uint64), *(np.array([], np.int64),) * 3)
    sample = _least(mixed(ranks(text, FIRST)), length - FIRST + 1)
    counts = np.maximum(sizes - length + 1, 0)
    of = np.repeat(np.arange(len(texts)), counts)
    at = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    sample = sample[starts[of] + at]
    first = np.flatnonzero(np.r_[len(of) > 0, (sample[1:] != sample[:-1]) | (of[1:] != of[:-1])])
    return sample[first], of[first], at[first], np.diff(np.r_[first, len(of)])


def _held_lower(rank: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Whether a lower owner has the same rank."""
    order = np.lexsort((owner, rank))
    sorted_rank, sorted_owner = rank[order], owner[order]
    first = np.flatnonzero(np.r_[len(order) > 0, sorted_rank[1:] != sorted_rank[:-1]])
    found = np.zeros(len(order), bool)
    found[order] = sorted_owner > np.repeat(sorted_owner[first], np.diff(np.r_[first, len(order)]))
    return found


def _string_ranks(contexts: list[bytes], size: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rank, context and place in it of each string of the contexts."""
    n = size - length + 1
    of = np.repeat(np.arange(len(n)), n)
    place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    text = np.frombuffer(b"".join(contexts), np.uint8)
    return mixed(ranks(text, length))[np.repeat(np.cumsum(size) - size, n) + place], of, place


def _samples(docs: DataFrame, length: int) -> DataFrame:
    """``rank, salt, id, sure, runs`` for each sampled prefix of each text, once per text.

    A prefix found in several texts of a piece is sure to repeat; only one of its
    rows meets other pieces, and the rest are spread by their id.  That one has the
    number of runs in the piece.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in id_text_batches(batches, PIECE_BYTES):
            rank, of, _, _ = _runs(texts, length)
            order = np.lexsort((of, rank))
            rank, of = rank[order], of[order]
            once = np.flatnonzero(np.r_[len(rank) > 0, (rank[1:] != rank[:-1]) | (of[1:] != of[:-1])])
            total = np.diff(np.r_[np.flatnonzero(np.r_[len(rank) > 0, rank[1:] != rank[:-1]]), len(rank)])
            rank, id_ = rank[once], np.asarray(ids)[of[once]]
            follows = np.r_[np.zeros(min(1, len(rank)), bool), rank[1:] == rank[:-1]]
            sure = follows | np.r_[follows[1:], np.zeros(min(1, len(rank)), bool)]
            runs = np.zeros(len(rank), np.int32)
            runs[~follows] = total
            # Rows of one text side by side compress best in the shuffle.
            order = np.argsort(id_, kind="stable")
            columns = {"rank": rank.view(np.int64), "salt": np.where(follows, id_ % SALTS + 1, 0), "id": id_, "sure": sure, "runs": runs}
            yield pa.RecordBatch.from_pydict({name: column[order] for name, column in columns.items()})

    return docs.mapInArrow(run, "rank long, salt long, id long, sure boolean, runs int")


def _contexts(marked: DataFrame, length: int) -> DataFrame:
    """``rank, id, at, size, context`` for each run of strings whose sample repeats elsewhere.

    Texts without such a sample have null ``ranks`` and are passed over.

    ``context`` holds the bytes of the whole run.  Of equal contexts in a piece, only
    those of the lowest id are sent on, each time that it holds them; the others are
    covered by it, have none, and are spread by their id.

    A run with a ``common`` sample is sent as single strings under their own ranks, so
    what surrounds a passage that many texts share is spread over all tasks.  The rank
    says all about such a string, and its context is empty.  Of equal strings, too,
    only the lowest id's are sent on.
    """

    def of_texts(ranks: pa.Array) -> np.ndarray:
        """The listed ranks, each told apart by the place of its text."""
        return np.asarray(ranks.flatten()).view(np.uint64) + mixed(np.repeat(np.arange(len(ranks), dtype=np.uint64), np.diff(np.asarray(ranks.offsets))))

    def single(ids: np.ndarray, at: np.ndarray, size: np.ndarray, context: list[bytes]) -> pa.RecordBatch:
        rank, of, place = _string_ranks(context, size, length)
        covered = _held_lower(rank, ids[of])
        strings = [None if c else b"" for c in covered.tolist()]
        key = np.where(covered, ids[of], rank.view(np.int64))
        columns = {"rank": key, "id": ids[of], "at": at[of] + place, "size": np.full(len(of), length), "context": pa.array(strings, pa.binary())}
        return pa.RecordBatch.from_pydict(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in pieces(batch.filter(batch.column(2).is_valid()), 1, CONTEXT_BYTES):
                ids, texts = np.asarray(rows.column(0)), rows.column(1).cast(pa.binary()).to_pylist()
                rank, of, at, n = _runs(texts, length)
                live = np.isin(rank + mixed(of.astype(np.uint64)), of_texts(rows.column(2)))
                rank, of, at, size = rank[live], of[live], at[live], n[live] + length - 1
                order = np.argsort(ids[of], kind="stable")
                context: list[bytes | None] = []
                key, owners = rank[order].view(np.int64), dict[bytes, int]()
                for k, (i, id_, a, b) in enumerate(zip(*(c[order].tolist() for c in (of, ids[of], at, at + size)))):
                    part = texts[i][a:b]
                    if owners.setdefault(part, id_) < id_:
                        key[k], part = id_, None
                    context.append(part)
                common = np.isin(rank[order] + mixed(of[order].astype(np.uint64)), of_texts(rows.column(3)))
                ids, at, size = ids[of[order]], at[order], size[order]
                split = common & np.array([c is not None for c in context], bool)
                columns = {"rank": key, "id": ids, "at": at, "size": size, "context": pa.array(context, pa.binary())}
                yield pa.RecordBatch.from_pydict(columns).filter(pa.array(~split))
                if split.any():
                    yield single(ids[split], at[split], size[split], [context[k] for k in np.flatnonzero(split)])

    return marked.mapInArrow(run, "rank long, id long, at long, size long, context binary")


def _repeated_parts(contexts: DataFrame, length: int) -> DataFrame:
    """``id, start, stop`` of the parts of each context covered by strings that a lower id holds too."""

    def covered(rows: pa.Table) -> pa.RecordBatch:
        key, ids, at, size = (np.asarray(rows.column(c).combine_chunks()) for c in ("rank", "id", "at", "size"))
        context = rows.column("context").combine_chunks()
        bytes_sent = np.asarray(pc.fill_null(pc.binary_length(context), -1))
        gone = bytes_sent < 0
        single = np.flatnonzero(bytes_sent == 0)
        gone[single[_held_lower(key[single], ids[single])]] = True
        out = [(ids[gone], at[gone], (at + size)[gone])]
        sent = bytes_sent > 0
        if sent.any():
            ids, at, size = ids[sent], at[sent], size[sent]
            rank, of, place = _string_ranks(context.filter(pa.array(sent)).to_pylist(), size, length)
            found = np.flatnonzero(_held_lower(rank, ids[of]))
            if len(found):
                new = np.r_[True, (np.diff(found) != 1) | (of[found[1:]] != of[found[:-1]])]
                begin, end = found[new], found[np.r_[new[1:], True]]
                out.append((ids[of[begin]], at[of[begin]] + place[begin], at[of[end]] + place[end] + length))
        return pa.RecordBatch.from_pydict({name: np.concatenate([o[k] for o in out]) for k, name in enumerate(("id", "start", "stop"))})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            rank = np.asarray(batch.column(0))
            if not len(rank):
                continue
            # Strings with the last rank may go on in the next batch.
            cut = int(np.searchsorted(rank, rank[-1]))
            if cut or (held and np.asarray(held[-1].column(0))[-1] != rank[0]):
                yield covered(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                held = []
            held.append(batch.slice(cut))
        if held:
            yield covered(pa.Table.from_batches(held))

    return contexts.repartition("rank").sortWithinPartitions("rank").mapInArrow(run, "id long, start long, stop long")


def _cut(docs: DataFrame) -> DataFrame:
    """Remove the listed parts of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in pieces(batch, 1, PIECE_BYTES):
                out = []
                for id_, text, parts in zip(rows.column(0).to_pylist(), rows.column(1).cast(pa.binary()).to_pylist(), rows.column(2).to_pylist()):
                    kept, upto, spans = [], 0, 0
                    for start, stop in sorted((p["start"], p["stop"]) for p in parts or ()):
                        if start > upto or not spans:
                            spans += 1
                            kept.append(text[upto:start])
                        upto = max(upto, stop)
                    kept = b"".join([*kept, text[upto:]])
                    out.append((id_, len(text), len(text) - len(kept), spans, kept))
                names = ("id", "n_bytes", "n_removed", "n_spans", "kept")
                yield pa.RecordBatch.from_pydict({n: [o[k] for o in out] for k, n in enumerate(names)})

    return docs.mapInArrow(run, "id long, n_bytes long, n_removed long, n_spans long, kept binary")


def remove_repeats(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts in a row with a lower id.

    Returns ``id, n_bytes, n_removed, n_spans, kept`` with one row per input row;
    ``kept`` is what remains of the UTF-8 text.  Strings never cross texts, and are
    judged on the input, not on what is left.

    Texts equal to one with a lower id are settled by their digest.  For the others,
    one prefix per string is sampled, and Spark sorts the samples' ranks; those found
    in one text only are dropped.  The rest are ranked anew at the full length, so
    texts are read three times and no position without a repeat is shuffled twice.

    A null text is empty.  Rows repeated with the same id count as one document and
    are returned once each.  An empty table gives an empty result.
    """
    keep = keeper(docs.sparkSession, "remove_repeats")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    digests = keep(rows.select("id", F.unhex(F.sha2("text", 256)).alias("digest"), F.octet_length("text").alias("n_bytes")), "digests")
    # Stored before they are joined, so that a digest or rank with many rows can be split over tasks.
    firsts = keep(digests.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1"), "firsts")
    copies = keep(digests.join(firsts, "digest").where("id > first").select("id", F.col("n_bytes").cast("long").alias("n_bytes")), "copies")

    texts = rows.join(copies.select("id"), "id", "left_anti")
    alike = Window.partitionBy("rank", "salt")
    samples = _samples(texts, length).select("id", "rank", "sure", F.count("*").over(alike).alias("same"), F.sum("runs").over(alike).alias("runs"))
    samples = keep(samples.where("sure OR same > 1").select("id", "rank", "runs"), "samples")
    common = keep(samples.where(F.col("runs") > MOST_RUNS).select("rank", F.lit(True).alias("common")).distinct(), "common")
    in_common = F.collect_list(F.when(F.col("common"), F.col("rank"))).alias("common")
    marks = keep(samples.join(common, "rank", "left").groupBy("id").agg(F.collect_list("rank").alias("ranks"), in_common), "marks")

    texts = texts.repartition("id")
    # Both joins keep every text, so that Spark shuffles the texts once and reads that shuffle twice.
    contexts = _contexts(texts.join(marks, "id", "left").select("id", "text", "ranks", "common"), length)
    parts = _repeated_parts(contexts, length).groupBy("id").agg(F.collect_list(F.struct("start", "stop")).alias("parts"))
    cut = _cut(texts.join(parts, "id", "left").select("id", "text", "parts"))

    gone = F.when(F.col("n_bytes") >= length, F.col("n_bytes")).otherwise(0).cast("long")
    whole = copies.where(F.col("n_bytes") >= length).select("id", "n_bytes", gone.alias("n_removed"), F.lit(1).cast("long").alias("n_spans"), F.lit(b"").alias("kept"))
    short = rows.join(copies.where(F.col("n_bytes") < length).dropDuplicates(["id"]), "id").select("id", "n_bytes", gone.alias("n_removed"), F.lit(0).cast("long").alias("n_spans"), F.col("text").cast("binary").alias("kept"))
    return cut.unionByName(whole).unionByName(short)
