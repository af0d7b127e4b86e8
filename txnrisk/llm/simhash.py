"""Near-duplicate texts by SimHash, linked through the codewords of a covering code."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.common import id_text_batches, keeper
from txnrisk.llm.components import connected_components

#: Generator polynomial of the perfect binary code with 23 bits, 12 of them free, and covering radius 3.
GENERATOR, LENGTH, RADIUS = 0b101011100011, 23, 3
#: Two blocks of that code are the anchors; bits after them are compared but not covered.
BLOCKS = 2
PIECE_BYTES = 4_000_000
PIECE_ROWS = 50_000


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of a lower-cased text: bit i is set if it is set in over half of the shingles' hashes."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle + 1)
    hashes = [xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts[:n].tolist(), ends[-n:].tolist())]
    bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    return int(np.packbits(bits.sum(axis=0, dtype=np.int64) * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, fingerprint`` with the 64 bits as a signed integer; a text without words gets 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in id_text_batches(batches, PIECE_BYTES):
            found = np.array([fingerprint(t, shingle) for t in texts], np.uint64)
            yield pa.RecordBatch.from_arrays([ids.cast(pa.int64()), pa.array(found.view(np.int64))], ["id", "fingerprint"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(run, "id long, fingerprint long")


def _syndrome(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words by the generator polynomial."""
    words = words.copy()
    for bit in range(LENGTH - 1, 10, -1):
        words ^= np.where(words >> np.uint64(bit) & np.uint64(1), np.uint64(GENERATOR << (bit - 11)), np.uint64(0))
    return words


Patterns = tuple[np.ndarray, np.ndarray, np.ndarray]


def error_patterns(extra: int) -> Patterns:
    """For each remainder, the error patterns of at most ``RADIUS + extra`` bits: flat values, starts and counts."""
    errors = np.array([sum(1 << b for b in c) for w in range(RADIUS + extra + 1) for c in combinations(range(LENGTH), w)], np.uint64)
    of = _syndrome(errors).astype(np.int64)
    order = np.argsort(of, kind="stable")
    counts = np.bincount(of, minlength=2**11)
    return errors[order], np.cumsum(counts) - counts, counts


def _near_codewords(words: np.ndarray, patterns: Patterns) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codewords that the patterns reach from each word: row, codeword, bits beyond the radius."""
    values, starts, counts = patterns
    of = _syndrome(words).astype(np.int64)
    n = counts[of]
    row = np.repeat(np.arange(len(words)), n)
    error = values[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(starts[of], n)]
    return row, words[row] ^ error, np.maximum(np.bitwise_count(error).astype(np.int64) - RADIUS, 0)


def anchors_of(prints: np.ndarray, distance: int, patterns: Patterns) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors to which each fingerprint goes: row, anchor, and whether the anchor covers it.

    An anchor is a codeword in each block.  A fingerprint is within the radius of
    one codeword per block, its home.  One that differs in ``distance`` bits is
    within the radius plus its differing bits of that home in each block, so both
    meet there.
    """
    mask = np.uint64(2**LENGTH - 1)
    row, anchor, beyond = np.arange(len(prints)), np.zeros(len(prints), np.uint64), np.zeros(len(prints), np.int64)
    for block in range(BLOCKS):
        shift = np.uint64(block * LENGTH)
        at, word, over = _near_codewords(prints[row] >> shift & mask, patterns)
        over = over + beyond[at]
        fits = over <= distance
        row, anchor, beyond = row[at][fits], (anchor[at] | word << shift)[fits], over[fits]
    return row, anchor, beyond == 0


def links_at_anchors(anchor: np.ndarray, prints: np.ndarray, home: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows linked at an anchor, as few as connect all that differ in ``distance`` bits or fewer.

    ``anchor`` is sorted.  Instead of all pairs, rows are sorted by the points
    within half the distance of them; rows that share a point are neighbours.
    """
    start = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
    size = np.diff(np.r_[start, len(anchor)])
    live = np.flatnonzero(np.repeat((size > 1) & np.logical_or.reduceat(home, start), size))
    if not len(live):
        return live, live
    group = np.repeat(np.arange(len(start), dtype=np.uint64), size)[live]
    flips = np.array([sum(1 << b for b in c) for w in range(distance // 2 + 1) for c in combinations(range(64), w)], np.uint64)
    left, right = [], []
    # Whole anchors at a time, so that the points of a piece stay within tens of MB.
    cuts = np.unique(np.r_[np.searchsorted(group, group[::PIECE_ROWS]), len(live)]).tolist()
    for a, b in zip(cuts, cuts[1:]):
        points = (prints[live[a:b], None] ^ flips).ravel()
        row = np.repeat(live[a:b], len(flips))
        order = np.lexsort((points, np.repeat(group[a:b], len(flips))))
        points, row = points[order], row[order]
        near = np.flatnonzero((points[1:] == points[:-1]) & (anchor[row[1:]] == anchor[row[:-1]]))
        x, y = row[near], row[near + 1]
        fits = np.bitwise_count(prints[x] ^ prints[y]) <= distance
        left.append(x[fits])
        right.append(y[fits])
    return np.concatenate(left), np.concatenate(right)


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links that connect fingerprints differing in ``distance`` bits or fewer.

    ``prints`` has one row ``fingerprint, first_id`` per distinct fingerprint.
    Each is replicated to every anchor within the covering radius plus
    ``distance``; Spark sorts by anchor, and each anchor is compared on its own.
    """
    patterns = error_patterns(distance)

    def replicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 5_000):
                batch = whole.slice(start, 5_000)
                row, anchor, home = anchors_of(np.asarray(batch.column(0)).view(np.uint64), distance, patterns)
                columns = [anchor.view(np.int64), *(np.asarray(c)[row] for c in batch.columns), home]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "fingerprint", "first_id", "home"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def links(rows: pa.Table) -> pa.RecordBatch:
            anchor, prints, ids, home = (np.asarray(c.combine_chunks()) if len(c) else np.array([], t) for c, t in zip(rows.columns, ("i8", "i8", "i8", "?")))
            x, y = links_at_anchors(anchor, prints.view(np.uint64), home, distance) if len(anchor) else (np.array([], "i8"),) * 2
            pairs = np.unique(np.stack([np.minimum(ids[x], ids[y]), np.maximum(ids[x], ids[y])], axis=1).reshape(-1, 2), axis=0)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0].astype("i8")), pa.array(pairs[:, 1].astype("i8"))], ["a", "b"])

        for batch in batches:
            anchor = np.asarray(batch.column(0))
            if not len(anchor):
                continue
            # The last anchor may go on in the next batch.
            cut = int(np.searchsorted(anchor, anchor[-1]))
            if cut or (held and np.asarray(held[-1].column(0))[-1] != anchor[0]):
                yield links(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                held = []
            held.append(batch.slice(cut))
        if held:
            yield links(pa.Table.from_batches(held))

    spread = prints.select("fingerprint", "first_id").mapInArrow(replicate, "anchor long, fingerprint long, first_id long, home boolean")
    return spread.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, "a long, b long").distinct()


def simhash_groups(docs: DataFrame, shingle: int = 3, distance: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, fingerprint, component_id``: texts whose fingerprints are linked, directly or through others.

    Words are runs of characters other than ASCII white space, A-Z lower-cased;
    ``shingle`` words make a shingle, and a shorter text is one.  The component is
    the smallest id in it.  Null, empty and blank texts have fingerprint 0 and are
    linked like any other.  Copies share a fingerprint and are compared once.
    Rows repeated with the same id are returned as often.  ``distance`` is even.
    """
    if distance % 2:
        raise ValueError("distance must be an even number of bits")
    keep = keeper(docs.sparkSession, "simhash_groups")
    prints = keep(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    firsts = keep(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "distinct")
    links = keep(near_links(firsts, distance), "links")
    roots = connected_components(links)
    groups = firsts.join(roots, F.col("first_id") == F.col("node"), "left").select("fingerprint", F.coalesce("component", "first_id").alias("component_id"))
    return prints.join(groups, "fingerprint").select("id", "fingerprint", "component_id")
