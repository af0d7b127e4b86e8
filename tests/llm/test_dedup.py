"""Duplicate and repeated-passage operators against brute force over small made-up texts."""

from __future__ import annotations

import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from txnrisk.llm import exact, repeats, simhash
from txnrisk.llm.components import connected_components

ODD = [None, "", " \n", "a", "é" * 40, "x" * 300, "ab " * 200]


def _texts(seed: int, n: int = 60) -> list[str | None]:
    """Random texts of few words, so that passages repeat, with copies and odd ones."""
    rng = np.random.default_rng(seed)
    words = ["lorem", "ipsum", "Dolor", "sit", "amet,", "é", "ut", "labore"]
    texts = [" ".join(rng.choice(words, int(rng.integers(1, 60)))) for _ in range(n)]
    passage = "a passage of more than fifty bytes that several of these texts share with each other"
    texts[::5] = [f"{t} {passage} {t[:7]}" for t in texts[::5]]
    return [*texts, *texts[:6], *ODD, *ODD]


def test_exact_duplicates_keep_the_largest_id(documents):
    texts = dict(enumerate(_texts(1)))
    found = {r.id: r for r in exact.exact_duplicates(documents(list(texts.items()))).collect()}
    for i, text in texts.items():
        same = [j for j, other in texts.items() if (other or "") == (text or "")]
        assert (found[i].keep_id, found[i].group_size, found[i].kept) == (max(same), len(same), i == max(same))


def test_exact_duplicates_agree_when_groups_are_not_broadcast(spark, documents):
    docs = documents(list(enumerate(_texts(2))))
    few = set(exact.exact_duplicates(docs).collect())
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        assert set(exact.exact_duplicates(docs).collect()) == few
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_texts_that_are_no_utf8_are_cut_and_compared_as_bytes(spark):
    """Byte strings made up for the test."""
    passage = bytes(range(128, 250))
    rows = [(1, b"a" + passage), (2, passage + b"b"), (3, b"\xff"), (4, b"\xff")]
    docs = spark.createDataFrame([(i, bytearray(t)) for i, t in rows], "doc_id long, text binary").withColumn("text", F.col("text").cast("string"))
    assert {r.id: bytes(r.kept) for r in repeats.remove_repeats(docs).collect()} == {1: b"a" + passage, 2: b"b", 3: b"\xff", 4: b"\xff"}


def _without_repeats(texts: dict[int, str | None], length: int) -> dict[int, tuple[int, int, int, bytes]]:
    seen: dict[bytes, int] = {}
    found = {}
    for i in sorted(texts):
        text = (texts[i] or "").encode()
        gone = bytearray(len(text))
        parts = [text[p : p + length] for p in range(len(text) - length + 1)]
        for p, part in enumerate(parts):
            if seen.get(part, i) < i:
                gone[p : p + length] = b"\1" * length
        for part in parts:
            seen.setdefault(part, i)
        kept = bytes(b for b, g in zip(text, gone) if not g)
        found[i] = (len(text), sum(gone), len(re.findall(b"\1+", bytes(gone))), kept)
    return found


@pytest.mark.parametrize("seed", [3, 4])
def test_repeats_match_a_scan_of_all_strings(documents, seed):
    texts = dict(enumerate(_texts(seed)))
    found = repeats.remove_repeats(documents(list(texts.items())), 50).collect()
    assert {r.id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == _without_repeats(texts, 50)


def test_repeats_shuffle_the_texts_once(documents):
    passage = "a passage of more than fifty bytes that two of the texts hold"
    cut = repeats.remove_repeats(documents([(1, passage), (2, f"again {passage}"), (3, "a text of its own"), (4, None)]), 50)
    assert {r.id: bytes(r.kept) for r in cut.collect()} == {1: passage.encode(), 2: b"again ", 3: b"a text of its own", 4: b""}
    final = cut._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    shuffles = [line for line in final.splitlines() if "Exchange hashpartitioning(id" in line and "REPARTITION_BY_COL" in line]
    assert len([line for line in shuffles if "Reused" not in line]) == 1


def test_repeats_inside_a_text_and_repeated_rows_stay_in_the_lowest_id(documents):
    line = "this line of more than fifty bytes stands more than once in several of the texts"
    edge = line[20:50]
    texts = {
        0: f"{line}\n1 {line}\n2", 1: f"{line[:45]} {edge} other words that follow it here", 2: f"3 {line}\n4 {line}\n5 {line}",
        3: "a text that is there in two rows with one id, and that no other row holds", 4: "short", 5: "short", 6: "ab" * 90, 7: "ab" * 60,
    }
    rows = [*texts.items(), (3, texts[3]), (5, texts[5])]
    found = repeats.remove_repeats(documents(rows).coalesce(1), 50).collect()
    expected = _without_repeats(texts, 50)
    assert sorted((r.id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found) == sorted((i, *expected[i]) for i, _ in rows)


def test_what_surrounds_a_common_passage_is_spread(documents, monkeypatch):
    monkeypatch.setattr(repeats, "MOST_RUNS", 20)
    groups = []
    compare = repeats._repeated_parts

    def noted(contexts, length):
        groups.extend(r["count"] for r in contexts.where("context IS NOT NULL").groupBy("rank").count().collect())
        return compare(contexts, length)

    monkeypatch.setattr(repeats, "_repeated_parts", noted)
    passage = "a passage of more than fifty bytes that all of these texts share with each other"
    texts = {i: f"{i * 7919} {i % 9} {passage} {i % 7} {i * 104729} {passage if i % 10 == 0 else ''}" for i in range(300)}
    found = repeats.remove_repeats(documents(list(texts.items())), 50).collect()
    assert {r.id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == _without_repeats(texts, 50)
    assert max(groups) <= 20


def test_ranks_are_equal_exactly_where_prefixes_are():
    text = np.random.default_rng(5).integers(97, 99, 2_000, np.uint8)
    for length in (1, 2, 7, 16, 50):
        ranks = repeats.ranks(text, length)
        prefixes = [text[i : i + length].tobytes() for i in range(len(ranks))]
        assert len(ranks) == len(text) - length + 1
        assert len(set(zip(ranks.tolist(), prefixes))) == len(set(prefixes)) == len(set(ranks.tolist()))


def _fingerprint(text: str | None, shingle: int) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + shingle]), 42) for i in range(max(1, len(words) - shingle + 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_a_count_of_bits(documents):
    texts = dict(enumerate(_texts(6)))
    found = simhash.fingerprints(documents(list(texts.items())), 3).collect()
    assert {r.id: r.fingerprint % 2**64 for r in found} == {i: _fingerprint(t, 3) for i, t in texts.items()}


def test_every_close_pair_meets_at_an_anchor(spark):
    rng = np.random.default_rng(7)
    base = rng.integers(0, 2**64, 300, np.uint64)
    flips = [sum(1 << int(b) for b in rng.choice(64, int(k), replace=False)) for k in rng.integers(0, 4, 900)]
    prints = np.unique(np.concatenate([base, np.repeat(base, 3) ^ np.array(flips, np.uint64)]))
    rows = [(int(p), i) for i, p in enumerate(prints.view(np.int64))]
    links = simhash.near_links(spark.createDataFrame(rows, "fingerprint long, first_id long"), 2)
    found = {r.node: r.component for r in connected_components(links).collect()}

    close = np.bitwise_count(prints[:, None] ^ prints) <= 2
    root = np.arange(len(prints))
    for _ in range(20):
        root = np.array([root[row].min() for row in close])
    assert [found.get(i, i) for i in range(len(prints))] == root.tolist()


def test_near_copies_are_grouped_with_odd_texts(documents):
    texts = dict(enumerate(_texts(8)))
    found = {r.id: r for r in simhash.simhash_groups(documents(list(texts.items()))).collect()}
    assert {i for i, r in found.items() if r.fingerprint == 0} >= {i for i, t in texts.items() if not (t or "").split()}
    for r in found.values():
        assert found[r.component_id].component_id == r.component_id <= r.id


def test_components_of_paths_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40, 80)] + [(5, i) for i in range(1, 30) if i != 5] + [(90, 90), (7, 5), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 40 for i in range(40, 81)} | {i: 1 for i in range(1, 30)} | {90: 90}


def test_empty_tables_give_empty_results(documents):
    docs = documents([])
    for result in (exact.exact_duplicates(docs), repeats.remove_repeats(docs), simhash.simhash_groups(docs)):
        assert result.collect() == []
