"""Mixing, sharding, quality and URL operators against brute force over small made-up rows."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from txnrisk.llm import mixing, quality, sharding, urls

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " \n\t", "a", "é è x", "x" * 5_000, "a b c " * 900, "*** ### ***", "\n\na\na\n a\n", "a b c", "one\r\none\r\none"]


def _mixed_rows(seed: int, n: int = 400):
    rng = np.random.default_rng(seed)
    sources = ["hot", "hot", "hot", "Z", "é", "tiny", None]
    rows = [(i, " ".join(["w"] * int(rng.integers(0, 40))), None, sources[int(rng.integers(0, 7 if i % 9 else 3))]) for i in range(n)]
    return [*rows, *((n + i, t, None, "blank" if not WORD.search(t or "") else "tiny") for i, t in enumerate(ODD))]


def _targets(sizes: dict, weights: list[float], share: float, epochs: float) -> dict:
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [s for s in sizes if s is None]
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, target = share * sum(sizes.values()), dict.fromkeys(sizes, 0.0)
    live = {s for s in sizes if sizes[s]}
    while live:
        rest = total - sum(t for s, t in target.items() if s not in live)
        level = rest / sum(weight[s] for s in live)
        full = {s for s in live if level * weight[s] > epochs * sizes[s]}
        if not full:
            return target | {s: level * weight[s] for s in live}
        target |= {s: epochs * sizes[s] for s in full}
        live -= full
    return target


@pytest.mark.parametrize("slice_rows", [20, 5_000])
def test_mix_meets_every_target_exactly(documents, monkeypatch, slice_rows):
    monkeypatch.setattr(mixing, "SLICE_ROWS", slice_rows)
    rows = _mixed_rows(1)
    docs = documents(rows)
    cuts = mixing.source_cuts(docs, mixing.cyclic_weights(docs, [5.0, 2.0, 1.0]), 1.5, 2.0)
    found = {r.id: r for r in mixing.taken_words(docs, cuts).collect()}
    assert len(found) == len(rows)

    size = {i: len(WORD.findall(t or "")) for i, t, _, _ in rows}
    sizes: dict = Counter()
    for i, _, _, source in rows:
        sizes[source] += size[i]
    targets, taken = _targets(sizes, [5.0, 2.0, 1.0], 1.5, 2.0), Counter()
    for i, _, _, source in rows:
        r = found[i]
        taken[source] += r.taken
        assert (r.size, r.source_size) == (size[i], sizes[source])
        assert r.target == pytest.approx(targets[source])
        assert r.taken <= 2 * r.size
    assert all(taken[s] == int(targets[s] + 1e-6) for s in sizes)

    times = Counter(r.doc_id for r in mixing.mixed_documents(docs, cuts).collect())
    assert all(times[i] * size[i] >= found[i].taken and (times[i] - 1) * size[i] < max(1, found[i].taken) for i in found if size[i])
    assert mixing.mixed_documents(docs, cuts).columns == docs.columns


def test_shards_fit_their_limit_and_only_full_buckets_split(documents):
    rng = np.random.default_rng(2)
    texts = [*("x" * int(n) for n in rng.integers(0, 400, 900)), *ODD]
    rows = sharding.assign_shards(documents(list(enumerate(texts))), 3_000).collect()
    assert sorted(r.id for r in rows) == list(range(len(texts)))
    held, members = Counter(), defaultdict(list)
    for r in rows:
        assert r.n_bytes == len((texts[r.id] or "").encode())
        held[r.shard] += r.n_bytes
        members[r.shard].append(r)
    for shard, rs in members.items():
        assert {r.shard_bytes for r in rs} == {held[shard]}
        assert held[shard] <= 3_000 or len(rs) == 1
        assert len(shard) == 1 + rs[0].depth
        # The parent was over the limit, and no shard lies inside another.
        assert not rs[0].depth or sum(n for s, n in held.items() if s.startswith(shard[:-1])) > 3_000
        assert not any(s != shard and s.startswith(shard) for s in members)


def test_one_row_repeated_stays_in_one_shard(documents):
    rows = sharding.assign_shards(documents([(1, "x" * 100)] * 50 + [(2, "y")]), 1_000).collect()
    assert len(rows) == 51
    assert len({r.shard for r in rows if r.id == 1}) == 1


def _repeated_words(text: str) -> int:
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    n, inside = Counter(windows), set()
    for i, w in enumerate(windows):
        if n[w] > 1:
            inside |= {i, i + 1, i + 2}
    return len(inside)


def test_quality_counts_match_a_plain_count(documents):
    rng = np.random.default_rng(3)
    words = ["a", "be", "see", "#tag", "x|y", "\n", "é", "long" * 5]
    texts = [*(" ".join(rng.choice(words, int(rng.integers(1, 80)))) for _ in range(80)), *ODD]
    docs = documents(list(enumerate(texts)))
    text = docs.text
    found = docs.select(
        "doc_id", quality.word_count(text), quality.word_chars(text), quality.symbol_count(text), quality.repeated_lines(text), quality.repeated_words(text)
    ).collect()
    for i, *counts in found:
        plain = texts[i] or ""
        lines = [line for line in plain.split("\n") if WORD.search(line)]
        expected = [len(WORD.findall(plain)), sum(map(len, WORD.findall(plain))), len(re.findall(r"[#*$%&|<>]", plain)), len(lines) - len(set(lines)), _repeated_words(plain)]
        assert counts == expected, plain[:80]


def test_cascade_verdict_does_not_depend_on_its_order(documents):
    docs = documents(list(enumerate([*ODD, "plain words of a clean text that nobody should reject", "# # # | | a"])))
    order = quality.order_rules(docs)
    assert sorted(order) == sorted(quality.RULES)
    verdicts = [
        {r[0]: r[1] for r in docs.select("doc_id", quality.first_failure(docs.text, names).isNull()).collect()} for names in (order, order[::-1], sorted(order))
    ]
    assert verdicts[0] == verdicts[1] == verdicts[2]
    assert verdicts[0][len(ODD)] and not verdicts[0][len(ODD) + 1]
    assert quality.order_rules(documents([])) == list(quality.RULES)


RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block")]


def test_longest_url_rule_wins_and_aliases_inherit(spark):
    # Addresses made up for the test, each with the verdict that the rules or its aliases give.
    expected = {
        "http://example.com/en/a": "block",
        "http://WWW.Example.com/en/a?x#y": "allow",
        "http://a.b.example.com/en/": "block",
        "http://example.com/english": "allow",
        "https://notexample.com/en/": "allow",
        "http://x.net/es/1": "block",
        "http://x.net/fr/1": "allow",
        "http://moved.org/1": "block",
        "http://moved.org/2": "allow",
        "http://chain.org/3": "block",
        "http://free.org/": "allow",
        "no scheme": "allow",
        "": "allow",
        "://": "allow",
        None: "allow",
    }
    links = [("http://moved.org/1", "http://x.net/es/1"), ("http://chain.org/3", "http://moved.org/1"), ("http://moved.org/2", "http://y.net/es/9"), ("http://moved.org/2", "http://z.com/")]
    asked = spark.createDataFrame([(u, "clash") for u in [*expected, None, "no scheme"]], "url string, host string")
    found = urls.judge_urls(asked, spark.createDataFrame(RULES, "rule string, verdict string"), spark.createDataFrame(links, "url string, target string"))
    rows = {r.url: r for r in found.collect()}
    assert {u: r.verdict for u, r in rows.items()} == expected
    assert (rows["http://WWW.Example.com/en/a?x#y"].host, rows["http://WWW.Example.com/en/a?x#y"].path) == ("www.example.com", "/en/a")
    assert rows["http://moved.org/1"].rule is None and rows["http://x.net/es/1"].rule == "net/es/"
    assert [rows[u].host + rows[u].path for u in (None, "", "no scheme", "://")] == [""] * 4


def test_page_links_come_from_canonical_and_redirect_tags(spark):
    # Markup made up for the test.
    pages = [
        ("https://a.com/x", '<LINK href="https://b.com/y" rel="canonical"><meta http-equiv=refresh content="0; url=https://c.com/z">'),
        ("http://www.a.com/x/index.html#top", None),
        (None, '<link rel="canonical" href="https://d.com/">'),
        ("relative", '<link rel="canonical" href="/here">'),
    ]
    found = {(r.url, r.target) for r in urls.page_links(spark.createDataFrame(pages, "url string, html string")).collect()}
    assert found == {("https://a.com/x", "https://b.com/y"), ("https://a.com/x", "https://c.com/z"), ("http://www.a.com/x/index.html#top", "https://a.com/x")}
