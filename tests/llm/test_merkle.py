"""Merkle manifests against trees built in plain Python over small made-up rows."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from txnrisk.llm import jobs, merkle


def _h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(row) -> str:
    return _h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def _tree(leaves: list[str], arity: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root, then for each leaf its siblings level by level."""
    proofs: list[list] = [[] for _ in leaves]
    nodes, under = leaves, [[i] for i in range(len(leaves))]
    while len(nodes) > 1:
        runs = [range(a, min(a + arity, len(nodes))) for a in range(0, len(nodes), arity)]
        for run in runs:
            for k in run:
                for i in under[k]:
                    proofs[i].append(("".join(nodes[j] for j in run if j < k), "".join(nodes[j] for j in run if j > k)))
        under = [[i for k in run for i in under[k]] for run in runs]
        nodes = [_h(*(nodes[k] for k in run)) for run in runs]
    return nodes[0], proofs


@pytest.mark.parametrize("arity", [2, 3, 8])
def test_proofs_match_a_tree_built_in_memory(documents, arity):
    langs = ["en"] * 70 + ["de"] * 9 + [None] * 8 + ["é", "", "z"] + ["fr"] * 2
    rows = [((i * 37) % 101, [None, "", "Text É", "x" * 3_000][i % 4], lang, None) for i, lang in enumerate(langs)]
    docs = documents(rows).withColumn("proof", F.lit("old")).withColumn("index", F.lit(1)).withColumn("size", F.lit(None).cast("int"))
    found = merkle.prove_rows(docs.withColumn("leaf", merkle.row_digest(F.col("doc_id"), F.col("text"))), arity=arity)
    found = found.withColumn("digest_of_proof", merkle.proof_digest(F.col("proof"))).withColumn("folded", merkle.fold(F.col("leaf"), F.col("proof"))).collect()
    assert len(found) == len(rows) and found[0]["index"] == 1

    order = sorted(set(langs), key=lambda s: (s is not None, (s or "").encode()))
    groups = {lang: sorted((r for r in rows if r[2] == lang), key=lambda r: r[0]) for lang in order}
    trees = {lang: _tree([_leaf(r[:2]) for r in members], arity) for lang, members in groups.items()}
    root, tops = _tree([trees[lang][0] for lang in order], arity)
    want = {}
    for lang, top in zip(order, tops):
        subroot, proofs = trees[lang]
        for row, proof in zip(groups[lang], proofs):
            want[row[0]] = (_leaf(row[:2]), subroot, root, [*proof, *top])
    for r in found:
        assert (r.leaf, r.subroot, r.root, [tuple(s) for s in r.proof]) == want[r.doc_id]
        assert r.digest_of_proof == _h(*(a + b for a, b in want[r.doc_id][3])) and r.folded == root


def test_repeated_rows_null_ids_and_empty_tables(documents):
    docs = documents([(1, "a")] * 20 + [(2, "b"), (None, None)]).withColumn("leaf", merkle.row_digest(F.col("doc_id"), F.col("text")))
    found = merkle.prove_rows(docs).withColumn("folded", merkle.fold(F.col("leaf"), F.col("proof"))).collect()
    assert len(found) == 22 and all(r.folded == r.root for r in found)
    assert len({r.root for r in found}) == 1 and not merkle.prove_rows(docs.limit(0)).count()


def test_manifest_job_gives_every_document_the_same_root(spark, odd):
    found = jobs.document_manifest(spark, odd)
    assert found.count() == spark.read.parquet(f"{odd}/documents.parquet").count() and found.select("root").distinct().count() == 1
