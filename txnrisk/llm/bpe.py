"""Byte-pair encoding and decoding with a pair occurrence index."""

from __future__ import annotations

import heapq
import json
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from txnrisk.llm.common import id_text_batches

#: UTF-8 text encoded at once. Its new words share one pair index, so larger pieces cost less per word.
PIECE_BYTES = 3_000_000
#: Words remembered between pieces of a task.
MEMORY = 200_000


def _byte_characters() -> list[str]:
    """The characters that stand for bytes in a byte-level vocabulary: visible Latin-1 as it is, the rest from U+0100 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in visible]
    return [chr(b) if b in visible else chr(256 + others.index(b)) for b in range(256)]


class WordEncoder:
    """Token ids of white-space separated words under a byte-level BPE vocabulary with word ends.

    Normalization and the split into letters, digits and signs follow the
    vocabulary file; the merges are applied here, to all new words of a piece at once.
    """

    def __init__(self, spec: str) -> None:
        rules = json.loads(spec)
        self.normalize = Tokenizer.from_str(spec).normalizer.normalize_str
        self.split = regex.compile(rules["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        vocab, end = rules["model"]["vocab"], rules["model"]["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in rules["added_tokens"]}
        self.cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")").split
        self.tokens = {i: t.encode() for t, i in [*vocab.items(), *self.special.items()]}
        self.inner, self.last = (np.array([vocab[c + e] for c in _byte_characters()], np.int64) for e in ("", end))
        merges = [m.split(" ") if isinstance(m, str) else m for m in rules["model"]["merges"]]
        self.pairs = np.array([[vocab[a], vocab[b], vocab[a + b]] for a, b in merges], np.int64).reshape(-1, 3)
        self.width = max(self.tokens) + 1
        keys = self.pairs[:, 0] * self.width + self.pairs[:, 1]
        self.by_key = np.argsort(keys)
        self.keys = np.append(keys[self.by_key], np.iinfo(np.int64).max)
        # Ranks can be applied in ascending order because no merge uses a token that a later one makes.
        made = dict(zip(self.pairs[:, 2].tolist(), range(len(merges))))
        if len(made) < len(merges) or any(made.get(x, -1) > r for r, pair in enumerate(self.pairs[:, :2].tolist()) for x in pair):
            raise ValueError("the vocabulary's merges are not in the order in which they were learned")

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair; the number of merges where there is none."""
        keys = left * self.width + right
        at = np.searchsorted(self.keys, keys)
        return np.where(self.keys[at] == keys, np.append(self.by_key, 0)[at], len(self.pairs))

    def merge(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Apply all merges in place to words laid end to end; ``ends`` marks their last symbols. Merged ones become -1."""
        n = none = len(symbols)
        after = np.append(np.where(ends, none, np.arange(1, n + 1)), none)
        before = np.append(np.where(np.append(True, ends[:-1]), none, np.arange(-1, n - 1)), none)
        symbols = np.append(symbols, -1)
        index: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def add(at: np.ndarray) -> None:
            at = at[after[at] != none]
            ranks = self._ranks(symbols[at], symbols[after[at]])
            known = ranks < len(self.pairs)
            at, ranks = at[known], ranks[known]
            order = np.argsort(ranks, kind="stable")
            at, ranks = at[order], ranks[order]
            starts = np.flatnonzero(np.append(True, ranks[1:] != ranks[:-1])) if len(ranks) else []
            for rank, a, b in zip(ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]):
                if rank not in index:
                    index[rank] = []
                    heapq.heappush(active, rank)
                index[rank].append(at[a:b])

        add(np.arange(n))
        while active:
            rank = heapq.heappop(active)
            left, right, made = self.pairs[rank].tolist()
            found = index.pop(rank)
            at = found[0] if len(found) == 1 else np.concatenate(found)
            at = at[(symbols[at] == left) & (symbols[after[at]] == right)]
            if len(found) > 1 or left == right:
                at = np.unique(at)
            if left == right and len(at) > 1:
                # In a run of one symbol, every second pair from the left is merged.
                follows = np.append(False, after[at[:-1]] == at[1:])
                place = np.arange(len(at))
                at = at[(place - np.maximum.accumulate(np.where(follows, 0, place))) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            symbols[at], symbols[gone] = made, -1
            after[at] = after[gone]
            before[after[at]] = at
            previous = before[at]
            add(np.unique(np.append(previous[previous != none], at)))
        return symbols[:-1]

    def _encode_plain(self, words: list[str]) -> list[bytes]:
        """Packed token ids of words without special tokens."""
        normal = self.normalize(" ".join(words)).split(" ")
        if len(normal) != len(words):  # a word holds white space beyond ASCII
            normal = [self.normalize(w) for w in words]
        distinct = list(dict.fromkeys(normal))
        split = [self.split(w) for w in distinct]
        text = np.frombuffer("".join(p for ps in split for p in ps).encode(), np.uint8)
        characters = np.append(np.flatnonzero((text & 0xC0) != 0x80), len(text))
        ends = characters[np.cumsum([len(p) for ps in split for p in ps], dtype=np.int64)] - 1
        symbols, last = self.inner[text], np.zeros(len(text), bool)
        symbols[ends], last[ends] = self.last[text[ends]], True
        merged = self.merge(symbols, last)
        # Characters before each word, then the tokens that are left of them.
        bounds = characters[np.cumsum([0, *(sum(map(len, ps)) for ps in split)])]
        bounds = (np.append(0, np.cumsum(merged >= 0))[bounds] * 4).tolist()
        packed = merged[merged >= 0].astype("<u4").tobytes()
        ids = {w: packed[a:b] for w, a, b in zip(distinct, bounds, bounds[1:])}
        return [ids[w] for w in normal]

    def encode(self, words: list[str]) -> list[bytes]:
        """Token ids of each word, packed as little-endian unsigned 32-bit integers."""
        cut = {i: [p for p in self.cut(w) if p] for i, w in enumerate(words) if any(name in w for name in self.special)}
        parts = [p for ps in cut.values() for p in ps if p not in self.special]
        found = self._encode_plain([*words, *parts])
        known = dict(zip(parts, found[len(words) :])) | {name: i.to_bytes(4, "little") for name, i in self.special.items()}
        for i, ps in cut.items():
            found[i] = b"".join(known[p] for p in ps)
        return found[: len(words)]

    def decode(self, packed: bytes) -> bytes:
        """The tokens' text, separated by blanks as the vocabulary file names no decoder."""
        return b" ".join([self.tokens[i] for (i,) in struct.iter_unpack("<I", packed)])


def encode_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_tokens, token_ids, decoded`` of every whole text.

    ``token_ids`` is packed as little-endian unsigned 32-bit integers, the form in
    which training reads them, and ``decoded`` is the text they decode to.  No
    special tokens are added, and there is no truncation or padding.  A null text
    counts as empty and has no tokens.  Rows are independent, so repeated ones
    give equal results.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        spec = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(spec)
        place: dict[bytes, int] = {}
        ids: list[bytes] = []
        decoded: list[bytes] = []
        for keys, texts in id_text_batches(batches, PIECE_BYTES):
            split = [t.split() for t in texts]
            new = list(set().union(*split).difference(place))
            if len(place) + len(new) > MEMORY:
                place, ids, decoded = {}, [], []
                new = list(set().union(*split))
            for word, found in zip(new, encoder.encode([w.decode() for w in new])):
                place[word] = len(ids)
                ids.append(found)
                decoded.append(encoder.decode(found))
            for start in range(0, len(texts), 256):
                rows = [list(map(place.__getitem__, words)) for words in split[start : start + 256]]
                packed = [b"".join(map(ids.__getitem__, row)) for row in rows]
                text = [b" ".join(filter(None, map(decoded.__getitem__, row))) for row in rows]
                columns = [keys[start : start + 256].cast(pa.int64()), pa.array([len(p) // 4 for p in packed], pa.int64()), pa.array(packed, pa.binary()), pa.array(text, pa.binary()).cast(pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n_tokens", "token_ids", "decoded"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(run, "id long, n_tokens long, token_ids binary, decoded string")
