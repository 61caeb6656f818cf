"""The suffix tree against one grown word by word in plain Python."""

import math
import random
import tempfile
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from strata.llm import common, suffix_tree
from strata.llm.common import Scratch

PRIOR, GAIN = 5.0, 12.0


class PlainTree:
    """Counts, states and probabilities of all contexts in dictionaries."""

    def __init__(self, texts: list[list[str]], depth: int):
        self.counts = Counter(tuple(x[i : i + n]) for x in texts for n in range(1, depth + 2) for i in range(len(x) - n + 1))
        words = [n for x, n in self.counts.items() if len(x) == 1]
        self.floor, self.depth = sum(words) + len(words) + 1, depth
        self.own, self.back = {}, {}
        for length in range(2, depth + 2):
            stays = {}
            for seq, n in self.counts.items():
                if len(seq) == length and n >= 2:
                    lower = self.probability(seq[1:])
                    own = (n + PRIOR * lower) / (self.counts[seq[:-1]] + PRIOR)
                    if n * abs(math.log(own / lower)) >= GAIN:
                        stays[seq] = own, lower
            for context in {x[:-1] for x in stays}:
                kept = [x for seq, x in stays.items() if seq[:-1] == context]
                self.back[context] = (1 - sum(x for x, _ in kept)) / (1 - sum(x for _, x in kept))
            self.own |= {seq: own for seq, (own, _) in stays.items()}

    def probability(self, seq: tuple) -> float:
        """Of the last word after the others."""
        if len(seq) == 1:
            return (self.counts[seq] + 1) / self.floor
        return self.own.get(seq) or self.probability(seq[1:]) * self.back.get(seq[:-1], 1.0)

    def score(self, words: list[str]) -> float:
        return sum(math.log10(self.probability(tuple(words[max(0, i - self.depth) : i + 1]))) for i in range(len(words)))


@pytest.mark.parametrize("depth", [1, 2, 3])
def test_scores_equal_those_of_a_plain_tree(spark, depth):
    chance = random.Random(depth)
    phrases = [[f"w{chance.randrange(60)}" for _ in range(chance.randrange(2, 6))] for _ in range(40)]
    texts = [" ".join(w for _ in range(25) for w in chance.choice(phrases)) for _ in range(150)] + [None, "", "never seen", "w1 " * 3000]
    tokens = [[*(x or "").split(), "</s>"] for x in texts]
    tree = PlainTree([x for i, x in enumerate(tokens) if zlib.crc32(str(i).encode()) % 7 != 2], depth)
    got = suffix_tree.score_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), PRIOR, GAIN, depth).collect()
    assert len(tree.back) > 10 and len(got) == len(texts)
    assert {x.doc_id: x.score for x in got} == pytest.approx({i: tree.score(x) for i, x in enumerate(tokens)})


@pytest.mark.parametrize("bits", [1, 5, 28])
def test_marks_are_found_again(bits):
    hashes = np.sort(np.random.default_rng(bits).integers(-(2**63), 2**63, 5000))[: 5000 if bits < 28 else 1]
    width = suffix_tree.mark_width(bits)
    size = 1 << width - 3
    joined = np.zeros(size << bits, np.uint8)
    for bucket, part in suffix_tree.buckets(hashes, bits):
        cells = (hashes[part].view(np.uint64) << np.uint64(bits) >> np.uint64(32)).astype(np.uint32)
        at = bucket % (1 << bits) * size
        joined[at : at + size] = np.frombuffer(suffix_tree.marks(cells, width), np.uint8)
    assert suffix_tree.marked(joined, hashes).all()
    assert suffix_tree.marked(joined, ~hashes).mean() < 0.01


def test_words_are_told_apart_by_their_bytes():
    texts = [b"Ab\tAB \x0bab\x0c", None, b"", b"a \0 a\0 \0a \x1c", "\u00c4b \u00e4b\u00a0 A".encode(), b"x" * 600_000 + b" x\r\n" + b"X" * 600_000, b"ab " * 200_000]
    words = [[*(x or b"").lower().split(), None] for x in texts]
    for size in (1, 1 << 30):
        lengths, hashes = (np.concatenate(x) for x in zip(*suffix_tree.token_runs(pd.Series(texts), size)))
        assert lengths.tolist() == [len(x) for x in words]
        pairs = set(zip([w for x in words for w in x], hashes.tolist()))
        assert len(pairs) == len({w for w, _ in pairs}) == len({h for _, h in pairs})


def test_python_gets_texts_in_small_batches(spark):
    texts = spark.range(0, 3000, 1, 1).selectExpr("repeat('word ', 2000) AS text")
    sizes = texts.mapInPandas(lambda batches: (pd.DataFrame({"size": [x["text"].str.len().sum()]}) for x in batches), "size long")
    found = [x["size"] for x in Scratch(spark, suffix_tree.BATCH_BYTES).stored(sizes, "sizes").collect()]
    assert sum(found) == 30_000_000 and max(found) < 1.1 * suffix_tree.BATCH_BYTES


def test_only_the_scores_stay_on_disk(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(common, "fresh_dir", lambda _, label: tempfile.mkdtemp(prefix=f"{label}-", dir=tmp_path) + "/table")
    texts = spark.range(300).selectExpr("id AS doc_id", "concat('again and again ', id % 7, ' times ', id) AS text")
    assert suffix_tree.score_documents(texts).count() == 300
    (left,) = tmp_path.glob("*/table")
    assert set(spark.read.parquet(str(left)).columns) == {"doc_id", "no_id", "held_out", "n_tokens", "n_known", "base", "tree"}
