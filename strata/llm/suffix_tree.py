"""Language-model scores from a probabilistic suffix tree over words.

The tree holds variable-length contexts (one or more preceding words).  A context keeps a
probability of its own only for next words whose counts diverge clearly from what the next
shorter context predicts; everything else backs off to that one, down to the smoothed word
frequencies at the root.  A text is scored word by word in the longest state that is a
suffix of what precedes.

The log probability of a text is a sum over the word sequences in it: each adds what it
changes as a continuation, and as a context of the next word.  So the tree is a table of
sequences and weights that grows with the corpus.  Every task holds its most frequent part;
all other sequences are looked up by a join.

Most sequences of a corpus occur once.  A first pass over the texts therefore shuffles four
bytes for each and marks those that come again in a bitmap that every task receives; only
marked sequences are counted with their parts.  A second bitmap marks the tree's sequences,
so that a text looks up no others.  Unmarked sequences are certain to be missing; a few that
are marked by chance are dropped where they are counted or looked up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import Scratch, stored

Keep = Callable[[DataFrame, str], DataFrame]  # how a table is stored

# Bytes of a text as codes: zero for ASCII white space, A-Z as a-z, and the code of the space for zero bytes.
CODES = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t\n\v\f\r \0", b"abcdefghijklmnopqrstuvwxyz\0\0\0\0\0\0 ")
END = b"\0A\0"  # follows the last word; no word can equal it
MAX_TEXTS = 1 << 16  # hashed at a time, so that two bytes tell them apart
BLOCK = 1 << 18  # codes hashed at a time, more only for a longer word
LEAST = 2  # occurrences in training from which a sequence can be in the tree
HELD_SHARE = 2.0**-20  # of all training words; sequences at least as frequent are held by every task
BUCKET_TOKENS = 1 << 20  # training words to each bucket of sequences
MARK_BITS = 22  # log2 of the marks for each bucket, about sixteen to a sequence that comes again
BATCH_BYTES = 3 << 20  # of text handed to Python at a time, about half a million words
MAX_MARK_BITS = 31  # log2 of all marks of a bitmap, 256 MB; a fuller bitmap lets more sequences through


@lru_cache(maxsize=1)
def powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Of an odd number and of its inverse, modulo 2**64."""
    odd = 0x9E3779B97F4A7C15
    return tuple(np.cumprod(np.full(length, x, np.uint64)) for x in (odd, pow(odd, -1, 1 << 64)))


def word_hashes(codes: bytes) -> np.ndarray:
    """Hash of every word; words end in zero bytes.  A word counts as the digits of a number, wherever it stands."""
    found, start = [np.zeros(0, np.uint64)], 0
    while start < len(codes):
        end = codes.rfind(b"\0", start, start + BLOCK) + 1 or codes.index(b"\0", start) + 1
        part = np.frombuffer(codes, np.uint8, end - start, start)
        word = part > 0
        first = np.flatnonzero(word & ~np.append(False, word[:-1]))
        if len(first):
            up, down = powers(max(BLOCK, len(part)))
            found.append(np.add.reduceat(part * up[: len(part)], first) * down[first])
        start = end
    return mixed(np.concatenate(found))


def token_runs(texts: pd.Series, size: int = BATCH_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Tokens of consecutive texts, about ``size`` bytes at a time: number in each text and hash of each token."""
    run: list[bytes] = []
    held = 0
    for at, text in enumerate(texts, 1):
        run.append((text or b"").translate(CODES))
        held += len(run[-1])
        if held >= size or len(run) == MAX_TEXTS or at == len(texts):
            hashes = word_hashes(END.join([*run, b""]))
            yield np.diff(np.flatnonzero(hashes == word_hashes(END)), prepend=-1), hashes
            run, held = [], 0


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ x >> np.uint64(32)).view(np.int64)


def sequence_hash(prefix: np.ndarray, suffix: np.ndarray) -> np.ndarray:
    """Hash of a word sequence from those of its parts without the last and without the first word."""
    return mixed(prefix.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + suffix.view(np.uint64))


def sequences(hashes: np.ndarray, lengths: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For two words up to ``longest``: place of the last word, and hashes of sequence, prefix and suffix."""
    place = np.arange(len(hashes)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    for length in range(2, longest + 1):
        at = np.flatnonzero(place >= length - 1)
        prefix, suffix = hashes[at - 1], hashes[at]
        hashes = np.zeros_like(hashes)
        hashes[at] = sequence_hash(prefix, suffix)
        yield at, hashes[at], prefix, suffix


def buckets(ordered: np.ndarray, bits: int) -> Iterator[tuple[int, slice]]:
    """Where each bucket (the leading ``bits`` of a hash) lies among sorted hashes."""
    found, starts = np.unique(ordered >> (64 - bits), return_index=True)
    for bucket, start, end in zip(found, starts, [*starts[1:], len(ordered)]):
        yield int(bucket), slice(start, end)


def unpacked(blobs: pd.Series, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(blobs), kind)


def packed(hashes: np.ndarray) -> bytes:
    """Seven bytes of each hash; its bucket stands for the leading one."""
    return hashes.view(np.uint8).reshape(-1, 8)[:, :7].tobytes()


def unpacked_hashes(blobs: pd.Series) -> np.ndarray:
    """Hashes from ``packed``, with a leading byte of zero."""
    found = unpacked(blobs, np.uint8).reshape(-1, 7)
    return np.pad(found, ((0, 0), (0, 1))).view(np.int64).ravel()


def mark_width(bits: int) -> int:
    """Log2 of the marks for each of ``2**bits`` buckets."""
    return max(3, min(MARK_BITS, MAX_MARK_BITS - bits))


def marks(cells: np.ndarray, width: int) -> bytes:
    """The marks of one bucket, set for ``cells``, which are the 32 bits of a hash after its bucket."""
    found = np.zeros(1 << width, np.uint8)
    found[cells >> np.uint32(32 - width)] = 1
    return np.packbits(found, bitorder="little").tobytes()


def bitmap(slices: DataFrame, bits: int) -> np.ndarray:
    """The marks of all buckets (bucket, marks), at most ``2**MAX_MARK_BITS`` of them, in order of hash."""
    with Scratch(slices.sparkSession) as scratch:
        found = scratch.stored(slices, "marks").toArrow()
    size = len(found["marks"][0].as_buffer()) if len(found) else 1
    joined = np.zeros(size << bits, np.uint8)
    for bucket, part in zip(found["bucket"].to_pylist(), found["marks"]):
        at = bucket % (1 << bits) * size
        joined[at : at + size] = np.frombuffer(part.as_buffer(), np.uint8)
    return joined


def marked(joined: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash has its mark set."""
    at = hashes.view(np.uint64) >> np.uint64(65 - (len(joined) * 8).bit_length())
    return (joined[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def repeated_sequences(training: DataFrame, longest: int, bits: int) -> DataFrame:
    """Marks (bucket, marks) of every sequence of two to ``longest`` words that occurs ``LEAST`` times or more."""
    width = mark_width(bits)

    def cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lengths, hashes in token_runs(batch["text"]):
                found = np.sort(np.concatenate([x for _, x, _, _ in sequences(hashes, lengths, longest)]))
                first = np.append(True, found[1:] != found[:-1])[: len(found)]
                found = found[first | np.append(True, first[:-1])[: len(found)]]  # each sequence twice at most
                after = (found.view(np.uint64) << np.uint64(bits) >> np.uint64(32)).astype(np.uint32)
                yield pd.DataFrame([(bucket, after[part].tobytes()) for bucket, part in buckets(found, bits)], columns=["bucket", "cells"])

    def again(parts: pd.DataFrame) -> pd.DataFrame:
        found = np.sort(unpacked(parts["cells"], np.uint32))
        return pd.DataFrame({"bucket": parts["bucket"].iloc[:1], "marks": [marks(found[1:][found[1:] == found[:-1]], width)]})

    return training.mapInPandas(cells, "bucket int, cells binary").groupBy("bucket").applyInPandas(again, "bucket int, marks binary")


def word_counts(training: DataFrame) -> DataFrame:
    """Count of every token (by its hash) in the binary column ``text``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, hashes in token_runs(batch["text"]):
                keys, n = np.unique(hashes, return_counts=True)
                yield pd.DataFrame({"token": keys, "n": n})

    return training.mapInPandas(count, "token bigint, n bigint").groupBy("token").agg(F.sum("n").alias("n"))


def sequence_counts(training: DataFrame, length: int, bits: int, again: Broadcast) -> DataFrame:
    """Every sequence of ``length`` words that occurs ``LEAST`` times or more, with its count; ``again`` marks them."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lengths, hashes in token_runs(batch["text"]):
                *_, (_, *parts) = sequences(hashes, lengths, length)
                kept = marked(again.value, parts[0])
                found, prefix, suffix = (x[kept] for x in parts)
                keys, first, n = np.unique(found, return_index=True, return_counts=True)
                columns = prefix[first], suffix[first], n.astype(np.int32)
                rows = [(bucket, *(x[part].tobytes() for x in columns)) for bucket, part in buckets(keys, bits)]
                yield pd.DataFrame(rows, columns=["bucket", "prefix", "suffix", "n"])

    def merge(parts: pd.DataFrame) -> pd.DataFrame:
        prefix, suffix, n = (unpacked(parts[x], kind) for x, kind in (("prefix", np.int64), ("suffix", np.int64), ("n", np.int32)))
        found = sequence_hash(prefix, suffix)
        order = np.argsort(found)
        keys, starts = np.unique(found[order], return_index=True)
        n = np.add.reduceat(n[order], starts, dtype=np.int64)
        keep = n >= LEAST
        first = order[starts[keep]]
        return pd.DataFrame({"seq": keys[keep], "prefix": prefix[first], "suffix": suffix[first], "n": n[keep]})

    parts = training.mapInPandas(count, "bucket int, prefix binary, suffix binary, n binary")
    return parts.groupBy("bucket").applyInPandas(merge, "seq bigint, prefix bigint, suffix bigint, n bigint")


def grow(shorter: DataFrame, counts: DataFrame, prior: float, min_gain: float, last: bool = False, keep: Keep = stored) -> tuple[DataFrame, DataFrame]:
    """The next level of the tree: its sequences, and the contexts that are states.

    ``shorter`` has the sequences with one word less (seq, n, log), ``counts`` those of this
    level (seq, prefix, suffix, n).  A continuation keeps a probability of its own when its
    count times the log ratio to the shorter context's prediction reaches ``min_gain``; the
    ``last`` level has no others, as no longer context needs them.

    Returns seq, n, log (log10 probability of the last word after the others) and gain (what
    this level adds to it beside ``back``), and per state seq and back, which it adds to all
    that follows it.
    """

    def judged(sequences: DataFrame) -> DataFrame:
        own = (F.col("n") + prior * F.col("lower")) / (F.col("total") + prior)
        stays = F.col("n") * F.abs(F.ln(F.col("own") / F.col("lower"))) >= min_gain
        return sequences.withColumn("lower", F.pow(F.lit(10.0), "lower_log")).withColumn("own", own).withColumn("stays", stays)

    weighed = (
        counts.join(shorter.select(F.col("seq").alias("suffix"), F.col("log").alias("lower_log")), "suffix")
        .join(shorter.select(F.col("seq").alias("prefix"), F.col("n").alias("total")), "prefix")
        .select("seq", "prefix", "n", "total", "lower_log")
    )
    if last:
        weighed = judged(weighed).filter("stays").select(weighed.columns)
    with Scratch(counts.sparkSession) as scratch:
        weighed = judged(scratch.stored(weighed, "sequences-weighed"))
        back = F.log10((1 - F.sum("own")) / (1 - F.sum("lower")))
        states = keep(weighed.filter("stays").groupBy("prefix").agg(back.alias("back")), "states")
        backed = F.col("lower_log") + F.coalesce("back", F.lit(0.0))
        log = F.when(F.col("stays"), F.log10("own")).otherwise(backed)
        level = weighed.join(states, "prefix", "left").select("seq", "n", log.alias("log"), (log - backed).alias("gain"))
        return keep(level, "level"), states.withColumnRenamed("prefix", "seq")


def tree_weights(words: DataFrame, counts: Callable[[int, Scratch], DataFrame], floor: float, depth: int, prior: float, min_gain: float, keep: Keep = stored) -> DataFrame:
    """Every sequence of the tree: seq, n, base (of single words, above that of unseen ones) and weight.

    ``counts`` stores the sequences of a length.  Each length is counted when its level grows and
    deleted after it, so that only one length at a time takes up disk.
    """
    none = F.lit(0.0)
    level = words.select(F.col("token").alias("seq"), "n", F.log10((F.col("n") + 1) / F.lit(floor)).alias("log"))
    weights = level.select("seq", "n", F.log10(F.col("n") + 1.0).alias("base"), none.alias("weight"))
    for length in range(2, depth + 2):
        with Scratch(words.sparkSession, BATCH_BYTES) as scratch:
            level, states = grow(level, counts(length, scratch), prior, min_gain, length == depth + 1, keep)
        weights = weights.unionByName(level.select("seq", "n", none.alias("base"), F.col("gain").alias("weight")))
        weights = weights.unionByName(states.select("seq", F.lit(0).cast("bigint").alias("n"), none.alias("base"), F.col("back").alias("weight")))
    return weights.groupBy("seq").agg(*(F.sum(x).alias(x) for x in ("n", "base", "weight"))).filter("base > 0 OR weight != 0")


# What is known of each text, and what is summed over its sequences.
DOCUMENT = np.dtype([("doc_id", np.int64), ("no_id", bool), ("held_out", bool), ("n_tokens", np.int64)])
SUMS = {"n_known": np.int32, "base": np.float64, "tree": np.float64}


def score_documents(documents: DataFrame, prior: float = 5.0, min_gain: float = 12.0, depth: int = 2) -> DataFrame:
    """Train on six sevenths of ``documents`` (doc_id, text) and score all of them.

    A document is held out when the CRC-32 of its id as text leaves 2 modulo 7.  Tokens are
    the words between ASCII white space, A-Z lower-cased, and one end token per text.
    Contexts have up to ``depth`` words.

    Returns one row per input row: doc_id, held_out, n_tokens, n_known (tokens seen in
    training), train_tokens, base_score (log10 probability by add-one word frequencies) and
    score (by the tree).  A null text counts as empty and consists of the end token; a null
    doc_id is training text; repeated rows count as often as they come; an empty table
    gives an empty result; other columns are ignored.  Rows are told apart by their place, so
    they must come in the same order when Spark repeats a task, as they do from files.
    """
    spark = documents.sparkSession
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    doc_id = F.col("doc_id").cast("bigint")
    rows = documents.select(
        F.coalesce(doc_id, F.lit(0)).alias("doc_id"), doc_id.isNull().alias("no_id"), held_out.alias("held_out"), F.col("text").cast("binary").alias("text")
    )
    training = rows.filter(~F.col("held_out")).select("text")
    with Scratch(spark, BATCH_BYTES) as whole:
        with Scratch(spark, BATCH_BYTES) as scratch:
            words = scratch.stored(word_counts(training), "words")
            total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
            floor = float(total + distinct + 1)
            bits = max(1, (total // BUCKET_TOKENS).bit_length())
            again = spark.sparkContext.broadcast(bitmap(repeated_sequences(training, depth + 1, bits), bits))

            def counts(length: int, level: Scratch) -> DataFrame:
                found = level.stored(sequence_counts(training, length, bits, again), "sequences")
                if length > depth:
                    again.destroy()  # the longest come last, and executors keep a copy on disk
                return found

            weights = whole.stored(tree_weights(words, counts, floor, depth, prior, min_gain, scratch.stored), "tree")
        sums = whole.stored(text_sums(rows, weights, HELD_SHARE * total, bits, depth), "scores", keep=True)
    unseen = F.col("n_tokens") * F.log10(F.lit(floor))
    return sums.select(
        F.when(~F.col("no_id"), F.col("doc_id")).alias("doc_id"), "held_out", "n_tokens", "n_known", F.lit(total).cast("bigint").alias("train_tokens"),
        (F.col("base") - unseen).alias("base_score"), (F.col("tree") - unseen).alias("score"),
    )


def text_sums(rows: DataFrame, weights: DataFrame, held_from: float, bits: int, depth: int) -> DataFrame:
    """Known tokens of each text, and the sums of base and weight over its sequences.

    Sequences that occur ``held_from`` times or more are held by every task.  The others go to
    their part of the tree, and their sums go back to the texts they came with, both packed by
    run of texts.  Nothing is stored on the way, as these are the largest tables of the job.
    """
    spark = rows.sparkSession
    frequent = F.col("n") >= held_from
    top = weights.filter(frequent).select("seq", "base", "weight").toArrow()
    held = spark.sparkContext.broadcast(tuple(top.column(x).to_numpy() for x in ("seq", "base", "weight")))
    rare = weights.filter(~frequent).select(F.shiftright("seq", 64 - bits).cast("int").alias("bucket"), "seq", "base", "weight")
    width = max(3, mark_width(bits) - 1)  # the tree has fewer sequences than come again

    def mark(parts: pd.DataFrame) -> pd.DataFrame:
        cells = (parts["seq"].to_numpy().view(np.uint64) << np.uint64(bits) >> np.uint64(32)).astype(np.uint32)
        return pd.DataFrame({"bucket": parts["bucket"].iloc[:1], "marks": [marks(cells, width)]})

    listed = rare.select("bucket", "seq").groupBy("bucket").applyInPandas(mark, "bucket int, marks binary")
    listed = spark.sparkContext.broadcast(bitmap(listed, bits))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, base, weight = held.value
        keys, base, weight = pd.Index(keys), np.append(base, 0.0), np.append(weight, 0.0)  # the last for those not held
        run = TaskContext.get().partitionId() << 32
        for batch in batches:
            done = 0
            for lengths, hashes in token_runs(batch["text"], BATCH_BYTES // 2):
                starts, text = np.cumsum(lengths) - lengths, np.repeat(np.arange(len(lengths)), lengths)
                at = keys.get_indexer(hashes)
                bases, known, logs = base[at], at >= 0, base[at] + weight[at]
                rest = [(hashes[~known], text[~known])]
                for last, found, _, _ in sequences(hashes, lengths, depth + 1):
                    at = keys.get_indexer(found)
                    logs[last] += weight[at]
                    rest.append((found[at < 0], text[last[at < 0]]))
                texts = np.zeros(len(lengths), DOCUMENT)
                for name in DOCUMENT.names[:-1]:
                    texts[name] = batch[name].iloc[done : done + len(lengths)]
                texts["n_tokens"] = lengths
                done += len(lengths)
                sums = (np.add.reduceat(x, starts, dtype=kind).tobytes() for x, kind in zip((known, bases, logs), SUMS.values()))
                found, text = (np.concatenate(x) for x in zip(*rest))
                kept = marked(listed.value, found)
                found, text = found[kept], text[kept]
                order = np.argsort(found)
                found, text = found[order], text[order].astype(np.uint16)
                parts = [(run, bucket, packed(found[x]), text[x].tobytes(), None, None, None, None) for bucket, x in buckets(found, bits)]
                own = run, run % (1 << bits) - (1 << bits - 1), None, np.arange(len(lengths), dtype=np.uint16).tobytes(), texts.tobytes(), *sums
                yield pd.DataFrame([own, *parts], columns=["run", "bucket", "seqs", "texts", "documents", *SUMS])
                run += 1

    def look_up(parts: pd.DataFrame, tree: pd.DataFrame) -> pd.DataFrame:
        tree = tree.assign(seq=tree["seq"] & (1 << 56) - 1).sort_values("seq")
        keys, base, weight = (tree[x].to_numpy() for x in ("seq", "base", "weight"))
        own = parts["seqs"].isna()
        asked = parts[~own]
        found, text = unpacked_hashes(asked["seqs"]), unpacked(asked["texts"], np.uint16)
        text = text + (np.repeat(np.arange(len(asked)), asked["texts"].map(len).to_numpy(dtype=np.int64) // 2) << 16)
        at = np.searchsorted(keys, found)
        hit = np.flatnonzero(keys[np.minimum(at, len(keys) - 1)] == found) if len(keys) else at[:0]
        at, (text, place) = at[hit], np.unique(text[hit], return_inverse=True)
        sums = [np.bincount(place, x, len(text)).astype(kind) for x, kind in zip((base[at] > 0, base[at], base[at] + weight[at]), SUMS.values())]
        ends = np.searchsorted(text, np.arange(len(asked) + 1) << 16)
        columns = text.astype(np.uint16), *sums
        rows = [(run, None, *(x[start:end].tobytes() for x in columns)) for run, start, end in zip(asked["run"], ends, ends[1:]) if start < end]
        names = ["run", "documents", "texts", *SUMS]
        return pd.DataFrame([*parts.loc[own, names].itertuples(index=False, name=None), *rows], columns=names)

    def add_up(parts: pd.DataFrame) -> pd.DataFrame:
        texts = pd.DataFrame(unpacked(parts["documents"].dropna(), DOCUMENT))
        at = unpacked(parts["texts"], np.uint16)
        return texts.assign(**{x: np.bincount(at, unpacked(parts[x], kind), len(texts)) for x, kind in SUMS.items()}).astype({"n_known": np.int64})

    sums = "documents binary, n_known binary, base binary, tree binary"
    asked = rows.mapInPandas(score, f"run bigint, bucket int, seqs binary, texts binary, {sums}")
    found = asked.groupBy("bucket").cogroup(rare.groupBy("bucket")).applyInPandas(look_up, f"run bigint, documents binary, texts binary, {sums.split(', ', 1)[1]}")
    return found.groupBy("run").applyInPandas(
        add_up, "doc_id bigint, no_id boolean, held_out boolean, n_tokens bigint, n_known bigint, base double, tree double"
    )
