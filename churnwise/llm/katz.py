"""Language-model scores by a bigram model with Katz backoff.

Every word and every word pair of the training texts is counted. A pair seen
in training has its own Good-Turing discounted probability; the mass that
discounting frees goes to the word's other successors in proportion to their
own frequency, by a backoff weight that makes each word's successors sum to
exactly one.

The counts are far too many for one machine. So texts are stored in blocks,
and each block sends every different word and pair that it holds, once, to the
table part that adds them up, and gets their totals back. A pair's share in
its first word's backoff weight is added by one of the blocks that have it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.session import materialize

#: Tokens of a block of texts, and tokens for each part of the table of counts.
BLOCK, PART = 1 << 20, 1 << 21
#: Added to every count of single words, so that unknown ones have a chance.
ADDED = 0.1
#: Share that a word leaves to unseen successors even if no pair is discounted.
LEFT = 1e-6
#: Pairs seen more often are not discounted.
DISCOUNTED = 5


def _packed(values: np.ndarray) -> bytes:
    """The first bytes of all values, then the second ones and so on, which
    compresses well."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).reshape(-1).view(kind)


def good_turing(pairs_with: list[int]) -> np.ndarray:
    """Discounts by count from 0 on, the last one for all higher counts, given
    how many pairs are seen once, twice and so on. Where too few pairs make
    Katz's formula impossible, a count r is discounted to r / (r + 1)."""
    found, once = np.ones(DISCOUNTED + 2), pairs_with[0]
    beyond = (DISCOUNTED + 1) * pairs_with[DISCOUNTED] / once if once else 1.0
    for r in range(1, DISCOUNTED + 1):
        n, above = pairs_with[r - 1], pairs_with[r]
        d = ((r + 1) * above / (r * n) - beyond) / (1 - beyond) if n and beyond < 1 else 0.0
        found[r] = d if 0 < d < 1 else r / (r + 1)
    return found


def _blocks(rows: DataFrame) -> DataFrame:
    """Texts by the block: ``words`` has the hashes of its different words, A-Z
    in lower case, and ``tokens`` the number of each token's word. Each text
    ends with a token of its own, the empty word, which is number 0."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash
        from pyspark import TaskContext

        row = TaskContext.get().partitionId() << 36
        number, ids, held_out, tokens, size = defaultdict(count(1).__next__, {b"": 0}), [], [], [], 0

        def block() -> pa.RecordBatch:
            words = np.fromiter(map(xxhash.xxh64_intdigest, number), np.uint64, len(number))
            columns = [row, ids, held_out, [len(t) for t in tokens], _packed(words), _packed(np.concatenate(tokens))]
            kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int64()), pa.binary(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([c], kind) for c, kind in zip(columns, kinds)],
                                              names=["block", "doc_ids", "held_out", "sizes", "words", "tokens"])

        for batch in batches:
            for doc_id, text, held in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                words = (text.as_py() or "").encode("utf-8").lower().split()
                words.append(b"")
                tokens.append(np.fromiter(map(number.__getitem__, words), np.int32, len(words)))
                ids.append(doc_id)
                held_out.append(held)
                size += len(words)
                if size >= BLOCK:
                    yield block()
                    row += len(ids)
                    number, ids, held_out, tokens, size = defaultdict(count(1).__next__, {b"": 0}), [], [], [], 0
        if ids:
            yield block()

    return rows.mapInArrow(run, "block long, doc_ids array<long>, held_out array<boolean>, sizes array<long>, "
                                "words binary, tokens binary")


class _Block:
    """A block's tokens and different pairs. Words are numbered as stored; the
    number after the last stands for a text's start."""

    def __init__(self, sizes: list[int], words: bytes, tokens: bytes) -> None:
        hashes = _unpacked(words, np.uint64)
        self.sizes, self.tokens, self.n_words = np.array(sizes), _unpacked(tokens, np.int32), len(hashes)
        self.starts = np.cumsum(np.r_[0, self.sizes[:-1]])
        before = np.r_[0, self.tokens[:-1]].astype(np.int64)
        before[self.starts] = self.n_words
        pairs, self.pair_of = np.unique(before * (self.n_words + 1) + self.tokens, return_inverse=True)
        self.first, self.second = pairs // (self.n_words + 1), pairs % (self.n_words + 1)
        self.hashes = np.r_[hashes, np.uint64(0x9E3779B97F4A7C15)]
        # Keys of words are even and those of pairs odd.
        mixed = self.hashes[self.first] * np.uint64(0xD6E8FEB86659FD93) + self.hashes[self.second]
        self.keys = np.r_[hashes & ~np.uint64(1), mixed | np.uint64(1)]
        self.order = np.argsort(self.keys)


def _totals(blocks: DataFrame, parts: int) -> DataFrame:
    """For each block and part of the key range, the training counts of the
    block's keys in order: twice the count, plus one in the first block that
    has the key in training. ``tally``, once a part: training tokens, different
    words, and pairs seen once, twice and so on."""
    bounds = np.arange(1, parts, dtype=np.uint64) * np.uint64((1 << 64) // parts if parts > 1 else 0)

    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                row = {name: batch.column(name)[k].as_py() for name in batch.schema.names}
                block = _Block(row["sizes"], row["words"], row["tokens"])
                trained = np.repeat(~np.array(row["held_out"], bool), block.sizes)
                n = np.r_[np.bincount(block.tokens[trained], minlength=block.n_words),
                          np.bincount(block.pair_of[trained], minlength=len(block.first))][block.order]
                keys = block.keys[block.order]
                ends = [0, *np.searchsorted(keys, bounds).tolist(), len(keys)]
                spans = [(part, a, b) for part, (a, b) in enumerate(zip(ends, ends[1:])) if a < b]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["block"]] * len(spans), pa.int64()), pa.array([p for p, _, _ in spans], pa.int64()),
                     pa.array([_packed(np.diff(keys[a:b], prepend=np.uint64(0))) for _, a, b in spans], pa.binary()),
                     pa.array([_packed(n[a:b]) for _, a, b in spans], pa.binary())], names=["block", "part", "keys", "n"])

    def add(asked: pa.Table) -> pa.Table:
        keys = [np.cumsum(_unpacked(k.as_py(), np.uint64), dtype=np.uint64) for k in asked.column("keys")]
        n = np.concatenate([_unpacked(k.as_py(), np.int64) for k in asked.column("n")])
        different, at = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.zeros(len(different), np.int64)
        np.add.at(total, at, n)
        seen = np.flatnonzero(n)[::-1]
        owner = np.full(len(different), -1)
        owner[at[seen]] = seen  # the first one is written last
        found = 2 * total[at]
        found[owner[owner >= 0]] += 1
        is_pair = (different & np.uint64(1)).astype(bool)
        words, pairs = total[~is_pair], total[is_pair]
        tally = [int(words.sum()), int(np.count_nonzero(words)),
                 *np.bincount(np.minimum(pairs, DISCOUNTED + 2), minlength=DISCOUNTED + 3)[1:DISCOUNTED + 2].tolist()]
        answers = [_packed(part) for part in np.split(found, np.cumsum([len(k) for k in keys])[:-1])]
        return pa.table([asked.column("block"), asked.column("part"), pa.array(answers, pa.binary()),
                         pa.array([tally] + [None] * (len(keys) - 1), pa.list_(pa.int64()))],
                        names=["block", "part", "found", "tally"])

    asked = blocks.select("block", "held_out", "sizes", "words", "tokens").mapInArrow(
        ask, "block long, part long, keys binary, n binary")
    return asked.groupBy("part").applyInArrow(add, "block long, part long, found binary, tally array<long>")


def score_texts(docs: DataFrame, held_out: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Train on the documents for which ``held_out`` is false and score all:
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` by single words and ``score``
    by the model, both log10 probabilities of the whole text.

    A null text is empty and consists of its end. Repeated rows are scored
    alike. Without any training text every token is unknown.
    """
    blocks = materialize(_blocks(docs.select(F.col(id_column).cast("long"), F.col(text_column), held_out)))
    size = blocks.select(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    totals = materialize(_totals(blocks, 1 + size // PART))
    tally = totals.where("tally IS NOT NULL").agg(
        *[F.coalesce(F.sum(F.col("tally")[k]), F.lit(0)) for k in range(DISCOUNTED + 3)]).first()
    total, vocabulary, discount = tally[0], tally[1], good_turing(list(tally[2:]))

    def run(texts: pa.Table, answers: pa.Table) -> pa.Table:
        row = texts.to_pylist()[0]
        block = _Block(row["sizes"], row["words"], row["tokens"])
        answers = answers.sort_by("part")
        found = np.empty(len(block.keys), np.int64)
        found[block.order] = np.concatenate([_unpacked(a.as_py(), np.int64) for a in answers.column("found")])
        n, own = found >> 1, (found & 1).astype(bool)[block.n_words:]
        words, pairs = n[:block.n_words], n[block.n_words:]
        before = np.r_[words, words[0]]  # each text has one start and one end
        alone = (words + ADDED) / (total + ADDED * (vocabulary + 1))
        seen = pairs > 0
        kept = discount[np.minimum(pairs, DISCOUNTED + 1)] * pairs / (np.maximum(before[block.first], 1) * (1 + LEFT))
        scores = np.log10(np.where(seen, kept, alone[block.second]))
        # What backs off gets its first word's weight later; unknown words have none.
        backs_off = (~seen & (before[block.first] > 0))[block.pair_of]
        firsts = block.hashes[block.first].view(np.int64)
        ends = np.r_[0, np.cumsum(np.add.reduceat(backs_off, block.starts, dtype=np.int64))].astype("i4")
        used = np.flatnonzero(np.bincount(block.first[own], minlength=block.n_words + 1))
        sums = [np.bincount(block.first[own], of[own], block.n_words + 1)[used] for of in (kept, alone[block.second])]
        rest = [None] * (len(block.sizes) - 1)
        return pa.table(
            [pa.array(row["block"] + np.arange(len(block.sizes))), pa.array(row["doc_ids"], pa.int64()),
             pa.array(row["held_out"], pa.bool_()), pa.array(block.sizes, pa.int64()),
             pa.array(np.add.reduceat((words > 0)[block.tokens], block.starts, dtype=np.int64)),
             pa.array(np.add.reduceat(np.log10(alone)[block.tokens], block.starts)),
             pa.array(np.add.reduceat(scores[block.pair_of], block.starts)),
             pa.ListArray.from_arrays(pa.array(ends), pa.array(firsts[block.pair_of[backs_off]])),
             pa.array([block.hashes[used].view(np.int64), *rest], pa.list_(pa.int64())),
             *[pa.array([of, *rest], pa.list_(pa.float64())) for of in sums]],
            names=["row", "doc_id", "held_out", "n_tokens", "n_known", "base_score", "score", "backs_off",
                   "first", "kept", "alone"])

    scored = materialize(blocks.groupBy("block").cogroup(totals.select("block", "part", "found").groupBy("block")).applyInArrow(
        run, "row long, doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double, "
             "backs_off array<long>, first array<long>, kept array<double>, alone array<double>"))
    shares = scored.select(F.explode(F.arrays_zip("first", "kept", "alone")).alias("of")).groupBy("of.first").agg(
        F.log10((1 - F.sum("of.kept")) / F.greatest(1 - F.sum("of.alone"), F.lit(1e-12))).alias("weight"))
    more = (scored.select("row", F.explode("backs_off").alias("first")).join(shares, "first")
            .groupBy("row").agg(F.sum("weight").alias("more")))
    return scored.drop("first", "kept", "alone", "backs_off").join(more, "row", "left").select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
        "base_score", (F.col("score") + F.coalesce("more", F.lit(0.0))).alias("score"))
