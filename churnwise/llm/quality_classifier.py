"""A document quality classifier trained by two views that teach each other.

One classifier sees only the text (how it looks and which words occur), the other
only what the crawl says about the page (language, source, length). In each round
both score every document outside the labelled sample, and each passes the ones it
is surest of to the other as examples. Both are then calibrated on held-out labels
and combined.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.llm.text import SHAPE, shape, utf8_words
from churnwise.session import materialize

_LANGUAGES, _SOURCES, _LENGTHS = 16, 64, 24
#: Words are dealt to so many slots by a checksum; a text has a slot or not.
WORD_SLOTS = 4096
_SHAPE_BYTES, _WORD_BYTES = 4 * len(SHAPE), WORD_SLOTS // 8


def document_features(text: str | None, lang: str | None, source: str | None, n_chars: int | None) -> bytes:
    """What both views see of a document, in 551 bytes: the text's shape and word
    slots; language, source and order of magnitude of the length. A null is a value
    like any other."""
    found = np.zeros(WORD_SLOTS, np.uint8)
    words = set(utf8_words(text.lower() if text else None))
    found[np.fromiter(map(crc32, words), np.uint32, len(words)) % WORD_SLOTS] = 1
    looks = np.array(shape((text or "").encode("utf-8")), np.float32)
    known = (crc32(repr(lang).encode()) % _LANGUAGES, crc32(repr(source).encode()) % _SOURCES,
             min(_LENGTHS - 1, max(0, n_chars or 0).bit_length()))
    return looks.tobytes() + np.packbits(found).tobytes() + bytes(known)


def _views(features: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shapes, word slots and one-hot metadata of documents."""
    table = np.frombuffer(b"".join(features), np.uint8).reshape(len(features), -1)
    looks = np.ascontiguousarray(table[:, :_SHAPE_BYTES]).view(np.float32).astype(float)
    words = np.unpackbits(table[:, _SHAPE_BYTES:_SHAPE_BYTES + _WORD_BYTES], axis=1)
    metadata = np.zeros((len(table), _LANGUAGES + _SOURCES + _LENGTHS))
    metadata[np.arange(len(table))[:, None], table[:, -3:] + np.array([0, _LANGUAGES, _LANGUAGES + _SOURCES])] = 1
    return looks, words, metadata


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, steps: int = 25) -> np.ndarray:
    """Weights, the intercept last, by Newton's method; both classes count
    alike however many examples they have."""
    x = np.c_[x, np.ones(len(x))]
    share = np.where(y == 1, 0.5 / max(1, (y == 1).sum()), 0.5 / max(1, (y == 0).sum()))
    weights, ridge = np.zeros(x.shape[1]), penalty * np.eye(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (share * (p - y)) + ridge @ weights
        weights -= np.linalg.solve((x * (share * p * (1 - p))[:, None]).T @ x + ridge, slope)
    return weights


def _value(weights: np.ndarray, x: np.ndarray) -> np.ndarray:
    return x @ weights[:-1] + weights[-1]


def _word_ratios(words: np.ndarray, quality: np.ndarray) -> np.ndarray:
    """For each word slot, the log ratio of good to bad texts that have it."""
    good, bad = (words[quality == y].sum(axis=0, dtype=float) + 1 for y in (1, 0))
    return np.log(good / ((quality == 1).sum() + 2)) - np.log(bad / ((quality == 0).sum() + 2))


def _evidence(words: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """The mean ratio over a text's words."""
    return (words @ ratios.astype(np.float32)) / (1 + words.sum(axis=1, dtype=np.int64))


@dataclass
class CoTrained:
    """Both views with their calibration folded in: their values are log odds
    that add up."""

    ratios: np.ndarray
    content: np.ndarray
    metadata: np.ndarray

    def odds(self, features: list[bytes]) -> np.ndarray:
        """One row for each view."""
        looks, words, metadata = _views(features)
        return np.stack([_value(self.content, np.c_[looks, _evidence(words, self.ratios)]), _value(self.metadata, metadata)])

    def score(self, features: list[bytes]) -> np.ndarray:
        """The probability that documents are good."""
        return 1 / (1 + np.exp(-np.clip(self.odds(features).sum(axis=0), -30, 30)))


def fit_views(taught: list[tuple[list[bytes], np.ndarray]], held: list[bytes], held_quality: np.ndarray) -> CoTrained:
    """Fit the text and the metadata view to the examples of each, and calibrate
    both on documents that neither has learnt from."""
    (examples, quality), (others, other_quality) = taught
    looks, words, _ = _views(examples)
    # Each half of the examples is judged by the words of the other half.
    half = np.arange(len(quality)) % 2 == 0
    ratios = [_word_ratios(words[part], quality[part]) for part in (half, ~half)]
    evidence = np.where(half, _evidence(words, ratios[1]), _evidence(words, ratios[0]))
    content = _logistic(np.c_[looks, evidence], quality)
    metadata = _logistic(_views(others)[2], other_quality)
    model = CoTrained((ratios[0] + ratios[1]) / 2, content, metadata)
    scales = [_logistic(odds[:, None], held_quality) for odds in model.odds(held)]
    model.content, model.metadata = (
        np.r_[w[:-1] * scale[0], w[-1] * scale[0] + scale[1]] for w, scale in zip((content, metadata), scales))
    return model


def surest_documents(pool: DataFrame, model: CoTrained, known: list[set[int]], per_round: int, sure: float) -> list:
    """The documents, up to ``per_round`` of each class, that each view is surest of
    among all in ``pool`` and that the other view has not learnt yet."""
    least = math.log(sure / (1 - sure))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features, keys = batch.column("features").to_pylist(), batch.column("key").to_numpy()
            for view, odds in enumerate(model.odds(features) if features else []):
                for label, sign in ((1, 1), (0, -1)):
                    able = np.flatnonzero(sign * odds > least)
                    able = [i for i in able[np.argsort(-sign * odds[able], kind="stable")].tolist() if keys[i] not in known[1 - view]]
                    able = able[:per_round]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([view] * len(able), pa.int32()), pa.array([label] * len(able), pa.int32()),
                         pa.array(sign * odds[able]), pa.array(keys[able], pa.int64()), pa.array([features[i] for i in able], pa.binary())],
                        names=["view", "label", "odds", "key", "features"])

    found = pool.select("key", "features").mapInArrow(run, "view int, label int, odds double, key long, features binary")
    place = F.row_number().over(Window.partitionBy("view", "label").orderBy(F.desc("odds"), "key"))
    return found.withColumn("place", place).where(F.col("place") <= per_round).orderBy("view", "label", "place").collect()


def co_train(pool: DataFrame, features: list[bytes], quality: np.ndarray, rounds: int = 5, per_round: int = 100,
             sure: float = 0.95) -> CoTrained | None:
    """Train on labelled documents (``quality`` 1 or 0) and on ``pool`` (``key,
    features``), all others. A fifth of the labelled ones is held out to calibrate.
    None if either class has fewer than ten."""
    if min((quality == 1).sum(), (quality == 0).sum()) < 10:
        return None
    held = np.arange(len(quality)) % 5 == 0
    first = [f for f, out in zip(features, held) if not out]
    taught = [(list(first), quality[~held]) for _ in range(2)]
    held_out = [f for f, out in zip(features, held) if out]
    known: list[set[int]] = [set(), set()]
    for _ in range(rounds):
        found = surest_documents(pool, fit_views(taught, held_out, quality[held]), known, per_round, sure)
        if not found:
            break
        for view in (0, 1):
            new = [row for row in found if row.view == 1 - view]
            known[view].update(row.key for row in new)
            taught[view] = (taught[view][0] + [bytes(row.features) for row in new],
                            np.r_[taught[view][1], [row.label for row in new]].astype(int))
    return fit_views(taught, held_out, quality[held])


def _features_of(rows: pa.RecordBatch, at: dict[str, int]) -> list[bytes]:
    return [document_features(*values) for values in zip(*(rows.column(at[c]).to_pylist() for c in ("text", "lang", "source", "n_chars")))]


def train(docs: DataFrame, labels: DataFrame, sample: int = 4000) -> CoTrained | None:
    """Train on at most ``sample`` labelled documents, chosen by a hash of their
    id, and on all others, whose features are written once and scored in each round.

    Labels that are null, or that repeat with another value, are left out. Rows that
    share an id count as one document for each row; further columns are ignored.
    """
    known = (labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id")
             .agg(F.min("quality").alias("quality"), F.max("quality").alias("other"))
             .where("quality = other").select("doc_id", F.col("quality").cast("int")))
    rows = docs.select("doc_id", "text", "lang", "source", F.col("n_chars").cast("long"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _features_of(batch, {c: k for k, c in enumerate(batch.schema.names)})
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.binary())], names=["doc_id", "features"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    seen = materialize(rows.mapInArrow(run, f"doc_id {id_type}, features binary").withColumn("key", F.xxhash64("doc_id")))
    chosen = known.join(seen.select("doc_id"), "doc_id", "left_semi").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    chosen = materialize(chosen)  # at most ``sample`` ids
    taught = seen.join(F.broadcast(chosen), "doc_id").orderBy("key", "features").collect()
    pool = seen.join(F.broadcast(chosen), "doc_id", "left_anti")
    return co_train(pool, [bytes(row.features) for row in taught], np.array([row.quality for row in taught], int))


def _scorer(docs: DataFrame, model: CoTrained | None) -> Callable[[pa.RecordBatch], np.ndarray]:
    at = {c: docs.columns.index(c) for c in ("text", "lang", "source", "n_chars")}
    return lambda rows: model.score(_features_of(rows, at)) if model and len(rows) else np.ones(len(rows))


def score_documents(docs: DataFrame, model: CoTrained | None, threshold: float = 0.5) -> DataFrame:
    """``doc_id``, ``quality_score`` (the probability that it is good) and
    ``kept``, one row per document. Null texts count as empty. Without a
    model (too few labels) every document scores 1 and is kept."""
    docs = docs.select("doc_id", "text", "lang", "source", "n_chars")
    scores = _scorer(docs, model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            found = scores(rows)
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(found), pa.array(found >= threshold)],
                                             names=["doc_id", "quality_score", "kept"])

    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, quality_score double, kept boolean")


def keep_good(docs: DataFrame, model: CoTrained | None, threshold: float = 0.5) -> DataFrame:
    """The documents that ``score_documents`` keeps, all columns unchanged."""
    scores = _scorer(docs, model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            yield rows.filter(pa.array(scores(rows) >= threshold))

    return docs.mapInArrow(run, docs.schema)
