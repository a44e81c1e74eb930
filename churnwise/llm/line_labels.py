"""Quality rules with a linear-chain conditional random field over lines.

Plain counts throw out texts that are too short or repeat themselves. For
the rest, every line is labelled as content or boilerplate, taking its
neighbours into account, and a text stays if enough of it is content.

Only whole texts come labelled. A first field takes their labels for all of
their lines and tells which lines of bad texts look bad themselves. Runs of
those, put into good texts, show the second field what a menu or a notice
inside a story looks like.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.text import SHAPE, shape

_SYMBOLS, _SPACES = "#*$%&|<>", " \t\n\x0b\x0c\r"
#: Lines of a training sequence; longer texts are cut into several.
BLOCK = 32


def repeated_words(words: list[bytes], window: int = 5) -> int:
    """Words inside ``window``-word runs that occur twice or more."""
    if len(words) <= window:
        return 0
    hashes = np.fromiter(map(hash, zip(*(words[k:] for k in range(window)))), np.int64)
    ordered = np.sort(hashes)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    starts = np.isin(hashes, twice)
    covered = np.zeros(len(words), bool)
    for k in range(window):
        covered[k:k + len(starts)] |= starts
    return int(covered.sum())


def line_features(lines: list[str]) -> np.ndarray:
    """The shape of each line, and whether it repeats an earlier one."""
    seen: set[str] = set()
    found = np.empty((len(lines), len(SHAPE) + 1))
    for k, line in enumerate(lines):
        found[k, :-1] = shape(line.encode("utf-8"))
        found[k, -1] = line in seen
        seen.add(line)
    return found


@dataclass
class LineModel:
    """A random field with two labels, boilerplate (0) and content (1)."""

    weights: np.ndarray  # of the features for content, the intercept last
    moves: np.ndarray  # from label to label

    def label(self, features: np.ndarray) -> np.ndarray:
        """The most likely labels of a text's lines (Viterbi decoding)."""
        gains = (features @ self.weights[:-1] + self.weights[-1]).tolist()
        (bb, bc), (cb, cc) = self.moves.tolist()
        bad, good, back = 0.0, gains[0], []
        for gain in gains[1:]:
            from_good = (bad + bb < good + cb, bad + bc < good + cc)
            back.append(from_good)
            bad, good = max(bad + bb, good + cb), max(bad + bc, good + cc) + gain
        labels = [good >= bad]
        for from_good in reversed(back):
            labels.append(from_good[labels[-1]])
        return np.array(labels[::-1])


def fit_lines(sequences: list[np.ndarray], labels: list[np.ndarray], kinds: list[int], steps: int = 150,
              rate: float = 0.3, penalty: float = 1e-3) -> LineModel:
    """Fit the field by gradient ascent on the likelihood of the lines' labels.
    All ``kinds`` of sequences weigh alike, however many there are of each."""
    n, longest, width = len(sequences), max(map(len, sequences)), sequences[0].shape[1] + 1
    x, there = np.zeros((n, longest, width)), np.zeros((n, longest), bool)
    for k, lines in enumerate(sequences):
        x[k, :len(lines), :-1], x[k, :len(lines), -1], there[k, :len(lines)] = lines, 1, True
    y = np.full((n, longest), -1)
    for k, marks in enumerate(labels):
        y[k, :len(marks)] = marks
    of_kind = np.bincount(kinds)
    share = 1 / (np.count_nonzero(of_kind) * of_kind[kinds] * there.sum(axis=1))
    theta = np.zeros(width + 4)
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        moves, gain = theta[width:].reshape(2, 2), x @ theta[:width]
        emit = np.stack([np.zeros_like(gain), gain], axis=2)
        forward, backward = np.empty_like(emit), np.zeros_like(emit)
        forward[:, 0] = emit[:, 0]
        for t in range(1, longest):
            reached = np.logaddexp(forward[:, t - 1, :1] + moves[0], forward[:, t - 1, 1:] + moves[1]) + emit[:, t]
            forward[:, t] = np.where(there[:, t, None], reached, forward[:, t - 1])
        for t in range(longest - 2, -1, -1):
            ahead = emit[:, t + 1] + backward[:, t + 1]
            left = np.logaddexp(ahead[:, :1] + moves[:, 0], ahead[:, 1:] + moves[:, 1])
            backward[:, t] = np.where(there[:, t + 1, None], left, 0)
        total = np.logaddexp(forward[:, -1, 0], forward[:, -1, 1])
        content = np.exp(forward[:, :, 1] + backward[:, :, 1] - total[:, None]) * there
        slope = np.zeros_like(theta)
        slope[:width] = np.einsum("n,nt,ntw->w", share, (y == 1) - content, x)
        both = there[:, 1:]
        for a in (0, 1):
            for b in (0, 1):
                p = np.exp(forward[:, :-1, a] + moves[a, b] + emit[:, 1:, b] + backward[:, 1:, b] - total[:, None])
                slope[width + 2 * a + b] = share @ (((y[:, :-1] == a) & (y[:, 1:] == b)) - p * both).sum(axis=1)
        slope -= penalty * theta
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        theta = theta + rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return LineModel(theta[:width], theta[width:].reshape(2, 2))


def fit_texts(sequences: list[np.ndarray], quality: list[int], longest_run: int = 4) -> LineModel | None:
    """Fit the field on lines of texts of known quality. None unless both good
    and bad texts are there."""
    if len(set(quality)) < 2:
        return None
    whole = [np.full(len(lines), q) for lines, q in zip(sequences, quality)]
    first = fit_lines(sequences, whole, quality)
    # Lines of a bad text that look as good as most lines of good texts count as content from here on.
    looks = [lines @ first.weights[:-1] for lines in sequences]
    usual = np.quantile(np.concatenate([gain for gain, q in zip(looks, quality) if q]), 0.25)
    labels = [np.where(gain >= usual, 1, q) for gain, q in zip(looks, whole)]
    bad = [lines[marks == 0] for lines, marks in zip(sequences, labels)]
    bad = [lines for lines in bad if len(lines)]
    if not bad:
        return first
    pick, mixed, marks = np.random.default_rng(0), [], []
    for lines, q in zip(sequences, quality):
        if q:
            donor = bad[pick.integers(len(bad))]
            start = pick.integers(len(donor))
            run = donor[start:start + pick.integers(1, longest_run + 1)]
            at = pick.integers(len(lines) + 1)
            mixed.append(np.insert(lines, at, run, axis=0))
            marks.append(np.insert(np.ones(len(lines), int), at, np.zeros(len(run), int)))
    return fit_lines(sequences + mixed, labels + marks, quality + [2] * len(mixed))


def train_lines(docs: DataFrame, labels: DataFrame, sample: int = 2000) -> LineModel | None:
    """Fit the field on at most ``sample`` labelled documents of each quality,
    chosen by a hash of their id; only their line features reach the driver."""
    known = (labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", F.col("quality").cast("int"))
             .distinct().join(docs.select("doc_id"), "doc_id", "left_semi"))
    order = (F.xxhash64("doc_id"), F.col("doc_id"))
    chosen = [known.where(F.col("quality") == q).orderBy(*order).limit(sample) for q in (0, 1)]
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")

    def features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [line_features((t.as_py() or "").split("\n")).ravel().tolist() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("quality"), pa.array(found, pa.list_(pa.float64()))],
                names=["doc_id", "quality", "lines"])

    found = rows.mapInArrow(features, "doc_id long, quality int, lines array<double>").collect()
    sequences, marks = [], []
    for row in sorted(found, key=lambda row: (row.doc_id, row.quality, len(row.lines))):
        lines = np.array(row.lines).reshape(-1, len(SHAPE) + 1)
        for at in range(0, len(lines), BLOCK):
            sequences.append(lines[at:at + BLOCK])
            marks.append(row.quality)
    return fit_texts(sequences, marks)


RESULT = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, content_share double, kept boolean")


def judge(text: str | None, model: LineModel | None, least_words: int = 10, most_repeated: float = 0.2,
          least_content: float = 0.5) -> tuple:
    """The counts of one text and the verdict, in the order of ``RESULT``."""
    text = text or ""
    words = text.encode("utf-8").split()
    lines = text.split("\n")
    with_words = [line for line in lines if line.strip(_SPACES)]
    repeated = repeated_words(words)
    failed = len(words) < least_words or repeated > most_repeated * len(words)
    share = 1.0
    if model:
        sizes = np.array([len(line) for line in lines])
        share = float((sizes * model.label(line_features(lines))).sum() / (sizes.sum() or 1))
    return (len(words), len(text) - sum(map(text.count, _SPACES)), sum(map(text.count, _SYMBOLS)),
            len(with_words) - len(set(with_words)), repeated, failed, share, not failed and share >= least_content)


def judge_documents(docs: DataFrame, model: LineModel | None, least_words: int = 10, most_repeated: float = 0.2,
                    least_content: float = 0.5) -> DataFrame:
    """One row per document with its counts, the share of its characters in
    content lines, and whether it is kept.

    A text fails at once with under ``least_words`` words or over
    ``most_repeated`` of them in repeated runs of five words, as null and
    empty texts do. Without a model all lines count as content. Repeated rows
    are judged alike; other columns are not read.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            found = [judge(t.as_py(), model, least_words, most_repeated, least_content) for t in rows.column(1)]
            columns = zip(*found) if found else [[]] * 8
            kinds = [pa.int64()] * 5 + [pa.bool_(), pa.float64(), pa.bool_()]
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), *(pa.array(c, kind) for c, kind in zip(columns, kinds))],
                names=[field.split()[0] for field in RESULT.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, RESULT)
