"""Document quality from a linear-chain conditional random field over lines.

Every line gets features of its own and of the lines around it. The chain model weighs them together
with the tendency of good lines to follow good lines, and the forward-backward pass gives each line's
probability of being good. Their mean, weighted by line length, is the document's quality, brought to
a calibrated scale by a logistic curve.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.llm.common import read, ship_with_jobs
from loanlake.llm.hashing import hash_words

ship_with_jobs(__name__)

# At most this many labelled documents train the model; they are the first by a hash of their id.
TRAINING_DOCUMENTS = 3000
ACCEPTED_FROM = 0.7
_CHUNK_CHARS = 1_000_000

# Character classes: white space, upper-case, lower-case and other letters, digits, symbols, marks.
_SPACE, _UPPER, _LOWER, _DIGIT, _SYMBOL, _SHOUT, _MARK = range(7)


def _classes() -> np.ndarray:
    table = np.full(0x250, _LOWER, np.uint8)
    for code in range(0x250):
        char = chr(code)
        if char.isspace() or code < 32:
            table[code] = _SPACE
        elif char.isdigit():
            table[code] = _DIGIT
        elif char.isupper():
            table[code] = _UPPER
        elif char in "!?":
            table[code] = _SHOUT
        elif char in ".,;:'\"()-":
            table[code] = _MARK
        elif not char.isalpha():
            table[code] = _SYMBOL
    return table


_CLASS = _classes()
_FIRST_OF_NEIGHBOUR = 9


def line_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features per line, length per line in characters, and number of lines per text.

    Every text has at least one line. Everything is counted over one character array for all texts.
    """
    joined = "\n".join(texts) + "\n"
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    kind = _CLASS[np.minimum(codes, 0x24F)]
    line_ends = np.flatnonzero(codes == 10)
    text_ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    last_line = np.searchsorted(line_ends, text_ends)
    counts = np.diff(np.concatenate(([-1], last_line)))
    n = len(line_ends)
    starts = np.concatenate(([0], line_ends[:-1] + 1))
    length = line_ends - starts
    text_of = np.repeat(np.arange(len(texts)), counts)
    line_of = np.repeat(np.arange(n), length + 1)
    chars = np.bincount(line_of * 7 + kind, minlength=n * 7).reshape(n, 7).astype(float)

    # Words as hashes, to find stutters, repeated word pairs and repeated lines.
    begins, word = hash_words(codes, kind != _SPACE)
    words = np.zeros(n)
    stutter, again, repeated = np.zeros(n), np.zeros(n), np.zeros(n)
    if len(begins):
        word_line = line_of[begins]
        words = np.bincount(word_line, minlength=n).astype(float)
        same_line = word_line[1:] == word_line[:-1]
        stutter = np.bincount(word_line[1:][same_line & (word[1:] == word[:-1])], minlength=n)
        if len(word) > 3:
            owner = text_of[word_line].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
            four = word[:-3] + word[1:-2] * np.uint64(3) + word[2:-1] * np.uint64(5) + word[3:] * np.uint64(7) + owner[:-3]
            first = np.zeros(len(four), bool)
            first[np.unique(four, return_index=True)[1]] = True
            again = np.bincount(word_line[:-3][~first], minlength=n)
        has_words = np.flatnonzero(words)
        first_word = np.searchsorted(word_line, has_words)
        position = np.arange(len(word)) - np.repeat(first_word, words[has_words].astype(np.int64))
        line_value = np.add.reduceat(word * (position.astype(np.uint64) + np.uint64(1)), first_word)
        line_value += text_of[has_words].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
        repeated[has_words] = 1
        repeated[has_words[np.unique(line_value, return_index=True)[1]]] = 0

    per_word, letters = np.maximum(words, 1), np.maximum(chars[:, _UPPER] + chars[:, _LOWER], 1)
    own = np.column_stack([
        chars[:, _UPPER] / letters, np.minimum(chars[:, _SYMBOL] / per_word, 3), np.minimum(chars[:, _SHOUT] / per_word, 3),
        np.minimum(chars[:, _DIGIT] / per_word, 5) / 5, np.minimum(chars[:, _MARK] / per_word, 2), stutter / per_word,
        again / per_word, repeated, np.minimum(letters / per_word, 30) / 10, np.log1p(words) / 5, words == 0, np.ones(n)])
    # What the neighbours look like; a text's first and last lines have none on one side.
    near = own[:, :_FIRST_OF_NEIGHBOUR]
    before, after = np.zeros_like(near), np.zeros_like(near)
    follows = text_of[1:] == text_of[:-1]
    before[1:][follows], after[:-1][follows] = near[:-1][follows], near[1:][follows]
    return np.hstack([own, before, after]), length.astype(float), counts


@dataclass
class LineModel:
    """Weights of "good" over "bad" per feature, the 2 x 2 transition scores, and the calibration."""

    weights: np.ndarray
    moves: np.ndarray
    slope: float = 1.0
    offset: float = 0.0


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    return np.logaddexp(x.take(0, axis), x.take(1, axis))


def chain_marginals(scores: np.ndarray, moves: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """P(good) per line and the expected transitions, by forward-backward over all chains at once.

    ``scores``: score of "good" per line ("bad" scores 0); chains lie one after the other.
    """
    order = np.argsort(-counts, kind="stable")
    first = (np.cumsum(counts) - counts)[order]
    alive = np.searchsorted(-counts[order], -np.arange(1, counts.max() + 1), "right")
    emit = np.column_stack([np.zeros(len(scores)), scores])
    ahead, back = np.empty_like(emit), np.zeros_like(emit)
    ahead[first] = emit[first]
    for t in range(1, len(alive)):
        at = first[:alive[t]] + t
        ahead[at] = emit[at] + _log_sum(ahead[at - 1][:, :, None] + moves, 1)
    pairs = np.zeros((2, 2))
    total = np.empty(len(scores))
    ends = first + counts[order] - 1
    total_of = np.empty(len(counts))
    total_of[order] = _log_sum(ahead[ends], 1)
    total = np.repeat(total_of, counts)
    for t in range(len(alive) - 1, 0, -1):
        at = first[:alive[t]] + t
        next_ = emit[at] + back[at]
        joint = ahead[at - 1][:, :, None] + moves + next_[:, None, :]
        pairs += np.exp(joint - total[at][:, None, None]).sum(0)
        back[at - 1] = _log_sum(moves + next_[:, None, :], 2)
    return np.exp(np.minimum(ahead[:, 1] + back[:, 1] - total, 0)), pairs


def _document_scores(good: np.ndarray, length: np.ndarray, counts: np.ndarray) -> np.ndarray:
    first = np.cumsum(counts) - counts
    weight = length + 1
    return np.add.reduceat(good * weight, first) / np.add.reduceat(weight, first)


def _logit(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 1e-4, 1 - 1e-4)
    return np.log(p / (1 - p))


def fit(features: np.ndarray, length: np.ndarray, counts: np.ndarray, labels: np.ndarray, steps: int = 120) -> LineModel:
    """Train the chain with each document's label on all of its lines, then calibrate document scores.

    Documents weigh the same whatever their number of lines: the gradient of a line is divided by it.
    Both labels get the same total weight.
    """
    y = np.repeat(labels, counts).astype(float)
    share = np.where(labels == 1, 0.5 / max(1, (labels == 1).sum()), 0.5 / max(1, (labels == 0).sum()))
    line_weight = np.repeat(share / counts, counts)
    weights, moves = np.zeros(features.shape[1]), np.array([[0.5, -0.5], [-0.5, 0.5]])
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        good, _ = chain_marginals(features @ weights, moves, counts)
        slope = features.T @ ((y - good) * line_weight) - 1e-4 * weights
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        weights += 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
        if step % 20 == 0:
            # Transitions follow the expected counts, as labels never change within a training document.
            _, pairs = chain_marginals(features @ weights, moves, counts)
            stay = np.clip((pairs[0, 0] + pairs[1, 1] + 1) / (pairs.sum() + 2), 0.6, 0.9)
            moves = np.log(np.array([[stay, 1 - stay], [1 - stay, stay]]))
    good, _ = chain_marginals(features @ weights, moves, counts)
    score = _logit(_document_scores(good, length, counts))
    slope, offset = 1.0, 0.0
    for _ in range(2000):
        error = labels - 1 / (1 + np.exp(-(slope * score + offset)))
        slope += 0.05 * (error * score).mean()
        offset += 0.2 * error.mean()
    return LineModel(weights, moves, max(slope, 0.05), offset)


def score_texts(texts: list[str], model: LineModel) -> np.ndarray:
    """Quality of each text, from 0 to 1."""
    features, length, counts = line_features(texts)
    good, _ = chain_marginals(features @ model.weights, model.moves, counts)
    return 1 / (1 + np.exp(-(model.slope * _logit(_document_scores(good, length, counts)) + model.offset)))


def _chunks(texts: pd.Series) -> Iterator[list[str]]:
    """Whole texts in groups of bounded size."""
    chunk, size = [], 0
    for text in texts:
        text = text or ""
        if chunk and size + len(text) > _CHUNK_CHARS:
            yield chunk
            chunk, size = [], 0
        chunk.append(text)
        size += len(text)
    if chunk:
        yield chunk


def _training_rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for (label, text) in zip(frame["quality"], frame["text"]):
            features, length, counts = line_features([text or ""])
            yield pd.DataFrame({"label": [label], "lines": counts, "length": [length.astype(np.float32).tobytes()],
                                "features": [features.astype(np.float32).tobytes()]})


def held_out(doc_id: str = "doc_id"):
    """True for documents whose labels are kept for measuring and never for training."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def train(documents: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> LineModel:
    """Fit on at most ``limit`` labelled documents outside the held-out quarter.

    Labels may be missing for any document; only rows with a quality of 0 or 1 count.
    """
    chosen = labels.where("quality in (0, 1)").where(~held_out()).select("doc_id", "quality").orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(limit)
    rows = documents.select("doc_id", "text").join(chosen, "doc_id").select("doc_id", "quality", "text").mapInPandas(
        _training_rows, "label int, lines int, length binary, features binary").toPandas()
    width = len(line_features([""])[0][0])
    if rows.empty:
        return LineModel(np.zeros(width), np.zeros((2, 2)))
    rows = rows.sort_values(["label", "lines", "features"])
    features = np.frombuffer(b"".join(rows["features"]), np.float32).reshape(-1, width).astype(float)
    length = np.frombuffer(b"".join(rows["length"]), np.float32).astype(float)
    return fit(features, length, rows["lines"].to_numpy(np.int64), rows["label"].to_numpy())


def score_documents(documents: DataFrame, model: LineModel) -> DataFrame:
    """``doc_id`` and ``score`` of every whole text; NULL counts as an empty text."""

    def rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            scores = [score_texts(chunk, model) for chunk in _chunks(frame["text"])]
            if scores:
                yield pd.DataFrame({"doc_id": frame["doc_id"], "score": np.concatenate(scores)})

    return documents.select("doc_id", "text").mapInPandas(rows, "doc_id long, score double")


def accepted(documents: DataFrame, model: LineModel) -> DataFrame:
    """The documents, with all their columns, whose score reaches the acceptance threshold."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(np.concatenate([np.zeros(0), *(score_texts(chunk, model) for chunk in _chunks(texts))]))

    return documents.where(score("text") >= ACCEPTED_FROM)


def document_line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of all documents from a model trained on the labelled ones."""
    documents = read(spark, data_dir, "documents")
    scored = score_documents(documents, train(documents, read(spark, data_dir, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         F.when(F.col("score") >= ACCEPTED_FROM, 1).otherwise(0).alias("predicted"))
