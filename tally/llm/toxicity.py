"""Severity of toxic language, predicted by cumulative-link ordinal regression."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tally.llm.words import LETTERS, distinct, map_batches, text_bytes, word_hashes
from tally.session import read_table

#: Training uses at most this many labelled documents, those whose ids hash lowest.
TRAINING_ROWS = 12_000
#: A word is a feature if this many training texts have it and it leans to one side this clearly.
LEAST_TEXTS, LEAST_LEANING, MOST_FEATURES = 4, 4.0, 400
#: A toxic text with this many different words that lean to toxic texts is severe.
SEVERE_WORDS = 4


@dataclass
class OrdinalModel:
    """P(grade >= k) = sigmoid(sum of the weights of a text's words - thresholds[k - 1])."""

    words: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def reaching(self, text_words: np.ndarray) -> np.ndarray:
        """For distinct word hashes of a text, the chance of each grade above 0 being reached."""
        place = np.searchsorted(self.words, text_words)
        known = self.words.take(place, mode="clip") == text_words if len(self.words) else np.zeros(len(place), bool)
        return _sigmoid(self.weights[place[known]].sum() - self.thresholds)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def fit_cumulative_link(x: np.ndarray, grades: np.ndarray, levels: int,
                        ridge: float = 0.3) -> tuple[np.ndarray, np.ndarray]:
    """Weights shared by all thresholds, and the ascending thresholds, by damped Newton steps.

    x has a row per text. The likelihood of grade k is the difference of two
    sigmoids, sigmoid(s - t[k]) - sigmoid(s - t[k + 1]) with s = x @ weights. Its
    logarithm is concave in weights and thresholds together.
    """
    size = x.shape[1]
    lower, upper = (np.eye(levels + 1)[grades + i][:, 1:levels] for i in (0, 1))
    penalty = np.concatenate((np.full(size, ridge), np.full(levels - 1, 1e-6)))

    def chances(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        score = x @ at[:size]
        return (np.where(grades > 0, _sigmoid(score - lower @ at[size:]), 1.0),
                np.where(grades < levels - 1, _sigmoid(score - upper @ at[size:]), 0.0))

    def likelihood(at: np.ndarray) -> float:
        low, high = chances(at)
        if (np.diff(at[size:]) <= 0).any() or (low <= high).any():
            return -np.inf
        return np.log(low - high).sum() - (penalty * at * at).sum() / 2

    share = np.array([((grades >= k).sum() + 0.5) / (len(grades) + 1) for k in range(1, levels)])
    at = np.concatenate((np.zeros(size), np.log((1 - share) / share) + np.arange(levels - 1) * 1e-3))
    best = likelihood(at)
    for _ in range(50):
        low, high = chances(at)
        first, second = low * (1 - low) / (low - high), -high * (1 - high) / (low - high)
        slope = np.concatenate((x.T @ (first + second), -lower.T @ first - upper.T @ second)) - penalty * at
        both = -first * second
        ones = first * (1 - 2 * low) - first**2
        others = second * (1 - 2 * high) - second**2
        left, right = lower * (ones + both)[:, None], upper * (others + both)[:, None]
        cross = -x.T @ (left + right)
        mutual = lower.T @ (upper * both[:, None])
        bend = np.block([[(x * (ones + others + 2 * both)[:, None]).T @ x, cross],
                         [cross.T, lower.T @ (lower * ones[:, None]) + upper.T @ (upper * others[:, None])
                          + mutual + mutual.T]])
        step = np.linalg.solve(np.diag(penalty) - bend, slope)
        while (found := likelihood(at + step)) < best and np.abs(step).max() > 1e-7:
            step = step / 2
        if found - best < 1e-6:
            break
        at, best = at + step, found
    return at[:size], at[size:]


def _word_sets(batch: pa.RecordBatch) -> pa.RecordBatch:
    sets = [distinct(word_hashes(data, LETTERS)[0]).tobytes() for data in text_bytes(batch.column("text"))]
    return pa.record_batch([batch.column("grade"), pa.array(sets, pa.binary())], ["grade", "words"])


def fit_severity(documents: DataFrame, grades: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 training_rows: int = TRAINING_ROWS) -> OrdinalModel:
    """Learn severity from ``grades``: an id and an integer grade, 0 for harmless.

    Where labels say only toxic or not (1 or 0), toxic texts with many different
    words that lean to toxic texts become grade 2. Null grades are left out. At most ``training_rows`` labelled texts are used;
    their distinct words, about 2 KB a text, are brought to the driver. Equal texts
    count once, so that a text copied often doesn't pass for many. Without
    labels, or with one grade only, every text gets the lowest severity.
    """
    sample = (grades.where("grade is not null").select(F.col(id_col), F.col("grade").cast("int"))
              .orderBy(F.xxhash64(id_col), id_col).limit(training_rows))
    texts = documents.select(id_col, F.col(text_col).alias("text")).join(F.broadcast(sample), id_col)
    rows = map_batches(texts.select("text", "grade"), _word_sets, "grade int, words binary").distinct().collect()
    levels = max([2, *(row["grade"] + 1 for row in rows)])
    rows.sort(key=lambda row: (row["words"], row["grade"]))
    y = np.array([row["grade"] for row in rows], np.int64)
    sets = [np.frombuffer(row["words"], np.uint64) for row in rows]
    if not len(y) or y.min() == y.max():
        return OrdinalModel(np.empty(0, np.uint64), np.empty(0), np.full(levels - 1, 35.0))
    words, index = np.unique(np.concatenate(sets), return_inverse=True)
    of = np.repeat(np.arange(len(y)), [len(s) for s in sets])
    have, harmful = np.bincount(index), np.bincount(index, y[of] > 0)
    rate = (y > 0).mean()
    leaning = np.abs(harmful - have * rate) / np.sqrt(have * rate * (1 - rate))
    leaning[(have < LEAST_TEXTS) | (leaning < LEAST_LEANING)] = 0
    chosen = np.sort(np.argsort(-leaning, kind="stable")[: min(MOST_FEATURES, np.count_nonzero(leaning))])
    column = np.full(len(words), -1)
    column[chosen] = np.arange(len(chosen))
    used = column[index] >= 0
    x = np.zeros((len(y), len(chosen)))
    x[of[used], column[index[used]]] = 1
    if levels == 2:
        toxic_words = x[:, harmful[chosen] > have[chosen] * rate].sum(axis=1)
        y[(y == 1) & (toxic_words >= SEVERE_WORDS)] = 2
        levels = y.max() + 1
    return OrdinalModel(words[chosen], *fit_cumulative_link(x, y, levels))


def score_severity(documents: DataFrame, model: OrdinalModel, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Expected severity of each text: id, severity, toxicity (chance of any grade above 0), rejected.

    A text is rejected if it is more likely toxic than not. Null or empty texts
    have no words and get the severity that the thresholds alone imply.
    """

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        chances = np.array([model.reaching(distinct(word_hashes(data, LETTERS)[0]))
                            for data in text_bytes(batch.column("text"))]).reshape(batch.num_rows, -1)
        return pa.record_batch([batch.column("id"), pa.array(chances.sum(axis=1)), pa.array(chances[:, 0]),
                                pa.array(chances[:, 0] > 0.5)], ["id", "severity", "toxicity", "rejected"])

    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return map_batches(texts, score, "id long, severity double, toxicity double, rejected boolean").withColumnRenamed(
        "id", id_col)


def document_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected severity of every row of ``documents``, learned from the table ``labels``."""
    documents = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels")
    return score_severity(documents, fit_severity(documents, labels.withColumnRenamed("toxic", "grade")))
