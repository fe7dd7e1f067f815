"""Toxic language by two class-conditional Kneser-Ney models over the letters of words.

One model reads toxic texts, the other ordinary ones. Both predict each letter of a word from the four
before it and fall back to the same lower-order model, whose counts come from the words of the whole
corpus, labelled or not. So a rare expression differs between the models only as far as its class has
evidence for it, and an unseen form of a known stem is still recognised. Each word's log-likelihoods are divided by its length and compared;
a text is judged by its most toxic words and by its average word, as an insult in a long text is one too.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiresight.llm.labelled import labelled_sample
from hiresight.llm.scratch import saved

ORDER = 5
DISCOUNT = 0.75
_KNOWN_WORDS = 500_000
_MARKS = "".join(c for c in map(chr, range(33, 127)) if not c.isalnum())


def grams(word: str, order: int = ORDER) -> list[str]:
    """The letter runs that predict each letter of a word and its end: context, then the letter."""
    padded = "^" * (order - 1) + word + "$"
    return [padded[i:i + order] for i in range(len(word) + 1)]


def letters(word: str) -> str:
    """A lower-cased word without the marks around it."""
    return word.strip(_MARKS)


class SharedModel:
    """Kneser-Ney probability of a run's last letter from continuation counts: in how many longer runs it ends."""

    def __init__(self, endings: Iterable[tuple[str, int]]):
        """``endings``: runs shorter than ``ORDER`` and how many different letters come before each."""
        self.after: dict[str, dict[str, int]] = defaultdict(dict)
        for run, n in endings:
            self.after[run[:-1]][run[-1]] = n
        self.sums = {h: sum(c.values()) for h, c in self.after.items()}
        self.known: dict[str, float] = {}

    def chance(self, run: str) -> float:
        if run not in self.known:
            h, after = run[:-1], self.after.get(run[:-1], {})
            back = self.chance(run[1:]) if h else 1 / (1 + len(after))
            self.known[run] = (max(after.get(run[-1], 0) - DISCOUNT, 0) + DISCOUNT * len(after) * back) / self.sums[h] if after else back
        return self.known[run]


class LetterModels:
    """Both models, reduced to what a comparison needs: a log ratio for each letter run and context."""

    def __init__(self, counts: list[tuple[str, int, int]], shared: SharedModel):
        """``counts``: letter runs of ``ORDER`` with their counts in ordinary and in toxic texts."""
        self.runs: dict[str, float] = {}
        total, kinds = defaultdict(lambda: [0, 0]), defaultdict(lambda: [0, 0])
        for run, *seen in counts:
            for c in (0, 1):
                total[run[:-1]][c] += seen[c]
                kinds[run[:-1]][c] += seen[c] > 0
        # The share of a context's probability that goes to the shared model; all of it if never seen.
        rest = {h: [DISCOUNT * kinds[h][c] / total[h][c] if total[h][c] else 1.0 for c in (0, 1)] for h in total}
        self.contexts = {h: log(toxic / ordinary) for h, (ordinary, toxic) in rest.items()}
        for run, *seen in counts:
            h, back = run[:-1], shared.chance(run[1:])
            ordinary, toxic = (max(seen[c] - DISCOUNT, 0) / max(total[h][c], 1) + rest[h][c] * back for c in (0, 1))
            self.runs[run] = log(toxic / ordinary)

    def compare(self, word: str) -> float:
        """Toxic minus ordinary log-likelihood of a word, for each letter."""
        found = grams(word)
        return sum(self.runs[g] if g in self.runs else self.contexts.get(g[:-1], 0.0) for g in found) / len(found)


class _Words(dict):
    """Comparisons of words as they stand in lower-cased texts."""

    def __init__(self, models: LetterModels):
        self.models = models

    def __missing__(self, word: str) -> float:
        if len(self) >= _KNOWN_WORDS:
            self.clear()
        found = self[word] = self.models.compare(letters(word))
        return found


def evidence(words: dict[str, float], text: str | None) -> list[float]:
    """What a text is judged by: its two most toxic words and its average word; zeros without words."""
    found = np.array([*map(words.__getitem__, (text or "").lower().split())])
    if not len(found):
        return [0.0, 0.0, 0.0]
    top = np.sort(np.partition(found, -2)[-2:]) if len(found) > 1 else np.array([0.0, found[0]])
    return [float(top[1]), float(top[0]), float(found.mean())]


def _fit_scale(rows: np.ndarray, toxic: np.ndarray, rounds: int = 60) -> np.ndarray:
    """Logistic regression by Newton steps with a small penalty; the last weight is the constant."""
    x = np.column_stack([rows, np.ones(len(rows))])
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(x.shape[1])
        weights = weights + np.linalg.solve(curve, x.T @ (toxic - p) - 0.1 * weights)
    return weights


class ToxicityModel:
    """Letter models and the scale that turns their evidence into a probability."""

    def __init__(self, models: LetterModels, scale: np.ndarray):
        self.words, self.scale = _Words(models), scale

    def score(self, text: str | None) -> float:
        """Probability that a text is toxic."""
        return float(1 / (1 + np.exp(-np.clip(self.scale @ [*evidence(self.words, text), 1.0], -30, 30))))


def _tuples(rows: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in rows.toArrow().columns)))


def _count_runs(runs: pa.Array) -> pa.Array:
    return pa.array([grams(letters(w.as_py())) for w in runs], pa.list_(pa.string()))


def _runs_of_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The letter runs of all words of a task's texts; most repeats are left out."""
    words: set[str] = set()
    runs: set[str] = set()
    for batch in batches:
        found = set()
        for text in batch.column(0):
            new = set((text.as_py() or "").lower().split()) - words
            words |= new
            for word in new:
                found.update(grams(letters(word)))
        yield pa.RecordBatch.from_arrays([pa.array(found - runs, pa.string())], ["run"])
        runs |= found
        if len(words) > _KNOWN_WORDS:
            words, runs = set(), set()


def count_endings(texts: DataFrame, counted: DataFrame) -> DataFrame:
    """``run, n``: how many different letters come before each shorter letter run in all ``texts``.

    Only runs that the models of ``counted`` (column ``run``) can fall back to are returned, so the result
    is bounded by the sample behind ``counted``, whatever the size of the corpus.
    """
    ends = F.explode(F.array(*(F.struct(F.substring("run", ORDER - n, 1).alias("before"), F.substring("run", ORDER - n + 1, n).alias("run"))
                               for n in range(1, ORDER)))).alias("end")
    found = (texts.mapInArrow(_runs_of_texts, "run string").distinct().select(ends).select("end.*").distinct()
             .groupBy("run").agg(F.count("*").alias("n")))
    contexts = counted.select(F.explode(F.array(*(F.substring("run", ORDER - n, n) for n in range(ORDER - 1)))).alias("context")).distinct()
    return found.join(F.broadcast(contexts), F.expr("left(run, char_length(run) - 1)") == F.col("context"), "left_semi")


def train_toxicity(docs: DataFrame, labels: DataFrame, toxic: Column, rows: int = 10_000, text: str = "text") -> ToxicityModel:
    """Fit on at most ``rows`` documents of each class (``toxic`` over ``labels``: 0, 1, or null if unknown).

    Four fifths of them are counted for their class, the rest set the scale at the classes' shares among all
    labels. The counts that both classes fall back to cover every text of ``docs``.
    Without documents of both classes every text scores one half or what the labels' share says.
    """
    sample = labelled_sample(docs.select("doc_id", F.col(text).alias("text")), labels, toxic, rows)
    part = F.pmod(F.xxhash64("doc_id", F.lit("scale")), F.lit(5))
    words = (sample.where(part > 0).select("label", F.explode(F.split(F.lower("text"), r"[\x09-\x0D\x20]+")).alias("word"))
             .groupBy("word").agg(F.count_if(F.col("label") == 0).alias("ordinary"), F.count_if(F.col("label") == 1).alias("toxic")))
    runs = saved(words.select(F.explode(F.arrow_udf(_count_runs, "array<string>")("word")).alias("run"), "ordinary", "toxic")
                 .groupBy("run").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")), "letter-runs")
    shared = SharedModel(_tuples(count_endings(docs.select(text), runs)))
    models = LetterModels(_tuples(runs), shared)
    sent = docs.sparkSession.sparkContext.broadcast(_Words(models))

    def weigh(texts: pa.Array) -> pa.Array:
        return pa.array([evidence(sent.value, x.as_py()) for x in texts], pa.list_(pa.float64()))
    held = sample.where(part == 0).select("label", F.arrow_udf(weigh, "array<double>")("text").alias("e")).collect()
    if not held:
        return ToxicityModel(models, np.zeros(4))
    y = np.array([r["label"] for r in held], float)
    scale = _fit_scale(np.array([r["e"] for r in held]), y)
    share = labels.select(F.avg(toxic.cast("double"))).first()[0]
    if 0 < y.mean() < 1 and 0 < share < 1:  # the sample may hold more toxic texts than the labels do
        scale[-1] += log(share / (1 - share)) - log(y.mean() / (1 - y.mean()))
    return ToxicityModel(models, scale)


def toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", into: str = "toxicity") -> DataFrame:
    """``docs`` with a double column ``into``, the probability that each whole text is toxic.

    Null and wordless texts get the score of no evidence; ``into`` replaces a column of that name.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)  # grows with the bounded training sample only

    def score(texts: pa.Array) -> pa.Array:
        return pa.array([sent.value.score(x.as_py()) for x in texts], pa.float64())
    return docs.withColumn(into, F.arrow_udf(score, "double").asNondeterministic()(F.col(text)))
