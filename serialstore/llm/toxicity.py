"""Score documents for toxicity with a recurrent network over overlapping windows of words.

Every word enters the network with what its spelling says about toxicity: the evidence
of the word itself and of the character sequences in it, so that unseen forms of a
known stem are recognised.  A document is as toxic as its worst window.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from serialstore.llm import recurrent
from serialstore.llm.labels import held_out, lessons

# Labelled documents per class that the network learns from.
PER_CLASS = 2_000
THRESHOLD = 0.3
WINDOW, STEP = 32, 16
INPUTS = 4
GRAMS = (4, 5, 6)
# Contexts a spelling must have been seen in before it counts as evidence.
LEAST_SEEN = 4
CACHED_WORDS = 1_000_000
BATCH_WINDOWS = 4096


def words_of(text: str | None) -> list[str]:
    return (text or "").lower().split()


def grams_of(word: str) -> Iterator[str]:
    """Character sequences of a word, its start and end marked."""
    marked = f"<{word}>"
    return (marked[i : i + n] for n in GRAMS for i in range(len(marked) - n + 1))


def evidence(toxic: Counter, clean: Counter) -> dict[str, float]:
    """Log-odds that each spelling speaks for toxicity."""
    all_toxic, all_clean = sum(toxic.values()) + 1, sum(clean.values()) + 1
    seen = {s for s, n in toxic.items() if n + clean[s] >= LEAST_SEEN} | {s for s, n in clean.items() if n >= LEAST_SEEN}
    odds = {s: math.log((toxic[s] + 0.5) / all_toxic) - math.log((clean[s] + 0.5) / all_clean) for s in seen}
    return {s: o for s, o in odds.items() if o > 1}


class Spelling:
    """Network inputs of words: evidence of the word, and of its characters."""

    def __init__(self, texts: Iterable[str], labels: Iterable[int]) -> None:
        # A word counts once for each word before it, so that copies of a text count once.
        contexts: tuple[set, set] = (set(), set())
        for text, label in zip(texts, labels, strict=True):
            words = words_of(text)
            contexts[label].update(zip(["", *words], words, strict=False))
        clean, toxic = (Counter(word for _, word in pairs) for pairs in contexts)
        self.words = evidence(toxic, clean)
        spelled = []
        for words in (clean, toxic):
            counts: Counter = Counter()
            for word, n in words.items():
                for gram in set(grams_of(word)):
                    counts[gram] += n
            spelled.append(counts)
        self.grams = evidence(spelled[1], spelled[0])

    def __call__(self, word: str) -> tuple[float, ...]:
        found = [self.grams[g] for g in grams_of(word) if g in self.grams]
        return (self.words.get(word, 0.0) / 5, max(found, default=0.0) / 5, sum(found) / 20, 1.0)


class WordRows(dict):
    """Row number of each word met in a table of network inputs.

    Row 0 fills up short windows, and all words without evidence share row 1.
    """

    def __init__(self, spelling: Spelling) -> None:
        super().__init__()
        self.spelling, self.inputs = spelling, [(0.0,) * INPUTS, (*(0.0,) * (INPUTS - 1), 1.0)]

    def __missing__(self, word: str) -> int:
        inputs = self.spelling(word)
        if any(inputs[:-1]):
            self.inputs.append(inputs)
            self[word] = len(self.inputs) - 1
        else:
            self[word] = 1
        return self[word]

    def windows(self, text: str | None) -> np.ndarray:
        """Overlapping windows of the text's word rows; an empty text has one window."""
        words = words_of(text)
        count = max(0, -(-(len(words) - WINDOW) // STEP)) + 1
        rows = np.zeros((count - 1) * STEP + WINDOW, np.int64)
        rows[: len(words)] = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        return np.lib.stride_tricks.sliding_window_view(rows, WINDOW)[::STEP]


def learn(texts: list[str], labels: list[int]) -> tuple[Spelling, dict[str, np.ndarray]]:
    """Fit spelling evidence and network.

    Labels hold for documents.  So a toxic document lends its label to the window with
    the most evidence, while every window of a clean one is clean, and that with the
    most evidence and one more are learned from.
    """
    spelling = Spelling(texts, labels)
    rows = WordRows(spelling)
    windows = [rows.windows(text) for text in texts]
    inputs = np.array(rows.inputs, np.float32)
    strength = inputs[:, :-1].sum(axis=1)
    draw, chosen, y = np.random.default_rng(0), [], []
    for own, label in zip(windows, labels, strict=True):
        picks = {int(strength[own].max(axis=1).argmax())} | (set() if label else {int(draw.integers(len(own)))})
        chosen += [own[i] for i in picks]
        y += [label] * len(picks)
    return spelling, recurrent.train(inputs[np.array(chosen)], np.array(y, np.float32))


def window_scores(network: dict[str, np.ndarray], inputs: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """The network's probability for each window of rows of ``inputs``."""
    projected = inputs @ network["input"] + network["bias"]
    scores = [np.zeros(0, np.float32)]
    for start in range(0, len(windows), BATCH_WINDOWS):
        states = recurrent.run(network, projected[:, windows[start : start + BATCH_WINDOWS].T])
        scores.append(recurrent.sigmoid(recurrent.pool(network, states)[2]))
    return np.concatenate(scores)


def toxicity_scorer(spelling: Spelling, network: dict[str, np.ndarray]):
    """Column function: the highest score among all overlapping windows of a text."""
    blank = float(window_scores(network, np.array([(0.0,) * (INPUTS - 1) + (1.0,)], np.float32), np.zeros((1, WINDOW), int))[0])

    @F.pandas_udf(T.DoubleType())
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        rows = WordRows(spelling)
        for texts in batches:
            if len(rows) > CACHED_WORDS:
                rows = WordRows(spelling)
            windows = [rows.windows(text) for text in texts]
            counts = [len(own) for own in windows]
            every = np.concatenate(windows)
            scores = np.full(len(every), blank)
            # Full windows without any evidence are all alike, and their score is known.
            differ = (every != 1).any(axis=1)
            scores[differ] = window_scores(network, np.array(rows.inputs, np.float32), every[differ])
            yield pd.Series(np.maximum.reduceat(scores, np.cumsum([0, *counts[:-1]])))

    return score


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, ..) with ``score``, from 0 to 1.

    Null and empty texts are scored as a window without words.  With no labelled
    document of one class nothing can be learned, and every score is 0.
    """
    # A bounded number of labelled texts comes to the driver, where the network is trained.
    known = docs.select("doc_id", "text").join(F.broadcast(lessons(labels, "toxic", PER_CLASS)), "doc_id")
    sample = known.select("text", "label").toPandas()
    if sample["label"].nunique() < 2:
        return docs.withColumn("score", F.lit(0.0))
    spelling, network = learn(sample["text"].tolist(), sample["label"].tolist())
    return docs.withColumn("score", toxicity_scorer(spelling, network)("text"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, and whether it counts as toxic."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    scored = score_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
