"""Toxicity by multiple-instance learning: labels on documents, scores on sentences.

A document is toxic if any of its sentences is. Sentence probabilities are
combined by noisy-or, 1 - prod(1 - p), and the sentence model is trained through
that combination, so labels of whole documents are enough to learn which
sentence is to blame. Sentences are described by the beginnings of their words,
which carries over to inflected and compounded forms.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SENTENCE = re.compile(r"[^.!?\n]+[.!?]*")
WORD = re.compile(r"\w{3,}")
PREFIXES = range(3, 7)
REMEMBERED_WORDS = 500_000
SCORE_SCHEMA = "score double, sentences array<struct<start:int,end:int,score:double>>"


def features(word: str) -> set[str]:
    """The word's beginnings of three to six characters."""
    return {word[:k] for k in PREFIXES if len(word) >= k}


@dataclass
class ToxicityModel:
    """Weights of word beginnings and the bias of every sentence."""

    bias: float = -12.0
    weights: dict[str, float] = field(default_factory=dict)
    words: dict[str, frozenset] = field(default_factory=dict, repr=False)

    def _known(self, word: str) -> frozenset:
        if len(self.words) >= REMEMBERED_WORDS:
            self.words.clear()
        found = self.words[word] = frozenset(f for f in features(word) if f in self.weights)
        return found

    def score(self, text: str, report: float = 0.5) -> tuple[float, list[tuple[int, int, float]]]:
        """The text's probability, and (start, end, probability) of sentences at ``report`` or more."""
        evidence, found, words = 0.0, [], self.words
        plain = float(np.logaddexp(0, self.bias))
        for sentence in SENTENCE.finditer(text):
            own = {w: words[w] if w in words else self._known(w) for w in WORD.findall(sentence[0].lower())}
            active = frozenset().union(*own.values())
            if not active:
                evidence += plain
                continue
            z = self.bias + sum(self.weights[f] for f in active)
            evidence += float(np.logaddexp(0, z))
            p = float(1 / (1 + np.exp(-z)))
            if p >= report:
                found.append((sentence.start(), sentence.end(), p))
        return -float(np.expm1(-evidence)), found


def train(texts: list[str], toxic: np.ndarray, vocabulary: int = 4000, steps: int = 300) -> ToxicityModel:
    """Fit the noisy-or of sentence probabilities to document labels by gradient descent.

    The ``vocabulary`` word beginnings that tell the classes apart most are used.
    Without examples of both classes the model finds nothing toxic.
    """
    if not toxic.any() or toxic.all():
        return ToxicityModel()
    documents = [[set().union(*map(features, WORD.findall(s.lower()))) for s in SENTENCE.findall(t)] for t in texts]
    present = [Counter(), Counter()]
    for label, sentences in zip(toxic, documents):
        present[int(label)].update(set().union(*sentences))
    clean, bad = (~toxic).sum(), toxic.sum()
    spread = {f: (present[1][f] / bad - present[0][f] / clean) / np.sqrt(
        (present[0][f] + present[1][f] + 1) / len(texts)) for f in present[0] | present[1]}
    names = sorted(spread, key=lambda f: (-abs(spread[f]), f))[:vocabulary]
    number = {f: i for i, f in enumerate(names)}

    sentence, feature, owner = [], [], []
    for d, sentences in enumerate(documents):
        for s in sentences:
            known = [number[f] for f in s if f in number]
            sentence += [len(owner)] * len(known)
            feature += known
            owner.append(d)
    sentence, feature, owner = map(np.array, (sentence, feature, owner))
    weight = np.where(toxic, 0.5 / bad, 0.5 / clean)
    theta, mean, square = np.zeros(len(names) + 1), 0.0, 0.0
    theta[-1] = -5.0
    for step in range(1, steps + 1):
        z = np.bincount(sentence, theta[feature], len(owner)) + theta[-1]
        evidence = np.maximum(np.bincount(owner, np.logaddexp(0, z), len(texts)), 1e-9)
        slope = weight * np.where(toxic, -1 / np.expm1(np.minimum(evidence, 500)), 1.0)
        per_sentence = slope[owner] / (1 + np.exp(-z))
        gradient = np.append(np.bincount(feature, per_sentence[sentence], len(names)), per_sentence.sum())
        gradient[:-1] += 1e-5 * theta[:-1]
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
        theta -= 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-9)
    return ToxicityModel(float(theta[-1]), {f: float(w) for f, w in zip(names, theta) if abs(w) > 0.05})


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        per_class: int = 1500, most_chars: int = 20_000) -> ToxicityModel:
    """Train on up to ``per_class`` labelled documents of each class.

    ``labels`` has an id and a label, 1 for toxic; null labels are ignored. The
    sample is the documents with the smallest hashes of their ids, texts longer
    than ``most_chars`` left out, which bounds what the driver holds.
    """
    known = labels.toDF("id", "toxic").where("toxic is not null").withColumn("toxic", F.col("toxic") == 1)
    sample = None
    for label in (True, False):
        own = known.where(F.col("toxic") == label).orderBy(F.xxhash64("id"), "id").limit(per_class)
        sample = own if sample is None else sample.union(own)
    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .where(F.length("text") <= most_chars).join(F.broadcast(sample), "id").orderBy("id").toArrow())
    return train(rows["text"].to_pylist(), np.array(rows["toxic"].to_pylist(), bool))


def score_texts(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with the score of every whole text and ``sentences``, the offending ones' places.

    Scores lie in 0 to 1; null and empty texts score 0. Columns of these two
    names are replaced. No shuffle.
    """
    rows = docs.drop("score", "sentences")
    schema = StructType([*rows.schema.fields, *StructType.fromDDL(SCORE_SCHEMA).fields])
    at = rows.columns.index(text_col)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(t.as_py() or "") for t in batch.column(at)]
            found = [[dict(zip(("start", "end", "score"), s)) for s in sentences] for _, sentences in scores]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([s for s, _ in scores], pa.float64()),
                 pa.array(found, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])))],
                schema.names)

    return rows.mapInArrow(scored, schema)
