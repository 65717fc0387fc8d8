"""Toxicity of documents and of their sentences, learnt from document labels alone."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from math import exp, log1p, sqrt

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wanderlens.llm.features import LETTERS, labelled_sample
from wanderlens.llm.texts import Remembered, per_text, spare_name

SENTENCE = re.compile(r"[^.!?\n]+")
PREFIXES = (4, 5)
TRAIN_DOCS = 1500
TRAIN_CHARS = 10_000_000
ROUNDS = 150
STANDARD_ERRORS = 5

RESULT = "struct<score: double, sentences: array<struct<start: int, end: int, score: double>>>"
SPAN_ARROW = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])
RESULT_ARROW = pa.struct([("score", pa.float64()), ("sentences", pa.list_(SPAN_ARROW))])


def word_features(token: str) -> tuple[str, ...]:
    """Features of a token: each of its words and their first letters, in lower case."""
    found: list[str] = []
    for word in LETTERS.findall(token.lower()):
        found.append(word)
        found += [word[:n] + "*" for n in PREFIXES if len(word) > n]
    return tuple(found)


@dataclass
class ToxicityModel:
    """Weights of the sentence scorer: log-odds of a sentence = bias + its features' weights."""

    bias: float
    weights: dict[str, float]


def _telling(docs: list[set[str]], toxic: np.ndarray) -> list[str]:
    """Features found in toxic documents more often than chance allows (over five standard errors)."""
    counts = Counter(f for doc in docs for f in doc)
    in_toxic = Counter(f for doc, y in zip(docs, toxic) if y for f in doc)
    positive, negative = int(toxic.sum()), int((~toxic).sum())
    if not positive or not negative:
        return []
    found = []
    for name, k in in_toxic.items():
        share = counts[name] / len(docs)
        error = sqrt(max(share * (1 - share), 1e-12) * (1 / positive + 1 / negative))
        if k / positive - (counts[name] - k) / negative > STANDARD_ERRORS * error:
            found.append(name)
    return sorted(found)


def train(texts: list[str], toxic: np.ndarray, importance: np.ndarray, rounds: int = ROUNDS) -> ToxicityModel:
    """Fit sentence weights so that noisy-or over sentences predicts the document labels.

    A document is toxic unless every sentence is harmless: p = 1 - prod(1 - p_s).
    Only features that tell toxic documents apart get a weight, and none is
    negative: no sentence makes up for another.
    """
    features = Remembered(word_features)
    docs = []
    for text in texts:
        docs.append({f for token in set(text.split()) for f in features[token]})
        features.trim()
    names = {f: i for i, f in enumerate(_telling(docs, toxic))}
    if not names:
        return ToxicityModel(-30.0, {})
    telling = Remembered(lambda token: [names[f] for f in word_features(token) if f in names])
    column, sentence, sentence_doc = [], [], []
    for i, text in enumerate(texts):
        for part in SENTENCE.findall(text):
            found = {f for token in part.split() for f in telling[token]}
            column.extend(found)
            sentence.extend([len(sentence_doc)] * len(found))
            sentence_doc.append(i)
        telling.trim()
    column, sentence, sentence_doc = (np.array(x, np.int64) for x in (column, sentence, sentence_doc))
    importance = importance / importance.sum()
    w, first, second = np.append(np.ones(len(names)), -6.0), 0.0, 0.0
    for t in range(1, rounds + 1):
        z = w[-1] + np.bincount(sentence, w[column], len(sentence_doc))
        harm = np.bincount(sentence_doc, np.logaddexp(0, z), len(texts))  # -log of the chance that all are harmless
        slope = importance * np.where(toxic, -1 / np.expm1(np.clip(harm, 1e-9, 500)), 1.0)
        by_sentence = slope[sentence_doc] / (1 + np.exp(-z))
        gradient = np.append(np.bincount(column, by_sentence[sentence], len(names)), by_sentence.sum())
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient**2
        w -= 0.1 * (first / (1 - 0.9**t)) / (np.sqrt(second / (1 - 0.99**t)) + 1e-6)
        w[:-1] = np.maximum(w[:-1], 0)
    return ToxicityModel(float(w[-1]), {f: float(w[i]) for f, i in names.items() if w[i] > 0})


def fit(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", sample: int = TRAIN_DOCS
) -> ToxicityModel:
    """Train on the documents that ``labels`` marks 0 or 1 (null ids, labels and texts are skipped).

    At most about ``sample`` documents and 10 million characters of each class
    are used, whole texts, chosen by a hash of their ids and weighted back to
    the classes' true shares. Without any usable row every text scores near 0.
    """
    rows = labelled_sample(docs, labels, id_col, text_col, label_col, sample, TRAIN_CHARS).collect()
    labels = np.array([r["group"] for r in rows]) == 1
    return train([r["text"] for r in rows], labels, np.array([1 / r["rate"] for r in rows]))


def scorer(model: ToxicityModel, threshold: float = 0.5):
    """A function from a text to (score, offending sentences as (start, end, score))."""

    def make():
        weight = model.weights.get
        value = Remembered(lambda token: sum(weight(f, 0.0) for f in word_features(token))).__getitem__
        harmless = log1p(exp(model.bias))
        # Most texts hold no telling word: one pass over the letters finds those that may.
        stems = ahocorasick.Automaton()
        for name in model.weights:
            stems.add_word(name.rstrip("*"), len(name.rstrip("*")))
        if model.weights:
            stems.make_automaton()

        def telling(text: str) -> bool:
            lower = text.lower()
            return any(end < size or not lower[end - size].isalpha() for end, size in stems.iter(lower))

        def score(text: str | None):
            text = text or ""
            harm, found = harmless * len(SENTENCE.findall(text)), []
            if model.weights and telling(text):
                for match in SENTENCE.finditer(text):
                    z = model.bias + sum(map(value, set(match[0].split())))
                    part = z if z > 30 else log1p(exp(z))
                    harm += part - harmless
                    if 1 - exp(-part) >= threshold:
                        found.append((match.start(), match.end(), 1 - exp(-part)))
                value.__self__.trim()
            return 1 - exp(-max(harm, 0.0)), found

        return score

    return make


def toxicity_column(model: ToxicityModel, text: Column | str) -> Column:
    """Struct (score, sentences): toxicity from 0 to 1 and the sentences that score at least 0.5.

    Sentences carry character offsets (code points, end exclusive). Null and
    empty texts score 0.
    """
    return per_text(scorer(model), RESULT, RESULT_ARROW)(text)


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """``docs`` without the documents whose toxicity reaches ``threshold``; columns and other rows stay as they are."""
    result = spare_name(docs, "toxicity")
    return docs.withColumn(result, toxicity_column(model, F.col(f"`{text_col}`"))).where(F.col(f"{result}.score") < threshold).drop(result)
