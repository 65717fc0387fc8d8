"""Text quality from overlapping rules of thumb, without hand-made labels."""

from __future__ import annotations

import re
from dataclasses import dataclass
from math import exp

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wanderlens.llm.features import DIMENSIONS, bounded_sample, feature
from wanderlens.llm.texts import Remembered, per_text, spare_name

GOOD, ABSTAIN, BAD = "+", "0", "-"
SYMBOLS = re.compile(r"[^\w\s.,;:'\"()?!-]")
EM_ROUNDS = 200
FALSE_ALARMS = 0.002
UNNOTICED = 0.25
TRAIN_DOCS = 5000
TRAIN_CHARS = 20_000_000
ROUNDS = 100


def _vote(value: float, good: float, bad: float) -> str:
    """Good up to ``good``, bad from ``bad`` on, no vote between."""
    return GOOD if value <= good else BAD if value >= bad else ABSTAIN


def rule_votes(text: str | None) -> str:
    """One vote per rule, as a string of '+', '0' and '-'.

    The rules look at odd symbols, capital letters, words repeated at once, the
    share of different words, sentence length and text length. Null and blank
    texts get only the last vote.
    """
    text = text or ""
    words = text.split()
    n = len(words)
    if not n:
        return ABSTAIN * 5 + BAD
    capitals = sum(map(str.isupper, words)) / n
    repeats = sum(map(str.__eq__, words, words[1:])) / n
    same = 1 - len(set(words)) / n
    stops = text.count(".") + text.count("?") + text.count("\n") + 1
    return (
        _vote(len(SYMBOLS.findall(text)) / n, 0.05, 0.3)
        + _vote(capitals, 0.15, 0.5)
        + _vote(repeats, 0.05, 0.3)
        + (_vote(same, 0.6, 0.85) if n >= 30 else ABSTAIN)
        + _vote(n / stops, 30, 80)
        + _vote(-n, -20, -4)
    )


@dataclass
class VoteModel:
    """Share of good texts, and per rule the chances of each vote for good and for bad texts."""

    prior: float
    chances: np.ndarray  # rule, class (bad, good), vote (-, 0, +)

    def posterior(self, votes: str) -> float:
        """Chance that a text with these votes is good."""
        logs = np.log([1 - self.prior, self.prior])
        for rule, vote in enumerate(votes):
            logs = logs + np.log(self.chances[rule, :, (BAD + ABSTAIN + GOOD).index(vote)])
        return float(1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500))))


def estimate_votes(patterns: dict[str, int], rounds: int = EM_ROUNDS) -> VoteModel:
    """Estimate every rule's accuracy from how the rules agree, by expectation-maximisation.

    ``patterns`` counts the texts with each combination of votes. It starts from
    the belief that a rule notices three in ten bad texts; a small pseudo-count
    keeps chances above zero. Different faults set off different rules, so the
    rules alone cannot tell a rare fault from a rule that errs: a rule is taken
    to object to one good text in 500 at most, and to abstain as often on good
    texts as on bad ones, and no more than one bad text in five escapes them
    all. Without texts the first belief is the result.
    """
    rules = len(next(iter(patterns), ""))
    start = np.tile([[0.3, 0.1, 0.6], [FALSE_ALARMS, 0.1, 0.9 - FALSE_ALARMS]], (rules, 1, 1))
    model = VoteModel(0.8, start)
    total = sum(patterns.values())
    objected = sum(n for p, n in patterns.items() if BAD in p) / max(total, 1)
    fewest_good = min(0.99, max(0.01, 1 - (1 + UNNOTICED) * objected))
    codes = np.array([[(BAD + ABSTAIN + GOOD).index(v) for v in p] for p in patterns], np.int64).reshape(len(patterns), rules)
    counts = np.array(list(patterns.values()), float)
    for _ in range(rounds if total else 0):
        good = np.array([model.posterior(p) for p in patterns])
        weight = np.stack([counts * (1 - good), counts * good])
        chances = start * 0.02 * total / 3
        for rule in range(rules):
            for vote in range(3):
                chances[rule, :, vote] += weight[:, codes[:, rule] == vote].sum(axis=1)
        chances /= chances.sum(axis=2, keepdims=True)
        abstains = np.array([(counts * (codes[:, rule] == 1)).sum() / total for rule in range(rules)])
        chances[:, 1, 0] = np.minimum(chances[:, 1, 0], FALSE_ALARMS)
        chances[:, :, 1] = np.clip(abstains, 1e-3, 0.9)[:, None]
        chances[:, :, [0, 2]] *= ((1 - chances[:, :, 1]) / chances[:, :, [0, 2]].sum(axis=2))[:, :, None]
        previous = model.prior
        model = VoteModel(float(np.clip(weight[1].sum() / total, fewest_good, 0.99)), chances)
        if abs(model.prior - previous) < 1e-7:
            break
    return model


def _shape(token: str) -> str:
    """Runs of capitals, small letters, digits and each symbol, a character for each."""
    if token.isalpha():
        return "a" if token.islower() else "A" if token.isupper() else "Aa" if token.istitle() else "aA"
    kinds = ("A" if c.isupper() else "a" if c.isalpha() else "0" if c.isdigit() else c for c in token[:40])
    return re.sub(r"(.)\1+", r"\1", "".join(kinds))


def token_features(token: str) -> tuple[int, int]:
    """A token's hashed word and shape."""
    return feature("w " + token.lower()), feature("s " + _shape(token))


REPEATED = feature("same word again")


def text_sums(words: list[str], value) -> float:
    """Mean weight of a text's tokens; ``value`` maps a token to its weight, and an empty one to that of a repetition."""
    repeats = sum(map(str.__eq__, words, words[1:]))
    return (sum(map(value, words)) + (repeats * value("") if repeats else 0.0)) / len(words)


@dataclass
class QualityModel:
    """A linear scorer over hashed token features, averaged over a text, and the rules' estimated accuracies."""

    votes: VoteModel
    bias: float
    weights: np.ndarray


def train(texts: list[str], good: np.ndarray, votes: VoteModel, rounds: int = ROUNDS) -> QualityModel:
    """Logistic regression of the rules' posterior (``good``, 0 to 1) on mean token features."""
    features = Remembered(token_features)
    columns, rows, values = [], [], []
    for i, text in enumerate(texts):
        words = text.split()
        if not words:
            continue
        found = [f for word in words for f in features[word]]
        found += [REPEATED] * sum(map(str.__eq__, words, words[1:]))
        index, n = np.unique(np.array(found, np.int64), return_counts=True)
        columns.append(index)
        values.append(n / len(words))
        rows.append(np.full(len(index), i))
        features.trim()
    weights, bias = np.zeros(DIMENSIONS), 0.0
    if columns:
        used, column = np.unique(np.concatenate(columns), return_inverse=True)
        row, value = np.concatenate(rows), np.concatenate(values)
        w, first, second = np.zeros(len(used) + 1), 0.0, 0.0
        for t in range(1, rounds + 1):
            z = w[-1] + np.bincount(row, w[column] * value, len(texts))
            error = (1 / (1 + np.exp(-np.clip(z, -50, 50))) - good) / len(texts)
            gradient = np.append(np.bincount(column, error[row] * value, len(used)), error.sum())
            gradient[:-1] += 1e-6 * w[:-1]
            first = 0.9 * first + 0.1 * gradient
            second = 0.99 * second + 0.01 * gradient**2
            w -= 0.2 * (first / (1 - 0.9**t)) / (np.sqrt(second / (1 - 0.99**t)) + 1e-5)
        weights[used], bias = w[:-1], float(w[-1])
    return QualityModel(votes, bias, weights)


def fit(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = TRAIN_DOCS) -> QualityModel:
    """Estimate the rules' accuracies over all documents, then train the scorer on their posterior labels.

    Vote combinations are counted over the whole table. The scorer sees at most
    about ``sample`` documents and 20 million characters, whole texts, chosen
    by a hash of their ids.
    """
    votes = per_text(lambda: rule_votes, "string", pa.string())(F.col(f"`{text_col}`"))
    patterns = {r["votes"]: r["count"] for r in docs.select(votes.alias("votes")).groupBy("votes").count().collect()}
    model = estimate_votes(patterns)
    rows = bounded_sample(docs, F.lit(1), id_col, text_col, sample, TRAIN_CHARS).collect()
    return train([r["text"] for r in rows], np.array([model.posterior(rule_votes(r["text"])) for r in rows]), model)


def scorer(model: QualityModel):
    """A function from a text to its score."""

    def make():
        weights = model.weights

        def weight(token: str) -> float:
            return float(weights[REPEATED] if not token else sum(weights[f] for f in token_features(token)))

        values = Remembered(weight)

        def score(text: str | None) -> float:
            words = (text or "").split()
            if not words:
                return 0.0
            z = model.bias + text_sums(words, values.__getitem__)
            values.trim()
            return 1 / (1 + exp(-max(-500.0, min(z, 500.0))))

        return score

    return make


def quality_column(model: QualityModel, text: Column | str) -> Column:
    """Quality from 0 to 1. Null and blank texts score 0."""
    return per_text(scorer(model), "double", pa.float64())(text)


def keep_good(docs: DataFrame, model: QualityModel, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """``docs`` without the documents whose quality is under ``threshold``; columns and other rows stay as they are."""
    result = spare_name(docs, "quality")
    return docs.withColumn(result, quality_column(model, F.col(f"`{text_col}`"))).where(F.col(result) >= threshold).drop(result)
