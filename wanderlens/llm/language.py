"""Language identification by word frequencies, with character n-grams for unseen words."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wanderlens.llm.features import LETTERS, bounded_sample
from wanderlens.llm.texts import Remembered, per_text
from wanderlens.session import stored

UNKNOWN = "und"
LONGEST_NGRAM = 5
TRAIN_DOCS = 1000
TRAIN_CHARS = 2_000_000
MOST_WORDS = 50_000
MOST_NGRAMS = 20_000
SMOOTHING = 0.5

RESULT = "struct<lang: string, score: double>"
RESULT_ARROW = pa.struct([("lang", pa.string()), ("score", pa.float64())])


@dataclass
class LanguageModel:
    """Log frequencies per language, a row of ``logs`` for each known item.

    ``rows[0]`` gives the row of a word, ``rows[n]`` that of a character n-gram.
    """

    languages: list[str]
    rows: list[dict[str, int]]
    logs: np.ndarray

    def cover(self, word: str) -> list[int]:
        """The rows that score a word: its own if it is known, else those of known n-grams laid end to end.

        Each place takes the longest n-gram known there; a character that is
        in none is passed over.
        """
        known = self.rows[0].get(word)
        if known is not None:
            return [known]
        marked, at, found = f" {word} ", 0, []
        while at < len(marked):
            for n in range(min(LONGEST_NGRAM, len(marked) - at), 0, -1):
                if (row := self.rows[n].get(marked[at : at + n])) is not None:
                    found.append(row)
                    break
            at += n
        return found


# A word, and every character n-gram of it between spaces, with the n-gram's length (0: the word).
ITEMS = f"""
explode(concat(
  array(struct(0 as size, item)),
  flatten(transform(sequence(1, {LONGEST_NGRAM}), n -> transform(
    sequence(1, greatest(length(item) + 3 - n, 1)),
    i -> struct(n as size, substring(concat(' ', item, ' '), i, n) as item))))))
"""


def fit(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    sample: int = TRAIN_DOCS,
    sample_chars: int = TRAIN_CHARS,
    most_words: int = MOST_WORDS,
    most_ngrams: int = MOST_NGRAMS,
) -> LanguageModel:
    """Learn word and n-gram frequencies from labelled documents (null labels and texts are skipped).

    At most about ``sample`` documents and ``sample_chars`` characters of each
    language are counted, whole texts, chosen by a hash of their ids. The model
    keeps ``most_words`` words and ``most_ngrams`` n-grams of each length: those
    with the largest share in any one language, so that a language with few
    texts keeps its vocabulary.
    """
    texts = bounded_sample(docs, F.col(f"`{lang_col}`").cast("string"), id_col, text_col, sample, sample_chars)
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), F.lit(1))
    counts = texts.select(F.col("group").alias("lang"), F.explode(words).alias("item")).groupBy("item", "lang").agg(F.count(F.lit(1)).alias("n"))
    items = counts.select("lang", "n", F.expr(ITEMS).alias("x")).groupBy("x", "lang").agg(F.sum("n").alias("n"))
    items = items.groupBy("x").agg(F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("of_lang"))
    items = stored(items.select("x.size", "x.item", "of_lang"), "language-items")
    totals = items.select("size", F.explode("of_lang")).groupBy("size", "key").agg(F.sum("value").alias("n")).collect()
    languages = sorted({r["key"] for r in totals})
    rows: list[dict[str, int]] = []
    logs = [np.zeros((0, len(languages)))]
    for size in range(LONGEST_NGRAM + 1):
        of_lang = {r["key"]: r["n"] for r in totals if r["size"] == size}
        shares = [F.coalesce(F.col("of_lang")[lang], F.lit(0)) / n for lang, n in of_lang.items()]
        share = F.array_max(F.array(F.lit(0.0), *shares))
        top = items.where(F.col("size") == size).orderBy(share.desc(), "item").limit(most_ngrams if size else most_words).collect()
        total = np.array([of_lang.get(lang, 0) for lang in languages], float)
        counted = np.array([[r["of_lang"].get(lang, 0) for lang in languages] for r in top], float).reshape(len(top), len(languages))
        start = sum(map(len, rows))
        rows.append({r["item"]: start + i for i, r in enumerate(top)})
        logs.append(np.log((counted + SMOOTHING) / (total + SMOOTHING * max(1, len(top)))))
    return LanguageModel(languages, rows, np.concatenate(logs))


def identifier(model: LanguageModel):
    """A function from a text to (language, score)."""

    def make():
        tokens = Remembered(lambda token: tuple(row for w in LETTERS.findall(token.lower()) for row in model.cover(w)))

        def identify(text: str | None) -> tuple[str, float]:
            text = text or ""
            if not model.languages or not LETTERS.search(text):
                return UNKNOWN, 0.0
            rows = np.fromiter(chain.from_iterable(map(tokens.__getitem__, text.split())), np.int64)
            tokens.trim()
            total = model.logs[rows].sum(axis=0)
            best = int(total.argmax())
            return model.languages[best], float(1 / np.exp(total - total[best]).sum())

        return identify

    return make


def language_column(model: LanguageModel, text: Column | str) -> Column:
    """Struct (lang, score): the likeliest learned language and its posterior probability.

    Null texts and texts without a letter give ('und', 0), as does every text
    under a model without languages.
    """
    return per_text(identifier(model), RESULT, RESULT_ARROW)(text)
