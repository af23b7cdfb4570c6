"""Predict the language of texts from word and character n-gram frequencies.

A word seen in training scores the log of its relative frequency in each
language. Any other word backs off to its character n-grams, the longest
length of which at least one is known; their mean score stands for the word.
A text gets the language with the best mean over all of its words.

The tables hold every word and n-gram of a sample of at most `SAMPLE_DOCUMENTS`
labelled documents per language, which bounds the model however large the corpus
is. Predictions read whole texts.

A null text, or one without a letter, is `und` with score 0. Equal scores go
to the language first in order. Without labelled rows every text is `und`.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLE_DOCUMENTS = 2_000
LONGEST_GRAM = 4
UNDETERMINED = "und"

_WORD = r"\p{L}[\p{L}\p{M}]*"
_WORDS = regex.compile(_WORD).findall
_UNSEEN = -7.0 * np.log(10)
_SLICE = 1 << 20
_REMEMBERED_WORDS = 100_000


class LanguageModel:
    """Log frequencies per language of known words, and of n-grams with word ends marked by spaces.

    `words` and `grams` give a key's row in `table`, which has a column per language.
    """

    def __init__(self, languages: list[str], words: dict[str, int], grams: dict[str, int], table: np.ndarray) -> None:
        self.languages, self.words, self.grams, self.table = languages, words, grams, table
        self._rows: dict[str, int] = {}
        self._scores = np.zeros((_REMEMBERED_WORDS, len(languages)))

    def __reduce__(self):
        return LanguageModel, (self.languages, self.words, self.grams, self.table)

    def word_scores(self, word: str) -> np.ndarray:
        """Log score of a lower-case word in every language."""
        if word in self.words:
            return self.table[self.words[word]]
        padded, grams = f" {word} ", self.grams
        for n in range(min(LONGEST_GRAM, len(padded)), 0, -1):
            found = [grams[g] for i in range(len(padded) - n + 1) if (g := padded[i : i + n]) in grams]
            if found:
                return self.table.take(found, axis=0).sum(axis=0) / len(found)
        return np.full(len(self.languages), _UNSEEN)

    def _remember(self, words: list[str]) -> None:
        """Score new words; forget all earlier ones where they would not fit."""
        new = set(words).difference(self._rows)
        if len(self._rows) + len(new) > len(self._scores):
            self._rows.clear()
            new = set(words)
            if len(new) > len(self._scores):
                self._scores = np.zeros((2 * len(new), len(self.languages)))
        for word in new:
            row = self._rows[word] = len(self._rows)
            self._scores[row] = self.word_scores(word)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The best language of a whole text, and its share of the languages' mean word probabilities."""
        if text is None or not self.languages:
            return UNDETERMINED, 0.0
        total, count = np.zeros(len(self.languages)), 0
        for at in range(0, len(text), _SLICE):
            words = _WORDS(text[at : at + _SLICE].lower())
            if words:
                self._remember(words)
                total += self._scores.take([*map(self._rows.__getitem__, words)], axis=0).sum(axis=0)
                count += len(words)
        if not count:
            return UNDETERMINED, 0.0
        mean = total / count
        best = int(np.argmax(mean))
        return self.languages[best], float(1 / np.exp(mean - mean[best]).sum())


def _frequencies(counts: DataFrame) -> list[tuple[str, str, float]]:
    """Every key of each language with its log relative frequency."""
    share = F.log(F.col("n") / F.sum("n").over(Window.partitionBy("lang")))
    found = counts.select("lang", "key", share.alias("share")).toArrow()
    return list(zip(*(column.to_pylist() for column in found.columns)))


def _model(languages: list[str], words: list, grams: list) -> LanguageModel:
    column = {name: i for i, name in enumerate(languages)}
    tables: list[dict[str, int]] = [{}, {}]
    keys = [(rows, lang, key, share) for rows, entries in zip(tables, (words, grams)) for lang, key, share in entries]
    scores = np.full((len(keys), len(languages)), _UNSEEN)
    used = 0
    for rows, lang, key, share in keys:
        if key not in rows:
            rows[key] = used
            used += 1
        scores[rows[key], column[lang]] = max(share, _UNSEEN)
    return LanguageModel(languages, *tables, scores[:used])


def train(labelled: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> LanguageModel:
    """Learn from rows with `text` and `lang`; rows where either is null teach nothing."""
    usable = labelled.where("text is not null and lang is not null").select("text", "lang")
    sizes = {row["lang"]: row["count"] for row in usable.groupBy("lang").count().collect()}
    if not sizes:
        return _model([], [], [])
    share = F.lit(1.0)
    for lang, size in sizes.items():
        share = F.when(F.col("lang") == lang, min(1.0, sample_documents / size)).otherwise(share)
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / (1 << 20)
    words = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(_WORD), F.lit(0))).alias("key")
    counts = usable.where(draw < share).select("lang", words).groupBy("lang", "key").agg(F.count("*").alias("n")).persist()
    padded = F.concat(F.lit(" "), "key", F.lit(" "))
    pieces = [F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), F.length(padded) - (n - 1))), _piece(padded, n)) for n in range(1, LONGEST_GRAM + 1)]
    grams = (
        counts.select("lang", "n", F.explode(F.array_distinct(F.concat(*pieces))).alias("key"))
        .groupBy("lang", "key")
        .agg(F.sum("n").alias("n"))
    )
    languages = sorted(sizes)
    model = _model(languages, _frequencies(counts), _frequencies(grams.where("key != ' '")))
    counts.unpersist()
    return model


def _piece(padded: Column, n: int):
    return lambda at: F.substring(padded, at, F.lit(n))


def identify(documents: DataFrame, model: LanguageModel, names: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """The documents with the predicted language and its score (0 to 1); columns of these names are replaced."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("language string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([shared.value.predict(text) for text in texts], columns=["language", "score"])

    kept = [F.col(f"`{name}`") for name in documents.columns if name not in names]
    predicted = documents.select(F.struct(*kept).alias("document"), predict("text").alias("predicted"))
    return predicted.select("document.*", F.col("predicted.language").alias(names[0]), F.col("predicted.score").alias(names[1]))
