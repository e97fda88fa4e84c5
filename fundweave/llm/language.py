"""Languages of texts, as mixtures of languages learned from labelled documents.

Each learned language is a distribution over byte trigrams.  A text's trigrams are seen as
drawn from a mixture of languages, whose shares expectation-maximisation estimates.  A
language stays in the mixture only if it raises the likelihood by more than a penalty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Trigrams are hashed into this many buckets, which bounds the size of the model.
BUCKETS = 1 << 15
UNKNOWN = "und"
#: ASCII characters that aren't letters all count as blanks.
LETTERS_ONLY = bytes(b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def trigram_buckets(text: str) -> np.ndarray:
    """The hashed trigrams of the lower-cased UTF-8 text; those of blanks only are left out."""
    data = np.frombuffer(b"  " + text.lower().encode("utf-8", "replace").translate(LETTERS_ONLY) + b" ",
                         np.uint8).astype(np.uint32)
    grams = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:]
    grams = grams[(data[1:-1] != 32) | (data[2:] != 32)]
    return (grams * np.uint32(0x9E3779B1)) >> np.uint32(17)


@dataclass(frozen=True)
class LanguageModel:
    """Trigram probabilities of each language, one row per name."""

    names: tuple[str, ...]
    chances: np.ndarray

    @cached_property
    def usual(self) -> np.ndarray:
        """The log-likelihood per trigram that texts of each language have on average."""
        return (self.chances * np.log(self.chances)).sum(axis=1)

    def mixture(self, counts: np.ndarray, chances: np.ndarray, rounds: int) -> tuple[np.ndarray, float]:
        """Shares of the languages in ``chances`` and the log-likelihood of the counts."""
        shares = np.full(len(chances), 1 / len(chances))
        total = counts.sum()
        for _ in range(rounds):
            likely = shares @ chances
            new = shares * (chances @ (counts / likely)) / total
            done = np.abs(new - shares).max() < 1e-3
            shares = new
            if done:
                break
        return shares, float(counts @ np.log(shares @ chances))

    def predict(self, text: str | None, penalty: float, rounds: int = 30) -> tuple[str, float]:
        """The main language and its share of the text; unknown and 0 without a letter.

        ``penalty`` is what a further language must add to the log-likelihood, in units of
        the logarithm of the number of trigrams.  Ties go to the name that sorts first.
        """
        return self.explain(text, penalty, rounds)[:2]

    def explain(self, text: str | None, penalty: float, rounds: int = 30) -> tuple[str, float, float | None]:
        """As ``predict``, and how well the mixture fits by its log-likelihood per trigram: 1 if that
        is as usual for its languages, 0 if it is that of trigrams never learned."""
        if not self.names or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, None
        grams = trigram_buckets(text)
        if not len(grams):
            return UNKNOWN, 0.0, None
        buckets, counts = np.unique(grams, return_counts=True)
        chances, counts = self.chances[:, buckets], counts.astype(np.float64)
        alone = np.log(chances) @ counts
        shares, _ = self.mixture(counts, chances, rounds)
        order = np.lexsort((np.arange(len(shares)), -shares))
        chosen, best = np.array([int(np.argmax(alone))]), float(alone.max())
        shares_of = np.ones(1)
        cost = penalty * np.log(counts.sum() + 1)
        for size in range(2, len(order) + 1):
            if shares[order[size - 1]] < 0.01:
                break
            trial = np.sort(order[:size])
            trial_shares, likelihood = self.mixture(counts, chances[trial], rounds)
            if likelihood - cost * (size - 1) <= best:
                break
            chosen, best, shares_of = trial, likelihood - cost * (size - 1), trial_shares
        main = int(np.argmax(shares_of))
        likelihood = best + cost * (len(chosen) - 1)
        usual = float(shares_of @ self.usual[chosen])
        strange = float(shares_of @ np.log(self.chances[chosen].min(axis=1)))
        fit = (likelihood / counts.sum() - strange) / (usual - strange) if usual > strange else 1.0
        return self.names[chosen[main]], min(1.0, float(shares_of[main])), fit


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Count the trigrams of every labelled text and return the smoothed distributions.

    Rows with a NULL text or label are skipped.  Counts are summed in Spark; the driver gets
    at most ``BUCKETS`` numbers per language.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                grams = trigram_buckets(text)
                if lang not in totals:
                    totals[lang] = np.zeros(BUCKETS, np.int64)
                if len(grams) > BUCKETS // 8:
                    totals[lang] += np.bincount(grams, minlength=BUCKETS)
                else:
                    np.add.at(totals[lang], grams, 1)
        for lang, counts in totals.items():
            buckets = np.flatnonzero(counts)
            yield pa.record_batch([pa.array([lang] * len(buckets), pa.string()),
                                   pa.array(buckets.astype(np.int32)), pa.array(counts[buckets])],
                                  names=["lang", "bucket", "n"])

    pairs = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    counted = (pairs.mapInArrow(count, "lang string, bucket int, n long")
               .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    names = tuple(sorted(counted["lang"].unique()))
    chances = np.full((len(names), BUCKETS), 0.5)
    for row, name in enumerate(names):
        own = counted[counted["lang"] == name]
        chances[row, own["bucket"].to_numpy()] += own["n"].to_numpy()
    return LanguageModel(names, chances / chances.sum(axis=1, keepdims=True))


def detect_language(column: Column | str, model: LanguageModel, penalty: float = 2.0) -> Column:
    """A struct column (lang, score, fit): a text's main language, that language's share of it, and
    how well the text fits the learned languages at all (see ``LanguageModel.explain``)."""
    shared = model

    @F.arrow_udf("struct<lang:string,score:double,fit:double>")
    def detect(texts: pa.Array) -> pa.Array:
        found = [shared.explain(text, penalty) for text in texts.to_pylist()]
        langs, scores, fits = zip(*found) if found else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64()),
                                           pa.array(fits, pa.float64())], names=["lang", "score", "fit"])

    return detect(column)
