"""Language identification in two steps: the language family, then the language.

A text becomes a histogram of hashed letter trigrams. Pairwise linear support
vector machines vote first on the language family and then, inside the chosen
family, on the language, so that closely related languages are told apart by
machines that saw nothing else.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.llm.tables import batch_texts, read_table

# Families by ISO 639-1 code; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en is nl no sv",
    "romance": "ca es fr gl it pt ro",
    "slavic": "be bg cs hr mk pl ru sk sl sr uk",
    "indic": "bn gu hi mr ne pa ur",
    "turkic": "az kk ky tr uz",
    "uralic": "et fi hu",
}
UNDETERMINED = "und"
BUCKETS = 4096
# Labelled rows used for training, per language and in expectation.
TRAINING_ROWS_PER_LANGUAGE = 1000
PREDICTION = "lang_pred string, score double"


def family_of(lang: str) -> str:
    base = lang.lower().split("-")[0]
    return next((name for name, members in FAMILIES.items() if base in members.split()), lang)


def letter_table() -> np.ndarray:
    """For each code point up to U+FFFF its lower-case letter, or a blank for anything else."""
    return np.array([ord(c.lower()[0]) if (c := chr(i)).isalpha() else 32 for i in range(0x10000)], np.uint32)


def trigram_histogram(text: str, letters: np.ndarray) -> np.ndarray | None:
    """Unit vector of the square roots of hashed trigram counts; None for a text without a letter.

    A trigram counts when its middle is a letter. Letters beyond U+FFFF are told
    apart by their code points.
    """
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    folded = letters[np.minimum(points, 0xFFFF)]
    if len(points) and points.max() > 0xFFFF:
        high = np.flatnonzero(points > 0xFFFF)
        folded[high] = [p if chr(p).isalpha() else 32 for p in points[high].tolist()]
    padded = np.concatenate(([32], folded, [32])).astype(np.uint32)
    middle = padded[1:-1]
    code = padded[:-2] * np.uint32(0x9E3779B1) + middle * np.uint32(0x85EBCA6B) + padded[2:] * np.uint32(0xC2B2AE35)
    code = (code ^ (code >> np.uint32(15)))[middle != 32] % np.uint32(BUCKETS)
    if not len(code):
        return None
    counts = np.sqrt(np.bincount(code, minlength=BUCKETS)).astype(np.float32)
    return counts / np.linalg.norm(counts)


def fit_separator(rows: np.ndarray, signs: np.ndarray, penalty: float = 1e-4, steps: int = 120) -> np.ndarray:
    """Weights (bias last) of a linear SVM with squared hinge loss, by accelerated gradient steps.

    The last column of ``rows`` is 1. Both classes weigh the same, however many
    rows they have; rows with sign 0 belong to neither.
    """
    share = np.where(signs > 0, 0.5 / max(1, (signs > 0).sum()), 0.5 / max(1, (signs < 0).sum())).astype(np.float32)
    share[signs == 0] = 0
    weights = ahead = np.zeros(rows.shape[1], np.float32)
    rate = 1 / (4.0 + penalty)  # rows have squared length 2, and the loss has curvature 2 a row
    for step in range(steps):
        slack = np.maximum(0, 1 - signs * (rows @ ahead))
        gradient = penalty * ahead - 2 * ((share * slack * signs) @ rows)
        new = ahead - rate * gradient
        ahead = new + step / (step + 3) * (new - weights)
        weights = new
    return weights.astype(np.float32)


@dataclass
class PairwiseVote:
    """One-versus-one machines over ``labels``; with a single label there is nothing to decide."""

    labels: list[str]
    weights: np.ndarray  # one row for each pair of labels, in the order of combinations()

    @classmethod
    def fit(cls, labels: np.ndarray, rows: np.ndarray, used: np.ndarray) -> PairwiseVote:
        """Fit on the ``used`` rows, without copying them."""
        names = sorted(set(labels[used].tolist()))
        weights = [fit_separator(rows, (used * (labels == a) - 1.0 * (used * (labels == b))).astype(np.float32))
                   for a, b in combinations(names, 2)]
        return cls(names, np.array(weights, np.float32).reshape(-1, rows.shape[1]))

    def decide(self, row: np.ndarray) -> tuple[str, float]:
        """The label with the highest mean pairwise probability, and that mean; ties go to the first."""
        if len(self.labels) == 1:
            return self.labels[0], 1.0
        first = 1 / (1 + np.exp(-4 * (self.weights[:, :-1] @ row + self.weights[:, -1]).astype(float)))
        votes = dict.fromkeys(self.labels, 0.0)
        for (a, b), p in zip(combinations(self.labels, 2), first.tolist()):
            votes[a] += p
            votes[b] += 1 - p
        best = max(self.labels, key=votes.__getitem__)
        return best, votes[best] / (len(self.labels) - 1)


@dataclass
class LanguageModel:
    """Machines over families, and for each family those over its languages."""

    families: PairwiseVote | None
    languages: dict[str, PairwiseVote]

    @classmethod
    def fit(cls, langs: list[str], rows: np.ndarray) -> LanguageModel:
        if not langs:
            return cls(None, {})
        names, groups = np.array(langs, object), np.array([family_of(x) for x in langs], object)
        return cls(PairwiseVote.fit(groups, rows, np.ones(len(rows), np.bool_)),
                   {g: PairwiseVote.fit(names, rows, groups == g) for g in sorted(set(groups.tolist()))})

    def predict(self, row: np.ndarray | None) -> tuple[str, float]:
        if row is None or self.families is None:
            return UNDETERMINED, 0.0
        family, sure = self.families.decide(row)
        lang, within = self.languages[family].decide(row)
        return lang, sure * within


def train_language_model(labelled: DataFrame, rows_per_language: int = TRAINING_ROWS_PER_LANGUAGE) -> LanguageModel:
    """Fit on a hash-chosen sample of ``labelled`` (doc_id, text, lang).

    Rows without a language or a letter teach nothing. About
    ``rows_per_language`` rows of each language are used, all if there are
    fewer; the driver receives one fixed-size histogram for each of them.
    """
    labelled = batch_texts(labelled).select("doc_id", "text", "lang").where("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel.fit([], np.zeros((0, BUCKETS + 1), np.float32))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, rows_per_language / n))])
    draw = F.pmod(F.xxhash64("doc_id", F.lit("language sample")), F.lit(1_000_000)) / 1_000_000
    chosen = labelled.where(draw < share[F.col("lang")])

    def histograms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        letters = letter_table()
        for batch in batches:
            found = [(lang, h.astype(np.float16).tobytes()) for lang, text in zip(batch["lang"], batch["text"])
                     if (h := trigram_histogram(text, letters)) is not None]
            yield pd.DataFrame(found, columns=["lang", "histogram"])

    sample = chosen.select("lang", "text").mapInPandas(histograms, "lang string, histogram binary").toArrow()
    sample = sample.sort_by([("lang", "ascending"), ("histogram", "ascending")])  # the same model however rows arrive
    rows = np.ones((len(sample), BUCKETS + 1), np.float32)
    for row, histogram in zip(rows, sample["histogram"]):
        row[:-1] = np.frombuffer(histogram.as_buffer(), np.float16)
    return LanguageModel.fit(sample["lang"].to_pylist(), rows)


def predicted_language(model: LanguageModel, text: str = "text") -> Column:
    """A struct (lang_pred, score) for each whole text.

    ``und`` with score 0 for a null, an empty text or one without letters, and
    for every text if the model has seen no labelled row.
    """
    @F.pandas_udf(PREDICTION)
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        letters = letter_table()
        for texts in batches:
            yield pd.DataFrame([model.predict(trigram_histogram(t, letters) if t else None) for t in texts],
                               columns=["lang_pred", "score"])

    return predict(F.col(text))


def held_out(doc_id: str, folds: int, fold: int = 1) -> Column:
    """True for documents whose crc32 of the id, as text, falls into the held-out fold."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == fold, F.lit(False))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document; a third of the documents teach nothing.

    Returns doc_id, held_out, lang_pred and score, one row for each input row.
    """
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out("doc_id", 3))
    model = train_language_model(docs.where(~F.col("held_out")))
    return (docs.select("doc_id", "held_out", predicted_language(model).alias("p"))
            .select("doc_id", "held_out", "p.lang_pred", "p.score"))


def keep_identified(docs: DataFrame) -> DataFrame:
    """The documents whose language can be told, with the columns they came with.

    Rejected are texts that are null or have no letter. A missing ``lang`` is
    filled with the prediction. Without a single labelled row nothing can be
    predicted, and every text with a letter stays.
    """
    model = train_language_model(docs)
    if model.families is None:
        return docs.where(F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    judged = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), predicted_language(model).alias("told"))
    row, language = F.col("row"), F.col("told.lang_pred")
    return judged.where(language != UNDETERMINED).select(
        *[(F.coalesce(row[c], language) if c == "lang" else row[c]).alias(c) for c in docs.columns])
