"""Language identification with a string kernel.

Two texts are alike by how many letter n-grams of one to three letters they
share (a blended spectrum of presences, normalised by both texts' own numbers).
A bounded sample of texts serves as landmarks: the kernel against them stands
for the full kernel matrix (Nyström), and one ridge regression per language is
solved on it.  To score, each task compares batches of texts with all landmarks
in one matrix product.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from cohortlens.llm.columns import held_out, table

#: How many texts of each language are fitted and serve as landmarks.
TEXTS, LANDMARKS = 400, 40
#: With more languages than this, fewer texts of each are taken, so that their total stays the same.
LANGUAGES = 128
#: So many are drawn at least, or the draw could miss a language.
_FEWEST_TEXTS = 20
RIDGE = 1e-2
UNKNOWN = "und"

_CODES = 64
_GRAMS = _CODES**3 + _CODES**2 + _CODES
_BLOCK = 1 << 20


@lru_cache(maxsize=1)
def _letter_codes() -> np.ndarray:
    """For every code point: 0 unless it is a letter, 1 to 26 for a-z, else 27 to 63 by its number.

    Letters are lower-cased first.  Neighbours in an alphabet get different codes.
    """
    codes = np.zeros(0x110000, np.uint8)
    for point in range(0x110000):
        letter = chr(point)
        if letter.isalpha():
            low = ord(letter.lower()[0])
            codes[point] = low - 96 if 97 <= low <= 122 else 27 + low % 37
    return codes


def grams(text: str | None) -> np.ndarray:
    """Sorted numbers of the n-grams in the whole text; empty if it has no letter."""
    codes, seen, letters = _letter_codes(), np.zeros(_CODES**3, bool), False
    text = text or ""
    for at in range(0, len(text), _BLOCK):
        points = np.frombuffer(text[max(at - 2, 0) : at + _BLOCK].encode("utf-32-le"), np.uint32)
        c = np.concatenate(([0], codes[points], [0, 0])).astype(np.int32)
        letters = letters or bool(c.any())
        seen[(c[:-2] << 12) | (c[1:-1] << 6) | c[2:]] = True
    if not letters:
        return np.empty(0, np.int32)
    seen[0] = False
    three = np.flatnonzero(seen)
    two = np.unique(three >> 6)
    one = np.unique(three >> 12)
    return np.concatenate([three, _CODES**3 + two[two > 0], _CODES**3 + _CODES**2 + one[one > 0]]).astype(np.int32)


@dataclass
class LanguageModel:
    """Landmarks as presences of their own n-grams, and the weights of each language on them."""

    languages: list[str]
    column: np.ndarray | None = None  # n-gram number -> row of ``landmarks``, or -1
    landmarks: np.ndarray | None = None
    norms: np.ndarray | None = None
    weights: np.ndarray | None = None

    def kernel(self, sets: list[np.ndarray]) -> np.ndarray:
        """Normalised kernel of texts, as sets of n-grams, with all landmarks."""
        present = np.zeros((len(sets), len(self.landmarks)), np.float32)
        for row, own in zip(present, sets, strict=True):
            known = self.column[own]
            row[known[known >= 0]] = 1
        sizes = np.sqrt([max(len(s), 1) for s in sets])
        return (present @ self.landmarks) / sizes[:, None] / self.norms

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        if self.languages:
            for at in range(0, len(texts), 128):
                sets = [grams(t) for t in texts[at : at + 128]]
                values = self.kernel(sets) @ self.weights
                for i, (own, row) in enumerate(zip(sets, values, strict=True)):
                    if len(own):
                        best = int(row.argmax())
                        names[at + i], scores[at + i] = self.languages[best], min(max(float(row[best]), 0.0), 1.0)
        return names, scores


def _grams_of(texts: pa.Array) -> pa.Array:
    return pa.array([grams(t.as_py()) for t in texts], pa.list_(pa.int32()))


def fit_language(documents: DataFrame, texts: int = TEXTS, landmarks: int = LANDMARKS) -> LanguageModel:
    """Learn from texts with a language whose ids are not held out.

    About ``texts`` documents of each language (fewer, if there are very many
    languages) are used, chosen by a hash of the id, so their number doesn't
    grow with the table.  What reaches the driver
    are their n-gram numbers, whose count is bounded for texts of any length.
    """
    labelled = documents.select("doc_id", "text", "lang").where(
        ~held_out() & F.col("doc_id").isNotNull() & F.col("lang").isNotNull() & F.col("text").isNotNull()
    )
    counts = labelled.groupBy("lang").count().collect()
    if not counts:
        return LanguageModel([])
    if len(counts) > LANGUAGES:
        texts = min(texts, max(texts * LANGUAGES // len(counts), _FEWEST_TEXTS))
        landmarks = max(landmarks * LANGUAGES // len(counts), 1)
    share = F.element_at(F.create_map(*[F.lit(x) for r in counts for x in (r["lang"], min(1.0, texts / r["count"]))]), F.col("lang"))
    draw = F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(1 << 30)) / float(1 << 30)
    chosen = labelled.where(draw < share)
    rows = [
        (r["lang"], np.array(r["g"], np.int32))
        for r in chosen.select("lang", "doc_id", arrow_udf(_grams_of, "array<int>")("text").alias("g")).orderBy("lang", F.xxhash64("doc_id")).collect()
        if r["g"]
    ]
    by_language: dict[str, list[np.ndarray]] = {}
    for name, own in rows:
        by_language.setdefault(name, []).append(own)
    languages = sorted(by_language)
    if not languages:
        return LanguageModel([])
    marks = [g for name in languages for g in by_language[name][:landmarks]]
    column = np.full(_GRAMS, -1, np.int32)
    known = np.unique(np.concatenate(marks))
    column[known] = np.arange(len(known))
    presence = np.zeros((len(known), len(marks)), np.float32)
    for i, own in enumerate(marks):
        presence[column[own], i] = 1
    model = LanguageModel(languages, column, presence, np.sqrt([len(g) for g in marks]).astype(np.float32))

    among = model.kernel(marks).astype(np.float64)
    values, vectors = np.linalg.eigh((among + among.T) / 2)
    strong = values > 1e-6 * values.max()
    root = vectors[:, strong] / np.sqrt(values[strong])
    mapped = [model.kernel(by_language[name]).astype(np.float64) @ root for name in languages]
    # Each text weighs 1 / the texts of its language: rare languages count as much as frequent ones.
    among = sum(m.T @ m / len(m) for m in mapped)
    target = np.stack([m.mean(axis=0) for m in mapped], axis=1)
    solved = np.linalg.solve(among + RIDGE * np.eye(len(among)) / len(languages), target)
    model.weights = (root @ solved).astype(np.float32)
    return model


def predict_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of every row, from the whole text alone.

    A null text, one without letters, or a model without languages gives
    ``und`` and 0.
    """

    def predict(texts: pa.Array) -> pa.Array:
        names, scores = model.predict(texts.to_pylist())
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], names=["lang_pred", "score"])

    found = arrow_udf(predict, "lang_pred string, score double")
    return documents.select("doc_id", found(F.col("text")).alias("p")).select("doc_id", "p.*")


def language_report(spark, folder: str) -> DataFrame:
    """The predicted language of every document of the folder."""
    documents = table(spark, folder, "documents")
    found = predict_language(documents, fit_language(documents))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
