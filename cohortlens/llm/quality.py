"""Text quality scores from document statistics.

A Gaussian-kernel regression on a dozen statistics of each text, made linear by
random Fourier features: every partition adds up its share of the normal
equations, the driver solves the ridge system (its size depends on the number
of features alone), and an isotonic fit on rows that the regression did not see
turns its values into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from cohortlens.llm.columns import free_name, held_out, materialize, table

#: At most so many labelled documents are used to fit (the ones whose ids hash lowest).
LABELLED_ROWS = 40_000
FEATURES = 400
RIDGE = 1e-3
#: A document is kept if its score reaches this.
KEEP = 0.7

STATISTICS = (
    "log_words", "word_length", "upper", "digits", "marks", "common_marks", "other_bytes", "line_ends",
    "distinct_words", "repeated_words", "repeated_lines", "longest_word", "marked_words", "letters",
)
_WINDOW = 200


def statistics(text: bytes | None) -> list[float]:
    """The statistics of one whole text, in the order of STATISTICS; all 0 without words."""
    text = text or b""
    words = text.split()
    if not words:
        return [0.0] * len(STATISTICS)
    count = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    n, seen = len(words), len(text) - int(count[9:14].sum()) - int(count[32])
    upper, lower, digits, high = count[65:91].sum(), count[97:123].sum(), count[48:58].sum(), count[128:].sum()
    common = count[[33, 34, 39, 40, 41, 44, 45, 46, 58, 59, 63]].sum()
    lines = [x for x in text.split(b"\n") if x.strip()]
    # Over pieces of equal length, so that a long text isn't taken for a repetitive one.
    pieces = [words[i : i + _WINDOW] for i in range(0, n, _WINDOW)]
    distinct = sum(len(set(p)) for p in pieces) / n
    return [
        float(np.log1p(n)), seen / n, upper / seen, digits / seen, (seen - upper - lower - digits - high - common) / seen,
        common / seen, high / seen, count[10] / n, distinct,
        sum(map(bytes.__eq__, words, words[1:])) / n, 1 - len(set(lines)) / len(lines),
        float(np.log1p(max(map(len, words)))), count[33] / n, (upper + lower + high) / seen,
    ]


def _statistics_of(texts: pa.Array) -> pa.Array:
    rows = np.array([statistics(t.as_py()) for t in texts], np.float64).reshape(len(texts), len(STATISTICS))
    return pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1) * len(STATISTICS), pa.int32()), pa.array(rows.ravel()))


@dataclass
class QualityModel:
    """A fitted scorer; ``constant`` replaces it where the labels know fewer than two classes."""

    centre: np.ndarray | None = None
    scale: np.ndarray | None = None
    directions: np.ndarray | None = None
    phases: np.ndarray | None = None
    weights: np.ndarray | None = None
    knots: np.ndarray | None = None
    levels: np.ndarray | None = None
    constant: float | None = None

    def features(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.centre) / self.scale, -5, 5)
        return np.hstack([np.cos(z @ self.directions + self.phases) * np.sqrt(2 / len(self.phases)), np.ones((len(x), 1))])

    def raw(self, x: np.ndarray) -> np.ndarray:
        return self.features(x) @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        if self.constant is not None:
            return np.full(len(x), self.constant)
        return np.clip(np.interp(self.raw(x), self.knots, self.levels), 0, 1)


def _normal_equations(rows: DataFrame, model: QualityModel) -> tuple[np.ndarray, np.ndarray]:
    """Sums of products over all rows; each partition sends one matrix, and a bounded sample fills few of them."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for b in batches:
            f = model.features(np.array(b.column("x").to_pylist(), np.float64).reshape(-1, len(STATISTICS)))
            total = total + f.T @ np.hstack([f, b.column("y").to_numpy(zero_copy_only=False)[:, None]])
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    size = len(model.phases) + 1
    sums = sum(
        np.frombuffer(r.sums).reshape(size, size + 1) for r in rows.coalesce(16).mapInArrow(add_up, "sums binary").toLocalIterator()
    )
    return sums[:, :-1], sums[:, -1]


def fit_quality(documents: DataFrame, labels: DataFrame, most: int = LABELLED_ROWS) -> QualityModel:
    """Fit on labelled documents that are not held out.

    An id labelled both ways takes the majority, a tie counts as good; null
    labels are ignored.  Without any label every document scores 1, with one
    class only, that class.
    """
    chosen = (
        labels.where(~held_out() & F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id").agg((F.avg("quality") >= 0.5).cast("double").alias("y"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    )
    rows = materialize(
        documents.select("doc_id", F.col("text").cast("binary").alias("body")).join(F.broadcast(chosen), "doc_id")
        .select("y", (F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4)) == 0).alias("calibrates"), arrow_udf(_statistics_of, "array<double>")("body").alias("x")),
        "labelled-statistics",
    )
    classes = [r.y for r in rows.select("y").distinct().collect()]
    if len(classes) < 2:
        return QualityModel(constant=classes[0] if classes else 1.0)
    each = [F.col("x")[i] for i in range(len(STATISTICS))]
    moments = rows.agg(*[F.avg(c) for c in each], *[F.stddev_pop(c) for c in each]).first()
    d = len(STATISTICS)
    random = np.random.default_rng(11)
    model = QualityModel(
        centre=np.array(moments[:d]), scale=np.array([s or 1.0 for s in moments[d:]]),
        directions=random.normal(size=(d, FEATURES)) / np.sqrt(d), phases=random.uniform(0, 2 * np.pi, FEATURES),
    )
    to_fit, to_calibrate = rows.where("NOT calibrates"), rows.where("calibrates")
    if len(to_calibrate.select("y").distinct().head(2)) < 2 or len(to_fit.select("y").distinct().head(2)) < 2:
        to_fit = to_calibrate = rows  # too few labels to split
    a, b = _normal_equations(to_fit, model)
    model.weights = np.linalg.solve(a + RIDGE * max(1.0, a[-1, -1] / 1000) * np.eye(len(a)), b)

    def raw(x: pa.Array) -> pa.Array:
        return pa.array(model.raw(np.array(x.to_pylist(), np.float64).reshape(-1, d)))

    fitted = IsotonicRegression(featuresCol="value", labelCol="y").fit(to_calibrate.select("y", arrow_udf(raw, "double")("x").alias("value")))
    model.knots, model.levels = fitted.boundaries.toArray(), fitted.predictions.toArray()
    return model


def _score_udf(model: QualityModel):
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(np.array([statistics(t.as_py()) for t in texts], np.float64).reshape(-1, len(STATISTICS))))

    return arrow_udf(score, "double")


def score_quality(documents: DataFrame, model: QualityModel, into: str = "score") -> DataFrame:
    """All rows and columns with a score from 0 to 1 for the whole text; null counts as empty."""
    return documents.withColumn(into, _score_udf(model)(F.col("text").cast("binary")))


def keep_good(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that reach the score KEEP, with unchanged columns."""
    score = free_name(documents, "quality_score")
    return score_quality(documents, fit_quality(documents, labels), score).where(F.col(score) >= KEEP).select(*documents.columns)


def quality_report(spark, folder: str) -> DataFrame:
    """The quality score of every document of the folder."""
    documents = table(spark, folder, "documents")
    model = fit_quality(documents, table(spark, folder, "labels"))
    scored = score_quality(documents.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= KEEP).cast("int").alias("predicted"))
