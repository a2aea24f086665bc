"""Quality scores from how well texts compress with dictionaries of good and of bad text.

A zstandard dictionary is trained on pieces of texts labelled good, another on pieces of texts
labelled bad. Every text is cut into pieces and compressed with both. What the good dictionary
saves over the bad one, per byte of text, is turned into a probability by a logistic curve fitted
to labelled texts that neither dictionary has seen.

Fitting uses a bounded sample of labelled rows; its labels are broadcast to find their texts.
Scoring is one pass over all texts without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketrecon.llm.words import documents, text_or_empty
from marketrecon.session import materialize

#: Labelled rows of each kind that fitting uses, about, and pieces of each kind for a dictionary.
SAMPLE_ROWS = 10_000
SAMPLE_PIECES = 8_000
PIECE_BYTES = 512
DICTIONARY_BYTES = 110 << 10
#: Scores from here on count as good.
GOOD_SCORE = 0.3
_LEVEL = 3
_HASHES = 1 << 30


def _share(key: Column, share: Column) -> Column:
    """Whether a row is in a reproducible sample of about this share of all keys."""
    return F.pmod(key, F.lit(_HASHES)) < share * _HASHES


def _dictionary(pieces: list[bytes]) -> bytes:
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces, level=_LEVEL).as_bytes()
    except zstandard.ZstdError:  # too few pieces to train on
        return b"".join(pieces)[:DICTIONARY_BYTES]


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries, and the logistic curve over their difference."""

    good: bytes
    bad: bytes
    slope: float = 0.0
    intercept: float = 0.0

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        found = []
        for content in (self.good, self.bad):
            dictionary = zstandard.ZstdCompressionDict(content)
            dictionary.precompute_compress(level=_LEVEL)
            found.append(zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=False, write_dict_id=False))
        return found

    def difference(self, text: str | None) -> float:
        """Bytes saved by the good dictionary over the bad one, per byte of text; 0 without text."""
        data = (text or "").encode("utf-8", "surrogatepass")
        pieces = [data[i : i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]
        good, bad = (sum(len(c.compress(p)) for p in pieces) for c in self._compressors)
        return (bad - good) / max(len(data), 1)

    def differences(self, text: str | Column) -> Column:
        model = QualityModel(self.good, self.bad)

        @F.pandas_udf("double")
        def measured(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for batch in batches:
                yield batch.map(model.difference).astype("float64")

        return measured(text_or_empty(text))

    def score(self, text: str | Column) -> Column:
        """Probability that a text is good, from 0 to 1."""
        return 1 / (1 + F.exp(-(self.differences(text) * self.slope + self.intercept)))


def logistic_curve(x: np.ndarray, good: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of the most likely curve; a slight pull to 0 keeps them finite."""
    scale = float(np.abs(x).max()) or 1.0
    rows = np.column_stack([x / scale, np.ones(len(x))])
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-rows @ beta))
        gradient = rows.T @ (weight * (good - p)) - 1e-3 * beta
        hessian = (rows * (weight * p * (1 - p))[:, None]).T @ rows + 1e-3 * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        beta += step / max(1.0, float(np.abs(step).max()) / 5)
        if np.abs(step).max() < 1e-9:
            break
    return float(beta[0]) / scale, float(beta[1])


def labelled_sample(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """About ``sample_rows`` labelled texts of each kind: ``text``, ``good`` and ``weight``.

    ``labels`` has ``doc_id`` and boolean ``good``; rows with a null in either are left out. The
    weight is the number of labelled rows that a row stands for.
    """
    usable = labels.where("doc_id is not null and good is not null").select("doc_id", "good")
    counts = usable.groupBy("good").agg((F.count(F.lit(1)) / sample_rows).alias("weight"))
    weighted = usable.join(F.broadcast(counts), "good").withColumn("weight", F.greatest("weight", F.lit(1.0)))
    chosen = weighted.where(_share(F.xxhash64("doc_id"), 1 / F.col("weight")))
    texts = docs.select("doc_id", text_or_empty("text").alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id").select("text", "good", "weight")


def train(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit a model to labelled texts; with labels of fewer than two kinds all scores are alike.

    Half of the sampled texts give the dictionaries and half the curve; equal texts are in the
    same half.
    """
    sample = materialize(labelled_sample(docs, labels), "quality-sample")
    key = F.xxhash64("text")
    seen = F.pmod(F.shiftright(key, 32), F.lit(2)) == 0
    n = F.ceil(F.octet_length("text") / PIECE_BYTES).cast("int")
    pieces = sample.where(seen & (n > 0)).select("good", F.col("text").cast("binary").alias("data"), key.alias("key"), n.alias("n"))
    totals = {r.good: r.n for r in pieces.groupBy("good").agg(F.sum("n").alias("n")).collect()}
    if len(totals) < 2:
        kinds = {r.good for r in sample.select("good").distinct().collect()}
        return QualityModel(b"", b"", intercept=0.0 if len(kinds) != 1 else 3.0 if kinds.pop() else -3.0)
    share = F.when(F.col("good"), F.lit(SAMPLE_PIECES / totals[True])).otherwise(F.lit(SAMPLE_PIECES / totals[False]))
    places = F.filter(F.sequence(F.lit(0), F.col("n") - 1), lambda i: _share(F.xxhash64("key", i), share))
    taken = (
        pieces.select("good", "data", F.explode(places).alias("at"))
        .select("good", F.substring("data", F.col("at") * PIECE_BYTES + 1, F.lit(PIECE_BYTES)).alias("piece"))
        .orderBy("piece")
        .collect()
    )
    model = QualityModel(*[_dictionary([bytes(r.piece) for r in taken if r.good == kind]) for kind in (True, False)])
    rest = sample.where(~seen).select(model.differences("text").alias("x"), "good", "weight").toPandas()
    x, good, weight = (rest[c].to_numpy(float) for c in ("x", "good", "weight"))
    slope, intercept = logistic_curve(x, good, weight) if len(x) else (0.0, 0.0)
    return QualityModel(model.good, model.bad, slope, intercept)


def held_out(key: str = "doc_id") -> Column:
    """One row in five, by its id, whose label is only for measuring; a null id is not among them."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 5 == 0, F.lit(False))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its quality score, from labels of the documents that are not held out."""
    docs = documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out())
    model = train(docs, labels.select("doc_id", (F.col("quality") == 1).alias("good")))
    scored = docs.select("doc_id", held_out().alias("held_out"), model.score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))
