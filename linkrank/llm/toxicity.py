"""A toxicity classifier on character n-grams with naive Bayes scaling.

Every labelled text counts towards the log-ratio of how often an n-gram occurs in
toxic and in other texts. The n-grams whose ratio is beyond chance become the
features: present or absent, scaled by their log-ratio. A logistic regression over
them, fitted on a bounded sample of the labelled texts, gives the score.

N-grams are first counted in hash buckets, which bounds memory. Those in the most
telling buckets are then counted one by one, and known by their 64-bit hashes from
there on: a long text fills many buckets, and must not seem to hold a feature
because another n-gram shares its bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.joins import narrow_side
from linkrank.llm.scratch import save
from linkrank.llm.words import CHUNK_BYTES, powers

#: Lengths of the n-grams in bytes of UTF-8, and buckets they are first counted in.
LENGTHS = (6, 8)
BUCKET_BITS = 20
BUCKETS = 1 << BUCKET_BITS
#: Buckets looked into, features kept, and labelled texts of each class in the fit.
MOST_BUCKETS = 16_384
MOST_FEATURES = 4096
SAMPLE_PER_CLASS = 10_000
#: Standard errors by which a feature's rates must differ; steps and penalty of the fit.
MIN_EVIDENCE = 3.0
STEPS = 1000
RIDGE = 1e-4

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_LOWER[list(b"\t\n\x0b\x0c\r")] = 32
_LETTERS = np.random.default_rng(5).integers(0, 2**64, 256, dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C13)


def _hashes(text: str | None) -> Iterator[np.ndarray]:
    """64-bit hashes of the n-grams of a text, a stretch at a time; the text's ends count as spaces."""
    data = (text or "").encode("utf-8", "surrogatepass")
    codes = _LOWER[np.frombuffer(b" " + data + b" ", np.uint8)]
    for start in range(0, len(codes), CHUNK_BYTES):
        part = codes[start : start + CHUNK_BYTES + max(LENGTHS) - 1]
        up, down = powers(len(part))
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_LETTERS[part] * up, out=total[1:])
        for length in LENGTHS:
            count = min(len(part) - length + 1, CHUNK_BYTES)
            if count > 0:
                grams = (total[length : length + count] - total[:count]) * down[:count] + np.uint64(length)
                grams ^= grams >> np.uint64(32)
                yield grams * _STEP


def _bucket(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def _buckets(text: str | None) -> np.ndarray:
    """The distinct buckets of a text."""
    return np.unique(np.concatenate([np.empty(0, np.int64), *map(_bucket, _hashes(text))]))


def _grams(text: str | None, wanted: np.ndarray) -> np.ndarray:
    """The distinct n-grams of a text in the buckets marked in ``wanted``."""
    return np.unique(np.concatenate([np.empty(0, np.uint64), *(g[wanted[_bucket(g)]] for g in _hashes(text))]))


def _marked(buckets: np.ndarray) -> np.ndarray:
    wanted = np.zeros(BUCKETS, bool)
    wanted[buckets] = True
    return wanted


def features(text: str | None, known: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Places in ``known``, sorted hashes in the ``wanted`` buckets, of the n-grams a text has."""
    grams = _grams(text, wanted)
    places = np.searchsorted(known, grams)
    return places[known.take(places, mode="clip") == grams]


@dataclass
class Model:
    """The features' hashes, sorted, their buckets, a weight for each, and a bias."""

    known: np.ndarray
    wanted: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        """Chance from 0 to 1 that a text is toxic."""
        return float(1 / (1 + np.exp(-self.weights[features(text, self.known, self.wanted)].sum() - self.bias)))


def _evidence(toxic, clean, texts: list[float]):
    """Squared standard errors between the shares of toxic and of other texts with an n-gram.

    ``toxic`` and ``clean`` count the texts with it, as arrays or as columns.
    """
    apart = (toxic + 1) / (texts[0] + 2) - (clean + 1) / (texts[1] + 2)
    pooled = (toxic + clean + 1) / (sum(texts) + 2)
    return apart * apart / (pooled * (1 - pooled) * (1 / (texts[0] + 1) + 1 / (texts[1] + 1)))


def telling_buckets(labelled: DataFrame) -> tuple[np.ndarray, list[float]]:
    """The buckets with the strongest evidence over all of ``text`` and ``toxic``, and the texts of each class."""
    schema = pa.schema([("bucket", pa.int64()), ("toxic", pa.int64()), ("clean", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, BUCKETS + 1), np.int64)
        for batch in batches:
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                row = totals[0 if toxic else 1]
                row[_buckets(text)] += 1
                row[BUCKETS] += 1  # the number of texts
        seen = np.flatnonzero(totals.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (seen, *totals[:, seen])], schema=schema)

    partial = labelled.select("text", "toxic").mapInArrow(count, "bucket long, toxic long, clean long")
    # One row per bucket at most.
    found = partial.groupBy("bucket").agg(F.sum("toxic"), F.sum("clean")).toArrow()
    counts = np.zeros((2, BUCKETS + 1))
    counts[:, found.column(0).to_numpy()] = [found.column(1).to_numpy(), found.column(2).to_numpy()]
    texts = counts[:, BUCKETS].tolist()
    evidence = _evidence(*counts[:, :BUCKETS], texts)
    best = np.argsort(-evidence, kind="stable")[:MOST_BUCKETS]
    return best[evidence[best] > MIN_EVIDENCE**2], texts


def log_ratios(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """(hash, log-ratio) of the n-grams with the strongest evidence, by hash."""
    buckets, texts = telling_buckets(labelled)
    wanted = _marked(buckets)
    schema = pa.schema([("gram", pa.int64()), ("toxic", pa.int64()), ("clean", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_grams(text, wanted) for text in batch.column("text").to_pylist()]
            toxic = np.repeat(batch.column("toxic").to_numpy() != 0, [len(x) for x in found])
            grams, place = np.unique(np.concatenate([np.empty(0, np.uint64), *found]), return_inverse=True)
            counts = [np.bincount(place[of], minlength=len(grams)) for of in (toxic, ~toxic)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (grams.view(np.int64), *counts)], schema=schema)

    partial = labelled.select("text", "toxic").mapInArrow(count, "gram long, toxic long, clean long")
    evidence = _evidence(F.col("toxic"), F.col("clean"), texts)
    counted = partial.groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    strong = counted.withColumn("evidence", evidence).where(F.col("evidence") > MIN_EVIDENCE**2)
    best = strong.orderBy(F.desc("evidence"), "gram").limit(MOST_FEATURES).toArrow()
    grams, toxic, clean = (best.column(i).to_numpy() for i in range(3))
    order = np.argsort(grams.view(np.uint64))
    ratios = np.log((toxic + 1) / (texts[0] + 2)) - np.log((clean + 1) / (texts[1] + 2))
    return grams.view(np.uint64)[order], ratios[order]


def _fit(rows: list[np.ndarray], toxic: np.ndarray, scale: np.ndarray) -> tuple[np.ndarray, float]:
    """Logistic regression with a small ridge penalty, by accelerated gradient steps."""
    columns = np.concatenate([*rows, np.empty(0, np.int64)])
    owner = np.repeat(np.arange(len(rows)), [len(x) for x in rows])
    values = scale[columns]
    # Both classes weigh the same, however rare toxic texts are.
    share = np.where(toxic == 1, 0.5 / max(toxic.sum(), 1), 0.5 / max((1 - toxic).sum(), 1))
    rate = 4 / (1 + np.bincount(owner, values**2, len(rows)).max(initial=0))
    now = ahead = np.zeros(len(scale) + 1)  # the bias comes last
    for step in range(STEPS):
        margin = np.bincount(owner, values * ahead[columns], len(rows)) + ahead[-1]
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - toxic) * share
        slope = np.append(np.bincount(columns, values * error[owner], len(scale)), error.sum())
        before, now = now, ahead - rate * (slope + RIDGE * ahead)
        ahead = now + step / (step + 3) * (now - before)
    return now[:-1], float(now[-1])


def train(labelled: DataFrame, seed: int = 17) -> Model:
    """Fit on a saved table of ``doc_id``, ``text`` and ``toxic`` (0 or 1, never null).

    Without texts of both classes there is no evidence, and all texts score alike.
    """
    known, ratios = log_ratios(labelled)
    wanted = _marked(_bucket(known))

    counts = {row[0]: row[1] for row in labelled.groupBy("toxic").count().collect()}
    chance = F.lit(1.0)
    for label, count in counts.items():
        chance = F.when(F.col("toxic") == label, SAMPLE_PER_CLASS / count).otherwise(chance)
    uniform = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) / F.lit(float(1 << 53))
    schema = pa.schema([("toxic", pa.int32()), ("found", pa.list_(pa.int32()))])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(t, known, wanted).astype(np.int32) for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(1).cast(pa.int32()), pa.array(found, schema.field(1).type)], schema=schema)

    sample = labelled.where(uniform < chance).select("text", "toxic").mapInArrow(describe, "toxic int, found array<int>")
    rows = sample.toArrow()
    labels = rows.column("toxic").to_numpy()
    fitted, bias = _fit([np.array(x, np.int64) for x in rows.column("found").to_pylist()], labels, ratios)
    return Model(known, wanted, fitted * ratios, bias)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Replace ``text`` by its ``score``; null and empty texts have the score of no evidence."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 1 MB, whatever the corpus

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            scores = pa.array([shared.value.score(text) for text in batch.column(at).to_pylist()], pa.float64())
            rest = [name for name in batch.schema.names if name != "text"]
            yield pa.RecordBatch.from_arrays([*map(batch.column, rest), scores], names=[*rest, "score"])

    docs = docs.drop("score")
    return docs.mapInArrow(rate, docs.drop("text").withColumn("score", F.lit(None).cast("double")).schema)


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is never learnt from: about one in three."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; labels of held-out documents take no part."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where("toxic is not null").select("doc_id", "toxic")
    labelled = docs.join(narrow_side(labels.where(~held_out(F.col("doc_id")))), "doc_id")
    model = train(save(labelled, "labelled"))
    return score(docs, model).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
    )
