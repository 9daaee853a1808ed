"""Quality rules for documents, and verdicts on the hosts they come from.

A document fails for itself when it is short or repeats itself. Failures are
also counted by host: a host where nearly everything fails a rule is rejected
whole. Hosts with few documents say little, so their failure rates are shrunk
towards the rate of all hosts by a beta prior fitted to the hosts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.columns import with_room_for
from linkrank.llm.scratch import save
from linkrank.llm.words import WHITE_SPACE, hashed_documents, ngrams

SYMBOLS = "#*$%&|<>"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

#: Rules over a document's measures. The first two also reject the document itself.
BASE_RULES = {
    "short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
}
HOST_RULES = BASE_RULES | {
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "n_dup_lines > 10 and 10 * n_dup_lines > n_words",
}


def repeated_words(words: np.ndarray, n: int = 3) -> int:
    """Words inside ``n``-word windows that occur twice or more."""
    windows = ngrams(words, n)
    _, place, counts = np.unique(windows, return_inverse=True, return_counts=True)
    if len(counts) == len(windows):
        return 0
    covered = np.zeros(len(words), bool)
    starts = np.flatnonzero(counts[place] > 1)
    for i in range(n):
        covered[starts + i] = True
    return int(np.count_nonzero(covered))


def _repeated_lines(text: str) -> int:
    seen: set[str] = set()
    repeats = 0
    spaces = WHITE_SPACE.decode()
    for line in text.split("\n"):
        if line.strip(spaces):
            repeats += line in seen
            seen.add(line)
    return repeats


def measure(docs: DataFrame) -> DataFrame:
    """Add a struct column ``measures`` with the counts named in ``MEASURES``.

    Null and empty texts measure 0 throughout. A column named ``measures`` is
    replaced; all others are kept.
    """
    docs = docs.drop("measures")
    counts = pa.struct([(name, pa.int64()) for name in MEASURES])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text or "" for text in batch.column("text").to_pylist()]
            rows = []
            for text, words in zip(texts, hashed_documents(texts)):
                spaces = sum(text.count(c) for c in WHITE_SPACE.decode())
                symbols = sum(text.count(c) for c in SYMBOLS)
                found = [len(words), len(text) - spaces, symbols, _repeated_lines(text), repeated_words(words)]
                rows.append(dict(zip(MEASURES, found)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(rows, counts)], names=[*batch.schema.names, "measures"]
            )

    fields = ", ".join(f"{name}: bigint" for name in MEASURES)
    schema = docs.withColumn("measures", F.lit(None).cast(f"struct<{fields}>")).schema
    return docs.mapInArrow(count, schema)


def _rule(condition: str) -> Column:
    for name in MEASURES:
        condition = condition.replace(name, f"measures.{name}")
    return F.expr(condition)


def failed_base() -> Column:
    """Whether a measured document fails for itself."""
    short, repetitive = (_rule(condition) for condition in BASE_RULES.values())
    return short | repetitive


def rejected_hosts(measured: DataFrame, host: str, max_rate: float) -> DataFrame:
    """The hosts whose shrunk failure rate is above ``max_rate`` for any rule.

    The prior's mean is the mean rate of the hosts, and its weight follows from
    how much the rates differ beyond what chance explains. A null host is a host
    of its own.
    """
    failures = [F.count_if(_rule(condition)).alias(name) for name, condition in HOST_RULES.items()]
    hosts = save(measured.groupBy(F.col(host).alias("host")).agg(F.count("*").alias("docs"), *failures), "hosts")
    moments = []
    for name in HOST_RULES:
        rate = F.col(name) / F.col("docs")
        moments += [F.avg(rate).alias(f"{name}_mean"), F.var_pop(rate).alias(f"{name}_var")]
    found = hosts.agg(F.avg(1 / F.col("docs")).alias("noise"), *moments).first()
    verdict = F.lit(False)
    for name in HOST_RULES:
        mean = found[f"{name}_mean"] or 0.0
        chance = mean * (1 - mean)
        spread = max((found[f"{name}_var"] or 0.0) - chance * (found["noise"] or 0.0), 1e-6)
        weight = max(chance / spread - 1, 1.0)
        shrunk = (F.col(name) + F.lit(mean * weight)) / (F.col("docs") + F.lit(weight))
        verdict = verdict | (shrunk > F.lit(max_rate))
    return hosts.where(verdict).select("host")


def judge(measured: DataFrame, host: str = "source", max_rate: float = 0.9) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to a saved table of measured documents."""
    rejected = rejected_hosts(measured, host, max_rate).select(F.col("host").alias("bad_host"), F.lit(True).alias("bad"))
    return (
        measured.drop("base_failed", "kept", "bad_host", "bad")
        .join(rejected, F.col(host).eqNullSafe(F.col("bad_host")), "left")
        .withColumn("base_failed", failed_base())
        .withColumn("kept", ~F.col("base_failed") & F.col("bad").isNull())
        .drop("bad_host", "bad")
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass their own rules and come from accepted hosts.

    All columns stay as they are, whatever their names. Null and empty texts are
    short, so they go. Repeated rows are judged each; an empty table stays empty.
    """
    own = ("measures", "base_failed", "kept", "bad_host", "bad")
    judged = with_room_for(own, docs, lambda given: judge(save(measure(given), "measured")).where("kept").drop(*own))
    return judged.select(docs.columns)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document, with its source as the host."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "source", "text")
    judged = judge(save(measure(docs).drop("text"), "measured"))
    return judged.select("doc_id", *[F.col(f"measures.{m}").alias(m) for m in MEASURES], "base_failed", "kept", "source")
