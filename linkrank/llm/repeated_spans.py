"""Remove word spans that repeat an earlier document.

The windows of ``WINDOW`` words are the edges of a de Bruijn graph, from their first
words to their last ones. An edge that several documents contain has a source: the
first of them, and its first place there. Repeated edges are joined with their
sources. A path of edges becomes one span as long as it does not branch: the place in
the source must move on with the place in the document. So a long span is confirmed
by the source at every word, not only where it begins.

Most edges occur once, so they are not all shuffled. Every window contains an
anchor, the shorter n-gram with the smallest hash in it. Equal windows have equal
anchors; only windows whose anchor occurs in other documents become edges. Exact
copies need no edges: they repeat their first copy from end to end.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.llm.joins import join_counted
from linkrank.llm.scratch import drop, save
from linkrank.llm.words import hashed_documents, ngrams

WINDOW = 13
ANCHOR = 6

_WORD_WITH_SPACE = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+")


def _anchors(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hashes of the anchor n-grams, place of the smallest in each window)."""
    hashes = ngrams(words, ANCHOR)
    inside = np.lib.stride_tricks.sliding_window_view(hashes, WINDOW - ANCHOR + 1)
    return hashes, inside.argmin(axis=1) + np.arange(len(inside))


def _shared_anchors(docs: DataFrame) -> DataFrame:
    """Per document, the anchors that it shares with another one."""

    def anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for words in hashed_documents(batch.column("text").to_pylist()):
                if len(words) >= WINDOW:
                    hashes, places = _anchors(words)
                    found.append(np.unique(hashes[np.unique(places)]))
                else:
                    found.append(words[:0])
            ids = np.repeat(np.arange(len(found)), [len(x) for x in found])
            anchors = np.concatenate(found).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(ids)), pa.array(anchors)], names=["doc_id", "anchor"])

    anchors = save(docs.select("doc_id", "text").mapInArrow(anchor, "doc_id long, anchor long"), "anchors")
    measures = [F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count("*").alias("n")]
    several = save(anchors.groupBy("anchor").agg(*measures).where("low < high").select("anchor", "n"), "several")
    shared = join_counted(anchors, several, "anchor")
    found = save(shared.groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors")), "shared-anchors")
    drop(anchors, several)
    return found


def _copies(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``source_id`` of each text that a smaller id has too."""
    texts = save(docs.select("doc_id", F.md5("text").alias("digest"), F.xxhash64("text").alias("hash")), "digests")
    first = texts.groupBy("digest", "hash").agg(F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last"))
    copied = texts.join(first.where("source_id < last"), ["digest", "hash"]).where("source_id < doc_id")
    return save(copied.select("doc_id", "source_id").distinct(), "copies")


def _edges(docs: DataFrame, copies: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` and ``edge`` of each window with a shared anchor, copies left out.

    ``new`` tells the first window of a document from later ones with the same words.
    """

    def edge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts, edges, new = [], [], []
            for words, shared in zip(hashed_documents(batch.column("text").to_pylist()), batch.column("anchors")):
                hashes, places = _anchors(words)
                wanted = np.isin(hashes.view(np.int64), shared.values.to_numpy(zero_copy_only=False))
                starts.append(np.flatnonzero(wanted[places]))
                edges.append(ngrams(words, WINDOW)[starts[-1]])
                new.append(np.zeros(len(edges[-1]), bool))
                new[-1][np.unique(edges[-1], return_index=True)[1]] = True
            ids = np.repeat(np.arange(len(starts)), [len(x) for x in starts])
            columns = [batch.column("doc_id").take(pa.array(ids)), pa.array(np.concatenate(starts).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(np.concatenate(edges).view(np.int64)), pa.array(np.concatenate(new))],
                names=["doc_id", "start", "edge", "new"],
            )

    found = docs.select("doc_id", "text").join(_shared_anchors(docs).join(copies, "doc_id", "left_anti"), "doc_id")
    return save(found.mapInArrow(edge, "doc_id long, start int, edge long, new boolean"), "edges")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Spans of words that stand in a document with a smaller id too.

    Columns: ``doc_id``, ``start`` and ``end`` (word numbers; null for the end of the
    text), and ``source_id`` and ``source_start``, where the source has these words.
    Spans of one document may overlap. Rows without an id neither have spans nor are
    sources.
    """
    copies = _copies(docs)
    edges = _edges(docs, copies)
    first_place = F.min_by("start", F.when(F.col("new"), F.col("doc_id")))
    measures = [F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last"), F.count("*").alias("n")]
    sources = edges.groupBy("edge").agg(*measures, first_place.alias("source_start")).where("source_id < last")
    sources = save(sources.drop("last"), "sources")
    repeated = join_counted(edges.drop("new"), sources, "edge").where("source_id < doc_id").drop("edge")
    order = Window.partitionBy("doc_id").orderBy("start")
    goes_on = F.lit(True)
    for name, step in (("start", 1), ("source_id", 0), ("source_start", 1)):
        goes_on &= F.lag(name).over(order) == F.col(name) - step
    heads = repeated.withColumn("head", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
    paths = heads.withColumn("path", F.sum("head").over(order)).groupBy("doc_id", "path")
    spans = paths.agg(
        F.min("start").alias("start"),
        (F.max("start") + WINDOW).cast("int").alias("end"),
        F.min("source_id").alias("source_id"),
        F.min("source_start").alias("source_start"),
    )
    whole = copies.select("doc_id", F.lit(0).alias("start"), F.lit(None).cast("int").alias("end"), "source_id")
    found = save(spans.drop("path").unionByName(whole.withColumn("source_start", F.lit(0))), "spans")
    drop(edges, sources, copies)
    return found


def _with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    repeats = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("repeats"))
    return docs.drop("repeats").join(repeats, "doc_id", "left")


def _kept(count: int, repeats: list[dict]) -> np.ndarray:
    keep = np.ones(count, bool)
    if count < WINDOW:
        return keep  # a copy of a text without a single window
    for span in repeats:
        keep[span["start"] : span["end"]] = False
    return keep


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated spans, and without the documents of which nothing is left.

    The words that stay keep the white space before them. Documents without
    repeats stay as they are, null and empty ones too. ``n_chars`` follows the
    text where it is a column. A column named ``repeats`` is not carried along.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, repeats in zip(batch.column("text"), batch.column("repeats")):
                text = text.as_py()
                if repeats.is_valid:
                    words = _WORD_WITH_SPACE.findall(text)
                    keep = _kept(len(words), repeats.as_py())
                    text = "".join(w for w, k in zip(words, keep.tolist()) if k).lstrip() if keep.any() else None
                texts.append(text)
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, "text", pa.array(texts, pa.string()))

    joined = _with_spans(docs, repeated_spans(docs))
    left = joined.mapInArrow(cut, joined.schema).where("repeats is null or text is not null")
    if "n_chars" in docs.columns:
        length = F.when(F.col("repeats").isNull(), F.col("n_chars")).otherwise(F.length("text"))
        left = left.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType))
    return left.select([c for c in docs.columns if c != "repeats"])


def deduplicated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats an earlier one, and a digest of what stays."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    fields = [("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_sha256", pa.string())]
    schema = pa.schema(fields)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, repeats in zip(*(batch.column(name) for name in ("doc_id", "text", "repeats"))):
                # bytes.split() parts at the six ASCII white-space characters.
                words = (text.as_py() or "").encode("utf-8").split()
                count, removed = len(words), 0
                if repeats.is_valid:
                    keep = _kept(count, repeats.as_py())
                    words = [w for w, k in zip(words, keep.tolist()) if k]
                    removed = count - len(words)
                rows.append((doc_id.as_py(), count, removed, hashlib.sha256(b" ".join(words)).hexdigest()))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    joined = _with_spans(docs, repeated_spans(docs)).select("doc_id", "text", "repeats")
    return joined.mapInArrow(digest, "doc_id long, n_words long, n_removed long, kept_sha256 string")
