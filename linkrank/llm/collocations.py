"""Find phrases whose words belong together, from counts over all texts.

A phrase cannot be frequent unless its parts are, so the texts are counted once for each
length, and a phrase only if both its first and its last words, one fewer, are frequent. Each
task counts in a :class:`~linkrank.llm.phrase_trie.PhraseTrie`, and Spark adds up its runs.
Between the passes goes a sieve of fixed size. It may let a rare phrase through, which is then
counted in vain, but never stops a frequent one.

Words and phrases are 64-bit hashes, words of different languages apart. A phrase is the id of
all its words but the last, and the last word, so long ones take no more room. Only the words
of the result are looked up in the texts, at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.llm.phrase_trie import PhraseTrie, Run, phrase_hash
from linkrank.llm.scratch import save
from linkrank.llm.words import CHUNK_BYTES, mix, powers

UNKNOWN_LANGUAGE = "und"
#: Characters that end a piece of text; no phrase reaches over them.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
BLANKS = b" \t"
#: Bits of the sieve: 8 MB a task.
SIEVE_BITS = 26

_ENDS = np.zeros(256, dtype=bool)
_ENDS[list(PIECE_ENDS)] = True
_IN_WORD = ~_ENDS
_IN_WORD[list(BLANKS)] = False
_LETTERS = np.random.default_rng(20240517).integers(0, 2**64, 256, dtype=np.uint64)
_LETTERS[ord("A") : ord("Z") + 1] = _LETTERS[ord("a") : ord("z") + 1]


def _slices(data: bytes) -> Iterator[bytes]:
    """Cut a very long text between pieces, so that a task's memory stays bounded."""
    while len(data) > CHUNK_BYTES:
        at = max(data.rfind(bytes([end]), 0, CHUNK_BYTES) for end in PIECE_ENDS)
        if at < 0:
            later = [x for end in PIECE_ENDS if (x := data.find(bytes([end]), CHUNK_BYTES)) >= 0]
            at = min(later, default=len(data))
        yield data[:at]
        data = data[at + 1 :]
    yield data


class _Words:
    """The words of some texts in order: ``ids``, and whether the next one is in the same ``piece``."""

    def __init__(self, texts: list[bytes], languages: list[np.uint64]) -> None:
        self.joined = b"\n".join(texts)
        data = np.frombuffer(self.joined, dtype=np.uint8)
        inside = np.zeros(len(data) + 2, dtype=np.int8)
        inside[1:-1] = _IN_WORD[data]
        edges = np.flatnonzero(np.diff(inside))
        self.starts, self.ends = edges[::2], edges[1::2]
        up, down = powers(len(data) + 1)
        total = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_LETTERS[data] * up[:-1], out=total[1:])
        letters = (total[self.ends] - total[self.starts]) * down[self.starts]
        first = np.cumsum([0] + [len(t) + 1 for t in texts[:-1]])
        self.languages = np.array(languages, dtype=np.uint64)[np.searchsorted(first, self.starts, side="right") - 1]
        self.ids = mix(mix(letters + (self.ends - self.starts).astype(np.uint64)) ^ self.languages)
        piece = np.cumsum(_ENDS[data])[self.starts]
        self.together = piece[1:] == piece[:-1]


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[_Words]:
    """Words of about ``CHUNK_BYTES`` of text at a time, from batches of language id and text."""
    texts, languages, size = [], [], 0
    for batch in batches:
        for language, text in zip(batch.column(0).to_numpy().view(np.uint64), batch.column(1)):
            for part in _slices((text.as_py() or "").encode("utf-8", "surrogatepass")):
                if texts and size + len(part) > CHUNK_BYTES:
                    yield _Words(texts, languages)
                    texts, languages, size = [], [], 0
                texts.append(part)
                languages.append(language)
                size += len(part) + 1
    if texts:
        yield _Words(texts, languages)


def _passes(sieve: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slot = hashes & np.uint64((1 << SIEVE_BITS) - 1)
    return (sieve[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63))) & np.uint64(1) == 1


def _phrase_id(prefix: pa.Array, word: pa.Array) -> pa.Array:
    return pa.array(phrase_hash(np.column_stack([c.to_numpy().view(np.uint64) for c in (prefix, word)])).view(np.int64))


def _sieve(phrases: DataFrame) -> np.ndarray:
    """One bit set for each phrase ``id``; at most ``2 ** SIEVE_BITS`` bits reach the driver."""
    slot = F.col("id").bitwiseAND(F.lit((1 << SIEVE_BITS) - 1))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(F.lit(63)).cast("int"))
    cells = phrases.groupBy(F.shiftright(slot, 6).alias("cell")).agg(F.bit_or(bit).alias("bits")).toArrow()
    out = np.zeros(1 << (SIEVE_BITS - 6), dtype=np.uint64)
    out[cells.column("cell").to_numpy()] = cells.column("bits").to_numpy().view(np.uint64)
    return out


def _at(words: _Words, length: int, sieve: np.ndarray | None) -> np.ndarray:
    """Prefix and last word of every phrase of ``length`` words that may be frequent.

    The prefix of a single word is its language.
    """
    if sieve is None:
        return np.column_stack([words.languages, words.ids])
    prefix, whole = words.ids, np.ones(len(words.ids), dtype=bool)
    for size in range(1, length - 1):
        prefix = phrase_hash(np.column_stack([prefix[:-1], words.ids[size:]]))
        whole = whole[:-1] & words.together[size - 1 :]
    common = whole & _passes(sieve, prefix)
    start = np.flatnonzero(common[:-1] & common[1:] & words.together[length - 2 :])
    return np.column_stack([prefix[start], words.ids[start + length - 1]])


def _counter(length: int, sieve: np.ndarray | None):
    """Count the phrases of ``length`` words in a task."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PhraseTrie()
        for words in _read(batches):
            if len(words.ids) >= length:
                yield from map(_batch, trie.add(_at(words, length, sieve)))
        yield from map(_batch, trie.rest())

    return count


def _batch(run: Run) -> pa.RecordBatch:
    prefix, word = (np.ascontiguousarray(c).view(np.int64) for c in run[0].T)
    return pa.RecordBatch.from_pydict({"prefix": prefix, "word": word, "n": run[1]})


def phrase_counts(docs: DataFrame, least: int, longest: int) -> tuple[DataFrame, DataFrame]:
    """Exact counts over all texts of ``docs`` (``language``: a long, ``text``).

    Returns the phrases of up to ``longest`` words that occur ``least`` times or more
    (``language``, ``words``: an array of ids, ``f``) and the number of words in each
    language (``language``, ``n``).
    """
    levels, sieve, totals = [], None, None
    for length in range(1, longest + 1):
        runs = docs.select("language", "text").mapInArrow(_counter(length, sieve), "prefix long, word long, n long")
        found = runs.groupBy("prefix", "word").agg(F.sum("n").alias("f"))
        if length == 1:
            found = save(found, "words")
            totals = found.groupBy(F.col("prefix").alias("language")).agg(F.sum("f").alias("n"))
            found = found.select("f", F.col("prefix").alias("language"), F.col("word").alias("id"), F.array("word").alias("words"))
        else:
            start = levels[-1].select("language", F.col("id").alias("prefix"), F.col("words").alias("start"))
            found = save(found.where(F.col("f") >= least), "phrases").join(start, "prefix")
            phrase_id = F.arrow_udf(_phrase_id, "long")("prefix", "word")
            found = found.select("f", "language", phrase_id.alias("id"), F.concat("start", F.array("word")).alias("words"))
        levels.append(save(found.where(F.col("f") >= least), "frequent"))
        if length < longest:
            sieve = _sieve(levels[-1])
    phrases = levels[0]
    for level in levels[1:]:
        phrases = phrases.unionByName(level)
    return phrases.drop("id"), totals


def spellings(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``id`` and ``spelling`` of words, found in the texts they were counted in."""
    sieve = _sieve(ids)

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.zeros(0, dtype=np.uint64)
        for words in _read(batches):
            at = np.flatnonzero(_passes(sieve, words.ids))
            found, first = np.unique(words.ids[at], return_index=True)
            new = ~np.isin(found, known, assume_unique=True)
            known, at = np.concatenate([known, found[new]]), at[first[new]]
            letters = [words.joined[s:e].lower().decode("utf-8", "replace") for s, e in zip(words.starts[at], words.ends[at])]
            yield pa.RecordBatch.from_pydict({"id": found[new].view(np.int64), "spelling": pa.array(letters, pa.string())})

    return docs.select("language", "text").mapInArrow(spell, "id long, spelling string").distinct().join(ids, "id", "left_semi")


def _part(start: Column | int, length: Column | int) -> Column:
    return F.slice("words", start, length)


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000, percent: int = 100) -> DataFrame:
    """The ``top`` phrases of each language whose words occur together more than by chance.

    A phrase of 2 to ``longest`` words (2 at least) that occurs ``a >= least`` times is cut after each
    of its words; with ``l`` and ``r`` occurrences of the two parts and ``n`` words in the
    language, a cut scores ``floor(1000 * a * n / (l * r))``. The lowest cut counts, the
    earliest of equal ones. Phrases that lie inside a longer one with at least ``percent``
    percent of their occurrences are left out.

    ``docs`` has ``lang`` (null: ``und``) and ``text`` (null: no words); other columns are
    ignored, and repeated rows count as often as they occur. Returns ``lang``, ``rank``,
    ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``; ties go by ``a``, then by phrase.
    """
    lang = F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE))
    docs = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("language"), "text")
    phrases, totals = phrase_counts(docs, least, longest)
    found = phrases.where(F.size("words") > 1).withColumnRenamed("f", "a")

    size = F.size("words")
    inner = found.select("words", "a", size.alias("size"), F.explode(F.sequence(F.lit(2), size)).alias("length"))
    inner = inner.where("length < size").select("*", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)).alias("start"))
    inner = inner.select(_part(F.col("start"), F.col("length")).alias("words"), "a").groupBy("words").agg(F.max("a").alias("longer"))
    kept = found.join(inner, "words", "left").where(F.coalesce(F.col("longer") * 100 < F.col("a") * percent, F.lit(True))).drop("longer")

    cuts = kept.select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("*", _part(1, F.col("k")).alias("left"), _part(F.col("k") + 1, size - F.col("k")).alias("right"))
    cuts = cuts.join(phrases.select(F.col("words").alias("left"), F.col("f").alias("l")), "left")
    cuts = cuts.join(phrases.select(F.col("words").alias("right"), F.col("f").alias("r")), "right").join(totals, "language")
    exact = {c: F.col(c).cast("decimal(18,0)") for c in ("a", "n", "l", "r")}
    score = F.call_function("div", F.lit(1000).cast("decimal(4,0)") * exact["a"] * exact["n"], exact["l"] * exact["r"])
    scored = cuts.groupBy("language", "words", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    # Ties are settled by spelling, so every phrase tied with the last one is spelled out.
    order = Window.partitionBy("language").orderBy(F.desc("cut.score"), F.desc("a"))
    best = save(scored.withColumn("rank", F.rank().over(order)).where(F.col("rank") <= top).drop("rank"), "best")
    spelled = spellings(docs, best.select(F.explode("words").alias("id")).distinct())
    texts = (
        best.select("words", F.posexplode("words").alias("at", "id")).join(spelled, "id")
        .groupBy("words").agg(F.sort_array(F.collect_list(F.struct("at", "spelling"))).alias("parts"))
        .select("words", F.array_join(F.col("parts.spelling"), " ").alias("phrase"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        best.join(texts, "words").join(docs.select("lang", "language").distinct(), "language")
        .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
        .withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in ``documents``; see :func:`collocations`."""
    return collocations(spark.read.parquet(f"{sf_dir}/documents.parquet"))
