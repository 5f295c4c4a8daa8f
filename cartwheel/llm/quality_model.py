"""Quality classifier: perplexity under a language model of trusted text.

An interpolated modified Kneser-Ney bigram model is counted over all trusted
documents.  Words map to ``CLASSES`` classes by hash, which bounds the vocabulary
and with it every table of single words.

With interpolation, log p(w | v) = log g(v) + log p(w) + d(v, w), where g is the
context's back-off weight and d is zero for pairs that the trusted text lacks.
The first two terms come from tables of single words, which are broadcast.  The
pairs are joined in shards by context: each shard receives the trusted counts of
its pairs and then the pairs of the documents, as sorted and packed arrays, and
adds up d per document.  A task holds the counts of one shard at a time.

Thresholds are quantiles, per language, of the log-perplexity of trusted
documents that were held out of the counts.  Short texts are drawn towards the
language's mean first, as few words say little.

Defined results for odd input: a null or wordless text has no perplexity and is
rejected; a null language has a threshold of its own; labels without a document
are ignored; documents whose doc_id repeats are judged one by one; where a
language lacks held-out text, all languages' threshold holds; with none at all,
every document with words is kept; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.common import stored, table, text_slices
from cartwheel.llm.shingles import word_hashes

CLASSES = 1 << 20
SHARDS = 1024
CHUNK_WORDS = 2_000_000
QUANTILE = 0.99
SLACK = 1.05
PRIOR_WORDS = 50
HELD_OUT_PERCENT = 20

COUNTS, PAIRS, DOCS = 0, 1, 2
PACKED = ("shard int, kind int, chunk bigint, keys binary, others binary, "
          "docs array<struct<doc_id:bigint,lang:string,n_words:int,base:double>>")
_CLASS_BITS = np.uint64(20)


def pack(values: np.ndarray) -> bytes:
    """Integers as compressed byte planes."""
    planes = values.view(np.uint8).reshape(-1, values.itemsize).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpack(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(planes.reshape(width, -1).T).view(kind).ravel()


def pack_sorted(keys: np.ndarray) -> bytes:
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data, np.uint64), dtype=np.uint64)


def word_classes(text: str | None) -> np.ndarray:
    """One class per word, after a 0 for the start of the text."""
    classes = word_hashes(text) >> np.uint64(64 - 20)
    return np.concatenate([np.zeros(1, np.uint64), np.maximum(classes, np.uint64(1))])


def pair_keys(classes: np.ndarray) -> np.ndarray:
    return (classes[:-1] << _CLASS_BITS) | classes[1:]


def shard_bounds(keys: np.ndarray) -> np.ndarray:
    """Where each shard's range of sorted keys starts; a shard holds whole contexts."""
    starts = np.arange(SHARDS + 1, dtype=np.uint64) * np.uint64(CLASSES * CLASSES // SHARDS)
    return np.searchsorted(keys, starts)


def _packed_batch(rows: list[tuple]) -> pa.RecordBatch:
    document = pa.struct([("doc_id", pa.int64()), ("lang", pa.string()), ("n_words", pa.int32()),
                          ("base", pa.float64())])
    kinds = (pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.list_(document))
    return pa.RecordBatch.from_arrays(
        [pa.array(v, t) for v, t in zip(zip(*rows), kinds)],
        ["shard", "kind", "chunk", "keys", "others", "docs"])


def trusted_counts(trusted: DataFrame) -> DataFrame:
    """Pair counts of the trusted texts, summed per chunk of text and packed per shard."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed() -> pa.RecordBatch:
            keys, counts = np.unique(np.concatenate(held), return_counts=True)
            bounds = shard_bounds(keys)
            return _packed_batch([
                (s, COUNTS, 0, pack_sorted(keys[a:b]), pack(counts[a:b].astype(np.uint32)), None)
                for s, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])) if b > a])

        held, size = [], 0
        for batch in text_slices(batches):
            for text in batch.column("text").to_pylist():
                held.append(pair_keys(word_classes(text)))
                size += len(held[-1])
            if size >= CHUNK_WORDS:
                yield packed()
                held, size = [], 0
        if size:
            yield packed()

    return trusted.select("text").mapInArrow(count, PACKED)


def _rows(batches: Iterator[pa.RecordBatch], *columns: str) -> Iterator[tuple]:
    for batch in batches:
        for row in zip(*(batch.column(c) for c in columns)):
            yield tuple(value.as_py() for value in row)


def merged_counts(rows: list[tuple[bytes, bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs and their total counts."""
    if not rows:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    keys = np.concatenate([unpack_sorted(k) for k, _ in rows])
    counts = np.concatenate([unpack(c, np.uint32) for _, c in rows])
    keys, place = np.unique(keys, return_inverse=True)
    return keys, np.bincount(place, counts, len(keys)).astype(np.int64)


def discounts(n: np.ndarray) -> np.ndarray:
    """Modified Kneser-Ney discounts for counts 0, 1, 2 and 3 or more, from how many counts are 1 to 4."""
    n1, n2, n3, n4 = np.maximum(n, 1).astype(float)
    y = n1 / (n1 + 2 * n2)
    found = np.array([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3])
    return np.clip(found, [0, 0.1, 0.1, 0.1], [0, 0.9, 1.9, 2.9])


@dataclass
class WordTables:
    """Per class: the context's total count and log back-off weight, and the log probability of the word."""

    discounts: np.ndarray
    total: np.ndarray
    log_weight: np.ndarray
    log_word: np.ndarray

    def gains(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """d(v, w) of seen pairs."""
        context, word = keys >> _CLASS_BITS, keys & np.uint64(CLASSES - 1)
        seen = (counts - self.discounts[np.minimum(counts, 3)]) / self.total[context]
        return np.log1p(seen / np.exp(self.log_weight[context] + self.log_word[word]))


def word_tables(counts: DataFrame) -> WordTables:
    """Sum up the pair counts of all shards by single word: at most ``CLASSES`` rows reach the driver."""
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in groupby(_rows(batches, "shard", "keys", "others"), key=lambda row: row[0]):
            keys, n = merged_counts([row[1:] for row in rows])
            contexts, place = np.unique(keys >> _CLASS_BITS, return_inverse=True)
            words, before = np.unique(keys & np.uint64(CLASSES - 1), return_counts=True)
            size, nothing = len(contexts), np.zeros(len(words), np.int64)
            by_context = [np.bincount(place, x, size).astype(np.int64)
                          for x in (n, n == 1, n == 2, n > 2)]
            repeats = np.array([-1, -2, -3, -4]), np.array([(n == i).sum() for i in (1, 2, 3, 4)])
            ids = np.concatenate([contexts.astype(np.int64), words.astype(np.int64), repeats[0]])
            yield pa.RecordBatch.from_arrays(
                [ids, np.concatenate([by_context[0], nothing, repeats[1]]),
                 *[np.concatenate([x, nothing, np.zeros(4, np.int64)]) for x in by_context[1:]],
                 np.concatenate([np.zeros(size, np.int64), before, np.zeros(4, np.int64)])],
                ["id", "total", "once", "twice", "more", "before"])

    columns = ["total", "once", "twice", "more", "before"]
    stats = stored(
        counts.repartition("shard").sortWithinPartitions("shard")
        .mapInArrow(summarise, "id bigint, " + ", ".join(f"{c} bigint" for c in columns))
        .groupBy("id").agg(*[F.sum(c).alias(c) for c in columns]), "word-counts")
    repeats = {-r.id: r.total for r in stats.where("id < 0").collect()}  # four rows
    words = stats.where("id >= 0")
    before, more = F.col("before"), F.count_if(F.col("before") > 2)
    everything, frequent, *few = words.agg(
        F.sum(before), more, *[F.count_if(before == i) for i in (1, 2, 3, 4)]).first()
    d = discounts(np.array([repeats.get(i, 0) for i in (1, 2, 3, 4)]))
    e = discounts(np.array(few))
    everything = everything or 0
    left = (e[1] * few[0] + e[2] * few[1] + e[3] * frequent) / everything if everything else 1.0
    mass = sum((float(d[i]) * F.col(c) for i, c in ((1, "once"), (2, "twice"), (3, "more"))), F.lit(0.0))
    taken = F.get(F.array(*[F.lit(float(x)) for x in e]), F.least(before, F.lit(3)).cast("int"))
    found = words.select(
        "id", F.col("total").cast("float").alias("total"),
        F.when(F.col("total") > 0, F.log(mass / F.col("total"))).otherwise(0.0).cast("float")
        .alias("log_weight"),
        F.log((before - taken) / max(everything, 1) + left / CLASSES).cast("float")
        .alias("log_word")).toArrow()
    ids = found.column("id").to_numpy()

    def spread(column: str, default: float) -> np.ndarray:
        values = np.full(CLASSES, default, np.float32)
        values[ids] = found.column(column).to_numpy()
        return values

    return WordTables(d, spread("total", 0), spread("log_weight", 0),
                      spread("log_word", np.log(left / CLASSES)))


def document_pairs(docs: DataFrame, tables) -> DataFrame:
    """The documents' pairs, packed per chunk of documents and shard, and a row with the chunk's documents."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = tables.value
        chunk = TaskContext.get().partitionId() << 32

        def packed() -> pa.RecordBatch:
            keys = np.concatenate(held)
            owner = np.repeat(np.arange(len(held), dtype=np.uint16), [len(k) for k in held])
            order = np.argsort(keys, kind="stable")
            keys, owner = keys[order], owner[order]
            bounds = shard_bounds(keys)
            return _packed_batch([(chunk % SHARDS, DOCS, chunk, None, None, documents)] + [
                (s, PAIRS, chunk, pack_sorted(keys[a:b]), pack(owner[a:b]), None)
                for s, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])) if b > a])

        held, documents, size = [], [], 0
        for doc_id, lang, text in _rows(text_slices(batches), "doc_id", "lang", "text"):
            classes = word_classes(text)
            base = float(words.log_weight[classes[:-1]].sum(dtype=float)
                         + words.log_word[classes[1:]].sum(dtype=float))
            documents.append({"doc_id": doc_id, "lang": lang, "n_words": len(classes) - 1, "base": base})
            held.append(pair_keys(classes))
            size += len(classes)
            if size >= CHUNK_WORDS or len(held) == 1 << 16:
                yield packed()
                held, documents, size, chunk = [], [], 0, chunk + 1
        if held:
            yield packed()

    return docs.select("doc_id", "lang", "text").mapInArrow(split, PACKED)


def log_likelihoods(counts: DataFrame, pairs: DataFrame, tables) -> DataFrame:
    """``doc_id``, ``lang``, ``n_words`` and ``log_prob`` of every document."""
    document = "array<struct<doc_id:bigint,lang:string,n_words:int,base:double>>"

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch(rows: list[tuple]) -> pa.RecordBatch:
            packed = _packed_batch([(0, 0, chunk, None, gains, docs) for chunk, gains, docs in rows])
            return packed.select(["chunk", "others", "docs"]).rename_columns(["chunk", "gains", "docs"])

        sums: dict[int, np.ndarray] = {}
        held = 0
        everything = _rows(batches, "shard", "kind", "chunk", "keys", "others", "docs")
        for _, rows in groupby(everything, key=lambda row: row[0]):
            counted, keys, gains = [], None, None
            for _, kind, chunk, packed, others, docs in rows:
                if kind == COUNTS:
                    counted.append((packed, others))
                    continue
                if kind == DOCS:
                    yield batch([(chunk, None, docs)])
                    continue
                if keys is None:
                    keys, n = merged_counts(counted)
                    gains = tables.value.gains(keys, n)
                if not len(keys):
                    continue
                asked, owner = unpack_sorted(packed), unpack(others, np.uint16)
                place = np.minimum(np.searchsorted(keys, asked), len(keys) - 1)
                found = np.where(keys[place] == asked, gains[place], 0.0)
                added = np.bincount(owner, found).astype(np.float32)
                earlier = sums.get(chunk, added[:0])
                longer, shorter = sorted((earlier, added), key=len, reverse=True)
                longer = longer.copy()
                longer[:len(shorter)] += shorter
                held += len(longer) - len(earlier)
                sums[chunk] = longer
                if held >= 4_000_000:
                    yield batch([(c, x.tobytes(), None) for c, x in sums.items()])
                    sums, held = {}, 0
        if sums:
            yield batch([(c, x.tobytes(), None) for c, x in sums.items()])

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in groupby(_rows(batches, "chunk", "gains", "docs"), key=lambda row: row[0]):
            documents, gains = [], np.zeros(1 << 16)
            for _, part, docs in rows:
                if docs is not None:
                    documents = docs
                if part is not None:
                    part = np.frombuffer(part, np.float32)
                    gains[:len(part)] += part
            scores = [d["base"] + g for d, g in zip(documents, gains.tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array([d["doc_id"] for d in documents], pa.int64()),
                 pa.array([d["lang"] for d in documents], pa.string()),
                 pa.array([d["n_words"] for d in documents], pa.int64()),
                 pa.array(scores, pa.float64())], ["doc_id", "lang", "n_words", "log_prob"])

    return (counts.unionByName(pairs).repartition("shard").sortWithinPartitions("shard", "kind")
            .mapInArrow(score, f"chunk bigint, gains binary, docs {document}")
            .repartition("chunk").sortWithinPartitions("chunk")
            .mapInArrow(total, "doc_id bigint, lang string, n_words bigint, log_prob double"))


def marked(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` with ``trusted``: whether ``doc_id`` is among ``ids``.

    The ids travel as bitmaps, one bit each, and are stored first: Spark then knows
    their size when it plans the join, and broadcasts them where they are small
    instead of shuffling the texts.
    """
    bitmaps = stored(ids.where(F.col("doc_id").isNotNull()).groupBy(
        F.bitmap_bucket_number("doc_id").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("doc_id")).alias("bitmap")), "id-bitmaps")
    place = F.bitmap_bit_position("doc_id")
    byte = F.conv(F.hex(F.substring("bitmap", (place / 8).cast("int") + 1, F.lit(1))), 16, 10)
    return (docs.join(bitmaps, F.bitmap_bucket_number("doc_id") == F.col("bucket"), "left")
            .withColumn("trusted", F.coalesce(
                F.getbit(byte.cast("bigint"), (place % 8).cast("int")) == 1, F.lit(False)))
            .drop("bucket", "bitmap"))


def held_out(doc_id: Column) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(100)) < HELD_OUT_PERCENT


def quality_scores(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """One row per document: ``perplexity``, the language's ``threshold`` and whether it is ``kept``."""
    sc = docs.sparkSession.sparkContext
    trusted = marked(docs.select("doc_id", "text"), trusted_ids).where(
        F.col("trusted") & ~held_out(F.col("doc_id")))
    counts = stored(trusted_counts(trusted), "pair-counts")
    tables = sc.broadcast(word_tables(counts))
    scored = stored(log_likelihoods(counts, document_pairs(docs, tables), tables), "log-likelihoods")
    scored = marked(scored.withColumn("loss", -F.col("log_prob") / F.nullif("n_words", F.lit(0))),
                    trusted_ids)
    judges = scored.where(F.col("trusted") & held_out(F.col("doc_id")) & F.col("loss").isNotNull())
    limit = (SLACK * F.percentile_approx("loss", F.lit(QUANTILE), F.lit(10_000))).alias("limit")
    by_lang = judges.groupBy(F.col("lang").alias("limit_lang")).agg(limit, F.avg("loss").alias("mean"))
    overall = judges.agg(limit.alias("any_limit"), F.avg("loss").alias("any_mean"))
    mean = F.coalesce("mean", "any_mean", "loss")
    drawn = (F.col("loss") * F.col("n_words") + mean * PRIOR_WORDS) / (F.col("n_words") + PRIOR_WORDS)
    threshold = F.coalesce("limit", "any_limit")
    return (scored.join(by_lang, F.col("lang").eqNullSafe(F.col("limit_lang")), "left")
            .join(F.broadcast(overall))  # one row
            .select("doc_id", "lang", "n_words", F.exp("loss").alias("perplexity"),
                    F.exp(threshold).alias("threshold"),
                    F.coalesce(drawn <= F.coalesce(threshold, drawn), F.lit(False)).alias("kept")))


def document_perplexity(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents; those labelled good and not toxic are the trusted text."""
    trusted = table(spark, root, "labels").where(
        (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).select("doc_id")
    return quality_scores(table(spark, root, "documents"), trusted)
