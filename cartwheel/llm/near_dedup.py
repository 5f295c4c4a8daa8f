"""Near-duplicate documents by Order MinHash.

Texts are compared as sequences of five-word shingles, repeats being told apart
by their occurrence number.  A sketch samples the few shingles with the smallest
hashes and keeps them in text order, so equal sketches speak for equal wording in
equal order, that is for a small edit distance, where plain MinHash ignores order.

1. Exact copies are merged into one text each.
2. Texts that share one of ``SKETCHES`` sketches are candidates.  The texts of such a
   bucket are compared with each other in one block, which returns only links that
   unite two groups, so its output grows with its texts and not with their pairs.
3. A large bucket has several blocks, each with a copy of the bucket's first text,
   which mostly settles it.  Where several groups are left, all texts of different
   groups are compared, block by block.
4. Candidates are verified by aligning their shingles within a band around the
   diagonal.  Two texts are near-duplicates when the shingles aligned in order
   are at least ``SIMILARITY`` of all shingles of both.
5. Groups are the connected components of verified pairs.

Defined results for odd input: null and wordless texts are no copies of anything
and stay alone; texts under five words match only exactly; repeated rows belong
to one group; ties go to the smallest doc_id; an empty table gives an empty
result.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.columns import splittable
from cartwheel.llm.common import stored, table, text_slices
from cartwheel.llm.shingles import ODD, label_occurrences, mix, shingle_hashes, word_hashes
from cartwheel.operators.communities import connected_components

SIMILARITY = 0.8
SKETCHES = 20
SAMPLED = 4
# Two short texts that differ in one shingle seldom share a sample, so texts of up to
# so many shingles get as many more sketches, each of the smallest shingle alone.
FEW = 10
# A block of texts that are compared with each other holds about so many shingles, a
# text counting as ``LEAST_SIZE`` at least.
BLOCK_SIZE = 1_000_000
LEAST_SIZE = 1_000
# So many different shingles are compared at a time.
_COLUMNS = 4_096

_SEEDS = mix(np.arange(1, SKETCHES + 1, dtype=np.uint64) * ODD) | np.uint64(1)
_CHUNK = 4_000_000


def order_sketches(shingles: np.ndarray) -> np.ndarray:
    """``SKETCHES`` hashes, each of the ``SAMPLED`` smallest shingles in text order.

    Texts of up to ``FEW`` shingles have ``FEW`` more, of one shingle each.
    """
    keep = min(SAMPLED, len(shingles))
    sketches = np.empty(SKETCHES, np.uint64)
    rows = max(1, _CHUNK // len(shingles))
    for first in range(0, SKETCHES, rows):
        ranks = shingles * _SEEDS[first:first + rows, None]
        ranks ^= ranks >> np.uint64(31)
        if keep < len(shingles):
            places = np.sort(np.argpartition(ranks, keep - 1, axis=1)[:, :keep], axis=1)
        else:
            places = np.broadcast_to(np.arange(keep), (len(ranks), keep))
        sampled = shingles[places]
        value = np.zeros(len(ranks), np.uint64)
        for i in range(keep):
            value = mix(value + sampled[:, i])
        sketches[first:first + rows] = value
    if len(shingles) <= FEW:
        ranks = mix(shingles ^ _SEEDS[:FEW, None])
        sketches = np.append(sketches, shingles[ranks.argmin(axis=1)])
    return sketches


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Share of both texts' labelled shingles that align in order within the band."""
    least, most = sorted((len(a), len(b)))
    if not least or least < SIMILARITY * most:
        return 0.0
    shared, in_a, in_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    if len(shared) < SIMILARITY * (len(a) + len(b) - len(shared)):
        return 0.0  # too few even in any order
    # More shingles than this between the diagonals would already break the limit.
    band = (1 - SIMILARITY) / SIMILARITY * most + 1
    near = np.abs(in_a - in_b) <= band
    path = in_b[near][np.argsort(in_a[near])]
    if (path[1:] > path[:-1]).all():
        aligned = len(path)
    else:
        tails: list[int] = []
        for place in path.tolist():
            at = bisect_left(tails, place)
            tails[at:at + 1] = [place]
        aligned = len(tails)
    return aligned / (len(a) + len(b) - aligned)


def sketched(docs: DataFrame) -> DataFrame:
    """Per document, a key of its word sequence, its sketches and its number of shingles; null without words."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            keys, sketches, sizes = [], [], []
            for text in batch.column("text"):
                words = word_hashes(text.as_py())
                if len(words):
                    shingles = label_occurrences(shingle_hashes(words))
                    keys.append(f"{_digest(words, 1)}{_digest(words, 2)}")
                    sketches.append(order_sketches(shingles).view(np.int64))
                    sizes.append(len(shingles))
                else:
                    for column in (keys, sketches, sizes):
                        column.append(None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(keys, pa.string()),
                 pa.array(sketches, pa.list_(pa.int64())), pa.array(sizes, pa.int64())],
                ["doc_id", "text_key", "sketches", "size"])

    return docs.select("doc_id", "text").mapInArrow(
        sketch, "doc_id bigint, text_key string, sketches array<bigint>, size bigint")


def _digest(words: np.ndarray, seed: int) -> str:
    """A hash of the word sequence."""
    place = np.arange(len(words), dtype=np.uint64) * ODD + np.uint64(seed)
    return f"{int(mix(words ^ mix(place)).sum(dtype=np.uint64)):016x}"


def different_buckets(texts: DataFrame) -> DataFrame:
    """Per text and sketch that it shares with others: ``doc_id``, ``size`` and the ``bucket``.

    Texts that are alike mostly share several sketches; of buckets with the same texts
    one is kept.  A bucket comes with its smallest id (``head``) and its size (``n``).
    """
    placed = texts.select("doc_id", F.greatest("size", F.lit(LEAST_SIZE)).alias("size"),
                          F.posexplode("sketches").alias("place", "sketch"))
    shared = placed.groupBy(F.xxhash64("place", "sketch").alias("bucket")).agg(
        F.count("*").alias("texts"), F.bit_xor(F.xxhash64("doc_id")).alias("who"),
        F.min("doc_id").alias("head"), F.sum("size").alias("n")).where("texts > 1")
    kept = shared.groupBy("who", "texts", "head", "n").agg(F.min("bucket").alias("bucket"))
    return placed.withColumn("bucket", F.xxhash64("place", "sketch")).drop("place", "sketch").join(
        kept.select("bucket", "head", "n"), "bucket")


def first_blocks(buckets: DataFrame) -> DataFrame:
    """The texts of every bucket in blocks that need not meet; large buckets have several."""
    blocks = F.ceil(F.col("n") / BLOCK_SIZE)
    own = F.pmod(F.xxhash64("doc_id"), blocks)
    places = F.when(F.col("doc_id") == F.col("head"), F.sequence(F.lit(0).cast("long"), blocks - 1)).otherwise(
        F.array(own))
    return buckets.select("bucket", "doc_id", F.col("doc_id").alias("group_id"),
                          F.explode(places).alias("block")).withColumns(
        {"low": F.col("block"), "high": F.col("block")})


def unsettled(buckets: DataFrame, groups: DataFrame) -> DataFrame:
    """The texts of buckets of several blocks that still hold several groups, dealt into blocks that meet.

    The largest group of a bucket has the last ``own`` blocks, the others share the
    first ``others``, so that texts of the largest group need not meet each other.
    """
    grouped = buckets.where(F.col("n") > BLOCK_SIZE).join(groups, "doc_id")
    sizes = grouped.groupBy("bucket", "group_id").agg(F.sum("size").alias("n"))
    mixed = sizes.groupBy("bucket").agg(
        F.max(F.struct("n", "group_id")).alias("top"), F.sum("n").alias("n")).where("n > top.n").select(
        "bucket", F.col("top.group_id").alias("largest"),
        F.ceil(F.col("top.n") / BLOCK_SIZE).alias("own"),
        F.ceil((F.col("n") - F.col("top.n")) / BLOCK_SIZE).alias("others"))
    dealt = F.xxhash64("doc_id")
    block = F.when(F.col("group_id") == F.col("largest"), F.col("others") + F.pmod(dealt, "own")).otherwise(
        F.pmod(dealt, "others"))
    last = F.when(F.col("block") < F.col("others"), F.col("others") + F.col("own")).otherwise(F.col("others")) - 1
    return (grouped.select("bucket", "doc_id", "group_id").join(splittable(mixed), "bucket")
            .withColumn("block", block)
            .withColumn("met", F.explode(F.sequence(F.lit(0).cast("long"), last)))
            .select("bucket", "doc_id", "group_id", "block", F.least("block", "met").alias("low"),
                    F.greatest("block", "met").alias("high")))


def shared_counts(one: list[np.ndarray], other: list[np.ndarray]) -> np.ndarray:
    """How many shingles each text of ``one`` shares with each text of ``other``."""
    sides = [(np.concatenate(x), np.repeat(np.arange(len(x)), list(map(len, x)))) for x in (one, other)]
    common = np.intersect1d(*(np.unique(shingles) for shingles, _ in sides), assume_unique=True)
    counts = np.zeros((len(one), len(other)), np.float32)
    placed = []
    for shingles, text in sides:
        column = np.minimum(np.searchsorted(common, shingles), max(0, len(common) - 1))
        held = common[column] == shingles if len(common) else np.zeros(len(shingles), bool)
        order = np.argsort(column[held], kind="stable")
        placed.append((column[held][order], text[held][order]))
    for first in range(0, len(common), _COLUMNS):
        marks = []
        for (column, text), texts in zip(placed, (one, other)):
            low, high = np.searchsorted(column, (first, first + _COLUMNS))
            mark = np.zeros((len(texts), min(_COLUMNS, len(common) - first)), np.float32)
            mark[text[low:high], column[low:high] - first] = 1
            marks.append(mark)
        counts += marks[0] @ marks[1].T
    return counts


def uniting_links(members: DataFrame, docs: DataFrame) -> DataFrame:
    """Near-duplicates of different groups among texts that meet, as links (``src``, ``dst``).

    Texts of the blocks ``low`` and ``high`` of a bucket meet.  Once two groups are
    united there, no other link between them is returned.
    """
    def unite(met: pa.Table) -> pa.Table:
        ids, groups, blocks = (met.column(c).to_numpy() for c in ("doc_id", "group_id", "block"))
        low, high = met.column("low")[0].as_py(), met.column("high")[0].as_py()
        one, other = np.flatnonzero(blocks == low), np.flatnonzero(blocks == high)
        links: list[tuple[int, int]] = []
        if len(one) and len(other):
            shingles = [label_occurrences(shingle_hashes(word_hashes(x.as_py()))) for x in met.column("text")]
            shared = shared_counts([shingles[i] for i in one], [shingles[i] for i in other])
            sizes = np.array(list(map(len, shingles)))
            enough = shared >= SIMILARITY * (sizes[one][:, None] + sizes[other] - shared) - 1e-3
            enough &= groups[one][:, None] != groups[other]
            united = {group: group for group in groups.tolist()}

            def root(group: int) -> int:
                while united[group] != group:
                    united[group] = group = united[united[group]]
                return group

            for i, j in zip(*(x.tolist() for x in np.nonzero(enough))):
                i, j = one[i], other[j]
                a, b = root(groups[i]), root(groups[j])
                if a != b and similarity(shingles[i], shingles[j]) >= SIMILARITY:
                    united[max(a, b)] = min(a, b)
                    links.append((ids[i], ids[j]))
        return pa.table([pa.array([link[end] for link in links], pa.int64()) for end in (0, 1)], ["src", "dst"])

    return (members.join(docs.select("doc_id", "text"), "doc_id")
            .groupBy("bucket", "low", "high")
            .applyInArrow(unite, "src bigint, dst bigint").distinct())


def _groups(texts: DataFrame, edges: DataFrame) -> DataFrame:
    return connected_components(texts.select(F.col("doc_id").alias("vertex_id")), edges).select(
        F.col("vertex_id").alias("doc_id"), F.col("component_id").alias("group_id"))


def _merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` after joining those that ``links`` between documents connect."""
    for end in ("src", "dst"):
        links = links.join(groups.select(F.col("doc_id").alias(end), "group_id"), end).withColumn(
            end, F.col("group_id")).drop("group_id")
    merged = _groups(groups.select(F.col("group_id").alias("doc_id")).distinct(), links)
    return groups.join(merged.select(F.col("doc_id").alias("group_id"), F.col("group_id").alias("final")),
                       "group_id").select("doc_id", F.col("final").alias("group_id"))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per document with ``group_id``, the smallest doc_id of its near-duplicates."""
    sketches = stored(sketched(docs), "near-sketches")
    copies = sketches.where(F.col("text_key").isNotNull()).groupBy("text_key").agg(
        F.min("doc_id").alias("doc_id"), F.min_by("sketches", "doc_id").alias("sketches"),
        F.first("size").alias("size"))
    texts = stored(copies, "near-texts")
    buckets = stored(different_buckets(texts), "near-buckets")
    first = stored(_groups(texts, uniting_links(first_blocks(buckets), docs)), "near-groups")
    members = stored(unsettled(buckets, first), "near-unsettled")
    groups = _merged(first, uniting_links(members, docs))
    grouped = texts.select("text_key", "doc_id").join(groups, "doc_id").select("text_key", "group_id")
    alone = sketches.where(F.col("text_key").isNull()).select(
        "doc_id", F.col("doc_id").alias("group_id"))
    return (sketches.where(F.col("text_key").isNotNull()).select("doc_id", "text_key")
            .join(grouped, "text_key").select("doc_id", "group_id").unionByName(alone))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """One document of every group of near-duplicates, with the columns it came with."""
    groups = near_duplicate_groups(docs)
    # Stored first, so that Spark knows their size and broadcasts few of them.
    repeats = stored(groups.where(F.col("doc_id") != F.col("group_id")).select("doc_id"),
                     "near-repeats")
    return docs.join(repeats, "doc_id", "left_anti").select(docs.columns)


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    return near_duplicate_groups(table(spark, root, "documents"))
