"""Benchmark decontamination by Wu-Manber search for many patterns at once.

Every window of ten consecutive words of a benchmark item is a pattern; an item
of fewer words is one pattern.  The search runs over words: blocks of
two words index a shift table, which lets it skip the positions where no pattern
can end; at the others, the block selects the few patterns that end in it, and
a direct comparison confirms them.  Patterns are grouped by length, as the
shortest one limits the skips.

The benchmark is the stated query set.  It is broadcast in blocks of at most
``BLOCK_CHARS`` characters, and all documents pass through every block without
a shuffle, so neither side has to fit into memory as a whole.

Defined results for odd input: a null or wordless text has no words and is
clean; null or wordless items match nothing; repeated items with the same id
count once; without items every document is clean; repeated documents are each
reported.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.llm.common import table

WINDOW = 10
BLOCK_CHARS = 8_000_000

# Bytes that belong to words: digits, letters and everything beyond ASCII.
# A-Z become a-z and all other characters separate words.
FOLD = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()

Pattern = tuple[bytes, ...]


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(FOLD).split()


class PatternSet:
    """Wu-Manber tables for word patterns of one length."""

    def __init__(self, patterns: dict[Pattern, set], length: int):
        self.length = length
        self.block = min(2, length)
        self.shift: dict[bytes, int] = {}
        self.ending: dict[bytes, dict[Pattern, set]] = defaultdict(dict)
        for pattern, items in patterns.items():
            for end in range(self.block, length + 1):
                block = b" ".join(pattern[end - self.block:end])
                self.shift[block] = min(self.shift.get(block, length), length - end)
            self.ending[b" ".join(pattern[-self.block:])][pattern] = items

    def find(self, words: list[bytes]) -> Iterator[tuple[int, set]]:
        """Start and items of every occurrence, in text order."""
        length, get = self.length, self.shift.get
        skip = length - self.block + 1
        end, n = length, len(words)
        while end <= n:
            block = words[end - 1] if self.block == 1 else words[end - 2] + b" " + words[end - 1]
            shift = get(block, skip)
            if shift:
                end += shift
                continue
            items = self.ending[block].get(tuple(words[end - length:end]))
            if items:
                yield end - length, items
            end += 1


def pattern_sets(items: list[tuple[object, str | None]]) -> list[PatternSet]:
    by_length: dict[int, dict[Pattern, set]] = defaultdict(lambda: defaultdict(set))
    for item_id, text in items:
        words = words_of(text)
        length = min(WINDOW, len(words))
        for start in range(len(words) - length + 1 if length else 0):
            by_length[length][tuple(words[start:start + length])].add(str(item_id))
    return [PatternSet(dict(patterns), length) for length, patterns in by_length.items()]


def item_blocks(benchmark: DataFrame) -> Iterator[list[tuple[object, str | None]]]:
    """The benchmark in blocks of bounded size; at least one block, which may be empty."""
    block, chars = [], 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        block.append((row[0], row[1]))
        chars += len(row[1] or "")
        if chars >= BLOCK_CHARS:
            yield block
            block, chars = [], 0
    yield block


def _merged(ranges: list[list[int]]) -> list[list[int]]:
    merged: list[list[int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def with_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Add ``n_words``, ``hits`` (merged word ranges, end exclusive) and ``hit_items`` to documents.

    Columns of these names in ``docs`` are replaced.
    """
    spark = docs.sparkSession
    added = {"n_words": pa.int64(), "hits": pa.list_(pa.list_(pa.int32())),
             "hit_items": pa.list_(pa.string())}
    kept = docs.drop(*added)
    out = kept
    for block in item_blocks(benchmark):
        tables = spark.sparkContext.broadcast(pattern_sets(block))

        def search(batches: Iterator[pa.RecordBatch], tables=tables) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                earlier = [batch.column(c).to_pylist() if c in batch.schema.names
                           else [None] * batch.num_rows for c in ("hits", "hit_items")]
                counts, hits, items = [], [], []
                for text, ranges, found in zip(batch.column("text"), *earlier):
                    words = words_of(text.as_py())
                    ranges, found = list(ranges or []), set(found or [])
                    for patterns in tables.value:
                        for start, ids in patterns.find(words):
                            found |= ids
                            if ranges and ranges[-1][0] <= start <= ranges[-1][1]:
                                ranges[-1][1] = max(ranges[-1][1], start + patterns.length)
                            else:
                                ranges.append([start, start + patterns.length])
                    counts.append(len(words))
                    hits.append(_merged(ranges))
                    items.append(sorted(found))
                names = [n for n in batch.schema.names if n not in added]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(n) for n in names]
                    + [pa.array(v, t) for v, t in zip((counts, hits, items), added.values())],
                    [*names, *added])

        schema = (T.StructType([*kept.schema.fields]).add("n_words", T.LongType())
                  .add("hits", T.ArrayType(T.ArrayType(T.IntegerType())))
                  .add("hit_items", T.ArrayType(T.StringType())))
        out = out.mapInArrow(search, schema)
    return out


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: how many of its words repeat benchmark windows, and of which items."""
    found = with_hits(docs.select("doc_id", "text"), benchmark)
    n_hit = F.aggregate("hits", F.lit(0).cast("bigint"), lambda n, x: n + x[1] - x[0])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"),
        F.size("hit_items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"))


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that repeat no benchmark window, with the columns they came with."""
    row = docs.select(F.struct("*").alias("row"), "text")
    return with_hits(row, benchmark).where(F.size("hits") == 0).select("row.*")


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    return contamination(table(spark, root, "documents"), table(spark, root, "benchmark"))
