"""Stretches of a text that repeat themselves, such as looping output or filled templates.

A run is a stretch of words with period q (words q apart are equal) that no neighbouring
word extends, q being its smallest period.  Runs are found as maximal pairs: two
occurrences of the same words, q apart, which neither an equal word on the left nor one
on the right makes longer.  If the common words are at least ``REPEATS - 1`` periods long,
the two occurrences together are exactly a run, with nothing left to extend.

The pairs come from the tree of LCP intervals of the text's suffix array, built from
the leaves up.  Every interval keeps its occurrences in text order, each with the class
of its left word.  Where intervals merge, their right words differ, so an occurrence only
needs neighbours of another left class within the allowed distance.  As occurrences that
overlap so much are a period apart, the nearest one on either side is enough, and the
smaller interval's occurrences are looked up in the larger.  Only the suffixes that share
``LEAST_COMMON`` words with another one take part; most texts have none.

Defined results for odd input: null and wordless texts have no words, no runs and an
empty text left; ties of the longest run go to the smallest start, then period; repeated
rows give equal rows; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cartwheel.llm.common import text_slices
from cartwheel.llm.shingles import mix

LEAST_WORDS = 6
REPEATS = 4
# Words that two occurrences q apart share: LEAST_WORDS - 1 for q = 1, or more than that.
LEAST_COMMON = LEAST_WORDS - 1


def repeated_places(words: np.ndarray) -> bool:
    """Whether any ``LEAST_COMMON`` words in a row occur twice."""
    count = len(words) - LEAST_COMMON + 1
    if count < 2:
        return False
    hashes = np.zeros(count, np.uint64)
    for i in range(LEAST_COMMON):
        hashes = mix(hashes + words[i:i + count].astype(np.uint64) + np.uint64(1))
    hashes.sort()
    return bool((hashes[1:] == hashes[:-1]).any())


def suffix_array(words: np.ndarray) -> np.ndarray:
    """Places in the order of the texts that start there, by prefix doubling."""
    n, width = len(words), 1
    rank = np.unique(words, return_inverse=True)[1] + 1
    while True:
        key = rank * (n + 2)
        key[:max(0, n - width)] += rank[width:]
        order = np.argsort(key, kind="stable")
        ranked = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.concatenate([[1], ranked[1:] != ranked[:-1]]))
        width *= 2
        if rank[order[-1]] == n:
            return order


def common_prefixes(words: list[int], order: np.ndarray) -> list[int]:
    """For each place of the suffix array, the number of words shared with the one before."""
    n = len(words)
    before = np.empty(n, np.int64)
    before[order[1:]], before[order[0]] = order[:-1], -1
    common, length = [0] * n, 0
    for i, j in enumerate(before.tolist()):
        if j < 0:
            length = 0
            continue
        end = n - max(i, j)
        while length < end and words[i + length] == words[j + length]:
            length += 1
        common[i] = length
        length = max(0, length - 1)
    return np.array(common)[order].tolist()


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, in order of start and period."""
    if not repeated_places(words):
        return []
    text = words.tolist()
    order = suffix_array(words)
    found: dict[tuple[int, int], int] = {}

    def merge(one: list[int], other: list[int], common: int) -> list[int]:
        """The occurrences of two intervals that share ``common`` words, noting the pairs between them."""
        small, large = sorted((one, other), key=len)
        reach = common // (REPEATS - 1)
        for place in small:
            at = bisect_left(large, place)
            for near in large[max(0, at - 1):at + 1]:
                start, period = min(near, place), abs(near - place)
                if period <= reach and (not start or text[start - 1] != text[start + period - 1]):
                    stretch = start, period + common
                    if stretch[1] >= LEAST_WORDS:
                        found[stretch] = min(period, found.get(stretch, period))
        if len(small) < 32:
            for place in small:
                insort(large, place)
        else:
            large += small
            large.sort()
        return large

    # Open intervals from the root down: the words shared with the one before, and the occurrences.
    opened: list[tuple[int, list[int]]] = []
    for place, common in zip([*order.tolist(), -1], [*common_prefixes(text, order), 0]):
        while len(opened) > 1 and opened[-1][0] >= common:
            shared, last = opened.pop()
            above, rest = opened.pop()
            opened.append((above, merge(rest, last, shared)))
        if common < LEAST_COMMON:
            opened = []
        opened.append((common, [place]))
    return sorted((start, length, period) for (start, length), period in found.items())


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """``words`` with every run cut down to its first period."""
    if not runs:
        return words
    edges = np.zeros(len(words) + 1, np.int64)
    start, length, period = np.array(runs).T
    np.add.at(edges, start + period, 1)
    np.add.at(edges, start + length, -1)
    return [word for word, covered in zip(words, np.cumsum(edges).tolist()) if not covered]


SCHEMA = ("doc_id bigint, n_runs bigint, start bigint, length bigint, period bigint, "
          "exponent_milli bigint, runs_sha256 string, collapsed_sha256 string")


def text_runs(docs: DataFrame) -> DataFrame:
    """Per document: the number of runs, the longest one and digests of all of them and of the text left.

    ``docs`` has ``doc_id`` and ``text``.  Words are separated by ASCII white space.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in SCHEMA.split(", ")]
        for batch in text_slices(batches):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(),
                                    batch.column("text").cast(pa.binary()).to_pylist()):
                words = (text or b"").split()
                ids: dict[bytes, int] = {}
                runs = find_runs(np.fromiter((ids.setdefault(w, len(ids)) for w in words), np.int64, len(words)))
                longest = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=None)
                listed = "".join(f"{start},{length},{period}\n"
                                 for start, length, period in sorted(runs, key=lambda r: (r[0], r[2])))
                rows.append((doc_id, len(runs), *(longest or [None] * 3),
                             1000 * longest[1] // longest[2] if longest else None,
                             hashlib.sha256(listed.encode()).hexdigest(),
                             hashlib.sha256(b" ".join(without_repeats(words, runs))).hexdigest()))
            columns = list(zip(*rows)) or [[]] * len(names)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, pa.string() if name.endswith("sha256") else pa.int64())
                 for name, x in zip(names, columns)], names)

    return docs.select("doc_id", "text").mapInArrow(read, SCHEMA)
