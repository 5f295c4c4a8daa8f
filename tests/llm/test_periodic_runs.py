import hashlib
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from cartwheel.llm.periodic_runs import find_runs, text_runs, without_repeats
from tests.llm.samples import documents, prose


def every_run(words: list) -> list[tuple[int, int, int]]:
    """Runs by trying every period at every word."""
    found, n = [], len(words)
    for period in range(1, n // 4 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            stretch = words[start:start + length]
            if end > start and length >= max(6, 4 * period) and not any(
                    stretch[p:] == stretch[:-p] for p in range(1, period)):
                found.append((start, length, period))
            start = max(end, start + 1)
    return sorted(found)


@settings(max_examples=500)
@given(st.lists(st.integers(0, 2), max_size=30), st.lists(st.integers(0, 2), min_size=1, max_size=7),
       st.integers(0, 9), st.lists(st.integers(0, 2), max_size=20))
def test_runs_are_those_of_trying_everything(before, repeated, times, after):
    words = before + repeated * times + after
    assert find_runs(np.array(words, np.int64)) == every_run(words)


def test_long_texts_of_equal_words():
    """A million words in seconds, whatever repeats."""
    assert find_runs(np.zeros(1_000_000, np.int64)) == [(0, 1_000_000, 1)]
    line = np.concatenate([np.arange(500)] * 400)
    assert find_runs(line) == [(0, 200_000, 500)]


def test_text_left_over_and_digests(spark):
    rnd = random.Random(5)
    loops = [" ".join(rnd.choices("abc", k=rnd.randint(1, 5)) * rnd.randint(1, 9)) for _ in range(60)]
    texts = ["a  b\ta\nb a b a b end", None, "", "one", prose(30_000, 1), *loops,
             "x y " * 6 + "z", "same same", "same same"]
    rows = {r.doc_id: r for r in text_runs(documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    first = rows[0]
    assert (first.n_runs, first.start, first.length, first.period, first.exponent_milli) == (1, 0, 8, 2, 4000)
    assert first.collapsed_sha256 == hashlib.sha256(b"a b end").hexdigest()
    assert rows[1][2:6] == (None,) * 4 and rows[1].collapsed_sha256 == hashlib.sha256(b"").hexdigest()
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = every_run(words) if len(words) < 1000 else []
        listed = "".join(f"{s},{n},{p}\n" for s, n, p in sorted(runs, key=lambda r: (r[0], r[2])))
        assert rows[i].n_runs == len(runs)
        assert rows[i].runs_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        left = [w for at, w in enumerate(words) if not any(s + p <= at < s + n for s, n, p in runs)]
        assert without_repeats(words, runs) == left
        assert rows[i].collapsed_sha256 == hashlib.sha256(b" ".join(left)).hexdigest()


def test_no_documents(spark):
    assert text_runs(documents(spark, ["x"]).limit(0)).count() == 0
