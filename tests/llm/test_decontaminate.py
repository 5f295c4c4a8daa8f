import re

from hypothesis import given
from hypothesis import strategies as st

from cartwheel.llm import decontaminate
from cartwheel.llm.decontaminate import contamination, pattern_sets, without_benchmark_passages, words_of
from tests.llm.samples import documents, prose


def plain_hits(items, text):
    """Hit words and items, by comparing every window with every position."""
    words, hit, found = words_of(text), set(), set()
    for item, item_text in items:
        own = words_of(item_text)
        size = min(10, len(own))
        for i in range(len(own) - size + 1 if size else 0):
            for j in range(len(words) - size + 1):
                if words[j:j + size] == own[i:i + size]:
                    hit.update(range(j, j + size))
                    found.add(str(item))
    return hit, found


@given(st.lists(st.text("ab c", max_size=40), max_size=4), st.text("ab c", max_size=80))
def test_search_equals_comparing_everything(item_texts, text):
    items = list(enumerate(item_texts))
    words, hit, found = words_of(text), set(), set()
    for patterns in pattern_sets(items):
        for start, ids in patterns.find(words):
            hit.update(range(start, start + patterns.length))
            found |= ids
    assert (hit, found) == plain_hits(items, text)


def test_words_are_ascii_letters_digits_and_everything_beyond():
    text = "It's 3É-X y İ_Z`a"
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
    assert [w.decode() for w in words_of(text)] == re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def test_documents_against_items_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "BLOCK_CHARS", 50)
    items = [(1, prose(30, 1)), (2, prose(12, 2)), (3, "Short item"), (3, "Short item"), (4, None),
             (5, "..."), (10, prose(30, 1))]
    texts = [None, "", prose(50, 7) + " " + prose(30, 1).upper() + "!", prose(12, 2), "a short ITEM, b",
             prose(5000, 9), prose(12, 2), " ".join(prose(30, 1).split()[5:14])]
    docs = documents(spark, texts)
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    rows = {r.doc_id: r for r in contamination(docs, benchmark).collect()}
    for i, text in enumerate(texts):
        hit, found = plain_hits(items, text)
        assert (rows[i].n_words, rows[i].n_hit, rows[i].n_items, rows[i].contaminated) == (
            len(words_of(text)), len(hit), len(found), bool(hit))
    clean = without_benchmark_passages(docs, benchmark)
    assert clean.columns == docs.columns
    assert sorted(r.doc_id for r in clean.collect()) == [0, 1, 5, 7]
    assert without_benchmark_passages(docs, benchmark.limit(0)).count() == len(texts)
