import re
from collections import Counter

from cartwheel.llm.quality_rules import keep_good, quality_verdicts
from tests.llm.samples import documents, prose

REPEATED = "a b c d a b c e e e e e"
ODD = [None, "", " \n\t ", "one", "x\ny\nx\n \n ", REPEATED, "a b 　 c", "# $% |x|",
       "a b c " * 5000, "line one\nline one\nline one", prose(80), prose(80)]


def expected(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1
                for j in (i, i + 1, i + 2)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated), failed)


def test_counts_match_a_plain_version(spark):
    rows = {r.doc_id: r for r in quality_verdicts(documents(spark, ODD)).collect()}
    for i, text in enumerate(ODD):
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words,
                r.base_failed) == expected(text), text
        assert not (r.base_failed and r.kept)


def test_limits_follow_the_language(spark):
    # Tables full of bars are normal in one language and not in the other.
    barred = [prose(100, i).replace(" ", "| ") for i in range(121)]
    plain = [prose(100, 1000 + i) for i in range(120)]
    docs = documents(spark, barred + plain, ["xx"] * 120 + ["yy"] + ["yy"] * 120)
    rejected = [r.doc_id for r in quality_verdicts(docs).where("not kept").collect()]
    assert rejected == [120]


def test_a_small_corpus_has_limits_too(spark):
    for size in (10, 99, 100):
        docs = documents(spark, [prose(100, i) for i in range(size)] + [prose(100, 999).replace(" ", "| ")])
        assert [r.doc_id for r in quality_verdicts(docs).where("not kept").collect()] == [size]


def test_filter_keeps_columns_and_rows(spark):
    docs = documents(spark, ODD, [None, "en"] * 6)
    kept = keep_good(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [10, 11]
    assert keep_good(docs.limit(0)).count() == 0
