import math
from collections import Counter, defaultdict

import numpy as np

from cartwheel.llm import quality_model
from cartwheel.llm.quality_model import (CLASSES, discounts, document_pairs, log_likelihoods, marked,
                                         pack_sorted, quality_scores, trusted_counts, unpack_sorted,
                                         word_classes, word_tables)
from tests.llm.samples import documents, prose, words


def plain_log_likelihood(trusted, text):
    """Interpolated modified Kneser-Ney, written out pair by pair."""
    pairs = Counter(p for t in trusted for c in [word_classes(t).tolist()] for p in zip(c, c[1:]))
    total, kinds, before = Counter(), defaultdict(Counter), Counter()
    for (v, w), n in pairs.items():
        total[v] += n
        kinds[v][min(n, 3)] += 1
        before[w] += 1
    d = discounts(np.array([sum(n == i for n in pairs.values()) for i in (1, 2, 3, 4)]))
    e = discounts(np.array([sum(n == i for n in before.values()) for i in (1, 2, 3, 4)]))
    left = sum(e[min(n, 3)] for n in before.values()) / len(pairs)
    classes, result = word_classes(text).tolist(), 0.0
    for v, w in zip(classes, classes[1:]):
        p = (before[w] - e[min(before[w], 3)]) / len(pairs) + left / CLASSES
        if total[v]:
            n = pairs[v, w]
            p = (n - d[min(n, 3)]) / total[v] + p * sum(d[i] * k for i, k in kinds[v].items()) / total[v]
        result += math.log(p)
    return result


def test_sharded_scores_equal_the_formula(spark, monkeypatch):
    monkeypatch.setattr(quality_model, "CHUNK_WORDS", 300)
    trusted = [" ".join(w for w in words(200, i) if len(w) < 5) for i in range(12)]
    texts = [*trusted[:3], prose(50, 77), None, "", trusted[0][:40] + " unseen words", trusted[5]]
    counts = trusted_counts(documents(spark, trusted))
    tables = spark.sparkContext.broadcast(word_tables(counts))
    docs = documents(spark, texts)
    rows = {r.doc_id: r for r in log_likelihoods(counts, document_pairs(docs, tables), tables).collect()}
    for i, text in enumerate(texts):
        assert rows[i].n_words == len((text or "").split())
        assert math.isclose(rows[i].log_prob, plain_log_likelihood(trusted, text), rel_tol=1e-4, abs_tol=1e-3)


def test_strange_text_is_rejected_and_clean_text_kept(spark):
    usual = [" ".join(w for w in words(400, i) if len(w) < 5) for i in range(150)]
    strange = [prose(100, 1000 + i).upper() for i in range(5)]
    docs = documents(spark, usual + strange + [None, ""], ["en", None] * 78 + ["fr"])
    ids = docs.where("doc_id < 100").select("doc_id")
    rejected = {r.doc_id for r in quality_scores(docs, ids).where("not kept").collect()}
    assert rejected >= set(range(150, 157)) and len(rejected) <= 9
    assert quality_scores(docs.limit(0), ids.limit(0)).count() == 0


def test_marks_come_from_bitmaps(spark):
    ids = [0, 1, 7, 8, 32_767, 32_768, 10**12]
    docs = spark.createDataFrame([(i + d,) for i in ids for d in (0, 1)], "doc_id bigint").distinct()
    found = marked(docs, spark.createDataFrame([(i,) for i in [*ids, None]], "doc_id bigint"))
    assert sorted(r.doc_id for r in found.where("trusted").collect()) == ids


def test_packing_keeps_values():
    keys = np.array([0, 5, 5, 2**40 - 1], np.uint64)
    assert (unpack_sorted(pack_sorted(keys)) == keys).all()
