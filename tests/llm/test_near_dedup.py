import random
from collections import defaultdict
from itertools import combinations

import numpy as np

from cartwheel.llm.near_dedup import (keep_one_of_each_group, near_duplicate_groups,
                                      order_sketches, shared_counts, similarity)
from cartwheel.llm.shingles import label_occurrences, shingle_hashes, word_hashes
from tests.llm.samples import documents, prose, words


def shingles(text):
    return label_occurrences(shingle_hashes(word_hashes(text)))


def test_similarity_is_the_share_of_shingles_in_common_order():
    text = words(200, 1)
    changed = text[:100] + ["new"] + text[101:]
    assert similarity(shingles(" ".join(text)), shingles(" ".join(text))) == 1
    assert similarity(shingles(" ".join(text)), shingles(" ".join(changed))) == 191 / 201
    moved = text[100:] + text[:100]
    assert similarity(shingles(" ".join(text)), shingles(" ".join(moved))) < 0.8


def test_repeated_shingles_get_hashes_of_their_own():
    labelled = shingles("a b c d e " * 40)
    assert len(np.unique(labelled)) == len(labelled) == 196


def edited(text, places):
    text = list(text)
    for place in places:
        text[place] = f"edit{place}"
    return " ".join(text)


def test_groups_of_copies_and_near_copies(spark):
    base = [words(200, i) for i in range(12)]
    texts, truth = [], []
    for i, text in enumerate(base):
        # Texts 0 to 2 form large groups of near copies, each with an edit elsewhere.
        for j in range(40 if i < 3 else 3):
            texts.append(edited(text, [] if j % 3 == 0 else [(j * 5) % 200]))
            truth.append(i)
    shared = prose(60, 99)
    for i in range(30):  # one passage in common is no near copy
        texts.append(shared + " " + prose(150, 500 + i))
        truth.append(100 + i)
    texts += [None, "", None, "a b", "a b", "a c", prose(20_000, 5), prose(20_000, 5) + " end"]
    truth += ["null", "empty", "null too", "ab", "ab", "ac", "long", "long"]
    docs = documents(spark, texts)
    group = {r.doc_id: r.group_id for r in near_duplicate_groups(docs).collect()}
    members = defaultdict(list)
    for i, label in enumerate(truth):
        members[label].append(i)
    assert group == {i: ids[0] for ids in members.values() for i in ids}
    kept = keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(ids[0] for ids in members.values())


def test_short_texts_with_one_more_word_share_a_sketch():
    for i in range(2000):
        text = words(9, i)
        longer, shorter = shingles(" ".join(text)), shingles(" ".join(text[:8]))
        if similarity(longer, shorter) >= 0.8:
            assert (order_sketches(longer) == order_sketches(shorter)).any(), text


def test_near_copies_within_a_family_that_shares_a_template(spark):
    template = words(250, 7)

    def filled(seed):  # two of them share about 0.75 of their shingles
        return template[:125] + words(18, 1000 + seed) + template[125:] + words(18, 2000 + seed)

    texts = [" ".join(filled(i)) for i in range(300)]
    texts += [edited(filled(i), [20, 50, 80, 110, 170, 210]) for i in range(0, 300, 2)]
    shared, both = (f(shingles(texts[0]), shingles(texts[1])) for f in (np.intersect1d, np.union1d))
    assert 0.7 < len(shared) / len(both) < 0.78
    assert similarity(shingles(texts[0]), shingles(texts[300])) > 0.8
    group = {r.doc_id: r.group_id for r in near_duplicate_groups(documents(spark, texts)).collect()}
    assert group == {i: i if i < 300 else (i - 300) * 2 for i in range(len(texts))}


def test_shared_counts_are_those_of_every_pair():
    rng = np.random.default_rng(1)
    texts = [np.unique(rng.integers(0, 9_000, rng.integers(1, 5_000)).astype(np.uint64)) for _ in range(12)]
    counts = shared_counts(texts[:5], texts[5:])
    assert counts.tolist() == [[len(np.intersect1d(a, b)) for b in texts[5:]] for a in texts[:5]]
    assert not shared_counts([np.array([1], np.uint64)], [np.array([2], np.uint64)]).any()


def test_groups_are_those_of_all_pairs(spark):
    """Chains of edited versions, where only some members are near enough to each other."""
    rnd, texts = random.Random(4), []
    for family in range(12):
        versions = [words(rnd.randint(60, 200), family)]
        for _ in range(rnd.randint(3, 25)):
            text = list(rnd.choice(versions))
            for place in rnd.sample(range(len(text)), rnd.randint(0, len(text) // 30)):
                text[place] = f"new{rnd.random()}"
            versions.append(text)
        texts += map(" ".join, versions)
    rnd.shuffle(texts)
    group = list(range(len(texts)))
    hashed = [shingles(text) for text in texts]
    for i, j in combinations(range(len(texts)), 2):
        if group[i] != group[j] and similarity(hashed[i], hashed[j]) >= 0.8:
            low, high = sorted((group[i], group[j]))
            group = [low if g == high else g for g in group]
    assert 12 <= len(set(group)) < len(texts) / 2
    found = {r.doc_id: r.group_id for r in near_duplicate_groups(documents(spark, texts)).collect()}
    assert found == dict(enumerate(group))


def test_no_documents(spark):
    assert near_duplicate_groups(documents(spark, ["x"]).limit(0)).count() == 0
