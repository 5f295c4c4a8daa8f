import hashlib
import os

from hypothesis import given
from hypothesis import strategies as st

from cartwheel.llm import byte_bpe
from cartwheel.llm.byte_bpe import decoded, encoded, pieces, round_trip
from tests.llm.samples import documents, prose

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS)


def encoding():
    with open(RANKS, "rb") as file:
        return byte_bpe._encoding(file.read())


@given(st.lists(st.sampled_from(["a", "9", " ", "\n", "'s", "é", "漢", "　", "\xa0", "!", "\x1c"]),
                max_size=80).map("".join))
def test_pieces_have_the_ids_of_the_whole_text(text):
    parts = list(pieces(text, 5))
    assert "".join(parts) == text
    assert [i for part in parts for i in encoding().encode_ordinary(part)] == encoding().encode_ordinary(text)


def test_round_trip_of_odd_texts(spark):
    texts = [None, "", "<|endoftext|>", "é \U0001F600\r\n", prose(40_000), "x" * 120_000, "same", "same"]
    docs = documents(spark, texts)
    data = {r.doc_id: bytes(r.decoded) for r in decoded(encoded(docs, RANKS), RANKS).collect()}
    digests = {r.doc_id: r for r in round_trip(docs, RANKS).collect()}
    for i, text in enumerate(texts):
        ids = encoding().encode_ordinary(text or "")
        assert data[i] == (text or "").encode()
        assert digests[i].n_tokens == len(ids)
        assert digests[i].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert digests[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert encoded(docs.limit(0), RANKS).count() == 0
