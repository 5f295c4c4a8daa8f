import hashlib
import re
import time

from cartwheel.llm.secret_scan import mask_secrets, secret_spans
from tests.llm.samples import documents, prose

# All credentials here are made up for the tests.
KEY = "AKIA" + "ABCDEFGH12345678"
ODD = [None, "", 'password = "hunter22x"', "token=token: abcdefgh", f"é {KEY} \U0001F600 {KEY}",
       "f" * 23 + " " + "0a" * 12, "Api_Key:abc api-key=abcdef secret==abcdefg",
       "secret: " + "ab12" * 10, "token=" * 3000 + "abcdef", prose(2000) + f" {KEY}", f"x{KEY}lower",
       f"x{KEY}lower"]
KINDS = [
    ("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
     2, 6, re.I),
    ("access", r"AKIA[A-Z0-9]+", 0, 20, 0), ("hex", r"[0-9a-f]+", 0, 24, 0)]


def expected(text):
    found = sorted((m.start(), rank, m.end(), kind)
                   for rank, (kind, pattern, group, least, flags) in enumerate(KINDS)
                   for m in re.finditer(pattern, text or "", flags) if len(m[group]) >= least)
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in found)


def test_strong_spans_match_a_plain_version(spark):
    rows = {r.doc_id: r for r in secret_spans(documents(spark, ODD)).collect()}
    assert len(rows) == len(ODD)
    for i, text in enumerate(ODD):
        spans = expected(text)
        assert rows[i].base_sha256 == hashlib.sha256(spans.encode()).hexdigest(), text
        assert (rows[i].n_assign, rows[i].n_access, rows[i].n_hex) == tuple(
            spans.count(f"{kind}:") for kind in ("assign", "access", "hex"))


def test_weak_parts_count_only_with_a_complement_in_reach(spark):
    far = " " + prose(300) + " "
    texts = [f"client_id = robot7 {KEY[:0]}https://api.example.com/v1 ",  # id and endpoint
             "client_id = robot7", "see https://example.com/page",
             f"client_id = robot7 {far} https://example.com/page",
             f"https://example.com/a {KEY}", f"https://example.com/a {KEY}"]
    spans = {r.doc_id: r.spans for r in secret_spans(documents(spark, texts)).collect()}
    assert spans[0] == "client:0:18,endpoint:19:45"
    assert spans[1] == spans[2] == spans[3] == ""
    assert spans[4] == spans[5] == "endpoint:0:21,access:22:42"


def test_masking_removes_every_span_and_nothing_else(spark):
    docs = documents(spark, [f"é {KEY} and https://example.com/a.", None, "plain text", "",
                             "token = " + "0a" * 16 + " end"])
    masked = mask_secrets(docs)
    assert masked.columns == docs.columns
    assert {r.doc_id: r.text for r in masked.collect()} == {
        0: "é [access] and [endpoint]", 1: None, 2: "plain text", 3: "", 4: "[assign] end"}
    assert mask_secrets(docs.limit(0)).count() == 0


def test_a_text_with_very_many_secrets_takes_seconds(spark):
    """Slices of the list of matches join without a gap, and time grows with their number only."""
    n = 100_000
    text = "é token=abcdef1 " * n
    docs = documents(spark, [text])
    began = time.monotonic()
    row = secret_spans(docs).first()
    assert row.n_assign == n
    assert row.base_sha256 == hashlib.sha256(expected(text).encode()).hexdigest()
    assert mask_secrets(docs).first().text == "é [assign] " * n
    assert time.monotonic() - began < 120
