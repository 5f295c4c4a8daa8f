"""Secret scan that links the parts of multipart credentials.

Some strings are secrets by their form alone: assignments to a password-like
name, access key ids and long hex digests.  Others are weak evidence: a client
id, an endpoint or a random-looking token says little by itself, but an id, a
secret and an endpoint close together are usable credentials.  Weak candidates
are therefore reported only where a complementary part lies in the same scope,
which an interval join decides.

Positions are code points, ends are exclusive.  Everything runs as DataFrame
functions on whole texts.

Defined results for odd input: a null text is scanned as an empty one and has
no spans; repeated rows each get the spans of their text; an empty table gives
an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.common import bind, stored, table

# kind: (pattern, group holding the value, smallest length of the value).
# Shorter matches are dropped after matching, so that they still use up the
# text that they cover.
STRONG = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
               r"([A-Za-z0-9+/_.=-]+)", 2, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
WEAK = {
    "client": (r"""(?i:client_?id|access_?id|user_?name|login)["']?\x20*[:=]\x20*["']?"""
               r"([A-Za-z0-9@+/_.=-]+)", 1, 3),
    "endpoint": (r"(?i:https?|postgres|mysql|mongodb|redis|amqp)://[^\x00-\x20\"'<>]+", 0, 10),
    # Mixed case with digits inside one long run: looks random, often is not.
    "opaque": (r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])"
               r"(?=[A-Z0-9+/_-]*[a-z])[A-Za-z0-9+/_-]{32,}", 0, 32),
}
ROLES = {"assign": "secret", "hex": "secret", "opaque": "secret",
         "access": "id", "client": "id", "endpoint": "endpoint"}
KINDS = [*STRONG, *WEAK]
# Two parts belong to one scope when at most so many code points lie between them.
REACH = 200

SPANS = "array<struct<start:int,rank:int,end:int>>"


# A fold copies its list at every element, so long lists are folded in slices of this length.
SLICE = 256


def _fold_slices(items: Column, results: str, fold: Callable[[Column, Column], Column], field: str) -> Column:
    """The ``field`` of ``fold(at, slice)`` for each slice of ``items``, as an array of type ``results``.

    Each slice starts at the position ``at`` in the text where the one before it ended.
    """
    def over(bound: Column) -> Column:
        def step(a: Column, i: Column) -> Column:
            part = F.slice(bound, i * SLICE + 1, F.lit(SLICE))
            return bind(bind(part, lambda p: fold(a["at"], p)), lambda done: F.struct(
                done["at"].alias("at"), F.concat(a["results"], F.array(done[field])).alias("results")))

        slices = F.sequence(F.lit(0), F.floor(F.size(bound) / SLICE).cast("int"))
        return F.aggregate(slices, F.struct(F.lit(0).alias("at"), F.array().cast(results).alias("results")), step,
                           lambda a: a["results"])

    return bind(items, over)


def _spans(text: Column, kind: str) -> Column:
    """The kind's matches as structs (start, rank of the kind, end), in text order."""
    pattern, group, least = (STRONG | WEAK)[kind]
    rank = KINDS.index(kind)
    found = F.arrays_zip(
        F.transform(F.split(text, pattern), F.length).alias("before"),
        F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length).alias("size"),
        F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), F.length)
        .alias("value"))

    def step(a: Column, m: Column) -> Column:
        start = a["at"] + m["before"]
        end = start + F.coalesce(m["size"], F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(
            m["value"] >= least, F.concat(a["spans"], F.array(span))).otherwise(a["spans"])
            .alias("spans"))

    def fold(at: Column, matches: Column) -> Column:
        return F.aggregate(matches, F.struct(at.alias("at"), F.array().cast(SPANS).alias("spans")), step)

    spans = F.flatten(_fold_slices(found, f"array<{SPANS}>", fold, "spans"))
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(SPANS))


def _role(rank: Column) -> Column:
    return F.get(F.array(*[F.lit(ROLES[k]) for k in KINDS]), rank)


def scanned(docs: DataFrame, *carried: Column) -> DataFrame:
    """The ``carried`` columns with ``spans`` and ``text_key``.

    ``text_key`` identifies the text where weak parts could be completed by
    others, and is null elsewhere.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    spans = F.concat(*[_spans(text, k) for k in KINDS])

    def open_question(s: Column) -> Column:
        roles = F.array_distinct(F.transform(s, lambda x: _role(x["rank"])))
        return F.exists(s, lambda x: x["rank"] >= len(STRONG)) & (F.size(roles) > 1)

    found = docs.select(*carried, text.alias("scanned_text"), spans.alias("spans"))
    return found.withColumn("text_key", F.when(
        bind(F.col("spans"), open_question), F.sha2("scanned_text", 256)))


def linked_weak_spans(found: DataFrame) -> DataFrame:
    """Per ``text_key``, the weak spans that a complementary part completes.

    A scope reaches ``REACH`` code points beyond a part.  The interval join
    meets in blocks of that length: a weak part looks into the blocks that its
    scope touches, and a block holds few parts, since each has a least length.
    Copies of a text are resolved once.
    """
    def block(at: Column) -> Column:
        return F.floor(at / REACH)

    part = (found.where(F.col("text_key").isNotNull()).select("text_key", "spans")
            .dropDuplicates(["text_key"]).select("text_key", F.explode("spans").alias("span"))
            .withColumn("role", _role(F.col("span.rank"))))
    weak = part.where(F.col("span.rank") >= len(STRONG)).withColumn("block", F.explode(
        F.sequence(block(F.col("span.start") - REACH), block(F.col("span.end") + REACH)))).alias("w")
    other = part.withColumn("block", F.explode(
        F.sequence(block(F.col("span.start")), block(F.col("span.end"))))).alias("o")
    completed = weak.join(other, (
        (F.col("w.text_key") == F.col("o.text_key")) & (F.col("w.block") == F.col("o.block"))
        & (F.col("w.role") != F.col("o.role"))
        & (F.col("o.span.start") <= F.col("w.span.end") + REACH)
        & (F.col("o.span.end") >= F.col("w.span.start") - REACH)), "left_semi")
    return completed.groupBy("text_key").agg(F.collect_set("span").alias("linked"))


def with_links(found: DataFrame, linked: DataFrame) -> DataFrame:
    """Replace ``spans`` by the reported ones: all strong spans and the linked weak ones."""
    strong = F.filter("spans", lambda x: x["rank"] < len(STRONG))
    clear = found.where(F.col("text_key").isNull()).withColumn("spans", F.sort_array(strong))
    open_questions = (
        found.where(F.col("text_key").isNotNull()).join(linked, "text_key", "left")
        .withColumn("spans", F.sort_array(F.concat(
            strong, F.coalesce("linked", F.array().cast(SPANS))))).drop("linked"))
    return clear.unionByName(open_questions).drop("text_key")


def _listed(spans: Column) -> Column:
    name = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(
        ":", F.get(name, x["rank"]), x["start"].cast("string"), x["end"].cast("string"))), ",")


def secret_spans(docs: DataFrame) -> DataFrame:
    """One row per document with its counts per strong kind and all reported spans.

    ``spans`` lists ``kind:start:end`` by start, then by kind; ``base_sha256``
    is the digest of the same list for the strong kinds only.
    """
    found = stored(scanned(docs, F.col("doc_id")).drop("scanned_text"), "secret-spans")
    reported = with_links(found, linked_weak_spans(found))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda x: x["rank"] == KINDS.index(kind))).cast("long")

    return reported.select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in STRONG],
        F.sha2(_listed(F.filter("spans", lambda x: x["rank"] < len(STRONG))), 256)
        .alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"))


def _masked(text: Column, spans: Column) -> Column:
    """``text`` with every span, or run of overlapping spans, replaced by its kind."""
    name = F.array(*[F.lit(f"[{k}]") for k in KINDS])

    def fold(base: Column, part: Column) -> Column:
        # Cut once from the whole text, as finding a position means counting from its start.
        last = F.coalesce(F.get(part, F.size(part) - 1)["start"], base)
        return bind(F.substring(text, base + 1, last - base), lambda cut: F.aggregate(
            part, F.struct(base.alias("at"), F.array().cast("array<string>").alias("pieces")),
            lambda a, s: F.struct(
                F.greatest(a["at"], s["end"]).alias("at"),
                F.when(s["start"] >= a["at"], F.concat(a["pieces"], F.array(
                    F.substring(cut, a["at"] - base + 1, s["start"] - a["at"]), F.get(name, s["rank"]))))
                .otherwise(a["pieces"]).alias("pieces")),
            lambda a: F.struct(a["at"].alias("at"), F.array_join(a["pieces"], "").alias("masked"))))

    end = F.array_max(F.transform(spans, lambda s: s["end"]))
    return F.concat(F.array_join(_fold_slices(spans, "array<string>", fold, "masked"), ""),
                    F.substring(text, end + 1, F.length(text)))


def mask_secrets(docs: DataFrame) -> DataFrame:
    """All documents, with the reported spans of their texts masked.

    Texts are scanned again rather than stored with their spans; only texts
    with open questions are shuffled.
    """
    linked = stored(linked_weak_spans(scanned(docs)), "secret-links")
    row = F.struct("*").alias("row")
    reported = with_links(scanned(docs, row), linked)
    masked = F.when(F.size("spans") > 0, _masked(F.col("scanned_text"), F.col("spans"))).otherwise(
        F.col("row.text"))
    return reported.select(*[masked.alias(c) if c == "text" else F.col("row")[c].alias(c)
                             for c in docs.columns])


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    return secret_spans(table(spark, root, "documents"))
