"""Quality rules whose limits follow each language and source.

Every document gets a few measures of its whole text.  Mergeable KLL quantile
sketches of these measures are built per (language, source), merged upwards to
languages and to the whole corpus, and turned into limits.  A document is
rejected when a measure lies beyond the limit of its own group, so a source of
tables or code is not judged by the habits of prose.

Defined results for odd input: a null text has no words and fails the fixed
rules; null languages and sources form groups of their own; repeated rows are
judged one by one; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.common import bind, stored, table

BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Per measure, the smallest spread that is assumed between ordinary documents.
# Without it, a group whose documents are all alike would reject the slightest
# deviation.
RATES = {"symbols_per_word": 0.1, "dup_line_share": 0.1, "repeat_word_share": 0.1,
         "chars_per_word": 0.5}
SPREADS = 4.0
# Groups with fewer documents borrow the limits of their language, and
# languages with fewer those of the whole corpus.
MIN_GROUP = 100


def _repeat_words(words: Column) -> Column:
    """How many words lie in a 3-word window that occurs at least twice."""
    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))

    def repeated_starts(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(
            hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = bind(placed, lambda p: F.filter(p, lambda x, j: (
            ((j > 0) & F.get(p, j - 1)["h"].eqNullSafe(x["h"]))
            | F.get(p, j + 1)["h"].eqNullSafe(x["h"]))))
        return F.sort_array(F.transform(repeated, lambda x: x["i"]))

    def covered(starts: Column) -> Column:
        return F.aggregate(
            starts, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
            lambda a, s: F.struct((a["n"] + s + 3 - F.greatest(s, a["end"])).alias("n"),
                                  (s + 3).alias("end")))["n"]

    return F.when(F.size(words) < 4, 0).otherwise(bind(
        windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0)
        .otherwise(covered(repeated_starts(h)))))


def text_counts(text: Column) -> Column:
    """Struct of the whole text's counts of words, characters, symbols, lines and repeats."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, BLANKS), "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return bind(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long")
        .alias("n_symbols"),
        bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")
        .alias("n_dup_lines"),
        F.size(lines).cast("long").alias("n_lines"),
        _repeat_words(w).cast("long").alias("n_repeat_words")))


def with_rates(counts: DataFrame) -> DataFrame:
    """Add the fixed rules' verdict and the rates that the sketches summarise."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    return counts.withColumns({
        "base_failed": (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")),
        "symbols_per_word": F.col("n_symbols") / words,
        "dup_line_share": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
        "repeat_word_share": F.col("n_repeat_words") / words,
        "chars_per_word": F.col("word_chars") / words,
    })


def group_limits(rated: DataFrame) -> DataFrame:
    """Upper limits per (lang, source), from sketches merged over three levels.

    The limit of a measure is its median plus ``SPREADS`` times the distance
    between the 10% quantile and the median, or the measure's smallest spread.
    Documents that fail the fixed rules say nothing about good ones and do not count.
    """
    sketches = rated.where(~F.col("base_failed")).groupBy("lang", "source").agg(
        F.count("*").alias("n"),
        *[F.kll_sketch_agg_double(F.col(m).cast("double")).alias(m) for m in RATES])

    def merged(*keys: str) -> DataFrame:
        return sketches.groupBy(*keys).agg(
            F.sum("n").alias("n"), *[F.kll_merge_agg_double(m).alias(m) for m in RATES])

    def limits(level: DataFrame, name: str, *keys: str) -> DataFrame:
        def limit(m: str) -> Column:
            low, mid = (F.kll_sketch_get_quantile_double(F.col(m), F.lit(q)) for q in (0.1, 0.5))
            return mid + SPREADS * F.greatest(mid - low, F.lit(RATES[m]))
        return level.select(*[F.col(k).alias(f"{name}_{k}") for k in keys],
                            F.struct("n", *[limit(m).alias(m) for m in RATES]).alias(name))

    own = limits(sketches, "own", "lang", "source")
    lang = limits(merged("lang"), "by_lang", "lang")
    whole = limits(merged(), "whole")
    chosen = F.when(F.col("own.n") >= MIN_GROUP, F.col("own")).when(
        F.col("by_lang.n") >= MIN_GROUP, F.col("by_lang")).otherwise(F.col("whole"))
    return (own.join(lang, F.col("own_lang").eqNullSafe(F.col("by_lang_lang")))
            .join(F.broadcast(whole))  # one row
            .select(F.col("own_lang").alias("limit_lang"), F.col("own_source").alias("limit_source"),
                    chosen.alias("limits")))


def judged(rated: DataFrame, limits: DataFrame) -> DataFrame:
    """Add ``kept``: neither a fixed rule nor a limit of the document's group is broken."""
    within = F.lit(True)
    for m in RATES:
        within = within & (F.col(m) <= F.col("limits")[m])
    return (rated.join(limits, F.col("lang").eqNullSafe(F.col("limit_lang"))
                       & F.col("source").eqNullSafe(F.col("limit_source")), "left")
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(within, F.lit(True)))
            .drop("limit_lang", "limit_source", "limits"))


def measured(docs: DataFrame, *carried: Column) -> DataFrame:
    """Counts and rates per document, with ``lang``, ``source`` and the ``carried`` columns."""
    counts = docs.select(*carried, "lang", "source", text_counts(F.col("text")).alias("counts"))
    return with_rates(counts.select(*[c for c in counts.columns if c != "counts"], "counts.*"))


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """One row per document with its counts and whether it is kept."""
    rated = stored(measured(docs, F.col("doc_id")), "quality-rules")
    return judged(rated, group_limits(rated)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "lang", "source")


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with the columns they came with.

    The texts are measured twice, once for the limits and once to apply them,
    so that no text has to be shuffled.
    """
    limits = stored(group_limits(measured(docs)), "quality-limits")
    row = F.struct("*").alias("row")
    return judged(measured(docs, row), limits).where("kept").select("row.*")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    return quality_verdicts(table(spark, root, "documents"))
