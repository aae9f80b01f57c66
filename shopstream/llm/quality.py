"""Quality rules: does a document look like prose of its language?

Two histograms describe a document: how its characters divide into classes
(lower case, capitals, digits, blanks, symbols, other ASCII, beyond ASCII)
and how often its language's most common words occur.  Both are compared
with the same histograms of all documents of the language by the
Jensen-Shannon distance; a document far from its language is rejected.
Short documents have noisy histograms, so each comparison has a minimum
length.  Plain counting rules (too few words, too much repetition) come
first.

Everything is DataFrame expressions.  Each document is reduced to a few
numbers where it is read, only those are stored, and the language
references are sums over all documents.

Odd input: a null text counts as an empty one and is rejected for its
length; a null or unknown language is a language of its own; repeated rows
give one result row each; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.corpus import corpus_table
from shopstream.session import stored

# Character classes as regular expressions; what is in none of them and in
# ASCII counts as lower-case letters.
SYMBOLS = r"[#*$%&|<>]+"
BLANKS = r"[\x20\x09-\x0D]+"
DIGITS = r"[0-9]+"
CAPITALS = r"[A-Z]+"
PUNCTUATION = r"[!\x22\x27()+,./:;=?@\x5B-\x60{}~\x00-\x08\x0E-\x1F\x7F-]+"

# The most common short words of each language; a language without a list is
# judged by its character classes alone.
COMMON_WORDS = {
    "en": "the of and to in a is that it on for was be with as this at by are from",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als",
    "fr": "de la le et les des en un du une que est pour qui dans a par plus pas au",
    "es": "de la que el en y a los del se las por un para con no una su al lo",
}

REPEAT_WINDOW = 8


def _count(text: Column, pattern: str) -> Column:
    """How many characters of ``text`` lie in matches of ``pattern``."""
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def _common_words(lang: Column) -> Column:
    """The listed common words of a language; null where there is no list."""
    chosen = F.lit(None).cast("array<string>")
    for name, common in COMMON_WORDS.items():
        chosen = F.when(lang == name, F.array(*[F.lit(w) for w in common.split()])
                        ).otherwise(chosen)
    return chosen


def document_features(documents: DataFrame) -> DataFrame:
    """Counts that describe each document, computed from its whole text.

    ``documents`` has doc_id, text and lang.  Returns doc_id, lang, n_words,
    word_chars, n_symbols, n_dup_lines, n_repeat_words (words in windows of
    eight words that the text holds twice or more), classes (characters per
    class) and common (counts of the language's common words).
    """
    text = F.coalesce("text", F.lit(""))
    df = documents.select("doc_id", "lang", text.alias("text"))
    df = df.select("*", F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), "").alias("words"),
                   F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
                   .alias("lines"), _common_words(F.col("lang")).alias("listed"))
    df = df.select(
        "doc_id", "lang", "listed", F.size("words").alias("n_words"),
        F.filter("words", lambda w: F.array_contains("listed", w)).alias("found"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.length("text").alias("n_chars"), F.octet_length("text").alias("n_bytes"),
        *[_count(F.col("text"), pattern).alias(name) for name, pattern in (
            ("capitals", CAPITALS), ("digits", DIGITS), ("blanks", BLANKS),
            ("n_symbols", SYMBOLS), ("punctuation", PUNCTUATION))])
    windows = F.when(F.col("n_words") >= REPEAT_WINDOW, F.transform(
        F.sequence(F.lit(1), F.col("n_words") - (REPEAT_WINDOW - 1)),
        lambda i: F.xxhash64(F.slice("hashes", i, REPEAT_WINDOW))))
    df = df.withColumn("windows", windows)
    # only a text that repeats a window needs the positions
    df = df.withColumn("ordered", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    repeated = F.filter("ordered", lambda x, i: (
        (i > 0) & (F.get("ordered", i - 1)["h"] == x["h"]))
        | F.coalesce(F.get("ordered", i + 1)["h"] == x["h"], F.lit(False)))
    df = df.withColumn("starts", F.array_sort(F.transform(repeated, lambda x: x["i"])))
    covered = F.aggregate(
        "starts", F.struct(F.lit(0).alias("n"), F.lit(-REPEAT_WINDOW).alias("last")),
        lambda acc, p: F.struct((acc["n"] + F.least(F.lit(REPEAT_WINDOW), p - acc["last"]))
                                .alias("n"), p.alias("last")), lambda acc: acc["n"])
    counted = [F.col(c) for c in ("capitals", "digits", "blanks", "n_symbols", "punctuation")]
    beyond = F.least(F.col("n_bytes") - F.col("n_chars"), F.col("n_chars") - sum(counted))
    classes = [*counted, beyond, F.col("n_chars") - sum(counted) - beyond]
    return df.select(
        "doc_id", "lang", F.col("n_words").cast("bigint"),
        (F.col("n_chars") - F.col("blanks")).cast("bigint").alias("word_chars"),
        F.col("n_symbols").cast("bigint"), F.col("n_dup_lines").cast("bigint"),
        F.coalesce(covered, F.lit(0)).cast("bigint").alias("n_repeat_words"),
        F.array(*[c.cast("bigint") for c in classes]).alias("classes"),
        F.transform("listed", lambda w: (F.size("found") - F.size(F.array_remove("found", w)))
                    .cast("bigint")).alias("common"))


def _shares(counts: Column, total: Column) -> Column:
    """Counts as shares of ``total``, with the remainder as a last class."""
    known = F.transform(counts, lambda c: c / total)
    rest = F.lit(1.0) - F.aggregate(known, F.lit(0.0), lambda a, b: a + b)
    return F.concat(known, F.array(F.greatest(rest, F.lit(0.0))))


def js_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) of two histograms of shares."""
    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)
    terms = F.zip_with(p, q, lambda a, b: (part(a, b) + part(b, a)) / 2)
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, b: a + b), F.lit(0.0)))


def language_references(features: DataFrame) -> DataFrame:
    """Per language, the histograms of all its documents taken together."""
    def total(column: str, size: int) -> Column:
        return F.array(*[F.coalesce(F.sum(F.get(column, F.lit(i))), F.lit(0))
                         for i in range(size)])
    longest = max(len(v.split()) for v in COMMON_WORDS.values())
    sums = features.groupBy("lang").agg(
        total("classes", 7).alias("c"), total("common", longest).alias("w"),
        F.sum("n_words").alias("n"))
    chars = F.aggregate("c", F.lit(0).cast("bigint"), lambda a, b: a + b)
    return sums.select("lang", _shares(F.col("c"), F.greatest(chars, F.lit(1))).alias("ref_classes"),
                       _shares(F.col("w"), F.greatest("n", F.lit(1))).alias("ref_common"))


def quality_verdicts(documents: DataFrame, min_words: int = 20, max_repeat_percent: int = 30,
                     min_chars: int = 200, min_common_words: int = 100,
                     max_class_distance: float = 0.31, max_word_distance: float = 0.29
                     ) -> DataFrame:
    """The features of each document, its distances and whether it is kept.

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` of them in repeated windows.  Otherwise ``kept``
    is false when the character classes of a text of at least ``min_chars``
    word characters, or the common words of one of at least
    ``min_common_words`` words, lie further from the language's than allowed.
    """
    features = stored(document_features(documents), "quality")
    refs = language_references(features).withColumnRenamed("lang", "ref_lang")
    df = features.join(refs, F.col("lang").eqNullSafe(F.col("ref_lang")), "left")
    chars = F.greatest(F.aggregate("classes", F.lit(0).cast("bigint"), lambda a, b: a + b),
                       F.lit(1))
    df = df.select(
        "*", F.when(F.col("word_chars") >= min_chars, js_distance(
            _shares(F.col("classes"), chars), F.col("ref_classes"))).alias("class_distance"),
        F.when(F.col("n_words") >= min_common_words, js_distance(
            _shares(F.col("common"), F.col("n_words")), F.col("ref_common")))
        .alias("word_distance"),
        ((F.col("n_words") < min_words)
         | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))
        .alias("base_failed"))
    near = ((F.coalesce("class_distance", F.lit(0.0)) <= max_class_distance)
            & (F.coalesce("word_distance", F.lit(0.0)) <= max_word_distance))
    return df.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                     "n_repeat_words", "base_failed", (~F.col("base_failed") & near).alias("kept"),
                     "class_distance", "word_distance")


def keep_good(documents: DataFrame) -> DataFrame:
    """``documents`` without those the quality rules reject, columns unchanged."""
    bad = (quality_verdicts(documents.select("doc_id", "text", "lang"))
           .where(~F.col("kept")).select("doc_id"))
    return documents.join(bad, "doc_id", "left_anti").select(*documents.columns)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document of the corpus."""
    return quality_verdicts(corpus_table(spark, data_dir, "documents", "doc_id", "text", "lang"))
