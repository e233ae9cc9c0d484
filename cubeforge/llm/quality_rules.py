"""Rejecting text that does not look like its language.

Each document is described by two histograms: its characters by class and its
words by the common words of written languages.  The sums over all documents of
a language are that language's reference, from which symbol runs, word lists,
tables and shouting have a large Jensen-Shannon distance.  Most words of any text
are not common ones, so even a text without a single common word is not far from
its language.  The limit for words is therefore a share of the distance that such
a text has.  Histograms of short texts are noise, so these are judged by their
repetition and length alone.

Everything is a Spark expression on the document's own row; only the small
histograms are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cubeforge.llm.words import SPACE_CHARS
from cubeforge.session import cut_lineage

# The most common words of English, German, French and Spanish.
COMMON_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "for",
    "der", "die", "und", "den", "das", "ist", "zu", "von",
    "le", "la", "les", "des", "et", "une", "que", "est",
    "el", "los", "de", "y", "en", "un", "por", "con",
)
_WINDOW = 5
# Fewer common words than this, expected from a text's length, tell nothing.
_MIN_EXPECTED = 5


def _words(text: Column) -> Column:
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACE_CHARS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+", -1))


def _with_repeated_words(docs: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words in windows of five that occur twice or more
    in the same text."""
    docs = docs.withColumn("_hashes", F.transform("_words", lambda word: F.xxhash64(word)))
    following = [lambda at, k=k: F.get("_hashes", at + k) for k in range(1, _WINDOW)]
    windows = F.transform("_hashes", lambda first, at: F.xxhash64(first, *[f(at) for f in following]))
    docs = docs.withColumn("_windows", F.slice(windows, F.lit(1), F.greatest(F.size("_hashes") - _WINDOW + 1, F.lit(0))))
    places = F.sort_array(F.transform("_windows", lambda value, at: F.struct(value.alias("window"), at.alias("at"))))
    docs = docs.withColumn(
        "_places", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), places)
    )

    def beside(step: int, at: Column) -> Column:
        return F.when(at + step >= 0, F.get("_places", at + step)).getField("window")

    repeated = F.filter("_places", lambda place, at: F.coalesce(
        (place.window == beside(-1, at)) | (place.window == beside(1, at)), place.window == beside(-1, at),
        place.window == beside(1, at), F.lit(False),
    ))
    docs = docs.withColumn("_repeated", F.sort_array(F.transform(repeated, lambda place: place.at)))
    covered = F.transform("_repeated", lambda at, n: F.least(F.lit(_WINDOW), F.coalesce(F.get("_repeated", n + 1) - at, F.lit(_WINDOW))))
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda total, words: total + words)
    return docs.withColumn("n_repeat_words", F.coalesce(total, F.lit(0).cast("long")))


def _measured(docs: DataFrame, text_column: str) -> DataFrame:
    text = F.coalesce(F.col(text_column), F.lit(""))
    docs = docs.withColumn("_words", _words(F.col(text_column)))
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.btrim(line, F.lit(SPACE_CHARS)) != "")
    docs = docs.withColumn("_lines", lines)
    docs = _with_repeated_words(docs)
    docs = docs.withColumn("n_words", F.size("_words").cast("long"))
    docs = docs.withColumn("word_chars", F.length(F.array_join("_words", "")).cast("long"))
    docs = docs.withColumn("n_symbols", F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"))
    docs = docs.withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
    upper, digits, marks = (F.regexp_count(text, F.lit(p)) for p in (r"\p{Lu}", r"\d", r"""[.,;:!?()'"-]"""))
    docs = docs.withColumn("_classes", F.array(F.col("n_symbols"), upper.cast("long"), digits.cast("long"), marks.cast("long")))
    in_classes = F.aggregate("_classes", F.lit(0).cast("long"), lambda total, count: total + count)
    docs = docs.withColumn("_classes", F.concat("_classes", F.array(F.col("word_chars") - in_classes)))
    common = F.array(*[F.lit(word) for word in COMMON_WORDS])
    ranks = F.filter(F.transform("_words", lambda word: F.array_position(common, F.lower(word))), lambda rank: rank > 0)
    docs = docs.withColumn("_ranks", ranks)

    def found(position: int) -> Column:
        return F.size(F.filter("_ranks", lambda rank: rank == position)).cast("long")

    counts = F.array(*[found(position) for position in range(1, len(COMMON_WORDS) + 1)])
    return docs.withColumn("_common", F.concat(counts, F.array(F.col("n_words") - F.size("_ranks"))))


def jensen_shannon(shares: Column, reference: Column) -> Column:
    """Distance of two distributions given as arrays of equal length."""

    def part(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    terms = F.zip_with(shares, reference, lambda p, q: (part(p, q) + part(q, p)) / 2)
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda total, term: total + term), F.lit(0.0)))


def judge_quality(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang",
                  min_words: int = 10, max_repeat_percent: int = 20, min_words_compared: int = 50,
                  max_class_distance: float = 0.35, max_word_share: float = 0.85) -> DataFrame:
    """Counts and verdict for each row of ``docs``: ``doc_id, n_words, word_chars,
    n_symbols, n_dup_lines, n_repeat_words, class_distance, word_distance,
    base_failed, kept``.

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` % of them in windows of five that the text repeats.
    Texts of at least ``min_words_compared`` words are also rejected if their
    ``class_distance`` exceeds ``max_class_distance``, or their ``word_distance``
    exceeds ``max_word_share`` of the distance between their language and a text
    without common words.  The latter needs a language that uses the common words
    often enough to expect some in a text of that length.  Documents without a
    language are compared with each other.  Null and empty texts have no words
    and fail; their distances are null.
    """
    language = F.coalesce(F.concat(F.lit("="), F.col(lang_column)), F.lit(""))
    measured = cut_lineage(
        _measured(docs.select(F.col(id_column).alias("doc_id"), language.alias("_lang"), F.col(text_column).alias("text")), "text")
        .select("doc_id", "_lang", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "_classes", "_common")
    )
    n_classes, n_common = 5, len(COMMON_WORDS) + 1

    def shares(column: str, count: int) -> Column:
        return F.array(*[F.sum(F.get(column, F.lit(i))) / F.nullif(F.sum(total[column]), F.lit(0)) for i in range(count)])

    total = {"_classes": F.col("word_chars"), "_common": F.col("n_words")}
    references = measured.groupBy("_lang").agg(
        shares("_classes", n_classes).alias("_lang_classes"), shares("_common", n_common).alias("_lang_common")
    )
    no_common = F.array(*[F.lit(0.0)] * (n_common - 1), F.lit(1.0))
    references = references.withColumn("_word_limit", max_word_share * jensen_shannon(no_common, F.col("_lang_common")))
    judged = measured.join(references, "_lang")

    def distance(column: str) -> Column:
        own = F.transform(column, lambda count: count / total[column])
        return F.when(F.col("n_words") > 0, jensen_shannon(own, F.col(f"_lang{column}")))

    judged = judged.withColumn("class_distance", distance("_classes")).withColumn("word_distance", distance("_common"))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    expected = F.col("n_words") * (1 - F.element_at("_lang_common", -1))
    strange = (F.col("n_words") >= min_words_compared) & (
        (F.col("class_distance") > max_class_distance)
        | ((expected >= _MIN_EXPECTED) & (F.col("word_distance") > F.col("_word_limit")))
    )
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "class_distance", "word_distance",
        failed.alias("base_failed"), (~failed & ~F.coalesce(strange, F.lit(False))).alias("kept"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Base rules and divergence verdict for every document."""
    return judge_quality(spark.read.parquet(f"{folder}/documents.parquet"))
