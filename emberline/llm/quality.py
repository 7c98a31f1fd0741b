"""Quality rules: a table of thresholds compiled into one Spark projection.

``measures`` adds the counts of a text, ``RULES`` names ratios of them with the
range in which a text passes, and ``verdict`` turns the table into a single
native expression.  No user functions run.

Stop words are judged only in languages with a list (``lang``, where the documents
have this column).  Defined results: a null text has no words; texts with fewer than
``MIN_WORDS`` words fail unless another number is given; each row is judged on its own, so repeated rows get equal results.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.sources.tables import input_table

#: White space as it separates words.
SPACE = r"\x20\x09-\x0D"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: Languages whose frequent function words follow.
LANGUAGES = ("en", "fr", "de", "es")
STOP_WORDS = (
    "the of and to in a is that for it as was with be by on not he i this are or his from at which "
    "le la les de des du et en un une que qui dans pour par sur est au aux ce il "
    "der die das und den von zu mit ist im für auf dem ein eine nicht sich als auch an "
    "el los las y una con para del se su al es lo como más"
).split()
#: As they stand inside and at the start of a sentence.
STOP_FORMS = [*STOP_WORDS, *(w.capitalize() for w in STOP_WORDS)]


class Rule(NamedTuple):
    """A text passes while ``part`` per ``whole`` lies between ``low`` and ``high``."""

    part: str
    whole: str
    low: float
    high: float


RULES = (
    Rule("word_chars", "n_words", 3.0, 10.0),
    Rule("n_symbols", "n_words", 0.0, 0.1),
    Rule("n_stop_words", "n_words", 0.06, 0.6),
    Rule("n_dup_lines", "n_lines", 0.0, 0.5),
)


def _repeated_windows(words: str) -> Column:
    """Sorted (hash, position) of every 3-word window of an array of words."""
    window = F.expr(f"transform(sequence(0, size({words}) - 3), "
                    f"i -> struct(xxhash64({words}[i], {words}[i + 1], {words}[i + 2]) AS h, i AS i))")
    return F.when(F.size(words) >= 3, F.sort_array(window))


#: Positions of the windows whose hash a neighbour in sorted order shares, ascending.
_REPEATS = """sort_array(transform(
    filter(sequence(0, size(_windows) - 1),
           k -> (k > 0 AND _windows[k].h = _windows[greatest(k - 1, 0)].h)
                OR (k < size(_windows) - 1 AND _windows[k].h = _windows[least(k + 1, size(_windows) - 1)].h)),
    k -> _windows[k].i))"""

#: Words in the union of the 3-word windows that start at the given positions.
_COVERED = """CASE WHEN size(_repeats) > 0 THEN 3 + aggregate(
    sequence(0, size(_repeats) - 1), 0,
    (n, k) -> n + CASE WHEN k = 0 THEN 0 ELSE least(3, _repeats[k] - _repeats[greatest(k - 1, 0)]) END)
    ELSE 0 END"""


def measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row per document: its ``doc_id`` and the counts that the rules use.

    n_words, word_chars (characters in words), n_symbols (``#*$%&|<>``),
    n_stop_words, n_lines (with a word), n_dup_lines (equal to an earlier one)
    and n_repeat_words (in 3-word windows found at least twice).  n_stop_words
    is null for languages without a list.
    """
    listed = F.col("lang").isin(*LANGUAGES) if "lang" in docs.columns else F.lit(True)
    content = F.coalesce(F.col(text), F.lit(""))
    split = docs.select(
        "doc_id", listed.alias("_listed"), F.regexp_count(content, F.lit(r"[#*$%&|<>]")).alias("n_symbols"),
        F.array_remove(F.split(content, f"[{SPACE}]+"), "").alias("_words"),
        F.filter(F.split(content, "\n"), lambda line: line.rlike(f"[^{SPACE}]")).alias("_lines"),
    )
    return split.withColumn("_windows", _repeated_windows("_words")) \
        .withColumn("_repeats", F.expr(_REPEATS)) \
        .select(
            "doc_id",
            F.size("_words").cast("long").alias("n_words"),
            F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
            F.col("n_symbols").cast("long").alias("n_symbols"),
            F.when(F.col("_listed"), F.size(F.filter("_words", lambda w: w.isin(STOP_FORMS)))).cast("long").alias("n_stop_words"),
            F.size("_lines").cast("long").alias("n_lines"),
            (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
            F.expr(_COVERED).cast("long").alias("n_repeat_words"),
        )


def base_failed(min_words: int = MIN_WORDS) -> Column:
    """Too few words, or too many of them in repeated windows."""
    return (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def verdict(rules: tuple[Rule, ...] = RULES) -> Column:
    """True where every rule holds; a ratio of nothing to nothing passes, and so does a part that is unknown."""
    held = [F.coalesce(F.col(r.part).between(r.low * F.col(r.whole), r.high * F.col(r.whole)), F.lit(True)) for r in rules]
    return reduce(lambda a, b: a & b, held, F.lit(True))


def judged(docs: DataFrame, rules: tuple[Rule, ...] = RULES, min_words: int = MIN_WORDS) -> DataFrame:
    """The measures of every document with ``base_failed`` and ``kept``."""
    return measures(docs).withColumn("base_failed", base_failed(min_words)) \
        .withColumn("kept", ~F.col("base_failed") & verdict(rules))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return judged(input_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_stop_words", "n_lines")


def good_documents(docs: DataFrame, rules: tuple[Rule, ...] = RULES, min_words: int = MIN_WORDS) -> DataFrame:
    """The documents that pass, all columns kept."""
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc_id"), "text",
                        *(["lang"] if "lang" in docs.columns else []))
    # A filter moves below a projection and would repeat every measure inside its condition;
    # it does not pass one that reads the partition's number.
    told = judged(whole, rules, min_words).withColumn("_part", F.spark_partition_id())
    return told.where(F.col("kept") & (F.col("_part") >= 0)).select("doc_id.*")
