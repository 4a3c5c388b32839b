"""Group spelling variants by mapping each rare word to its likely canonical form through single-character edits."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    struct,
    translate,
    when,
)

from classwright.llm.pivotal_grams import find_one_edit_pairs
from classwright.llm.rows import quoted_col
from classwright.operators.groups import join_lookup_table
from classwright.session import materialize, eager_shuffle_cleanup

LATIN_LETTERS = r"A-Za-zÀ-ÿ"
MIN_LENGTH = 5


def extract_letter_runs(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    letters: str = LATIN_LETTERS,
    min_length: int = MIN_LENGTH,
) -> DataFrame:
    """Return a ``doc_id`` and ``word`` for every maximal run of at least ``min_length`` characters from ``letters``.

    Only ASCII letters are lowercased. Null and empty texts produce no rows, and long texts are not truncated. Null ids
    and duplicate rows are processed like any others. Other columns are ignored.
    """
    pattern = f"[{letters}]{{{max(min_length, 1)},}}+"
    run = col("run")
    runs = explode(regexp_extract_all(quoted_col(text), lit(pattern), 0)).alias("run")
    # translate() is slow, so use it only for non-ASCII runs, where lower() could change other uppercase letters.
    translated = translate(run, string.ascii_uppercase, string.ascii_lowercase)
    word = when(octet_length(run) == length(run), lower(run)).otherwise(translated)
    return docs.select(quoted_col(id_column).alias("doc_id"), runs).select(
        "doc_id", word.alias("word")
    )


def group_spellings(
    occurrences: DataFrame,
    word: str = "word",
    min_length: int = MIN_LENGTH,
    min_count: int = 3,
    dominance: float = 2,
    list_pairs: int = 1 << 16,
) -> DataFrame:
    """Group spelling variants among words with at least ``min_length`` code points and ``min_count`` occurrences.

    ``n`` is the frequency of a ``word``, and ``n_near`` counts its neighbors at Levenshtein distance 1, measured in
    code points. The most frequent neighbor, with ties broken by code-point order, is the word's ``form`` if its
    frequency ``form_n`` is at least ``dominance`` times ``n``; otherwise both are null. ``root`` is the last word in
    the chain of forms.

    Null words are ignored, duplicate rows count as occurrences, and long words are not truncated. Other columns are
    ignored, and empty input returns an empty result.
    """
    if dominance <= 1:
        raise ValueError(
            "dominance must exceed 1, or two words could be each other's form"
        )
    counts = occurrences.groupBy(quoted_col(word).alias("word")).agg(
        count("*").alias("n")
    )
    with eager_shuffle_cleanup(occurrences.sparkSession):
        # Filter by length after materializing. Predicate pushdown would compute every occurrence twice.
        words = materialize(counts.filter(col("n") >= min_count)).filter(
            length("word") >= min_length
        )
    pairs = find_one_edit_pairs(words, list_pairs)
    pairs = pairs.union(pairs.select("other", "other_n", "word", "n"))
    candidate_form = when(
        col("other_n") >= dominance * col("n"),
        struct((-col("other_n")).alias("lead"), "other"),
    )
    neighbor_stats = pairs.groupBy("word").agg(
        count("*").alias("n_near"), F.min(candidate_form).alias("best")
    )
    neighbor_stats = materialize(
        neighbor_stats.selectExpr(
            "word", "n_near", "best.other AS form", "-best.lead AS form_n"
        )
    )
    joined = words.join(neighbor_stats, "word", "left").join(
        _resolve_roots(neighbor_stats), "word", "left"
    )
    root = coalesce("root", "word").alias("root")
    n_near = coalesce("n_near", lit(0)).alias("n_near")
    return joined.select("word", "form", root, "n", n_near, "form_n")


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Resolve roots by pointer doubling. Counts grow geometrically along a chain, so few iterations are needed."""
    pointers = forms.filter(col("form").isNotNull()).select(
        "word", col("form").alias("root")
    )
    while True:
        next_hops = materialize(
            join_lookup_table(
                pointers, pointers.toDF("root", "beyond"), ["root"], "word", "left"
            )
        )
        if next_hops.filter(col("beyond").isNotNull()).count() == 0:
            return pointers
        pointers = next_hops.select("word", coalesce("beyond", "root").alias("root"))
