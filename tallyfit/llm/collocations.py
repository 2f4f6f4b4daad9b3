"""Mine collocations by ranking a corpus's frequent phrases by word association strength."""

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, pmod, xxhash64

from tallyfit.functions.literals import array_sql
from tallyfit.llm.phrases import PhraseCounter
from tallyfit.operators.joins import lookup
from tallyfit.operators.top import top_per_group
from tallyfit.sources.scratch import Measured, measure, materialize

SCORE_SCALE = 1_000_000

# "head" is the phrase without its last word, and "tail" is the phrase without its first.
_SUBPHRASE_EXPRS = {
    "head": "substring_index(phrase, ' ', n_words - 1)",
    "tail": "substring_index(phrase, ' ', 1 - n_words)",
}


def mine_collocations(
    documents: DataFrame,
    top_k: int = 2000,
    counter: PhraseCounter = PhraseCounter(),
    nested_percent: int = 50,
) -> DataFrame:
    """Return the ``top_k`` rows of :func:`score_phrases` per language, with a 1-based ``rank``.

    Rows are ordered by ``score`` and ``uses``, both descending, then by the phrase's UTF-8 bytes.
    See :meth:`PhraseCounter.count` for tokenization and edge cases.
    """
    counts = counter.count(documents)
    scored = score_phrases(counts, nested_percent)
    order = [desc("score"), desc("uses"), "phrase"]
    # Phrases may be skewed toward one language, so take a salted top-k before the final ranking.
    salt = pmod(xxhash64("phrase"), lit(math.isqrt(counts.rows // top_k) + 1))
    candidates = top_per_group(
        scored.withColumn("heat", salt), ["lang", "heat"], order, top_k
    )
    ranked = top_per_group(candidates.drop("heat", "position"), ["lang"], order, top_k)
    return ranked.withColumnRenamed("position", "rank")


def score_phrases(counts: Measured, nested_percent: int = 50) -> DataFrame:
    """Return the counted multi-word phrases with their ``score`` and its underlying counts.

    Each two-way split of a phrase gives ``left_uses``, ``right_uses`` and the score
    ``floor(1,000,000 * uses^2 / (left_uses * right_uses))``, computed in exact arithmetic. The
    lowest-scoring split is used, with ties broken by the earliest split. ``lang_words`` is the
    language's total word count. A phrase is excluded if a longer counted phrase containing it
    accounts for at least ``nested_percent`` percent of its occurrences.
    """
    (max_words,) = counts.frame.agg(F.expr("greatest(max(n_words), 2)")).first()
    unigrams = counts.frame.filter("n_words = 1")
    ngrams = measure(
        unigrams.selectExpr("*", "array(uses) AS heads", "array(uses) AS tails")
    )
    scored = []
    for num_words in range(2, max_words + 1):
        ngrams = materialize(
            _with_subphrase_counts(
                counts.frame.filter(f"n_words = {num_words}"), ngrams
            )
        )
        if scored:
            nested = _find_nested_phrases(ngrams.frame, nested_percent)
            scored[-1] = scored[-1].join(nested, ["lang", "phrase"], "anti")
        scored.append(_select_weakest_split(ngrams.frame, num_words))
    totals = counts.frame.filter("n_words = 0").selectExpr("lang", "uses AS lang_words")
    return lookup(reduce(DataFrame.unionByName, scored), measure(totals), ["lang"])


def _with_subphrase_counts(phrases: DataFrame, subphrases: Measured) -> DataFrame:
    """Add the counts of each phrase's prefixes as ``heads`` and of its suffixes as ``tails``.

    ``heads[k]`` is the count for the first ``k + 1`` words, and ``tails[k]`` for the phrase without
    its first ``k`` words. Both arrays extend those of the two subphrases that are one word shorter.
    """
    joined = phrases = phrases.withColumns(
        {side: F.expr(expr) for side, expr in _SUBPHRASE_EXPRS.items()}
    )
    for side in _SUBPHRASE_EXPRS:
        side_counts = subphrases.frame.selectExpr(
            "lang", f"phrase AS {side}", f"{side}s"
        )
        joined = lookup(
            joined, subphrases.narrowed_to(side_counts), ["lang", side], like=phrases
        )
    extended_counts = {
        "heads": F.expr("heads || array(uses)"),
        "tails": F.expr("array(uses) || tails"),
    }
    return joined.withColumns(extended_counts).drop(*_SUBPHRASE_EXPRS)


def _select_weakest_split(phrases: DataFrame, num_words: int) -> DataFrame:
    def build_split_sql(k: int) -> str:
        left, right = f"heads[{k - 1}]", f"tails[{k}]"
        phrase_count, *split_counts = (
            f"CAST({count} AS decimal(19))" for count in ("uses", left, right)
        )
        score = f"({phrase_count} * {phrase_count} * {SCORE_SCALE}) div ({' * '.join(split_counts)})"
        return f"struct({score} AS score, {k} AS cut, {left} AS left_uses, {right} AS right_uses)"

    weakest = F.expr(
        f"array_min({array_sql(map(build_split_sql, range(1, num_words)))})"
    )
    return phrases.withColumn("weakest", weakest).select(
        "lang", "phrase", "uses", "weakest.*"
    )


def _find_nested_phrases(phrases: DataFrame, nested_percent: int) -> DataFrame:
    """Find (n-1)-grams with at least ``nested_percent`` percent of occurrences in one given n-gram.

    Longer phrases cannot be more frequent than these n-grams, so they need not be checked.
    """
    nested = (
        phrases.filter(
            f"100 * uses >= {nested_percent:d} * {subphrase_count}"
        ).selectExpr("lang", f"{_SUBPHRASE_EXPRS[side]} AS phrase")
        for side, subphrase_count in (
            ("head", "heads[n_words - 2]"),
            ("tail", "tails[1]"),
        )
    )
    return DataFrame.union(*nested)
