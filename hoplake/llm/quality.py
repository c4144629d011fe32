"""Quality rules with cutoffs calibrated to bound the false rejection rate.

Each rule compares a text metric with a nominal threshold, and a stratum's cutoffs are those
thresholds scaled by one factor. Each factor's false rejections are checked by an exact binomial
test on labelled documents not used to design the rules (Angelopoulos et al., "Learn then Test",
2021). A looser factor never rejects more, so a stratum's tests form a fixed sequence that needs no
correction; a Bonferroni correction is applied across strata. Only built-in expressions are used.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoplake.frames import unique_column_name
from hoplake.llm.columns import let, with_struct_fields, split_words
from hoplake.operators.joins import join_summary
from hoplake.operators.ranking import top_per_group
from hoplake.scratch import materialize

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_exclamations",
)
# Rule name -> (numerator column, denominator column, nominal threshold).
QUALITY_RULES = {
    "symbols": ("n_symbols", "n_words", 0.1),
    "duplicate_lines": ("n_dup_lines", "n_lines", 0.3),
    "repeated_words": ("n_repeat_words", "n_words", 0.4),
    "capitals": ("n_capitals", "word_chars", 0.2),
    "exclamations": ("n_exclamations", "n_words", 0.2),
    "word_length": ("word_chars", "n_words", 10.0),
}
CUTOFF_FACTORS = tuple(2 ** (step / 4) for step in range(-8, 17))


def measure_quality(
    docs: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    text_col: str = "text",
) -> DataFrame:
    """Add ``COUNT_COLUMNS`` for the full text, and ``base_failed`` if too short or repetitive.

    Blank lines are ignored, and ``n_dup_lines`` counts lines that duplicate an earlier one.
    ``n_repeat_words`` counts the words covered by trigrams that occur more than once.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def compute_counts(words: Column, lines: Column) -> Column:
        counts = (
            F.size(words),
            F.length(F.array_join(words, "")),
            F.regexp_count(text, F.lit("[#*$%&|<>]")),
            F.size(lines) - F.size(F.array_distinct(lines)),
            _count_repeated_words(words),
            F.size(lines),
            F.regexp_count(text, F.lit(r"\p{Lu}")),
            F.regexp_count(text, F.lit("!")),
        )
        named_counts = zip(counts, COUNT_COLUMNS, strict=True)
        return F.struct(
            *(count.cast("long").alias(name) for count, name in named_counts)
        )

    counts_struct = F.zip_with(
        F.array(split_words(text)), F.array(lines), compute_counts
    )[0]
    is_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    metrics = with_struct_fields(docs, counts_struct, COUNT_COLUMNS)
    return metrics.withColumn(
        "base_failed", (F.col("n_words") < min_words) | is_repetitive
    )


def calibrate_cutoffs(
    holdout: DataFrame,
    is_good: Column,
    stratum: Column,
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
    rules: Mapping[str, tuple[str, str, float]] = QUALITY_RULES,
    factors: Sequence[float] = CUTOFF_FACTORS,
) -> DataFrame:
    """Select a cutoff ``factor`` per ``stratum`` from labelled documents with quality metrics.

    With the given confidence, the rules reject at most ``max_false_rejection`` of the good
    documents that pass the base filter, in all strata simultaneously. Among the factors that pass
    the test, each stratum uses the one with the fewest holdout errors, or the middle one on a tie.
    Output rows also include the ``good``, ``bad`` and ``*_rejected`` counts and the ``p_value``.
    Each input row is one trial, so deduplicate first; rows with a null label are ignored. Strata
    with too few labels for any factor to pass are omitted.
    """
    sorted_factors = F.lit(sorted(map(float, factors)))
    severity = _most_violated_rule(rules)["severity"]
    exceeded_count = let(
        severity,
        lambda value: F.size(F.filter(sorted_factors, lambda factor: value > factor)),
    )
    histogram = materialize(
        holdout.filter(~F.col("base_failed") & is_good.isNotNull())
        .select(
            stratum.alias("stratum"),
            exceeded_count.alias("exceeded"),
            is_good.alias("is_good"),
        )
        .groupBy("stratum", "exceeded")
        .agg(
            F.count_if("is_good").alias("good"),
            F.count_if(~F.col("is_good")).alias("bad"),
        )
    )
    alpha = (1 - confidence) / max(histogram.select("stratum").distinct().count(), 1)

    is_rejected = (F.col("exceeded") > F.col("step")).cast("int")
    candidates = (
        histogram.select("*", F.posexplode(sorted_factors).alias("step", "factor"))
        .groupBy("stratum", "factor")
        .agg(
            F.sum("good").alias("good"),
            F.sum("bad").alias("bad"),
            F.sum(is_rejected * F.col("good")).alias("good_rejected"),
            F.sum(is_rejected * F.col("bad")).alias("bad_rejected"),
        )
    )
    p_value = binomial_cdf(F.col("good_rejected"), F.col("good"), max_false_rejection)
    # Skip the CDF when rejections exceed the expected count, since the p-value is then above 0.5.
    may_pass = F.col("good_rejected") <= F.col("good") * max_false_rejection
    valid_factors = candidates.withColumn("p_value", F.when(may_pass, p_value))
    valid_factors = valid_factors.filter(F.col("p_value") <= alpha)

    errors = F.col("good_rejected") + F.col("bad") - F.col("bad_rejected")
    mean_log_factor = F.avg(F.log("factor")).over(Window.partitionBy("stratum", errors))
    with_tiebreaker = valid_factors.withColumn(
        "off_middle", F.round(F.abs(F.log("factor") - mean_log_factor), 9)
    )
    best = top_per_group(
        with_tiebreaker, ["stratum"], [errors, "off_middle", F.desc("factor")], 1
    )
    return best.drop("off_middle", "rank_no")


def apply_cutoffs(
    metrics: DataFrame,
    cutoffs: DataFrame,
    stratum: Column,
    rules: Mapping[str, tuple[str, str, float]] = QUALITY_RULES,
) -> DataFrame:
    """Add a ``kept`` flag and a rejection ``reason`` to the output of ``measure_quality``.

    The reason is ``base`` or the most violated rule. A metric equal to its cutoff passes. Null is
    treated as its own stratum, and strata without cutoffs apply only the base filter.
    """
    key_col = unique_column_name("stratum", metrics)
    factor_col = unique_column_name("factor", metrics)
    factors = cutoffs.select(
        F.col("stratum").alias(key_col), F.col("factor").alias(factor_col)
    )
    violation = _most_violated_rule(rules)
    exceeds_cutoff = violation["severity"] > F.col(factor_col)
    reason = F.when(F.col("base_failed"), "base").when(
        exceeds_cutoff, violation["rule"]
    )
    return (
        join_summary(metrics.withColumn(key_col, stratum), factors, [key_col], "left")
        .withColumns({"kept": reason.isNull(), "reason": reason})
        .drop(key_col, factor_col)
    )


def binomial_cdf(successes: Column, trials: Column, rate: float) -> Column:
    """Return the exact probability of at most ``successes`` successes, summed in log space."""

    def add_term(acc: Column, count: Column) -> Column:
        term = acc["term"] + F.log((trials - count + 1) / count * (rate / (1 - rate)))
        total = F.greatest(acc["total"], term) + F.log1p(
            F.exp(-F.abs(acc["total"] - term))
        )
        return F.struct(term.alias("term"), total.alias("total"))

    log_prob_zero = trials * F.log1p(F.lit(-rate))
    counts = F.array_remove(F.sequence(F.lit(0), successes), 0)
    initial = F.struct(log_prob_zero.alias("term"), log_prob_zero.alias("total"))
    return F.exp(F.aggregate(counts, initial, add_term)["total"])


def _most_violated_rule(rules: Mapping[str, tuple[str, str, float]]) -> Column:
    """Return the ``rule`` and ``severity`` (metric / threshold) with the highest severity."""
    severities = [
        F.struct(
            (F.try_divide(numerator, denominator) / threshold).alias("severity"),
            F.lit(name).alias("rule"),
        )
        for name, (numerator, denominator, threshold) in rules.items()
    ]
    return F.array_max(F.array(*severities))


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated trigrams, sorting position-tagged trigrams to group duplicates."""

    def build_trigram(pos: Column) -> Column:
        return F.concat_ws(" ", words[pos], words[pos + 1], words[pos + 2], pos)

    def count_covered_words(sorted_trigrams: Column) -> Column:
        def is_repeated(entry: Column, index: Column) -> Column:
            trigram = F.rtrim(entry, F.lit("0123456789"))
            prev_entry = F.get(sorted_trigrams, index - 1)
            next_entry = F.get(sorted_trigrams, index + 1)
            return let(
                trigram,
                lambda prefix: prev_entry.startswith(prefix)
                | next_entry.startswith(prefix),
            )

        repeated = F.filter(sorted_trigrams, is_repeated)
        starts = F.transform(
            repeated, lambda entry: F.substring_index(entry, " ", -1).cast("int")
        )
        positions = F.transform(starts, lambda start: F.sequence(start, start + 2))
        return F.size(F.array_distinct(F.flatten(positions)))

    trigrams = F.transform(F.sequence(F.lit(0), F.size(words) - 3), build_trigram)
    return F.when(
        F.size(words) > 3, let(F.sort_array(trigrams), count_covered_words)
    ).otherwise(0)
