"""Quality filters whose cutoffs have a statistical guarantee on the false rejection rate.

Two base rules are fixed: a document needs at least 50 words, and at most half of them may be in
repeated trigrams. The other rules apply cutoffs to ratios such as the symbol ratio. Per stratum:

1. A third of the labelled texts form the tuning set, used to propose a cutoff for each rule.
2. The rest form the holdout set. The proposed cutoffs are tested on it jointly, in steps from the
   most relaxed down to the proposed values. A step is certified if the exact binomial upper bound
   on its false rejection rate is within the limit.
3. The certified step with the highest net benefit on the holdout set is applied.

Rejections grow monotonically across steps, so they form a fixed testing sequence and share one
error budget; a Bonferroni correction divides the budget among the strata (Angelopoulos et al.,
"Learn then Test", 2021). Everything here uses built-in DataFrame functions and runs in the JVM.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crewlens.functions.expressions import or_empty_string, or_false, safe_divide
from crewlens.llm.binomial import upper_bound
from crewlens.llm.columns import (
    WORD_PATTERN,
    wrap_in_struct,
    doc_id,
    doc_key,
    sanitized_text,
    split_words,
)
from crewlens.llm.lineage import materialize_and_clean_up, written_down
from crewlens.runtime.skew import skew_aware_join

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Each rule is a ratio of two counts (numerator, denominator); higher is worse.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "non_letters": ("n_non_letters", "word_chars"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
}

_GRID_SIZE = 1000
_RELAXATION_FACTORS = (8.0, 4.0, 3.0, 2.0, 1.5, 1.25, 1.1, 1.0)

# Maximum size of the labelled-id bitmap in 64-bit words, regardless of the number of labels.
_BITMAP_WORDS = 1 << 18


@dataclass(frozen=True)
class RiskLimit:
    """Caps every stratum's false rejection rate at ``false_rejection``, with joint ``confidence``.

    The rate is measured over distinct texts that pass the base rules. When choosing among cutoffs
    within the limit, one false rejection costs as much as ``cost_of_good`` false acceptances.
    """

    false_rejection: float = 0.05
    confidence: float = 0.95
    cost_of_good: float = 10.0


def _sorted_windows(words: Column) -> Column:
    """Return each word trigram's 64-bit hash and start index, sorted so duplicates are adjacent."""

    def hash_window(word: Column, i: Column) -> Column:
        digest = F.xxhash64(word, words[i + 1], words[i + 2])
        return F.struct(digest.alias("digest"), i.alias("start"))

    start_words = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    return F.sort_array(F.transform(start_words, hash_window))


def _count_repeated_words(windows: Column) -> Column:
    def is_duplicate(window: Column, i: Column) -> Column:
        before = F.get(windows, i - 1)
        after = F.get(windows, i + 1)
        return (window.digest == before.digest) | (window.digest == after.digest)

    covered = F.transform(
        F.filter(windows, is_duplicate).start, lambda i: F.array(i, i + 1, i + 2)
    )
    return F.size(F.array_distinct(F.flatten(covered)))


def _stratum(col_name: str) -> Column:
    return or_empty_string(F.col(col_name).cast("string")).alias("stratum")


def _with_counts(df: DataFrame) -> DataFrame:
    """Replace ``text`` with the counts used by the rules and a ``base_failed`` flag."""
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    split_cols = {
        "words": split_words(text),
        "lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
    }
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(F.col("windows")),
        "n_lines": F.size(lines),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_non_letters": F.regexp_count(text, F.lit(r"[^\p{L}\p{M}\x20\x09-\x0D]")),
    }
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    passthrough_cols = df.drop("text").columns
    return (
        df.withColumns(split_cols)
        .withColumn("windows", _sorted_windows(words))
        .select(
            *passthrough_cols,
            *(n.cast("long").alias(name) for name, n in counts.items())
        )
        .withColumn("base_failed", (n_words < MIN_WORDS) | is_repetitive)
    )


def text_counts(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Return ``doc``, ``stratum``, the rule input counts and ``base_failed`` for each row."""
    return _with_counts(docs.select(doc_key(), _stratum(stratum), sanitized_text()))


def _rule_ratio(rule: str) -> Column:
    return safe_divide(*map(F.col, RULES[rule]))


def _is_rejected(cutoffs: Column) -> Column:
    violations = [
        or_false(_rule_ratio(rule) > F.try_element_at(cutoffs, F.lit(rule)))
        for rule in RULES
    ]
    return F.greatest(*violations)


def _propose_cutoffs(tuning_set: DataFrame, cost_of_good: float) -> DataFrame:
    """Return each stratum's ``proposed`` cutoffs, for the rules with a positive net benefit.

    Ratios are binned on a fixed grid, and each cutoff is the midpoint between the last accepted
    and the first rejected bin.
    """
    bins = [
        F.struct(
            F.lit(rule).alias("rule"),
            F.ceil(_rule_ratio(rule) * _GRID_SIZE).alias("cell"),
        )
        for rule in RULES
    ]
    desc_window = Window.partitionBy("stratum", "rule").orderBy(F.desc("cell"))
    midpoint = (F.col("cell") - 1 + F.lead("cell").over(desc_window)) / (2 * _GRID_SIZE)
    return (
        tuning_set.select("stratum", "good", F.inline(F.array(*bins)))
        .groupBy("stratum", "rule", "cell")
        .agg(F.sum(F.when(F.col("good"), -cost_of_good).otherwise(1)).alias("benefit"))
        .withColumns(
            {"benefit": F.sum("benefit").over(desc_window), "cutoff": midpoint}
        )
        .filter((F.col("benefit") > 0) & F.col("cutoff").isNotNull())
        .groupBy("stratum", "rule")
        .agg(F.max(F.struct("benefit", "cutoff")).cutoff.alias("cutoff"))
        .groupBy("stratum")
        .agg(F.sort_array(F.collect_list(F.struct("rule", "cutoff"))).alias("proposed"))
    )


def certify_cutoffs(
    counts: DataFrame, labels: DataFrame, limit: RiskLimit
) -> DataFrame:
    """Return one row per stratum with certified ``cutoffs`` (a map from rule to maximum ratio).

    ``counts`` come from ``text_counts``, and ``labels`` has ``doc_id`` and ``quality`` (1 is good).
    Each row includes the holdout metrics ``n_good``, ``n_good_rejected``, ``n_bad_rejected`` and
    ``risk_bound``. Null ids and labels are ignored. Duplicate texts are not independent trials,
    so they are counted once, and treated as good if any copy is labelled good.
    """
    doc_labels = labels.groupBy(doc_id()).agg(
        F.max(F.col("quality").cast("int") > 0).alias("good")
    )
    count_cols = sorted({name for pair in RULES.values() for name in pair})
    labelled = written_down(
        counts.filter(~F.col("base_failed"))
        .select("doc.*", "stratum", *count_cols)
        .distinct()
        .join(doc_labels.dropna(), "doc_id")
        .groupBy("stratum", "text_hash", *count_cols)
        .agg(F.max("good").alias("good"))
    )
    is_tuning = F.pmod("text_hash", F.lit(3)) == 0
    proposals = written_down(
        _propose_cutoffs(labelled.filter(is_tuning), limit.cost_of_good)
    )
    alpha = (1 - limit.confidence) / max(1, proposals.count())

    proposed = F.map_from_entries("proposed")
    cutoffs = F.transform_values(
        proposed, lambda _, cutoff: cutoff * F.col("looseness")
    )
    good, rejected = F.col("good"), F.col("rejected")
    risk_bound = upper_bound(F.col("n_good_rejected"), F.col("n_good"), F.lit(alpha))
    benefit = F.col("n_bad_rejected") - limit.cost_of_good * F.col("n_good_rejected")
    metrics = ["n_good", "n_good_rejected", "n_bad_rejected", "risk_bound"]
    best = F.max_by(
        F.struct(cutoffs.alias("cutoffs"), *metrics), F.struct(benefit, "looseness")
    )
    return (
        skew_aware_join(
            labelled.filter(~is_tuning),
            proposals,
            "stratum",
            "inner",
            spread_by="text_hash",
        )
        .withColumn("looseness", F.explode(F.lit(list(_RELAXATION_FACTORS))))
        .withColumn("rejected", _is_rejected(cutoffs))
        .groupBy("stratum", "proposed", "looseness")
        .agg(
            F.count_if(good).alias("n_good"),
            F.count_if(good & rejected).alias("n_good_rejected"),
            F.count_if(~good & rejected).alias("n_bad_rejected"),
        )
        .withColumn("risk_bound", risk_bound)
        .filter((F.col("risk_bound") <= limit.false_rejection) & (benefit > 0))
        .groupBy("stratum")
        .agg(best.alias("best"))
        .select("stratum", "best.*")
    )


def _is_kept() -> Column:
    return ~F.col("base_failed") & ~_is_rejected(F.col("cutoffs"))


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    limit: RiskLimit = RiskLimit(),
    stratum: str = "lang",
) -> DataFrame:
    """Return ``doc_id``, the ``COUNTS``, ``base_failed``, ``kept`` and ``risk_bound`` per row.

    A stratum without certified cutoffs (e.g. with too few labels) is evaluated on the base rules
    only and has a null ``risk_bound``. Null and empty strata are treated as one. A ratio equal to
    its cutoff passes. Null or empty text has no words and fails. Rows with null or duplicate ids
    are evaluated normally, and empty input returns an empty result.
    """
    counts = written_down(text_counts(docs, stratum))
    certified = written_down(certify_cutoffs(counts, labels, limit))
    return skew_aware_join(counts, certified, "stratum", spread_by="doc").select(
        "doc.doc_id", *COUNTS, "base_failed", _is_kept().alias("kept"), "risk_bound"
    )


def prefilter_labelled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return all labelled rows of ``docs``, plus a few false positives from id hash collisions.

    Unlike the ids themselves, their bitmap can always be broadcast, so no text is shuffled.
    """
    id_hash = F.xxhash64(doc_id())
    word_index = F.pmod(F.shiftright(id_hash, 6), F.lit(_BITMAP_WORDS)).alias("word")
    bit_index = F.pmod(id_hash, F.lit(64)).cast("int")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    bitmap = labels.groupBy(word_index).agg(F.bit_or(bit_mask).alias("bits"))
    joined = wrap_in_struct(docs, word_index, bit_mask.alias("bit")).join(
        F.broadcast(bitmap), "word"
    )
    return joined.filter(F.col("bits").bitwiseAND(F.col("bit")) != 0).select("row.*")


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    limit: RiskLimit = RiskLimit(),
    stratum: str = "lang",
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, unchanged.

    Certification computes counts for labelled texts only, since no others affect the cutoffs.
    Counts are then computed for every text to apply the cutoffs, without shuffling any text.
    """

    def certify() -> DataFrame:
        counts = text_counts(prefilter_labelled(docs, labels), stratum)
        return certify_cutoffs(written_down(counts), labels, limit)

    certified = materialize_and_clean_up(docs.sparkSession, certify).select(
        "stratum", "cutoffs"
    )
    wrapped = wrap_in_struct(docs, doc_key(), _stratum(stratum), sanitized_text())
    counted = _with_counts(
        skew_aware_join(wrapped, certified, "stratum", spread_by="doc")
    )
    # Avoid a filter: predicate pushdown past the counts would re-split the text for every word.
    return counted.select(F.inline(F.when(_is_kept(), F.array("row"))))
