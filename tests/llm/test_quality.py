"""Test text counts against SQL, binomial bounds against exact sums, and the risk guarantee."""

from fractions import Fraction
from itertools import pairwise
from math import ceil, comb
from random import Random

import pytest
from pyspark.sql import functions as F

from crewlens.llm import queries
from crewlens.llm.binomial import lower_tail, upper_bound
from crewlens.llm.quality import (
    RULES,
    RiskLimit,
    certify_cutoffs,
    drop_low_quality,
    evaluate_quality,
    prefilter_labelled,
    text_counts,
)
from crewlens.llm.queries_sql import TEXT_COUNTS
from crewlens.runtime.scratch import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, assert_matches_sql, documents, prose
from tests.support import (
    assert_same_rows,
    index_by_key,
    evaluate,
    frame,
    get_query_plan,
    rows,
)

LABELS_SCHEMA = "doc_id long, quality int"


def exact_binomial_cdf(k, n, p):
    p = Fraction(p).limit_denominator(10**12)
    numer, denom = p.as_integer_ratio()
    return (
        sum(comb(n, j) * numer**j * (denom - numer) ** (n - j) for j in range(k + 1))
        / denom**n
    )


def test_exact_tail_at_upper_bound_equals_significance_level(spark):
    cases = [(0, 1), (0, 100), (3, 20), (21, 60), (400, 900), (9, 10)]
    k, n = F.col("k"), F.col("n")
    bounds = evaluate(
        upper_bound(k, n, F.lit(0.01)), "k long, n long", *cases, (5, 5), (0, 0)
    )
    tails = [exact_binomial_cdf(*case, bound) for case, bound in zip(cases, bounds)]
    assert tails == pytest.approx([0.01] * len(cases), rel=1e-6) and bounds[-2:] == [
        1,
        1,
    ]
    midpoint_tail = evaluate(
        lower_tail(k, n, F.lit(0.5)), "k long, n long", (5_000_000, 10_000_001)
    )
    assert midpoint_tail == pytest.approx([0.5], rel=1e-6)


def test_text_counts_match_hand_computed_values(spark):
    [row] = rows(text_counts(documents(["a b c #\n\n \na b c #\nx é* a b c\n \nx"])))
    counts = [
        row[name] for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines")
    ]
    assert counts == [14, 15, 3, 1] and row["n_repeat_words"] == 11


def test_edge_case_text_counts_match_sql_without_python_udfs(spark):
    boundary_texts = [
        prose(1, 49),
        prose(1, 50),
        *(f"{prose(2, n)}{' z' * 30}" for n in (29, 30)),
    ]
    docs = documents(
        [*EDGE_CASE_TEXTS, *boundary_texts, "go go go go", f"{prose(3, 20_000)}\n" * 3]
    )
    decisions = evaluate_quality(docs, frame(LABELS_SCHEMA, []))
    assert_matches_sql(decisions, TEXT_COUNTS, documents=docs.select("doc_id", "text"))
    assert decisions.filter("kept = base_failed OR risk_bound IS NOT NULL").isEmpty()
    assert "Python" not in get_query_plan(text_counts(docs))


def test_cutoffs_are_certified_per_stratum(spark):
    rng = Random(1)

    def make_text(seed, symbol_rate):
        return " ".join(
            w + "#" * (rng.random() < symbol_rate) for w in prose(seed, 60).split()
        )

    # Symbols indicate low quality in prose but not in code. "rare" has too few labels to certify.
    cases = (
        [("prose", 0.02, 1)] * 400 + [("prose", 0.8, 0)] * 40 + [("code", 0.8, 1)] * 300
    )
    cases += [("rare", 0.02, 1)] * 30 + [("rare", 0.8, 0)] * 15
    texts = [make_text(n, symbol_rate) for n, (_, symbol_rate, _) in enumerate(cases)]
    docs = documents(texts, langs=[stratum for stratum, *_ in cases])
    labels = frame(
        LABELS_SCHEMA, [(n, is_good) for n, (*_, is_good) in enumerate(cases) if n % 5]
    )
    decisions = index_by_key(evaluate_quality(docs, labels), "doc_id")
    for n, (stratum, _, is_good) in enumerate(cases):
        assert decisions[n]["kept"] == (is_good or stratum != "prose")
        assert (decisions[n]["risk_bound"] is None) == (stratum != "prose")
    assert 0.01 < decisions[0]["risk_bound"] < 0.05
    assert all(
        row["kept"] for row in rows(evaluate_quality(docs, labels, RiskLimit(0.01)))
    )


def test_drop_low_quality_filters_per_row_and_preserves_columns(spark):
    good_text = prose(1, 60)
    docs = documents(
        [good_text, good_text, "short", good_text, None, ""], [1, 1, 1, None, None, 2]
    )
    labels = frame(LABELS_SCHEMA, [(1, 1), (1, 0), (2, None), (None, 0)])
    filtered = drop_low_quality(docs, labels)
    plan = get_query_plan(filtered)
    assert "hashpartitioning" not in plan and plan.count("sort_array") == 1
    assert_same_rows(rows(filtered), rows(docs.filter(docs.text == good_text)))


def test_job_rejects_low_quality_and_keeps_good_documents(spark, large_dir):
    decisions = queries.quality_decisions(spark, large_dir)
    labels = spark.read.parquet(f"{large_dir}/labels.parquet")
    by_quality = (
        decisions.filter("NOT base_failed").join(labels, "doc_id").groupBy("quality")
    )
    keep_rates = dict(by_quality.agg(F.avg(F.col("kept").cast("int"))).collect())
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.1
    docs = spark.read.parquet(f"{large_dir}/documents.parquet")
    assert_matches_sql(decisions, TEXT_COUNTS, documents=docs)


def test_bitmap_prefilter_keeps_all_labelled_rows_without_shuffling_text(
    spark, as_if_large
):
    docs = (
        spark.range(-50_000, 50_000).toDF("doc_id").withColumn("word", F.lit("extra"))
    )
    labels = docs.filter("doc_id % 10 = 0").select(F.col("doc_id").cast("int"))
    filtered = prefilter_labelled(docs, labels)
    assert filtered.columns == docs.columns and "SortMergeJoin" not in get_query_plan(
        filtered
    )
    assert (
        filtered.filter("doc_id % 10 = 0").count() == 10_000
        and filtered.count() < 10_200
    )
    assert prefilter_labelled(docs, labels.limit(0)).isEmpty()


def brute_force_proposal(samples, cost):
    """Return each rule's best cutoff by trying every midpoint between adjacent non-empty bins."""
    proposal = {}
    for rule in RULES:
        binned = [(ceil(ratios[rule] * 1000), is_good) for ratios, is_good in samples]
        candidates = [
            (
                sum(
                    -cost if is_good else 1
                    for bin_id, is_good in binned
                    if bin_id >= high
                ),
                high - 1 + low,
            )
            for low, high in pairwise(sorted({bin_id for bin_id, _ in binned}))
        ]
        benefit, doubled_midpoint = max(candidates, default=(0, 0))
        if benefit > 0:
            proposal[rule] = doubled_midpoint / 2000
    return proposal


def brute_force_certification(samples, proposal, limit, alpha):
    """Return the highest-benefit relaxed cutoffs that pass an exact binomial test, or None."""
    n_good = sum(is_good for _, is_good in samples)
    accepted = []
    for scale in (8.0, 4.0, 3.0, 2.0, 1.5, 1.25, 1.1, 1.0):
        cutoffs = {rule: cutoff * scale for rule, cutoff in proposal.items()}
        rejected = [
            is_good
            for ratios, is_good in samples
            if any(ratios[r] > cutoffs[r] for r in cutoffs)
        ]
        if exact_binomial_cdf(sum(rejected), n_good, limit.false_rejection) > alpha:
            break
        benefit = rejected.count(False) - limit.cost_of_good * sum(rejected)
        if benefit > 0:
            accepted.append((benefit, scale, cutoffs))
    return max(accepted)[2] if accepted else None


@pytest.mark.parametrize(
    "limit", [RiskLimit(), RiskLimit(0.02, 0.9, cost_of_good=0.02)]
)
def test_cutoffs_match_brute_force_search(spark, large_dir, limit):
    labels = spark.read.parquet(f"{large_dir}/labels.parquet")
    counts = materialize(
        text_counts(queries.read_corpus_table(spark, large_dir, "documents"))
    )
    is_good_by_id = {row["doc_id"]: row["quality"] == 1 for row in rows(labels)}
    strata = {}
    for row in rows(counts.filter("NOT base_failed")):
        if row["doc"]["doc_id"] in is_good_by_id:
            text_hash = row["doc"]["text_hash"]
            samples = strata.setdefault(row["stratum"], ({}, {}))[text_hash % 3 != 0]
            ratios = {
                rule: row[numer] / row[denom] for rule, (numer, denom) in RULES.items()
            }
            was_good = text_hash in samples and samples[text_hash][1]
            samples[text_hash] = ratios, was_good or is_good_by_id[row["doc"]["doc_id"]]
    proposals = {
        name: proposal
        for name, (tuning, _) in strata.items()
        if (proposal := brute_force_proposal(tuning.values(), limit.cost_of_good))
    }
    alpha = (1 - limit.confidence) / len(proposals)
    expected = {
        name: cutoffs
        for name, proposal in proposals.items()
        if (
            cutoffs := brute_force_certification(
                strata[name][1].values(), proposal, limit, alpha
            )
        )
    }
    actual = certify_cutoffs(counts, labels, limit).select("stratum", "cutoffs")
    assert expected and dict(actual.collect()) == expected


def test_drop_low_quality_matches_evaluate_quality(spark, large_dir):
    docs = queries.read_corpus_table(spark, large_dir, "documents")
    labels = spark.read.parquet(f"{large_dir}/labels.parquet")
    expected = evaluate_quality(docs, labels).filter("kept").select("doc_id")
    assert_same_rows(
        rows(drop_low_quality(docs, labels).select("doc_id")), rows(expected)
    )
