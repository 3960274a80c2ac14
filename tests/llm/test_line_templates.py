"""Tests that boilerplate is removed despite variable fields and prose is kept. All lines are synthetic."""

import re
from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import pytest

from crewlens.llm import queries
from crewlens.llm.line_templates import (
    TemplateConfig,
    drop_recurring_lines,
    dropped_line_report,
    find_recurring_templates,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, read_sample_texts
from tests.support import assert_same_rows, index_by_key, rows

NAMES = ["ana", "bo", "cyd", "dee"]


def page(n):
    """Return the boilerplate lines and content lines for document ``n``."""
    notice = prose(0, 80).split()
    notice[40] = NAMES[n]
    boilerplate = [
        f"Posted by {NAMES[n]} in {NAMES[-n]}ville and filed under news",
        f"2025-01-0{n} write to user{n}@example.org",
        " ".join(notice),
        "Share  this" if n else " Share this\r",
    ]
    near_misses = [
        f"Posted by {prose(n + 9, 7)}",
        f"{n} {n}.5",
        f"twice {NAMES[n % 2]}",
    ]
    return boilerplate, [prose(n + 1, 30), "", *near_misses]


def test_extracts_templates_and_drops_matching_lines(spark, as_if_large):
    pages = [page(n) for n in range(4)]
    docs_df = documents(
        [
            "\n".join([*boilerplate[:2], *content, *boilerplate[2:]])
            for boilerplate, content in pages
        ]
    )
    expected_df = documents(["\n".join(content) for _, content in pages])
    assert_same_rows(rows(drop_recurring_lines(docs_df)), rows(expected_df))
    assert dict(find_recurring_templates(docs_df).collect()) == {
        "Posted by <*> in <*> and filed under news": 4,
        "<*> write to <*>": 4,
        pages[0][0][2].replace(" ana ", " <*> "): 4,
        "Share this": 4,
    }


def replace_words(line, positions, seed):
    """Replace the words at the given positions with random words."""
    replacements = dict(zip(positions, prose(seed, len(positions)).split()))
    return " ".join(
        replacements.get(position, word) for position, word in enumerate(line.split())
    )


def embed_in_documents(snippets):
    """Build one document per snippet: a long unique line followed by the snippet, if non-empty."""
    return documents(
        [
            f"{prose(900 + n, 70)}\n{snippet}".strip()
            for n, snippet in enumerate(snippets)
        ]
    )


def test_long_lines_with_scattered_edits_match_down_to_similarity_threshold(spark):
    positions = [position for position in range(200) if position % 5 in (2, 4)]
    at_threshold = [replace_words(prose(1, 200), positions, 10 + n) for n in range(3)]
    below_threshold = [
        replace_words(prose(2, 200), [3, *positions], 20 + n) for n in range(3)
    ]
    docs_df = embed_in_documents([*at_threshold, *below_threshold])
    assert_same_rows(
        rows(drop_recurring_lines(docs_df)),
        rows(embed_in_documents(["", "", "", *below_threshold])),
    )


@pytest.mark.parametrize("tree", [TemplateConfig(), TemplateConfig(leaf_tokens=500)])
def test_lines_edited_at_different_positions_match_all_pairs_reference(
    spark, as_if_large, tree
):
    rng = Random(1)
    edit_positions = [rng.sample(range(2, 40), rng.randint(6, 18)) for _ in range(90)]
    lines = [
        replace_words(prose(n % 6, 40), positions, 100 + n)
        for n, positions in enumerate(edit_positions)
    ]
    components = {line: {line} for line in lines}
    for a, b in combinations(lines, 2):
        if sum(x == y for x, y in zip(a.split(), b.split())) >= 24:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    expected = [line if len(components[line]) < 3 else "" for line in lines]
    assert 20 < expected.count("") < 80
    assert_same_rows(
        rows(drop_recurring_lines(embed_in_documents(lines), tree)),
        rows(embed_in_documents(expected)),
    )


def test_drops_long_lines_and_passages_shared_by_two_documents(spark):
    long_line = prose(1, 51)
    short_line = prose(2, 50)
    variable_line = prose(3, 60)
    passage = "\n".join(prose(n, 17) for n in (4, 5, 6))
    originals = [long_line, short_line, variable_line, passage]
    docs_df = embed_in_documents(
        [
            *originals,
            f"own\n{long_line}",
            short_line,
            replace_words(variable_line, [9, 30], 7),
            passage,
        ]
    )
    expected_copies = ["own", short_line, "", ""]
    for keep_first, expected_originals in (
        (False, ["", short_line, "", ""]),
        (True, originals),
    ):
        cleaned_df = drop_recurring_lines(docs_df, keep_first=keep_first)
        assert_same_rows(
            rows(cleaned_df),
            rows(embed_in_documents([*expected_originals, *expected_copies])),
        )


def test_keep_first_handles_edge_case_documents(spark):
    long_text = "\n".join(prose(n, 8) for n in range(5000))
    cases = [
        *((100 + n, text, text) for n, text in enumerate(EDGE_CASE_TEXTS)),
        (3, "menu\nfirst\nmenu", "menu\nfirst"),
        (4, "menu", ""),
        (4, f"{long_text}\nmenu", long_text),
        *[(5, "one row\nmenu", "one row")] * 3,
        (6, "echo\necho\necho", "echo\necho\necho"),
        (None, "footer", "footer"),
        (7, "footer\n", ""),
        (8, "\nfooter\n", "\n"),
    ]
    ids, input_texts, expected_texts = zip(*cases)
    cleaned_df = drop_recurring_lines(documents(input_texts, ids), keep_first=True)
    assert_same_rows(rows(cleaned_df), rows(documents(expected_texts, ids)))


def reference_dropped_lines(texts):
    """Return dropped line numbers by document ID, keeping the first occurrence of each template."""

    def mask_variable_tokens(line):
        tokens = re.findall(r"[^\x20\x09-\x0D]+", line)
        is_variable = [bool(re.search("[0-9@]|://", token)) for token in tokens]
        return tuple(
            "<*>" if v and not all(is_variable) else token
            for token, v in zip(tokens, is_variable)
        )

    distinct_texts = list(dict.fromkeys(text for _, text in sorted(texts.items())))
    masked_docs = [
        [mask_variable_tokens(line) for line in text.split("\n")]
        for text in distinct_texts
    ]
    leaves, clusters = defaultdict(set), {}
    for pattern in (
        pattern for patterns in masked_docs for pattern in patterns if pattern
    ):
        leaves[len(pattern), pattern[:2]].add(pattern)
        clusters[pattern] = frozenset([pattern])
    for a, b in (pair for leaf in leaves.values() for pair in combinations(leaf, 2)):
        if b not in clusters[a] and 5 * sum(map(str.__eq__, a, b)) >= max(
            20, 3 * len(a)
        ):
            merged = clusters[a] | clusters[b]
            clusters |= dict.fromkeys(merged, merged)

    occurrences = defaultdict(list)
    shared_token_counts = Counter()
    for doc_index, patterns in enumerate(masked_docs):
        for line_number, pattern in enumerate(patterns):
            if pattern:
                occurrences[clusters[pattern]].append((doc_index, line_number))
    docs_by_cluster = {
        cluster: frozenset(doc_index for doc_index, _ in locations)
        for cluster, locations in occurrences.items()
    }
    passage_candidates = {
        cluster
        for cluster in occurrences
        if len(cluster) == 1 or len(min(cluster)) > 50
    }
    for cluster in passage_candidates:
        shared_token_counts[docs_by_cluster[cluster]] += len(min(cluster))

    def is_recurring(cluster):
        is_passage = (
            cluster in passage_candidates
            and shared_token_counts[docs_by_cluster[cluster]] > 50
        )
        return len(docs_by_cluster[cluster]) >= (2 if is_passage else 3)

    dropped_by_text = {}
    for doc_index, patterns in enumerate(masked_docs):
        recurring_lines = [
            n
            for n, pattern in enumerate(patterns)
            if pattern and is_recurring(clusters[pattern])
        ]
        n_tokens = sum(map(len, patterns))
        is_near_duplicate = (
            n_tokens > 50
            and 5 * sum(len(patterns[n]) for n in recurring_lines) >= 4 * n_tokens
        )
        duplicate_lines = [
            n
            for n in recurring_lines
            if occurrences[clusters[patterns[n]]][0] != (doc_index, n)
        ]
        dropped_by_text[distinct_texts[doc_index]] = (
            [] if is_near_duplicate else duplicate_lines
        )
    return {doc_id: dropped_by_text[text] for doc_id, text in texts.items()}


def test_boilerplate_query_matches_reference_and_drops_few_unique_lines(
    spark, small_dir
):
    texts = read_sample_texts(small_dir)
    actual = index_by_key(queries.boilerplate_free_texts(spark, small_dir), "doc_id")
    assert {
        key: row["dropped_lines"] for key, row in actual.items()
    } == reference_dropped_lines(texts)
    lines_by_doc = {doc_id: text.split("\n") for doc_id, text in texts.items()}
    doc_freq = Counter(
        line for lines in lines_by_doc.values() for line in set(lines) if line.strip()
    )
    dropped_doc_freqs = []
    for doc_id, lines in lines_by_doc.items():
        dropped = set(actual[doc_id]["dropped_lines"])
        assert actual[doc_id]["text"] == "\n".join(
            x for n, x in enumerate(lines) if n not in dropped
        )
        dropped_doc_freqs += [doc_freq[lines[n]] for n in dropped]
    assert len(dropped_doc_freqs) > 200 and dropped_doc_freqs.count(1) < 0.03 * len(
        doc_freq
    )


@pytest.mark.parametrize("leaf_tokens", [3000, 250_000])
def test_dropped_lines_are_independent_of_leaf_token_limit(spark, leaf_tokens):
    rng, words = Random(2), prose(3, 12).split()
    lines = [" ".join(["Log", "entry", *rng.choices(words, k=8)]) for _ in range(600)]
    report_df = dropped_line_report(
        documents(lines), TemplateConfig(leaf_tokens=leaf_tokens), True
    )
    expected = reference_dropped_lines(dict(enumerate(lines)))
    assert dict(report_df.select("doc_id", "dropped_lines").collect()) == expected
    assert 100 < sum(map(len, expected.values())) < 500


def test_preserves_duplicate_and_near_duplicate_documents(spark):
    article = "\n".join(prose(n, 30) for n in range(8))
    edited = [article.replace(prose(n, 1), f"edit{'x' * n}") for n in range(3)]
    docs_df = documents(["short and copied"] * 4 + [article] * 4 + edited)
    assert_same_rows(rows(drop_recurring_lines(docs_df)), rows(docs_df))
