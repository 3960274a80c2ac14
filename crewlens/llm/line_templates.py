"""Remove boilerplate lines, including those with varying dates, names or numbers.

Lines are parsed like log messages, using a fixed-depth tree (He et al., "Drain", 2017). Tokens
containing digits or addresses are masked. Each line is routed to a leaf by its token count and
leading tokens, then clustered with the lines that match it in enough positions. The positions
where they differ are the variable fields of their template.

Drain processes a leaf sequentially, so its result depends on input order and a large leaf cannot
be distributed. Here, any two lines that match in enough positions share a template. Small leaves
are clustered within a single task. In large leaves, field frequencies are used to select candidate
lines, which are then compared in tiles. Only spanning edges are emitted.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crewlens.functions.expressions import list_length, evaluate_once
from crewlens.llm.batches import (
    from_bytes_and_offsets,
    to_bytes_and_offsets,
    mix64,
    lengths_to_offsets,
    positions_in_runs,
    run_bounds,
    split_batches_by_bytes,
    rebatch_by_group,
    word_hashes,
)
from crewlens.llm.columns import (
    wrap_in_struct,
    doc_key,
    id_array,
    id_count,
    sanitized_text,
)
from crewlens.llm.components import connected_components
from crewlens.llm.lineage import materialize_and_clean_up, written_down
from crewlens.llm.tiles import compare_in_tiles
from crewlens.runtime.skew import skew_aware_join

WILDCARD = "<*>"

_VARIABLE = "[0-9@]|://"
_LINE_SCHEMA = (
    "doc struct<doc_id long, text_hash long>, line_no int, n_tokens long, shape long, leaf long, "
    "fields binary"
)
_MIN_MATCHING_FIELDS = 4
_LINK_BATCH_LINES = 4096

# Fixed per-line cost in tokens, so the token budget also bounds the rows in a leaf or tile.
_LINE_LOAD = 50


@dataclass(frozen=True)
class TemplateConfig:
    """Settings for parsing lines and detecting recurring templates.

    Every token is a field, regardless of line length. Two lines in a leaf are similar if at least
    a ``similarity`` fraction of their fields match, with a minimum of four. A template is a
    connected component of similar lines, and is recurring if it appears in at least ``min_docs``
    documents. Identical texts count as one document.

    Two documents are enough if they share a passage: more than ``passage_tokens`` tokens, in one or
    more lines, that appear in no other document. Shorter lines count towards a passage only if they
    are identical after masking, since short lines can be similar by chance.

    A text longer than ``passage_tokens`` with at least a ``copy_share`` fraction of its tokens in
    recurring lines is treated as a near duplicate rather than boilerplate, and is left unchanged.

    ``leaf_tokens`` controls the size of clustering tasks and does not affect the result.
    """

    leading_tokens: int = 2
    similarity: float = 0.6
    min_docs: int = 3
    passage_tokens: int = 50
    copy_share: float = 0.8
    leaf_tokens: int = 250_000


def _parse_batch(
    batch: pa.RecordBatch, leading_tokens: int, spelled: bool
) -> pa.RecordBatch:
    doc_lines = pc.split_pattern(batch["text"], "\n")
    lines = pc.ascii_trim_whitespace(doc_lines.flatten())
    is_nonblank = pc.binary_length(lines).to_numpy() > 0
    doc_idx, line_no = (
        indices[is_nonblank]
        for indices in positions_in_runs(doc_lines.value_lengths().to_numpy())
    )
    tokens = pc.ascii_split_whitespace(lines.filter(is_nonblank))
    words = tokens.flatten().dictionary_encode()
    n_tokens = tokens.value_lengths().to_numpy()
    token_ids = words.indices.to_numpy()
    starts = lengths_to_offsets(n_tokens)[:-1]

    # Mask variable tokens, unless that would mask the entire line.
    is_variable = pc.match_substring_regex(words.dictionary, _VARIABLE).to_numpy(False)[
        token_ids
    ]
    is_variable &= ~np.repeat(np.logical_and.reduceat(is_variable, starts), n_tokens)
    vocabulary = pa.concat_arrays(
        [words.dictionary, pa.array([WILDCARD], words.dictionary.type)]
    )
    token_ids = np.where(is_variable, len(words.dictionary), token_ids)

    fields = word_hashes(vocabulary)[token_ids]
    positional_hashes = mix64(fields + positions_in_runs(n_tokens)[1].view(np.uint64))
    prefix_sums = np.cumulative_sum(positional_hashes, include_initial=True).view(
        np.int64
    )
    shape = prefix_sums[starts + n_tokens] - prefix_sums[starts]
    if spelled:
        masked_tokens = pa.ListArray.from_arrays(
            tokens.offsets, vocabulary.take(token_ids)
        )
        return pa.record_batch({"shape": shape, "tokens": masked_tokens})
    return pa.record_batch(
        {
            "doc": batch["doc"].take(doc_idx),
            "line_no": line_no.astype(np.int32),
            "n_tokens": n_tokens.astype(np.int64),
            "shape": shape,
            "leaf": prefix_sums[starts + np.minimum(n_tokens, leading_tokens)]
            - prefix_sums[starts]
            + n_tokens,
            "fields": from_bytes_and_offsets(
                fields.astype("<u4").view(np.uint8), 4 * lengths_to_offsets(n_tokens)
            ),
        }
    )


def _parse_lines(
    docs: DataFrame, config: TemplateConfig, spelled: bool = False
) -> DataFrame:
    """Parse each non-blank line into its ``shape``, ``leaf`` and ``fields``.

    ``shape`` is a hash of the masked line, and ``fields`` holds a four-byte hash per token.
    If ``spelled`` is set, return only the shape and the masked ``tokens`` as strings.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            yield _parse_batch(batch, config.leading_tokens, spelled)

    schema = "shape long, tokens array<string>" if spelled else _LINE_SCHEMA
    return docs.select(doc_key(), sanitized_text()).mapInArrow(parse_batches, schema)


def _find_component_roots(fields: np.ndarray, min_matches: int) -> np.ndarray:
    """Return, for each row, the lowest row index in its connected component of similar rows."""
    roots = np.arange(len(fields))
    unvisited = np.arange(len(fields))
    while len(unvisited) > 1:
        component = [unvisited[0]]
        unvisited = unvisited[1:]
        for row_idx in component:
            if not len(unvisited):
                break
            is_similar = (
                np.count_nonzero(fields[unvisited] == fields[row_idx], axis=1)
                >= min_matches
            )
            component.extend(unvisited[is_similar])
            unvisited = unvisited[~is_similar]
        roots[component] = component[0]
    return roots


def _spanning_links(lines: pa.RecordBatch, threshold: float) -> pa.RecordBatch:
    """Link each ``node`` to its template's first node. Input must be sorted by leaf and node."""
    lines = lines.take(run_bounds(lines["node"].to_numpy())[:-1])
    leaf_sizes = np.diff(run_bounds(lines["leaf"].to_numpy()))
    lines = lines.filter(np.repeat(leaf_sizes > 1, leaf_sizes))
    leaves = lines["leaf"].to_numpy()
    nodes = lines["node"].to_numpy()
    data, offsets = to_bytes_and_offsets(lines["fields"])
    fields = data.view("<u4")
    starts = offsets // 4
    lengths = np.diff(offsets) // 4

    # Prune early: most lines are prose and share too few fields within their leaf to match.
    line_idx, positions = positions_in_runs(lengths)
    field_keys = mix64((leaves[line_idx] + positions).view(np.uint64)) + fields
    _, key_idx, counts = np.unique(field_keys, return_inverse=True, return_counts=True)
    n_shared = np.bincount(line_idx[counts[key_idx] > 1], minlength=len(nodes))
    min_matches = np.maximum(
        np.ceil(np.round(lengths * threshold, 9)), _MIN_MATCHING_FIELDS
    )
    candidates = np.flatnonzero(n_shared >= min_matches)
    roots = nodes.copy()

    for start, stop in pairwise(run_bounds(leaves[candidates], lengths[candidates])):
        leaf_rows = candidates[start:stop]
        matrix = fields[starts[leaf_rows, None] + np.arange(lengths[leaf_rows[0]])]
        roots[leaf_rows] = nodes[
            leaf_rows[_find_component_roots(matrix, min_matches[leaf_rows[0]])]
        ]
    return pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)


def _links_in_small_leaves(lines: DataFrame, config: TemplateConfig) -> DataFrame:
    def find_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, "leaf", _LINK_BATCH_LINES):
            yield _spanning_links(batch, config.similarity)

    by_leaf = lines.withColumnRenamed("shape", "node").repartition("leaf")
    return by_leaf.sortWithinPartitions("leaf", "node").mapInArrow(
        find_links, "node long, root long"
    )


def _shared_fields(shapes: DataFrame, config: TemplateConfig) -> DataFrame:
    """Return shapes with at least ``n_needed`` fields ``shared`` in their leaf, most common first.

    Any field order works if it is consistent within a leaf. The fields of one pivot shape are
    therefore ranked first without being counted, so for its many variants only the differing fields
    need counting. A shape's ``leader`` is the smallest shape containing one of its discriminative
    fields (see ``_telling``).
    """

    def select_fields(matches_pivot: bool) -> Column:
        def build_entry(token: Column, pos: Column) -> Column:
            field = F.xxhash64("leaf", pos, token).alias("field")
            is_selected = (token == F.col("pivot.fields")[pos]) == matches_pivot
            return F.when(
                is_selected, F.struct(field, F.col("pivot.shape").alias("least"))
            )

        return F.array_compact(F.transform("fields", build_entry))

    pivots = shapes.groupBy("leaf").agg(
        F.min(F.struct("shape", "fields")).alias("pivot")
    )
    with_pivots = skew_aware_join(
        shapes, written_down(pivots), "leaf", spread_by="shape"
    )
    non_pivot_fields = with_pivots.select(
        "shape", F.explode(select_fields(matches_pivot=False)["field"]).alias("field")
    )
    field_counts = non_pivot_fields.groupBy("field").agg(
        F.count("*").alias("count"), F.min("shape").alias("least")
    )
    shared_fields = written_down(field_counts.filter(F.col("count") > 1))
    sort_key = F.struct(-F.col("count"), F.struct("field", "least").alias("entry"))
    ranked_fields = skew_aware_join(
        non_pivot_fields, shared_fields, "field", "inner", spread_by="shape"
    ).groupBy("shape")
    ranked_fields = ranked_fields.agg(
        F.sort_array(F.collect_list(sort_key))["entry"].alias("counted")
    )

    min_matches = F.ceil(F.round(F.size("fields") * config.similarity, 9))
    leader = F.array_min(_telling("ranked.least")).alias("leader")
    return (
        with_pivots.join(ranked_fields, "shape", "left")
        .withColumn(
            "n_needed", F.greatest(min_matches, F.lit(_MIN_MATCHING_FIELDS)).cast("int")
        )
        .withColumn(
            "ranked",
            F.concat(
                select_fields(matches_pivot=True), F.coalesce("counted", F.array())
            ),
        )
        .filter(F.size("ranked") >= F.col("n_needed"))
        .select(
            "leaf", "shape", "n_needed", F.col("ranked.field").alias("shared"), leader
        )
    )


def _telling(ranked_col: str) -> Column:
    """Return the discriminative fields: all but the ``n_needed - 1`` most common.

    Similar lines must share at least one of these (prefix filtering).
    """
    return F.slice(ranked_col, F.col("n_needed"), F.size(ranked_col))


def _compare_shapes(pairs: DataFrame, shapes: DataFrame, other_col: str) -> DataFrame:
    """Add ``alike``: whether a row shares enough fields with the shape in ``other_col``."""
    other_shapes = shapes.select(
        F.col("shape").alias(other_col), F.col("shared").alias("theirs")
    )
    is_similar = F.array_size(F.array_intersect("shared", "theirs")) >= F.col(
        "n_needed"
    )
    return skew_aware_join(
        pairs, other_shapes, other_col, spread_by="shape"
    ).withColumn("alike", is_similar)


def _group_shapes(shapes: DataFrame) -> DataFrame:
    """Add a ``group`` key for shapes that are guaranteed to share a template.

    Shapes are grouped by their leader if similar to it, otherwise by their most common fields.
    Members of a group need no pairwise comparison, which keeps templates with many variants cheap.
    """
    common_fields_hash = F.xxhash64(F.slice("shared", 1, F.col("n_needed")))
    group = (
        F.when(F.col("alike"), F.col("leader"))
        .otherwise(common_fields_hash)
        .alias("group")
    )
    return _compare_shapes(shapes, shapes, "leader").select(
        "leaf", "shape", "n_needed", "shared", group
    )


def _links_between_groups(
    grouped: DataFrame, shapes: DataFrame, config: TemplateConfig
) -> DataFrame:
    """Link similar shapes per discriminative field, skipping pairs within its largest group."""

    def compare_tile(left: pa.Table, right: pa.Table) -> pa.Table:
        lines = (
            pa.concat_tables([left, right])
            .select(["leaf", "node", "fields"])
            .sort_by("node")
        )
        return pa.table(
            _spanning_links(pa.concat_batches(lines.to_batches()), config.similarity)
        )

    is_mixed = (F.min("group") < F.max("group")).alias("is_mixed")
    mixed_leaves = written_down(
        grouped.groupBy("leaf").agg(is_mixed).filter("is_mixed")
    )
    unresolved = skew_aware_join(
        grouped, mixed_leaves, "leaf", "left_semi", spread_by="shape"
    )
    shape_fields = unresolved.select(
        "shape", "group", F.explode(_telling("shared")).alias("field")
    )
    cross_group_fields = written_down(
        shape_fields.groupBy("field", "group")
        .count()
        .groupBy("field")
        .agg(
            F.count("*").alias("n_groups"),
            F.max(F.struct("count", "group")).alias("largest"),
        )
        .filter(F.col("n_groups") > 1)
    )
    is_active = (F.col("group") != F.col("largest.group")).alias("active")
    candidates = skew_aware_join(
        shape_fields, cross_group_fields, "field", "inner", spread_by="shape"
    )
    members = written_down(
        candidates.select("shape", F.col("field").alias("group"), is_active)
    )
    members = members.join(shapes, "shape").withColumnRenamed("shape", "node")
    load = id_count("fields") + _LINE_LOAD
    return compare_in_tiles(
        members, load, config.leaf_tokens // 2, compare_tile, "node long, root long"
    )


def _links_in_large_leaves(lines: DataFrame, config: TemplateConfig) -> DataFrame:
    shapes = written_down(lines.distinct())
    unpacked = shapes.withColumn("fields", id_array("fields"))
    shared_fields = materialize_and_clean_up(
        lines.sparkSession, lambda: _shared_fields(written_down(unpacked), config)
    )
    grouped = written_down(_group_shapes(shared_fields))
    cross_group_links = _links_between_groups(grouped, shapes, config)
    return connected_components(
        cross_group_links.union(grouped.select("shape", "group"))
    )


def _derive_templates(lines: DataFrame, config: TemplateConfig) -> DataFrame:
    """Map each ``shape`` to its ``template``, omitting shapes that are their own template."""
    leaf_loads = lines.groupBy("leaf").agg(
        F.sum(F.col("n_tokens") + _LINE_LOAD).alias("load")
    )
    large_leaves = written_down(leaf_loads.filter(F.col("load") > config.leaf_tokens))

    def join_large_leaves(how: str) -> DataFrame:
        return skew_aware_join(lines, large_leaves, "leaf", how, "doc").select(
            "leaf", "shape", "fields"
        )

    links = written_down(_links_in_small_leaves(join_large_leaves("left_anti"), config))
    if not large_leaves.isEmpty():
        links = links.union(
            _links_in_large_leaves(join_large_leaves("left_semi"), config)
        )
    return links.toDF("shape", "template")


def _find_recurring(templated_lines: DataFrame, config: TemplateConfig) -> DataFrame:
    """Return each recurring ``template`` with its ``n_docs`` and ``first`` occurrence."""
    n_docs = F.col("n_docs")
    n_tokens = F.col("n_tokens")
    agg_exprs = [F.min(name).alias(name) for name in ("first", "low")]
    agg_exprs += [F.max(name).alias(name) for name in ("n_tokens", "high")]
    doc_pair = F.struct(F.min("text_hash"), F.max("text_hash")).alias("pair")
    repeated = written_down(
        templated_lines.withColumns({"low": F.col("shape"), "high": F.col("shape")})
        .withColumn("first", F.struct("doc", "line_no"))
        .groupBy("template", "doc.text_hash")
        .agg(*agg_exprs)
        .groupBy("template")
        .agg(F.count("*").alias("n_docs"), doc_pair, *agg_exprs)
        .filter(n_docs >= min(2, config.min_docs))
    )
    is_copied = (F.col("low") == F.col("high")) | (n_tokens > config.passage_tokens)
    passages = (
        repeated.filter((n_docs < config.min_docs) & is_copied)
        .withColumn("n_tokens", F.sum(n_tokens).over(Window.partitionBy("pair")))
        .filter(n_tokens > config.passage_tokens)
    )
    recurring = repeated.filter(n_docs >= config.min_docs).unionByName(passages)
    return recurring.select("template", "n_docs", "first")


def _flag_recurring_lines(docs: DataFrame, config: TemplateConfig) -> DataFrame:
    """Return all parsed lines, with ``n_docs`` and ``first`` set for recurring templates."""

    def assign_templates() -> DataFrame:
        lines = written_down(_parse_lines(docs, config))
        templates = _derive_templates(lines, config)
        joined = skew_aware_join(
            lines.drop("leaf", "fields"), templates, "shape", spread_by="doc"
        )
        return joined.withColumn("template", F.coalesce("template", "shape"))

    templated_lines = materialize_and_clean_up(docs.sparkSession, assign_templates)
    return skew_aware_join(
        templated_lines,
        written_down(_find_recurring(templated_lines, config)),
        "template",
        spread_by="doc",
    )


def find_recurring_templates(
    docs: DataFrame, config: TemplateConfig = TemplateConfig()
) -> DataFrame:
    """Return each recurring ``template`` and its ``n_docs``, with ``<*>`` for variable fields."""
    members = (
        _flag_recurring_lines(docs, config)
        .select("shape", "template", "n_docs")
        .dropna()
        .distinct()
    )
    shape_tokens = _parse_lines(docs, config, spelled=True).dropDuplicates(["shape"])
    token = (
        F.when(F.min("col") == F.max("col"), F.min("col"))
        .otherwise(WILDCARD)
        .alias("token")
    )
    ordered_tokens = F.sort_array(F.collect_list(F.struct("pos", "token"))).token
    return (
        members.join(shape_tokens, "shape")
        .select("template", "n_docs", F.posexplode("tokens"))
        .groupBy("template", "n_docs", "pos")
        .agg(token)
        .groupBy("template", "n_docs")
        .agg(F.array_join(ordered_tokens, " ").alias("spelled"))
        .select(F.col("spelled").alias("template"), "n_docs")
    )


def _find_lines_to_drop(
    docs: DataFrame, config: TemplateConfig, keep_first: bool, spared: DataFrame | None
) -> DataFrame:
    is_recurring = F.col("first").isNotNull()
    line_no = F.col("line_no")
    in_first_text = F.col("doc.text_hash") == F.col("first.doc.text_hash")
    should_keep = in_first_text & (line_no == F.col("first.line_no")) & keep_first
    lines_to_drop = (
        _flag_recurring_lines(docs, config)
        .groupBy("doc")
        .agg(
            F.sort_array(
                F.collect_set(F.when(is_recurring & ~should_keep, line_no))
            ).alias("dropped"),
            F.sum(F.when(is_recurring, F.col("n_tokens"))).alias("n_recurring"),
            F.sum("n_tokens").alias("n_all"),
            (F.count("*") / F.size(F.collect_set(line_no))).alias("n_rows"),
        )
    )
    is_long = F.col("n_all") > config.passage_tokens * F.col("n_rows")
    is_near_duplicate = is_long & (
        F.col("n_recurring") / F.col("n_all") >= config.copy_share
    )
    lines_to_drop = lines_to_drop.filter(
        (F.size("dropped") > 0) & ~is_near_duplicate
    ).select("doc", "dropped")
    return (
        lines_to_drop
        if spared is None
        else lines_to_drop.join(spared, "doc", "left_anti")
    )


def _clean_documents(
    docs: DataFrame,
    config: TemplateConfig,
    keep_first: bool,
    spared: DataFrame | None = None,
) -> DataFrame:
    """Return each ``row`` with its cleaned text and its ``dropped`` line numbers."""
    lines_to_drop = materialize_and_clean_up(
        docs.sparkSession, lambda: _find_lines_to_drop(docs, config, keep_first, spared)
    )

    def rebuild_text(all_lines: Column) -> Column:
        kept_indices = F.array_except(
            F.sequence(F.lit(0), F.size(all_lines) - 1), "dropped"
        )
        return F.array_join(F.transform(kept_indices, lambda idx: all_lines[idx]), "\n")

    original_text = F.col("row.text").cast("string")
    cleaned_text = F.when(F.col("dropped").isNull(), original_text).otherwise(
        evaluate_once(F.split(original_text, "\n"), rebuild_text)
    )
    joined = wrap_in_struct(docs, doc_key()).join(lines_to_drop, "doc", "left")
    return joined.withColumn("row", F.col("row").withField("text", cleaned_text))


def drop_recurring_lines(
    docs: DataFrame,
    config: TemplateConfig = TemplateConfig(),
    keep_first: bool = False,
    spared: DataFrame | None = None,
) -> DataFrame:
    """Remove lines that match recurring templates from ``text``, keeping every row.

    With ``keep_first``, each template is kept in the text of the document with the smallest id
    (nulls first, ties broken by text hash). Blank lines are always kept, null text stays null, and
    a short text becomes empty if all its lines are removed. Identical texts get the same result,
    except that documents whose ``doc_key`` is in ``spared`` are left unchanged. Other columns are
    preserved, and empty input returns an empty DataFrame.
    """
    return _clean_documents(docs, config, keep_first, spared).select("row.*")


def dropped_line_report(
    docs: DataFrame, config: TemplateConfig = TemplateConfig(), keep_first: bool = False
) -> DataFrame:
    """Report the lines that ``drop_recurring_lines`` removes from each document.

    Returns ``doc_id``, the cleaned ``text``, ``n_dropped`` and zero-based ``dropped_lines``.
    """
    return _clean_documents(docs.select("doc_id", "text"), config, keep_first).select(
        "row.*",
        list_length("dropped").cast("long").alias("n_dropped"),
        F.coalesce("dropped", F.array()).alias("dropped_lines"),
    )
