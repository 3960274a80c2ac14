"""Top-k set similarity join of required skill sets and employees, scored on overlap and tenure.

The search uses branch and bound. Skills are sorted rarest first, and a *path* is a sequence of
skills in that order. A path's *posting list* holds the employees who have all of its skills, by
descending tenure. Each required set starts at the empty path and scores the first ``k`` employees
in every posting list it visits, raising its *threshold*, the k-th best score so far. A path is
extended with a later skill only if the next employee in its list could reach the threshold by
having that skill and all subsequent required skills. The long posting lists of common skills are
therefore pruned first.

The result is exact. A top-k employee appears in the posting list of every prefix of the skills they
share with the required set, and none of those paths is pruned. They cannot rank behind ``k`` others
in the last of these lists, since all of those would score at least as high.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewlens.functions.expressions import safe_divide
from crewlens.runtime.scratch import materialize, materialize_with_metrics
from crewlens.runtime.skew import top_k_per_group, skew_aware_join

# Computes a score from the fraction of required skills an employee has and their tenure.
ScoreFunction = Callable[[Column, Column], Column]

_ENTRIES_TYPE = "array<struct<loss:double,employee_code:string>>"
_SEARCH_COLUMNS = ("wanted", "asked", "best", "n_compared")


def _seniority_sort_key() -> Column:
    return F.struct((-F.col("tenure")).alias("juniority"), "employee_code")


def _encode_skills_by_rarity(
    required_sets: DataFrame, employees: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Encode required (``asked``) and employee (``held``) skills as id arrays, rarest first.

    Skills that no employee has are dropped.
    """
    employee_skills = employees.select(
        "employee_code", "tenure", F.explode_outer("held").alias("skill")
    )
    required_skills = required_sets.select(
        "wanted", F.explode_outer("wanted").alias("skill")
    )
    frequencies = employee_skills.groupBy("skill").count().orderBy("count", "skill")
    skill_ids = materialize(
        frequencies.select("skill", F.monotonically_increasing_id().alias("at"))
    )
    sorted_ids = F.sort_array(F.collect_list("at"))
    by_set = skew_aware_join(
        required_skills, skill_ids, "skill", spread_by="wanted"
    ).groupBy("wanted")
    by_employee = skew_aware_join(
        employee_skills, skill_ids, "skill", spread_by="employee_code"
    )
    by_employee = by_employee.groupBy("employee_code", "tenure")
    return by_set.agg(sorted_ids.alias("asked")), by_employee.agg(
        sorted_ids.alias("held")
    )


def _is_after_path(skill: Column, path: Column) -> Column:
    return skill > F.coalesce(F.try_element_at(path, F.lit(-1)), F.lit(-1))


def _loss(score_fn: ScoreFunction, n_shared: Column, tenure: Column) -> Column:
    """Return the negated score, so that the best entry sorts first."""
    return -score_fn(safe_divide(n_shared, F.size("wanted")), tenure)


def _scored_entry(score_fn: ScoreFunction, employee: Column) -> Column:
    loss = _loss(
        score_fn,
        F.size(F.array_intersect("asked", employee["held"])),
        employee["tenure"],
    )
    return F.struct(
        loss.alias("loss"), employee["employee_code"].alias("employee_code")
    )


def _meets_top_k_threshold(loss: Column, k: int) -> Column:
    return F.coalesce(loss <= F.get("best", k - 1)["loss"], F.lit(True))


def _make_search_step(
    score_fn: ScoreFunction, k: int
) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Build a search step that scores the first ``k`` employees of each path in ``visits``.

    The step also emits the next visits. Each holds a ``path`` and ``passed_on``, the seniority sort
    key of the first employee not scored in the parent path's posting list.
    """

    def extend_path(node: Column) -> Column:
        def is_viable_extension(skill: Column, position: Column) -> Column:
            max_overlap = F.size(node["path"]) + F.size("asked") - position
            min_loss = _loss(score_fn, max_overlap, -node["next"]["juniority"])
            return _is_after_path(skill, node["path"]) & _meets_top_k_threshold(
                min_loss, k
            )

        def build_visit(skill: Column) -> Column:
            path = F.array_append(node["path"], skill)
            return F.struct(path.alias("path"), node["next"].alias("passed_on"))

        return F.transform(F.filter("asked", is_viable_extension), build_visit)

    rank = F.col("rank")
    employee = F.struct("employee_code", "tenure", "held")
    head = F.collect_list(F.when(rank <= k, employee)).alias("front")
    next_sort_key = F.max(F.when(rank > k, _seniority_sort_key())).alias("next")
    scored = F.flatten(
        F.collect_list(
            F.transform("front", lambda candidate: _scored_entry(score_fn, candidate))
        )
    )
    open_nodes = F.collect_list(
        F.when(F.col("next").isNotNull(), F.struct("path", "next"))
    )
    merged_entries = F.concat(
        "best", F.filter("met", lambda entry: _meets_top_k_threshold(entry["loss"], k))
    )
    next_visits = F.flatten(F.transform("open", extend_path)).alias("visits")

    def run_step(searches: DataFrame, postings: DataFrame) -> DataFrame:
        top_postings = top_k_per_group(
            postings, ["path"], [_seniority_sort_key()], k + 1
        )
        heads = top_postings.groupBy("path").agg(head, next_sort_key)
        visits = searches.select(
            *_SEARCH_COLUMNS, F.explode("visits.path").alias("path")
        )
        return (
            skew_aware_join(visits, heads, "path", spread_by="wanted")
            .groupBy(*_SEARCH_COLUMNS)
            .agg(scored.alias("met"), open_nodes.alias("open"))
            .withColumn(
                "best", F.slice(F.array_distinct(F.sort_array(merged_entries)), 1, k)
            )
            .withColumn("n_compared", F.col("n_compared") + F.size("met"))
            .select(*_SEARCH_COLUMNS, next_visits)
        )

    return run_step


def _extend_queues(postings: DataFrame, searches: DataFrame) -> DataFrame:
    """Build posting lists for the next paths, excluding employees already scored on a prefix."""
    path = F.col("path")
    remaining_skills = F.filter("held", lambda skill: _is_after_path(skill, path))
    child_path = F.explode(
        F.transform(remaining_skills, lambda skill: F.array_append(path, skill))
    )
    visits = searches.select(F.inline("visits")).distinct()
    joined = skew_aware_join(
        postings.withColumn("path", child_path),
        visits,
        "path",
        "inner",
        "employee_code",
    )
    return materialize(
        joined.filter(_seniority_sort_key() >= F.col("passed_on")).drop("passed_on")
    )


def _search_by_single_skills(
    searches: DataFrame, employees: DataFrame, score_fn: ScoreFunction, k: int
) -> DataFrame:
    """Finish searches by joining to employees on each of the rarest required skills.

    Each set-employee pair is deduplicated by keeping only the match on its rarest shared skill.
    """
    max_tenure = employees.agg(F.max("tenure")).first()[0]
    min_loss = _loss(score_fn, F.size("asked") - F.col("place"), F.lit(max_tenure))
    required_skills = searches.select(
        *_SEARCH_COLUMNS, F.posexplode("asked").alias("place", "skill")
    )
    required_skills = materialize(
        required_skills.filter(_meets_top_k_threshold(min_loss, k))
    )
    entry = _scored_entry(score_fn, F.struct("employee_code", "tenure", "held"))
    employee_skills = employees.withColumn("skill", F.explode("held"))
    return (
        skew_aware_join(
            employee_skills,
            required_skills,
            "skill",
            "inner",
            spread_by="employee_code",
        )
        .filter(F.array_min(F.array_intersect("asked", "held")) == F.col("skill"))
        .filter(
            _meets_top_k_threshold(entry["loss"], k) & ~F.array_contains("best", entry)
        )
        .select("wanted", "n_compared", entry.alias("entry"))
    )


def find_top_k_overlaps(
    required_sets: DataFrame, employees: DataFrame, score_fn: ScoreFunction, k: int
) -> DataFrame:
    """Return the top ``k`` employees for each distinct ``wanted`` set, with ``rank`` and ``score``.

    ``employees`` must have ``employee_code``, a ``held`` skill set and ``tenure``. ``score_fn`` must
    be increasing in both arguments, and ties go to the smaller employee code. ``n_compared`` is an
    upper bound on the number of scores computed for the set.

    When most employees have most skills of a large set, paths multiply faster than their posting
    lists shrink. A set with more paths to visit than there are candidates falls back to a join on
    individual skills.
    """
    candidates = top_k_per_group(employees, ["held"], [_seniority_sort_key()], k)
    encoded_sets, encoded_employees = _encode_skills_by_rarity(
        required_sets, materialize(candidates)
    )
    empty_path = F.array().cast("array<long>")
    encoded_employees, (n_candidates,) = materialize_with_metrics(
        encoded_employees.withColumn("path", empty_path), F.count("*")
    )
    initial_state = {
        "best": F.array().cast(_ENTRIES_TYPE),
        "n_compared": F.lit(0).cast("long"),
    }
    searches = encoded_sets.withColumns(
        initial_state | {"visits": F.array(F.struct(empty_path.alias("path")))}
    )

    run_step = _make_search_step(score_fn, k)
    postings = encoded_employees
    results = []
    n_visits = F.size("visits")
    is_active = n_visits.between(1, n_candidates)
    needs_fallback = n_visits > n_candidates
    n_compared = F.col("n_compared") + F.when(needs_fallback, n_candidates).otherwise(0)
    while True:
        searches, (n_active, n_fallback) = materialize_with_metrics(
            run_step(searches, postings).withColumn("n_compared", n_compared),
            F.count_if(is_active),
            F.count_if(needs_fallback),
        )
        finished = searches.filter(~is_active)
        results.append(
            finished.select("wanted", "n_compared", F.explode("best").alias("entry"))
        )
        if n_fallback:
            results.append(
                _search_by_single_skills(
                    searches.filter(needs_fallback), encoded_employees, score_fn, k
                )
            )
        if not n_active:
            break
        searches = searches.filter(is_active)
        postings = _extend_queues(postings, searches)

    ranked = top_k_per_group(reduce(DataFrame.union, results), ["wanted"], ["entry"], k)
    return ranked.select(
        "wanted",
        "rank",
        "entry.employee_code",
        (-F.col("entry.loss")).alias("score"),
        "n_compared",
    )
