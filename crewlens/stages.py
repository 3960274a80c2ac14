"""The six pipeline stages, from raw pages to reports. Each commits to the store at most once."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewlens.clock import Clock
from crewlens.errors import StageError
from crewlens.functions.tasks import task_date
from crewlens.models.forest import ForestModel, ForestSettings, fit_forest
from crewlens.models.retrieval import Retrieval, RetrievalSettings
from crewlens.models.shortlists import rank_by_model
from crewlens.models.suitability import BoostingSettings, SuitabilityModel
from crewlens.models.training import TrainingSet
from crewlens.operators import candidates, issues, labels, merge, pages, profiles
from crewlens.operators.augment import reworded_variants, with_variants
from crewlens.operators.effort import ESTIMATE_COLUMNS, estimate_effort
from crewlens.operators.history import (
    active_employees,
    build_employee_features,
    history_tasks,
)
from crewlens.operators.integrity import validate_integrity
from crewlens.operators.issues import FEED_REVISION, FRESHNESS_ORDER, PAGE_REVISION
from crewlens.operators.reports import build_management_reports
from crewlens.runtime.scratch import materialize
from crewlens.runtime.session import run_concurrently
from crewlens.runtime.skew import repartition_small_scan
from crewlens.schemas import (
    CORE_TABLES,
    EMPLOYEES,
    FAILED_PAGES,
    MISSING_KEY_DELIVERIES,
    MISSING_KEY_ISSUES,
    PROJECTS,
    TASKS,
    UNMATCHED_LABELS,
    Table,
)
from crewlens.sources.csv_files import cached_variants, read_label_file
from crewlens.sources.exports import Export, export_reports
from crewlens.sources.pages import read_pages
from crewlens.sources.store import Store

STAGES = ("ingest", "estimate", "tag", "profile", "recommend", "export")

_log = logging.getLogger(__name__)


def _compute_task_changes(
    store: Store, issue_versions: DataFrame, order_by: Sequence[str], clock: Clock
) -> DataFrame:
    """Compute the task upserts for the given issue versions, reading only the matching buckets."""
    batch = issues.get_latest_tasks(issue_versions, order_by)
    existing = store.read_matching(TASKS, batch)
    return merge.build_task_upserts(
        existing, batch, order_by, clock, store.highest_serial(TASKS)
    )


def _merge_issue_versions(
    store: Store,
    issue_versions: DataFrame,
    order_by: Sequence[str],
    rejects: dict[Table, DataFrame],
    clock: Clock,
) -> None:
    """Upsert tasks, employees, projects and rejected records in a single transaction.

    The upserted rows reference only each other, so integrity checks can skip the existing rows.
    """
    changes = {
        TASKS: _compute_task_changes(store, issue_versions, order_by, clock),
        EMPLOYEES: merge.build_employee_upserts(
            store.read(EMPLOYEES), issue_versions, clock
        ),
        PROJECTS: merge.build_project_upserts(
            store.read(PROJECTS), issue_versions, clock
        ),
    } | rejects
    with store.transaction() as transaction:
        tasks, employees, projects, *_ = run_concurrently(
            store.spark,
            lambda table: transaction.upsert(table, changes[table]),
            changes,
        )
        validate_integrity(tasks, employees, projects)


def _get_page_rejects(page_issues: DataFrame) -> dict[Table, DataFrame]:
    return {
        FAILED_PAGES: pages.failed_pages(page_issues),
        MISSING_KEY_ISSUES: pages.keyless_issues(page_issues),
    }


def merge_pages(store: Store, page_issues: DataFrame, clock: Clock) -> None:
    """Upsert tasks, employees and projects from unpacked pages, and quarantine invalid records."""
    _merge_issue_versions(
        store, page_issues, PAGE_REVISION, _get_page_rejects(page_issues), clock
    )


def merge_sources(
    store: Store, page_issues: DataFrame, feed: DataFrame, clock: Clock
) -> None:
    """Upsert unpacked pages and feed deliveries together, keeping each task's latest version."""
    feed_issues = issues.unpack_feed(feed)
    issue_versions = materialize(
        page_issues.unionByName(feed_issues, allowMissingColumns=True)
    )
    is_delivery = F.col("delivery_id").isNotNull()
    rejects = _get_page_rejects(issue_versions.filter(~is_delivery))
    rejects[MISSING_KEY_DELIVERIES] = issues.keyless_deliveries(
        issue_versions.filter(is_delivery)
    )
    _merge_issue_versions(store, issue_versions, FRESHNESS_ORDER, rejects, clock)


def merge_feed(store: Store, feed: DataFrame, clock: Clock) -> DataFrame:
    """Upsert tasks from the feed, quarantine deliveries without a key, and return task changes."""
    feed_issues = issues.unpack_feed(repartition_small_scan(feed))
    changes = _compute_task_changes(store, feed_issues, FEED_REVISION, clock)
    with store.transaction() as transaction:
        transaction.upsert(
            MISSING_KEY_DELIVERIES, issues.keyless_deliveries(feed_issues)
        )
        return transaction.upsert(TASKS, changes)


def ingest(
    store: Store, raw_pages: DataFrame, tracked: DataFrame, clock: Clock
) -> None:
    """Ingest the raw pages of the tracked projects. Raise an error if no page is valid."""
    page_issues = materialize(
        pages.unpack_pages(pages.filter_tracked_pages(raw_pages, tracked))
    )
    pages.require_any_valid_page(page_issues)
    merge_pages(store, page_issues, clock)


def estimate(store: Store) -> DataFrame:
    """Update each task's actual hours, estimate and accuracy flag, and return the tasks."""
    return store.update(TASKS, estimate_effort(store.read(TASKS)), ESTIMATE_COLUMNS)


def tag(
    store: Store,
    label_file: str,
    variants_dir: str,
    clock: Clock,
    settings: ForestSettings = ForestSettings(),
    model_dir: str | None = None,
) -> DataFrame:
    """Train a skill classifier on manual labels, tag every stored task, and return the predictions.

    Augmented variants of the labelled texts are generated once and cached in ``variants_dir``.
    If ``model_dir`` is set, the trained model is saved there and reused by later runs.
    """
    tasks = store.read(TASKS)
    raw_labels = read_label_file(store.spark, label_file)
    if model_dir and ForestModel.is_saved(store.spark, model_dir):
        model = ForestModel.load(store.spark, model_dir)
    else:
        examples = materialize(labels.build_labelled_examples(raw_labels, tasks))
        variants = cached_variants(
            store.spark, variants_dir, lambda: reworded_variants(examples, tasks)
        )
        model = fit_forest(
            TrainingSet.of(with_variants(examples, variants)), settings, model_dir
        )
    tags = materialize(model.predict(tasks.select("task_key", "text"), ["task_key"]))
    with store.transaction() as transaction:
        transaction.replace(
            UNMATCHED_LABELS, labels.find_missing_label_keys(raw_labels, tasks)
        )
        transaction.update(
            TASKS, labels.apply_task_skills(tasks, tags, clock), labels.TAG_COLUMNS
        )
    return tags


def profile(store: Store, clock: Clock) -> DataFrame:
    """Store skill levels and active flags derived from the tasks, and return the employees."""
    updates = profiles.build_employee_profiles(store.read(TASKS), clock)
    return store.replace(
        EMPLOYEES, profiles.apply_profiles(store.read(EMPLOYEES), updates, clock)
    )


def recommend(
    store: Store,
    clock: Clock,
    settings: BoostingSettings = BoostingSettings(),
    model_dir: str | None = None,
    retrieval: RetrievalSettings | None = None,
) -> DataFrame:
    """Rank employees by suitability, then store and return each scored task's eligible candidates.

    The model is fitted once per ``model_dir``, and later runs reuse it to score the current tasks.
    With ``retrieval`` settings, shortlists are approximate and only a fraction of pairs is scored.
    The skill filter and the monthly capacity limit are enforced exactly in both modes.
    """
    tasks = store.read(TASKS)
    employees = store.read(EMPLOYEES)
    passthrough_cols = ("changed_at", "skills")
    if model_dir and SuitabilityModel.is_saved(store.spark, model_dir):
        model = SuitabilityModel.load(store.spark, model_dir)
        inputs = ["task_key", *passthrough_cols, "status", "issue_type", "text"]
        history = materialize(
            model.describe_tasks(history_tasks(tasks, employees).select(inputs))
        )
    else:
        model = SuitabilityModel.fit(tasks, employees, clock, settings)
        history = model.history
        if model_dir:
            model.save(model_dir)
    dated_tasks = history.filter(task_date().isNotNull())
    employee_features = build_employee_features(
        active_employees(employees), tasks, clock
    )
    if retrieval is None:
        shortlists = rank_by_model(
            model, dated_tasks, employee_features, passthrough_cols
        )
    else:
        retrieved = Retrieval.fit(
            model, dated_tasks, employee_features, retrieval
        ).shortlists()
        shortlists = retrieved.join(
            dated_tasks.select("task_key", *passthrough_cols), "task_key"
        )
    eligible_candidates = materialize(
        candidates.surviving_candidates(
            dated_tasks, shortlists, employees, model.longest_hours
        )
    )
    updated_tasks = candidates.apply_candidates(tasks, eligible_candidates, clock)
    store.update(TASKS, updated_tasks, candidates.CANDIDATE_COLUMNS)
    return eligible_candidates


def export(
    store: Store, output_dir: str, clock: Clock, file_format: str = "parquet"
) -> Export:
    """Export the four reports under a unique, date-stamped name."""
    reports = build_management_reports(
        *(store.read(table) for table in CORE_TABLES), clock
    )
    return export_reports(store.spark, reports, output_dir, clock.today, file_format)


@dataclass(frozen=True)
class Run:
    """Inputs, outputs, as-of time and model settings for a pipeline run.

    If ``models_dir`` is set, the first run saves its models there and later runs load them.
    """

    pages_dir: str
    tracked: DataFrame
    label_file: str
    store: Store
    output_dir: str
    clock: Clock
    export_format: str = "parquet"
    forest: ForestSettings = ForestSettings()
    boosting: BoostingSettings = BoostingSettings()
    retrieval: RetrievalSettings | None = None
    models_dir: str | None = None


def run_stages(cfg: Run, first: str = STAGES[0], last: str = STAGES[-1]) -> None:
    """Run the stages in order, raising ``StageError`` with the stage name on the first failure.

    Every stage is safe to rerun, so a failed run can be restarted from the failed stage or any
    earlier one.
    """
    store = cfg.store
    clock = cfg.clock
    variants_dir = f"{cfg.store.root}/variants"
    tagger_dir = cfg.models_dir and f"{cfg.models_dir}/skills"
    ranker_dir = cfg.models_dir and f"{cfg.models_dir}/suitability"
    stage_runners = {
        "ingest": lambda: ingest(
            store, read_pages(store.spark, cfg.pages_dir), cfg.tracked, clock
        ),
        "estimate": lambda: estimate(store),
        "tag": lambda: tag(
            store, cfg.label_file, variants_dir, clock, cfg.forest, tagger_dir
        ),
        "profile": lambda: profile(store, clock),
        "recommend": lambda: recommend(
            store, clock, cfg.boosting, ranker_dir, cfg.retrieval
        ),
        "export": lambda: export(store, cfg.output_dir, clock, cfg.export_format),
    }
    for name in STAGES[STAGES.index(first) : STAGES.index(last) + 1]:
        _log.info("starting stage %s", name)
        try:
            stage_runners[name]()
        except Exception as error:
            raise StageError(name, error) from error
