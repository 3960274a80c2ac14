"""Model- and formula-based assignee recommendations under skill and capacity constraints."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens import stages
from crewlens.clock import DEFAULT_CLOCK, Clock
from crewlens.functions.expressions import one_based_position
from crewlens.functions.tasks import task_date
from crewlens.models.backtest import compare_predictions, split_history
from crewlens.models.retrieval import Retrieval, RetrievalSettings
from crewlens.models.scaling import Scaler
from crewlens.models.shortlists import rank_by_model
from crewlens.models.suitability import BoostingSettings, SuitabilityModel
from crewlens.operators import candidates, capacity, history
from crewlens.operators.history import PAIR_FEATURES
from crewlens.operators.ranking import rank_by_formula, rank_for_projects
from crewlens.runtime.scratch import materialize, scratch_path
from crewlens.schemas import EMPLOYEES, RESERVED_HOURS, TASKS
from crewlens.sources.store import Store
from crewlens.sources.tables import read_table, read_tables


def assignment_history_features(
    spark: SparkSession, data_dir: str, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Build the training table of past assignments: seven features and an efficiency target."""
    features = history.build_training_table(
        *read_tables(spark, data_dir, TASKS, EMPLOYEES), clock
    )
    return features.select("task_key", "assignee_code", *PAIR_FEATURES, "target")


def standardized_features(
    spark: SparkSession, data_dir: str, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Standardize the seven features of past assignments to zero mean and unit variance."""
    features = assignment_history_features(spark, data_dir, clock)
    features = materialize(features.select("task_key", *PAIR_FEATURES))
    scaler = Scaler.fit(features, PAIR_FEATURES)
    return features.select("task_key", *map(scaler.scaled, PAIR_FEATURES))


def _load_or_fit_suitability_model(
    spark: SparkSession,
    data_dir: str,
    clock: Clock,
    settings: BoostingSettings,
    model_dir: str | None,
) -> SuitabilityModel:
    """Load the saved model if one exists; otherwise fit one, saving it if ``model_dir`` is set."""
    if model_dir and SuitabilityModel.is_saved(spark, model_dir):
        return SuitabilityModel.load(spark, model_dir)
    model = SuitabilityModel.fit(
        *read_tables(spark, data_dir, TASKS, EMPLOYEES), clock, settings
    )
    if model_dir:
        model.save(model_dir)
    return model


def fit_suitability_model(
    spark: SparkSession,
    data_dir: str,
    clock: Clock = DEFAULT_CLOCK,
    settings: BoostingSettings = BoostingSettings(),
    model_dir: str | None = None,
) -> DataFrame:
    """Load or fit the suitability model, and return each past assignment's target and score."""
    model = _load_or_fit_suitability_model(spark, data_dir, clock, settings, model_dir)
    return model.score(model.history).select(
        "task_key", "assignee_code", "target", "score"
    )


def backtest_effort_predictions(
    spark: SparkSession,
    data_dir: str,
    clock: Clock = DEFAULT_CLOCK,
    settings: BoostingSettings = BoostingSettings(),
    model_dir: str | None = None,
    cutoff: datetime | None = None,
) -> DataFrame:
    """Compare the model's predicted hours with mean baselines on a time-based train/test split.

    The ``cutoff`` defaults to the start of the current quarter. The model is saved to
    ``model_dir``, which must be new, and reloaded from there to make the predictions.
    """
    cutoff = cutoff or datetime(
        clock.today.year, (clock.today.month - 1) // 3 * 3 + 1, 1
    )
    train, test = split_history(
        *read_tables(spark, data_dir, TASKS, EMPLOYEES), clock, cutoff
    )
    model_dir = model_dir or scratch_path(spark, "model")
    SuitabilityModel.fit_assignments(train, settings).save(model_dir)
    return compare_predictions(SuitabilityModel.load(spark, model_dir), train, test)


def _featurize_tasks(model: SuitabilityModel, tasks: DataFrame) -> DataFrame:
    tagged = tasks.filter(F.col("skills").isNotNull())
    model_inputs = tagged.select("task_key", "skills", "status", "issue_type", "text")
    return materialize(model.describe_tasks(model_inputs))


def rank_staff_for_unassigned_tasks(
    spark: SparkSession,
    data_dir: str,
    clock: Clock = DEFAULT_CLOCK,
    settings: BoostingSettings = BoostingSettings(),
    model_dir: str | None = None,
) -> DataFrame:
    """Return the top three active employees per unassigned task by suitability score."""
    tasks, employees = read_tables(spark, data_dir, TASKS, EMPLOYEES)
    model = _load_or_fit_suitability_model(spark, data_dir, clock, settings, model_dir)
    candidate_pool = history.build_employee_features(
        history.active_employees(employees), tasks, clock
    )
    unassigned = tasks.filter(F.col("assignee_code").isNull())
    return rank_by_model(model, _featurize_tasks(model, unassigned), candidate_pool)


def _fit_retrieval(
    model: SuitabilityModel, data_dir: str, clock: Clock, settings: RetrievalSettings
) -> Retrieval:
    tasks, employees = read_tables(
        model.history.sparkSession, data_dir, TASKS, EMPLOYEES
    )
    candidate_pool = history.build_employee_features(
        history.active_employees(employees), tasks, clock
    )
    return Retrieval.fit(
        model, _featurize_tasks(model, tasks), candidate_pool, settings
    )


def approx_learned_shortlists(
    spark: SparkSession,
    data_dir: str,
    clock: Clock = DEFAULT_CLOCK,
    settings: BoostingSettings = BoostingSettings(),
    model_dir: str | None = None,
    retrieval: RetrievalSettings = RetrievalSettings(),
) -> DataFrame:
    """Approximate the top three active employees per tagged task by scoring a subset of pairs."""
    model = _load_or_fit_suitability_model(spark, data_dir, clock, settings, model_dir)
    return _fit_retrieval(model, data_dir, clock, retrieval).shortlists()


def audit_learned_shortlists(
    spark: SparkSession,
    data_dir: str,
    clock: Clock = DEFAULT_CLOCK,
    settings: BoostingSettings = BoostingSettings(),
    model_dir: str | None = None,
    retrieval: RetrievalSettings = RetrievalSettings(),
) -> DataFrame:
    """Compare approximate and exact shortlists on quality and scoring cost, by skill count."""
    model = _load_or_fit_suitability_model(spark, data_dir, clock, settings, model_dir)
    return _fit_retrieval(model, data_dir, clock, retrieval).audit()


def _store_candidates(store: Store, accepted: DataFrame) -> DataFrame:
    scored = accepted.withColumn("scored", F.lit(True))
    tasks = store.read(TASKS).join(scored, "task_key", "left").fillna({"scored": False})
    return tasks.select(
        "task_key", "scored", "candidates", "assignee_in_candidates", "modified_at"
    )


def recommend_assignees(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    clock: Clock = DEFAULT_CLOCK,
    settings: BoostingSettings = BoostingSettings(),
    model_dir: str | None = None,
) -> DataFrame:
    """Store up to three model-ranked candidates per past task, and return all tasks' candidates."""
    store = Store(spark, store_dir, data_dir)
    return _store_candidates(store, stages.recommend(store, clock, settings, model_dir))


def approx_recommend_assignees(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    clock: Clock = DEFAULT_CLOCK,
    settings: BoostingSettings = BoostingSettings(),
    model_dir: str | None = None,
    retrieval: RetrievalSettings = RetrievalSettings(),
) -> DataFrame:
    """Store candidates from approximate shortlists, applying exact skill and capacity checks."""
    store = Store(spark, store_dir, data_dir)
    return _store_candidates(
        store, stages.recommend(store, clock, settings, model_dir, retrieval)
    )


def _build_formula_candidate_pool(
    tasks: DataFrame, employees: DataFrame, clock: Clock
) -> DataFrame:
    active = history.active_employees(employees)
    return history.build_employee_features(active, tasks, clock, "profile_tenure")


def top_candidates(
    spark: SparkSession, data_dir: str, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Return the top three active employees per past task by skill match and tenure."""
    tasks, employees = read_tables(spark, data_dir, TASKS, EMPLOYEES)
    past_tasks = history.history_tasks(tasks, employees)
    ranked = rank_by_formula(
        past_tasks, _build_formula_candidate_pool(tasks, employees, clock)
    )
    return ranked.select("task_key", "rank", "employee_code", "score")


def top_project_leads(
    spark: SparkSession, data_dir: str, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Return the top three active employees per project by open-task skill coverage and tenure."""
    tasks, employees = read_tables(spark, data_dir, TASKS, EMPLOYEES)
    return rank_for_projects(
        tasks, _build_formula_candidate_pool(tasks, employees, clock)
    )


def recommend_by_formula(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    clock: Clock = DEFAULT_CLOCK,
) -> DataFrame:
    """Store formula-ranked candidates (no trained model), and return them with unrounded scores."""
    store = Store(spark, store_dir, data_dir)
    tasks = store.read(TASKS)
    employees = store.read(EMPLOYEES)
    past_tasks = history.history_tasks(tasks, employees)
    dated_tasks = past_tasks.filter(task_date().isNotNull())
    shortlists = rank_by_formula(
        dated_tasks, _build_formula_candidate_pool(tasks, employees, clock)
    )
    accepted = materialize(
        candidates.surviving_candidates(
            dated_tasks, shortlists, employees, history.longest_hours(past_tasks)
        )
    )
    recommended = candidates.apply_candidates(tasks, accepted, clock)
    stored = store.update(TASKS, recommended, candidates.CANDIDATE_COLUMNS)
    flagged = accepted.join(
        stored.select("task_key", "assignee_in_candidates"), "task_key"
    )
    return flagged.select(
        "*", F.posexplode_outer("survivors").alias("index", "entry")
    ).select(
        "task_key",
        one_based_position("index"),
        "entry.employee_code",
        "entry.score",
        "assignee_in_candidates",
    )


def gate_stored_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each stored candidate still meets the task's required skill levels."""
    return candidates.gate_stored_candidates(
        *read_tables(spark, data_dir, TASKS, EMPLOYEES)
    )


def candidate_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often the actual assignee is among the stored candidates, per project."""
    return candidates.candidate_hit_rate(read_table(spark, data_dir, TASKS))


def _admit_stored_proposals(tasks: DataFrame, employees: DataFrame) -> DataFrame:
    max_hours = history.longest_hours(history.history_tasks(tasks, employees))
    return capacity.admit(
        capacity.with_costs(capacity.stored_proposals(tasks), max_hours)
    )


def capacity_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admit or reject stored candidates in task order against the 160-hour monthly limit."""
    decisions = _admit_stored_proposals(*read_tables(spark, data_dir, TASKS, EMPLOYEES))
    return decisions.select(
        "task_key",
        "position",
        "employee_code",
        "month",
        "cost",
        "admitted",
        "used_after",
    )


def monthly_reserved_hours(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Store reserved and rejected hours per employee and month."""
    store = Store(spark, store_dir, data_dir)
    tasks = store.read(TASKS)
    employees = store.read(EMPLOYEES)
    ledger = capacity.monthly_ledger(_admit_stored_proposals(tasks, employees))
    names = employees.select("employee_code", "employee_name")
    return store.replace(RESERVED_HOURS, ledger.join(names, "employee_code", "left"))
