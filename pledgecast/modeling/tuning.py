"""Tune classifier hyperparameters on a validation set and refit the best candidate."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgecast.concurrency import run_concurrently
from pledgecast.functions.metrics import log_loss
from pledgecast.modeling import splits
from pledgecast.modeling.classifier import DEFAULT_REG_PARAM, Classifier, fit_classifier
from pledgecast.modeling.features import (
    ALL_COMMON_TERMS,
    FeatureSpace,
    TermRule,
    fit_feature_spaces,
    merge_feature_spaces,
)
from pledgecast.modeling.regression import (
    Trainer,
    count_outcomes,
    build_labelled_vectors,
    score_with_each,
    training_size,
)
from pledgecast.operators.evaluation import add_f1, count_cells
from pledgecast.schemas import LABEL
from pledgecast.workspace import scratch_table

# The tuning grid: regularisation strengths and minimum document frequencies.
REG_PARAMS = (1e-8, 1e-6, 1e-4, 1e-2)
MIN_DFS = (55, 75, 85, 95)

# Uniquely identifies a fit: the regularisation strength and the vocabulary.
_Setting = tuple[float, frozenset[str]]


@dataclass(frozen=True)
class Candidate:
    """The hyperparameters of one classifier."""

    reg_param: float = DEFAULT_REG_PARAM
    rule: TermRule = ALL_COMMON_TERMS


@dataclass(frozen=True)
class Trial:
    """A candidate's validation metrics. ``log_loss`` and ``f1`` are None if no rows were scored."""

    candidate: Candidate
    n_terms: int
    tn: int = 0
    fp: int = 0
    fn: int = 0
    tp: int = 0
    log_loss: float | None = None
    f1: float | None = None

    @property
    def n_rows(self) -> int:
        """The number of campaigns in the validation set."""
        return self.tn + self.fp + self.fn + self.tp


def build_param_grid(
    reg_params: Sequence[float] = REG_PARAMS,
    min_dfs: Sequence[int] = MIN_DFS,
    excluded: DataFrame | None = None,
) -> list[Candidate]:
    """Return a candidate per hyperparameter combination, each omitting the ``excluded`` terms."""
    rules = [TermRule(min_df, excluded) for min_df in min_dfs]
    return [Candidate(reg_param, rule) for reg_param in reg_params for rule in rules]


def run_grid_search(
    train_df: DataFrame,
    validation_df: DataFrame,
    candidates: Sequence[Candidate],
    label_counts: Counter | None = None,
) -> list[Trial]:
    """Fit each candidate on ``train_df`` only and evaluate it on ``validation_df``.

    Term counting and vectorization each run once, using the union of all vocabularies. Candidates
    with the same vocabulary and regularisation strength share a fit. On a large table, where every
    vocabulary reaches its size limit, this leaves one fit per regularisation strength.
    """
    rules = [candidate.rule for candidate in candidates]
    spaces = fit_feature_spaces(
        train_df, rules, partial(training_size, train_df, label_counts)
    )
    vocabularies = {rule: frozenset(space.terms) for rule, space in spaces.items()}
    settings = [
        (candidate.reg_param, vocabularies[candidate.rule]) for candidate in candidates
    ]
    shared_space = merge_feature_spaces(list(spaces.values()))
    metrics = _evaluate(
        train_df, validation_df, shared_space, list(dict.fromkeys(settings))
    )
    return [
        Trial(candidate, len(vocabularies[candidate.rule]), **metrics[setting])
        for candidate, setting in zip(candidates, settings)
    ]


def select_best_trial(trials: Sequence[Trial]) -> Trial:
    """Return the trial with the highest F1, breaking ties by stronger penalty, then fewer terms."""
    return max(
        trials,
        key=lambda trial: (trial.f1 or 0, trial.candidate.reg_param, -trial.n_terms),
    )


def tune(
    campaigns: DataFrame, candidates: Sequence[Candidate]
) -> tuple[Classifier, list[Trial], int]:
    """Select the best candidate on the validation ``split`` and refit it on all non-test rows.

    Return the refitted classifier, all trials and the campaign count, which is computed only once.
    """
    label_counts = count_outcomes(campaigns, F.col("split"))
    train_df, validation_df = (
        splits.filter_splits(campaigns, name)
        for name in (splits.FIT, splits.VALIDATION)
    )
    trials = run_grid_search(
        train_df, validation_df, candidates, label_counts[splits.FIT]
    )
    best = select_best_trial(trials).candidate
    classifier = fit_classifier(
        splits.filter_splits(campaigns, splits.FIT, splits.VALIDATION),
        best.reg_param,
        best.rule,
        outcomes=label_counts[splits.FIT] + label_counts[splits.VALIDATION],
    )
    return classifier, trials, sum(counts.total() for counts in label_counts.values())


def _evaluate(
    train_df: DataFrame,
    validation_df: DataFrame,
    space: FeatureSpace,
    settings: Sequence[_Setting],
) -> dict[_Setting, dict]:
    with scratch_table(build_labelled_vectors(train_df, space)) as train_vectors:
        trainer = Trainer(train_vectors, space, len(settings))
        fit_tasks = [partial(trainer.fit, *setting) for setting in settings]
        models = run_concurrently(
            train_df.sparkSession, fit_tasks, trainer.concurrent_fits
        )
    scores_df = score_with_each(build_labelled_vectors(validation_df, space), models)
    mean_loss = F.avg(log_loss(F.col(LABEL), F.col("margin"))).alias("log_loss")
    metrics_by_setting = {setting: {} for setting in settings}
    for row in add_f1(
        scores_df.groupBy("model_no").agg(*count_cells(), mean_loss)
    ).collect():
        metrics = row.asDict()
        metrics_by_setting[settings[metrics.pop("model_no")]] = metrics
    return metrics_by_setting
