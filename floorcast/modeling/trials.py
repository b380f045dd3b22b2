"""Hyperparameter search trials and the log that persists their scores."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame

from floorcast.functions.sql import alias_agg_columns, literal
from floorcast.modeling.boosting import Hyperparameters
from floorcast.modeling.model import LabelModel, TrainingSet
from floorcast.modeling.splits import Fold
from floorcast.operators.frames import create_small_dataframe, with_expressions
from floorcast.storage.catalog import SEARCH_TRIALS
from floorcast.storage.warehouse import Warehouse

PENALTY_SCORE = 9999.0
"""Score for a trial with a prediction that cannot be inverse-transformed to the label's scale."""

_COMPACTION_THRESHOLD = 32
_FAMILY_WINDOW = "PARTITION BY label_name, model_family"


@dataclass(frozen=True)
class FitSpec:
    """The inputs that determine one score: training set, effective hyperparameters and fold."""

    data: TrainingSet
    settings: Hyperparameters
    fold: Fold

    @property
    def key(self) -> tuple[str, str, str, int]:
        label = self.data.encoding.label
        return self.data.version, label, self.settings.to_json(), self.fold.number


@dataclass(frozen=True)
class Candidate:
    """Trial `number` for a label and model family, with the fits used to evaluate it.

    `settings` holds the sampled hyperparameters, which the final model uses. The cross-validation
    fits may use fewer trees.
    """

    data: TrainingSet
    number: int
    settings: Hyperparameters
    fits: tuple[FitSpec, ...]


class InMemoryTrialLog:
    """An in-memory replacement for `TrialLog`, for searches that do not need persistence."""

    def __init__(self) -> None:
        self._errors: dict[FitSpec, float | None] = {}

    def recall(self, fits: Iterable[FitSpec]) -> dict[FitSpec, float | None]:
        return {fit: self._errors[fit] for fit in fits if fit in self._errors}

    def record(self, errors: Mapping[FitSpec, float | None]) -> None:
        self._errors |= errors

    def refit(
        self,
        training_set: TrainingSet,
        hyperparameters: Hyperparameters,
        cv_score: float,
    ) -> LabelModel:
        return training_set.fit(hyperparameters, cv_score=cv_score)


class TrialLog:
    """A persistent log of the fold scores of all searches in a warehouse. Use one instance per run.

    Scores are committed while the training stage is still running and must survive its failure, so
    they have their own directory and manifests, separate from the published tables.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self._spark = warehouse.spark
        self._store = Warehouse(self._spark, warehouse.path("search"))

    def read(self) -> DataFrame:
        """Read all stored scores. `scored_in` numbers the runs that fitted at least one model."""
        return self._store.snapshot().read_or_empty(SEARCH_TRIALS)

    def recall(self, fits: Iterable[FitSpec]) -> dict[FitSpec, float | None]:
        """Look up the stored errors for the given fits. A null error counts as a stored result."""
        fits_by_key = {fit.key: fit for fit in fits}
        keys_df = create_small_dataframe(
            self._spark, fits_by_key, SEARCH_TRIALS.key_schema
        )
        matched_df = self.read().join(keys_df, list(SEARCH_TRIALS.key), "left_semi")
        rows = matched_df.select(*SEARCH_TRIALS.key, "fold_rmse").collect()
        return {fits_by_key[row[:-1]]: row.fold_rmse for row in rows}

    @cached_property
    def _run(self) -> int:
        return self.read().selectExpr("coalesce(max(scored_in), 0) + 1").first()[0]

    def record(self, errors: Mapping[FitSpec, float | None]) -> None:
        """Append a batch of scores atomically."""
        scores = [
            (
                *fit.key,
                fit.settings.family,
                fit.fold.train_rows,
                fit.fold.validation_rows,
                fit.data.baselines[fit.fold],
                error,
                self._run,
            )
            for fit, error in errors.items()
        ]
        with self._store.transaction() as transaction:
            scores_df = create_small_dataframe(
                self._spark, scores, SEARCH_TRIALS.schema
            ).coalesce(1)
            transaction.append(SEARCH_TRIALS, scores_df)
            (folders,) = transaction.folders(SEARCH_TRIALS).values()
            if len(folders) >= _COMPACTION_THRESHOLD:
                transaction.replace(
                    SEARCH_TRIALS, transaction.read(SEARCH_TRIALS).coalesce(1)
                )

    def refit(
        self,
        training_set: TrainingSet,
        hyperparameters: Hyperparameters,
        cv_score: float,
    ) -> LabelModel:
        """Refit the best candidate on the full training set, or load the cached model.

        This is the most expensive fit, so the latest model for each label is stored and reused as
        long as the training data and hyperparameters are unchanged.
        """
        name = f"refit/{training_set.encoding.label}"
        cache_key = [training_set.version, hyperparameters.to_json()]
        cache_entry = self._store.snapshot().note(name)
        if cache_entry and cache_entry["source"] == cache_key:
            cached_model = LabelModel.load(
                self._spark, self._store.path(cache_entry["folder"])
            )
            return replace(
                cached_model, encoding=training_set.encoding, cv_score=cv_score
            )
        model = training_set.fit(hyperparameters, cv_score=cv_score)
        with self._store.transaction() as transaction:
            folder = transaction.new_folder(name)
            model.save(self._spark, self._store.path(folder))
            transaction.set_note(name, {"source": cache_key, "folder": folder})
        return model

    def _scores_of(self, candidates: Iterable[Candidate]) -> DataFrame:
        """Return the candidates' stored fold scores with `trial`, `settings` and `cv_score`."""
        trial_rows = [
            (*fit.key, candidate.number, candidate.settings.to_json())
            for candidate in candidates
            for fit in candidate.fits
        ]
        schema = f"{SEARCH_TRIALS.key_schema}, trial int, settings string"
        trials_df = create_small_dataframe(self._spark, trial_rows, schema)
        any_failed, mean_rmse = (
            f"{agg_expr} OVER ({_FAMILY_WINDOW}, trial ORDER BY fold"
            " ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
            for agg_expr in ("bool_or(fold_rmse IS NULL)", "avg(fold_rmse)")
        )
        scores_df = self.read().join(trials_df, list(SEARCH_TRIALS.key))
        return with_expressions(
            scores_df,
            cv_score=f"if({any_failed}, {literal(PENALTY_SCORE)}, {mean_rmse})",
        )

    def progress(self, candidates: Iterable[Candidate], wave_size: int) -> DataFrame:
        """Return the per-trial progress of a finished search, to show whether it has converged.

        `best_cv_score` is the running minimum per label and model family. `improved` is true for
        the first trial and for any trial that scores strictly lower than all earlier ones.
        """
        grouped = self._scores_of(candidates).groupBy(
            "label_name", "model_family", "trial"
        )
        trials_df = grouped.agg(
            *alias_agg_columns(settings="min(settings)", cv_score="min(cv_score)")
        )
        previous_best = f"""min(cv_score) OVER ({_FAMILY_WINDOW} ORDER BY trial
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
        return with_expressions(
            trials_df,
            wave=f"int((trial - 1) DIV {wave_size} + 1)",
            best_cv_score=f"least(cv_score, {previous_best})",
            improved=f"(cv_score < {previous_best}) IS NOT FALSE",
        )

    def report(self, candidates: Iterable[Candidate]) -> DataFrame:
        """Summarize a finished search as one row per label, family and fold, with trials in order.

        `best_trial` has the lowest mean error across folds. Ties go to the earliest trial.
        """
        best_expr = f"min(struct(cv_score, trial)) OVER ({_FAMILY_WINDOW})"
        scores_df = with_expressions(self._scores_of(candidates), best=best_expr)
        fold_columns = ("train_rows", "validation_rows", "baseline_rmse")
        aggregations = alias_agg_columns(
            **{name: f"min({name})" for name in (*fold_columns, "best")},
            trials="sort_array(collect_list(struct(trial, settings, fold_rmse, scored_in)))",
        )
        return (
            scores_df.groupBy("label_name", "model_family", "fold")
            .agg(*aggregations)
            .selectExpr(
                "* EXCEPT (best, trials)",
                "trials.settings AS trial_settings",
                "trials.fold_rmse AS fold_rmses",
                "trials.scored_in AS scored_in",
                "best.trial AS best_trial",
                "best.cv_score AS best_cv_score",
            )
        )
