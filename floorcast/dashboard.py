"""Reports on the warehouse tables populated by the daily job. No report reads raw source data."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from floorcast.functions.dates import PERIOD_UNITS
from floorcast.modeling.trials import TrialLog
from floorcast.plans.champions import describe_champions
from floorcast.plans.predict import read_stored_predictions
from floorcast.reports import auctions, exploration, models
from floorcast.reports.display_names import COLUMN_HEADINGS, DISPLAY_NAMES
from floorcast.storage.catalog import (
    ALL_FEATURES,
    BACKTEST,
    OUTCOMES,
    REGISTER,
    SELECTED_FEATURES,
)
from floorcast.storage.warehouse import Snapshot


@dataclass(frozen=True)
class Dashboard:
    """Report views that share one snapshot, so they stay consistent while a job is running.

    `codes` filters a view to the given securities, and `readable` switches to display names.
    """

    snapshot: Snapshot

    def summary(self) -> DataFrame:
        """Return the sample size, its date range and the register's last update time."""
        return auctions.build_overview(
            self.snapshot.read(REGISTER), self.snapshot.read(ALL_FEATURES)
        )

    def open_auctions(self, readable: bool = False) -> DataFrame:
        """Return the auctions in progress, with their floor prices and dates."""
        open_df = auctions.get_open_auctions(self.snapshot.read(REGISTER))
        return open_df.withColumnsRenamed(COLUMN_HEADINGS) if readable else open_df

    def quotes(self, codes: Iterable[str] | None = None) -> DataFrame:
        """Return the predicted markups and implied prices for each auction not yet complete."""
        return auctions.filter_by_codes(
            auctions.quotes(read_stored_predictions(self.snapshot)), codes
        )

    def outlook(self, codes: Iterable[str] | None = None) -> DataFrame:
        """Return the terms, price estimates and fundamentals of each open auction."""
        return auctions.filter_by_codes(
            auctions.outlook(read_stored_predictions(self.snapshot)), codes
        )

    def fundamentals(self, codes: Iterable[str] | None = None) -> DataFrame:
        """Return each security's fundamentals as of its latest auction."""
        register_df = self.snapshot.read(REGISTER)
        features_df = self.snapshot.read(ALL_FEATURES)
        return auctions.filter_by_codes(
            auctions.get_latest_fundamentals(register_df, features_df), codes
        )

    def securities(self, codes: Iterable[str] = ()) -> DataFrame:
        """Return the latest auction for each requested code, whether open, completed or unknown."""
        features_df = self.snapshot.read(ALL_FEATURES)
        return auctions.get_latest_auctions(
            codes, features_df, read_stored_predictions(self.snapshot)
        )

    def top_features(self, count: int = 5, readable: bool = False) -> DataFrame:
        """Return the top-ranked selected features for each label."""
        top_df = models.get_top_features(self.snapshot.read(SELECTED_FEATURES), count)
        return top_df.replace(DISPLAY_NAMES) if readable else top_df

    def champions(self) -> DataFrame:
        """Return each champion model's size, hyperparameters, features and test error."""
        return describe_champions(self.snapshot)

    def search_trials(self) -> DataFrame:
        """Return all fold scores logged by hyperparameter searches, including running ones."""
        return TrialLog(self.snapshot.warehouse).read()

    def backtest_series(self) -> DataFrame:
        """Return the actual and predicted values of each label in date order."""
        return models.build_label_series(self.snapshot.read(BACKTEST))

    def backtest_errors(self) -> DataFrame:
        """Return the mean error across labels for each completed auction."""
        return models.compute_mean_errors(self.snapshot.read(BACKTEST))

    def accuracy(self) -> DataFrame:
        """Return each label's train and test errors alongside a mean-prediction baseline."""
        return models.accuracy(self.snapshot.read(BACKTEST))

    def outcome_quantiles(self) -> DataFrame:
        """Return the median and spread of each outcome by quarter."""
        return auctions.outcome_quantiles(self.snapshot.read(OUTCOMES))

    def feature_values(
        self, columns: Sequence[str] = exploration.MEASURES
    ) -> DataFrame:
        """Return feature and label values by date, with security names omitted."""
        return exploration.get_anonymized_values(
            self.snapshot.read(ALL_FEATURES), columns
        )

    def bubbles(
        self, x: str = "gap_pct", y: str = "avg_markup", size: str = "revenue_growth"
    ) -> DataFrame:
        """Return bubble chart points for any three columns."""
        return exploration.bubbles(self.snapshot.read(ALL_FEATURES), x, y, size)

    def trend_line(
        self, x: str = "gap_pct", y: str = "avg_markup", size: str = "revenue_growth"
    ) -> DataFrame:
        """Return the least-squares fit of the bubble chart points and its significance."""
        return exploration.fit_trend_lines(
            self.snapshot.read(ALL_FEATURES), [x], [y], size
        )

    def trends(
        self,
        columns: Sequence[str] = exploration.MEASURES,
        units: Sequence[str] = PERIOD_UNITS,
    ) -> DataFrame:
        """Return the mean, sum and median of the given columns by year, quarter and month."""
        return exploration.resample(self.snapshot.read(ALL_FEATURES), columns, units)
