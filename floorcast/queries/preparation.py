"""One query per preprocessing step, from raw features to transformed training data."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from floorcast.columns import (
    DERIVED_FEATURES,
    FEATURES,
    AUCTION_KEY,
    LABELS,
    MARKET_FEATURES,
)
from floorcast.features import table as cleaning
from floorcast.features.groups import (
    FEATURE_GROUPS,
    PER_AUCTION_TABLES,
    prune_landing,
    build_frames_from_landing,
    compute_group_rows,
)
from floorcast.features.register import add_asof_date, get_auction_terms
from floorcast.functions.numbers import finite, rounded
from floorcast.functions.sql import array_of, count_true, literal, alias_exprs
from floorcast.modeling import skew, splits
from floorcast.modeling.power import PowerTransforms
from floorcast.modeling.preparation import Preparation
from floorcast.modeling.selection import compute_collinearity
from floorcast.operators.correlation import pairwise_correlations
from floorcast.operators.execution import map_concurrently, materialize
from floorcast.operators.frames import union_all, with_expressions
from floorcast.plans.feature_upkeep import refresh_feature_table
from floorcast.queries.inputs import (
    RUN_DATE,
    load_all_auctions,
    build_full_split,
    build_full_table,
    build_seeded_warehouse,
    upsert_and_read,
    load_usable_auctions,
)
from floorcast.reports.collection import diff_table_rows
from floorcast.sources.landing import Landing
from floorcast.storage.catalog import (
    FEATURE_TABLE,
    FINANCIALS,
    MARKET,
    OUTCOMES,
    POWER_FITS,
    REGISTER,
    REVENUE,
)
from floorcast.storage.table import Table

_FIT_PARAMETERS = ("power_lambda", "fit_mean", "fit_std")


def _build_assembled_features(
    spark: SparkSession, data_dir: str, run_date: date, *tables: Table
) -> DataFrame:
    return build_frames_from_landing(
        Landing(spark, data_dir), run_date, tables
    ).assembled()


def _build_label_split(
    spark: SparkSession, data_dir: str, run_date: date
) -> splits.Split:
    """Build the split with labels only, to avoid parsing every page and payload."""
    usable_df = load_usable_auctions(Landing(spark, data_dir), run_date)
    return splits.chronological_split(
        usable_df.selectExpr(*AUCTION_KEY, "status", *LABELS)
    )


def _fit_parameter_expr(
    transforms: PowerTransforms, column: str, parameter: str
) -> str:
    return f"double({literal(getattr(transforms.fits.get(column), parameter, None))})"


def assemble_features(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Join each auction's terms, four feature groups and labels into one uncleaned wide row."""
    return _build_assembled_features(spark, data_dir, run_date, *PER_AUCTION_TABLES)


def cap_growth(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Clip outliers in the growth and return features and count the clipped values per row."""
    features_df = _build_assembled_features(
        spark, data_dir, run_date, FINANCIALS, REVENUE, MARKET
    )
    capped_count = count_true(
        f"abs({name}) > {cleaning.GROWTH_CAP}" for name in cleaning.CAPPED_FEATURES
    )
    counted_df = features_df.selectExpr(
        *AUCTION_KEY, *cleaning.CAPPED_FEATURES, f"{capped_count} AS capped_count"
    )
    return cleaning.cap_growth(counted_df)


def fill_market_gaps(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Impute null market features from preceding auctions and count the filled values per row."""
    landing = Landing(spark, data_dir)
    market_df = FEATURE_GROUPS[MARKET](landing, load_all_auctions(landing, run_date))
    null_count = count_true(f"{name} IS NULL" for name in MARKET_FEATURES)
    filled_df = cleaning.fill_market_gaps(
        materialize(with_expressions(market_df, gaps_before=null_count))
    )
    return filled_df.selectExpr(
        *AUCTION_KEY, *MARKET_FEATURES, f"gaps_before - {null_count} AS filled_count"
    )


def derived_features(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Derive missing-data flags and issuer, season, flow, heat, quality and price-gap features."""
    features_df = _build_assembled_features(spark, data_dir, run_date, *FEATURE_GROUPS)
    cleaned_df = cleaning.fill_market_gaps(cleaning.cap_growth(features_df))
    return cleaning.add_derived_features(cleaned_df).selectExpr(
        *AUCTION_KEY, *DERIVED_FEATURES
    )


def incomplete_auctions(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the completed auctions that are excluded from training, with the reason."""
    features_df = _build_assembled_features(spark, data_dir, run_date, MARKET, OUTCOMES)
    return cleaning.find_unusable_auctions(cleaning.fill_market_gaps(features_df))


def feature_table(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Build the cleaned table of 56 features and three labels used by models and reports."""
    return build_full_table(Landing(spark, data_dir), run_date)


def feature_table_upkeep(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    days_between: int = 10,
) -> DataFrame:
    """Incrementally refresh a feature table built `days_between` days earlier and diff its rows."""
    landing = Landing(spark, data_dir)
    previous_run_date = run_date - timedelta(days_between)
    warehouse = build_seeded_warehouse(landing, previous_run_date, PER_AUCTION_TABLES)
    with warehouse.transaction() as transaction:
        refresh_feature_table(transaction)
    previous_snapshot = warehouse.snapshot()
    needs_refresh = f"greatest(bid_start, listing_date) > {literal(previous_run_date)}"
    due_df = materialize(
        get_auction_terms(previous_snapshot.read(REGISTER)).filter(needs_refresh)
    )
    sources = prune_landing(landing, add_asof_date(due_df, run_date))
    with warehouse.transaction() as transaction:
        map_concurrently(
            spark,
            lambda table: transaction.upsert(
                table, compute_group_rows(sources, due_df, run_date, table)
            ),
            PER_AUCTION_TABLES,
        )
        refresh_feature_table(transaction)
    return diff_table_rows(previous_snapshot, warehouse.snapshot(), FEATURE_TABLE)


def chronological_split(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Assign each auction to the train, test or predict split."""
    return _build_label_split(spark, data_dir, run_date).table.selectExpr(
        *AUCTION_KEY, "split", "pos"
    )


def expanding_folds(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each training auction's role in the five expanding-window cross-validation folds."""
    roles_df = splits.assign_fold_roles(_build_label_split(spark, data_dir, run_date))
    return roles_df.selectExpr("fold", *AUCTION_KEY, "pos", "fold_role")


def skew_profile(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Identify the binary and the skewed features and labels in the training set."""
    train_df = build_full_split(Landing(spark, data_dir), run_date).rows("train")
    return skew.skew_profile(train_df, (*FEATURES, *LABELS)).drop(
        "min_value", "max_value"
    )


def power_fit(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Fit and store Yeo-Johnson parameters for skewed features and labels on training rows only."""
    transforms = Preparation(
        build_full_split(Landing(spark, data_dir), run_date)
    ).transforms
    return upsert_and_read(POWER_FITS, transforms.to_frame(spark)).drop("centre")


def power_transform(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each auction's feature values before and after applying the saved transforms."""
    split = build_full_split(Landing(spark, data_dir), run_date)
    fitted_transforms = Preparation(split, labels=()).transforms
    saved_transforms = PowerTransforms.from_frame(
        upsert_and_read(POWER_FITS, fitted_transforms.to_frame(spark))
    )
    raw_df = with_expressions(split.table, raw_values=array_of(map(finite, FEATURES)))
    exploded_df = saved_transforms.apply(raw_df, FEATURES).selectExpr(
        *AUCTION_KEY,
        "split",
        "raw_values",
        f"posexplode({array_of(FEATURES)}) AS (i, transformed)",
    )
    parameter_exprs = {
        parameter: array_of(
            _fit_parameter_expr(saved_transforms, name, parameter) for name in FEATURES
        )
        + "[i]"
        for parameter in _FIT_PARAMETERS
    }
    return exploded_df.selectExpr(
        *AUCTION_KEY,
        f"{array_of(map(literal, FEATURES))}[i] AS feature",
        "split",
        *alias_exprs(raw_value="raw_values[i]", **parameter_exprs),
        "transformed",
    )


def label_power_inverse(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Transform and invert each label, also inverting the value one standard deviation above it."""
    split = _build_label_split(spark, data_dir, run_date)
    transforms = Preparation(split, features=()).transforms

    def round_trip_label(label: str) -> DataFrame:
        parameter_exprs = {
            name: _fit_parameter_expr(transforms, label, name)
            for name in _FIT_PARAMETERS
        }
        transformed_df = split.table.filter("split != 'predict'").selectExpr(
            f"{literal(label)} AS label_name",
            *AUCTION_KEY,
            *alias_exprs(
                actual=label, **parameter_exprs, transformed=transforms.forward(label)
            ),
        )
        return with_expressions(
            transformed_df,
            restored=rounded(transforms.inverse(label, "transformed"), 4),
            one_above=transforms.inverse(label, "transformed + 1"),
        )

    return union_all(map(round_trip_label, LABELS))


def feature_correlations(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute pairwise correlations of the untransformed features on the training set."""
    train_df = build_full_split(Landing(spark, data_dir), run_date).rows("train")
    return pairwise_correlations(train_df, sorted(FEATURES)).withColumnsRenamed(
        {"earlier": "feature_a", "later": "feature_b"}
    )


def collinearity_filter(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Report whether each transformed feature is kept or dropped as collinear with an earlier one."""
    preparation = Preparation(
        build_full_split(Landing(spark, data_dir), run_date), labels=()
    )
    return compute_collinearity(preparation.transformed_train, FEATURES)
