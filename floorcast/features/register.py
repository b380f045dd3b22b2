"""Cleaning, rebuilding and status transitions for the auction register."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorcast.columns import (
    ALL_COMPLETE,
    CRAWLING,
    FEATURES_COMPLETE,
    AUCTION_KEY,
    NOTICE_TYPES,
)
from floorcast.functions.sql import (
    alias_agg_columns,
    any_null,
    literal,
    alias_exprs,
    is_in,
    struct_of,
)
from floorcast.functions.text import clean_text
from floorcast.operators.execution import materialize
from floorcast.operators.frames import union_all, with_expressions
from floorcast.operators.keyed import first_per_key, join_lookup, anti_join

IS_COMPLETE = f"(status <=> '{ALL_COMPLETE}')"
IS_OPEN = is_in("status", (CRAWLING, FEATURES_COMPLETE))
IS_FROZEN = f"(status IS NULL OR status = '{ALL_COMPLETE}')"
"""Rows a refresh must preserve. Null-status rows are not managed by this pipeline."""

LABEL_INPUTS = ("listing_date", "floor_price", "min_win_price", "avg_win_price")

_TERM_COLUMNS = ("row_id", "security_name", "status", "max_bid_lots", *LABEL_INPUTS)
_NEEDS_FEATURES = f"status = '{CRAWLING}'"


def _needs_labels(run_date: date) -> str:
    return f"status = '{FEATURES_COMPLETE}' AND listing_date <= {literal(run_date)}"


def _filter_dated_rows(register: DataFrame) -> DataFrame:
    return register.filter("bid_start IS NOT NULL")


def clean_register(register: DataFrame) -> DataFrame:
    """Convert null markers to null, trim strings and set `reject_reason` on invalid rows."""
    clean_exprs = {
        name: clean_text(name) for name, dtype in register.dtypes if dtype == "string"
    }
    reason_expr = (
        f"if({any_null(['code', 'result_date'])}, 'no code or result date', NULL)"
    )
    return with_expressions(
        with_expressions(register, **clean_exprs), reject_reason=reason_expr
    )


def get_auction_keys(register: DataFrame) -> DataFrame:
    """Return the distinct auction keys of register rows with a non-null `bid_start`."""
    return _filter_dated_rows(register).select(*AUCTION_KEY).distinct()


def get_auction_terms(register: DataFrame) -> DataFrame:
    """Return each auction's terms from its first register row, with its row count as `copies`."""
    terms_df = _filter_dated_rows(register).selectExpr(*AUCTION_KEY, *_TERM_COLUMNS)
    return first_per_key(terms_df, AUCTION_KEY, ["row_id"], copies="count(*)")


def add_asof_date(auctions: DataFrame, run_date: date) -> DataFrame:
    """Add `asof_date`, the exclusive point-in-time cutoff for an auction's features.

    If the auction has not started, the cutoff is the run date and its features are provisional.
    """
    run_date_expr = literal(run_date)
    return with_expressions(
        auctions,
        computed_on=run_date_expr,
        asof_date=f"least(bid_start, {run_date_expr})",
    )


def notices_to_register_rows(notices: DataFrame, update_time: str) -> DataFrame:
    """Convert notices to register rows with the initial status and an `update_time` expression."""
    metadata_exprs = alias_exprs(
        update_time=f"CAST({update_time} AS timestamp_ntz)", status=literal(CRAWLING)
    )
    return notices.selectExpr(*NOTICE_TYPES, "payload_id", *metadata_exprs)


def rebuild_register(
    register: DataFrame, notices: DataFrame, run_date: date
) -> DataFrame:
    """Keep frozen rows and replace all other rows with the notices for non-frozen auctions."""
    frozen_df = register.filter(IS_FROZEN)
    return union_all(
        [
            frozen_df,
            notices_to_register_rows(
                anti_join(notices, frozen_df, AUCTION_KEY), literal(run_date)
            ),
        ]
    )


def apply_register_changes(
    register: DataFrame,
    changed_keys: DataFrame,
    active_notices: DataFrame,
    run_date: date,
) -> DataFrame:
    """Apply `rebuild_register` incrementally, to the auctions in `changed_keys` only.

    `active_notices` holds the notices for the changed auctions that are still active. An open
    auction keeps its status if its new notice has the same terms.
    """
    terms_hash = f"xxhash64(to_json({struct_of(NOTICE_TYPES)}))"
    open_by_terms = register.filter(IS_OPEN).groupBy(
        *AUCTION_KEY, F.expr(terms_hash).alias("terms")
    )
    affected_df = register.join(changed_keys, list(AUCTION_KEY), "left_semi")
    rebuilt_df = with_expressions(
        rebuild_register(affected_df, active_notices, run_date), terms=terms_hash
    ).join(
        open_by_terms.agg(*alias_agg_columns(reached="max(status)")),
        [*AUCTION_KEY, "terms"],
        "left",
    )
    status = f"if({IS_FROZEN}, status, coalesce(reached, status))"
    updated_df = with_expressions(rebuilt_df, status=status).drop("terms", "reached")
    return union_all([anti_join(register, changed_keys, AUCTION_KEY), updated_df])


def filter_superseding_notices(notices: DataFrame, register: DataFrame) -> DataFrame:
    """Filter the latest notice per auction to those that should overwrite the register.

    Frozen auctions are never overwritten, nor are imported rows updated since the notice was
    fetched. Other rows created from a notice are always overwritten, as that notice is now stale.
    """
    state_aggs = alias_agg_columns(
        frozen=f"bool_or({IS_FROZEN})",
        updated="max(update_time) FILTER (WHERE payload_id IS NULL)",
    )
    joined_df = notices.join(
        register.groupBy(*AUCTION_KEY).agg(*state_aggs), list(AUCTION_KEY), "left"
    )
    return joined_df.filter("(frozen OR fetched_at <= updated) IS NOT TRUE").drop(
        "frozen", "updated"
    )


def get_auctions_due_for_features(register: DataFrame) -> DataFrame:
    return get_auction_keys(register.filter(_NEEDS_FEATURES))


def get_auctions_due_for_labels(register: DataFrame, run_date: date) -> DataFrame:
    return get_auction_keys(register.filter(_needs_labels(run_date)))


def get_auctions_with_final_features(register: DataFrame, run_date: date) -> DataFrame:
    """Return auctions due for features whose bidding has started, so their features are final."""
    return get_auctions_due_for_features(register).filter(
        f"bid_start <= {literal(run_date)}"
    )


def get_due_tasks(register: DataFrame, run_date: date) -> DataFrame:
    """Return the tasks due on `run_date`, one row per auction and task ('features' or 'labels')."""
    task_expr = f"""CASE WHEN {_NEEDS_FEATURES} THEN 'features'
                    WHEN {_needs_labels(run_date)} THEN 'labels' END"""
    tasks_df = (
        _filter_dated_rows(register)
        .selectExpr(*AUCTION_KEY, f"{task_expr} AS task")
        .filter("task IS NOT NULL")
    )
    return add_asof_date(tasks_df.distinct(), run_date).selectExpr(
        *AUCTION_KEY, "task", "asof_date", "bid_start > computed_on AS provisional"
    )


def set_status(register: DataFrame, auctions: DataFrame, status: str) -> DataFrame:
    """Set `status` on every register row matching `auctions`, which must have unique keys."""
    updates_df = auctions.selectExpr(*AUCTION_KEY, f"{literal(status)} AS _new_status")
    joined_df = join_lookup(register, updates_df, AUCTION_KEY)
    updated_df = with_expressions(joined_df, status="coalesce(_new_status, status)")
    return updated_df.selectExpr(*register.columns)


def advance_statuses(register: DataFrame, run_date: date) -> DataFrame:
    """Apply both daily status transitions in order; an old auction may make both in one run."""
    started_df = materialize(get_auctions_with_final_features(register, run_date))
    register = set_status(register, started_df, FEATURES_COMPLETE)
    return set_status(
        register,
        materialize(get_auctions_due_for_labels(register, run_date)),
        ALL_COMPLETE,
    )
