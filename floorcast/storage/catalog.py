"""Definitions of all tables written by the jobs."""

from floorcast import columns as c
from floorcast.storage.table import Table, typed

_AUCTION_KEY_COLUMNS = {"code": "string", "bid_start": "date"}
_AS_OF_COLUMNS = typed("date", "computed_on", "asof_date")
_FETCH_TIME_COLUMNS = {"fetched_at": "timestamp_ntz"}
_LIFECYCLE_COLUMNS = {"update_time": "timestamp_ntz", "status": "string"}
_REPORT_COLUMNS = {
    "fiscal_year": "int",
    "fiscal_quarter": "int",
    "report_kind": "string",
}


def _define_auction_table(name: str, **columns: str) -> Table:
    return Table(
        name,
        {**_AUCTION_KEY_COLUMNS, **columns},
        c.AUCTION_KEY,
        c.AUCTION_KEY,
        dated_by="bid_start",
    )


def _define_stage_output_table(name: str, **columns: str) -> Table:
    """Define a table keyed by auction, unpartitioned because every run fully overwrites it."""
    return Table(
        name, {**_AUCTION_KEY_COLUMNS, **columns}, c.AUCTION_KEY, c.AUCTION_KEY
    )


def _define_session_table(name: str, **columns: str) -> Table:
    key_columns = {"code": "string", "trade_date": "date"}
    return Table(
        name,
        {**key_columns, **columns},
        tuple(key_columns),
        tuple(key_columns),
        dated_by="trade_date",
    )


def _define_revenue_month_table(name: str, **columns: str) -> Table:
    key_columns = {"code": "string", "revenue_month": "date"}
    return Table(
        name,
        {**key_columns, **columns},
        tuple(key_columns),
        tuple(key_columns),
        dated_by="revenue_month",
    )


# Parsed sources.

AUCTION_FEED = Table(
    "auction_feed",
    {"payload_id": "bigint", "row_no": "int", "feed_year": "int", **c.NOTICE_TYPES},
    key=("payload_id", "row_no"),
)
CURRENT_NOTICES = _define_auction_table(
    "current_notices",
    **c.NOTICE_TYPES,
    **_FETCH_TIME_COLUMNS,
    polled="boolean",
    payload_id="bigint",
    row_no="int",
)
REJECTED_NOTICES = Table(
    "rejected_notices",
    {
        "payload_id": "bigint",
        "polled": "boolean",
        "fetch_date": "date",
        "row_no": "int",
        "reject_reason": "string",
    },
    key=("payload_id", "polled"),
    dated_by="fetch_date",
)
"""Records rejected by the register refresh: whole payloads (null `row_no`) or single entries."""
PRICE_BARS = _define_session_table(
    "price_bars",
    **typed("double", *c.BAR_MEASURES),
    payload_id="bigint",
    **_FETCH_TIME_COLUMNS,
)
CURRENT_LISTED_BARS = _define_session_table(
    "current_listed_bars",
    bar_id="bigint",
    **_FETCH_TIME_COLUMNS,
    **typed("bigint", "volume", "amount"),
    **typed("double", "open_price", "high_price", "low_price", "close_price", "spread"),
    trades="bigint",
)
FILINGS = Table(
    "filings",
    {
        "code": "string",
        "index_year": "int",
        "row_no": "int",
        **_REPORT_COLUMNS,
        "upload_date": "date",
    },
    key=("code", "index_year", "row_no"),
)
STATEMENT_LINES = Table(
    "statement_lines",
    {
        "code": "string",
        **_REPORT_COLUMNS,
        "row_no": "int",
        "line_label": "string",
        **typed("double", "current_value", "prior_value"),
    },
    key=(*c.STATEMENT_KEY, "row_no"),
)
_REVENUE_REPORT_COLUMNS = {
    **typed("double", "revenue", "revenue_year_ago", "yoy"),
    "page_id": "bigint",
}
MONTHLY_REVENUE = _define_revenue_month_table(
    "monthly_revenue", **_REVENUE_REPORT_COLUMNS
)
REVENUE_VERSIONS = _define_revenue_month_table(
    "revenue_versions",
    **_REVENUE_REPORT_COLUMNS,
    **_FETCH_TIME_COLUMNS,
    page_count="bigint",
)
TRACKED_REVENUE = _define_revenue_month_table(
    "tracked_revenue",
    **_REVENUE_REPORT_COLUMNS,
    **typed("bigint", "page_count", "revenue_versions"),
)

QUARANTINE = Table(
    "quarantine",
    {"source_table": "string", "fetch_id": "bigint", "verdict": "string"},
    key=("source_table", "fetch_id"),
)
PAGE_FAILURES = Table(
    "page_failures",
    {
        "source_table": "string",
        "fetch_date": "date",
        **typed("bigint", "fetch_count", "throttled_count", "missing_count"),
        "failure_share": "double",
    },
    key=("source_table", "fetch_date"),
)


def get_ledger_table(source_table: Table) -> Table:
    """Return the ledger of source files read by each run, with a resume date for unread fetches."""
    file_columns = {"file": "string", **typed("bigint", "file_bytes", "changed_micros")}
    ingestion_columns = {
        "taken_on": "date",
        "fetch_count": "bigint",
        "resume_on": "date",
    }
    return Table(f"files_of_{source_table.name}", file_columns | ingestion_columns)


def get_rejects_table(source_table: Table) -> Table:
    """Return the table of a source's rejects: whole fetches (null `row_no`) or single entries."""
    columns = {"fetch_id": "bigint", "row_no": "int", "reject_reason": "string"}
    return Table(
        f"rejected_{source_table.name}", columns, required=("fetch_id", "reject_reason")
    )


# The auction register. Imported rows keep their `row_id`; rows from the feed have a `payload_id`.

REGISTER = Table(
    "bid_info",
    {**c.NOTICE_TYPES, **_LIFECYCLE_COLUMNS, **typed("bigint", "row_id", "payload_id")},
    key=c.AUCTION_KEY,
    required=("code", "result_date"),
    dated_by="bid_start",
)
CLEAN_REGISTER = Table(
    "clean_register",
    {"row_id": "bigint", **c.NOTICE_TYPES, **_LIFECYCLE_COLUMNS},
    key=c.AUCTION_KEY,
    required=("code", "result_date"),
    dated_by="bid_start",
    partition_unit="month",
)
REJECTED_REGISTER_ROWS = Table(
    "rejected_register_rows", {**CLEAN_REGISTER.columns, "reject_reason": "string"}
)

# Features and labels, one row per auction.

FINANCIALS = _define_auction_table(
    "fin_stmts", **_AS_OF_COLUMNS, **typed("double", *c.ITEM_COLUMNS, *c.RATIO_COLUMNS)
)
REVENUE = _define_auction_table(
    "revenue_info", **_AS_OF_COLUMNS, **typed("double", *c.REVENUE_FEATURES)
)
REVENUE_EXPORT = Table(
    "revenue_export", {**_AUCTION_KEY_COLUMNS, **typed("double", *c.REVENUE_FEATURES)}
)
PRICES = _define_auction_table(
    "history_price_info",
    **_AS_OF_COLUMNS,
    session_count="int",
    **typed("double", *c.PRICE_FEATURES),
)
MARKET = _define_auction_table(
    "all_market_info", **_AS_OF_COLUMNS, **typed("double", *c.MARKET_FEATURES)
)
OUTCOMES = _define_auction_table(
    "target_variable",
    **typed("date", "listing_date", "trade_date"),
    **typed("double", *c.SESSION_MEASURES, *c.LABELS),
    bar_id="bigint",
    **_FETCH_TIME_COLUMNS,
)
WATCHED_LISTINGS = _define_auction_table("watched_listings", terms="bigint")
"""Auctions tracked by the label stream, each with a hash of the inputs to its labels."""

# Processing stage outputs, used by training and prediction.

FEATURE_TABLE = _define_auction_table(
    "feature_table",
    listing_date="date",
    security_name="string",
    **{
        **typed("double", *c.FEATURES, *c.LABELS),
        **typed("int", *c.DERIVED_COUNTS),
        "max_bid_lots": "bigint",
    },
    status="string",
)
ALL_FEATURES = _define_stage_output_table(
    "all_features", **FEATURE_TABLE.columns, split="string", pos="bigint"
)
"""The feature table with the latest processing run's split, which shifts as auctions complete."""
PREDICT_TABLE = _define_stage_output_table(
    "predict_table", status="string", **typed("double", *c.FEATURES)
)
POWER_FITS = Table(
    "power_fits",
    {
        "column_name": "string",
        "value_count": "bigint",
        **typed(
            "double", "power_lambda", "fit_mean", "fit_std", "log_likelihood", "centre"
        ),
    },
    key=("column_name",),
)
SELECTED_FEATURES = Table(
    "selected_features",
    {"label_name": "string", "selection_rank": "int", "feature": "string"},
    key=("label_name", "selection_rank"),
)


def get_examples_table(label: str, split: str) -> Table:
    """Return a label's train or test table. `feature_values` is ordered by selection rank."""
    return _define_stage_output_table(
        f"{split}_{label}",
        pos="bigint",
        feature_values="array<double>",
        **typed("double", "raw_label", "label_value"),
    )


# Training and prediction outputs.

TRAINING_LOG = Table(
    "training_runs",
    {
        "attempt_id": "bigint",
        "trained_at": "timestamp_ntz",
        **typed("string", "label_name", "model_family"),
        "completed_count": "bigint",
        "recorded_rmse": "double",
    },
    key=("attempt_id",),
    required=("attempt_id", "trained_at", "label_name"),
)
SEARCH_TRIALS = Table(
    "search_trials",
    {
        **typed("string", "data_version", "label_name", "fitted_settings"),
        "fold": "int",
        "model_family": "string",
        **typed("bigint", "train_rows", "validation_rows"),
        **typed("double", "baseline_rmse", "fold_rmse"),
        "scored_in": "int",
    },
    key=("data_version", "label_name", "fitted_settings", "fold"),
)
TRAINING_REPORT = Table(
    "training_report",
    {
        "label_name": "string",
        **typed("bigint", "train_rows", "test_rows", "completed_count"),
        "model_family": "string",
        **typed(
            "double", "cv_score", "challenger_rmse", "baseline_rmse", "champion_rmse"
        ),
        "promoted": "boolean",
    },
    key=("label_name",),
)
EVALUATION_RESULTS = _define_stage_output_table(
    "evaluation_results", label_name="string", **typed("double", "actual", "predicted")
)
BACKTEST = _define_stage_output_table(
    "predict_all",
    split="string",
    **{
        f"{prefix}_{label}": "double"
        for label in c.LABELS
        for prefix in ("actual", "predicted")
    },
)
WALK_FORWARD = Table(
    "walk_forward",
    {
        "label_name": "string",
        **_AUCTION_KEY_COLUMNS,
        "cutoff": "date",
        "completed_count": "bigint",
        "trained": "boolean",
        "challenger_rmse": "double",
        "champion_cutoff": "date",
        **typed("double", "champion_rmse", "actual", "predicted"),
    },
    key=("label_name", *c.AUCTION_KEY),
)


def get_results_table(label: str) -> Table:
    """Return the table of a label's predictions for open auctions."""
    return _define_stage_output_table(
        f"result_{label}", **{f"predicted_{label}": "double"}
    )
