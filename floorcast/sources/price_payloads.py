"""Parse monthly JSON payloads of a security's daily pre-listing trading data."""

from pyspark.sql import DataFrame

from floorcast.columns import BAR_MEASURES
from floorcast.functions.dates import roc_date
from floorcast.functions.numbers import plain_decimal
from floorcast.functions.sql import alias_exprs
from floorcast.operators.execution import spread
from floorcast.operators.frames import evaluate_once
from floorcast.operators.keyed import last_per_key
from floorcast.sources.fetches import PRICE_ENTRIES, accepted, explode_entries
from floorcast.sources.json_bodies import read_members


def parse_price_entries(payloads: DataFrame) -> DataFrame:
    """Parse each entry into a typed row with a `reject_reason`; an invalid payload yields one row.

    Cells are read by position: the date, then the bar's measures. Non-numeric measures default to
    0, because the source uses dashes for days with no trades.
    """
    source_columns = ("code", "payload_id", "fetched_at")
    parsed_df = read_members(spread(payloads), entries=PRICE_ENTRIES)
    exploded_df = explode_entries(parsed_df, source_columns, absent="no price table")
    dated_df = evaluate_once(exploded_df, trade_date=roc_date("get(cells, 0)"))
    measure_exprs = {
        name: f"coalesce({plain_decimal(f'get(cells, {index})')}, 0D)"
        for index, name in enumerate(BAR_MEASURES, start=1)
    }
    reject_reason = f"""coalesce(payload_fault, CASE
        WHEN coalesce(array_size(cells), 0) <= {len(BAR_MEASURES)} THEN 'too few cells'
        WHEN trade_date IS NULL THEN 'bad date' END)"""
    return dated_df.selectExpr(
        *source_columns,
        "trade_date",
        "row_no",
        *alias_exprs(**measure_exprs, reject_reason=reject_reason),
    )


def current_bars(entries: DataFrame) -> DataFrame:
    """Deduplicate valid entries by security and day, keeping the latest payload's last entry."""
    order_by = ["fetched_at", "payload_id", "row_no"]
    return last_per_key(accepted(entries), ["code", "trade_date"], order_by).drop(
        "row_no"
    )


def price_bars(payloads: DataFrame) -> DataFrame:
    """Parse raw payloads into current bars, shuffling only each task's latest bar per key."""
    return current_bars(parse_price_entries(payloads))
