"""Key-based deduplication, upserts, joins and filters that tolerate data skew."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorcast.functions.sql import alias_agg_columns, literal, struct_of
from floorcast.operators.execution import materialize

Transform = Callable[[DataFrame], DataFrame]

MAX_BROADCAST_ROWS = 1_000_000

# Salt only the most frequent keys; any other key has too small a share of the rows to cause skew.
_MAX_SALTED_KEYS = 10_000


def _pick_row_per_key(
    df: DataFrame,
    key: Sequence[str],
    agg_func: str,
    order: Sequence[str],
    extra_aggs: dict[str, str],
) -> DataFrame:
    row_struct = struct_of(
        column for column in df.columns if column not in (*key, *extra_aggs)
    )
    aggregations = alias_agg_columns(
        _picked=f"{agg_func}({row_struct}, {struct_of(order)})", **extra_aggs
    )
    return (
        df.groupBy(*key).agg(*aggregations).selectExpr(*key, "_picked.*", *extra_aggs)
    )


def last_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str], **extra_aggs: str
) -> DataFrame:
    """Deduplicate by key, keeping the last row by `order` (nulls first) and adding `extra_aggs`.

    Rows are partially aggregated before the shuffle, so even a hot key that covers most of the
    table shuffles only one row per task.
    """
    return _pick_row_per_key(df, key, "max_by", order, extra_aggs)


def first_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str], **extra_aggs: str
) -> DataFrame:
    """Like `last_per_key`, but keep the first row by `order`."""
    return _pick_row_per_key(df, key, "min_by", order, extra_aggs)


def anti_join(df: DataFrame, other_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not appear in `other_df`."""
    return df.join(other_df.select(*key).distinct(), list(key), "left_anti")


def replace_by_keys(
    existing_df: DataFrame, updates_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Upsert `updates_df`, replacing all existing rows with a matching key. This is idempotent."""
    return anti_join(existing_df, updates_df, key).unionByName(updates_df)


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Count a narrow DataFrame and add a broadcast hint if it has at most `max_rows` rows."""
    return F.broadcast(df) if df.count() <= max_rows else df


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Left-join a narrow lookup table with unique keys to a DataFrame whose keys may be skewed.

    A lookup of up to `max_rows` rows is broadcast. Otherwise hot keys are salted to distribute
    their rows across tasks, and only those keys' lookup rows are replicated for each salt value.
    """
    if lookup_df.count() <= max_rows:
        return df.join(F.broadcast(lookup_df), list(key), "left")
    key_hash = f"xxhash64({', '.join(key)}) AS _key_hash"
    hot_keys_df = materialize(
        df.selectExpr(key_hash)
        .groupBy("_key_hash")
        .agg(*alias_agg_columns(_salts=f"ceil(count(*) / {max_rows})"))
        .filter("_salts > 1")
        .orderBy(F.desc("_salts"))
        .limit(_MAX_SALTED_KEYS)
    )

    def add_salt(input_df: DataFrame, salt_expr: str) -> DataFrame:
        joined_df = input_df.selectExpr("*", key_hash).join(
            F.broadcast(hot_keys_df), "_key_hash", "left"
        )
        return joined_df.fillna({"_salts": 1}).selectExpr(
            *input_df.columns, f"{salt_expr} AS _salt"
        )

    salted_df = add_salt(df, f"pmod(xxhash64({', '.join(df.columns)}), _salts)")
    replicated_lookup_df = add_salt(lookup_df, "explode(sequence(0, _salts - 1))")
    return salted_df.join(replicated_lookup_df, [*key, "_salt"], "left").drop("_salt")


def make_key_prefilter(
    keys_df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> Transform:
    """Build a best-effort, shuffle-free filter that drops rows whose key is not in `keys_df`.

    The min/max range of each date or numeric key column is pushed down to the scan. The keys are
    counted, and applied as a broadcast semi-join only if there are at most `max_rows`. Unmatched
    rows may therefore remain, so callers must follow up with an exact join.
    """
    range_exprs = [f"array(min({column}), max({column}))" for column in keys_df.columns]
    key_count, *bounds = keys_df.selectExpr("count(*)", *range_exprs).first()
    range_predicate = " AND ".join(
        f"{column} BETWEEN {literal(low)} AND {literal(high)}"
        for column, (low, high) in zip(keys_df.columns, bounds, strict=True)
        if not isinstance(low, str)
    )

    def prefilter(df: DataFrame) -> DataFrame:
        in_range_df = df.filter(range_predicate or "true")
        if key_count > max_rows:
            return in_range_df
        return in_range_df.join(F.broadcast(keys_df), keys_df.columns, "left_semi")

    return prefilter


def make_range_prefilter(
    ranges_df: DataFrame, key: str, column: str, max_rows: int = MAX_BROADCAST_ROWS
) -> Transform:
    """Like `make_key_prefilter`, but also restrict `column` to each key's `low` to `high` range."""
    range_count, low, high = ranges_df.selectExpr(
        "count(*)", "min(low)", "max(high)"
    ).first()
    key_bounds_df = ranges_df.groupBy(ranges_df[key].alias("_key")).agg(
        *alias_agg_columns(_low="min(low)", _high="max(high)")
    )

    def prefilter(df: DataFrame) -> DataFrame:
        in_range_df = df.filter(f"{column} BETWEEN {literal(low)} AND {literal(high)}")
        if range_count > max_rows:
            return in_range_df
        join_condition = F.expr(f"{key} = _key AND {column} BETWEEN _low AND _high")
        return in_range_df.join(F.broadcast(key_bounds_df), join_condition, "left_semi")

    return prefilter
