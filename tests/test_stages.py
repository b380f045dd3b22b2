"""Test the daily pipeline stages on one warehouse across reruns, run dates and failures."""

from dataclasses import replace
from datetime import date, timedelta
from functools import partial

import pytest

from floorcast import cli
from floorcast.columns import AUCTION_KEY, LABELS
from floorcast.dashboard import Dashboard
from floorcast.features.groups import FEATURE_GROUPS, PER_AUCTION_TABLES
from floorcast.modeling.budget import Budget
from floorcast.modeling.splits import Split
from floorcast.plans import daily
from floorcast.plans import train as training_stage
from floorcast.plans.champions import get_champion, load_models
from floorcast.plans.collect import CollectionJob, advance_event, store_event
from floorcast.plans.daily import STAGES
from floorcast.plans.predict import predict, with_predictions
from floorcast.plans.recovery import (
    FAILURE_POINTS,
    InjectedFailure,
    make_failure_injector,
)
from floorcast.plans.walk_forward import walk_forward
from floorcast.queries.inputs import RUN_DATE
from floorcast.queries.register import multi_day_refresh
from floorcast.reports.display_names import DISPLAY_NAMES
from floorcast.sources import landing as landed
from floorcast.sources.landing import Landing
from floorcast.storage import catalog
from floorcast.storage.warehouse import Warehouse
from tests import made_up
from tests.support import SMALL_FAMILIES, rows

TINY_BUDGET = Budget(trials=1, folds=1, shuffles=1, search_trees=2, probe_trees=2)
run_daily = partial(daily.run_daily, families=SMALL_FAMILIES)


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    return Landing(
        spark,
        made_up.write_landing_tables(
            tmp_path_factory.mktemp("small"), made_up.generate_market_tables(70)
        ),
    )


@pytest.fixture(scope="module")
def trained(spark, tmp_path_factory, landing):
    """Return a warehouse populated by one full daily run."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("daily")), key_buckets=2)
    assert run_daily(
        landing, warehouse, RUN_DATE, reversed(STAGES), TINY_BUDGET
    ) == list(STAGES)
    return warehouse


def read_all_tables(warehouse: Warehouse) -> dict[str, list[tuple]]:
    tables = (catalog.REGISTER, *PER_AUCTION_TABLES)
    return {table.name: rows(warehouse.read(table)) for table in tables}


def test_auction_status_advances_and_completed_auction_is_immutable(
    landing_of, warehouse
):
    bid_start = date(2024, 3, 20)
    active_notice = made_up.make_notice("a", bid_start)
    withdrawn_notice = made_up.make_notice("b", date(2024, 5, 2))
    tables = {
        landed.AUCTION_PAYLOADS: [
            made_up.make_feed_payload(active_notice, withdrawn_notice)
        ],
        landed.PRICE_PAYLOADS: [
            made_up.make_price_payload(
                "a", {bid_start - timedelta(9): 70, bid_start - timedelta(1): 75}
            )
        ],
        landed.LISTED_BARS: [
            made_up.make_bar("a", active_notice["listing_date"], 80.0)
        ],
    }

    def run_and_get_state(run_date: date) -> list[tuple]:
        CollectionJob(landing_of(tables), warehouse, run_date).run()
        query = """SELECT code, status, floor_price, last_price, profit_rate FROM bid_info
            LEFT JOIN history_price_info USING (code) LEFT JOIN target_variable USING (code)"""
        return rows(warehouse.snapshot().sql(query))

    assert run_and_get_state(bid_start - timedelta(5)) == [
        ("a", "crawling", 50, 70, None),
        ("b", "crawling", 50, None, None),
    ]
    tables[landed.AUCTION_PAYLOADS].append(
        made_up.make_feed_payload({**withdrawn_notice, "cancelled": "Y"})
    )
    assert run_and_get_state(bid_start) == [("a", "features_complete", 50, 75, None)]
    for table in FEATURE_GROUPS:
        assert rows(warehouse.read(table), "code") == [("a",)]
    assert run_and_get_state(bid_start + timedelta(12)) == [
        ("a", "all_complete", 50, 75, 0.6)
    ]
    files_before = warehouse.read(catalog.REGISTER).inputFiles()
    tables[landed.AUCTION_PAYLOADS].append(
        made_up.make_feed_payload({**active_notice, "floor_price": 1})
    )
    assert run_and_get_state(bid_start + timedelta(13)) == [
        ("a", "all_complete", 50, 75, 0.6)
    ]
    assert warehouse.read(catalog.REGISTER).inputFiles() == files_before


def test_multi_day_refresh_withdraws_and_reinstates_auction(spark, landing_of):
    bid_start = date(2025, 12, 3)
    run_dates = [date(2025, 12, day) for day in (1, 2, 15)]

    def build_feed_payload(hour: int, **overrides) -> dict:
        notice = made_up.make_notice("a", bid_start, **overrides)
        return made_up.make_feed_payload(
            notice, fetched_at=made_up.hours_after_base(hour)
        )

    def build_price_payload(hour: int, price: float) -> dict:
        fetched_at = made_up.hours_after_base(hour)
        return made_up.make_price_payload(
            "a", {date(2025, 11, 28): price}, fetched_at=fetched_at
        )

    polls = [
        build_feed_payload(0, floor_price=40),
        build_feed_payload(12, cancelled="Y"),
        build_feed_payload(48, floor_price=52),
    ]
    tables = {
        landed.AUCTION_PAYLOADS: [{**build_feed_payload(0), "payload_id": 2}],
        landed.AUCTION_POLLS: polls,
        landed.PRICE_PAYLOADS: [
            build_price_payload(0, 70),
            build_price_payload(12, 75),
        ],
        landed.LISTED_BARS: [made_up.make_bar("a", bid_start + timedelta(12), 78.0)],
    }
    states_df = multi_day_refresh(spark, landing_of(tables).folder, run_dates)
    columns = (
        "status",
        "floor_price",
        "asof_date",
        "stored_rows",
        "last_price",
        "profit_rate",
    )
    assert rows(states_df, "run_date", *columns) == [
        (run_dates[0], "crawling", 40, run_dates[0], 4, 70, None),
        (run_dates[1], "withdrawn", None, None, 0, None, None),
        (run_dates[2], "all_complete", 52, bid_start, 5, 75, 0.5),
    ]


def test_walk_forward_uses_champion_as_of_each_cutoff(trained, warehouse):
    register_df = trained.read(catalog.REGISTER)
    features_df = trained.read(catalog.ALL_FEATURES)
    cutoffs = [
        date(2025, 9, 1),
        date(2025, 10, 5),
        date(2025, 10, 12),
        date(2025, 10, 20),
    ]
    unsplit_df = features_df.drop("split", "pos")
    forecasts_df = walk_forward(
        register_df, unsplit_df, warehouse, cutoffs, TINY_BUDGET, 7, SMALL_FAMILIES
    )

    completed_rows = register_df.filter(
        "status = 'all_complete' AND bid_start IS NOT NULL"
    ).collect()
    completed_counts = [
        sum((cutoff - row.listing_date).days > 7 for row in completed_rows)
        for cutoff in cutoffs
    ]
    history = rows(
        forecasts_df.select("cutoff", "completed_count", "trained").distinct()
    )
    assert history == list(
        zip(cutoffs, completed_counts, [False, True, False, True], strict=True)
    )
    assert (
        forecasts_df.count()
        == 3 * features_df.filter("pos >= 0 AND bid_start >= '2025-09-01'").count()
    )
    assert (
        rows(forecasts_df.filter("(predicted IS NULL) != (cutoff = '2025-09-01')"))
        == []
    )

    champion_columns = ("cutoff", "challenger_rmse", "champion_cutoff", "champion_rmse")
    for label in LABELS:
        label_df = forecasts_df.filter(f"label_name = '{label}'")
        untrained, first_fit, skipped, second_fit = (
            row[1:] for row in rows(label_df.select(*champion_columns).distinct())
        )
        assert untrained == (None, None, None) and skipped == (
            None,
            cutoffs[1],
            first_fit[0],
        )
        promoted = second_fit[0] < 0.95 * first_fit[0]
        assert second_fit[1:] == (
            (cutoffs[3], second_fit[0]) if promoted else first_fit[1:]
        )

    last_window_df = features_df.filter("pos >= 0 AND bid_start >= '2025-10-20'")
    expected_df = with_predictions(last_window_df, load_models(warehouse.snapshot()))
    actual_df = forecasts_df.filter(
        "cutoff = '2025-10-20' AND label_name = 'avg_markup'"
    )
    assert rows(actual_df, "code", "predicted") == rows(
        expected_df, "code", "predicted_avg_markup"
    )


def test_failures_commit_nothing_and_restart_matches_uninterrupted_run(
    landing, trained, warehouse
):
    job = CollectionJob(landing, warehouse, RUN_DATE, backfill=True)
    for failure_point in FAILURE_POINTS:
        with pytest.raises(InjectedFailure):
            replace(job, announce=make_failure_injector(failure_point)).run()
        assert warehouse.snapshot().version == 0
    events = []
    replace(job, announce=events.append).run()
    assert events == [store_event(catalog.OUTCOMES), advance_event("all_complete")]
    assert read_all_tables(warehouse) == read_all_tables(trained)


def test_every_auction_is_stored_once_per_feature_table(trained):
    auction_keys = rows(
        trained.read(catalog.REGISTER).select(*AUCTION_KEY).dropna().distinct()
    )
    for table in FEATURE_GROUPS:
        assert rows(trained.read(table), *AUCTION_KEY) == auction_keys


def test_same_day_rerun_is_idempotent_and_skips_training(landing, trained):
    tables_before = read_all_tables(trained)
    backtest_before = rows(trained.read(catalog.BACKTEST))
    assert run_daily(landing, trained, RUN_DATE, budget=TINY_BUDGET) == [
        "crawl",
        "process",
        "predict",
    ]
    assert read_all_tables(trained) == tables_before
    assert rows(trained.read(catalog.BACKTEST)) == backtest_before


def test_train_only_run_forces_retraining_but_does_not_promote_tied_challenger(
    landing, trained
):
    before = trained.snapshot()
    assert run_daily(landing, trained, RUN_DATE, ["train"], TINY_BUDGET) == ["train"]
    after = trained.snapshot()
    assert rows(after.read(catalog.TRAINING_REPORT), "promoted") == [(False,)] * 3
    assert all(
        get_champion(after, label) == get_champion(before, label) for label in LABELS
    )
    assert (
        after.read(catalog.TRAINING_LOG).count()
        == before.read(catalog.TRAINING_LOG).count() + 3
    )
    evaluations = rows(after.read(catalog.EVALUATION_RESULTS))
    assert evaluations and evaluations == rows(before.read(catalog.EVALUATION_RESULTS))


def test_training_retry_reuses_stored_search_trials(trained, monkeypatch):
    def read_trials() -> list[tuple]:
        return rows(Dashboard(trained.snapshot()).search_trials())

    version = trained.snapshot().version
    initial_trials = read_trials()
    trials_by_attempt = []
    monkeypatch.setattr(training_stage, "hold_contests", lambda *args: 1 / 0)
    for _ in range(2):
        with pytest.raises(ZeroDivisionError):
            training_stage.train(
                trained, RUN_DATE, replace(TINY_BUDGET, seed=1), SMALL_FAMILIES[:1]
            )
        trials_by_attempt.append(read_trials())
    assert trials_by_attempt[0] == trials_by_attempt[1] and len(
        trials_by_attempt[0]
    ) == len(initial_trials) + len(LABELS)
    assert trained.snapshot().version == version


def test_failed_stage_commits_nothing_and_aborts_run(
    spark, tmp_path, trained, monkeypatch
):
    version = trained.snapshot().version
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        run_daily(Landing(spark, str(tmp_path)), trained, RUN_DATE, budget=TINY_BUDGET)
    monkeypatch.setattr(training_stage, "train_challengers", lambda *args: [])
    monkeypatch.setattr(training_stage, "_log_attempts", lambda *args: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        training_stage.train(trained, RUN_DATE, TINY_BUDGET)
    assert trained.snapshot().version == version


def test_insufficient_history_is_processed_without_training_or_prediction(
    landing_of, warehouse
):
    landing = landing_of(made_up.generate_market_tables(8, days_apart=20))
    assert "train" not in run_daily(landing, warehouse, RUN_DATE, budget=TINY_BUDGET)
    snapshot = warehouse.snapshot()
    assert snapshot.read(catalog.PREDICT_TABLE).count() > 0
    assert not snapshot.has(catalog.BACKTEST)


def test_predict_without_open_auctions_clears_results_and_runs_backtest(
    trained, warehouse
):
    features_df = trained.read(catalog.ALL_FEATURES)
    split = Split(
        features_df,
        *(
            features_df.filter(f"split = '{split_name}'").count()
            for split_name in ("train", "test")
        ),
    )
    training_stage.fit_missing_models(split, warehouse, SMALL_FAMILIES[0])
    for input_df in (features_df, features_df.filter("split != 'predict'")):
        warehouse.replace({catalog.ALL_FEATURES: input_df})
        predict(warehouse)
        for label in LABELS:
            results_df = warehouse.read(catalog.get_results_table(label))
            assert rows(results_df, *AUCTION_KEY) == rows(
                input_df.filter("split = 'predict'"), *AUCTION_KEY
            )
        assert (
            warehouse.read(catalog.BACKTEST).count()
            == split.train_rows + split.test_rows
        )
    version = warehouse.snapshot().version
    training_stage.fit_missing_models(split, warehouse, SMALL_FAMILIES[0])
    assert warehouse.snapshot().version == version


def test_unknown_stages_are_rejected(landing, warehouse):
    with pytest.raises(ValueError, match="deploy"):
        run_daily(landing, warehouse, RUN_DATE, ["crawl", "deploy"])


def test_dashboard_reads_stage_outputs(trained):
    dashboard = Dashboard(trained.snapshot())
    total, completed, *_ = dashboard.summary().first()
    pending = total - completed
    assert min(completed, pending) > 20
    assert dashboard.quotes().filter("predicted_avg_markup > 0").count() == pending
    assert rows(dashboard.outlook(), *AUCTION_KEY) == rows(
        dashboard.open_auctions(), *AUCTION_KEY
    )
    assert (
        dashboard.backtest_series().count() == 3 * dashboard.backtest_errors().count()
    )
    assert rows(dashboard.accuracy(), "sum(auctions)") == [(3 * completed,)]
    assert dashboard.feature_values(["eps"]).count() == total
    assert rows(dashboard.trends(["is_ky"], ["year"]), "sum(value_count)") == [(total,)]
    trend_line = dashboard.trend_line().first()
    assert trend_line.pair_count == dashboard.bubbles().count()
    assert trend_line.slope == pytest.approx(0.7, abs=0.02)
    assert dashboard.top_features(count=2).count() == 2
    assert rows(dashboard.champions(), "label_name", "tree_count") == [
        (label, 4) for label in LABELS
    ]
    assert dashboard.fundamentals().filter("code = '0007'").count() == 1
    assert dashboard.outcome_quantiles().filter("period_label = 'all'").count() == 3


def test_security_lookup_handles_open_completed_and_unknown_codes(trained):
    dashboard = Dashboard(trained.snapshot())
    # The last code is a synthetic SQL injection attempt.
    codes = ["0007", "0060", "0060", "7", "' OR '' = '"]
    rows_by_code = {row.code: row for row in dashboard.securities(codes).collect()}
    (quote,) = dashboard.quotes(["0060"]).collect()
    assert (
        len(rows_by_code) == 4
        and quote.asDict().items() <= rows_by_code["0060"].asDict().items()
    )
    assert rows_by_code["0007"].status == "all_complete" and set(
        rows_by_code["0007"][-6:]
    ) == {None}
    assert set(rows_by_code["7"][1:]) == set(rows_by_code[codes[-1]][1:]) == {None}


def test_reports_accept_cli_options(spark, tmp_path, trained):
    def run_report(name: str, *options: str):
        output_path = str(tmp_path / name)
        cli.main(
            [
                "report",
                name,
                "--warehouse",
                trained.root,
                "--output",
                output_path,
                *options,
            ]
        )
        return spark.read.parquet(output_path)

    assert rows(run_report("outlook", "--code", "0060"), "code") == [("0060",)]
    trend_df = run_report("trend_line", "--x", "eps", "--y", "profit_rate")
    assert rows(trend_df, "feature", "label_name") == [("eps", "profit_rate")]
    assert (
        run_report("trends", "--columns", "eps", "roe", "--units", "year").count() == 2
    )
    top_features_df = run_report("top_features", "--count", "1", "--readable")
    assert {*top_features_df.first()[1:]} <= {*DISPLAY_NAMES.values()}
    assert "Floor price" in run_report("open_auctions", "--readable").columns
    with pytest.raises(SystemExit, match="takes no codes"):
        run_report("summary", "--code", "0060")


def test_cli_subcommands(spark, tmp_path, landing, trained, capsys):
    path_options = ["--landing", landing.folder, "--warehouse", trained.root]
    cli.main(["run", "predict", *path_options, "--run-date", "2025-12-15"])
    assert "ran: predict" in capsys.readouterr().out
    query = "SELECT security_name FROM bid_info WHERE code = :code"
    cli.main(["sql", query, "--warehouse", trained.root, "--param", "code", "0007"])
    assert "Firm 0007" in capsys.readouterr().out
    cli.main(["report", "quotes", "--warehouse", trained.root])
    assert "est_first_close" in capsys.readouterr().out
    output_path = str(tmp_path / "due")
    options = [
        "--landing",
        landing.folder,
        "--run-date",
        "2025-01-01",
        "--output",
        output_path,
    ]
    cli.main(["query", "due_auctions", *options])
    assert rows(spark.read.parquet(output_path).select("provisional").distinct()) == [
        (True,)
    ]
