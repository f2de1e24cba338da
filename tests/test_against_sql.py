"""Spark jobs against their DuckDB reference SQL on the smallest table folder."""

import pytest

from compare import compare, duck
from panelrank.plans import audits, bars, evaluation, orders, responses, studies

CASES = [
    (bars.load_bar_panel, bars.LOAD_BAR_PANEL_SQL),
    (bars.skipped_inputs, bars.SKIPPED_INPUTS_SQL),
    (bars.landing_conflicts, bars.LANDING_CONFLICTS_SQL),
    (bars.build_feature_panel, bars.BUILD_FEATURE_PANEL_SQL),
    (bars.time_split, bars.TIME_SPLIT_SQL),
    (bars.partition_keys, bars.PARTITION_KEYS_SQL),
    (responses.backfill_bars, responses.BACKFILL_BARS_SQL),
    (responses.collect_bars, responses.COLLECT_BARS_SQL),
    (responses.decode_tickers, responses.DECODE_TICKERS_SQL),
    (responses.decode_executions, responses.DECODE_EXECUTIONS_SQL),
    (responses.write_errors, responses.WRITE_ERRORS_SQL),
    (responses.write_executions, responses.WRITE_EXECUTIONS_SQL),
    (evaluation.ranking_backtest, evaluation.RANKING_BACKTEST_SQL),
    (evaluation.return_summary, evaluation.RETURN_SUMMARY_SQL),
    (evaluation.return_histogram, evaluation.RETURN_HISTOGRAM_SQL),
    (evaluation.validation_ndcg, evaluation.VALIDATION_NDCG_SQL),
    (evaluation.sort_panel, evaluation.SORT_PANEL_SQL),
    (evaluation.leg_returns, evaluation.LEG_RETURNS_SQL),
    (orders.cancel_intents, orders.CANCEL_INTENTS_SQL),
    (orders.latest_page, orders.LATEST_PAGE_SQL),
    (responses.refresh_bars, responses.REFRESH_BARS_SQL),
    (responses.unfilled_days, responses.UNFILLED_DAYS_SQL),
    (evaluation.feature_screening, evaluation.FEATURE_SCREENING_SQL),
    (audits.bar_source_diff, audits.BAR_SOURCE_DIFF_SQL),
    (audits.trading_pnl, audits.TRADING_PNL_SQL),
    (studies.custom_model_signals, studies.CUSTOM_MODEL_SIGNALS_SQL),
    (studies.round_trip_returns, studies.ROUND_TRIP_RETURNS_SQL),
    (studies.bar_size_study, studies.BAR_SIZE_STUDY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_job_matches_sql(spark, data_root, job, sql, scale):
    import os
    folder = os.path.join(data_root, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    ok, msg = compare(job(spark, folder), duck(folder), sql)
    assert ok, msg
