"""Brute-force checks of invariants and error bounds for queries without an SQL definition."""

from pathlib import Path

import numpy as np
import pandas as pd

from tests.compare import run_sql
from tidegauge.operators.generation import write_headline
from tidegauge.plans import load_sql_definition

LEGS_SQL = f"({load_sql_definition('bridge_transfer_legs')})"


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    return (scores.rank()[labels].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


def _join_with_sql_result(
    result: pd.DataFrame, data_dir: Path, sql: str, join_keys: list[str]
) -> pd.DataFrame:
    """Join ``result`` to the output of ``sql``, asserting that all rows match one-to-one on ``join_keys``."""
    expected = run_sql(data_dir, sql).to_pandas()
    joined = result.merge(expected, on=join_keys, validate="1:1")
    assert len(joined) == len(result) == len(expected)
    return joined


def approx_wallet_rollup(result: pd.DataFrame, data_dir: Path) -> None:
    sql = f"""
        SELECT period, date_trunc(period, day)::DATE AS period_start,
               if(l.bridge IS NULL, '_CHAIN', '_BRIDGE') AS level, coalesce(l.bridge, '_TOTAL') AS bridge,
               count(*) AS legs, count(DISTINCT wallet) AS wallets
        FROM (SELECT *, unnest(['day', 'week', 'month']) AS period FROM {LEGS_SQL} WHERE wallet IS NOT NULL) l
        GROUP BY 1, 2, ROLLUP (l.bridge)"""
    rows = _join_with_sql_result(
        result, data_dir, sql, ["period", "period_start", "level", "bridge", "legs"]
    )
    assert (rows.wallets_estimate >= 1).all()
    assert (
        (rows.wallets_estimate - rows.wallets).abs()
        <= np.maximum(2, 0.05 * rows.wallets)
    ).all()


def approx_transfer_quantiles(result: pd.DataFrame, data_dir: Path) -> None:
    sql = f"""
        SELECT bridge, token_symbol, count(*) AS legs, max(amount_usd) AS max_usd,
               list(amount_usd::DOUBLE ORDER BY amount_usd) AS amounts
        FROM {LEGS_SQL} WHERE amount_usd > 0 GROUP BY ALL"""
    for row in _join_with_sql_result(
        result, data_dir, sql, ["bridge", "token_symbol", "legs", "max_usd"]
    ).itertuples():
        assert row.p50_usd <= row.p90_usd <= row.p99_usd
        for q, estimate in (
            (0.5, row.p50_usd),
            (0.9, row.p90_usd),
            (0.99, row.p99_usd),
        ):
            rank_bounds = np.clip(
                [np.floor((q - 0.005) * row.legs), np.ceil((q + 0.005) * row.legs) + 1],
                1,
                row.legs,
            )
            low, high = row.amounts[rank_bounds.astype(int) - 1]
            assert low * (1 - 1e-9) <= estimate <= high * (1 + 1e-9)


def approx_heavy_wallets(result: pd.DataFrame, data_dir: Path) -> None:
    counts = (
        run_sql(data_dir, f"SELECT wallet FROM {LEGS_SQL}")
        .to_pandas()
        .wallet.value_counts()
    )
    total = counts.sum()
    reported = result.set_index("wallet", verify_integrity=True)
    assert (reported.total_legs == total).all()
    assert set(counts[counts >= 0.002 * total].index) <= set(reported.index)
    assert (counts[reported.index] >= 0.001 * total).all()
    assert (
        (reported.legs_estimate - counts[reported.index]).abs() <= 0.0005 * total
    ).all()


def address_flow_rank(result: pd.DataFrame, data_dir: Path) -> None:
    payments_sql = f"({load_sql_definition('stablecoin_payments')})"
    vertices_sql = f"""
        SELECT sender AS address, from_bridge AS is_bridge FROM {payments_sql}
        UNION SELECT receiver, to_bridge FROM {payments_sql}"""
    rows = _join_with_sql_result(
        result, data_dir, vertices_sql, ["address", "is_bridge"]
    )
    if rows.empty:
        return
    edges = run_sql(
        data_dir,
        f"SELECT DISTINCT sender, receiver, transaction_hash FROM {payments_sql}",
    ).to_pandas()
    senders, receivers = (
        pd.Index(rows.address).get_indexer(edges[column])
        for column in ("sender", "receiver")
    )
    n_vertices = len(rows)
    out_degree = np.bincount(senders, minlength=n_vertices)
    scores = np.full(n_vertices, 1 / n_vertices)
    for _ in range(20):
        contributions = np.bincount(
            receivers, scores[senders] / out_degree[senders], n_vertices
        )
        scores = 0.15 / n_vertices + 0.85 * (
            contributions + scores[out_degree == 0].sum() / n_vertices
        )
    np.testing.assert_allclose(rows.score, scores, rtol=1e-9)


def flow_volume_forecast(result: pd.DataFrame, data_dir: Path) -> None:
    sql = """
        SELECT day, chain, bridge, token_symbol, (in_amount_usd + out_amount_usd)::DOUBLE AS volume,
               lag(volume) OVER (PARTITION BY chain, bridge, token_symbol ORDER BY day) AS previous
        FROM flows_daily WHERE volume >= 0
        QUALIFY previous IS NOT NULL AND day > (SELECT max(day) - 14 FROM flows_daily)"""
    rows = _join_with_sql_result(
        result, data_dir, sql, ["day", "chain", "bridge", "token_symbol"]
    )
    np.testing.assert_allclose(
        rows[["volume_usd", "last_volume_usd"]],
        rows[["volume", "previous"]],
        rtol=1e-12,
    )
    assert (np.isfinite(rows.predicted_usd) & (rows.predicted_usd >= 0)).all()
    if len(rows) >= 200:
        model_error, baseline_error = (
            abs(np.log1p(rows[c]) - np.log1p(rows.volume)).mean()
            for c in ("predicted_usd", "previous")
        )
        assert model_error <= 0.9 * baseline_error


def anomaly_flag_model(result: pd.DataFrame, data_dir: Path) -> None:
    sql = """
        SELECT day, chain, bridge, bool_or(is_anom_bridge) AS label
        FROM bridge_flows_anoms SEMI JOIN flows_daily USING (day, chain, bridge)
        WHERE is_anom_bridge IS NOT NULL AND day > (SELECT max(day) - 30 FROM flows_daily) GROUP BY ALL"""
    rows = _join_with_sql_result(
        result, data_dir, sql, ["day", "chain", "bridge", "label"]
    )
    assert rows.score.between(0, 1).all()
    if 20 <= rows.label.sum() <= len(rows) - 20:
        assert area_under_curve(rows.label, rows.score) >= 0.9


def bridge_address_model(result: pd.DataFrame, data_dir: Path) -> None:
    sql = """
        WITH moves AS (SELECT lower(from_address) AS a, lower(to_address) AS b FROM token_transfers WHERE a <> b)
        SELECT a AS address, count(*) AS counterparties, (right(a, 1) NOT BETWEEN '0' AND '7')::INT AS fold,
               EXISTS (FROM address_book WHERE lower(chain) = 'ethereum' AND lower(bridge_address) = a) AS in_book
        FROM (FROM moves UNION SELECT b, a FROM moves) GROUP BY a HAVING counterparties >= 5"""
    rows = _join_with_sql_result(
        result, data_dir, sql, ["address", "counterparties", "in_book", "fold"]
    )
    assert rows.score.between(0, 1).all()
    for _, fold in rows.groupby("fold"):
        if 30 <= fold.in_book.sum() <= len(fold) - 30:
            assert area_under_curve(fold.in_book, fold.score) >= 0.9


def wallet_segments(result: pd.DataFrame, data_dir: Path) -> None:
    sql = f"""
        SELECT wallet, count(*) AS legs, count(DISTINCT bridge) AS bridges,
               sum(coalesce(amount_usd, 0))::DOUBLE AS volume, avg(is_inflow::INT) AS deposits
        FROM {LEGS_SQL} WHERE wallet IS NOT NULL GROUP BY wallet"""
    rows = _join_with_sql_result(result, data_dir, sql, ["wallet", "legs", "bridges"])
    np.testing.assert_allclose(
        rows[["volume_usd", "inflow_share"]], rows[["volume", "deposits"]], rtol=1e-12
    )
    assert rows.segment.between(0, 4).all()
    if rows.empty:
        return

    points = np.log1p(rows[["legs", "volume", "bridges"]]).assign(
        deposits=rows.deposits
    )
    points = (
        (points - points.mean()) / points.std(ddof=0).where(points.nunique() > 1)
    ).fillna(0)
    n_distinct_points = len(points.drop_duplicates())
    assert rows.segment.nunique() == min(5, n_distinct_points)
    assert (
        len(points.assign(segment=rows.segment).drop_duplicates()) == n_distinct_points
    )

    centroids = points.groupby(rows.segment).mean()
    assigned_sq_dist = (
        (points.to_numpy() - centroids.loc[rows.segment].to_numpy()) ** 2
    ).sum(axis=1)
    nearest_sq_dist = (
        ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .min(axis=1)
    )
    assert assigned_sq_dist.sum() <= 0.5 * (points.to_numpy() ** 2).sum()
    assert (assigned_sq_dist <= nearest_sq_dist + 1e-12).mean() >= 0.9


def model_briefing_text(result: pd.DataFrame, data_dir: Path) -> None:
    sql = f"""
        SELECT day, chain, route, payload_json, summary_text AS template_text
        FROM ({load_sql_definition("model_request_payloads")})
        JOIN ({load_sql_definition("fallback_briefings")}) USING (day, chain, route)"""
    for row in _join_with_sql_result(
        result, data_dir, sql, ["day", "chain", "route"]
    ).itertuples():
        headline = write_headline("", row.payload_json, temperature=0.2, max_tokens=900)
        assert (row.summary_text, row.fallback) == (
            headline or row.template_text,
            not headline,
        )


CHECKS = {
    check.__name__: check
    for check in (
        model_briefing_text,
        approx_wallet_rollup,
        approx_transfer_quantiles,
        approx_heavy_wallets,
        address_flow_rank,
        flow_volume_forecast,
        anomaly_flag_model,
        bridge_address_model,
        wallet_segments,
    )
}
