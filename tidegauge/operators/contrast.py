"""Compare each day's flows with the previous day and the trailing week.

Column suffixes name the period: ``_d`` is the day, ``_p1`` the previous calendar day and ``_7avg`` the
previous seven days. Each baseline window partition is one daily series, so its size is bounded by the
number of days. ``flows`` must have one row per key, as the flow table does.
"""

from collections.abc import Collection, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    date_sub,
    explode,
    lit,
    row_number,
    sequence,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from tidegauge.functions.days import preceding_days_window, previous_day_values
from tidegauge.functions.money import ratio, relative_change
from tidegauge.operators.flows import FLOW_KEY, FLOW_MEASURES
from tidegauge.operators.rows import magnitude_bucket, range_bucket, with_running_totals
from tidegauge.sources.scratch import ScratchFolder
from tidegauge.sources.sizing import (
    BROADCAST_BYTES,
    broadcast_if_small,
    prepare_skewed_join,
)

Baseline = Literal["sum", "mean"]

WEEK_DAYS = 7
MOST_PAIRS_PER_TASK = 20_000

# Labels for the two report levels, and placeholders for the dimensions rolled up in a total row.
CHAIN_LEVEL = "_CHAIN"
BRIDGE_LEVEL = "_BRIDGE"
ALL_BRIDGES = "_TOTAL"
ALL_NAMES = "_ALL"

_TARGET = ["day", "chain"]
_PAIR = ["chain", "bridge", "token_symbol"]
_AMOUNTS = ("in_usd", "out_usd", "net_usd")
_MEASURES = (*_AMOUNTS, "txs", "uw")


def collect_distinct_days() -> Column:
    """Aggregate ``day`` into a set of epoch days for ``filter_to_trailing_weeks``. The date range bounds its size."""
    return collect_set(unix_date("day"))


def filter_to_trailing_weeks(flows: DataFrame, days: Collection[int]) -> DataFrame:
    """Filter flows to the given epoch days and the week before each. Literal dates let Spark prune all others."""
    required_days = sorted(
        {day - offset for day in days for offset in range(WEEK_DAYS + 1)}
    )
    return flows.filter(
        f"day IN ({', '.join(f'date_from_unix_date({day})' for day in required_days) or 'NULL'})"
    )


def filter_flows_for_targets(
    flows: DataFrame, targets: DataFrame, days: Collection[int]
) -> DataFrame:
    """Filter flows to each materialised target's chain, day and trailing week. ``days`` holds the targets' epoch days."""
    week = explode(sequence(date_sub("day", WEEK_DAYS), "day")).alias("day")
    keys = broadcast_if_small(
        targets.select(week, "chain"), BROADCAST_BYTES // (WEEK_DAYS + 1)
    )
    return filter_to_trailing_weeks(flows, days).join(keys, _TARGET, "left_semi")


def compute_chain_totals(flows: DataFrame) -> DataFrame:
    """Count ``pairs`` and sum all five measures, including wallet counts, per day and chain."""
    sums = (F.sum(name).alias(name) for name in _MEASURES)
    return (
        _shorten_measure_names(flows)
        .groupBy(*_TARGET)
        .agg(count("*").alias("pairs"), *sums)
    )


def build_chain_calendar(flows: DataFrame) -> DataFrame:
    """Build a date spine for each chain, from its first to its last day with flows."""
    date_ranges = flows.groupBy("chain").agg(
        sequence(F.min("day"), F.max("day")).alias("days")
    )
    return date_ranges.select(explode("days").alias("day"), "chain")


def contrast_chains(flows: DataFrame, targets: DataFrame) -> DataFrame:
    """Return chain totals and baselines for each distinct target; the weekly baseline is a mean over active days.

    A target without flows keeps its row and its baselines, with null current-day measures.
    """
    return _build_chain_rows(flows, targets.select(*_TARGET).dropna().distinct()).drop(
        "pairs"
    )


def contrast_pairs(flows: DataFrame, baseline: Baseline = "sum") -> DataFrame:
    """Return each flow row with its baselines and its share of the chain's net flow.

    By default the ``_7avg`` columns hold the weekly *sum*, for compatibility with stored briefings. Pass
    ``baseline="mean"`` for the average that their name suggests.
    """
    chain_net = flows.groupBy(*_TARGET).agg(
        F.sum("net_amount_usd").alias("net_usd_overall")
    )
    pairs = _add_baselines(
        _shorten_measure_names(flows), _PAIR, _AMOUNTS, baseline
    ).drop(*_MEASURES)
    return pairs.join(prepare_skewed_join(chain_net), _TARGET).select(
        *pairs.columns, _share_of_chain()
    )


def build_report(
    flows: DataFrame,
    targets: DataFrame,
    pair_baseline: Baseline = "sum",
    scratch: ScratchFolder | None = None,
) -> DataFrame:
    """Return each target's chain row, then its ``contrast_pairs`` rows ranked by descending absolute net flow.

    The report has no row limit. The targets and chain rows are materialised first, in ``scratch`` if given,
    to determine which flows to read and whether any target has too many pairs to rank in one task.
    """
    scratch = scratch or ScratchFolder(flows.sparkSession)
    targets, days = scratch.save_and_measure(
        targets.select(*_TARGET).dropna().distinct(), collect_distinct_days()
    )
    flows = filter_flows_for_targets(flows, targets, days)
    chain_rows, max_pairs = scratch.save_and_measure(
        _build_chain_rows(flows, targets), F.max("pairs")
    )
    name_bucket = (
        range_bucket(flows, array("bridge", "token_symbol"))
        if (max_pairs or 0) > MOST_PAIRS_PER_TASK
        else None
    )
    pair_metrics = _add_baselines(
        _shorten_measure_names(flows), _PAIR, _AMOUNTS, pair_baseline
    ).drop(*_MEASURES)
    target_pairs = pair_metrics.join(
        chain_rows.select(*_TARGET, col("net_usd_d").alias("net_usd_overall")), _TARGET
    )
    pair_rows = _rank_pairs(target_pairs, name_bucket).select(
        lit(BRIDGE_LEVEL).alias("level"),
        *pair_metrics.columns,
        _share_of_chain(),
        (col("rank") + 1).alias("rank"),
    )
    total_rows = chain_rows.drop("pairs").selectExpr(
        f"'{CHAIN_LEVEL}' AS level",
        f"'{ALL_BRIDGES}' AS bridge",
        f"'{ALL_NAMES}' AS token_symbol",
        "*",
        "double(NULL) AS net_share_of_chain",
        "1 AS rank",
    )
    return total_rows.unionByName(pair_rows, allowMissingColumns=True)


def compute_weekly_means(flows: DataFrame) -> DataFrame:
    """Compute, for each flow row, its pair's mean amounts over the active days of the trailing week."""
    week = preceding_days_window(_PAIR, WEEK_DAYS)
    return (
        _shorten_measure_names(flows)
        .select(
            *FLOW_KEY,
            count("*").over(week).cast("int").alias("active_days"),
            col("net_usd").cast("double").alias("net_usd_d"),
            *(
                _weekly_baseline(name, week, "mean").alias(f"{name}_mean")
                for name in _AMOUNTS
            ),
        )
        .withColumn(
            "net_vs_mean_pct", relative_change(col("net_usd_d"), col("net_usd_mean"))
        )
    )


def _build_chain_rows(flows: DataFrame, targets: DataFrame) -> DataFrame:
    daily_totals = compute_chain_totals(flows).join(
        targets.withColumn("requested", lit(True)), _TARGET, "full"
    )
    return (
        _add_baselines(daily_totals, ["chain"], _MEASURES, "mean")
        .filter("requested")
        .drop("requested", *_MEASURES)
    )


def _rank_pairs(pairs: DataFrame, name_bucket: Column | None) -> DataFrame:
    """Add each pair's ``rank`` within its target, splitting the sort by magnitude if ``name_bucket`` is given."""
    abs_net = F.abs(zeroifnull("net_usd_d"))
    sort_cols = [abs_net.desc(), "bridge", "token_symbol"]
    if name_bucket is None:
        return pairs.withColumn(
            "rank", row_number().over(Window.partitionBy(*_TARGET).orderBy(*sort_cols))
        )
    # Pairs with a zero or null net all tie, so split their bucket further by name to avoid skew.
    bucket_cols = [
        magnitude_bucket(abs_net, per_doubling=16),
        when(abs_net == 0, name_bucket).otherwise(-1),
    ]
    numbered = with_running_totals(
        pairs.withColumn("pairs", lit(1)), _TARGET, bucket_cols, sort_cols, ["pairs"]
    )
    return numbered.withColumn("rank", col("pairs_before") + 1)


def _shorten_measure_names(flows: DataFrame) -> DataFrame:
    return flows.selectExpr(*FLOW_KEY, *FLOW_MEASURES).toDF(*FLOW_KEY, *_MEASURES)


def _share_of_chain() -> Column:
    return ratio(col("net_usd_d"), col("net_usd_overall")).alias("net_share_of_chain")


def _add_baselines(
    daily_df: DataFrame,
    keys: Sequence[str],
    baseline_cols: Sequence[str],
    baseline: Baseline,
) -> DataFrame:
    """Add a ``_d`` column for every measure, and previous-day and weekly baselines for ``baseline_cols``."""
    week = preceding_days_window(keys, WEEK_DAYS)

    def cast_if_amount(name: str, value: Column) -> Column:
        return value.cast("double") if name in _AMOUNTS else value

    period_metrics = daily_df.select(
        "*",
        *(cast_if_amount(name, col(name)).alias(f"{name}_d") for name in _MEASURES),
        *(
            cast_if_amount(name, value).alias(f"{name}_p1")
            for name, value in previous_day_values(baseline_cols, keys).items()
        ),
        *(
            _weekly_baseline(name, week, baseline).alias(f"{name}_7avg")
            for name in baseline_cols
        ),
    )
    net = col("net_usd_d")
    return period_metrics.withColumns(
        {
            "net_dod_pct": relative_change(net, col("net_usd_p1")),
            "net_vs7d_pct": relative_change(net, col("net_usd_7avg")),
        }
    )


def _weekly_baseline(name: str, week: WindowSpec, baseline: Baseline) -> Column:
    """Return the weekly sum or mean. Summing as decimals ensures that offsetting amounts give exactly zero."""
    total = F.sum(name).over(week).cast("double")
    if baseline == "sum":
        return total
    if baseline == "mean":
        return try_divide(total, count(name).over(week))
    raise ValueError(f"baseline must be 'sum' or 'mean', not {baseline!r}")
