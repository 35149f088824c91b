"""Rendering progress metrics, backlog history and clearance forecasts."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    date_add,
    datediff,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    struct,
    timestamp_seconds,
    when,
)

from slidetally.functions.times import known_before, shift_timestamp, utc_day
from slidetally.operators.backlog import flagged_candidates
from slidetally.operators.catalog import Catalog, first_release
from slidetally.operators.manifest import ASSETS, asset_presence
from slidetally.operators.skew import lookup_join
from slidetally.sources.scratch import materialize

COMPLETION_DAYS = (7, 30, 90)

# Sentinel (0001-01-01) for a missing render time, so that it sorts before all other timestamps.
_MIN_TIMESTAMP_SECONDS = -62_135_596_800
_MAX_FORECAST_DAYS = 36_500


def compute_asset_coverage(catalog: Catalog, records: DataFrame) -> DataFrame:
    """Count distinct candidate files and their assets by center and type, with all subtotals."""
    files = flagged_candidates(catalog, records)
    file_cols = ["id", "miniature", "minerva"]
    grains = [["center", "type"], ["center"], ["type"], []]
    # A file may have rows in several groups, so deduplicate separately at each grain.
    grouped_files = files.groupingSets(
        [[*file_cols, *grain] for grain in grains], *file_cols, "center", "type"
    )
    coverage = (
        grouped_files.count()
        .groupBy("center", "type")
        .agg(
            count("*").alias("ids"),
            count_if(~col("miniature")).alias("with_thumbnail"),
            count_if(~col("minerva")).alias("with_minerva"),
            count_if(~col("miniature") & ~col("minerva")).alias("complete"),
        )
    )
    dimension_label = concat_ws(
        "_", *[when(isnotnull(name), name) for name in grains[0]]
    )
    complete_share = col("complete") / col("ids")
    grain = when(dimension_label == "", "all").otherwise(dimension_label)
    return coverage.select(
        grain.alias("grain"), "*", complete_share.alias("complete_share")
    ).fillna("*")


def compute_completion_times(records: DataFrame) -> DataFrame:
    """Return each ``id`` with both assets and ``complete_at``, the first time it had both."""
    rendered_at = coalesce(
        "rendered_at", timestamp_seconds(lit(_MIN_TIMESTAMP_SECONDS))
    )
    first_render_times = [
        F.min(when(col(f"has_{asset}"), rendered_at)).alias(asset) for asset in ASSETS
    ]
    complete_files = asset_presence(records, *first_render_times).dropna(subset=ASSETS)
    return complete_files.select(
        col("synid").alias("id"), greatest(*ASSETS).alias("complete_at")
    )


def compute_release_completion(catalog: Catalog, records: DataFrame) -> DataFrame:
    """Count each data release's new files and how many were complete by each deadline."""
    has_release = isnotnull("released_at") & isnotnull("data_release")
    earliest_release = F.min(
        when(has_release, struct("released_at", "data_release"))
    ).alias("debut")
    files = (
        catalog.candidate_files(earliest_release)
        .filter(isnotnull("debut"))
        .select("id", "debut.*")
    )

    def count_complete_within(days: int) -> Column:
        deadline = shift_timestamp(col("released_at"), timedelta(days=days))
        return count_if(col("complete_at") <= deadline)

    return (
        files.join(compute_completion_times(records), "id", "left")
        .groupBy("data_release")
        .agg(
            count("*").alias("ids"),
            count_complete_within(0).alias("at_release"),
            *[
                count_complete_within(days).alias(f"in_{days}_days")
                for days in COMPLETION_DAYS
            ],
            count("complete_at").alias("ever"),
        )
    )


def compute_backlog_intervals(catalog: Catalog, records: DataFrame) -> DataFrame:
    """Return the UTC days each candidate file with a release date entered and left the backlog."""
    files = catalog.candidate_files(first_release()).filter(isnotnull("released_at"))
    closed_at = when(isnotnull("complete_at"), greatest("released_at", "complete_at"))
    return files.join(compute_completion_times(records), "id", "left").select(
        "id",
        utc_day(col("released_at")).alias("opened"),
        utc_day(closed_at).alias("closed"),
    )


def _count_daily_transitions(intervals: DataFrame, *groups: str) -> DataFrame:
    transitions = ["opened", "closed"]
    return (
        intervals.unpivot(list(groups), transitions, "move", "day")
        .filter(isnotnull("day"))
        .groupBy(*groups, "day")
        .agg(
            *[
                count_if(col("move") == transition).alias(transition)
                for transition in transitions
            ]
        )
    )


def compute_burndown(catalog: Catalog, records: DataFrame) -> DataFrame:
    """Count the files entering, leaving and remaining in the backlog by day."""
    daily_counts = _count_daily_transitions(compute_backlog_intervals(catalog, records))
    # An unpartitioned window is safe here because there is only one row per calendar day.
    backlog_size = F.sum(col("opened") - col("closed")).over(Window.orderBy("day"))
    return daily_counts.withColumn("still_open", backlog_size)


def compute_backlog_change(
    catalog: Catalog, records: DataFrame, since: datetime
) -> DataFrame:
    """Compare each file's missing assets at ``since`` and now, in one pass over the inputs."""

    def existed_before(time_col: str) -> Column:
        return known_before(col(time_col), since)

    released = catalog.released_files(
        bool_or(existed_before("released_at")).alias("was_released")
    )
    had_metadata = bool_or(existed_before("updated_at")).alias("was_described")
    previous_flags = [
        bool_or(col(f"has_{asset}") & existed_before("rendered_at")).alias(
            f"had_{asset}"
        )
        for asset in ASSETS
    ]
    assets = asset_presence(records, *previous_flags).withColumnRenamed("synid", "id")

    def label_missing_assets(prefix: str) -> Column:
        has_thumbnail, has_minerva = (col(f"{prefix}_{asset}") for asset in ASSETS)
        label = when(~has_thumbnail & ~has_minerva, "both")
        return label.when(~has_thumbnail, "thumbnail").when(~has_minerva, "minerva")

    needed_before = col("needed_before")
    needed_now = col("needed_now")
    status = (
        when(needed_before.isNull(), "new")
        .when(needed_now.isNull(), "done")
        .when(needed_before == needed_now, "stuck")
        .otherwise("progressed")
    )
    return (
        released.join(catalog.metadata().groupBy("id").agg(had_metadata), "id")
        .join(assets, "id", "left")
        .fillna(False)
        .select(
            "id",
            when(
                expr("was_released AND was_described"), label_missing_assets("had")
            ).alias("needed_before"),
            label_missing_assets("has").alias("needed_now"),
        )
        .filter(needed_before.isNotNull() | needed_now.isNotNull())
        .withColumn("status", status)
    )


def forecast_clearance(
    catalog: Catalog,
    records: DataFrame,
    history_days: int = 180,
    horizon_days: int = 90,
) -> DataFrame:
    """Forecast when each center's backlog will be cleared at recent rates.

    Rates are daily means over the ``history_days`` up to ``as_of``, the last day on which any file
    entered or left the backlog. This period should span several releases, since files arrive in
    bursts. Files complete on their release day are excluded from both rates.

    ``clears_on`` accounts for future releases and is null unless the backlog is shrinking.
    ``clears_on_without_releases`` is the projected completion date for the current backlog alone.
    Either is also null if it would be more than 100 years ahead.
    """
    nonempty_intervals = compute_backlog_intervals(catalog, records).filter(
        ~col("closed").eqNullSafe(col("opened"))
    )
    center_intervals = lookup_join(
        catalog.metadata().select("center", "id"), nonempty_intervals, "id"
    ).distinct()
    daily_counts = materialize(
        _count_daily_transitions(center_intervals, "center"), "daily-flow"
    )
    as_of = daily_counts.agg(F.max("day")).scalar()
    first_day = daily_counts.agg(F.min("day")).scalar()
    is_recent = datediff("as_of", "day") < history_days

    def compute_daily_rate(transition: str) -> Column:
        recent_count = F.sum(when(is_recent, col(transition)).otherwise(0))
        return (recent_count / F.max("days_observed")).alias(f"{transition}_per_day")

    days_observed = least(datediff(as_of, first_day) + 1, lit(history_days))
    center_stats = (
        daily_counts.withColumns({"as_of": as_of, "days_observed": days_observed})
        .groupBy("center", "as_of")
        .agg(
            expr("sum(opened - closed) AS waiting"),
            compute_daily_rate("opened"),
            compute_daily_rate("closed"),
        )
    )
    backlog_size = col("waiting")
    net_rate = col("closed_per_day") - col("opened_per_day")

    def estimate_clearance_date(rate: Column) -> Column:
        days = when(backlog_size == 0, 0).when(rate > 0, ceil(backlog_size / rate))
        return date_add("as_of", when(days <= _MAX_FORECAST_DAYS, days).cast("int"))

    outlook = (
        when(backlog_size == 0, "cleared")
        .when(col("closed_per_day") == 0, "stalled")
        .when(net_rate > 0, "shrinking")
        .otherwise("not_shrinking")
    )
    projected_size = greatest(
        F.round(backlog_size - net_rate * horizon_days), lit(0)
    ).cast("long")
    return center_stats.withColumns(
        {
            "outlook": outlook,
            "horizon": date_add("as_of", horizon_days),
            "waiting_at_horizon": projected_size,
            "clears_on": estimate_clearance_date(net_rate),
            "clears_on_without_releases": estimate_clearance_date(
                col("closed_per_day")
            ),
        }
    )
