"""Build timelines: sets of intervals with at most one valid interval per key and day.

Before a key's rows are shuffled to a single task, they are pre-aggregated to a row count that is
bounded by the length of the calendar. A hot key with a third of the input therefore puts no more
load on any task than a key with a few thousand rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    lag,
    lead,
    least,
    lit,
    sort_array,
    struct,
    when,
)

from cubbyhouse.functions.periods import date_literal
from cubbyhouse.operators.days import END, START, DateRange, attribute_columns
from cubbyhouse.operators.relational import (
    repartition_unless_skewed,
    get_latest_per_key,
)

# Roughly the square root of a hot key's number of boundary dates, which minimizes total work.
CHUNK_DAYS = 32
# Maximum candidates per key to collect without pre-aggregation, which may itself leave more than this.
FEW_CANDIDATES = 1024


def timeline_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by interval start."""
    return Window.partitionBy(*keys).orderBy(START)


def build_scd2_timeline(
    change_log: DataFrame,
    keys: Sequence[str],
    sequence_col: str,
    cut_flag: str | None = None,
) -> DataFrame:
    """Convert a change log to an SCD Type 2 timeline in which each record closes the previous one.

    Records are deduplicated per key and day, keeping the greatest ``sequence_col``. A record may expire
    earlier through its own ``valid_to``; superseded records never resume. Empty intervals are dropped.
    ``cut_flag`` names an optional column indicating whether the next record truncated this one.
    """
    daily_latest = get_latest_per_key(change_log, [*keys, START], [sequence_col])
    declared_end = col(END) if END in change_log.columns else lit(None).cast("date")
    effective_end = least(declared_end, lead(START).over(timeline_window(keys)))
    flag_columns = (
        {cut_flag: ~effective_end.eqNullSafe(declared_end)} if cut_flag else {}
    )
    return daily_latest.withColumns({END: effective_end, **flag_columns}).filter(
        f"{END} IS NULL OR {START} < {END}"
    )


def build_state_timeline(
    state_log: DataFrame, keys: Sequence[str], sequence_col: str, state_col: str
) -> DataFrame:
    """Convert a state log to a timeline with one interval per contiguous period in a state.

    Records are deduplicated per key and day, keeping the greatest ``sequence_col``. States must not be null.
    """
    window = timeline_window(keys)
    daily_latest = get_latest_per_key(
        state_log.select(*keys, START, sequence_col, state_col),
        [*keys, START],
        [sequence_col],
    )
    transitions = daily_latest.withColumn(
        "_before", lag(state_col).over(window)
    ).filter(f"NOT {state_col} <=> _before")
    return transitions.select(
        *keys, state_col, START, lead(START).over(window).alias(END)
    )


def add_run_start(
    timeline: DataFrame, keys: Sequence[str], compare_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``run_start``: the start date of the contiguous run of intervals with equal ``compare_cols``."""
    window = timeline_window(keys)
    continues_previous = (
        lag(_boundary_struct(END, compare_cols))
        .over(window)
        .eqNullSafe(_boundary_struct(START, compare_cols))
    )
    flagged = timeline.withColumn("run_start", when(~continues_previous, col(START)))
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return flagged.withColumn("run_start", F.max("run_start").over(cumulative_window))


def merge_adjacent_intervals(timeline: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge adjacent intervals whose other columns are all equal, treating nulls as equal."""
    compare_cols = [name for name in attribute_columns(timeline) if name not in keys]
    is_continued = (
        lead(_boundary_struct(START, compare_cols))
        .over(timeline_window(keys))
        .eqNullSafe(_boundary_struct(END, compare_cols))
    )
    runs = add_run_start(
        timeline.withColumn("_continued", is_continued), keys, compare_cols
    )
    return (
        runs.filter("NOT _continued")
        .withColumn(START, col("run_start"))
        .select(*timeline.columns)
    )


def resolve_overlaps_by_rank(
    candidates: DataFrame,
    keys: Sequence[str],
    rank_cols: Sequence[str],
    greatest: bool = False,
    stored: bool = False,
) -> DataFrame:
    """Resolve overlapping intervals into a timeline, keeping the lowest rank per day (highest if ``greatest``).

    Bounds must not be null. Only a bounded number of candidates is collected per key (see
    ``_split_at_midpoint``). The best candidate can change only at an interval boundary, so only those
    dates are evaluated, and a new interval starts only where the result differs from the previous day.

    Set ``stored`` if the candidates are materialized and cheap to read twice. They are then counted eagerly
    and, if every key has only a few, shuffled once into bounded partitions instead of being pre-aggregated.
    """
    value_cols = [name for name in attribute_columns(candidates) if name not in keys]
    candidate_struct = struct(
        struct(
            *rank_cols, *[name for name in value_cols if name not in rank_cols]
        ).alias("row"),
        START,
        END,
    )
    best_candidate = F.max(candidate_struct) if greatest else F.min(candidate_struct)
    if (
        stored
        and (
            repartitioned := repartition_unless_skewed(candidates, keys, FEW_CANDIDATES)
        )
        is not None
    ):
        bounded_candidates = repartitioned.filter(f"{START} < {END}").select(
            *keys, candidate_struct.alias("_claim")
        )
    else:
        bounded_candidates = (
            _split_at_midpoint(candidates)
            .groupBy(*keys, "_middle", "_outer")
            .agg(best_candidate.alias("_claim"))
        )
    collected = bounded_candidates.groupBy(*keys).agg(
        sort_array(collect_set("_claim"), not greatest).alias("_claims")
    )

    change_condition = "NOT get(_winners, i) <=> get(_winners, i - 1)"
    resolved = (
        collected.selectExpr(
            "*", f"sort_array(array_union(_claims.{START}, _claims.{END})) AS _days"
        )
        .selectExpr(*keys, "_days", f"{_top_ranked_per_day_sql(greatest)} AS _winners")
        .selectExpr(
            "*",
            f"filter(sequence(0, size(_days) - 1), i -> {change_condition}) AS _turns",
        )
    )
    change_points = resolved.selectExpr(
        "*", "posexplode_outer(_turns) AS (_turn, _at)"
    ).filter("_winners[_at] IS NOT NULL")
    return change_points.selectExpr(
        *keys,
        *[f"_winners[_at].{name} AS {name}" for name in value_cols],
        f"_days[_at] AS {START}",
        f"get(_days, get(_turns, _turn + 1)) AS {END}",
    )


def fill_gaps(timeline: DataFrame, keys: Sequence[str], days: DateRange) -> DataFrame:
    """Extend each key's timeline to cover all of ``days``, filling gaps with null attributes."""
    window = timeline_window(keys)
    with_neighbours = days.clip(timeline).withColumns(
        {"_first": lag(START).over(window).isNull(), "_next": lead(START).over(window)}
    )
    segments = with_neighbours.withColumn(
        "_part", explode(lit(["before", "own", "after"]))
    )
    is_leading_gap = col("_part") == "before"
    is_original = col("_part") == "own"
    filled = segments.filter(~is_leading_gap | col("_first")).select(
        *[
            name if name in keys else when(is_original, col(name)).alias(name)
            for name in attribute_columns(timeline)
        ],
        when(is_leading_gap, date_literal(days.first))
        .when(is_original, col(START))
        .otherwise(col(END))
        .alias(START),
        when(is_leading_gap, col(START))
        .when(is_original, col(END))
        .otherwise(col("_next"))
        .alias(END),
    )
    return days.clip(filled)


def _boundary_struct(end: str, compare_cols: Sequence[str]) -> Column:
    return struct(col(end).alias("day"), *compare_cols)


def _top_ranked_per_day_sql(greatest: bool) -> str:
    """Build SQL that selects the top-ranked row for each of ``_days`` from ``_claims``, which is sorted best first.

    Dates are processed in chunks. Of the candidates that span an entire chunk only the best can be selected,
    so each date is checked against that one and against those that partially overlap the chunk.
    """
    covers_chunk = f"claim.{START} <= days[0] AND element_at(days, -1) < claim.{END}"
    overlaps_chunk = f"claim.{START} <= element_at(days, -1) AND days[0] < claim.{END}"
    chunk_starts = f"sequence(1, greatest(size(_days), 1), {CHUNK_DAYS})"
    date_chunks = f"transform({chunk_starts}, at -> slice(_days, at, {CHUNK_DAYS}))"
    chunk_candidates = f"""transform({date_chunks}, days -> named_struct(
        'days', days,
        'throughout', get(filter(_claims, claim -> {covers_chunk}), 0).row,
        'nearby', filter(_claims, claim -> {overlaps_chunk} AND NOT ({covers_chunk}))))"""
    best_partial_overlap = f"get(filter(stretch.nearby, claim -> claim.{START} <= day AND day < claim.{END}), 0).row"
    best_row = f"{'greatest' if greatest else 'least'}(stretch.throughout, {best_partial_overlap})"
    return f"flatten(transform({chunk_candidates}, stretch -> transform(stretch.days, day -> {best_row})))"


def _split_at_midpoint(intervals: DataFrame) -> DataFrame:
    """Emit one row per non-empty half of each interval, bounded by ``_middle`` and its start or end, ``_outer``.

    The midpoint is the date whose epoch day has the most trailing zero bits. D days allow D^2 / 2 distinct
    intervals but only about D * log2(D) distinct halves (30,000 for seven years). A candidate outranked on
    both halves is never selected, so keeping the best one per half is lossless and bounds the rows per key.
    This is a regular aggregation, which distributes a hot key across the cluster.
    """
    xor_bit_length = f"length(bin(unix_date({START}) ^ unix_date({END})))"
    stride = f"shiftleft(1, least({xor_bit_length} - 1, 30))"
    midpoint = f"date_sub({END}, pmod(unix_date({END}), {stride})) AS _middle"
    with_midpoint = intervals.filter(f"{START} < {END}").selectExpr("*", midpoint)
    return with_midpoint.selectExpr(
        "*", f"explode(array({START}, {END})) AS _outer"
    ).filter("_outer != _middle")
