"""Fact table definitions.

Each fact is declared once with its query plan, date range and column mapping. The mapping keys are
the report's column names, misspellings included, because dashboards depend on them. The ten tables in
``STORED_FACTS`` are written to the warehouse; the others are computed on read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cubbyhouse.operators.days import DateRange
from cubbyhouse.plans import attendance, flows, queue, transfers
from cubbyhouse.plans.daily_table import DailyTable
from cubbyhouse.plans.register import Register
from cubbyhouse.settings import DEFAULT_DATES, ReportDates
from cubbyhouse.sources.warehouse import Warehouse

UNIT_CAPACITY = DailyTable(
    "unit_capacity",
    attendance.capacity_by_mode,
    lambda dates: dates.history,
    dict(
        date="date", count_index="work_type_id", unit_count="places", unitID="unit_id"
    ),
)
GROUP_OCCUPANCY = DailyTable(
    "group_occupancy",
    attendance.occupancy_by_group,
    lambda dates: dates.history,
    dict(
        date="date",
        g_child_visiting="attending",
        group_id="group_id",
        unitID="unit_id",
        age_cat_id_cv="age_cat_id",
        max_count="places",
        free_places="free_places",
        gst_id="work_type_id",
    ),
)
ATTENDANCE_BY_AGE = DailyTable(
    "attendance_by_age",
    attendance.by_age,
    lambda dates: dates.history,
    dict(
        date="date",
        child_visitng_a="children",
        unitID="unit_id",
        age_cat_id_a="age_cat_id",
        age_a="age",
    ),
    eager_plan=attendance.by_age_gathered,
)
ATTENDANCE_DAILY = DailyTable(
    "attendance_daily",
    attendance.occupancy_by_mode,
    lambda dates: dates.recent,
    dict(
        date="date",
        unitID="unit_id",
        cv_alldays="attending",
        max_count_alldays="places",
        free_place_alldays="free_places",
        gst_id_alldays="work_type_id",
    ),
)
ATTENDANCE_MONTH_START = DailyTable(
    "attendance_month_start",
    attendance.occupancy_by_mode,
    lambda dates: dates.recent.month_starts,
    dict(
        date="date",
        unitID="unit_id",
        cv_fdm="attending",
        free_place_fdm="free_places",
        gst_id_fdm="work_type_id",
    ),
)
ATTENDANCE_BY_PRIVILEGE = DailyTable(
    "attendance_by_privilege",
    attendance.by_privilege,
    lambda dates: dates.history,
    dict(
        date="date",
        ch_vistiting_priv="children",
        unitID="unit_id",
        ch_priv_stat="priv_status",
    ),
)
ATTENDANCE_BY_PRIVILEGE_RECENT = DailyTable(
    "attendance_by_privilege_recent",
    attendance.by_privilege,
    lambda dates: dates.recent,
    dict(
        date="date", unitID="unit_id", cv_by_priv="children", stat_by_priv="priv_status"
    ),
)
TRANSFER_BY_AGE = DailyTable(
    "transfer_by_age",
    transfers.by_age,
    lambda dates: dates.history,
    dict(date="date", change_cnt="children", unitID="unit_id", age_change="age"),
)
TRANSFER_MONTH_START = DailyTable(
    "transfer_month_start",
    transfers.by_unit,
    lambda dates: dates.history.month_starts,
    dict(date="date", child_change1="children", unitID="unit_id"),
)
TRANSFER_TOTAL = DailyTable(
    "transfer_total",
    transfers.by_unit,
    lambda dates: dates.recent,
    dict(date="date", unitID="unit_id", child_fdc="children"),
)
QUEUE_DETAIL = DailyTable(
    "queue_detail",
    queue.detail,
    lambda dates: dates.recent,
    dict(
        date="date",
        child_quene_id="child_id",
        unitID="unit_id",
        birthdate="birthdate",
        create_date="create_date",
        priv_status="priv_status",
        age="age",
        age_by_create_declaration_day="age_at_filing",
        age_month="age_months",
    ),
)
QUEUE_MONTH_START = DailyTable(
    "queue_month_start",
    queue.by_preferred_start,
    lambda dates: dates.recent.month_starts,
    dict(
        date="date",
        unitID="unit_id",
        child_quene_cnt="children",
        pref_date_year="pref_year",
        pref_date_month="pref_month",
        age_fdm="age",
    ),
)
QUEUE_PINNED = DailyTable(
    "queue_pinned",
    queue.by_preferred_start,
    lambda dates: dates.pinned,
    dict(
        date="date",
        child_quene_cnt_1="children",
        unitID="unit_id",
        pref_date_year_1="pref_year",
        pref_date_month_1="pref_month",
    ),
)
QUEUE_STATUS_DAILY = DailyTable(
    "queue_status_daily",
    queue.by_status,
    lambda dates: dates.recent,
    dict(
        date="date",
        child_cnt_allday="children",
        unitID="unit_id",
        age_fdm_1="age_band",
        q_status_fdm="status",
    ),
)
QUEUE_STATUS_MONTH_START = DailyTable(
    "queue_status_month_start",
    queue.by_status_and_preferred_start,
    lambda dates: dates.history.month_starts,
    dict(
        date="date",
        unitID="unit_id",
        child_cnt_fdm="children",
        age_fdm_1="age_band",
        q_status_fdm="status",
    ),
)
QUEUE_BY_AGE_AT_FILING = DailyTable(
    "queue_by_age_at_filing",
    queue.by_age_at_filing,
    lambda dates: dates.recent,
    dict(
        date="date",
        child_age_cnt="children",
        age_by_create="unit_id",
        age_bcd="age_at_filing",
    ),
)
QUEUE_BY_PRIVILEGE = DailyTable(
    "queue_by_privilege",
    queue.by_privilege,
    lambda dates: dates.recent,
    dict(
        total_decl_cnt="children",
        date="date",
        unitID="unit_id",
        priv_status1="priv_status",
    ),
)
DEMAND_BY_WISHED_UNIT = DailyTable(
    "demand_by_wished_unit",
    queue.by_wished_unit,
    lambda dates: dates.history,
    dict(date="date", child_wish="children", unitID="unit_id"),
)
PRIVILEGE_BY_MUNICIPALITY = DailyTable(
    "privilege_by_municipality",
    queue.by_municipality_and_privilege,
    lambda dates: dates.history,
    dict(
        date="date",
        child_priv="children",
        unitID="mo_id",
        privilege_id="privilege_id",
        age_priv="age",
    ),
)
APPLICATIONS_BY_SOURCE = DailyTable(
    "applications_by_source",
    flows.applicants_by_source,
    lambda dates: DateRange(first=dates.cutoff),
    dict(
        date="date", child_s_cnt="applicants", unitID="unit_id", source_id="source_id"
    ),
)
REFERRALS_DAILY = DailyTable(
    "referrals_daily",
    flows.referrals_by_unit,
    lambda dates: DateRange(),
    dict(date="date", unitID="unit_id", referral_cnt="referrals"),
)

STORED_FACTS = (
    QUEUE_DETAIL,
    ATTENDANCE_BY_AGE,
    GROUP_OCCUPANCY,
    UNIT_CAPACITY,
    ATTENDANCE_BY_PRIVILEGE,
    TRANSFER_BY_AGE,
    QUEUE_STATUS_MONTH_START,
    DEMAND_BY_WISHED_UNIT,
    PRIVILEGE_BY_MUNICIPALITY,
    REFERRALS_DAILY,
)
# Maps each rollup fact to the stored fact it aggregates and the plan columns to sum.
ROLLUP_SOURCES = {
    ATTENDANCE_DAILY.name: (GROUP_OCCUPANCY, attendance.OCCUPANCY_MEASURES),
    ATTENDANCE_MONTH_START.name: (GROUP_OCCUPANCY, attendance.OCCUPANCY_MEASURES),
    ATTENDANCE_BY_PRIVILEGE_RECENT.name: (ATTENDANCE_BY_PRIVILEGE, ()),
    TRANSFER_MONTH_START.name: (TRANSFER_BY_AGE, ("children",)),
    TRANSFER_TOTAL.name: (TRANSFER_BY_AGE, ("children",)),
}


def unit_capacity(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    dates: ReportDates = DEFAULT_DATES,
) -> DataFrame:
    """Write and return the daily number of places per kindergarten and operating mode."""
    return UNIT_CAPACITY.publish(
        Register(spark, source, dates), Warehouse(spark, warehouse)
    )


def group_occupancy(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    dates: ReportDates = DEFAULT_DATES,
) -> DataFrame:
    """Write and return the daily headcount, places and free places per group, including empty groups."""
    return GROUP_OCCUPANCY.publish(
        Register(spark, source, dates), Warehouse(spark, warehouse)
    )


def attendance_by_age(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    dates: ReportDates = DEFAULT_DATES,
) -> DataFrame:
    """Write and return daily attendance by kindergarten, the group's age category and the child's age."""
    return ATTENDANCE_BY_AGE.publish(
        Register(spark, source, dates), Warehouse(spark, warehouse)
    )


def attendance_by_privilege(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    dates: ReportDates = DEFAULT_DATES,
) -> DataFrame:
    """Write and return daily attendance by kindergarten and privilege flag."""
    return ATTENDANCE_BY_PRIVILEGE.publish(
        Register(spark, source, dates), Warehouse(spark, warehouse)
    )


def transfer_by_age(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    dates: ReportDates = DEFAULT_DATES,
) -> DataFrame:
    """Write and return the daily number of children requesting a transfer, by current kindergarten and age."""
    return TRANSFER_BY_AGE.publish(
        Register(spark, source, dates), Warehouse(spark, warehouse)
    )


def queue_detail(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    dates: ReportDates = DEFAULT_DATES,
) -> DataFrame:
    """Write and return one row per waiting child and day since the cutoff, with ages and privilege flag."""
    register = (
        Register(spark, source, dates)
        .on(QUEUE_DETAIL.days(dates))
        .sharing_claims(by_status=False)
    )
    return QUEUE_DETAIL.publish(register, Warehouse(spark, warehouse))


def queue_status_month_start(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    dates: ReportDates = DEFAULT_DATES,
) -> DataFrame:
    """Write and return the queue size at each month start by kindergarten, age band and status.

    The grain also includes the preferred start month, which is not in the output, so aggregate before comparing.
    """
    return QUEUE_STATUS_MONTH_START.publish(
        Register(spark, source, dates), Warehouse(spark, warehouse)
    )


def demand_by_wished_unit(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    dates: ReportDates = DEFAULT_DATES,
) -> DataFrame:
    """Write and return the daily number of waiting children who request each kindergarten at any priority."""
    return DEMAND_BY_WISHED_UNIT.publish(
        Register(spark, source, dates), Warehouse(spark, warehouse)
    )


def privilege_by_municipality(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    dates: ReportDates = DEFAULT_DATES,
) -> DataFrame:
    """Write and return the daily number of waiting children by municipality, privilege and age.

    In this table, ``unitID`` holds the municipality id. Never use it as a join key to kindergartens.
    """
    return PRIVILEGE_BY_MUNICIPALITY.publish(
        Register(spark, source, dates), Warehouse(spark, warehouse)
    )


def referrals_daily(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    dates: ReportDates = DEFAULT_DATES,
) -> DataFrame:
    """Write and return the number of referrals per day and offered kindergarten."""
    return REFERRALS_DAILY.publish(
        Register(spark, source, dates), Warehouse(spark, warehouse)
    )


def attendance_daily(
    spark: SparkSession, source: str, dates: ReportDates = DEFAULT_DATES
) -> DataFrame:
    """Return daily attendance, places and free places per kindergarten and operating mode since the cutoff."""
    return ATTENDANCE_DAILY.rows(Register(spark, source, dates))


def attendance_month_start(
    spark: SparkSession, source: str, dates: ReportDates = DEFAULT_DATES
) -> DataFrame:
    """Return attendance and free places per kindergarten and operating mode at each month start since the cutoff."""
    return ATTENDANCE_MONTH_START.rows(Register(spark, source, dates))


def attendance_by_privilege_recent(
    spark: SparkSession, source: str, dates: ReportDates = DEFAULT_DATES
) -> DataFrame:
    """Return daily attendance since the cutoff, by kindergarten and privilege flag."""
    return ATTENDANCE_BY_PRIVILEGE_RECENT.rows(Register(spark, source, dates))


def transfer_month_start(
    spark: SparkSession, source: str, dates: ReportDates = DEFAULT_DATES
) -> DataFrame:
    """Return the number of children requesting a transfer at each month start, by current kindergarten."""
    return TRANSFER_MONTH_START.rows(Register(spark, source, dates))


def transfer_total(
    spark: SparkSession, source: str, dates: ReportDates = DEFAULT_DATES
) -> DataFrame:
    """Return the daily number of children requesting a transfer since the cutoff, by current kindergarten."""
    return TRANSFER_TOTAL.rows(Register(spark, source, dates))


def queue_month_start(
    spark: SparkSession, source: str, dates: ReportDates = DEFAULT_DATES
) -> DataFrame:
    """Return the queue size at each month start since the cutoff, by kindergarten, preferred start month and age."""
    return QUEUE_MONTH_START.rows(Register(spark, source, dates))


def queue_pinned(
    spark: SparkSession, source: str, dates: ReportDates = DEFAULT_DATES
) -> DataFrame:
    """Return the queue size on the comparison date, by kindergarten and preferred start month.

    The grain also includes age, which is not in the output, so aggregate before comparing.
    """
    return QUEUE_PINNED.rows(Register(spark, source, dates))


def queue_status_daily(
    spark: SparkSession, source: str, dates: ReportDates = DEFAULT_DATES
) -> DataFrame:
    """Return the daily queue size since the cutoff, by kindergarten, age band and status."""
    return QUEUE_STATUS_DAILY.rows(Register(spark, source, dates))


def queue_by_age_at_filing(
    spark: SparkSession, source: str, dates: ReportDates = DEFAULT_DATES
) -> DataFrame:
    """Return the daily queue size since the cutoff, by kindergarten and the child's age at filing.

    In this table, ``age_by_create`` holds the kindergarten id; the age is in ``age_bcd``.
    """
    return QUEUE_BY_AGE_AT_FILING.rows(Register(spark, source, dates))


def queue_by_privilege(
    spark: SparkSession, source: str, dates: ReportDates = DEFAULT_DATES
) -> DataFrame:
    """Return the daily queue size since the cutoff, by kindergarten and privilege flag."""
    return QUEUE_BY_PRIVILEGE.rows(Register(spark, source, dates))


def applications_by_source(
    spark: SparkSession, source: str, dates: ReportDates = DEFAULT_DATES
) -> DataFrame:
    """Return the number of children who applied since the cutoff, by filing date, first choice and channel."""
    return APPLICATIONS_BY_SOURCE.rows(Register(spark, source, dates))
