"""Synthetic test data for a register of six children, with all events in 2021.

Kindergarten Birch (municipality North) has groups 10 (capacity 1) and 11 (capacity 2) from
1 January. Cedar (South) has groups 20 and 21, of unknown capacity, from 1 March. Elm (South) is
only planned and has no groups.

- Child 1, who starts school in September, is queued from 1 January, is placed in group 10 on
  1 February and requests a transfer to group 11 on 31 July. Their application is never closed.
- Child 2 is queued for Cedar from 1 March, is enrolled in group 20 on 11 March and requests a
  transfer to group 21 on 1 August.
- Children 3 (aged nine), 4 and 5 apply for Birch on 1 April.
- Child 4 is referred on 11 April, then declines and is referred again on 25 July.
- Child 5 is referred on 1 May (recorded ten days late) and never responds.
- Child 6, an infant with a privilege, applies for Cedar on 10 June.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

BIRTH_YEARS = {1: 2015, 2: 2017, 3: 2012, 4: 2017, 5: 2017, 6: 2021}
WISHES = {1: 1, 2: 2, 3: 1, 4: 1, 5: 1, 6: 2}
STATUS_EVENTS = {
    1: [("01-01", "queued")],
    2: [("03-01", "queued"), ("03-11", "enrolled")],
    3: [("04-01", "queued")],
    4: [
        ("04-01", "queued"),
        ("04-11", "referred"),
        ("07-25", "queued"),
        ("07-25", "referred"),
    ],
    5: [("04-01", "queued"), ("05-01", "referred")],
    6: [("06-10", "queued")],
}


def on(month_day: str) -> date:
    return date.fromisoformat(f"2021-{month_day}")


def make_sample_feeds() -> dict[str, list[dict]]:
    """Return the sample rows keyed by feed name. Each application_id equals its child_id."""

    def make_timestamp(month_day: str, days_late: int = 0) -> datetime:
        return datetime.combine(on(month_day), time(9)) + timedelta(days=days_late)

    def make_rows(columns: str, *rows: tuple) -> list[dict]:
        return [dict(zip(columns.split(), row, strict=True)) for row in rows]

    return dict(
        municipalities=make_rows("mo_id name", (1, "North"), (2, "South")),
        kindergartens=make_rows(
            "unit_id mo_id unit_name", (1, 1, "Birch"), (2, 2, "Cedar"), (3, 2, "Elm")
        ),
        dictionary_entries=make_rows(
            "entry_id kind from_month to_month",
            (1, "age_category", 0, 36),
            (2, "age_category", 36, None),
        ),
        group_history=make_rows(
            "version_id group_id unit_id valid_from max_count",
            (1, 10, 1, on("01-01"), 1),
            (2, 11, 1, on("01-01"), 2),
            (3, 20, 2, on("03-01"), None),
            (4, 21, 2, on("03-01"), None),
        ),
        children=make_rows(
            "child_id birthdate",
            *[(child_id, date(year, 1, 1)) for child_id, year in BIRTH_YEARS.items()],
        ),
        placements=make_rows(
            "placement_id child_id group_id start_date updated_at extracted_on",
            (1, 1, 10, on("02-01"), make_timestamp("02-01"), on("02-02")),
            (2, 2, 20, on("03-12"), make_timestamp("03-11"), on("03-12")),
        ),
        movements=make_rows(
            "movement_id child_id from_group_id to_group_id request_date",
            (1, 1, 10, 11, on("07-31")),
            (2, 2, 20, 21, on("08-01")),
        ),
        applications=make_rows(
            "application_id child_id created_at",
            *[
                (child_id, child_id, make_timestamp(events[0][0]))
                for child_id, events in STATUS_EVENTS.items()
            ],
        ),
        application_wishes=make_rows(
            "wish_id application_id unit_id recorded_at",
            *[
                (
                    child_id,
                    child_id,
                    unit_id,
                    make_timestamp(STATUS_EVENTS[child_id][0][0]),
                )
                for child_id, unit_id in WISHES.items()
            ],
        ),
        application_statuses=make_rows(
            "application_id seq status_date status unit_id recorded_at",
            *[
                (
                    child_id,
                    seq,
                    on(month_day),
                    status,
                    None if status == "queued" else WISHES[child_id],
                    make_timestamp(month_day, days_late),
                )
                for child_id, events in STATUS_EVENTS.items()
                for seq, (month_day, status) in enumerate(events, 1)
                for days_late in [10 if (child_id, seq) == (5, 2) else 0]
            ],
        ),
        application_privileges=make_rows("application_id privilege_id", (6, 9)),
    )
