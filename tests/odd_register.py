"""Synthetic register data with a high density of edge cases.

The data satisfies only the feed contracts: keys and a few columns are never null, and rows with the
same key are exact duplicates. Low-cardinality ids and dates make ties and overlaps frequent.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta
from random import Random

LARGEST_ID = 2**63 - 1
# Report boundary dates, month ends, a leap day and a daylight-saving gap.
EDGE_DAYS = [
    date(2014, 12, 31),
    date(2015, 1, 1),
    date(2016, 2, 29),
    date(2017, 1, 31),
    date(2019, 12, 31),
    date(2020, 3, 8),
    date(2020, 7, 1),
    date(2020, 9, 1),
    date(2021, 5, 15),
    date(2021, 7, 1),
    date(2021, 8, 1),
]
EXTREME_DAYS = [
    date(1900, 1, 1),
    date(1969, 12, 31),
    date(2099, 12, 31),
    date(9999, 12, 31),
]
TIMES = [
    time(0, 0),
    time(0, 0),
    time(2, 30, 0, 999),
    time(9, 7, 2, 40_900),
    time(23, 59, 59, 999_999),
]
STATUSES = [
    *["registered", "queued", "queued", "referred"] * 3,
    "enrolled",
    "enrolled",
    "withdrawn",
    "Queued ",
    None,
]
# Synthetic application notes.
NOTES = [
    None,
    "",
    "ПРОШУ\nместо",
    " прошу",
    "из-за ПЕРЕЕЗДА",
    "скидка 100%",
    "1000",
    "гр_😀",
    "гр_1\n",
    "грx1",
    "гр_\n",
]


class _RandomDataGenerator(Random):
    def maybe(self, values: Sequence, null_rate: float = 0.1):
        return None if self.random() < null_rate else self.choice(values)

    def day(self, null_rate: float = 0.0) -> date | None:
        draw = self.random()
        if draw < 0.03:
            return self.choice(EXTREME_DAYS)
        if draw < 0.55:
            return self.maybe(
                [
                    edge_day + timedelta(days=self.choice([-1, 0, 0, 1]))
                    for edge_day in EDGE_DAYS
                ],
                null_rate,
            )
        return self.maybe(
            [date(2014, 1, 1) + timedelta(days=self.randrange(2850))], null_rate
        )

    def moment(self) -> datetime:
        return datetime.combine(self.day(), self.choice(TIMES))

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 4)
        self.shuffle(rows)
        return rows


def generate_edge_case_feeds(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every feed. The last id of each entity is referenced but missing from its own table."""
    rng = _RandomDataGenerator(seed)
    child_ids = [LARGEST_ID, -5, *range(28)]
    application_ids = [LARGEST_ID, -LARGEST_ID, *range(68)]
    unit_ids = [LARGEST_ID, *range(7)]
    group_ids = [LARGEST_ID, *range(9)]
    return {
        **_generate_lookup_feeds(rng, unit_ids),
        **_generate_application_feeds(rng, application_ids, child_ids, unit_ids),
        **_generate_placement_feeds(
            rng, child_ids[::2] + child_ids[1:10:2], group_ids, unit_ids
        ),
        "children": [
            dict(child_id=child_id, birthdate=rng.day(0.1), sex=rng.maybe("fm"))
            for child_id in child_ids[:-1]
        ],
    }


def _generate_lookup_feeds(
    rng: _RandomDataGenerator, unit_ids: list[int]
) -> dict[str, list[dict]]:
    age_ranges = [
        (7, -3, 10),
        (2, 18, 36),
        (1, 30, 40),
        (4, 84, None),
        (3, 36, 80),
        (5, None, 200),
        (6, 50, 50),
    ]
    return {
        "kindergartens": [
            dict(
                unit_id=unit_id,
                mo_id=rng.maybe([1, 1, 1, 2, 3, 9]),
                unit_name=rng.maybe([" Сад ", "сад"]),
                unit_status=rng.maybe(
                    ["open", "open", "open", "repair", "Open", "closed"]
                ),
                is_private=rng.maybe([0, 0, 0, 1]),
                okrug=rng.maybe(["", "Центр", "центр"], 0.3),
                legal_id=rng.maybe([1, 2, LARGEST_ID]),
            )
            for unit_id in unit_ids[:-1]
        ],
        "municipalities": [
            dict(mo_id=mo_id, name=name, detsad_alg_flag=flag, map_id=rng.maybe([7]))
            for mo_id, name, flag in [
                (1, "Город", 1),
                (2, "Город", None),
                (3, None, 1),
                (4, " Село", 0),
            ]
        ],
        "dictionary_entries": [
            *[
                dict(
                    entry_id=entry_id,
                    kind="age_category",
                    name=name,
                    from_month=from_month,
                    to_month=to_month,
                )
                for entry_id, from_month, to_month in age_ranges
                for name in [rng.maybe(["ясли ", "сад"])]
            ],
            dict(entry_id=0, kind="privilege", name="льгота", from_month=0),
            dict(entry_id=101, kind="privilege"),
            dict(entry_id=-1, kind="Age_category", name="не та", from_month=0),
        ],
        "load_tasks": [
            dict(
                task_id=1,
                name="ЭДС_load_declarations",
                last_run=datetime(2020, 3, 8, 2, 30),
            ),
            dict(
                task_id=2,
                name="ЭДС_load_declarations",
                last_run=datetime(2020, 3, 8, 2, 30),
            ),
            dict(task_id=3, name="ЭДС_load_declarations"),
            dict(
                task_id=4,
                name="ЭДС_load_declarations ",
                last_run=datetime(2021, 9, 30, 23, 59),
            ),
        ],
    }


def _generate_application_feeds(
    rng: _RandomDataGenerator,
    application_ids: list[int],
    child_ids: list[int],
    unit_ids: list[int],
) -> dict[str, list[dict]]:
    statuses = [
        dict(
            application_id=application_id,
            seq=seq,
            status_date=rng.choice([rng.day(), shared_date]),
            status=rng.choice(STATUSES),
            unit_id=rng.maybe(unit_ids),
            recorded_at=rng.moment(),
        )
        for application_id in application_ids
        for shared_date in [rng.day()]
        for seq in rng.sample(range(-1, 12), rng.randrange(8))
    ]
    wishes = [
        dict(
            wish_id=wish_id,
            application_id=rng.choice(application_ids),
            unit_id=rng.maybe(unit_ids),
            priority=rng.maybe([-1, 1, 1, 2, 2**31 - 1], 0.25),
            recorded_at=rng.moment(),
        )
        for wish_id in range(190)
    ]
    privileges = [
        dict(
            application_id=rng.choice(application_ids),
            privilege_id=rng.choice([0, 1, 101]),
            proof=rng.maybe("ab"),
        )
        for _ in range(35)
    ]
    return {
        "applications": [
            dict(
                application_id=application_id,
                child_id=rng.choice(child_ids),
                created_at=rng.moment(),
                pref_date=rng.day(0.15),
                source_id=rng.maybe([1, 2]),
                note=rng.choice(NOTES),
            )
            for application_id in application_ids[:-1]
        ],
        "application_statuses": rng.with_copies(statuses),
        "application_wishes": rng.with_copies(wishes),
        "application_privileges": rng.with_copies(privileges),
    }


def _generate_placement_feeds(
    rng: _RandomDataGenerator,
    child_ids: list[int],
    group_ids: list[int],
    unit_ids: list[int],
) -> dict[str, list[dict]]:
    placements = [
        dict(
            placement_id=placement_id,
            child_id=rng.choice([child_id, child_id, rng.choice(child_ids)]),
            group_id=rng.choice(group_ids),
            start_date=rng.day(0.08),
            end_date=rng.day(0.6),
            updated_at=rng.choice([shared_updated_at, rng.moment()]),
            extracted_on=extracted_on,
        )
        for placement_id in range(50)
        for child_id, shared_updated_at in [(rng.choice(child_ids), rng.moment())]
        for extracted_on in sorted({rng.day() for _ in range(rng.randint(1, 4))})
    ]
    group_versions = [
        dict(
            version_id=version_id,
            group_id=rng.choice(group_ids[:-1]),
            unit_id=rng.choice([*unit_ids[:2] * 3, *unit_ids[2:]]),
            valid_from=rng.day(),
            valid_to=rng.day(0.7),
            age_cat_id=rng.maybe([0, 1, 2, 99]),
            work_type_id=rng.maybe([1, 2]),
            max_count=rng.maybe([0, 1, 2, 3, 4], 0.15),
        )
        for version_id in range(60)
    ]
    movements = [
        dict(
            movement_id=movement_id,
            child_id=placement["child_id"],
            from_group_id=rng.maybe([placement["group_id"]]),
            to_group_id=rng.maybe(group_ids),
            request_date=rng.day(0.1),
            close_date=rng.day(0.5),
        )
        for movement_id, placement in enumerate(rng.choices(placements, k=300))
    ]
    feeds = {
        "placements": placements,
        "group_history": group_versions,
        "movements": movements,
    }
    return {name: rng.with_copies(rows) for name, rows in feeds.items()}
