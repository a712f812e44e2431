"""Generate small random input tables with many nulls, duplicates, ties and boundary values.

All data here, including the invalid JSON and malformed IDs, is synthetic test data.
"""

import json
from datetime import date, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from rainledger.schemas import INPUT_TABLES
from tests.builders import (
    DAY_MS,
    HOUR_MS,
    JANUARY_1_MS,
    MINUTE_MS,
    MISSING,
    make_arrow_table,
    epoch_ms_to_datetime,
    pull,
    response,
)

GAUGES = ["A:1", "A:2", "A:3", "A:\uffee", "A:\U0001f327", "B:1", "B:2:x", "B"]
STATIONS = [*GAUGES, "a:1", "A:1 ", "A:1\u00a0", ":1", " ", "", None]
DATATYPES = ["RAIN", "RAIN", "RAIN", "LEVEL", "LEVEL", "SNOW", "rain", "", None]
VALUES = [
    MISSING,
    MISSING,
    MISSING,
    0,
    1,
    2,
    3,
    5,
    40,
    99998,
    100000,
    -1,
    2**63 - 1,
    -(2**63),
    None,
]
ATTRIBUTES = [
    None,
    [],
    [None],
    [""],
    ["", "q", "A"],
    ["q|", None, "A"],
    ["q", "", " A"],
    ["é"] * 5,
]
HIGH_WATER_MARK = JANUARY_1_MS + 69 * DAY_MS
RUN_TIMESTAMPS = [
    JANUARY_1_MS + 31 * DAY_MS - 1,
    JANUARY_1_MS + 31 * DAY_MS,
    HIGH_WATER_MARK - DAY_MS,
    HIGH_WATER_MARK - 1,
    HIGH_WATER_MARK,
    HIGH_WATER_MARK + 1,
    JANUARY_1_MS + 99 * DAY_MS,
]
INGESTION_TIMESTAMPS = [*RUN_TIMESTAMPS, *RUN_TIMESTAMPS, 0, -5, None]
EDGE_CASE_DATES = [
    -1,
    0,
    -9 * 10**12,
    9 * 10**12,
    JANUARY_1_MS - 1,
    JANUARY_1_MS + 88 * DAY_MS,
    JANUARY_1_MS + 90 * DAY_MS,
    None,
]
GAPS = [
    gap + extra
    for gap in (0, 15 * MINUTE_MS, 30 * MINUTE_MS, HOUR_MS, 6 * HOUR_MS, 2 * DAY_MS)
    for extra in (0, 0, 1)
]

DATE_STRINGS = [
    *[
        "2010",
        "2010-01",
        "2010-01-01",
        "2010-01-01 00:00",
        "2010-01-01T02:00+02:00",
        "2009-12-31T19:00:00-0500",
    ],
    *[
        "2010-03-14T00:30:00",
        "2010-03-14T02:30:00.5Z",
        "1969-12-31T23:59:59.9995",
        "2037-01-01T00:00:00",
    ],
    *["0000", "1582-10-10", "9999-12-31T23:59-2359"],
    *["2010-02-30", "2010-01-01T24:00", " 2010", "2010\n", "2010-1-1", "n/a", "", None],
]
VALUE_STRINGS = [
    "1",
    "1.0",
    "01",
    "-0",
    "2",
    "99999",
    "99999.00",
    "1.5",
    "1.",
    "+1",
    " 1",
    "1e2",
    "9" * 24,
    "",
    None,
]
JSON_VALUES = [1, 1.0, "1", "2.0", MISSING, 2**63 - 1, 2**63, -7, 1.5, "T", "", None]
ATTRIBUTE_STRINGS = [",,A", "a, b,", "", "|", None]


def write_edge_case_tables(folder: Path, seed: int) -> None:
    rng = Random(seed)
    pulls, responses = generate_api_log(rng)
    snapshots, files, objects = _generate_lake_metadata(rng)
    write_tables(
        folder,
        observations=_generate_observations(rng),
        station_stats=_generate_station_stats(rng),
        job_state=_generate_job_state(rng),
        api_pulls=pulls,
        api_responses=responses,
        raw_records=_generate_raw_records(rng),
        lake_snapshots=snapshots,
        lake_files=files,
        lake_objects=objects,
        refetch_responses=_generate_refetch_responses(rng),
    )


def write_tables(folder: Path, **rows: list[tuple]) -> None:
    """Write every input table, empty unless rows are given for it."""
    for name, schema in INPUT_TABLES.items():
        pq.write_table(
            make_arrow_table(schema, rows.get(name, [])), folder / f"{name}.parquet"
        )


def generate_api_log(rng: Random) -> tuple[list[tuple], list[tuple]]:
    """Generate pulls and responses with retries, missing pages, inconsistent counts and misaligned offsets."""
    pulls, responses = [], []
    for pull_id in range(80):
        first_offset = rng.choice([1, 1, 4])
        limit = rng.randint(1, 3)
        num_pages = rng.randint(1, 5)
        start = date(2010, 4, 1) + timedelta(rng.randint(0, 60))
        end = start + timedelta(rng.randint(-1, 4))
        pulls.append(
            pull(
                pull_id,
                rng.choice(RUN_TIMESTAMPS),
                limit,
                first_offset,
                rng.choice("AaB"),
                start,
                end,
            )
        )
        total = first_offset + num_pages * limit - rng.randint(1, limit)
        for offset in {
            *range(first_offset, total + 2 * limit, limit),
            rng.randint(0, 9),
        }:
            responses += _generate_request_attempts(
                rng, rng.choices([pull_id, 1000 + pull_id], [30, 1])[0], offset, total
            )
    return pulls, _add_duplicates(rng, responses)


def _generate_refetch_responses(rng: Random) -> list[tuple]:
    """Generate responses by dataset and day, with a page size of 1,000 records."""
    rows = []
    for dataset in "AaB":
        for day in (
            date(2010, 4, 1) + timedelta(day_offset)
            for day_offset in rng.sample(range(65), 58)
        ):
            total = rng.choice([3, 3, 1500])
            for offset in (1, 1001):
                rows += [
                    (dataset, day, *row[1:])
                    for row in _generate_request_attempts(rng, 0, offset, total)
                ]
    return _add_duplicates(rng, rows)


def _generate_request_attempts(
    rng: Random, pull_id: int, offset: int, total: int
) -> list[tuple]:
    rows = []
    for attempt in rng.choices(
        [[1], [1, 2], [1, 2, 3, 4], [0, 3], [4]], [6, 8, 4, 1, 0.5]
    )[0]:
        status = rng.choices([200, 399, 400, 503, None], [20, 1, 1, 1, 2])[0]
        requested_at_ms = (
            JANUARY_1_MS
            + rng.randint(0, 9) * DAY_MS
            + rng.randint(0, 9) * 10 * MINUTE_MS
            - rng.randint(0, 1)
        )
        rows.append(
            response(
                pull_id,
                offset,
                _generate_response_body(rng, total),
                attempt,
                status,
                requested_at_ms,
                rng.randint(0, 50),
            )
        )
    return rows


def _generate_response_body(rng: Random, total: int) -> str | None:
    count = rng.choices([total, total + 2, total - 2, 0, None], [20, 1, 1, 0.5, 3])[0]
    records = [
        _generate_api_record(rng) for _ in range(rng.choices([0, 1, 3], [1, 8, 12])[0])
    ]
    body = json.dumps({"metadata": {"resultset": {"count": count}}, "results": records})
    edge_cases = [
        None,
        "",
        "null",
        "[]",
        f"[{body}]",
        body[:-2],
        f"{body}x",
        f"{body},{body}",
        "<html>",
        "{}",
        f" {body}\n",
    ]
    edge_cases += [
        '{"metadata":null,"results":null}',
        '{"Results":[{"value":1}]}',
        "{'results':[]}",
    ]
    return rng.choice(edge_cases) if rng.random() < 0.1 else body


def _generate_api_record(rng: Random) -> dict:
    record = {
        "station": rng.choice(rng.choice([STATIONS, GAUGES[:1]])),
        "datatype": rng.choice(DATATYPES),
        "date": rng.choice(rng.choice([DATE_STRINGS, DATE_STRINGS[:1]])),
        "attributes": rng.choice(ATTRIBUTE_STRINGS),
        "value": rng.choice(JSON_VALUES),
        rng.choice(["Value", "extra", ""]): rng.choice(
            [True, [1, "a"], {"value": 1}, "x", 0.5, None]
        ),
    }
    return {name: value for name, value in record.items() if rng.random() < 0.9}


def _generate_observations(rng: Random) -> list[tuple]:
    def make_row(
        station: str | None,
        datatype: str | None,
        event_ms: int | None,
        value: int | None,
    ) -> tuple:
        return (
            station,
            datatype,
            event_ms,
            rng.choice(ATTRIBUTES),
            value,
            rng.choice(INGESTION_TIMESTAMPS),
        )

    rows = []
    for station in STATIONS:
        for event_ms in (
            JANUARY_1_MS,
            JANUARY_1_MS + 31 * DAY_MS - HOUR_MS,
            JANUARY_1_MS + 72 * DAY_MS,
        ):
            for _ in range(30):
                rows.append(
                    make_row(
                        station, rng.choice(DATATYPES), event_ms, rng.choice(VALUES)
                    )
                )
                event_ms += rng.choice(GAPS)
        rows += [
            make_row(station, rng.choice(DATATYPES), event_ms, rng.choice(VALUES))
            for event_ms in EDGE_CASE_DATES
        ]
    for day in range(JANUARY_1_MS + 40 * DAY_MS, JANUARY_1_MS + 54 * DAY_MS, DAY_MS):
        for station in rng.sample(GAUGES, 7):
            rainfall = 7 if station == "B" else rng.choice([1, 2, 2, 3, 4, 60])
            rows += [
                make_row(station, "RAIN", day + HOUR_MS, rainfall),
                make_row(station, "LEVEL", day, rng.randint(0, 90)),
            ]
        quarter_hours = range(
            day - HOUR_MS, day + rng.randint(-2, 3) * 15 * MINUTE_MS, 15 * MINUTE_MS
        )
        value = rng.choice([MISSING, 2])
        rows += [
            make_row(station, "RAIN", event_ms, value)
            for station in rng.sample(GAUGES[:-1], 2)
            for event_ms in quarter_hours
        ]
    versions = [
        make_row(*row[:3], rng.choice([row[4], *VALUES]))
        for row in rng.sample(rows, 300)
    ]
    return _add_duplicates(rng, rows + versions)


def _generate_station_stats(rng: Random) -> list[tuple]:
    def random_count() -> int | None:
        return rng.choice([0, 1, 90, -30, None])

    stations = rng.choices([*STATIONS, "gone", None], k=20)
    return [
        (station, random_count(), random_count(), rng.choice([0.0, 0.25, None]))
        for station in stations
    ]


def _generate_job_state(rng: Random) -> list[tuple]:
    jobs = [
        "station_missing_stats",
        "station_daily_stats",
        "weekly_report",
        "Weekly_Report",
        "other",
        None,
    ]
    return [
        (job, rng.choice([*INGESTION_TIMESTAMPS, HIGH_WATER_MARK]))
        for job in rng.choices(jobs, k=12)
    ]


def _generate_raw_records(rng: Random) -> list[tuple]:
    choices = [
        STATIONS,
        DATATYPES,
        DATE_STRINGS,
        ATTRIBUTE_STRINGS,
        VALUE_STRINGS,
        [JANUARY_1_MS - 1, JANUARY_1_MS, HIGH_WATER_MARK],
    ]
    return [(record_id, *map(rng.choice, choices)) for record_id in range(800)]


def _generate_lake_metadata(
    rng: Random,
) -> tuple[list[tuple], list[tuple], list[tuple]]:
    tables = ["t", "T", "t ", "u"]

    def random_timestamp():
        return epoch_ms_to_datetime(
            JANUARY_1_MS
            + 106 * DAY_MS
            + rng.choice([-9 * DAY_MS, -DAY_MS, -DAY_MS + 1, -1, 0, DAY_MS])
        )

    def random_file_size() -> int:
        return rng.choice([0, 9, 100 * 2**20 - 1, 100 * 2**20 - 1, 100 * 2**20])

    snapshots = []
    for index, table in enumerate(tables[:3]):
        for sequence_number in rng.sample(range(40), 30):
            snapshot_id = 100 * index + sequence_number
            parent_id = rng.choices(
                [
                    snapshot_id - 1,
                    snapshot_id - 3,
                    snapshot_id + 1,
                    snapshot_id,
                    sequence_number,
                    None,
                ],
                [20, 5, 1, 1, 1, 1],
            )[0]
            snapshots.append(
                (
                    snapshot_id,
                    table,
                    parent_id,
                    sequence_number,
                    random_timestamp(),
                    rng.choice(["append", "append", "replace"]),
                )
            )

    files, objects = [], []
    for index in range(200):
        path = f"b/{index}{rng.choice(['', ' é', '://x'])}"
        table = rng.choice(tables)
        added_seq = rng.randint(0, 41)
        for scheme in rng.sample(["s3://", "s3a://", ""], rng.choice([0, 1, 1, 1, 2])):
            removed_seq = rng.choice(
                [
                    None,
                    None,
                    None,
                    added_seq - 1,
                    added_seq,
                    added_seq + 1,
                    added_seq + 5,
                ]
            )
            files.append(
                (
                    scheme + path,
                    table,
                    rng.choice([1, None]),
                    random_file_size(),
                    index,
                    added_seq,
                    removed_seq,
                )
            )
        for scheme in rng.sample(["s3://", "s3n://", "://"], rng.choice([0, 1, 1, 2])):
            objects.append(
                (
                    scheme + path,
                    rng.choice([table, table, "listed only", None]),
                    random_file_size(),
                    random_timestamp(),
                )
            )
    return snapshots, _add_duplicates(rng, files), objects


def _add_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    with_duplicates = rows + rng.choices(rows, k=len(rows) // 5)
    return rng.sample(with_duplicates, len(with_duplicates))
