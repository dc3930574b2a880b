"""Generate random tables with low-cardinality keys and values to force duplicates, ties and conflicts.

All names and malformed values here are synthetic test data.
"""

import csv
import io
import math
import random
from datetime import date, datetime
from pathlib import Path

from podiumcast.sources import season_folders
from tests.building import after_noon, append_input_file

_TEAMS = [
    "Équipe",
    "E\u0301quipe",
    "équipe ",
    'A, "B"',
    "two\nlines",
    " x\\",
    "Z",
    "\U0001f3c1",
    "",
    None,
]
_EVENTS = ["Alpha", "alpha", "Beta", "Gamma, Night", "Delta", "Ölberg", "", None]
_DURATIONS = [
    *(
        "00:01:40",
        "0 days 00:01:40.000000",
        "00:01:41.5",
        "00:01:46.999999",
        "00:01:47",
        "00:02:30",
    )
    * 3,
    *(
        "1 days 00:00:01",
        "00:00:99.5",
        " 00:01:00",
        "00:01:00\n",
        "0:01:00",
        "00:01:00.1234567",
    ),
    *("NaT", "", None),
]
_POSITIONS = [1.0, 1.0, 2.0, 3.0, 3.5, 4.0, 9.0, 0.0, 25.0, 26.0, math.nan, None]
_SPEEDS = [0.0, -0.0, 250.0, 300.0, 300.0, 380.0, 380.5, 410.0, math.nan, None]
_TIMES = [80.5, 80.5, 91.25, 100.0, 0.0, -1.0, math.nan, None, None]
_NUMERIC_STRINGS = [
    "1",
    "2",
    "3.0",
    "5.0",
    "4.5",
    "-1",
    "3e1",
    "400.5",
    "nan",
    "err",
    "12,5",
    "1d",
    "",
]


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> None:
    for name, rows in generate_edge_case_tables(seed).items():
        append_input_file(data_dir, name, rows)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)

    def generate_rows(count: int, **choices: list) -> list[dict]:
        race_choices = {
            "series_id": [1, 2, 5000],
            "season": [2023, 2024, 2025, 2026],
            "round_number": [1, 2, 3, 10],
        }
        choices = (
            race_choices | {"driver_number": ["1", "2", "10", "07", "7"]} | choices
        )
        all_rows = [
            {name: rng.choice(values) for name, values in choices.items()}
            for _ in range(count)
        ]
        dropped_seasons = {
            (row["series_id"], row["season"]) for row in rng.sample(all_rows, 2)
        }
        rows = [
            row
            for row in all_rows
            if (row["series_id"], row["season"]) not in dropped_seasons
        ]
        return rows + rng.sample(rows, len(rows) // 8)

    timestamps = [
        after_noon(seconds)
        for seconds in (-0.5, 0, 119, 120, 299.999999, 300, 900, 901, 90_000)
    ]
    driver_choices = {
        "abbreviation": ["AAA", "AAA", "aaa", "BBB", None],
        "broadcast_name": ["A DRIVER", None],
        "full_name": ["Ann Example", "Bo Sample", "Éli Test", None],
        "team_name": _TEAMS,
    }
    result_choices = {
        "grid_position": _POSITIONS,
        "finish_position": _POSITIONS,
        "classified_position": ["1", "1.0", "2", "R", None, None, None, None],
        "finish_status": ["Finished", "Retired", None],
        "points": [25.0, 0.5, 0.0, math.nan, None],
    }
    schedule_choices = {
        "event_name": _EVENTS,
        "event_date": [date(2025, 3, 1), date(2026, 6, 30), date(2026, 7, 1), None],
        "event_format": ["conventional", "testing", "Testing", None],
        "session5_date": ["2026-09-27 04:50:00+02:00", None],
        "session5_date_utc": [datetime(2026, 9, 27, 2, 50), None],
    }
    sector_choices = dict.fromkeys(
        ["sector1_time", "sector2_time", "sector3_time"], _DURATIONS
    )
    lap_choices = {
        **sector_choices,
        "abbreviation": driver_choices["abbreviation"],
        "lap_number": [1, 2, None],
        "lap_start_at": [*timestamps, None, None],
        "lap_end_at": [*timestamps, None, None],
    }
    best_time_choices = dict.fromkeys(
        ["q_best_lap_s", "q_best_s1_s", "q_best_s2_s"], _TIMES
    )
    return {
        "event_schedule": generate_rows(70, **schedule_choices),
        "stored_schedule": generate_rows(50, **schedule_choices),
        "quali_laps": generate_rows(500, **lap_choices, lap_time=_DURATIONS)
        + generate_rows(6, **lap_choices, lap_time=["00:00:00"]),
        "car_telemetry": generate_rows(
            1200, sampled_at=timestamps, received_at=timestamps, speed=_SPEEDS
        ),
        "quali_results": generate_rows(150, **driver_choices),
        "race_results": generate_rows(
            300, **result_choices, published_at=timestamps[:3]
        ),
        "stored_features": generate_rows(
            300,
            **driver_choices,
            **best_time_choices,
            q_best_s3_s=[0.1, *[None] * 9],
            q_quicklaps=[0, 1, 4, None],
            q_top_speed_kmh=_SPEEDS,
            event_name=_EVENTS,
            round_number=[1, 2, 4, 10],
        ),
        "stored_labels": generate_rows(
            300, **result_choices, event_name=_EVENTS[4:], round_number=[1, 2, 4, 10]
        ),
        "season_files": _generate_season_files(rng),
    }


def _generate_season_files(rng: random.Random) -> list[dict]:
    choices = {
        "DriverNumber": ["1", "2", "07", ""],
        "Season": ["2025", "2025", "2025", "2025", "2025.0", ""],
        "Round": ["1", "2", "2.0", "x"],
        "TeamName": ['A, "B"', " padded ", '"', "nan", ""],
        "Abbreviation": ["AAA", "BBB", ""],
        "EventName": ["Gamma, Night", ""],
        "EventDate": ["2025-03-01", "2025-02-30", "soon", ""],
        "Session5DateUtc": ["2026-09-27 02:50:00", "2026-09-27 25:00:00", ""],
    }
    headers = {
        season_folders.FEATURES_FILE: season_folders.FEATURE_HEADERS.values(),
        season_folders.LABELS_FILE: season_folders.LABEL_HEADERS.values(),
        season_folders.SCHEDULE_FILE: [
            *season_folders.SCHEDULE_HEADERS.values(),
            "index",
        ],
        "notes.txt": ["Round"],
    }

    def generate_csv(columns: list[str]) -> str:
        header = [name for name in columns if rng.random() < 0.85]
        header += rng.sample(
            ["Extra, quoted", "Round", "RoundNumber", "Tyre"], rng.randrange(3)
        )
        rng.shuffle(header)
        buffer = io.StringIO()
        writer = csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"]))
        writer.writerows([[]] * rng.randrange(2) + [header])
        for _ in range(rng.choice([0, 3, 25, 25])):
            record = [
                rng.choice(choices.get(name, _NUMERIC_STRINGS)) for name in header
            ]
            writer.writerow(
                rng.choice([record] * 8 + [record[:3], [*record, "surplus"], []])
            )
        body = buffer.getvalue()
        return rng.choice(
            [
                body,
                body,
                body,
                body.rstrip("\r\n"),
                "\ufeff" + body,
                "\ufeff" + body,
                "",
            ]
        )

    folders = [
        "season_2024",
        "season_2025",
        "season_2026",
        "season_old",
        "season_2025\n",
    ]
    return [
        {
            "series_id": series_id,
            "folder_name": folder,
            "file_name": name,
            "csv_text": generate_csv(list(columns)),
        }
        for series_id in range(1, 9)
        for folder in folders
        for name, columns in headers.items()
        if rng.random() < 0.85
    ]
