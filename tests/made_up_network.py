"""Generate a small station network with every kind of data defect, at far higher rates than usual.

All data, including the deliberately corrupted text, is synthetic.
"""

from __future__ import annotations

import math
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

from stationlake.schemas import (
    LEADING_HEADER,
    SERIES_TYPES,
    SNAPSHOT_MEASUREMENTS,
    SeriesType,
)
from tests.support import NOW, write_table

STATIONS = ["axolu", "bb", "cc", "dd", "éé", "f_f", "mds"]

# The days before a Brazilian DST start (midnight is skipped), a DST end, New Year and NOW.
DAYS = [
    datetime(2018, 11, 3),
    datetime(2018, 2, 17),
    datetime(2023, 12, 31),
    datetime(2024, 1, 30),
]

BAD_NUMBERS = [
    *(
        "",
        '""',
        "NAN",
        '"NAN"',
        " inf ",
        "-INF",
        "+INF",
        "3333",
        "-5555",
        "3333.1",
        "1d",
        "0x1p3",
    ),
    *(
        "1e-05",
        "1E3",
        "1e999",
        "-.5",
        "5.",
        ".",
        "-",
        "+7",
        " 8\t",
        "2024.0",
        "2147483648",
        "-0",
    ),
    *(
        '"1,5"',
        "12-5",
        "12-",
        "1.5-",
        '"1,234.5"',
        '"say ""hi"", ok"',
        "2" + chr(0xFFFD) + "4",
    ),
    *("2024-01-01 00:00:00", "0.10000000000000001", "1.0000000000000000001", "٣"),
]
BAD_TIMES = [
    *(
        "",
        "2024",
        "2023-02-30 00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 00:00:60",
        "????",
    ),
    *(
        "2024-01-01 00:00",
        "2024-01-01 00:00:00.1234567",
        "2024-01-01 00:00:00Z",
        "2024-1-1 0:0:0",
    ),
]
BAD_VALUES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    3333.0,
    -5555.0,
    3333.1,
    5555.0,
    -0.0,
    0.0,
    75.0,
]


def _generate_timestamps(
    random: Random, start: datetime, cadence_minutes: int, count: int, n_faults: int
) -> list:
    """Generate regular timestamps, then drop, duplicate, shift, reorder, reset or null some."""
    timestamps = [
        start + timedelta(minutes=cadence_minutes * step) for step in range(count)
    ]
    for _ in range(n_faults):
        index = random.choice(
            [
                0,
                len(timestamps) - 1,
                *(random.randrange(len(timestamps)) for _ in range(4)),
            ]
        )
        ts = timestamps[index] or start
        timestamps[index : index + 1] = random.choice(
            [
                [],
                [None],
                [ts, ts],
                [ts + timedelta(seconds=random.choice([0.25, 30, -60, 3600]))],
                [ts + timedelta(minutes=cadence_minutes), ts],
                [datetime(2004, 1, 1)] * random.randint(1, 3),
                [start, None, start],
            ]
        )
        timestamps = timestamps or [start]
    return timestamps


def _generate_timestamp_string(random: Random, ts: datetime | None) -> str:
    if ts is None:
        return random.choice(BAD_TIMES)
    format_variants = [ts.isoformat(), f" {ts}\t", ts.isoformat(" ", "microseconds")]
    return random.choice(format_variants) if random.random() < 0.03 else str(ts)


def _generate_number_string(random: Random) -> str:
    if random.random() < 0.02:
        return random.choice(BAD_NUMBERS)
    return random.choice(
        [str(random.randint(-3, 40)), f"{random.uniform(-5, 900):.1f}"]
    )


def aliases() -> list[tuple]:
    extra_aliases = {"day": ["jday", " DayOfYear "], "press": ["baro "], "acronym": []}
    return [
        (
            code,
            col_no,
            name,
            [name, name.title()] * (name != "acronym") + extra_aliases.get(name, []),
        )
        for code, series in SERIES_TYPES.items()
        for col_no, name in enumerate([*LEADING_HEADER, *series.measurements], start=1)
    ]


def get_logger_columns(file_type: str) -> list[str]:
    measurements = (
        SERIES_TYPES[file_type].measurements if file_type in SERIES_TYPES else ["fan"]
    )
    return ["TIMESTAMP", "RECORD", "Year", "Jday", "Min", *measurements]


def _generate_registry(random: Random) -> list[tuple]:
    rows = []
    for station in STATIONS[:-1]:
        for file_type in [*SERIES_TYPES, "TD"]:
            columns = get_logger_columns(file_type)
            shuffled = [columns[0], *random.sample(columns[1:], len(columns) - 1)]
            metadata = ["TOA5", 'mast "x", 2', *"abcdef"]
            irregular = [
                *columns[:5],
                " BARO",
                None,
                "direção",
                "Year",
                "",
                *columns[5:],
            ]
            common_headers = [
                columns,
                columns,
                shuffled,
                metadata + columns,
                [*metadata, *columns, "y", "z"],
                irregular,
            ]
            rare_headers = [None, [], metadata[:3], columns[:7]]
            rows.append(
                (station, file_type, random.choice(common_headers * 3 + rare_headers))
            )
    return rows


def _generate_logger_file(random: Random, file_type: str, n_days: int) -> list[str]:
    cadence_minutes = 1 if file_type == "SD" else 10
    columns = get_logger_columns(file_type)
    header = ",".join(f'"{column}"' for column in columns)
    preamble = random.choice(
        [
            [],
            ['"TOA5","mast ""x"", 2"', header, '"TS","RN",""'],
            [
                "# note,TIMESTAMP,a,b,c",
                *[""] * random.choice([8, 9]),
                f" {columns[0]} ,,a,b,c,d",
            ],
            [header + ',"more"', header],
        ]
    )
    start = random.choice(DAYS) - timedelta(
        minutes=cadence_minutes * random.choice([0, 0, 3])
    )
    count = n_days * 1440 // cadence_minutes + random.choice([-2, 0, 0, 3, 40])
    lines = []
    for ts in _generate_timestamps(
        random, start, cadence_minutes, max(count, 1), random.choice([0, 0, 1, 1, 2, 5])
    ):
        # Seed by timestamp so duplicate readings match, apart from rare simulated recalibrations.
        row_random = Random(f"{ts}{random.random() < 0.02}")
        cells = [
            f'"{_generate_timestamp_string(random, ts)}"',
            *(_generate_number_string(row_random) for _ in columns[1:]),
        ]
        line = ",".join(cells)
        truncated = line[: random.choice([20, 21, 22, random.randrange(len(line))])]
        malformed_lines = [truncated, line + ",1,2", line.replace('"', "", 2)]
        lines.append(random.choice(malformed_lines) if random.random() < 0.01 else line)
    return preamble + lines


def _generate_logger_lines(random: Random) -> list[tuple]:
    file_specs = [
        ("SD", 1),
        ("SD", 0),
        ("TD", 0),
        ("WD", 1),
        ("WD", 2),
        *[("MD", 1), ("MD", 2)] * 4,
    ]
    files = [("axolu", "MD", 31), ("bb", "SD", 3)]
    files += [(random.choice(STATIONS), *random.choice(file_specs)) for _ in range(45)]
    rows = []
    for file_id, (station, file_type, n_days) in zip(
        random.sample(range(999), 99), files
    ):
        file_name = f"{station.upper()}_{file_type}{random.choice(['', '', '_2'])}.DAT"
        fetched_at = NOW - timedelta(hours=random.randrange(3) if n_days < 3 else -1)
        lines = _generate_logger_file(random, file_type, n_days)
        if n_days < 3 and random.random() < 0.05:
            lines = ["# transfer failed"]
        rows += [
            (file_id, station, file_type, file_name, fetched_at, *line)
            for line in enumerate(lines, 1)
        ]
    return rows


def _generate_manifest(random: Random) -> list[tuple]:
    rows = [
        ("silent", None, ["SILENT_MD.DAT"], None),
        ("none", "x", None, True),
        ("bare", "", []),
    ]
    for station in STATIONS:
        file_names = [
            f"{station.upper()}_{t}{n}.DAT"
            for t in [*SERIES_TYPES, "TD"]
            for n in ("", "_2")
        ]
        manifest_files = random.sample(
            [*file_names, *file_names[2:4], None, "NOTES.TXT", "A_.B", "A.B_C"], 13
        )
        enabled = station != "dd" and random.choice([True, None])
        rows.append((station, f'São "{station}" \\', manifest_files, enabled))
    return rows


def _generate_snapshot_rows(random: Random) -> list[tuple]:
    ages_minutes = [
        -60,
        -0.5,
        0,
        59.9,
        60,
        135,
        1440,
        1441,
        1800,
        4320,
        4320.01,
        4400,
        2757600,
    ]
    rows = []
    for snapshot_id in range(70):
        station = random.choice([*STATIONS, *(f"s{n}" for n in range(14))])
        count = 2300 if snapshot_id == 0 else random.choice([1, 5, 30])
        file_type = "SD" if snapshot_id == 0 else random.choice([*SERIES_TYPES, "TD"])
        written_at = NOW - timedelta(hours=random.randrange(2) if snapshot_id else -1)
        start = NOW - timedelta(
            minutes=(random.choice(ages_minutes) if snapshot_id else 0) + count - 1
        )
        timestamps = _generate_timestamps(
            random, start, 1, count, random.choice([0, 0, 3])
        )
        if snapshot_id and random.random() < 0.1:
            timestamps = [None] * count
        for row_no, ts in enumerate(timestamps, start=1):
            cells = [
                _generate_number_string(random) if random.random() < 0.97 else None
                for _ in range(5 + len(SNAPSHOT_MEASUREMENTS))
            ]
            key = (snapshot_id, station, file_type, written_at, row_no)
            rows.append((*key, _generate_timestamp_string(random, ts), *cells))
    return rows


def _generate_base_rows(random: Random, series: SeriesType) -> list[tuple]:
    rows = []
    for acronym in [*(station.upper() for station in STATIONS), "bb", "NOSITE"]:
        for day in random.sample(DAYS, 2):
            start = day + timedelta(hours=random.choice([0, 13, 21]))
            values = [0.0] * len(series.measurements)
            timestamps = _generate_timestamps(
                random, start, series.cadence_minutes, 230, 25
            )
            gap_start = random.randrange(200)
            del timestamps[gap_start : gap_start + random.randint(4, 7)]
            for ts in filter(None, timestamps):
                for index, column in enumerate(series.measurements):
                    if random.random() < (
                        0.08 if column in ("press", "humid_sfc") else 0.9
                    ):
                        max_value = {"ws": 15, "wd": 360, "gl": 900, "di": 500}.get(
                            column[:2], 30
                        )
                        values[index] = random.randint(0, 4 * max_value) / 4
                cells = [
                    random.choice(BAD_VALUES) if random.random() < 0.02 else v
                    for v in values
                ]
                time_fields = [
                    ts.year,
                    ts.timetuple().tm_yday,
                    ts.hour * 60 + ts.minute,
                ]
                if random.random() < 0.05:
                    time_fields[random.randrange(3)] = random.choice([None, 7])
                rows += [(acronym, ts, *time_fields, *cells)] * random.choice(
                    [1] * 15 + [2]
                )
    return rows


def _generate_csv_rows(
    random: Random, columns: list[str], acronym: str, timestamps: list
) -> list[str]:
    def generate_cell(column: str, ts: datetime | None) -> str:
        if column.lower() == "acronym":
            return random.choice([acronym] * 40 + ["", "BB", f'"{acronym}"', " "])
        return (
            _generate_timestamp_string(random, ts)
            if column.lower() == "timestamp"
            else _generate_number_string(random)
        )

    return [
        ",".join(generate_cell(column, ts) for column in columns) for ts in timestamps
    ]


def _generate_csv_header(random: Random, series: SeriesType) -> list[str]:
    columns = [*LEADING_HEADER, *series.measurements]
    shuffled = [column.upper() for column in random.sample(columns, len(columns))]
    irregular_headers = [
        shuffled,
        columns[1:],
        columns[:1] + columns[2:],
        [*columns[:7], "battery", columns[5]],
        columns[:4],
    ]
    return random.choice([columns] * 16 + irregular_headers)


def _generate_csv_files(random: Random) -> tuple[list[tuple], list[tuple]]:
    """Generate the lines of monthly, re-exported and quarantined CSVs, and a quarantine ledger."""
    files, ledger = {}, []
    for file_no in range(150):
        series = SERIES_TYPES[random.choice(["SD", "WD", "MD", "MD", "MD"])]
        acronym, day = random.choice(
            STATIONS[:3] + STATIONS[-1:]
        ).upper(), random.choice(DAYS)
        columns = _generate_csv_header(random, series)
        cadence_minutes = series.cadence_minutes
        file_name = f"{acronym}_{day:%Y_%m}_{series.code}_formatado.csv"
        month_path = f"formatted/{acronym}/{series.folder_name}/{day.year}/{file_name}"
        header = ",".join(columns)
        labels = random.choice([',,,,,A-1,,"b,2"', "", "x,,,,,y", ",,,,"])
        if file_no % 3:
            start = day + timedelta(minutes=cadence_minutes * random.randrange(12))
            timestamps = _generate_timestamps(
                random,
                start,
                cadence_minutes * random.randint(1, 4),
                random.randint(1, 6),
                0,
            )
            timestamps += random.choice(
                [[]] * 8 + [[None], timestamps[:1], [random.choice(DAYS)]]
            )
            lines = [
                header,
                labels,
                *_generate_csv_rows(random, columns, acronym, timestamps),
            ]
            path = random.choice(
                [month_path, *[f"formatted/redo_{file_no}/{file_name}"] * 3]
            )
            files[path] = lines[: random.choice([99] * 20 + [1, 2])]
            continue
        start = day + timedelta(hours=random.choice([0, 0, 0, 12]))
        timestamps = _generate_timestamps(
            random, start, cadence_minutes, 144, random.choice([0, 0, 1, 2])
        )
        rows = _generate_csv_rows(random, columns, acronym, timestamps)
        path = f"quarantine/{acronym}/{series.folder_name}/{acronym}_{series.code}_"
        path += (
            random.choice([f"{day:%F}", f"{day:%F}_{day + timedelta(1):%F}"])
            + "_problemas.csv"
        )
        if random.random() < 0.9:
            files[path] = [header, *rows]
        if random.random() < 0.25:
            month_rows = [
                row for row, ts in zip(rows, timestamps) if ts and ts.month == day.month
            ]
            files[month_path] = [
                header,
                labels,
                *random.choice([month_rows, month_rows, month_rows[::-1]]),
            ]
        for _ in range(random.choice([1, 1, 2])):
            station = random.choice([acronym] * 6 + ["CC"])
            file_type = random.choice([series.code] * 8 + ["TD", "WD"])
            treated_at, status = random.choice(
                [(None, "quarantined")] * 4 + [(day, "treated")]
            )
            ledger.append(
                (station, file_type, None, treated_at, status, "odd", start, path)
            )
    lines = [
        (path, *line)
        for path, file_lines in files.items()
        for line in enumerate(file_lines, start=1)
    ]
    return lines, [
        (qid, *entry) for qid, entry in zip(random.sample(range(999), 999), ledger)
    ]


def _generate_file_listing(random: Random) -> list[tuple]:
    folders = [
        "coleta",
        "Coleta",
        "axolu",
        "AXOLU",
        "bb",
        "2020",
        "2999",
        "0100",
        "Historico",
    ]
    folders += ["histórico", "coleta_manual", "long name 😀" * 9, "19000"]
    stems = [
        "X",
        "X_2020_1",
        "X9805",
        "X2019",
        "X_0007_",
        "X2500",
        "X_TD.DAT_1",
        "X_12345_",
    ]
    suffixes = [
        "_amb.dat",
        "_RAD_01.DAT",
        "_SD.Dat",
        "_MD.DAT",
        "_25.DAT",
        "_WD.DAT",
        ".dat",
        ".db",
    ]
    paths = {
        "/".join(
            [
                "ftp",
                *random.choices(folders, k=random.randrange(4)),
                random.choice(stems),
            ]
        )
        + random.choice(suffixes)
        for _ in range(600)
    }
    file_names = [
        "A.DAT",
        "a.dat",
        "old/A.DAT",
        "x.parquet",
        "a__b_c.parquet",
        "SD_1_2.parquet",
    ]
    file_names += [
        f"processed_data_X_{t}_2024_{n}.parquet" for t in SERIES_TYPES for n in (1, 2)
    ]
    paths |= {"raw/loose.DAT", "interim/a_b_c.parquet", "other/x.dat"} | {
        f"{area}/{station}/{file_name}"
        for area in ("raw", "interim")
        for station in [*STATIONS[2:], "stray"]
        for file_name in random.sample(file_names, 7)
    }
    sizes = [0, 100, 101, 1000, 1001, 5000]
    ages_minutes = [-1, 4, 5, 9, 10, 600]
    return [
        (
            path,
            random.choice(sizes),
            NOW - timedelta(minutes=random.choice(ages_minutes)),
        )
        for path in sorted(paths)
    ]


def _generate_sites(random: Random) -> list[tuple]:
    sites = [
        ("AXOLU*", 1.0, 1.0, 0.0),
        (" axolu\t", -10.0, -45.0, 700.0),
        ("BB", -10.0, -44.0, None),
        ("CC", -10.0, -46.0, math.nan),
        ("DD", None, -40.0, 5.0),
        ("ÉÉ", random.uniform(-90, 90), 180.0, 2500.0),
        ("F_F", random.choice([91.0, math.nan]), 0.0, 0.0),
        ("MDS", -10.0, -44.0, 1.0),
        ("S2", math.nan, 0.0, 0.0),
        (None, 0.0, 0.0, 0.0),
        *((code, 3.0, 3.0, 3.0) for code in ("AXOLU", "DD", "S1", "UNUSED")),
    ]
    return [(10 * site_id, *site) for site_id, site in enumerate(sites)]


def write_network_tables(folder: Path, seed: int) -> None:
    """Write all tables, each with its rows in random order."""
    random = Random(seed)
    formatted_lines, ledger = _generate_csv_files(random)
    tables = {
        "logger_lines": _generate_logger_lines(random),
        "snapshot_rows": _generate_snapshot_rows(random),
        "formatted_lines": formatted_lines,
        "quarantine_ledger": ledger,
        "file_listing": _generate_file_listing(random),
        "station_sites": _generate_sites(random),
        "station_manifest": _generate_manifest(random),
        "header_registry": _generate_registry(random),
        "column_aliases": aliases(),
        **{
            series.base_table: _generate_base_rows(random, series)
            for series in SERIES_TYPES.values()
        },
        "turbidity_grid": [
            (-10, -45, [4.0] * 12),
            (-10, -44, [12.75, 0.0, 5.0]),
            (-10, -46, None),
        ],
    }
    for name, rows in tables.items():
        write_table(folder, name, random.sample(rows, len(rows)))
