"""Small tables of edge-case values. All data, including the corrupt files, is synthetic."""

import datetime
import random

from tests.building import (
    READING_HEADER,
    RELATION_HEADER,
    build_csv_bytes,
    build_id_workbook,
    build_sheet_rows_xml,
    build_workbook_bytes,
)

IDS = [
    "1",
    "2",
    "10",
    "17",
    "0017",
    "17 ",
    "t17",
    "T17",
    "１７",
    "17.0",
    "",
    "0",
    "00",
    "髙",
    "a,b",
    'q"',
    "5",
    None,
]
EXTENDED_IDS = [*IDS, "😀", "ｚ", "line\nbreak", "x" * 3000]
VALID_NUMBERS = [
    "1",
    "2",
    "2",
    "3.5",
    " 4 ",
    "+5",
    "-6",
    ".5",
    "7.",
    "1e2",
    "2.5E-1",
    "0",
    "-0",
    "900",
]
INVALID_NUMBERS = [
    None,
    "",
    " ",
    "NaN",
    "Infinity",
    "1e999",
    "1,204",
    "１２",
    "1d",
    "0x1p3",
    "1\n",
    "\t1",
    "1.2.3",
    "--1",
]
VALID_DATES = [f"2026/1/{day}" for day in (1, 2, 3, 5, 9, 10, 31)] + [
    "2026/01/02",
    "2025/11/30",
    "2026/2/1",
]
INVALID_DATES = [
    None,
    "",
    "2026/2/30",
    "0000/1/1",
    "2026-01-02",
    " 2026/1/2",
    "2026/1/2\n",
    "26/1/2",
    "2026/13/1",
]
VALID_COORDINATES = [
    ("36.5", "138"),
    ("36.50", "138.0"),
    ("36.5011", "138.0007"),
    ("36.5032", "138.0021"),
    (" 36.4987 ", "137.9969"),
    ("35.5", "137"),
    ("34.1", "140.3"),
    ("38.25", "136.125"),
    ("-33.9", "-70.6"),
    ("85", "180"),
    ("10.0004", "179.9995"),
    ("10", "-179.999"),
    ("0", "0.001"),
]
INVALID_COORDINATES = [
    ("0", "0"),
    (None, None),
    ("36.5", None),
    ("138", "36.5"),
    ("90", "10"),
    ("87", "1"),
    ("N/A", "138"),
]
RELATION_TYPES = [
    "A->A",
    "A->B",
    "A->B ",
    "a->b",
    "A/B",
    "不明",
    "loc",
    "",
    "B->A",
    "B->B",
    "C->A",
    "C->B",
    "C->C",
    None,
]
SNAPSHOT_FILE_NAMES = [
    "2026-02-01_sample.csv",
    "2026-02-03_sample.csv",
    "2026-02-02 再送_sample.csv",
    "2026-02-04_sample.csv",
]


def generate_tables():
    """Generate the rows for each table. The data is skewed: site `1` has about a third of each table's rows."""
    rng = random.Random(7)

    def sample_site_id():
        return "1" if rng.random() < 0.3 else rng.choice(EXTENDED_IDS)

    def sample_value():
        return rng.choice(VALID_NUMBERS * 3 + INVALID_NUMBERS)

    def sample_coordinates():
        return rng.choice(VALID_COORDINATES * 3 + INVALID_COORDINATES)

    def generate_reading():
        return (
            rng.choice(VALID_DATES * 4 + INVALID_DATES),
            sample_site_id(),
            sample_value(),
            sample_value(),
            *sample_coordinates(),
        )

    def generate_endpoint():
        return (
            sample_site_id(),
            rng.choice(["A", "A", "B", "C", None]),
            *sample_coordinates(),
        )

    def add_duplicates_and_row_numbers(rows):
        rows = rows + rng.choices(rows, k=len(rows) // 5)
        row_numbers = rng.sample(range(-50, 5_000), len(rows) - 1) + [2**62]
        return [(row_number, *row) for row_number, row in zip(row_numbers, rows)]

    memos = [
        None,
        "",
        " padded ",
        'say "hi", twice',
        "back\\slash\\",
        "two\nlines",
        "two\r\nlines",
        "髙①😀",
        "m" * 9000,
    ]
    duplicate_readings = [generate_reading() for _ in range(60)]
    flatline_values = [
        (1, "7"),
        (2, "7.0"),
        (3, None),
        (5, "7"),
        (6, "7"),
        (7, "7"),
        (7, "8"),
        (8, "7"),
        (9, "7"),
    ]
    flatline_readings = [
        (f"2026/1/{day}", "frozen", value, None, None, None)
        for day, value in flatline_values
    ]
    snapshot_rows = [
        (file_name, *row)
        for file_name in [*SNAPSHOT_FILE_NAMES[:3], "stray.csv"]
        for row in rng.sample(duplicate_readings, 45)
        + [generate_reading() for _ in range(15)]
    ]
    return {
        "id_list": add_duplicates_and_row_numbers(
            [(sample_site_id(), rng.choice(memos)) for _ in range(25)]
            + [("unknown", None), (" 002.0", None)]
        ),
        "site_info": add_duplicates_and_row_numbers(
            [(sample_site_id(), *sample_coordinates()) for _ in range(45)]
            + [(f"quiet{n}", *sample_coordinates()) for n in range(15)]
        ),
        "measurements": [generate_reading() for _ in range(500)]
        + duplicate_readings * 2
        + flatline_readings,
        "snapshot_files": [
            (file_name, datetime.datetime(2026, 2, 5, hour))
            for hour, file_name in enumerate(SNAPSHOT_FILE_NAMES)
        ],
        "snapshot_rows": add_duplicates_and_row_numbers(snapshot_rows),
        "relations": add_duplicates_and_row_numbers(
            [
                (
                    *generate_endpoint(),
                    *generate_endpoint(),
                    rng.choice(RELATION_TYPES),
                    sample_value(),
                )
                for _ in range(200)
            ]
        ),
        **_generate_file_tables(rng),
    }


def _generate_file_tables(rng):
    def generate_readings(values):
        return [
            (
                rng.choice(VALID_DATES),
                rng.choice(IDS),
                rng.choice(values),
                rng.choice(values),
                *rng.choice(VALID_COORDINATES),
            )
            for _ in range(20)
        ]

    def generate_relations(values):
        endpoints = [
            (rng.choice(IDS), "A", *rng.choice([*VALID_COORDINATES, ("36.5", None)]))
            for _ in range(40)
        ]
        return [
            (
                *endpoints.pop(),
                *endpoints.pop(),
                rng.choice(RELATION_TYPES),
                rng.choice(values),
            )
            for _ in range(20)
        ]

    valid_values = [*VALID_NUMBERS, None]
    folders = [
        "plain",
        "007",
        "東京 a=b%",
        "no_info",
        "bad_measure",
        "cut",
        "drifted",
        "no_ids",
        "damaged",
    ]
    files = {}
    for index, folder in enumerate(folders):
        line_ending = ("\n", "\r\n")[index % 2]
        sites = [
            (
                *rng.choice(VALID_COORDINATES + INVALID_COORDINATES),
                rng.choice(IDS),
                "表\\ソ～,\r\n①",
            )
            for _ in range(15)
        ]
        files |= {
            f"{folder}/input/id.xlsx": build_id_workbook(rng.choices(IDS, k=9)),
            f"{folder}/model/info.csv": build_csv_bytes(
                "LAT,LONG,ID,MEMO", sites, line_ending
            ),
            f"{folder}/model/sample.csv": build_csv_bytes(
                READING_HEADER, generate_readings(valid_values), line_ending
            ),
            f"{folder}/model/sample/a 再送_sample.csv": build_csv_bytes(
                READING_HEADER, generate_readings(INVALID_NUMBERS), line_ending
            ),
            f"{folder}/model/sample/b_sample.csv": build_csv_bytes(READING_HEADER, []),
            f"{folder}/model/id_id_relation.csv": build_csv_bytes(
                RELATION_HEADER, generate_relations(valid_values), line_ending
            ),
        }
    del files["no_info/model/info.csv"]
    unmatched_paths = [
        "sample/.c_sample.csv",
        "sample/old/d_sample.csv",
        "sample/E_SAMPLE.CSV",
        "sample/f_sample.csv.bak",
    ]
    files |= {
        f"plain/model/{path}": build_csv_bytes(
            READING_HEADER, generate_readings(valid_values)
        )
        for path in unmatched_paths
    }
    files |= {
        "bad_measure/model/sample.csv": build_csv_bytes(
            READING_HEADER, [("2026/1/1", None, "", "1", None, None)]
        ),
        "bad_measure/model/id_id_relation.csv": build_csv_bytes(
            RELATION_HEADER, generate_relations(INVALID_NUMBERS)
        ),
        "cut/input/id.xlsx": files["cut/input/id.xlsx"][:200],
        "cut/model/id_id_relation.csv": build_csv_bytes(
            RELATION_HEADER, generate_relations(["3"])
        ),
        "drifted/model/sample/b_sample.csv": build_csv_bytes(
            "DATE,ID,VALUE1,VALUE2,LONG,LAT", generate_readings(valid_values)
        ),
        "drifted/model/sample.csv": build_csv_bytes(
            "VALUE2,ID,VALUE1", [("1", "17", "2")]
        ),
        "no_ids/input/id.xlsx": build_id_workbook([]),
        "no_ids/model/id_id_relation.csv": build_csv_bytes(RELATION_HEADER, []),
        "damaged/model/info.csv": b"ID,LAT,LONG\n\x82 ,1,2\n",
        "damaged/model/sample.csv": b"",
        "damaged/model/sample/b_sample.csv": READING_HEADER.encode()
        + b'\n"open,1,2,3,4,5\n',
        "damaged/model/id_id_relation.csv": RELATION_HEADER.encode() + b"\n1,2\n",
        "lone/input/id.xlsx": build_workbook_bytes(
            {"other": build_sheet_rows_xml([("ID",), ("1",)])}
        ),
    }
    return {
        "workbook_files": [
            entry for entry in files.items() if entry[0].endswith(".xlsx")
        ],
        "csv_files": [
            entry for entry in files.items() if not entry[0].endswith(".xlsx")
        ],
    }
