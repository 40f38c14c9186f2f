"""Small test versions of the study tables. All records are synthetic and intentionally dirty."""

import csv
import io
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cohortstats.heart import HEART

NAN, INF = float("nan"), float("inf")
START = datetime(2024, 1, 1, tzinfo=timezone.utc)
HOT_ID, HOT_SITE = 0, "Big General"

SITES = [
    "North",
    "NORTH",
    " North ",
    "Ward 2/B",
    "Zör, East",
    "Miners' House",
    "a=b%2F",
    "..",
    "007",
    "NA",
    "",
    None,
]
DIRTY_NUMBERS = [
    "NA",
    "?",
    "",
    " ",
    "0",
    "0.0",
    "-0",
    "0.5",
    ".5",
    "2.",
    "+212",
    "212e0",
    " 240 ",
    "\t240",
    "212,5",
]
DIRTY_NUMBERS += [
    "NaN",
    "Infinity",
    "1e999",
    "212d",
    "0x1p3",
    "\N{MINUS SIGN}5",
    "\N{NBSP}240",
    "٢",
    "1_0",
    "-9",
]
FLAGS = ["TRUE", "FALSE", "FALSE", "true", "False", " TRUE", "yes", "1", "NA", "", None]
NOTES = [
    'said "no", twice',
    '"',
    "a\\b\\",
    "two\nlines",
    "cr\rand\r\nlf",
    " padded\t",
    "再検",
]
NOTES += ["NA", "None", "007", "#1", ""]


def _record(rng: random.Random) -> dict:
    grade = rng.choice([0, 0, 0, 0, 0, 1, 1, 2, 3, 4, None, -1, 9])
    has_disease = int((grade or 0) > 0)

    def sample_measurement(low: int, high: int, *outliers: object) -> object:
        return (
            rng.choice([None, *outliers])
            if rng.random() < 0.15
            else rng.randint(low, high)
        )

    return {
        "id": rng.choice(
            [
                HOT_ID,
                HOT_ID,
                HOT_ID,
                None,
                rng.randint(1, 40),
                *[2**53 + rng.randint(1, 400)] * 4,
            ]
        ),
        "age": sample_measurement(32 + 6 * has_disease, 74, 0, -1, 154),
        "sex": rng.choice(
            ["Male", "Male", "Male", "Female", "Female", " Male ", "male", "", None]
        ),
        "dataset": HOT_SITE if rng.random() < 1 / 3 else rng.choice(SITES),
        "cp": rng.choice(
            ["asymptomatic"] * (1 + 4 * has_disease)
            + ["non-anginal"] * 3
            + ["asymptomatic\t", "NA", "", None]
        ),
        "trestbps": sample_measurement(120, 150 + 10 * has_disease, 0, -9, 410),
        "chol": (
            rng.choice([*DIRTY_NUMBERS, None])
            if rng.random() < 0.25
            else str(rng.randint(200, 310))
        ),
        "fbs": rng.choice(FLAGS),
        "restecg": rng.choice(
            ["normal", "normal", "lv hypertrophy", ' "repeat", later ', None]
        ),
        "thalch": sample_measurement(110 - 20 * has_disease, 180, 0, 290),
        "exang": rng.choice(FLAGS),
        "oldpeak": rng.choice(
            [None, NAN, INF, -9.0, 0.0, 2.0, *[rng.gauss(1 + has_disease, 1)] * 18]
        ),
        "slope": rng.choice(
            ["flat", "flat", "upsloping", "unknown", " ", "", "NA", None]
        ),
        "ca": rng.choice(["0", "1", "3", "1.0", " 2", "-1", "?", "", None, None]),
        "thal": rng.choice(
            [
                "normal",
                "normal",
                "mixed defect" if has_disease else "normal",
                "NA",
                " ",
                None,
            ]
        ),
        "num": grade,
        "note": rng.choice(NOTES) if rng.random() < 0.2 else None,
    }


def _random_timestamp(rng: random.Random) -> datetime:
    """Return a random timestamp on a coarse grid, so that ties and gaps of exactly 180 days occur."""
    return START + timedelta(
        days=30 * rng.randint(0, 12), minutes=rng.choice([0, 0, 1, -1])
    )


def _duplicate_and_shuffle(rows: list[dict], rng: random.Random) -> list[dict]:
    """Duplicate every seventh row, repeat the first row heavily to create skew, and shuffle the result."""
    rows = rows + rows[::7] + rows[:1] * (len(rows) // 2)
    return rng.sample(rows, len(rows))


def _make_exams(records: list[dict], rng: random.Random) -> list[dict]:
    rows = []
    for index, record in enumerate(records):
        exam_time = _random_timestamp(rng)
        delay = rng.choice(
            [timedelta(hours=hours) for hours in (-2, 0, 1, 1, 168, 168.01, 1000)]
        )
        raw_fields = {
            name: None if record[name] is None else str(record[name])
            for name in HEART.fields
        }
        timestamps = {
            "exam_time": None if index % 17 == 5 else exam_time,
            "received_at": exam_time + delay,
        }
        rows.append({"exam_id": index, "id": record["id"], **timestamps, **raw_fields})
    return _duplicate_and_shuffle(rows, rng)


def _make_changes(records: list[dict], rng: random.Random) -> list[dict]:
    rows = []
    for index, record in enumerate(records):
        changed_at = _random_timestamp(rng)
        is_delete = index % 4 == 3
        change = {
            "change_id": index,
            "id": record["id"] or HOT_ID,
            "is_delete": is_delete,
            "changed_at": changed_at,
        }
        rows.append(
            {
                **({} if is_delete else record),
                **change,
                "received_at": changed_at + timedelta(rng.choice([0, 100])),
            }
        )
    return _duplicate_and_shuffle(rows, rng)


def _make_upload_lines(records: list[dict], rng: random.Random) -> list[dict]:
    header = ",".join(HEART.columns)
    uploads = {-3: [], 1: [], 2: [], 2**40: [], 5: []}
    for index, record in enumerate(records):
        fields = [record[name] for name in HEART.columns]
        fields[-1] = fields[-1] and " ".join(fields[-1].splitlines())
        fields[0] = {3: " 12 ", 4: "12x", 5: "9" * 20, 6: "+7"}.get(
            index % 23, fields[0]
        )
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv_row = {
            7: fields[:5],
            8: [*fields, "surplus"],
            9: [*fields, None],
            10: fields[:-1],
        }.get(index % 23, fields)
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(csv_row)
        uploads[rng.choice([-3, 1, 2**40])].append(buffer.getvalue())
    uploads[1] += ["", "   ", "\t", " \x01\t", ",,,", *uploads[1][:1]]
    uploads[2] = uploads[1]
    return [
        {
            "file_id": file_id,
            "line_no": line_no,
            "uploaded_at": START + timedelta(file_id < 0),
            "line_text": text,
        }
        for file_id, lines in uploads.items()
        for line_no, text in reversed(list(enumerate([header, *lines], start=1)))
    ]


def _rows(column_names: str, *tuples: tuple) -> list[dict]:
    return [dict(zip(column_names.split(), row, strict=True)) for row in tuples]


def _tables(
    records: list[dict], line_items: list[tuple], rng: random.Random
) -> dict[str, list[dict]]:
    chunk_size = len(records) // 6
    return {
        "patients": _duplicate_and_shuffle(records[: 3 * chunk_size], rng),
        "exam_feed": _make_exams(records[3 * chunk_size : 5 * chunk_size], rng),
        "patient_changes": _make_changes(records[5 * chunk_size :], rng),
        "upload_lines": _make_upload_lines(records[: chunk_size // 2], rng),
        "lineitem": _rows(
            "l_quantity l_extendedprice l_discount l_tax l_returnflag l_linenumber l_linestatus",
            *line_items,
        ),
        "sites": _rows(
            "dataset health_region network",
            (HOT_SITE, "Coast", "one"),
            ("North", "Coast", None),
            ("Zör, East", "Hills", "one"),
            (" Ward 2/B", "Hills", "two"),
            ("Never Opened", "Plain", "three"),
        ),
        "field_rules": _rows(
            "field_name is_required min_value max_value allowed",
            ("age", True, 18.0, 110.0, ["ignored for numbers"]),
            ("sex", True, None, None, ["Female", "Male", None]),
            ("dataset", True, None, None, None),
            ("chol", False, 200.0, None, None),
            ("oldpeak", False, None, 2.0, None),
            ("ca", False, 0.0, 3.0, ["0", "1", "2"]),
            ("thal", False, None, None, []),
            ("note", True, None, None, None),
            ("no_such_field", True, None, None, None),
        ),
        "score_rules": _rows(
            "rule_id scheme field_name at_least below equals_text points",
            (1, "bands", "age", 40.0, 60.0, "ignored", 1),
            (2, "bands", "age", 50.0, None, None, 2),
            (3, "bands", "chol", None, 240.0, None, -3),
            (4, "bands", "ca", None, None, None, 2**31 - 1),
            (5, "bands", "num", 3.0, 1.0, None, 7),
            (6, "it's text", "sex", 1.0, 0.0, "Male", 1),
            (7, "it's text", "fbs", None, None, "true", 2),
            (8, "it's text", "exang", None, None, "TRUE", 4),
            (9, "it's text", "cp", None, None, None, 8),
            (10, "it's text", "cp", None, None, "", 16),
            (11, "never", "risk_score", None, None, None, 5),
        ),
    }


def make_dirty_tables() -> dict[str, list[dict]]:
    """Build tables with missing, malformed, out-of-range and duplicate data."""
    rng = random.Random(1)
    choices = [
        [1.0, 7.0, 50.0, None],
        [1e9 + 1, 1e9 + 900, NAN],
        [0.0, 0.1, -INF],
        [0.07],
        "AAR",
        [1, 2, 3, None],
    ]
    line_items = [
        (*map(rng.choice, choices), rng.choice(["F", "O", "f", None]))
        for _ in range(200)
    ]
    return _tables([_record(rng) for _ in range(900)], line_items, rng)


def make_degenerate_tables() -> dict[str, list[dict]]:
    """Build tables with constant or all-null measurements, for which most statistics are undefined."""
    constant_fields = {
        "age": 50,
        "sex": "Male",
        "trestbps": 0,
        "thalch": 141,
        "oldpeak": 0.1,
        "num": 0,
    }
    base_record = dict.fromkeys(HEART.columns) | constant_fields
    records = [{**base_record, "id": index % 9, "chol": "230.7"} for index in range(42)]
    return _tables(records, [(0.1, None, 0.0, 0.3, None, 1, "O")] * 7, random.Random(2))


def write(tables: dict[str, list[dict]], schema_dir: str, output_dir: Path) -> str:
    """Write each table as three Parquet files, using the schema of the matching table in ``schema_dir``."""
    for name, rows in tables.items():
        schema = pq.read_schema(Path(schema_dir) / f"{name}.parquet")
        (output_dir / f"{name}.parquet").mkdir()
        for part in range(3):
            pq.write_table(
                pa.Table.from_pylist(rows[part::3], schema),
                output_dir / f"{name}.parquet" / f"{part}.parquet",
            )
    return str(output_dir)
