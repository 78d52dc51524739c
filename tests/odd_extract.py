"""Edge-case rows and files for the source feeds. All data is synthetic, and the malformed values are intentional."""

import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import make_discharge_csv
from wardflow.columns import DISCHARGE_COLUMNS
from wardflow.queries.extract import SCHEMAS

_LOAD_TIMES = [
    datetime(2025, 12, 31, 23, 59, 59, 999999),
    datetime(2026, 2, 1),
    datetime(2026, 3, 1),
    datetime(2026, 3, 24, 23, 59, 59, 999999),
    datetime(2026, 3, 25),
    datetime(2026, 3, 31, 12),
]
_TEXTS = [
    None,
    "",
    "  ",
    "Unknown",
    "a",
    "A",
    "a_b",
    "é",
    "\N{GRINNING FACE}",
    "\uffee",
    'say "x",\ny',
    "long " * 900,
]
_CODES = [
    None,
    "42",
    "042",
    " 42 ",
    "+42",
    "42.0",
    "NaN",
    "-1",
    "0",
    "2147483647",
    "2147483648",
    "42\n",
    "٤٢",
]
_AMOUNTS = [
    None,
    "",
    "$1,200.00",
    "1200",
    "(45.00)",
    "-$9.10",
    "-0.00",
    "0",
    "1e5",
    "1-2",
    ".5",
    "5.",
    "-",
    "0.005",
]
_SEVERITY_LABELS = [
    None,
    "Minor",
    "Moderate",
    "Major",
    "Extreme",
    "major",
    "Critical",
    "",
]
_VALUES_BY_COLUMN = {
    "facility_id": [None, "odd", " odd", "", "unnamed", "unlisted"],
    "operating_certificate_number": [None, "7", "07"],
    "age_group": [
        None,
        "",
        "70+",
        " 70+",
        "50-69",
        "a/b=c%20",
        "__HIVE_DEFAULT_PARTITION__",
        "x" * 300,
    ],
    "gender": [None, "F", " f ", "m", "Male", "female", "U", ""],
    "race": [None, "Unknown", "a", "a_b"],
    "ethnicity": [None, "Unknown", "a", "b"],
    "zip_code_3_digits": [None, "100", "OOS", "b"],
    "discharge_year": [
        None,
        "2024",
        " 2024 ",
        "2023",
        "2019",
        "1899",
        "2091",
        "FY21",
        "-5",
        "2147483647",
    ],
    "length_of_stay": [
        None,
        "0",
        "1",
        " 7 ",
        "120 +",
        " 120 + ",
        "120+",
        "121",
        "-3",
        "3.5",
        "2147483647",
    ],
    "type_of_admission": [None, "Emergency", "emergency", "Urgent", "Elective"],
    "patient_disposition": [
        None,
        "Home or Self Care",
        "Expired",
        "Skilled Nursing in a Hospital",
        "expired",
    ],
    "emergency_department_indicator": [None, "Y", "y", "N"],
    "apr_severity_of_illness_description": _SEVERITY_LABELS,
    "apr_risk_of_mortality": _SEVERITY_LABELS,
    "total_charges": _AMOUNTS,
    "total_costs": _AMOUNTS,
    "birth_weight": _CODES,
}
_HOT_COHORT = {
    "facility_id": "odd",
    "age_group": "70+",
    "gender": "F",
    "apr_drg_code": "42",
}

_DISCHARGE_FILES = {
    "zero bytes.csv": "",
    "only a mark.csv": "\ufeff",
    "blank lines.csv": "\n\r\n\n",
    "_header only.csv": "Facility Id,Only In Header\r\n",
    "clash.csv": "Facility Id,facility-id\n1,2\n",
    "two unnamed.csv": "Gender,,\nF,1,2\n",
    "unrelated.csv": "colour,size\nred,1\nblue\n",
    "no key.csv": "Total Charges\n$5.00\n",
    "sub/dir 10%+.csv": '\ufeff\r\n"Facility\nId", GENDER ,Note\r\n\r\nodd,m,"a ""b"",\r\nc"\r\n"",,\r\n \r\nx,f,y,z',
    ".loader names.csv": "Record Id,Source File,,Age Group,Rescued Data\n7,x,unnamed,70+,{}\n7,x,unnamed,70+,{}\n",
    "corrections a.csv": make_discharge_csv(
        {"total_charges": "1"}, {"total_charges": "2"}
    ),
    "corrections b.csv": make_discharge_csv(
        {"total_charges": "4"}, {"total_charges": "8", "zip_code_3_digits": "1"}
    ),
    "odd_0.csv": make_discharge_csv({"total_charges": "16"}),
}


def write_extract(sample_dir: Path, output_dir: Path) -> str:
    """Copy a sample extract and append the edge-case rows."""
    for name, rows in _make_edge_case_rows().items():
        table = pq.read_table(sample_dir / f"{name}.parquet")
        combined = pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)])
        pq.write_table(combined, output_dir / f"{name}.parquet")
    return str(output_dir)


def write_empty_extract(sample_dir: Path, output_dir: Path) -> str:
    for name in SCHEMAS:
        pq.write_table(
            pq.read_schema(sample_dir / f"{name}.parquet").empty_table(),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _make_edge_case_rows() -> dict[str, list[dict]]:
    late_ts = datetime(2026, 5, 1)
    update = {
        "table_name": "odd",
        "layer": "silver",
        "watermark_column": "a",
        "last_updated": late_ts,
        "status": "SUCCESS",
    }
    return {
        "discharges": _generate_discharges(),
        "facilities": [
            _make_audit_fields(-1, 0)
            | {"facility_id": "odd ", "facility_name": "Old name", "city": "Gone"},
            _make_audit_fields(-2, 1)
            | {
                "facility_id": " odd",
                "facility_name": "  ",
                "total_beds": " +12 ",
                "state": "\tNY",
            },
            _make_audit_fields(-3, 1)
            | {"facility_id": "odd", "facility_name": "Lower id"},
            _make_audit_fields(-4, 1)
            | {"facility_id": "unnamed", "total_beds": "1,200"},
            _make_audit_fields(-5, 1)
            | {"facility_id": "  ", "facility_name": "Blank id"},
            _make_audit_fields(-6, 1) | {"facility_name": "No id"},
        ],
        "discharge_files": [
            {"file_name": name, "arrived_at": datetime(2026, 4, 4), "content": content}
            for name, content in _DISCHARGE_FILES.items()
        ],
        "facility_files": [
            {
                "file_name": "a.csv",
                "arrived_at": late_ts,
                "content": "Facility Id\n1\n",
            },
            {
                "file_name": "b.csv",
                "arrived_at": late_ts,
                "content": 'Facility Id,Name,Source File\n odd ,"x\ny",z\n,,\n',
            },
            {
                "file_name": "c.csv",
                "arrived_at": late_ts,
                "content": "City,CITY\n1,2\n",
            },
            {"file_name": "d.csv", "arrived_at": late_ts, "content": ""},
        ],
        "control_updates": [
            update
            | {
                "update_id": -3,
                "total_record_count": 5,
                "watermark_value": late_ts,
                "metadata": [],
            },
            update
            | {
                "update_id": -2,
                "total_record_count": 4,
                "metadata": [{"key": None, "value": "a\nb"}, None],
            },
            update
            | {
                "update_id": -1,
                "watermark_column": "b",
                "watermark_value": _LOAD_TIMES[0],
                "status": "success",
            },
        ],
        "admissions": [
            {
                "record_id": -1,
                "person_id": 1,
                "admission_date": late_ts.date(),
                "discharge_date": late_ts.date(),
            }
        ],
        "person_records": [
            {"record_id": -1, "source_system": "", "updated_at": late_ts}
        ]
        * 2,
        "report_filters": [
            {"filter_id": -1, "facility_names": [None]},
            {
                "filter_id": -2,
                "facility_names": ["", "a", "a", None],
                "discharge_years": [2024, -5, None],
            },
            {"filter_id": -3, "discharge_years": [2147483647], "genders": []},
        ],
    }


def _generate_discharges() -> list[dict]:
    """Generate skewed discharge rows (a third in one cohort) with many single-column corrections and duplicates."""
    rng = random.Random(7)

    def sample_value(column: str) -> str | None:
        return rng.choice(
            _VALUES_BY_COLUMN.get(
                column, _CODES if column.endswith("_code") else _TEXTS
            )
        )

    records = [dict.fromkeys(DISCHARGE_COLUMNS)]
    while len(records) < 900:
        if rng.random() < 0.4:
            corrected_col = rng.choice(
                [
                    "total_charges",
                    "zip_code_3_digits",
                    "race",
                    "ccs_diagnosis_code",
                    "gender",
                ]
            )
            records.append(
                rng.choice(records[-5:]) | {corrected_col: sample_value(corrected_col)}
            )
        else:
            new_record = {column: sample_value(column) for column in DISCHARGE_COLUMNS}
            records.append(
                new_record | _HOT_COHORT if rng.random() < 1 / 3 else new_record
            )
    ids = [
        sign * number
        for number in rng.sample(range(10**6, 2**60), 450)
        for sign in (1, -1)
    ]
    rows = [
        record | _make_audit_fields(row_id, rng.randrange(6))
        for record, row_id in zip(records, ids, strict=True)
    ]
    return rows + rng.choices(rows, k=60)


def _make_audit_fields(record_id: int, batch_index: int) -> dict:
    return {
        "record_id": record_id,
        "bronze_load_timestamp": _LOAD_TIMES[batch_index],
        "source_file": ["odd_0.csv", "", "odd_1.csv"][batch_index % 3],
        "bronze_batch_id": [
            "bronze_batch_20251231_235959",
            "manual",
            "",
            "manual",
            "b4",
            "b5",
        ][batch_index],
    }
