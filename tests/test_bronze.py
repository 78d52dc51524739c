"""Tests for reading CSV files from the landing folder and loading them into Bronze."""

import os
import random

import pytest

from tests.builders import make_csv_text, collect_sorted_rows
from wardflow.columns import RESCUED_DATA
from wardflow.operators.merge import delete_from
from wardflow.sources.landing import LandingFolder


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


def write_landing_file(folder, name: str, content: str, hour: int = 0) -> None:
    (folder / name).write_bytes(content.encode())
    os.utime(folder / name, (0, 1_700_000_000 + 3600 * hour))


@pytest.mark.parametrize(
    "widths", [(48, 256), (2, 3, 104)], ids=["usual widths", "widened twice"]
)
def test_csv_records_round_trip_exactly(spark, configure, folder, widths):
    configure("spark.sql.files.maxPartitionBytes", 2000)
    rng = random.Random(4)
    fragments = [
        *'a ,"\n\r\t\\#é\x00\uffff\N{GRINNING FACE}',
        '""',
        "\r\n",
        "\n\n",
        "NULL",
    ]
    records = [
        [str(i), *("".join(rng.choices(fragments, k=rng.randrange(5))) for _ in "xy")]
        for i in range(6000)
    ]
    records[7][1] = "long, " * 50_000
    write_landing_file(
        folder, "unix.csv", make_csv_text([["N", "X", "Y"], *records[:3000]])
    )
    reordered = [["y", "x", "n"], *(record[::-1] for record in records[3000:5900])]
    write_landing_file(
        folder, "windows.csv", "\ufeff\r\n" + make_csv_text(reordered, "\r\n") + "\r\n"
    )
    extra_cols = [f"extra {i}" for i in range(100)]
    write_landing_file(
        folder,
        "wide.csv",
        make_csv_text([extra_cols + row for row in [["N", "X", "Y"], *records[5900:]]]),
    )

    landing = LandingFolder(spark, str(folder), widths=widths)
    files = landing.open(landing.listing())
    actual_df = files.read(
        files.files, {"n": "n", "x": "x", "y": "y"}, RESCUED_DATA, carry=["file_name"]
    )
    assert collect_sorted_rows(actual_df, "n", "x", "y") == sorted(
        tuple(field or None for field in record) for record in records
    )
