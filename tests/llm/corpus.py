"""Small test corpora. All languages and texts are synthetic, and the low-quality text is intentional."""

import random
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TEXT_SCHEMA = "doc_id long, text string"
DOCUMENT_SCHEMA = f"{TEXT_SCHEMA}, lang string, source string, n_chars long"

SYLLABLES = {
    "aa": "ka ki ko ma mi mo na ni ta to".split(),
    "bb": "sch ber ung eit lich ver öst ütz".split(),
    "cc": "eau oux ré que elle ment çon è".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "a",
    "  it's WE'LL 12345 --- end.\r\n",
    "ΣΊΣΥΦΟΣ İstanbul ǅ ẞ",
    "e\u0301 \u0301x \u212b",
    "x<|endoftext|>y <|ENDOFTEXT|> <|startoftext|>",
    "a\u00a0b\u2003c\x1cd\x85e\u200bf\x00g",
    "\N{GRINNING FACE} 中文字 \U00031350 \U00010d4a",
    "12 + 34 = 46 !!!",
    "many different words " * 20_000 + "and the last",
    "ab" * 20_000,
]


def table(spark: SparkSession, schema_ddl: str, rows: Sequence[tuple]) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    ).coalesce(3)


def generate_prose(rng: random.Random, language: str = "aa", words: int = 60) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(words)
    )


def generate_junk_text(rng: random.Random, language: str = "aa") -> str:
    words = generate_prose(rng, language).split()
    return rng.choice(
        [
            "### ".join(words),
            " | ".join(words),
            "!! ".join(words).upper(),
            f"{words[0]} " * 60,
        ]
    )
