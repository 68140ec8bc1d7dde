"""Small test corpora. All texts are synthetic, including the corrupt and toxic ones."""

import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_SYLLABLES = "ba de ki lo mu ra se ti vo zu an er é ün ña".split()

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "score",
    "label",
    "ids",
    "row",
    "word",
    "fingerprint",
    "identity",
    "first",
    "_salt",
    "length",
    "sequence_id",
    "payload",
    "digest",
    "leaf",
    "Start",
    "a.b",
)


def prose(seed: int, words: int) -> str:
    """Generate sentences of random synthetic words, a few sentences per line."""
    rng = random.Random(seed)

    def make_word() -> str:
        return "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 2, 2, 3, 4])))

    sentences = [
        " ".join(make_word() for _ in range(min(9, words - start))).capitalize()
        for start in range(0, words, 9)
    ]
    return "".join(
        sentence + rng.choice([". ", ". ", ".\n"]) for sentence in sentences
    ).strip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two Words",
    "It's 12,345.6 -- we'll  see\n\n\tthere's   MORE!!  ",
    "ÉCOLE Straße İ cafe\u0301 \u00a0 x\u2003 \u3000y \x1c\x1d \x85 z",
    "漢字かな交じり文 😀👩\u200d👩\u200d👧 \x00 nul",
    "<|endoftext|> and <|startoftext|>",
    "a" * 3000,
    "same words " * 40,
    prose(1, 80),
    prose(1, 80),
    prose(2, 30_000),
]
# The texts above, plus null and extreme ids, duplicate rows, and one id with two different texts.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, "no id at all"),
    (None, None),
    (-(2**63), "the lowest id"),
    (2**63 - 1, "the highest id"),
    *[(50, "a repeated row")] * 3,
    (51, "one id with this text"),
    (51, "and with quite another"),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("unrelated") for name in CONFLICTING_COLUMNS})


def documents(spark: SparkSession, rows) -> DataFrame:
    """Build a DataFrame of ``(doc_id, text)`` rows, coalesced to three partitions, with conflicting columns added."""
    ids, texts = zip(*rows) if (rows := list(rows)) else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return with_conflicting_columns(spark.createDataFrame(table).coalesce(3))


def labels(spark: SparkSession, rows) -> DataFrame:
    schema = pa.schema({"doc_id": pa.int64(), "label": pa.int32()})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def unpack_ids(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


def sort_rows(rows) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
