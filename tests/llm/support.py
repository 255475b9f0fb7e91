"""Small test corpora and helpers. All texts are synthetic."""

import random
import re
import string
import unicodedata
from collections import Counter
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstrata.definitions import sql_definition
from marketstrata.session import create_local_df
from tests.support import sample_folder

# Column names that the operators use internally, for testing name collisions.
CLASHING_NAMES = (
    "key row row_id row_key place digest document winner kept count node root bucket score host path quality toxic "
    "length offset item ids tokens held_out word ranges start end labels targets similarity item_id"
).split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé qui ro sü ta ve wi xo yu".split()
_COMMON_WORDS = "the of and a to in is".split()


def lowercase_ascii(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lowercase_ascii(text))


def bare_words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def split_normalized_words(text: str | None) -> list[str]:
    casefolded = (text or "").casefold()
    return "".join(
        char if unicodedata.category(char)[0] in "LMN" else " " for char in casefolded
    ).split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate synthetic words mixed with stop words and punctuation."""
    rng, words = random.Random(seed), []
    for _ in range(num_words):
        is_stop_word = rng.random() < 0.3
        word = (
            rng.choice(_COMMON_WORDS)
            if is_stop_word
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        )
        words.append(word + rng.choice([""] * 12 + [".", ","]))
    return " ".join(words)


def edited(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def edge_case_texts() -> list[str | None]:
    """Return null, empty, whitespace-only, single-word, non-ASCII, repetitive and very long texts."""
    return [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "word",
        "WORD",
        "Ärger İstanbul ẞ 😀 中文 a b c \x00 end",
        "ärger İSTANBUL ẞ 😀 中文 a b c \x00 END",
        "a" * 700,
        "ab cd " * 300,
        generate_text(999, 120_000),
    ]


def corpus(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a partitioned DataFrame from (doc_id, text) rows, adding source, language and name-collision columns."""
    docs_df = create_local_df(
        spark, list(rows), "doc_id long, text string"
    ).repartition(num_partitions)
    extra_columns = {name: F.lit(f"own {name}") for name in (*CLASHING_NAMES, "a.b c")}
    return docs_df.withColumns(
        {"source": F.lit("web"), "lang": F.lit(None).cast("string"), **extra_columns}
    )


def collect_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_by_doc_id(df: DataFrame) -> dict:
    return {row["doc_id"]: row for row in df.toArrow().to_pylist()}


def assert_filtered_docs(
    filtered_df: DataFrame, docs_df: DataFrame, expected: Sequence[tuple]
) -> None:
    """Assert that a filter returned exactly the expected (doc_id, text) rows and preserved their other columns."""
    assert filtered_df.dtypes == docs_df.dtypes
    rows = filtered_df.toArrow().to_pylist()
    assert Counter((row["doc_id"], row["text"]) for row in rows) == Counter(expected)
    assert all(row[name] == f"own {name}" for row in rows for name in CLASHING_NAMES)


def read_sample_rows(table: str, *columns: str) -> list[tuple]:
    return collect_tuples(
        pq.read_table(
            f"{sample_folder('sf0.01')}/{table}.parquet", columns=list(columns)
        )
    )


def run_sample_sql_definition(name: str) -> pa.Table:
    """Run the named SQL definition against the sample documents in DuckDB."""
    with duckdb.connect() as connection:
        connection.read_parquet(
            f"{sample_folder('sf0.01')}/documents.parquet"
        ).create_view("documents")
        return connection.sql(sql_definition(name)).to_arrow_table()
