"""Synthetic documents for the tests."""

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

COLUMNS = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
}
# Column names that collide with the operators' own columns.
CONFLICTING_COLUMNS = "score size count row kept start rejected lang_pred verdict spans chosen pool line_no _range".split()


def words(
    seed: int, count: int, syllables: str = "ba ko mi tu re sa li no de fu"
) -> list[str]:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return [
        "".join(rng.choices(syllable_list, k=rng.randint(2, 4))) for _ in range(count)
    ]


def generate_text(seed: int, count: int, **options: str) -> str:
    return " ".join(words(seed, count, **options))


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Replace ``num_replacements`` randomly chosen words in the text with new ones."""
    rng, tokens = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(tokens)), num_replacements):
        tokens[index] = f"x{seed}y{index}"
    return " ".join(tokens)


LONG_TEXT = "\n".join(generate_text(1000 + line, 200) + "." for line in range(800))
EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "aa", "web"),
    (3, " \t\n\r ", "aa", ""),
    (4, generate_text(1, 80), "aa", "web"),
    (4, generate_text(1, 80), "aa", "web"),
    (5, generate_text(1, 80), None, None),
    (6, "a short one", "aa", "web"),
    (6, "a later text with the same id", "aa", "web"),
    (None, generate_text(2, 60), "aa", "web"),
    (-7, "Ünï çödé 漢字 😀   \x00 end's", "bb", "books"),
    (2**62, LONG_TEXT, "aa", "books"),
    (8, "z" * 3000, "bb", "books"),
]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame from tuples of the leading ``COLUMNS``, and add the ``CONFLICTING_COLUMNS``."""
    table = pa.Table.from_pylist(
        [dict(zip(COLUMNS, row)) for row in rows], pa.schema(COLUMNS)
    )
    docs = spark.createDataFrame(table).withColumns(
        {name: lit("unrelated") for name in CONFLICTING_COLUMNS}
    )
    return docs.repartition(num_partitions)


def texts_by_id(rows: Iterable[tuple]) -> dict[int, str]:
    """Map each non-null ID to its lexicographically greatest text, treating null text as empty."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text, *_ in rows if doc_id is not None)
    )


def read_parquet_rows(data_dir: str, table_name: str = "documents") -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    ]
