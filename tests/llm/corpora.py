"""Small synthetic corpora for the tests."""

from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from milepost.sources.tables import create_local_df, table_path

# Names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "id",
    "tag",
    "_work",
    "node",
    "start",
    "block",
    "position",
    "label",
    "count",
    "document",
    "a.b",
]


def generate_text(n_words: int, seed: int, alphabet: str = "abcdefgé") -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(n_words)
    )


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    words = text.split(" ")
    for index in Random(seed).sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def documents(spark: SparkSession, rows: dict | list[tuple]) -> DataFrame:
    """Create a DataFrame from ids and texts, with passthrough columns that operators must preserve."""
    docs_df = create_local_df(
        spark,
        rows.items() if isinstance(rows, dict) else rows,
        "doc_id long, text string",
    )
    return docs_df.selectExpr(
        "*", *(f"'own' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def check_and_collect(df: DataFrame) -> list:
    """Collect the rows, asserting unique column names and unchanged passthrough columns from ``documents``."""
    rows = df.collect()
    assert len(set(df.columns)) == len(df.columns)
    assert all(row[name] == "own" for row in rows for name in CONFLICTING_COLUMNS)
    return rows


def edge_case_texts() -> dict[int, str | None]:
    """Return null, empty, repetitive, very long, duplicate and overlapping texts, keyed by document id."""
    passage = generate_text(70, seed=1)
    long_text = generate_text(45_000, seed=2)
    texts = [
        None,
        "",
        " \t\r\n\v\f",
        "one",
        "ONE",
        "a" * 3000,
        "ab " * 900,
        "\x00\x00 \U0001f6a7 x y",
    ]
    texts += [
        passage,
        passage,
        passage.replace(" ", "\n\t"),
        long_text,
        f"{long_text[:9000]} {passage} {long_text[-500:]}",
    ]
    texts += [
        f"{generate_text(seed, seed)} {passage[: 60 * seed]} {generate_text(30, -seed - 99)}"
        for seed in range(3, 12)
    ]
    return dict(enumerate(texts, -3))


def read_stored_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(table_path(data_dir, table), columns=list(columns))
            .to_pydict()
            .values()
        )
    )
