"""Synthetic test documents generated from the syllables of artificial languages."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tests.helpers import create_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
SYLLABLES = {
    "ka": "ka ri mo te lu na shi po".split(),
    "zu": "zür ach ben dorf ung ist keit wal".split(),
    "py": "пра во ли ска ну де ми жо".split(),
}


def make_prose(seed, num_words: int = 80, lang: str = "ka") -> str:
    """Generate a single line of sentences, deterministic for the given arguments."""
    rng = random.Random(f"{seed} {lang}")
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words).capitalize()


def make_lines(seed, num_lines: int) -> list[str]:
    return [make_prose(f"{seed} {i}", 8) for i in range(num_lines)]


def make_documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` rows."""
    padded_rows = ((*row, *("ka", "web")[len(row) - 2 :]) for row in rows)
    return create_df(
        spark, DOCUMENTS_SCHEMA, [(*row, len(row[1] or "")) for row in padded_rows]
    ).coalesce(3)


def make_edge_case_documents() -> list[tuple]:
    """Cover nulls in every column, empty and very long texts, and duplicate ids, texts and rows."""
    duplicate_row = (9003, "\n".join(make_lines("twice", 9)), "ka", "web")
    return [
        (9000, None, None, None),
        (9001, "", "ka", ""),
        (9002, " \t\r\n\x0b\x0c\n", "zu", "web"),
        duplicate_row,
        duplicate_row,
        (9003, make_prose("same id"), "ka", "news"),
        (None, make_prose("no id"), "ka", None),
        (None, make_prose("no id either", lang="zu"), None, "web"),
        (None, None, "ka", "web"),
        (-7, "Éa Ab c 😀 \x00 ▁ <s> İß 12", "py", "żółć"),
        (2**62, "\n".join(make_lines("long", 3000)), "ka", "books"),
    ]


def component_min_ids(ids: Sequence, edges: Iterable[tuple[int, int]]) -> list:
    """Return the smallest id in each node's connected component; edges index into ``ids``."""
    components = [{node} for node in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            for node in components[dst]:
                components[node] = components[src]
    return [
        min({ids[node] for node in component} - {None}, default=None)
        for component in components
    ]


def run_table_sql(statement: str, input_dir: str | Path, table: str) -> list[dict]:
    """Run a SQL statement against one table in DuckDB and return the rows."""
    path = Path(input_dir) / f"{table}.parquet"
    with duckdb.connect() as connection:
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).to_view(table)
        result = connection.sql(statement)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]
