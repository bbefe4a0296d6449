"""Small synthetic corpora and shared test helpers."""

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = {
    "en": "th er ing ou wh ly sh ea nd st".split(),
    "de": "sch ung keit ä ü ver ß pf tz ein".split(),
    "fr": "eau é è oi aux ment que ç ier elle".split(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row word bits filled count twin sort_id fingerprint root kept keep_id rank rate copy draw score verdict judgement "
    "scan matches ids phase spans host template tokens held_out weight size n_words"
).split()


def prose(seed: int, num_words: int = 120, lang: str = "en") -> str:
    """Generate deterministic text from synthetic words, with a few sentences per line."""
    rng, parts = random.Random(f"{lang}{seed}"), []
    for _ in range(num_words):
        parts.append("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))))
        parts.append(rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 3, 1])[0])
    return "".join(parts[:-1]) + "."


def edge_case_rows() -> list[tuple]:
    """Return typical documents plus nulls, blanks, duplicate rows and IDs, non-Latin scripts and very long texts."""
    rows = [
        (doc_id, prose(doc_id, lang=lang), lang, f"s{doc_id % 3}")
        for doc_id, lang in enumerate([*SYLLABLES] * 5)
    ]
    rows += [
        (20, None, "en", "s0"),
        (21, "", None, "s1"),
        (22, " \t\n\x0b\x0c\r ", "de", None),
        (23, "One", "en", "s0"),
        (24, "  TWO wörter Ä \n", "de", "s0"),
        (25, "漢字の文章。😀 \x00 \x1c \u0085   <|endoftext|> 12 34", None, None),
        (26, prose(1, lang="de"), "de", "s2"),
        (27, prose(27), "en", "s2"),
        (27, prose(27), "en", "s2"),
        (27, prose(28), "en", "s1"),
        (None, prose(0), "en", "s0"),
        (None, prose(29), "en", "s0"),
        (None, None, None, None),
        (-5, prose(3), "en", "s0"),
        (2**62, prose(30, 40_000), "en", "s1"),
        (31, "again and " * 9_000 + "x" * 70_000, "en", "s1"),
    ]
    return [(*row, row[1] and len(row[1]) or None) for row in rows]


def documents(spark, rows, partitions: int = 3) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text, ...) tuples, filling missing columns with nulls."""
    padded_rows = [(*row, *[None] * (5 - len(row))) for row in rows]
    return spark.createDataFrame(padded_rows, DOCUMENT_SCHEMA).coalesce(partitions)


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {name: F.lit(name) for name in [*CONFLICTING_COLUMNS, "a.b c"]}
    )


def sorted_rows(rows) -> list[tuple]:
    """Return rows as tuples, sorted by repr for null-safe ordering."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def plan_of(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()
