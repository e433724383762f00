"""Small synthetic corpora for tests."""

import random
import re
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from yieldlab.llm.blocks import SizingSettings
from yieldlab.sources.literals import create_literal_df

# Force many chunks and groups, several batches per group, and multi-hop shuffles between groups.
TINY_SIZING = SizingSettings(chunk_bytes=8000, group_bytes=12_000, fan_out=8)

# Column names that the operators use internally, plus one that needs quoting.
_CONFLICTING_COLUMNS = "row key check group block digest node words tokens count order slice shape _salt a.b"


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema."""
    return create_literal_df(spark, rows, StructType.fromDDL(schema))


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows, with extra columns to expose name conflicts."""
    return with_conflicting_columns(table(spark, rows, "doc_id long, text string"))


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add constant string columns whose names could conflict with an operator's own columns."""
    return df.withColumns(
        {name: lit("extra") for name in (*_CONFLICTING_COLUMNS.split(), *extra_columns)}
    )


def split_words(text: str | None, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace, as a simple reference tokenizer."""
    if lower and text:
        text = text.translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, num_words: int, vocab_size: int = 3000) -> str:
    """Generate text with a long-tailed word distribution, including some non-ASCII words."""
    rng = random.Random(seed)
    ranks = (int(vocab_size ** rng.random()) for _ in range(num_words))
    return " ".join(
        f"{'wéXyz'[rank % 5]}{rank}{'long' * (rank % 7 == 6) * 3}" for rank in ranks
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace randomly chosen words in the text with new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def make_edge_case_corpus() -> list[tuple[int | None, str | None]]:
    """Build a corpus of edge cases.

    Covers exact and near duplicates, a high-frequency passage, periodic and long texts, nulls and
    duplicate rows.
    """
    base = generate_text(1, 150)
    passage = generate_text(2, 30)
    repeated_span = generate_text(3, 40)
    texts = [
        *(
            None,
            "",
            " \t\n",
            "one",
            "ONE",
            "one two",
            "One  two\n",
            "a b \x00 \U0001f600 İ",
        ),
        *(base, base, base.upper(), base.replace(" ", " \n")),
        *(replace_random_words(base, seed, seed % 4 + 1) for seed in range(12)),
        *(
            f"{generate_text(10 + seed, 15)} {passage} {generate_text(60 + seed, seed % 9)}"
            for seed in range(40)
        ),
        *(
            f"{repeated_span} x {repeated_span}",
            "ha " * 400,
            "a" * 700,
            "a" * 99,
            "a" * 100,
            "ha " * 13,
        ),
        *(
            generate_text(4, 6000) + " " + passage,
            "z" * 40 + "1 " + base[:300],
            "z" * 40 + "2",
        ),
    ]
    ids = random.Random(0).sample(range(-20, 500), len(texts))
    duplicate_text = generate_text(5, 50)
    null_id_text = generate_text(6, 50)
    return [
        *zip(ids, texts),
        *(
            (600, duplicate_text),
            (600, duplicate_text),
            (600, "x " + duplicate_text),
            (2**40, duplicate_text),
        ),
        *((None, base), (None, null_id_text), (None, null_id_text), (None, None)),
    ]
