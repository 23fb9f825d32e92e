"""Small test corpora. All texts, addresses and numbers are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duskline.llm.quality import STOP_WORDS

Rows = list[tuple[int | None, str | None]]

# Column names that the operators themselves use.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "variant",
    "items",
    "spans",
    "kept",
    "ids",
    "score",
    "count",
    "place",
    "digest",
    "quality",
)

_SYLLABLES = "ka lo mi ré tu ña sch ver an il os üb".split()


def generate_prose(seed: int, num_words: int) -> str:
    """Generate random prose-like text that varies with the seed."""
    rng = random.Random(seed)
    stop_words = sorted(STOP_WORDS)

    def generate_word() -> str:
        return (
            rng.choice(stop_words)
            if rng.random() < 0.25
            else "".join(rng.choices(_SYLLABLES, k=3))
        )

    return " ".join(generate_word() for _ in range(num_words))


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words with random strings."""
    words, rng = text.split(" "), random.Random(seed)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = "".join(rng.choices("bdfgpqwxz", k=7))
    return " ".join(words)


def make_edge_case_rows() -> Rows:
    """Build a corpus with exact and near duplicates, shared passages, nulls, repeated rows and IDs, and extreme texts."""
    original = generate_prose(1, 150)
    passage = generate_prose(2, 60)
    texts = [
        *(
            None,
            "",
            " \t\n\x0b\x0c\r ",
            "one",
            "ONE",
            "one two",
            "one  two\n",
            "É é \u00a0 \u2003 \x00 \x1c 😀",
        ),
        *(
            original,
            original,
            original.upper(),
            original.replace(" ", "\n "),
            original[:199],
            original[:400],
        ),
        *(replace_random_words(original, seed, seed) for seed in range(1, 25)),
        *(
            f"{generate_prose(seed, 30)} {passage} {generate_prose(-seed, seed)}"
            for seed in range(30, 40)
        ),
        *(
            f"{generate_prose(seed, 40)} {passage[:90]} {generate_prose(seed + 99, 40)}"
            for seed in range(40, 50)
        ),
        *(
            generate_prose(3, 50) * 2,
            "a" * 70_000,
            "ab " * 3000,
            "\n" * 20_001,
            generate_prose(4, 30_000),
            generate_prose(4, 20_000),
        ),
        *(generate_prose(seed, 80) for seed in range(60, 70)),
    ]
    ids = random.Random(0).sample(range(-20, 200), len(texts))
    edge_case_id_rows = [
        (None, original),
        (None, None),
        (2**62, passage),
        (-(2**62), generate_prose(60, 40)),
    ]
    duplicate_rows = [
        (300, generate_prose(5, 4000)),
        (300, generate_prose(5, 4000)),
        (301, None),
        (301, None),
    ]
    return [
        *zip(ids, texts),
        *edge_case_id_rows,
        *duplicate_rows,
        (302, generate_prose(6, 70)),
        (302, generate_prose(7, 70)),
        (303, generate_prose(7, 45)),
    ]


def make_documents_df(
    spark: SparkSession, rows: Rows, num_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame with extra columns whose names collide with the operators' columns."""
    documents_df = spark.createDataFrame(rows, "doc_id long, text string").coalesce(
        num_partitions
    )
    return documents_df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def to_sorted_tuples(rows) -> list[tuple]:
    """Convert a DataFrame or an iterable of rows to tuples in a null-safe sort order."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
