"""Small synthetic corpora and brute-force reference implementations shared across tests."""

import random
from collections.abc import Callable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelmill.operators.frames import create_local_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "anchor block bucket cell component_id count doc draw group id ids item label n_links node "
    "part payload place pool route row row_key uri"
).split()

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two words, NOT\x1cthree \n",
    "it's I'LL  x  \n\n y 1234 ²½ ٣",
    "Grüße ΟΔΟΣ İ é ́ 日本語 🙂 nul\x00",
    "a <|endoftext|> b<|startoftext|>",
    "x" * 5000,
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate random words of one to four syllables with a skewed frequency distribution."""
    rng = random.Random(seed)
    syllables = "the an re on ti st ing er ou ble ha nd ly es wh ea".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def mutate_text(text: str, seed: int, num_edits: int) -> str:
    """Replace `num_edits` randomly chosen words in the text."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_rows(first_id: int = 1000) -> list[tuple]:
    """Build rows with edge-case and very long texts, a duplicate row and ID, and null IDs."""
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, generate_text(-1, 30_000), generate_text(-2, 40)],
            first_id,
        )
    )
    return [
        *rows,
        rows[-1],
        (rows[-1][0], generate_text(-3, 40)),
        (None, generate_text(-4, 40)),
        (None, None),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names conflict with the operators' internal columns."""
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("clash")))


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a (doc_id, text) DataFrame with extra conflicting columns."""
    return with_conflicting_columns(
        create_local_df(spark, rows, "doc_id long, text string")
    )


def brute_force_components(
    ids: Sequence, is_linked: Callable[[int, int], bool]
) -> list[tuple]:
    """Compare all pairs and return each row's degree and its connected component's minimum ID."""
    degrees = [0] * len(ids)
    components = [{row} for row in range(len(ids))]
    for a, b in combinations(range(len(ids)), 2):
        if is_linked(a, b):
            degrees[a] += 1
            degrees[b] += 1
            if components[a] is not components[b]:
                components[a] |= components[b]
                for row in components[a]:
                    components[row] = components[a]
    min_ids = (
        min({ids[row] for row in component} - {None}, default=None)
        for component in components
    )
    return list(zip(degrees, min_ids))
