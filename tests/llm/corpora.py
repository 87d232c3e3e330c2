"""Small test corpora. All words and texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from blotter.sources.tables import create_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

SYLLABLES = {
    "north": ("sk", "ald", "orn", "vik", "thr", "und", "gr", "ø"),
    "south": ("la", "mi", "ño", "ra", "que", "bo", "sé", "ti"),
    "east": ("ка", "ро", "ми", "ст", "ов", "ль", "зу", "не"),
}

# Names that collide with the operators' output and intermediate columns.
CLASHING_COLUMNS = (
    *(
        "id",
        "row",
        "size",
        "count",
        "score",
        "kept",
        "digest",
        "content",
        "bucket",
        "rank_no",
        "_salt",
        "label",
    ),
    *(
        "REJECTED",
        "findings",
        "origin",
        "token_ids",
        "n_tokens",
        "bytes",
        "doc",
        "word",
        "copies",
        "a.b",
    ),
)


def words(rng: random.Random, n: int, language: str = "north") -> list[str]:
    """Generate `n` random words of one to four syllables."""
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4))) for _ in range(n)
    ]


def random_text(rng: random.Random, n_words: int, language: str = "north") -> str:
    """Generate a text of `n_words` random words."""
    return " ".join(words(rng, n_words, language))


def replace_random_words(rng: random.Random, text: str, n_changes: int) -> str:
    """Return `text` with `n_changes` randomly chosen words replaced."""
    tokens = text.split()
    for index in rng.sample(range(len(tokens)), n_changes):
        tokens[index] = words(rng, 1)[0] + "x"
    return " ".join(tokens)


def make_edge_case_texts(first_id: int) -> list[tuple[int | None, str | None]]:
    """Build (ID, text) rows with null, empty, blank, short, Unicode and very long texts, a duplicate and null IDs."""
    rng = random.Random(1)
    dup_text = random_text(rng, 40)
    null_id_text = random_text(rng, 40)
    texts = [
        None,
        None,
        "",
        " \t\n",
        "12 !?",
        "a",
        "a",
        "😀 é \x00𝒳 İ",
        "ab" * 3_000,
        random_text(rng, 30_000),
        dup_text,
    ]
    return [
        *enumerate(texts, first_id),
        (first_id + len(texts) - 1, dup_text),
        (None, null_id_text),
        (None, None),
    ]


def create_test_df(
    spark: SparkSession, rows: list[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a multi-partition DataFrame from null-padded rows, with extra columns to expose name collisions."""
    n_columns = schema.count(",") + 1
    padded_df = create_dataframe(
        spark, [(*row, *[None] * (n_columns - len(row))) for row in rows], schema
    )
    extra_columns = {
        name: lit("other") for name in CLASHING_COLUMNS if name not in padded_df.columns
    }
    return padded_df.repartition(3).withColumns(extra_columns)


def expected_duplicate_clusters(
    ids: list[int | None], edges: set[tuple[int, int]]
) -> list[tuple]:
    """Compute a near-duplicate operator's expected output from the connected components of `ids` and `edges`."""
    neighbours = {node: set() for node in ids}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    component = {}
    for root in sorted(node for node in neighbours if node is not None):
        frontier = {root} - component.keys()
        while frontier:
            component |= dict.fromkeys(frontier, root)
            frontier = set().union(*map(neighbours.get, frontier)) - component.keys()
    return [
        (node, len(neighbours[node]), component.get(node), component.get(node) == node)
        for node in ids
    ]
