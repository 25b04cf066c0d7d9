"""Helpers for building small test corpora. All texts are synthetic."""

import random

from tests.support import to_tuples

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé qui ro sü ta ve wi xo ñu".split()

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "row id_key text_key node component shard slot score start line dropped ids spans kind size".split()
LONG_DOC_ID = 904


def random_words(count, seed):
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def random_text(num_words, seed):
    return " ".join(random_words(num_words, seed))


def replace_words(text, num_changes, seed):
    """Return ``text`` with ``num_changes`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for i, word in zip(
        rng.sample(range(len(words)), num_changes), random_words(num_changes, -seed - 1)
    ):
        words[i] = word + "z"
    return " ".join(words)


def edge_case_rows():
    """Return rows with null, empty, blank and very long texts, null and duplicate IDs, and an exact duplicate."""
    return [
        (900, None),
        (901, ""),
        (902, " \n\t\n"),
        (903, "漢字 😀\x00 İß  x"),
        (LONG_DOC_ID, random_text(30_000, 904)),
        (None, random_text(30, 905)),
        (None, None),
        (906, random_text(30, 906)),
        (906, random_text(30, 906)),
        (907, random_text(30, 907)),
        (907, random_text(30, 908)),
    ]


def documents(spark, rows, partitions=3):
    """Build a DataFrame from (ID, text) pairs, with extra columns that collide with the operators' internal names."""
    docs = spark.createDataFrame(list(rows), "doc_id BIGINT, text STRING").coalesce(
        partitions
    )
    extra_cols = [
        f"'extra' AS `{name}`" for name in [*CONFLICTING_COLUMN_NAMES, "dotted.name"]
    ]
    return docs.selectExpr(
        "*", "string(NULL) AS lang", "map(1, 2) AS tags", *extra_cols
    ).checkpoint()


def collect_id_text_pairs(docs):
    """Return the (ID, text) pairs of a DataFrame or list in a deterministic order."""
    return sorted(
        docs if isinstance(docs, list) else to_tuples(docs.select("doc_id", "text")),
        key=repr,
    )


def jaccard(left, right):
    return len(left & right) / len(left | right)


def component_roots(num_nodes, edges):
    """Return the smallest node in each node's connected component, using union-find."""
    parent = list(range(num_nodes))

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return [find_root(node) for node in range(num_nodes)]


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
