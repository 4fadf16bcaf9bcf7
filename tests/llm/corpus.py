"""Small synthetic corpora covering common edge cases."""

import random

from tradetrail.frames import local_frame

# Extra columns whose names collide with the operators' internal or output columns.
CONFLICTING_COLUMNS = "row id block place size key page bucket content score words fingerprint n_words length"
CONFLICTING_COLUMNS = [
    *CONFLICTING_COLUMNS.split(),
    "kept",
    "n_tokens",
    "tie",
    "odd name.`1",
]

LONG_TEXT = " ".join(f"w{i * i % 9973}" for i in range(60_000))

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "two words",
    " two \n words ",
    "TWO Words",
    "two words",
    "Été İstanbul ΟΔΟΣ 日本語 \U0001f600",
    "nul\x00 nul \x00 \x1c\x85 ",
    "12345 !!! ---",
    "x" * 5000,
    "x" * 4999 + "y",
    LONG_TEXT,
]


def random_text(rng, n_words, vocabulary=200):
    return " ".join(f"word{rng.randrange(vocabulary)}" for _ in range(n_words))


def make_edge_case_rows(seed=1):
    """Return (doc_id, text) rows with edge-case values, exact/near duplicates and shared passages."""
    rng = random.Random(seed)
    texts = [random_text(rng, rng.randrange(1, 150)) for _ in range(40)]
    shared_words = random_text(rng, 60).split()
    texts += [
        f"{random_text(rng, 9)}\n{' '.join(shared_words[:n])}  {random_text(rng, 5)}"
        for n in range(3, 60, 5)
    ]
    texts += [" ".join(shared_words[:n]) for n in (12, 13, 14)]
    base_text = random_text(rng, 600, 10_000)
    texts += [f"{base_text} {random_text(rng, 1)}" for _ in range(6)] + [
        "la " * 30,
        "la " * 14,
    ]
    texts += (
        [texts[0]] * 20
        + [texts[1].replace(" ", "\t ")]
        + EDGE_CASE_TEXTS
        + EDGE_CASE_TEXTS[:2]
    )
    ids = rng.sample(range(-50, 5000), len(texts))
    rows = list(zip(ids, texts))
    rows += [rows[2], rows[2], (ids[3], base_text)]
    return [*rows, (None, texts[4]), (None, "alone"), (None, None)]


def documents(spark, rows, partitions=3):
    """Build a DataFrame from (doc_id, text) rows, adding all of `CONFLICTING_COLUMNS`."""
    extra_schema = ", ".join(
        f"`{name.replace('`', '``')}` string" for name in CONFLICTING_COLUMNS
    )
    full_rows = [(*row, *CONFLICTING_COLUMNS) for row in rows]
    return local_frame(
        spark, full_rows, f"doc_id long, text string, {extra_schema}"
    ).coalesce(partitions)


def split(text):
    """Split text into words, using `bytes.split` to match only ASCII whitespace."""
    return [word.decode() for word in (text or "").encode().split()]


def id_rank(doc_id):
    return float("inf") if doc_id is None else doc_id


def connected_components(n_nodes, has_edge):
    """Return each node's connected component in the graph defined by `has_edge(a, b)`."""
    components = [{node} for node in range(n_nodes)]
    for i in range(n_nodes):
        for j in range(i):
            if components[i] is not components[j] and has_edge(i, j):
                merged = components[i] | components[j]
                for node in merged:
                    components[node] = merged
    return components
