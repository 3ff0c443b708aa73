"""Synthetic test documents and the edge-case rows that every operator must handle."""

import random

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Synthetic languages, each defined by a small set of syllables.
SYLLABLES = {
    "north": "ka ki ko tak tik rok sku skal ulf".split(),
    "south": "la lé lo mia mio nua bel ção ré".split(),
    "east": "ши ча жу ров нин дом ла́ мир".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "x",
    "12345 !!!",
    "tab\tand\x00zero and hard space",
    "ÉCOLE école 漢字 🧿 é ▁mark </s>",
    "twice the same text here",
    "twice the same text here",
]


def generate_text(num_words, seed, lang="north"):
    """Generate deterministic text in one of the synthetic languages."""
    rng = random.Random(f"{lang} {seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=4)) for _ in range(num_words)
    )


def make_documents(spark, texts, ids=None, lang="north", source="web"):
    """Create a documents DataFrame from `texts`, with IDs starting at 0 unless `ids` is given."""
    rows = [
        (doc_id, text, lang, source, None if text is None else len(text))
        for doc_id, text in zip(ids or range(len(texts)), texts, strict=True)
    ]
    return spark.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(2)


def with_conflicting_columns(df, *column_names):
    """Add columns that collide with an operator's internal column names, plus a dotted column name."""
    return df.selectExpr(
        "*", *[f"array('clash') AS `{name}`" for name in column_names], "1 AS `a.b`"
    )


def collect_column(df, column_name, order_by="doc_id"):
    """Collect a column's values into a list, sorted by the `order_by` column."""
    return (
        df.select(order_by, column_name)
        .toArrow()
        .sort_by(order_by)[column_name]
        .to_pylist()
    )


def brute_force_component_ids(ids, is_linked):
    """Return the minimum ID in each item's connected component, testing index pairs with `is_linked`."""
    components = [{index} for index in range(len(ids))]
    for i in range(len(ids)):
        for j in range(i):
            if components[i] is not components[j] and is_linked(i, j):
                merged = components[i] | components[j]
                for index in merged:
                    components[index] = merged
    return [min(ids[index] for index in component) for component in components]
