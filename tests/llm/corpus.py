"""Small synthetic corpora with edge cases, and reference word tokenizers."""

import re
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
LABEL_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)
BENCHMARK_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})

_SYLLABLES = "ba ce di fo gu la me ni po ru sa te vi zo ré ña".split()


def generate_text(rng, n_words):
    """Generate sentences of synthetic words, with a line break after about every third sentence."""
    parts = []
    for position in range(1, n_words + 1):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        is_sentence_end = position % 12 == 0 or position == n_words
        parts.append(word.capitalize() if position % 12 == 1 else word)
        parts.append(rng.choice([". ", ". ", ".\n"]) if is_sentence_end else " ")
    return "".join(parts).strip()


LONG_TEXT = generate_text(Random(0), 220_000)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "Two WORDS",
    "ÉCOLE école Straße \x1c\x00 😀😀 İi ſ K",
    "a\r\na\r\n\n\na\r\n a\r",
    "same same same same",
    "same same same same",
    "x" * 70_000,
    LONG_TEXT,
]


def lowercase_ascii(text):
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def whitespace_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def alphanumeric_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def documents(spark, texts):
    """Create a DataFrame of the texts with sequential IDs from 0, in at most three partitions."""
    table = pa.table(
        {"doc_id": range(len(texts)), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table, "doc_id bigint, text string").coalesce(3)


def collect_ordered_column(df, column):
    """Collect one column ordered by `doc_id`, with structs converted to dictionaries."""
    return df.select("doc_id", column).toArrow().sort_by("doc_id").column(1).to_pylist()


def save_corpus(folder, docs=(), labels=(), benchmark=()):
    """Write dictionaries to the three Parquet input tables in `folder`; missing keys become null."""
    for name, rows, schema in [
        ("documents", docs, DOCUMENT_SCHEMA),
        ("labels", labels, LABEL_SCHEMA),
        ("benchmark", benchmark, BENCHMARK_SCHEMA),
    ]:
        pq.write_table(
            pa.Table.from_pylist(list(rows), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def get_explain_output(df, capsys):
    df.explain()
    return capsys.readouterr().out
