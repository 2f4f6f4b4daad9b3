"""Small tables of synthetic text, with edge cases that every operator must handle."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql.functions import lit

from tallyfit.sources.tables import literal_table

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row tag key keeper kept keep_id group group_size component_id block part spans score guess"
    " lang_pred chunk offset length n draw stratum place shard secrets item_id containment"
    " host rule page entry"
).split() + ["odd.name"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "ONE",
    "12 34 !!",
    "naïve\u00a0café 日本語のテキスト 🙂\u2003x",
    "nul\0inside and\0 after",
    "x" * 70_000,
    "again " * 3000,
]
# Two words that have the same 64-bit hash.
COLLIDING_WORDS = ("aaaaaaaabbbbbbbb", "tzzkzijcyw70pwv1")
_ASCII_LOWERCASE_MAP = str.maketrans(ascii_uppercase, ascii_lowercase)


def to_ascii_lowercase(text):
    return (text or "").translate(_ASCII_LOWERCASE_MAP)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(seed, count):
    """Generate ``count`` random words; duplicates are rare."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghéß", k=rng.randint(3, 11))) for _ in range(count)
    ]


def apply_random_edits(words, seed, num_edits):
    rng = random.Random(seed)
    edited_words = list(words)
    for word in generate_words(f"edit {seed}", num_edits):
        edited_words[rng.randrange(len(edited_words))] = word
    return edited_words


def generate_templated_pages(count, fields=20, values_per_field=4):
    """Generate pages from one template in which every tenth word takes one of a few values."""
    rng = random.Random(count)
    template = generate_words("form", 10 * fields)
    return [
        " ".join(
            f"{w}{rng.randrange(values_per_field)}" if n % 10 == 5 else w
            for n, w in enumerate(template)
        )
        for _ in range(count)
    ]


def documents(spark, rows, num_partitions=3):
    """Build a DataFrame from (id, text) pairs, with extra columns to test name collisions."""
    df = literal_table(spark, rows, "doc_id bigint, text string")
    return add_conflicting_columns(df).repartition(num_partitions)


def add_conflicting_columns(df):
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))
