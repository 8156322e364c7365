"""Small test corpora. All texts, ids and labels are synthetic."""

import random
import re

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "key count score spans digest start end node bucket kept n_tokens ids words rules document counts".split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, num_words):
    """Generate a deterministic sequence of random words that is unique to the seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("bdfgklmnprst", k=2)) + rng.choice("aeiou")
        for _ in range(num_words)
    )


def apply_random_edits(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (9004, "one"),
    (9005, "Ünï cødé 𝒳 \x00 İ end"),
    (9006, generate_text("twice", 60)),
    (9006, generate_text("twice", 60)),
    (9007, generate_text("first under one id", 60)),
    (9007, generate_text("second under one id", 60)),
    (None, generate_text("no id", 60)),
    (None, None),
    (-(2**62), "y" * 100_000),
    (2**62, generate_text("very long", 60_000)),
]


def create_documents_df(spark, rows, schema=DOCUMENTS_SCHEMA):
    """Create a multi-partition DataFrame with extra columns whose names collide with internal ones."""
    return spark.createDataFrame(rows, schema).selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )
