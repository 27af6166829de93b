"""Documents for the corpus tests. All words and texts are synthetic."""

import random
import re
from itertools import product

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
VOCABULARY = [
    "".join(parts)
    for parts in product("bdfklmnprst", "aeiou", "gln", ["a", "er", "om"])
]
STOP_WORDS = ["a", "of", "the", "in", "to", "and"]

# Names that the operators use for their own columns, and one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "band columns confirmed content copies count digest draw group held_out ids is_target kept "
    "lang_pred leaks lines lot n_words node noise offset payload predicted rate row score shard "
    "size start target tile turn value weight words a.b"
).split()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed, length=80):
    """Generate synthetic text of ``length`` words, with three sentences per line."""
    rng = random.Random(seed)
    tokens = [
        rng.choice(STOP_WORDS if rng.random() < 0.3 else VOCABULARY)
        for _ in range(length)
    ]
    sentences = [
        " ".join(tokens[i : i + 12]).capitalize() + "." for i in range(0, length, 12)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


def junk(seed, length=80):
    """Generate low-quality text by applying one of four corruptions, selected by the seed."""
    tokens = words(prose(seed, length))
    corrupted_texts = [
        " ".join(word + "#$%&*"[len(word) % 5] * 3 for word in tokens),
        " | ".join(word for word in tokens if len(word) > 3),
        " ".join(word.upper() + "!!" for word in tokens),
        " ".join(word for word in tokens[:8] for _ in range(length // 8)),
    ]
    return corrupted_texts[seed % 4]


def documents(spark, texts, langs=None, sources=None):
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    langs = langs or ["en"] * len(texts)
    sources = sources or ["web"] * len(texts)
    records = zip(
        range(len(texts)), texts, langs, sources, [len(text or "") for text in texts]
    )
    return spark.createDataFrame(list(records), DOCUMENT_SCHEMA)


LONG_TEXT = prose("long", 150_000)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE two\x00 three four five",
    "12 34 $%& <>",
    "Ünï cödé 🌿🌿 İstanbul ΟΔΟΣ 漢字 é ́x",
    "x" * 5000,
    "a b c a b c a b c\n\n \na b\na b\r\na b",
    "it's <|endoftext|> over",
]
# Covers nulls in every column, duplicate rows, IDs and texts, and a very long text.
EDGE_CASE_ROWS = [
    *((doc_id, text, "en", "web", 0) for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
    (None, prose(1), "en", "web", None),
    (None, None, None, None, None),
    *[(20, prose(2), None, None, 1)] * 2,
    (20, prose(3), "de", "books", 1),
    (21, prose(2), "de", "", 1),
    (-5, LONG_TEXT, "en", "books", len(LONG_TEXT)),
]


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'own' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )
