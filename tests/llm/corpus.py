"""Synthetic test documents and a reference word tokenizer."""

import random
import re

from pyspark.sql import functions as F

from tests.building import make_df

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
COLLIDING_NAMES = """
    shard slot stripe start count score predicted lang_pred guess kept keep_id entry group group_size row_hash words
    lines n_words n_lines parts loss rejection distance block label weight digest prefix piece length ids pool offset
    draw quality rank stays component_id with.dot
""".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "ONE two",
    "  one\ttwo\r\n",
    "É é ß İ ΟΔΟΣ é \x1c\x85",
    "日本語のテキスト 🙂🙂 \x00 ▁x",
    "12 345 !?",
    "It's <|endoftext|> and <|ENDOFTEXT|>, isn't it.\n\n",
    "a a a a a a\na a a a a a",
]

_SYLLABLES = "ka lo mi ren tu sha be dor fin ge ul pra".split()


def generate_text(n_words, seed, syllables=_SYLLABLES):
    """Generate `n_words` random pseudo-words, twelve per line."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(tokens[start : start + 12]) for start in range(0, n_words, 12)
    )


def documents(spark, rows, clashing=False):
    """Create a documents DataFrame from `(doc_id, text)` or `(doc_id, text, lang, source)` rows."""
    df = make_df(
        spark,
        DOCUMENTS,
        [(*(*row, "en", "web")[:4], row[1] and len(row[1]) or None) for row in rows],
    )
    return (
        df.withColumns({name: F.lit("extra") for name in COLLIDING_NAMES})
        if clashing
        else df
    )


def ascii_lower(text):
    """Lowercase only the ASCII letters in `text`, treating null as an empty string."""
    return (text or "").encode().lower().decode()


def words(text):
    """Split `text` into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_physical_plan(df):
    """Return the physical plan of `df` as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
