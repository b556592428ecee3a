"""Helpers for building small test corpora. All texts are synthetic."""

import random

from tilth.operators.bounded import create_local_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "it's  42,  isn't\u00a0it?\n\n\n  I'LL  see\x1c\x85 ",
    "ÉCOLE İstanbul ΟΔΟΣ straße e\u0301 \u0301x ǅ ½ µ",
    "数据管道の設計 한국어 ไทย",
    "🌾👩\u200d🌾 \x00 \ufeff � ▁ <unk> <s>",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|>",
    "x" * 20_000,
    "same " * 5_000,
]


def random_text(num_words, seed=0, letters="abcdefghiklmnoprstu"):
    """Generate ``num_words`` space-separated random words from the given letters."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def make_documents_df(spark, texts, ids=None, langs=None):
    ids, langs = ids or range(len(texts)), langs or ["en"] * len(texts)
    rows = [
        (doc_id, text, lang, "web", text and len(text) or None)
        for doc_id, text, lang in zip(ids, texts, langs)
    ]
    return create_local_df(spark, rows, DOCUMENTS_SCHEMA).coalesce(2)


def with_extra_columns(df, *names):
    """Add constant columns to test for name collisions with an operator's own columns."""
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in names))


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df):
    return any(
        marker in get_executed_plan(df) for marker in ("Python", "Pandas", "Arrow")
    )
