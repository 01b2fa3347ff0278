"""Small tables that the tests of text and vector operators build."""

from __future__ import annotations

import random

LAYOUT = "doc_id long, text string, lang string, source string, n_chars long, rate double, post long"


def prose(seed: int, words: int) -> str:
    """Invented words in random order."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("bdfgklmnprst") + rng.choice("aeiou") for _ in range(rng.randint(1, 4))) for _ in range(words))


def documents(spark, texts, sources=None):
    """Documents with ids from 0, and extra columns whose names the operators use themselves."""
    rows = [(i, t, "en", sources[i] if sources else "a", len(t or ""), 0.5, 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, LAYOUT)


ODD = [None, "", "   \n\t ", "one", "One", "a b c d", "word " * 3000, "x" * 70000, "é 漢字 😀 <|endoftext|> don't", "é 漢字 😀 <|endoftext|> don't"]
