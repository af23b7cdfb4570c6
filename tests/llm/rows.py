"""Small document tables for the corpus tests. All texts are made up."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, component string, place int"
SPACED = re.compile(r"[^\x20\x09-\x0D]+")


def documents(spark: SparkSession, texts: dict[int, str | None], langs=None, sources=None) -> DataFrame:
    """A documents table with extra columns whose names the operators also use."""
    rows = [(i, t, (langs or {}).get(i), (sources or {}).get(i, "a"), len(t or ""), 0.5, "x", 7) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed: int, words: int) -> str:
    """Repeatable nonsense of common and rare words."""
    draw = random.Random(seed)
    return " ".join(draw.choice(("the", "of", "a")) if draw.random() < 0.4 else f"w{draw.randrange(5000)}" for _ in range(words))


def odd_texts() -> dict[int, str | None]:
    """Nulls, empty and blank texts, repeats, near copies, shared passages and one very long text."""
    base, passage = prose(1, 120), prose(2, 40)
    texts: dict[int, str | None] = {1: None, 2: "", 3: " \t\n ", 4: base, 5: base, 6: base.replace("the", "The"), 7: base + " end"}
    texts |= {8: prose(3, 30) + " " + passage, 9: passage + " " + prose(4, 20), 10: "one", 11: "one", 12: "É ü 字 one", 13: prose(5, 60_000)}
    texts |= {20 + i: " ".join(base.split()[i : i + 110]) for i in range(12)}
    return texts


def lower(text: str | None) -> str:
    """A-Z as a-z, and null as empty."""
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
