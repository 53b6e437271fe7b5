"""Small document tables made up for the tests, with odd rows, and plain helpers."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int, vocabulary: int = 400) -> str:
    pick = random.Random(seed)
    return " ".join(f"w{pick.randrange(vocabulary):x}" for _ in range(words))


def odd_texts() -> list[str | None]:
    """Texts that trip careless code: none, blank, odd white space, beyond ASCII, long."""
    return [None, "", " \t\n", "one", "Ünï x  y", "a\x0bb\x0cc\r\nd", "x" * 5000, prose(1, 30_000), "\U0001f600 ok"]


def documents(spark, texts, extra: bool = False):
    """Rows numbered from 0; three rows repeat, one has no id, and sources include null."""
    rows = [(i, t, "en", None if i % 7 == 6 else f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    rows += rows[:3] + [(None, "no id at all", None, "s0", None)]
    frame = spark.createDataFrame(rows, SCHEMA)
    if extra:
        for name in ("shard", "leak", "size", "draw", "copies", "id", "count", "toxicity", "_key", "_slot", "_copy", "_source", "doc", "key", "slot", "low"):
            frame = frame.selectExpr("*", f"'own' as {name}")
    return frame


def words(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower)
