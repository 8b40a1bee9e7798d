"""Made-up documents for the tests, including rows that often break text code."""

import random

SCHEMA = "doc_id long, text string, lang string, bands string, id string"


def rows(texts: dict) -> list[tuple]:
    """Rows with extra columns whose names operators also use inside."""
    return [(key, text, "en", "x", "y") for key, text in texts.items()]


def copies(seed: int = 7) -> dict:
    """Random texts, exact copies, near copies at many distances, and odd texts."""
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    texts = {}
    for base in range(12):
        source = draw.choices(words, k=draw.choice([3, 8, 30, 90, 300]))
        for copy in range(8):
            changed = list(source)
            for _ in range(draw.choice([0, 0, 1, 1, 2, 3, 6])):
                changed[draw.randrange(len(changed))] = draw.choice(words)
            texts[100 * base + copy] = draw.choice([" ", "\n"]).join(changed)
    texts.update({5000: None, 5001: "", 5002: " \t\n", 5003: "One", 5004: "one", 5005: "one two", 5006: "É one",
                  5007: "é one", 5008: "x " * 20000, 5009: "x " * 30000, 5010: "a\x00b c d e f \U0001f600"})
    return texts
