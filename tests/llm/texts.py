"""Small document tables for the operator tests, odd rows included."""

from __future__ import annotations

import random
import re

SPACE = re.compile(r"[^\x20\x09-\x0D]+")


def words(text: str | None) -> list[str]:
    """Words as every operator takes them: runs without a space or 0x09-0x0D."""
    return SPACE.findall(text or "")


def lower_ascii(text: str) -> str:
    """Lower-case A-Z only."""
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def prose(seed: int, n: int, vocabulary: int = 400) -> str:
    """``n`` made-up words, the same for the same seed."""
    draw = random.Random(seed)
    out = []
    for i in range(n):
        out.append(f"w{draw.randrange(vocabulary):x}o" + draw.choice(["", "", "", ".", ","]))
        out.append("\n" if i % 13 == 12 else " ")
    return "".join(out)


ODD_TEXTS = [
    None, "", " ", "\n\n", "one", "ONE two", "a a a a a a a a", "é à x été", "tab\tand\x0bvertical\x0cfeed\r\nend",
    "same line\nsame line\nother\nsame line\n\n\n", "x" * 5000, "𝒳𝒴 astral 𝒳𝒴 text 𝒳𝒴 astral 𝒳𝒴",
]


def documents(spark, texts, extra: bool = True):
    """A documents table of ``texts``, with extra columns that clash with the operators' own names."""
    rows = [(i, t, None if i % 3 else "en", f"src{i % 4}" if i % 5 else None, None if t is None else len(t), "own", -1)
            for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, "
                                     "score string, size int")
    return df if extra else df.drop("score", "size")
