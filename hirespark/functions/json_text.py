"""Replace single values inside JSON text and leave every other character as it is."""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import functions as F

# Texts and the signs that open, part and close objects and lists; numbers and constants are passed over.
_TOKEN = re.compile(r'"(?:[^"\\]|\\.)*+"|[{}\[\],]')


def with_text_at(document: str, places: set[tuple], text: str) -> str:
    """``document`` with ``text`` for each text value at one of ``places``, paths of keys and list positions."""
    written, out, done, path = json.dumps(text, ensure_ascii=False), [], 0, []
    for token in _TOKEN.finditer(document):
        sign = token[0]
        if sign == "{":
            path.append(None)     # the next text is a key
        elif sign == "[":
            path.append(0)
        elif sign in "}]":
            path.pop()
        elif sign == ",":
            path[-1] = path[-1] + 1 if isinstance(path[-1], int) else None
        elif path and path[-1] is None:
            path[-1] = json.loads(sign)
        elif tuple(path) in places:
            out += [document[done: token.start()], written]
            done = token.end()
    return "".join([*out, document[done:]])


def replace_in_rows(key: str, text: str):
    """A column function of (document, positions): ``key`` of these entries of the list ``rows`` becomes ``text``."""

    @F.pandas_udf("string")
    def replaced(documents: pd.Series, positions: pd.Series) -> pd.Series:
        return pd.Series([None if d is None else with_text_at(d, {("rows", int(i), key) for i in at}, text)
                          for d, at in zip(documents, positions)], dtype=object)

    return replaced


def replace_field(key: str, text: str):
    """A column function of a document: its ``key`` becomes ``text``."""

    @F.pandas_udf("string")
    def replaced(documents: pd.Series) -> pd.Series:
        return documents.map(lambda d: None if d is None else with_text_at(d, {(key,)}, text))

    return replaced
