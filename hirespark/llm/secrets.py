"""Secret scan: fixed credential formats, and sensitive strings that nothing nearby explains.

Three formats are always reported: assignments to password-like names, access
keys and long hexadecimal strings.  The scan then looks at every other long
token beside a sensitive word and measures how many bytes it adds to a
zstandard stream whose dictionary holds common identifiers and the code around
it.  Names, paths and repeated identifiers cost few bytes; a random key costs
about as much as any random text of its alphabet and length, and is reported as
``novel``.  A key that runs over several lines is followed to its end.

Null and empty texts hold no secrets.  Offsets are in code points.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

KINDS = ("assign", "access", "hex", "novel")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")

#: Tokens that the novelty measure looks at, and the words that make a place sensitive.
#: An equals sign ends a name; only at the end of a token is it padding.
TOKEN = re.compile(r"[A-Za-z0-9+/_-]{20,}(?:={1,2}(?![A-Za-z0-9+/_=-]))?")
SENSITIVE = re.compile(r"auth|bearer|credential|private|passphrase|passw|pwd|secret|token|key|session|signature",
                       re.IGNORECASE | re.ASCII)
#: What stands between two lines of a key, as line breaks or written as \\n, and a short last line.
BREAK = re.compile(r"(?:\s*\n\s*|\\(?:r\\)?)")
LAST_LINE = re.compile(r"(?:\s|\\[rn])+([A-Za-z0-9+/]{1,19}={0,2})(?=(?:\s|\\[rn])*-----END)")
#: Alphabets of keys, smallest first.
ALPHABETS = (string.digits + "abcdef", string.digits + "ABCDEF", string.digits + string.ascii_lowercase,
             string.digits + string.ascii_uppercase, string.digits + string.ascii_letters,
             string.digits + string.ascii_letters + "+/_-=")
#: Identifiers common in code and configuration, which a secret does not resemble.
IDENTIFIERS = b"""
access_key_id account_name application_name authorization background_color button callback certificate_path
client_id client_secret collection_name column_name config_file connection_string container content_type
controller created_at credentials_file database_url default_value description development directory
display_name document_id environment expiration_date external_id file_name function_name handler_class
https://www.example.com/ identifier implementation index_name input_stream instance interface javascript
key_file last_modified library location management max_connections message_type method_name middleware
namespace object_id organization output_stream package_name parameters password_reset permission placeholder
private_key_path production properties public_key reference repository request_token resource_group response
return_value secret_name security_group service_account session_id signature_version stylesheet subscription
template_name timestamp token_endpoint transaction_id updated_at user_name validation variable version
"""
CONTEXT = 400      # characters of surrounding text in the dictionary
NEAR = 48          # characters before a token in which a sensitive word counts
FULL_LINE = 60     # least length of a line of a key that another line follows
MIN_NOVELTY = 0.9  # added bytes, as a share of what random text adds

SCHEMA = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_novel long"


def added_bytes(candidate: str, context: str) -> int:
    """Bytes that ``candidate`` adds to a stream primed with the identifiers and ``context``."""
    primed = zstandard.ZstdCompressionDict(IDENTIFIERS + context.encode("utf-8", "replace"),
                                           dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    packer = zstandard.ZstdCompressor(level=3, dict_data=primed, write_content_size=False, write_dict_id=False)
    return len(packer.compress(candidate.encode())) - len(packer.compress(b""))


@lru_cache(maxsize=4096)
def random_bytes(alphabet: str, length: int) -> float:
    """Bytes that random text of an alphabet adds, at most one for each character; the mean of a few texts."""
    draw = random.Random(length)
    return min(length, sum(added_bytes("".join(draw.choices(alphabet, k=length)), "") for _ in range(5)) / 5)


def is_novel(text: str, start: int, end: int) -> bool:
    """Whether the surroundings of text[start:end] explain it no better than random text."""
    token = text[start:end]
    context = text[max(0, start - CONTEXT): start] + text[end: end + CONTEXT]
    alphabet = next(a for a in ALPHABETS if set(token) <= set(a))
    return added_bytes(token, context) >= MIN_NOVELTY * random_bytes(alphabet, len(token))


def novel_spans(text: str, covered: bytearray) -> Iterator[tuple[int, int]]:
    """Novel tokens in sensitive places outside the covered characters, and all lines of a key that has several."""
    secret_until = None
    for m in TOKEN.finditer(text):
        start, end = m.span()
        follows = secret_until is not None and BREAK.fullmatch(text, secret_until, start)
        secret_until = None
        if any(covered[start:end]):
            if end - start >= FULL_LINE and not HEX.fullmatch(m[0]):
                secret_until = end
            continue
        mixed = any(c.isdigit() for c in m[0]) and any(c.isalpha() for c in m[0])
        if (follows or mixed and SENSITIVE.search(text, max(0, start - NEAR), start)) and is_novel(text, start, end):
            secret_until = end if end - start >= FULL_LINE else None
            yield start, end
            if last := LAST_LINE.match(text, end):
                yield last.span(1)


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """All secrets of a text as (start, end, kind), by start and then by kind as listed in ``KINDS``."""
    found = [(m.start(), m.end(), 0) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), m.end(), 1) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [(m.start(), m.end(), 2) for m in HEX.finditer(text)]
    covered = bytearray(len(text))
    for start, end, _ in found:
        covered[start:end] = b"\1" * (end - start)
    found += [(*span, 3) for span in novel_spans(text, covered)]
    return [(s, e, KINDS[k]) for s, e, k in sorted(found, key=lambda x: (x[0], x[2]))]


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Secrets of every text in ``docs`` (doc_id, text): counts, all spans, and a digest of the fixed formats."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                spans = find_secrets(text.as_py() or "")
                written = [f"{kind}:{start}:{end}" for start, end, kind in spans]
                base = ",".join(s for s in written if not s.startswith("novel"))
                counts = [sum(kind == k for _, _, k in spans) for kind in KINDS]
                rows.append((doc_id, *counts[:3], sha256(base.encode()).hexdigest(), ",".join(written), counts[3]))
            names = [f.split()[0] for f in SCHEMA.split(", ")]
            types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.int64()]
            columns = zip(*rows) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, SCHEMA)


def redact(text: str) -> str:
    """The text with each secret replaced by ``[SECRET]``; overlapping secrets are replaced together."""
    out, at = [], 0
    for start, end, _ in find_secrets(text):
        if start >= at:
            out += [text[at:start], "[SECRET]"]
        at = max(at, end)
    return "".join(out) + text[at:] if out else text


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every column and row kept, and the secrets in ``text`` replaced."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = [t if t is None else redact(t) for t in (x.as_py() for x in batch.column(at))]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(run, docs.schema)
