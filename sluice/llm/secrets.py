"""Secrets in texts, confirmed by the structure of what they decode to."""

from __future__ import annotations

import base64
import hashlib
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.words import slices
from sluice.sources.tables import table_path

#: Kinds of finding; those that begin at one place are listed in this order.
KINDS = ("assign", "access", "hex", "token", "key")

_NAMES = ("password", "passwd", "secret", "token", "api")
_ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
#: Three dotted parts in URL-safe base64; the first begins as encoded JSON does.
_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]+\.([A-Za-z0-9_-]+)\.[A-Za-z0-9_-]*")
#: What stands between two lines of base64: a line break, real or escaped, with quote marks,
#: string joins and indentation around it.
_BREAK = (
    r"""(?>(?:["'][\x20\t]*[,+]?)?[\x20\t]*(?:\\+[rn]|\\?\r?\n)"""
    r"""(?:\\+[rn]|["'\s,]|[+\\](?=\s))*)"""
)
_BREAKS = re.compile(_BREAK)
#: A line of base64 that begins as an ASN.1 sequence or an OpenSSH key does, and a further line.
_FIRST_LINE = re.compile(r"(?=M[A-P]|b3Bl)(?:(?<![A-Za-z0-9+/])|(?<=\\[rnt]))[A-Za-z0-9+/]{30,}={0,2}")
_NEXT_LINE = re.compile(_BREAK + r"([A-Za-z0-9+/]+={0,2})")

_SEQUENCE, _INTEGER, _OCTETS = 0x30, 0x02, 0x04
_OPENSSH = b"openssh-key-v1\0"
#: How the identifiers of password-based encryption begin: PKCS #5 and PKCS #12.
_ENCRYPTION = (bytes.fromhex("06092a864886f70d0105"), bytes.fromhex("060a2a864886f70d010c01"))


def _element(data: bytes, at: int, end: int) -> tuple[int, int, int] | None:
    """Tag, start and end of the ASN.1 element at ``at``, or None if it does not fit before ``end``."""
    if at + 2 > end:
        return None
    tag, size, at = data[at], data[at + 1], at + 2
    if size & 0x80:
        n = size & 0x7F
        if not 0 < n <= 4 or at + n > end:
            return None
        size, at = int.from_bytes(data[at : at + n]), at + n
    return (tag, at, at + size) if at + size <= end else None


def is_asn1_private_key(data: bytes) -> bool:
    """A sequence of a small version number and key parts, or of a cipher and a key, whose lengths fill it exactly."""
    outer = _element(data, 0, len(data))
    if outer is None or outer[0] != _SEQUENCE or outer[2] != len(data):
        return False
    parts, at = [], outer[1]
    while at < outer[2]:
        part = _element(data, at, outer[2])
        if part is None:
            return False
        parts.append(part)
        at = part[2]
    if [tag for tag, _, _ in parts] == [_SEQUENCE, _OCTETS]:
        return data.startswith(_ENCRYPTION, parts[0][1])
    if len(parts) < 2 or parts[0][0] != _INTEGER or data[parts[0][1] : parts[0][2]] not in (b"\0", b"\1"):
        return False
    return parts[1][0] in (_INTEGER, _SEQUENCE, _OCTETS)


def _openssh_size(data: bytes) -> int | None:
    """Where an OpenSSH key ends by its own lengths: the format's name, length-prefixed strings and a key count."""
    if not data.startswith(_OPENSSH):
        return None
    at = len(_OPENSSH)
    for field in range(6):  # cipher, key derivation, its options, the count, the public and the private part
        if at + 4 > len(data):
            return None
        size = int.from_bytes(data[at : at + 4])
        at += 4
        if field == 3:
            if size != 1:
                return None
        else:
            at += size
    return at


def is_openssh_private_key(data: bytes) -> bool:
    """An OpenSSH key whose lengths fill the data exactly."""
    return _openssh_size(data) == len(data)


def _json_part(part: str) -> dict | None:
    try:
        value = json.loads(base64.urlsafe_b64decode(part + "=" * (-len(part) % 4)))
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def _is_signed_token(text: str) -> bool:
    header, payload, _ = text.split(".")
    head = _json_part(header)
    return head is not None and isinstance(head.get("alg"), str) and _json_part(payload) is not None


def _is_key(data: bytes) -> bool:
    return is_asn1_private_key(data) or is_openssh_private_key(data)


def _stated_size(data: bytes) -> int | None:
    """The size that a key states in its first bytes, whether or not all of it is there."""
    if data[0] != _SEQUENCE:
        return _openssh_size(data)
    n = data[1] & 0x7F if data[1] & 0x80 else 0
    return 2 + n + (int.from_bytes(data[2 : 2 + n]) if n else data[1])


def _base64_key_end(text: str) -> int | None:
    """Where the private key ends that begins a run of base64 lines, or None if there is none.

    A key ends with a line; the lines after it may be other text.
    """
    breaks = [m.span() for m in _BREAKS.finditer(text)]
    lines = list(zip([0, *(end for _, end in breaks)], [*(start for start, _ in breaks), len(text)]))
    joined = "".join(text[start:end] for start, end in lines).partition("=")[0]  # padding ends a key
    size = _stated_size(base64.b64decode(joined[: len(joined) // 4 * 4]))
    letters = -(-(size or 0) * 4 // 3)
    if not 0 < letters <= len(joined) or not _is_key(base64.b64decode(joined[:letters] + "=" * (-letters % 4))):
        return None
    before = 0
    for start, end in lines:
        before += len(text[start:end].rstrip("="))
        if before >= letters:
            return end if before == letters else None


def _base64_keys(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of the private keys in base64.

    Every line may begin a key. Of the lines after it only those are read that
    the size stated in the key's first bytes calls for.
    """
    at = 0
    while line := _FIRST_LINE.search(text, at):
        at = end = line.end()
        letters = line[0].rstrip("=")
        data = base64.b64decode(letters[: len(letters) // 4 * 4])
        if data[0] != _SEQUENCE and not data.startswith(_OPENSSH):
            continue
        missing = _stated_size(data) * 4 / 3 - len(letters) if data[0] == _SEQUENCE else float("inf")
        while missing > 0 and (more := _NEXT_LINE.match(text, end)):
            end, missing = more.end(), missing - len(more[1])
        size = _base64_key_end(text[line.start() : end])
        if size is not None:
            at = line.start() + size
            yield line.start(), at


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of every finding in ``text``, in order.

    ``assign``, ``access`` and ``hex`` are found by their form alone: a value
    of 12 or more characters assigned to a telling name, an access key id, and
    16 or more hexadecimal digits. ``token`` is a signed web token whose header
    names an algorithm; ``key`` is a private key, in base64 or hexadecimal,
    whose nested lengths are right. The lines of a key may be indented, quoted
    or written with escaped line breaks.
    """
    found = []
    if ":" in text or "=" in text:
        lower = text.lower()
        if any(name in lower for name in _NAMES):
            found += [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[1]) >= 12]
    if "AKIA" in text:
        found += [(*m.span(), "access") for m in _ACCESS.finditer(text)]
    for m in _HEX.finditer(text):
        found.append((*m.span(), "hex"))
        if len(m[0]) >= 64 and len(m[0]) % 2 == 0 and _is_key(bytes.fromhex(m[0])):
            found.append((*m.span(), "key"))
    if "eyJ" in text:
        found += [(*m.span(), "token") for m in _TOKEN.finditer(text) if _is_signed_token(m[0])]
    found += [(start, end, "key") for start, end in _base64_keys(text)]
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[2]), span[1]))


_SPANS = "id bigint, spans array<struct<start: bigint, end: bigint, kind: string>>"


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))
    for batch in batches:
        for part in slices(batch.column(1)):
            n = len(part.offsets) - 1
            texts = batch.column(1).slice(part.first, n).to_pylist()
            spans = [[dict(zip(("start", "end", "kind"), s)) for s in find_secrets(t or "")] for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(part.first, n), pa.array(spans, kind)], names=["id", "spans"]
            )


def scan_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``<id>`` and ``spans``, an array of start, end and kind.

    Positions count characters, ends are exclusive. Null and empty texts have
    no spans; repeated rows are scanned each, a null id stays null, and other
    columns are ignored.
    """
    texts = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).cast("string").alias("text"))
    return texts.mapInArrow(_scan, _SPANS).withColumnRenamed("id", id_column)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets per row of the documents table, with a digest of those found by form alone."""
    found = scan_secrets(spark.read.parquet(table_path(data_dir, "documents")))
    base = F.filter("spans", lambda span: span.kind.isin(*KINDS[:3]))
    text = lambda spans: F.array_join(
        F.transform(spans, lambda span: F.concat_ws(":", span.kind, span.start.cast("string"), span.end.cast("string"))),
        ",",
    )
    count = lambda kind: F.size(F.filter("spans", lambda span: span.kind == kind)).cast("bigint")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(text(base).cast("binary"), 256).alias("base_sha256"),
        text(F.col("spans")).alias("spans"),
        *(count(kind).alias(f"n_{kind}") for kind in KINDS[3:]),
    )
