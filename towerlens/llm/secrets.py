"""Secrets in texts: pattern matches, and encoded keys and tokens confirmed by their structure.

Three patterns (assignments to password-like names, access key ids, long hex
numbers) report what they match. Base64 and hex runs are only candidates:
they are decoded, and reported if the bytes parse as a private key or the
text as a signed token.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from towerlens.llm.corpus import documents

# Kinds in the order in which spans with the same start are listed.
PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "key", "jwt")
SPANS = "array<struct<kind:string,start:int,end:int>>"

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile("AKIA[A-Z0-9]+")
LONG_HEX = re.compile("(?<![0-9a-f])[0-9a-f]{32,}")
MIN_ASSIGNED, MIN_ACCESS = 8, 16

TOKEN = re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)\.([A-Za-z0-9_-]*)")
# Between the lines of encoded bytes: white space with any indentation, or line ends written as escapes.
BREAK = r"(?:\s|\\+[nrt])"
# Encoded bytes that start like an ASN.1 sequence (30 8x), like "openssh-key-v1" or like "-----BEGIN".
ENCODED = re.compile(r"(?:(?<![A-Za-z0-9+/_-])|(?<=\\[nrt]))(?:M[C-I]|b3BlbnNzaC1rZXktdjE|LS0tLS1CRUdJTi)[A-Za-z0-9+/_-]{30,}")
LINES = re.compile(rf"[A-Za-z0-9+/_-]+(?:{BREAK}+[A-Za-z0-9+/_-]+)*={{0,2}}")
# What may still be followed by encoded bytes where a text was cut.
GAP = re.compile(rf"{BREAK}*\\*")
# A private key says its length and version in its first bytes; nothing else is decoded further.
HEAD_BYTES = 16
# No name and no key in an OpenSSH key is longer; a larger number means that it is none.
MAX_NAME, MAX_FIELD = 1 << 8, 1 << 16
TEXT_BYTES = re.compile(rb"[\t\n\r\x20-\x7e]*")
PEM_END = re.compile(rf"{BREAK}*-----END [A-Z0-9 ]+-----")
HEX_KEY = re.compile("(?<![0-9A-Fa-f])30(?:[0-7][0-9A-Fa-f]|8[1-4])[0-9A-Fa-f]{60,}")
OPENSSH = b"openssh-key-v1\0"


def _element(data: bytes, at: int, end: int) -> tuple[int, int, int] | None:
    """(tag, start, end) of the content of the ASN.1 element at ``at``, if it fits before ``end``."""
    if at + 2 > end:
        return None
    tag, size, at = data[at], data[at + 1], at + 2
    if size >= 0x80:
        n = size & 0x7F
        if not 1 <= n <= 4 or at + n > end:
            return None
        size, at = int.from_bytes(data[at:at + n]), at + n
    return (tag, at, at + size) if at + size <= end else None


def _asn1_claim(head: bytes) -> int:
    """Bytes that a private key with these first bytes has, or 0: a sequence that begins with version 0 or 1."""
    if len(head) < HEAD_BYTES or head[0] != 0x30:
        return 0
    more = head[1] & 0x7F if head[1] >= 0x80 else 0
    if more > 4 or head[2 + more:4 + more] != b"\x02\x01" or head[4 + more] > 1:
        return 0
    return 2 + more + (int.from_bytes(head[2:2 + more]) if more else head[1])


def _asn1_key_size(data: bytes) -> int:
    """Bytes of the private key that ``data`` starts with, or 0: a sequence of a version and what the format needs.

    PKCS#1: nine integers; DSA: six integers; PKCS#8: an algorithm with an object id, then an
    octet string; SEC1: an octet string. All nested lengths must fit.
    """
    outer = _element(data, 0, len(data))
    if outer is None or outer[0] != 0x30:
        return 0
    parts, at = [], outer[1]
    while at < outer[2]:
        part = _element(data, at, outer[2])
        if part is None:
            return 0
        parts.append(part)
        at = part[2]
    tags = [p[0] for p in parts]
    if len(parts) < 2 or tags[0] != 0x02 or parts[0][2] - parts[0][1] != 1 or data[parts[0][1]] > 1:
        return 0
    if tags[1] == 0x30:
        name = _element(data, parts[1][1], parts[1][2])
        fits = tags[2:3] == [0x04] and name is not None and name[0] == 0x06
    else:
        fits = (tags[1] == 0x04 and parts[1][2] - parts[1][1] >= 16
                or (len(tags) == 6 or len(tags) >= 9) and set(tags[:9]) == {0x02})
    return outer[2] if fits else 0


def _openssh_key_size(read: Callable[[int], bytes]) -> int:
    """Bytes of the OpenSSH key that ``read`` returns the first so many bytes of, or 0.

    After the magic string come cipher, key derivation and its options, the
    number of keys, their public parts and the private part, each but the
    number with its length in front.
    """
    at = len(OPENSSH)
    if read(at) != OPENSSH:
        return 0

    def number() -> int:
        data = read(at + 4)
        return int.from_bytes(data[at:]) if len(data) == at + 4 else MAX_FIELD + 1

    for _ in range(3):
        if (size := number()) > MAX_NAME:
            return 0
        at += 4 + size
    keys = number()
    if not 1 <= keys <= 16:
        return 0
    at += 4
    for _ in range(keys + 1):
        if (size := number()) > MAX_FIELD:
            return 0
        at += 4 + size
    return at if len(read(at)) == at else 0


def _decoded(run: str) -> bytes:
    run = re.sub(rf"{BREAK}|=", "", run).replace("-", "+").replace("_", "/")
    run = run[:len(run) - (len(run) % 4 == 1)]
    return base64.b64decode(run + "=" * (-len(run) % 4))


def _encoded_end(text: str, start: int, size: int) -> int:
    """Where the characters from ``start`` on that encode ``size`` bytes end, line breaks and padding included."""
    return re.compile(r"(?:%s*[A-Za-z0-9+/_-]){%d}=*" % (BREAK, -(-size * 4 // 3))).match(text, start).end()


def _reader(text: str, start: int) -> Callable[[int], bytes]:
    """Function for the first so many bytes that are encoded at ``start``, fewer if the encoded lines end before."""
    data, until, ended = b"", 0, False

    def read(size: int) -> bytes:
        nonlocal data, until, ended
        while len(data) < size and not ended:
            # Room for line breaks; where they take more, it is doubled.
            until = max(2 * until, 2 * size + 64)
            run = LINES.match(text, start, start + until)
            data = _decoded(run[0])
            ended = start + until >= len(text) or not GAP.fullmatch(text, run.end(), start + until)
        return data[:size]
    return read


def _pem_size(read: Callable[[int], bytes]) -> int:
    """Bytes up to the end of the last private key in encoded PEM text, however many parts it has, or 0."""
    size = 1 << 12
    while len(text := TEXT_BYTES.match(read(size))[0]) == size:
        size *= 2
    if not text.startswith(b"-----BEGIN"):
        return 0
    text = text.decode("ascii")
    end = max((end for _, end in _encoded_keys(text)), default=0)
    closing = PEM_END.match(text, end) if end else None
    return closing.end() if closing else end


def _encoded_keys(text: str) -> Iterator[tuple[int, int]]:
    """(start, end) of the private keys in base64. Of each candidate, only as much is decoded as its first bytes ask for."""
    at = 0
    while m := ENCODED.search(text, at):
        start, at = m.start(), m.end()
        read = _reader(text, start)
        if m[0][0] == "M":
            claim = _asn1_claim(read(HEAD_BYTES))
            size = _asn1_key_size(read(claim)) if 0 < claim <= len(text) else 0
        else:
            size = _openssh_key_size(read) if m[0][0] == "b" else _pem_size(read)
        if size:
            at = _encoded_end(text, start, size)
            yield start, at


def _is_token_header(part: str) -> bool:
    try:
        header = json.loads(_decoded(part))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret, by start and then in the order of ``KINDS``.

    Positions count code points and the end is exclusive. Spans of different
    kinds may overlap. A null text has none.
    """
    if not text:
        return []
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= MIN_ACCESS]
    found += [("hex", *m.span()) for m in LONG_HEX.finditer(text)]
    if "eyJ" in text:
        found += [("jwt", *m.span()) for m in TOKEN.finditer(text) if _is_token_header(m[1])]
    found += [("key", *span) for span in _encoded_keys(text)]
    for m in HEX_KEY.finditer(text):
        if size := _asn1_key_size(binascii.unhexlify(m[0][:len(m[0]) // 2 * 2])):
            found.append(("key", m.start(), m.start() + 2 * size))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def secret_spans(text: Column) -> Column:
    """The spans that :func:`find_secrets` returns."""
    @F.pandas_udf(SPANS)
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(t)] for t in batch])
    return of(text)


def redact(text: str | None, mask: str = "[secret]") -> str | None:
    """``text`` with every secret replaced by ``mask``; overlapping secrets become one."""
    spans = find_secrets(text)
    if not spans:
        return text
    parts, at = [], 0
    for _, start, end in spans:
        if start >= at:
            parts += [text[at:start], mask]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact_secrets(docs: DataFrame, text_col: str = "text", size_col: str | None = "n_chars") -> DataFrame:
    """``docs`` with every secret in its texts masked, and ``size_col``, if there is one, brought up to date.

    Texts without secrets, empty and null ones stay as they are.
    """
    @F.pandas_udf("string")
    def masked(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([redact(t) for t in batch], dtype=object)

    clean = docs.withColumn(text_col, masked(F.col(text_col)))
    if size_col in docs.columns:
        clean = clean.withColumn(size_col, F.length(text_col).cast(docs.schema[size_col].dataType))
    return clean.select(*docs.columns)


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def run_secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its secrets, counted for the patterns and listed with their places."""
    found = documents(spark, data_dir).select("doc_id", secret_spans(F.col("text")).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("found", lambda s: s["kind"].isin(*PATTERN_KINDS))
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in PATTERN_KINDS],
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
