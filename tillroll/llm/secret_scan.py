"""Credentials in text, found by their wording and confirmed by their structure.

Three patterns report by wording alone: a value assigned to a password-like
name, an access key id, and a long hexadecimal run. Other candidates count
only when they decode to something that a key or a token must look like:
private keys whose nested lengths fill the decoded bytes exactly, encrypted
keys whose header lines name a cipher, and signed tokens whose header names an
algorithm.
"""

from __future__ import annotations

import base64
import binascii
import json
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Kinds in the order in which spans of one start are listed.
KINDS = ("assign", "access", "hex", "key", "token")

ASSIGNMENT = re.compile(
    r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
    re.ASCII | re.IGNORECASE,
)
SHORTEST_VALUE = 6
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX_RUN = re.compile(r"[0-9a-f]{24,}")

DASHES = "-----"
KEY_START = re.compile(r"-----BEGIN ([A-Z ]{0,20})PRIVATE KEY-----")
# Line ends and slashes as JSON and environment files write them.
ESCAPE = re.compile(r"\\+(?:[nrt]|(?=[/\s]))")
CIPHER_LINE = re.compile(r"DEK-Info:\s*[A-Z0-9-]+,\s*[0-9A-Fa-f]{16,}")
ENCODED = re.compile(r"[A-Za-z0-9+/_-]{40,}={0,2}")
HEX_ENCODED = re.compile(r"[0-9A-Fa-f]{64,}")
SIGNED_TOKEN = re.compile(r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+")

INTEGER, OCTETS, OBJECT, SEQUENCE = 0x02, 0x04, 0x06, 0x30
# Object identifiers of encryption by password start so (PKCS #5 and #12).
BY_PASSWORD = (bytes.fromhex("2a864886f70d0105"), bytes.fromhex("2a864886f70d010c01"))
SHORTEST_ENCRYPTED = 32
OPENSSH_KEY = b"openssh-key-v1\0"


def der_items(data: bytes) -> list[tuple[int, bytes]] | None:
    """The (tag, content) items that fill ``data`` exactly, or None."""
    items, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, length, at = data[at], data[at + 1], at + 2
        if length & 0x80:
            size = length & 0x7F
            if not 1 <= size <= 4 or at + size > len(data):
                return None
            length, at = int.from_bytes(data[at : at + size], "big"), at + size
        if at + length > len(data):
            return None
        items.append((tag, data[at : at + length]))
        at += length
    return items


def is_private_key(data: bytes) -> bool:
    """Whether the bytes are a private key in a common encoding.

    Recognised: OpenSSH keys, and DER sequences of a version followed by the
    nine numbers of an RSA key, the five of a DSA key, the octets of an
    elliptic-curve key, or an algorithm and wrapped key; and a sequence of a
    password-based algorithm and the key encrypted by it.
    """
    if data.startswith(OPENSSH_KEY):
        return True
    if data[:1] != bytes([SEQUENCE]):
        return False
    outer = der_items(data)
    if not outer or len(outer) != 1:
        return False
    parts = der_items(outer[0][1])
    if not parts:
        return False
    tags = [tag for tag, _ in parts]
    if tags == [SEQUENCE, OCTETS]:
        algorithm = der_items(parts[0][1])
        return (
            bool(algorithm)
            and algorithm[0][0] == OBJECT
            and algorithm[0][1].startswith(BY_PASSWORD)
            and len(parts[1][1]) >= SHORTEST_ENCRYPTED
        )
    if tags[0] != INTEGER or len(parts[0][1]) != 1:
        return False
    numbers = all(tag == INTEGER for tag in tags)
    return (
        (numbers and len(tags) in (6, 9))
        or (tags[1:2] == [OCTETS] and len(parts[1][1]) >= 16)
        or (tags[1:3] == [SEQUENCE, OCTETS] and bool(der_items(parts[1][1])))
    )


def decoded(text: str) -> bytes:
    """Base64 of either alphabet, padded or not; empty if it is neither."""
    plain = "".join(text.split()).rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(plain + "=" * (-len(plain) % 4), validate=True)
    except (binascii.Error, ValueError):
        return b""


def armoured_keys(text: str) -> list[tuple[int, int]]:
    """Where keys between their first and last line stand.

    The next dashes after a first line must be those of its last line, so a
    text is read once however many lines are left open.
    """
    found = []
    for first in KEY_START.finditer(text):
        stop = text.find(DASHES, first.end())
        last = f"-----END {first[1]}PRIVATE KEY-----"
        if stop > 0 and text.startswith(last, stop) and is_armoured_key(text[first.end() : stop]):
            found.append((first.start(), stop + len(last)))
    return found


def is_armoured_key(body: str) -> bool:
    """Whether the text between a private key's first and last line is one.

    Line ends may be escaped. Header lines are no part of the key; if they name
    a cipher, the key is encrypted as a whole and has no structure to check.
    """
    lines = ESCAPE.sub("\n", body).splitlines()
    data = decoded("".join(line for line in lines if ":" not in line))
    if any(CIPHER_LINE.search(line) for line in lines):
        return len(data) >= SHORTEST_ENCRYPTED
    return is_private_key(data)


def is_signed_token(text: str) -> bool:
    """Whether the first part decodes to a header that names an algorithm."""
    try:
        header = json.loads(decoded(text.split(".", 1)[0]))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret, by start, then kind.

    Offsets are code points, ends exclusive. Matches of one kind don't
    overlap; a key inside an assigned value is reported as both.
    """
    if not text:
        return []
    found = [
        ("assign", *m.span()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= SHORTEST_VALUE
    ]
    found += [("access", *m.span()) for m in ACCESS_KEY.finditer(text)]
    found += [("hex", *m.span()) for m in HEX_RUN.finditer(text)]
    keys = armoured_keys(text)
    for candidate in ENCODED.finditer(text):
        if is_private_key(decoded(candidate[0])):
            keys.append(candidate.span())
    for candidate in HEX_ENCODED.finditer(text):
        if len(candidate[0]) % 2 == 0 and is_private_key(bytes.fromhex(candidate[0])):
            keys.append(candidate.span())
    end = 0
    for start, stop in sorted(keys, key=lambda span: (span[0], -span[1])):
        if start >= end:
            found.append(("key", start, stop))
            end = stop
    found += [("token", *m.span()) for m in SIGNED_TOKEN.finditer(text) if is_signed_token(m[0])]
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0]), span[2]))


def redact(text: str | None, mark: str = "[secret]") -> str | None:
    """The text with every stretch covered by a secret replaced by ``mark``."""
    parts, at = [], 0
    for _, start, end in find_secrets(text):
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return text if not parts else "".join(parts) + text[at:]


def secret_spans(text: Column) -> Column:
    """Array of (kind, start, end) per text; a null text has none."""

    @F.pandas_udf("array<struct<kind:string,start:long,end:long>>")
    def spans(texts: pd.Series) -> pd.Series:
        return texts.map(
            lambda t: [{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(t)]
        )

    return spans(text)


def redacted(text: Column) -> Column:
    """The texts without their secrets; null stays null."""

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return texts.map(redact)

    return clean(text)
