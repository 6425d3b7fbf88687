"""Plain-Python statement of how a landing file becomes lines and tokens.

Slow and single-process on purpose: it is the brute-force version the Spark
queries are compared with on small inputs.
"""

from __future__ import annotations

import bz2
import re
import zlib
from collections import Counter

BOM = b"\xef\xbb\xbf"
WS = "[ \t\n\x0b\x0c\r]"


def inflate(path: str, data: bytes) -> bytes:
    def members(buf: bytes, wbits: int) -> bytes:
        out = b""
        while buf:
            d = zlib.decompressobj(wbits)
            out += d.decompress(buf) + d.flush()
            buf = d.unused_data
        return out

    if path.endswith(".gz"):
        return members(data, 16 + zlib.MAX_WBITS)
    if path.endswith(".bz2"):
        return bz2.decompress(data)
    if path.endswith(".deflate"):
        return members(data, zlib.MAX_WBITS)
    return data


def text_of(raw: bytes) -> str:
    if raw.startswith(BOM):
        raw = raw[3:]
    return raw.decode("utf-8", "replace")


def lines_of(text: str) -> list[str]:
    if text == "":
        return []
    parts = re.split("\r\n|\r|\n", text)
    if text.endswith(("\n", "\r")):
        parts.pop()
    return parts


def tokens_of(line: str, how: str) -> list[str]:
    if line == "":
        return [""]
    if how == "whitespace":
        body = re.sub(WS + "+$", "", line)
        return [] if body == "" else re.split(WS + "+", body)
    body = re.sub(",+$", "", line)
    return [] if body == "" else body.split(",")


def hidden_below(path: str, folder: str) -> bool:
    rest = path[len(folder):]
    return any(seg.startswith(("_", ".")) for seg in rest.split("/"))


def current_files(rows: list[dict], folder: str = "/landing/") -> list[dict]:
    best: dict[str, dict] = {}
    for r in rows:
        if not r["path"].startswith(folder) or hidden_below(r["path"], folder):
            continue
        cur = best.get(r["path"])
        if cur is None or (r["modified_at"], r["file_id"]) > (cur["modified_at"], cur["file_id"]):
            best[r["path"]] = r
    return list(best.values())


def file_lines(rows: list[dict], folder: str = "/landing/") -> dict[str, list[str]]:
    return {r["path"]: lines_of(text_of(inflate(r["path"], bytes(r["content"])))) for r in current_files(rows, folder)}


def word_counts(rows: list[dict], how: str = "whitespace", folder: str = "/landing/") -> Counter:
    c: Counter = Counter()
    for lines in file_lines(rows, folder).values():
        for line in lines:
            c.update(tokens_of(line, how))
    return c
