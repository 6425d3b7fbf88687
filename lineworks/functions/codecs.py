"""Compression codec names for text output.

Users name a codec by a short alias or by a codec class name, with or without
its package prefix and in any case.  Resolution happens before any write, so
an unknown name never leaves a half-written folder behind.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lineworks.functions.text import col_of

# Accepted codec names (lower case, package prefix removed) and the canonical
# codec each one selects.  An absent name means the default codec, deflate.
CODEC_ALIASES = {
    "default": "deflate",
    "defaultcodec": "deflate",
    "deflate": "deflate",
    "deflatecodec": "deflate",
    "gzip": "gzip",
    "gzipcodec": "gzip",
    "bzip": "bzip2",
    "bzip2": "bzip2",
    "bzip2codec": "bzip2",
    "lz4": "lz4",
    "lz4codec": "lz4",
    "snappy": "snappy",
    "snappycodec": "snappy",
}

# File extension written by each canonical codec.
CODEC_EXTENSIONS = {
    "deflate": ".deflate",
    "gzip": ".gz",
    "bzip2": ".bz2",
    "lz4": ".lz4",
    "snappy": ".snappy",
}

DEFAULT_CODEC = "deflate"


class UnknownCodecError(ValueError):
    """A codec name that resolves to no known codec."""


def _short_name(name: str) -> str:
    return name.rsplit(".", 1)[-1].lower()


def resolve_codec(name: str | None) -> str:
    """Canonical codec for a user-supplied name; raises on unknown names."""
    if name is None:
        return DEFAULT_CODEC
    codec = CODEC_ALIASES.get(_short_name(name))
    if codec is None:
        raise UnknownCodecError(f"unknown compression codec {name!r}")
    return codec


def codec_extension(codec: str) -> str:
    """File extension written by a codec given by any accepted name."""
    return CODEC_EXTENSIONS[resolve_codec(codec)]


def codec_of(name: str | Column) -> Column:
    """Column version of :func:`resolve_codec`: NULL name means the default,
    an unknown name gives NULL."""
    name = col_of(name)
    short = F.lower(F.regexp_extract(name, "[^.]*\\z", 0))
    resolved = F.lit(None).cast("string")
    for codec in CODEC_EXTENSIONS:
        names = [alias for alias, target in CODEC_ALIASES.items() if target == codec]
        resolved = F.when(short.isin(names), F.lit(codec)).otherwise(resolved)
    return F.when(name.isNull(), F.lit(DEFAULT_CODEC)).otherwise(resolved)


def extension_of(codec: str | Column) -> Column:
    """Column version of :func:`codec_extension` for canonical names (NULL otherwise)."""
    codec = col_of(codec)
    out = F.lit(None).cast("string")
    for name, ext in CODEC_EXTENSIONS.items():
        out = F.when(codec == name, F.lit(ext)).otherwise(out)
    return out
