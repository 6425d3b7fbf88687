"""Path predicates over a ``path`` string column.

A landing tree is addressed by folder prefixes and globs.  These helpers turn
folder lists, globs and regular expressions into column predicates, so the
selection is part of the query plan (and prunes whole files when the path is
a file-metadata column).
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from lineworks.functions.text import col_of


def as_folder(folder: str) -> str:
    """A folder prefix that always ends in exactly one '/'."""
    return folder.rstrip("/") + "/"


def _literal_regex(text: str) -> str:
    return re.sub(r"([\\.^$|?*+()\[\]{}])", r"\\\1", text)


def under_folder(path: str | Column, folder: str) -> Column:
    """True when the path lies anywhere below ``folder``."""
    return col_of(path).startswith(as_folder(folder))


def hidden_below(path: str | Column, folder: str) -> Column:
    """True when a path segment below ``folder`` starts with '_' or '.'.

    Such segments are housekeeping: ``_SUCCESS`` markers, ``_tmp_*`` attempt
    folders and hidden ``.``-files.
    """
    rest = col_of(path).substr(len(as_folder(folder)) + 1, 2147483647)
    return rest.rlike("(?:\\A|/)[_.]")


def visible_under(path: str | Column, folder: str) -> Column:
    """Below ``folder`` and not inside or named as a housekeeping entry."""
    return under_folder(path, folder) & ~hidden_below(path, folder)


def directly_in(path: str | Column, folders: list[str] | tuple[str, ...] | str) -> Column:
    """True when the path is a visible file directly inside one of ``folders``.

    Files in sub-folders are not included, nor names starting with '_' or '.'.
    """
    if isinstance(folders, str):
        folders = [folders]
    if not folders:
        raise ValueError("at least one folder is needed")
    alternatives = "|".join(_literal_regex(as_folder(f)) for f in folders)
    return col_of(path).rlike(f"\\A(?:{alternatives})[^/_.][^/]*\\z")


def visible_name(path: str | Column) -> Column:
    """True when the last path segment does not start with '_' or '.'."""
    return ~col_of(path).rlike("(?:\\A|/)[_.][^/]*\\z")


def glob_to_regex(glob: str) -> str:
    """Translate a path glob into an anchored Java regex over whole paths.

    ``*`` is any run of characters within one segment, ``?`` one character
    other than '/', ``[...]`` a character class (``[!...]`` or ``[^...]``
    negated), ``{a,b}`` alternatives (nesting allowed) and ``\\`` escapes the
    next character.
    """
    out: list[str] = []
    depth = 0
    i = 0
    n = len(glob)
    while i < n:
        c = glob[i]
        if c == "\\" and i + 1 < n:
            out.append(_literal_regex(glob[i + 1]))
            i += 2
            continue
        if c == "*":
            out.append("[^/]*")
        elif c == "?":
            out.append("[^/]")
        elif c == "[":
            end = glob.find("]", i + 2 if i + 1 < n and glob[i + 1] in "!^" else i + 1)
            if end < 0:
                raise ValueError(f"unclosed character class in glob {glob!r}")
            body = glob[i + 1 : end]
            negate = body[:1] in ("!", "^")
            if negate:
                body = body[1:]
            body = body.replace("\\", "\\\\").replace("[", "\\[")
            out.append(f"[{'^/' if negate else ''}{body}]")
            i = end + 1
            continue
        elif c == "{":
            depth += 1
            out.append("(?:")
        elif c == "}" and depth > 0:
            depth -= 1
            out.append(")")
        elif c == "," and depth > 0:
            out.append("|")
        else:
            out.append(_literal_regex(c))
        i += 1
    if depth:
        raise ValueError(f"unclosed alternative in glob {glob!r}")
    return "\\A" + "".join(out) + "\\z"


def matches_glob(path: str | Column, glob: str) -> Column:
    """True when the whole path matches the glob."""
    return col_of(path).rlike(glob_to_regex(glob))


def regex_filter(path: str | Column, regex: str | None, include: bool = True) -> Column:
    """Keep (``include``) or drop files whose full path contains a match of ``regex``.

    Without a regex every path passes.  The match is case-sensitive and need
    not cover the whole path.
    """
    if regex is None:
        return F.lit(True)
    hit = col_of(path).rlike(regex)
    return hit if include else ~hit


def segment_after(path: str | Column, folder: str) -> Column:
    """The path segment right after ``folder`` ('' when there is none)."""
    prefix = _literal_regex(as_folder(folder))
    return F.regexp_extract(col_of(path), f"\\A{prefix}([^/]*)/", 1)


def folder_date(path: str | Column) -> Column:
    """Date of the first ``yyyy-mm-dd`` segment of the path, or NULL."""
    text = F.regexp_extract(col_of(path), "(?:\\A|/)([0-9]{4}-[0-9]{2}-[0-9]{2})(?=/|\\z)", 1)
    return F.when(text != "", F.try_to_date(text, "yyyy-MM-dd"))
