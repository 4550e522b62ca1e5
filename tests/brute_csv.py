"""A plain-Python reading of the extract line rules, the brute-force version used by the tests."""

from __future__ import annotations

import datetime
import re

from layerhouse.schemas import BRONZE_COLUMNS, EXTRACT_FILES


def split_fields(line: str):
    """[(quoted?, value)] for a well-formed CSV line, else None."""
    out, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    j += 1
                    break
                buf.append(line[j])
                j += 1
            out.append((True, "".join(buf)))
            if j == n:
                return out
            if line[j] != ",":
                return None
            i = j + 1
        else:
            j = line.find(",", i)
            tok = line[i:] if j < 0 else line[i:j]
            if '"' in tok:
                return None
            out.append((False, tok))
            if j < 0:
                return out
            i = j + 1


def convert(kind: str, quoted: bool, value: str):
    """(ok, typed value) of one field."""
    if not quoted and value == "":
        return True, None
    if kind == "string":
        return True, value
    if kind in ("int", "bigint"):
        t = value.strip(" ")
        if not re.fullmatch(r"-?[0-9]+", t):
            return False, None
        limit = 2**31 if kind == "int" else 2**63
        v = int(t)
        return (-limit <= v < limit), (v if -limit <= v < limit else None)
    if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", value):
        text = value
    elif re.fullmatch(r"[0-9]{8}", value):
        text = f"{value[:4]}-{value[4:6]}-{value[6:]}"
    else:
        return False, None
    try:
        return True, datetime.date.fromisoformat(text)
    except ValueError:
        return False, None


def parse_line(table: str | None, line: str):
    """The typed record of a good line, else None."""
    fields = split_fields(line)
    columns = BRONZE_COLUMNS.get(table) if table else None
    if fields is None or columns is None or len(fields) != len(columns):
        return None
    out = []
    for (quoted, value), (_, kind) in zip(fields, columns):
        ok, typed = convert(kind, quoted, value)
        if not ok:
            return None
        out.append(typed)
    return tuple(out)


def target_of(path: str) -> str | None:
    return EXTRACT_FILES.get(path.rsplit("/", 1)[-1])
