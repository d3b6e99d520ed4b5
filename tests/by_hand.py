"""Plain-Python versions of the landing reader, cleaning, dimensions and facts, written by hand.

They follow the written rules one row at a time, with no Spark and no
shared code, so the distributed jobs can be checked against them on small
tables.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict

import duckdb

WS = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
      "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")
TOKENS = {"", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A",
          "NA", "NULL", "NaN", "None", "n/a", "nan", "null"}
EXCLUDED = {"bureau vote", "bureaux", "bureau", "nom bureau vote", "circonscription", "inscrits", "abstentions",
            "votants_urne", "votants_emarg", "blancs", "nuls", "exprimes", "geo shape", "geo_point_2d"}
ROOT = "file:/landing/elections/"


def table(folder: str, name: str) -> list[dict]:
    return duckdb.sql(f"select * from '{folder}/{name}.parquet'").df().to_dict("records")


def nn(x):
    return None if x is None or (isinstance(x, float) and math.isnan(x)) else x


def clean(v):
    if v is None:
        return None
    v = v.replace("\ufffd", "").strip(WS)
    return None if v in TOKENS else v


def charset(c: bytes) -> str:
    if c[:3] == b"\xef\xbb\xbf":
        return "UTF-8-BOM"
    if c[:2] in (b"\xff\xfe", b"\xfe\xff"):
        return "UTF-16"
    try:
        c.decode("utf-8")
        return "UTF-8"
    except UnicodeDecodeError:
        pass
    return "windows-1252" if any(0x80 <= b <= 0x9F for b in c) else "ISO-8859-1"


def decode(c: bytes, cs: str) -> str:
    if cs == "UTF-8-BOM":
        return c[3:].decode("utf-8", errors="replace")
    if cs == "UTF-16":
        return c.decode("utf-16", errors="replace")
    if cs == "UTF-8":
        return c.decode("utf-8")
    if cs == "windows-1252":
        return "".join(bytes([b]).decode("cp1252", errors="ignore") or chr(b) for b in c)
    return c.decode("latin-1")


def delimiter(text: str):
    h = re.split(r"[\r\n]", text, maxsplit=1)[0]
    h2 = re.sub('"[^"]*"', "", h)
    for d in ";,\t|":
        if d in h2:
            return d, h2.count(d) + 1
    return None, 1


def records(text: str, d):
    """A character-by-character CSV reader: quotes open only at a field start."""
    out, fields, cur, i, n = [], [], "", 0, len(text)
    inq = quoted = has = False
    while i < n:
        ch = text[i]
        if inq:
            if ch == '"':
                if i + 1 < n and text[i + 1] == '"':
                    cur += '"'
                    i += 2
                    continue
                inq = False
                i += 1
                continue
            cur += ch
            i += 1
            continue
        if ch == '"' and cur == "" and not quoted:
            j, ok = i + 1, False
            while j < n:
                if text[j] == '"':
                    if j + 1 < n and text[j + 1] == '"':
                        j += 2
                        continue
                    ok = True
                    break
                j += 1
            if ok:
                inq = quoted = has = True
                i += 1
                continue
        if d is not None and ch == d:
            fields.append(cur)
            cur, quoted, has = "", False, True
            i += 1
            continue
        if ch == "\n" or (ch == "\r" and i + 1 < n and text[i + 1] == "\n"):
            if has or cur != "":
                fields.append(cur)
                out.append(fields)
            fields, cur, quoted, has = [], "", False, False
            i += 2 if ch == "\r" else 1
            continue
        cur += ch
        has = True
        i += 1
    if has or cur != "":
        fields.append(cur)
        out.append(fields)
    return out


def parse_folder(folder: str):
    """{path: (charset, has_nul, delimiter, fields, header, [(line, raw fields aligned)])}."""
    out = {}
    for r in duckdb.sql(f"select path, content from '{folder}/raw_files.parquet'").fetchall():
        p, c = r[0], bytes(r[1])
        if not p.rsplit("/", 1)[-1].endswith(".csv"):
            continue
        cs = charset(c)
        nul = b"\x00" in c and cs != "UTF-16"
        if nul or not c:
            out[p] = (cs, nul, None, 0, None, None)
            continue
        text = decode(c, cs)
        d, f = delimiter(text)
        recs = records(text, d)
        header = recs[0] if recs else []
        data = [(ln, [r[k] if k < len(r) else None for k in range(len(header))]) for ln, r in enumerate(recs[1:], 1)]
        out[p] = (cs, nul, d, f, header, data)
    return out


def parties(folder: str):
    first = {}
    for r in sorted(table(folder, "party_taxonomy"), key=lambda r: r["line_no"]):
        s, b = clean(nn(r["signification"])), clean(nn(r["bloc"]))
        if s is not None and b is not None:
            first.setdefault((s, b), r["line_no"])
    return [(i + 1, s, b) for i, ((s, b), _) in enumerate(sorted(first.items(), key=lambda kv: kv[1]))]


def alias_index(folder: str, overrides: bool = True) -> dict:
    roster = sorted(table(folder, "candidate_roster"), key=lambda r: r["ordinal"])
    idx = {}
    for i, r in enumerate(roster):
        lab = r["label"].upper()
        keys = {lab, lab.replace(" ", "_")}
        f, last = nn(r["first_name"]), nn(r["last_name"])
        if f is not None and last is not None:
            keys.add((f + " " + last).upper())
        for k in keys:
            idx[k] = i + 1
    for r in sorted(table(folder, "alias_overrides"), key=lambda r: r["ordinal"]) if overrides else []:
        idx[r["alias"]] = idx.get(r["canonical"])
    return idx


def candidates(folder: str) -> dict:
    roster = sorted(table(folder, "candidate_roster"), key=lambda r: r["ordinal"])
    return {i + 1: (nn(r["last_name"]), nn(r["first_name"])) for i, r in enumerate(roster)}


def kept_returns(folder: str):
    """(manifest entry, {header field: column}, kept lines) of each presidential file, text cells cleaned."""
    rows = defaultdict(list)
    for r in table(folder, "presidential_returns"):
        rows[r["source_file"]].append(r)
    described = duckdb.sql(f"describe select * from '{folder}/presidential_returns.parquet'").fetchall()
    text_cols = {x[0] for x in described if x[1] == "VARCHAR"}
    entries = sorted([m for m in table(folder, "file_manifest") if m["election"] == "presidential"],
                     key=lambda m: m["entry_id"])
    for e in entries:
        fields = dict(zip(e["header"], e["columns"]))
        seen, kept = set(), []
        for r in sorted(rows.get(e["file_name"], []), key=lambda r: r["line_no"]):
            line = {c: (nn(r.get(c)).replace("\ufffd", "").strip(WS) if c in text_cols and nn(r.get(c)) is not None
                        else nn(r.get(c))) for c in fields.values()}
            if tuple(line.values()) not in seen:
                seen.add(tuple(line.values()))
                kept.append(line | {"line_no": r["line_no"]})
        yield e, fields, kept


def presidential_labels(entry: dict) -> list[tuple]:
    """(header field, match label) of each candidate column of a presidential file."""
    prefix = entry["count_prefix"]
    if prefix:
        return [(h, h[len(prefix):].replace("_", " ").upper()) for h in entry["header"] if h.startswith(prefix)]
    return [(h, h.upper()) for h in entry["header"] if h not in EXCLUDED]


def loads(v) -> bool:
    """Whether a count can be stored."""
    return v is None or (v == math.floor(v) and 0 <= v <= 2147483647)


def presidential_facts(folder: str) -> list[tuple]:
    idx, cand = alias_index(folder), candidates(folder)
    facts = []
    for e, fields, kept in kept_returns(folder):
        for h, label in presidential_labels(e):
            cid = idx.get(label)
            if cid is not None:
                facts += [(*cand[cid][:2], None if v is None else int(v), e["round"], e["year"], cid)
                          for v in (r[fields[h]] for r in kept) if loads(v)]
    return facts


def kept_lines(folder: str):
    """(manifest entry, header, names, names with '_', [(line number, cleaned values)]) of each readable municipal file."""
    parsed = parse_folder(folder)
    entries = sorted([m for m in table(folder, "file_manifest") if m["election"] == "municipal"],
                     key=lambda m: m["entry_id"])
    for e in entries:
        got = parsed.get(ROOT + e["file_name"])
        if got is None or got[4] is None:
            continue
        header, data = got[4], got[5]
        names, count = [], {}
        for h in header:
            n = h.strip(WS).lower()
            count[n] = count.get(n, 0) + 1
            names.append(n if count[n] == 1 else f"{n}_{count[n]}")
        snake = [n.replace(" ", "_") for n in names]
        seen, kept = set(), []
        for ln, vals in data:
            vals = tuple(clean(v) for v in vals)
            if all(v is None for v in vals) or vals in seen:
                continue
            seen.add(vals)
            kept.append((ln, vals))
        yield e, header, names, snake, kept


def kept_slates(folder: str):
    """(manifest entry, {allow-listed name: position}, cleaned lines) of each readable municipal file."""
    for e, _, _, snake, kept in kept_lines(folder):
        allowed = dict.fromkeys(e["allow_list"] if e["allow_list"] is not None else [])
        yield e, {a: snake.index(a) for a in allowed if a in snake}, [vals for _, vals in kept]


def number(text: str | None) -> float | None:
    """A count cell as a number, null if it is none."""
    if text is None or not re.match(r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$", text):
        return None
    return float(text)


def whole(text: str | None) -> int | None:
    """A count cell as a whole number, null if it is none."""
    n = number(text)
    return int(n) if n is not None and n == int(n) else None


def municipal_facts(folder: str, with_entry: bool = False) -> list[tuple]:
    idx, cand = alias_index(folder), candidates(folder)
    facts = []
    for e, slates, kept in kept_slates(folder):
        for name, pos in slates.items():
            cid = idx.get(name.upper())
            if cid is None:
                continue
            for vals in kept:
                v = vals[pos]
                if v is not None:
                    if not re.match(r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$", v):
                        continue
                    v = float(v)
                    if v != int(v) or abs(v) > 2147483647:
                        continue
                    v = int(v)
                facts.append((cand[cid][0], cand[cid][1], v, e["round"], e["year"], cid, *[e["file_name"]] * with_entry))
    return facts
