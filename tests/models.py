"""Plain-Python models of the ledger rules, used as independent checks."""

from __future__ import annotations

import hashlib
import math

P = 21888242871839275222246405745257275088548364400416034343698204186575808495617


def cid(data: bytes) -> str:
    return "0x" + hashlib.sha3_256(data).hexdigest()


def field(x: float) -> int:
    v = round(int(x * 1e9), -6)
    return v + P if v < 0 else v


def record_cid(rt, iv, fv, sv, salt, pf, bv):
    """CID of one record, or None when it cannot be committed."""
    if rt in ("int", "private_int"):
        if iv is None or (rt == "private_int" and salt is None) or iv < 0:
            return None
        data = iv.to_bytes(32, "big") + (salt.encode() if rt == "private_int" else b"")
    elif rt in ("float", "private_float"):
        if fv is None or (rt == "private_float" and salt is None) or not math.isfinite(fv):
            return None
        data = field(fv).to_bytes(32, "big") + (salt.encode() if rt == "private_float" else b"")
    elif rt in ("string", "json"):
        if sv is None:
            return None
        data = sv.encode()
    elif rt == "bytes":
        if bv is None:
            return None
        data = bytes(bv)
    elif rt == "portfolio":
        if pf is None or any(e["id"] is None or e["weight"] is None or not math.isfinite(e["weight"]) for e in pf):
            return None
        ids = b"".join((int(hashlib.sha3_256(e["id"].encode()).hexdigest(), 16) % 2**64).to_bytes(8, "big") for e in pf)
        weights = b"".join(field(e["weight"]).to_bytes(32, "big") for e in pf)
        data = ids + weights
    else:
        return None
    return cid(data)


def sum_hex(cids) -> str:
    return hex(sum(int(c, 16) for c in cids) % 2**256)


def edit_distance(a, b) -> int:
    prev = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        cur = [i]
        for j, y in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (x != y)))
        prev = cur
    return prev[-1]


def script_leads_to(a: list, b: list, ops: list[tuple[str, int]]) -> bool:
    """True when replacing, dropping and inserting at the given positions turns ``a`` into ``b``."""
    steps, i, j = set(ops), 0, 0
    while i < len(a) or j < len(b):
        if ("I", j) in steps and j < len(b):
            j += 1
        elif ("D", i) in steps:
            i += 1
        elif i < len(a) and j < len(b) and (("S", i) in steps) == (a[i] != b[j]):
            i, j = i + 1, j + 1
        else:
            return False
    return True
