"""Finds credentials in texts: by known forms, and by the randomness of their characters."""

from __future__ import annotations

import hashlib
import math
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeloom.llm.batches import add_found
from changeloom.llm.decontamination import merge_spans

#: The kinds of spans, in the order that ties in place are listed.
KINDS = ("assign", "access", "hex", "entropy")

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")

#: Words of which an assignment has at least one; a quick test that spares most texts the search.
ASSIGN_WORDS = ("passw", "secret", "token", "apikey", "api_key")

#: Characters of a window.
WINDOW = 20

#: Candidate strings that are no secrets: words and paths of letters, numbers, and identifiers with fixed dashes.
ALLOWED = re.compile(r"[-_/=+]*(?:[A-Za-z]+[-_/=+]+)*[A-Za-z]*|[-_/=+0-9]+"
                     r"|[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}")

#: The same for letters of one case with digits: a word with a number before or after it.
NUMBERED = re.compile(r"[0-9]*+[A-Za-z]*+[0-9]*+")

#: Alphabets searched for random runs: candidate strings, least bits per character of a window, and what is no secret.
#: A window of a random key reaches the least in 999 of 1000 cases for the first four, and in about 94 of 100 for the last,
#: whose candidates include paths and identifiers.
CLASSES = (
    (re.compile(r"[0-9a-f]{20,}"), 2.6, ALLOWED),
    (re.compile(r"[0-9A-F]{20,}"), 2.6, ALLOWED),
    (re.compile(r"[0-9A-Z]{20,}"), 3.1, NUMBERED),  # base32 among them
    (re.compile(r"[0-9a-z]{20,}"), 3.2, NUMBERED),
    (re.compile(r"[A-Za-z0-9+/=_-]{20,}"), 3.8, ALLOWED),
)

#: Runs long enough to hold an access key, a hexadecimal secret or a random run.
_LONG = re.compile(r"[A-Za-z0-9+/=_-]{20,}")

#: n * log2(n), the share of a character seen n times in a window's entropy.
_SHARE = [0.0, *(n * math.log2(n) for n in range(1, WINDOW + 1))]


def random_spans(text: str, least: float) -> list[tuple[int, int]]:
    """Merged windows of ``text`` whose characters carry at least ``least`` bits each.

    One pass: the window's character counts change by one letter at each end.
    """
    counts: dict[str, int] = {}
    shares, spans = 0.0, []
    for end, new in enumerate(text, 1):
        n = counts.get(new, 0)
        counts[new] = n + 1
        shares += _SHARE[n + 1] - _SHARE[n] if n < WINDOW else 0.0
        if end >= WINDOW:
            if math.log2(WINDOW) - shares / WINDOW >= least:
                if spans and spans[-1][1] >= end - WINDOW:
                    spans[-1] = (spans[-1][0], end)
                else:
                    spans.append((end - WINDOW, end))
            old = text[end - WINDOW]
            n = counts[old]
            counts[old] = n - 1
            shares += _SHARE[n - 1] - _SHARE[n]
    return spans


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """Spans of secrets as (start, place of the kind in ``KINDS``, end), in order."""
    found = []
    lower = text.lower()
    if any(word in lower for word in ASSIGN_WORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    for run in _LONG.finditer(text):
        start, part = run.start(), run[0]
        found += [(start + m.start(), 1, start + m.end()) for m in ACCESS.finditer(part) if len(m[0]) >= 20]
        found += [(start + m.start(), 2, start + m.end()) for m in HEX.finditer(part) if len(m[0]) >= 24]
        if ALLOWED.fullmatch(part):
            continue
        spans = set()
        for candidates, least, allowed in CLASSES:
            for m in candidates.finditer(part):
                if not allowed.fullmatch(m[0]):
                    spans.update((start + m.start() + a, start + m.start() + b) for a, b in random_spans(m[0], least))
        found += [(a, 3, b) for a, b in merge_spans(spans)]  # several alphabets may hold one key
    return sorted(found)


def _listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def scan_documents(docs: DataFrame) -> DataFrame:
    """Find secrets in every row of ``docs`` (doc_id, text).

    Returns doc_id, n_assign, n_access and n_hex (spans of the known forms),
    base_sha256 (digest of their list) and spans (all spans as
    ``kind:start:end``, in code points, end exclusive). A null text counts as
    empty and has no spans; rows are scanned one by one, so repeated rows get
    equal results, and an empty table gives an empty result.
    """
    def make():
        def work(texts):
            out = {k: [] for k in ("n_assign", "n_access", "n_hex", "base_sha256", "spans")}
            for text in texts:
                spans = find_secrets(text or "")
                base = [s for s in spans if s[1] < 3]
                counts = [sum(s[1] == k for s in base) for k in range(3)]
                for name, value in zip(out, (*counts, hashlib.sha256(_listed(base).encode()).hexdigest(),
                                             _listed(spans))):
                    out[name].append(value)
            return out
        return work

    schema = "n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    return add_found(docs.select("doc_id", "text"), schema, make).select(
        "row.doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans")


def redact(text: str, mask: str) -> str:
    """The text with each secret, or run of overlapping ones, replaced by ``mask``."""
    out, done = [], 0
    for start, _, end in find_secrets(text):
        if start >= done:
            out += [text[done:start], mask]
        done = max(done, end)
    return "".join([*out, text[done:]]) if out else text


def redact_documents(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """All rows and columns of ``docs``, the secrets in ``text`` masked and ``n_chars``, if there, counted anew."""
    def make():
        return lambda texts: {"text": [t and redact(t, mask) for t in texts]}

    clean = add_found(docs, "text string", make)
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return clean.select(*[new[c].alias(c) if c in new else F.col(f"row.`{c}`") for c in docs.columns])
