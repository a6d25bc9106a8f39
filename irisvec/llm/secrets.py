"""Find and redact secrets: fixed patterns, and credential values that are costly to guess.

A value in a credential context (``pwd: ...``, ``passphrase is "..."``)
may be a real secret or a placeholder. What separates them is how many
guesses an attacker needs: the cheapest way to cut the value into words,
dates, repeats, keyboard walks and spans that must be tried by brute
force. Values above a threshold are reported.
"""

from __future__ import annotations

import math
import re
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from irisvec.llm.common import add_text_columns
from irisvec.sources.tables import read_table

KINDS = ("assign", "access", "hex", "guess")

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
# An unbroken value; a comma or semicolon belongs to it unless a space or another name with its value follows.
UNBROKEN = r"""(?:[^\s"'<>,;]|[,;](?=[^\s"'<>,;])(?![\w-]{1,40}\s?[:=]))"""
# Names of credentials, then a separator, then a quoted or an unbroken value; a quote may lack its partner.
CONTEXT = re.compile(
    r"""(?:(?:pass(?:word|wd|phrase|code)|pwd|secret|token|api[_-]?key|access[_-]?key|private[_-]?key|(?<![a-z])(?:pass|credentials?|bearer|auth))"""
    r"""["']?(?:\s{0,8}(?:=>|:=|[:=])\s{0,8}|\s{1,8}is\s{1,8})|(?<![a-z])bearer\s{1,8}(?=[^\s\d]{0,200}\d))"""
    rf"""(?:"([^"\n]{{6,}})"|'([^'\n]{{6,}})'|["']?({UNBROKEN}{{6,}}))""",
    re.IGNORECASE | re.ASCII,
)
# What may follow the characters of ASSIGN in the same value: up to the closing quote, or else up to a break.
REST = {'"': re.compile(r'[^"\n]*(?=")'), "'": re.compile(r"[^'\n]*(?=')")}
REST_UNBROKEN = re.compile(rf"{UNBROKEN}*", re.ASCII)
# Every match of the two credential patterns contains one of these, in some case.
CONTEXT_STEMS = ("pass", "pwd", "secret", "token", "api", "key", "credential", "bearer", "auth")

# Words that people choose for passwords, most common first, then words that stand in for one.
COMMON_WORDS = """
password qwerty dragon monkey letmein football baseball welcome login admin princess master sunshine shadow
iloveyou superman hello freedom whatever trustno killer jordan hunter summer winter spring autumn love secret
test guest root user pass access batman soccer charlie michael thomas jessica daniel computer internet
example sample changeme placeholder default dummy token value your insert here none null true false undefined
redacted hidden removed string key api the and for not this that with from
""".split()

KEYBOARD_ROWS = ("`1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
NEIGHBOURS = {pair for row in KEYBOARD_ROWS for a, b in zip(row, row[1:]) for pair in (a + b, b + a)}
LEET = str.maketrans("4@310$5", "aaeioss")
DATE = re.compile(r"(?:19|20)\d\d([-/._]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01])|(?:19|20)\d\d")

# log10 of the guesses that make a value worth reporting: beyond what can be tried against a live service.
MIN_COST = 8.0


class Span(NamedTuple):
    start: int
    order: int
    end: int
    value_start: int
    value_end: int

    def __str__(self) -> str:
        return f"{KINDS[self.order]}:{self.start}:{self.end}"


def _character_cost(ch: str) -> float:
    return math.log10(10 if ch.isdigit() else 26 if ch.isalpha() else 33)


def guess_cost(value: str, words: dict[str, int]) -> float:
    """log10 of the guesses needed for ``value``: the cheapest segmentation, by dynamic programming.

    ``words`` gives each known word its rank. A word costs its rank
    (twice that if capitals or look-alike digits vary it), a date the
    days of 130 years, a repeat or a keyboard walk its first character
    and its length, anything else every character in turn.
    """
    low = value.lower()
    plain = low.translate(LEET)
    if len(low) != len(value):  # a few letters change length in lower case
        low = plain = value
    longest = max(map(len, words), default=0)
    best = [0.0] + [math.inf] * len(value)
    repeat = walk = 0  # where the runs that end here began
    for end in range(1, len(value) + 1):
        last = end - 1
        if last and low[last] != low[last - 1]:
            repeat = last
        if last and low[last - 1 : end] not in NEIGHBOURS:
            walk = last
        best[end] = best[last] + _character_cost(value[last])
        for start in (repeat, walk):
            if end - start >= 3:
                best[end] = min(best[end], best[start] + _character_cost(value[start]) + math.log10(2 * (end - start)))
        for start in range(max(0, end - longest), end - 2):
            rank = words.get(plain[start:end])
            if rank is not None:
                varied = value[start:end] != plain[start:end]
                best[end] = min(best[end], best[start] + math.log10((rank + 1) * (1 + varied)))
        for length in (4, 8, 10):
            if end >= length and DATE.fullmatch(value, end - length, end):
                best[end] = min(best[end], best[end - length] + math.log10(130 * (365 if length > 4 else 1)))
    return best[-1]


def _value_end(text: str, start: int, end: int) -> int:
    """Where the value ends whose first characters are ``text[start:end]``."""
    quoted = REST.get(text[start - 1])
    rest = quoted and quoted.match(text, end) or REST_UNBROKEN.match(text, end)
    return rest.end()


def find_secrets(text: str, words: dict[str, int], min_cost: float = MIN_COST) -> list[Span]:
    """Spans of one text in order of start, then kind."""
    spans = [Span(m.start(), 2, m.end(), m.start(), m.end()) for m in HEX.finditer(text)]
    if "AKIA" in text:
        spans += [Span(m.start(), 1, m.end(), m.start(), m.end()) for m in ACCESS.finditer(text)]
    low = text.lower()
    if any(stem in low for stem in CONTEXT_STEMS):
        found = [
            Span(m.start(), 0, m.end(), m.start(2), _value_end(text, *m.span(2)))
            for m in ASSIGN.finditer(text)
            if m.end(2) - m.start(2) >= 6
        ]
        spans += found
        known = {s.value_start: s.end for s in found}
        for m in CONTEXT.finditer(text):
            start, end = m.span(m.lastindex)
            if known.get(start, 0) < end and guess_cost(text[start:end], words) >= min_cost:
                spans.append(Span(start, 3, end, start, end))
    return sorted(spans)


def redact_text(text: str, spans: list[Span], mark: str = "[REDACTED]") -> str:
    """The text with every secret value replaced; the names before the values stay."""
    parts, at = [], 0
    for start, end in sorted((s.value_start, s.value_end) for s in spans):
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join(parts) + text[at:]


def scan_secrets(docs: DataFrame, words: list[str] | None = None, min_cost: float = MIN_COST, text: str = "text") -> DataFrame:
    """Add the secrets of each text: one count per kind, ``spans`` and ``redacted``.

    ``spans`` lists ``kind:start:end`` (code points, end exclusive) by
    start, then kind. A null or empty text has none and its ``redacted``
    is empty. Rows, repeats included, and other columns pass through;
    input columns named like the new ones are replaced.
    """
    ranks = {w: i + 1 for i, w in reversed(list(enumerate(words or COMMON_WORDS)))}

    def start():
        def batch(texts: list[bytes]):
            decoded = [t.decode("utf-8", "replace") for t in texts]
            found = [find_secrets(t, ranks, min_cost) for t in decoded]
            counts = [[sum(s.order == k for s in spans) for spans in found] for k in range(len(KINDS))]
            return [*counts, [[str(s) for s in spans] for spans in found], [redact_text(t, s) for t, s in zip(decoded, found)]]

        return batch

    fields = {f"n_{kind}": "bigint" for kind in KINDS} | {"spans": "array<string>", "redacted": "string"}
    return add_text_columns(docs, fields, start, text)


def redact_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with secret values in ``text`` replaced and ``n_chars`` counted anew; null texts stay null."""
    changed = F.col("n_assign") + F.col("n_access") + F.col("n_hex") + F.col("n_guess") > 0
    marked = scan_secrets(docs)
    out = {"text": F.when(changed, F.col("redacted")).otherwise(F.col("text"))}
    if "n_chars" in docs.columns:
        out["n_chars"] = F.when(changed, F.length("redacted").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars"))
    return marked.withColumns(out).select(docs.columns)


def secret_spans(docs: DataFrame) -> DataFrame:
    """Per document: counts of the fixed patterns, a digest of their spans, and all spans."""
    base = F.filter("spans", lambda s: ~s.startswith("guess:"))
    return scan_secrets(docs.select("doc_id", "text")).select(
        "doc_id",
        "n_assign",
        "n_access",
        "n_hex",
        F.sha2(F.array_join(base, ","), 256).alias("base_sha256"),
        F.array_join("spans", ",").alias("spans"),
        "n_guess",
    )


def scan_document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the secrets in every text of ``documents``."""
    return secret_spans(read_table(spark, tables_dir, "documents"))
