"""Secret scans: token patterns, and literals assigned to sensitive names.

Besides three fixed patterns, the scan lexes assignments of source and
configuration syntax (``name = "..."``, ``"name": "..."``, ``name => '...'``,
``name := ...``) into names and literals, carries constants over to the names
they are assigned to, and reports literals that a sensitive name ends up with.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lantern.llm.batches import slices, whole_text

KINDS = ("assign", "access", "hex", "named")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ASSIGN_HINT = re.compile(r"[:=]")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")

# A target name, quoted or indexed or not, read backwards from its operator.
_TARGET = re.compile(r"""[ \t]*\]?["']?([\w.-]*[A-Za-z_])""")
_OPERATOR = re.compile(r"=>|:=|(?<![=!<>+*/-])=(?!=)|:(?![:/=])")
_OPERAND = re.compile(r"""[ \t(]*(?:[rbuf]{0,2}(["'`])((?:\\.|(?!\1)[^\\\n])++)\1|([A-Za-z_][\w.]*)(?![\w(]))""")
_JOIN = re.compile(r"[ \t)]*[+.&][ \t]*(?=[\"'`\w])")
_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|\d+")
# Words that make a name sensitive, and pairs that do so together.
SENSITIVE = {"password", "passwd", "pwd", "passphrase", "secret", "token", "apikey", "credential", "credentials", "bearer"}
SENSITIVE_PAIRS = {("api", "key"), ("private", "key"), ("access", "key"), ("signing", "key"), ("encryption", "key"),
                   ("account", "key"), ("auth", "key"), ("db", "pass"), ("user", "pass"), ("connection", "string")}
# Whole values that stand for others: templates and filler words.
_PLACEHOLDER = re.compile(r"""(?ix)\$?\{\{?[^{}]*\}\}? | \$\w+ | \$\([^()]*\) | <[^<>]*> | %\w+% | %\(\w+\)s
    | (?:example|change|me|this|your|my|here|placeholder|insert|api|key|token|secret|password|x|[-_*. ])++""")
# The start of a configuration line before its name, and its unquoted value up to a comment.
_LINE_START = re.compile(r"""[ \t]*(?:[#;][ \t]*)?(?:(?:export|set|ENV|ARG|-)[ \t]+)?["']?""")
_REST = re.compile(r"""[ \t]*([^\s"'`](?:[^\s]|[ \t]+(?![ \t#;]|$))*+)""", re.M)
# Unquoted values that are code: names without digits, paths of names, calls, indexes and the like.
_CODE = re.compile(r"[A-Za-z_$][A-Za-z_$]*[,;]?|[A-Za-z_$][\w$]*(?:(?:\.|->|::|\?\.)[A-Za-z_]\w*)+[,;]?|(?:new |await )?[A-Za-z_$][\w$.:>-]*[(\[{].*|[(\[{|>&*].*")


class Span(NamedTuple):
    """A find at [start, end) in code points, with the name it was assigned to, if any."""

    start: int
    kind: str
    end: int
    name: str | None = None


def name_score(name: str) -> float:
    """1 for names that hold secrets, else 0."""
    parts = [p.lower() for p in _PARTS.findall(name)]
    return float(any(p in SENSITIVE for p in parts) or any(pair in SENSITIVE_PAIRS for pair in zip(parts, parts[1:])))


class Value:
    """What a name was assigned: literals, and the values of the constants joined with them.

    ``letters`` counts the characters of all of it; ``filler`` tells whether all parts are placeholders.
    """

    __slots__ = ("literals", "constants", "letters", "filler")

    def __init__(self, text: str, literals: list[tuple[int, int]], constants: list[Value]):
        own = "".join(text[a:b] for a, b in literals)
        self.literals, self.constants, self.letters = literals, constants, Counter(own)
        for constant in constants:
            self.letters.update(constant.letters)
        if self.letters.total() > 1 << 50:  # constants joined with themselves double each time; their shares are enough
            self.letters = Counter({letter: (n >> 10) + 1 for letter, n in self.letters.items()})
        self.filler = all(c.filler for c in constants) and (not own or bool(_PLACEHOLDER.fullmatch(own)))

    def score(self) -> float:
        """How much the value looks like a secret: bits per character, scaled to 0..1; 0 for short ones and placeholders."""
        size = self.letters.total()
        if size < 8 or self.filler:
            return 0.0
        return min(1.0, -sum(n / size * math.log2(n / size) for n in self.letters.values()) / 4)

    def spans(self, name: str) -> Iterator[Span]:
        """All literals of the value that no call has returned before."""
        left = [self]
        while left:
            value = left.pop()
            yield from (Span(a, "named", b, name) for a, b in value.literals)
            left += value.constants
            value.literals, value.constants = [], []


def _unquoted(text: str, line: int, name_at: int, operator: re.Match) -> list[tuple[int, int]]:
    """The unquoted value of a configuration line; code isn't one, nor are several words unless they follow ``name=``."""
    if not _LINE_START.fullmatch(text, line, name_at):
        return []
    value = _REST.match(text, operator.end())
    if not value or _CODE.fullmatch(value[1]):
        return []
    tight = operator[0] == "=" and value.start(1) == operator.end()
    return [value.span(1)] if tight or not re.search(r"\s", value[1]) else []


def _assigned(text: str) -> Iterator[Span]:
    """Literals that reach sensitive names, directly, joined with ``+`` or through constants; each with the first such name."""
    constants: dict[str, Value] = {}
    last = 0  # the end of the operator before
    for operator in _OPERATOR.finditer(text):
        line = text.rfind("\n", last, operator.start()) + 1
        first, start, last = bool(line or not last), line or last, operator.end()
        target = _TARGET.match(text[start:operator.start()][::-1])
        if not target:
            continue
        name, literals, joined, at = target[1][::-1], [], [], operator.end()
        while operand := _OPERAND.match(text, at):
            if operand[1]:
                literals.append(operand.span(2))
            elif operand[3] in constants:
                joined.append(constants[operand[3]])
            more = _JOIN.match(text, operand.end())
            if not more:
                break
            at = more.end()
        sensitive = name_score(name) > 0
        if not literals and not joined and sensitive and first:
            literals = _unquoted(text, line, operator.start() - target.end(), operator)
        if not literals and not joined:
            continue
        value = Value(text, literals, list(dict.fromkeys(joined)))
        if name in constants:
            constants[name].letters = None  # only the latest value can be joined again
        constants[name] = value
        if sensitive and value.score() >= 0.6:
            yield from value.spans(name)


def find_secrets(text: str) -> list[Span]:
    """All secrets of a whole text, by start and then by kind as listed in KINDS.

    Spans of the fixed patterns cover the whole match. Literals of sensitive
    names are added, whole, where those don't cover them.
    """
    found = []
    if _ASSIGN_HINT.search(text):
        found += [Span(m.start(), "assign", m.end(), m[1]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [Span(m.start(), "access", m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 16]
    found += [Span(m.start(), "hex", m.end()) for m in _HEX.finditer(text)]
    if _ASSIGN_HINT.search(text):
        held = sorted((s.start, s.end) for s in found)
        at, start, end = 0, 0, 0  # the run of touching spans that begins last before the literal
        for span in sorted(set(_assigned(text))):
            while at < len(held) and held[at][0] <= max(span.start, end):
                start, end = (start, max(end, held[at][1])) if held[at][0] <= end else held[at]
                at += 1
            if not start <= span.start < span.end <= end:
                found.append(span)
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column and ``spans array<struct<kind, start, end, name>>`` of every whole text.

    Null and empty texts have no spans, repeated rows stay, an empty table gives
    an empty result, and other columns are left out.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    item = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("name", pa.string())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            spans = [[s._asdict() for s in find_secrets(t)] for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(spans, pa.list_(item))], ["id", "spans"])

    rows = docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text"))
    schema = f"id {kind}, spans array<struct<kind:string,start:bigint,end:bigint,name:string>>"
    return rows.mapInArrow(scan, schema).withColumnRenamed("id", id_col)


def redacted(text_col: str = "text", mark: str = "[secret]") -> Column:
    """The text with every secret replaced by ``mark``; texts without secrets, and null, stay as they are."""
    @F.pandas_udf("string")
    def redact(texts: pd.Series) -> pd.Series:
        def clean(text: str | None) -> str | None:
            out, at = [], 0
            for span in find_secrets(text) if text else []:
                if span.end > at:
                    out += [text[at:span.start], mark] if span.start >= at else []
                    at = span.end
            return "".join(out) + text[at:] if out else text

        return pd.Series([clean(t) for t in texts], dtype=object)

    return redact(F.col(text_col))
