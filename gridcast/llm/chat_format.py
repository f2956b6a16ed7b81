"""Chat formatting: conversations rendered by compiled templates, with the model's own words marked for the loss.

Templates are written in a small language without access to Python:

* ``{{ expression }}`` prints a value;
* ``{% for name in expression %} ... {% endfor %}`` repeats;
* ``{% if expression %} ... {% else %} ... {% endif %}`` chooses;
* ``{% generation %} ... {% endgeneration %}`` marks what a model is trained to write.

Expressions are names, ``name.field``, quoted strings, ``+``, ``==``, ``!=``
and the filters ``escape`` and ``trim``. A template is parsed into a syntax
tree, its constant parts are folded, and the tree becomes nested closures.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.session import ship_package

TURNS = (
    "{% for turn in turns %}<|im_start|>{{ turn.role | escape }}<|im_sep|>"
    "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}"
    "{% else %}{{ turn.text | escape }}{% endif %}<|im_end|>{% endfor %}"
)
#: Strings that steer common chat models; in a text they get a backslash after their first character.
CONTROL = ("<|im_start|>", "<|im_sep|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")

_REST = "|".join(sorted((re.escape(c[1:]) for c in CONTROL), key=len, reverse=True))
_ESCAPE = re.compile(rf"([<\[])(?=\\*(?:{_REST}))")
_UNESCAPE = re.compile(rf"([<\[])\\(?=\\*(?:{_REST}))")


def escape(text: str) -> str:
    """Break every control string in a text; ``unescape`` restores the text exactly."""
    return _ESCAPE.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(r"\1", text)


FILTERS: dict[str, Callable[[str], str]] = {"escape": escape, "trim": str.strip}


class TemplateError(ValueError):
    """The template is not part of the language."""


@dataclass(frozen=True)
class Constant:
    value: str | bool


@dataclass(frozen=True)
class Name:
    path: tuple[str, ...]


@dataclass(frozen=True)
class Apply:
    """An operator (+, ==, !=) or a filter with its operands."""

    what: str
    operands: tuple


@dataclass(frozen=True)
class Print:
    value: object


@dataclass(frozen=True)
class Block:
    """A for, if or generation block; ``other`` is the else branch."""

    kind: str
    value: object = None
    name: str = ""
    body: tuple = ()
    other: tuple = ()


_PIECES = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.DOTALL)
_TOKENS = re.compile(r"\s*(?:('[^']*'|\"[^\"]*\")|([A-Za-z_]\w*(?:\.[A-Za-z]\w*)*)|(==|!=|\+|\||\(|\)))")


class _Expression:
    """Recursive descent over the tokens of one expression: comparison, sum, filters, atom."""

    def __init__(self, source: str) -> None:
        self.source, self.tokens, at = source, [], 0
        source = source.rstrip()
        while at < len(source):
            if not (token := _TOKENS.match(source, at)):
                raise TemplateError(f"cannot read {source[at:]!r}")
            self.tokens.append(token.groups())
            at = token.end()

    def _take(self, *signs: str) -> str | None:
        if self.tokens and self.tokens[0][2] in signs:
            return self.tokens.pop(0)[2]
        return None

    def parse(self):
        value = self._comparison()
        if self.tokens:
            raise TemplateError(f"too much in {self.source!r}")
        return value

    def _comparison(self):
        left = self._sum()
        while sign := self._take("==", "!="):
            left = _fold(Apply(sign, (left, self._sum())))
        return left

    def _sum(self):
        left = self._filtered()
        while self._take("+"):
            left = _fold(Apply("+", (left, self._filtered())))
        return left

    def _filtered(self):
        value = self._atom()
        while self._take("|"):
            name = self.tokens.pop(0)[1] if self.tokens else None
            if name not in FILTERS:
                raise TemplateError(f"no such filter in {self.source!r}")
            value = _fold(Apply(name, (value,)))
        return value

    def _atom(self):
        if self._take("("):
            value = self._comparison()
            if not self._take(")"):
                raise TemplateError(f"missing ) in {self.source!r}")
            return value
        quoted, name, _ = self.tokens.pop(0) if self.tokens else (None, None, None)
        if quoted:
            return Constant(quoted[1:-1])
        if name:
            return Name(tuple(name.split(".")))
        raise TemplateError(f"value missing in {self.source!r}")


def _operate(what: str, values: list):
    if what == "+":
        return str(values[0]) + str(values[1])
    if what in ("==", "!="):
        return (values[0] == values[1]) == (what == "==")
    return FILTERS[what](str(values[0]))


def _fold(node: Apply):
    """Replace an operation on constants by its result."""
    if all(isinstance(x, Constant) for x in node.operands):
        return Constant(_operate(node.what, [x.value for x in node.operands]))
    return node


def parse_template(source: str) -> tuple:
    """Syntax tree of a template with constants folded: no branch on a constant and no two constant prints in a row."""
    pieces = [p for p in _PIECES.split(source) if p]
    body, end = _parse_body(pieces, 0, ())
    if end != len(pieces):
        raise TemplateError(f"unexpected {pieces[end]}")
    return body


def _parse_body(pieces: list[str], at: int, ends: tuple[str, ...]) -> tuple[tuple, int]:
    nodes: list = []

    def add(node) -> None:
        if isinstance(node, Print) and isinstance(node.value, Constant) and nodes and isinstance(nodes[-1], Print):
            if isinstance(before := nodes[-1].value, Constant):
                nodes[-1] = Print(Constant(str(before.value) + str(node.value.value)))
                return
        nodes.append(node)

    while at < len(pieces):
        piece = pieces[at]
        if piece.startswith("{{"):
            add(Print(_Expression(piece[2:-2]).parse()))
        elif piece.startswith("{%"):
            word, _, rest = piece[2:-2].strip().partition(" ")
            if word in ends:
                return tuple(nodes), at
            if word == "for" and (loop := re.fullmatch(r"\s*([A-Za-z]\w*)\s+in\s+(.+)", rest)):
                body, at = _parse_body(pieces, at + 1, ("endfor",))
                nodes.append(Block("for", _Expression(loop[2]).parse(), loop[1], body))
            elif word == "if":
                value, other = _Expression(rest).parse(), ()
                body, at = _parse_body(pieces, at + 1, ("else", "endif"))
                if at < len(pieces) and "else" in pieces[at]:
                    other, at = _parse_body(pieces, at + 1, ("endif",))
                if isinstance(value, Constant):
                    for node in body if value.value else other:
                        add(node)
                else:
                    nodes.append(Block("if", value, "", body, other))
            elif word == "generation":
                body, at = _parse_body(pieces, at + 1, ("endgeneration",))
                nodes.append(Block("generation", body=body))
            else:
                raise TemplateError(f"unexpected {piece}")
            if at >= len(pieces):
                raise TemplateError(f"{piece} is not closed")
        else:
            add(Print(Constant(piece)))
        at += 1
    return tuple(nodes), at


@dataclass
class Output:
    """Rendered text in parts, its length in code points, and the marked ranges."""

    parts: list[str] = field(default_factory=list)
    length: int = 0
    marks: list[tuple[int, int]] = field(default_factory=list)


def _value(node) -> Callable[[dict], object]:
    if isinstance(node, Constant):
        return lambda names: node.value
    if isinstance(node, Name):
        first, *rest = node.path

        def look_up(names: dict) -> object:
            value = names.get(first, "")
            for key in rest:
                value = value.get(key, "") if isinstance(value, dict) else ""
            return value

        return look_up
    operands = [_value(x) for x in node.operands]
    return lambda names: _operate(node.what, [x(names) for x in operands])


def _closure(nodes: tuple) -> Callable[[dict, Output], None]:
    steps = [_step(node) for node in nodes]

    def run(names: dict, out: Output) -> None:
        for step in steps:
            step(names, out)

    return run


def _step(node) -> Callable[[dict, Output], None]:
    if isinstance(node, Print):
        value = _value(node.value)

        def write(names: dict, out: Output) -> None:
            text = str(value(names))
            out.parts.append(text)
            out.length += len(text)

        return write
    body, other = _closure(node.body), _closure(node.other)
    if node.kind == "generation":

        def mark(names: dict, out: Output) -> None:
            start = out.length
            body(names, out)
            out.marks.append((start, out.length))

        return mark
    value = _value(node.value)
    if node.kind == "if":
        return lambda names, out: (body if value(names) else other)(names, out)

    def repeat(names: dict, out: Output) -> None:
        for item in value(names) or ():
            body({**names, node.name: item}, out)

    return repeat


@lru_cache(maxsize=64)
def compile_template(source: str) -> Callable[[list[dict]], tuple[str, list[tuple[int, int]]]]:
    """Turn a template into a function from turns (role, text) to the formatted text and its marked ranges."""
    run = _closure(parse_template(source))

    def render(turns: list[dict]) -> tuple[str, list[tuple[int, int]]]:
        out = Output()
        run({"turns": turns}, out)
        return "".join(out.parts), out.marks

    return render


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Read (role, text) of every turn back from text formatted with the ``TURNS`` template."""
    turns = []
    for part in formatted.split("<|im_start|>")[1:]:
        role, _, text = part.removesuffix("<|im_end|>").partition("<|im_sep|>")
        turns.append((unescape(role), unescape(text)))
    return turns


def format_conversations(turns: DataFrame, template: str = TURNS) -> DataFrame:
    """Format every conversation of (conv_id, turn, role, text): (conv_id, formatted, loss_marks).

    Turns are taken by number, those with equal numbers by role and text; null
    numbers come first. Null roles and texts are empty. Repeated rows are
    turns of their own, and rows with a null conv_id are one conversation.
    ``loss_marks`` are code point ranges (start, end) of what the model writes.
    Extra columns are ignored.
    """
    compile_template(template)
    ship_package(turns.sparkSession)
    grouped = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        format_turns = compile_template(template)
        for batch in batches:
            done = [
                format_turns([{"role": t["role"] or "", "text": t["text"] or ""} for t in row]) for row in batch.column("turns").to_pylist()
            ]
            marks = [[{"start": a, "end": b} for a, b in found] for _, found in done]
            mark = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array([t for t, _ in done], pa.string()), pa.array(marks, mark)],
                ["conv_id", "formatted", "loss_marks"],
            )

    kind = turns.schema["conv_id"].dataType.simpleString()
    return grouped.mapInArrow(render, f"conv_id {kind}, formatted string, loss_marks array<struct<start:bigint,end:bigint>>")


def describe_formatted(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back and digest them, to check that nothing was lost.

    Columns: conv_id; n_turns; turns_sha256 of role, newline, text, newline for
    each turn; loss_chars and loss_sha256 of the restored text under the loss
    marks; formatted_chars.
    """
    ship_package(formatted.sparkSession)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, marks in zip(batch.column("formatted").to_pylist(), batch.column("loss_marks").to_pylist(), strict=True):
                turns = read_turns(text)
                loss = "".join(unescape(text[m["start"] : m["end"]]) for m in marks)
                whole = "".join(f"{role}\n{said}\n" for role, said in turns)
                rows.append((len(turns), _sha256(whole), len(loss), _sha256(loss), len(text)))
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            columns = [pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)]
            names = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *columns], ["conv_id", *names])

    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.select("conv_id", "formatted", "loss_marks").mapInArrow(
        describe,
        f"conv_id {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint",
    )


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
