"""A small, sandboxed template language for chat formats, compiled to Python closures.

    {{ message.role }}                              print a value
    {{ message.text | trim }}                       ... through a filter
    {% for message in messages %} ... {% endfor %}  with loop.first, loop.last, loop.index0
    {% if a == 'b' %} ... {% elif c %} ... {% else %} ... {% endif %}
    {% set name = value %}
    {% generation %} ... {% endgeneration %}        text that a model learns to write

A minus next to a tag's sign takes the white space beside it away. Values are
texts, whole numbers, true, false, none, lists and mappings; operators are or,
and, not, ==, !=, in and +. Templates reach only the values given to them: there
are no calls and no attributes of Python objects. A missing value prints as
nothing and counts as false.

Source becomes a syntax tree; whatever depends on constants only is computed
once, and branches that can never run are left out. Each remaining node becomes
a closure.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

TAG = re.compile(r"\{%(-?)\s*(.*?)\s*(-?)%\}|\{\{(-?)\s*(.*?)\s*(-?)\}\}", re.S)
TOKEN = re.compile(r"""\s*(?:('(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")|(\d+)|(\w+)|(==|!=|[|.+()\[\]]))""", re.S)
ESCAPES = {"n": "\n", "t": "\t", "r": "\r"}
WORDS = {"true": True, "false": False, "none": None}


class TemplateError(ValueError):
    """The template's source is not valid."""


@dataclass
class Output:
    """Rendered pieces, and the places of generated text as code points from the start."""

    pieces: list[str] = field(default_factory=list)
    length: int = 0
    generated: list[tuple[int, int]] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)


@dataclass(frozen=True)
class Constant:
    """A known value. All other nodes of the tree are tuples: a kind and its operands."""

    value: object


def as_text(value: object) -> str:
    """How a value prints."""
    return "" if value is None else value if isinstance(value, str) else str(value).lower() if isinstance(value, bool) else str(value)


def _member(of: object, key: object) -> object:
    if isinstance(of, Mapping):
        return of.get(key)
    if isinstance(of, list) and isinstance(key, int) and not isinstance(key, bool):
        return of[key] if key < len(of) else None
    return None


def _plus(a: object, b: object) -> object:
    return a + b if isinstance(a, int) and isinstance(b, int) else as_text(a) + as_text(b)


OPERATORS: dict[str, Callable] = {
    "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    "in": lambda a, b: a in b if isinstance(b, (list, Mapping)) else as_text(a) in as_text(b),
    "+": _plus,
    "member": _member,
    "not": lambda a: not a,
}
FILTERS: dict[str, Callable[[object], object]] = {
    "trim": lambda v: as_text(v).strip(),
    "upper": lambda v: as_text(v).upper(),
    "lower": lambda v: as_text(v).lower(),
    "length": lambda v: len(v) if isinstance(v, (str, list, Mapping)) else 0,
}


class _Expression:
    """Reads one expression of a tag."""

    def __init__(self, source: str, filters: Mapping[str, Callable]):
        self.tokens, self.filters, at = [], filters, 0
        while at < len(source.rstrip()):
            found = TOKEN.match(source, at)
            if not found:
                raise TemplateError(f"cannot read {source[at:]!r}")
            self.tokens.append(found)
            at = found.end()

    def peek(self) -> str | None:
        return self.tokens[0].group().strip() if self.tokens else None

    def take(self, wanted: str | None = None) -> re.Match:
        if not self.tokens or wanted not in (None, self.peek()):
            raise TemplateError(f"expected {wanted or 'a value'}, found {self.peek() or 'the end'}")
        return self.tokens.pop(0)

    def whole(self):
        value = self.either()
        if self.tokens:
            raise TemplateError(f"unexpected {self.peek()}")
        return value

    def either(self):
        left = self.both()
        while self.peek() == "or":
            self.take()
            left = ("or", left, self.both())
        return left

    def both(self):
        left = self.negated()
        while self.peek() == "and":
            self.take()
            left = ("and", left, self.negated())
        return left

    def negated(self):
        if self.peek() == "not":
            self.take()
            return ("not", self.negated())
        left = self.sum()
        while self.peek() in ("==", "!=", "in"):
            left = (self.take().group().strip(), left, self.sum())
        return left

    def sum(self):
        left = self.filtered()
        while self.peek() == "+":
            self.take()
            left = ("+", left, self.filtered())
        return left

    def filtered(self):
        value = self.place()
        while self.peek() == "|":
            self.take()
            name = self.take().group().strip()
            if name not in self.filters:
                raise TemplateError(f"no filter named {name}")
            value = ("filter", Constant(name), value)
        return value

    def place(self):
        value = self.atom()
        while self.peek() in (".", "["):
            if self.take().group().strip() == ".":
                value = ("member", value, Constant(self.take().group().strip()))
            else:
                value = ("member", value, self.either())
                self.take("]")
        return value

    def atom(self):
        token = self.take()
        text, number, word, _ = token.groups()
        if text is not None:
            return Constant(re.sub(r"\\(.)", lambda m: ESCAPES.get(m[1], m[1]), text[1:-1], flags=re.S))
        if number is not None:
            return Constant(int(number))
        if word is not None:
            return Constant(WORDS[word]) if word in WORDS else ("name", Constant(word))
        if token.group().strip() != "(":
            raise TemplateError(f"unexpected {token.group().strip()}")
        value = self.either()
        self.take(")")
        return value


def parse(source: str, filters: Mapping[str, Callable] = FILTERS) -> list:
    """Syntax tree of a template: a list of statements."""
    pieces, at, cut = [], 0, False
    for tag in TAG.finditer(source):
        text = source[at : tag.start()]
        text = text.lstrip() if cut else text
        before, statement, after, before_value, value, after_value = tag.groups()
        pieces += [("text", text.rstrip() if before or before_value else text), ("tag", statement) if value is None else ("value", value)]
        at, cut = tag.end(), bool(after or after_value)
    pieces.append(("text", source[at:].lstrip() if cut else source[at:]))
    statements, end = _block(pieces, filters, ())
    assert end == ""
    return statements


def _block(pieces: list, filters: Mapping[str, Callable], ends: tuple[str, ...]) -> tuple[list, str]:
    """Statements up to one of the ending tags, and that tag."""
    out = []

    def read(source: str):
        return _Expression(source, filters).whole()

    while pieces:
        kind, text = pieces.pop(0)
        word, _, rest = text.partition(" ")
        if kind == "text":
            out.append(("print", Constant(text)))
        elif kind == "value":
            out.append(("print", read(text)))
        elif word in ends:
            return out, text
        elif word == "for":
            name, between, values = rest.partition(" in ")
            if not between or not name.strip().isidentifier():
                raise TemplateError(f"cannot read {text!r}")
            out.append(("for", name.strip(), read(values), _block(pieces, filters, ("endfor",))[0]))
        elif word == "if":
            branches, end = [], text
            while end.partition(" ")[0] in ("if", "elif"):
                condition = read(end.partition(" ")[2])
                body, end = _block(pieces, filters, ("elif", "else", "endif"))
                branches.append((condition, body))
            if end == "else":
                branches.append((Constant(True), _block(pieces, filters, ("endif",))[0]))
            out.append(("if", branches))
        elif word == "set":
            name, between, value = rest.partition("=")
            if not between or not name.strip().isidentifier():
                raise TemplateError(f"cannot read {text!r}")
            out.append(("set", name.strip(), read(value)))
        elif word == "generation":
            out.append(("generation", _block(pieces, filters, ("endgeneration",))[0]))
        else:
            raise TemplateError(f"unexpected tag {text!r}")
    if ends:
        raise TemplateError(f"missing {ends[-1]}")
    return out, ""


def fold(node, constants: Mapping[str, object], filters: Mapping[str, Callable] = FILTERS):
    """The expression with everything that depends on constants only computed."""
    if isinstance(node, Constant):
        return node
    kind, *parts = node
    if kind == "name":
        return Constant(constants[parts[0].value]) if parts[0].value in constants else node
    parts = [fold(part, constants, filters) for part in parts]
    if kind in ("and", "or") and isinstance(parts[0], Constant):
        return parts[1] if bool(parts[0].value) == (kind == "and") else parts[0]
    if all(isinstance(part, Constant) for part in parts):
        return Constant(expression((kind, *parts), filters)({}))
    return (kind, *parts)


def fold_block(statements: list, constants: Mapping[str, object], filters: Mapping[str, Callable] = FILTERS) -> list:
    """The statements with constants folded, dead branches gone and neighbouring texts joined."""
    # A name that the template sets itself is not constant.
    constants = {name: value for name, value in constants.items() if name not in names_set(statements)}
    out: list = []
    for kind, *parts in statements:
        if kind == "print":
            made = [("print", fold(parts[0], constants, filters))]
        elif kind == "set":
            made = [("set", parts[0], fold(parts[1], constants, filters))]
        elif kind == "generation":
            made = [("generation", fold_block(parts[0], constants, filters))]
        elif kind == "for":
            inside = {k: v for k, v in constants.items() if k not in (parts[0], "loop")}
            made = [("for", parts[0], fold(parts[1], constants, filters), fold_block(parts[2], inside, filters))]
        else:
            branches = []
            for condition, body in parts[0]:
                condition = fold(condition, constants, filters)
                if not isinstance(condition, Constant) or condition.value:
                    branches.append((condition, fold_block(body, constants, filters)))
                if isinstance(condition, Constant) and condition.value:
                    break
            always = branches and isinstance(branches[0][0], Constant)
            made = branches[0][1] if always else [("if", branches)] if branches else []
        for statement in made:
            texts = [s[1].value if s[0] == "print" and isinstance(s[1], Constant) else None for s in (*out[-1:], statement)]
            if len(texts) == 2 and None not in texts:
                out[-1] = ("print", Constant(as_text(texts[0]) + as_text(texts[1])))
            elif texts[-1] != "":
                out.append(statement)
    return out


def names_set(statements: list) -> set[str]:
    """Names that the statements set, at any depth."""
    found: set[str] = set()
    for kind, *parts in statements:
        if kind == "set":
            found.add(parts[0])
        bodies = [parts[-1]] if kind in ("for", "generation") else [body for _, body in parts[0]] if kind == "if" else []
        found.update(*(names_set(body) for body in bodies))
    return found


def expression(node, filters: Mapping[str, Callable] = FILTERS) -> Callable[[dict], object]:
    """A closure that computes the expression from the names in scope."""
    if isinstance(node, Constant):
        return lambda scope, value=node.value: value
    kind, *parts = node
    if kind == "name":
        return lambda scope, name=parts[0].value: scope.get(name)
    if kind == "filter":
        apply, value = filters[parts[0].value], expression(parts[1], filters)
        return lambda scope: apply(value(scope))
    inner = [expression(part, filters) for part in parts]
    if kind == "and":
        return lambda scope: inner[0](scope) and inner[1](scope)
    if kind == "or":
        return lambda scope: inner[0](scope) or inner[1](scope)
    operator = OPERATORS[kind]
    if len(inner) == 1:
        return lambda scope: operator(inner[0](scope))
    left, right = inner
    return lambda scope: operator(left(scope), right(scope))


def block(statements: list, filters: Mapping[str, Callable] = FILTERS) -> Callable[[dict, Output], None]:
    """A closure that runs the statements."""
    steps = [_statement(statement, filters) for statement in statements]

    def run(scope: dict, out: Output) -> None:
        for step in steps:
            step(scope, out)

    return run


def _statement(statement: tuple, filters: Mapping[str, Callable]) -> Callable[[dict, Output], None]:
    kind, *parts = statement
    if kind == "print":
        if isinstance(parts[0], Constant):
            return lambda scope, out, text=as_text(parts[0].value): out.write(text)
        value = expression(parts[0], filters)
        return lambda scope, out: out.write(as_text(value(scope)))
    if kind == "set":
        name, value = parts[0], expression(parts[1], filters)
        return lambda scope, out: scope.__setitem__(name, value(scope))
    if kind == "for":
        return loop(parts[0], expression(parts[1], filters), block(parts[2], filters))
    if kind == "generation":
        body = block(parts[0], filters)

        def generation(scope: dict, out: Output) -> None:
            start = out.length
            body(scope, out)
            if out.length > start:
                out.generated.append((start, out.length))

        return generation
    branches = [(expression(condition, filters), block(body, filters)) for condition, body in parts[0]]

    def choose(scope: dict, out: Output) -> None:
        for condition, body in branches:
            if condition(scope):
                return body(scope, out)

    return choose


def loop(name: str, values: Callable[[dict], object], body: Callable[[dict, Output], None]) -> Callable[[dict, Output], None]:
    """A closure that runs the body for each value; ``loop_part`` in scope tells where a part of a list stands in the whole."""

    def run(scope: dict, out: Output) -> None:
        listed = values(scope)
        if not isinstance(listed, list):
            return
        start, size = scope.get("loop_part") or (0, len(listed))
        kept = {key: scope.get(key) for key in (name, "loop", "loop_part")}
        scope["loop_part"] = None
        for at, value in enumerate(listed, start):
            scope[name], scope["loop"] = value, {"index0": at, "first": at == 0, "last": at == size - 1}
            body(scope, out)
        scope.update(kept)

    return run


class Template:
    """A compiled template. ``constants`` are folded into it; ``filters`` are added to the usual ones."""

    def __init__(self, source: str, constants: Mapping[str, object] | None = None, filters: Mapping[str, Callable] | None = None):
        known = {**FILTERS, **(filters or {})}
        self.tree = fold_block(parse(source, known), constants or {}, known)
        loops = [i for i, s in enumerate(self.tree) if s[0] == "for" and s[2] == ("name", Constant("messages"))]
        at = loops[0] if loops else 0
        #: Whether a conversation can be rendered in parts: one loop over its messages, and nothing else depends on them.
        self.divides = len(loops) == 1 and "'messages'" not in repr([*self.tree[:at], self.tree[at][3], *self.tree[at + 1 :]]) and not names_set(self.tree)
        self._parts = [block(part, known) for part in (self.tree[:at], self.tree[at : at + 1], self.tree[at + 1 :])]

    def render(self, messages: list[dict], start: int = 0, size: int | None = None) -> tuple[str, list[tuple[int, int]]]:
        """Text and places of generated text.

        With ``start`` and ``size``, the messages are part of a conversation of that
        many, from that place on; the parts' texts follow each other without a gap.
        """
        size = len(messages) if size is None else size
        if (start, size) != (0, len(messages)) and not self.divides:
            raise ValueError("this template needs whole conversations")
        scope, out = {"messages": messages}, Output()
        before, turns, after = self._parts
        if start == 0:
            before(scope, out)
        scope["loop_part"] = (start, size) if self.divides else None
        turns(scope, out)
        scope["loop_part"] = None
        if start + len(messages) == size:
            after(scope, out)
        return "".join(out.pieces), out.generated
