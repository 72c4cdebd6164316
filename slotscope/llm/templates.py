"""A small sandboxed template language, compiled to Python closures.

``{{ expression | filter }}`` prints a value. ``{% for x in xs %}``, ``{% if
test %}`` with ``elif`` and ``else``, and ``{% generation %}``, which marks what
a model has to produce, hold blocks that ``{% end... %}`` closes. Expressions
know names, item and attribute access to mappings, constants, comparisons, ``and``,
``or``, ``not``, ``+``, ``in`` and conditional values; nothing else of Python can
be reached. A compiled template yields its text piece by piece, so a loop over an
iterator runs in constant memory.
"""

from __future__ import annotations

import ast
import operator
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

TAG = re.compile(r"\{\{(.*?)\}\}|\{%-?\s*(.*?)\s*-?%\}", re.S)
COMPARE = {ast.Eq: operator.eq, ast.NotEq: operator.ne, ast.Lt: operator.lt, ast.LtE: operator.le,
           ast.Gt: operator.gt, ast.GtE: operator.ge, ast.In: lambda a, b: a in b,
           ast.NotIn: lambda a, b: a not in b, ast.Is: operator.is_, ast.IsNot: operator.is_not}

Piece = tuple[str, bool]
Render = Callable[[dict, bool], Iterator[Piece]]


class TemplateError(ValueError):
    """The template isn't valid."""


@dataclass
class Node:
    """Part of a template: text, print, for, if, else or generation."""

    kind: str
    value: object = None
    name: str = ""
    body: list[Node] = field(default_factory=list)
    other: list[Node] = field(default_factory=list)


def parse(source: str) -> list[Node]:
    """The template's syntax tree."""
    root = Node("root")
    stack, at = [(root, root.body)], 0
    for tag in TAG.finditer(source):
        if tag.start() > at:
            stack[-1][1].append(Node("text", source[at:tag.start()]))
        at = tag.end()
        if tag[1] is not None:
            stack[-1][1].append(Node("print", expression(tag[1])))
            continue
        word, _, rest = tag[2].partition(" ")
        top = stack[-1][0]
        if word == "for" and (loop := re.fullmatch(r"(\w+)\s+in\s+(.+)", rest, re.S)):
            node = Node("for", expression(loop[2]), loop[1])
        elif word in ("if", "elif"):
            node = Node("if", expression(rest))
        elif word == "generation":
            node = Node("generation")
        elif word == "else" and top.kind == "if":
            stack[-1] = (top, top.other)
            continue
        elif word in ("endfor", "endif", "endgeneration") and top.kind == word[3:]:
            stack.pop()
            while top.name == "elif":
                top, _ = stack.pop()
            continue
        else:
            raise TemplateError(f"unexpected tag: {tag[0]}")
        if word == "elif":
            if top.kind != "if":
                raise TemplateError("elif without if")
            node.name = "elif"
            top.other.append(node)
        else:
            stack[-1][1].append(node)
        stack.append((node, node.body))
    if len(stack) > 1:
        raise TemplateError(f"{stack[-1][0].kind} isn't closed")
    return [*root.body, Node("text", source[at:])]


def expression(source: str) -> ast.expr:
    try:
        return ast.parse(source.strip(), mode="eval").body
    except SyntaxError as error:
        raise TemplateError(f"bad expression: {source}") from error


@dataclass(frozen=True)
class Value:
    """A compiled expression; ``fixed`` if it needs no names."""

    get: Callable[[dict], object]
    fixed: bool


def evaluate(tree: ast.expr, filters: dict[str, Callable]) -> Value:
    """Compile an expression, and compute it at once if it is constant."""
    found = _closure(tree, filters)
    if found.fixed and not isinstance(tree, ast.Constant):
        result = found.get({})
        return Value(lambda scope: result, True)
    return found


def _closure(tree: ast.expr, filters: dict[str, Callable]) -> Value:
    def sub(*trees: ast.expr) -> tuple[list[Callable], bool]:
        parts = [evaluate(t, filters) for t in trees]
        return [p.get for p in parts], all(p.fixed for p in parts)

    match tree:
        case ast.Constant(value):
            return Value(lambda scope: value, True)
        case ast.Name(name):
            return Value(lambda scope: scope.get(name), False)
        case ast.Attribute(base, name):
            (get,), fixed = sub(base)
            return Value(lambda scope: _item(get(scope), name), fixed)
        case ast.Subscript(base, index):
            (get, at), fixed = sub(base, index)
            return Value(lambda scope: _item(get(scope), at(scope)), fixed)
        case ast.BinOp(left, ast.BitOr(), ast.Name(name)) if name in filters:
            (get,), fixed = sub(left)
            change = filters[name]
            return Value(lambda scope: change(get(scope)), fixed)
        case ast.BinOp(left, ast.Add(), right):
            (a, b), fixed = sub(left, right)
            return Value(lambda scope: a(scope) + b(scope), fixed)
        case ast.UnaryOp(ast.Not(), operand):
            (get,), fixed = sub(operand)
            return Value(lambda scope: not get(scope), fixed)
        case ast.BoolOp(kind, values):
            parts, fixed = sub(*values)
            stop = isinstance(kind, ast.Or)

            def either(scope: dict) -> object:
                for get in parts:
                    if bool(result := get(scope)) == stop:
                        break
                return result

            return Value(either, fixed)
        case ast.Compare(left, [kind], [right]) if type(kind) in COMPARE:
            (a, b), fixed = sub(left, right)
            test = COMPARE[type(kind)]
            return Value(lambda scope: test(a(scope), b(scope)), fixed)
        case ast.IfExp(test, body, other):
            (test, yes, no), fixed = sub(test, body, other)
            return Value(lambda scope: yes(scope) if test(scope) else no(scope), fixed)
    raise TemplateError(f"not allowed: {ast.unparse(tree)}")


def _item(base: object, key: object) -> object:
    """An entry of a mapping or list; nothing else has parts that a template can see."""
    if isinstance(base, dict):
        return base.get(key)
    if isinstance(base, (list, tuple)) and isinstance(key, int) and -len(base) <= key < len(base):
        return base[key]
    return None


def compile_template(source: str, filters: dict[str, Callable] | None = None) -> Callable[..., Iterator[Piece]]:
    """A function that renders the template with the names given to it.

    It yields pieces of text and whether each is inside ``generation``. Printed
    nulls are empty. In a loop, ``loop.index`` counts from 1, and ``loop.first``
    and ``loop.last`` tell where it is.
    """
    render = _block(parse(source), filters or {})
    return lambda **names: render(names, False)


def _block(nodes: list[Node], filters: dict[str, Callable]) -> Render:
    parts: list[str | Render] = []
    for node in nodes:
        part = _node(node, filters)
        if isinstance(part, str) and parts and isinstance(parts[-1], str):
            parts[-1] += part
        elif part != "":
            parts.append(part)

    def render(scope: dict, marked: bool) -> Iterator[Piece]:
        for part in parts:
            if isinstance(part, str):
                yield part, marked
            else:
                yield from part(scope, marked)

    return render


def _text(value: object) -> str:
    return "" if value is None else str(value)


def _node(node: Node, filters: dict[str, Callable]) -> str | Render:
    """Text if the node is constant, else a function that renders it."""
    if node.kind == "text":
        return node.value
    if node.kind == "generation":
        body = _block(node.body, filters)
        return lambda scope, marked: body(scope, True)
    value = evaluate(node.value, filters)
    if node.kind == "print":
        return _text(value.get({})) if value.fixed else lambda scope, marked: iter([(_text(value.get(scope)), marked)])
    body = _block(node.body, filters)
    if node.kind == "if":
        other = _block(node.other, filters)
        if value.fixed:
            return body if value.get({}) else other
        return lambda scope, marked: (body if value.get(scope) else other)(scope, marked)

    def loop(scope: dict, marked: bool) -> Iterator[Piece]:
        items, end = iter(value.get(scope) or ()), object()
        item, index = next(items, end), 0
        while item is not end:
            after, index = next(items, end), index + 1
            yield from body(scope | {node.name: item, "loop": {
                "index": index, "first": index == 1, "last": after is end}}, marked)
            item = after

    return loop
