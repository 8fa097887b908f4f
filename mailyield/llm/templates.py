"""A chat template compiler: parses source to a syntax tree, folds constants and emits closures.

The language is a minimal Jinja dialect::

    {{ expression }}    {# comment #}    {% for name in expression %} {% endfor %}
    {% if expression %} {% elif expression %} {% else %} {% endif %}
    {% generation %} what the model is trained to write {% endgeneration %}

A dash inside a tag delimiter strips the whitespace on that side. Expressions support literals,
names, ``a.key`` or ``a['key']``, ``+``, numeric ``%``, comparisons, ``in``, ``and``, ``or``,
``not``, ``a if b else c`` and calls to caller-provided functions.

Templates are sandboxed by construction. Nothing is passed to ``eval``, dot access only looks up
dictionary keys, and no operation can grow a value more than linearly in the template's length.
"""

import ast
import operator
import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field, replace
from itertools import groupby
from typing import Any

Scope = Mapping[str, Any]
Functions = Mapping[str, Callable]


class TemplateError(ValueError):
    """Raised when a template is malformed or uses an unsupported feature."""


@dataclass(frozen=True)
class Constant:
    """A value known at compile time."""

    value: Any


@dataclass(frozen=True)
class Name:
    """A variable looked up at render time."""

    name: str


@dataclass(frozen=True)
class Apply:
    """A call to an operator or function that has no side effects."""

    function: Callable
    arguments: tuple["Node", ...]


@dataclass(frozen=True)
class Conditional:
    """A conditional expression or block; only the selected branch is evaluated."""

    test: "Node"
    then: "Node"
    otherwise: "Node"


@dataclass(frozen=True)
class Output:
    """Writes a value to the output."""

    value: "Node"


@dataclass(frozen=True)
class Block:
    """A sequence of statements."""

    statements: tuple["Node", ...] = ()


@dataclass(frozen=True)
class Loop:
    """Runs its body for each item, with ``loop.index0``, ``index``, ``first`` and ``last`` set."""

    target: str
    items: "Node"
    body: "Node"


@dataclass(frozen=True)
class Generation:
    """Marks its body's output as a generation span."""

    body: "Node"


Node = Constant | Name | Apply | Conditional | Output | Block | Loop | Generation


@dataclass
class RenderBuffer:
    """Accumulates rendered text and its generation spans, as code point offsets."""

    pieces: list[str] = field(default_factory=list)
    spans: list[tuple[int, int]] = field(default_factory=list)
    length: int = 0


def _get_item(container: Any, key: Any) -> Any:
    if not isinstance(container, dict) or key not in container:
        raise TemplateError(f"there is no key {key!r}")
    return container[key]


def _remainder(number: Any, divisor: Any) -> int:
    # Require an integer: on a string, % formatting could produce arbitrarily large output.
    return operator.index(number) % divisor


_OPERATORS = {
    ast.Add: operator.add,
    ast.Mod: _remainder,
    ast.Eq: operator.eq,
    ast.NotEq: operator.ne,
    ast.Lt: operator.lt,
    ast.LtE: operator.le,
    ast.Gt: operator.gt,
    ast.GtE: operator.ge,
    ast.In: lambda item, container: item in container,
    ast.NotIn: lambda item, container: item not in container,
}
_LITERALS = {"true": True, "false": False, "none": None}
_TAG_PATTERN = re.compile(r"(\{\{.*?\}\}|\{%.*?%\}|\{#.*?#\})", re.DOTALL)
_END_OF_TEMPLATE = "end of template"


def parse(source: str, functions: Functions) -> Block:
    """Parse a template into a syntax tree, allowing calls to the given functions."""
    return _Parser(_tokenize(source), functions).block(_END_OF_TEMPLATE)[0]


def fold_constants(node: Node, constants: Scope) -> Node:
    """Return the tree with constant expressions evaluated and adjacent constant outputs merged."""
    match node:
        case Name(name) if name in constants:
            return Constant(constants[name])
        case Apply(function, arguments):
            folded = tuple(
                fold_constants(argument, constants) for argument in arguments
            )
            if all(isinstance(argument, Constant) for argument in folded):
                return Constant(function(*(argument.value for argument in folded)))
            return Apply(function, folded)
        case Conditional(test, then, otherwise):
            if isinstance(test := fold_constants(test, constants), Constant):
                return fold_constants(then if test.value else otherwise, constants)
            return Conditional(
                test,
                fold_constants(then, constants),
                fold_constants(otherwise, constants),
            )
        case Output(value):
            return Output(fold_constants(value, constants))
        case Block(statements):
            return _merge_constant_outputs(
                [fold_constants(statement, constants) for statement in statements]
            )
        case Loop(target, items, body):
            unshadowed = {
                name: constants[name] for name in constants.keys() - {target, "loop"}
            }
            return replace(
                node,
                items=fold_constants(items, constants),
                body=fold_constants(body, unshadowed),
            )
        case Generation(body):
            return Generation(fold_constants(body, constants))
    return node


def compile_node(
    node: Node, names: frozenset[str]
) -> Callable[[Scope, RenderBuffer], Any]:
    """Compile a node into a closure, raising ``TemplateError`` for variables not in ``names``."""
    match node:
        case Constant(value):
            return lambda scope, out: value
        case Name(name) if name in names:
            return lambda scope, out: scope[name]
        case Apply(function, arguments):
            arg_fns = [compile_node(argument, names) for argument in arguments]
            return lambda scope, out: function(
                *[arg_fn(scope, out) for arg_fn in arg_fns]
            )
        case Conditional(test, then, otherwise):
            test_fn, then_fn, else_fn = (
                compile_node(child, names) for child in (test, then, otherwise)
            )
            return lambda scope, out: (then_fn if test_fn(scope, out) else else_fn)(
                scope, out
            )
        case Output(value):
            return _compile_output(compile_node(value, names))
        case Block(statements):
            statement_fns = [compile_node(statement, names) for statement in statements]
            return lambda scope, out: [
                statement_fn(scope, out) for statement_fn in statement_fns
            ]
        case Loop(target, items, body):
            body_fn = compile_node(body, names | {target, "loop"})
            return _compile_loop(target, compile_node(items, names), body_fn)
        case Generation(body):
            return _compile_generation(compile_node(body, names))
    raise TemplateError(f"{node.name} is not defined here")


def loop_state(index: int, length: int) -> dict[str, Any]:
    """Return the ``loop`` variable for the given zero-based index."""
    is_last = index == length - 1
    return {"index0": index, "index": index + 1, "first": index == 0, "last": is_last}


def _compile_output(value_fn: Callable) -> Callable:
    def render_output(scope: Scope, out: RenderBuffer) -> None:
        out.pieces.append(text := str(value_fn(scope, out)))
        out.length += len(text)

    return render_output


def _compile_loop(target: str, items_fn: Callable, body_fn: Callable) -> Callable:
    def render_loop(scope: Scope, out: RenderBuffer) -> None:
        values = items_fn(scope, out)
        for index, value in enumerate(values):
            body_fn(
                {**scope, target: value, "loop": loop_state(index, len(values))}, out
            )

    return render_loop


def _compile_generation(body_fn: Callable) -> Callable:
    def render_generation(scope: Scope, out: RenderBuffer) -> None:
        start = out.length
        num_prior_spans = len(out.spans)
        body_fn(scope, out)
        # The outer span replaces any nested spans.
        out.spans[num_prior_spans:] = [(start, out.length)]

    return render_generation


def _merge_constant_outputs(statements: list[Node]) -> Block:
    def is_constant_output(statement: Node) -> bool:
        return isinstance(statement, Output) and isinstance(statement.value, Constant)

    flattened = [
        s
        for node in statements
        for s in (node.statements if type(node) is Block else [node])
    ]
    merged: list[Node] = []
    for is_constant, group in groupby(flattened, is_constant_output):
        merged += (
            [Output(Constant("".join(str(s.value.value) for s in group)))]
            if is_constant
            else group
        )
    return Block(tuple(merged))


def _tokenize(source: str) -> Iterator[tuple[str, str]]:
    """Yield (kind, content) tokens. A statement's kind is its leading keyword."""
    parts = ["", *_TAG_PATTERN.split(source), ""]
    for previous_tag, text, tag in zip(
        parts[::2], parts[1::2], parts[2::2], strict=False
    ):
        if re.search(r"\{[{%#]", text):
            raise TemplateError(f"a tag is not closed in {text!r}")
        text = text.lstrip() if previous_tag[-3:-2] == "-" else text
        if text := text.rstrip() if tag[2:3] == "-" else text:
            yield "plain text", text
        content = tag[2:-2].removeprefix("-").removesuffix("-").strip()
        if tag.startswith("{{"):
            yield "output tag", content
        elif tag.startswith("{%"):
            yield re.fullmatch(r"(\w*)\s*(.*)", content, re.DOTALL).groups()
    yield _END_OF_TEMPLATE, ""


@dataclass
class _Parser:
    tokens: Iterator[tuple[str, str]]
    functions: Functions
    in_loop: bool = False

    def block(self, *terminators: str) -> tuple[Block, str, str]:
        """Parse up to a terminator token; return the block and that token's kind and content."""
        statements = []
        kind, content = next(self.tokens)
        while kind not in terminators:
            statements.append(self._statement(kind, content))
            kind, content = next(self.tokens)
        return Block(tuple(statements)), kind, content

    def _statement(self, kind: str, content: str) -> Node:
        match kind:
            case "plain text":
                return Output(Constant(content))
            case "output tag":
                return Output(self._expression(content))
            case "generation":
                return Generation(self.block("endgeneration")[0])
            case "if":
                then, terminator, next_test = self.block("elif", "else", "endif")
                if terminator == "elif":
                    return Conditional(
                        self._expression(content),
                        then,
                        self._statement("if", next_test),
                    )
                otherwise = self.block("endif")[0] if terminator == "else" else Block()
                return Conditional(self._expression(content), then, otherwise)
            case "for" if self.in_loop:
                raise TemplateError(
                    "loops cannot be nested, as their work would multiply"
                )
            case "for" if header := re.fullmatch(
                r"(\w+)\s+in\s+(.+)", content, re.DOTALL
            ):
                body = replace(self, in_loop=True).block("endfor")[0]
                return Loop(header[1], self._expression(header[2]), body)
        raise TemplateError(f"unexpected {kind} {content}".strip())

    def _expression(self, source: str) -> Node:
        try:
            return self._convert(ast.parse(f"({source})", mode="eval").body)
        except SyntaxError as error:
            raise TemplateError(f"{source!r} is no expression") from error

    def _convert(self, tree: ast.expr) -> Node:
        """Convert a Python expression AST to a template node, rejecting syntax not listed here."""

        def build_call(function: Callable, *arguments: ast.expr) -> Apply:
            return Apply(function, tuple(map(self._convert, arguments)))

        match tree:
            case ast.Constant(str() | int() | None as value):
                return Constant(value)
            case ast.Name(name):
                return Constant(_LITERALS[name]) if name in _LITERALS else Name(name)
            case ast.List([_, *_] as items) | ast.Tuple([_, *_] as items):
                return build_call(lambda *values: values, *items)
            case ast.Attribute(container, key):
                return build_call(_get_item, container, ast.Constant(key))
            case ast.Subscript(container, key):
                return build_call(_get_item, container, key)
            case ast.UnaryOp(ast.Not(), operand):
                return build_call(operator.not_, operand)
            case ast.BinOp(a, op, b) | ast.Compare(a, [op], [b]) if (
                type(op) in _OPERATORS
            ):
                return build_call(_OPERATORS[type(op)], a, b)
            case ast.BoolOp(op, [first, *others]):
                rest = build_call(
                    bool, ast.BoolOp(op, others) if others[1:] else others[0]
                )
                if isinstance(op, ast.And):
                    return Conditional(self._convert(first), rest, Constant(False))
                return Conditional(self._convert(first), Constant(True), rest)
            case ast.IfExp(test, then, otherwise):
                return Conditional(*map(self._convert, (test, then, otherwise)))
            case ast.Call(ast.Name(name), arguments, []) if name in self.functions:
                return build_call(self.functions[name], *arguments)
        raise TemplateError(f"{ast.unparse(tree)} is not allowed in a template")
