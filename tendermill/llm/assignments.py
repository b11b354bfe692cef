"""Parse assignments in source code and configuration files into bindings of names to literals."""

import re
from dataclasses import dataclass, field

_ASSIGNMENT_TARGET = re.compile(
    r"""
    <(?P<element>[A-Za-z_][\w.:-]*+)>(?P<content>[^<>\n]++)(?=</(?P=element)>)
    | (?<![\w.$-]) -*+ \$? (?P<name>[A-Za-z_][\w.-]*+) ["'\]]{0,2} [ \t]*+
      (?: :[ \t]*+ &?[A-Za-z_][\w.\[\]]*+ [ \t]++ (?==) )?
      (?P<operator> := | => | \+= | =(?!=) | :(?!:|//) ) [ \t]*+ (?:\(\s*+(?=["']))?
    """,
    re.VERBOSE,
)
_TERM = re.compile(
    r"""
    [bfru]{0,2} (?: (?P<fence>\"\"\"|''') (?P<long>(?s:.*?)) (?P=fence)
                  | (?P<quote>["'`]) (?P<quoted>(?:\\.|(?!(?P=quote))[^\\\n])*+) (?P=quote) )
    | (?P<bare> (?:\$\{\w+\}|[^\s"'`,;&?()<>\[\]{}=])++ (?:={1,2}(?![^\s,;"']))? ) (?![(\[=])
    """,
    re.VERBOSE,
)
_CONCAT_OPERATOR = re.compile(r"""[ \t]*+[+.]\s*+|[ \t]*+(?:\\\n\s*+)?(?=["'])""")
_CONCAT_OPERATOR_IN_BRACKETS = re.compile(r"""\s*+\+\s*+|\s*+(?=["'])""")
_INTERPOLATION = re.compile(r"\$?\{([\w.]+)\}|\$(\w+)")

# In `name="db.password" value="..."` and its YAML and JSON forms, the first pair supplies the second pair's name.
_NAMING_KEYS = ("name", "key")
_VALUE_KEY = "value"


@dataclass(eq=False)
class Binding:
    """A name and the parts concatenated to form its value: literal text spans and references to earlier bindings."""

    name: str
    literals: list[tuple[int, int]] = field(default_factory=list)
    operands: list["Binding"] = field(default_factory=list)
    quoted: bool = False


def _add_literal(
    binding: Binding, text: str, start: int, end: int, scope: dict[str, Binding]
) -> None:
    """Add a literal span to the binding, splitting out interpolated variables found in ``scope`` as operands."""
    for reference in _INTERPOLATION.finditer(text, start, end):
        if operand := scope.get(reference[1] or reference[2]):
            binding.operands.append(operand)
            binding.literals += [(start, reference.start())] * (
                start < reference.start()
            )
            start = reference.end()
    binding.literals += [(start, end)] * (start < end)


def _read_value(
    binding: Binding, text: str, target: re.Match, scope: dict[str, Binding]
) -> int:
    """Parse the concatenation after ``target``. Return the end of a leading unquoted literal, or else of ``target``."""
    concat_pattern = (
        _CONCAT_OPERATOR_IN_BRACKETS if "(" in target[0] else _CONCAT_OPERATOR
    )
    position = unquoted_end = target.end()
    while term := _TERM.match(text, position):
        if not term["bare"]:
            binding.quoted = True
            _add_literal(
                binding, text, *term.span("long" if term["fence"] else "quoted"), scope
            )
        elif all(name in scope for name in term["bare"].rstrip("+").split("+")):
            binding.operands += [
                scope[name] for name in term["bare"].rstrip("+").split("+")
            ]
        elif position == target.end():
            unquoted_end = term.end()
            _add_literal(binding, text, *term.span(), scope)
        if not (concat_match := concat_pattern.match(text, term.end())):
            break
        position = concat_match.end()
    return unquoted_end


def parse_bindings(text: str) -> list[Binding]:
    """Parse the text's assignments in order, resolving variables to the bindings in scope at that point.

    Supports ``=``, ``:=``, ``=>``, ``+=`` and ``:`` with quoted, subscripted or typed names, and simple XML elements.
    Assignments inside string literals, such as connection strings, are included. Calls and lookups bind no value.
    """
    bindings: list[Binding] = []
    scope: dict[str, Binding] = {}
    unquoted_end = 0
    for target in _ASSIGNMENT_TARGET.finditer(text):
        if target.start() < unquoted_end:
            continue
        binding = Binding(target["element"] or target["name"])
        if (
            binding.name == _VALUE_KEY
            and bindings
            and bindings[-1].name in _NAMING_KEYS
            and bindings[-1].literals
        ):
            start, end = bindings[-1].literals.pop()
            binding.name = text[start:end]

        if target["element"]:
            _add_literal(binding, text, *target.span("content"), scope)
        else:
            unquoted_end = _read_value(binding, text, target, scope)
        if target["operator"] == "+=" and binding.name in scope:
            binding.operands.append(scope[binding.name])
        scope[binding.name] = binding
        bindings.append(binding)
    return bindings
