"""Parse assignments in source code and configuration text, and trace each literal to the names it is assigned to."""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

# Sensitivity weights by name suffix: how likely the name is to hold a secret. The first match wins.
_SENSITIVE_SUFFIXES = (
    (
        0.0,
        r"(?:public|pub|primary|foreign|sort|partition|cache)_key|(?:page|next|eos|bos|pad|unk)_token",
    ),
    (
        1.0,
        r"[a-z]*(?:password|passwd|passphrase|secret)|(?:api|access|secret|private|signing|encryption)_?key",
    ),
    (
        0.9,
        r"[a-z]*token|pwd|pass|credentials?|authorization|(?:auth|license|master|session|app|client)_?key",
    ),
    (0.55, r"key|auth|salt|dsn|connection_string"),
)
_SENSITIVE_NAME_PATTERNS = [
    (weight, re.compile(rf"(?:^|_)(?:{suffixes})(?:_value)?$"))
    for weight, suffixes in _SENSITIVE_SUFFIXES
]
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")

_NAME = r"[A-Za-z_][\w.-]*+"
_TERM = rf"""[bfru]?(?:"(?:[^"\\\n]|\\.)*+"|'(?:[^'\\\n]|\\.)*+'|`[^`\n]*+`)|(?:\$\{{\w+\}}|[^\s"'`,;<>()\[\]{{}}])++"""
_VALUE = re.compile(rf"(?P<term>{_TERM})(?P<after>[ \t]*[+.][ \t]*|[(\[])?")
_TARGET = re.compile(
    rf"""<(?P<element>{_NAME})>
    | (?<![\w.-])(?:
        --(?P<flag>{_NAME})(?:=|[ ](?!-))
        | (?P<name>{_NAME})["']?\]?(?:(?:[ ]?:[ ]?[\w\[\]]++[ ])?[ \t]*+(?::=|=>|=(?!=))|[ \t]*+:(?![:/]))[ \t]*+
    )""",
    re.VERBOSE | re.ASCII,
)
_ASSIGNMENT_SYNTAX = re.compile(r"[=:<-](?<![^-]-)")
_QUOTED = re.compile(r"""[bfru]?["'`]""")
_REFERENCE = re.compile(r"\$?\{([\w.]+)\}|\$(\w+)|%\((\w+)\)s")
_CHARACTER_CLASSES = [
    re.compile(pattern) for pattern in (r"[a-z]", r"[A-Z]", r"[0-9]", r"[!#-&*+/=?@^~]")
]


@dataclass
class Assignment:
    """A ``name = value`` assignment, with its literal spans and the earlier assignments it references.

    ``length`` and ``kinds`` (character classes) describe the full value after constant substitution.
    """

    name: str
    literals: list[tuple[int, int, bool]] = field(default_factory=list)
    reads: list["Assignment"] = field(default_factory=list)
    length: float = 0.0
    kinds: set[int] = field(default_factory=set)
    target: "Assignment | None" = None

    def add_literal(self, text: str, start: int, end: int, quoted: bool) -> None:
        if start < end:
            self.literals.append((start, end, quoted))
            self.length += end - start
            self.kinds.update(
                class_id
                for class_id, pattern in enumerate(_CHARACTER_CLASSES)
                if pattern.search(text, start, end)
            )

    def add_constant(self, constant: "Assignment") -> None:
        self.reads.append(constant)
        self.length += constant.length
        self.kinds |= constant.kinds


def sensitivity(name: str) -> float:
    """Score from 0 to 1 how likely a name such as ``dbPassword`` or ``AWS_SECRET_KEY`` is to hold a secret."""
    normalized_name = "_".join(_NAME_WORD.findall(name)).lower()
    return next(
        (
            weight
            for weight, pattern in _SENSITIVE_NAME_PATTERNS
            if pattern.search(normalized_name)
        ),
        0.0,
    )


def find_sensitive_literals(text: str) -> Iterator[dict]:
    """Yield each literal assigned to a sensitive name, directly or via constants, with its most sensitive target."""
    for assignment in reversed(list(_parse_assignments(text))):
        weight = sensitivity(assignment.name)
        target = assignment
        if assignment.target and sensitivity(assignment.target.name) > weight:
            weight = sensitivity(assignment.target.name)
            target = assignment.target
        if not weight:
            continue
        for constant in assignment.reads:
            if constant.target is None or sensitivity(constant.target.name) < weight:
                constant.target = target
        target_info = {
            "name": target.name,
            "sensitivity": weight,
            "length": target.length,
            "kinds": len(target.kinds),
        }
        for start, end, quoted in assignment.literals:
            yield {
                "start": start,
                "end": end,
                "literal": text[start:end],
                "quoted": quoted,
                **target_info,
            }


def find_candidate_lines(text: str) -> Iterator[tuple[int, int]]:
    """Yield the span of each line containing ``=``, ``:``, ``<`` or ``--``. Only these can contain assignments."""
    end = 0
    while match := _ASSIGNMENT_SYNTAX.search(text, end):
        if (end := text.find("\n", match.end())) < 0:
            end = len(text)
        yield text.rfind("\n", 0, match.start()) + 1, end


def _parse_assignments(text: str) -> Iterator[Assignment]:
    """Yield assignments in source order, resolving each referenced name to its most recent assignment."""
    constants: dict[str, Assignment] = {}
    for position, end in find_candidate_lines(text):
        while target := _TARGET.search(text, position, end):
            assignment = Assignment(target[target.lastgroup])
            position = _parse_value(assignment, text, target.end(), constants)
            constants[assignment.name] = assignment
            yield assignment


def _parse_value(
    assignment: Assignment, text: str, position: int, constants: dict[str, Assignment]
) -> int:
    """Add terms concatenated with ``+`` or ``.`` and return the end offset. Stop at a call or subscript."""
    while term := _VALUE.match(text, position):
        position = term.end()
        if term["after"] in ("(", "["):
            break
        _add_term(assignment, text, *term.span("term"), constants)
        if not term["after"]:
            break
    return position


def _add_term(
    assignment: Assignment,
    text: str,
    start: int,
    end: int,
    constants: dict[str, Assignment],
) -> None:
    if quote := _QUOTED.match(text, start, end):
        start, end = quote.end(), end - 1
    elif all(name in constants for name in text[start:end].split("+")):
        for name in text[start:end].split("+"):
            assignment.add_constant(constants[name])
        return
    for reference in _REFERENCE.finditer(text, start, end):
        if constant := constants.get(reference[reference.lastindex]):
            assignment.add_literal(text, start, reference.start(), bool(quote))
            assignment.add_constant(constant)
            start = reference.end()
    assignment.add_literal(text, start, end, bool(quote))
