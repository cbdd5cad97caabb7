"""License families and SPDX license expression evaluation."""

import re
from typing import NamedTuple


class LicenseFamily(NamedTuple):
    """A license family's restriction score (0 to 1), SPDX id prefixes and notice phrases."""

    restriction: float
    id_prefixes: tuple[str, ...]
    phrases: tuple[str, ...]


UNKNOWN = "unknown"

# License families by label, ordered from least to most restrictive.
FAMILIES = {
    "public-domain": LicenseFamily(
        0.1,
        ("cc0", "unlicense", "0bsd"),
        ("cc0 1 0", "released into the public domain"),
    ),
    "mit": LicenseFamily(
        0.2,
        ("mit",),
        ("mit license", "mit licence", "permission is hereby granted free of charge"),
    ),
    "isc": LicenseFamily(0.2, ("isc",), ("isc license",)),
    "zlib": LicenseFamily(0.2, ("zlib",), ("zlib license",)),
    "bsd": LicenseFamily(
        0.2,
        ("bsd",),
        ("bsd license", "redistribution and use in source and binary forms"),
    ),
    "apache": LicenseFamily(0.2, ("apache",), ("apache license", "apache licence")),
    "cc-by": LicenseFamily(0.3, ("cc-by",), ("cc by", "creative commons attribution")),
    "mpl": LicenseFamily(0.4, ("mpl",), ("mozilla public license",)),
    "epl": LicenseFamily(0.4, ("epl",), ("eclipse public license",)),
    "lgpl": LicenseFamily(
        0.4,
        ("lgpl",),
        ("gnu lesser general public license", "gnu library general public license"),
    ),
    "cc-by-sa": LicenseFamily(
        0.6, ("cc-by-sa",), ("cc by sa", "attribution sharealike")
    ),
    "gfdl": LicenseFamily(0.6, ("gfdl",), ("gnu free documentation license",)),
    "gpl": LicenseFamily(0.6, ("gpl",), ("gnu general public license", "gnu gpl")),
    "agpl": LicenseFamily(0.7, ("agpl",), ("gnu affero general public license",)),
    "cc-by-nd": LicenseFamily(
        0.8, ("cc-by-nd",), ("cc by nd", "attribution noderivatives")
    ),
    "cc-by-nc": LicenseFamily(
        0.9, ("cc-by-nc",), ("cc by nc", "attribution noncommercial")
    ),
    "all-rights-reserved": LicenseFamily(1.0, (), ("all rights reserved",)),
    UNKNOWN: LicenseFamily(1.0, (), ()),
}

# Linking exceptions, which lower the GPL's restriction score to that of the LGPL.
_LINKING_EXCEPTIONS = (
    "classpath-exception",
    "gcc-exception",
    "llvm-exception",
    "linux-syscall-note",
)

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(r"[ \t]*([()]|[a-z0-9]+(?:[.:-][a-z0-9]+)*\+?)")
_LABELS = {
    prefix: label for label, family in FAMILIES.items() for prefix in family.id_prefixes
}
_PREFIX = re.compile(
    f"(?:{'|'.join(sorted(_LABELS, key=len, reverse=True))})(?![a-z0-9])"
)


class LicenseTerms(NamedTuple):
    """An expression's least restrictive license choice, its restriction score, and all referenced families."""

    choice: str
    restriction: float
    labels: frozenset[str]


def parse_expression(text: str, start: int = 0) -> tuple[list[str], int]:
    """Parse the SPDX expression at `start` in lowercased text, returning its postfix tokens and end offset.

    Uses the shunting-yard algorithm. Parsing stops at the end of the line or before the first
    unexpected token. An incomplete expression returns no tokens.
    """
    output: list[str] = []
    operator_stack: list[str] = []
    expect_operand, depth = True, 0
    while match := _TOKEN.match(text, start):
        token = match[1]
        if expect_operand and token == "(":
            operator_stack.append(token)
            depth += 1
        elif expect_operand and token != ")" and token not in _PRECEDENCE:
            output.append(token)
            expect_operand = False
        elif not expect_operand and token in _PRECEDENCE:
            while (
                operator_stack
                and _PRECEDENCE.get(operator_stack[-1], 0) >= _PRECEDENCE[token]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token)
            expect_operand = True
        elif not expect_operand and token == ")" and depth:
            output.extend(iter(operator_stack.pop, "("))
            depth -= 1
        else:
            break
        start = match.end()
    return [] if expect_operand or depth else output + operator_stack[::-1], start


def evaluate(postfix: list[str]) -> LicenseTerms:
    """Evaluate a postfix SPDX expression. An empty expression evaluates to unknown terms.

    `or` picks the less restrictive operand, `and` requires both, and `with` applies an exception.
    """
    stack: list[LicenseTerms] = []
    for token in postfix or [UNKNOWN]:
        if token in _PRECEDENCE:
            right, left = stack.pop(), stack.pop()
            stack.append(_combine(token, left, right))
        else:
            label = _LABELS[prefix[0]] if (prefix := _PREFIX.match(token)) else UNKNOWN
            stack.append(
                LicenseTerms(token, FAMILIES[label].restriction, frozenset([label]))
            )
    return stack.pop()


def _combine(operator: str, left: LicenseTerms, right: LicenseTerms) -> LicenseTerms:
    if operator == "or":
        return min(left, right, key=lambda terms: terms.restriction)._replace(
            labels=left.labels | right.labels
        )
    choice = f"{left.choice} {operator} {right.choice}"
    if operator == "and":
        return LicenseTerms(
            choice, max(left.restriction, right.restriction), left.labels | right.labels
        )
    has_linking_exception = right.choice.startswith(
        _LINKING_EXCEPTIONS
    ) and left.labels == {"gpl"}
    return LicenseTerms(
        choice,
        FAMILIES["lgpl"].restriction if has_linking_exception else left.restriction,
        left.labels,
    )
