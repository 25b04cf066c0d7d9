"""Parse and score SPDX license expressions such as ``MIT OR (GPL-2.0-only WITH Classpath-exception-2.0)``."""

from __future__ import annotations

import re
from typing import NamedTuple

# Reuse restriction score per license family, from permissive (near 0) to fully restricted (1).
RESTRICTION_SCORES = {
    "public-domain": 0.05,
    "mit": 0.2,
    "bsd": 0.2,
    "isc": 0.2,
    "zlib": 0.2,
    "apache": 0.25,
    "cc-by": 0.3,
    "mpl": 0.5,
    "epl": 0.5,
    "lgpl": 0.55,
    "cc-by-sa": 0.6,
    "gfdl": 0.65,
    "gpl": 0.7,
    "agpl": 0.8,
    "cc-by-nd": 0.85,
    "cc-by-nc": 0.9,
    "unknown": 0.9,
    "proprietary": 1.0,
}
# A license exception (WITH) reduces the restriction score by this fraction.
EXCEPTION_DISCOUNT = 0.25

# Identifiers that are not prefixed with their family name.
_FAMILY_ALIASES = {"cc0": "public-domain", "unlicense": "public-domain", "0bsd": "bsd"}
_OPERATOR_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(r"[()]|[^\s()]+")


class LicenseTerms(NamedTuple):
    """The license families in an expression and the lowest restriction score that satisfies it."""

    families: frozenset[str]
    restriction: float


def get_license_family(identifier: str) -> str:
    """Return the family for a lowercase identifier by longest prefix match, or ``unknown`` if none matches."""
    parts = identifier.rstrip("+").split("-")[:3]
    for prefix in ("-".join(parts[:length]) for length in range(len(parts), 0, -1)):
        if (family := _FAMILY_ALIASES.get(prefix, prefix)) in RESTRICTION_SCORES:
            return family
    return "unknown"


def to_postfix(expression: str) -> list[str]:
    """Convert an expression to postfix notation using Dijkstra's shunting-yard algorithm.

    Operator precedence is WITH, then AND, then OR. Raises ValueError if the expression is malformed.
    """
    output = []
    operator_stack = []
    expects_operand = True
    for token in _TOKEN.findall(expression.lower()):
        if expects_operand == (token in _OPERATOR_PRECEDENCE or token == ")"):
            raise ValueError(f"Unexpected {token!r}")
        if token == "(":
            operator_stack.append(token)
        elif expects_operand:
            output.append(token)
            expects_operand = False
        else:
            while (
                operator_stack
                and operator_stack[-1] != "("
                and _OPERATOR_PRECEDENCE[operator_stack[-1]]
                >= _OPERATOR_PRECEDENCE.get(token, 0)
            ):
                output.append(operator_stack.pop())
            if token != ")":
                operator_stack.append(token)
                expects_operand = True
            elif operator_stack:
                operator_stack.pop()
            else:
                raise ValueError("A bracket is closed but not opened")
    if expects_operand or "(" in operator_stack:
        raise ValueError("The expression ends too early")
    return output + operator_stack[::-1]


def evaluate(expression: str) -> LicenseTerms:
    """Evaluate an expression: AND takes the higher score, OR the lower. Malformed input evaluates to ``unknown``."""
    try:
        postfix = to_postfix(expression)
    except ValueError:
        postfix = ["unknown"]
    stack: list[LicenseTerms] = []
    for token in postfix:
        if token not in _OPERATOR_PRECEDENCE:
            family = get_license_family(token)
            stack.append(LicenseTerms(frozenset([family]), RESTRICTION_SCORES[family]))
            continue
        right, left = stack.pop(), stack.pop()
        if token == "with":
            stack.append(
                LicenseTerms(left.families, left.restriction * (1 - EXCEPTION_DISCOUNT))
            )
        else:
            combine_scores = max if token == "and" else min
            stack.append(
                LicenseTerms(
                    left.families | right.families,
                    combine_scores(left.restriction, right.restriction),
                )
            )
    return stack[0]
