"""Parse and evaluate SPDX license expressions.

For example: `MIT OR (GPL-2.0 WITH Classpath-exception-2.0)`.
"""

from __future__ import annotations

import re
from collections.abc import Container, Iterable, Iterator, Mapping, Sequence
from itertools import chain, pairwise

UNKNOWN_LICENSE = "unknown"

# How much a license restricts reuse for training, from 0 (unrestricted) to 1 (no reuse).
PUBLIC_DOMAIN = 0.0
PERMISSIVE = 0.1
WEAK_COPYLEFT = 0.4
COPYLEFT = 0.6
UNCLEAR, LIMITED_USE, RESERVED = 0.7, 0.9, 1.0
RESTRICTION_LEVELS = {
    **dict.fromkeys(["0bsd", "cc0", "public-domain", "unlicense"], PUBLIC_DOMAIN),
    **dict.fromkeys(
        ["apache-2", "bsd", "bsd-2-clause", "bsd-3-clause", "bsl-1"], PERMISSIVE
    ),
    **dict.fromkeys(["cc-by", "isc", "mit", "zlib"], PERMISSIVE),
    **dict.fromkeys(
        ["epl-1", "epl-2", "lgpl", "lgpl-2.1", "lgpl-3", "mpl-2"], WEAK_COPYLEFT
    ),
    **dict.fromkeys(
        ["agpl", "agpl-3", "cc-by-sa", "gfdl", "gpl", "gpl-2", "gpl-3"], COPYLEFT
    ),
    **dict.fromkeys(
        ["cc-by-nc", "cc-by-nc-nd", "cc-by-nc-sa", "cc-by-nd"], LIMITED_USE
    ),
    "proprietary": RESERVED,
}
# Exceptions that exempt a work from copyleft if it only links to the licensed work.
LINKING_EXCEPTIONS = frozenset(
    [
        "classpath-exception-2",
        "gcc-exception-3.1",
        "linux-syscall-note",
        "llvm-exception",
    ]
)

_PRECEDENCE = {"OR": 1, "AND": 2, "WITH": 3}


def normalize_license_id(identifier: str) -> str:
    """Lowercase an id and strip suffixes that do not affect its terms: GPL-3.0-only -> gpl-3."""
    normalized = re.sub(r"(\.0)?(-only|-or-later|\+)?$", "", identifier.lower())
    return (
        re.sub(r"-[\d.]+$", "", normalized)
        if normalized.startswith("cc")
        else normalized
    )


def strip_trailing_prose(
    tokens: Iterable[str], known_licenses: Container[str] = RESTRICTION_LEVELS
) -> Iterator[str]:
    """Yield tokens until an "and", "or" or "with" is followed by prose instead of a license id."""
    for token, next_token in pairwise(chain(tokens, [""])):
        is_conjunction = token.upper() in _PRECEDENCE and not token.isupper()
        is_identifier = normalize_license_id(next_token) in known_licenses or re.search(
            r"[-(\d]", next_token
        )
        if is_conjunction and not is_identifier:
            return
        yield token


def to_postfix(tokens: Iterable[str]) -> list[str]:
    """Convert tokens to postfix using the shunting-yard algorithm, normalizing license ids.

    WITH binds tighter than AND, and AND tighter than OR; operators are case-insensitive. Parsing
    stops at any prose after a complete expression. Raises `ValueError` on a malformed expression.
    """
    output: list[str] = []
    operator_stack: list[str] = []
    expects_operand = True
    for token in tokens:
        operator = token.upper()
        if expects_operand:
            if operator in _PRECEDENCE or token == ")":
                raise ValueError(f"a licence is missing before {token}")
            if token == "(":
                operator_stack.append(token)
            else:
                output.append(normalize_license_id(token))
                expects_operand = False
        elif operator in _PRECEDENCE:
            while (
                operator_stack
                and _PRECEDENCE.get(operator_stack[-1], 0) >= _PRECEDENCE[operator]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(operator)
            expects_operand = True
        elif token == ")":
            while operator_stack and operator_stack[-1] != "(":
                output.append(operator_stack.pop())
            if not operator_stack:
                break
            operator_stack.pop()
        else:
            break
    if expects_operand or "(" in operator_stack:
        raise ValueError("the expression is incomplete")
    return output + operator_stack[::-1]


def evaluate_postfix(
    postfix: Sequence[str], restrictions: Mapping[str, float] = RESTRICTION_LEVELS
) -> tuple[float, list[str]]:
    """Return an expression's restriction level and its license ids, excluding exceptions.

    OR takes the less restrictive operand and AND the more restrictive one. WITH a linking exception
    downgrades `COPYLEFT` to `WEAK_COPYLEFT`. Licenses not in `restrictions` default to `UNCLEAR`.
    """
    operand_stack: list[float] = []
    license_ids: list[str] = []
    for token in postfix:
        if token not in _PRECEDENCE:
            operand_stack.append(restrictions.get(token, UNCLEAR))
            license_ids.append(token)
            continue
        right = operand_stack.pop()
        left = operand_stack.pop()
        if token == "WITH":
            weakens_copyleft = (
                license_ids.pop() in LINKING_EXCEPTIONS and left == COPYLEFT
            )
            operand_stack.append(WEAK_COPYLEFT if weakens_copyleft else left)
        else:
            operand_stack.append(
                min(left, right) if token == "OR" else max(left, right)
            )
    return operand_stack[0], license_ids
