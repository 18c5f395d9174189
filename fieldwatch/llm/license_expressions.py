"""Licence expressions such as `(MIT OR GPL-2.0-only WITH Classpath-exception-2.0) AND Zlib`."""

import re
from collections.abc import Callable, Iterator
from itertools import chain, pairwise
from typing import NamedTuple

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN_PATTERN = re.compile(
    r"[a-z0-9](?:[a-z0-9.:-]*[a-z0-9])?\+?|\S", re.ASCII | re.IGNORECASE
)

# An exception grants extra permissions, so it scales the licence's restriction score down.
_EXCEPTION_RESTRICTION_FACTOR = 0.75


class LicenseTerms(NamedTuple):
    """The least restrictive way to satisfy an expression, and all licences it references."""

    restriction: float
    chosen: set[str]
    named: set[str]


def to_postfix(line: str, is_known: Callable[[str], bool] = bool) -> list[str]:
    """Convert the expression at the start of a line to postfix with the shunting-yard algorithm.

    Parsing stops at the first unexpected token, such as a closing comment delimiter, or where prose
    begins. A trailing operator is dropped and unclosed parentheses are closed implicitly.
    """
    output: list[str] = []
    operator_stack: list[str] = []
    expects_operand, paren_depth = True, 0
    for token in _tokens_before_prose(line, is_known):
        if expects_operand and token == "(" and operator_stack[-1:] != ["with"]:
            operator_stack.append(token)
            paren_depth += 1
        elif (
            expects_operand and token[0].encode().isalnum() and token not in _PRECEDENCE
        ):
            output.append(token)
            expects_operand = False
        elif not expects_operand and token in _PRECEDENCE:
            while (
                operator_stack
                and _PRECEDENCE.get(operator_stack[-1], 0) >= _PRECEDENCE[token]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token)
            expects_operand = True
        elif not expects_operand and token == ")" and paren_depth:
            while (top := operator_stack.pop()) != "(":
                output.append(top)
            paren_depth -= 1
        else:
            break
    operators = [token for token in reversed(operator_stack) if token != "("]
    return output + operators[1:] if expects_operand else output + operators


def _tokens_before_prose(line: str, is_known: Callable[[str], bool]) -> Iterator[str]:
    """Yield lowercased tokens up to the first bare word that is not a known licence.

    A bare word is an alphabetic token other than an operator. An unknown one still counts as an
    identifier if no bare word follows it and it either contains a capital or is the first token.
    """

    def is_bare_word(token: str) -> bool:
        return token.isalpha() and token.lower() not in _PRECEDENCE

    tokens = chain((match[0] for match in _TOKEN_PATTERN.finditer(line)), [""])
    for i, (token, next_token) in enumerate(pairwise(tokens)):
        looks_like_prose = is_bare_word(next_token) or i > 0 and token.islower()
        if is_bare_word(token) and looks_like_prose and not is_known(token.lower()):
            return
        yield token.lower()


def evaluate(
    postfix: list[str], get_restriction: Callable[[str], float]
) -> LicenseTerms:
    """Evaluate postfix: OR picks the less restrictive side, AND needs both, WITH relaxes the left."""
    stack: list[LicenseTerms] = []
    for token in postfix:
        if token not in _PRECEDENCE:
            stack.append(LicenseTerms(get_restriction(token), {token}, {token}))
            continue
        right, left = stack.pop(), stack.pop()
        if token == "with":
            stack.append(
                left._replace(
                    restriction=left.restriction * _EXCEPTION_RESTRICTION_FACTOR
                )
            )
        elif token == "and":
            restriction = max(left.restriction, right.restriction)
            chosen = _union_by_size(left.chosen, right.chosen)
            named = _union_by_size(left.named, right.named)
            stack.append(LicenseTerms(restriction, chosen, named))
        else:
            less_restrictive = left if left.restriction <= right.restriction else right
            stack.append(
                less_restrictive._replace(named=_union_by_size(left.named, right.named))
            )
    return stack.pop()


def _union_by_size(left: set[str], right: set[str]) -> set[str]:
    """Merge the smaller set into the larger in place, avoiding repeated copies in long expressions."""
    smaller, larger = sorted([left, right], key=len)
    larger.update(smaller)
    return larger
