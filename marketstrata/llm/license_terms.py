"""Score the permissiveness of licenses and SPDX license expressions."""

import re
from dataclasses import dataclass

# Permissiveness scores: higher means fewer restrictions on reuse.
PUBLIC_DOMAIN = 1.0
PERMISSIVE = 0.9
WEAK_COPYLEFT = 0.6
UNKNOWN = 0.5
COPYLEFT = 0.4
RESTRICTED = 0.2
RESERVED = 0.0

# Keyed by license family: a lowercase SPDX identifier without its version.
FAMILY_SCORES = {
    **dict.fromkeys(["cc0", "public-domain", "unlicense", "0bsd"], PUBLIC_DOMAIN),
    **dict.fromkeys(
        ["mit", "apache", "bsd", "isc", "zlib", "bsl", "psf", "cc-by", "odc-by"],
        PERMISSIVE,
    ),
    **dict.fromkeys(["lgpl", "mpl", "epl", "cddl", "artistic"], WEAK_COPYLEFT),
    **dict.fromkeys(["gpl", "agpl", "gfdl", "eupl", "odbl", "cc-by-sa"], COPYLEFT),
    **dict.fromkeys(["cc-by-nc", "cc-by-nd", "busl", "sspl"], RESTRICTED),
    **dict.fromkeys(["reserved", "proprietary"], RESERVED),
}

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN_PATTERN = re.compile(r"[ \t]*([()]|[a-z0-9]+(?:[.:-][a-z0-9]+)*\+?)")


@dataclass(frozen=True)
class LicenseTerms:
    """The license ``labels`` in a notice or expression, and its permissiveness ``score``."""

    labels: frozenset[str]
    score: float


def score_license(label: str) -> float:
    """Return the score of the longest license family prefix of ``label``, or ``UNKNOWN`` if none matches."""
    parts = label.rstrip("+").split("-", 3)
    families = ("-".join(parts[:count]) for count in (3, 2, 1))
    return next(
        (FAMILY_SCORES[family] for family in families if family in FAMILY_SCORES),
        UNKNOWN,
    )


def to_postfix(text: str, position: int = 0) -> list[str] | None:
    """Convert the lowercase SPDX expression at ``position`` to postfix, or return None if it is malformed.

    Uses the shunting-yard algorithm with precedence WITH > AND > OR. Parsing stops at the end of the
    line or at the first token that cannot continue the expression, such as a comment terminator.
    """
    output = []
    operator_stack = []
    depth = 0
    expects_operand = True
    while token_match := _TOKEN_PATTERN.match(text, position):
        token = token_match[1]
        position = token_match.end()
        if expects_operand and token == "(":
            operator_stack.append(token)
            depth += 1
        elif expects_operand and token != ")" and token not in _PRECEDENCE:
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
        elif not expects_operand and token == ")" and depth:
            while (operator := operator_stack.pop()) != "(":
                output.append(operator)
            depth -= 1
        else:
            break
    return None if expects_operand or depth else output + operator_stack[::-1]


def evaluate(postfix: list[str]) -> LicenseTerms:
    """Evaluate a postfix expression: OR takes the higher score, AND the lower, and WITH relaxes copyleft to weak copyleft."""
    scores = []
    for token in postfix:
        if token not in _PRECEDENCE:
            scores.append(score_license(token))
            continue
        right, left = scores.pop(), scores.pop()
        score_with_exception = WEAK_COPYLEFT if left == COPYLEFT else left
        scores.append(
            {
                "or": max(left, right),
                "and": min(left, right),
                "with": score_with_exception,
            }[token]
        )
    return LicenseTerms(frozenset(postfix).difference(_PRECEDENCE), scores[0])
