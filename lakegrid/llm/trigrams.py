"""Which trigrams must a text hold for a regular expression to match?

The answer is a Boolean query in disjunctive form: a set of alternatives, each
a set of trigrams that all have to occur.  ``ANY`` means that no trigram is
certain, so every text has to be searched.  Trigrams are over lower-case ASCII,
which makes them necessary for either case.

While walking the parsed expression, each part is described by the complete
set of (lower-case) strings it can match, as long as that set is small, and by
a query for what has been left behind.
"""

from __future__ import annotations

from re import _constants as op
from re import _parser

Query = frozenset[frozenset[str]]
ANY: Query = frozenset([frozenset()])
MOST_STRINGS = 64


def trigrams(text: str) -> frozenset[str]:
    return frozenset(text[i:i + 3] for i in range(len(text) - 2))


def both(a: Query, b: Query) -> Query:
    """Alternatives of ``a`` and ``b`` together; the smaller query alone if there would be too many."""
    if len(a) * len(b) > MOST_STRINGS:
        return min(a, b, key=len)
    return _least(x | y for x in a for y in b)


def either(a: Query, b: Query) -> Query:
    return _least(a | b)


def _least(alternatives) -> Query:
    """Without alternatives that ask for more than another one does."""
    found = set(alternatives)
    return frozenset(x for x in found if not any(y < x for y in found))


def _known(strings) -> Query:
    return _least(trigrams(s) for s in strings)


def _set_members(items) -> set[str] | None:
    """The characters of a class, in lower case, or None if they are many or not listed."""
    found: set[str] = set()
    for kind, value in items:
        if kind is op.LITERAL:
            found.add(chr(value).lower())
        elif kind is op.RANGE and value[1] - value[0] < 8:
            found |= {chr(c).lower() for c in range(value[0], value[1] + 1)}
        else:
            return None
    return found if len(found) <= 8 else None


def _walk(parsed) -> tuple[set[str] | None, Query]:
    """(all strings the sequence can match or None, what else is certain)."""
    strings: set[str] = {""}
    certain, complete = ANY, True

    def close():
        nonlocal certain, strings, complete
        certain, strings, complete = both(certain, _known(strings)), {""}, False

    for kind, value in parsed:
        more = ANY
        if kind is op.LITERAL:
            part = {chr(value).lower()}
        elif kind is op.IN:
            part = _set_members(value)
        elif kind is op.SUBPATTERN:
            part, more = _walk(value[3])
        elif kind is op.BRANCH:
            arms = [_walk(x) for x in value[1]]
            part = set().union(*(s for s, _ in arms)) if all(s is not None for s, _ in arms) else None
            if part is None:
                queries = [q if s is None else both(q, _known(s)) for s, q in arms]
                more = queries[0]
                for q in queries[1:]:
                    more = either(more, q)
        elif kind is op.MAX_REPEAT or kind is op.MIN_REPEAT:
            low, high, inner = value
            part, more = _walk(inner)
            if (low, high) == (0, 1) and part is not None:
                part, more = part | {""}, ANY
            elif (low, high) != (1, 1):
                more = both(more, _known(part)) if low and part is not None else more if low else ANY
                part = None
        elif kind is op.AT:
            part = {""}
        else:
            part = None
        certain = both(certain, more)
        if part is None or len(strings) * len(part) > MOST_STRINGS:
            close()
            strings = part or {""}
        else:
            strings = {s + p for s in strings for p in part}
    if complete:
        return strings, certain
    close()
    return None, certain


def required_trigrams(pattern: str) -> Query:
    """The trigram query of a regular expression over ASCII letters, such that every match satisfies it."""
    strings, certain = _walk(_parser.parse(pattern))
    return certain if strings is None else both(certain, _known(strings))
