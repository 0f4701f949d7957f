"""Wrapper induction: infer a union-free regular expression that describes a host's pages.

A wrapper starts empty and is aligned with one page, or one other wrapper, at a time (Crescenzi,
Mecca and Merialdo, 2001). Each kind of mismatch generalises it:

- a token present on only one side becomes *optional*;
- a recurring token turns everything since its first occurrence into a *repeated* group;
- text that varies becomes a *slot*, while text that never varies remains a template constant.

Tokens are unique among their siblings, so a page matches without backtracking.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from zlib import crc32

from claimloom.llm.markup import TEXT, Node

# Text is a template constant if it appears on every page with its slot, and on at least this many.
MIN_PAGES_FOR_CONSTANT = 3


@dataclass(eq=False)
class Group:
    """A sequence of consecutive terms that may repeat."""

    terms: list["Term"]
    repeated: bool = False


@dataclass(eq=False)
class Term:
    """An element with its child groups, or a text slot, with statistics aggregated over pages."""

    token: str
    pages: int = 1
    occurrences: int = 1
    parents: int = 1
    prose_chars: int = 0
    link_chars: int = 0
    # Checksums of the texts that appear in this slot on every page.
    constants: set[int] = field(default_factory=set)
    groups: list[Group] = field(default_factory=list)

    def inner(self) -> Iterator["Term"]:
        """Iterate over this term's direct children."""
        return (term for group in self.groups for term in group.terms)

    def walk(self) -> Iterator["Term"]:
        """Yield this term and all its descendants in pre-order."""
        yield self
        for term in self.inner():
            yield from term.walk()

    def is_constant(self, text: str) -> bool:
        """Return whether ``text`` is a template constant."""
        has_constants = self.pages >= MIN_PAGES_FOR_CONSTANT and bool(self.constants)
        return has_constants and crc32(text.encode()) in self.constants


def _align(groups: list[Group], incoming: list[Group], same_page: bool) -> None:
    """Generalise ``groups`` in place so they also match everything ``incoming`` matches."""
    by_token = {term.token: (term, group) for group in groups for term in group.terms}
    cursor = -1
    for group in incoming:
        positions = [
            groups.index(by_token[t.token][1])
            for t in group.terms
            if t.token in by_token
        ]
        if positions:
            first, last = min(positions), max(*positions, cursor)
            target = groups[first]
            target.repeated |= group.repeated or first <= cursor or first < last
            for term in (
                term for merged in groups[first + 1 : last + 1] for term in merged.terms
            ):
                target.terms.append(term)
                by_token[term.token] = term, target
            del groups[first + 1 : last + 1]
            cursor = first
        else:
            cursor = cursor + 1
            target = Group([], group.repeated)
            groups.insert(cursor, target)
        for term in group.terms:
            if term.token in by_token:
                generalise(by_token[term.token][0], term, same_page)
            else:
                target.terms.append(term)
                by_token[term.token] = term, target


def generalise(wrapper: Term, other: Term, same_page: bool = False) -> Term:
    """Merge ``other`` into ``wrapper`` in place. ``other`` is consumed and must not be reused."""
    wrapper.pages += 0 if same_page else other.pages
    wrapper.occurrences += other.occurrences
    wrapper.parents += other.parents
    wrapper.prose_chars += other.prose_chars
    wrapper.link_chars += other.link_chars
    if same_page:
        wrapper.constants |= other.constants
    else:
        wrapper.constants &= other.constants
    if other.groups:
        _align(wrapper.groups, other.groups, same_page)
    return wrapper


def wrapper_from_page(node: Node) -> Term:
    """Build the wrapper for a single page, collapsing repeated elements into groups."""
    term = Term(node.token)
    if node.tag == TEXT:
        term.prose_chars, term.link_chars = (
            len(node.text) - node.link_chars,
            node.link_chars,
        )
        term.constants.add(crc32(node.text.encode()))
    elif node.children:
        _align(
            term.groups,
            [Group([wrapper_from_page(child)]) for child in node.children],
            same_page=True,
        )
        for child_term in term.inner():
            child_term.parents = 1
    return term


def format_pattern(term: Term) -> str:
    """Format the wrapper as a pattern, such as ``<ul>(<li>#slot</li>)+</ul>(<p>#constant</p>)?``."""
    if term.token == TEXT:
        is_constant = len(term.constants) * term.pages >= term.occurrences
        return (
            "#constant"
            if is_constant and term.pages >= MIN_PAGES_FOR_CONSTANT
            else "#slot"
        )
    content = ""
    for group in term.groups:
        body = "".join(f"({format_pattern(child)})?" for child in group.terms)
        if len(group.terms) == 1:
            body = format_pattern(group.terms[0])
        is_optional = all(child.parents < term.occurrences for child in group.terms)
        quantifier = ("", "?", "+", "*")[2 * group.repeated + is_optional]
        content += f"({body}){quantifier}" if quantifier else body
    name = term.token.partition(">")[0]
    return f"<{name}>{content}</{name.partition('.')[0]}>" if name else content


def to_lists(term: Term) -> list:
    """Serialise the wrapper to JSON-compatible nested lists."""
    groups = [
        [[to_lists(child) for child in group.terms], group.repeated]
        for group in term.groups
    ]
    counts = (
        term.pages,
        term.occurrences,
        term.parents,
        term.prose_chars,
        term.link_chars,
    )
    return [term.token, *counts, sorted(term.constants), groups]


def from_lists(serialised: list) -> Term:
    """Deserialise a wrapper from the output of :func:`to_lists`."""
    *scalar_fields, constants, groups = serialised
    groups = [
        Group([from_lists(term) for term in terms], repeated)
        for terms, repeated in groups
    ]
    return Term(*scalar_fields, set(constants), groups)
