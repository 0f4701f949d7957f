"""Main text extraction from web pages using per-host wrapper induction.

Wrappers (page templates) are inferred by aggregating over all pages. Each task aligns its pages
into partial wrappers per host. These are shuffled and merged in two stages: first within salted
groups to mitigate skew from large hosts, then per host. The wrappers are joined back to the pages
and indicate what each part of a page contains across the host: prose, links or constant text.
"""

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    lit,
    lower,
    make_valid_utf8,
    pmod,
    regexp_extract,
)

from claimloom.llm import batches, wrappers
from claimloom.llm.columns import join_documents, pack_rows, text_or_empty, unpack_rows
from claimloom.llm.markup import TEXT, Node, parse
from claimloom.llm.wrappers import Term

# Number of salt buckets per host in the first stage of merging partial wrappers.
MERGE_GROUPS = 256

_HTML_PER_PARTIAL = 8 << 20
_ARTICLE_TAGS = ("article", "main")
_HEADING_TAGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])
# Elements used for body text rather than page layout.
_FLOW_TAGS = _HEADING_TAGS | frozenset(
    "blockquote dd dl dt figcaption figure li ol p pre ul".split()
)


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL, or an empty string if it has none."""
    host_pattern = r"^\s*(?:[a-z][a-z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:\s]*)"
    return regexp_extract(lower(text_or_empty(url)), host_pattern, 1)


def _valid_utf8_html() -> Column:
    return make_valid_utf8(text_or_empty("html"))


def _serialise_wrapper(wrapper: Term) -> str:
    return json.dumps(wrappers.to_lists(wrapper), separators=(",", ":"))


def deserialise_wrapper(wrapper_json: str) -> Term:
    """Deserialise a JSON value from the ``wrapper`` column into a :class:`Term`."""
    return wrappers.from_lists(json.loads(wrapper_json))


def _align_pages(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches.rebatch_by_text_bytes(rows, _HTML_PER_PARTIAL):
        by_host: dict[str, Term] = {}
        for host, html in zip(batch["host"].to_pylist(), batch["text"]):
            page_wrapper = wrappers.wrapper_from_page(parse(html.as_py()))
            by_host[host] = (
                wrappers.generalise(by_host[host], page_wrapper)
                if host in by_host
                else page_wrapper
            )
        yield pa.record_batch(
            {
                "host": list(by_host),
                "wrapper": list(map(_serialise_wrapper, by_host.values())),
            }
        )


def _align_wrappers(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    partials = (row for batch in rows for row in zip(batch["host"], batch["wrapper"]))
    for host, host_rows in groupby(partials, key=lambda row: row[0].as_py()):
        host_wrappers = (
            deserialise_wrapper(wrapper_json.as_py()) for _, wrapper_json in host_rows
        )
        merged = reduce(wrappers.generalise, host_wrappers)
        yield pa.record_batch({"host": [host], "wrapper": [_serialise_wrapper(merged)]})


def infer_wrappers(pages_df: DataFrame) -> DataFrame:
    """Infer ``(host, wrapper)`` rows from ``(url, html)`` rows, ignoring pages without a host."""
    host_pages_df = pages_df.select(
        extract_host("url").alias("host"), _valid_utf8_html().alias("text")
    )
    schema = "host string, wrapper string"
    wrappers_df = host_pages_df.filter(col("host") != "").mapInArrow(
        _align_pages, schema
    )
    for keys in (["host", pmod(F.hash("wrapper"), lit(MERGE_GROUPS))], ["host"]):
        sorted_df = wrappers_df.repartition(*keys).sortWithinPartitions(
            "host", "wrapper"
        )
        wrappers_df = sorted_df.mapInArrow(_align_wrappers, schema)
    return wrappers_df


@dataclass(eq=False)
class _Part:
    """A page node annotated with statistics from its matching wrapper term."""

    node: Node
    parent: "_Part | None"
    is_repeated: bool
    children: list["_Part"]
    # Prose character counts for a text slot, excluding links: on this page, and the host average.
    prose: int = 0
    usual_prose: float = 0.0
    is_constant: bool = False
    is_link_slot: bool = False

    def ancestry(self) -> Iterator["_Part"]:
        part = self
        while part:
            yield part
            part = part.parent

    def walk(self) -> Iterator["_Part"]:
        yield self
        for child in self.children:
            yield from child.walk()


def _match(node: Node, term: Term, parent: _Part | None, is_repeated: bool) -> _Part:
    part = _Part(node, parent, is_repeated, [])
    if node.tag == TEXT:
        part.prose = len(node.text) - node.link_chars
        part.usual_prose = term.prose_chars / term.pages
        part.is_constant = term.is_constant(node.text)
        part.is_link_slot = (
            term.link_chars > term.prose_chars and node.link_chars > part.prose
        )
        return part
    by_token = {
        subterm.token: (subterm, group)
        for group in term.groups
        for subterm in group.terms
    }
    for child in node.children:
        subterm, group = by_token.get(child.token) or (
            wrappers.wrapper_from_page(child),
            None,
        )
        child_repeats = (
            group is not None
            and group.repeated
            and subterm.occurrences > subterm.parents
        )
        part.children.append(_match(child, subterm, part, child_repeats))
    return part


def _find_container(slot: _Part) -> _Part:
    """Return the nearest layout element enclosing a text slot."""
    for part in slot.parent.ancestry():
        is_paragraph = part.is_repeated and len(part.children) == 1
        if part.node.tag not in _FLOW_TAGS and not is_paragraph:
            break
    return part


def _container_weight(container: _Part) -> float:
    """Return a weight that boosts article tags and penalises boilerplate and repeated records."""
    weight = 1.0
    for part in container.ancestry():
        if part.node.is_furniture and part.node.tag not in ("html", "body"):
            weight *= 0.02
        elif part.node.tag in _ARTICLE_TAGS:
            weight *= 10
        elif part.is_repeated:
            weight *= 0.5
    return weight


def _find_article(page: _Part, slots: list[_Part]) -> list[_Part]:
    """Find the container with the highest host-wide prose score and expand it to the article."""
    prose_scores: dict[_Part, set[float]] = {}
    for slot in slots:
        weight = 0.01 if slot.is_constant else 1
        prose_scores.setdefault(_find_container(slot), set()).add(
            slot.usual_prose * weight
        )
    body = max(
        prose_scores,
        key=lambda container: sum(prose_scores[container])
        * _container_weight(container),
    )

    candidates = [
        part for part in body.ancestry() if part.node.tag not in ("", "html", "body")
    ]
    for part in candidates:
        if part.node.tag == "article":
            return [part]
    while body.parent and (body.is_repeated or body.node.tag == "section"):
        body = body.parent
    body_ancestors = set(body.ancestry())
    for slot in slots:
        branch = [part for part in slot.ancestry() if part not in body_ancestors]
        is_title = slot.parent.node.tag == "h1" and not (
            slot.is_constant or slot.is_link_slot
        )
        if is_title and branch[-1].parent is body:
            break
        if is_title and not any(_is_boilerplate(part) for part in branch):
            return [slot.parent, body]
    return [body]


def _is_boilerplate(part: _Part) -> bool:
    """Return whether a part is boilerplate. A ``header`` containing a heading counts as content."""
    if part.node.tag == "header":
        return not any(
            descendant.node.tag in _HEADING_TAGS for descendant in part.walk()
        )
    return part.node.is_furniture


def _is_boilerplate_fallback(body: _Part, page: _Part) -> bool:
    """Return whether boilerplate was selected only because the page's article has no text."""
    for part in body.ancestry():
        if part.node.tag in (*_ARTICLE_TAGS, "body"):
            return False
        if part.node.is_furniture:
            has_article = any(other.node.tag in _ARTICLE_TAGS for other in page.walk())
            return has_article or part.node.tag in ("nav", "aside", "footer", "header")
    return False


def _iter_content(part: _Part) -> Iterator[_Part]:
    for child in part.children:
        if child.node.tag != TEXT and not _is_boilerplate(child):
            yield from _iter_content(child)
        elif child.node.tag == TEXT and (
            part.node.tag in ("p", "h1") or not child.is_link_slot
        ):
            yield child


def extract_main_blocks(html: str, wrapper: Term | None = None) -> list[str]:
    """Return the text blocks of a page's article in document order."""
    tree = parse(html)
    page = _match(tree, wrapper or wrappers.wrapper_from_page(tree), None, False)
    slots = [part for part in page.walk() if part.node.tag == TEXT]
    if not any(slot.prose for slot in slots):
        return []
    roots = _find_article(page, slots)
    if _is_boilerplate_fallback(roots[-1], page):
        return []
    selected = {slot for root in roots for slot in _iter_content(root)}

    # Keep constant text if it dominates the article: it indicates duplicate pages, not a template.
    template = {s for s in selected if s.is_constant and s.parent.node.tag != "h1"}
    if 2 * sum(slot.usual_prose for slot in template) < sum(
        slot.usual_prose for slot in selected
    ):
        selected -= template
    return [slot.node.text for slot in slots if slot in selected]


def extract_main_text(
    pages_df: DataFrame, host_wrappers: DataFrame | None = None
) -> DataFrame:
    """Add the article's ``blocks`` and their space-joined ``text`` to ``(url, html)`` rows.

    Menus, headers, footers, sidebars, notices, ads, forms and comments are removed. Character
    references are decoded, and whitespace within a block is collapsed to single spaces. Wrappers
    are inferred from ``pages_df`` unless ``host_wrappers`` is provided. If containers tie, the
    first is selected as the article.

    Null or empty HTML produces empty text, and pages are parsed in full regardless of length or
    depth. A page with a null URL or unknown host uses a wrapper built from that page alone.
    Duplicate rows produce identical results. Existing ``blocks`` and ``text`` columns are replaced;
    all other columns pass through, including nulls. Empty input produces empty output.
    """

    @arrow_udf("array<string>")
    def extract_blocks(
        column_batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        load_wrapper = lru_cache(maxsize=128)(
            lambda serialised: serialised and deserialise_wrapper(serialised)
        )
        for htmls, serialised in column_batches:
            page_blocks = (
                extract_main_blocks(h.as_py(), load_wrapper(w.as_py()))
                for h, w in zip(htmls, serialised)
            )
            yield pa.array(page_blocks, pa.list_(pa.string()))

    wrappers_df = infer_wrappers(pages_df) if host_wrappers is None else host_wrappers
    packed_df = pack_rows(pages_df, extract_host("url").alias("host"))
    joined_df = join_documents(
        packed_df, wrappers_df, ["host"], "left", packed_df.select("host")
    )
    extracted_df = joined_df.withColumn("html", col("row.html")).withColumn(
        "blocks", extract_blocks(_valid_utf8_html(), "wrapper")
    )
    return unpack_rows(
        extracted_df.withColumn("text", array_join("blocks", " ")), ["blocks", "text"]
    )
