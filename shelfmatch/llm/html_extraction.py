"""Extract the main text of web pages using composite text density (Sun, Song and Liao, 2011).

Content has many characters per tag and little link text. Each node gets a density based on these counts, and a
*density sum*, the total density of its children. The container with the largest sum is treated as content. The
minimum density on its path to the body is the threshold for additional content: each node that meets it, along
with all its ancestors, contributes the container with the largest sum in its subtree, provided that container
continues the article. This check excludes small print, which can meet the threshold on link-heavy pages.

Text in elements that the markup declares as boilerplate counts as link text. A class name or id only lowers a
block's density: it never excludes the container with the largest sum, and never affects text within a paragraph.
"""

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmatch.llm.arrays import split_batches
from shelfmatch.llm.html_tree import (
    BLOCKS,
    CONTAINERS,
    DECLARED,
    HEADINGS,
    MENTIONED,
    NAMED,
    PARAGRAPHS,
    TEXT,
    Node,
    parse_page,
)
from shelfmatch.llm.rows import to_utf8_bytes

# Per-character weight inside a suspected boilerplate block, by boilerplate level.
CHARACTER_WEIGHTS = {MENTIONED: 0.5, NAMED: 0.125}

# Within the content, a MENTIONED block is kept if its density exceeds this fraction of the threshold.
MENTIONED_SHARE = 0.125

# Layout-only containers, and elements that appear in running text like paragraphs.
DIVISIONS = ("article", "body", "center", "div", "main", "section")
LISTS = ("dl", "ol", "ul")
RUNNING_TEXT = PARAGRAPHS | {
    *LISTS,
    "blockquote",
    "details",
    "figure",
    "table",
    "tbody",
    "tfoot",
    "thead",
}

# Multiplier for density sums inside semantic content elements and
# inside the container of the page title.
DECLARED_WEIGHT = 4.0
DECLARING_TAGS = ("article", "main")

# A paragraph container with no class needs this fraction of the best density sum to continue the article.
RIVAL_SHARE = 0.5

_BATCH_BYTES = 2**21


def _subtree_sums(nodes: list[Node], values: Iterable[int]) -> list[int]:
    sums = list(values)
    for idx in range(len(nodes) - 1, 0, -1):
        sums[nodes[idx].parent] += sums[idx]
    return sums


def composite_density(
    chars: int, tags: int, link_chars: int, link_tags: int, page_link_ratio: float
) -> float:
    """Return characters per tag, penalized by the link ratio of both. Zero counts are treated as 1 in divisions."""
    if chars == link_chars:
        return 0.0
    tags = max(tags, 1)
    base = math.log(
        chars / (chars - link_chars) * link_chars + page_link_ratio * chars + math.e
    )
    return (
        chars
        / tags
        * math.log(chars / max(link_chars, 1) * tags / max(link_tags, 1), base)
    )


class Page:
    """A parsed page with node densities, its ``best`` container, and the ``threshold`` on that container's ``path``."""

    def __init__(self, html: str) -> None:
        self.nodes = nodes = parse_page(html)
        self.places: dict[str, list[int]] = defaultdict(list)
        for idx, node in enumerate(nodes):
            if node.tag != TEXT or node.text.strip():
                self.places[node.tag].append(idx)
        self.paragraph_holders, self.titled = (
            {nodes[idx].parent for idx in self.places[tag]} for tag in ("p", "h1")
        )
        self.paragraph_ends = {nodes[idx].end for idx in self.places["p"]}
        self.marks = [
            node.furniture and self._in_context(idx) for idx, node in enumerate(nodes)
        ]
        self._mark_comment_lists()
        self.density = self._densities()
        self.sums = self._density_sums()
        self.densest = self._find_densest()
        self.best = self.densest[0]
        self.path = dict.fromkeys(self._ancestry(self.best))
        self.threshold = min(self.density[idx] for idx in self.path)

    def _ends(self, idx: int, tag: str) -> tuple[Node, ...]:
        """Return the first and last node with ``tag`` in a subtree, or an empty tuple if there are none."""
        indices = self.places[tag]
        first = bisect_left(indices, idx)
        last = bisect_left(indices, self.nodes[idx].end)
        return (
            (self.nodes[indices[first]], self.nodes[indices[last - 1]])
            if first < last
            else ()
        )

    def _holds(self, idx: int, *tags: str) -> bool:
        return any(self._ends(idx, tag) for tag in tags)

    def _in_context(self, idx: int) -> int:
        """Return a node's boilerplate level, adjusted for its descendants and surrounding elements."""
        node = self.nodes[idx]
        if node.furniture == DECLARED:
            is_text_header = (
                node.tag == "header"
                and node.parent != 0
                and node.parent in self.paragraph_holders
            )
            wraps_content = self._holds(idx, "main") or (
                self._holds(idx, "article") and self._holds(idx, "h1")
            )
            return MENTIONED if is_text_header or wraps_content else DECLARED
        if node.furniture == MENTIONED:
            return MENTIONED if self._holds(idx, *PARAGRAPHS) else NAMED
        single_paragraph = len({text.block for text in self._ends(idx, TEXT)}) < 2
        return (
            DECLARED
            if single_paragraph
            and not (node.in_content or self._holds(idx, *DECLARING_TAGS))
            else NAMED
        )

    def _mark_comment_lists(self) -> None:
        """Mark the container of nested articles, including its heading, as boilerplate unless it has paragraphs."""
        for parent in (
            self.nodes[idx].parent
            for idx in self.places["article"]
            if self.marks[idx] == NAMED
        ):
            if (
                self.nodes[parent].tag in ("div", "section")
                and parent not in self.paragraph_holders
            ):
                self.marks[parent] = max(self.marks[parent], NAMED)

    def _densities(self) -> list[float]:
        nodes = self.nodes
        weights = [1.0]
        declared = [False]
        for node, level in zip(nodes[1:], self.marks[1:]):
            weights.append(weights[node.parent] * CHARACTER_WEIGHTS.get(level, 1.0))
            declared.append(declared[node.parent] or level == DECLARED)
        node_chars = [
            math.ceil(len(node.text.strip()) * weight)
            for node, weight in zip(nodes, weights)
        ]
        link_mask = [
            node.in_link or is_boilerplate
            for node, is_boilerplate in zip(nodes, declared)
        ]
        chars = _subtree_sums(nodes, node_chars)
        link_chars = _subtree_sums(
            nodes, (size * is_link for size, is_link in zip(node_chars, link_mask))
        )
        tags = _subtree_sums(nodes, (node.tag != TEXT for node in nodes))
        link_tags = _subtree_sums(
            nodes,
            (is_link and node.tag != TEXT for node, is_link in zip(nodes, link_mask)),
        )
        link_ratio = max(link_chars[0], 1) / max(chars[0], 1)
        return [
            composite_density(size, count - 1, link_size, link_count, link_ratio)
            for size, count, link_size, link_count in zip(
                chars, tags, link_chars, link_tags
            )
        ]

    def _density_sums(self) -> list[float]:
        nodes = self.nodes
        sums = [0.0] * len(nodes)
        weights = [1.0] * len(nodes)
        for idx, node in enumerate(nodes[1:], start=1):
            declares_content = node.tag in DECLARING_TAGS or idx in self.titled
            weights[idx] = DECLARED_WEIGHT if declares_content else weights[node.parent]
            if nodes[node.parent].tag in CONTAINERS:
                sums[node.parent] += weights[node.parent] * self.density[idx]
        return sums

    def _find_densest(self) -> list[int]:
        """For each node, return the container with the largest density sum in its subtree, or the node itself."""
        nodes, sums = self.nodes, self.sums
        densest = list(range(len(nodes)))
        for idx in range(len(nodes) - 1, 0, -1):
            parent = nodes[idx].parent
            densest[parent] = max(
                densest[parent], densest[idx], key=lambda i: (sums[i], -i)
            )
        return densest

    def _ancestry(self, idx: int) -> Iterator[int]:
        while idx >= 0:
            yield idx
            idx = self.nodes[idx].parent

    def _continues(self, idx: int, best_idx: int) -> bool:
        """Return whether a node is a sibling paragraph of the best container, or a container of the same type."""
        node = self.nodes[idx]
        best_node = self.nodes[best_idx]
        if node.tag in PARAGRAPHS:
            return node.parent == best_node.parent != 0
        if (node.tag, node.classes) != (best_node.tag, best_node.classes):
            return False
        is_comparable = (
            idx in self.paragraph_holders
            and self.sums[idx] >= RIVAL_SHARE * self.sums[best_idx]
        )
        return node.classes != "" or node.tag == "section" or is_comparable

    def selected(self) -> list[int]:
        """Return the content subtrees in document order. An enclosing ``article`` replaces the best container."""
        nodes = self.nodes
        scope = next((idx for idx in self.path if nodes[idx].tag in DECLARING_TAGS), 0)
        found, idx = {scope if nodes[scope].tag == "article" else self.best}, scope
        while idx < nodes[scope].end:
            is_dense = self.density[idx] >= self.threshold and not self._is_furniture(
                idx
            )
            if (
                is_dense
                and nodes[idx].tag in BLOCKS
                and self._continues(self.densest[idx], self.best)
            ):
                found.add(self.densest[idx])
            idx = idx + 1 if is_dense else nodes[idx].end
        return self._with_short_blocks(found.union(self._surrounding_text()), scope)

    def _surrounding_text(self) -> Iterator[int]:
        """Yield the running text next to the best container if that is a list or quotation, or is under the title."""
        nodes = self.nodes
        for child, parent in pairwise(self.path):
            if nodes[child].tag in DECLARING_TAGS or self._holds(child, "h1"):
                return
            under_title = parent != 0 and (
                parent in self.titled or nodes[parent].in_content
            )
            if not (under_title or nodes[child].tag in RUNNING_TEXT):
                return
            idx = parent + 1
            while idx < nodes[parent].end:
                has_byline = any(
                    text.in_link for text in self._ends(idx, TEXT)[:1]
                )  # Comments start with an author.
                if nodes[idx].tag in RUNNING_TEXT or (
                    idx in self.paragraph_holders and not has_byline
                ):
                    yield idx
                idx = nodes[idx].end

    def _with_short_blocks(self, found: set[int], scope: int) -> list[int]:
        """Add blocks too short to be dense: headings directly before a selected subtree, and paragraphs between two."""
        nodes = self.nodes
        subtrees = []
        pending = []
        idx = scope
        while idx < nodes[scope].end:
            node, skip_subtree = nodes[idx], True
            is_between = (
                subtrees
                and node.tag == "p"
                and node.parent == nodes[self.best].parent
                and self.density[idx]
            )
            if self._is_furniture(idx):
                pass
            elif idx in found:
                subtrees += [*pending, idx]
                pending = []
            elif node.tag in HEADINGS or is_between:
                pending.append(idx)
            else:
                pending = [] if node.text.strip() and not node.in_link else pending
                skip_subtree = False
            idx = node.end if skip_subtree else idx + 1
        return subtrees

    def _holds_title(self, idx: int) -> bool:
        """Return whether a block contains a title: an ``h1``, or an ``h2`` at the very start of the block's parent."""
        if (
            self._holds(idx, "h2")
            and self._ends(idx, TEXT)[:1]
            == self._ends(self.nodes[idx].parent, TEXT)[:1]
        ):
            return True
        return self._holds(idx, "h1")

    def _is_furniture(self, idx: int, min_level: int = NAMED) -> bool:
        """Return whether to drop a block's subtree as boilerplate. Density is ignored at ``min_level`` and above."""
        node, level = self.nodes[idx], self.marks[idx]
        if idx in self.path or (node.tag not in BLOCKS and level != DECLARED):
            return False
        if level >= min_level:
            return True
        if self._holds_title(idx):
            return False
        if level == MENTIONED:
            return self.density[idx] <= MENTIONED_SHARE * self.threshold
        if (
            self.density[idx]
            or self.nodes[node.parent].tag not in DIVISIONS
            or not self._holds(idx, "a")
        ):
            return False
        # A link-only block is an ad or a menu, unless it is a list that belongs to the surrounding text.
        follows_paragraph = idx in self.paragraph_ends or idx - 1 in self.paragraph_ends
        return node.tag in DIVISIONS or (
            node.tag in LISTS and not (node.in_content or follows_paragraph)
        )

    def content(self) -> list[Node]:
        """Return the text nodes of the selected subtrees, keeping NAMED blocks if only headings would remain."""
        subtrees = self.selected()
        for min_level in (NAMED, DECLARED):
            text_nodes, has_body = [], False
            for idx in subtrees:
                end, heading_end = self.nodes[idx].end, 0
                while idx < end:
                    node = self.nodes[idx]
                    heading_end = node.end if node.tag in HEADINGS else heading_end
                    if node.text:
                        text_nodes.append(node)
                        has_body = has_body or (
                            idx >= heading_end and not node.text.isspace()
                        )
                    idx = node.end if self._is_furniture(idx, min_level) else idx + 1
            if has_body:
                break
        return text_nodes


def main_text(html: str) -> str:
    """Return a page's content blocks in document order, whitespace-normalized and joined by blank lines."""
    nodes = Page(html).content()
    blocks = (
        "".join(node.text for node in block).split()
        for _, block in groupby(nodes, lambda node: node.block)
    )
    return "\n\n".join(" ".join(words) for words in blocks if words)


def extract_main_text(pages_df: DataFrame) -> DataFrame:
    """Replace the ``html`` column with a ``text`` column holding each page's main text, without a shuffle.

    Null, empty and boilerplate-only pages produce an empty string, and malformed markup is parsed best-effort.
    Pages are never truncated, whatever their length or depth. Duplicate rows and other columns are preserved,
    except that an existing ``text`` column is overwritten. Empty input returns no rows.
    """

    def extract_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "html", _BATCH_BYTES):
            texts = [
                main_text(html.decode(errors="replace"))
                for html in batch["html"].to_pylist()
            ]
            yield batch.drop_columns("html").append_column(
                "text", pa.array(texts, pa.string())
            )

    passthrough_struct = F.struct("*").withField("html", F.lit("")).alias("row")
    binary_df = pages_df.drop("text").select(
        passthrough_struct, to_utf8_bytes("html").alias("html")
    )
    extracted_df = binary_df.mapInArrow(
        extract_batches,
        binary_df.drop("html").schema.toNullable().add("text", "string"),
    )
    return extracted_df.select("row.*", "text").drop("html")
