"""Lenient HTML parser that builds a DOM of a page's visible content and flags boilerplate."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML element categories.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPHS = HEADINGS | frozenset(
    "p pre li dt dd th caption figcaption address summary".split()
)
CONTAINERS = frozenset(
    "article aside blockquote body center details dialog div dl fieldset figure footer form header hgroup "
    "main menu nav ol section table tbody td tfoot thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
BLOCKS = PARAGRAPHS | CONTAINERS

# Open elements that each start tag implicitly closes, in addition to an open paragraph.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Boilerplate indicators: tags, ARIA roles, and keywords in class names and ids.
BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies footer gdpr header masthead menu modal nav navbar navigation newsletter notice pagination popup promo "
    "related replies reply share sidebar social sponsor sponsored subscribe widget".split()
)
# Words in class names and ids that describe an element's position or shape rather than its purpose.
LAYOUT_WORDS = frozenset(
    "area articles bar block body bottom box button buttons container content form icons inner item items left link "
    "links list main panel posts right section signup slot stories text top unit widget wrap wrapper".split()
)
# Class names that describe a state, a topic, or the article's own header.
_NOT_BOILERPLATE = re.compile(
    r"(has|with|no|tag|category)[-_].*|(article|entry|post|story)[-_]*header",
    re.IGNORECASE,
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Eight significant digits already exceed the Unicode range, so any further digits can be dropped.
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

TEXT = "#text"

# Boilerplate levels by confidence: none, a name contains a keyword, a name ends in one, or the markup declares it.
UNMARKED, MENTIONED, NAMED, DECLARED = range(4)


@dataclass(slots=True)
class Node:
    """A DOM node. Nodes are stored in document order, so a subtree spans from the node's index up to ``end``.

    Text nodes with the same ``block`` belong to one paragraph. ``in_content`` is true for elements within an
    ``article`` or ``main``. ``furniture`` holds the boilerplate level.
    """

    tag: str
    parent: int
    end: int = 0
    in_link: bool = False
    furniture: int = UNMARKED
    classes: str = ""
    text: str = ""
    block: int = 0
    in_content: bool = False


def _score_boilerplate_name(name: str, ignored_words: set[str]) -> int:
    """Return a name's boilerplate level, e.g. NAMED for ``reader-comments-list``, MENTIONED for ``social-history``."""
    words = (
        []
        if _NOT_BOILERPLATE.fullmatch(name)
        else [word.lower() for word in _NAME_WORD.findall(name)]
    )
    matches = BOILERPLATE_WORDS.intersection(words) - ignored_words
    last_word = next(
        (word for word in reversed(words) if word not in LAYOUT_WORDS), None
    )
    return NAMED if last_word in matches else MENTIONED if matches else UNMARKED


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node("body", -1)]
        self.open = [0]
        self.open_blocks = [0]
        self.open_tags = Counter()
        self.unseen_from: int | None = None
        self.block, self.after_break = 0, False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in (
            "br",
            "hr",
        ):  # A single line break is whitespace; two in a row start a new paragraph.
            self.block += tag == "hr" or self.after_break
            self.handle_data(" ")
            self.after_break = True
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            return
        if tag == "a":
            self.handle_endtag(tag)
        while tag in BLOCKS and (last := self.nodes[self.open_blocks[-1]].tag) in (
            "p",
            *IMPLIED_END_TAGS.get(tag, ()),
        ):
            if self.unseen_from is not None and self.unseen_from > self.open_blocks[-1]:
                break
            self.handle_endtag(last)

        attr_map = {name: value or "" for name, value in attrs}
        idx, parent = len(self.nodes), self.open[-1]
        is_hidden = (
            tag in NON_CONTENT_TAGS
            or "hidden" in attr_map
            or _HIDDEN_STYLE.search(attr_map.get("style", ""))
        )
        if is_hidden and self.unseen_from is None:
            self.unseen_from = idx
        in_link = self.nodes[parent].in_link or (tag == "a" and "href" in attr_map)
        node = Node(
            tag,
            parent,
            in_link=in_link,
            furniture=self._furniture(tag, attr_map),
            classes=attr_map.get("class", ""),
        )
        self.nodes.append(node)
        self.open.append(idx)
        self.open_tags[tag] += 1
        node.in_content = self.open_tags["article"] + self.open_tags["main"] > 0
        if tag in BLOCKS:
            self.open_blocks.append(idx)
            self.block += self.unseen_from is None

    def handle_endtag(self, tag: str) -> None:
        while self.open_tags[tag] and self._close_last() != tag:
            pass

    def handle_data(self, data: str) -> None:
        if self.unseen_from is None:
            parent, end = self.open[-1], len(self.nodes) + 1
            self.nodes.append(
                Node(
                    TEXT,
                    parent,
                    end,
                    self.nodes[parent].in_link,
                    text=data,
                    block=self.block,
                )
            )
            self.after_break = self.after_break and data.isspace()

    def _close_last(self) -> str:
        idx = self.open.pop()
        node = self.nodes[idx]
        node.end = len(self.nodes)
        self.open_tags[node.tag] -= 1
        if node.tag in BLOCKS:
            self.open_blocks.pop()
            self.block += self.unseen_from is None
        if idx == self.unseen_from:
            self.unseen_from = None
        return node.tag

    def _furniture(self, tag: str, attr_map: dict[str, str]) -> int:
        """Return an element's boilerplate level.

        Forms and nested articles are only NAMED: a form may wrap a whole page, and a nested article is usually,
        but not always, a comment.
        """
        exempt = (
            {"header"}
            if any(
                self.open_tags[ancestor] for ancestor in ("article", "main", "section")
            )
            else set()
        )
        if (
            tag in BOILERPLATE_TAGS - exempt
            or attr_map.get("role") in BOILERPLATE_ROLES
        ):
            return DECLARED
        if tag == "form" or (tag == "article" and self.open_tags[tag]):
            return NAMED
        if tag not in BLOCKS or tag in HEADINGS or self.open_tags["pre"]:
            return UNMARKED
        names = f"{attr_map.get('class', '')} {attr_map.get('id', '') if tag in CONTAINERS else ''}".split()
        return max(
            (_score_boilerplate_name(name, exempt) for name in names), default=UNMARKED
        )

    def finish(self) -> list[Node]:
        self.close()
        while self.open:
            self._close_last()
        return self.nodes


def parse_page(html: str) -> list[Node]:
    """Parse HTML into nodes under a single ``body`` root. Missing end tags are inferred and unmatched ones ignored."""
    builder = _TreeBuilder()
    # The stdlib parser raises on unknown marked sections and on numeric references with thousands of digits.
    builder.feed(_DECIMAL_REFERENCE.sub(r"&#\1", html.replace("<![", "<!-[")))
    return builder.finish()
