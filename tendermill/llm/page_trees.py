"""Parse a web page into a tree of block elements with text blocks as leaves, and extract features for each node."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# Block-level tags grouped by their role in a page. Any other tag without a hyphen is inline.
_TAG_GROUPS = {
    "article": "article main",
    "furniture": "nav aside footer menu dialog address",
    "header": "header",
    "form": "form fieldset legend",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6 hgroup",
    "paragraph": "p pre blockquote",
    "list": "ul ol dl",
    "item": "li dt dd",
    "table": "table thead tbody tfoot tr caption",
    "cell": "td th",
    "box": "div section center figure figcaption details summary",
}
_GROUP_BY_TAG = {
    tag: group for group, tags in _TAG_GROUPS.items() for tag in tags.split()
}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_FORM_FIELD_TAGS = frozenset("input select textarea button".split())
_NON_CONTENT_TAGS = _FORM_FIELD_TAGS | frozenset(
    "title script style template noscript svg iframe object canvas audio video".split()
)
# A start tag implicitly closes these elements if they are the innermost open ones. Every block also closes a <p>.
_IMPLIED_END_TAGS = {
    "li": "li",
    "dt": "dt dd",
    "dd": "dt dd",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}

# Keywords in a class, id or role that indicate an element's purpose. The first matching pattern is used.
_HINTS = {
    "layout": r"has|with|no|layout|open|closed|enabled",
    "comments": r"comments?|commentlist|repl(y|ies)|respond|responses?|discussion|disqus|feedback|reviews",
    "furniture": (
        r"ads?|adsby\w*|advert\w*|adsense|sponsor\w*|promo\w*|banner|nav\w*|\w*nav|\w*menu\w*|\w*crumbs?|\w*footer"
        r"|foot|masthead|side|sidebar\w*|aside|rail|widgets?|related|recommend\w*|share|sharing|social|cookies?|consent"
        r"|gdpr|notice|alert|popup|modal|dialog|newsletter|subscribe|signup|login|search|pager|pagination|tags"
        r"|copyright|legal|toolbar|topbar|complementary|contentinfo"
    ),
    "header": r"header|head|top|byline|meta",
    "content": r"article\w*|\w*content|main|post|entry|story|body|text|prose",
}
_HINT_PATTERNS = {
    hint: re.compile(rf"(?<![a-z])(?:{words})(?![a-z])")
    for hint, words in _HINTS.items()
}
_BOILERPLATE_HINTS = ("comments", "furniture")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NOTICE_PATTERN = re.compile(
    r"©|all rights reserved|cookies|privacy policy|terms of|advertis|sponsored|subscribe|newsletter"
    r"|sign (up|in)|log ?in|share (this|on)|related|read more|comments?\b|repl(y|ies)\b|\bwrote:|\bsays:"
)
_REGION_WEIGHTS = {"article": 10, "comments": 0.001, "furniture": 0.001}
_SENTENCE_ENDS = tuple('.!?…。"”»)')
_SHORT_BLOCK, _NOTICE_LENGTH = 25, 200


@dataclass(slots=True)
class Node:
    """An element, or a text block if ``text`` is set. After parsing, the counts cover its whole subtree."""

    parent: int
    depth: int
    tag: str
    style: str = ""
    hint: str = ""
    region: str = ""
    text: str = ""
    chars: int = 0
    link_chars: int = 0
    blocks: int = 0
    fields: int = 0
    titles: int = 0
    last: int = 0


class Observation(NamedTuple):
    """A node's features for the content model. Sizes and ratios are coarsely bucketed so that observations recur."""

    kind: str
    hint: str
    region: str
    place_to_body: str
    place_to_frame: str
    size: int
    links: int
    blocks: int
    has_field: bool
    is_repeated: bool
    follows_links: bool
    follows_title: bool
    wording: str


def _extract_hint(attributes: dict[str, str]) -> str:
    if not attributes:
        return ""
    names = " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
    words = re.sub(r"(?<=[a-z])(?=[A-Z])", " ", names).lower().replace("_", " ")
    return next(
        (hint for hint, pattern in _HINT_PATTERNS.items() if pattern.search(words)), ""
    )


def _get_tags_closed_by(tag: str) -> tuple[str, ...]:
    return "p", *_IMPLIED_END_TAGS.get(tag, "").split()


class _TreeBuilder(HTMLParser):
    """HTML parser that tracks open block elements on a stack and groups the visible text between tags into blocks."""

    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node(parent=-1, depth=0, tag="root")]
        self._open, self._open_tags = [0], Counter()
        self._run: list[str] = []
        self._link_chars, self._link_depth = 0, 0
        self._unseen, self._unseen_tags = "", Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _GROUP_BY_TAG and self._unseen in _get_tags_closed_by(tag):
            self._unseen = ""
        if self._unseen:
            self._unseen_tags[tag] += 1
            return
        attributes = {name: value or "" for name, value in attrs}
        self.nodes[self._open[-1]].fields += (
            tag in _FORM_FIELD_TAGS and attributes.get("type") != "hidden"
        )
        is_hidden = (
            "hidden" in attributes
            or "style" in attributes
            and _HIDDEN_STYLE.search(attributes["style"])
        )
        if tag in ("br", "hr"):
            self.end_block()
        elif tag in _VOID_TAGS or tag in ("html", "body"):
            return
        elif tag in _NON_CONTENT_TAGS or is_hidden:
            self._unseen, self._unseen_tags = tag, Counter([tag])
        elif tag == "a":
            self._link_depth = len(self._open) * ("href" in attributes)
        elif tag in _GROUP_BY_TAG or "-" in tag or self._stands_apart(attributes):
            self.end_block()
            while self.nodes[self._open[-1]].tag in _get_tags_closed_by(tag):
                self._close_innermost()
            self._open_element(tag, attributes)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS or tag in _GROUP_BY_TAG:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self._unseen and self._unseen_tags[tag]:
            self._unseen_tags[tag] -= 1
            self._unseen = self._unseen if self._unseen_tags[self._unseen] else ""
        elif tag == "a":
            self._link_depth = 0
        elif self._open_tags[tag]:
            self._unseen = ""
            self.end_block()
            while self._close_innermost() != tag:
                pass

    def handle_data(self, data: str) -> None:
        """Append text to the current block. Separators between links, including their spaces, count as link text."""
        if not self._unseen:
            self._run.append(data)
            if self._link_depth or self._link_chars and not any(map(str.isalnum, data)):
                self._link_chars += len(data.strip()) + 2 * (not self._link_depth)

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class may raise on it."""
        return self.parse_bogus_comment(start, report)

    def end_block(self) -> None:
        """Flush the text buffered since the last block boundary to a leaf node, unless it is blank."""
        if text := " ".join("".join(self._run).split()):
            counts = {
                "chars": len(text),
                "link_chars": min(self._link_chars, len(text)),
                "blocks": 1,
            }
            self.nodes.append(
                Node(self._open[-1], len(self._open), "", text=text, **counts)
            )
        self._run, self._link_chars = [], 0

    def _stands_apart(self, attributes: dict[str, str]) -> bool:
        """Return whether an inline element has a boilerplate hint and occurs between blocks rather than within one."""
        in_container = _GROUP_BY_TAG.get(self.nodes[self._open[-1]].tag, "box") in (
            "box",
            "article",
        )
        return (
            in_container
            and _extract_hint(attributes) in _BOILERPLATE_HINTS
            and not any(map(str.strip, self._run))
        )

    def _open_element(self, tag: str, attrs: dict[str, str]) -> None:
        self.nodes.append(
            Node(
                self._open[-1],
                len(self._open),
                tag,
                attrs.get("class", ""),
                _extract_hint(attrs),
            )
        )
        self._open.append(len(self.nodes) - 1)
        self._open_tags[tag] += 1

    def _close_innermost(self) -> str:
        tag = self.nodes[self._open.pop()].tag
        self._open_tags[tag] -= 1
        self._link_depth *= self._link_depth <= len(self._open)
        return tag


def _collapse_wrappers(nodes: list[Node]) -> list[Node]:
    """Remove divs that have no hint and only wrap one other div, since they would duplicate its features."""
    child_counts = Counter(node.parent for node in nodes)
    collapsed = nodes[:1]
    new_indices = [0]
    for idx, node in enumerate(nodes[1:], 1):
        node.parent = new_indices[node.parent]
        if (
            child_counts[idx] == 1
            and node.tag == nodes[idx + 1].tag == "div"
            and not (node.hint or node.fields)
        ):
            nodes[idx + 1].style += node.style
            new_indices.append(node.parent)
        else:
            node.depth = collapsed[node.parent].depth + 1
            new_indices.append(len(collapsed))
            collapsed.append(node)
    return collapsed


def page_tree(html: str) -> list[Node]:
    """Parse HTML into a pre-order list of nodes, skipping scripts, styles, form controls and hidden elements."""
    builder = _TreeBuilder()
    # Python raises on a character reference with thousands of digits, which can only mean U+FFFD anyway.
    builder.feed(re.sub(r"&#\d{100,};?", "\ufffd", html.removeprefix("\ufeff")))
    builder.close()
    builder.end_block()
    nodes = _collapse_wrappers(builder.nodes)
    for idx in range(len(nodes) - 1, 0, -1):
        node = nodes[idx]
        parent = nodes[nodes[idx].parent]
        node.last = max(node.last, idx)
        parent.last = max(parent.last, node.last)
        parent.chars += node.chars
        parent.link_chars += node.link_chars
        parent.blocks += node.blocks
        parent.fields += node.fields
        parent.titles += node.titles + (node.tag in ("h1", "main"))
    _mark_regions(nodes)
    return nodes


def _mark_regions(nodes: list[Node]) -> None:
    """Propagate the regions implied by tags and hints down the tree.

    A boilerplate hint is overridden if the element contains the headline and most of the prose.
    """
    root = nodes[0]
    for node in nodes[1:]:
        has_most_prose = (
            2 * (node.chars - node.link_chars) > root.chars - root.link_chars
        )
        if node.hint in _BOILERPLATE_HINTS and (
            node.titles and has_most_prose or node.blocks == root.blocks > 2
        ):
            node.hint = "layout"
        role = (
            node.hint
            if node.hint in _BOILERPLATE_HINTS
            else _GROUP_BY_TAG.get(node.tag)
        )
        inherited = nodes[node.parent].region
        node.region = (
            role
            if role in (*_BOILERPLATE_HINTS, "article")
            and inherited not in _BOILERPLATE_HINTS
            else inherited
        )


def lowest_common_ancestor(nodes: list[Node], first: int, second: int) -> int:
    """Return the index of the deepest node whose subtree contains both nodes."""
    ancestor, max_idx = sorted((first, second))
    while nodes[ancestor].last < max_idx:
        ancestor = nodes[ancestor].parent
    return ancestor


def _find_landmarks(nodes: list[Node]) -> tuple[int, int, int]:
    """Return the node indices of the page's body, title and frame.

    The *body* is the element that directly contains the most prose. The *frame* is the lowest common ancestor of the
    body and its title.
    """
    containers = [0] * len(nodes)
    scores = Counter()
    follows_title = False
    for idx, node in enumerate(nodes[1:], 1):
        parent = nodes[node.parent]
        has_content_markup = (
            _GROUP_BY_TAG.get(parent.tag) == "article" or parent.hint == "content"
        )
        is_container = (parent.blocks > 1 or has_content_markup) and parent.tag != "p"
        container = containers[idx] = (
            node.parent if is_container else containers[node.parent]
        )
        if node.text:
            prose_score = (
                max(node.chars - 2 * node.link_chars - _SHORT_BLOCK, 0)
                + 1
                - node.link_chars / node.chars
            )
            weight = _REGION_WEIGHTS.get(node.region, 1) * (
                3 if nodes[container].hint == "content" else 1
            )
            # The first prose after a headline is more likely to be the article than a longer comment further down.
            scores[container] += prose_score * weight * (5 if follows_title else 1)
            follows_title = not node.link_chars and (
                parent.tag == "h1" or follows_title and prose_score <= 1
            )

    titles = [
        i
        for i, node in enumerate(nodes)
        if node.tag == "h1" and node.region not in _BOILERPLATE_HINTS
    ]

    # Penalise repeated siblings, which are typically comments or teasers. Article sections also repeat, but share
    # a container with the title, so they are exempt.
    title_containers = {containers[idx] for idx in titles}
    group_sizes = Counter(
        _sibling_group_key(nodes[i])
        for i in scores
        if scores[i] > _SHORT_BLOCK and containers[i] not in title_containers
    )
    body = max(
        scores,
        key=lambda i: scores[i]
        / max(group_sizes[_sibling_group_key(nodes[i])], 1) ** 2,
        default=0,
    )
    title = _find_title(nodes, body, titles)
    return body, title, lowest_common_ancestor(nodes, title, body)


def _find_title(nodes: list[Node], body: int, titles: list[int]) -> int:
    """Return the index of the body's heading, or of the body itself if it contains its heading or has none.

    Uses the last ``<h1>``, unless a menu and another heading follow it, in which case it is treated as the site name.
    """
    title = max((idx for idx in titles if idx <= nodes[body].last), default=-1)
    menu = max((idx for idx in range(body) if _is_link_dense(nodes[idx])), default=0)
    first_block = next(
        (idx for idx in range(body, len(nodes)) if nodes[idx].text), body
    )
    headings = (
        idx
        for idx in range(menu, first_block)
        if _GROUP_BY_TAG.get(nodes[idx].tag) == "heading"
    )
    if title < menu:
        title = max(
            (idx for idx in headings if nodes[idx].region not in _BOILERPLATE_HINTS),
            default=title,
        )
    return title if 0 <= title < body else body


def _sibling_group_key(node: Node) -> tuple[int, str, str]:
    return node.parent, node.tag, node.style


def _is_link_dense(node: Node) -> bool:
    return bool(node.text) and 3 * node.link_chars > 2 * node.chars


def _relative_position(nodes: list[Node], idx: int, landmark: int) -> str:
    if idx <= landmark <= nodes[idx].last:
        return "same" if idx == landmark else "above"
    if landmark < idx <= nodes[landmark].last:
        return "inside"
    return "before" if idx < landmark else "after"


def build_observations(nodes: list[Node]) -> list[Observation]:
    """Extract features, returning one observation per node."""
    body, title, frame = _find_landmarks(nodes)
    group_sizes = Counter(_sibling_group_key(node) for node in nodes if node.blocks > 1)
    positions = []
    observations = []
    prev_block = nodes[0]
    for idx, node in enumerate(nodes):
        position = _relative_position(nodes, idx, body)
        frame_position = _relative_position(nodes, idx, frame)
        if position in ("before", "after"):
            if (
                _sibling_group_key(node) == _sibling_group_key(nodes[body])
                or positions[node.parent] == "twin"
            ):
                position = "twin"
            elif position == "before" and node.last >= title:
                position = "title" if idx <= nodes[title].last else "lead"
        positions.append(position)

        kind = _GROUP_BY_TAG.get(node.tag, "box")
        wording = ""
        if node.text:
            kind = f"text in {_GROUP_BY_TAG.get(nodes[node.parent].tag, 'box')}"
            is_notice = node.chars < _NOTICE_LENGTH and _NOTICE_PATTERN.search(
                node.text.lower()
            )
            wording = (
                "notice"
                if is_notice
                else "sentence" if node.text.endswith(_SENTENCE_ENDS) else "fragment"
            )
            wording = "imprint" if is_notice and "©" in node.text else wording
        observations.append(
            Observation(
                kind=kind,
                hint=node.hint,
                region=node.region,
                place_to_body=position,
                place_to_frame=frame_position,
                size=min(node.chars.bit_length(), 11),
                links=-(-4 * node.link_chars // max(node.chars, 1)),
                blocks=min(node.blocks, 4),
                has_field=node.fields > 0,
                is_repeated=group_sizes[_sibling_group_key(node)] > 1,
                follows_links=_is_link_dense(prev_block),
                follows_title=nodes[prev_block.parent].tag == "h1",
                wording=wording,
            )
        )
        prev_block = node if node.text else prev_block
    return observations
