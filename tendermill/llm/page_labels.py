"""Generate weakly labelled training pages from an unlabelled crawl.

When a page wraps its main text in a single ``<article>`` element, labels can be derived from the markup. But a model
trained only on such pages would overfit to that tag, while the pages that need a model are the ones without it.
So the data is augmented by rendering each article in synthetic layouts with fewer or no semantic tags and class
names, where its content blocks are still known.
"""

from html import escape
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendermill.llm.columns import map_texts, named, sanitize_text
from tendermill.llm.page_trees import page_tree
from tendermill.llm.samples import sample_distinct
from tendermill.storage.scratch import materialize

# Maps each page section to its semantic tag and commonly used class names.
_PAGE_SECTIONS = {
    "header": ("header", ("header", "masthead", "top")),
    "menu": ("nav", ("menu", "navbar", "breadcrumbs")),
    "sidebar": ("aside", ("sidebar", "widget", "related")),
    "advert": ("aside", ("ad", "promo", "sponsored")),
    "notice": ("div", ("cookie-notice", "alert", "newsletter")),
    "form": ("form", ("search", "signup")),
    "thread": ("section", ("comments", "discussion")),
    "comment": ("article", ("comment", "reply", "item")),
    "footer": ("footer", ("footer", "legal")),
    "article": ("article", ("content", "post", "story")),
    "body": ("div", ("entry-content", "text")),
    "main": ("main", ("main", "container", "page has-sidebar")),
}
_PARAGRAPH_TEMPLATES = {
    "br": "{}<br><br>",
    "boxed": '<div class="block"><p>{}</p></div>',
}
_INSERT_WEIGHTS = {
    "nothing": 20,
    "heading": 3,
    "list": 2,
    "table": 1,
    "quote": 1,
    "furniture": 4,
}
_BOILERPLATE_TEMPLATES = (
    '<div class="ad">{}</div>',
    '<p class="notice">{}</p>',
    "<aside>{}</aside>",
    "<footer>{}</footer>",
)
_NOTICES = (
    "We use cookies.",
    "Subscribe to our newsletter.",
    "Advertisement",
    "© All rights reserved.",
    "Sign in",
)
_PLACEHOLDER_TEXT = "Lorem ipsum dolor sit amet, consectetur adipiscing elit, sed do eiusmod tempor incididunt ut labore."


class _SyntheticLayout:
    """A random site layout. Boilerplate reuses the article's words, so vocabulary doesn't leak the label."""

    def __init__(self, blocks: list[str], seed: str):
        self._random = rng = Random(seed)
        self._semantic, self._named = rng.choice(
            [(0.9, 0.7), (0.9, 0.1), (0, 0.9), (0, 0), (0, 0), (0.4, 0.4)]
        )
        self._has_classes = rng.random() < 0.75
        self._link_share = rng.choice([0, 0, 0.02, 0.1, 0.3])
        self._is_tabular = rng.random() < 0.08
        self._words = " ".join([*blocks[:20], _PLACEHOLDER_TEXT]).split()
        self._paragraphs = [
            (
                rng.choice(blocks)
                if blocks and rng.random() < 0.6
                else self._sentence(8, 90)
            )
            for _ in range(rng.choice([1, 2, 3, 4, 6, 9, 12]))
        ]
        if rng.random() < 0.08:
            self._paragraphs = [self._sentence(1, 12)]
        self.content: list[str] = []

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _phrase(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self._random.choices(
                self._words, k=self._random.randint(min_words, max_words)
            )
        )

    def _sentence(self, min_words: int, max_words: int) -> str:
        return self._phrase(min_words, max_words) + "."

    def _part(self, section: str, inner: str) -> str:
        if self._is_tabular:
            return f"<table><tr><td>{inner}</td></tr></table>"
        tag, class_names = _PAGE_SECTIONS[section]
        tag = tag if self._chance(self._semantic) else "div"
        name = (
            self._random.choice(class_names)
            if self._chance(self._named)
            else f"c{self._random.randrange(99)}"
        )
        return (
            f'<{tag} class="{name}">{inner}</{tag}>'
            if self._has_classes
            else f"<{tag}>{inner}</{tag}>"
        )

    def _aside(self, text: str, tags: tuple[str, ...] = ("p", "div", "span")) -> str:
        tag = self._random.choice(tags)
        link = f' <a href="/">{escape(self._phrase(1, 2))}</a>'
        return f"<{tag}>{escape(text)}{link * self._chance(0.25)}</{tag}>"

    def _kept(self, text: str, tag: str) -> str:
        template = _PARAGRAPH_TEMPLATES.get(tag, f"<{tag}>{{}}</{tag}>")
        self.content.append(text)
        words = escape(text).split()
        link_prob = self._link_share * (len(words) > 5)
        return template.format(
            " ".join(
                f'<a href="/">{w}</a>' if self._chance(link_prob) else w for w in words
            )
        )

    def _links(self, max_words: int = 2) -> str:
        links = [
            f'<a href="/">{escape(self._phrase(1, max_words))}</a>'
            for _ in range(self._random.randint(2, 5))
        ]
        if self._chance(0.6):
            return f"<ul><li>{'<li>'.join(links)}</ul>"
        return self._random.choice(["{}", "<p>{}</p>"]).format(
            self._random.choice([" ", " | ", "<br>"]).join(links)
        )

    def _notice(self) -> str:
        return self._aside(
            f"{self._random.choice(_NOTICES) * self._chance(0.5)} {self._sentence(3, 25)}"
        )

    def _furniture(self, section: str) -> str:
        heading = self._aside(self._phrase(1, 3), ("h2", "h3", "div")) * self._chance(
            0.6
        )
        if section == "header":
            logo = self._aside(self._phrase(1, 3), ("div", "p", "span", "h1"))
            tagline = self._aside(self._sentence(3, 10)) * self._chance(0.3)
            inner = logo + tagline + self._furniture("menu") * self._chance(0.7)
        elif section == "menu":
            inner = self._links()
        elif section == "sidebar":
            inner = (
                heading
                + self._aside(self._sentence(8, 45)) * self._chance(0.5)
                + self._links(9)
            )
        elif section == "form":
            inner = self._notice() + "<input><button>OK</button>"
        elif section == "thread":
            template = self._part("comment", "{}")
            byline_tags = self._random.choice([("b",), ("div",), ("p",), ()])
            authors = (
                self._aside(self._phrase(1, 3), byline_tags) if byline_tags else ""
                for _ in range(4)
            )
            comments = [
                template.format(author + self._aside(self._sentence(5, 60), ("p",)))
                for author in authors
            ]
            inner = heading + "".join(comments[: self._random.randint(1, 4)])
        else:
            inner = (
                self._notice()
                + self._notice() * self._chance(0.35)
                + self._links(4) * self._chance(0.4)
            )
        return self._part(section, inner)

    def _bare_footer(self) -> str:
        return f"<p>{self._links()}</p><p>© {escape(self._sentence(2, 12))}</p>"

    def _some(self, **section_probs: float) -> str:
        return "".join(
            self._furniture(section)
            for section, prob in section_probs.items()
            if self._chance(prob)
        )

    def _insert(self) -> str:
        """Return optional HTML to insert between paragraphs: more content, or boilerplate with identifiable markup."""
        (kind,) = self._random.choices(
            list(_INSERT_WEIGHTS), list(_INSERT_WEIGHTS.values())
        )
        if kind == "heading":
            return self._kept(self._phrase(1, 8), "h2")
        if kind == "list":
            return f"<ul>{''.join(self._kept(self._phrase(2, 14), 'li') for _ in range(3))}</ul>"
        if kind == "table":
            rows = (
                "".join(self._kept(self._phrase(1, 4), "td") for _ in range(2))
                for _ in range(2)
            )
            return f"<table><tr>{'<tr>'.join(rows)}</table>"
        if kind == "quote":
            return f"<blockquote>{self._kept(self._sentence(4, 40), 'p')}</blockquote>"
        if kind == "furniture" and self._chance(0.5):
            return self._furniture(self._random.choice(["menu", "form"]))
        if kind == "furniture":
            return self._random.choice(_BOILERPLATE_TEMPLATES).format(
                escape(self._sentence(2, 40))
            )
        return ""

    def _article(self) -> str:
        tag = self._random.choices(["p", "div", "br", "boxed"], [7, 1, 1, 1])[0]
        title = self._kept(
            self._phrase(2, 12), self._random.choices(["h1", "h2"], [6, 1])[0]
        )
        if self._chance(0.2):
            title, self.content = "", []
        elif self._chance(0.25):
            title = self._random.choice(
                ["<header>{}</header>", '<div class="post-header">{}</div>']
            ).format(title)
        lead = self._kept(self._sentence(10, 40), "p") if self._chance(0.15) else ""

        parts = [
            self._kept(paragraph, tag) + self._insert()
            for paragraph in self._paragraphs
        ]
        if self._chance(0.3):
            template = (
                '<div class="s{0}">{1}</div>'
                if title and self._chance(0.5)
                else "<section>{1}</section>"
            )
            parts = [
                template.format(start, "".join(parts[start : start + 3]))
                for start in range(0, len(parts), 3)
            ]
        body = (
            self._part("body", "".join(parts)) if self._chance(0.35) else "".join(parts)
        )
        if self._chance(0.15):
            return title + lead + body + self._bare_footer() * self._chance(0.4)
        return self._part(
            "article", title + lead + body + self._some(menu=0.15, thread=0.12)
        )

    def page(self) -> str:
        """Render the page's HTML and populate ``content`` with its main text blocks."""
        top = self._some(notice=0.3, header=0.7, menu=0.5, advert=0.3)
        left = self._some(sidebar=0.25)
        centre = self._article() + self._some(sidebar=0.15, thread=0.4, form=0.15)
        right = self._some(sidebar=0.4, advert=0.2)
        if self._chance(0.1):
            middle = f"<table><tr><td>{left}<td>{centre}<td>{right}</table>"
        else:
            middle = (
                left
                + (self._part("main", centre) if self._chance(0.5) else centre)
                + right
            )
        bottom = (
            self._bare_footer()
            if self._chance(0.2)
            else self._some(footer=0.85, notice=0.15)
        )
        page = top + (f"<div>{middle}</div>" if self._chance(0.3) else middle) + bottom
        return self._random.choices(
            ["{}", "<div>{}</div>", "<form>{}</form>"], [12, 6, 1]
        )[0].format(page)


def _generate_labelled_variants(html: str, num_layouts: int) -> list[tuple[str, str]]:
    nodes = page_tree(html)
    in_form = [False] * len(nodes)
    for idx, node in enumerate(nodes[1:], 1):
        in_form[idx] = (
            in_form[node.parent] or node.tag == "form" and node.region == "article"
        )
    article_nodes = [
        node
        for node, is_in_form in zip(nodes, in_form)
        if node.region == "article" and not is_in_form
    ]
    blocks = [
        node.text
        for node in article_nodes
        if node.text and 2 * node.link_chars < node.chars
    ]

    # A <main> or additional <article> elements contain teasers or comments, which makes the labels unreliable.
    is_unambiguous = [
        node.tag for node in article_nodes if node.tag in ("article", "main")
    ] == ["article"]
    variants = [(html, "\n".join(blocks))] if blocks and is_unambiguous else []
    for idx in range(num_layouts):
        layout = _SyntheticLayout(blocks, f"{idx} {html}")
        variants.append((layout.page(), "\n".join(layout.content)))
    return variants


def label_pages(
    pages: DataFrame,
    html_col: str = "html",
    max_pages: int = 80,
    num_layouts: int = 720,
    max_page_chars: int = 200_000,
) -> DataFrame:
    """Build ``(html, main_text)`` training rows from a sample of at most ``max_pages`` distinct pages.

    Pages longer than ``max_page_chars`` are treated as empty. The output contains the sampled pages that can be
    labelled from their markup, plus about ``num_layouts`` synthetic pages in total. It depends only on the set of
    input pages, and is empty only if the input is.
    """
    clean_html = F.when(
        F.length(named(html_col)) <= max_page_chars, sanitize_text(html_col)
    ).otherwise("")
    sample_df = materialize(
        sample_distinct(pages.select(clean_html.alias("html")), max_pages)
    )
    layouts_per_page = -(-num_layouts // max(sample_df.count(), 1))

    def label_batch(batch: pa.Array) -> pa.Array:
        variants = [
            _generate_labelled_variants(page, layouts_per_page)
            for page in batch.to_pylist()
        ]
        return pa.array(
            variants,
            pa.list_(pa.struct({"html": pa.string(), "main_text": pa.string()})),
        )

    variants_col = map_texts(
        lambda: label_batch,
        "array<struct<html: string, main_text: string>>",
        F.col("html"),
    )
    return materialize(sample_df.select(F.inline(variants_col)))
