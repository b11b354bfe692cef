import re
from html.parser import HTMLParser
from itertools import groupby, pairwise

from tendermill.functions.buttons import extract_button_onclick
from tests.support.compare import evaluate_expression, run_sql
from tests.support.tables import at, run

# Synthetic test pages. A decoy is a button that a browser would not render as the download button.
_DECOY_BUTTON = '<button onclick="no">Descargar</button>'
_TARGET_BUTTON = '<button onclick="yes">Descargar</button>'
_EDGE_CASE_PAGES = [
    "<BUTTON class=a ONCLICK=yes> \n\tDescargar\r\n</BUTTON>",
    "<button title='a > b' onclick = 'yes' onclick='no'/>Desc&#97;rgar",
    '<button onclick="y&#101;s"><i class="icon">x</i><img src=a>Descargar<b> ahora</b> ya</button>',
    '<button onclick="yes"><!-- note -->Descargar<!-- note --> planilla</button>',
    '<button onclick="yes">Descar</span>gar</button>',
    f"<button>&#{'9' * 5000};</button>{_TARGET_BUTTON}",
    f"<!-- {_DECOY_BUTTON} --><!-->{_TARGET_BUTTON}",
    f"<script>var b = `{_DECOY_BUTTON}`; // </scripts>{_DECOY_BUTTON}</SCRIPT >{_TARGET_BUTTON}",
    f"<textarea>{_DECOY_BUTTON}</textarea><title>{_DECOY_BUTTON}</title><template>{_DECOY_BUTTON}</template>{_TARGET_BUTTON}",
    f"<a title='{_DECOY_BUTTON}'>1 < 2</a>{_TARGET_BUTTON}{_DECOY_BUTTON}",
    f'<button onclick="no"><span>Descargar</span></button>{_TARGET_BUTTON}',
    f'<button onclick="no"> <i></i>Descargar</button>{_TARGET_BUTTON}',
    f'<button onclick="no">&nbsp;Descargar</button><button onclick="no">descargar</button>{_TARGET_BUTTON}',
    f'<button onclick="no"></button>Descargar<div><button onclick="no"></div>Descargar{_TARGET_BUTTON}',
    f'<button onclick="no">{_TARGET_BUTTON}Descargar</button>',
    '<button onclick="yes"><svg class="i"/>Descargar</button>',
    '<button onclick="yes"><svg><path d="m0"/><text>x</text></svg>Descargar</button>',
    f"<svg><title/></svg>{_TARGET_BUTTON}",
    '<p><button onclick="yes"></p>Descargar</button>',
    '<span><button onclick="yes"></span>Descargar</button>',
    f'<button onclick="no"><i/>Descargar</button>{_TARGET_BUTTON}',
]


def _extract_onclicks(spark, pages):
    return evaluate_expression(
        spark, lambda page: extract_button_onclick(page, "Descargar"), pages
    )


def test_button_extraction_matches_browser_parsing(spark):
    assert _extract_onclicks(spark, _EDGE_CASE_PAGES) == dict.fromkeys(
        _EDGE_CASE_PAGES, "yes"
    )


def test_ignores_content_after_unclosed_markup(spark):
    prefixes = ["<!-- ", "<script>", "<a title='", "<a "]
    pages = [
        page
        for prefix in prefixes
        for page in (prefix + _DECOY_BUTTON, prefix * 50_000)
    ]
    assert set(_extract_onclicks(spark, pages).values()) == {None}


class _ButtonParser(HTMLParser):
    """Reference parser that collects each button's onclick handler and direct text nodes. Assumes well-nested HTML."""

    def __init__(self):
        super().__init__()
        self.found, self.depth = [], 0

    def handle_starttag(self, tag, attrs):
        if tag == "button":
            self.found.append((dict(attrs).get("onclick") or "", []))
        self.depth += tag == "button" or self.depth > 0

    def handle_endtag(self, tag):
        self.depth -= self.depth > 0

    def handle_data(self, data):
        if self.depth == 1:
            self.found[-1][1].append(data.strip(" \t\r\n"))


def _reference_url(page: str | None) -> str | None:
    parser = _ButtonParser()
    parser.feed(page or "")
    handler = next(
        (handler for handler, texts in parser.found if texts[:1] == ["Descargar"]), ""
    )
    return next(iter(re.findall("'([^']+)'", handler)), None)


def _reference_link_changes(data_dir: str) -> list[tuple]:
    pages = run_sql(
        data_dir,
        "FROM portal_pages JOIN feed_snapshots USING (snapshot_id) ORDER BY feed_id, started_at, snapshot_id",
    )
    changes = []
    for feed_id, feed_pages in groupby(pages, lambda page: page["feed_id"]):
        for previous, current in pairwise(feed_pages):
            old_url = _reference_url(previous["html"])
            new_url = _reference_url(current["html"])
            if old_url != new_url:
                change_type = (
                    "lost"
                    if new_url is None
                    else "restored" if old_url is None else "moved"
                )
                changes.append(
                    (
                        current["snapshot_id"],
                        feed_id,
                        current["started_at"],
                        old_url,
                        new_url,
                        change_type,
                    )
                )
    return sorted(changes)
