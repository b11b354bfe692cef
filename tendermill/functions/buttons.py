"""Extract labelled buttons from malformed HTML, which Spark's XPath functions reject.

A regular expression tokenizes the page, and a single fold over the tokens tracks the stack of open elements. Python
is needed only to decode character references.
"""

import html
import re
from html.entities import html5

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# From the HTML standard: void elements, raw text elements, tags that are ignored inside the body, and end tags that
# implicitly close an unclosed button inside their element.
_VOID_TAGS = (
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes script style textarea title xmp".split()
_DOCUMENT_STRUCTURE_TAGS = ["html", "head", "body"]
_BUTTON_CLOSING_TAGS = (
    "address article aside blockquote button caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer h1 h2 h3 h4 h5 h6 header li main menu nav object ol pre section summary table tbody td template tfoot th "
    "thead tr ul"
).split()
# Elements whose end tag is optional before a sibling with the same tag. Closing them keeps long lists from nesting.
_IMPLIED_END_TAGS = ["p", "li", "dd", "dt", "option", "td", "th", "tr"]

_ATTRIBUTE_VALUE = r"""(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+)"""
_ATTRIBUTE = rf"[\s/]++|[^\s/>][^\s/>=]*+(?:\s*+=\s*+{_ATTRIBUTE_VALUE})?+"
_REST_OF_TAG = rf"(?:{_ATTRIBUTE})*+(?:>|\z)"
_TOKEN = (
    rf"(?is)<(?!(?:title|style)\s*/>)({'|'.join(_RAW_TEXT_TAGS)})(?=[\s/>]){_REST_OF_TAG}.*?(?=</\1[\s/>]|\z)"
    rf"|</?[a-z][^\s/>]*+{_REST_OF_TAG}|<!--(?:-?>|.*?(?:--!?>|\z))|<[!?/][^>]*+>?|<?[^<]*+"
)
_ONCLICK = rf"(?i)\A<button(?:(?!onclick[\s/>=])(?:{_ATTRIBUTE}))*+onclick\s*+=\s*+({_ATTRIBUTE_VALUE})"
_CHARACTER_REFERENCE = re.compile(
    r"&(?:#[0-9]+;?|#[xX][0-9A-Fa-f]+;?|(?P<name>[A-Za-z0-9]+[;=]?))"
)

# ``open`` is the stack of open elements, innermost first, with a space on both sides of each name. ``tag`` is the start
# tag of the button whose first text node is still being read, and ``text`` buffers that node.
_INITIAL_PARSER_STATE = "named_struct('open', ' ', 'tag', string(NULL), 'text', '', 'buttons', cast(array() AS array<array<string>>))"


def _read_token(state: Column, token: Column) -> Column:
    stack = state["open"]
    source = token["source"]
    tag_name = token["name"]
    stack_pos = F.instr(stack, F.concat(F.lit(" "), tag_name, F.lit(" ")))
    is_rendered = ~stack.contains(" template ")
    popped_stack = F.substr(stack, stack_pos + F.length(tag_name) + 1)
    is_end_tag = source.startswith("</")
    is_foreign = (
        tag_name.isin("svg", "math")
        | stack.contains(" svg ")
        | stack.contains(" math ")
    )
    outside_button_scope = F.instr(stack, " button ").between(
        1, stack_pos
    ) & ~tag_name.isin(_BUTTON_CLOSING_TAGS)
    is_unmatched = (
        is_end_tag & (stack_pos != 1) & ((stack_pos == 0) | outside_button_scope)
    )
    starts_button = ~is_end_tag & (tag_name == "button") & is_rendered
    next_stack = (
        F.when(
            (tag_name == "")
            | is_unmatched
            | tag_name.isin(_VOID_TAGS)
            | (source.endswith("/>") & is_foreign),
            stack,
        )
        .when(is_end_tag, popped_stack)
        .when((stack_pos == 1) & tag_name.isin(_IMPLIED_END_TAGS), stack)
        .otherwise(
            F.concat(
                F.lit(" "),
                tag_name,
                F.when(starts_button & (stack_pos > 0), popped_stack).otherwise(stack),
            )
        )
    )

    has_text = state["text"] != ""
    buttons = F.when(
        has_text, F.array_append(state["buttons"], F.array(state["text"], state["tag"]))
    )
    state_after_markup = F.struct(
        next_stack.alias("open"),
        F.when(starts_button, source).when(~has_text, state["tag"]).alias("tag"),
        F.lit("").alias("text"),
        buttons.otherwise(state["buttons"]).alias("buttons"),
    )
    is_label = state["tag"].isNotNull() & stack.startswith(" button ") & is_rendered
    # An unmatched </p> or </br> inserts an empty element, ending the text node. Other unmatched end tags are ignored.
    return (
        F.when(
            tag_name.isNull() & is_label,
            state.withField("text", F.concat(state["text"], source)),
        )
        .when(
            tag_name.isNull()
            | tag_name.isin(_DOCUMENT_STRUCTURE_TAGS)
            | (is_unmatched & ~tag_name.isin("p", "br")),
            state,
        )
        .otherwise(state_after_markup)
    )


def extract_labelled_buttons(page: Column) -> Column:
    """Return the first direct ``text`` node and the ``onclick`` of each button with text, in document order.

    The page is parsed as a browser would parse it without running scripts. Character references are left encoded.
    """

    def parse_token(source: Column) -> Column:
        tag_name = F.when(
            source.rlike(r"\A<[A-Za-z!?/]"),
            F.regexp_extract(source, r"\A</?([A-Za-z][^\s/>]*)", 1),
        )
        return F.struct(source.alias("source"), F.lower(tag_name).alias("name"))

    def parse_button(button: Column) -> Column:
        onclick = F.regexp_replace(
            F.regexp_extract(button[1], _ONCLICK, 1), r"""(?s)\A["'](.*).\z""", "$1"
        )
        return F.struct(
            button[0].alias("text"),
            F.regexp_replace(onclick, r"\r\n?", "\n").alias("onclick"),
        )

    tokens = F.array_append(F.regexp_extract_all(page, F.lit(_TOKEN), 0), "<!end>")
    return F.transform(
        F.aggregate(
            F.transform(tokens, parse_token), F.expr(_INITIAL_PARSER_STATE), _read_token
        )["buttons"],
        parse_button,
    )


def _unescape_html(text: str) -> str:
    def decode_reference(match: re.Match) -> str:
        # Unlike ``html.unescape``, browsers don't decode ``&reg=1`` or ``&region`` inside an attribute.
        return (
            html.unescape(match[0])
            if match["name"] is None or match["name"] in html5
            else match[0]
        )

    # Truncate to eight digits: that already exceeds the Unicode range, and thousands make ``html.unescape`` raise.
    return (
        _CHARACTER_REFERENCE.sub(
            decode_reference, re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text)
        )
        if "&" in text
        else text
    )


def extract_button_onclick(page: Column, label: str) -> Column:
    """Return the ``onclick`` of the first button with this label: ``''`` if it has none, null if no button matches."""

    @F.arrow_udf("array<struct<text: string, onclick: string>>")
    def decode_references(pages: pa.Array) -> pa.Array:
        decoded = [
            [tuple(map(_unescape_html, button.values())) for button in buttons or []]
            for buttons in pages.to_pylist()
        ]
        return pa.array(
            decoded, pa.list_(pa.struct({"text": pa.string(), "onclick": pa.string()}))
        )

    buttons = decode_references(extract_labelled_buttons(page))
    return F.get(
        F.filter(
            buttons, lambda button: F.btrim(button["text"], F.lit(" \t\n\r")) == label
        ),
        0,
    )["onclick"]
