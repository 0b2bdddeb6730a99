"""Tag name sets based on the HTML standard's parsing and rendering rules."""


def _tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


VOID = _tag_set("area base br col embed hr img input link meta param source track wbr")

# Content is parsed as text up to the matching end tag, even if it looks like markup.
RAW_TEXT = _tag_set("iframe noembed noframes noscript script style textarea title xmp")

NON_RENDERED = _tag_set(
    "audio canvas datalist desc iframe noembed noframes noscript object rp script style template "
    "title video"
)

# Self-closing tag syntax only applies in SVG and MathML.
FOREIGN = _tag_set("math svg")

HEADINGS = _tag_set("h1 h2 h3 h4 h5 h6")
LISTS = _tag_set("dir menu ol ul")
PREFORMATTED = _tag_set("listing pre textarea xmp")
CELLS = _tag_set("td th")
ROW_GROUPS = _tag_set("tbody tfoot thead")

# SPACED blocks are surrounded by blank lines. Any block implicitly closes an open paragraph.
SPACED = HEADINGS | LISTS | _tag_set("blockquote dl figure hr listing p pre table xmp")
BLOCKS = SPACED | _tag_set(
    "address article aside center dd details dialog div dt fieldset figcaption footer form header "
    "hgroup legend li main nav search section summary"
)

# Rendered on their own lines, although they may appear inside a paragraph.
OWN_LINE = _tag_set("caption optgroup option textarea")

# TABLE_FRAME elements hold no text directly. TABLE_PARTS are only valid inside a table.
TABLE_FRAME = ROW_GROUPS | _tag_set("colgroup table tr")
TABLE_PARTS = ROW_GROUPS | CELLS | _tag_set("caption col colgroup tr")

# Scope boundaries: an end tag inside one of these cannot close an element outside it.
SCOPES = CELLS | _tag_set("button caption object table template")

# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search).
IMPLIED_ENDS = {
    "a": (_tag_set("a"), SCOPES | BLOCKS),
    "li": (_tag_set("li"), SCOPES | LISTS),
    "option": (_tag_set("option"), SCOPES | _tag_set("select")),
    "optgroup": (_tag_set("optgroup option"), SCOPES | _tag_set("select")),
    "tr": (CELLS | _tag_set("caption colgroup tr"), _tag_set("table template")),
    **dict.fromkeys(_tag_set("dd dt"), (_tag_set("dd dt"), SCOPES | _tag_set("dl"))),
    **dict.fromkeys(_tag_set("rp rt"), (_tag_set("rp rt"), SCOPES | _tag_set("ruby"))),
    **dict.fromkeys(
        CELLS, (CELLS | _tag_set("caption colgroup"), _tag_set("table template"))
    ),
    **dict.fromkeys(
        ROW_GROUPS | _tag_set("caption"), (TABLE_PARTS, _tag_set("table template"))
    ),
}
