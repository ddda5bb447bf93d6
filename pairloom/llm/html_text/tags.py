"""HTML element categories, based on the HTML standard and its default style sheet."""

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LISTS = frozenset("dir menu ol ul".split())
CELLS = frozenset("td th".split())
ROW_GROUPS = frozenset("tbody tfoot thead".split())
TABLE_PARTS = CELLS | ROW_GROUPS | {"caption", "tr"}
PREFORMATTED = frozenset("listing pre textarea xmp".split())

# Block elements with vertical margins, followed by the full set of block elements.
MARGIN_BLOCKS = (
    HEADINGS
    | LISTS
    | frozenset("blockquote dl figure hr listing p pre table xmp".split())
)
BLOCKS = (MARGIN_BLOCKS | TABLE_PARTS).union(
    "address article aside center dd details dialog div dt fieldset figcaption footer form header"
    " hgroup legend li main nav search section summary".split()
)

# Elements that have no content and no end tag.
VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Elements whose content is parsed as text up to the matching end tag, even if it looks like markup.
RAW_TEXT = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)

# Elements whose content browsers do not render.
NON_RENDERED = frozenset(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style"
    " template title video".split()
)

# Elements that are implied when omitted and do not affect the layout.
TRANSPARENT = frozenset("body colgroup head html".split())
