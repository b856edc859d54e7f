"""Main text of web pages by two passes of block rules.

A page is cut into blocks at its block-level tags. The first pass looks at each block alone: many
characters in links make it boilerplate, a long block with many stop words is text, and one that is
short or has few stop words stays undecided. The second pass gives undecided blocks the label of
the nearest decided blocks; the section that holds the block speaks before its neighbours outside.

Parts that a page itself marks as something else (menus, headers, footers, sidebars, notices,
adverts, forms, comments) hold no main text and are left out before, as are scripts and styles.
Some pages wrap everything in such a part, though, as in one big form. Where a page has no article
elsewhere, the article inside a wrapper is taken, and without any article the text of a form.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adrank.llm.batches import map_slices, table, texts_of

#: Common words of the languages whose pages are expected.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from had has have he her his i in is it its not of on or she that the their they
    this to was we were which will with you
    aber als am auch auf aus bei das dem den der des die ein eine einen einer er es für hat ich im ist mit nicht sich
    sie sind und von war wie wird zu zum zur
    au aux avec ce cette dans de des du elle en est et il ils je la le les leur mais ne nous on ou par pas plus pour
    que qui sa se ses son sont sur un une vous
    al como con del el ella en era es esta este la las lo los más me mi muy no para pero por que se sin son su sus un
    una y
""".split())
BLOCK_TAGS = frozenset("""
    address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1
    h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th
    thead title tr ul
""".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
SECTION_TAGS = frozenset("article main section body td".split())
LEFT_OUT_TAGS = frozenset("""
    applet aside audio button canvas datalist dialog footer form head header iframe menu nav noscript object select svg
    template video
""".split())
RAW_TAGS = frozenset("script style textarea title xmp noframes".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
LEFT_OUT_NAMES = re.compile(r"""(?xi) (?:^|[\s_-]) (?:
    ads?|advert\w*|banner|sponsor\w*|promo\w*|nav|navbar|navigation|menu|breadcrumbs?|sidebar|side-?bar|widget|header|
    masthead|footer|cookies?|consent|notice|popup|modal|newsletter|subscribe|share|sharing|social|related|
    recommended|comments?|disqus|replies|respond|login|search
    ) (?:$|[\s_-])""")
#: Parts that may also wrap a whole page; an article inside them can still be the page's own.
WRAPPER_NAMES = re.compile(r"(?i)(?:^|[\s_-])(?:nav|menu|sidebar|side-bar|widget|header|masthead|footer|modal|search)(?:$|[\s_-])")
#: Names like "no-sidebar" tell how a page is laid out, not what an element holds.
LAYOUT_FLAGS = re.compile(r"(?i)(?<![\w-])(?:no|without|with|has)[_-][\w-]+")
LEFT_OUT_ROLES = frozenset("navigation banner contentinfo complementary search form alert dialog alertdialog menu menubar".split())
MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+(?:\"[^\"]*\"|'[^']*')?+)*+)(?:>|\Z)", re.S)
ATTRIBUTE = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
SPACE = re.compile(r"\s+")


@dataclass(frozen=True)
class BlockRules:
    link_share: float = 0.5  # of a block's characters; more makes it boilerplate
    text_chars: int = 80  # from this length, a block with enough stop words is text
    stop_share: float = 0.1  # of a block's words


#: How far an element is left out.
OPEN, FORM, WRAPPER, CLOSED = range(4)


def left_out(tag: str, attributes: str) -> int:
    """How far an element is marked as something other than main text: not at all, as a form, as a
    part that may also wrap the page, or for good."""
    if tag in LEFT_OUT_TAGS and tag != "form":
        return CLOSED
    unmarked = FORM if tag == "form" else OPEN
    if "=" not in attributes and "hidden" not in attributes or tag in ("html", "body", "article", "main"):
        return unmarked
    values = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(attributes)}
    if "hidden" in values or values.get("role", "").lower() in LEFT_OUT_ROLES:
        return CLOSED
    names = LAYOUT_FLAGS.sub("", f"{values.get('class', '')} {values.get('id', '')}")
    if not LEFT_OUT_NAMES.search(names):
        return unmarked
    return CLOSED if LEFT_OUT_NAMES.search(WRAPPER_NAMES.sub(" ", names)) else WRAPPER


class Block(NamedTuple):
    text: str
    links: float  # share of its characters in links
    section: int  # number of the section that holds it
    article: bool  # whether that is an article
    heading: bool
    within: int  # OPEN, or the kind of left-out part around it or its article


class Element(NamedTuple):
    tag: str
    hidden: int  # how far its text is left out
    section: int = 0
    article: bool = False
    within: int = OPEN


def blocks_of(html: str) -> list[Block]:
    """The blocks of a page in page order, but for those that are left out for good.

    Forgiving like a browser: unclosed and stray tags are fine, and a closing tag closes what it holds.
    """
    blocks: list[Block] = []
    open_tags = [Element("", OPEN)]  # the first stands for the page and is never closed
    parts: list[str] = []
    opened: Counter[str] = Counter()
    linked = in_link = sections = at = 0

    def flush() -> None:
        nonlocal linked
        text = SPACE.sub(" ", "".join(parts)).strip()
        if text:
            tag, _, section, article, within = open_tags[-1]
            blocks.append(Block(text, min(1.0, linked / len(text)), section, article, tag in HEADINGS, within))
        parts.clear()
        linked = 0

    def add(raw: str) -> None:
        nonlocal linked
        if raw and open_tags[-1].hidden <= FORM:
            text = unescape(raw)
            parts.append(text)
            linked += len(text) if in_link else 0

    while True:
        match = MARKUP.search(html, at)
        add(html[at:match.start()] if match else html[at:])
        if not match:
            break
        at = match.end()
        if match[2] is None:
            continue
        tag = match[2].lower()
        if tag in BLOCK_TAGS:
            flush()
        if match[1]:
            if tag == "a":
                in_link = 0
            while opened[tag]:
                closed = open_tags.pop().tag
                opened[closed] -= 1
                if closed == tag:
                    break
        elif tag in RAW_TAGS:
            end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif tag == "a":
            in_link = 1
        elif tag == "br":
            add(" ")
        elif tag not in VOID_TAGS and (tag in BLOCK_TAGS or tag in LEFT_OUT_TAGS or "=" in match[3]):
            if tag == "p" and open_tags[-1].tag == "p":
                opened[open_tags.pop().tag] -= 1
            _, around, section, article, within = open_tags[-1]
            # A header inside an article holds its title.
            hidden = around if tag == "header" and article else max(around, left_out(tag, match[3]))
            if hidden == FORM:
                within = FORM
            if tag in SECTION_TAGS:
                sections += 1
                section = sections
            if tag in ("article", "main"):
                article = True
                if hidden in (FORM, WRAPPER):
                    hidden, within = OPEN, WRAPPER
            if hidden > max(around, FORM):
                flush()
            open_tags.append(Element(tag, hidden, section, article, within))
            opened[tag] += 1
    flush()
    return blocks


def first_pass(block: Block, rules: BlockRules) -> bool | None:
    """True: text, False: boilerplate, None: undecided."""
    if block.links > rules.link_share:
        return None if block.heading and block.article else False  # the headline of an article may link to it
    if len(block.text) < rules.text_chars:
        return None
    words = block.text.lower().split()
    stops = sum(w.strip(".,;:!?\"'()") in STOP_WORDS for w in words)
    return True if stops >= rules.stop_share * len(words) else None


def candidates(blocks: list[Block], rules: BlockRules) -> list[Block]:
    """The blocks outside wrappers; where these hold neither an article nor a text, also those inside."""
    for inside in ((OPEN,), (OPEN, WRAPPER), (OPEN, WRAPPER, FORM)):
        chosen = [b for b in blocks if b.within in inside]
        if any(b.article or first_pass(b, rules) for b in chosen):
            return chosen
    return [b for b in blocks if b.within == OPEN]


def main_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """The blocks of main text, joined by line breaks.

    An undecided block is text if a nearest decided block of its own section is. Where its section
    has none, it is text inside an article, and elsewhere takes the label of the nearest block of all
    (text, if two are equally near or none is decided).
    """
    blocks = candidates(blocks_of(html), rules)
    labels = [first_pass(block, rules) for block in blocks]
    decided = [i for i, label in enumerate(labels) if label is not None]
    kept, after = [], 0
    for i, block in enumerate(blocks):
        while after < len(decided) and decided[after] < i:
            after += 1
        label = labels[i]
        if label is None:
            near = decided[max(0, after - 1):after + 1]
            own = [j for j in near if blocks[j].section == block.section]
            if own:
                label = any(labels[j] for j in own)
            else:
                label = block.article or not near or labels[min(near, key=lambda j: (abs(j - i), not labels[j]))]
        if label:
            kept.append(block.text)
    return "\n".join(kept)


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """(page_id, url, text) per row of ``pages`` (page_id, url, html); null or empty html gives an empty text."""
    def start():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = pa.array([main_text(html, rules) for html in texts_of(batch, 2)], pa.string())
            return pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), found], ["page_id", "url", "text"])

        return step

    return map_slices(pages.select("page_id", "url", "html"), start, "page_id bigint, url string, text string")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    found = extract_main_text(table(spark, tables_dir, "pages", "page_id", "url", "html"))
    return found.withColumn("n_chars", F.length("text").cast("bigint"))
