"""Main text of web pages by two passes of block rules.

A page is cut into text blocks at its block-level tags. The first pass decides each block by itself:
blocks of links and blocks in menus, footers, forms, adverts, notices, sidebars or comments are
boilerplate, and longer blocks with enough stop words are content. The second pass gives every
undecided block, such as a headline or a short paragraph, the label of its nearest decided
neighbour, where blocks of the same section are nearer than any other.

Forms and other wrappers may enclose a whole page. An article inside one is judged by itself, unless
the wrapper is a section of its own kind, such as comments or a sidebar. A form that holds most of a
page's text is no boilerplate either.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Frequent function words of English, French, German, Spanish, Italian and Portuguese.
STOP_WORDS = frozenset(
    """a about after all also an and are as at be been but by can for from had has have he her his how i if in into is it
    its more no not of on one or our she so that the their them then there they this to up was we were what when which
    who will with would you your
    au aux avec ce ces dans de des du elle en est et il la le les leur mais ne nous on ou par pas plus pour qu que qui
    sa se ses son sont sur un une vous
    als am auch auf aus bei das dem den der des die ein eine einer er es für hat im ist mit nach nicht noch sich sie sind
    so und von vor war wie wird zu zum zur
    al como con del el ella esta este ha las lo los más muy no para pero por que se sin su sus una y
    che com da di do e em gli o os per são uma um""".split()
)
#: Links may make up this share of a block's characters before it counts as boilerplate.
LINK_DENSITY = 0.5
#: Blocks of at least so many characters with at least this share of stop words are content.
CONTENT_LENGTH = 60
STOP_DENSITY = 0.1

#: Elements whose content is no text of the page.
_SKIPPED = frozenset(
    "script style title noscript template textarea select button svg iframe object canvas math audio video".split()
)
_MARKUP = re.compile(r"<(?=[a-zA-Z/!?])")
_TAG_START = re.compile(r"</?[a-zA-Z]")
#: A quote opens a value only after an equals sign. Its value may hold a >, but then the closing quote has to end the
#: attribute: otherwise it opens another value, and the first one was never closed.
_TAG = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"(?=[\s/>])|'[^']*+'(?=[\s/>])|[^\s>"'][^\s>]*+)?+)*+)>"""
)
_PLAIN_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>")
_END_TAGS = {name: re.compile(rf"</{name}(?=[\s/>])[^>]*+>", re.I) for name in _SKIPPED}
_SECTIONS = frozenset(
    "article aside blockquote body details dialog div dl fieldset figure footer form head header html main menu nav ol "
    "section table ul".split()
)
_BREAKS = _SECTIONS | frozenset(
    "address caption center dd dt figcaption h1 h2 h3 h4 h5 h6 hr legend li option p pre summary tbody td tfoot th thead tr".split()
)
_BOILERPLATE = frozenset("aside dialog fieldset footer form head header menu nav".split())
#: Words of class, id and role values that mark boilerplate.
_MARKS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|captcha|comment\w*|complementary|contentinfo|cookies?|consent|disqus"
    r"|footer|hidden|login|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|pagination|popup|promo\w*|related"
    r"|replies|reply|search|share|sharing|sidebar|signup|social|sponsor\w*|subscri\w*|toolbar|widgets?)(?:$|[\s_-])",
    re.I,
)
#: Wrappers of these tags and names hold no article of the page, only teasers, comments and the like.
_APART = frozenset("aside dialog footer menu nav".split())
_APART_MARKS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|comment\w*|complementary|contentinfo|cookies?|consent|disqus|footer|hidden|modal|popup|promo\w*"
    r"|related|replies|reply|sidebar|sponsor\w*)(?:$|[\s_-])",
    re.I,
)
#: Names that tell how a page is laid out, such as has-sidebar, not what a section is.
_LAYOUT = re.compile(
    r"(?<![^\s_-])(?:has|with|without|no)[_-]\S*|(?<!\S)(?:content[_-]sidebar\S*|(?=\S*layout)(?=\S*sidebar)\S+)", re.I
)
_NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)
_WORDS = re.compile(r"[^\W\d_]+")
_LATIN = re.compile(r"[a-zA-Z\u00c0-\u024f\u1e00-\u1eff]")
#: Chinese, Japanese and Korean characters; each says about as much as three letters.
_DENSE = re.compile(r"[\u3040-\u30ff\u3400-\u9fff\uac00-\ud7af\U00020000-\U0003ffff]")

GOOD, BAD = True, False


def _marked(attributes: str, marks: re.Pattern[str] = _MARKS) -> bool:
    if not attributes or "=" not in attributes and "hidden" not in attributes.lower():
        return False
    return bool(_HIDDEN.search(attributes)) or any(marks.search(_LAYOUT.sub(" ", "".join(m))) for m in _NAMES.findall(attributes))


def _tags(page: str) -> Iterator[tuple[str, str, bool, str]]:
    """The text before each tag with the tag's name, whether it closes, and its attributes; last, the rest with no name.

    Comments, declarations and skipped elements give an empty name. Time grows with the length of the
    page, whatever is in it: no part is searched again for an end that an earlier search didn't find.
    """
    last = page.rfind(">")
    tags = _TAG
    next_end: dict[str, re.Match[str] | None] = {}
    at = 0
    while (found := _MARKUP.search(page, at)) and (found.start() < last or page.startswith("<!--", found.start())):
        start = found.start()
        before = page[at:start]
        name, closing, attributes = "", False, ""
        if page.startswith("<!--", start):
            end = page.find("-->", start + 2)
            at = end + 3 if end >= 0 else len(page)
        elif not _TAG_START.match(page, start):
            at = page.index(">", start) + 1
        else:
            tag = tags.match(page, start)
            if tag is None and tags is _TAG:
                # Some value runs to the end of the page: from here on, quotes mean nothing.
                tags = _PLAIN_TAG
                tag = tags.match(page, start)
            at = tag.end()
            name, closing, attributes = tag[2].lower(), bool(tag[1]), tag[3]
            if name in _SKIPPED:
                if not closing and not (name in ("svg", "math") and attributes.endswith("/")):
                    if name not in next_end or (next_end[name] and next_end[name].start() < at):
                        next_end[name] = _END_TAGS[name].search(page, at, last + 1)
                    if next_end[name]:
                        at = next_end[name].end()
                    elif name in ("script", "style"):
                        at = len(page)
                name = ""
        yield before, name, closing, attributes
    # A page that was cut off may end inside a tag.
    unfinished = _TAG_START.search(page, at)
    yield page[at : unfinished.start() if unfinished else None], "", False, ""


class _Blocks:
    """Blocks of a page in order: text, characters inside links, section, and whether a tag marks it as boilerplate."""

    def __init__(self, page: str):
        self.found: list[tuple[str, int, int, bool]] = []
        # Whether a block's own tag marks it.
        self.own: list[bool] = []
        self.in_article: list[bool] = [False]
        # Open sections: tag, number, boilerplate or not, and whether that holds for articles inside, too.
        self.open: list[tuple[str, int, bool, bool]] = [("", 0, False, False)]
        # For each section, the form that alone makes it boilerplate, or 0.
        self.form: list[int] = [0]
        self.parts: list[str] = []
        self.links, self.in_link, self.marked = 0, False, False
        for text, name, closing, attributes in _tags(page):
            self.text(text)
            if name:
                self.tag(name, closing, attributes)
        self.end_block()
        self.free_wide_forms()

    def free_wide_forms(self) -> None:
        """Takes the mark from the blocks of a form that holds most of the page's text."""
        sizes: dict[int, int] = {}
        for text, _, section, _ in self.found:
            sizes[self.form[section]] = sizes.get(self.form[section], 0) + len(text)
        wide = {form for form, size in sizes.items() if form and 2 * size > sum(sizes.values())}
        if wide:
            self.found = [(t, n, s, own if self.form[s] in wide else bad) for (t, n, s, bad), own in zip(self.found, self.own, strict=True)]

    def text(self, raw: str) -> None:
        if raw:
            self.parts.append(raw)
            if self.in_link:
                self.links += len(raw.strip())

    def end_block(self) -> None:
        text = " ".join(html.unescape("".join(self.parts)).split()) if self.parts else ""
        if text:
            _, section, bad, _ = self.open[-1]
            self.found.append((text, self.links, section, bad or self.marked))
            self.own.append(self.marked)
        self.parts, self.links, self.marked = [], 0, False

    def tag(self, name: str, closing: bool, attributes: str) -> None:
        if name == "a":
            self.in_link = not closing
        if name == "br":
            self.parts.append(" ")
        if name not in _BREAKS:
            return
        self.end_block()
        if name not in _SECTIONS:
            self.marked = not closing and _marked(attributes)
        elif closing:
            at = next((i for i in range(len(self.open) - 1, 0, -1) if self.open[i][0] == name), None)
            if at:
                del self.open[at:]
        else:
            if name == "body":
                del self.open[1:]
            _, section, outer, apart = self.open[-1]
            article = self.in_article[section]
            form = self.form[section]
            if name in ("article", "main"):
                bad, form = apart, 0
            else:
                # The header of an article holds its headline.
                own = name in _BOILERPLATE and not (name == "header" and article)
                marked = name not in ("body", "html") and _marked(attributes)
                bad = outer or own or marked
                apart = apart or name in _APART or marked and _marked(attributes, _APART_MARKS)
                if name == "form" and not outer and not marked:
                    form = len(self.in_article)
                elif own or marked:
                    form = 0
            self.open.append((name, len(self.in_article), bad, apart))
            self.form.append(form)
            self.in_article.append(article or name in ("article", "main"))


def _decide(text: str, links: int, marked: bool, in_article: bool) -> bool | None:
    """First pass: the label of a block by itself, None if its own text doesn't tell.

    Articles have linked headlines and lists of links, so links alone condemn no block of theirs.
    Stop words tell nothing about a text in another script; there, length and links decide.
    """
    if marked:
        return BAD
    if links > LINK_DENSITY * len(text):
        return None if in_article else BAD
    dense = 0 if text.isascii() else len(_DENSE.findall(text))
    if len(text) + 2 * dense >= CONTENT_LENGTH:
        words = _WORDS.findall(text.lower())
        if sum(word in STOP_WORDS for word in words) >= STOP_DENSITY * max(len(words), 1):
            return GOOD
        if not text.isascii() and 2 * len(_LATIN.findall(text)) < sum(map(len, words)):
            return GOOD
    return None


def main_text(page: str | None) -> str:
    """The page's content blocks, one to a line; empty if there are none."""
    if not page:
        return ""
    blocks = _Blocks(page)
    found = blocks.found
    labels = [_decide(text, links, marked, blocks.in_article[section]) for text, links, section, marked in found]
    if GOOD not in labels:
        # A language without stop words here, or a page of short blocks: what is no boilerplate is the text.
        labels = [GOOD if label is None else label for label in labels]
    # Second pass: distances to the decided block before and after, in the same section and anywhere.
    n = len(found)
    nearest: list[list[tuple[int, int, bool]]] = [[] for _ in found]
    for order in (range(n), range(n - 1, -1, -1)):
        last: tuple[int, bool] | None = None
        within: dict[int, tuple[int, bool]] = {}
        for i in order:
            section = found[i][2]
            if labels[i] is None:
                if section in within:
                    nearest[i].append((0, abs(i - within[section][0]), not within[section][1]))
                if last:
                    nearest[i].append((1, abs(i - last[0]), last[1]))
            else:
                last = within[section] = (i, labels[i])
    kept = []
    for (text, _, section, _), label, near in zip(found, labels, nearest, strict=True):
        if label is None:
            same, _, side = min(near, default=(1, 0, BAD))
            label = not side if same == 0 else blocks.in_article[section] or side
        if label:
            kept.append(text)
    return "\n".join(kept)


def extracted(page: Column) -> Column:
    """The main text of each page."""
    return F.arrow_udf(lambda pages: pa.array([main_text(p.as_py()) for p in pages], pa.string()), "string")(page)


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page; a null or empty page, or one without content, has an empty text."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    texts = pages.select("page_id", "url", extracted(F.col("html").cast("string")).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
