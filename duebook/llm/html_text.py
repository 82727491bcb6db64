"""Extract the main text of web pages by scoring the element tree.

Each paragraph is scored on its length and comma count, and the score propagates to its ancestors, decaying with each
level. A container's score is discounted by its link density. The highest-scoring container is kept, along with any
siblings that appear to continue the same article.
"""

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from duebook.llm.words import apply_text_udf

# Matches a comment, a raw text element, a tag or a declaration. Each may be truncated by the end of the page.
_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
      | <(script|style|textarea|title)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#\d{100,};?")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*+:\s*+none|visibility\s*+:\s*+hidden", re.IGNORECASE
)
# Matches the heading of a reader comment thread in English, French, Spanish or German.
_COMMENTS_HEADING_PATTERN = re.compile(
    r"(\d+ |reader )?(comments|replies|commentaires|comentarios|kommentare)( \(\d+\))?"
    r"|(1|leave a) (comment|reply)",
    re.IGNORECASE,
)

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _HEADING_TAGS | frozenset(
    "p pre li dt dd caption figcaption summary address".split()
)
_PROSE_TAGS = _PARAGRAPH_TAGS | frozenset("blockquote dl figure ol table ul".split())
_BLOCK_TAGS = _PROSE_TAGS | frozenset(
    """article aside center details dialog div fieldset footer form header hgroup hr main menu nav section tbody td
    tfoot th thead tr""".split()
)
# Maps a start tag to the open elements it implicitly closes, in addition to an open paragraph.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSED_BY["tr"] = {"td", "th", "tr"}
_BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer form iframe label menu nav noscript object select svg template
    video""".split()
)
# Words in a class, id or role that indicate boilerplate or, further below, article content.
_BOILERPLATE_WORDS = frozenset(
    """ad adbox ads adsbygoogle adsense adslot alert alertdialog aside complementary contentinfo copyright dialog
    disclaimer discussion disqus foot gdpr login masthead modal pager pagination recommended replies reply respond
    responses search share sharing side signup skip teaser toolbar topbar""".split()
)
# These also match as substrings, as in "mainmenu".
_BOILERPLATE_STEM_PATTERN = re.compile(
    r"""advert | banner | breadcrumb | comment(?!ary) | consent | cookie | footer | menu | \bnav(?![ay]) | nav\b
      | newsletter | notice | popup | promo | related | sidebar | social | sponsor | subscribe | widget""",
    re.VERBOSE,
)
_ARTICLE_WORDS = frozenset("article entry post story".split())
_CONTENT_WORDS = _ARTICLE_WORDS | frozenset("body content main text".split())
# Alongside one of these, a boilerplate word may just describe the layout, as in "content-sidebar-wrap".
_WRAPPER_WORDS = _CONTENT_WORDS | frozenset(
    "container layout page wrap wrapper".split()
)

_TAG_SCORES = {
    "article": 25,
    "main": 15,
    "div": 5,
    "section": 5,
    "td": 3,
    "blockquote": 3,
    "ol": -3,
    "ul": -3,
}
_CONTENT_SCORE_BONUS = 25
# Prefer a title with sibling paragraphs over much longer untitled text, such as an unlabeled comment thread.
_WHOLE_ARTICLE_FACTOR = 10
# A paragraph's points are divided by these for its parent, its grandparent and so on.
_ANCESTOR_SCORE_DIVISORS = (1, 2, 6, 9, 12)
_FULL_PARAGRAPH_CHARS = 25
_LONG_PARAGRAPH_CHARS = 80
_PROSE_LINK_DENSITY = 0.35


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url``, the article ``text`` extracted from ``html`` and its ``n_chars`` for each row.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and reader comments are removed.
    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines in
    document order. Malformed markup is parsed on a best-effort basis, in linear time regardless of nesting depth.

    Null, empty and boilerplate-only pages produce an empty text. Ties in score go to the earliest container.
    Rows are processed independently and are not deduplicated; other columns are ignored.
    """

    def extract_batch(sources: pa.Array) -> list[str]:
        return [html_to_main_text(source or "") for source in sources.to_pylist()]

    text_df = pages.select(
        "page_id", "url", apply_text_udf(extract_batch, "string", "html").alias("text")
    )
    return text_df.withColumn("n_chars", length("text").cast("long"))


def html_to_main_text(source: str) -> str:
    page = _ParsedPage(source)
    page.mark_clutter()
    page.score()
    candidates = [element for element in page.elements if element.points]
    if not candidates:
        return ""
    selected = set(
        _expand_to_siblings(max(candidates, key=_Element.score), page.elements)
    )
    for element in page.elements:
        if element.parent in selected and not element.is_link_list():
            selected.add(element)
    return "\n".join(
        text
        for block, text, _ in page.paragraphs
        if block in selected and not block.clutter
    )


def _extract_attribute_words(tag: str, attrs: dict[str, str]) -> set[str]:
    """Tokenize the attributes that describe an element. Heading ids are skipped, as they only repeat the heading text."""
    keys = (
        ("class", "role", "itemprop")
        if tag in _HEADING_TAGS
        else ("class", "id", "role", "itemprop")
    )
    return {
        word.lower()
        for key in keys
        for name in attrs.get(key, "").split()
        if not name.startswith(("has-", "with-", "no-", "tag-", "category-"))
        for word in _NAME_WORD_PATTERN.findall(name)
    }


def _is_hidden(attrs: dict[str, str]) -> bool:
    hidden_by_style = (
        "style" in attrs and _HIDDEN_STYLE_PATTERN.search(attrs["style"]) is not None
    )
    return hidden_by_style or "hidden" in attrs or attrs.get("aria-hidden") == "true"


def _is_long_paragraph(block: "_Element", text: str) -> bool:
    return block.tag == "p" and len(text) >= _LONG_PARAGRAPH_CHARS


class _Element:
    """An HTML element with its boilerplate flags and scoring statistics.

    ``suspect`` marks likely boilerplate based on the tag and attributes. ``clutter`` is the final classification, set
    once the whole page has been parsed.
    """

    def __init__(self, tag: str, attributes: str, parent: "_Element | None"):
        attrs = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
        }
        # Inside code blocks, class names such as "comment" come from a syntax highlighter.
        parent_in_code = parent is not None and parent.in_code
        words = (
            _extract_attribute_words(tag, attrs)
            if attrs and not (parent_in_code and tag == "span")
            else set()
        )
        self.in_code = parent_in_code or tag in ("pre", "code")
        self.tag = tag
        self.parent = parent
        self.style_class = attrs.get("class")
        self.block = self if parent is None or tag in _BLOCK_TAGS else parent.block
        self.named_content = not words.isdisjoint(_CONTENT_WORDS)
        self.in_article = parent is not None and (
            parent.in_article or tag in ("article", "main")
        )
        self.in_link = parent is not None and (
            parent.in_link or (tag == "a" and "href" in attrs)
        )
        self.named_article = not words.isdisjoint(_ARTICLE_WORDS)
        is_header = (tag == "header" or "header" in words) and tag not in _HEADING_TAGS
        is_site_header = is_header and not (
            self.in_article or self.named_article or parent.named_article
        )
        in_thread = parent is not None and parent.thread_heading is not None
        has_strong_signal = (
            tag in _BOILERPLATE_TAGS or is_site_header or in_thread or _is_hidden(attrs)
        )
        self.suspect = has_strong_signal or any(
            word in _BOILERPLATE_WORDS or _BOILERPLATE_STEM_PATTERN.search(word)
            for word in words
        )
        may_be_content = (
            not self.suspect
            or tag == "form"
            or not (has_strong_signal or words.isdisjoint(_WRAPPER_WORDS))
        )
        self.may_hold_article = parent is None or (
            parent.may_hold_article and may_be_content
        )
        self.muted = self.block is not self and (self.suspect or parent.muted)
        self.clutter = self.holds_title = False
        self.thread_heading = self.opening_tag = None
        self.links = int(tag == "a")
        self.chars = self.link_chars = self.points = self.titles = (
            self.long_paragraphs
        ) = 0

    def lineage(self) -> Iterator["_Element"]:
        """Yield this element and then its ancestors, up to the root."""
        element = self
        while element is not None:
            yield element
            element = element.parent

    def link_density(self) -> float:
        return self.link_chars / self.chars if self.chars else 0.0

    def is_link_list(self) -> bool:
        return (
            self.block is self
            and self.tag not in _PARAGRAPH_TAGS
            and self.links > 1
            and self.link_density() > 0.6
        )

    def is_whole_article(self) -> bool:
        return self.titles > 0 and self.long_paragraphs > 1

    def score(self) -> float:
        bonus = _TAG_SCORES.get(self.tag, 0) + _CONTENT_SCORE_BONUS * self.named_content
        factor = _WHOLE_ARTICLE_FACTOR if self.is_whole_article() else 1
        return (self.points * factor + bonus) * (1 - self.link_density())


class _ParsedPage:
    """A page's ``elements`` in source order, and its ``paragraphs`` as (block element, text, link character count)."""

    def __init__(self, source: str):
        self.elements = [_Element("body", "", None)]
        self.paragraphs = []
        self._open = self.elements[0]
        self._open_by_tag = defaultdict(list)
        self._parts = []
        self._link_chars = 0
        self._after_break = False
        position = 0
        for markup in _MARKUP_PATTERN.finditer(source):
            self._add_text(source[position : markup.start()])
            position = markup.end()
            tag = (markup["tag"] or "").lower()
            if tag in ("", "html", "head", "body"):
                continue
            if markup["closing"]:
                self._end(tag)
            else:
                self._start(tag, markup["attributes"])
        self._add_text(source[position:])
        self._end_paragraph()

    def mark_clutter(self) -> None:
        """Mark ``suspect`` elements and their descendants as boilerplate, unless they wrap the article."""
        wrappers = self._wrappers_of_most_prose()
        self._spread_clutter(wrappers)
        remaining = (
            (block, text) for block, text, _ in self.paragraphs if not block.clutter
        )
        if not any(
            block.in_article or _is_long_paragraph(block, text)
            for block, text in remaining
        ):
            self._spread_clutter(wrappers | self._wrappers_of_lost_article())

    def _spread_clutter(self, wrappers: set[_Element]) -> None:
        for element in self.elements[1:]:
            element.clutter = element.parent.clutter or (
                element.suspect and element not in wrappers
            )

    def _wrappers_of_most_prose(self) -> set[_Element]:
        """Return the elements that contain a title and more than half of the page's non-link text."""
        prose_chars = defaultdict(int)
        titled_elements = set()
        for block, text, link_chars in self.paragraphs:
            prose_chars[block] += len(text) - link_chars
        for element in reversed(self.elements):
            prose_chars[element.parent] += prose_chars[element]
            if element.tag in ("h1", "main") or element in titled_elements:
                titled_elements.update((element, element.parent))
        return {
            element
            for element in titled_elements - {None}
            if element.tag != "header" and 2 * prose_chars[element] > prose_chars[None]
        }

    def _wrappers_of_lost_article(self) -> set[_Element]:
        """Return the ancestors of the first heading with paragraphs excluded only by a form or an ambiguous name."""
        heading_parents = {
            block.parent
            for block, _, _ in self.paragraphs
            if block.tag in ("h1", "h2") and not block.suspect
        }
        paragraph_counts = Counter(
            block.parent
            for block, text, _ in self.paragraphs
            if _is_long_paragraph(block, text)
        )
        for element in self.elements:
            if (
                element.may_hold_article
                and element in heading_parents
                and paragraph_counts[element] > 1
            ):
                return set(element.lineage())
        return set()

    def score(self) -> None:
        for block, text, link_chars in self.paragraphs:
            if block.clutter:
                continue
            block.chars += len(text)
            block.link_chars += link_chars
            for element in block.lineage():
                if element.opening_tag:
                    break
                element.opening_tag = block.tag
            commas = text.count(",") + text.count("，")
            points = (1 + commas + min(len(text) / 100, 3)) * min(
                len(text) / _FULL_PARAGRAPH_CHARS, 1
            )
            ancestor = block.parent.block if block.tag in _PARAGRAPH_TAGS else block
            if block.tag == "h1":
                (
                    ancestor.parent.block if ancestor.tag == "header" else ancestor
                ).titles += 1
                block.holds_title = not link_chars
            ancestor.long_paragraphs += _is_long_paragraph(block, text)
            for divisor in _ANCESTOR_SCORE_DIVISORS:
                ancestor.points += points / divisor
                if ancestor.parent is None:
                    break
                ancestor = ancestor.parent.block
        for element in reversed(self.elements[1:]):
            element.parent.chars += element.chars
            element.parent.link_chars += element.link_chars
            element.parent.links += element.links
            element.parent.holds_title |= element.holds_title

    def _add_text(self, raw_text: str) -> None:
        if raw_text and not self._open.muted:
            text = (
                html.unescape(_OVERLONG_CHAR_REF_PATTERN.sub("�", raw_text))
                if "&" in raw_text
                else raw_text
            )
            self._parts.append(text)
            self._link_chars += len(text.strip()) if self._open.in_link else 0
            self._after_break &= text.isspace()

    def _end_paragraph(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            block = self._open.block
            self.paragraphs.append((block, text, min(self._link_chars, len(text))))
            if (
                block.tag in _HEADING_TAGS
                and block.tag != "h1"
                and _COMMENTS_HEADING_PATTERN.fullmatch(text)
            ):
                block.suspect, block.parent.thread_heading = True, block.tag
        self._parts, self._link_chars, self._after_break = [], 0, False

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_paragraph()
            while (
                self._open.block.tag == "p"
                or self._open.block.tag in _IMPLICITLY_CLOSED_BY.get(tag, ())
            ):
                self._close(self._open.block)
            # A comment thread ends at the next heading of the same or a higher level.
            if tag in _HEADING_TAGS and tag <= (self._open.thread_heading or ""):
                self._open.thread_heading = None
        elif tag == "a":
            if (
                self._open_by_tag["a"]
                and self._open_by_tag["a"][-1].block is self._open.block
            ):
                self._end("a")
        elif tag == "br":
            # A single line break is whitespace; two in a row end the paragraph.
            if self._after_break:
                self._end_paragraph()
            self._parts.append(" ")
            self._after_break = True
        if tag not in _VOID_TAGS and (
            tag in _BLOCK_TAGS or tag == "a" or not attributes.endswith("/")
        ):
            self._open = _Element(tag, attributes, self._open)
            self.elements.append(self._open)
            self._open_by_tag[tag].append(self._open)

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_paragraph()
        if self._open_by_tag[tag]:
            element = self._open_by_tag[tag][-1]
            if element.block is self._open.block:
                self._close(element)
            elif tag in _BLOCK_TAGS or tag in _BOILERPLATE_TAGS or tag == "a":
                self._end_paragraph()
                self._close(element)

    def _close(self, element: _Element) -> None:
        while self._open is not element.parent:
            self._open = self._open_by_tag[self._open.tag].pop().parent


def _expand_to_siblings(best: _Element, elements: list[_Element]) -> list[_Element]:
    """Return the best container, expanded to its enclosing article, and the siblings that continue it."""
    min_score = max(10, best.score() / 5)
    is_whole_article = best.is_whole_article()
    article = next(
        (element for element in best.lineage() if element.tag == "article"), None
    )
    best = article or best
    while not article and best.parent is not None and best.parent.chars == best.chars:
        best = best.parent
    siblings = [
        element
        for element in elements
        if element.parent is best.parent and element.chars
    ]
    # At the top level of the page, a separate title more likely belongs to the site than to the article.
    title_and_lead = (
        _find_title_and_lead(best, siblings)
        if best.parent not in (None, elements[0])
        else []
    )

    def is_continuation(sibling: _Element) -> bool:
        is_similar = sibling.tag == best.tag and sibling.style_class == best.style_class
        if article:
            return (
                is_similar
                and sibling.points * (1 - sibling.link_density()) >= min_score
            )
        is_same_series = is_similar and (
            bool(best.style_class) or (best.tag == "section" and best.in_article)
        )
        if is_whole_article:
            return sibling.link_density() < _PROSE_LINK_DENSITY and (
                sibling.named_content or is_same_series
            )
        if (
            sibling.tag in _PROSE_TAGS
            or is_same_series
            or (is_similar and title_and_lead and sibling.long_paragraphs)
        ):
            return sibling.link_density() < _PROSE_LINK_DENSITY
        return sibling.score() >= min_score or (
            sibling.titles > 0 and sibling.long_paragraphs > 0
        )

    return [*title_and_lead, best, *filter(is_continuation, siblings)]


def _find_title_and_lead(body: _Element, siblings: list[_Element]) -> list[_Element]:
    """Return the siblings from the nearest preceding title up to ``body``, unless it has its own title or opening heading."""
    preceding = siblings[: siblings.index(body)]
    title_indices = [
        index for index, sibling in enumerate(preceding) if sibling.holds_title
    ]
    if not title_indices or body.holds_title or body.opening_tag in _HEADING_TAGS:
        return []
    return [
        sibling
        for sibling in preceding[title_indices[-1] :]
        if sibling.link_density() < _PROSE_LINK_DENSITY
    ]
