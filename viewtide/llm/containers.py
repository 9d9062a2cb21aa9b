"""HTML parsing that splits a page into text blocks and scores their container elements."""

import re
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from html.parser import HTMLParser

_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_WRAPPER_TAGS = set("article center div main section td".split())
_BLOCK_TAGS = (
    _HEADING_TAGS
    | _WRAPPER_TAGS
    | set(
        "address aside blockquote caption dd details dialog dl dt fieldset figcaption".split()
    )
    | set(
        "figure footer form header hgroup hr li menu nav ol p pre summary table th tr ul".split()
    )
)
# Maps a start tag to the open elements it implicitly closes, since their end tags may be omitted.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
}
_IMPLIED_END_TAGS |= {"th": {"td", "th"}, "tr": {"td", "th", "tr"}, "a": {"a"}}

# Elements whose content is not rendered as text.
_NON_TEXT_TAGS = set(
    "audio button canvas iframe noscript object script select style svg".split()
)
_NON_TEXT_TAGS |= set("template textarea title video".split())
# Boilerplate around the main content is detected by tag, or by a keyword in class, id or role.
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_BOILERPLATE_KEYWORDS = set(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog footer header masthead menu
    modal nav navbar navigation newsletter notice pager pagination popup promo related replies share
    sharing sidebar social sponsor sponsored subscribe toolbar widget""".split()
)
_CONTENT_KEYWORDS = set("article content entry main post story".split())

_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier classes describe a state or topic rather than the element's purpose.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?:has|is|no|with|tag|category)[-_]|(?:active|even|odd)$"
)
# Page-specific numeric ids. Grid column numbers are kept because they distinguish elements.
_NUMERIC_ID_PATTERN = re.compile(r"(?<!col)(?<!col-..)[-_]\d+|\d{3,}")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_TAG_START_PATTERN = re.compile(r"<[A-Za-z/!?]")
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")

_MAX_PATH_CHARS = 400
_SCORE_PROPAGATION_FACTOR = 0.75
_CONTENT_BONUS = 2.0
_BOILERPLATE_WEIGHT = 0.01
_MENU_LINKS, _MENU_LINK_SHARE = 3, 0.8


@dataclass(eq=False, slots=True)
class Container:
    """A main content candidate, or a list or boilerplate element that may be nested in one."""

    path: str
    parent: "Container | None" = None
    is_furniture: bool = False
    in_furniture: bool = False
    weight: float = 1.0
    prose: float = 0.0
    chars: int = 0
    link_chars: int = 0
    links: int = 0

    @property
    def score(self) -> float:
        """The weighted length of the element's non-link text, discounted by nesting depth."""
        return self.weight * self.prose

    @property
    def is_left_out(self) -> bool:
        """Whether this is boilerplate, or an unmarked menu detected by link density."""
        is_menu = (
            self.links >= _MENU_LINKS
            and self.link_chars >= _MENU_LINK_SHARE * self.chars
        )
        return self.is_furniture or is_menu


class ParsedPage(HTMLParser):
    """A page's containers and text blocks in document order. Malformed markup is tolerated."""

    def __init__(self, html: str) -> None:
        super().__init__()
        self.containers = [Container("body")]
        self.blocks: list[tuple[Container, str]] = []
        # Stack of open elements: each tag and the container for its text, or None if it is skipped.
        self._open: list[tuple[str, Container | None]] = [("", self.containers[0])]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self.feed(_normalize_html(html))
        self.close()
        self._close_through("")
        self._pass_totals_up()

    def best(self) -> Container | None:
        """Return the highest-scoring container (the first on a tie), or None if all score zero."""
        best = max(self.containers, key=lambda container: container.score)
        return best if best.score > 0 else None

    def at(self, path: str) -> list[Container]:
        """Return the containers matching `path`, or only the best if it ends in a bare div or td."""
        matches = [container for container in self.containers if container.path == path]
        if matches and path.endswith((">div", ">td")):
            return [max(matches, key=lambda container: container.score)]
        return matches

    def text_in(self, roots: Iterable[Container]) -> str:
        """Join the text blocks under the given containers, excluding boilerplate."""
        included = {container for container in roots if not container.is_furniture}
        for container in self.containers:
            if container.parent in included and not container.is_left_out:
                included.add(container)
        return "\n".join(
            text for container, text in self.blocks if container in included
        )

    def handle_starttag(
        self, tag: str, attrs: Sequence[tuple[str, str | None]]
    ) -> None:
        """Open an element after closing any open elements that cannot contain it."""
        if tag in ("html", "head", "body"):
            return
        if (
            tag in _BLOCK_TAGS
            and self._open_tags["p"]
            and not any(map(self._open_tags.get, _NON_TEXT_TAGS))
        ):
            self._close_through("p")
        while self._open[-1][0] in _IMPLIED_END_TAGS.get(tag, ()):
            self._close_through(self._open[-1][0])
        if tag in _BLOCK_TAGS or tag == "br":
            self._end_block()
        if tag not in _VOID_TAGS:
            self._open.append((tag, self._container_for(tag, dict(attrs))))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        """Close an element and any unclosed descendants."""
        if self._open_tags[tag]:
            self._close_through(tag)
        elif tag in ("p", "br"):
            self._end_block()

    def handle_data(self, data: str) -> None:
        """Append visible text to the current block."""
        if self._open[-1][1]:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if self._open_tags["a"] else 0

    def _container_for(
        self, tag: str, attributes: dict[str, str | None]
    ) -> Container | None:
        parent_tag, parent = self._open[-1]
        if (
            parent is None
            or tag in _NON_TEXT_TAGS
            or (attributes and _is_hidden(attributes))
        ):
            return None
        identifiers = _get_stable_identifiers(attributes) if attributes else []
        keywords = {
            tag,
            *(
                word.lower()
                for name in identifiers
                for word in _WORD_PATTERN.findall(name)
            ),
        }
        is_boilerplate = self._is_furniture(tag, parent_tag, keywords)
        if tag not in _BLOCK_TAGS:
            parent.links += tag == "a"
            return None if is_boilerplate else parent
        if not (is_boilerplate or tag in _WRAPPER_TAGS or tag in ("ul", "ol")):
            return parent

        is_content = not keywords.isdisjoint(_CONTENT_KEYWORDS)
        if is_boilerplate or tag not in _WRAPPER_TAGS:
            weight = 0.0
        elif parent.in_furniture:
            weight = _BOILERPLATE_WEIGHT * is_content
        else:
            weight = _CONTENT_BONUS if is_content else 1.0
        path = f"{parent.path}>{'.'.join([tag, *identifiers])}"[-_MAX_PATH_CHARS:]
        in_boilerplate = is_boilerplate or parent.in_furniture
        self.containers.append(
            Container(path, parent, is_boilerplate, in_boilerplate, weight)
        )
        return self.containers[-1]

    def _is_furniture(self, tag: str, parent_tag: str, keywords: set[str]) -> bool:
        """Check for boilerplate, exempting headings, highlighted code, article headers and `main`."""
        in_code = self._open_tags["pre"] or self._open_tags["code"]
        is_title = tag in _HEADING_TAGS or (parent_tag, tag) == ("article", "header")
        if in_code or is_title or tag == "main":
            return False
        return tag in _BOILERPLATE_TAGS or not keywords.isdisjoint(
            _BOILERPLATE_KEYWORDS
        )

    def _close_through(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            closed_tag = self._open[-1][0]
            if closed_tag in _BLOCK_TAGS or not closed_tag:
                self._end_block()
            self._open.pop()
            self._open_tags[closed_tag] -= 1

    def _end_block(self) -> None:
        container = self._open[-1][1]
        if container is None or not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            link_chars = min(self._link_chars, len(text))
            container.chars += len(text)
            container.link_chars += link_chars
            container.prose += len(text) - link_chars
            self.blocks.append((container, text))
        self._pieces, self._link_chars = [], 0

    def _pass_totals_up(self) -> None:
        for container in reversed(self.containers):
            if container.is_left_out:
                container.weight = 0.0
            elif parent := container.parent:
                parent.prose += container.prose * (
                    _SCORE_PROPAGATION_FACTOR if container.weight else 1.0
                )
                parent.chars += container.chars
                parent.link_chars += container.link_chars
                parent.links += container.links


def _normalize_html(html: str) -> str:
    """Rewrite markup that crashes or stalls Python's parser to match how browsers interpret it.

    A truncated trailing tag is dropped, and an unclosed comment extends to the end of the page.
    """
    html = html.removeprefix("\N{BYTE ORDER MARK}").replace("<![", "<! [")
    if truncated_tag := _TAG_START_PATTERN.search(html, html.rfind(">") + 1):
        html = html[: truncated_tag.start()]
    return _OVERLONG_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html) + "<!-- -->"


def _get_stable_identifiers(attributes: dict[str, str | None]) -> list[str]:
    """Return an element's classes, id and role, without modifiers or page-specific numbers."""
    identifiers = " ".join(
        attributes.get(name) or "" for name in ("class", "id", "role")
    ).split()
    return sorted(
        {
            _NUMERIC_ID_PATTERN.sub("", name)
            for name in identifiers
            if not _MODIFIER_CLASS_PATTERN.match(name)
        }
        - {""}
    )


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    )
