"""Extract the visible lines of an HTML page and classify each by its markup."""

import re
from collections import Counter
from enum import IntEnum
from html import unescape

# Matches comments, raw-text elements, tags and declarations. Each may be truncated by the end of
# the input, so a match never fails partway and even malformed markup is parsed in linear time.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(script|style|title|textarea)(?=[\s/>]).*?(?:</\1[^>]*>?|\Z)
    | <(?P<closes>/?)(?P<tag>[a-z][^\s/>]*)
      (?P<attributes>(?:[^>=]+|=\s*(?:"[^"]*"?|'[^']*'?)?)*)>?
    | <[!?/][^>]*>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|(\S*)))?""")
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")

# HTML elements grouped by content type: invisible, boilerplate, prose, other block containers, and
# void elements.
_INVISIBLE_TAGS = set("noscript template svg iframe select button".split())
_BOILERPLATE_TAGS = set("nav header footer aside form menu dialog".split())
_PROSE_TAGS = set(
    "p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre td th caption figcaption".split()
)
_CONTAINER_TAGS = set(
    "body main article section div ul ol dl table tr figure details address".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_BLOCK_TAGS = _BOILERPLATE_TAGS | _PROSE_TAGS | _CONTAINER_TAGS

# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies footer masthead menu nav navbar navigation newsletter "
    "notice promo related sidebar sponsored".split()
)


class Role(IntEnum):
    """Structural role of a line. ``FURNITURE`` is boilerplate; ``PROSE`` is article body text."""

    INVISIBLE = 0
    FURNITURE = 1
    UNMARKED = 2
    ARTICLE = 3
    PROSE = 4


def extract_visible_lines(html: str | None) -> tuple[list[str], list[Role]]:
    """Return the text and role of each block, with entities decoded and whitespace collapsed."""
    html = html or ""
    reader = _LineReader()
    position = 0
    for markup in _MARKUP.finditer(html):
        reader.text(html[position : markup.start()])
        position = markup.end()
        if markup["closes"]:
            reader.end_tag(markup["tag"].lower())
        elif markup["tag"]:
            reader.start_tag(markup["tag"].lower(), markup["attributes"].lower())
    reader.text(html[position:])
    reader.end_line()
    return reader.lines, reader.roles


class _LineReader:
    def __init__(self):
        self.lines: list[str] = []
        self.roles: list[Role] = []
        self._pieces: list[str] = []
        self._role_of_line = Role.UNMARKED
        self._open = [("", Role.UNMARKED)]
        self._depths: Counter[str] = Counter()

    def start_tag(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._close("p")
        if tag in _PROSE_TAGS and self._open[-1][0] == tag:
            self._close(tag)
        parent_role = self._open[-1][1]
        parsed_attributes = {
            name: "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
        }
        role = _classify_element(tag, parsed_attributes, parent_role)
        if tag in _BLOCK_TAGS or tag in ("br", "hr"):
            self.end_line()
        elif role == Role.FURNITURE < parent_role:
            role = Role.INVISIBLE
        has_content = tag not in _VOID_TAGS and not attributes.endswith("/")
        # Plain inline elements are not tracked, so a misplaced inline end tag cannot close a block.
        if (
            tag in _BLOCK_TAGS
            or has_content
            and (role != parent_role or self._depths[tag])
        ):
            self._open.append((tag, role))
            self._depths[tag] += 1

    def end_tag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
        self._close(tag)

    def text(self, data: str) -> None:
        if data and (role := self._open[-1][1]) != Role.INVISIBLE:
            self._pieces.append(unescape(_OVERLONG_REFERENCE.sub("\ufffd", data)))
            self._role_of_line = role

    def end_line(self) -> None:
        if line := " ".join("".join(self._pieces).split()):
            self.lines.append(line)
            self.roles.append(self._role_of_line)
        self._pieces.clear()

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag``, if any, and all unclosed elements nested inside it."""
        closed_tag = None
        while self._depths[tag] and closed_tag != tag:
            if self._open[-1][0] in _BLOCK_TAGS:
                self.end_line()
            closed_tag, _ = self._open.pop()
            self._depths[closed_tag] -= 1


def _classify_element(
    tag: str, attributes: dict[str, str | None], parent_role: Role
) -> Role:
    if (
        parent_role == Role.INVISIBLE
        or tag in _INVISIBLE_TAGS
        or "hidden" in attributes
    ):
        return Role.INVISIBLE
    if tag == "main" or attributes.get("role") == "main":
        return Role.ARTICLE
    is_article_heading = tag == "header" and parent_role >= Role.ARTICLE
    if (
        parent_role == Role.FURNITURE
        or tag in _BOILERPLATE_TAGS
        and not is_article_heading
    ):
        return Role.FURNITURE
    if attributes and tag not in ("html", "body"):
        names = " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
        if not _BOILERPLATE_KEYWORDS.isdisjoint(re.findall("[a-z]+", names.lower())):
            return Role.FURNITURE
    if tag == "article":
        return Role.ARTICLE
    return (
        Role.PROSE
        if parent_role == Role.ARTICLE and tag in _PROSE_TAGS
        else parent_role
    )
