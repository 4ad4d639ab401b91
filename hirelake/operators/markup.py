"""Lenient HTML parser used by the extraction operators to select elements from a single page.

Spark's ``xpath`` functions require well-formed XML. In this parser, an end tag also closes any open
descendants, the end of the page closes all open elements, and unmatched end tags are ignored.
"""

import html
import re
from collections.abc import Iterator
from html.entities import html5

# Possessive quantifiers keep matching time linear in the page length for any input.
_MARKUP_PATTERN = re.compile(
    r"""<(?:
        (?=[sS]) (?i:                                                       # code, together with its content
            script[\s/>] [^<]*+ (?:<(?!/script[\s/>]) [^<]*+)*+
          | style[\s/>]  [^<]*+ (?:<(?!/style[\s/>])  [^<]*+)*+
        ) [^>]*+ >?
      | (/?+ [a-zA-Z] [^ \t\n\r\f/>]*+)                                     # a tag's name
        (?: > | ([^>=]*+ (?:=\s*+ (?:"[^"]*+"|'[^']*+'|) [^>=]*+)*+) >)     # and its attributes
      | /? [a-zA-Z] .*                                                      # a tag cut off by the page's end
      | !-- .*? (?:-->|\Z)                                                  # a comment
      | [!?/] [^>]*+ >?                                                     # a declaration
    )""",
    re.VERBOSE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_ENTITY_PATTERN = re.compile(r"&(#?[a-zA-Z0-9]{1,32};?)(=?)")
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_MAX_CACHE_ENTRIES = 1000
_ASCII_SPACE = " \t\n\r\f"


def _decode_text_entity(entity: re.Match) -> str:
    return html.unescape(entity[0])


def _decode_attribute_entity(entity: re.Match) -> str:
    # Query parameters such as "?a=1&copy=2&region=3" must not be decoded as entities.
    name, equals = entity.groups()
    if name in html5 and (name.endswith(";") or not equals):
        return html5[name] + equals
    return html.unescape(entity[0]) if name.startswith("#") else entity[0]


def _get_attribute(attributes: str | None, name: str) -> str | None:
    for key, double_quoted, single_quoted, unquoted in _ATTRIBUTE_PATTERN.findall(
        attributes or ""
    ):
        if key.lower() == name:
            return _ENTITY_PATTERN.sub(
                _decode_attribute_entity, double_quoted or single_quoted or unquoted
            )
    return None


class PathStep:
    """One step of an element path, matching a child or descendant by tag, ID and classes."""

    def __init__(self, selector: str, child_only: bool) -> None:
        tag_and_id, *classes = selector.split(".")
        tag, _, self.id = tag_and_id.partition("#")
        self.tag = tag.lower().strip("*")
        self.classes = set(classes)
        self.child_only = child_only
        self._answers: dict[str | None, bool] = {}

    def passes(self, attributes: str | None) -> bool:
        """Check raw attributes against the ID and classes. Results are cached, as attributes repeat across pages."""
        if not (self.id or self.classes):
            return True
        if attributes not in self._answers:
            if len(self._answers) >= _MAX_CACHE_ENTRIES:
                self._answers.clear()
            has_classes = self.classes.issubset(
                (_get_attribute(attributes, "class") or "").split()
            )
            self._answers[attributes] = has_classes and self.id in (
                "",
                _get_attribute(attributes, "id"),
            )
        return self._answers[attributes]


def parse_element_path(text: str) -> tuple[PathStep, ...]:
    """Parse a CSS-style path such as ``#main > div.card.wide li`` into steps.

    ``>`` matches a direct child, a space any descendant and ``*`` any tag. Class names need no escaping.
    """
    steps = tuple(
        PathStep(selector, bool(combinator))
        for combinator, selector in re.findall(r"(>?)\s*([^\s>]+)", text)
    )
    if not steps:
        raise ValueError(f"element path {text!r} has no steps")
    return steps


class Page:
    """A parsed page stored as parallel lists, one entry per tag. Elements are identified by start tag index.

    Element ``e`` spans the indexes from ``e`` up to ``ends[e]``, and ``_texts[i]`` is the text after tag
    ``i``. Index 0 is the document root.
    """

    def __init__(self, source: str) -> None:
        tokens = ["", "", *_MARKUP_PATTERN.split(source)]
        self.tags = tags = [tag.lower() if tag else "" for tag in tokens[0::3]]
        self._attributes = tokens[1::3]
        self._texts = tokens[2::3]
        self.ends = ends = list(range(len(tags)))
        open_elements = [0]
        open_counts = dict.fromkeys(tags, 0)
        for index, tag in enumerate(tags):
            if not tag or tag in _VOID_TAGS:
                continue
            if tag[0] != "/":
                open_elements.append(index)
                open_counts[tag] += 1
            elif open_counts.get(name := tag[1:]):
                closed_tag = None
                while closed_tag != name:
                    ends[element := open_elements.pop()] = index
                    open_counts[closed_tag := tags[element]] -= 1
        for element in open_elements:
            ends[element] = len(tags)
        self._verbatim = set()
        if "pre" in tags or "textarea" in tags:
            self._verbatim.update(
                *(
                    range(e, ends[e])
                    for e, tag in enumerate(tags)
                    if tag in ("pre", "textarea")
                )
            )

    def attribute(self, element: int, name: str) -> str | None:
        """Return the decoded value of an attribute, or None if it is missing."""
        return _get_attribute(self._attributes[element], name)

    def text_nodes(self, start: int, stop: int) -> list[str]:
        """Return the decoded text nodes between two tag indexes.

        Outside ``pre`` and ``textarea``, nodes containing only ASCII whitespace collapse to one newline or space.
        """
        nodes = []
        for index, text in enumerate(self._texts[start:stop], start):
            if "&" in text:
                text = _ENTITY_PATTERN.sub(_decode_text_entity, text)
            if text:
                if (
                    text.isspace()
                    and not text.strip(_ASCII_SPACE)
                    and index not in self._verbatim
                ):
                    text = "\n" if "\n" in text else " "
                nodes.append(text)
        return nodes

    def select(self, path: tuple[PathStep, ...], scope: int) -> Iterator[int]:
        """Return the elements matching ``path`` within ``scope``, in document order."""
        matches = self._matching(path[0], scope)
        for step in path[1:]:
            matches = iter(
                sorted(
                    {
                        element
                        for parent in matches
                        for element in self._matching(step, parent)
                    }
                )
            )
        return matches

    def _matching(self, step: PathStep, scope: int) -> Iterator[int]:
        tags = self.tags
        target_tag = step.tag
        index = scope + 1
        stop = self.ends[scope]
        while index < stop:
            if target_tag and not step.child_only:
                try:
                    index = tags.index(target_tag, index, stop)
                except ValueError:
                    return
            tag_matches = (
                tags[index] == target_tag if target_tag else tags[index][:1].isalpha()
            )
            if tag_matches and step.passes(self._attributes[index]):
                yield index
            index = (self.ends[index] if step.child_only else index) + 1
