"""A simple, unoptimized DOM built on the standard library's HTML parser, used as a reference in extraction tests."""

from html.parser import HTMLParser

from tests.site import RAIL_CLASSES

VOID_TAGS = {"br", "hr", "img", "input", "link", "meta"}
DESCRIPTION_STEPS = [
    f"section {RAIL_CLASSES}",
    "div",
    "div",
    "section core-section-container my-3 description",
]
DESCRIPTION_STEPS += ["div", "div", "section", "div"]
ARTICLE_STEPS = [*DESCRIPTION_STEPS[:-1], "article", "div"]


class Node:
    """An element, or a text node if ``tag`` is None."""

    def __init__(self, parent, tag=None, attributes=(), text=""):
        self.tag, self.text, self.children = tag, text, []
        self.attributes = {name: value or "" for name, value in reversed(attributes)}
        self.ancestors = [parent, *parent.ancestors] if parent else []
        if parent:
            parent.children.append(self)

    def descendants(self):
        return [
            node for child in self.children for node in [child, *child.descendants()]
        ]

    def matches(self, selector):
        tag, *classes = selector.split()
        return self.tag == tag and set(classes) <= set(
            self.attributes.get("class", "").split()
        )

    def find_all(self, selector):
        return [node for node in self.descendants() if node.matches(selector)]

    def lists_around(self, root):
        return [
            node
            for node in self.ancestors[: self.ancestors.index(root)]
            if node.tag in ("ul", "ol")
        ]

    def value(self):
        if self.text.strip(" \t\n\r\f") or any(
            node.tag in ("pre", "textarea") for node in self.ancestors
        ):
            return self.text
        return "\n" if "\n" in self.text else " "


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = self.current = Node(None, "page")

    def handle_starttag(self, tag, attributes):
        node = Node(self.current, tag, attributes)
        if tag not in VOID_TAGS:
            self.current = node

    def handle_endtag(self, tag):
        self.handle_comment("")
        for node in [self.current, *self.current.ancestors]:
            if node.tag == tag:
                self.current = node.ancestors[0]
                break

    def handle_comment(self, data):
        Node(self.current, "comment")

    def handle_data(self, data):
        if self.current.tag in ("script", "style"):
            return
        if self.current.children and self.current.children[-1].tag is None:
            self.current.children[-1].text += data
        else:
            Node(self.current, text=data)


def parse(html):
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.root


def find(node, *selectors):
    for selector in selectors:
        node = node and next(iter(node.find_all(selector)), None)
    return node


def text(node, separator="\n"):
    return node and separator.join(
        child.value() for child in node.descendants() if child.tag is None
    )


def label(node):
    return node and text(node, "").strip()


def attribute(node, name):
    return node and node.attributes.get(name)


def description(html, steps=DESCRIPTION_STEPS):
    for node in parse(html).find_all("div"):
        path_to_root = [node, *node.ancestors]
        if (
            len(path_to_root) > len(steps)
            and path_to_root[len(steps)].attributes.get("id") == "main-content"
        ):
            if all(
                element.matches(selector)
                for element, selector in zip(path_to_root, reversed(steps))
            ):
                return node
    return None
