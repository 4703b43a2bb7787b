"""Executor-side parsing of a single XML document. DTDs and external entities are never fetched.

``encoding`` overrides the document's declared encoding, for text that has already been decoded.
"""

from xml.etree.ElementTree import Element, TreeBuilder
from xml.parsers import expat

# Attribute set on elements whose text references an entity defined outside the document.
# Neither this name nor the placeholder used during parsing is legal XML, so they cannot collide.
UNRESOLVED_MARKER = "&"
_ENTITY_PLACEHOLDER = "\uffff"


class MalformedDocument(Exception):
    """Raised when a document is not well-formed XML."""


def feed_parser(
    parser, content: bytes, is_final: bool, byte_offset: int = 0
) -> str | None:
    """Parse more bytes and return any error message, with ``byte_offset`` added to its position."""
    try:
        parser.Parse(content, is_final)
    except expat.ExpatError as exc:
        return f"{expat.ErrorString(exc.code)} at byte {max(parser.ErrorByteIndex, 0) + byte_offset}"
    except (LookupError, ValueError) as exc:
        return f"unsupported encoding: {exc}"
    return None


def parse_document(content: bytes, encoding: str | None = None) -> Element:
    """Parse a document and return its root element, without expanding namespace prefixes."""
    builder, unresolved_entities = TreeBuilder(), []
    if error := feed_parser(
        _create_tree_parser(builder, unresolved_entities, encoding), content, True
    ):
        raise MalformedDocument(error)
    return (
        _flag_unresolved_entities(builder.close())
        if unresolved_entities
        else builder.close()
    )


def intact_part(content: bytes, encoding: str | None = None) -> Element:
    """Return the root with only the children that end before the first parse error."""
    builder = TreeBuilder()
    unresolved_entities = []
    open_elements = []
    root = Element("")
    parser = _create_tree_parser(builder, unresolved_entities, encoding)

    def handle_end_element(tag: str) -> None:
        open_elements.pop()
        element = builder.end(tag)
        if len(open_elements) == 1:
            root.tag = open_elements[0].tag
            root.append(element)

    parser.StartElementHandler = lambda *args: open_elements.append(
        builder.start(*args)
    )
    parser.EndElementHandler = handle_end_element
    feed_parser(parser, content, True)
    return _flag_unresolved_entities(root) if unresolved_entities else root


def text_of(element: Element | None) -> str | None:
    """Return all character data inside an element, untrimmed."""
    if element is None:
        return None
    return "".join(element.itertext()) if len(element) else element.text or ""


def _create_tree_parser(
    builder: TreeBuilder, unresolved_entities: list[str], encoding: str | None
):
    def handle_unresolved_entity(name: str, *_) -> bool:
        unresolved_entities.append(name)
        builder.data(_ENTITY_PLACEHOLDER)
        return True

    parser = expat.ParserCreate(encoding)
    parser.buffer_text = parser.specified_attributes = True
    parser.SkippedEntityHandler = parser.ExternalEntityRefHandler = (
        handle_unresolved_entity
    )
    parser.StartElementHandler, parser.EndElementHandler = builder.start, builder.end
    parser.CharacterDataHandler = builder.data
    return parser


def _flag_unresolved_entities(root: Element) -> Element:
    for element in reversed(list(root.iter())):
        direct_text = "".join(
            filter(None, [element.text, *(child.tail for child in element)])
        )
        if _ENTITY_PLACEHOLDER in direct_text or any(
            UNRESOLVED_MARKER in child.attrib for child in element
        ):
            element.set(UNRESOLVED_MARKER, "")
            element.text = element.text and element.text.replace(
                _ENTITY_PLACEHOLDER, ""
            )
            for child in element:
                child.tail = child.tail and child.tail.replace(_ENTITY_PLACEHOLDER, "")
    return root
