"""Split a large XML document into standalone chunks at boundaries between the root's children.

Each boundary is first estimated from nearby tags, which is cheap and needs no preceding content.
It is accepted only if the chunk between it and the previous verified boundary is well-formed.
Otherwise, the parser scans from the verified boundary to the next actual one. Estimates therefore
affect only performance, never the parsed content or whether the document is reported as malformed.
"""

import math
import re
from collections.abc import Callable, Collection
from xml.parsers import expat

from pyarrow import NativeFile

from tallyhouse.sources.xml_parsing import feed_parser

GUESS_BYTES = 16 * 1024
_STEP_BYTES = 64 * 1024
_MARKUP_PATTERN = re.compile(
    r"<!--.*?-->|<!\[CDATA\[.*?]]>|<(/?)[^!?<>][^<>]*?(/?)>", re.DOTALL
)


class LargeDocument:
    """An XML file to split about every ``piece_bytes``, unless its root tag is in ``unsplittable_roots``."""

    def __init__(
        self,
        file: NativeFile,
        piece_bytes: int,
        encoding: str | None = None,
        unsplittable_roots: Collection[str] = (),
    ):
        self._file = file
        self._size = file.size()
        self._encoding = encoding
        root_tag, root_start, body_start = self._find_root()
        self._is_cut = bool(root_tag) and root_tag not in unsplittable_roots
        self._head = file.read_at(body_start, 0)
        self._piece_bytes = max(piece_bytes, body_start)

        start_tag = self._head[root_start:]
        # All other encodings the parser supports use ASCII for markup.
        self._codec = {b"<\0": "utf-16-le", b"\0<": "utf-16-be"}.get(
            start_tag[:2], "latin-1"
        )
        tag_name = re.match(r"<?([^ \t\r\n>]*)", start_tag.decode(self._codec))[1]
        self._foot = f"</{tag_name}>".encode(self._codec)

    def piece(self, start: int, stop: int) -> bytes:
        footer = self._foot if stop < self._size else b""
        return self._head + self._file.read_at(stop - start, start) + footer

    def guess(self, chunk_index: int) -> int | None:
        """Estimate a chunk's start offset from the shallowest start tag in the lookahead window."""
        offset = chunk_index * self._piece_bytes
        if not self._is_cut or offset >= self._size:
            return None
        if offset <= len(self._head):
            return len(self._head)
        offset += offset % 2
        text = self._file.read_at(GUESS_BYTES, offset).decode(self._codec, "replace")
        depth, start_tags = 0, []
        for markup in _MARKUP_PATTERN.finditer(text):
            if markup[1]:
                depth -= 1
            elif markup[1] is not None:
                start_tags.append((depth, markup.start()))
                depth += not markup[2]
        return (
            offset + len(text[: min(start_tags)[1]].encode(self._codec))
            if start_tags
            else None
        )

    def sound_end(self, start: int) -> int | None:
        """Return the estimated boundary after ``start`` if the resulting chunk is well-formed."""
        next_index = start // self._piece_bytes + 1
        stop = (
            self.guess(next_index)
            if next_index * self._piece_bytes < self._size
            else self._size
        )
        if stop is None or feed_parser(
            expat.ParserCreate(self._encoding), self.piece(start, stop), True
        ):
            return None
        return stop

    def borders(
        self, get_verified_end: Callable[[int], int | None] | None = None
    ) -> tuple[list[int], str]:
        """Return the verified boundaries and the parse error that ended the scan, or '' if none.

        ``get_verified_end`` can look up boundaries already verified by other tasks.
        """
        boundaries, error = [len(self._head)], None
        while not error and (len(boundaries) == 1 or boundaries[-1] < self._size):
            if (stop := (get_verified_end or self.sound_end)(boundaries[-1])) is None:
                stop, error = self._walk(boundaries[-1])
            boundaries.append(stop)
        return boundaries, error or ""

    def _walk(self, start: int) -> tuple[int, str | None]:
        """Parse up to the first child of the root at or after the next estimate, or to an error."""
        next_index = start // self._piece_bytes + 1
        target_offset = (
            (self.guess(next_index) or next_index * self._piece_bytes)
            if self._is_cut
            else math.inf
        )
        parser = expat.ParserCreate(self._encoding)
        base_offset = start - len(self._head)
        open_tag_offsets, boundaries = [], []

        def on_start_element(*_) -> None:
            open_tag_offsets.append(parser.CurrentByteIndex + base_offset)
            if len(open_tag_offsets) == 2 and open_tag_offsets[1] >= target_offset:
                boundaries.append(open_tag_offsets[1])

        parser.StartElementHandler, parser.EndElementHandler = (
            on_start_element,
            lambda _: open_tag_offsets.pop(),
        )
        feed_parser(parser, self._head, False)
        error = self._feed_until(boundaries, parser, start, base_offset)
        if boundaries or not error:
            return boundaries[0] if boundaries else self._size, None
        return (
            open_tag_offsets[1]
            if open_tag_offsets[1:]
            else max(parser.ErrorByteIndex + base_offset, start)
        ), error

    def _find_root(self) -> tuple[str, int, int]:
        """Return the root's name and start tag byte range, or ``("", 0, 0)`` if it has no content."""
        parser = expat.ParserCreate(self._encoding)
        root_info = []
        content_offsets = []

        def on_content(*_) -> None:
            content_offsets.append(parser.CurrentByteIndex)

        def on_root_start(tag: str, _) -> None:
            root_info.extend([tag, parser.CurrentByteIndex])
            parser.StartElementHandler = parser.DefaultHandlerExpand = on_content
            parser.EndElementHandler = lambda _: content_offsets.append(0)

        parser.StartElementHandler = on_root_start
        self._feed_until(content_offsets, parser, 0, 0, step=4096)
        return (
            (*root_info, content_offsets[0])
            if content_offsets and content_offsets[0]
            else ("", 0, 0)
        )

    def _feed_until(
        self,
        matches: list,
        parser,
        offset: int,
        base_offset: int,
        step: int = _STEP_BYTES,
    ) -> str | None:
        while not matches:
            content = self._file.read_at(step, offset)
            offset += len(content)
            if (
                error := feed_parser(parser, content, offset == self._size, base_offset)
            ) or offset == self._size:
                return error
        return None
