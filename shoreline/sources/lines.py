"""Lines of one byte range of a file, so that a large file can be read by many tasks."""

from __future__ import annotations

import re
from typing import BinaryIO

_LINE_END = re.compile(rb"\r\n|\r|\n")
_MORE = 1 << 16


def lines_in_range(file: BinaryIO, start: int, end: int) -> list[bytes]:
    """The lines that begin at ``start`` or later and before ``end``, without their line ends.

    A line ends at LF, CRLF or a lone CR; a final line end adds no line. A line that runs beyond
    ``end`` is read to its own end, so the ranges of a file give every line once.
    """
    begin = max(start - 1, 0)
    file.seek(begin)
    # One byte more tells whether a CR at the range's end belongs to a CRLF.
    data = file.read(end + 1 - begin)
    first = 0
    if start:
        found = _LINE_END.search(data)
        if not found:
            return []
        first = found.end()
    if begin + first >= end or first >= len(data):
        return []
    parts, place = [data], end - 1 - begin
    found = _LINE_END.search(data, place)
    while not found and (data := file.read(_MORE)):
        parts.append(data)
        place, found = 0, _LINE_END.search(data)
    if found:
        parts[-1] = parts[-1][: found.end()]
    return b"".join(parts)[first:].splitlines()
