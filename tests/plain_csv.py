"""Character-by-character reference CSV parser used to verify the distributed reader."""

from __future__ import annotations

from collections.abc import Iterator


def reference_parse_lines(text: str) -> list[tuple]:
    """Parse CSV text with LF line endings, skipping the header.

    Return ``(line_no, line_count, field_count, fields, outcome)`` for each record.
    """
    (_, _, header), *records = _iter_records(text.removeprefix("\ufeff"))
    rows = []
    for line_no, line_count, fields in records:
        if fields is None:
            rows.append((line_no, 1, None, (None,) * len(header), "BROKEN"))
        else:
            aligned_fields = tuple(
                field or None for field in (fields + [""] * len(header))[: len(header)]
            )
            outcome = (
                "PADDED"
                if len(fields) < len(header)
                else "CUT" if len(fields) > len(header) else "OK"
            )
            rows.append((line_no, line_count, len(fields), aligned_fields, outcome))
    return rows


def _iter_records(text: str) -> Iterator[tuple[int, int, list[str] | None]]:
    start, line_no = 0, 1
    while start < len(text):
        fields, end = _record(text, start) or (None, text.index("\n", start) + 1)
        line_count = text.count("\n", start, end)
        yield line_no, line_count, fields
        start, line_no = end, line_no + line_count


def _record(text: str, start: int) -> tuple[list[str], int] | None:
    fields, state = [""], "start"
    for pos in range(start, len(text)):
        char = text[pos]
        if state == "quoted":
            state = "closed" if char == '"' else state
            fields[-1] += char * (state == "quoted")
        elif char == "\n":
            return fields, pos + 1
        elif char == ",":
            fields, state = [*fields, ""], "start"
        elif char == '"' and state != "plain":
            fields[-1] += char * (state == "closed")
            state = "quoted"
        elif state == "closed":
            return None
        else:
            fields[-1] += char
            state = "plain"
    return None
