"""Assemble the lines of a CSV file into records, without repairing malformed ones.

This module imports nothing from the package so that it can be shipped to executors with the tasks.
"""

import re
from collections.abc import Iterable, Iterator

# Cap the buffer so that an unclosed quote cannot hold a whole file in memory. Longer records are rejected line by line.
MAX_RECORD_CHARS = 1 << 24


def assemble_records(
    lines: Iterable[str], field_pattern: str, num_fields: int | None
) -> Iterator[str]:
    """Yield the raw CSV records in ``lines``. If ``num_fields`` is None, it is inferred from the first line.

    Lines are joined only if they form one well-formed record. Otherwise the first is emitted as a malformed record
    and parsing resumes at the next line, so a stray or unclosed quote never corrupts valid records.
    """
    record_regex, buffer, buffered_chars = None, [], 0
    for line in lines:
        record_regex = record_regex or re.compile(
            rf"{field_pattern}(?:,{field_pattern}){{{line.count(',') if num_fields is None else num_fields - 1}}}\r?"
        )
        has_odd_quotes = line.count('"') % 2
        if (
            buffer
            and has_odd_quotes
            and record_regex.fullmatch(joined := "\n".join([*buffer, line]))
        ):
            line, has_odd_quotes, buffer = joined, False, []
        elif buffer and not has_odd_quotes and buffered_chars < MAX_RECORD_CHARS:
            buffer.append(line)
            buffered_chars += len(line) + 1
            continue
        yield from (
            text.removesuffix("\r")
            for text in (buffer if has_odd_quotes else [*buffer, line])
        )
        buffer, buffered_chars = [line] if has_odd_quotes else [], 0
    yield from (text.removesuffix("\r") for text in buffer)
