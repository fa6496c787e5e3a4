"""Character-level reference CSV parser that resumes at the next line after each malformed record."""


def _parse_record(text, start):
    """Return the fields and end offset of the record at ``start``, or ``(None, None)`` if it is malformed."""
    fields, state = [""], "fresh"
    for pos in range(start, len(text)):
        character = text[pos]
        if state == "quoted":
            state = "closed" if character == '"' else state
            fields[-1] += character.strip('"')
        elif character == "\n" or text.startswith("\r\n", pos):
            return fields, text.index("\n", pos) + 1
        elif character == ",":
            fields, state = [*fields, ""], "fresh"
        elif character == '"' and state != "bare":
            fields[-1] += '"' * (state == "closed")
            state = "quoted"
        elif character in '"\r' or state == "closed":
            break
        else:
            fields[-1], state = fields[-1] + character, "bare"
    return None, None


def read_records(text):
    """Return valid records as (line number, fields) and malformed lines as (line number, text).

    The header is assumed to be well formed.
    """
    text += "\n"
    header = None
    valid_records = []
    malformed_lines = []
    start = 0
    while start < len(text):
        line_no = text.count("\n", 0, start) + 1
        next_start = text.index("\n", start) + 1
        raw_line = text[start : next_start - 1].removesuffix("\r")
        fields, end = _parse_record(text, start)
        if raw_line and header is None:
            header, next_start = fields, end
        elif raw_line and fields and len(fields) == len(header):
            valid_records.append((line_no, fields))
            next_start = end
        elif raw_line:
            malformed_lines.append((line_no, raw_line))
        start = next_start
    return valid_records, malformed_lines
