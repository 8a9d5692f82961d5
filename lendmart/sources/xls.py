"""Read cell values from the first sheet of a binary .xls workbook. Runs inside a Spark task.

Reads values only, and supports only unencrypted Excel 97-2003 workbooks, as specified in [MS-CFB] and [MS-XLS].
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from struct import pack, unpack, unpack_from

SIGNATURE = bytes.fromhex("d0cf11e0a1b11ae1")

# Record types of the workbook stream.
_FORMULA = 0x0006
_EOF = 0x000A
_FILEPASS = 0x002F
_CONTINUE = 0x003C
_BOUNDSHEET = 0x0085
_MULRK = 0x00BD
_SST = 0x00FC
_LABELSST = 0x00FD
_NUMBER = 0x0203
_LABEL = 0x0204
_BOOLERR = 0x0205
_STRING = 0x0207
_RK, _BOF = 0x027E, 0x0809
_BIFF8_VERSION = 0x0600
_LAST_SECTOR_ID = 0xFFFFFFFA


def first_sheet_cells(content: bytes) -> Iterator[tuple[int, int, str, str]]:
    """Yield ``(row, column, kind, value)`` with zero-based indices for the first sheet in tab order."""
    stream = _extract_workbook_stream(content)
    if unpack_from("<H2xH", stream) != (_BOF, _BIFF8_VERSION):
        raise ValueError("the workbook is older than the 97-2003 format")
    shared_strings, sheet_offsets = [], []
    for record_type, fragments in _iter_records(stream, 0):
        if record_type == _FILEPASS:
            raise ValueError("the workbook is encrypted")
        if record_type == _BOUNDSHEET:
            sheet_offsets += unpack_from("<I", fragments[0])
        elif record_type == _SST:
            shared_strings = _read_strings(
                fragments, 8, *unpack_from("<4xI", fragments[0])
            )

    row = column = None
    for record_type, fragments in _iter_records(stream, sheet_offsets[0]):
        if record_type in (_FORMULA, _MULRK, _LABELSST, _NUMBER, _LABEL, _BOOLERR, _RK):
            row, column = unpack_from("<HH", fragments[0])
            for offset, (kind, value) in enumerate(
                _parse_cell_values(record_type, fragments, shared_strings)
            ):
                yield row, column + offset, kind, value
        elif record_type == _STRING:  # String result of the preceding formula record.
            yield row, column, "text", _read_strings(fragments, 0, 1)[0]


def _parse_cell_values(
    record_type: int, fragments: list[bytes], shared_strings: list[str]
) -> list[tuple[str, str]]:
    data = fragments[0]
    if record_type == _LABELSST:
        return [("text", shared_strings[unpack_from("<I", data, 6)[0]])]
    if record_type == _LABEL:
        return [("text", _read_strings(fragments, 6, 1)[0])]
    if record_type in (_RK, _MULRK):
        return [
            _format_number_cell(_decode_rk_number(*unpack_from("<i", data, offset)))
            for offset in range(6, len(data) - 3, 6)
        ]
    if record_type == _BOOLERR:
        return [] if data[7] else [_format_bool_cell(data[6])]
    if (
        record_type == _FORMULA and data[12:14] == b"\xff\xff"
    ):  # The cached result is not a number.
        return [_format_bool_cell(data[8])] if data[6] == 1 else []
    return [_format_number_cell(*unpack_from("<d", data, 6))]


def _format_number_cell(value: float) -> tuple[str, str]:
    return "number", repr(value).removesuffix(".0")


def _format_bool_cell(value: int) -> tuple[str, str]:
    return "bool", "true" if value else "false"


def _decode_rk_number(bits: int) -> float:
    """Decode an RK number: a 30-bit integer or the top 30 bits of a double, divided by 100 if flagged."""
    value = float(bits >> 2) if bits & 2 else unpack("<d", pack("<4xi", bits & ~3))[0]
    return value / 100 if bits & 1 else value


def _iter_records(stream: bytes, offset: int) -> Iterator[tuple[int, list[bytes]]]:
    """Yield a substream's records with their CONTINUE fragments, skipping nested substreams such as charts."""
    depth, current_record = 0, None
    while True:
        record_type, size = unpack_from("<HH", stream, offset)
        data = stream[offset + 4 : offset + 4 + size]
        offset = offset + 4 + size
        if record_type == _CONTINUE:
            current_record[1].append(data)
            continue
        if depth == 1:
            yield current_record
        depth += (record_type == _BOF) - (record_type == _EOF)
        if depth == 0:
            return
        current_record = (record_type, [data])


def _read_strings(fragments: list[bytes], offset: int, count: int) -> list[str]:
    """Read strings that may span fragments. Each continuation redeclares the character width (one or two bytes)."""
    data, strings = b"".join(fragments), []
    fragment_sizes = map(len, fragments)
    fragment_end = 0
    for _ in range(count):
        length, flags = unpack_from("<HB", data, offset)
        offset = offset + 3
        formatting_size = 0
        utf16_bytes = b""
        if flags & 8:
            offset, formatting_size = offset + 2, 4 * unpack_from("<H", data, offset)[0]
        if flags & 4:
            offset, formatting_size = (
                offset + 4,
                formatting_size + unpack_from("<I", data, offset)[0],
            )
        while fragment_end < offset:
            fragment_end += next(fragment_sizes)
        while length:
            if offset >= fragment_end:
                flags = data[offset]
                offset = offset + 1
                fragment_end = fragment_end + next(fragment_sizes)
            width = 2 if flags & 1 else 1
            n_chars = min(length, -(-(fragment_end - offset) // width))
            chunk = data[offset : offset + n_chars * width]
            offset = offset + n_chars * width
            length = length - n_chars
            utf16_bytes += (
                chunk if width == 2 else chunk.decode("latin-1").encode("utf-16-le")
            )
        strings.append(utf16_bytes.decode("utf-16-le", "replace"))
        offset += formatting_size
    return strings


def _extract_workbook_stream(content: bytes) -> bytes:
    """Extract the Workbook stream from its compound file (CFB) container."""
    (
        sector_shift,
        directory_start,
        mini_stream_cutoff,
        mini_fat_start,
        difat_sector,
        difat_count,
    ) = unpack_from("<30xH16xI4xII4xII", content)
    sector_size = 1 << sector_shift
    body = content[sector_size:]
    fat_sectors = list(_ids(content[76:512]))
    for _ in range(min(difat_count, len(body) // sector_size)):
        *sector_ids, difat_sector = _ids(
            body[difat_sector * sector_size : (difat_sector + 1) * sector_size]
        )
        fat_sectors += sector_ids
    fat = _ids(
        b"".join(
            body[sector * sector_size : (sector + 1) * sector_size]
            for sector in fat_sectors
            if sector <= _LAST_SECTOR_ID
        )
    )

    directory = _read_sector_chain(body, sector_size, fat, directory_start)
    entries = [
        unpack_from("<64s52xII", directory, offset)
        for offset in range(0, len(directory), 128)
    ]
    stream_name = "workbook\0".encode("utf-16-le")
    matches = [
        (start, length)
        for name, start, length in entries
        if name.lower().startswith(stream_name)
    ]
    if not matches:
        raise ValueError("the file holds no 97-2003 workbook")
    start, length = matches[0]
    if length >= mini_stream_cutoff:
        return _read_sector_chain(body, sector_size, fat, start)[:length]
    mini_fat = _ids(_read_sector_chain(body, sector_size, fat, mini_fat_start))
    return _read_sector_chain(
        _read_sector_chain(body, sector_size, fat, entries[0][1]), 64, mini_fat, start
    )[:length]


def _read_sector_chain(
    body: bytes, sector_size: int, fat: Sequence[int], sector: int
) -> bytes:
    chunks = []
    while sector <= _LAST_SECTOR_ID:
        if len(chunks) > len(fat):
            raise ValueError("the file's sectors form a loop")
        chunks.append(body[sector * sector_size : (sector + 1) * sector_size])
        sector = fat[sector]
    return b"".join(chunks)


def _ids(data: bytes) -> tuple[int, ...]:
    return unpack(f"<{len(data) // 4}I", data)
