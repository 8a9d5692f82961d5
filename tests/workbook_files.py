"""Build small .xlsx and binary .xls files for the tests."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from itertools import groupby
from struct import pack
from xml.sax.saxutils import escape

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_END_OF_CHAIN = 0xFFFFFFFE
_FREE = 0xFFFFFFFF
_TABLE_SECTOR = 0xFFFFFFFD


def xlsx_from_xml(rows_xml: str, shared_strings: str = "") -> bytes:
    """Build an .xlsx workbook whose first sheet contains ``rows_xml`` and is stored after the second sheet."""

    def build_relationships_xml(*targets: tuple[str, str]) -> str:
        elements = (
            f'<Relationship Id="r{idx}" Type="{_RELATIONSHIPS_NAMESPACE}/{rel_type}" Target="{target}"/>'
            for idx, (rel_type, target) in enumerate(targets)
        )
        return f"<Relationships>{''.join(elements)}</Relationships>"

    parts = {
        "_rels/.rels": build_relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NAMESPACE}"><sheets>'
        '<sheet name="Quotes" sheetId="2" r:id="r1"/><sheet name="Draft" sheetId="1" r:id="r0"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": build_relationships_xml(
            ("worksheet", "sheet1.xml"),
            ("worksheet", "/xl/sheet2.xml"),
            ("sharedStrings", "strings.xml"),
        ),
        "xl/sheet1.xml": f"<worksheet {_MAIN_XMLNS}><sheetData><row><c><v>999</v></c></row></sheetData></worksheet>",
        "xl/sheet2.xml": f"<worksheet {_MAIN_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>",
        "xl/strings.xml": f"<sst {_MAIN_XMLNS}>{shared_strings}</sst>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as package:
        for name, text in parts.items():
            package.writestr(name, text)
    return buffer.getvalue()


def xlsx_from_cells(cells: Iterable[Mapping]) -> bytes:
    """Build an .xlsx workbook from cells in the ``sheet_cells`` schema. Supports up to 26 columns."""

    def build_cell_xml(cell: Mapping) -> str:
        address = f"{chr(ord('A') + cell['col_idx'])}{cell['row_idx'] + 1}"
        value = escape(cell["value"])
        xml_by_kind = {
            "text": f't="inlineStr"><is><t xml:space="preserve">{value}</t></is>',
            "number": f"><v>{value}</v>",
            "date": f't="d"><v>{value}</v>',
            "bool": f't="b"><v>{int(value == "true")}</v>',
        }
        return f'<c r="{address}" {xml_by_kind[cell["kind"]]}</c>'

    sorted_cells = sorted(cells, key=lambda cell: (cell["row_idx"], cell["col_idx"]))
    cells_by_row = groupby(sorted_cells, lambda cell: cell["row_idx"])
    return xlsx_from_xml(
        "".join(
            f'<row r="{row_idx + 1}">{"".join(map(build_cell_xml, row))}</row>'
            for row_idx, row in cells_by_row
        )
    )


def make_biff_record(record_type: int, data: bytes = b"") -> bytes:
    return pack("<HH", record_type, len(data)) + data


def make_biff_substream(substream_type: int, *records: bytes) -> bytes:
    return (
        make_biff_record(0x0809, pack("<HH12x", 0x0600, substream_type))
        + b"".join(records)
        + make_biff_record(0x000A)
    )


def xls_from_records(
    sheet_records: Sequence[bytes], global_records: Sequence[bytes] = ()
) -> bytes:
    """Build an .xls workbook whose first sheet contains ``sheet_records`` and is stored after the second sheet."""
    second_sheet = make_biff_substream(
        0x10, make_biff_record(0x0203, pack("<HHHd", 0, 0, 0, 999))
    )

    def build_globals_substream(start_offset: int) -> bytes:
        boundsheet_records = [
            make_biff_record(0x0085, pack("<IHBB", offset, 0, 1, 0) + b"S")
            for offset in (start_offset + len(second_sheet), start_offset)
        ]
        return make_biff_substream(0x05, *boundsheet_records, *global_records)

    return _make_compound_file(
        build_globals_substream(len(build_globals_substream(0)))
        + second_sheet
        + make_biff_substream(0x10, *sheet_records)
    )


def _make_compound_file(stream: bytes) -> bytes:
    """Wrap ``stream`` in an OLE compound file. Sector order: stream, mini FAT, directory, FAT."""

    def build_sector_chain(length: int) -> list[int]:
        return [*range(1, length), _END_OF_CHAIN]

    def pack_sector_table(sector_ids: list[int], size: int) -> bytes:
        return pack(f"<{len(sector_ids)}I", *sector_ids).ljust(size, b"\xff")

    def pack_directory_entry(
        name: str, entry_type: int, child_id: int, start_sector: int, size: int
    ) -> bytes:
        packed_name = pack("<64sH", name.encode("utf-16-le"), 2 * len(name) + 2)
        return packed_name + pack(
            "<BB3I36xIQ", entry_type, 1, _FREE, _FREE, child_id, start_sector, size
        )

    num_stream_sectors = -(-len(stream) // 512)
    use_mini_stream = len(stream) < 4096
    num_fat_sectors = (num_stream_sectors + 2) // 127 + 1
    root_entry = pack_directory_entry(
        "Root Entry",
        5,
        1,
        *((0, num_stream_sectors * 512) if use_mini_stream else (_END_OF_CHAIN, 0)),
    )
    header = bytes.fromhex("d0cf11e0a1b11ae1") + pack(
        "<16x5H10x8I",
        0x3E,
        3,
        0xFFFE,
        9,
        6,
        num_fat_sectors,
        num_stream_sectors + 1,
        0,
        4096,
        num_stream_sectors,
        1,
        _END_OF_CHAIN,
        0,
    )
    return b"".join(
        [
            header
            + pack_sector_table(
                [
                    *range(
                        num_stream_sectors + 2, num_stream_sectors + 2 + num_fat_sectors
                    )
                ],
                436,
            ),
            stream.ljust(num_stream_sectors * 512, b"\0"),
            pack_sector_table(
                build_sector_chain(-(-len(stream) // 64)) if use_mini_stream else [],
                512,
            ),
            (
                root_entry + pack_directory_entry("Workbook", 2, _FREE, 0, len(stream))
            ).ljust(512, b"\0"),
            pack_sector_table(
                [
                    *build_sector_chain(num_stream_sectors),
                    _END_OF_CHAIN,
                    _END_OF_CHAIN,
                    *[_TABLE_SECTOR] * num_fat_sectors,
                ],
                num_fat_sectors * 512,
            ),
        ]
    )
