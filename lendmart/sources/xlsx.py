"""Read cell values from the first sheet of an .xlsx workbook. Runs inside a Spark task."""

from __future__ import annotations

import io
import posixpath
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

# Maps a cell's type attribute to its kind. Error cells (``e``) have no value.
_CELL_KINDS = {
    "n": "number",
    "d": "date",
    "b": "bool",
    "s": "text",
    "str": "text",
    "inlineStr": "text",
}
_MAX_ROWS, _MAX_COLUMNS = 1_048_576, 16_384
_CHUNK_BYTES = 16 * 1024


def first_sheet_cells(content: bytes) -> Iterator[tuple[int, int, str, str]]:
    """Yield ``(row, column, kind, value)`` with zero-based indices for the first sheet in tab order."""
    with zipfile.ZipFile(io.BytesIO(content)) as package:
        workbook_part = _read_relationships(package, "")["officeDocument"]
        relationships = _read_relationships(package, workbook_part)
        first_sheet = ElementTree.fromstring(package.read(workbook_part)).find(
            "{*}sheets/{*}sheet"
        )
        rel_id = next(
            value for name, value in first_sheet.attrib.items() if name.endswith("}id")
        )
        shared_strings = []
        if "sharedStrings" in relationships:
            shared_strings = [
                _extract_text(item)
                for item in _iter_elements(
                    package, relationships["sharedStrings"], "si"
                )
            ]
        yield from _iter_cells(
            _iter_elements(package, relationships[rel_id], "row"), shared_strings
        )


def _iter_cells(
    rows: Iterator[Element], shared_strings: list[str]
) -> Iterator[tuple[int, int, str, str]]:
    row_idx, column_indices = -1, {}
    for row in rows:
        namespace = row.tag.removesuffix("row")
        value_tag = namespace + "v"
        # A row or cell without an address follows the previous one.
        row_idx = int(row.get("r", row_idx + 2)) - 1
        col_idx = -1
        for cell in row.findall(namespace + "c"):
            if address := cell.get("r"):
                letters = address.rstrip("0123456789")
                if letters not in column_indices:
                    column_indices[letters] = _parse_column_index(letters)
                row_idx = int(address.removeprefix(letters)) - 1
                col_idx = column_indices[letters]
            else:
                col_idx += 1
            if not (0 <= row_idx < _MAX_ROWS and 0 <= col_idx < _MAX_COLUMNS):
                raise ValueError(f"cell {address} lies outside the sheet")
            cell_type = cell.get("t", "n")
            value = (
                _extract_text(cell.find(namespace + "is"))
                if cell_type == "inlineStr"
                else cell.findtext(value_tag)
            )
            if not value or cell_type not in _CELL_KINDS:
                continue
            if cell_type == "s":
                value = shared_strings[int(value)]
            elif cell_type == "b":
                value = "true" if value.strip() in ("1", "true") else "false"
            yield row_idx, col_idx, _CELL_KINDS[cell_type], value


def _parse_column_index(letters: str) -> int:
    column = 0
    for letter in letters.upper():
        column = column * 26 + ord(letter) - ord("A") + 1
    return column - 1


def _extract_text(item: Element | None) -> str:
    """Return the plain text or concatenated rich text runs, excluding phonetic hints."""
    if item is None:
        return ""
    namespace = item.tag[: item.tag.find("}") + 1]
    return "".join(
        run.findtext(namespace + "t", "")
        for run in (item, *item.findall(namespace + "r"))
    )


def _iter_elements(
    package: zipfile.ZipFile, part: str, tag_name: str
) -> Iterator[Element]:
    """Stream the elements named ``tag_name`` from a package part, clearing each after use."""
    # Use the pull parser directly: ``iterparse`` wraps it but adds a new class per part and an extra call per element.
    parser, chunk = ElementTree.XMLPullParser(), None
    with package.open(part) as stream:
        while chunk != b"":
            if chunk := stream.read(_CHUNK_BYTES):
                parser.feed(chunk)
            else:
                parser.close()
            for _, element in parser.read_events():
                if (
                    element.tag.endswith(tag_name)
                    and element.tag.rpartition("}")[2] == tag_name
                ):
                    yield element
                    element.clear()


def _read_relationships(package: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the relationship targets of ``part``, keyed by both ID and the last segment of the type URI."""
    folder, name = posixpath.split(part)
    relationships = {}
    for rel in ElementTree.fromstring(
        package.read(posixpath.join(folder, "_rels", name + ".rels"))
    ):
        target = posixpath.normpath(
            posixpath.join("/", folder, rel.get("Target"))
        ).lstrip("/")
        relationships[rel.get("Id")] = relationships[
            rel.get("Type", "").rpartition("/")[2]
        ] = target
    return relationships
