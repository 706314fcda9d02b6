"""Parse lines of concatenated JSON objects.

Stream delivery concatenates records without a delimiter, and Spark's JSON reader silently keeps
only the first object on such a line. Lines are therefore parsed in a narrow Arrow transformation,
with no shuffle. Nearly all contain only well-formed flat records and are parsed in bulk by Arrow's
reader. The rest fall back to Python's decoder, which can locate where a line becomes malformed.
"""

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import json as arrow_json
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from parcelpledge.session import register_pickle_by_value

register_pickle_by_value(__name__)

UNREADABLE = "unreadable_text"

_WHITE_SPACE = re.compile(r"[ \t\r\n]*")
_ARROW_TYPES = {StringType(): pa.string(), IntegerType(): pa.int32()}
_PYTHON_TYPES = {pa.string(): str, pa.int32(): int}

# Fast-path values: strings without escapes or an opening brace, and integers certain to fit int32.
_SIMPLE_VALUE_PATTERNS = {
    pa.string(): r'"[^"\\{\x00-\x1f]*"',
    pa.int32(): r"0|-?[1-9][0-9]{0,8}",
}

# The decoded columns, with unreadable text last, and each row's source line index.
_DecodedBatch = tuple[list[pa.Array], np.ndarray]

# Failed batches up to this size are decoded line by line instead of being bisected again.
_SMALL_BATCH_LINES = 32


def explode_objects(lines: DataFrame, text_col: str, schema: StructType) -> DataFrame:
    """Return one row per top-level JSON object in ``text_col``, keeping the other columns.

    ``schema`` lists the string and integer fields to extract; a value of another JSON type is null.
    From the first invalid object onward, the rest of the line is emitted as one extra row, in
    ``unreadable_text``. ``lines`` may be a streaming DataFrame.
    """
    passthrough_fields = [field for field in lines.schema if field.name != text_col]
    arrow_schema = pa.schema(
        (field.name, _ARROW_TYPES[field.dataType]) for field in schema
    )
    output_schema = StructType(
        [*schema, StructField(UNREADABLE, StringType()), *passthrough_fields]
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns, source_indices in decode_lines(batch[text_col], arrow_schema):
                passthrough_columns = [
                    batch[field.name].take(source_indices)
                    for field in passthrough_fields
                ]
                yield pa.record_batch(
                    [*columns, *passthrough_columns], output_schema.names
                )

    return lines.mapInArrow(decode_batches, output_schema)


def decode_lines(lines: pa.Array, schema: pa.Schema) -> Iterator[_DecodedBatch]:
    """Yield decoded batches for the simple lines first, then for the remaining lines."""
    is_simple = pc.match_substring_regex(lines, _simple_line_pattern(schema)).fill_null(
        False
    )
    is_simple = is_simple.to_numpy(zero_copy_only=False)
    yield from _decode_simple_lines(lines, np.flatnonzero(is_simple), schema)
    yield _decode_line_by_line(lines, np.flatnonzero(~is_simple), schema)


def _decode_simple_lines(
    lines: pa.Array, indices: np.ndarray, schema: pa.Schema
) -> Iterator[_DecodedBatch]:
    """Decode with Arrow, bisecting to isolate lines with duplicate fields, which Arrow rejects."""
    try:
        yield _decode_with_arrow(lines, indices, schema)
    except pa.ArrowInvalid:
        if len(indices) <= _SMALL_BATCH_LINES:
            yield _decode_line_by_line(lines, indices, schema)
        else:
            for half in np.array_split(indices, 2):
                yield from _decode_simple_lines(lines, half, schema)


def _simple_line_pattern(schema: pa.Schema) -> str:
    """Build a regex for lines whose objects have only the expected fields, with simple values."""
    member = "|".join(
        f'"{field.name}": ?(?:null|{_SIMPLE_VALUE_PATTERNS[field.type]})'
        for field in schema
    )
    return rf"\A(?:\{{(?:{member})(?:, ?(?:{member}))*\}}{_WHITE_SPACE.pattern})+\z"


def _decode_with_arrow(
    lines: pa.Array, indices: np.ndarray, schema: pa.Schema
) -> _DecodedBatch:
    selected = lines.take(indices).cast(pa.string())
    buffer = pc.binary_join(
        pa.ListArray.from_arrays([0, len(selected)], selected), "\n"
    )[0].as_buffer()
    table = arrow_json.read_json(
        pa.BufferReader(buffer),
        arrow_json.ReadOptions(use_threads=False, block_size=buffer.size + 1),
        arrow_json.ParseOptions(explicit_schema=schema),
    )
    columns = [column.combine_chunks() for column in table.columns]
    source_indices = np.repeat(indices, pc.count_substring(selected, "{").to_numpy())
    return [*columns, pa.nulls(len(table), pa.string())], source_indices


def _decode_line_by_line(
    lines: pa.Array, indices: np.ndarray, schema: pa.Schema
) -> _DecodedBatch:
    decoder = json.JSONDecoder(
        parse_int=_int32_or_none, parse_constant=_reject_constant
    )
    objects = []
    unreadable_texts = []
    source_indices = []
    for index, line in zip(indices, lines.take(indices).to_pylist()):
        end = 0
        while line and (start := _WHITE_SPACE.match(line, end).end()) < len(line):
            try:
                value, end = decoder.raw_decode(line, start)
            except (ValueError, RecursionError):
                value = None
            is_object = isinstance(value, dict)
            objects.append(value if is_object else {})
            unreadable_texts.append(None if is_object else line[start:])
            source_indices.append(index)
            if not is_object:
                break
    columns = [_field_to_array(objects, field) for field in schema]
    return [*columns, pa.array(unreadable_texts, pa.string())], np.array(
        source_indices, int
    )


def _int32_or_none(digits: str) -> int | None:
    if len(digits) <= 11 and -(2**31) <= (number := int(digits)) < 2**31:
        return number
    return None


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _field_to_array(objects: list[dict], field: pa.Field) -> pa.Array:
    name = field.name
    expected_type = _PYTHON_TYPES[field.type]
    values = [
        value if type(value := obj.get(name)) is expected_type else None
        for obj in objects
    ]
    try:
        return pa.array(values, field.type)
    except UnicodeEncodeError:
        # JSON escapes can produce lone surrogates, which UTF-8 cannot encode.
        return pa.array(
            [text and text.encode(errors="replace") for text in values], field.type
        )
