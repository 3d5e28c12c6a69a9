"""Column expressions for parsing CSV text into records, fields and header names.

Spark has no built-in parser for a string column containing multiple records or an unknown number of fields.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    btrim,
    concat,
    concat_ws,
    get,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    sequence,
    size,
    split,
    transform,
    when,
)

NULL_MARKER = "NA"

# An opening quote is only recognized at the start of a field, so a stray quote affects only its own line.
_QUOTED = r'[ \t]*+"[^"]*+(?:""[^"]*+)*+"[ \t]*+'
_FIELD_IN_FILE = rf"(?:{_QUOTED}(?=,|\r?\n|\z)|[^,\r\n]*+(?:\r(?!\n)[^,\r\n]*+)*+)"
_RECORD = rf"(?!\r?\n|\z|\A\x{{FEFF}}){_FIELD_IN_FILE}(?:,{_FIELD_IN_FILE})*+"
_FIELD_AND_COMMA = rf"({_QUOTED}|[^,]*+),"


def records(text: Column) -> Column:
    """Split file contents into records, header first, dropping the byte-order mark, line endings and empty lines."""
    return regexp_extract_all(text, lit(_RECORD), 0)


def extract_header(text: Column) -> Column:
    """Return the first record in the file contents, or null if there is none."""
    return regexp_substr(text, lit(_RECORD))


def split_raw_fields(record: Column) -> Column:
    """Split a record into raw fields, preserving quotes. Records without quotes are split on every comma."""
    matches = regexp_extract_all(concat(record, lit(",")), lit(_FIELD_AND_COMMA), 1)
    return when(record.contains('"'), matches).otherwise(split(record, ","))


def has_padded_quote(record: Column) -> Column:
    """Check whether any field has spaces or tabs before its opening quote."""
    is_candidate = record.contains('"') & (
        record.contains(' "') | record.contains('\t"')
    )
    return is_candidate & record.rlike(rf'\A(?>{_FIELD_AND_COMMA})*?[ \t]++"')


def trim_blanks(text: Column) -> Column:
    return btrim(text, lit(" \t"))


def parse_field(raw: Column) -> Column:
    """Unquote a field and trim spaces and tabs both inside and outside the quotes."""
    trimmed = trim_blanks(raw)
    return when(_is_quoted(trimmed), trim_blanks(_unquote(trimmed))).otherwise(trimmed)


def quick_field_text(raw: Column) -> Column:
    """Parse a field like ``parse_field``, but trim only padded fields because trimming scans the whole string."""
    return (
        when(_is_padded(raw), parse_field(raw))
        .when(~_is_quoted(raw), raw)
        .when(_is_padded(raw, within='"'), trim_blanks(_unquote(raw)))
        .otherwise(_unquote(raw))
    )


def parse_fields(raw_fields: Column) -> Column:
    """Parse each raw field in an array, with the same result as ``parse_field``."""
    return transform(raw_fields, quick_field_text)


def _is_padded(raw: Column, within: str = "") -> Column:
    has_leading_padding = raw.startswith(f"{within} ") | raw.startswith(f"{within}\t")
    return (
        has_leading_padding | raw.endswith(f" {within}") | raw.endswith(f"\t{within}")
    )


def _is_quoted(field: Column) -> Column:
    return field.startswith('"') & field.endswith('"') & (field != '"')


def _unquote(field: Column) -> Column:
    return replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))


def null_if_missing(text: Column) -> Column:
    return when(~text.isin("", NULL_MARKER), text)


def fields(record: Column) -> Column:
    """Parse a record into an array of field values."""
    return parse_fields(split_raw_fields(record))


def valid_name(name: Column) -> Column:
    """Sanitize a name to letters, digits and underscores with a leading letter: ``1st try`` becomes ``X1st_try``."""
    return regexp_replace(
        regexp_replace(name, r"\A(?!\p{L})", "X"), r"[^\p{L}\p{Nd}_]", "_"
    )


def make_names_unique(names: Column) -> Column:
    """Append the first unused suffix (``_1``, ``_2``, ...) to each duplicate in an array of names."""

    def make_unique(name: Column, index: Column) -> Column:
        prior_count = size(
            F.filter(F.slice(names, 1, index), lambda prior_name: prior_name == name)
        )
        suffixes = sequence(lit(1), size(names))
        candidates = transform(
            suffixes, lambda suffix: concat_ws("_", name, suffix.cast("string"))
        )
        return when(prior_count == 0, name).otherwise(
            get(array_except(candidates, names), prior_count - 1)
        )

    return transform(names, make_unique)
