"""Strict CSV parsing and serialisation as column expressions.

A field is either unquoted (no comma, double quote, CR or LF) or fully enclosed in double quotes, with
inner quotes doubled. ``from_csv`` silently repairs malformed input and ``to_csv`` cannot distinguish
every string from null, so this module uses regular expressions instead.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glyphline.functions.numbers import SMALL_NUMBER, is_number

_INSIDE_QUOTES = r'(?:[^"]+|"")*+'
_FIELD_PATTERN = rf'(?>"{_INSIDE_QUOTES}"|[^,"\r\n]*)'
# Captures a well-formed field without its enclosing quotes.
_FIELD_CONTENT_PATTERN = rf'"?+((?<="){_INSIDE_QUOTES}|[^,]*)"?+'

# Formats guaranteed to be valid for their type, so most fields are validated without a cast.
_COMMON_NUMBER_PATTERNS = {
    "float": SMALL_NUMBER,
    "double": SMALL_NUMBER,
    "int": "-?[0-9]{1,9}",
    "bigint": "-?[0-9]{1,18}",
}


def has_valid_quoting(line: Column) -> Column:
    """Check whether every field in the line is unquoted or properly quoted."""
    return line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")


def split_fields(line: Column) -> Column:
    """Split a validly quoted line into fields and strip their enclosing quotes. See ``undouble_quotes``."""
    unquoted = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"{_FIELD_CONTENT_PATTERN},"), 1
    )
    return F.when(line.contains('"'), unquoted).otherwise(F.split(line, ","))


def undouble_quotes(field: Column) -> Column:
    """Unescape the doubled quotes in a field returned by ``split_fields``."""
    return F.replace(field, F.lit('""'), F.lit('"'))


@dataclass(frozen=True)
class RecordSchema:
    """The names and SQL types of a record's fields, matched by position.

    Null is written as an empty field and the empty string as two quotes. With ``keeps_empty_text`` they
    stay distinct when read; without it both are read as null, as most CSV producers intend.
    """

    types: dict[str, str]
    keeps_empty_text: bool = True

    def encode(self) -> Column:
        """Serialise the columns named in the schema as one CSV record."""
        return F.concat_ws(",", *(self._encode_field(name) for name in self.types))

    def accepts(self, line: Column) -> Column:
        """Check whether the line is a valid record for this schema. Never null."""
        return reduce(
            and_,
            self._type_checks(line).values(),
            line.isNotNull() & self._has_all_fields(line),
        )

    def verdict(self, line: Column) -> Column:
        """Return ``ok`` or the first error: ``empty``, ``bad_quoting``, ``field_count`` or ``bad_<field>``."""
        type_errors = [
            F.when(~is_valid, f"bad_{name}")
            for name, is_valid in self._type_checks(line).items()
        ]
        return (
            F.when(self._has_all_fields(line), F.coalesce(*type_errors, F.lit("ok")))
            .when(line.isNull() | (line == ""), "empty")
            .when(has_valid_quoting(line), "field_count")
            .otherwise("bad_quoting")
        )

    def field(self, line: Column, name: str) -> Column:
        """Extract one field from a valid line, cast to its SQL type."""
        is_string = self.types[name] == "string"
        null_pattern = "" if is_string and self.keeps_empty_text else '(?:"")?'
        has_value = ~line.rlike(rf"{self._skip_to(name)}{null_pattern}(?:,|\z)")
        if not is_string:
            return F.when(has_value, self._content(line, name)).try_cast(
                self.types[name]
            )
        is_last = name == list(self.types)[-1]
        return F.when(
            has_value,
            undouble_quotes(
                self._rest(line, name) if is_last else self._content(line, name)
            ),
        )

    def fields(self, line: Column) -> dict[str, Column]:
        """Extract all fields from a valid line, as a mapping for ``withColumns``."""
        return {name: self.field(line, name) for name in self.types}

    def unchecked_last_field(self, line: Column) -> Column:
        """Return the line from the last field onward if the preceding fields are valid. The caller must validate it."""
        name = list(self.types)[-1]
        has_valid_prefix = reduce(
            and_, self._type_checks(line).values(), line.rlike(self._skip_to(name))
        )
        return F.when(has_valid_prefix, self._rest(line, name))

    def decode(
        self, df: DataFrame, column: str = "payload", strict: bool = False
    ) -> DataFrame:
        """Add ``verdict`` and the typed fields. A corrupt record gets null fields, or fails the query if ``strict``."""
        line = F.col(column)
        status = self.verdict(line)
        fields = self.fields(line)
        if strict:
            # Apply the assertion as a filter so that it runs even when no field is selected.
            assertion = F.assert_true(
                self.accepts(line),
                F.concat_ws(" ", F.lit("corrupt record:"), status, line),
            )
            return df.filter(assertion.isNull()).withColumns(
                {"verdict": F.lit("ok"), **fields}
            )
        fields_or_null = {
            name: F.when(F.col("verdict") == "ok", value)
            for name, value in fields.items()
        }
        return df.withColumn("verdict", status).withColumns(fields_or_null)

    def _encode_field(self, name: str) -> Column:
        text = F.col(name).cast("string")
        if self.types[name] == "string":
            quoted = F.concat(
                F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')
            )
            text = F.when(text.rlike(r'\A(?>[^,"\r\n]+)\z'), text).otherwise(quoted)
        return F.coalesce(text, F.lit(""))

    def _has_all_fields(self, line: Column) -> Column:
        return line.rlike(rf"{self._skip_to(list(self.types)[-1])}{_FIELD_PATTERN}\z")

    def _type_checks(self, line: Column) -> dict[str, Column]:
        checks = {}
        for name, sql_type in self.types.items():
            if sql_type != "string":
                text = self._content(line, name)
                pattern = _COMMON_NUMBER_PATTERNS.get(sql_type, "")
                is_valid = (
                    is_number(text)
                    if sql_type in ("float", "double")
                    else text.try_cast(sql_type).isNotNull()
                )
                checks[name] = (
                    line.rlike(
                        rf'{self._skip_to(name)}(?:{pattern}|"(?:{pattern})?"|)(?:,|\z)'
                    )
                    | is_valid
                )
        return checks

    def _skip_to(self, name: str) -> str:
        return r"\A" + f"{_FIELD_PATTERN}," * list(self.types).index(name)

    def _content(self, line: Column, name: str) -> Column:
        return F.regexp_extract(line, self._skip_to(name) + _FIELD_CONTENT_PATTERN, 1)

    def _rest(self, line: Column, name: str) -> Column:
        """Return the line from a field onward, without enclosing quotes. Avoids a regex scan of that text."""
        prefix_pattern = self._skip_to(name)
        offset = (
            F.length(F.regexp_extract(line, prefix_pattern, 0))
            if len(self.types) > 1
            else F.lit(0)
        )
        unquoted = F.substr(line, offset + 2, F.length(line) - offset - 2)
        return F.when(
            line.endswith('"') & line.rlike(f'{prefix_pattern}"'), unquoted
        ).otherwise(F.substr(line, offset + 1))


# Schemas for a labelled image and a line of free text.
EXAMPLE_RECORD = RecordSchema(
    {"label": "float", "img": "string"}, keeps_empty_text=False
)
TEXT_RECORD = RecordSchema({"message": "string"})
