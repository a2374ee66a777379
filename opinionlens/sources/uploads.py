"""Uploaded files, held as rows of ``(upload_id, file_name, keyword, content)``.

Each upload carries its own format and, for CSV and JSON, its own columns, so
one reader call per file (and one schema per call) would mean a driver loop over
uploads. Instead every upload is parsed inside the rows with built-in
expressions: line splitting and sentence splitting with regular expressions,
RFC 4180 CSV records and fields with possessive regular expressions (linear
time, no backtracking stack), and JSON element by element, so that only a single
record, never a whole file, has to fit the VARIANT size limit. All parsing runs in
tasks; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opinionlens.functions.text import ABBREVIATIONS, WHITESPACE_CLASS, split_sentences

# File name extensions (compared ignoring case) and the format each selects.
FORMAT_BY_EXTENSION = {"txt": "txt", "text": "txt", "csv": "csv", "json": "json"}


def file_format(file_name: Column) -> Column:
    """'txt', 'csv', 'json' or 'unsupported', from the part after the last dot."""
    ext = F.when(F.instr(file_name, ".") > 0, F.lower(F.substring_index(file_name, ".", -1)))
    out = F.lit("unsupported")
    for e, fmt in reversed(list(FORMAT_BY_EXTENSION.items())):
        out = F.when(ext == e, F.lit(fmt)).otherwise(out)
    return out


def route(uploads: DataFrame) -> DataFrame:
    """Uploads with a ``format`` column, a ``reject_reason`` for unsupported ones, and
    their parsed content: ``csv_rows`` (field arrays, header first) and ``json_rows``
    (the text of each record; NULL when broken).

    Spark drops the parsed columns from plans that do not read them. Jobs that read
    them more than once persist the result, so that each file is parsed once.
    """
    routed = uploads.withColumn("format", file_format(F.col("file_name"))).withColumn(
        "reject_reason",
        F.when(F.col("format") == "unsupported", F.lit("unsupported file type")),
    )
    return routed.withColumns({
        "csv_rows": F.when(F.col("format") == "csv", _csv_rows(F.col("content"))),
        "json_rows": F.when(F.col("format") == "json", _json_rows(F.col("content"))),
    })


# ---------------------------------------------------------------- plain text

_LINE_BREAK = "\\r\\n|\\r|\\n"


def lines(content: Column) -> Column:
    """Lines split at LF, CRLF or a lone CR; a final terminator ends the last line
    rather than starting an empty one; empty content has no lines."""
    body = F.regexp_replace(content, "(?:\\r\\n|\\r|\\n)\\z", "")
    return F.when(content == "", F.array().cast("array<string>")).otherwise(F.split(body, _LINE_BREAK))


def text_lines(routed: DataFrame) -> DataFrame:
    """One row per line of every txt upload: upload_id, line_no (from 1), value."""
    txt = routed.where(F.col("format") == "txt").select("upload_id", lines(F.col("content")).alias("l"))
    return txt.select("upload_id", F.posexplode_outer("l").alias("i", "value")).where(
        F.col("i").isNotNull()
    ).select("upload_id", (F.col("i") + 1).cast("bigint").alias("line_no"), "value")


def sentences(text_lines_df: DataFrame, abbreviations: tuple[str, ...] = ABBREVIATIONS) -> DataFrame:
    """One row per sentence of each line: upload_id, line_no, sentence_no, sentence."""
    s = text_lines_df.select("upload_id", "line_no", split_sentences(F.col("value"), abbreviations).alias("s"))
    return s.select("upload_id", "line_no", F.posexplode_outer("s").alias("i", "sentence")).where(
        F.col("i").isNotNull()
    ).select(
        "upload_id", "line_no", (F.col("i") + 1).cast("int").alias("sentence_no"), "sentence"
    )


# ----------------------------------------------------------------------- CSV

_QUOTED = '"[^"]*+(?:""[^"]*+)*+"'
# A field is quoted up to the next comma or line break, or else a run without either.
# A quote elsewhere in a field is an ordinary character.
_CSV_FIELD = f"(?:{_QUOTED}(?=[,\\r\\n]|\\z)|[^,\\r\\n]*+)"
# A record: fields between commas, up to a line break outside quotes. Blank lines give none.
_CSV_RECORD = f"(?=[^\\r\\n]){_CSV_FIELD}(?:,{_CSV_FIELD})*+"


def _unquote(field: Column) -> Column:
    quoted = field.startswith('"') & field.rlike(f"^{_QUOTED}\\z")
    inner = F.replace(F.substring(field, 2, F.char_length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).when(field == "", F.lit(None).cast("string")).otherwise(field)


def _csv_rows(content: Column) -> Column:
    return F.transform(
        F.regexp_extract_all(content, F.lit(_CSV_RECORD), 0),
        lambda r: F.transform(F.regexp_extract_all(r, F.lit(f"(?<=^|,){_CSV_FIELD}"), 0), _unquote),
    )


def csv_records(routed: DataFrame) -> DataFrame:
    """Every csv upload as ``upload_id, header (array), records (array of field
    arrays, header excluded)``."""
    return routed.where(F.col("format") == "csv").select(
        "upload_id",
        F.get("csv_rows", F.lit(0)).alias("header"),  # NULL for an empty file
        F.slice("csv_rows", 2, F.greatest(F.size("csv_rows") - 1, F.lit(0))).alias("records"),
    )


def csv_cells(routed: DataFrame) -> DataFrame:
    """One row per (record after the header, header column): upload_id, record_no
    (from 1), position (0-based header place), column_name, value."""
    recs = csv_records(routed).where(F.col("header").isNotNull())
    per_record = recs.select(
        "upload_id", "header", F.posexplode_outer("records").alias("r", "fields")
    ).where(F.col("r").isNotNull())
    cells = per_record.select(
        "upload_id",
        (F.col("r") + 1).cast("bigint").alias("record_no"),
        F.posexplode(
            F.transform("header", lambda h, j: F.struct(h.alias("name"), F.get("fields", j).alias("value")))
        ).alias("position", "cell"),
    )
    return cells.select(
        "upload_id", "record_no", F.col("position").cast("int"),
        F.col("cell.name").alias("column_name"), F.col("cell.value").alias("value"),
    )


def csv_columns(routed: DataFrame) -> DataFrame:
    """One row per header column of every csv upload: upload_id, position, column_name."""
    recs = csv_records(routed).where(F.col("header").isNotNull())
    return recs.select("upload_id", F.posexplode("header").alias("position", "column_name")).select(
        "upload_id", F.col("position").cast("int"), "column_name"
    )


_INT = "^[+-]?[0-9]+$"
_NUMBER = "^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$"
_DATE = "^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_TIMESTAMP = (
    "^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\\.[0-9]+)?)?"
    "(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$"
)

# Candidate types in the order they are tried; the first one every value fits wins.
INFERRED_TYPES = ("int", "bigint", "double", "boolean", "date", "timestamp", "string")


def _fits(value: Column) -> dict[str, Column]:
    return {
        "int": value.rlike(_INT) & F.expr("try_cast(value AS INT)").isNotNull(),
        "bigint": value.rlike(_INT) & F.expr("try_cast(value AS BIGINT)").isNotNull(),
        "double": value.rlike(_NUMBER),
        "boolean": F.lower(value).isin("true", "false"),
        "date": value.rlike(_DATE) & F.expr("try_to_date(value, 'yyyy-MM-dd')").isNotNull(),
        "timestamp": value.rlike(_TIMESTAMP) & F.expr("try_cast(value AS TIMESTAMP)").isNotNull(),
    }


def csv_types(cells: DataFrame, columns: DataFrame) -> DataFrame:
    """Inferred type of every csv column: upload_id, position, column_name, inferred_type."""
    fits = _fits(F.col("value"))
    agg = cells.where(F.col("value").isNotNull()).groupBy("upload_id", "position").agg(
        *[F.bool_and(c).alias(t) for t, c in fits.items()]
    )
    chosen = F.lit("string")
    for t in reversed(INFERRED_TYPES[:-1]):
        chosen = F.when(F.coalesce(F.col(t), F.lit(False)), F.lit(t)).otherwise(chosen)
    return columns.join(agg, ["upload_id", "position"], "left").select(
        "upload_id", "position", "column_name", chosen.alias("inferred_type")
    )


# ---------------------------------------------------------------------- JSON

# Text values of any length that fits a row. Single quotes and NaN are no JSON.
_JSON_OPTIONS = {"maxStringLen": str(2**31 - 1), "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _from_json(text: Column, schema: str) -> Column:
    return F.from_json(text, schema, _JSON_OPTIONS)


def _is_one_value(text: Column) -> Column:
    """Whether ``text`` is exactly one JSON value. The parser skips over it, so nothing
    is copied.

    A parser alone stops after the first value it finds. The marker behind the text is
    only reached when the text is valid as a field's value and as an array's content.
    """
    def reached(before: str, after: str) -> Column:
        marked = F.concat(F.lit('{"value":' + before), text, F.lit(after + ',"end":1}'))
        return _from_json(marked, "struct<end: int>")["end"].isNotNull()

    return reached("", "") & reached("[", "]")


def _array_objects(text: Column) -> Column:
    """The text of each element of a JSON array that is an object."""
    elements = _from_json(text, "array<string>")
    # NULL as soon as one element is neither an object nor null.
    only_objects = _from_json(text, "array<struct<end: int>>").isNotNull()
    kinds = F.transform(_from_json(text, "array<variant>"), F.schema_of_variant)
    mixed = F.filter(F.arrays_zip(elements.alias("text"), kinds.alias("kind")),
                     lambda e: e["kind"].startswith("OBJECT"))
    return F.when(only_objects, F.filter(elements, lambda e: e.isNotNull())).otherwise(
        F.transform(mixed, lambda e: e["text"]))


def _json_rows(content: Column) -> Column:
    """The text of every record of a JSON file, or NULL when it is broken.

    Content that is one JSON value gives its object elements if it is an array, and
    itself if it is an object. Otherwise, when every non-blank line is a JSON object,
    each line is a record.
    """
    def is_a(text: Column, bracket: str) -> Column:
        return F.ltrim(text, F.lit(" \t\r\n")).startswith(bracket)

    non_blank = F.filter(F.split(content, _LINE_BREAK), lambda ln: ln.rlike(f"(?!{WHITESPACE_CLASS})."))
    objects = F.forall(non_blank, lambda ln: is_a(ln, "{") & _is_one_value(ln))
    return (
        F.when(is_a(content, "[") & _is_one_value(content), _array_objects(content))
        .when(is_a(content, "{") & _is_one_value(content), F.array(content))
        .when((F.size(non_blank) > 0) & objects, non_blank)
    )


def json_records(routed: DataFrame) -> DataFrame:
    """Records of every json upload: ``upload_id, record_no (from 1), rec`` (the text
    of a JSON object). Broken uploads give no records; see ``json_broken``."""
    return routed.where(F.col("format") == "json").select(
        "upload_id", F.posexplode_outer("json_rows").alias("i", "rec")
    ).where(F.col("i").isNotNull()).select(
        "upload_id", (F.col("i") + 1).cast("bigint").alias("record_no"), "rec"
    )


def json_broken(routed: DataFrame) -> DataFrame:
    """json uploads that parse neither as one array or object nor as JSON Lines."""
    return routed.where((F.col("format") == "json") & F.col("json_rows").isNull()).select(
        "upload_id", F.lit("invalid json").alias("reason")
    )


def _json_type(v: Column) -> Column:
    kind = F.schema_of_variant(v)
    return (
        F.when(kind == "STRING", F.lit("string"))
        .when(kind == "BOOLEAN", F.lit("boolean"))
        .when(kind == "VOID", F.lit("null"))
        .when(kind.startswith("OBJECT"), F.lit("object"))
        .when(kind.startswith("ARRAY"), F.lit("array"))
        .when(kind.isNull(), F.raise_error(F.lit("a JSON record exceeds the VARIANT size limit")))
        .otherwise(F.lit("number"))
    )


def json_fields(records: DataFrame) -> DataFrame:
    """One row per (record, top-level field): upload_id, record_no, field,
    json_type, value (decoded for strings, compact JSON text otherwise). Of a field
    that a record repeats, the first counts."""
    f = records.select(
        "upload_id", "record_no", _from_json(F.col("rec"), "map<string,string>").alias("texts"),
        _from_json(F.col("rec"), "map<string,variant>").alias("values"),
    ).select("*", F.explode(F.array_distinct(F.map_keys("texts"))).alias("field"))
    return f.select(
        "upload_id", "record_no", "field", _json_type(F.col("values")[F.col("field")]).alias("json_type"),
        F.coalesce(F.col("texts")[F.col("field")], F.lit("null")).alias("value"),
    )


def json_text(record: Column, field: Column) -> Column:
    """The value of a top-level ``field`` of a JSON record as text; NULL when absent or null."""
    return _from_json(record, "map<string,string>")[field]
