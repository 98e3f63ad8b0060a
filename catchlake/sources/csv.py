"""Raw CSV: reading delivered files, and parsing landed raw lines into catch records.

Raw catch files are headered CSV in which names are quoted, quotes inside a
field are doubled, and discard rows are often one field short.  Files are read
with ``PERMISSIVE`` mode so short rows are padded with NULL instead of being
dropped, and with ``escape='"'`` so doubled quotes stay one quote.

Landed lines (one row per physical line, with ``file_path`` and ``line_number``)
are parsed with Catalyst string functions only: a regular expression splits
each line into fields at commas outside quotes, so parsing runs in whole-stage
generated code on every executor and no line crosses into Python.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from catchlake.datasets import ALL_CATCH_COLUMNS, SPECS, DatasetSpec

# One field: quoted and plain parts in any order, always preceded by a
# comma (the line is read with a comma put in front).
_FIELD = r',([^,"]*+(?:"[^"]*+"[^,"]*+)*+)'
_BOM = "\ufeff"


def string_schema(columns: tuple[str, ...] | list[str]) -> StructType:
    return StructType([StructField(c, StringType(), True) for c in columns])


def csv_options(**extra) -> dict[str, str]:
    """Options that read and write the raw zone's CSV dialect losslessly."""
    opts = {"header": "true", "quote": '"', "escape": '"', "mode": "PERMISSIVE",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
            "multiLine": "false"}
    opts.update({k: str(v) for k, v in extra.items()})
    return opts


# Read-side null marker.  The parser gives this text for an empty *unquoted* field
# and Spark turns it into NULL, while a quoted empty field ("") stays an empty
# string; with the default marker ("") both would become NULL.
READ_NULL_MARKER = "\u0000"


def read_options(**extra) -> dict[str, str]:
    return csv_options(nullValue=READ_NULL_MARKER, **extra)


def read_raw(spark: SparkSession, path: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Read a folder of headered CSV files as all-string columns.

    With ``columns`` the schema is fixed and the header must name the same columns
    (``enforceSchema=false``), so a file with reordered columns is an error instead
    of silently shifted data.
    """
    reader = spark.read.options(**read_options())
    if columns is not None:
        reader = reader.schema(string_schema(columns)).option("enforceSchema", "false")
    return reader.csv(path)


def read_typed(spark: SparkSession, paths: dict[str, str],
               null_tokens: tuple[str, ...] | None = None) -> dict[str, DataFrame]:
    """Load named CSV datasets with inferred column types, after mapping null tokens to NULL.

    Types come from one aggregate pass per dataset (see
    :func:`catchlake.operators.profile.infer_types`): a column is ``bigint`` when
    every value is an integer that fits 64 bits, ``double`` when every value is
    decimal or exponent notation, else ``string``.  Only the per-column verdicts
    reach the driver.
    """
    from catchlake.operators import profile

    tokens = null_tokens or profile.NULL_TOKENS
    out = {}
    for name, path in paths.items():
        raw = read_raw(spark, path)
        kinds = {r["column_name"]: r["inferred_type"]
                 for r in profile.infer_types({name: raw}, tokens).collect()}
        cols = []
        for c in raw.columns:
            value = F.when(~F.trim(F.col(c)).isin(*tokens), F.col(c))
            if kinds[c] != "string":
                value = F.trim(value).cast(kinds[c])
            cols.append(value.alias(c))
        out[name] = raw.select(*cols)
    return out


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", **options) -> None:
    """Write ``df`` as headered CSV that :func:`read_raw` reads back unchanged; ``options`` are Spark's, such as ``compression``."""
    df.write.mode(mode).options(**csv_options(emptyValue='""', **options)).csv(path)


# ---------------------------------------------------------------------------
# Landed raw lines
# ---------------------------------------------------------------------------

def dataset_of(file_path: Column) -> Column:
    """The dataset folder of a landed file: ``raw/<dataset>/batch=.../<name>``."""
    return F.regexp_extract(file_path, r"^raw/([^/]+)/", 1)


def file_name_of(file_path: Column) -> Column:
    return F.regexp_extract(file_path, r"([^/]*)$", 1)


def strip_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.when(F.endswith(line, F.lit("\r")), F.substring(line, F.lit(1), F.length(line) - 1)).otherwise(line)


def _layout_header(spec: DatasetSpec) -> str:
    return ",".join(spec.columns)


def header_ok(dataset: Column, header_line: Column, specs: tuple[DatasetSpec, ...] = SPECS) -> Column:
    """True when the header (CR and leading byte-order mark removed) names the dataset's layout, any case."""
    text = F.lower(F.regexp_replace(strip_cr(header_line), f"^{_BOM}", ""))
    ok = F.lit(False)
    for s in specs:
        ok = F.when(dataset == s.name, text == _layout_header(s).lower()).otherwise(ok)
    return ok


def raw_fields(line: Column) -> Column:
    """Fields of a CSV line as written: split at commas outside quotes, quotes still on."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)


def unquote(field: Column) -> Column:
    """A raw field's value: enclosing quotes removed, a doubled quote in them is one quote, empty unquoted → NULL.

    Quotes that do not enclose the whole field are part of its text.
    """
    inside = F.substring(field, F.lit(2), F.length(field) - 2)
    enclosed = (field.startswith('"') & field.endswith('"') & (F.length(field) > 1)
                & ~F.replace(inside, F.lit('""'), F.lit("")).contains('"'))
    return (F.when(enclosed, F.replace(inside, F.lit('""'), F.lit('"')))
            .when(field == "", F.lit(None).cast("string")).otherwise(field))


def unclosed_quote(line: Column) -> Column:
    """True when the line ends inside a quoted field (an odd number of quote characters)."""
    return (F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"'), F.lit("")))) % 2 == 1


def _layout_width(dataset: Column, specs: tuple[DatasetSpec, ...]) -> Column:
    w = F.lit(None).cast("int")
    for s in specs:
        w = F.when(dataset == s.name, F.lit(len(s.columns))).otherwise(w)
    return w


def file_headers(lines: DataFrame, specs: tuple[DatasetSpec, ...] = SPECS) -> DataFrame:
    """One row per landed file: dataset, landed_at and whether its header matches the layout."""
    first = lines.where(F.col("line_number") == 1).select(
        "file_path", dataset_of(F.col("file_path")).alias("dataset"), "landed_at", F.col("line").alias("header"))
    return first.select("file_path", "dataset", "landed_at",
                        header_ok(F.col("dataset"), F.col("header"), specs).alias("header_ok"))


def _data_lines(lines: DataFrame) -> DataFrame:
    """Lines after the header that are not empty once the carriage return is removed."""
    return (lines.where(F.col("line_number") > 1)
            .withColumn("text", strip_cr(F.col("line")))
            .where(F.col("text") != ""))


def header_check(lines: DataFrame, specs: tuple[DatasetSpec, ...] = SPECS) -> DataFrame:
    """Per landed file: dataset, header verdict and number of non-empty data lines.

    One aggregate over the lines grouped by file; the map-side partial aggregate
    reduces every task to one row per file, so a very large file is no hot spot.
    """
    text = strip_cr(F.col("line"))
    per_file = lines.groupBy("file_path").agg(
        F.max(F.when(F.col("line_number") == 1, F.col("line"))).alias("header"),
        F.count_if((F.col("line_number") > 1) & (text != "")).alias("n_data_lines"))
    dataset = dataset_of(F.col("file_path"))
    return per_file.select("file_path", dataset.alias("dataset"),
                           F.coalesce(header_ok(dataset, F.col("header"), specs), F.lit(False)).alias("header_ok"),
                           F.col("n_data_lines").cast("bigint").alias("n_data_lines"))


def _parsed_lines(lines: DataFrame, specs: tuple[DatasetSpec, ...], headers: DataFrame | None,
                  keep: Callable[[Column], Column], also: tuple[str, ...] = ()) -> DataFrame:
    """Non-empty data lines of files whose header is accepted, with their fields, where ``keep`` holds.

    ``keep`` tests a struct of the line's fields, whether a quote stays open, and the layout's
    width.  It runs inside the generator that makes these, so each line is split once.
    So is each field's value taken out: done for every catch column by itself, it makes code too long to be compiled.
    The per-file header table has one row per file; Spark broadcasts it when it is
    small and shuffles otherwise.
    """
    headers = file_headers(lines, specs) if headers is None else headers
    ok_files = headers.where(F.col("header_ok")).select("file_path", "dataset")
    parsed = F.struct(F.transform(raw_fields(F.col("text")), unquote).alias("fields"), unclosed_quote(F.col("text")).alias("unclosed"),
                      _layout_width(F.col("dataset"), specs).alias("width"))
    return _data_lines(lines).join(ok_files, "file_path", "inner").select(
        "file_path", "line_number", "dataset", *also, "text", F.inline(F.filter(F.array(parsed), keep)))


def malformed_lines(lines: DataFrame, specs: tuple[DatasetSpec, ...] = SPECS,
                    headers: DataFrame | None = None) -> DataFrame:
    """Data lines of accepted files that cannot be parsed: unclosed quotes or too many fields."""
    bad = _parsed_lines(lines, specs, headers, lambda p: p["unclosed"] | (F.size(p["fields"]) > p["width"]))
    return bad.select("file_path", "line_number", F.col("text").alias("line"),
                      F.when(F.col("unclosed"), "unclosed_quote").otherwise("too_many_fields").alias("reason"))


def sort_out_lines(lines: DataFrame, specs: tuple[DatasetSpec, ...] = SPECS, headers: DataFrame | None = None) -> DataFrame:
    """The rows of :func:`parse_lines` and :func:`malformed_lines` in one frame, so that both take one pass.

    ``reason`` is NULL for a record; a malformed line has its text in ``malformed`` and no catch columns that count.
    """
    parsed = _parsed_lines(lines, specs, headers, lambda p: F.lit(True))
    reason = F.when(F.col("unclosed"), "unclosed_quote").when(F.size("fields") > F.col("width"), "too_many_fields")
    return parsed.select("file_path", "line_number", "dataset", *record_columns(specs),
                         F.when(reason.isNotNull(), F.col("text")).alias("malformed"), reason.alias("reason"))


def record_columns(specs: tuple[DatasetSpec, ...] = SPECS) -> list[Column]:
    """The catch columns of a line whose ``fields``, without their quotes, follow its ``dataset``'s layout."""
    cols = []
    for c in ALL_CATCH_COLUMNS:
        # Position of the column in the line's layout, NULL where the layout lacks it.
        pos = F.lit(None).cast("int")
        for s in specs:
            if c in s.columns:
                pos = F.when(F.col("dataset") == s.name, F.lit(s.columns.index(c))).otherwise(pos)
        cols.append(F.get(F.col("fields"), pos).alias(c))
    return cols


def well_formed(text: Column, fields: Column, dataset: Column, specs: tuple[DatasetSpec, ...] = SPECS) -> Column:
    """True for a line that ends outside quotes and has no more fields than its dataset's layout."""
    return F.coalesce(~unclosed_quote(text) & (F.size(fields) <= _layout_width(dataset, specs)), F.lit(False))


def parse_lines(lines: DataFrame, specs: tuple[DatasetSpec, ...] = SPECS,
                headers: DataFrame | None = None, also: tuple[str, ...] = ()) -> DataFrame:
    """Catch records of landed lines: one row per well-formed data line of an accepted file.

    Fields bind to the dataset's layout by position; missing trailing fields are
    NULL and columns the layout lacks are NULL.  ``headers`` gives the files' header
    verdicts (see :func:`file_headers`) when their first lines are not among ``lines``.
    Columns of ``lines`` named in ``also`` are kept.
    """
    parsed = _parsed_lines(lines, specs, headers, lambda p: ~p["unclosed"] & (F.size(p["fields"]) <= p["width"]), also)
    return parsed.select("file_path", "line_number", "dataset", *also, *record_columns(specs))


def latest_copies(lines: DataFrame, specs: tuple[DatasetSpec, ...] = SPECS) -> DataFrame:
    """The counting copy of each file name: the accepted copy landed last (ties to the larger path)."""
    files = file_headers(lines, specs).where(F.col("header_ok")).withColumn("name", file_name_of(F.col("file_path")))
    best = files.groupBy("name").agg(F.max(F.struct("landed_at", "file_path")).alias("b"))
    return best.select(F.col("b.file_path").alias("file_path"))


#: Where a data line can end, the first that applies.
OUTCOMES = ("rejected", "malformed", "superseded", "current")


def trace_lines(lines: DataFrame, specs: tuple[DatasetSpec, ...] = SPECS) -> DataFrame:
    """Every non-empty data line with its outcome (see ``OUTCOMES``); ``year`` is the record's for current lines.

    The two tables of files have one row per landed file.
    """
    accepted = file_headers(lines, specs).where("header_ok").select("file_path").distinct().withColumn("accepted", F.lit(True))
    counting = latest_copies(lines, specs).distinct().withColumn("counting", F.lit(True))
    data = _data_lines(lines).select("file_path", "line_number", "text", dataset_of(F.col("file_path")).alias("dataset"))
    data = data.join(accepted, "file_path", "left").join(counting, "file_path", "left")
    # Only lines of accepted files are split into fields.
    parsed = data.withColumn("fields", F.when(F.col("accepted"), raw_fields(F.col("text"))))
    malformed = unclosed_quote(F.col("text")) | (F.size("fields") > _layout_width(F.col("dataset"), specs))
    at = F.lit(None).cast("int")
    for s in specs:
        at = F.when(F.col("dataset") == s.name, F.lit(s.columns.index("year"))).otherwise(at)
    outcome = (F.when(F.col("accepted").isNull(), OUTCOMES[0]).when(malformed, OUTCOMES[1])
               .when(F.col("counting").isNull(), OUTCOMES[2]).otherwise(OUTCOMES[3]))
    traced = parsed.select("file_path", "line_number", "dataset", outcome.alias("outcome"), unquote(F.get("fields", at)).alias("year"))
    return traced.withColumn("year", F.when(F.col("outcome") == OUTCOMES[3], F.col("year")))


def merge_deliveries(lines: DataFrame, specs: tuple[DatasetSpec, ...] = SPECS) -> DataFrame:
    """Current catch records: records of the last landed copy of every file name only."""
    return parse_lines(lines, specs).join(latest_copies(lines, specs), "file_path", "left_semi")


def _header_check_sql() -> str:
    cases = " ".join(f"WHEN '{s.name}' THEN '{_layout_header(s).lower()}'" for s in SPECS)
    return rf"""
WITH l AS (SELECT file_path, line_number, regexp_replace(line, '\r$', '') AS text,
                  regexp_extract(file_path, '^raw/([^/]+)/', 1) AS dataset FROM raw_lines),
h AS (SELECT file_path, lower(regexp_replace(text, '^\x{{FEFF}}', '')) AS head FROM l WHERE line_number = 1)
SELECT l.file_path, any_value(l.dataset) AS dataset,
       coalesce(any_value(h.head) = any_value(CASE l.dataset {cases} END), false) AS header_ok,
       count(*) FILTER (WHERE l.line_number > 1 AND l.text <> '') AS n_data_lines
FROM l LEFT JOIN h ON l.file_path = h.file_path GROUP BY l.file_path
"""


HEADER_CHECK_SQL = _header_check_sql()
