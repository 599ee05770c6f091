"""Landing CSV files, given as lines: parse, type, quarantine and load.

The landing area is a table of raw lines (``file_name``, ``feed``,
``line_no``, ``line``) where line 1 of each file is its header. Parsing is
JVM-side: ``from_csv`` splits quoted fields, fields bind to columns by the
file's own header names (so a reordered header still fills each column),
and every non-empty field is validated against the declared type.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, functions as F

# Declared bronze types per feed, in output order.
FEED_TYPES: dict[str, list[tuple[str, str]]] = {
    "customers": [("customer_id", "bigint"), ("name", "string"), ("email", "string"),
                  ("city", "string"), ("state", "string"), ("signup_date", "date"),
                  ("phone", "string"), ("loyalty_tier", "string")],
    "products": [("product_id", "bigint"), ("product_name", "string"), ("category", "string"),
                 ("price", "double"), ("supplier_id", "bigint")],
    "suppliers": [("supplier_id", "bigint"), ("supplier_name", "string"),
                  ("contact_email", "string"), ("country", "string")],
    "sales": [("sale_id", "bigint"), ("customer_id", "bigint"), ("product_id", "bigint"),
              ("quantity", "double"), ("sale_amount", "double"), ("sale_date", "date"),
              ("region", "string")],
}

INTEGER = r"^[+-]?[0-9]+$"
DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# A doubled quote reads as the end of one quoted stretch and the start of the next.
QUOTED = r'"[^"]*+"'
CSV_OPTIONS = {"mode": "PERMISSIVE", "quote": '"', "escape": '"'}


@dataclass(frozen=True)
class FeedSpec:
    feed: str
    columns: list[tuple[str, str]] = field(default_factory=list)

    @classmethod
    def of(cls, feed: str) -> "FeedSpec":
        return cls(feed, FEED_TYPES[feed])


def typed_value(text: Column, dtype: str) -> Column:
    """``text`` as ``dtype``; NULL when it does not parse strictly."""
    if dtype == "bigint":
        return F.when(text.rlike(INTEGER), text.try_cast("bigint"))
    if dtype == "double":
        return F.when(text.rlike(DECIMAL), text.try_cast("double"))
    if dtype == "date":
        return F.when(text.rlike(ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))
    return text


def field_count(line: Column) -> Column:
    """Number of comma-separated fields, commas inside quotes not counted."""
    return F.size(F.split(F.regexp_replace(line, QUOTED, ""), ",", -1))


def headers(lines: DataFrame) -> DataFrame:
    """Each file's header names, from its line 1."""
    first = lines.where(F.col("line_no") == 1).withColumn("_size", field_count(F.col("line")))
    width = first.agg(F.max("_size")).first()[0] or 1
    names = [f"c{i}" for i in range(width)]
    parsed = first.select("feed", "file_name", "_size", F.inline(F.array(F.from_csv(
        F.col("line"), ", ".join(f"{n} string" for n in names), CSV_OPTIONS))))
    return parsed.select("feed", "file_name", F.slice(F.array(
        *[F.coalesce(n, F.lit("")) for n in names]), F.lit(1), F.col("_size")).alias("_header"))


def _fields(lines: DataFrame) -> tuple[DataFrame, int]:
    """Data lines with their file's header and their fields by position."""
    hdr = headers(lines).drop("feed")
    width = hdr.agg(F.max(F.size("_header"))).first()[0] or 1
    schema = ", ".join(f"c{i} string" for i in range(width))
    data = (lines.where((F.col("line_no") > 1) & (F.col("line") != ""))
            .join(hdr, "file_name")
            # A generator keeps the parse in one place: field references
            # cannot be inlined through it, so each line is parsed once.
            .select("*", F.inline(F.array(F.from_csv(F.col("line"), schema, CSV_OPTIONS))))
            .withColumn("_values", F.array(*[F.col(f"c{i}") for i in range(width)]))
            .withColumn("_count", field_count(F.col("line"))))
    return data, width


def header_columns(lines: DataFrame) -> list[str]:
    """Distinct column names over all headers (schema metadata, a few names)."""
    names = headers(lines).select(F.explode("_header").alias("n")).distinct().collect()
    return sorted(r["n"] for r in names)


def parse_lines(lines: DataFrame, spec: FeedSpec) -> tuple[DataFrame, DataFrame]:
    """Split a feed's lines into typed good rows and quarantined bad lines.

    A line is bad when its field count differs from its header's, or a
    non-empty field fails its declared type. Header columns that are not
    declared are kept as strings. Empty lines are in neither output.
    """
    declared = dict(spec.columns)
    extra = [c for c in header_columns(lines) if c not in declared]
    columns = list(spec.columns) + [(c, "string") for c in extra]
    data, _ = _fields(lines)

    def raw(name: str) -> Column:
        return F.get(F.col("_values"), F.array_position(F.col("_header"), name).cast("int") - 1)

    problems = [F.when(F.col("_count") != F.size("_header"),
                       F.format_string("expected %d fields, found %d", F.size("_header"), F.col("_count")))]
    for name, dtype in columns:
        if dtype != "string":
            problems.append(F.when(raw(name).isNotNull() & typed_value(raw(name), dtype).isNull(),
                                   F.lit(f"{name} is not a valid {dtype}")))
    checked = data.withColumn("reason", F.concat_ws("; ", F.array_compact(F.array(*problems))))
    good = (checked.where(F.col("reason") == "")
            .select(*[typed_value(raw(n), t).alias(n) for n, t in columns], "file_name", "line_no"))
    bad = (checked.where(F.col("reason") != "")
           .select("file_name", "line_no", "line", "reason"))
    return good, bad


def inferred_types(lines: DataFrame) -> DataFrame:
    """Per feed and header column, the type a header-with-inference load finds.

    bigint if every value is an integer, else double if every value is a
    decimal number, else date if every value is ``yyyy-MM-dd``, else string;
    a column with no value is string. Only lines whose field count matches
    their header count, and only non-empty fields.
    """
    data, _ = _fields(lines)
    pairs = (data.where(F.col("_count") == F.size("_header"))
             .select("feed", F.posexplode("_header").alias("i", "column_name"), "_values")
             .select("feed", "column_name", F.get(F.col("_values"), F.col("i")).alias("v")))
    names = headers(lines).select("feed", F.explode("_header").alias("column_name")).distinct()
    valued = pairs.where(F.col("v").isNotNull() & (F.col("v") != ""))
    stats = valued.groupBy("feed", "column_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.bool_and(typed_value(F.col("v"), "bigint").isNotNull()).alias("is_int"),
        F.bool_and(typed_value(F.col("v"), "double").isNotNull()).alias("is_double"),
        F.bool_and(typed_value(F.col("v"), "date").isNotNull()).alias("is_date"))
    kind = (F.when(F.col("n").isNull(), F.lit("string"))
            .when(F.col("is_int"), F.lit("bigint"))
            .when(F.col("is_double"), F.lit("double"))
            .when(F.col("is_date"), F.lit("date"))
            .otherwise(F.lit("string")))
    return names.join(stats, ["feed", "column_name"], "left").select(
        "feed", "column_name", kind.alias("data_type"))
