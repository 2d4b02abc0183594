"""Reading uploaded catalog files (headerless ``categories,name,price`` CSV).

Each upload's whole file is one string column, so records are cut with
built-in string functions and stay inside the JVM: one final line end adds no
record, LF and CRLF both end a record, a blank line is a record with zero
fields, and fields follow CSV quoting with doubled quotes inside quotes.
A leading byte-order mark is kept as part of the first field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Text up to the next comma or line end; a carriage return without a line feed is part of it.
PLAIN = r"[^,\r\n]*+(?:\r(?!\n)[^,\r\n]*+)*+"
#: A quoted field with what follows its closing quote, or a plain one; an unclosed quote runs to the end.
FIELD = f'(?:"(?:[^"]++|"")*+(?:"{PLAIN})?|{PLAIN})'
LINE_END = r"\r?\n"


def split_records(content: Column) -> Column:
    """Array of record texts, cut at line ends outside quotes; an empty file has none."""
    found = F.regexp_extract_all(F.concat(F.lit("\n"), content), F.lit(f"{LINE_END}({FIELD}(?:,{FIELD})*+)"), 1)
    ended = content.endswith("\n") & (F.element_at(found, -1) == "")
    return F.when(content == "", F.array().cast("array<string>")).when(ended, F.slice(found, 1, F.size(found) - 1)).otherwise(found)


def unquote(field: Column) -> Column:
    """The value of a raw field; text after a closing quote belongs to it."""
    inner, rest = (F.regexp_extract(field, r'^"((?:[^"]++|"")*+)(?:"([^,]*+))?\z', k) for k in (1, 2))
    return F.when(field.startswith('"'), F.concat(F.replace(inner, F.lit('""'), F.lit('"')), rest)).otherwise(field)


def catalog_records_frame(uploads: DataFrame) -> DataFrame:
    """upload_id, line_no, fields, categories, name, price for every record of
    every upload with content; the three fields are unquoted and untrimmed."""
    recs = uploads.where(F.col("content").isNotNull()).select(
        "upload_id", F.posexplode(split_records(F.col("content"))).alias("line_no", "text")
    )
    raw = F.regexp_extract_all(F.concat(F.lit(","), F.col("text")), F.lit(f",({FIELD})"), 1)
    parts = F.when(F.col("text") == "", F.array().cast("array<string>")).otherwise(raw)
    with_fields = recs.select("upload_id", F.col("line_no").cast("int"), parts.alias("parts"))
    return with_fields.select(
        "upload_id", "line_no", F.size("parts").cast("int").alias("fields"),
        _field(0).alias("categories"), _field(1).alias("name"), _field(2).alias("price"),
    )


def _field(i: int) -> Column:
    return F.when(F.size("parts") > i, unquote(F.col("parts")[i]))


def scan_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """Catalog files in a folder, one upload per file: upload_id is the file's
    position in path order, uploaded_at its modification time, content the
    whole file text."""
    files = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("uploaded_at"),
        F.col("value").alias("content"),
    )
    # rank the file names alone (one row per file), then attach the contents
    ids = files.select("file_name").select(
        "file_name", F.row_number().over(Window.orderBy("file_name")).cast("long").alias("upload_id")
    )
    return files.join(ids, "file_name").select(
        "upload_id", "uploaded_at", F.lit(None).cast("string").alias("owner_email"),
        "file_name", "content",
    )


CATALOG_RECORDS_SQL = r"""
WITH r AS (
  SELECT upload_id, content, regexp_extract_all(chr(10) || content, '\n(FIELD(?:,FIELD)*)', 1) AS recs
  FROM catalog_uploads WHERE content IS NOT NULL AND content <> ''
), x AS (
  SELECT upload_id, CAST(i - 1 AS INTEGER) AS line_no,
         CASE WHEN i < len(recs) THEN regexp_replace(recs[i], '\r$', '') ELSE recs[i] END AS text
  FROM r, range(1, len(recs) + 1) t(i)
  WHERE NOT (i = len(recs) AND recs[i] = '' AND ends_with(content, chr(10)))
), f AS (
  SELECT upload_id, line_no,
         CASE WHEN text = '' THEN []::VARCHAR[] ELSE regexp_extract_all(',' || text, ',(FIELD)', 1) END AS parts
  FROM x
), q AS (
  SELECT upload_id, line_no, parts,
         list_transform(parts, lambda p: CASE WHEN starts_with(p, '"')
                                         THEN replace(regexp_extract(p, '^"((?:[^"]|"")*)', 1), '""', '"')
                                              || regexp_extract(p, '^"(?:[^"]|"")*"([^,]*)$', 1) ELSE p END) AS u
  FROM f
)
SELECT upload_id, line_no, CAST(len(parts) AS INTEGER) AS fields,
       CASE WHEN len(u) >= 1 THEN u[1] END AS categories,
       CASE WHEN len(u) >= 2 THEN u[2] END AS name,
       CASE WHEN len(u) >= 3 THEN u[3] END AS price
FROM q
""".replace("FIELD", r'(?:"(?:[^"]|"")*(?:"[^,\n]*)?|[^,\n]*)')
