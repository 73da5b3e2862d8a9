"""Line-by-line parsers, run in the JVM, for rating files that are too malformed for a CSV reader."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from likemind.functions.numeric import Scale
from likemind.operators.ordering import with_position

OK = "ok"
NOT_RATED = "not_rated"
REJECTED = "rejected"

_ID_PATTERN = "[0-9]{1,18}"
_WHITESPACE_LINE_PATTERN = (
    rf"\A[ \t]*{_ID_PATTERN}[ \t]+{_ID_PATTERN}[ \t]+-?[0-9]+(?:\.[0-9]+)?[ \t]*\z"
)
_RATING_PATTERN = "(?:10|[0-9])"
_SEMICOLON_LINE_PATTERN = rf'\A(?:{_ID_PATTERN}|"{_ID_PATTERN}");(?:[^";]+|"[^"]+");(?:{_RATING_PATTERN}|"{_RATING_PATTERN}")\z'


def read_lines(spark: SparkSession, path: str, line_type: str = "string") -> DataFrame:
    """Read text files as ``(line_no, raw_line)``, numbered from 1 in order of file name and position.

    Use ``line_type="binary"`` to preserve the raw bytes regardless of encoding.
    """
    lines = spark.read.text(path).select(
        F.col("value").cast(line_type).alias("raw_line"),
        F.col("_metadata.file_path").alias("file", metadata={}),
        F.col("_metadata.file_block_start").alias("block", metadata={}),
        F.monotonically_increasing_id().alias("row"),
    )
    numbered_lines = with_position(lines, ["file", "block", "row"])
    return numbered_lines.select((F.col("position") + 1).alias("line_no"), "raw_line")


def parse_whitespace_ratings(
    lines: DataFrame, scale: Scale, not_rated_code: float
) -> DataFrame:
    """Parse lines of three space- or tab-delimited numbers, adding ``status``, ``user``, ``item`` and ``rating``.

    Lines with ``not_rated_code`` keep their IDs and get a NULL rating. Other malformed or out-of-range
    lines, including headers, are marked as rejected and get a NULL user, item and rating.
    """
    line = F.col("raw_line")
    fields = F.when(
        line.rlike(_WHITESPACE_LINE_PATTERN),
        F.regexp_extract_all(line, F.lit(r"[^ \t]+"), 0),
    )
    # Wrap in explode() to evaluate the regexes once per line; otherwise each downstream filter would inline them.
    tokenized_lines = lines.select("*", F.explode(F.array(fields)).alias("fields"))
    user, item, rating = (
        F.col("fields")[i].cast(dtype)
        for i, dtype in enumerate(("long", "long", "double"))
    )
    is_rated = rating.between(*scale) & (rating != not_rated_code)
    is_accepted = is_rated | (rating == not_rated_code)
    return tokenized_lines.select(
        *lines.columns,
        F.when(is_rated, OK)
        .when(is_accepted, NOT_RATED)
        .otherwise(REJECTED)
        .alias("status"),
        F.when(is_accepted, user).alias("user"),
        F.when(is_accepted, item).alias("item"),
        F.when(is_rated, rating + 0.0).alias("rating"),
    )


def parse_semicolon_ratings(
    lines: DataFrame, encoding: str = "ISO-8859-1"
) -> DataFrame:
    """Decode and parse ``user;item;0..10`` lines, adding ``status``, ``user``, ``item`` and ``rating``.

    Fields may be quoted, and a quoted item may contain semicolons. The item is kept verbatim. Malformed lines are
    marked as rejected and get a NULL user, item and rating. An unbalanced quote never affects the next line.
    """
    line = F.decode("raw_line", encoding)
    unquoted = F.when(line.rlike(_SEMICOLON_LINE_PATTERN), F.replace(line, F.lit('"')))
    validated_lines = lines.select("*", F.explode(F.array(unquoted)).alias("text"))
    text = F.col("text")
    user = F.substring_index(text, ";", 1)
    rating = F.substring_index(text, ";", -1)
    return validated_lines.select(
        *lines.columns,
        F.when(text.isNull(), REJECTED).otherwise(OK).alias("status"),
        user.cast("long").alias("user"),
        text.substr(
            F.length(user) + 2, F.length(text) - F.length(user) - F.length(rating) - 2
        ).alias("item"),
        rating.cast("int").alias("rating"),
    )
