"""Split untrusted CSV files into records, with memory usage independent of file size.

Spark's CSV reader fails the whole job on a record with too many fields, so parsing uses regexes.
A quote opens a quoted field only at the start of a field; an unclosed one runs to end of file.

Small files are parsed in the task that reads them. Larger files are read line by line, in any
number of input splits. A line's quote state depends on all preceding lines, so it is propagated
within each split, then across splits using one summary row each. Records that span split
boundaries are reassembled last.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from rentlens.operators.joins import materialized_lookup_join
from rentlens.sources.files import FILES_OF_ANY_AGE
from rentlens.sources.scratch import materialize

SMALL_FILE_BYTES = 1 << 20
MAX_RECORD_BYTES = 16 << 20

_QUOTED_CONTENT_PATTERN = '(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?)?+[^,\n]*+'
_RECORD_PATTERN = rf"(?!\r?(?:\n|\z)){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_UNCLOSED_QUOTE_PATTERN = rf'\A(?:{_FIELD_PATTERN},)*+"{_QUOTED_CONTENT_PATTERN}\z'
_FILE, _SPLIT = ["file"], ["file", "split"]
_UNBOUNDED_PRECEDING = Window.unboundedPreceding


def read_texts(
    spark: SparkSession,
    folder: str,
    file_glob: str,
    streaming: bool = False,
    small_file_bytes: int = SMALL_FILE_BYTES,
) -> DataFrame:
    """Read `split_records` input: one `text` row per small `file`, or per line of a larger one."""

    def scan(**options: object) -> DataFrame:
        reader = (
            spark.readStream.options(**FILES_OF_ANY_AGE) if streaming else spark.read
        )
        reader = reader.options(
            recursiveFileLookup=True, pathGlobFilter=file_glob, **options
        )
        return reader.load(folder, "text", "text string")

    is_small = F.col("_metadata.file_size") <= small_file_bytes
    file_expr = (
        "struct(_metadata.file_path, _metadata.file_name, _metadata.file_size) AS file"
    )
    strip_bom_expr = (
        "if(startswith(text, '\N{BYTE ORDER MARK}'), substr(text, 2), text) AS text"
    )
    small_files = (
        scan(wholetext=True)
        .filter(is_small)
        .selectExpr(file_expr, "NULL AS split", strip_bom_expr)
    )
    lines = scan(lineSep="\n").filter(~is_small)
    return small_files.union(
        lines.selectExpr(file_expr, "_metadata.file_block_start", "text")
    )


def split_records(
    texts: DataFrame, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Return each `record` with its `file_name`, skipping blank lines and each file's header.

    An unclosed quote can make a record as long as its file. Records over `max_record_bytes` are
    flagged as `too_long`, and lines beyond that limit are omitted from their text.
    """
    exploded = F.posexplode(
        F.regexp_extract_all("text", F.lit(_RECORD_PATTERN), 0)
    ).alias("place", "text")
    records = texts.filter("split IS NULL").select("file", exploded).filter("place > 0")
    records = records.select("file", "text", F.octet_length("text").alias("bytes"))
    indexed_lines = texts.filter("split IS NOT NULL").withColumn(
        "place", F.monotonically_increasing_id()
    )
    if not (lines := materialize(indexed_lines)).isEmpty():
        records = records.union(_assemble_records(lines, max_record_bytes))
    return records.select(
        "file.file_name",
        F.regexp_replace("text", r"\r\z", "").alias("record"),
        (F.col("bytes") > max_record_bytes).alias("too_long"),
    )


def _propagate_quote_state(
    transitions: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    """Flag whether each transition ends `inside` quotes, assuming the first starts outside.

    `opens` marks a transition that ends inside quotes when it starts outside. `settles` marks one
    whose end state is independent of its start state. From that row on, `settled` is true and
    `inside` depends only on the parity of the `opens` count, starting at that row.
    """
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy("place")
        .rowsBetween(_UNBOUNDED_PRECEDING, 0)
    )
    openings_before_reset = F.max(
        F.expr("if(settles, openings - int(opens), NULL)")
    ).over(running_window)
    return (
        transitions.withColumn("openings", F.count_if("opens").over(running_window))
        .withColumn("void", openings_before_reset)
        .withColumn("inside", F.expr("(openings - coalesce(void, 0)) % 2 = 1"))
        .withColumn("settled", F.isnotnull("void"))
        .drop("opens", "settles", "openings", "void")
    )


def _with_quote_state(lines: DataFrame) -> DataFrame:
    """Flag whether each line ends `inside` quotes, matching a sequential parse of its file."""
    opens_quote = F.col("text").rlike(_UNCLOSED_QUOTE_PATTERN)
    stays_in_quotes = F.concat(F.lit('"'), "text").rlike(_UNCLOSED_QUOTE_PATTERN)
    transitions = lines.withColumn("opens", opens_quote).withColumn(
        "settles", F.col("opens") == stays_in_quotes
    )
    local_states = materialize(_propagate_quote_state(transitions, _SPLIT))
    splits = local_states.groupBy(*_SPLIT).agg(
        F.min("place").alias("place"),
        F.max_by("inside", "place").alias("opens"),
        F.max("settled").alias("settles"),
    )
    starts_in_quotes = F.lag("inside", 1, False).over(
        Window.partitionBy(*_FILE).orderBy("place")
    )
    start_states = _propagate_quote_state(splits, _FILE).select(
        *_SPLIT, starts_in_quotes.alias("begins_inside")
    )
    ends_in_quotes = F.expr("inside <> (begins_inside AND NOT settled)")
    return materialized_lookup_join(local_states, start_states, _SPLIT).withColumn(
        "inside", ends_in_quotes
    )


def _merge_quoted_fragments(
    fragments: DataFrame, partition_cols: Sequence[str], max_bytes: int
) -> DataFrame:
    """Concatenate each fragment that ends `inside` quotes with the next.

    `bytes` includes one line feed per fragment.
    """

    def preceding_window(*cols: str) -> WindowSpec:
        return (
            Window.partitionBy(*cols)
            .orderBy("place")
            .rowsBetween(_UNBOUNDED_PRECEDING, -1)
        )

    fragment_within_limit = (
        f"if(coalesce(offset, 0) <= {max_bytes}, struct(place, text), NULL)"
    )
    return (
        fragments.withColumn(
            "record_no",
            F.count_if(~F.col("inside")).over(preceding_window(*partition_cols)),
        )
        .withColumn(
            "offset",
            F.sum("bytes").over(preceding_window(*partition_cols, "record_no")),
        )
        .groupBy(*partition_cols, "record_no")
        .agg(
            F.min("place").alias("place"),
            F.array_join(
                F.expr(f"sort_array(collect_list({fragment_within_limit})).text"), "\n"
            ).alias("text"),
            F.sum("bytes").alias("bytes"),
            F.min("inside").alias("inside"),
        )
    )


def _assemble_records(lines: DataFrame, max_bytes: int) -> DataFrame:
    line_metadata = {
        "place": F.struct("split", "place"),
        "bytes": F.octet_length("text") + 1,
    }
    fragments = materialize(
        _merge_quoted_fragments(
            _with_quote_state(lines.withColumns(line_metadata)), _SPLIT, max_bytes
        )
    )
    at_boundary = F.expr("record_no = 0 OR inside")
    boundary_records = materialize(
        _merge_quoted_fragments(fragments.filter(at_boundary), _FILE, max_bytes)
    )
    records = fragments.filter(~at_boundary).drop("split").unionByName(boundary_records)

    is_blank = "text IN ('', '\r')"
    # The line reader silently drops the three-byte BOM and the trailing line feed.
    file_metadata = records.groupBy(*_FILE).agg(
        F.expr(f"min(if({is_blank}, NULL, place)) AS header"),
        F.expr("file.file_size - sum(bytes) IN (0, 3) AS ends_in_line_feed"),
    )
    return (
        materialized_lookup_join(records, file_metadata, _FILE)
        .filter(f"place > header AND NOT {is_blank}")
        .withColumn("ending", F.expr("if(inside AND ends_in_line_feed, '\n', '')"))
        .selectExpr("file", "text || ending", "bytes - 1 + length(ending)")
    )


def split_fields(record_col: str) -> Column:
    """Split a record into an array of unquoted fields, converting empty fields to null."""

    def unquote(field: Column) -> Column:
        quoted_text, suffix = (
            F.regexp_extract(field, f'(?s)"({_QUOTED_CONTENT_PATTERN})"?(.*)', n)
            for n in (1, 2)
        )
        unescaped = F.concat(F.replace(quoted_text, F.lit('""'), F.lit('"')), suffix)
        text = F.when(field.startswith('"'), unescaped).otherwise(field)
        return F.when(~field.isin("", '"', '""'), text)

    fields = F.regexp_extract_all(
        F.concat(F.lit(","), record_col), F.lit(f",({_FIELD_PATTERN})")
    )
    return F.transform(fields, unquote)
