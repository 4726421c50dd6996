"""Readers for the raw extracts.

An electronic-records export delivers every field as text.  The patient extract has 28 named
fields; a line that fused two records spills into eight overflow fields ``col28``…``col35``,
which are NULL on well-formed lines.  Both extracts are read with an explicit all-string
schema: inferring types would strip the leading zero of postal codes, and a plain CSV read
silently drops surplus fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# The 28 named fields of a patient export line, in file order.
PATIENT_FIELDS = (
    "id", "birthdate", "deathdate", "ssn", "drivers", "passport", "prefix", "first",
    "middle", "last", "suffix", "maiden", "marital", "race", "ethnicity", "gender",
    "birthplace", "address", "city", "state", "county", "fips", "zip", "lat", "lon",
    "healthcare_expenses", "healthcare_coverage", "income",
)

# The whole text of a line, while it is being parsed.
WHOLE_LINE = "_whole_line"

# Surplus fields of over-wide lines.
OVERFLOW_COUNT = 8
OVERFLOW_FIELDS = tuple(f"col{i}" for i in range(len(PATIENT_FIELDS), len(PATIENT_FIELDS) + OVERFLOW_COUNT))

# The encounter export, in file order; column names keep their case.
ENCOUNTER_FIELDS = (
    "Id", "START", "STOP", "PATIENT", "ENCOUNTERCLASS", "CODE", "DESCRIPTION",
    "TOTAL_CLAIM_COST", "REASONCODE",
)


def text_schema(names: tuple[str, ...] | list[str]) -> StructType:
    """A schema of nullable text columns with the given names."""
    return StructType([StructField(n, StringType(), True) for n in names])


PATIENT_RAW_SCHEMA = text_schema(PATIENT_FIELDS + OVERFLOW_FIELDS)
ENCOUNTER_RAW_SCHEMA = text_schema(ENCOUNTER_FIELDS)


def read_csv_with_overflow(
    spark: SparkSession, path: str, fields: tuple[str, ...] = PATIENT_FIELDS, extra: int = OVERFLOW_COUNT
) -> DataFrame:
    """Reads a CSV export with a header, keeping over-wide lines.

    The schema is every named field as text plus ``extra`` overflow columns named by their
    position (``col28`` for the 29th field).  Surplus fields land there instead of being
    dropped, and that holds whatever columns a later step selects.  A line that is wider still
    keeps the rest of its text, commas included, in the last of them.
    """
    names = tuple(fields) + tuple(f"col{i}" for i in range(len(fields), len(fields) + extra))
    parsed = (
        spark.read.schema(text_schema((*names, WHOLE_LINE)))
        .option("columnNameOfCorruptRecord", WHOLE_LINE)
        .option("columnPruning", False)  # a pruned parser does not notice surplus fields
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("multiLine", False)
        .option("enforceSchema", True)
        .csv(path)
    )
    return parsed.select(*names[:-1], _with_rest_of_line(names))


def _with_rest_of_line(names: tuple[str, ...]) -> Column:
    """The last of ``names``, with all fields from there on if the line has more than ``names``."""
    line = F.col(WHOLE_LINE)
    commas = F.length(line) - F.length(F.replace(line, F.lit(","), F.lit("")))
    fields = csv_fields(line)
    rest = F.array_join(F.slice(fields, F.lit(len(names)), F.size(fields)), ",")
    wider = (commas >= len(names)) & (F.size(fields) > len(names))
    return F.when(wider, rest).otherwise(F.col(names[-1])).alias(names[-1])


def read_csv_text(spark: SparkSession, path: str, fields: tuple[str, ...]) -> DataFrame:
    """Reads a CSV export with a header, every column as text."""
    return spark.read.schema(text_schema(fields)).option("header", True).csv(path)


def _is_csv(path: str) -> bool:
    lowered = path.lower().rstrip("/")
    return lowered.endswith(".csv") or lowered.endswith(".csv.gz")


def read_patient_extract(spark: SparkSession, path: str) -> DataFrame:
    """The raw patient extract as 36 text columns, from CSV text or a Parquet copy."""
    if _is_csv(path):
        return read_csv_with_overflow(spark, path)
    return spark.read.schema(PATIENT_RAW_SCHEMA).parquet(path)


def read_encounter_extract(spark: SparkSession, path: str) -> DataFrame:
    """The raw encounter extract as 9 text columns, from CSV text or a Parquet copy."""
    if _is_csv(path):
        return read_csv_text(spark, path, ENCOUNTER_FIELDS)
    return spark.read.schema(ENCOUNTER_RAW_SCHEMA).parquet(path)


def table_path(source_dir: str, name: str, extension: str = "parquet") -> str:
    """Location of a named input table inside a folder of input tables."""
    return f"{source_dir.rstrip('/')}/{name}.{extension}"


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and is a folder, on any file system that Spark reads."""
    jvm = spark.sparkContext._jvm
    location = jvm.org.apache.hadoop.fs.Path(path)
    files = location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.exists(location) and files.getFileStatus(location).isDirectory()


def _missing(err: Exception) -> bool:
    return "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err)


def read_input(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Reads one input table of a folder: ``<name>.parquet``, or else the CSV export
    ``<name>.csv`` (with a header).  The extracts get their fixed text schemas."""
    readers = {"patient_extract": read_patient_extract, "encounter_extract": read_encounter_extract}
    reader = readers.get(name, lambda s, p: s.read.parquet(p))
    try:
        return reader(spark, table_path(source_dir, name))
    except Exception as err:
        if not _missing(err):
            raise
    csv_path = table_path(source_dir, name, "csv")
    if name in readers:
        return reader(spark, csv_path)
    return scan_csv(spark, csv_path)


def scan_csv(spark: SparkSession, path: str) -> DataFrame:
    """A CSV export with a header, every column as text (column names from the header)."""
    return spark.read.option("header", True).option("inferSchema", False).csv(path)


def scan_csv_lenient(spark: SparkSession, path: str) -> DataFrame:
    """The well-formed lines of a patient CSV export; malformed lines are skipped.

    Detection uses the overflow columns, so it holds whatever columns a later step selects.
    """
    from phi_lakehouse.operators.ingest import drop_overflow, split_malformed

    clean, _ = split_malformed(read_csv_with_overflow(spark, path))
    return drop_overflow(clean)


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet folder read directly, bypassing the catalog."""
    return spark.read.parquet(path)


def scan_table(spark: SparkSession, name: str, columns: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """A catalog table by name, projected to ``columns`` so the scan reads only those."""
    df = spark.read.table(name)
    return df.select(*columns) if columns else df


def scan_catalog_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """A raw table registered in a catalog database."""
    return spark.read.table(f"{database}.{table}")


# One CSV field after its comma: quoted (quotes doubled inside) or a run of non-comma characters.
CSV_FIELD = r',("[^"]*(?:""[^"]*)*"|[^,]*)'
FIELD_COUNT = "_field_count"


def csv_fields(line: Column) -> Column:
    """The fields of a CSV line as written, with their quotes."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_FIELD), F.lit(1))


def read_csv_strict(spark: SparkSession, path: str, fields: tuple[str, ...] = PATIENT_FIELDS, extra: int = OVERFLOW_COUNT) -> DataFrame:
    """Reads a CSV export line by line and also reports how many fields each line has.

    Returns the named fields and overflow columns (as ``read_csv_with_overflow`` does) plus
    ``_field_count``, counted outside quotes, so lines that are too short are caught as
    well as lines that are too wide.  Needs one record per line (no line breaks inside
    quoted fields).  The header line is dropped.
    """
    names = tuple(fields) + tuple(f"col{i}" for i in range(len(fields), len(fields) + extra))
    ddl = ", ".join(f"`{n}` STRING" for n in names)
    last = _with_rest_of_line(names)
    header = ",".join(fields)
    lines = spark.read.text(path).where(F.col("value") != F.lit(header))
    parsed = lines.select(
        F.from_csv(F.col("value"), ddl, {"mode": "PERMISSIVE"}).alias("r"),
        F.size(csv_fields(F.col("value"))).alias(FIELD_COUNT),
        F.col("value").alias(WHOLE_LINE),
    )
    return parsed.select("r.*", FIELD_COUNT, WHOLE_LINE).select(*names[:-1], last, FIELD_COUNT)


def malformed_by_count(expected: int = len(PATIENT_FIELDS)) -> Column:
    """True for lines read by ``read_csv_strict`` whose field count is not ``expected``."""
    return F.col(FIELD_COUNT) != F.lit(expected)
