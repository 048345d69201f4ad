"""Loading the project's tables from a folder of Parquet files.

Every table is one ``<name>.parquet`` file or folder under a base folder. Reads are lazy,
so Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VISIT_COLUMNS = ["subject_id", "mri_id", "cohort", "visit", "mr_delay", "sex", "hand", "age", "educ",
                 "ses", "mmse", "cdr", "etiv", "nwbv", "asf"]

# The ten numeric visit columns used by correlation summaries, in table order.
VISIT_NUMERIC = ["visit", "mr_delay", "age", "educ", "ses", "mmse", "cdr", "etiv", "nwbv", "asf"]

NUCLEUS_MEASURES = ["radius", "texture", "perimeter", "area", "smoothness", "compactness", "concavity",
                    "concave_points", "symmetry", "fractal_dimension"]
# 30 measurement columns: all means, then all standard errors, then all worst values.
NUCLEUS_COLUMNS = ([f"{m}_mean" for m in NUCLEUS_MEASURES] + [f"{m}_se" for m in NUCLEUS_MEASURES]
                   + [f"{m}_worst" for m in NUCLEUS_MEASURES])


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Lazily read one table of the folder."""
    return spark.read.parquet(table_path(base_dir, name))


def distinct_rows(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Exact repeated rows counted once (optionally over a projection)."""
    return (df.select(*cols) if cols else df).distinct()


def visits(spark: SparkSession, base_dir: str, cols: list[str] | None = None) -> DataFrame:
    """The visit table with exact repeated rows counted once.

    With ``cols``, only mri_id and those columns are read: rows sharing an mri_id are copies
    (a promise of the table), so de-duplicating on the key is exact and the scan is pruned.
    """
    v = read_table(spark, base_dir, "visits")
    if cols is None:
        return v.select(*VISIT_COLUMNS).distinct()
    keep = ["mri_id"] + [c for c in cols if c != "mri_id"]
    return v.select(*keep).dropDuplicates(["mri_id"])


def nuclei(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct nucleus rows; rows sharing an id are copies (a promise of the table), so the key suffices."""
    return read_table(spark, base_dir, "nuclei").select("id", "diagnosis", *NUCLEUS_COLUMNS).dropDuplicates(["id"])


def complete_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows with a value in every listed column (NaN counts as missing)."""
    cond = None
    for c in cols:
        ok = F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
        cond = ok if cond is None else cond & ok
    return df.filter(cond)
