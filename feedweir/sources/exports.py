"""Export plain Parquet directories for external consumers.

Any Parquet reader can load an export from its path alone. New data goes to a hidden temporary
subdirectory first, so a failed write leaves the existing export intact. The files are then swapped
in; the `_SUCCESS` marker is absent during the swap. Replaced files are archived in the hidden
`_earlier` directory.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from feedweir.functions.times import utc_now
from feedweir.sources.files import Folder

COMPLETE, DATA_FILE = "_SUCCESS", "part-"


def publish(rows: DataFrame, export_dir: str) -> DataFrame:
    """Replace the export in `export_dir` with `rows` and return a DataFrame over the new files."""
    spark = rows.sparkSession
    folder = Folder(spark, export_dir)
    export_id = f"{utc_now():%Y%m%d-%H%M%S}-{uuid.uuid4().hex[:8]}"
    temp_dir = f"_draft-{export_id}"
    archive_dir = f"_earlier/{export_id}"
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer.parquet(folder / temp_dir)
    for name in folder.names_in():
        if name.startswith((COMPLETE, DATA_FILE)):
            folder.move(name, f"{archive_dir}/{name}")
    for name in folder.names_in(temp_dir):
        if name.startswith(DATA_FILE):
            folder.move(f"{temp_dir}/{name}", name)
    folder.write_new_text(COMPLETE, "")
    folder.remove_if_empty(temp_dir)
    return spark.read.schema(rows.schema).parquet(folder.path)


def read_export(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read a completed export with an inferred schema, as an external consumer would."""
    if not Folder(spark, export_dir).has(COMPLETE):
        raise FileNotFoundError(f"there is no complete export in {export_dir}")
    return spark.read.parquet(export_dir)
