"""Checkpoints that persist across Spark applications, so an interrupted pipeline can resume."""

import logging
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from priceloom.llm.corpus import stored_steps
from priceloom.operators.joins import union_all
from priceloom.workspace import HadoopFileSystem

_FILE_METADATA_COLUMNS = (
    "_metadata.file_path",
    "_metadata.file_size",
    "_metadata.file_modification_time",
)

log = logging.getLogger(__name__)


def fingerprint_inputs(*tables: DataFrame) -> str:
    """Return a fingerprint that changes when a non-empty input file is added, removed or rewritten.

    The tables must be read directly from files. No data columns are scanned.
    """
    files = union_all(
        *(table.select(*_FILE_METADATA_COLUMNS) for table in tables)
    ).distinct()
    digest = files.agg(bit_xor(xxhash64(*files.columns))).first()[0]
    return f"{(digest or 0) % 2**64:016x}"


def write_once(spark: SparkSession, folder: str, write: Callable[[str], None]) -> str:
    """Return the output path under ``folder``, calling ``write`` unless an earlier call committed.

    Each attempt writes to a new path and is committed by a marker file that names it, so partial
    output from an interrupted attempt is never read. ``folder`` must change whenever the result
    would.
    """
    fs = HadoopFileSystem(spark)
    marker_path = f"{folder}/finished"
    if fs.exists(marker_path):
        log.info("%s is finished already", folder)
    else:
        attempt_id = uuid.uuid4().hex
        with stored_steps(spark):
            write(f"{folder}/{attempt_id}")
        fs.publish_text(marker_path, attempt_id)
    return f"{folder}/{fs.read_text(marker_path)}"
