"""Distribute this package to executors that do not have it installed."""

import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from ledgerspark.sources.folders import write_bytes
from ledgerspark.sources.scratch import new_work_folder

_PACKAGE = Path(__file__).resolve().parents[1]
_shipped_app_ids: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors. Call before defining a Python task that needs it.

    If the package is running from an archive, ``--py-files`` has already distributed it.
    """
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids or not _PACKAGE.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module in sorted(_PACKAGE.rglob("*.py")):
            archive.write(module, module.relative_to(_PACKAGE.parent))
    archive_path = f"{new_work_folder(spark, _PACKAGE.name)}.zip"
    write_bytes(spark, archive_path, buffer.getvalue())
    sc.addPyFile(archive_path)
    _shipped_app_ids.add(sc.applicationId)
