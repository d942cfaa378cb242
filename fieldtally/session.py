"""Spark session setup for the CLI, and temporary settings for individual steps."""

import zipfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from threading import Lock

from pyspark import SparkContext, SparkFiles
from pyspark.sql import SparkSession

_PACKAGE_DIR = Path(__file__).parent
_DISTRIBUTION_LOCK = Lock()


def get_session(app_name: str = "fieldtally") -> SparkSession:
    """Return the active session, or create one using the ``spark-submit`` master and resources."""
    return SparkSession.getActiveSession() or (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Apply defaults for settings that are not already configured, and unset them on exit."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def distribute_package() -> None:
    """Distribute this package to all executors, including any that start later."""
    archive_path = Path(
        SparkFiles.getRootDirectory(), "packages", f"{_PACKAGE_DIR.name}.zip"
    )
    with _DISTRIBUTION_LOCK:
        if archive_path.exists() or not _PACKAGE_DIR.is_dir():
            return
        archive_path.parent.mkdir(exist_ok=True)
        with zipfile.ZipFile(archive_path, "w", strict_timestamps=False) as archive:
            for source_path in _PACKAGE_DIR.rglob("*.py"):
                archive.write(source_path, source_path.relative_to(_PACKAGE_DIR.parent))
        SparkContext.getOrCreate().addPyFile(str(archive_path))
