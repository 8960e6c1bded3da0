"""Making this library importable where Spark runs its Python functions."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

from pyspark.sql import SparkSession

_sent: set[str] = set()


def send_library() -> None:
    """Send this library to the active session's Python workers, once per application.

    Functions that Spark runs on executors refer to its modules, which need
    not be installed there.  Spark distributes the archive.
    """
    context = SparkSession.active().sparkContext
    if context.applicationId not in _sent:
        package = Path(__file__).resolve().parent.parent
        archive = shutil.make_archive(f"{tempfile.mkdtemp()}/{package.name}", "zip", package.parent, package.name)
        context.addPyFile(archive)
        _sent.add(context.applicationId)
