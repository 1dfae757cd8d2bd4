"""Make the package importable in Python workers.

Python operators (pandas UDFs, grouped state) pickle functions by module
path, so workers must be able to import ``burstline``. On a cluster, ship the
package with the application (``spark-submit --py-files`` or an installed
wheel). A local session, whose workers share the driver's machine, gets the
package zipped once per Spark context and added with ``addPyFile``.
"""

from __future__ import annotations

import os
import tempfile
import zipfile

_SHIPPED: set[str] = set()


def ship_package(spark) -> None:
    sc = spark.sparkContext
    token = sc.applicationId
    if token in _SHIPPED or not sc.master.startswith("local"):
        return
    package_dir = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    folder = tempfile.mkdtemp(prefix="burstline-pyfiles-")
    archive = os.path.join(folder, "burstline.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(token)
