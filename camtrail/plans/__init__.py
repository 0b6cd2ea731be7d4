"""Jobs that read the detection tables from a folder and return lazy DataFrames.

Each public function takes ``(spark, data_dir)`` plus keyword parameters.
Modules may carry reference SQL for a job as a constant ``<JOB>_SQL`` in the
DuckDB dialect over the same tables; :func:`reference_sql` gathers them.
"""

from __future__ import annotations

import importlib

MODULES = ("topic", "lake", "store", "quality",)


def reference_sql() -> dict[str, str]:
    """Job name -> reference SQL, for every job that has one."""
    out = {}
    for m in MODULES:
        mod = importlib.import_module(f"camtrail.plans.{m}")
        for name, val in vars(mod).items():
            if name.endswith("_SQL") and not name.startswith("_") and isinstance(val, str):
                out[name[:-4].lower()] = val
    return out


def job(name: str):
    """The job function of a given name."""
    for m in MODULES:
        mod = importlib.import_module(f"camtrail.plans.{m}")
        fn = getattr(mod, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)
