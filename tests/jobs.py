"""All named jobs: public functions of the plan modules that take a session and a folder of tables and return a DataFrame."""

import importlib
import inspect
import pkgutil

from clickbeam import plans


def named_jobs():
    found = {}
    for module in pkgutil.iter_modules(plans.__path__):
        for name, job in inspect.getmembers(importlib.import_module(f"clickbeam.plans.{module.name}"), inspect.isfunction):
            if not name.startswith("_") and job.__module__ == f"clickbeam.plans.{module.name}" and inspect.signature(job).return_annotation == "DataFrame" and list(inspect.signature(job).parameters) == ["spark", "folder"]:
                found[name] = job
    return found


JOBS = named_jobs()
