"""CLI entry point: ``python -m fitloom`` lists the jobs, ``python -m fitloom JOB DATA_DIR`` runs one."""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Sequence

from fitloom import plans, streaming
from fitloom.command_line import Job, run_command


def discover_jobs() -> dict[str, Job]:
    """Collect the ``JOBS`` of every module in ``plans`` and ``streaming``, keyed by job name."""
    modules = [
        importlib.import_module(module.name)
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    ]
    return {
        job.__name__: job for module in modules for job in getattr(module, "JOBS", ())
    }


def main(argv: Sequence[str] | None = None) -> None:
    run_command("fitloom", discover_jobs(), argv)


if __name__ == "__main__":
    main()
