"""CLI entry point: ``python -m fitloom.llm`` lists the corpus reports; pass ``JOB DATA_DIR`` to run one."""

from __future__ import annotations

from collections.abc import Sequence

from fitloom.command_line import run_command
from fitloom.llm.queries import JOBS


def main(argv: Sequence[str] | None = None) -> None:
    run_command("fitloom.llm", {job.__name__: job for job in JOBS}, argv)


if __name__ == "__main__":
    main()
