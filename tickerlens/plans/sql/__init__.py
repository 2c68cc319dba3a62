"""Cross-check SQL for DuckDB, one file per job, named like the job function.

Each file states what its job returns as a straightforward query over the
raw tables registered as views under their names.  Tests run both and
compare; the SQL favours clarity over scale.
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(
        p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")
    )
