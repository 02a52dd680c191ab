"""Plans: DataFrame-to-DataFrame functions composing the operators into reports.

Beside them lie ``.sql`` files that state, in plain SQL over the stored
tables, what several reports return; the test suite checks the Spark plans
against them.
"""

from __future__ import annotations

from importlib import resources


def sql_statement(name: str) -> str:
    """The text of ``<name>.sql`` in this package."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
