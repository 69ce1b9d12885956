"""Jobs over the stored tables: each takes a session and a table folder.

Some jobs have a reference SQL text beside them (``<job>.sql`` in this
folder) that states the same result for an embedded SQL engine over the same
tables; :func:`reference_sql` loads them for tests.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Reference SQL texts by job name, from the ``.sql`` files of this package."""
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text()
    return out
