"""Check SQL shipped beside the query code, for checking results in another
engine (the statements read the delivered tables as views under their names).

Each file ``meshrank/plans/<query>.sql`` states what the query of that name
returns.
"""

from __future__ import annotations

from importlib import resources


def library_sql() -> dict[str, str]:
    """Query name to SQL text for every statement shipped with the library."""
    folder = resources.files("meshrank") / "plans"
    return {f.name[:-4]: f.read_text() for f in folder.iterdir() if f.name.endswith(".sql")}
