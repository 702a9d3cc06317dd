"""The results of the queries stated a second time, as plain DuckDB SQL over the landed tables.

Each ``.sql`` file is named like its query, and the tests compare the two. The files may use the
common table expressions of `COMMON_TABLES`, and ``$TEXT``, ``$NUMBER``, ``$COUNT``, ``$DATE``,
``$LABEL`` and ``$STRIPPED`` for the typed value of a column named ``cell``.
"""

from importlib.resources import files
from string import Template

from starmart.plans.sql.typed_tables import CELL_PARSERS, COMMON_CTES


def statements() -> dict[str, str]:
    """One self-contained statement per file, by the name of its query."""
    found = {}
    for file in sorted(files(__name__).iterdir(), key=lambda file: file.name):
        if file.name.endswith(".sql"):
            body = Template(file.read_text(encoding="utf-8")).safe_substitute(
                CELL_PARSERS
            )
            found[file.name.removesuffix(".sql")] = (
                f"WITH {COMMON_CTES}SELECT * FROM (\n{body})"
            )
    return found
