"""The queries stated a second time, in plain SQL for DuckDB. The tests compare the two statements.

Each file defines the table that it is named after. Lines like `-- uses: a, b` name the other files that it reads.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def names() -> list[str]:
    """The tables that this package defines."""
    return sorted(file.stem for file in _SQL_DIR.glob("*.sql"))


def build_statement(name: str, extra_folder: Path | None = None) -> str:
    """One self-contained statement over the input tables. Files in `extra_folder` may use those of this package."""
    files = {
        file.stem: file
        for folder in (_SQL_DIR, extra_folder or _SQL_DIR)
        for file in folder.glob("*.sql")
    }
    definitions: dict[str, str] = {}

    def define(table: str) -> None:
        text = files[table].read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(text):
            for used in line.split(", "):
                define(used)
        definitions.setdefault(table, f"{table} AS (\n{text})")

    define(name)
    return "WITH " + ",\n".join(definitions.values()) + f"\nSELECT * FROM {name}"
