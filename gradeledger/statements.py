"""Reference implementations of the jobs in plain DuckDB SQL, over views named after the input tables.

The statements are written for clarity, not scale, and share no code with the jobs; the tests compare the two.
In a SQL file, `$name` expands to the statement of that name.
"""

from pathlib import Path
from string import Template

FOLDERS = tuple(
    Path(__file__).parent / package / "sql" for package in ("plans", "streaming")
)


def load(*folders: Path) -> dict[str, str]:
    """Load all SQL statements, keyed by name, with `$name` references expanded."""
    templates = {
        file.stem: Template(file.read_text(encoding="utf-8"))
        for folder in folders or FOLDERS
        for file in folder.rglob("*.sql")
    }

    def expand(name: str) -> str:
        template = templates[name]
        return template.safe_substitute(
            {
                dependency: expand(dependency)
                for dependency in template.get_identifiers()
            }
        )

    return {name: expand(name) for name in sorted(templates)}
