"""What each query returns, stated a second time in DuckDB SQL for the tests to compare with.

A statement lies in the ``sql`` folder beside its query. It may start with a line such as::

    -- uses: bronze=bronze_append_once, silver

Each name is another SQL file, which becomes a common table expression. ``name=file`` takes the
expression from a different file, here to state silver over an extended bronze table.
"""

from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


def spec_names() -> set[str]:
    """The names of all statements, shared ones included."""
    return set(_find_sql_files())


def spec_sql(name: str) -> str:
    """One self-contained statement over the input tables, which must be views under their names."""
    return inline_sql_dependencies(_find_sql_files()[name])


def inline_sql_dependencies(file: Path) -> str:
    """The statement in ``file``, preceded by the shared statements that it uses."""
    files = _find_sql_files()
    expressions: dict[str, str] = {}

    def body_of(path: Path) -> str:
        text = path.read_text(encoding="utf-8").strip()
        if not text.startswith(_USES_DIRECTIVE):
            return text
        header, _, body = text.partition("\n")
        for use in header.removeprefix(_USES_DIRECTIVE).split(","):
            alias, _, source = use.strip().partition("=")
            if alias not in expressions:
                expressions[alias] = body_of(files[source or alias])
        return body

    statement = body_of(file)
    if not expressions:
        return statement
    shared = ",\n".join(
        f"{alias} AS (\n{body}\n)" for alias, body in expressions.items()
    )
    return f"WITH {shared}\nSELECT * FROM (\n{statement}\n)"


def _find_sql_files() -> dict[str, Path]:
    return {file.stem: file for file in Path(__file__).parent.glob("*/sql/*.sql")}
